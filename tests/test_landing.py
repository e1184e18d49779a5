import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from staylens.sources.landing import read_landed_csv
from staylens.sources.raw import schema_of

ROOMS = schema_of("id bigint, price double, room string")


def test_whole_numbers_written_as_decimals(spark, tmp_path):
    (tmp_path / "a.csv").write_text("room,id,price\nattic,2.0,3.5\n,7,N/A\n")
    rows = [tuple(r) for r in read_landed_csv(spark, str(tmp_path), ROOMS).orderBy("id").collect()]
    assert rows == [(2, 3.5, "attic"), (7, None, None)]


@pytest.mark.parametrize("second", ["id,price,room\n1,2,attic\n", "room,id,price\nattic,2.5,1\n", "room,id,price\nattic,x,1\n"])
def test_other_column_order_or_bad_number_fails(spark, tmp_path, second):
    (tmp_path / "a.csv").write_text("room,id,price\nattic,1,2\n")
    (tmp_path / "b.csv").write_text(second)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_landed_csv(spark, str(tmp_path), ROOMS).collect()


def test_times_are_read_in_the_declared_layout_only(spark, tmp_path):
    declared = schema_of("id bigint, seen timestamp")
    (tmp_path / "a.csv").write_text("id,seen\n1,2026-06-12 00:01:29\n2,NA\nNaN,2026-06-12 23:59:59\n")
    rows = read_landed_csv(spark, str(tmp_path), declared).selectExpr("id", "string(seen)").collect()
    assert sorted(map(tuple, rows), key=repr) == [(1, "2026-06-12 00:01:29"), (2, None), (None, "2026-06-12 23:59:59")]
    for bad in ("2026-06-12T00:01:29", "2026-06-12", "2026-02-30 00:00:00"):
        (tmp_path / "a.csv").write_text(f"id,seen\n1,{bad}\n")
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_landed_csv(spark, str(tmp_path), declared).collect()
