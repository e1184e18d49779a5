import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_ymd_date
from staylens.plans import batch
from staylens.sources import store as storage
from staylens.sources.store import TableStore, landed_files


def test_failed_write_leaves_the_earlier_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(5), "t")
    with pytest.raises(Exception, match="broken"):
        store.write(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken")))), "t")
    assert store.row_count("t") == 5
    store.write(spark.range(7), "t")
    assert store.row_count("t") == 7


def test_landed_table_is_a_file_or_a_folder(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "parts.parquet"))
    (tmp_path / "single.parquet").write_bytes(b"")
    assert landed_files(spark, str(tmp_path), "parts") == (os.path.join(tmp_path, "parts.parquet"), "*.parquet")
    assert landed_files(spark, str(tmp_path), "single") == (str(tmp_path), "single.parquet")


def test_date_with_a_trailing_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2014-03-02",), ("2014-03-02\n",)], "d string").select(parse_ymd_date("d").alias("d")).collect()
    assert rows[0].d is not None and rows[1].d is None


class Stopped(Exception):
    """Raised in place of a step to stop a job there."""


def _stop(*_):
    raise Stopped


def _tree(folder) -> set[str]:
    """Every folder below this one, without Spark's own bookkeeping."""
    return {os.path.relpath(os.path.join(at, d), folder) for at, dirs, _ in os.walk(folder) for d in dirs}


def test_table_can_be_replaced_by_its_own_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "t")
    for n in range(4, 8):
        rows = store.read("t")
        assert store.write(rows.union(spark.range(n - 1, n)), "t").count() == n
    assert _tree(tmp_path) == {"t", "t/version=0", "t/version=1"}


def test_stop_before_the_switch_leaves_the_old_table(spark, tmp_path, monkeypatch):
    TableStore(spark, str(tmp_path)).write(spark.range(5), "t")
    monkeypatch.setattr(storage, "_replace_text", _stop)
    with pytest.raises(Stopped):
        TableStore(spark, str(tmp_path)).write(spark.range(9), "t")
    monkeypatch.undo()
    assert TableStore(spark, str(tmp_path)).row_count("t") == 5
    assert TableStore(spark, str(tmp_path)).write(spark.range(7), "t").count() == 7
    assert _tree(tmp_path) == {"t", "t/version=0", "t/version=1"}


def test_each_row_is_written_once(spark, tmp_path):
    written = spark.sparkContext.accumulator(0)

    def seen(batches):
        for b in batches:
            written.add(b.num_rows)
            yield b

    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(5), "t")
    store.write(spark.range(100).mapInArrow(seen, "id long"), "t")
    assert written.value == 100


def test_parts_are_replaced_alone_and_together(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))

    def rows(**values):
        return spark.createDataFrame(list(values.items()), "month string, n int")

    def stored():
        return sorted(r["n"] for r in TableStore(spark, str(tmp_path)).read("t").collect())

    assert store.write_parts(rows(a=1).filter("false"), "t", "month", []).count() == 0
    store.write_parts(rows(a=1, b=2, c=3), "t", "month", ["a", "b", "c"])
    assert stored() == [1, 2, 3]
    untouched = store.read_parts("t", "month", ["b"]).inputFiles()
    store.write_parts(rows(a=10, d=4), "t", "month", ["a", "d"])
    assert stored() == [2, 3, 4, 10]
    assert store.read_parts("t", "month", ["b"]).inputFiles() == untouched
    assert store.read_parts("t", "month", ["x"]) is None
    monkeypatch.setattr(storage, "_replace_text", _stop)
    with pytest.raises(Stopped):
        store.write_parts(rows(a=100, b=20), "t", "month", ["a", "b"])
    monkeypatch.undo()
    assert stored() == [2, 3, 4, 10]
    store.write_parts(rows(a=100, b=20), "t", "month", ["a", "b"])
    assert stored() == [3, 4, 20, 100]


class Delivery:
    """A landed calendar of one delivery."""

    def __init__(self, spark, nights, scraped):
        rows = [(1, night, "f", "$50.00", dt.datetime(2026, 6, scraped)) for night in nights]
        self._rows = spark.createDataFrame(rows, "listing_id long, date string, available string, price string, scraped_at timestamp")

    def calendar(self):
        return self._rows


def test_stopped_merge_loses_no_nights(spark, tmp_path, monkeypatch):
    first = Delivery(spark, ["2026-06-15", "2026-07-01"], 12)
    second = Delivery(spark, ["2026-07-01", "2026-07-02"], 13)
    open_store = lambda: TableStore(spark, str(tmp_path))

    def nights():
        return sorted((str(r["date"]), r["scraped_at"].day) for r in open_store().read(batch.CURRENT_NIGHTS).collect())

    batch.run_merge_nights(first, open_store())
    june = open_store().read_parts(batch.CURRENT_NIGHTS, "month", ["2026-06"]).inputFiles()
    for module, step in ((batch.nights, "latest_nights"), (storage, "_replace_text")):
        monkeypatch.setattr(module, step, _stop)
        with pytest.raises(Stopped):
            batch.run_merge_nights(second, open_store())
        monkeypatch.undo()
        assert nights() == [("2026-06-15", 12), ("2026-07-01", 12)]
    for _ in range(2):
        batch.run_merge_nights(second, open_store())
        assert nights() == [("2026-06-15", 12), ("2026-07-01", 13), ("2026-07-02", 13)]
    assert open_store().read_parts(batch.CURRENT_NIGHTS, "month", ["2026-06"]).inputFiles() == june
    batch.run_merge_nights(first, open_store())
    assert nights() == [("2026-06-15", 12), ("2026-07-01", 13), ("2026-07-02", 13)]
    batch.run_merge_nights(Delivery(spark, ["bad"], 14), open_store())
    assert len(nights()) == 3
