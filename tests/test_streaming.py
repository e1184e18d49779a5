import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.errors.exceptions.captured import StreamingQueryException
from staylens.operators import cleaning
from staylens.streaming import calendar as cs
from tests.conftest import data_dir
from tests.frames import assert_same_rows


def _land(calendar: pa.Table, folder, parts: range, pieces: int = 4) -> None:
    """Write slices of the calendar as separate Parquet files, oldest first."""
    bounds = [round(i * calendar.num_rows / pieces) for i in range(pieces + 1)]
    for i in parts:
        chunk = calendar.slice(bounds[i], bounds[i + 1] - bounds[i])
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def calendar_pdf():
    return pq.read_table(os.path.join(data_dir("odd"), "listing_calendar.parquet"))


def _source(spark, folder):
    return cs.calendar_source(spark, str(folder), max_files_per_trigger=1)


def test_clean_stream_resumes_without_loss_or_repeats(spark, tmp_path, calendar_pdf):
    landing, sink, cp = tmp_path / "landing", str(tmp_path / "sink"), str(tmp_path / "cp")
    landing.mkdir()
    _land(calendar_pdf, landing, range(0, 2))
    cs.start_clean_stream(_source(spark, landing), sink, cp).awaitTermination()
    _land(calendar_pdf, landing, range(2, 4))
    cs.start_clean_stream(_source(spark, landing), sink, cp).awaitTermination()
    # A third start finds nothing new.
    cs.start_clean_stream(_source(spark, landing), sink, cp).awaitTermination()
    expected = cleaning.clean_calendar(spark.read.parquet(str(landing)))
    assert_same_rows(spark.read.parquet(sink).toPandas(), expected.toPandas())


def test_bad_key_stops_the_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    bad = pd.DataFrame({"listing_id": [1, None], "date": ["2026-06-15", "2026-06-16"], "available": ["t", "f"]})
    bad["listing_id"] = bad["listing_id"].astype("Int64")
    pq.write_table(pa.Table.from_pandas(bad, preserve_index=False), str(landing / "part-0.parquet"))
    query = cs.start_clean_stream(_source(spark, landing), str(tmp_path / "sink"), str(tmp_path / "cp"))
    with pytest.raises((StreamingQueryException, PySparkException), match="listing_id"):
        query.awaitTermination()


def test_totals_streams_read_only_the_columns_they_need(spark, tmp_path, calendar_pdf):
    landing, seen = tmp_path / "landing", []
    landing.mkdir()
    _land(calendar_pdf, landing, range(0, 1))

    def totals(rows):
        seen.append(rows.columns)
        return rows.groupBy("listing_id").count()

    stream = cs._start_totals_stream(_source(spark, landing), totals, lambda t: t, str(tmp_path / "result"), str(tmp_path / "cp"), True)
    stream.awaitTermination()
    assert seen == [["listing_id", "date", "available"]]
