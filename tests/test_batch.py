import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from staylens import queries as q
from staylens.operators import cleaning
from staylens.plans import batch
from staylens.sources.store import TableStore

CASES = [
    ("clean_listings", q.clean_listings, cleaning.CLEAN_LISTINGS_SQL),
    ("clean_calendar", q.clean_calendar, cleaning.CLEAN_CALENDAR_SQL),
    ("dim_hosts", q.dim_hosts, "FROM dim_hosts"),
    ("fact_calendar", q.fact_calendar, "FROM fact_calendar"),
    ("enrich_listings", q.enrich_listings, "FROM enriched_listings"),
]


def test_bad_calendar_key_fails_the_job(spark, tmp_path):
    rows = spark.createDataFrame([("1", "2026-06-15", "t"), ("x1", "2026-06-16", "f")],
                                 "listing_id string, date string, available string")
    with pytest.raises((PySparkException, Py4JJavaError), match="listing_id"):
        cleaning.clean_calendar(rows).collect()
    nulls = spark.createDataFrame([(None, "2026-06-15", "t")], "listing_id long, date string, available string")
    with pytest.raises((PySparkException, Py4JJavaError), match="listing_id"):
        cleaning.clean_calendar(nulls).collect()


def test_rebuild_after_a_stop_mid_build(spark, tmp_path, monkeypatch):
    import os

    from staylens.sources.raw import RawTables

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = RawTables(spark, folder)
    clean_store = TableStore(spark, str(tmp_path / "clean"))
    expected = {r["table_name"]: r["row_count"] for r in batch.run_full_rebuild(raw, clean_store).collect()}

    store = TableStore(spark, str(tmp_path / "stopped"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after the aggregates were written")

    monkeypatch.setattr(batch.star, "enrich_listings", stop)
    with pytest.raises(RuntimeError):
        batch.run_full_rebuild(raw, store)
    assert TableStore(spark, store.root).exists(batch.LISTING_AGGREGATES)
    monkeypatch.undo()

    restarted = TableStore(spark, store.root)
    got = {r["table_name"]: r["row_count"] for r in batch.run_full_rebuild(raw, restarted).collect()}
    assert got == expected
    assert not restarted.exists(batch.LISTING_AGGREGATES)
    again = {r["table_name"]: r["row_count"] for r in batch.run_full_rebuild(raw, TableStore(spark, store.root)).collect()}
    assert again == expected


def test_rebuild_stopped_at_any_table_keeps_every_table_whole(spark, tmp_path, monkeypatch):
    import os

    from staylens.sources import store as storage
    from staylens.sources.raw import RawTables

    raw = RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    root = str(tmp_path)
    expected = {r["table_name"]: r["row_count"] for r in batch.run_full_rebuild(raw, TableStore(spark, root)).collect()}
    replace = storage._replace_text
    for stop_at in range(len(expected)):
        done = []

        def stop_later(spark, path, text):
            if len(done) == stop_at:
                raise RuntimeError("stopped")
            done.append(path)
            replace(spark, path, text)

        monkeypatch.setattr(storage, "_replace_text", stop_later)
        with pytest.raises(RuntimeError, match="stopped"):
            batch.run_full_rebuild(raw, TableStore(spark, root))
        monkeypatch.undo()
        assert {name: TableStore(spark, root).row_count(name) for name in expected} == expected
    batch.run_full_rebuild(raw, TableStore(spark, root))
    assert {name: TableStore(spark, root).row_count(name) for name in expected} == expected
    assert set(os.listdir(root)) == {*expected, "inputs"}
    assert {d for name in expected for d in os.listdir(tmp_path / name) if not d.startswith(("_", "."))} == {"version=0", "version=1"}
