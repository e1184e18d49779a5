"""Dated versions of listings, whatever the order in which scrapes arrive, and request drift on odd tables."""

import datetime as dt

import pytest

from staylens.operators import drift, history
from staylens.plans import batch
from staylens.sources import store as storage
from staylens.sources.store import TableStore

CURRENT = "id long, last_scraped string, room_type string, price string"
EARLIER = "listing_id long, scraped_on string, room_type string, price string"


class Landed:
    """One delivery of listings and snapshots, written for the test."""

    def __init__(self, spark, listings=(), snapshots=()):
        self.frames = spark.createDataFrame(list(listings), CURRENT), spark.createDataFrame(list(snapshots), EARLIER)

    def listings(self):
        return self.frames[0]

    def listing_snapshots(self):
        return self.frames[1]


def versions(frame):
    return sorted(map(tuple, frame.collect()))


LATE = [(1, "2026-01-20", "Private room", "$90.00")]
FIRST = [(1, "2026-01-10", "Private room", "$80.00"), (1, "2026-02-10", "Private room", "$80.00"), (2, "2026-01-10", "Shared room", "ask")]
NOW = [(1, "2026-03-10", "Private room", "$80.00"), (2, "2026-02-10", "Shared room", "$0.00")]
WHOLE = [
    (1, "2026-01-10", "2026-01-20", "2026-01-10", "Private room", 80.0),
    (1, "2026-01-20", "2026-02-10", "2026-01-20", "Private room", 90.0),
    (1, "2026-02-10", None, "2026-03-10", "Private room", 80.0),
    (2, "2026-01-10", None, "2026-02-10", "Shared room", None),
]


def test_a_late_scrape_splits_a_version_and_a_repeated_one_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    before = batch.run_merge_listing_history(Landed(spark, NOW, FIRST), store)
    assert versions(before)[0] == (1, "2026-01-10", None, "2026-03-10", "Private room", 80.0)
    assert versions(batch.run_merge_listing_history(Landed(spark, snapshots=LATE), store)) == WHOLE
    assert versions(batch.run_merge_listing_history(Landed(spark, NOW, FIRST + FIRST), store)) == WHOLE
    assert versions(batch.run_merge_listing_history(Landed(spark), store)) == WHOLE


@pytest.mark.parametrize("step", [1, 2])
def test_a_stop_at_either_switch_loses_nothing(spark, tmp_path, monkeypatch, step):
    batch.run_merge_listing_history(Landed(spark, NOW, FIRST), TableStore(spark, str(tmp_path)))
    switch, calls = storage._replace_text, []

    def stop(*args):
        calls.append(args)
        if len(calls) == step:
            raise InterruptedError
        switch(*args)

    monkeypatch.setattr(storage, "_replace_text", stop)
    with pytest.raises(InterruptedError):
        batch.run_merge_listing_history(Landed(spark, snapshots=LATE), TableStore(spark, str(tmp_path)))
    monkeypatch.undo()
    assert TableStore(spark, str(tmp_path)).row_count(batch.LISTING_HISTORY) == 2
    assert versions(batch.run_merge_listing_history(Landed(spark, snapshots=LATE), TableStore(spark, str(tmp_path)))) == WHOLE


def test_the_listings_row_of_a_day_counts(spark):
    landed = Landed(spark, [(1, "2026-01-10", "Private room", "$70.00")], [(1, "2026-01-10", "Shared room", "$99.00")])
    seen = history.one_observation_a_day(history.observed_listings(*landed.frames))
    assert versions(history.listing_versions(seen)) == [(1, "2026-01-10", None, "2026-01-10", "Private room", 70.0)]


REQUEST = "request_id long, requested_at timestamp, latitude double, longitude double, accommodates double, bedrooms double, beds double, channel string"
MODEL = "latitude double, longitude double, accommodates long, bedrooms long, beds long"


def test_drift_is_0_for_equal_and_1_for_separate_values(spark):
    july, august = dt.datetime(2026, 7, 31, 12), dt.datetime(2026, 8, 2, 12)
    rows = [(1, july, 52.5, 4.9, 2.0, 1.0, 4.0, "api"), (2, july, 52.6, 4.9, 4.0, 1.0, 4.0, "api"), (3, august, 52.5, 4.9, 2.0, 1.0, 4.0, "api")]
    requests = spark.createDataFrame(rows + rows[:1] + [(4, july, 52.5, 4.9, 1.5, 1.0, 4.0, "api")], REQUEST)
    model = spark.createDataFrame([(52.5, 4.9, 2, 2, 1), (52.6, 4.9, 4, 3, 3)], MODEL)
    got = {(r["month"].month, r["feature"]): r for r in drift.price_request_drift(requests, model).collect()}
    assert len(got) == 10 and {r["requests"] for k, r in got.items() if k[0] == 7} == {2}
    july_gaps = {f: got[7, f]["distance"] for f in ("latitude", "longitude", "accommodates", "bedrooms", "beds")}
    assert july_gaps == {"latitude": 0, "longitude": 0, "accommodates": 0, "bedrooms": 1, "beds": 1}
    assert (got[8, "latitude"]["distance"], got[8, "accommodates"]["model_mean"]) == (0.5, 3.0)
    alone = drift.price_request_drift(requests, model.limit(0)).collect()
    assert len(alone) == 10 and {(r["model_mean"], r["distance"]) for r in alone} == {(None, None)}
    assert drift.price_request_drift(requests.limit(0), model).count() == 0
