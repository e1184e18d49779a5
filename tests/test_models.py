import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens import queries as q
from staylens.operators import pricing, segments
from staylens.sources.documents import read_profiles_document, write_profiles_document
from tests.frames import assert_same_rows

ORACLES = [
    ("validate_scoring_rows", q.validate_scoring_rows, pricing.VALIDATE_SCORING_ROWS_SQL),
]


def test_folds_depend_on_id_and_seed_only(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7919 + 13).alias("listing_id"))
    folds = {r["listing_id"]: r["fold"] for r in pricing.kfold_assign(ids).collect()}
    subset = ids.filter(F.col("listing_id") % 3 == 0).repartition(5).orderBy(F.rand(1))
    for r in pricing.kfold_assign(subset).collect():
        assert folds[r["listing_id"]] == r["fold"]
    sizes = np.bincount(list(folds.values()), minlength=5) / len(folds)
    assert ((sizes >= 0.15) & (sizes <= 0.25)).all()
    other = {r["listing_id"]: r["fold"] for r in pricing.kfold_assign(ids, seed=7).collect()}
    assert other != folds


def _blobs(spark, centres, per=60, seed=5):
    rng = np.random.default_rng(seed)
    rows, i = [], 0
    for c in centres:
        for p in rng.normal(c, 0.3, size=(per, 4)):
            rows.append((i, float(p[0]), float(p[1]), float(p[2]), float(p[3])))
            i += 1
    return spark.createDataFrame(rows, ["listing_id", *segments.Z_COLUMNS])


def test_kmeans_recovers_planted_clusters_at_a_fixed_point(spark):
    points = _blobs(spark, [(0, 0, 0, 0), (8, 8, 0, 0), (0, 8, 8, 8)])
    model = segments.fit_kmeans(points)
    pdf = segments.assign_clusters(model, points).toPandas()
    truth = pdf["listing_id"] // 60
    assert pdf.groupby(truth)["cluster"].nunique().eq(1).all()
    assert pdf["cluster"].nunique() == 3
    x = pdf[list(segments.Z_COLUMNS)].to_numpy()
    means = np.array([x[pdf["cluster"] == k].mean(0) for k in range(3)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), pdf["cluster"]]
    assert (own <= d.min(1) + 1e-12).all()


def test_segment_labels_follow_mean_price(spark):
    profiles = spark.createDataFrame(
        [(0, 30, 200.0, 3.0, 0.5, 9000.0), (1, 20, 100.0, 2.0, 0.4, 5000.0), (2, 10, 400.0, 6.0, 0.6, 40000.0)],
        ["cluster", *segments.PROFILE_COLUMNS],
    )
    labels = {r["cluster"]: r["label"] for r in segments.segment_labels(profiles).collect()}
    assert labels == {0: "Mid-Tier Entire Homes", 1: "Budget Segment", 2: "Premium / Commercial Listings"}


def test_profiles_document_roundtrip(spark, tmp_path):
    profiles = spark.createDataFrame(
        [("Budget Segment", 3, 100.0, 2.0, 0.5, 1000.0), ("Premium / Commercial Listings", 1, 500.0, 6.0, 0.7, 9000.0)],
        ["label", *segments.PROFILE_COLUMNS],
    )
    path = str(tmp_path / "profiles")
    write_profiles_document(profiles, path)
    doc = json.loads(spark.read.text(path).first()["value"])
    assert set(doc) == {"Budget Segment", "Premium / Commercial Listings"}
    assert_same_rows(read_profiles_document(spark, path).toPandas(), profiles.toPandas())


def test_standardize_constant_column_is_zero(spark):
    rows = spark.createDataFrame(
        [(1, 1.0, 2, 0.5, 10.0), (2, 2.0, 2, 0.5, 20.0), (3, 4.0, 2, 0.5, 30.0), (4, 9.0, 2, 0.5, 40.0)],
        ["listing_id", "price", "accommodates", "occupancy_rate", "estimated_revenue"],
    )
    z = segments.standardize(rows).toPandas()
    assert (z["z_accommodates"] == 0).all() and (z["z_occupancy_rate"] == 0).all()
    sd = np.std([1, 2, 4, 9])
    assert sd == pytest.approx(3.082207, rel=1e-6)
    np.testing.assert_allclose(z["z_price"], (np.array([1, 2, 4, 9]) - 4) / sd)


def test_importances_of_equal_rows_are_equal(spark):
    rows = spark.createDataFrame([(52.5, 5.0, 2, 1, 1, 4.0)] * 3, "latitude double, longitude double, accommodates long, bedrooms long, beds long, label double")
    shares = pricing.feature_importance(spark, pricing.fit_price_model(rows, trees=2)).collect()
    assert [r["importance"] for r in shares] == [0.2] * 5


CLUSTERED = "listing_id long, price double, accommodates long, occupancy_rate double, estimated_revenue double, cluster int"


def test_profiles_labels_and_points_of_hand_made_clusters(spark):
    rows = [
        (1, 900.0, 6, 0.5, 1000.0, 0), (2, 700.0, 4, 1.0, 3000.0, 0), (3, 50.0, 2, 0.25, 10.0, 1),
        (4, 100.0, 2, 0.0, 0.0, 2), (5, 200.0, 3, 0.5, 20.0, 2), (6, 799.99, 3, 1.0, 40.0, 2), (7, 800.0, 8, 0.5, 60.0, 2),
    ]
    clustered = spark.createDataFrame(rows, CLUSTERED)
    profiles = segments.segment_profiles(clustered)
    assert {r["cluster"]: tuple(r)[1:] for r in profiles.collect()} == {
        0: (2, 800.0, 5.0, 0.75, 2000.0), 1: (1, 50.0, 2.0, 0.25, 10.0), 2: (4, pytest.approx(474.9975), 4.0, 0.5, 30.0),
    }
    assert {r["cluster"]: r["label"] for r in segments.segment_labels(profiles).collect()} == {
        1: "Budget Segment", 2: "Mid-Tier Entire Homes", 0: "Premium / Commercial Listings",
    }
    points = sorted(map(tuple, segments.segment_points(clustered).collect()))
    assert points == [(50.0, 0.25, 1), (100.0, 0.0, 2), (200.0, 0.5, 2), (700.0, 1.0, 0), (799.99, 1.0, 2)]


def test_kmeans_counts_equal_points_and_outlives_unsettled_starts(spark, monkeypatch):
    points = [(0.0, 0.0)] * 50 + [(1.0, 0.0)] * 2 + [(10.0, 0.0)] * 7 + [(20.0, 1.0)]
    frame = spark.createDataFrame([(k, x, y, 0.0, 0.0) for k, (x, y) in enumerate(points)], "listing_id long, " + ", ".join(f"{c} double" for c in segments.Z_COLUMNS))
    centres = sorted(tuple(c[:2]) for c in segments.fit_kmeans(frame, starts=4).clusterCenters())
    assert centres == [pytest.approx((2 / 52, 0.0)), pytest.approx((10.0, 0.0)), pytest.approx((20.0, 1.0))]
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    assert len(segments.fit_kmeans(frame, starts=2).clusterCenters()) == 3


def test_training_rows_leave_their_plan_behind(spark):
    rows = pricing.training_frame(spark.range(600_000).repartition(7))
    assert rows.rdd.getNumPartitions() == 3
    assert "Range" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_trees_do_without_a_cached_node_per_row():
    assert not pricing.price_model().getStages()[-1].getCacheNodeIds()
