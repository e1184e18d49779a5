"""Listing segments: standardised inputs, k-means clusters, profiles and tier labels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.market import PRICE_CAP
from staylens.operators.partitioning import cached_for_iteration

CLUSTER_INPUTS = ("price", "accommodates", "occupancy_rate", "estimated_revenue")
Z_COLUMNS = tuple(f"z_{c}" for c in CLUSTER_INPUTS)
CLUSTERS = 3
STARTS = 10
# A run that needs this many has not settled.
MAX_ITERATIONS = 300
SEED = 42

# Segment names, by ascending mean price of the cluster.
SEGMENT_LABELS = ("Budget Segment", "Mid-Tier Entire Homes", "Premium / Commercial Listings")

PROFILE_COLUMNS = ("count", "mean_price", "mean_accommodates", "mean_occupancy_rate", "mean_estimated_revenue")


def with_z_scores(features: DataFrame) -> DataFrame:
    """The rows with z_<input> appended: (x - mean) / population sd, 0 for a constant column.

    One aggregate job computes the four means and deviations; they enter the
    plan as literals, so no join or broadcast is needed.
    """
    stats = features.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in CLUSTER_INPUTS],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in CLUSTER_INPUTS],
    ).first()
    z = {}
    for c in CLUSTER_INPUTS:
        mean, sd = stats[f"mean_{c}"], stats[f"sd_{c}"]
        z[f"z_{c}"] = F.lit(0.0) if not sd else (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
    return features.withColumns(z)


def standardize(features: DataFrame) -> DataFrame:
    """listing_id and the four z-scores of each model row."""
    return with_z_scores(features).select("listing_id", *Z_COLUMNS)


def _assembled(points: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(points)


def fit_kmeans(
    points: DataFrame, k: int = CLUSTERS, starts: int = STARTS, seed: int = SEED, parallelism: int | None = None
) -> KMeansModel:
    """Best of `starts` seeded k-means|| runs by within-cluster sum of squares.

    Each run iterates until no centre moves by more than 1e-12, so its final
    centres are the means of the points assigned to them. Runs that have not settled
    lose to runs that have, and runs that leave a cluster empty to runs that fill all k.
    The runs are independent jobs and share one cached copy of the points, in which
    equal points are one point with their number as its weight.
    """
    folded = points.groupBy(*Z_COLUMNS).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    data = cached_for_iteration(_assembled(folded).select("features", "weight"))

    def run(i: int) -> KMeansModel:
        start = KMeans(k=k, seed=seed + i, maxIter=MAX_ITERATIONS, tol=1e-12, featuresCol="features", weightCol="weight")
        return start.fit(data)

    try:
        with ThreadPoolExecutor(max_workers=parallelism or min(starts, 8)) as pool:
            models = list(pool.map(run, range(starts)))
    finally:
        data.unpersist()

    def rank(m: KMeansModel):
        filled = sum(1 for s in m.summary.clusterSizes if s > 0)
        return (-filled, m.summary.numIter >= MAX_ITERATIONS, m.summary.trainingCost)

    return min(models, key=rank)


def assign_clusters(model: KMeansModel, points: DataFrame) -> DataFrame:
    """The rows of points with the index of their nearest centre as `cluster`."""
    return (
        model.copy()
        .setPredictionCol("cluster")
        .transform(_assembled(points))
        .drop("features")
        .withColumn("cluster", F.col("cluster").cast("int"))
    )


def clustered_features(features: DataFrame, **params) -> DataFrame:
    """The model rows with the k-means cluster of each row."""
    points = with_z_scores(features)
    model = fit_kmeans(points, **params)
    return assign_clusters(model, points).drop(*Z_COLUMNS)


def segment_profiles(clustered: DataFrame) -> DataFrame:
    """Per cluster: row count and plain means of the unscaled clustering inputs."""
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("price").alias("mean_price"),
        F.avg("accommodates").alias("mean_accommodates"),
        F.avg("occupancy_rate").alias("mean_occupancy_rate"),
        F.avg("estimated_revenue").alias("mean_estimated_revenue"),
    )


def segment_labels(profiles: DataFrame, labels: tuple[str, ...] = SEGMENT_LABELS) -> DataFrame:
    """Name clusters by ascending mean price (ties by cluster number).

    The window runs over the k profile rows only, never over listing rows.
    """
    rank = F.row_number().over(Window.orderBy("mean_price", "cluster"))
    names = F.array(*[F.lit(x) for x in labels])
    return profiles.select(
        "cluster", "mean_price", F.element_at(names, rank.cast("int")).alias("label")
    )


def labelled_profiles(profiles: DataFrame) -> DataFrame:
    """One row per segment: label and the profile figures."""
    labels = segment_labels(profiles).select("cluster", "label")
    return profiles.join(labels, "cluster").select("label", *PROFILE_COLUMNS)


def segment_points(clustered: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Price, occupancy and cluster of model rows below the cap (after clustering)."""
    return clustered.filter(F.col("price") < F.lit(cap)).select("price", "occupancy_rate", "cluster")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# ---------------------------------------------------------------------------


def _standardize_sql() -> str:
    from staylens.operators.pricing import PRICE_FEATURES_SQL

    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in CLUSTER_INPUTS)
    zs = ", ".join(
        f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}"
        for c in CLUSTER_INPUTS
    )
    return f"""WITH f AS ({PRICE_FEATURES_SQL}),
s AS (SELECT {stats} FROM f)
SELECT listing_id, {zs} FROM f, s"""


STANDARDIZE_SQL = _standardize_sql()
