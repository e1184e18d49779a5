"""Price model: features, seeded folds, boosted trees, importances, request scoring.

The model is an MLlib pipeline (VectorAssembler + GBTRegressor) on ln(price).
MLlib's squared-error gradient carries a factor 2, so a step size of 0.15
moves each prediction by 0.3 of its residual, the usual boosting learning
rate of 0.3; the first tree enters with weight 1.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from staylens.config import ensure_checkpoint_dir
from staylens.operators.cleaning import CITY_BOX
from staylens.operators.partitioning import cached_for_iteration

# The price model's features, in the order the model reads them.
FEATURES = ("latitude", "longitude", "accommodates", "bedrooms", "beds")
COUNT_FEATURES = ("accommodates", "bedrooms", "beds")

TREES = 100
DEPTH = 6
LEARNING_RATE = 0.3
SEED = 42
FOLDS = 5
# Each tree node must hold at least this many training rows. MLlib has no L2
# penalty on leaf values; without a leaf-size floor, depth-6 trees at rate 0.3
# memorise noise. A row count, not a share, lets the trees gain detail with the data.
MIN_LEAF_ROWS = 100
# Tables too small for leaves of that size get trees of so many leaves.
LEAST_LEAVES = 4
# A fit runs some 600 short jobs over all partitions, each of which reports to the driver every time.
TRAINING_ROWS_PER_PARTITION = 250_000

# Input limits of a price request: whole numbers in these inclusive ranges.
REQUEST_LIMITS = {"accommodates": (1, 16), "bedrooms": (1, 10), "beds": (1, 16)}


def price_features(enriched: DataFrame) -> DataFrame:
    """Model rows: listings complete for both models, counts truncated, label ln(price)."""
    needed = ("listing_price", "accommodates", "bedrooms", "beds", "occupancy_rate", "estimated_revenue")
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    return enriched.filter(cond).select(
        "listing_id",
        "latitude",
        "longitude",
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_FEATURES],
        F.col("listing_price").alias("price"),
        F.log(F.col("listing_price")).alias("label"),
        "occupancy_rate",
        "estimated_revenue",
    )


def fold_of(key: str = "listing_id", folds: int = FOLDS, seed: int = SEED):
    """Fold number from the first 32 bits of md5('<seed>:<key>'): depends on key and seed only."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(folds)).cast("int")


def kfold_assign(features: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """listing_id and its fold 0..folds-1, one row per model row."""
    return features.select("listing_id", fold_of("listing_id", folds, seed).alias("fold"))


def price_model(
    trees: int = TREES,
    depth: int = DEPTH,
    learning_rate: float = LEARNING_RATE,
    seed: int = SEED,
    min_leaf_rows: int = MIN_LEAF_ROWS,
) -> Pipeline:
    """Unfitted pipeline: assemble FEATURES in order, boost squared-error trees on `label`.

    Rows find their tree node by descending the tree. In trees this shallow that is cheaper
    than keeping and joining a cached node number per row, and gives the same trees.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="error")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        lossType="squared",
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate / 2.0,
        seed=seed,
        maxBins=32,
        minInstancesPerNode=min_leaf_rows,
        cacheNodeIds=False,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, gbt])


def training_frame(df: DataFrame) -> DataFrame:
    """Model rows stored and sized for repeated scans: each boosting round reads them again.

    A checkpoint cuts them off from the plan that made them. Otherwise every task of every
    round would carry that plan and send its metrics back to the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sized = cached_for_iteration(df, TRAINING_ROWS_PER_PARTITION)
    try:
        return sized.checkpoint()
    finally:
        sized.unpersist()


def leaf_rows(rows: int) -> int:
    """The least rows of a tree leaf for a table of so many rows: fewer on small tables, which could not be split otherwise."""
    return max(1, min(MIN_LEAF_ROWS, rows // LEAST_LEAVES))


def fit_price_model(features: DataFrame, min_leaf_rows: int | None = None, **params) -> PipelineModel:
    """Fit the price pipeline on ln(price). Tree growth checkpoints every 10 rounds to cap lineage."""
    floor = min_leaf_rows or leaf_rows(features.count())
    return price_model(min_leaf_rows=floor, **params).fit(features.select(*FEATURES, "label"))


def model_features(model: PipelineModel) -> list[str]:
    """The ordered feature list a fitted pipeline reads."""
    return list(model.stages[0].getInputCols())


def recommended_prices(model: PipelineModel, features: DataFrame) -> DataFrame:
    """listing_id, price and exp(prediction) for each model row."""
    return model.transform(features).select(
        "listing_id", "price", F.exp(F.col("prediction")).alias("predicted_price")
    )


IMPORTANCE_SCHEMA = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])


def feature_importance(spark, model: PipelineModel) -> DataFrame:
    """Normalised split-gain importance per feature, ascending (ties by name).

    The five sum to 1; where no tree splits, as with equal rows, all have the same.
    """
    vector = model.stages[-1].featureImportances.toArray()
    total = float(vector.sum())
    rows = [(name, float(v) / total if total > 0 else 1 / len(vector)) for name, v in zip(model_features(model), vector)]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA).orderBy("importance", "feature")


CV_SCHEMA = StructType(
    [
        StructField("fold", IntegerType()),
        StructField("n_val", LongType()),
        StructField("mae", DoubleType()),
        StructField("rmse", DoubleType()),
    ]
)


def _errors(predicted: Column) -> list[Column]:
    """Mean absolute error and root mean squared error of a predicted price."""
    miss = F.col("price") - predicted
    return [F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse")]


def constant_errors(features: DataFrame) -> Row:
    """Both errors of predicting exp(mean ln price) for every model row, the mark the model has to beat."""
    constant = features.agg(F.exp(F.avg("label")).alias("price")).first()["price"]
    return features.agg(*_errors(F.lit(constant))).first()


def cross_validate(
    features: DataFrame,
    folds: int = FOLDS,
    seed: int = SEED,
    parallelism: int | None = None,
    with_final_fit: bool = True,
    **params,
) -> tuple[DataFrame, PipelineModel | None]:
    """Per fold: fit on the other folds, score the held-out fold in price units; plus the mean row.

    The fold fits, and the final fit on all rows, are independent Spark jobs
    and run concurrently, as CrossValidator(parallelism=...) does. Returns the
    fold table (the mean row has fold NULL) and the final model.
    """
    spark = features.sparkSession
    data = training_frame(features.select(*FEATURES, "label", "price", fold_of("listing_id", folds, seed).alias("fold")))

    def one_fold(k: int | None):
        if k is None:
            return None, None, fit_price_model(data, **params)
        model = fit_price_model(data.filter(F.col("fold") != k), **params)
        held_out = model.transform(data.filter(F.col("fold") == k))
        return k, held_out.agg(F.count(F.lit(1)).alias("n"), *_errors(F.exp("prediction"))).first(), model

    jobs = list(range(folds)) + ([None] if with_final_fit else [])
    try:
        with ThreadPoolExecutor(max_workers=parallelism or len(jobs)) as pool:
            results = list(pool.map(one_fold, jobs))
    finally:
        data.unpersist()
    rows = [(k, *errors) for k, errors, _ in results if k is not None]
    final = next((m for k, _, m in results if k is None), None)

    def mean(values: list[float | None]) -> float | None:
        known = [v for v in values if v is not None]
        return sum(known) / len(known) if known else None

    rows.append((None, sum(r[1] for r in rows), mean([r[2] for r in rows]), mean([r[3] for r in rows])))
    return spark.createDataFrame(rows, CV_SCHEMA), final


# --- price requests -----------------------------------------------------------------


def _whole_in(c: str, lo: int, hi: int):
    col = F.col(c)
    return ~F.isnan(col) & (col == F.floor(col)) & col.between(lo, hi)


def request_is_valid():
    """True when a request's location is in the city box and its capacities are whole and in range."""
    lat, lon = F.col("latitude"), F.col("longitude")
    cond = (
        ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(CITY_BOX["lat_min"], CITY_BOX["lat_max"])
        & lon.between(CITY_BOX["lon_min"], CITY_BOX["lon_max"])
    )
    for c, (lo, hi) in REQUEST_LIMITS.items():
        cond = cond & _whole_in(c, lo, hi)
    return F.coalesce(cond, F.lit(False))


def validate_scoring_rows(requests: DataFrame) -> DataFrame:
    """Each request unchanged with is_valid; invalid means out of range, fractional, NULL or NaN."""
    return requests.select(
        "request_id", "requested_at", "latitude", "longitude", "accommodates", "bedrooms", "beds",
        request_is_valid().alias("is_valid"),
    )


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """request_id, requested_at, is_valid and exp(prediction) for valid requests (NULL otherwise).

    Invalid rows go through the model with zeroed inputs and have their price
    blanked afterwards, so every request stays in one plan without a union.
    """
    valid = validate_scoring_rows(requests)
    inputs = valid.withColumns(
        {c: F.when(F.col("is_valid"), F.col(c).cast("double")).otherwise(F.lit(0.0)) for c in FEATURES}
    )
    scored = model.transform(inputs)
    return scored.select(
        "request_id",
        "requested_at",
        "is_valid",
        F.when(F.col("is_valid"), F.exp(F.col("prediction"))).alias("recommended_price"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables and the star schema's, used to test the operators above.
# ---------------------------------------------------------------------------

PRICE_FEATURES_SQL = """
SELECT listing_id, latitude, longitude,
       CAST(trunc(accommodates) AS BIGINT) AS accommodates, CAST(trunc(bedrooms) AS BIGINT) AS bedrooms,
       CAST(trunc(beds) AS BIGINT) AS beds, listing_price AS price, ln(listing_price) AS label,
       occupancy_rate, estimated_revenue
FROM enriched_listings
WHERE listing_price IS NOT NULL AND accommodates IS NOT NULL AND bedrooms IS NOT NULL AND beds IS NOT NULL
  AND occupancy_rate IS NOT NULL AND estimated_revenue IS NOT NULL
"""

KFOLD_ASSIGN_SQL = """
SELECT listing_id,
       CAST(CAST(('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM enriched_listings
WHERE listing_price IS NOT NULL AND accommodates IS NOT NULL AND bedrooms IS NOT NULL AND beds IS NOT NULL
  AND occupancy_rate IS NOT NULL AND estimated_revenue IS NOT NULL
"""


def _duck_whole_in(c: str, lo: int, hi: int) -> str:
    return f"(NOT isnan({c}) AND {c} = floor({c}) AND {c} BETWEEN {lo} AND {hi})"


VALIDATE_SCORING_ROWS_SQL = f"""
SELECT request_id, requested_at, latitude, longitude, accommodates, bedrooms, beds,
       coalesce(NOT isnan(latitude) AND NOT isnan(longitude)
                AND latitude BETWEEN 52.0 AND 53.0 AND longitude BETWEEN 4.5 AND 5.5
                AND {_duck_whole_in('accommodates', 1, 16)} AND {_duck_whole_in('bedrooms', 1, 10)}
                AND {_duck_whole_in('beds', 1, 16)}, false) AS is_valid
FROM scoring_requests
"""
