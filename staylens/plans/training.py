"""Model jobs: train and publish the price model, segment listings and publish profiles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import ensure_checkpoint_dir
from staylens.operators import pricing, segments
from staylens.sources.documents import read_profiles_document, write_profiles_document
from staylens.sources.models import load_price_model, save_price_model
from staylens.sources.store import TableStore

PRICE_MODEL = "models/price_model"
PRICE_MODEL_METRICS = "models/price_model/metrics"
METRICS_SCHEMA = "n_rows bigint, mae double, rmse double, constant_mae double, constant_rmse double"
# Where a round trip of the model is tried out, beside the published one.
PRICE_MODEL_TRIAL = "models/price_model_trial"
SEGMENT_PROFILES = "documents/segment_profiles"


def publish_price_model(
    features: DataFrame, store: TableStore, model: PipelineModel, name: str = PRICE_MODEL
) -> PipelineModel:
    """Save the model with its feature order and check that a reload predicts the same."""
    spark = features.sparkSession
    path = store.path(name)
    save_price_model(spark, model, path, list(pricing.FEATURES))
    loaded, order = load_price_model(spark, path)
    if order != list(pricing.FEATURES):
        raise ValueError(f"reloaded feature order {order} differs from {list(pricing.FEATURES)}")
    compare = prediction_pairs(model, loaded, features)
    differing = compare.filter(~F.col("prediction_saved").eqNullSafe(F.col("prediction_loaded"))).count()
    if differing:
        raise ValueError(f"reloaded price model predicts differently on {differing} rows")
    return loaded


def prediction_pairs(model: PipelineModel, loaded: PipelineModel, features: DataFrame) -> DataFrame:
    """listing_id with the ln-price prediction of the fitted and of the reloaded model."""
    first = model.transform(features).select(
        "listing_id", *pricing.FEATURES, F.col("prediction").alias("prediction_saved")
    )
    return loaded.transform(first).select("listing_id", "prediction_saved", F.col("prediction").alias("prediction_loaded"))


def run_price_model_training(features: DataFrame, store: TableStore, inputs: str) -> DataFrame:
    """Five-fold validation in price units, final fit on all rows, model saved with features and errors.

    The errors are replaced together with the model. A later run may use both as long
    as the listings and calendar stay those of `inputs`.
    """
    ensure_checkpoint_dir(features.sparkSession)
    store.set_inputs(PRICE_MODEL, "being replaced")
    features = features.cache()
    try:
        folds, final = pricing.cross_validate(features)
        folds = folds.cache()
        folds.count()
        publish_price_model(features, store, final)
        constant = pricing.constant_errors(features)
    finally:
        features.unpersist()
    metrics = folds.filter(F.col("fold").isNull()).select(
        F.col("n_val").alias("n_rows"), "mae", "rmse",
        F.lit(constant["mae"]).alias("constant_mae"), F.lit(constant["rmse"]).alias("constant_rmse"),
    )
    metrics.coalesce(1).write.mode("overwrite").json(store.path(PRICE_MODEL_METRICS))
    store.set_inputs(PRICE_MODEL, inputs)
    return folds.select("fold", "n_val", "mae")


def read_price_model_metrics(store: TableStore) -> DataFrame:
    """The stored errors of the published price model, one row."""
    return store.spark.read.schema(METRICS_SCHEMA).json(store.path(PRICE_MODEL_METRICS))


def load_published_model(store: TableStore) -> PipelineModel:
    model, _ = load_price_model(store.spark, store.path(PRICE_MODEL))
    return model


def run_listing_segmentation(features: DataFrame, store: TableStore) -> DataFrame:
    """Cluster the model rows, label the segments by price and store the profiles document."""
    features = features.cache()
    try:
        clustered = segments.clustered_features(features)
        profiles = segments.labelled_profiles(segments.segment_profiles(clustered))
        write_profiles_document(profiles, store.path(SEGMENT_PROFILES))
    finally:
        features.unpersist()
    return read_profiles_document(store.spark, store.path(SEGMENT_PROFILES))
