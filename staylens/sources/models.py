"""The price model on shared storage: an MLlib pipeline plus its ordered feature list."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


def save_price_model(spark: SparkSession, model: PipelineModel, path: str, features: list[str]) -> None:
    """Save the pipeline under <path>/pipeline and the feature order as JSON under <path>/features."""
    model.write().overwrite().save(f"{path}/pipeline")
    doc = spark.createDataFrame([(json.dumps(list(features)),)], "value string")
    doc.coalesce(1).write.mode("overwrite").text(f"{path}/features")


def load_price_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """Load the pipeline and its feature order from storage alone; they must agree."""
    model = PipelineModel.load(f"{path}/pipeline")
    features = json.loads(spark.read.text(f"{path}/features").first()["value"])
    assembled = list(model.stages[0].getInputCols())
    if assembled != features:
        raise ValueError(f"stored feature order {features} does not match the model's {assembled}")
    return model, features
