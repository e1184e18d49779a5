"""Segment profiles stored as one JSON document keyed by segment label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructField, StructType

PROFILE_SCHEMA = StructType(
    [
        StructField("count", LongType()),
        StructField("mean_price", DoubleType()),
        StructField("mean_accommodates", DoubleType()),
        StructField("mean_occupancy_rate", DoubleType()),
        StructField("mean_estimated_revenue", DoubleType()),
    ]
)


def write_profiles_document(profiles: DataFrame, path: str) -> None:
    """Write {label: {count, mean_price, ...}} as a single JSON text file, replacing any earlier one.

    The document holds one entry per segment (k of them), so collecting the
    entries into one map is bounded by k, not by the data.
    """
    entry = F.struct(F.col("label"), F.struct(*[F.col(f.name) for f in PROFILE_SCHEMA.fields]))
    doc = profiles.agg(F.to_json(F.map_from_entries(F.collect_list(entry))).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def read_profiles_document(spark: SparkSession, path: str) -> DataFrame:
    """Rows (label, count, means...) from a profiles document."""
    parsed = spark.read.text(path).select(
        F.from_json("value", MapType(StringType(), PROFILE_SCHEMA)).alias("doc")
    )
    return parsed.select(F.explode("doc").alias("label", "p")).select(
        "label", *[F.col(f"p.{f.name}").alias(f.name) for f in PROFILE_SCHEMA.fields]
    )
