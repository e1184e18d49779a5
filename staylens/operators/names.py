"""Neighbourhood names brought into the lookup's spelling."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_key(name: str) -> str:
    """Equal for names that differ only in case, outer white space or composed and decomposed accents."""
    lower = unicodedata.normalize("NFC", name).lower()
    return unicodedata.normalize("NFC", lower).strip()


def _keys(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else name_key(n) for n in names.to_pylist()], pa.string())


def repaired_names(listings: DataFrame, neighbourhoods: DataFrame, column: str = "neighbourhood_cleansed") -> DataFrame:
    """Each listing as a struct, its neighbourhood spelled as in the lookup, and whether the lookup has it.

    A name that the lookup has character for character stays. Otherwise the first matching
    name in code point order is taken; without one the landed name stays and matched is
    false. Only the different names are compared, not every listing.
    """
    key = F.arrow_udf(_keys, "string")
    known = neighbourhoods.select(F.col("neighbourhood").alias("known")).filter("known is not null").distinct()
    spelled = known.groupBy(key("known").alias("key")).agg(F.min("known").alias("first"), F.collect_set("known").alias("all"))
    landed = listings.select(F.col(column).alias("landed")).distinct().withColumn("key", key("landed"))
    repairs = landed.join(spelled, "key").select(
        "landed", F.when(F.array_contains("all", F.col("landed")), F.col("landed")).otherwise(F.col("first")).alias("repaired")
    )
    own = listings.select(F.struct("*").alias("listing"))
    return own.join(repairs, F.col(f"listing.{column}") == F.col("landed"), "left").select(
        "listing",
        F.coalesce("repaired", f"listing.{column}").alias("neighbourhood"),
        F.col("repaired").isNotNull().alias("matched"),
    )


def with_repaired_names(repaired: DataFrame, column: str = "neighbourhood_cleansed") -> DataFrame:
    """The listings in their own columns, with the repaired name in place of the landed one."""
    own = repaired.schema["listing"].dataType.names
    return repaired.select(*(F.col("neighbourhood").alias(c) if c == column else F.col(f"listing.`{c}`") for c in own))
