"""Raw input tables with declared schemas.

Known columns are cast to their declared types by name; any other column
passes through unchanged, so new scrape fields never break a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "tinyint": ByteType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def schema_of(ddl: str) -> StructType:
    """StructType from 'name type, name type, ...' with simple types (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

LISTINGS_SCHEMA = schema_of(
    "id bigint, last_scraped string, name string, description string, host_id bigint, "
    "host_name string, host_since string, host_location string, host_response_time string, "
    "host_response_rate string, host_acceptance_rate string, host_is_superhost string, "
    "host_listings_count bigint, neighbourhood_cleansed string, latitude double, longitude double, "
    "property_type string, room_type string, accommodates bigint, bedrooms double, beds double, "
    "amenities string, price string, minimum_nights bigint, maximum_nights bigint, "
    "number_of_reviews bigint, review_scores_rating double, license string"
)

CALENDAR_SCHEMA = schema_of(
    "listing_id bigint, date string, available string, price string, adjusted_price string, "
    "minimum_nights bigint, maximum_nights bigint, scraped_at timestamp"
)

NEIGHBOURHOODS_SCHEMA = schema_of("neighbourhood string, neighbourhood_group string")

SCORING_REQUESTS_SCHEMA = schema_of(
    "request_id bigint, requested_at timestamp, latitude double, longitude double, "
    "accommodates double, bedrooms double, beds double, channel string"
)

LISTING_SNAPSHOTS_SCHEMA = schema_of("listing_id bigint, scraped_on string, room_type string, price string")

# Columns the cleaning jobs may do without; every other declared column is required.
OPTIONAL_COLUMNS = {"host_response_rate", "host_acceptance_rate"}


def conform(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Cast declared columns by name, pass the others through, keep the input order."""
    present = set(df.columns)
    missing = [f.name for f in declared.fields if f.name not in present and f.name not in OPTIONAL_COLUMNS]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    types = {f.name: f.dataType for f in declared.fields}
    cols = []
    for field in df.schema.fields:
        target = types.get(field.name)
        if target is None or field.dataType == target:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(target).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, declared: StructType, table: str) -> DataFrame:
    return conform(spark.read.parquet(path), declared, table)


class RawTables:
    """The landed tables of one dataset folder: <source_dir>/<table>.parquet."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.source_dir}/{table}.parquet"

    def listings(self) -> DataFrame:
        return read_table(self.spark, self.path("listings"), LISTINGS_SCHEMA, "listings")

    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.path("listing_calendar"), CALENDAR_SCHEMA, "listing_calendar")

    def neighbourhoods(self) -> DataFrame:
        return read_table(self.spark, self.path("neighbourhoods"), NEIGHBOURHOODS_SCHEMA, "neighbourhoods")

    def scoring_requests(self) -> DataFrame:
        return read_table(self.spark, self.path("scoring_requests"), SCORING_REQUESTS_SCHEMA, "scoring_requests")

    def listing_snapshots(self) -> DataFrame:
        return read_table(self.spark, self.path("listing_snapshots"), LISTING_SNAPSHOTS_SCHEMA, "listing_snapshots")
