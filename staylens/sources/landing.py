"""Landed CSV files read into typed tables.

Files carry a header row; fields may be quoted with '"' (inner quotes doubled)
and span lines. Columns bind by header name, never by position: every column
is first read as text under its header name, missing-value tokens become
NULL, then declared columns are cast to their types. Undeclared columns pass
through as text.

A gzip or multi-line CSV file cannot be split, so each file is read by one
task; land big tables as many files (or convert them once to Parquet).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType, StringType, StructField, StructType, TimestampType

# Text read as missing, the customary CSV NA tokens.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
PLAIN_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _known(text: Column) -> Column:
    return F.when(text.isin(list(MISSING_TOKENS)), F.lit(None)).otherwise(text)


def _typed(text: Column, data_type: DataType, timestamp_format: str) -> Column:
    """The text as a value of data_type; text that is none fails the read, rather than turning NULL.

    Only text without a value is looked at again, to tell a missing-value token from a bad one.
    """
    if isinstance(data_type, StringType):
        return _known(text)
    if isinstance(data_type, FractionalType):
        # Some tokens would also pass as a number that is not one.
        text = _known(text)
    bad = F.raise_error(F.concat(F.lit(f"not a {data_type.simpleString()} value: "), text))
    return F.coalesce(_parsed(text, data_type, timestamp_format), F.when(_known(text).isNotNull(), bad).cast(data_type))


def _parsed(text: Column, data_type: DataType, timestamp_format: str) -> Column:
    if isinstance(data_type, IntegralType):
        # Tables that passed through a float column hold whole numbers as '2.0'.
        return F.coalesce(text.try_cast(data_type), F.regexp_replace(text, r"\.0*$", "").try_cast(data_type))
    if isinstance(data_type, TimestampType):
        value = F.try_to_timestamp(text, F.lit(timestamp_format))
        if timestamp_format == TIMESTAMP_TEXT:
            # Spark's own cast needs no formatter, but takes other layouts too.
            value = F.coalesce(F.when(text.rlike(PLAIN_TIMESTAMP), text.try_cast(data_type)), value)
        return value
    if isinstance(data_type, DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text.try_cast(data_type)


def read_landed_csv(
    spark: SparkSession,
    paths: str | list[str],
    declared: StructType,
    timestamp_format: str = TIMESTAMP_TEXT,
) -> DataFrame:
    """Rows of every CSV file under paths, typed by the declared schema and bound by header name.

    The files of one call share one column order; a file whose header differs fails the
    read. Read files of another layout in a call of their own and union them by name.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )
    header = StructType([StructField(name, StringType()) for name in reader.csv(paths).columns])
    text = reader.schema(header).option("enforceSchema", False).csv(paths)
    missing = [f.name for f in declared.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"landed files lack columns: {', '.join(missing)}")
    declared_names = {f.name for f in declared.fields}

    cols = [_typed(F.col(f"`{f.name}`"), f.dataType, timestamp_format).alias(f.name) for f in declared.fields]
    cols += [_known(F.col(f"`{c}`")).alias(c) for c in text.columns if c not in declared_names]
    return text.select(*cols)
