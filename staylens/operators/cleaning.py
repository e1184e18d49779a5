"""Cleaning of raw listings and calendar rows.

clean_listings parses price, host_since and the host rates, fills missing bed
counts with exact medians taken over all raw rows, then keeps listings inside
the city box with a positive price. clean_calendar types the key, night and
availability and drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import (
    availability_flag,
    parse_currency,
    parse_percent,
    parse_ymd_date,
    required_key,
)

# City bounding box, inclusive: latitude 52..53, longitude 4.5..5.5.
CITY_BOX = {"lat_min": 52.0, "lat_max": 53.0, "lon_min": 4.5, "lon_max": 5.5}

# Bedrooms fill when the column holds no value at all.
BEDROOMS_FALLBACK = 1.0

RATE_COLUMNS = ("host_response_rate", "host_acceptance_rate")


def _number(c: str):
    """A double column with NaN read as missing, as the source files mean it."""
    col = F.col(c).cast("double")
    return F.when(~F.isnan(col), col)


def bed_medians(listings: DataFrame) -> DataFrame:
    """One row: exact medians of bedrooms and beds over all rows (bedrooms falls back to 1.0).

    Spark's median is exact and interpolates between the two middle values. Its
    partial aggregate keeps one counter per distinct value, which stays small for
    bed counts however many rows there are.
    """
    return listings.agg(
        F.coalesce(F.median(_number("bedrooms")), F.lit(BEDROOMS_FALLBACK)).alias("bedrooms_fill"),
        F.median(_number("beds")).alias("beds_fill"),
    )


def approx_bed_medians(listings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: approximate medians of bedrooms and beds (Greenwald-Khanna sketch).

    Relative rank error is 1/accuracy; memory is bounded regardless of the
    number of distinct values.
    """
    return listings.agg(
        F.percentile_approx(_number("bedrooms"), 0.5, accuracy).alias("bedrooms_median"),
        F.percentile_approx(_number("beds"), 0.5, accuracy).alias("beds_median"),
    )


def within_city_box(lat: str = "latitude", lon: str = "longitude", box: dict | None = None):
    b = box or CITY_BOX
    return F.col(lat).between(b["lat_min"], b["lat_max"]) & F.col(lon).between(b["lon_min"], b["lon_max"])


def clean_listings(
    listings: DataFrame,
    bedrooms_fill: float | None = None,
    beds_fill: float | None = None,
    fills_known: bool = False,
) -> DataFrame:
    """Cleaned listings: every input column kept, parsed where needed, box and price filtered.

    The bed fills are exact medians over all input rows, before any filter. They
    are computed with one aggregate job unless passed in with fills_known=True.
    """
    if not fills_known:
        row = bed_medians(listings).first()
        bedrooms_fill, beds_fill = row["bedrooms_fill"], row["beds_fill"]
    changes = {
        "price": parse_currency("price"),
        "host_since": parse_ymd_date("host_since"),
        "bedrooms": F.coalesce(_number("bedrooms"), F.lit(bedrooms_fill).cast("double")),
        "beds": F.coalesce(_number("beds"), F.lit(beds_fill).cast("double")),
    }
    for rate in RATE_COLUMNS:
        if rate in listings.columns:
            changes[rate] = parse_percent(rate)
    cleaned = listings.withColumns(changes)
    return cleaned.filter(within_city_box() & (F.col("price") > 0))


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Typed calendar rows: bigint key (a bad key fails the job), date, 0/1 availability."""
    return calendar.withColumns(
        {
            "listing_id": required_key("listing_id", "listing_id"),
            "date": parse_ymd_date("date"),
            "available": availability_flag("available"),
        }
    )


def parsed_prices(listings: DataFrame) -> DataFrame:
    """id, the raw price text and its parsed value, for every raw row."""
    return listings.select("id", F.col("price").alias("price_text"), parse_currency("price").alias("price"))


def parsed_rates(listings: DataFrame) -> DataFrame:
    """id and both host rates as fractions, for every raw row."""
    return listings.select(
        "id",
        *[
            (parse_percent(c) if c in listings.columns else F.lit(None).cast("double")).alias(c)
            for c in RATE_COLUMNS
        ],
    )


def parsed_host_since(listings: DataFrame) -> DataFrame:
    """id, the raw host_since text and its parsed date, for every raw row."""
    return listings.select(
        "id", F.col("host_since").alias("host_since_text"), parse_ymd_date("host_since").alias("host_since")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
# ---------------------------------------------------------------------------


def duck_plain_number(expr: str) -> str:
    """DuckDB text of parse_plain_number applied to the SQL expression expr."""
    stripped = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    value = (
        f"CASE WHEN regexp_full_match({stripped}, "
        f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({stripped} AS DOUBLE) END"
    )
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def duck_currency(expr: str) -> str:
    return duck_plain_number(f"replace(replace({expr}, '$', ''), ',', '')")


def duck_percent(expr: str) -> str:
    inner = f"replace({expr}, '%', '')"
    return f"({duck_plain_number(inner)} / 100.0)"


def duck_ymd_date(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"
    )


BED_MEDIANS_SQL = """
SELECT coalesce(median(bedrooms), 1.0) AS bedrooms_fill, median(beds) AS beds_fill FROM listings
"""

CLEAN_LISTINGS_SQL = f"""
SELECT l.* REPLACE (
    {duck_currency('l.price')} AS price,
    {duck_ymd_date('l.host_since')} AS host_since,
    {duck_percent('l.host_response_rate')} AS host_response_rate,
    {duck_percent('l.host_acceptance_rate')} AS host_acceptance_rate,
    coalesce(l.bedrooms, f.bedrooms_fill) AS bedrooms,
    coalesce(l.beds, f.beds_fill) AS beds)
FROM listings l, ({BED_MEDIANS_SQL}) f
WHERE l.latitude BETWEEN 52.0 AND 53.0 AND l.longitude BETWEEN 4.5 AND 5.5
  AND {duck_currency('l.price')} > 0
"""

CLEAN_CALENDAR_SQL = f"""
SELECT CAST(listing_id AS BIGINT) AS listing_id,
       {duck_ymd_date('date')} AS date,
       CAST(CASE WHEN available = 't' THEN 1 ELSE 0 END AS TINYINT) AS available,
       price, adjusted_price, minimum_nights, maximum_nights, scraped_at
FROM listing_calendar
"""

PARSED_PRICES_SQL = f"SELECT id, price AS price_text, {duck_currency('price')} AS price FROM listings"

PARSED_RATES_SQL = f"""
SELECT id, {duck_percent('host_response_rate')} AS host_response_rate,
       {duck_percent('host_acceptance_rate')} AS host_acceptance_rate
FROM listings
"""

PARSED_HOST_SINCE_SQL = (
    f"SELECT id, host_since AS host_since_text, {duck_ymd_date('host_since')} AS host_since FROM listings"
)
