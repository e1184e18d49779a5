"""Data-quality views of the landed tables, for sizing what the cleaning and star steps hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_currency, parse_ymd_date
from staylens.operators.cleaning import duck_currency, duck_ymd_date, within_city_box
from staylens.operators.pricing import VALIDATE_SCORING_ROWS_SQL, request_is_valid

CALENDAR_NIGHTS = 365


def _with_broken_rules(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows with the names of the rules they break; an unknown outcome counts as broken."""
    broken = [F.when(~F.coalesce(passes, F.lit(False)), F.lit(rule)) for rule, passes in rules.items()]
    return rows.withColumn("broken_rules", F.array_compact(F.array(*broken)))


def checked_listings(listings: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Landed listings with the rules they break: price, location, host date, neighbourhood name."""
    names = neighbourhoods.select(F.col("neighbourhood").alias("_known_name")).distinct()
    rules = {
        "price_unusable": parse_currency("price") > 0,
        "outside_city": within_city_box(),
        "host_since_unreadable": F.col("host_since").isNull() | parse_ymd_date("host_since").isNotNull(),
        "neighbourhood_unknown": F.col("_known_name").isNotNull(),
    }
    matched = listings.join(names, F.col("neighbourhood_cleansed") == F.col("_known_name"), "left")
    return _with_broken_rules(matched, rules).drop("_known_name")


def checked_calendar(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Landed nights with the rules they break: date, availability, listing known."""
    ids = listings.select(F.col("id").alias("_known_id")).distinct()
    rules = {
        "date_unreadable": parse_ymd_date("date").isNotNull(),
        "availability_unknown": F.col("available").isin("t", "f"),
        "listing_unknown": F.col("_known_id").isNotNull(),
    }
    matched = calendar.join(ids, F.col("listing_id") == F.col("_known_id"), "left")
    return _with_broken_rules(matched, rules).drop("_known_id")


def checked_requests(requests: DataFrame) -> DataFrame:
    """Landed price requests with the rule they break: the input limits."""
    return _with_broken_rules(requests, {"limits_broken": request_is_valid()})


# The rules of each landed table, all of which a report lists even if no row breaks them.
LANDED_RULES = {
    "listings": ("price_unusable", "outside_city", "host_since_unreadable", "neighbourhood_unknown"),
    "listing_calendar": ("date_unreadable", "availability_unknown", "listing_unknown"),
    "scoring_requests": ("limits_broken",),
}


def calendar_coverage(calendar_clean: DataFrame, listings_dim: DataFrame, nights: int = CALENDAR_NIGHTS) -> DataFrame:
    """Per listing id of either table: calendar rows, distinct valid nights, their span and coverage.

    in_listings is false for calendar ids the listing dimension lacks (their
    nights never reach the fact); listings without a calendar show 0 rows.
    The distinct-night count is a two-phase aggregate on (listing, night), so a
    listing with very many repeated nights is folded map-side.
    """
    per_listing = calendar_clean.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("calendar_rows"),
        F.count_distinct("date").alias("distinct_nights"),
        F.min("date").alias("first_night"),
        F.max("date").alias("last_night"),
    )
    known = listings_dim.select("listing_id").distinct().withColumn("known", F.lit(True))
    joined = per_listing.join(known, "listing_id", "full")
    return joined.select(
        "listing_id",
        F.coalesce(F.col("known"), F.lit(False)).alias("in_listings"),
        F.coalesce(F.col("calendar_rows"), F.lit(0)).cast("bigint").alias("calendar_rows"),
        F.coalesce(F.col("distinct_nights"), F.lit(0)).cast("bigint").alias("distinct_nights"),
        "first_night",
        "last_night",
        (F.coalesce(F.col("distinct_nights"), F.lit(0)) / F.lit(float(nights))).alias("coverage"),
    )


def rescraped_listings(listings: DataFrame) -> DataFrame:
    """Listing ids scraped on more than one day, with how many prices they carried.

    Each scrape stays a separate row of the listing dimension, so such ids
    multiply their calendar nights in the fact.
    """
    return (
        listings.select("id", "last_scraped", parse_currency("price").alias("price"))
        .groupBy("id")
        .agg(
            F.count_distinct("last_scraped").alias("scrapes"),
            F.count_distinct("price").alias("distinct_prices"),
            F.min("last_scraped").alias("first_scraped"),
            F.max("last_scraped").alias("last_scraped"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("scrapes") > 1)
        .withColumnRenamed("id", "listing_id")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables and the star schema's, used to test the operators above.
# ---------------------------------------------------------------------------

CALENDAR_COVERAGE_SQL = """
WITH per_listing AS (
  SELECT listing_id, count(*) AS calendar_rows, count(DISTINCT date) AS distinct_nights,
         min(date) AS first_night, max(date) AS last_night
  FROM calendar_clean GROUP BY listing_id),
known AS (SELECT DISTINCT listing_id FROM dim_listings)
SELECT coalesce(p.listing_id, k.listing_id) AS listing_id, k.listing_id IS NOT NULL AS in_listings,
       CAST(coalesce(p.calendar_rows, 0) AS BIGINT) AS calendar_rows,
       CAST(coalesce(p.distinct_nights, 0) AS BIGINT) AS distinct_nights,
       p.first_night, p.last_night, coalesce(p.distinct_nights, 0) / 365.0 AS coverage
FROM per_listing p FULL OUTER JOIN known k ON p.listing_id = k.listing_id
"""


def _rescraped_sql() -> str:
    from staylens.operators.cleaning import duck_currency

    return f"""
SELECT id AS listing_id, CAST(count(DISTINCT last_scraped) AS BIGINT) AS scrapes,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices,
       min(last_scraped) AS first_scraped, max(last_scraped) AS last_scraped,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT id, last_scraped, {duck_currency('price')} AS price FROM listings)
GROUP BY id HAVING count(DISTINCT last_scraped) > 1
"""


RESCRAPED_LISTINGS_SQL = _rescraped_sql()



def host_portfolio(enriched: DataFrame) -> DataFrame:
    """Per host: listings, neighbourhoods, mean price, revenue, and share of all listings.

    A listing landed n times has n rows, each with n times its revenue; it is folded
    to one row with its own revenue first.

    The grouping is partially aggregated map-side, so a professional host with
    a large share of the listings is folded before the shuffle. The total used
    for the share is one scalar aggregate, not a window over all hosts.
    """
    hosted = (
        enriched.filter(F.col("host_id").isNotNull())
        .groupBy("host_id", "listing_id")
        .agg(
            F.min("neighbourhood").alias("neighbourhood"),
            F.avg("listing_price").alias("listing_price"),
            (F.avg("estimated_revenue") / F.count(F.lit(1))).alias("estimated_revenue"),
        )
    )
    total = hosted.count()
    per_host = hosted.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("neighbourhood").alias("neighbourhoods"),
        F.avg("listing_price").alias("avg_price"),
        F.sum("estimated_revenue").alias("estimated_revenue"),
    )
    return per_host.select(
        "host_id",
        "listings",
        "neighbourhoods",
        "avg_price",
        "estimated_revenue",
        (F.col("listings") / F.lit(float(total or 1))).alias("listing_share"),
    ).orderBy(F.desc("listings"), F.asc("host_id"))


HOST_PORTFOLIO_SQL = """
WITH hosted AS (
  SELECT host_id, listing_id, min(neighbourhood) AS neighbourhood, avg(listing_price) AS listing_price,
         avg(estimated_revenue) / count(*) AS estimated_revenue
  FROM enriched_listings WHERE host_id IS NOT NULL GROUP BY host_id, listing_id)
SELECT host_id, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT neighbourhood) AS BIGINT) AS neighbourhoods,
       avg(listing_price) AS avg_price, sum(estimated_revenue) AS estimated_revenue,
       count(*) / (SELECT count(*) FROM hosted) AS listing_share
FROM hosted GROUP BY host_id ORDER BY listings DESC, host_id ASC
"""


def _rule_sql(table: str, rule: str, passes: str) -> str:
    failed = f"count(*) FILTER (NOT coalesce({passes}, false))"
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS rows_checked, {failed} AS rows_failed"


DATA_QUALITY_REPORT_SQL = "\nUNION ALL ".join(
    [
        _rule_sql("listings", rule, passes) + " FROM listings"
        for rule, passes in (
            ("price_unusable", f"{duck_currency('price')} > 0"),
            ("outside_city", "latitude BETWEEN 52.0 AND 53.0 AND longitude BETWEEN 4.5 AND 5.5"),
            ("host_since_unreadable", f"host_since IS NULL OR {duck_ymd_date('host_since')} IS NOT NULL"),
            ("neighbourhood_unknown", "neighbourhood_cleansed IN (SELECT neighbourhood FROM neighbourhoods)"),
        )
    ]
    + [
        _rule_sql("listing_calendar", rule, passes) + " FROM listing_calendar"
        for rule, passes in (
            ("date_unreadable", f"{duck_ymd_date('date')} IS NOT NULL"),
            ("availability_unknown", "available IN ('t', 'f')"),
            ("listing_unknown", "listing_id IN (SELECT id FROM listings)"),
        )
    ]
    + [_rule_sql("scoring_requests", "limits_broken", "is_valid") + f" FROM ({VALIDATE_SCORING_ROWS_SQL})"]
)
