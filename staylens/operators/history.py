"""How prices and supply change from one scrape of the market to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_currency
from staylens.operators.cleaning import CLEAN_CALENDAR_SQL, duck_currency
from staylens.operators.star import occupied_flag


def price_change_by_scrape(listings: DataFrame, snapshots: DataFrame, calendar_clean: DataFrame) -> DataFrame:
    """Per listing and two successive scrapes: the price change and its worth over the booked nights.

    Scrapes without a price above 0 are passed over. A day found in both tables counts
    once, with the price in listings. The calendar is folded per listing before the join.
    """
    current = listings.select(
        F.col("id").alias("listing_id"), F.col("last_scraped").alias("scrape"), parse_currency("price").alias("price"),
        F.lit(1).alias("rank"),
    )
    earlier = snapshots.select(
        "listing_id", F.col("scraped_on").alias("scrape"), parse_currency("price").alias("price"), F.lit(0).alias("rank")
    )
    scrapes = (
        current.unionByName(earlier)
        .filter(F.col("price") > 0)
        .groupBy("listing_id", "scrape")
        .agg(F.max(F.struct("rank", "price")).alias("row"))
        .select("listing_id", "scrape", F.col("row.price").alias("price"))
    )
    in_order = Window.partitionBy("listing_id").orderBy("scrape")
    changes = scrapes.select(
        "listing_id",
        F.lag("scrape").over(in_order).alias("previous_scrape"),
        "scrape",
        F.lag("price").over(in_order).alias("previous_price"),
        "price",
    ).filter(F.col("previous_price").isNotNull())
    booked = calendar_clean.groupBy("listing_id").agg(F.sum(occupied_flag()).alias("occupied_nights"))
    change = F.col("price") - F.col("previous_price")
    return changes.join(booked, "listing_id", "left").select(
        *changes.columns, change.alias("price_change"), "occupied_nights",
        (change * F.col("occupied_nights")).alias("revenue_change"),
    )


def observed_listings(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What each scrape saw of a listing: day, room type and price (NULL unless above 0), repeats kept.

    is_current tells rows of the listings table, which count before snapshots of the same day.
    """
    price = parse_currency("price")
    seen = F.when(price > 0, price).alias("price")
    current = listings.select(
        F.col("id").alias("listing_id"), F.col("last_scraped").alias("seen_on"), "room_type", seen, F.lit(True).alias("is_current")
    )
    earlier = snapshots.select("listing_id", F.col("scraped_on").alias("seen_on"), "room_type", seen, F.lit(False).alias("is_current"))
    return current.unionByName(earlier)


def one_observation_a_day(observed: DataFrame) -> DataFrame:
    """One row per listing and day; the order and number of deliveries make no difference."""
    row = F.max(F.struct("is_current", "room_type", "price")).alias("row")
    return observed.groupBy("listing_id", "seen_on").agg(row).select("listing_id", "seen_on", "row.*")


def listing_versions(observations: DataFrame) -> DataFrame:
    """Each listing's price and room type as dated versions, from one observation per listing and day.

    A version lasts over successive scrapes that saw the same. It is valid from its first
    day up to the first day of the next one; the latest has no end, even if the listing is gone.
    """
    in_order = Window.partitionBy("listing_id").orderBy("seen_on")
    seen = F.struct("room_type", "price")
    before = F.lag(seen).over(in_order)
    return (
        observations.withColumn("starts", F.when(before.eqNullSafe(seen), 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(in_order))
        .groupBy("listing_id", "version")
        .agg(
            F.min("seen_on").alias("valid_from"),
            F.max("seen_on").alias("last_seen"),
            # All rows of a version hold the same values.
            F.first("room_type").alias("room_type"),
            F.first("price").alias("price"),
        )
        .select(
            "listing_id",
            "valid_from",
            F.lead("valid_from").over(Window.partitionBy("listing_id").orderBy("version")).alias("valid_to"),
            "last_seen",
            "room_type",
            "price",
        )
    )


def supply_turnover(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Listings present, new, returned and gone per scrape month and room type, for every pair of both.

    A listing counts once per month and room type. The driver holds the distinct months
    only, one for each scrape on record.
    """
    month = F.substring("scraped_on", 1, 7).alias("scrape_month")
    current = listings.select(F.col("id").alias("listing_id"), F.col("last_scraped").alias("scraped_on"), "room_type")
    rows = current.unionByName(snapshots.select("listing_id", "scraped_on", "room_type"))
    present = rows.select("listing_id", "room_type", month).filter(F.col("scrape_month").isNotNull()).distinct()
    months = [r[0] for r in present.select("scrape_month").distinct().orderBy("scrape_month").collect()]
    calendar = F.array(*[F.lit(m) for m in months]).cast("array<string>")

    in_order = Window.partitionBy("listing_id", "room_type").orderBy("month_no")
    seen = (
        present.withColumn("month_no", F.array_position(calendar, F.col("scrape_month")))
        .withColumn("before", F.lag("month_no").over(in_order))
        .withColumn("after", F.lead("month_no").over(in_order))
    )
    one, none = F.lit(1), F.lit(0)
    here = F.struct(
        F.col("month_no").alias("month_no"),
        one.alias("listings"),
        F.when(F.col("before").isNull(), one).otherwise(none).alias("new_listings"),
        F.when(F.col("before") < F.col("month_no") - 1, one).otherwise(none).alias("returned_listings"),
        none.alias("gone_listings"),
    )
    next_month = F.col("month_no") + 1
    left = (next_month <= len(months)) & (F.col("after").isNull() | (F.col("after") > next_month))
    gone = F.when(
        left,
        F.struct(next_month.alias("month_no"), none.alias("listings"), none.alias("new_listings"),
                 none.alias("returned_listings"), one.alias("gone_listings")),
    )
    counts = ("listings", "new_listings", "returned_listings", "gone_listings")
    moves = (
        seen.select("room_type", F.explode(F.array_compact(F.array(here, gone))).alias("m"))
        .groupBy("room_type", F.element_at(calendar, F.col("m.month_no").cast("int")).alias("scrape_month"))
        .agg(*[F.sum(f"m.{c}").alias(c) for c in counts])
    )
    # Months in which a room type neither has nor loses a listing still get a row of zeros.
    grid = moves.select("room_type").distinct().select("room_type", F.explode(calendar).alias("scrape_month"))
    return (
        grid.alias("g")
        .join(moves.alias("m"), F.col("g.room_type").eqNullSafe(F.col("m.room_type"))
              & (F.col("g.scrape_month") == F.col("m.scrape_month")), "left")
        .select("g.scrape_month", "g.room_type", *[F.coalesce(f"m.{c}", F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
# ---------------------------------------------------------------------------

PRICE_CHANGE_BY_SCRAPE_SQL = f"""
WITH scrapes AS (
  SELECT * FROM (
    SELECT id AS listing_id, last_scraped AS scrape, {duck_currency('price')} AS price, 1 AS rank FROM listings
    UNION ALL SELECT listing_id, scraped_on, {duck_currency('price')}, 0 FROM listing_snapshots)
  WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY listing_id, scrape ORDER BY rank DESC, price DESC) = 1),
changes AS (
  SELECT listing_id, lag(scrape) OVER w AS previous_scrape, scrape, lag(price) OVER w AS previous_price, price
  FROM scrapes WINDOW w AS (PARTITION BY listing_id ORDER BY scrape)),
booked AS (
  SELECT listing_id, count(*) FILTER (available = 0) AS occupied_nights FROM ({CLEAN_CALENDAR_SQL}) GROUP BY listing_id)
SELECT c.*, price - previous_price AS price_change, occupied_nights,
       (price - previous_price) * occupied_nights AS revenue_change
FROM changes c LEFT JOIN booked USING (listing_id) WHERE previous_price IS NOT NULL
"""

SUPPLY_TURNOVER_SQL = """
WITH present AS (
  SELECT DISTINCT listing_id, room_type, substr(scraped_on, 1, 7) AS month FROM (
    SELECT id AS listing_id, room_type, last_scraped AS scraped_on FROM listings
    UNION ALL SELECT listing_id, room_type, scraped_on FROM listing_snapshots)),
months AS (SELECT month, row_number() OVER (ORDER BY month) AS n FROM (SELECT DISTINCT month FROM present)),
pairs AS (SELECT listing_id, room_type, min(n) AS first_n FROM present JOIN months USING (month) GROUP BY ALL),
grid AS (
  SELECT p.*, m.month, m.n, h.month IS NOT NULL AS here, b.month IS NOT NULL AS before
  FROM pairs p CROSS JOIN months m
  LEFT JOIN months pm ON pm.n = m.n - 1
  LEFT JOIN present h ON h.listing_id = p.listing_id AND h.room_type = p.room_type AND h.month = m.month
  LEFT JOIN present b ON b.listing_id = p.listing_id AND b.room_type = p.room_type AND b.month = pm.month)
SELECT month AS scrape_month, room_type, count(*) FILTER (here) AS listings,
       count(*) FILTER (here AND n = first_n) AS new_listings,
       count(*) FILTER (here AND NOT before AND n > first_n) AS returned_listings,
       count(*) FILTER (NOT here AND before) AS gone_listings
FROM grid GROUP BY ALL
"""

LISTING_HISTORY_SQL = f"""
WITH scrapes AS (
  SELECT * REPLACE (CASE WHEN price > 0 THEN price END AS price) FROM (
    SELECT id AS listing_id, last_scraped AS day, room_type, {duck_currency('price')} AS price, 1 AS rank FROM listings
    UNION ALL SELECT listing_id, scraped_on, room_type, {duck_currency('price')}, 0 FROM listing_snapshots)
  QUALIFY row_number() OVER (PARTITION BY listing_id, day ORDER BY rank DESC) = 1),
starts AS (
  SELECT *, lag(day) OVER w IS NULL OR room_type IS DISTINCT FROM lag(room_type) OVER w
         OR price IS DISTINCT FROM lag(price) OVER w AS starts
  FROM scrapes WINDOW w AS (PARTITION BY listing_id ORDER BY day)),
versions AS (
  SELECT listing_id, day AS valid_from, lead(day) OVER (PARTITION BY listing_id ORDER BY day) AS valid_to, room_type, price
  FROM starts WHERE starts)
SELECT v.listing_id, valid_from, valid_to, max(s.day) AS last_seen, v.room_type, v.price
FROM versions v JOIN scrapes s ON s.listing_id = v.listing_id AND s.day >= valid_from AND (valid_to IS NULL OR s.day < valid_to)
GROUP BY ALL
"""
