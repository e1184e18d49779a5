"""Market figures over the enriched listing dimension and the calendar fact."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.rounding import round_half_up

PRICE_CAP = 800.0
MAP_PRICE_LIMIT = 1000.0


def mean_percent_of_rates(rate: str = "occupancy_rate"):
    """Mean of rates as a percent with 2 places, averaged on whole basis points.

    Each rate is turned into the integer round(rate * 10^4) first, so the mean
    is a ratio of two exact integers and the final rounding cannot flip on
    summation order.
    """
    basis_points = F.sum(F.round(F.col(rate) * F.lit(10_000.0)).cast("bigint"))
    return F.round(F.try_divide(basis_points, F.count(F.col(rate)))) / F.lit(100.0)


def market_kpis(enriched: DataFrame) -> DataFrame:
    """One row: total listings, average price, occupancy percent and revenue."""
    return enriched.agg(
        F.count(F.lit(1)).alias("total_listings"),
        round_half_up(F.avg("listing_price"), 2).alias("avg_price"),
        mean_percent_of_rates().alias("avg_occupancy"),
        round_half_up(F.avg("estimated_revenue"), 2).alias("avg_revenue"),
    )


def distinct_hosts(enriched: DataFrame) -> DataFrame:
    """One row: exact number of distinct non-NULL host ids."""
    return enriched.agg(F.count_distinct("host_id").alias("unique_hosts"))


def approx_distinct_hosts(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct host count (relative sd rsd)."""
    return enriched.agg(F.approx_count_distinct("host_id", rsd).alias("unique_hosts"))


OVERVIEW_COLUMNS = ("total_listings", "unique_hosts", "avg_price", "avg_occupancy", "avg_revenue")


def _headline_figures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_listings"),
        F.count_distinct("host_id").alias("unique_hosts"),
        round_half_up(F.avg("listing_price"), 2).alias("avg_price"),
        mean_percent_of_rates().alias("avg_occupancy"),
        round_half_up(F.avg("estimated_revenue"), 2).alias("avg_revenue"),
    ]


def market_overview(enriched: DataFrame) -> DataFrame:
    """The dashboard headline row: market_kpis plus the distinct host count, in one pass."""
    return enriched.agg(*_headline_figures())


def market_drilldown(enriched: DataFrame) -> DataFrame:
    """The headline figures of the market, each neighbourhood, each room type and each pair of them.

    level names the grouping set, so a listing without a neighbourhood cannot be taken
    for a total. The market has its row even without any listing.
    """
    place, room = F.col("neighbourhood"), F.col("room_type")
    level = (
        F.when(F.grouping_id() == 2, "room_type")
        .when(F.grouping_id() == 1, "neighbourhood")
        .otherwise("neighbourhood_room_type")
    )
    groups = enriched.groupingSets([[place], [room], [place, room]], place, room).agg(
        level.alias("level"), *_headline_figures()
    )
    market = market_overview(enriched).withColumn("level", F.lit("market"))
    columns = ("level", "neighbourhood", "room_type", *OVERVIEW_COLUMNS)
    return market.unionByName(groups, allowMissingColumns=True).select(*columns)


def neighbourhood_ranking(enriched: DataFrame) -> DataFrame:
    """Neighbourhoods by rounded average price, descending (ties by name); no limit."""
    return (
        enriched.groupBy("neighbourhood")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            round_half_up(F.avg("listing_price"), 2).alias("avg_price"),
            mean_percent_of_rates().alias("average_occupancy_rate"),
            round_half_up(F.avg("estimated_revenue"), 2).alias("average_annual_revenue"),
        )
        .orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_last("neighbourhood"))
    )


def daily_avg_price(daily_totals: DataFrame) -> DataFrame:
    """Seasonality series from daily_calendar_totals: mean fact price per night."""
    return daily_totals.select(
        "date", (F.col("price_total") / F.col("nights")).alias("avg_price")
    ).orderBy(F.asc_nulls_last("date"))


def daily_avg_price_from_fact(fact: DataFrame) -> DataFrame:
    """Seasonality series straight from a stored calendar fact."""
    return fact.groupBy("date").agg(F.avg("price").alias("avg_price")).orderBy(F.asc_nulls_last("date"))


def daily_occupancy(daily_totals: DataFrame) -> DataFrame:
    """Per night: fact nights, occupied nights and their ratio."""
    return daily_totals.select(
        "date",
        F.col("nights").cast("bigint").alias("nights"),
        F.col("occupied_nights").cast("bigint").alias("occupied_nights"),
        (F.col("occupied_nights") / F.col("nights")).alias("occupancy"),
    ).orderBy(F.asc_nulls_last("date"))


def price_cap(enriched: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Price, room type and neighbourhood of listings priced strictly below the cap."""
    return enriched.filter(F.col("listing_price") < F.lit(cap)).select(
        F.col("listing_price").alias("price"), "room_type", "neighbourhood"
    )


def map_points(enriched: DataFrame, low: float = 50.0, high: float = 400.0) -> DataFrame:
    """Coordinates of listings priced below 1000 and inside the inclusive band [low, high]."""
    price = F.col("listing_price")
    return enriched.filter((price < F.lit(MAP_PRICE_LIMIT)) & price.between(low, high)).select(
        "latitude", "longitude", price.alias("price"), "room_type"
    )


def density_tiles(points: DataFrame, lowest: int = 10, highest: int = 16) -> DataFrame:
    """Number and mean price of map points in each web map tile, for every zoom level from lowest to highest.

    Points are counted once, in the tiles of the highest level; a tile of a lower level
    holds those whose numbers it has after dropping the last binary digits.
    """
    latitude = F.radians("latitude")
    north = 1 - F.log(F.tan(latitude) + 1 / F.cos(latitude)) / F.lit(math.pi)
    finest = points.groupBy(
        F.floor(2**highest * (F.col("longitude") + 180) / 360).cast("int").alias("x"),
        F.floor(2**highest * north / 2).cast("int").alias("y"),
    ).agg(F.count(F.lit(1)).alias("listings"), F.sum("price").alias("price"))
    levels = F.explode(F.sequence(F.lit(lowest), F.lit(highest))).alias("zoom")
    dropped = f"{highest} - zoom"
    return (
        finest.select("*", levels)
        .groupBy("zoom", F.expr(f"shiftright(x, {dropped})").alias("tile_x"), F.expr(f"shiftright(y, {dropped})").alias("tile_y"))
        .agg(F.sum("listings").alias("listings"), (F.sum("price") / F.sum("listings")).alias("avg_price"))
    )


def neighbourhood_coverage(enriched: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Listings per lookup name, plus every listing name the lookup lacks (exact match)."""
    counts = enriched.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("listing_count"))
    lookup = neighbourhoods.select(F.col("neighbourhood").alias("lookup_name")).distinct()
    joined = lookup.join(counts, lookup["lookup_name"] == counts["neighbourhood"], "full")
    return joined.select(
        F.coalesce(F.col("lookup_name"), F.col("neighbourhood")).alias("neighbourhood"),
        F.col("lookup_name").isNotNull().alias("in_lookup"),
        F.coalesce(F.col("listing_count"), F.lit(0)).cast("bigint").alias("listing_count"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables and the star schema's, used to test the operators above.
# ---------------------------------------------------------------------------

_MEAN_PERCENT_SQL = (
    "round(CAST(sum(CAST(round(occupancy_rate * 10000) AS BIGINT)) AS DOUBLE) "
    "/ count(occupancy_rate)) / 100"
)

MARKET_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_listings,
       round(avg(listing_price) * 100) / 100 AS avg_price,
       {_MEAN_PERCENT_SQL} AS avg_occupancy,
       round(avg(estimated_revenue) * 100) / 100 AS avg_revenue
FROM enriched_listings
"""

DISTINCT_HOSTS_SQL = """
SELECT CAST(count(DISTINCT host_id) AS BIGINT) AS unique_hosts FROM enriched_listings
"""

MARKET_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_listings,
       CAST(count(DISTINCT host_id) AS BIGINT) AS unique_hosts,
       round(avg(listing_price) * 100) / 100 AS avg_price,
       {_MEAN_PERCENT_SQL} AS avg_occupancy,
       round(avg(estimated_revenue) * 100) / 100 AS avg_revenue
FROM enriched_listings
"""

MARKET_DRILLDOWN_SQL = f"""
SELECT CASE grouping(neighbourhood, room_type) WHEN 3 THEN 'market' WHEN 2 THEN 'room_type'
            WHEN 1 THEN 'neighbourhood' ELSE 'neighbourhood_room_type' END AS level,
       neighbourhood, room_type, count(*) AS total_listings, count(DISTINCT host_id) AS unique_hosts,
       round(avg(listing_price) * 100) / 100 AS avg_price, {_MEAN_PERCENT_SQL} AS avg_occupancy,
       round(avg(estimated_revenue) * 100) / 100 AS avg_revenue
FROM enriched_listings GROUP BY CUBE (neighbourhood, room_type)
"""

NEIGHBOURHOOD_RANKING_SQL = f"""
SELECT neighbourhood, CAST(count(*) AS BIGINT) AS listing_count,
       round(avg(listing_price) * 100) / 100 AS avg_price,
       {_MEAN_PERCENT_SQL} AS average_occupancy_rate,
       round(avg(estimated_revenue) * 100) / 100 AS average_annual_revenue
FROM enriched_listings GROUP BY neighbourhood
ORDER BY avg_price DESC NULLS LAST, neighbourhood ASC NULLS LAST
"""

DAILY_AVG_PRICE_SQL = """
SELECT date, avg(price) AS avg_price FROM fact_calendar GROUP BY date ORDER BY date NULLS LAST
"""

DAILY_OCCUPANCY_SQL = """
SELECT date, CAST(count(*) AS BIGINT) AS nights, CAST(sum(occupied) AS BIGINT) AS occupied_nights,
       CAST(sum(occupied) AS DOUBLE) / count(*) AS occupancy
FROM fact_calendar GROUP BY date ORDER BY date NULLS LAST
"""

PRICE_CAP_SQL = """
SELECT listing_price AS price, room_type, neighbourhood FROM enriched_listings WHERE listing_price < 800
"""

MAP_POINTS_SQL = """
SELECT latitude, longitude, listing_price AS price, room_type FROM enriched_listings
WHERE listing_price < 1000 AND listing_price BETWEEN 50 AND 400
"""

DENSITY_TILES_SQL = f"""
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(pow(2, z) * (longitude + 180) / 360) AS INTEGER) AS tile_x,
       CAST(floor(pow(2, z) * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2) AS INTEGER) AS tile_y,
       count(*) AS listings, avg(price) AS avg_price
FROM ({MAP_POINTS_SQL}), range(10, 17) levels(z) GROUP BY ALL
"""

NEIGHBOURHOOD_COVERAGE_SQL = """
WITH counts AS (SELECT neighbourhood, count(*) AS listing_count FROM enriched_listings GROUP BY neighbourhood)
SELECT coalesce(n.neighbourhood, c.neighbourhood) AS neighbourhood,
       n.neighbourhood IS NOT NULL AS in_lookup,
       CAST(coalesce(c.listing_count, 0) AS BIGINT) AS listing_count
FROM (SELECT DISTINCT neighbourhood FROM neighbourhoods) n
FULL OUTER JOIN counts c ON n.neighbourhood = c.neighbourhood
"""
