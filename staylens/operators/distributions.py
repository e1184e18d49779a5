"""Price distributions behind the charts: histogram, kernel density, box-plot figures.

Every operator reduces the rows with Spark aggregates; only a handful of
scalars (minimum, maximum, count, deviation) or one row per room type come
back to the driver, and those sizes do not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from staylens.operators.market import PRICE_CAP

HISTOGRAM_BINS = 40
KDE_POINTS = 200
WHISKER_IQR = 1.5
QUARTILES = (0.25, 0.5, 0.75)

# Room types are a handful of categories; above this many groups the per-group
# figures are joined without a broadcast.
MAX_BROADCAST_GROUPS = 10_000

HISTOGRAM_SCHEMA = StructType(
    [
        StructField("bin", IntegerType()),
        StructField("bin_start", DoubleType()),
        StructField("bin_end", DoubleType()),
        StructField("count", LongType()),
    ]
)

KDE_SCHEMA = StructType(
    [
        StructField("point", IntegerType()),
        StructField("x", DoubleType()),
        StructField("density", DoubleType()),
        StructField("scaled_count", DoubleType()),
    ]
)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def price_histogram(prices: DataFrame, bins: int = HISTOGRAM_BINS, col: str = "price") -> DataFrame:
    """Counts in `bins` equal bins from the minimum to the maximum price; empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    When every price is equal the range is widened by 0.5 on each side.
    """
    spark = _spark(prices)
    stats = prices.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if not stats["n"]:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    p = F.col(col)
    guess = F.floor((p - F.lit(lo)) / F.lit(width)).cast("int") + F.lit(1)
    start = F.lit(lo) + (guess - F.lit(1)).cast("double") * F.lit(width)
    end = F.lit(lo) + guess.cast("double") * F.lit(width)
    # The division can land one bin off at a boundary; settle it on the bin edges themselves.
    exact = F.when(p < start, guess - 1).when(p >= end, guess + 1).otherwise(guess)
    bin_of = F.least(F.greatest(exact, F.lit(1)), F.lit(bins))
    counts = prices.filter(p.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1).cast("double") * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(width)).alias("bin_end"),
    )
    return (
        edges.join(counts, "bin", "left")
        .select("bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("bin")
    )


def price_kde(
    prices: DataFrame, points: int = KDE_POINTS, bins: int = HISTOGRAM_BINS, col: str = "price"
) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott's bandwidth s * n^(-1/5).

    Prices are first folded to (price, multiplicity); each distinct price then
    adds its weighted kernel to every grid point, and the sums are aggregated
    per point, so the work is linear in distinct prices times grid points.
    """
    spark = _spark(prices)
    stats = prices.agg(
        F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"), F.stddev_samp(col).alias("s")
    ).first()
    n, s = stats["n"], stats["s"]
    if n is None or n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], KDE_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    folded = prices.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("p")).agg(F.count(F.lit(1)).alias("w"))
    grid = folded.select("p", "w", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.lit(lo) + (F.col("point") - 1).cast("double") * F.lit(step)
    z = (x - F.col("p")) / F.lit(h)
    summed = grid.groupBy("point").agg(F.sum(F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("kernel_sum"))
    density = F.col("kernel_sum") / F.lit(n * h * math.sqrt(2.0 * math.pi))
    return summed.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + (F.col("point") - 1).cast("double") * F.lit(step)).alias("x"),
        density.alias("density"),
        (density * F.lit(n * (hi - lo) / bins)).alias("scaled_count"),
    ).orderBy("point")


def _bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Broadcast a small per-group table after checking its row count; otherwise leave it to AQE."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _with_whiskers(prices: DataFrame, quartiles: DataFrame, col: str) -> DataFrame:
    """Add iqr and whiskers (last prices inside 1.5 IQR) to per-room-type quartiles."""
    q = quartiles.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "low_fence": F.col("q1") - F.lit(WHISKER_IQR) * F.col("iqr"),
            "high_fence": F.col("q3") + F.lit(WHISKER_IQR) * F.col("iqr"),
        }
    ).cache()
    fences = _bounded_broadcast(q.select(F.col("room_type").alias("rt"), "low_fence", "high_fence"))
    p = F.col(col)
    whiskers = (
        prices.join(fences, prices["room_type"].eqNullSafe(fences["rt"]))
        .groupBy("rt")
        .agg(
            F.min(F.when(p >= F.col("low_fence"), p)).alias("lower_whisker"),
            F.max(F.when(p <= F.col("high_fence"), p)).alias("upper_whisker"),
        )
    )
    return q.join(whiskers, q["room_type"].eqNullSafe(whiskers["rt"]), "left").select(
        "room_type", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker"
    )


def price_box_stats(prices: DataFrame, col: str = "price") -> DataFrame:
    """Per room type: n, exact quartiles (linear at q(n-1)), iqr and whiskers.

    The exact percentile keeps one counter per distinct price in each group,
    which the price cap bounds.
    """
    quartiles = prices.groupBy("room_type").agg(
        F.count(col).alias("n"), F.percentile(col, list(QUARTILES)).alias("qs")
    )
    quartiles = quartiles.select(
        "room_type", "n", *[F.col("qs")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    )
    return _with_whiskers(prices, quartiles, col)


def approx_price_box_stats(prices: DataFrame, col: str = "price", accuracy: int = 10_000) -> DataFrame:
    """price_box_stats with sketch quartiles (rank error 1/accuracy); memory bounded per group."""
    quartiles = prices.groupBy("room_type").agg(
        F.count(col).alias("n"), F.percentile_approx(col, list(QUARTILES), accuracy).alias("qs")
    )
    quartiles = quartiles.select(
        "room_type", "n", *[F.col("qs")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    )
    return _with_whiskers(prices, quartiles, col)


def price_outliers(enriched: DataFrame, box_stats: DataFrame, cap: float = PRICE_CAP) -> DataFrame:
    """Listings priced below the cap that fall outside their room type's fences."""
    fences = _bounded_broadcast(
        box_stats.select(
            F.col("room_type").alias("rt"),
            (F.col("q1") - F.lit(WHISKER_IQR) * F.col("iqr")).alias("low_fence"),
            (F.col("q3") + F.lit(WHISKER_IQR) * F.col("iqr")).alias("high_fence"),
        )
    )
    capped = enriched.filter(F.col("listing_price") < F.lit(cap))
    price = F.col("listing_price")
    side = F.when(price < F.col("low_fence"), F.lit("low")).when(price > F.col("high_fence"), F.lit("high"))
    return (
        capped.join(fences, capped["room_type"].eqNullSafe(fences["rt"]))
        .select("listing_id", "room_type", price.alias("price"), side.cast(StringType()).alias("side"))
        .filter(F.col("side").isNotNull())
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables and the star schema's, used to test the operators above.
# ---------------------------------------------------------------------------

_PRICES_CTE = """
WITH prices AS (SELECT listing_price AS price, room_type FROM enriched_listings WHERE listing_price < 800)"""

PRICE_HISTOGRAM_SQL = f"""{_PRICES_CTE},
s AS (SELECT min(price) AS lo0, max(price) AS hi0, count(price) AS n FROM prices),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, hi0 FROM s WHERE n > 0),
edges AS (SELECT CAST(b AS INTEGER) AS bin, lo + CAST(b - 1 AS DOUBLE) * ((hi - lo) / 40) AS bin_start,
                 lo + CAST(b AS DOUBLE) * ((hi - lo) / 40) AS bin_end, hi0
          FROM r, range(1, 41) t(b))
SELECT e.bin, e.bin_start, e.bin_end,
       CAST(count(p.price) AS BIGINT) AS count
FROM edges e LEFT JOIN prices p
  ON (p.price >= e.bin_start AND p.price < e.bin_end) OR (e.bin = 40 AND p.price = e.hi0)
GROUP BY e.bin, e.bin_start, e.bin_end ORDER BY e.bin
"""

PRICE_KDE_SQL = f"""{_PRICES_CTE},
s AS (SELECT count(price) AS n, min(price) AS lo, max(price) AS hi, stddev_samp(price) AS sd FROM prices),
k AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
grid AS (SELECT CAST(i AS INTEGER) AS point, lo + CAST(i - 1 AS DOUBLE) * ((hi - lo) / 199) AS x, n, h, lo, hi
         FROM k, range(1, 201) t(i))
SELECT g.point, g.x,
       sum(exp(-0.5 * ((g.x - p.price) / g.h) * ((g.x - p.price) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * ((g.x - p.price) / g.h) * ((g.x - p.price) / g.h))) / (g.n * g.h * sqrt(2 * pi()))
         * g.n * (g.hi - g.lo) / 40 AS scaled_count
FROM grid g, prices p GROUP BY g.point, g.x, g.n, g.h, g.lo, g.hi ORDER BY g.point
"""

_BOX_CTE = f"""{_PRICES_CTE},
q AS (SELECT room_type, CAST(count(price) AS BIGINT) AS n, quantile_cont(price, 0.25) AS q1,
             quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
      FROM prices GROUP BY room_type),
box AS (
SELECT q.room_type, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       (SELECT min(p.price) FROM prices p WHERE p.room_type IS NOT DISTINCT FROM q.room_type
          AND p.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max(p.price) FROM prices p WHERE p.room_type IS NOT DISTINCT FROM q.room_type
          AND p.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q)"""

PRICE_BOX_STATS_SQL = f"{_BOX_CTE} SELECT * FROM box"

PRICE_OUTLIERS_SQL = f"""{_BOX_CTE}
SELECT e.listing_id, e.room_type, e.listing_price AS price,
       CASE WHEN e.listing_price < b.q1 - 1.5 * b.iqr THEN 'low' ELSE 'high' END AS side
FROM enriched_listings e JOIN box b ON e.room_type IS NOT DISTINCT FROM b.room_type
WHERE e.listing_price < 800
  AND (e.listing_price < b.q1 - 1.5 * b.iqr OR e.listing_price > b.q3 + 1.5 * b.iqr)
"""
