"""Whether incoming price requests still resemble the listings that the price model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.pricing import FEATURES, VALIDATE_SCORING_ROWS_SQL, validate_scoring_rows

# Coordinates are summed in cells of a thousandth of a degree, counts in cells of their own value.
CELLS_PER_UNIT = 1000


def _values(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each value of each feature occurs, per keys."""
    features = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES)))
    return rows.select(*keys, features.alias("f")).groupBy(*keys, "f.feature", "f.value").agg(F.count(F.lit(1)).alias("n"))


def price_request_drift(requests: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Per month and feature: means of requests and model rows, and the distance of their distributions.

    distance is the largest gap between the two cumulative shares (Kolmogorov-Smirnov).
    Valid requests count once each, in the UTC month of their arrival. Running counts are
    summed within small cells of values and then over the cells, so that no task sorts all
    values of a feature. Between two requested values only the model's share moves, and only
    upwards, so the gap is greatest at a requested value or just before one.
    """
    day = F.expr("date_from_unix_date(cast(floor(unix_seconds(requested_at) / 86400) as int))")
    once = validate_scoring_rows(requests).filter("is_valid and requested_at is not null").dropDuplicates(["request_id"])
    asked = _values(once.withColumn("month", F.trunc(day, "month")), "month")
    known = _values(model_rows).withColumn("month", F.lit(None).cast("date"))
    one = lambda rows, mine, other: rows.withColumnRenamed("n", mine).withColumn(other, F.lit(0).cast("bigint"))
    values = one(asked, "asked", "known").unionByName(one(known, "known", "asked"))
    values = values.withColumn("cell", F.floor(F.col("value") * CELLS_PER_UNIT))

    # Running counts up to the cell.
    cells = values.groupBy("feature", "month", "cell").agg(F.sum("asked").alias("asked"), F.sum("known").alias("known"))
    earlier_cells = Window.partitionBy("feature").orderBy("cell").rangeBetween(Window.unboundedPreceding, -1)
    own_cells = Window.partitionBy("feature", "month").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.select(
        "feature", "month", "cell",
        F.coalesce(F.sum("known").over(earlier_cells), F.lit(0)).alias("known_before"),
        F.coalesce(F.sum("asked").over(own_cells), F.lit(0)).alias("asked_before"),
    ).filter("month is not null")

    # Running counts within the cell, up to and including each value.
    upto = Window.partitionBy("feature", "cell").orderBy("value")
    within = values.select(
        "feature", "month", "cell", "value", "asked",
        F.sum("known").over(upto).alias("known_upto"),
        F.sum("known").over(Window.partitionBy("feature", "cell", "value")).alias("known_here"),
        F.sum("asked").over(Window.partitionBy("feature", "cell", "month").orderBy("value")).alias("asked_upto"),
    ).filter("month is not null")

    totals = asked.groupBy("month", "feature").agg(F.sum("n").alias("requests"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("request_mean"))
    model = known.groupBy("feature").agg(F.sum("n").alias("model_rows"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("model_mean"))
    asked_share = lambda n: n / F.col("requests")
    known_share = lambda n: n / F.col("model_rows")
    asked_now, known_now = F.col("asked_before") + F.col("asked_upto"), F.col("known_before") + F.col("known_upto")
    gap = F.greatest(
        F.abs(asked_share(asked_now) - known_share(known_now)),
        F.abs(asked_share(asked_now - F.col("asked")) - known_share(known_now - F.col("known_here"))),
    )
    return (
        within.join(before, ["feature", "month", "cell"])
        .join(totals, ["feature", "month"])
        .join(model, "feature", "left")
        .groupBy("month", "feature", "requests", "request_mean", "model_mean")
        .agg(F.max(gap).alias("distance"))
        .select("month", "feature", "requests", "request_mean", "model_mean", "distance")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables and the star schema's, used to test the operator above.
# ---------------------------------------------------------------------------

PRICE_REQUEST_DRIFT_SQL = f"""
WITH asked AS (
  SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month, feature, value FROM (
    UNPIVOT (SELECT DISTINCT ON (request_id) * FROM ({VALIDATE_SCORING_ROWS_SQL}) WHERE is_valid)
    ON latitude, longitude, accommodates, bedrooms, beds INTO NAME feature VALUE value)),
known AS (
  UNPIVOT (
    SELECT latitude, longitude, trunc(accommodates)::DOUBLE AS accommodates, trunc(bedrooms)::DOUBLE AS bedrooms, trunc(beds)::DOUBLE AS beds
    FROM enriched_listings
    WHERE listing_price IS NOT NULL AND accommodates IS NOT NULL AND bedrooms IS NOT NULL AND beds IS NOT NULL
      AND occupancy_rate IS NOT NULL AND estimated_revenue IS NOT NULL)
  ON latitude, longitude, accommodates, bedrooms, beds INTO NAME feature VALUE value),
known_share AS (
  SELECT feature, value, max(place) AS share FROM (
    SELECT feature, value, cume_dist() OVER (PARTITION BY feature ORDER BY value) AS place FROM known) GROUP BY ALL),
asked_share AS (
  SELECT month, feature, value, max(place) AS share FROM (
    SELECT month, feature, value, cume_dist() OVER (PARTITION BY month, feature ORDER BY value) AS place FROM asked) GROUP BY ALL),
points AS (
  SELECT m.month, v.* FROM (SELECT DISTINCT month FROM asked) m,
    (SELECT feature, value FROM known UNION SELECT feature, value FROM asked) v),
gaps AS (
  SELECT p.month, p.feature, max(abs(coalesce(a.share, 0) - coalesce(k.share, 0))) AS distance
  FROM points p
  ASOF LEFT JOIN asked_share a ON a.month = p.month AND a.feature = p.feature AND a.value <= p.value
  ASOF LEFT JOIN known_share k ON k.feature = p.feature AND k.value <= p.value
  GROUP BY ALL)
SELECT a.month, a.feature, count(*) AS requests, avg(a.value) AS request_mean,
       any_value(k.model_mean) AS model_mean, CASE WHEN any_value(k.model_mean) IS NOT NULL THEN any_value(g.distance) END AS distance
FROM asked a JOIN gaps g USING (month, feature)
LEFT JOIN (SELECT feature, avg(value) AS model_mean FROM known GROUP BY feature) k ON k.feature = a.feature
GROUP BY a.month, a.feature
"""
