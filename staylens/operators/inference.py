"""Price statistics: two-group comparison, log-price regression and its diagnostics.

Spark reduces the rows to moments in a fixed number of passes:

1. one aggregate gives the group sizes, means and variances and the 4 x 4
   cross-product matrix X'X with X'y and y'y;
2. one aggregate over the residuals gives their power sums;
3. Durbin-Watson needs neighbouring residuals in key order: rows are range
   partitioned and sorted by key, each partition sums its own squared steps,
   and the few partition edges are stitched together on the driver.

Only these fixed-size summaries reach the driver, where numpy finishes the
4 x 4 algebra and the distribution tails are evaluated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from staylens.functions.special import dagostino_pearson, f_upper_p, t_quantile, t_two_sided_p

GROUP_LABELS = ("Entire home/apt", "Private room")
PREDICTORS = ("accommodates", "bedrooms", "beds")
TERMS = ("const",) + PREDICTORS
SIGNIFICANCE = 0.05
VIF_LIMIT = 5.0
# Row order for Durbin-Watson; accommodates last makes the order total.
RESIDUAL_ORDER = ("listing_id", "price", "bedrooms", "beds", "accommodates")


def complete_cases(enriched: DataFrame) -> DataFrame:
    """Enriched listings with price, guest count, bedrooms and beds all present."""
    cols = ("listing_price", "accommodates", "bedrooms", "beds")
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return enriched.filter(cond).select(
        "listing_id", F.col("listing_price").alias("price"), "room_type", "accommodates", "bedrooms", "beds"
    )


# --- two-group comparison ----------------------------------------------------------


def _in_group(label: str):
    return F.lower(F.col("room_type")) == F.lower(F.lit(label))


def two_group_summary(cases: DataFrame, label_a: str = GROUP_LABELS[0], label_b: str = GROUP_LABELS[1]) -> DataFrame:
    """Size, mean and sample variance of price per group (labels matched ignoring case).

    No row when either group is empty.
    """
    cols = []
    for suffix, label in (("a", label_a), ("b", label_b)):
        price = F.when(_in_group(label), F.col("price"))
        cols += [
            F.count(price).alias(f"n_{suffix}"),
            F.avg(price).alias(f"mean_{suffix}"),
            F.var_samp(price).alias(f"var_{suffix}"),
        ]
    return cases.agg(*cols).filter((F.col("n_a") > 0) & (F.col("n_b") > 0))


def cohens_d(summary: DataFrame) -> DataFrame:
    """Difference of group means over the pooled sample deviation; 0.0 when that deviation is 0."""
    pooled = F.sqrt(
        F.try_divide(
            (F.col("n_a") - 1) * F.col("var_a") + (F.col("n_b") - 1) * F.col("var_b"),
            (F.col("n_a") + F.col("n_b") - 2).cast("double"),
        )
    )
    d = F.when(pooled == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("mean_a") - F.col("mean_b"), pooled))
    return summary.select(d.alias("cohens_d"))


WELCH_SCHEMA = StructType(
    [
        StructField("t_statistic", DoubleType()),
        StructField("df", DoubleType()),
        StructField("p_value", DoubleType()),
        StructField("significant", BooleanType()),
    ]
)


def _welch_row(s) -> tuple:
    n_a, n_b, var_a, var_b = s["n_a"], s["n_b"], s["var_a"], s["var_b"]
    if var_a is None or var_b is None or (var_a == 0 and var_b == 0):
        return (None, None, None, None)
    a_a, a_b = var_a / n_a, var_b / n_b
    t = (s["mean_a"] - s["mean_b"]) / math.sqrt(a_a + a_b)
    df = (a_a + a_b) ** 2 / (a_a**2 / (n_a - 1) + a_b**2 / (n_b - 1))
    p = t_two_sided_p(t, df)
    return (t, df, p, None if p is None else bool(p < SIGNIFICANCE))


def welch_t_test(summary: DataFrame) -> DataFrame:
    """Welch's unequal-variance t-test from a two_group_summary row (no row if it has none)."""
    spark = summary.sparkSession
    rows = summary.collect()
    return spark.createDataFrame([_welch_row(r) for r in rows[:1]], WELCH_SCHEMA)


# --- log-price regression ------------------------------------------------------------


@dataclass
class OlsFit:
    n: int
    beta: np.ndarray
    xtx: np.ndarray
    ssr: float
    sst: float
    residual_moments: tuple[float, float, float]  # mean of e^2, e^3, e^4
    durbin_watson: float | None


def _design(prefix: str = "") -> list:
    return [F.lit(1.0)] + [F.col(prefix + c).cast("double") for c in PREDICTORS]


def _cross_products(cases: DataFrame) -> tuple[int, np.ndarray, np.ndarray, float, float]:
    x = _design()
    y = F.log(F.col("price"))
    k = len(x)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    for i in range(k):
        aggs.append(F.sum(x[i] * y).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx{i}{j}"))
    row = cases.agg(*aggs).first()
    n = int(row["n"])
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}{j}"] or 0.0
    xty = np.array([row[f"xy{i}"] or 0.0 for i in range(k)])
    return n, xtx, xty, row["sy"] or 0.0, row["syy"] or 0.0


def _residual(beta: np.ndarray):
    fitted = F.lit(float(beta[0]))
    for b, c in zip(beta[1:], PREDICTORS):
        fitted = fitted + F.lit(float(b)) * F.col(c).cast("double")
    return F.log(F.col("price")) - fitted


def _durbin_watson_numerator(cases: DataFrame, beta: np.ndarray) -> float:
    """Sum of squared steps between neighbouring residuals in RESIDUAL_ORDER, without a global window."""
    spark = cases.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Rows with equal keys have equal residuals and add nothing between them, so
    # they are folded first: a listing repeated many times cannot crowd one range.
    ordered = (
        cases.groupBy(*RESIDUAL_ORDER)
        .agg(F.first(_residual(beta)).alias("e"))
        .repartitionByRange(parts, *RESIDUAL_ORDER)
        .sortWithinPartitions(*RESIDUAL_ORDER)
        .select(F.spark_partition_id().alias("part"), "e")
    )

    def edges(batches):
        part, first, last, steps, count = None, None, None, 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            e = pdf["e"].to_numpy()
            if part is None:
                part, first = int(pdf["part"].iloc[0]), float(e[0])
            else:
                steps += (float(e[0]) - last) ** 2
            if len(e) > 1:
                steps += float(np.sum(np.diff(e) ** 2))
            last, count = float(e[-1]), count + len(e)
        if part is not None:
            yield pd.DataFrame({"part": [part], "first": [first], "last": [last], "steps": [steps], "n": [count]})

    summary = ordered.mapInPandas(edges, "part int, first double, last double, steps double, n long").collect()
    total, previous_last = 0.0, None
    for r in sorted(summary, key=lambda r: r["part"]):
        total += r["steps"]
        if previous_last is not None:
            total += (r["first"] - previous_last) ** 2
        previous_last = r["last"]
    return total


def fit_ols(cases: DataFrame, with_durbin_watson: bool = True) -> OlsFit:
    """Least squares of ln(price) on an intercept and the three capacity predictors."""
    n, xtx, xty, sy, syy = _cross_products(cases)
    k = xtx.shape[0]
    if n <= k:
        raise ValueError(f"regression needs more than {k} complete rows, got {n}")
    if np.linalg.matrix_rank(xtx) < k:
        raise ValueError("regression design is rank deficient (a predictor is constant or collinear)")
    beta = np.linalg.solve(xtx, xty)
    e = _residual(beta)
    row = cases.agg(
        F.sum(e * e).alias("s2"), F.avg(e * e).alias("m2"), F.avg(e * e * e).alias("m3"), F.avg(e * e * e * e).alias("m4")
    ).first()
    dw_num = _durbin_watson_numerator(cases, beta) if with_durbin_watson else None
    ssr = float(row["s2"])
    sst = syy - sy * sy / n
    return OlsFit(
        n=n,
        beta=beta,
        xtx=xtx,
        ssr=ssr,
        sst=sst,
        residual_moments=(row["m2"], row["m3"], row["m4"]),
        durbin_watson=None if dw_num is None or ssr == 0 else dw_num / ssr,
    )


OLS_COEFFICIENT_SCHEMA = StructType(
    [StructField("term", StringType())]
    + [StructField(c, DoubleType()) for c in ("coef", "std_err", "t_value", "p_value", "ci_lower", "ci_upper")]
)

OLS_FIT_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("n_obs", "df_model", "df_resid")]
    + [
        StructField(c, DoubleType())
        for c in ("r_squared", "adj_r_squared", "f_statistic", "f_p_value", "log_likelihood", "aic", "bic")
    ]
)

OLS_DIAGNOSTICS_SCHEMA = StructType(
    [
        StructField(c, DoubleType())
        for c in (
            "skew",
            "kurtosis",
            "jarque_bera",
            "jb_p_value",
            "omnibus",
            "omnibus_p_value",
            "durbin_watson",
            "condition_number",
        )
    ]
)


def coefficient_rows(fit: OlsFit) -> list[tuple]:
    k = len(fit.beta)
    df_resid = fit.n - k
    sigma2 = fit.ssr / df_resid
    cov = sigma2 * np.linalg.inv(fit.xtx)
    q = t_quantile(0.975, df_resid)
    rows = []
    for i, term in enumerate(TERMS):
        coef = float(fit.beta[i])
        se = float(math.sqrt(cov[i, i])) if cov[i, i] > 0 else 0.0
        t = coef / se if se > 0 else None
        rows.append((term, coef, se, t, t_two_sided_p(t, df_resid), coef - q * se, coef + q * se))
    return rows


def fit_stat_rows(fit: OlsFit) -> list[tuple]:
    n, k = fit.n, len(fit.beta)
    r2 = 1.0 - fit.ssr / fit.sst if fit.sst > 0 else None
    adj = None if r2 is None else 1.0 - (1.0 - r2) * (n - 1) / (n - k)
    f = None if r2 is None or r2 == 1.0 else (r2 / (k - 1)) / ((1.0 - r2) / (n - k))
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.ssr / n) + 1.0) if fit.ssr > 0 else None
    aic = None if ll is None else 2 * k - 2 * ll
    bic = None if ll is None else k * math.log(n) - 2 * ll
    return [(n, k - 1, n - k, r2, adj, f, f_upper_p(f, k - 1, n - k), ll, aic, bic)]


def diagnostic_rows(fit: OlsFit) -> list[tuple]:
    m2, m3, m4 = fit.residual_moments
    skew = m3 / m2**1.5 if m2 > 0 else None
    kurt = m4 / m2**2 if m2 > 0 else None
    jb = None if skew is None else fit.n / 6.0 * (skew**2 + (kurt - 3.0) ** 2 / 4.0)
    omnibus = None if skew is None else dagostino_pearson(fit.n, skew, kurt)
    eig = np.linalg.eigvalsh(fit.xtx)
    cond = float(math.sqrt(eig.max() / eig.min())) if eig.min() > 0 else None
    return [
        (
            skew,
            kurt,
            jb,
            None if jb is None else math.exp(-jb / 2.0),
            omnibus,
            None if omnibus is None else math.exp(-omnibus / 2.0),
            fit.durbin_watson,
            cond,
        )
    ]


def ols_coefficients(cases: DataFrame) -> DataFrame:
    fit = fit_ols(cases, with_durbin_watson=False)
    return cases.sparkSession.createDataFrame(coefficient_rows(fit), OLS_COEFFICIENT_SCHEMA)


def ols_fit_stats(cases: DataFrame) -> DataFrame:
    fit = fit_ols(cases, with_durbin_watson=False)
    return cases.sparkSession.createDataFrame(fit_stat_rows(fit), OLS_FIT_SCHEMA)


def ols_diagnostics(cases: DataFrame) -> DataFrame:
    fit = fit_ols(cases)
    return cases.sparkSession.createDataFrame(diagnostic_rows(fit), OLS_DIAGNOSTICS_SCHEMA)


# --- variance inflation ----------------------------------------------------------------

VIF_SCHEMA = StructType(
    [StructField("feature", StringType()), StructField("vif", DoubleType()), StructField("above_limit", BooleanType())]
)


def vif_rows(cases: DataFrame) -> list[tuple]:
    x = [F.col(c).cast("double") for c in PREDICTORS]
    k = len(x)
    row = cases.agg(*[F.sum(x[i] * x[j]).alias(f"g{i}{j}") for i in range(k) for j in range(i, k)]).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g{i}{j}"] or 0.0
    if np.linalg.matrix_rank(g) < k:
        raise ValueError("variance inflation needs a non-singular predictor matrix")
    inv = np.linalg.inv(g)
    out = []
    for i, name in enumerate(PREDICTORS):
        v = float(g[i, i] * inv[i, i])
        out.append((name, v, v >= VIF_LIMIT))
    return out


def vif(cases: DataFrame) -> DataFrame:
    """Uncentred variance inflation of each predictor (no intercept): G_ii * (G^-1)_ii."""
    return cases.sparkSession.createDataFrame(vif_rows(cases), VIF_SCHEMA)


# --- all price statistics in long form -------------------------------------------------

LONG_SCHEMA = StructType(
    [
        StructField("section", StringType()),
        StructField("term", StringType()),
        StructField("measure", StringType()),
        StructField("value", DoubleType()),
    ]
)


def _as_double(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    return float(v)


def statistical_analysis(cases: DataFrame) -> DataFrame:
    """Every output of the price statistics, one row per (section, term, measure)."""
    spark: SparkSession = cases.sparkSession
    cases = cases.select("listing_id", "price", "room_type", *PREDICTORS).cache()
    try:
        out: list[tuple] = []
        summary = two_group_summary(cases).collect()
        if summary:
            s = summary[0]
            for m in ("n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b"):
                out.append(("two_group_summary", "", m, _as_double(s[m])))
            for m, v in zip(WELCH_SCHEMA.fieldNames(), _welch_row(s)):
                out.append(("welch_t_test", "", m, _as_double(v)))
            d = cohens_d(two_group_summary(cases)).first()["cohens_d"]
            out.append(("cohens_d", "", "cohens_d", _as_double(d)))
        fit = fit_ols(cases)
        for row in coefficient_rows(fit):
            for m, v in zip(OLS_COEFFICIENT_SCHEMA.fieldNames()[1:], row[1:]):
                out.append(("ols_coefficients", row[0], m, _as_double(v)))
        for m, v in zip(OLS_FIT_SCHEMA.fieldNames(), fit_stat_rows(fit)[0]):
            out.append(("ols_fit_stats", "", m, _as_double(v)))
        for m, v in zip(OLS_DIAGNOSTICS_SCHEMA.fieldNames(), diagnostic_rows(fit)[0]):
            out.append(("ols_diagnostics", "", m, _as_double(v)))
        for name, v, above in vif_rows(cases):
            out.append(("vif", name, "vif", v))
            out.append(("vif", name, "above_limit", _as_double(above)))
    finally:
        cases.unpersist()
    return spark.createDataFrame(out, LONG_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables and the star schema's, used to test the operators above.
# ---------------------------------------------------------------------------

_CASES_CTE = """
WITH cases AS (SELECT listing_id, listing_price AS price, room_type, accommodates, bedrooms, beds
          FROM enriched_listings
          WHERE listing_price IS NOT NULL AND accommodates IS NOT NULL
            AND bedrooms IS NOT NULL AND beds IS NOT NULL)"""

COMPLETE_CASES_SQL = f"{_CASES_CTE} SELECT * FROM cases"

_SUMMARY_CTE = f"""{_CASES_CTE},
summary AS (
  SELECT * FROM (
    SELECT CAST(count(price) FILTER (WHERE lower(room_type) = lower('Entire home/apt')) AS BIGINT) AS n_a,
           avg(price) FILTER (WHERE lower(room_type) = lower('Entire home/apt')) AS mean_a,
           var_samp(price) FILTER (WHERE lower(room_type) = lower('Entire home/apt')) AS var_a,
           CAST(count(price) FILTER (WHERE lower(room_type) = lower('Private room')) AS BIGINT) AS n_b,
           avg(price) FILTER (WHERE lower(room_type) = lower('Private room')) AS mean_b,
           var_samp(price) FILTER (WHERE lower(room_type) = lower('Private room')) AS var_b
    FROM cases) WHERE n_a > 0 AND n_b > 0)"""

TWO_GROUP_SUMMARY_SQL = f"{_SUMMARY_CTE} SELECT * FROM summary"

COHENS_D_SQL = f"""{_SUMMARY_CTE},
pooled AS (SELECT *, sqrt(((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2)) AS sp FROM summary)
SELECT CASE WHEN sp = 0 THEN 0.0 ELSE (mean_a - mean_b) / sp END AS cohens_d FROM pooled
"""

VIF_SQL = f"""{_CASES_CTE},
g AS (SELECT sum(accommodates * accommodates) AS g11, sum(accommodates * bedrooms) AS g12,
             sum(accommodates * beds) AS g13, sum(bedrooms * bedrooms) AS g22,
             sum(bedrooms * beds) AS g23, sum(beds * beds) AS g33 FROM cases),
d AS (SELECT *, g11 * (g22 * g33 - g23 * g23) - g12 * (g12 * g33 - g23 * g13)
                + g13 * (g12 * g23 - g22 * g13) AS det FROM g),
v AS (
  SELECT 'accommodates' AS feature, g11 * (g22 * g33 - g23 * g23) / det AS vif FROM d
  UNION ALL SELECT 'bedrooms', g22 * (g11 * g33 - g13 * g13) / det FROM d
  UNION ALL SELECT 'beds', g33 * (g11 * g22 - g12 * g12) / det FROM d)
SELECT feature, vif, vif >= 5 AS above_limit FROM v
"""
