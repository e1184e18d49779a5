import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from staylens.functions import parsing
from staylens.operators import cleaning
from staylens.sources.raw import LISTINGS_SCHEMA


def _values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_currency_parsing(spark):
    good = ["$1,200.00", " $85 ", "-$5", "1e3", "\t$12.50\n", "+3"]
    assert _values(spark, good, parsing.parse_currency) == [1200.0, 85.0, -5.0, 1000.0, 12.5, 3.0]
    assert _values(spark, ["$85", "$85.25", "$$85", "$85$", "$0", "$.5"], parsing.parse_currency) == [85.0, 85.25, 85.0, 85.0, 0.0, 0.5]
    bad = [None, "", "ask", "€90", "1 200", "nan", "12d", "inf", "1_000", "0x1p3", "1e400", "NaN", "$"]
    assert _values(spark, bad, parsing.parse_currency) == [None] * len(bad)


def test_plain_prices_skip_the_costly_rules(spark):
    """Nearly all prices are plain; those with blanks around them need every rule."""

    def seconds(blank: str) -> float:
        texts = spark.range(2_000_000).select(F.concat(F.lit("$"), "id", F.lit(".50" + blank)).alias("price"))
        runs = []
        for _ in range(3):
            start = time.perf_counter()
            assert texts.select(F.count(parsing.parse_currency("price"))).first()[0] == 2_000_000
            runs.append(time.perf_counter() - start)
        return min(runs)

    assert seconds("") < 0.6 * seconds(" ")


def test_prices_with_one_leading_dollar_need_no_replacing(spark):
    def seconds(before: str, after: str) -> float:
        texts = spark.range(3_000_000).select(F.concat(F.lit(before), "id", F.lit(".50" + after)).alias("price"))
        runs = []
        for _ in range(3):
            start = time.perf_counter()
            texts.select(F.sum(parsing.parse_currency("price"))).first()
            runs.append(time.perf_counter() - start)
        return min(runs)

    assert seconds("$", "") < 0.8 * seconds("", "$")


def test_percent_parsing(spark):
    got = _values(spark, ["95%", "95", "150%", "N/A", "", None, "nan", "inf", " 7 % "], parsing.parse_percent)
    assert got == [0.95, 0.95, 1.5, None, None, None, None, None, 0.07]


def test_date_parsing(spark):
    texts = ["2020-01-05", "2020-1-5", "2020-02-30", "2020", "bad", "05/01/2020", "2020-01-05 junk", "",
             None, "2014-03-002", " 2014-03-02"]
    d = dt.date(2020, 1, 5)
    assert _values(spark, texts, parsing.parse_ymd_date) == [d, d] + [None] * 9


def test_availability_flag(spark):
    assert _values(spark, ["t", "f", "T", None, "true"], parsing.availability_flag) == [1, 0, 0, 0, 0]


def _listings(spark, rows):
    # Made-up listings for the test; every other column is NULL.
    names = ["id", "price", "latitude", "longitude", "bedrooms", "beds", "host_id", "host_listings_count"]
    full = []
    for r in rows:
        values = dict(zip(names, r))
        full.append(tuple(values.get(f.name) for f in LISTINGS_SCHEMA.fields))
    return spark.createDataFrame(full, LISTINGS_SCHEMA)


def test_median_fill_uses_all_rows_before_filters(spark):
    rows = [
        (1, "$10", 52.5, 5.0, 1.0, 2.0),
        (2, "$10", 52.5, 5.0, 2.0, None),
        (3, "$10", 52.5, 5.0, 4.0, 2.0),
        (4, "$10", 51.0, 5.0, 9.0, 2.0),  # outside the box: filtered, but counted in the median
        (5, "$10", 52.5, 5.0, None, 2.0),
    ]
    out = {r["id"]: r for r in cleaning.clean_listings(_listings(spark, rows)).collect()}
    assert set(out) == {1, 2, 3, 5}
    assert out[5]["bedrooms"] == 3.0 and out[2]["beds"] == 2.0


def test_all_missing_bedrooms_fall_back(spark):
    rows = [(1, "$10", 52.5, 5.0, None, None), (2, "$20", 52.5, 5.0, None, None)]
    fills = cleaning.bed_medians(_listings(spark, rows)).first()
    assert fills["bedrooms_fill"] == 1.0 and fills["beds_fill"] is None
    out = cleaning.clean_listings(_listings(spark, rows)).collect()
    assert [r["bedrooms"] for r in out] == [1.0, 1.0] and [r["beds"] for r in out] == [None, None]


def test_box_and_price_filters(spark):
    rows = [
        (1, "$10", 52.0, 4.5, 1.0, 1.0),
        (2, "$10", 53.0, 5.5, 1.0, 1.0),
        (3, "$10", 51.999, 5.0, 1.0, 1.0),
        (4, "$10", None, 5.0, 1.0, 1.0),
        (5, "$0.00", 52.5, 5.0, 1.0, 1.0),
        (6, "nan", 52.5, 5.0, 1.0, 1.0),
        (7, "-$5", 52.5, 5.0, 1.0, 1.0),
        (8, "$10", float("nan"), 5.0, 1.0, 1.0),
    ]
    kept = sorted(r["id"] for r in cleaning.clean_listings(_listings(spark, rows)).collect())
    assert kept == [1, 2]


def _calendar(spark, rows):
    return spark.createDataFrame(rows, "listing_id long, date string, available string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_medians_within_rank_error(spark, folder):
    import os

    from staylens import queries as q

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    approx = q.approx_bed_medians(spark, path).first()
    raw = q.RawTables(spark, path).listings().select("bedrooms", "beds").toPandas()
    for col, name in (("bedrooms", "bedrooms_median"), ("beds", "beds_median")):
        vals = sorted(raw[col].dropna())
        m = len(vals)
        positions = [i + 1 for i, v in enumerate(vals) if v == approx[name]]
        assert positions and min(abs(p - m / 2) for p in positions) <= 0.01 * m
