import numpy as np
import pytest
from staylens.operators import distributions as d


def _prices(spark, values, room="Entire home/apt"):
    return spark.createDataFrame([(float(v), room) for v in values], "price double, room_type string")


def test_histogram_matches_numpy_and_keeps_maximum(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(5, 0.6, 500), 2)
    got = d.price_histogram(_prices(spark, values)).toPandas()
    counts, _ = np.histogram(values, bins=40)
    assert list(got["count"]) == list(counts)
    assert got["count"].sum() == len(values)


def test_histogram_of_equal_prices_uses_bin_21(spark):
    got = d.price_histogram(_prices(spark, [120.0] * 5)).toPandas()
    assert len(got) == 40
    assert got.loc[got["bin"] == 21, "count"].item() == 5


def test_histogram_of_nothing_is_empty(spark):
    assert d.price_histogram(_prices(spark, [])).count() == 0


def test_kde_matches_numpy(spark):
    values = np.array([50.0, 60.0, 60.0, 75.5, 120.0, 300.0])
    got = d.price_kde(_prices(spark, values)).toPandas()
    n, s = len(values), values.std(ddof=1)
    h = s * n ** -0.2
    x = np.linspace(values.min(), values.max(), 200)
    dens = np.exp(-0.5 * ((x[:, None] - values[None, :]) / h) ** 2).sum(1) / (n * h * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(got["x"], x, rtol=1e-12)
    np.testing.assert_allclose(got["density"], dens, rtol=1e-10)
    np.testing.assert_allclose(got["scaled_count"], dens * n * (values.max() - values.min()) / 40, rtol=1e-10)


def test_kde_needs_spread(spark):
    assert d.price_kde(_prices(spark, [10.0, 10.0])).count() == 0
    assert d.price_kde(_prices(spark, [10.0])).count() == 0


def test_box_stats_quartiles_and_whiskers(spark):
    rows = _prices(spark, [1, 2, 4, 9]).union(_prices(spark, [5, 5, 5, 5, 100], room=None))
    got = {r["room_type"]: r for r in d.price_box_stats(rows).collect()}
    a = got["Entire home/apt"]
    assert (a["q1"], a["median"], a["q3"]) == (1.75, 3.0, 5.25)
    assert a["lower_whisker"] == 1.0 and a["upper_whisker"] == 9.0
    b = got[None]
    assert b["n"] == 5 and b["iqr"] == 0.0 and b["upper_whisker"] == 5.0
