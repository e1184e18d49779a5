import math

import numpy as np
import pytest
from staylens.operators import inference as inf


def _numpy_fit(cases):
    pdf = cases.toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float) for c in inf.PREDICTORS])
    y = np.log(pdf["price"].to_numpy())
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return pdf, x, y, beta


def _cases(spark, rows):
    return spark.createDataFrame(
        [(i, float(p), rt, a, float(b), float(c)) for i, (p, rt, a, b, c) in enumerate(rows)],
        "listing_id long, price double, room_type string, accommodates long, bedrooms double, beds double",
    )


def test_durbin_watson_stitches_partition_edges(spark):
    rng = np.random.default_rng(11)
    rows = [(float(rng.integers(40, 400)), "Entire home/apt", int(a), float(b), float(c))
            for a, b, c in rng.integers(1, 6, size=(300, 3))]
    cases = _cases(spark, rows).repartition(7)
    fit = inf.fit_ols(cases)
    pdf, x, y, beta = _numpy_fit(cases)
    e = y - x @ beta
    order = np.lexsort([pdf["accommodates"], pdf["beds"], pdf["bedrooms"], pdf["price"], pdf["listing_id"]])
    assert fit.durbin_watson == pytest.approx(float(np.sum(np.diff(e[order]) ** 2) / (e @ e)), rel=1e-9)


def test_singular_design_fails_clearly(spark):
    rows = [(100.0 + i, "Private room", 2, 1.0, 1.0) for i in range(10)]
    with pytest.raises(ValueError, match="rank deficient"):
        inf.ols_coefficients(_cases(spark, rows))
    with pytest.raises(ValueError, match="non-singular"):
        inf.vif(_cases(spark, rows))


def test_welch_matches_closed_form(spark):
    a = [100.0, 120.0, 130.0, 150.0, 90.0]
    b = [60.0, 65.0, 80.0]
    rows = [(p, "ENTIRE HOME/APT", 2, 1.0, 1.0) for p in a] + [(p, "private room", 1, 1.0, 1.0) for p in b]
    cases = _cases(spark, rows)
    got = inf.welch_t_test(inf.two_group_summary(cases)).first()
    va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    assert got["t_statistic"] == pytest.approx(t) and got["df"] == pytest.approx(df)
    assert 0 < got["p_value"] < 0.05 and got["significant"] is True
