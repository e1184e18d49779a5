import math

import numpy as np
import pytest

from staylens.functions.special import (
    dagostino_pearson,
    f_upper_p,
    regularized_beta,
    t_quantile,
    t_two_sided_p,
)


@pytest.mark.parametrize("t", [0.0, 0.3, 1.0, 2.5, 12.7, 300.0])
def test_t_tail_closed_forms(t):
    # One and two degrees of freedom have closed-form tails.
    assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 / math.pi * math.atan(abs(t)), rel=1e-10, abs=1e-14)
    assert t_two_sided_p(t, 2) == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), rel=1e-10, abs=1e-14)


def test_t_tail_approaches_normal():
    assert t_two_sided_p(1.959963984540054, 1e7) == pytest.approx(0.05, rel=1e-6)


@pytest.mark.parametrize("f,d2", [(0.5, 3.0), (2.0, 10.0), (7.5, 120.0)])
def test_f_tail_closed_form_for_two_numerator_df(f, d2):
    assert f_upper_p(f, 2, d2) == pytest.approx((1 + 2 * f / d2) ** (-d2 / 2), rel=1e-10)


def test_t_quantiles():
    assert t_quantile(0.975, 1) == pytest.approx(math.tan(math.pi * 0.475), rel=1e-9)
    assert t_quantile(0.975, 2) == pytest.approx(4.302652729911275, rel=1e-9)


def test_regularized_beta_symmetry_and_bounds():
    for x, a, b in [(0.3, 2.0, 5.0), (0.9, 0.5, 0.5), (0.01, 30.0, 2.0)]:
        assert regularized_beta(x, a, b) + regularized_beta(1 - x, b, a) == pytest.approx(1.0, abs=1e-12)
    assert regularized_beta(0.0, 2, 3) == 0.0 and regularized_beta(1.0, 2, 3) == 1.0
    # I_x(1, 1) is x.
    assert regularized_beta(0.37, 1.0, 1.0) == pytest.approx(0.37, rel=1e-12)


def test_omnibus_separates_normal_from_skewed():
    rng = np.random.default_rng(3)

    def k2(v):
        c = v - v.mean()
        m2, m3, m4 = (c**2).mean(), (c**3).mean(), (c**4).mean()
        return dagostino_pearson(len(v), m3 / m2**1.5, m4 / m2**2)

    assert k2(rng.normal(size=5000)) < 15
    assert k2(rng.lognormal(size=5000)) > 1000


def test_omnibus_is_continuous_at_zero_skew():
    at, near = (dagostino_pearson(1000, skew, 2.994) for skew in (0.0, 1e-9))
    assert abs(at - near) < 1e-9 and at < 0.01
