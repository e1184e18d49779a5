"""Scalar distribution tails for test statistics.

These run on the Spark driver over a handful of aggregated numbers (a t, an F,
degrees of freedom); the rows themselves are reduced by Spark jobs first.
"""

from __future__ import annotations

import math

_TINY = 1e-300


def _beta_continued_fraction(x: float, a: float, b: float) -> float:
    """Continued fraction of the incomplete beta function, by the modified Lentz method."""
    c = 1.0
    d = 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    result = d
    for m in range(1, 100_000):
        # Even step.
        num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + num / c
        c = c if abs(c) > _TINY else _TINY
        result *= d * c
        # Odd step.
        num = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + num / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        result *= step
        if abs(step - 1.0) < 1e-16:
            break
    return result


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b), the regularised incomplete beta function, for a, b > 0."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(x, a, b) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(1.0 - x, b, a) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with df degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def f_upper_p(f: float | None, d1: float, d2: float) -> float | None:
    """P(F >= f) for the F distribution with d1 and d2 degrees of freedom."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return None
    if f <= 0.0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def t_quantile(prob: float, df: float) -> float:
    """The prob quantile of Student's t, for 0.5 <= prob < 1, by bisection on the tail."""
    if not 0.5 <= prob < 1.0:
        raise ValueError("prob must lie in [0.5, 1)")
    target = 2.0 * (1.0 - prob)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def skewness_score(n: float, skew: float) -> float:
    """Normal score of a sample skewness under normality (D'Agostino 1970, Johnson S_U fit)."""
    spread = 6.0 * (n - 2) / ((n + 1) * (n + 3))
    fourth = 3.0 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    omega_squared = math.sqrt(2 * fourth - 2) - 1
    scale = math.sqrt(2 / (omega_squared - 1))
    return math.asinh(skew / math.sqrt(spread) / scale) / math.sqrt(math.log(omega_squared) / 2)


def kurtosis_score(n: float, kurtosis: float) -> float | None:
    """Normal score of a sample kurtosis under normality (Anscombe and Glynn 1983)."""
    mean = 3 * (n - 1) / (n + 1)
    spread = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    third = 6.0 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / third * (2 / third + math.sqrt(1 + 4 / third**2))
    ratio = 1 + (kurtosis - mean) / math.sqrt(spread) * math.sqrt(2 / (freedom - 4))
    if ratio == 0:
        return None
    share = 2 / (9 * freedom)
    return (1 - share - math.cbrt((1 - 2 / freedom) / ratio)) / math.sqrt(share)


def dagostino_pearson(n: float, skew: float, kurtosis: float) -> float | None:
    """K^2, the sum of the squared scores of biased sample skewness and (non-excess) kurtosis.

    None for fewer than 8 values or undefined moments.
    """
    if n is None or n < 8 or skew is None or kurtosis is None:
        return None
    tails = kurtosis_score(n, kurtosis)
    return None if tails is None else skewness_score(n, skew) ** 2 + tails**2
