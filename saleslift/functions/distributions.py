"""Distribution functions for test statistics, in plain Python.

SciPy is not a dependency.  The normal distribution comes from
``statistics.NormalDist``; Student t and F tail probabilities come from the
regularised incomplete beta function, evaluated by its continued fraction
(modified Lentz method).  These run on the driver over a handful of scalars.
"""

from __future__ import annotations

import math
from statistics import NormalDist

_STD_NORMAL = NormalDist()


def normal_cdf(x: float) -> float:
    return _STD_NORMAL.cdf(x)


def normal_ppf(p: float) -> float:
    return _STD_NORMAL.inv_cdf(p)


def normal_two_sided_p(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 1_000_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if math.isnan(t):
        return math.nan
    if math.isinf(t):
        return 0.0
    return betainc_regularized(df / 2.0, 0.5, df / (df + t * t))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student t, by bisection on the tail probability."""
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_ppf(1.0 - p, df)
    target = 2.0 * (1.0 - p)  # two-sided tail at the quantile
    lo, hi = 0.0, max(2.0 * normal_ppf(p), 1.0)
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * hi:
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f):
        return math.nan
    if f <= 0.0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc_regularized(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_2df_sf(x: float) -> float:
    """P(X > x) for chi-square with two degrees of freedom."""
    return math.exp(-x / 2.0)


def skewness_test_z(skew: float, n: float) -> float:
    """Normal score of a sample skewness under normality (D'Agostino, 1970).

    The skewness of n normal values is fitted by Johnson's unbounded curve
    with the same variance and kurtosis; the inverse hyperbolic sine then
    makes it normal.
    """
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    omega = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(skew * math.sqrt((omega - 1) / (2 * variance))) * math.sqrt(2 / math.log(omega))


def kurtosis_test_z(kurtosis: float, n: float) -> float:
    """Normal score of a sample kurtosis under normality (Anscombe and Glynn, 1983).

    ``kurtosis`` is the plain fourth standardised moment, not the excess.  The
    kurtosis of n normal values is fitted by the inverse of a chi-square
    variable with the same three moments, whose cube root is nearly normal.
    NaN where no such variable reaches the value.
    """
    expected = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    third = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 * (2 + math.hypot(third, 2)) / third**2
    stretched = 1 + (kurtosis - expected) * math.sqrt(2 / (variance * (freedom - 4)))
    if stretched == 0:
        return math.nan
    spread = 2 / (9 * freedom)
    return (1 - spread - math.cbrt((1 - 2 / freedom) / stretched)) / math.sqrt(spread)
