"""Ordinary least squares from moments, with inference and diagnostics.

``fit_ols`` runs one Spark aggregate (count, means, ``covar_pop`` of every
pair) and solves the p x p normal equations on the driver, on the
correlation scale so that large raw values do not cost precision.
Predictions, residual statistics and scores of other tables are column
expressions and aggregates over DataFrames; no observation is collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.functions import distributions as dist
from saleslift.functions.columns import all_present
from saleslift.operators.moments import Moments, compute_moments
from saleslift.functions.values import small_frame

COEFFICIENT_SCHEMA = (
    "term string, estimate double, std_error double, statistic double, p_value double, "
    "ci_low double, ci_high double"
)


class CollinearFeatures(ValueError):
    """The design matrix is not of full rank."""


@dataclass(frozen=True)
class OLSFit:
    label: str
    features: tuple[str, ...]
    n: int
    intercept: float
    slopes: np.ndarray  # NaN for a feature dropped as constant
    cov: np.ndarray  # covariance of (intercept, slopes...), NaN rows for dropped features
    rss: float
    tss: float
    moments: Moments

    @property
    def p(self) -> int:
        """Coefficients actually estimated, intercept included."""
        return 1 + int(np.sum(~np.isnan(self.slopes)))

    @property
    def df_resid(self) -> int:
        return self.n - self.p

    @property
    def sigma2(self) -> float:
        return self.rss / self.df_resid if self.df_resid > 0 else math.nan

    @property
    def r2(self) -> float | None:
        return 1.0 - self.rss / self.tss if self.tss > 0 else None

    @property
    def log_likelihood(self) -> float:
        if self.rss <= 0:
            return math.inf
        return -0.5 * self.n * (math.log(2 * math.pi * self.rss / self.n) + 1.0)

    def estimates(self) -> dict[str, float | None]:
        out = {"intercept": self.intercept}
        for name, b in zip(self.features, self.slopes):
            out[name] = None if math.isnan(b) else float(b)
        return out

    def std_errors(self) -> list[float | None]:
        return [None if math.isnan(v) else math.sqrt(max(v, 0.0)) for v in np.diag(self.cov)]

    def prediction(self) -> Column:
        """Intercept plus the sum of each coefficient times its column."""
        out = F.lit(float(self.intercept))
        for name, b in zip(self.features, self.slopes):
            if not math.isnan(b):
                out = out + F.lit(float(b)) * F.col(name)
        return out

    def coefficient_rows(
        self, names: Sequence[str] | None = None, distribution: str = "t", level: float = 0.95
    ) -> list[tuple]:
        """(term, estimate, std_error, statistic, p_value, ci_low, ci_high) per term."""
        terms = list(names) if names is not None else ["intercept", *self.features]
        est = [self.intercept, *self.slopes]
        se = self.std_errors()
        if distribution == "t":
            crit = dist.t_ppf(0.5 + level / 2.0, self.df_resid)
            df_resid = self.df_resid

            def pval(z: float) -> float:
                return dist.t_two_sided_p(z, df_resid)
        else:
            crit = dist.normal_ppf(0.5 + level / 2.0)
            pval = dist.normal_two_sided_p
        rows = []
        for term, b, s in zip(terms, est, se):
            if b is None or math.isnan(b) or s is None:
                rows.append((term, None, None, None, None, None, None))
                continue
            stat = b / s if s > 0 else None
            rows.append((term, float(b), s, stat, None if stat is None else pval(stat),
                         float(b - crit * s), float(b + crit * s)))
        return rows

    def coefficients(self, spark: SparkSession, names: Sequence[str] | None = None) -> DataFrame:
        return small_frame(spark, self.coefficient_rows(names), COEFFICIENT_SCHEMA)

    def fit_stats_row(self) -> dict:
        k = self.p
        ll = self.log_likelihood
        r2 = self.r2
        adj = None if r2 is None else 1.0 - (1.0 - r2) * (self.n - 1) / self.df_resid
        f_stat = f_p = None
        if self.p > 1 and self.rss > 0 and self.df_resid > 0:
            f_stat = ((self.tss - self.rss) / (self.p - 1)) / (self.rss / self.df_resid)
            f_p = dist.f_sf(f_stat, self.p - 1, self.df_resid)
        return {
            "model": "ols", "n": self.n, "k": k, "df_resid": self.df_resid, "r2": r2,
            "adj_r2": adj, "f_statistic": f_stat, "f_p_value": f_p, "log_likelihood": ll,
            "aic": -2 * ll + 2 * k, "bic": -2 * ll + k * math.log(self.n),
        }

    def condition_number(self) -> float | None:
        """sqrt(largest / smallest eigenvalue) of the uncentred XᵀX, intercept included."""
        m = self.moments.select(self.features)
        p = len(self.features) + 1
        xtx = np.empty((p, p))
        xtx[0, 0] = m.n
        xtx[0, 1:] = xtx[1:, 0] = m.n * m.mean
        xtx[1:, 1:] = m.cross_products()
        eig = np.linalg.eigvalsh(xtx)
        if eig[0] <= 0:
            return None
        return math.sqrt(eig[-1] / eig[0])


def explained_share(m: Moments, label: str, features: Sequence[str]) -> float | None:
    """R² of ``label`` on ``features``, also where features are constant or collinear.

    1 when the fit is perfect up to rounding; None for a constant label.
    """
    at, y = [m.index(f) for f in features], m.index(label)
    if m.n == 0 or not m.cov[y, y] > 0:
        return None
    scale = np.sqrt(np.diag(m.cov)[at])
    at, scale = [i for i, s in zip(at, scale) if s > 0], scale[scale > 0]
    if not at:
        return 0.0
    among = m.cov[np.ix_(at, at)] / np.outer(scale, scale)
    along = m.cov[at, y] / (scale * math.sqrt(m.cov[y, y]))
    r2 = float(along @ np.linalg.pinv(among, rcond=1e-10, hermitian=True) @ along)
    return 1.0 if r2 > 1.0 - 1e-10 else max(0.0, r2)


def ols_from_moments(m: Moments, label: str, features: Sequence[str], drop_constant: bool = False) -> OLSFit:
    """Solve the normal equations given moments that include label and features."""
    features = tuple(features)
    n = m.n
    if n == 0:
        raise ValueError("no complete rows to fit")
    xi = [m.index(f) for f in features]
    yi = m.index(label)
    cxx = m.cov[np.ix_(xi, xi)]
    cxy = m.cov[xi, yi]
    sd = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    keep = sd > 0
    if not drop_constant and not keep.all():
        bad = [f for f, k in zip(features, keep) if not k]
        raise CollinearFeatures(f"constant features: {', '.join(bad)}")
    ki = np.flatnonzero(keep)
    slopes = np.full(len(features), np.nan)
    cov = np.full((len(features) + 1, len(features) + 1), np.nan)
    if len(ki):
        corr = cxx[np.ix_(ki, ki)] / np.outer(sd[ki], sd[ki])
        rank = np.linalg.matrix_rank(corr, tol=1e-10)
        if rank < len(ki):
            raise CollinearFeatures(f"collinear features among: {', '.join(features[i] for i in ki)}")
        corr_inv = np.linalg.inv(corr)
        b = (corr_inv @ (cxy[ki] / sd[ki])) / sd[ki]
        slopes[ki] = b
        cxx_inv = corr_inv / np.outer(sd[ki], sd[ki])
    else:
        b = np.zeros(0)
        cxx_inv = np.zeros((0, 0))
    mean_x = m.mean[xi][ki]
    intercept = float(m.mean[yi] - mean_x @ b)
    tss = float(n * m.cov[yi, yi])
    rss = float(max(n * (m.cov[yi, yi] - b @ cxy[ki]), 0.0))
    p = 1 + len(ki)
    s2 = rss / (n - p) if n > p else math.nan
    # Covariance of (intercept, kept slopes): s² (XᵀX)⁻¹ written with centred moments.
    sxx_inv = cxx_inv / n
    full = np.empty((p, p))
    full[1:, 1:] = s2 * sxx_inv
    full[0, 1:] = full[1:, 0] = -s2 * (sxx_inv @ mean_x)
    full[0, 0] = s2 * (1.0 / n + mean_x @ sxx_inv @ mean_x)
    pos = [0, *(1 + i for i in ki)]
    cov[np.ix_(pos, pos)] = full
    return OLSFit(label, features, n, intercept, slopes, cov, rss, tss, m)


def fit_ols(df: DataFrame, label: str, features: Sequence[str], drop_constant: bool = False) -> OLSFit:
    """Least squares of ``label`` on ``features`` with an intercept.

    Rows with a NULL or NaN in any model column are dropped first, so every
    moment covers the same rows.
    """
    cols = [*features, label]
    rows = df.where(all_present(cols)).select(*cols)
    return ols_from_moments(compute_moments(rows, cols), label, features, drop_constant)


def residual_metrics(df: DataFrame, fit: OLSFit, by: str | None = None) -> DataFrame:
    """n, r2 (around the group's own mean), rmse and mae of the fit on ``df``."""
    e = F.col(fit.label) - fit.prediction()
    scored = df.select(*([by] if by else []), F.col(fit.label).alias("_y"), e.alias("_e"))
    grouped = scored.groupBy(by) if by else scored.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_e") * F.col("_e")).alias("_rss"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("_tss"),
        F.avg(F.abs("_e")).alias("mae"),
    )
    return agg.select(
        *([by] if by else []),
        "n",
        F.when(F.col("_tss") > 0, 1 - F.col("_rss") / F.col("_tss")).alias("r2"),
        F.sqrt(F.col("_rss") / F.col("n")).alias("rmse"),
        "mae",
    )
