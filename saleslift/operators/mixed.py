"""Random-intercept linear model fitted from group moments (ML or REML).

Model: y = Xb + u_g + e with u_g ~ Normal(0, tau2) per group and
e ~ Normal(0, sigma2).  With gamma = tau2 / sigma2 and z = (1, x..., y), the
likelihood depends on the rows only through W, the pooled within-group
cross-products of z, and

    B(gamma) = sum over groups of n / (1 + n gamma) mean(z) mean(z)ᵀ.

Spark computes per-group counts, means and ``covar_pop`` (map-side, so a hot
group is combined before the shuffle), then evaluates B, its derivative and
the log-determinant for a fixed set of variance ratios in one aggregate over
that group table.  What a fit reads is therefore of one size however many
groups, or sizes of groups, there are.

The ratios are Chebyshev nodes of short intervals of ln(gamma).  The terms
of B have no singularity within pi of the real axis there, so interpolation
inside an interval is exact to about 14 digits, and the optimum is found by
bisecting the sign of the score.  The boundary gamma = 0 wins where the
likelihood is largest there.

The same code fits one model to all groups or one to each part of them, such
as a region; those fits run on the executors.  Variables are centred on
their overall means first, so large raw values cost no precision; estimates
are mapped back afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslift.functions import distributions as dist
from saleslift.functions.columns import all_present, null_safe_join

#: ln(gamma) is searched in intervals of this width between these ends, with so many nodes in each.
LOWEST, HIGHEST, WIDTH, NODES = -30.0, 26.0, 2.0, 18
#: Shares of a variance below which it counts as zero.
CONSTANT, PERFECT = 1e-12, 1e-12


def log_ratios() -> np.ndarray:
    """Chebyshev nodes of every interval, one row per interval."""
    inside = -np.cos((np.arange(NODES) + 0.5) * np.pi / NODES)
    middles = np.arange(LOWEST + WIDTH / 2, HIGHEST, WIDTH)
    return middles[:, None] + inside * WIDTH / 2


@dataclass(frozen=True)
class GroupSummary:
    """What a fit reads: sizes, overall means, cross-products and the sums at every variance ratio."""

    n: int
    groups: int
    min_size: int
    max_size: int
    center: np.ndarray  # overall means of x..., y
    within: np.ndarray  # W over (1, x..., y); intercept row and column zero
    at_zero: np.ndarray  # sums of ``ratio_sums`` at gamma = 0
    at_nodes: np.ndarray  # the same at every node: interval x node x sum

    @property
    def between(self) -> np.ndarray:
        """Sum over groups of n mean(z) mean(z)ᵀ."""
        return _unpack(self.at_zero, len(self.center) + 1)[0]


def _unpack(sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(B, -dB/dgamma, sum of ln(1 + n gamma)) from the sums at one ratio."""
    upper = np.triu_indices(size)
    first, second = np.zeros((size, size)), np.zeros((size, size))
    first[upper], second[upper] = sums[: len(upper[0])], sums[len(upper[0]) : -1]
    return first + np.triu(first, 1).T, second + np.triu(second, 1).T, float(sums[-1])


class _Profile:
    """The likelihood as a function of ln(gamma), with the other parameters at their best."""

    def __init__(self, s: GroupSummary, reml: bool):
        self.s = s
        self.reml = reml
        self.p = s.within.shape[0] - 1  # coefficients, intercept included
        self.d = s.n - self.p if reml else s.n
        self.nodes = log_ratios()
        place = -np.cos((np.arange(NODES) + 0.5) * np.pi / NODES)
        self.to_series = np.linalg.inv(np.polynomial.chebyshev.chebvander(place, NODES - 1))

    def sums(self, t: float) -> np.ndarray:
        """The group sums at ln(gamma) = t, interpolated inside its interval."""
        if t == -math.inf:
            return self.s.at_zero
        i = min(max(int((t - LOWEST) // WIDTH), 0), len(self.nodes) - 1)
        x = (t - LOWEST - (i + 0.5) * WIDTH) / (WIDTH / 2)
        return np.polynomial.chebyshev.chebvander([x], NODES - 1)[0] @ (self.to_series @ self.s.at_nodes[i])

    def solve(self, sums: np.ndarray):
        """(A, -dA/dgamma, log-determinant, coefficients, residual cross-product) for given sums."""
        between, slope, logdet = _unpack(sums, self.p + 1)
        a, p = self.s.within + between, self.p
        beta = np.linalg.solve(a[:p, :p], a[:p, p])
        return a, slope, logdet, beta, float(a[p, p] - beta @ a[:p, p])

    def objective(self, sums: np.ndarray) -> float:
        """-2 log-likelihood with the coefficients and sigma2 at their best."""
        a, _, logdet, _, q = self.solve(sums)
        value = self.d * (math.log(2 * math.pi * max(q, 1e-300) / self.d) + 1.0) + logdet
        return value + (float(np.linalg.slogdet(a[: self.p, : self.p])[1]) if self.reml else 0.0)

    def score(self, t: float) -> float:
        """Derivative of the objective in gamma at ln(gamma) = t."""
        sums = self.sums(t)
        a, slope, _, beta, q = self.solve(sums)
        v = np.append(-beta, 1.0)
        value = float(sums[0]) - self.d * float(v @ slope @ v) / q
        if self.reml:
            value -= float(np.trace(np.linalg.solve(a[: self.p, : self.p], slope[: self.p, : self.p])))
        return value

    def best(self) -> float:
        """The ln(gamma) of the largest likelihood; minus infinity for gamma = 0."""
        values = np.array([[self.objective(sums) for sums in interval] for interval in self.s.at_nodes])
        i = int(values.min(axis=1).argmin())
        ends = LOWEST + WIDTH * np.arange(len(self.nodes) + 1)
        while i > 0 and self.score(ends[i]) > 0:
            i -= 1
        while i < len(self.nodes) - 1 and self.score(ends[i + 1]) < 0:
            i += 1
        lo, hi = ends[i], ends[i + 1]
        if i == 0 and self.score(lo) > 0:
            return -math.inf
        while hi - lo > 1e-14 * max(1.0, abs(lo)):
            mid = 0.5 * (lo + hi)
            if mid in (lo, hi):
                break
            lo, hi = (lo, mid) if self.score(mid) > 0 else (mid, hi)
        t = 0.5 * (lo + hi)
        return -math.inf if self.objective(self.s.at_zero) <= self.objective(self.sums(t)) else t


def has_maximum(s: GroupSummary, reml: bool = False) -> bool:
    """Whether the likelihood has one finite maximum.

    It has none where a feature is constant or follows from the others, where
    every group has a single row (the two variances can't be told apart), and
    where slopes and group intercepts fit the rows perfectly (it grows without
    limit as sigma2 falls to 0).  The restricted likelihood has none either
    where the coefficients use up all that differences between groups tell.
    """
    total = s.within + s.between
    p = len(total) - 1
    spread = np.diag(total)[1:]
    if s.max_size < 2 or np.any(spread <= s.n * (CONSTANT * s.center) ** 2):
        return False
    scale = np.sqrt(spread)
    inside = s.within[1:, 1:] / np.outer(scale, scale)
    if p > 1 and np.linalg.matrix_rank(total[1:p, 1:p] / np.outer(scale[:-1], scale[:-1]), tol=1e-10) < p - 1:
        return False
    slopes = int(np.linalg.matrix_rank(inside[:-1, :-1], tol=1e-10)) if p > 1 else 0
    if reml and s.groups + slopes <= p:
        return False
    free = s.n - s.groups - slopes
    along = inside[:-1, -1]
    left = inside[-1, -1] - along @ np.linalg.pinv(inside[:-1, :-1], rcond=1e-10, hermitian=True) @ along
    return bool(free > 0 and left > PERFECT)


@dataclass(frozen=True)
class MixedFit:
    """Estimates of one fit; all of them NaN where the likelihood has no maximum."""

    method: str
    features: tuple[str, ...]
    summary: GroupSummary
    sigma2: float
    tau2: float
    beta: np.ndarray  # (intercept, slopes...) on the original scale
    cov: np.ndarray
    log_likelihood: float
    converged: bool

    @property
    def k(self) -> int:
        return len(self.beta) + 2

    @property
    def aic(self) -> float | None:
        return None if self.method == "reml" else -2 * self.log_likelihood + 2 * self.k

    @property
    def bic(self) -> float | None:
        return None if self.method == "reml" else -2 * self.log_likelihood + self.k * math.log(self.summary.n)

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.where(np.diag(self.cov) > 0, np.diag(self.cov), math.nan))

    def stats_row(self) -> tuple:
        s = self.summary
        return (
            self.method, s.n, s.groups, s.min_size, s.n / s.groups, s.max_size, self.sigma2, self.tau2,
            self.log_likelihood, self.k, self.aic, self.bic,
        )

    def coefficient_rows(self, terms: Sequence[str], level: float = 0.95) -> list[tuple]:
        crit = dist.normal_ppf(0.5 + level / 2.0)
        rows = []
        for term, b, se in zip(terms, self.beta, self.std_errors()):
            z = b / se if se > 0 else math.nan
            rows.append((term, b, se, z, dist.normal_two_sided_p(z), b - crit * se, b + crit * se))
        return rows

    def mean_residual(self, means: dict[str, Column], y_mean: Column) -> Column:
        out = y_mean - F.lit(float(self.beta[0]))
        for f, b in zip(self.features, self.beta[1:]):
            out = out - F.lit(float(b)) * means[f]
        return out

    def shrinkage(self, n: Column) -> Column:
        """tau2 n / (sigma2 + n tau2): the weight of a group's mean residual."""
        if self.tau2 <= 0:
            return F.lit(0.0)
        return F.lit(self.tau2) * n / (F.lit(self.sigma2) + n * F.lit(self.tau2))


STATS_SCHEMA = (
    "method string, n bigint, groups bigint, min_group_size bigint, mean_group_size double, "
    "max_group_size bigint, sigma2 double, tau2 double, log_likelihood double, k bigint, aic double, bic double"
)


def model_rows(df: DataFrame, label: str, features: Sequence[str], group: str) -> DataFrame:
    """Rows with a group key and every model column present."""
    return df.where(F.col(group).isNotNull() & all_present([*features, label]))


def group_table(rows: DataFrame, label: str, features: Sequence[str], group: str) -> DataFrame:
    """Per group: size, means and population co-moments of (x..., y)."""
    cols = [*features, label]
    exprs = [F.count(F.lit(1)).alias("_n")] + [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            exprs.append(F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}"))
    return rows.groupBy(group).agg(*exprs)


def group_totals(groups: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows, groups, smallest and largest group, overall means and pooled within cross-products.

    ``k`` is the number of model columns (features plus label).
    """
    return groups.groupBy(*by).agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("groups"), F.min("_n").alias("min_size"), F.max("_n").alias("max_size"),
        F.array(*[F.sum(F.col(f"_m{i}") * F.col("_n")) / F.sum("_n") for i in range(k)]).alias("center"),
        F.array(*[F.sum(F.col("_n") * F.col(f"_c{i}_{j}")) for i in range(k) for j in range(i, k)]).alias("within"),
    )


def ratio_sums(groups: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The sums over groups that a likelihood needs, at gamma = 0 and at every node: (by..., log_ratio, sums).

    ``groups`` holds the overall means in ``center``.  The result has a fixed
    number of rows for each value of ``by``.
    """
    points = [-math.inf, *log_ratios().ravel().tolist()]
    away = [F.lit(1.0), *[F.col(f"_m{i}") - F.col("center")[i] for i in range(k)]]
    rows = groups.select(
        *by, F.col("_n").cast("double").alias("_n"), *[d.alias(f"_d{i}") for i, d in enumerate(away)],
        F.explode(F.array(*map(F.lit, points))).alias("log_ratio"),
    ).withColumn("_w", F.col("_n") / (1 + F.col("_n") * F.exp("log_ratio")))
    pairs = [F.col(f"_d{a}") * F.col(f"_d{b}") for a in range(k + 1) for b in range(a, k + 1)]
    sums = [F.sum(F.col("_w") * pair) for pair in pairs]
    sums += [F.sum(F.col("_w") * F.col("_w") * pair) for pair in pairs]
    sums.append(F.sum(F.log1p(F.col("_n") * F.exp("log_ratio"))))
    return rows.groupBy(*by, "log_ratio").agg(F.array(*sums).alias("sums"))


def _summary(totals, curve: Sequence[tuple[float, Sequence[float]]]) -> GroupSummary:
    """A summary from one row of ``group_totals`` and its rows of ``ratio_sums``."""
    center = np.array(totals["center"], dtype=float)
    k = len(center)
    within = np.zeros((k + 1, k + 1))
    rows, cols = np.triu_indices(k)
    within[rows + 1, cols + 1] = within[cols + 1, rows + 1] = totals["within"]
    sums = np.array([s for _, s in sorted(curve, key=lambda point: point[0])], dtype=float)
    return GroupSummary(
        int(totals["n"]), int(totals["groups"]), int(totals["min_size"]), int(totals["max_size"]), center, within,
        sums[0], sums[1:].reshape(-1, NODES, sums.shape[1]),
    )


def summarize_groups(groups: DataFrame, k: int) -> GroupSummary:
    """Everything a fit to all groups reads, in two small jobs over the group table."""
    totals = group_totals(groups, k).collect()[0]
    if not totals["n"]:
        raise ValueError("no model rows")
    centred = groups.withColumn("center", F.array(*map(F.lit, totals["center"])))
    return _summary(totals, [(r["log_ratio"], r["sums"]) for r in ratio_sums(centred, k).collect()])


def fit_from_summary(summary: GroupSummary, features: Sequence[str], method: str = "reml") -> MixedFit:
    """Estimates at the largest likelihood, or NaN where there is none."""
    if method not in ("ml", "reml"):
        raise ValueError("method is 'ml' or 'reml'")
    p = len(features) + 1
    if not has_maximum(summary, method == "reml"):
        nothing = np.full(p, math.nan)
        return MixedFit(method, tuple(features), summary, math.nan, math.nan, nothing, np.full((p, p), math.nan), math.nan, False)
    prof = _Profile(summary, method == "reml")
    t = prof.best()
    sums = prof.sums(t)
    a, _, _, beta_c, q = prof.solve(sums)
    sigma2 = q / prof.d
    cov_c = sigma2 * np.linalg.inv(a[:p, :p])
    # Back from centred variables: intercept = centred intercept + mean(y) - sum b_j mean(x_j).
    back = np.eye(p)
    back[0, 1:] = -summary.center[:-1]
    beta = back @ beta_c
    beta[0] += summary.center[-1]
    return MixedFit(
        method, tuple(features), summary, sigma2, math.exp(t) * sigma2, beta, back @ cov_c @ back.T,
        -0.5 * prof.objective(sums), True,
    )


def fit_mixed(
    df: DataFrame, label: str, features: Sequence[str], group: str, method: str = "reml"
) -> tuple[MixedFit, DataFrame]:
    """Fit the random-intercept model; returns the fit and the group table it used."""
    rows = model_rows(df, label, features, group)
    groups = group_table(rows, label, features, group)
    summary = summarize_groups(groups, len(features) + 1)
    return fit_from_summary(summary, features, method), groups


PART_FITS = (
    "n bigint, groups bigint, estimates array<double>, std_errors array<double>, sigma2 double, tau2 double, "
    "log_likelihood double, converged boolean"
)


def fit_mixed_parts(groups: DataFrame, features: Sequence[str], by: Sequence[str], method: str = "ml") -> DataFrame:
    """One fit for each value of ``by``, a column of the group table, side by side on the executors.

    Returns ``by`` and the columns of ``PART_FITS``; ``estimates`` and
    ``std_errors`` start with the intercept.  Where a part's likelihood has no
    single finite maximum, ``converged`` is false and its numbers are NULL;
    the other parts are not affected.
    """
    by, features, k = list(by), list(features), len(features) + 1
    totals = group_totals(groups, k, by)
    centred = null_safe_join(groups, totals.select(*by, "center"), by)
    curves = ratio_sums(centred, k, by).groupBy(*by).agg(F.collect_list(F.struct("log_ratio", "sums")).alias("curve"))

    def number(v: float) -> float | None:
        return None if math.isnan(v) else float(v)

    def fit(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                f = fit_from_summary(_summary(r, [(c["log_ratio"], c["sums"]) for c in r["curve"]]), features, method)
                rows.append((
                    *[r[c] for c in by], f.summary.n, f.summary.groups, [number(b) for b in f.beta],
                    [number(s) for s in f.std_errors()], number(f.sigma2), number(f.tau2), number(f.log_likelihood), f.converged,
                ))
            yield pd.DataFrame(rows, columns=schema.names, dtype=object)

    schema = T.StructType([*[groups.schema[c] for c in by], *T.StructType.fromDDL(PART_FITS).fields])
    return null_safe_join(totals, curves, by).mapInPandas(fit, schema)


def group_effects(fit: MixedFit, groups: DataFrame, group: str) -> DataFrame:
    """(group, n, effect): each group's conditional mean of u at the fitted variances.

    effect = tau2 n / (sigma2 + n tau2) times the group's mean residual
    y - Xb; NULL without a fit.  Stays distributed: one row per group,
    computed on the group table.
    """
    k = len(fit.features)
    means = {f: F.col(f"_m{i}") for i, f in enumerate(fit.features)}
    resid = fit.mean_residual(means, F.col(f"_m{k}"))
    effect = fit.shrinkage(F.col("_n")) * resid + F.lit(0.0) if fit.converged else F.lit(None).cast("double")
    return groups.select(group, F.col("_n").alias("n"), effect.alias("effect"), F.col(f"_m{k}").alias("mean_y"))
