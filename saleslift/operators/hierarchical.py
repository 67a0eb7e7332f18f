"""Group-level intercepts and slopes with a shared normal population (empirical Bayes).

Model: within group g, y = X b_g + e with e ~ Normal(0, sigma²), and the
group coefficients b_g ~ Normal(mu, T) around a population mean.  Given mu, T
and sigma², each group's posterior is the conjugate normal update

    V_g = (X_gᵀX_g / sigma² + T⁻¹)⁻¹,   m_g = V_g (X_gᵀy_g / sigma² + T⁻¹ mu),

which shrinks small or noisy groups toward the population.  The population is
found by expectation-maximisation: mu and T become the mean and the spread of
the groups' posteriors, sigma² the expected squared residual, until they settle.
Every group counts, also one with fewer rows than coefficients, or one in
which a column never varies.

Data pass: every task reduces its rows to (n, XᵀX, Xᵀy, yᵀy) per group with
NumPy; the per-task rows of a group (at most one per task) are merged by a
grouped pandas step.  A group holding most of the table is therefore
combined across all tasks, never gathered into one.  Each step of the
population estimate is one aggregate over the group table, and the posteriors
are computed per group, distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CROSS_SCHEMA = "grp bigint, n bigint, xtx array<double>, xty array<double>, yty double"


def _per_task(group: str, features: Sequence[str], label: str):
    p = len(features) + 1

    def reduce(batches):
        acc: dict = {}
        for pdf in batches:
            for g, sub in pdf.groupby(group, sort=False):
                x = np.column_stack([np.ones(len(sub)), sub[list(features)].to_numpy(dtype=float)])
                y = sub[label].to_numpy(dtype=float)
                n, xtx, xty, yty = acc.get(g, (0, np.zeros((p, p)), np.zeros(p), 0.0))
                acc[g] = (n + len(sub), xtx + x.T @ x, xty + x.T @ y, yty + float(y @ y))
        if acc:
            yield pd.DataFrame({
                "grp": list(acc), "n": [v[0] for v in acc.values()],
                "xtx": [v[1].ravel().tolist() for v in acc.values()],
                "xty": [v[2].tolist() for v in acc.values()], "yty": [v[3] for v in acc.values()],
            })

    return reduce


def _merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "grp": [pdf["grp"].iloc[0]], "n": [int(pdf["n"].sum())],
        "xtx": [np.sum(np.stack(pdf["xtx"].to_numpy()), axis=0).tolist()],
        "xty": [np.sum(np.stack(pdf["xty"].to_numpy()), axis=0).tolist()], "yty": [float(pdf["yty"].sum())],
    })


def group_cross_products(df: DataFrame, group: str, features: Sequence[str], label: str) -> DataFrame:
    """Per group: n, XᵀX and Xᵀy (intercept column first) and yᵀy."""
    rows = df.where(F.col(group).isNotNull()).select(F.col(group).cast("bigint").alias(group), *features, label)
    partial = rows.mapInPandas(_per_task(group, features, label), CROSS_SCHEMA)
    return partial.groupBy("grp").applyInPandas(_merge_group, CROSS_SCHEMA)


@dataclass(frozen=True)
class Population:
    mu: np.ndarray
    cov: np.ndarray
    sigma2: float
    groups: int

    def posterior(self, xtx: np.ndarray, xty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Means and covariances of the coefficients of groups, given their stacked cross-products."""
        precision = np.linalg.inv(self.cov)
        cov = np.linalg.inv(xtx / self.sigma2 + precision)
        return np.einsum("gij,gj->gi", cov, xty / self.sigma2 + precision @ self.mu), cov


def _stacked(pdf: pd.DataFrame, p: int) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(pdf["xtx"].to_numpy()).reshape(-1, p, p), np.stack(pdf["xty"].to_numpy())


EXPECTED_SCHEMA = "groups long, n long, mean array<double>, spread array<double>, squares double"


def _expected(pop: Population):
    """Sums over the groups of a task that the next population estimate needs."""
    p = len(pop.mu)

    def sums(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            xtx, xty = _stacked(pdf, p)
            m, v = pop.posterior(xtx, xty)
            spread = v + np.einsum("gi,gj->gij", m, m)
            squares = pdf["yty"].sum() - 2 * (m * xty).sum() + (xtx * spread).sum()
            away = m - pop.mu  # centred on the last estimate, so that the spread loses no digits
            yield pd.DataFrame({
                "groups": [len(pdf)], "n": [int(pdf["n"].sum())], "mean": [away.sum(axis=0).tolist()],
                "spread": [(v.sum(axis=0) + away.T @ away).ravel().tolist()], "squares": [float(squares)],
            })

    return sums


def _pooled(p: int):
    """Sums of the cross-products of a task's groups, in the columns of ``EXPECTED_SCHEMA``."""
    def sums(batches):
        for pdf in batches:
            if not pdf.empty:
                xtx, xty = _stacked(pdf, p)
                yield pd.DataFrame({
                    "groups": [len(pdf)], "n": [int(pdf["n"].sum())], "mean": [xty.sum(axis=0).tolist()],
                    "spread": [xtx.sum(axis=0).ravel().tolist()], "squares": [float(pdf["yty"].sum())],
                })

    return sums


def _totals(groups: DataFrame, sums, p: int) -> tuple[int, int, np.ndarray, np.ndarray, float]:
    """What ``sums`` gives over all tasks: one row of fixed size from each."""
    rows = groups.mapInPandas(sums, EXPECTED_SCHEMA).collect()
    if not rows:
        raise ValueError("no rows to fit")
    return (
        sum(r["groups"] for r in rows), sum(r["n"] for r in rows), np.sum([r["mean"] for r in rows], axis=0),
        np.sum([r["spread"] for r in rows], axis=0).reshape(p, p), sum(r["squares"] for r in rows),
    )


def estimate_population(groups: DataFrame, p: int, steps: int = 100, tolerance: float = 0.005) -> Population:
    """(mu, T, sigma²) by expectation-maximisation over all groups of the table.

    Starts from one fit to all rows.  Stops when no coefficient's mean moves
    by more than ``tolerance`` of its spread, and no spread by more than that
    share of itself, or after ``steps`` rounds.
    """
    k, n, xty, xtx, yty = _totals(groups, _pooled(p), p)
    mu = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    pop = Population(mu, np.eye(p) * max(yty / n, 1e-12), max((yty - mu @ xty) / n, 1e-12 * yty / n, 1e-300), k)
    for _ in range(steps):
        _, _, away, spread, squares = _totals(groups, _expected(pop), p)
        step = away / k
        cov = spread / k - np.outer(step, step)
        cov = (cov + cov.T) / 2 + 1e-12 * np.trace(cov) / p * np.eye(p)
        before, sd = np.sqrt(np.diag(pop.cov)), np.sqrt(np.diag(cov))
        pop = Population(pop.mu + step, cov, max(squares / n, 1e-300), k)
        if np.all(np.abs(step) <= tolerance * sd) and np.all(np.abs(sd - before) <= tolerance * before):
            break
    return pop


POSTERIOR_SCHEMA = "grp bigint, n bigint, term int, mean double, sd double"


def group_posteriors(groups: DataFrame, pop: Population) -> DataFrame:
    """(group, n, term index, posterior mean, posterior sd) for every group and coefficient."""
    p = len(pop.mu)

    def post(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m, v = pop.posterior(*_stacked(pdf, p))
            yield pd.DataFrame({
                "grp": np.repeat(pdf["grp"].to_numpy(), p), "n": np.repeat(pdf["n"].to_numpy(), p),
                "term": np.tile(np.arange(p, dtype=np.int32), len(pdf)), "mean": m.ravel(),
                "sd": np.sqrt(np.einsum("gii->gi", v).clip(0)).ravel(),
            })

    return groups.mapInPandas(post, POSTERIOR_SCHEMA)
