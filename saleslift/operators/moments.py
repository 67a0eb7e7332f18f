"""Count, means and centred co-moments of numeric columns in one pass.

Every Gaussian linear model here depends on the rows only through these.
For a few columns the moments are one Spark aggregate of ``avg`` and
``covar_pop``, which merge partial results exactly (pairwise Welford
updates) map-side.  A wide matrix needs p(p+1)/2 covariance buffers, more
than whole-stage code generation accepts, so there each task reduces its
Arrow batches to (n, mean, centred cross-products) with NumPy and emits one
row; those rows are merged with the parallel update of Chan, Golub and
LeVeque (1979), first across a bounded number of tasks and then on the
driver.  No observation leaves its task, and only p x p matrices reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, column means and population covariance matrix."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)

    def select(self, names: Sequence[str]) -> Moments:
        idx = [self.index(n) for n in names]
        return Moments(tuple(names), self.n, self.mean[idx], self.cov[np.ix_(idx, idx)])

    def cross_products(self) -> np.ndarray:
        """Uncentred XᵀX of the columns (no intercept column)."""
        return self.n * (self.cov + np.outer(self.mean, self.mean))


def moment_exprs(cols: Sequence[str], prefix: str = "") -> list:
    exprs = [F.count(F.lit(1)).alias(f"{prefix}n")]
    exprs += [F.avg(c).alias(f"{prefix}m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            exprs.append(F.covar_pop(a, cols[j]).alias(f"{prefix}c{i}_{j}"))
    return exprs


def moments_from_row(row, cols: Sequence[str], prefix: str = "") -> Moments:
    k = len(cols)
    n = int(row[f"{prefix}n"] or 0)
    mean = np.array([row[f"{prefix}m{i}"] if n else np.nan for i in range(k)], dtype=float)
    cov = np.full((k, k), np.nan)
    for i in range(k):
        for j in range(i, k):
            v = row[f"{prefix}c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return Moments(tuple(cols), n, mean, cov)


WIDE_MATRIX = 6
MERGE_TASKS = 64


def _merge(parts):
    """Combine (n, mean, m2) triples with the parallel update; empty parts are skipped."""
    n, mean, m2 = 0, None, None
    for k, mb, m2b in parts:
        if k == 0:
            continue
        if n == 0:
            n, mean, m2 = k, np.array(mb, dtype=float), np.array(m2b, dtype=float)
            continue
        delta = np.asarray(mb) - mean
        total = n + k
        m2 = m2 + m2b + np.outer(delta, delta) * (n * k / total)
        mean = mean + delta * (k / total)
        n = total
    return n, mean, m2


def merge_moments(parts: Sequence[Moments]) -> Moments:
    """Moments of all rows from those of disjoint parts."""
    n, mean, m2 = _merge((m.n, m.mean, m.n * m.cov) for m in parts)
    if not n:
        return parts[0]
    return Moments(parts[0].names, int(n), mean, m2 / n)


def _split_frame(pdf: pd.DataFrame):
    """(part, n, mean, cross-products) of each part of a batch; the first column names the part."""
    for part, rows in pdf.groupby("part", sort=False):
        x = rows.iloc[:, 1:].to_numpy(dtype=float)
        # Centred on the first row before averaging, a constant column has variance 0 exactly.
        d = x - x[0]
        shift = d.mean(axis=0)
        d -= shift
        yield part, (len(x), x[0] + shift, d.T @ d)


def _saved_frame(pdf: pd.DataFrame):
    for part, n, mean, m2 in zip(pdf["part"], pdf["n"], pdf["mean"], pdf["m2"]):
        mean = np.asarray(mean, dtype=float)
        yield part, (int(n), mean, np.asarray(m2, dtype=float).reshape(len(mean), -1))


def _reducer(read):
    """One row per part from all batches of a task, each turned into partial moments by ``read``."""
    def reduce_batches(batches):
        found: dict[str, tuple] = {}
        for pdf in batches:
            for part, triple in read(pdf):
                found[part] = _merge([found[part], triple]) if part in found else triple
        if found:
            yield pd.DataFrame({
                "part": list(found), "n": [n for n, _, _ in found.values()],
                "mean": [m.tolist() for _, m, _ in found.values()], "m2": [c.ravel().tolist() for _, _, c in found.values()],
            })

    return reduce_batches


PARTIAL_SCHEMA = "part string, n long, mean array<double>, m2 array<double>"


def moments_by(df: DataFrame, cols: Sequence[str], part: str | Column) -> dict[str, Moments]:
    """Moments of each part of the rows in one pass, for a few parts such as the sides of a split.

    Each task reduces its rows to one row per part; those are merged in two
    levels (see module notes).  A part without rows is absent.
    """
    part = F.col(part) if isinstance(part, str) else part
    rows = df.select(part.cast("string").alias("part"), *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    partial = rows.mapInPandas(_reducer(_split_frame), PARTIAL_SCHEMA)
    if partial.rdd.getNumPartitions() > MERGE_TASKS:
        partial = partial.repartition(MERGE_TASKS).mapInPandas(_reducer(_saved_frame), PARTIAL_SCHEMA)
    parts: dict[str, list] = {}
    for r in partial.collect():
        parts.setdefault(r["part"], []).append((r["n"], np.array(r["mean"]), np.array(r["m2"]).reshape(len(cols), -1)))
    merged = {name: _merge(found) for name, found in parts.items()}
    return {name: Moments(tuple(cols), int(n), mean, m2 / n) for name, (n, mean, m2) in merged.items()}


def partition_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Moments from per-task NumPy reductions."""
    p = len(cols)
    nothing = Moments(tuple(cols), 0, np.full(p, np.nan), np.full((p, p), np.nan))
    return moments_by(df, cols, F.lit("all")).get("all", nothing)


def compute_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Moments of ``cols`` over ``df``; rows with a missing value must be dropped first."""
    if len(cols) >= WIDE_MATRIX:
        return partition_moments(df, cols)
    row = df.agg(*moment_exprs(cols)).collect()[0]
    return moments_from_row(row, cols)
