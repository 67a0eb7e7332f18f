"""Least squares with an intercept for every unit and for every period.

Model: y = X b + intercept of the unit + intercept of the period + e.  There
may be any number of units, but a unit has few rows, and there are only as
many periods as the calendar has.  Units are absorbed by subtracting their
means.  What is left of the period intercepts is a system with one equation
for each period (Frisch, Waugh and Lovell): its matrix and right-hand sides
are sums over units, which tasks add up and Spark adds together by period.
Only those sums reach the driver.

Standard errors are clustered: rows of one cluster may depend on each other in
any way.  They take one more pass, which adds up each cluster's scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslift.session import shared_dir

#: Share of a feature's variation within units below which the intercepts explain it whole.
EXPLAINED = 1e-10


@dataclass(frozen=True)
class AbsorbedFit:
    """Slopes and clustered standard errors; all None where the rows don't determine every slope."""

    n: int
    slopes: list[float | None]
    std_errors: list[float | None]


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of whole units, about a batch at a time.

    The rows of a unit follow each other, but need not lie in one batch.
    """
    begun: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = batch.column("unit").to_numpy()
        cut = int(np.searchsorted(unit, unit[-1]))
        if unit[-1] != last and (begun or cut):
            yield pa.Table.from_batches([*begun, batch.slice(0, cut)])
            begun = []
        begun.append(batch.slice(cut))
        last = unit[-1]
    if begun:
        yield pa.Table.from_batches(begun)


class Units:
    """The rows of whole units, each column less its mean over the unit."""

    def __init__(self, rows: pa.Table, periods: np.ndarray, width: int):
        _, self.first, self.unit, sizes = np.unique(
            rows.column("unit").to_numpy(), return_index=True, return_inverse=True, return_counts=True)
        self.count = len(sizes)
        self.size = sizes.astype(float)
        self.period = np.searchsorted(periods, rows.column("period").to_numpy())
        values = np.column_stack([rows.column(f"v{i}").to_numpy() for i in range(width)])
        # Taken from the unit's first row, a column that is constant in the unit becomes 0 exactly.
        self.values = self.centred(values - values[self.first[self.unit]])

    def centred(self, values: np.ndarray) -> np.ndarray:
        return values - (self.sums(values) / self.size[:, None])[self.unit]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of each column over each unit."""
        return np.column_stack([np.bincount(self.unit, v, minlength=self.count) for v in values.T])


def _period_sums(series: DataFrame, periods: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(matrix, right-hand sides) of the period intercepts, and the cross-products of the columns within units.

    ``width`` is the number of columns.  One row for each period, and one for
    the cross-products, leaves a task; equal ones are added by Spark.
    """
    n = len(periods)

    def reduce_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, products = np.zeros((n, n + width)), np.zeros(width * width)
        for rows in whole_units(batches):
            units = Units(rows, periods, width)
            held = np.zeros((units.count, n))
            np.add.at(held, (units.unit, units.period), 1)
            system[:, :n] += np.diag(held.sum(axis=0)) - held.T @ (held / units.size[:, None])
            for i, column in enumerate(units.values.T):
                system[:, n + i] += np.bincount(units.period, column, minlength=n)
            products += (units.values.T @ units.values).ravel()
        yield rows_of({-1: products, **dict(enumerate(system))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for period, sums in zip(batch.column("period").to_pylist(), batch.column("sums")):
                sums = sums.values.to_numpy()
                total[period] = total[period] + sums if period in total else sums
        if total:
            yield rows_of(total)

    def rows_of(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
            names=["period", "sums"])

    schema = "period int, sums array<double>"
    added = series.mapInArrow(reduce_units, schema).repartition("period").mapInArrow(add, schema)
    found = {r["period"]: r["sums"] for r in added.collect()}
    system = np.array([found[i] for i in range(n)])
    return system[:, :n], system[:, n:], np.array(found[-1]).reshape(width, width)


def _scores(series: DataFrame, periods: np.ndarray, effects: np.ndarray, slopes: np.ndarray, cluster: str) -> np.ndarray:
    """Sum over clusters of the outer product of the cluster's scores."""
    k = len(slopes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_units(batches):
            units = Units(rows, periods, k + 1)
            left = units.values - units.centred(effects[units.period])
            error = left[:, k] - left[:, :k] @ slopes
            sums = units.sums(left[:, :k] * error[:, None])
            yield pa.RecordBatch.from_arrays(
                [rows.column(cluster).combine_chunks().take(pa.array(units.first)), *[pa.array(s) for s in sums.T]], names=["cluster", *[f"g{i}" for i in range(k)]])

    kind = series.schema[cluster].dataType.simpleString()
    scores = series.mapInArrow(score, f"cluster {kind}, " + ", ".join(f"g{i} double" for i in range(k)))
    scores = scores.groupBy("cluster").agg(*[F.sum(f"g{i}").alias(f"g{i}") for i in range(k)])
    pairs = [F.sum(F.col(f"g{i}") * F.col(f"g{j}")) for i in range(k) for j in range(k)]
    return np.array(scores.agg(*pairs).first(), dtype=float).reshape(k, k)


def absorbed_least_squares(
    rows: DataFrame, label: str, features: Sequence[str], unit: Sequence[str], period: str, cluster: str
) -> AbsorbedFit:
    """Slopes of ``features`` with every unit's and every period's intercept absorbed.

    ``period`` is a date column and ``cluster`` one of the columns of
    ``unit``.  No column may hold a missing value.
    """
    shared_dir(rows.sparkSession)
    values = [F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate([*features, label])]
    series = rows.groupBy(*unit).agg(F.collect_list(F.struct(F.unix_date(period).alias("period"), *values)).alias("rows"))
    series = series.select(cluster, "rows").checkpoint(eager=True)  # read for the slopes and for their errors
    # Tasks read rows and not whole units at a time, so what they hold doesn't grow with the number of units.
    series = series.withColumn("unit", F.monotonically_increasing_id()).select("unit", cluster, F.inline("rows"))
    seen = series.groupBy("period").count().collect()
    n, k = sum(r["count"] for r in seen), len(features)
    undetermined = AbsorbedFit(n, [None] * k, [None] * k)
    if not n:
        return undetermined
    periods = np.array(sorted(r["period"] for r in seen))
    matrix, sides, within = _period_sums(series, periods, k + 1)
    effects = np.linalg.pinv(matrix, rcond=1e-10, hermitian=True) @ sides
    left = within - sides.T @ effects
    a, spread = left[:k, :k], np.diag(left)[:k]
    if np.any(spread <= EXPLAINED * np.diag(within)[:k]):
        return undetermined
    scale = np.sqrt(spread)
    if np.linalg.matrix_rank(a / np.outer(scale, scale), tol=1e-10) < k:
        return undetermined
    inverse = np.linalg.inv(a / np.outer(scale, scale)) / np.outer(scale, scale)
    slopes = inverse @ left[:k, k]
    errors = inverse @ _scores(series, periods, effects, slopes, cluster) @ inverse
    return AbsorbedFit(n, slopes.tolist(), np.sqrt(np.diag(errors).clip(0)).tolist())
