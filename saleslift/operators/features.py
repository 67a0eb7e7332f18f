"""Feature transforms: carry-over, standardisation, vectors and model formulas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslift.functions.columns import is_present


def adstock(
    df: DataFrame,
    group: str,
    time: str,
    key: str,
    outputs: dict[str, str],
    decay: float | dict[str, float],
    period_days: int = 7,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Geometric carry-over of spend per group over periods.

    For each output, x is the sum of its column over the group's rows of a
    period (NULL and NaN count as 0) and a = x + decay^g * a_prev, where g is
    the number of periods since the group's previous period with a row; a = x
    in the first period.  Returns one row per ``key`` with its group, time, the
    columns to ``keep`` and the adstock of its group and period.  ``decay`` is
    one rate, or one for each output.

    Rows are first reduced to one per (group, period) with a map-side
    aggregate, so a group's series is bounded by the calendar, not by its row
    count.  The recurrence then runs JVM-side over each group's ordered series
    with the ``aggregate`` higher-order function.
    """
    outs = list(outputs)
    rates = decay if isinstance(decay, dict) else dict.fromkeys(outs, decay)
    per_period = df.groupBy(group, time).agg(
        *[F.sum(F.when(is_present(c), F.col(c)).otherwise(F.lit(0.0))).alias(o) for o, c in outputs.items()]
    )
    series = per_period.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(time), *[F.col(o) for o in outs]))).alias("_series")
    )
    element = "struct<" + ", ".join([f"{time}: date", *[f"{o}: double" for o in outs]]) + ">"

    def step(acc: Column, e: Column) -> Column:
        prev = F.try_element_at(acc, F.lit(-1))
        gap = F.datediff(e[time], prev[time]) / F.lit(float(period_days))
        carried = {o: F.coalesce(F.pow(F.lit(rates[o]), gap) * prev[o], F.lit(0.0)) for o in outs}
        return F.concat(acc, F.array(F.struct(e[time].alias(time), *[(e[o] + carried[o]).alias(o) for o in outs])))

    stocked = series.select(
        group, F.inline(F.aggregate("_series", F.array().cast(f"array<{element}>"), step))
    )
    return df.select(key, group, time, *keep).join(stocked, [group, time], "inner").select(key, group, time, *keep, *outs)


@dataclass(frozen=True)
class ScalerStats:
    """Training mean and population sd per column, kept for scaling and unscaling."""

    columns: tuple[str, ...]
    mean: tuple[float, ...]
    sd: tuple[float, ...]

    def z(self, col: str) -> Column:
        """(value - mean) / sd; 0 for a column constant on the training rows."""
        i = self.columns.index(col)
        if not self.sd[i] or self.sd[i] <= 0:
            return F.lit(0.0)
        return (F.col(col) - F.lit(self.mean[i])) / F.lit(self.sd[i])

    def unscale(self, col: str, z: Column) -> Column:
        i = self.columns.index(col)
        return F.lit(self.mean[i]) + F.lit(self.sd[i] or 0.0) * z

    def rows(self) -> list[tuple[str, float, float]]:
        return list(zip(self.columns, self.mean, self.sd))


def scaler_exprs(cols: Sequence[str], where: Column | None = None, prefix: str = "s_") -> list[Column]:
    exprs = []
    for i, c in enumerate(cols):
        v = F.col(c) if where is None else F.when(where, F.col(c))
        exprs += [F.avg(v).alias(f"{prefix}mean{i}"), F.stddev_pop(v).alias(f"{prefix}sd{i}")]
    return exprs


def scaler_from_row(row, cols: Sequence[str], prefix: str = "s_") -> ScalerStats:
    return ScalerStats(
        tuple(cols),
        tuple(row[f"{prefix}mean{i}"] for i in range(len(cols))),
        tuple(row[f"{prefix}sd{i}"] for i in range(len(cols))),
    )


def fit_scaler(df: DataFrame, cols: Sequence[str], where: Column | None = None) -> ScalerStats:
    """Mean and population sd of each column over the rows where ``where`` holds."""
    return scaler_from_row(df.agg(*scaler_exprs(cols, where)).collect()[0], cols)


def standardize(df: DataFrame, stats: ScalerStats, keep: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Keep columns plus ``z_<col>`` for every column of ``stats``."""
    return df.select(*keep, *[stats.z(c).alias(f"{prefix}{c}") for c in stats.columns])


def assemble_list(cols: Sequence[str], out: str = "features") -> Column:
    """The given numeric columns as one ordered ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(out)


def formula_design(df: DataFrame, formula: str, keep: Sequence[str] = ()) -> DataFrame:
    """Label and design columns from an R-style formula, via Spark ML's ``RFormula``.

    The design is a list with the implied intercept first.  Rows with a
    missing value in a formula column must be removed beforehand.
    """
    from pyspark.ml.feature import RFormula
    from pyspark.ml.functions import vector_to_array

    model = RFormula(formula=formula, featuresCol="_design", labelCol="label").fit(df)
    out = model.transform(df)
    design = F.concat(F.array(F.lit(1.0)), vector_to_array(F.col("_design")))
    return out.select(*keep, F.col("label").cast("double").alias("label"), design.alias("design"))
