"""Exact and approximate quantiles per group, safe for hot groups.

An exact percentile aggregate keeps every distinct value of a group in one
task.  ``cumulative_counts`` instead counts copies of a value map-side, sorts
the counted values over all tasks and numbers them with running totals, so
neither a group that holds a third of the table nor a column with two values
lands in one place.  Quartiles, whiskers and outliers are aggregates over
that one table.  Interpolation is linear between the values at positions
floor(f (n - 1)) and the next, counting from 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslift.functions.columns import is_present, null_safe_join
from saleslift.session import shared_dir


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each row how many values came before it in its task."""
    total = 0
    for batch in batches:
        copies = batch.column("copies").to_numpy()
        ends = total + np.cumsum(copies)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - copies)], names=[*batch.schema.names, "_start"])
        total = int(ends[-1]) if len(ends) else total


def cumulative_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Each value of each group once: (groups..., value, copies, before, n).

    ``before`` counts the group's smaller values and ``n`` all its values;
    NULL and NaN are left out, and NULL keys form a group.  The counted values
    are sorted into ranges and saved to the shared folder, so that a task's
    running totals and the totals of the tasks before it fit together.
    """
    groups = list(groups)
    counted = (
        df.select(*groups, F.col(value).cast("double").alias("value")).where(is_present("value"))
        .groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("copies"))
    )
    shared_dir(df.sparkSession)
    placed = counted.orderBy(*groups, "value").withColumn("_task", F.spark_partition_id())
    schema = T.StructType([*placed.schema.fields, T.StructField("_start", T.LongType())])
    ranges = placed.mapInArrow(_running, schema).checkpoint(eager=True)
    blocks = ranges.groupBy(*groups, "_task").agg(F.sum("copies").alias("_size"), F.min("_start").alias("_first"))
    # A group has one block for each task at most.
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *groups, "_task", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_size").over(whole).alias("n"),
    )
    return null_safe_join(ranges, offsets, [*groups, "_task"]).select(
        *groups, "value", "copies", (F.col("_start") + F.col("_shift")).alias("before"), "n"
    )


def _quantile(fraction: float) -> F.Column:
    """Aggregate over ``cumulative_counts`` rows of a group: its quantile at ``fraction``."""
    place = F.lit(fraction) * (F.col("n") - 1)
    at = F.floor(place)

    def value_at(position: F.Column) -> F.Column:
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("copies")), F.col("value")))

    low, high, share = value_at(at), value_at(at + 1), F.max(place - at)
    return F.when(share > 0, low + share * (high - low)).otherwise(low)


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, fractions: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group (NULL keys form a group): ``n`` and one column per fraction.

    NULL and NaN values are left out; a group without any value is absent.
    """
    return _quantiles(cumulative_counts(df, groups, value), groups, fractions, names)


def _quantiles(ranked: DataFrame, groups: Sequence[str], fractions: Sequence[float], names: Sequence[str]) -> DataFrame:
    found = ranked.groupBy(*groups).agg(F.max("n").alias("n"), *[_quantile(f).alias(c) for f, c in zip(fractions, names)])
    return found.where("n IS NOT NULL")


def approx_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, fractions: Sequence[float], names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: exact ``n`` and sketch quantiles, each an actual value of the group.

    The rank of each returned value is within ``n / accuracy`` of the target;
    the sketch merges map-side, so memory per group is bounded.
    """
    vals = df.where(is_present(value))
    agg = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(fractions), accuracy).alias("_q")
    )
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def box_stats(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts per group."""
    ranked = cumulative_counts(df, groups, value)
    q = _quantiles(ranked, groups, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    fences = q.withColumns({"_lo": F.col("q1") - reach, "_hi": F.col("q3") + reach})
    marked = null_safe_join(ranked.drop("n"), fences, list(groups))
    low, high = F.col("value") < F.col("_lo"), F.col("value") > F.col("_hi")
    return marked.groupBy(*groups, "n", "q1", "median", "q3").agg(
        F.min(F.when(~low, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(~high, F.col("value"))).alias("upper_whisker"),
        F.sum(F.when(low | high, F.col("copies")).otherwise(0)).alias("outliers"),
    )
