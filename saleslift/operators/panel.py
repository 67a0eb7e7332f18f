"""Weekly panel operators: current versions of a feed, joins, calendar and series features.

Series are (store_id, dept) ordered by week.  All series features are
emitted in one ``select`` over one window specification, so the plan has a
single exchange and sort for all of them.  Series are short (one row per
week), and hashing on both keys spreads a store with many departments over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | tuple[str, Column]], payload: Sequence[str]
) -> DataFrame:
    """One row per key: the one that is largest by ``order`` (compared left to right).

    Computed as ``max`` of a struct, an aggregate that runs map-side before
    the shuffle, so exact copies and repeated loads of one hot key collapse
    before they reach a single task, and no window sort is needed.  An order
    item given as ``(name, column)`` whose name is also a payload column is
    carried once, not twice.
    """
    fields, named = [], set()
    for i, item in enumerate(order):
        name, column = item if isinstance(item, tuple) else (f"_o{i}", item)
        fields.append(column.alias(name))
        named.add(name)
    fields += [F.col(p) for p in payload if p not in named]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def sales_version_order() -> list[tuple[str, Column]]:
    """Latest load first; ties to the larger sales (NULL lowest), then the larger file name."""
    return [
        ("loaded_at", F.col("loaded_at")),
        ("_has_sales", F.col("weekly_sales").isNotNull()),
        ("weekly_sales", F.col("weekly_sales")),
        ("source_file", F.col("source_file")),
        ("is_holiday", F.col("is_holiday")),
    ]


def date_parts(date: str) -> list[Column]:
    """Calendar year and month, and the ISO 8601 week number."""
    d = F.col(date)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.weekofyear(d).alias("week")]


def series_window(keys: Sequence[str], time: str):
    return Window.partitionBy(*keys).orderBy(time)


def lag_value(value: str, w) -> Column:
    """Previous row's value in the series, whatever the gap; NULL on the first row."""
    return F.lag(value, 1).over(w)


def rolling_mean(value: str, w, rows: int, include_current: bool = True) -> Column:
    """Mean of non-NULL values over the current row and up to ``rows - 1`` before it,
    or over up to ``rows`` rows before it when ``include_current`` is False."""
    frame = w.rowsBetween(1 - rows, 0) if include_current else w.rowsBetween(-rows, -1)
    return F.avg(value).over(frame)


def previous_period_value(value: str, time: str, w, days: int = 7) -> Column:
    """Value of the row exactly ``days`` earlier in the series, else NULL.

    With one row per (series, time) the row exactly one period back, if any,
    is the previous row, so this shares the window of the lag feature.
    """
    prev_time = F.lag(time, 1).over(w)
    return F.when(F.datediff(F.col(time), prev_time) == days, F.lag(value, 1).over(w))
