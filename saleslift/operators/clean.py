"""Projection, filter and cleaning steps, each a DataFrame-to-DataFrame function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslift.functions.columns import all_present, parse_decimal


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows equal in every column (or in ``subset``) count once.

    NULL equals NULL and NaN equals NaN here.  The aggregate runs map-side
    first, so many copies of one row never reach a single task.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose given columns are all neither NULL nor NaN."""
    return df.where(all_present(cols))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any NULL, or NaN in a float column.  Text such as 'NA' stays."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def at_least(df: DataFrame, col: str, bound: float) -> DataFrame:
    """Rows whose ``col`` is at least ``bound``; NULL and NaN fail.

    Copies are not merged.  NaN compares above every number in Spark, so it
    is excluded explicitly.
    """
    return df.where((F.col(col) >= F.lit(bound)) & ~F.isnan(col))


def replace_below_with_mean(df: DataFrame, col: str, bound: float, out: str) -> DataFrame:
    """Add ``out``: values below ``bound`` become the mean of those at or above it.

    NULL and NaN stay as they are.  The mean is a scalar subquery kept in
    the plan, not a value collected and pasted back as a literal.
    """
    valid = (F.col(col) >= F.lit(bound)) & ~F.isnan(col)
    mean = df.agg(F.avg(F.when(valid, F.col(col)))).scalar()
    return df.withColumn(out, F.when(F.col(col) < F.lit(bound), mean).otherwise(F.col(col)))


def sentinel_to_null(df: DataFrame, cols: Sequence[str], sentinel: str = "NA") -> DataFrame:
    """Exactly ``sentinel`` becomes NULL; other text is read as a decimal number.

    Text that does not read as a number also becomes NULL.
    """
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(sentinel), F.lit(None).cast("double")).otherwise(parse_decimal(c)) for c in cols}
    )


def text_to_number_or_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Text columns as doubles: numbers read, anything else (NA, NULL, junk) becomes 0."""
    return df.withColumns({c: F.coalesce(parse_decimal(c), F.lit(0.0)) for c in cols})


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL in the given numeric columns becomes 0."""
    return df.fillna(0, subset=list(cols))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Columns under new names, by their old ones; the others keep theirs."""
    return df.withColumnsRenamed(mapping)

