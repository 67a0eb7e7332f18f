"""Small result tables built on the driver from fitted scalars."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def plain(value):
    """A Python scalar for Spark: NumPy scalars unwrapped, NaN and infinities as NULL."""
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value


def small_frame(spark: SparkSession, rows: Iterable[Iterable], schema: str) -> DataFrame:
    """A DataFrame from a handful of result rows (fit statistics, coefficients)."""
    return spark.createDataFrame([tuple(plain(v) for v in row) for row in rows], schema)
