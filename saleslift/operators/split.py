"""Repeatable train/test splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslift.functions.columns import md5_bucket


def hash_split(df: DataFrame, key: str, seed: int = 42, train_percent: int = 80, out: str = "split") -> DataFrame:
    """``out`` is 'train' when md5 bucket of ``'<seed>:<key>'`` is below ``train_percent``.

    The split depends on the key alone: not on row order, partitioning or a
    random generator's state, so it is the same on every run and cluster.
    """
    bucket = md5_bucket(key, seed)
    return df.withColumn(out, F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test")))


def time_split(df: DataFrame, date_col: str, cutoff: dt.date | str, out: str = "split") -> DataFrame:
    """Train before ``cutoff``, test on or after it; a NULL date is in neither."""
    c = F.lit(cutoff).cast("date")
    return df.where(F.col(date_col).isNotNull()).withColumn(
        out, F.when(F.col(date_col) < c, F.lit("train")).otherwise(F.lit("test"))
    )
