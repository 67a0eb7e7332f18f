"""Global row positions without funnelling the table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslift.session import shared_dir


def ordered_positions(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out``, each row's place from 1 in ascending ``order``, delivered in that order.

    A window without a partition would pull every row into one task.
    Instead the table is range-partitioned and sorted, checkpointed to the
    shared folder so that both passes see the same partitions, and each row's
    position is its partition's offset (from a per-partition count, one row
    per partition) plus its place within the partition.
    """
    shared_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = blocks.select(
        "_pid", "_first",
        # One row per partition, so this small window is bounded by the partition count.
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_before")
        .sortWithinPartitions(out)
    )
