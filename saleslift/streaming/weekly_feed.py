"""The weekly sales feed read as a stream, upserted into a current table.

``weekly_dept_sales`` lands as Parquet files; the stream reads them with the
declared schema.  Each micro-batch

* writes rows with a NULL dept or week to a quarantine folder of its own, and
* reduces its good rows to the latest version per (store_id, dept, week_date)
  and appends those versions to a change log.

The current table is the latest version per key over the whole change log
(latest ``loaded_at``, ties to the larger sales with NULL lowest, then the
larger file name).  That rule is associative, commutative and idempotent,
so the result does not depend on how rows fall into batches, how late a row
arrives, or whether a batch is written twice: a restart from the saved
progress (the checkpoint) may replay the last batch, and the replay changes
nothing.  No row is ever dropped for lateness, so no watermark is used.

Store-week totals are maintained incrementally: after each batch, the totals
of the store-weeks that batch touched are recomputed from the current rows
of those store-weeks only and appended to a totals log, whose newest entry
per store-week is the running total.  The change log is partitioned by
week, so that recomputation reads only the weeks the batch touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslift.operators.curate import latest_snapshot, write_next
from saleslift.operators.panel import latest_version, sales_version_order
from saleslift.session import output_dir
from saleslift.sources.tables import SCHEMAS, check_table, table_path

KEY = ("store_id", "dept", "week_date")
PAYLOAD = ("is_holiday", "weekly_sales", "loaded_at", "source_file")
STORE_WEEK = ("store_id", "week_date")


@dataclass(frozen=True)
class FeedPaths:
    changes: str
    quarantine: str
    totals: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> FeedPaths:
        return cls(f"{base}/changes", f"{base}/quarantine", f"{base}/totals", f"{base}/checkpoint")


def read_feed(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales feed under ``root`` as a stream with the declared schema.

    The feed is ``weekly_dept_sales.parquet`` under ``root``: either a folder
    that landing files are added to, or a single file.  A landed file without
    one of the columns, or with another type, fails the read.
    """
    reader = spark.readStream.schema(SCHEMAS["weekly_dept_sales"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, "weekly_dept_sales")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        if fs.listStatus(p):
            check_table(spark, path, SCHEMAS["weekly_dept_sales"], "weekly_dept_sales")
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "weekly_dept_sales.parquet").parquet(root)


def _reduce(rows: DataFrame) -> DataFrame:
    return latest_version(rows, KEY, sales_version_order(), list(PAYLOAD)).select(*KEY, *PAYLOAD)


def _log_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType(), True)])


def current_rows(spark: SparkSession, paths: FeedPaths, weeks: list | None = None) -> DataFrame:
    """The current version of every store-department-week seen so far (of ``weeks`` only, if given)."""
    schema = _log_schema(SCHEMAS["weekly_dept_sales"])
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(paths.changes)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return _reduce(spark.createDataFrame([], schema))
    log = spark.read.schema(schema).parquet(paths.changes)
    if weeks is not None:
        log = log.where(F.col("week_date").isin(weeks))  # prunes the week partitions of the log
    return _reduce(log.drop("batch"))


def store_week_totals_from(current: DataFrame) -> DataFrame:
    """depts and total sales (NULL when every value is NULL) per store-week of current rows."""
    return current.groupBy(*STORE_WEEK).agg(
        F.count(F.lit(1)).alias("depts"), F.sum("weekly_sales").alias("total_sales")
    )


def _apply_batch(paths: FeedPaths, with_totals: bool):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bad = batch.where(F.col("dept").isNull() | F.col("week_date").isNull())
        # A replayed batch finds its rows there already.
        if latest_snapshot(spark, f"{paths.quarantine}/batch={batch_id}") is None:
            write_next(spark, f"{paths.quarantine}/batch={batch_id}", bad)
        good = batch.where(F.col("dept").isNotNull() & F.col("week_date").isNotNull())
        # Partitioned by week, so a batch's totals read only the weeks it touched.
        (_reduce(good).withColumn("batch", F.lit(batch_id)).write.mode("append")
         .partitionBy("week_date").parquet(paths.changes))
        if with_totals:
            touched = good.select(*STORE_WEEK).distinct()
            # The weeks one batch touches are bounded by the calendar, not by the data.
            weeks = [r["week_date"] for r in good.select("week_date").distinct().collect()]
            current = current_rows(spark, paths, weeks).join(touched, list(STORE_WEEK), "left_semi")
            totals = store_week_totals_from(current).withColumn("batch", F.lit(batch_id))
            totals.write.mode("append").parquet(paths.totals)

    return apply


def run_upsert(
    spark: SparkSession, root: str, base: str | None = None, with_totals: bool = False,
    files_per_batch: int | None = None,
) -> FeedPaths:
    """Process every feed file available now, resuming from saved progress; returns the paths."""
    base = base or output_dir(spark, "weekly_feed", root)
    paths = FeedPaths.under(base)
    query = (
        read_feed(spark, root, files_per_batch).writeStream
        .foreachBatch(_apply_batch(paths, with_totals))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return paths


TOTALS_SCHEMA = "store_id bigint, week_date date, depts bigint, total_sales double, batch bigint"


def running_totals(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """The newest total of each store-week in the totals log."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(paths.totals)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        log = spark.read.schema(TOTALS_SCHEMA).parquet(paths.totals)
    else:
        log = spark.createDataFrame([], TOTALS_SCHEMA)
    newest = log.groupBy(*STORE_WEEK).agg(F.max_by(F.struct("depts", "total_sales"), "batch").alias("_t"))
    return newest.select(*STORE_WEEK, F.col("_t.depts").alias("depts"), F.col("_t.total_sales").alias("total_sales"))
