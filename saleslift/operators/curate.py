"""Curated tables on plain Parquet: versioned snapshots merged by key.

A curated table is a folder of snapshots ``v=00000001``, ``v=00000002``, ...
Each run reads the newest *committed* snapshot (one whose write finished
and left ``_SUCCESS``), merges its new rows into it by key with a
deterministic rule, and writes the next snapshot.  Readers only ever see
committed snapshots, so a run that stops half-way leaves nothing visible,
and the merge rule -- the largest version of each key, or distinct rows --
gives the same table however often a run is repeated or in which order
inputs arrive.  Nothing is deleted.

Paths go through the Hadoop file system of the session, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from saleslift.operators.panel import latest_version

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """(number, committed) of every snapshot folder under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[len(_PREFIX):]), bool(done)))
    return sorted(found)


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed snapshot, if any."""
    done = [v for v, ok in _versions(spark, path) if ok]
    return f"{path}/{_PREFIX}{done[-1]:08d}" if done else None


def _next_snapshot(spark: SparkSession, path: str) -> str:
    taken = [v for v, _ in _versions(spark, path)]
    return f"{path}/{_PREFIX}{(max(taken) + 1 if taken else 1):08d}"


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest committed snapshot, or an empty table with ``schema``."""
    snap = latest_snapshot(spark, path)
    if snap is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snap)


def write_next(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as the next snapshot under ``path``."""
    target = _next_snapshot(spark, path)
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def merge_latest(
    spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Merge ``rows`` into the table at ``path``: one row per key, the largest by ``order``."""
    previous = read_current(spark, path, rows.schema)
    payload = [c for c in rows.columns if c not in keys]
    merged = latest_version(previous.unionByName(rows), keys, order, payload).select(*rows.columns)
    return write_next(spark, path, merged)


def replace_current(
    spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Publish ``rows`` as the whole table at ``path``: one row per key, the largest by ``order``.

    For inputs that are delivered complete: a corrected row takes the place of
    the old one, and a key that is no longer delivered disappears.
    """
    payload = [c for c in rows.columns if c not in keys]
    return write_next(spark, path, latest_version(rows, keys, order, payload).select(*rows.columns))


def merge_distinct(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Merge ``rows`` into the table at ``path`` as a set of distinct rows."""
    previous = read_current(spark, path, rows.schema)
    return write_next(spark, path, previous.unionByName(rows).dropDuplicates())
