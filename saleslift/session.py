"""Session helpers: a local session for command-line runs and the shared folder.

Jobs that publish tables or cut lineage write under the folder that the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to
every executor.  Only a local-mode session without the setting gets a fresh
private folder, since there the driver and the executors share one machine.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("saleslift")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder all executors share; set one only in local mode.

    On a cluster the setting is required: a folder on the driver's disk
    would not be readable by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="saleslift-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder that every executor can reach"
    )


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's published tables, keyed by the job and its input.

    Runs over the same input land in the same folder, so reruns and restarts
    merge into the same tables; a different input gets its own folder.
    """
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/saleslift/{job}/{tag}"


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A fresh folder for one run's published tables, under the job's folder.

    Report outputs are written once into a new folder per run and never
    overwrite an earlier run's files; the newest run folder is the latest
    report.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_dir(spark, job, source)}/run={stamp}-{uuid.uuid4().hex[:8]}"
