"""Helpers shared by the operators: saved tables, hashed numbers and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.session import shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a reread, not a
    recomputation, and later passes read only the columns they use.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/saleslift/llm/{name}-{uuid.uuid4().hex}"
    for paths in _watching:
        paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_watching: list[list[str]] = []


@contextmanager
def tables_saved() -> Iterator[list[str]]:
    """The paths of all tables that :func:`saved` writes while the context is open."""
    paths: list[str] = []
    _watching.append(paths)
    try:
        yield paths
    finally:
        _watching[:] = [w for w in _watching if w is not paths]


def remove_tables(spark: SparkSession, paths: Sequence[str]) -> None:
    """Delete tables that :func:`saved` wrote, once nothing reads them any more."""
    for path in paths:
        at = spark._jvm.org.apache.hadoop.fs.Path(path)
        at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


def uniform(*keys: Column | str) -> Column:
    """A repeatable number strictly between 0 and 1 from the values of ``keys``."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys), 12).cast("double")
    return (bits + 0.5) / float(1 << 52)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of the undirected ``edges``: one row (node, component) per node.

    ``component`` is the smallest node reachable.  Edges are rewired in
    alternating star steps until every node points at its smallest reachable
    node, in a number of steps that grows with the logarithm of the longest
    path.  Each step is two aggregations and joins over a saved table; no
    component is ever gathered in one place.  An edge with a null end is
    ignored; an empty table gives an empty result.
    """
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    # Every edge points from the larger node to the smaller.
    stars = saved(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Large star: a node's larger neighbours move to the smallest node next to it.
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        # Small star: a node's smaller neighbours, and the node itself, move to the smallest of them.
        small = large.join(low, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(low.select("u", "m"))
        stars = saved(small.where("u <> v").distinct(), "edges")
        now = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    return nodes.join(stars.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
