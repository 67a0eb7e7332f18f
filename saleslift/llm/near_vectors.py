"""Near-duplicate vectors: exact threshold pairs by a dual traversal of cover trees.

Unit vectors whose cosine is c lie sqrt(2 - 2c) apart, so a cosine threshold
is a distance threshold.  A cover tree nests levels of centres with halving
radii; each node knows how far its furthest descendant lies.  Two trees are
walked together: a pair of nodes further apart than the threshold plus both
covering radii holds no link and is dropped whole; single vectors are compared
by their cosine in double precision.

Vectors of one label are dealt into tiles of bounded size by their distance
from a pivot, one tree each.  Pairs of tiles whose bounds allow a link meet in one task, which
reports link counts and a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslift.llm.common import components, saved

#: Vectors aimed at in a tile.
TILE = 2048
#: A tree node of so few vectors has them as its children.
FEW = 64


@dataclass
class Node:
    """A centre, the distance of its furthest descendant, and its children; a leaf has none."""

    center: int
    radius: float = 0.0
    children: list["Node"] = field(default_factory=list)


def cover_tree(points: np.ndarray, limit: float) -> Node:
    """The cover tree of unit vectors (rows), which must not be empty.

    Levels end where the bounds can't separate vectors any more: at nodes of a
    few vectors or of a radius well below the link distance ``limit``.
    """
    root = Node(0)
    open_nodes = [(root, np.arange(len(points)), 2.0)]
    while open_nodes:
        node, members, reach = open_nodes.pop()
        gaps = np.linalg.norm(points[members] - points[node.center], axis=1)
        node.radius = float(gaps.max())
        if len(members) == 1:
            continue
        if len(members) <= FEW or node.radius <= limit / 2:
            node.children = [Node(int(i)) for i in members]
            continue
        while reach / 2 >= node.radius:  # a level without a second centre adds nothing
            reach /= 2
        reach /= 2
        center = node.center
        while len(members):
            near = np.linalg.norm(points[members] - points[center], axis=1) <= reach
            near |= members == center
            child = Node(center)
            node.children.append(child)
            if near.sum() > 1:
                open_nodes.append((child, members[near], reach))
            members = members[~near]
            if len(members):
                center = int(members[0])
    return root


def linked_pairs(
    a: np.ndarray, tree_a: Node, b: np.ndarray, tree_b: Node, cosine: float, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) of rows of ``a`` and ``b`` whose cosine is at least ``cosine``.

    With ``same`` both trees are one, and each unordered pair comes once.
    """
    limit = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-7
    waiting = [(tree_a, tree_b)]
    while waiting:
        x, y = waiting.pop()
        left, right = x.children or [x], y.children or [y]
        i, j = np.array([n.center for n in left]), np.array([n.center for n in right])
        alike = a[i] @ b[j].T
        reach = limit + np.add.outer([n.radius for n in left], [n.radius for n in right])
        near = np.sqrt(np.maximum(0, 2 - 2 * alike)) <= reach
        once = same and x is y
        if once:
            near = np.triu(near)
        leaf = np.logical_and.outer([not n.children for n in left], [not n.children for n in right])
        p, q = np.nonzero(near & leaf & (alike >= cosine))
        if same:
            p, q = p[i[p] != j[q]], q[i[p] != j[q]]
        if len(p):
            yield i[p], j[q]
        waiting += [(left[p], right[q]) for p, q in zip(*np.nonzero(near & ~leaf))]


def forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest index reachable from each of n nodes by the edges (i, j)."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[i], least[j])
        np.minimum.at(least, i, low)
        np.minimum.at(least, j, low)
        least = least[least]
        if np.array_equal(least, before):
            return least


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, k1, k2, unit): every row, with a vector of length 1 where it can link at all.

    ``k1`` and ``k2`` are hashes of label and vector; rows that agree in both are copies.
    """
    x = F.transform("embedding", lambda v: v.cast("double") + F.lit(0.0))  # turns -0.0 into 0.0
    rows = vectors.select("vec_id", "label", x.alias("x"))
    # Dividing by the largest component first keeps squares of extreme numbers finite.
    rows = rows.withColumn("largest", F.array_max(F.transform("x", lambda v: F.abs(v))))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("x", lambda v: v.isNull())
    sound = sound & (F.col("largest") > 0) & (F.col("largest") < float("inf"))
    rows = rows.withColumn("scaled", F.when(sound, F.transform("x", lambda v: v / F.col("largest"))))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, v: s + v * v)))
    return rows.select(
        "vec_id", "label", F.xxhash64("label", "x").alias("k1"), F.hash("label", "x").alias("k2"),
        F.transform("scaled", lambda v: v / F.col("norm")).alias("unit"),
    )


def tiles_of(different: DataFrame, width: float) -> DataFrame:
    """(label, dims, band, chunk, vec_ids, copies, units): different vectors in tiles of about ``TILE``.

    A band holds the vectors whose distance from the label's first vector lies
    in one step of ``width``; by the triangle inequality vectors within
    ``width`` of each other are in the same or the next band.
    """
    group = ["label", "dims"]
    different = different.withColumn("dims", F.size("unit"))
    first = different.groupBy(*group).agg(F.min_by("unit", "vec_id").alias("pivot"))
    dot = F.aggregate(F.zip_with("pivot", "unit", lambda u, v: u * v), F.lit(0.0), lambda s, v: s + v)
    gap = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * dot))
    placed = different.join(first, group).withColumn("band", F.floor(gap / width)).drop("pivot")
    sizes = placed.groupBy(*group, "band").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("chunks"))
    placed = placed.join(sizes, [*group, "band"]).withColumn("chunk", F.pmod(F.xxhash64("vec_id", "k1"), F.col("chunks")))
    return placed.groupBy(*group, "band", "chunk").agg(
        F.collect_list(F.struct("vec_id", "copies", "unit")).alias("members")
    )


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of equal label: (vec_id, n_links, component_id, kept) for each row.

    Two vectors link when their cosine, in double precision, is at least
    ``cosine`` (above 0).  A null id or label, and a vector that is null, empty, zero or
    holds a null or non-finite component, links with nothing; vectors of
    different length never link.  ``component_id`` is the smallest vec_id
    reachable by links, and the row that bears it is ``kept``.  Different
    vectors under one id count as one node.  Other columns are ignored.
    """
    rows = saved(unit_vectors(vectors), "vectors")
    different = rows.where("unit IS NOT NULL").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("unit").alias("unit"),
    )
    classes = different.select("k1", "k2", F.col("vec_id").alias("first_id"), "copies")
    limit = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    tiles = saved(tiles_of(different, limit), "tiles").withColumn("tile", F.xxhash64("label", "dims", "band", "chunk"))

    # Which tiles can hold links is decided on their names alone, one row per TILE vectors.
    names = tiles.select("label", "dims", "band", "chunk", "tile")
    a, b = names.alias("a"), names.alias("b")
    same_label = (F.col("a.label") == F.col("b.label")) & (F.col("a.dims") == F.col("b.dims"))
    order = (F.col("b.band") == F.col("a.band") + 1) | ((F.col("b.band") == F.col("a.band")) & (F.col("b.chunk") >= F.col("a.chunk")))
    pairs = a.join(b, same_label & order).select(F.col("a.tile").alias("left"), F.col("b.tile").alias("right"))
    full = tiles.select("tile", "members")
    pairs = pairs.join(full.toDF("left", "left_members"), "left").join(full.toDF("right", "right_members"), "right")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[int, tuple] = {}

        def tree_of(name: int, members: pa.Array) -> tuple:
            if name not in trees:
                if len(trees) >= 8:
                    trees.clear()
                ids, copies, units = (members.field(k) for k in range(3))
                points = units.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
                trees[name] = ids.to_numpy(), copies.to_numpy(), points, cover_tree(points, limit)
            return trees[name]

        for batch in batches:
            for r in range(batch.num_rows):
                names = [batch.column(c)[r].as_py() for c in ("left", "right")]
                ids, copies, points, tree = tree_of(names[0], batch.column("left_members")[r].values)
                ids_b, copies_b, points_b, tree_b = tree_of(names[1], batch.column("right_members")[r].values)
                same, offset = names[0] == names[1], len(ids)
                all_ids = ids if same else np.concatenate([ids, ids_b])
                links, edges = np.zeros(len(all_ids), np.int64), []
                for i, j in linked_pairs(points, tree, points_b, tree_b, cosine, same):
                    at = j if same else j + offset
                    np.add.at(links, i, copies_b[j])
                    np.add.at(links, at, copies[i])
                    edges.append((i, at))
                if not edges:
                    continue
                i, j = (np.concatenate(e) for e in zip(*edges))
                rank = np.argsort(all_ids, kind="stable")
                place = np.empty_like(rank)
                place[rank] = np.arange(len(rank))
                least = all_ids[rank[forest(place[i], place[j], len(rank))[place]]]
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[some], pa.int64()) for c in (all_ids, links, least)], names=["first_id", "links", "least"]
                )

    found = saved(pairs.mapInArrow(link, "first_id long, links long, least long"), "links")
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    parts = components(found, "first_id", "least").withColumnRenamed("node", "first_id")
    classes = classes.join(links, "first_id", "left").join(parts, "first_id", "left")
    result = rows.select("vec_id", "k1", "k2", F.col("unit").isNotNull().alias("usable")).join(classes, ["k1", "k2"], "left")
    own = F.when(F.col("usable"), F.coalesce("component", "first_id")).otherwise(F.col("vec_id"))
    links = F.when(F.col("usable"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    return result.select("vec_id", links.cast("bigint").alias("n_links"), own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )
