"""Hard-negative mining with a multiway hyperplane tree.

A node of the tree has a handful of split points, and a vector belongs to the
subtree of the nearest one.  For each split point the node stores the range of
its distances to the members of every sibling subtree.  What an anchor looks
for is a window of scores; with the norms in a subtree that is an annulus
around the anchor.  By the triangle inequality a subtree whose ranges don't
meet the annulus holds nothing of the window, and the anchor doesn't visit it.
Leaves are searched exactly.

The tree is planned from a bounded sample, and every vector is then placed in
it.  A leaf with many vectors is dealt into piles, so that neither copies of
one vector nor a crowded region end up in one task.  The sample also narrows
the windows: what it holds of a window, the whole table holds too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslift.llm.common import saved, uniform
from saleslift.llm.inner_topk import quantized

#: Vectors that the tree is planned from: at most this many, and at most this many components.
SAMPLE, COMPONENTS = 4096, 1 << 20
#: Split points of a node, and expected vectors below which a node isn't split.
BRANCHES, LEAF = 16, 16_384
#: Vectors of a leaf that are searched in one piece, about, and anchors compared with them at a time.
PILE, ANCHORS = 32_768, 128
#: Scores below this are exact in double precision.
EXACT = 2.0**52
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of integers as rows of ``dims`` numbers, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    numbers = column.flatten().to_numpy()
    if (sizes == dims).all():
        return numbers.reshape(-1, dims)
    out = np.zeros((len(sizes), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = numbers
    return out


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points, what follows each of them (a node, or ~leaf), and the ranges of their subtrees."""

    points: np.ndarray
    below: list[int] = field(default_factory=list)
    near: np.ndarray | None = None  # [subtree, split point]: smallest distance of a member
    far: np.ndarray | None = None  # and the largest
    norms: np.ndarray | None = None  # [subtree]: smallest and largest norm


class Tree:
    """The nodes, root first, and the number of leaves."""

    def __init__(self, sample: np.ndarray, total: int):
        self.nodes: list[Node] = []
        self.leaves = 0
        share = total / max(1, len(sample))

        def plan(rows: np.ndarray) -> int:
            different = np.unique(rows, axis=0) if len(rows) else np.zeros((1, rows.shape[1]))
            if self.nodes and (len(rows) * share <= LEAF or len(rows) < 4 * BRANCHES or len(different) < 2):
                self.leaves += 1
                return ~(self.leaves - 1)
            # Split points far apart from each other: each next one is the furthest from those before it.
            chosen = [0]
            gaps = distances(different, different[:1])[:, 0]
            while len(chosen) < min(BRANCHES, len(different)):
                chosen.append(int(gaps.argmax()))
                gaps = np.minimum(gaps, distances(different, different[chosen[-1:]])[:, 0])
            node = Node(different[chosen])
            self.nodes.append(node)
            place = len(self.nodes) - 1
            nearest = distances(rows, node.points).argmin(axis=1) if len(rows) else np.zeros(0, int)
            node.below = [plan(rows[nearest == i]) for i in range(len(node.points))]
            return place

        plan(sample)

    def place(self, x: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """The leaf of each vector, and (node, subtree, split point, near, far, low norm, high norm) for all met."""
        leaf, met = np.zeros(len(x), np.int64), []
        norms = np.sqrt((x**2).sum(axis=1))
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            at, rows = waiting.pop()
            node = self.nodes[at]
            away = distances(x[rows], node.points)
            nearest = away.argmin(axis=1)
            for i, below in enumerate(node.below):
                mine = nearest == i
                if not mine.any():
                    continue
                low, high = away[mine].min(axis=0), away[mine].max(axis=0)
                size = norms[rows[mine]]
                met += [(at, i, j, low[j], high[j], size.min(), size.max()) for j in range(len(node.points))]
                if below < 0:
                    leaf[rows[mine]] = ~below
                else:
                    waiting.append((below, rows[mine]))
        return leaf, met

    def set_ranges(self, rows: list) -> None:
        """Take over the ranges that ``place`` met, merged over all vectors."""
        for node in self.nodes:
            m = len(node.points)
            node.near, node.far, node.norms = np.full((m, m), np.inf), np.full((m, m), -np.inf), np.full((m, 2), np.inf)
        for at, i, j, near, far, small, large in rows:
            node = self.nodes[at]
            node.near[i, j], node.far[i, j], node.norms[i] = near, far, (small, large)

    def reachable(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs: where a vector may lie whose score with the row is between ``low`` and ``high``."""
        squares = (x**2).sum(axis=1)
        waiting, found = [(0, np.arange(len(x)))], [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while waiting:
            at, rows = waiting.pop()
            node = self.nodes[at]
            away = distances(x[rows], node.points)
            for i, below in enumerate(node.below):
                if not np.isfinite(node.norms[i, 0]):
                    continue  # nothing lies there
                slack = 1e-6 * (1 + squares[rows] + node.norms[i, 1] ** 2)
                inner = squares[rows] + node.norms[i, 0] ** 2 - 2 * high[rows] - slack
                outer = squares[rows] + node.norms[i, 1] ** 2 - 2 * low[rows] + slack
                least = np.maximum(away - node.far[i], node.near[i] - away).max(axis=1).clip(0)
                most = (away + node.far[i]).min(axis=1)
                open_ = rows[(least**2 <= outer) & (most**2 >= inner)]
                if below < 0:
                    found.append((open_, np.full(len(open_), ~below)))
                elif len(open_):
                    waiting.append((below, open_))
        return tuple(np.concatenate(c) for c in zip(*found))


@dataclass
class Rows:
    """Vectors with their ids, labels and lengths, side by side."""

    ids: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    x: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch | pa.Table, dims: int) -> Rows:
        x = batch.column("x")
        x = x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x
        return Rows(batch.column("id").to_numpy(), batch.column("label").to_numpy(), x.value_lengths().to_numpy(), matrix(x, dims))

    def take(self, chosen) -> Rows:
        return Rows(self.ids[chosen], self.labels[chosen], self.sizes[chosen], self.x[chosen])


def in_windows(
    anchors: Rows, vectors: Rows, low: np.ndarray, high: np.ndarray, same: bool, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor row, window, id, score) of up to the ``k`` highest scores in each window of each anchor.

    ``low`` and ``high`` have a row for each anchor and a column for each
    window.  Only vectors of the same, or only those of another, label count;
    equal scores go to the smaller id.
    """
    near = vectors.x.astype(float)
    largest = np.sqrt((near**2).sum(axis=1).max(initial=0))
    for first in range(0, len(anchors.ids), ANCHORS):
        part = anchors.take(slice(first, first + ANCHORS))
        x = part.x.astype(float)
        scores = x @ near.T
        reach = np.sqrt((x**2).sum(axis=1).max(initial=0)) * largest
        slack = reach * near.shape[1] * 2.0**-50 if reach >= EXACT else 0.0
        for w in range(low.shape[1]):
            lows, highs = low[first : first + ANCHORS, w], high[first : first + ANCHORS, w]
            a, v = np.nonzero((scores >= lows.astype(float)[:, None] - slack) & (scores <= highs.astype(float)[:, None] + slack))
            fits = (part.labels[a] == vectors.labels[v]) == same
            fits &= (part.ids[a] != vectors.ids[v]) & (part.sizes[a] == vectors.sizes[v])
            a, v = a[fits], v[fits]
            if slack:
                exact = [sum(p * q for p, q in zip(part.x[i].tolist(), vectors.x[j].tolist())) for i, j in zip(a, v)]
                fits = np.array([max(LOWEST, lo) <= s <= min(HIGHEST, hi) for s, lo, hi in zip(exact, lows[a].tolist(), highs[a].tolist())], bool)
                a, v, score = a[fits], v[fits], np.array([s for s, f in zip(exact, fits) if f], np.int64)
            else:
                score = scores[a, v].astype(np.int64)
            order = np.lexsort((vectors.ids[v], -score, a))
            a, v, score = a[order], v[order], score[order]
            best = np.arange(len(a)) - np.searchsorted(a, a) < k
            yield first + a[best], np.full(best.sum(), w), vectors.ids[v[best]], score[best]


@dataclass
class Index:
    """Placed vectors, the tree with its ranges, and the sample it was planned from."""

    vectors: DataFrame  # id, label, x, leaf, pile
    tree: Tree
    piles: list[int]
    sample: Rows
    dims: int


def build_index(rows: DataFrame) -> Index:
    """Plan a tree for (id, label, x), x a list of integers, and place every row in it."""
    rows = saved(rows, "vectors")
    total, dims = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(1))).first()
    wanted = min(SAMPLE, max(BRANCHES, COMPONENTS // dims))
    drawn = rows.where(uniform("id", F.lit(11)) < wanted / max(1, total)).limit(2 * wanted).toArrow()
    sample = Rows.of(drawn, dims)
    tree = Tree(sample.x.astype(float), total)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _ = tree.place(matrix(batch.column("x"), dims).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "subtree", "point", "near", "far", "small", "large"]
        for batch in batches:
            _, met = tree.place(matrix(batch.column("x"), dims).astype(float))
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*met)))) if met else {n: [] for n in names}, range_schema)

    range_schema = pa.schema([(n, pa.int64()) for n in ("node", "subtree", "point")] + [(n, pa.float64()) for n in ("near", "far", "small", "large")])
    met = rows.mapInArrow(ranges, "node long, subtree long, point long, near double, far double, small double, large double")
    merged = met.groupBy("node", "subtree", "point").agg(F.min("near"), F.max("far"), F.min("small"), F.max("large"))
    tree.set_ranges([tuple(r) for r in merged.collect()])
    vectors = saved(rows.mapInArrow(placed, "id long, label long, x array<long>, leaf long"), "placed")
    piles = [0] * tree.leaves
    for r in vectors.groupBy("leaf").count().collect():
        piles[r["leaf"]] = -(-r["count"] // PILE)
    return Index(vectors, tree, piles, sample, dims)


def search(index: Index, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """(anchor_id, window, id, score): up to ``k`` highest scores in each window of each anchor.

    ``anchors`` holds (id, label, x, low, high) with one list entry of low and
    high for each window.  ``same`` asks for vectors of the anchor's label,
    otherwise for those of any other.
    """
    tree, sample, dims = index.tree, index.sample, index.dims

    def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low, high = batch.column("low"), batch.column("high")
        sizes = low.value_lengths().to_numpy()
        real = np.arange(sizes.max(initial=0)) < sizes[:, None]
        lows, highs = np.full(real.shape, HIGHEST), np.full(real.shape, LOWEST)
        lows[real], highs[real] = low.flatten().to_numpy(), high.flatten().to_numpy()
        return lows, highs, sizes

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = Rows.of(batch, dims)
            low, high, sizes = windows(batch)
            known = [np.zeros(0, np.int64)] * 4
            known = [np.concatenate(c) for c in zip(known, *in_windows(rows, sample, low, high, same, k))]
            cells, counts = np.unique(known[0] * max(1, low.shape[1]) + known[1], return_counts=True)
            at = np.lexsort((known[3], known[0] * max(1, low.shape[1]) + known[1]))
            full = at[np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(int)][counts == k] if len(cells) else at
            low[known[0][full], known[1][full]] = known[3][full]
            row, leaf = tree.reachable(rows.x.astype(float), low.min(axis=1, initial=HIGHEST).astype(float), high.max(axis=1, initial=LOWEST).astype(float))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            real = np.arange(low.shape[1]) < sizes[:, None]
            narrowed = pa.ListArray.from_arrays(ends, pa.array(low[real]))
            kept = [batch.column(c).take(pa.array(row)) for c in ("id", "label", "x")]
            yield pa.RecordBatch.from_arrays(
                [*kept, narrowed.take(pa.array(row)), batch.column("high").take(pa.array(row)), pa.array(leaf)], names=ANCHOR_NAMES)

    piles = F.array(*[F.lit(p) for p in index.piles])[F.col("leaf").cast("int")]
    asked = anchors.select("id", "label", "x", "low", "high").mapInArrow(
        routed, "id long, label long, x array<long>, low array<long>, high array<long>, leaf long")
    asked = asked.withColumn("pile", F.explode(F.sequence(F.lit(0), piles - 1)))
    none = F.lit(None).cast("array<long>")
    held = index.vectors.select(
        "id", "label", "x", none.alias("low"), none.alias("high"), "leaf", F.pmod(F.xxhash64("id"), piles).cast("int").alias("pile"))
    # Within a pile the vectors come first, then the anchors that ask for them.
    stream = held.unionByName(asked).withColumn("asks", F.col("low").isNotNull())
    stream = stream.repartition(max(1, sum(index.piles)), "leaf", "pile").sortWithinPartitions("leaf", "pile", "asks")

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pile, parts, vectors = None, [], None
        for batch in batches:
            key = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("leaf", "pile", "asks")])
            cuts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1), [True]])) if len(key) else []
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(start, end - start)
                if pile != tuple(key[start, :2]):
                    pile, parts, vectors = tuple(key[start, :2]), [], None
                if not key[start, 2]:
                    parts.append(Rows.of(part, dims))
                    continue
                if not parts:
                    continue
                if vectors is None:
                    vectors = Rows(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("ids", "labels", "sizes", "x")))
                rows = Rows.of(part, dims)
                low, high, _ = windows(part)
                for a, w, ids, scores in in_windows(rows, vectors, low, high, same, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in (rows.ids[a], w, ids, scores)], names=["anchor_id", "window", "id", "score"])

    found = stream.mapInArrow(answered, "anchor_id long, window long, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


ANCHOR_NAMES = ["id", "label", "x", "low", "high", "leaf"]


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int, negatives: int, least: int, most: int, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that are nearly as close.

    ``vectors`` holds (vec_id, embedding, label).  Components count as
    floor(scale * x), and scores are exact integer inner products; higher ones
    come first, ties go to the smaller vec_id.  An anchor's positives are its
    first ``positives`` other rows of the same label; a negative has another
    label and a score from ``least`` to ``most`` percent of the positive's.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without such a negative has no row.

    Rows with a null id or label, or a vector that is null, empty or holds a
    null or non-finite component take no part, nor do components and scores
    beyond 64 bits; only vectors of equal length are compared.  Rows that
    share an id are compared with others, not with each other.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        quantized("embedding", scale).alias("x"), is_anchor.alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL")
    index = build_index(usable.drop("anchor"))
    anchors = usable.where("anchor").drop("anchor").dropDuplicates(["id"])
    everything = {"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))}
    found = search(index, anchors.withColumns(everything), positives, same=True)
    found = saved(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")
    # 100 * score lies between least and most times the positive's: in whole numbers, without overflow.
    bound = lambda share, up: F.expr(
        f"cast({'ceil' if up else 'floor'}(cast(positive_score AS decimal(20, 0)) * {share} / 100) AS long)")
    asked = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", bound(least, True).alias("low"), bound(most, False).alias("high")))).alias("w"))
    asked = anchors.join(asked, "id").select("id", "label", "x", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    mined = search(index, asked, negatives, same=False).select(
        "anchor_id", (F.col("window") + 1).alias("positive_rank"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return mined.join(found.withColumnRenamed("rank", "positive_rank"), ["anchor_id", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
