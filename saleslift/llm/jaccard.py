"""Exact Jaccard join of documents on their word shingles.

Two documents can only be similar enough if they share one of a few rare
shingles, and if their sizes are close.  Documents therefore meet in tiles of
one shingle and one band of sizes.  Inside a tile each carries a bitmap of its
hashed shingles: every bit that one has and the other lacks stands for at least
one shingle that they don't share, which bounds the overlap from above.  Only
pairs that pass the bound are compared by intersecting their sorted shingles.

Rare means rare in the whole corpus, by a sketch of fixed size that counts in
how many documents each shingle occurs.  The sketch only decides the order of
shingles; any order gives the same links.

Documents with equal sets are one class from the start, and classes already
known to be connected are not compared again, so a large group of copies costs
little more than its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from saleslift.llm.bytehash import StretchHash, chunks, mixed, runs
from saleslift.llm.common import components, saved

#: Counters of the sketch that tells rare shingles from common ones (4 MB).
COUNTERS = 1 << 20
#: Turns in which members of a tile try one of its largest group before all pairs are compared.
TURNS = 1
#: Pairs of a tile from which they are checked for an earlier tile in common.
BUSY = 4096
#: Sets aimed at in a block, and probes that ask one copy of it.
BLOCK, PROBES = 512, 4096
#: Rows in which a task hands on its counters.
SLICES = 64

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The set of word shingles of each text, chunk by chunk: (first row, bounds, sorted hashes).

    Words are runs of characters other than ASCII white space with A-Z in
    lower case.  A text with fewer than ``words`` words has its whole sequence
    as one shingle; one without words has none.
    """
    odd = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for first, data, bounds in chunks(texts):
        starts, ends = runs(~_SPACE[data], bounds)
        word = StretchHash(_LOWER[data])(starts, ends)
        row = np.searchsorted(bounds, starts, "right") - 1
        n_rows, n = len(bounds) - 1, len(word)
        count = np.bincount(row, minlength=n_rows)
        begin = np.cumsum(count) - count
        left = count[row] - (np.arange(n) - begin[row])  # words from here to the end of the text
        total = np.zeros(n, np.uint64)
        for k in range(words):
            here = np.flatnonzero(left > k)
            total[here] += word[here + k] * odd[k]
        whole = (left >= words) | ((left == count[row]) & (count[row] < words))
        total += np.minimum(left, words).astype(np.uint64)
        row, total = row[whole], mixed(total[whole])
        order = np.lexsort((total, row))
        row, total = row[order], total[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
        row, total = row[new], total[new]
        yield first, np.searchsorted(row, np.arange(n_rows + 1)), total


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents shingles occur, added up in ``COUNTERS`` counters by hash."""
    mask = np.uint64(COUNTERS - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, _, found in shingles(batch.column("text"), words):
                counts += np.bincount((found & mask).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        if counts.any():
            parts = [c.tobytes() for c in np.split(counts, SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts)], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, np.uint32)
                sums[slice_] = sums[slice_] + counts if slice_ in sums else counts
        if sums:
            parts = [c.tobytes() for c in sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(parts)], names=["slice", "counts"])

    schema = "slice int, counts binary"
    counted = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    out = np.zeros((SLICES, COUNTERS // SLICES), np.uint32)
    for slice_, counts in counted.toLocalIterator():  # always SLICES rows, 4 MB together
        out[slice_] = np.frombuffer(counts, np.uint32)
    return out.ravel()


def rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n, class, rare, bits): set size, a hash of the set, its rarest shingles and its bitmap.

    Of two sets similar enough, the first ``n - ceil(percent * n / 100) + 1``
    shingles of each, in any common order, have one in common.  Of equal sets
    that a task meets close together, only the first has ``rare`` and ``bits``.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, words))
    mask = np.uint64(COUNTERS - 1)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, found in shingles(batch.column("text"), words):
                n = np.diff(bounds)
                row = np.repeat(np.arange(len(n)), n)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(found))])
                name = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(np.uint64))
                order = np.lexsort((found, frequency.value[found & mask], row))
                place = np.arange(len(found)) - bounds[row]
                new = np.zeros(len(n), bool)
                new[np.unique(name, return_index=True)[1]] = True
                new &= n > 0
                taken = np.where(new, n - -(-percent * n // 100) + 1, 0)
                bits = [bitmap(found[a:b]).tobytes() if is_new else None for a, b, is_new in zip(bounds[:-1], bounds[1:], new)]
                kept = found[order][place < taken[row]]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(taken)]), pa.int32()), pa.array(kept.view(np.int64))
                )
                part = batch.slice(first, len(n))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("text_hash"), pa.array(n, pa.int64()), pa.array(name.view(np.int64)), lists,
                        pa.array(bits, pa.binary()),
                    ],
                    names=["doc_id", "text_hash", "n", "class", "rare", "bits"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n long, class long, rare array<long>, bits binary"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(select, schema)


def bitmap(found: np.ndarray) -> np.ndarray:
    """Two to four bits per shingle, one of them set for each; wider for larger sets."""
    bits = np.zeros(max(64, 1 << (2 * len(found)).bit_length()), bool)
    bits[found & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def most_shared(a: np.ndarray, n_a: int, b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Upper bounds of the overlap of one set with others, whose bitmaps are the rows of ``b``."""
    while a.shape[-1] > b.shape[-1]:  # a wider bitmap folds onto a narrower one
        a = a[: len(a) // 2] | a[len(a) // 2 :]
    while b.shape[-1] > a.shape[-1]:
        b = b[:, : b.shape[1] // 2] | b[:, b.shape[1] // 2 :]
    only_a, only_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a & ~b, b & ~a))
    return np.minimum(n_a - only_a, n_b - only_b)


def most_shared_each(a: np.ndarray, n_a: int, others: list[np.ndarray], n_b: np.ndarray) -> np.ndarray:
    """``most_shared`` for bitmaps of several widths."""
    widths = np.array([len(o) for o in others])
    most = np.empty(len(others), np.int64)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        most[at] = most_shared(a, n_a, np.stack([others[i] for i in at]), n_b[at])
    return most


def shared_each(a: np.ndarray, n_a: int, others: list[np.ndarray], n_b: np.ndarray) -> np.ndarray:
    """The overlap of one sorted set with each of the others, none of them empty."""
    joint = np.concatenate(others)
    found = a[np.minimum(np.searchsorted(a, joint), n_a - 1)] == joint
    return np.add.reduceat(found, np.cumsum(n_b) - n_b, dtype=np.int64)


def bitmaps(values: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.uint64) for v in values]


def shingle_sets(words: int) -> Callable[[pa.Array], list[np.ndarray]]:
    def read(texts: pa.Array) -> list[np.ndarray]:
        return [found[a:b] for _, bounds, found in shingles(texts, words) for a, b in zip(bounds[:-1], bounds[1:])]

    return read


def narrowed(
    pairs: DataFrame, sets: DataFrame, blocks: int, read: Callable[[pa.Array], list[np.ndarray]],
    shared: Callable[..., np.ndarray], percent: int,
) -> DataFrame:
    """The ``pairs`` (a, b) of classes whose overlap, by ``shared`` on what ``read`` makes of their values, is large enough.

    ``sets`` holds (class, n, value).  A task holds the sets of a block of
    ``b`` while those that ask about them stream past, so a set travels once
    per block and not once per pair.  A block that many ask about is held by
    several tasks.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        place = None
        for batch in batches:
            near: list[tuple[int, int]] = []
            columns = [batch.column(c).to_pylist() for c in ("block", "part", "class", "n", "others")]
            for block, part, name, n, others, found in zip(*columns, read(batch.column("value"))):
                if (block, part) != place:
                    place, held = (block, part), {}
                if others is None:
                    held[name] = n, found.copy()
                    continue
                n_b = np.array([held[o][0] for o in others])
                overlap = shared(found, n, [held[o][1] for o in others], n_b)
                near += [(name, o) for o, fits in zip(others, (100 + percent) * overlap >= percent * (n + n_b)) if fits]
            if near:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*near)], names=["a", "b"])

    block = F.pmod(F.xxhash64("b"), F.lit(blocks)).alias("block")
    probes = pairs.groupBy(block, "a").agg(F.collect_set("b").alias("others"))
    parts = probes.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / PROBES).cast("int").alias("parts"))
    asking = probes.join(parts, "block").withColumn("part", F.expr("CAST(pmod(xxhash64(a), parts) AS INT)"))
    asking = asking.withColumnRenamed("a", "class").join(sets, "class")
    wanted = pairs.select(block, F.col("b").alias("class")).distinct().join(parts, "block")
    wanted = wanted.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).join(sets, "class")
    rows = wanted.unionByName(asking, allowMissingColumns=True).drop("parts").repartition("block", "part")
    rows = rows.sortWithinPartitions("block", "part", F.col("others").isNotNull())
    return rows.mapInArrow(ask, "a long, b long")


class Comparison:
    """Compares pairs of classes: first their bitmaps, then the shingles of those texts that are still needed."""

    def __init__(self, docs: DataFrame, rows: DataFrame, words: int, percent: int):
        self.texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
        kinds = rows.where("n > 0").groupBy("class", "n").agg(
            F.min("text_hash").alias("text_hash"), F.first("bits", ignorenulls=True).alias("bits"))
        self.kinds = saved(kinds, "classes")
        self.blocks = max(1, self.kinds.count() // BLOCK)
        self.words, self.percent = words, percent

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose Jaccard similarity is at least ``percent`` per cent; repeated pairs count once.

        Cheapest where few different ``a`` meet many ``b``.
        """
        pairs = saved(pairs.distinct(), "pairs")
        bits = self.kinds.select("class", "n", F.col("bits").alias("value"))
        near = saved(narrowed(pairs, bits, self.blocks, bitmaps, most_shared_each, self.percent), "near")
        wanted = near.select("a").union(near.select("b")).distinct().withColumnRenamed("a", "class")
        wanted = self.kinds.select("class", "n", "text_hash").join(wanted, "class")
        texts = self.texts.join(wanted, "text_hash").groupBy("class", "n").agg(F.first("text").alias("value"))
        texts = saved(texts, "texts")
        return saved(narrowed(near, texts, self.blocks, shingle_sets(self.words), shared_each, self.percent), "links")


def ungrouped(tiles: DataFrame, links: DataFrame) -> DataFrame:
    """Members of tiles that hold more than one group of linked classes.

    Each comes with its group, the tile's largest group, and how many pairs are left to compare in the tile.
    """
    groups = components(links).toDF("class", "group")
    rows = tiles.select("shingle", "band", "class", "n").join(groups, "class", "left")
    rows = rows.withColumn("group", F.coalesce("group", "class"))
    tile, part = Window.partitionBy("shingle", "band"), Window.partitionBy("shingle", "band", "group")
    # The tile's window comes first, so that the narrower one needs no shuffle of its own.
    rows = rows.withColumn("members", F.count(F.lit(1)).over(tile)).withColumn("size", F.count(F.lit(1)).over(part))
    rows = rows.where("size < members").withColumn("most", F.max(F.struct("size", "group")).over(tile))
    left = ((F.col("members") - F.col("most.size")) * F.col("members")).alias("left")
    return saved(rows.select("shingle", "band", "class", "n", "group", F.col("most.group").alias("largest"), left), "tiles")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose shingle sets are similar: (doc_id, n_shingles, component_id).

    Documents link when 100 * intersection >= ``percent`` * union.
    ``component_id`` is the smallest doc_id reachable by links, the document's
    own included.  A null text, and one without words, has an empty set and
    links with nothing.  Rows that repeat an id are rows of their own; a null
    id is never the smallest.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = saved(rare_shingles(docs, words, percent), "shingles")
    comparison = Comparison(docs, rows, words, percent)
    several = lambda w: F.min("class").over(w) < F.max("class").over(w)
    shared = rows.where("size(rare) > 0").select("class", "n", F.explode("rare").alias("shingle"))
    shared = shared.withColumn("several", several(Window.partitionBy("shingle"))).where("several")
    # Sizes within the threshold of each other lie in the same or the next band.
    band_of = lambda n: F.floor(F.log(n) / float(np.log(100 / percent)) + 1e-9)
    band = band_of(F.col("n"))
    tiles = shared.select("class", "n", "shingle", F.explode(F.array(band, band + 1)).alias("band"))
    tiles = tiles.dropDuplicates(["shingle", "band", "class"])
    tile = Window.partitionBy("shingle", "band")
    tiles = tiles.withColumn("members", F.count(F.lit(1)).over(tile)).where("members > 1")
    tiles = saved(tiles.withColumn("leader", F.min(F.struct("n", "class")).over(tile)), "tiles")

    # First every member of a tile is compared with the tile's smallest.
    close = lambda n, m: F.least(n, m) * 100 >= F.greatest(n, m) * percent
    led = tiles.where((F.col("class") != F.col("leader.class")) & close(F.col("n"), F.col("leader.n")))
    links = comparison.similar(led.select(F.col("leader.class").alias("a"), F.col("class").alias("b")))
    tiles = tiles.where("members > 2")  # a tile of two is done

    # Then members that are not connected with most of their tile yet are compared with one
    # of those, a different one in each tile; whoever has many links finds one soon.
    for turn in range(TURNS):
        tiles = apart = ungrouped(tiles, links)
        pick = F.xxhash64("class", "shingle", F.lit(turn))
        main = apart.where("group = largest").groupBy("shingle", "band").agg(F.min_by(F.struct("n", "class"), pick).alias("leader"))
        tried = apart.where("group <> largest").join(main, ["shingle", "band"]).where(close(F.col("n"), F.col("leader.n")))
        tried = tried.select(F.col("leader.class").alias("a"), F.col("class").alias("b"))
        links = links.union(comparison.similar(tried))

    # Last, every pair of a tile that is still apart: members of its largest group meet only the
    # others.  In busy tiles a pair counts only if they share no earlier shingle.
    apart = ungrouped(tiles, links)
    busy = apart.where(F.col("left") > BUSY)
    rare = rows.where("size(rare) > 0").join(busy.select("class").distinct(), "class").groupBy("class").agg(F.first("rare").alias("rare"))
    busy = busy.join(rare, "class")
    apart = busy.unionByName(apart.where(F.col("left") <= BUSY), allowMissingColumns=True)
    apart = apart.withColumn("earlier", F.expr("slice(rare, 1, CAST(array_position(rare, shingle) AS INT) - 1)"))
    x, y = apart.where("group <> largest").alias("x"), apart.alias("y")
    new = (F.col("x.group") != F.col("y.group")) & close(F.col("x.n"), F.col("y.n"))
    new &= (F.col("y.group") == F.col("y.largest")) | (F.col("x.class") < F.col("y.class"))
    new &= (F.col("x.band") == band_of(F.greatest("x.n", "y.n"))) & ~F.coalesce(F.arrays_overlap("x.earlier", "y.rare"), F.lit(False))
    rest = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.band") == F.col("y.band")) & new)
    rest = rest.select(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
    groups = components(links.union(comparison.similar(rest))).toDF("class", "group")
    rows = rows.select("doc_id", "n", "class").join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    first = rows.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    own = F.when(F.col("n") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return rows.join(first, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
