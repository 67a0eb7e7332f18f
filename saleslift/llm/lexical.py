"""Ranked lexical search with a K2-treap over the grid of terms and documents.

The grid holds the impact of a term in a document: its weight times a
saturated frequency.  A block of documents keeps its part of the grid as a
quadtree of which only non-empty cells exist; every cell stores the largest
impact below it.  The rows of a query's terms descend together: a range of
documents has one cell for each term, and their maxima add up to a bound on
every score in that range.  Ranges are opened best first, until none can reach
the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslift.llm.bytehash import StretchHash, chunks, runs
from saleslift.llm.common import saved

#: Terms of queries looked for in one pass over the documents, about; more queries take more passes.
VOCABULARY = 1 << 20
#: Documents, and grid cells, at which a block is closed.
BLOCK, CELLS = 8192, 1 << 21
#: Ranges of documents opened at a time.
OPENED = 256

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def terms_of(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row of each term, term as a hash) of a text column, chunk by chunk.

    Terms are runs of letters, digits and non-ASCII characters; only A to Z
    are lower-cased.  Rows count from the first.
    """
    for first, data, bounds in chunks(texts):
        starts, ends = runs(_TERM[data], bounds)
        yield first, len(bounds) - 1, np.searchsorted(bounds, starts, "right") - 1, StretchHash(_LOWER[data])(starts, ends)


class ImpactTreap:
    """Quadtree over (term, document) cells, each with the largest impact below it.

    Cell 0 stands for every empty one: its maximum is 0 and it is its own child.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        self.height = max(n_terms - 1, n_docs - 1, 1).bit_length()
        codes = np.zeros(len(terms), np.int64)
        for bit in range(self.height):
            codes |= ((terms >> bit) & 1) << (2 * bit + 1) | ((docs >> bit) & 1) << (2 * bit)
        order = np.argsort(codes)
        codes, best = codes[order], impacts[order]
        maxima, children, made = [np.zeros(1, np.int64), best], [np.zeros((1 + len(codes), 4), np.int64)], 1
        for _ in range(self.height):
            above = codes >> 2
            first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
            links = np.zeros((len(first), 4), np.int64)
            links[parent, codes & 3] = made + np.arange(len(codes))
            made += len(codes)
            codes, best = above[first], np.maximum.reduceat(best, first)
            maxima.append(best)
            children.append(links)
        self.maxima, self.children = np.concatenate(maxima), np.concatenate(children)
        self.root = made

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) pairs that hold the k highest scores, and all that tie with the last, from ``least`` on."""
        cells = np.full((1, len(terms)), self.root)
        place, level = np.zeros(1, np.int64), np.full(1, self.height)
        bound = self.maxima[cells] @ repeats
        docs, scores = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        while True:
            open_ = bound >= least
            if not open_.all():
                cells, place, level, bound = cells[open_], place[open_], level[open_], bound[open_]
            if not len(bound):
                return np.concatenate(docs), scores
            chosen = np.zeros(len(bound), bool)
            chosen[np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else slice(None)] = True
            down = level[chosen] - 1
            quadrant = 2 * ((terms >> down[:, None]) & 1)
            below = np.concatenate([self.children[cells[chosen], quadrant + side] for side in (0, 1)])
            places = np.concatenate([2 * place[chosen], 2 * place[chosen] + 1])
            sums, levels = self.maxima[below] @ repeats, np.tile(down, 2)
            found = (levels == 0) & (sums >= least)
            if found.any():
                docs.append(places[found])
                scores = np.concatenate([scores, sums[found]])
                if len(scores) >= k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
            rest = ~chosen
            deeper = levels > 0
            cells, place = np.concatenate([cells[rest], below[deeper]]), np.concatenate([place[rest], places[deeper]])
            level, bound = np.concatenate([level[rest], levels[deeper]]), np.concatenate([bound[rest], sums[deeper]])


def _query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """(item, terms): each different query with its terms as hashes, repeats included."""
    rows = queries.select(F.col(key).alias("item"), F.col(text).alias("text")).distinct()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names = [], []
            for _, n, row, name in terms_of(batch.column("text")):
                counts.append(np.bincount(row, minlength=n))
                names.append(name)
            ends = np.concatenate([[0], np.cumsum(np.concatenate([*counts, np.zeros(0, np.int64)]))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*names, np.zeros(0, np.uint64)]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item"), lists], names=["item", "terms"])

    return rows.mapInArrow(hashed, f"item {rows.schema['item'].dataType.simpleString()}, terms array<long>")


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): length of each document and how often it holds each term of the vocabulary."""
    low = np.uint64((1 << 22) - 1)
    bits = np.zeros(1 << 22, bool)
    bits[vocabulary & low] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, row, name in terms_of(batch.column("text")):
                likely = bits[name & low]
                at = np.minimum(np.searchsorted(vocabulary, name[likely]), len(vocabulary) - 1)
                real = vocabulary[at] == name[likely]
                cells, counts = np.unique(row[likely][real] * len(vocabulary) + at[real], return_counts=True)
                held, terms = np.divmod(cells, len(vocabulary))
                ends = pa.array(np.searchsorted(held, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n), pa.array(np.bincount(row, minlength=n), pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _ranked(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(item, rank, doc_id, score) for (item, terms) rows whose terms fit into one vocabulary."""
    items = queries.collect()
    place, item = T.StructField("place", T.IntegerType()), queries.schema["item"]
    if not items:
        return docs.sparkSession.createDataFrame([], T.StructType([item])).selectExpr(
            "item", "0 AS rank", "0L AS doc_id", "0L AS score")
    names = [np.array(r["terms"], np.int64).view(np.uint64) for r in items]
    vocabulary = np.unique(np.concatenate(names))
    asked = [np.unique(np.searchsorted(vocabulary, n), return_counts=True) for n in names]
    postings = saved(_postings(docs, vocabulary), "postings")
    n_docs, length = postings.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    held_by = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[held_by["term"].to_numpy()] = held_by["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]

        def search_block(parts: list[tuple[np.ndarray, ...]]) -> None:
            doc_ids, lengths, sizes, terms, counts = (np.concatenate(c) for c in zip(*parts))
            usual = 100 - 25 + 25 * lengths * n_docs // length
            doc = np.repeat(np.arange(len(doc_ids)), sizes)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * usual[doc]))
            real = impacts > 0
            if not real.any():
                return
            treap = ImpactTreap(terms[real], doc[real], impacts[real], len(vocabulary), len(doc_ids))
            for i, (rows, repeats) in enumerate(asked):
                ids, scores = best[i]
                found, sums = treap.best(rows, repeats, k, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = np.concatenate([ids, doc_ids[found]]), np.concatenate([scores, sums])
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                terms, counts = part.column("terms"), part.column("counts")
                held.append((
                    part.column("doc_id").to_numpy(), part.column("n").to_numpy(), terms.value_lengths().to_numpy(),
                    terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy(),
                ))
                if sum(len(h[0]) for h in held) >= BLOCK or sum(len(h[3]) for h in held) >= CELLS:
                    search_block(held)
                    held = []
        if held:
            search_block(held)
        place = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(place, pa.int32()), *[pa.array(np.concatenate(c), pa.int64()) for c in zip(*best)]],
            names=["place", "doc_id", "score"],
        )

    found = postings.where("size(terms) > 0").mapInArrow(search, "place int, doc_id long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    places = docs.sparkSession.createDataFrame([(i, r["item"]) for i, r in enumerate(items)], T.StructType([place, item]))
    return top.join(places, "place").select("item", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: (key, rank, doc_id, score).

    ``docs`` holds (doc_id, text), and all documents with a term count for the
    statistics.  Equal scores go to the smaller doc_id.  Null and empty texts
    hold no term: such documents are never found and such queries find
    nothing.  Documents without an id take no part, and a query row that is
    repeated counts once.
    """
    items = saved(_query_terms(queries, key, text).where("size(terms) > 0"), "queries")
    total = items.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(total / VOCABULARY))
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    share = F.pmod(F.xxhash64("item", "terms"), F.lit(passes))
    found = [_ranked(docs, items.where(share == i), k) for i in range(passes)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("item", key)
