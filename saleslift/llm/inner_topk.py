"""Exact top-k search by inner product: columnar branch and bound.

Vectors are kept in blocks, one array per dimension.  Scores of a query grow
dimension block by dimension block; what the dimensions still to come can add
is bounded by the product of the two remaining norms.  A candidate whose upper
bound is below the k-th best lower bound is dropped, and the survivors are
compacted before the next dimension block is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and in a block of queries.
CANDIDATES, QUERIES = 8192, 512
#: Dimensions added between two rounds of pruning.
STEP = 8
#: Piles into which the blocks of candidates are dealt; each gets one copy of the queries.
PILES = 24

#: Types of the components in ordinary and in wide blocks.
NUMBERS = np.int32, np.int64
BLOCK_SCHEMA = "dims int, wide boolean, ids binary, numbers binary"


def quantized(vector: str, scale: int) -> F.Column:
    """floor(scale * x) of each component; null for an unusable vector.

    Unusable are a null or empty vector, a component that is null or not
    finite, and one that leaves the range of 64-bit integers.
    """
    x = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * scale))
    sound = F.forall(F.col(vector), lambda v: F.abs(v.cast("double") * scale) < 2.0**63)
    usable = sound & ~F.exists(F.col(vector), lambda v: v.isNull() | F.isnan(v)) & (F.size(vector) > 0)
    return F.when(usable, x)


def blocks_of(rows: DataFrame, size: int) -> DataFrame:
    """(id, x) packed into blocks of up to ``size`` vectors of the same length, dimension by dimension.

    Vectors with a component beyond 32 bits have ``wide`` blocks of their own.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bool], list[tuple[int, list[int]]]] = {}

        def block(kind: tuple[int, bool]) -> pa.RecordBatch:
            ids, numbers = zip(*held.pop(kind))
            columns = np.ascontiguousarray(np.array(numbers, np.int64).T)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([kind[0]], pa.int32()), pa.array([kind[1]]), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                    pa.array([columns.astype(NUMBERS[kind[1]]).tobytes()], pa.binary()),
                ],
                names=["dims", "wide", "ids", "numbers"],
            )

        for batch in batches:
            for key, x in zip(batch.column("id").to_pylist(), batch.column("x").to_pylist()):
                kind = len(x), max(x) >= 2**31 or min(x) < -(2**31)
                held.setdefault(kind, []).append((key, x))
                if len(held[kind]) == size:
                    yield block(kind)
        for kind in list(held):
            yield block(kind)

    return rows.mapInArrow(packed, BLOCK_SCHEMA)


def search_large(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """As ``search_block``, for scores beyond the integers that doubles hold.

    Doubles narrow the candidates down, and Python's integers settle the rest.
    A score that doesn't fit into 64 bits is left out.
    """
    near = columns.astype(float)
    norms = np.sqrt((near**2).sum(axis=0))
    for key, query in zip(query_ids, queries):
        guess = query.astype(float) @ near
        slack = np.sqrt((query.astype(float) ** 2).sum()) * norms * (len(columns) + 8) * 2.0**-52 + 1
        usable = (ids != key) & (np.abs(guess) - slack <= 2.0**63)
        low = (guess - slack)[usable & (np.abs(guess) + slack < 2.0**63)]
        if len(low) >= k:
            usable &= guess + slack >= np.partition(low, -k)[-k]
        numbers = query.tolist()
        found = [(-sum(a * b for a, b in zip(numbers, columns[:, i].tolist())), int(ids[i])) for i in np.flatnonzero(usable)]
        best = sorted(f for f in found if -(2**63) < f[0] <= 2**63)[:k]
        yield np.full(len(best), key), np.array([i for _, i in best], np.int64), np.array([-s for s, _ in best], np.int64)


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int, floor: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The up to k best (query id, id, score) of each query in one block of candidates.

    ``columns`` has one row per dimension.  ``floor`` holds scores that k
    candidates of each query are known to reach, and is raised in place.
    """
    dims = len(columns)
    whole_columns, whole_queries = columns, queries
    columns, queries = columns.astype(float), queries.astype(float)
    if np.abs(queries).max(initial=0) * np.abs(columns).max(initial=0) * dims >= 2.0**52:
        yield from search_large(query_ids, whole_queries, ids, whole_columns, k)
        return
    cuts = list(range(0, dims, STEP)) + [dims]
    rest = np.sqrt(np.cumsum(columns[::-1].astype(float) ** 2, axis=0)[::-1])
    query_rest = np.sqrt(np.cumsum(queries[:, ::-1].astype(float) ** 2, axis=1)[:, ::-1])
    first = queries[:, : cuts[1]] @ columns[: cuts[1]]
    for q in range(len(queries)):
        alive = np.flatnonzero(ids != query_ids[q])
        score = first[q, alive]
        for start, end in zip(cuts[1:-1], cuts[2:]):
            slack = query_rest[q, start] * rest[start, alive] * (1 + 1e-9) + 1e-6
            if len(alive) > k:
                low = score - slack
                floor[q] = max(floor[q], np.partition(low, -k)[-k])
            keep = score + slack >= floor[q]
            alive, score = alive[keep], score[keep]
            if not len(alive):
                break
            score = score + queries[q, start:end] @ columns[start:end, alive]
        best = np.lexsort((ids[alive], -score))[:k]
        if len(best) == k:
            floor[q] = max(floor[q], score[best[-1]])
        yield np.full(len(best), query_ids[q]), ids[alive[best]], score[best].astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query with ``vectors``: query_id, rank, vec_id, score.

    Both tables hold (vec_id, embedding).  Components count as
    floor(scale * x) and scores are exact integers; ties go to the smaller
    vec_id.  A query is not compared with rows of its own id.  Rows without an
    id, and vectors that are null, empty or hold a null or non-finite component
    take no part, nor do components and scores that don't fit into 64 bits;
    only vectors of equal length are compared.
    """
    usable = lambda t: t.select(F.col("vec_id").alias("id"), quantized("embedding", scale).alias("x")).where(
        "id IS NOT NULL AND x IS NOT NULL"
    )
    right = blocks_of(usable(vectors), CANDIDATES)
    left = blocks_of(usable(queries), QUERIES)
    # The fixed set of queries meets every block of candidates once.
    right = right.withColumn("pile", F.pmod(F.xxhash64("ids"), F.lit(PILES)))
    left = left.select(
        F.col("dims"), F.col("wide").alias("query_wide"), F.col("ids").alias("query_ids"), F.col("numbers").alias("query_numbers"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PILES - 1).cast("bigint"))).alias("pile"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                query_ids, ids = np.frombuffer(r["query_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                asked = np.frombuffer(r["query_numbers"], NUMBERS[r["query_wide"]]).reshape(r["dims"], -1).T
                columns = np.frombuffer(r["numbers"], NUMBERS[r["wide"]]).reshape(r["dims"], -1)
                floor = floors.setdefault(r["query_ids"], np.full(len(query_ids), -np.inf))
                found = [np.concatenate(c) for c in zip(*search_block(query_ids, asked, ids, columns, k, floor))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"]
                )

    found = left.join(right, ["pile", "dims"]).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
