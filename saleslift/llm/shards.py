"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Every row gets a number from 0 in a fixed order.  A keyed permutation of
0 .. n-1 then moves it to a new position, and the position alone gives the
shard and the slot in it.  Nothing is sorted by a random key, the shuffle can
be repeated from the seed, and where a given row goes can be computed without
reading any other row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslift.operators.ordering import ordered_positions

ROUNDS = 6


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` (0 .. n-1) in the permutation of 0 .. n-1 keyed by ``seed``.

    The network works on pairs of digits in base ``side`` with
    ``side * side >= n``; a result of n or more is put through it again
    (cycle walking) until it falls inside.  At most ``side * side - n`` values
    lie outside, so that many extra walks always suffice; for large n one walk
    leaves the range with a chance below 2 / side, and 64 of them never occur.
    """
    side = max(1, math.isqrt(max(n, 1) - 1) + 1)
    walks = min(side * side - n, 64)
    base = F.lit(side).cast("bigint")

    def once(value: Column) -> Column:
        low = value % base
        start = F.struct(((value - low) / base).cast("bigint").alias("high"), low.alias("low"))

        def step(pair: Column, i: Column) -> Column:
            mixed = pair["high"] + F.pmod(F.xxhash64(pair["low"], i, F.lit(seed)), base)
            return F.struct(pair["low"].alias("high"), (mixed % base).alias("low"))

        return F.aggregate(
            F.array(*[F.lit(i) for i in range(ROUNDS)]), start, step, lambda p: p["high"] * base + p["low"]
        )

    first = once(number)
    if walks <= 0:
        return first
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(walks)), first, lambda v, _: F.when(v < n, v).otherwise(once(v))
    )


def shuffle_into_shards(rows: DataFrame, order: Sequence[str], shards: int, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 .. shards-1) and ``slot`` (from 0, without gaps) in a repeatable shuffle.

    Shards differ by one row at most.  ``order`` fixes the row numbers; nulls
    come first, and rows equal in all of ``order`` are interchangeable.
    Columns of ``rows`` already named shard or slot are replaced.  An empty
    table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keys = [f"k{i}" for i in range(len(order))]
    kept = rows.drop("shard", "slot")
    boxed = kept.select(F.struct(*[kept[c] for c in kept.columns]).alias("row"), *[rows[c].alias(k) for c, k in zip(order, keys)])
    numbered = ordered_positions(boxed, keys, "number")
    n = numbered.agg(F.max("number")).first()[0] or 0
    place = permuted(F.col("number") - 1, n, seed)
    return numbered.select("row", place.alias("place")).select(
        "row.*",
        (F.col("place") % shards).cast("int").alias("shard"),
        ((F.col("place") - F.col("place") % shards) / shards).cast("bigint").alias("slot"),
    )
