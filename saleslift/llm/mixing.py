"""Mix document sources to target weights.

Each source gets a share of a word budget.  Whole passes over a source
(epochs) come first; the rest of its share is filled with documents in the
order of exponential keys, the weighted sampling without replacement of
Efraimidis and Spirakis: a document of quality weight w gets the key
``-ln(u) / w`` for a repeatable uniform u, and smaller keys go first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslift.llm.common import saved, uniform
from saleslift.operators.ordering import ordered_positions

#: Slices of the key range for which sizes are summed before rows are put in order.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight from 0.25 to 1: lower the further the mean word length is from that of prose."""
    mean = F.coalesce(F.length(text), F.lit(0)) / F.greatest(words, F.lit(1))
    return F.greatest(F.lit(0.25), F.lit(1.0) - F.abs(mean - 7.0) / 20.0)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``weights`` repeat over the sources in code point order, null last.  The
    budget is ``share`` times all sizes.  A target stops at ``most`` times its
    source's size; the excess goes to the other sources by weight until none
    is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("last", F.col("source").isNull())
    ranked = ordered_positions(totals, ["last", "source"], "rank")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")
    )
    ranked = saved(
        ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap")), "sources"
    )
    budget = share * float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:  # the level only rises, past at least one more source's cap each time
        full = F.col("cap") <= F.col("weight") * level
        used, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        raised = max(level, (budget - (used or 0.0)) / open_weight) if open_weight else level
        if raised <= level:
            break
        level = raised
    target = F.least("cap", F.col("weight") * level)
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    rows: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 29
) -> DataFrame:
    """How often the mix takes each row of (key, source, size, quality): adds source_size, target and copies.

    ``copies`` counts the whole passes over the source plus one if the row is
    chosen for the remaining fraction.  A row is chosen if at least half of it
    fits into what the rows before it left, so a source misses its target by
    half of one document at most.  Sizes of null count as 0, quality of null
    or below 0.01 as 0.01; a null source is a source of its own.  Rows equal
    in all columns are interchangeable.  Other columns are dropped.
    """
    quality = F.greatest(F.coalesce(F.col("quality").cast("double"), F.lit(0.01)), F.lit(0.01))
    rows = rows.select(
        "key", "source", F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size"), quality.alias("quality")
    )
    rows = saved(rows.withColumn("order", -F.log(uniform(F.lit(seed), "key", "size")) / F.col("quality")), "sizes")
    targets = source_targets(rows, weights, share, most)
    left, right = rows.alias("r"), targets.alias("t")
    rows = left.join(right, F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "r.*", "source_size", "target",
        # exp(-order) falls from 1 to 0, so slices follow the order of the keys.
        F.floor((1 - F.exp(-F.col("order"))) * SLICES).cast("int").alias("slice"),
        F.coalesce("r.source", F.lit("")).alias("name"), F.col("r.source").isNull().alias("nameless"),
    )
    group = ["nameless", "name", "slice"]
    slices = rows.groupBy(*group).agg(F.sum("size").alias("slice_size"))
    # One row per source and slice, SLICES per source at most.
    earlier = Window.partitionBy("nameless", "name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*group, F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slices_before"))
    ahead = Window.partitionBy(*group).orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("slices_before") + F.coalesce(F.sum("size").over(ahead), F.lit(0))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    return (
        rows.join(slices, group)
        .withColumn("passes", passes.cast("int"))
        .withColumn("chosen", (before + F.col("size") / 2 <= rest) & (rest > 0))
        .select("key", "source", "size", "source_size", "target", (F.col("passes") + F.col("chosen").cast("int")).alias("copies"))
    )
