"""Turn raw documents into a mixed, encoded training corpus.

Five stages, each a function of (spark, docs, root) over all that the stage
before it kept.  All but the last return the columns of ``documents``; each
result is written as Parquet and read again, so a later stage never
recomputes an earlier one.

On its way a stage saves tables of its own, which its result still reads.  The
next stage removes them, so write a stage's result before you call the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.llm import jaccard, jobs, mixing, pieces, repeats, toxicity
from saleslift.llm.common import remove_tables, saved, tables_saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that the last stage saved on its way.
_between: list[str] = []


def stage(work: Stage) -> Stage:
    """``work`` as a stage that removes what the stage before it saved on its way."""

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        remove_tables(spark, _between)
        _between.clear()
        with tables_saved() as paths:
            out = work(spark, docs, root)
        _between.extend(paths)
        return out

    return run_stage


def keyed(docs: DataFrame) -> DataFrame:
    """Each document whole in ``row``, so that its columns can't clash with others, and its id and text hash in ``key``."""
    return docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't mark as toxic.

    Null and empty texts stay.  Other columns may have any name.
    """
    model = jobs.toxicity_model(spark, root, docs.select("doc_id", "text"))
    scored = toxicity.score_texts(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where("score < 0.5").select("row.*")


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with similar word shingles: that of the smallest id.

    Of rows equal in id and text, one stays.  Documents without words are
    like no other.
    """
    rows = keyed(docs)
    groups = jaccard.similar_documents(rows.select(F.col("key").alias("doc_id"), "row.text"))
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("key")).agg(F.count(F.lit(1)).alias("copies"))
    kept = rows.join(first, "key")
    repeated = kept.where("copies > 1").dropDuplicates(["key"])
    return kept.where("copies = 1").union(repeated).select("row.*")


@stage
def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of more than 50 words that occur anywhere else.

    A document that consisted of nothing else goes.
    """
    # 51 words of one letter and the spaces between them take 101 bytes.
    kept = repeats.remove_repeats(docs, length=100, carry=docs.columns, as_text=True, words=50)
    kept = kept.where("n_removed = 0 OR trim(BOTH ' \t\n\r' FROM kept) <> ''")
    changed = {"text": F.when(F.col("row.text").isNotNull(), F.col("kept"))}
    if "n_chars" in docs.columns:
        was = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept").cast(was)).otherwise(F.col("row.n_chars"))
    return kept.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


@stage
def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as a mix of 150% of the corpus takes them, sources weighted 5, 2, 1 in turn.

    Rows equal in id and text are taken equally often.
    """
    rows = keyed(docs)
    sized = rows.select("key", "row.source", mixing.word_count(F.col("row.text")).alias("size"), "row.text")
    sized = sized.withColumn("quality", mixing.prose_weight(F.col("text"), F.col("size")))
    taken = mixing.mix_sources(sized, (5, 2, 1)).where("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    mixed = rows.join(taken, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.select("row.*")


@stage
def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the piece ids of their whole text in ``piece_ids``, which replaces a column of that name.

    A null or empty text has no ids.
    """
    return pieces.encode_texts(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = jobs.table(spark, root, "documents")
    for name, work in STAGES:
        docs = saved(work(spark, docs, root), name.replace(" ", "-"))
    return docs
