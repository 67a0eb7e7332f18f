"""The operators applied to whole tables of a folder; each job is a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslift.llm import (
    hard_negatives, inner_topk, jaccard, lexical, mixing, near_vectors, page_text, pieces, quality, repeats, shards, token_codes, toxicity,
)
from saleslift.llm.common import saved
from saleslift.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into 24 shards whose row counts differ by one at most."""
    data = F.col("text").cast("binary")
    docs = table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32"),
    )
    out = shards.shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], 24)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link vectors of equal label whose cosine is 0.93 or more, and keep one of each linked group."""
    return near_vectors.near_duplicates(table(spark, root, "embeddings"), 0.93)


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files, and read back where each document's ids lie."""
    path = token_codes.write_token_files(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_codes.read_token_files(spark, path)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document, sources weighted 5, 2, 1 in turn."""
    docs = table(spark, root, "documents")
    words = mixing.word_count(F.col("text"))
    rows = docs.select(F.col("doc_id").alias("key"), "source", words.alias("size"), "text").withColumn(
        "quality", mixing.prose_weight(F.col("text"), F.col("size"))
    )
    return mixing.mix_sources(rows, (5, 2, 1)).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every vector whose id is divisible by 50."""
    vectors = table(spark, root, "embeddings")
    return inner_topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.Model:
    """Fit on ``docs`` with the labels of the folder, leaving out the held-out ids."""
    seen = ~toxicity.held_out()
    return toxicity.train(docs.where(seen), table(spark, root, "labels").where(seen))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a classifier that never saw the labels of the held-out fifth."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(spark, root, docs))
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a classifier that never saw the labels of the held-out fifth."""
    stats = saved(quality.measured(table(spark, root, "documents").select("doc_id", "text")), "statistics")
    seen = ~toxicity.held_out()
    model = quality.train(stats.where(seen), table(spark, root, "labels").where(seen))
    return quality.scored(stats, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by the terms they share."""
    return lexical.search_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), 20)


def hard_negative_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 50, with every seventh label wrong by one.

    The wrong labels stand for annotation noise.
    """
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, root, "embeddings").withColumn("label", noisy)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0, positives=5, negatives=3, least=50, most=95)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without menus, notices, adverts, footers and comments."""
    return page_text.extract_text(table(spark, root, "pages"), ["page_id", "url"])


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, root, "documents").select("doc_id", "text")
    decoded = pieces.decode_ids(pieces.encode_texts(docs, model), model)
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard.similar_documents(table(spark, root, "documents"), words=5, percent=75)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once passages of 400 bytes that occur anywhere else are removed."""
    kept = repeats.remove_repeats(table(spark, root, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
