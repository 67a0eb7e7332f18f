"""Each stage of the corpus pipeline on small made-up documents, odd rows and clashing column names included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Columns named like those that the stages use themselves.
EXTRA = ("row", "rows", "key", "copies", "copy", "score", "toxic", "size", "class", "quality")


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Documents of which every fifth holds a marked word, with labels for most of them."""
    rng = random.Random(11)
    rows = []
    for i in range(600):
        text = words(rng, 40) + (" zzyxgrr " + words(rng, 3) if i % 5 == 0 else "")
        rows.append((i, text, "ab"[i % 2]))
    rows += [(600, None, None), (601, "", "a"), (602, rows[1][1], "a"), (603, rows[1][1] + " more", "a"), (1, rows[1][1], "b")]
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.lit(c) for c in EXTRA})
    docs.write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(590)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, made_up):
    return spark.read.parquet(f"{made_up}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_toxic_documents_go(spark, docs, made_up):
    kept = corpus_pipeline.drop_toxic(spark, docs, made_up)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([i for i in range(600) if i % 5] + [600, 601, 602, 603, 1])


def test_one_document_of_a_group_stays(spark, docs, made_up):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, made_up)
    assert kept.columns == docs.columns and ids(kept) == list(range(602))


def test_mixing_repeats_whole_documents(spark, docs, made_up):
    mixed = corpus_pipeline.mix(spark, docs, made_up)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.where("doc_id <> 1").groupBy("doc_id").count().collect()}
    assert set(counts.values()) <= {1, 2} and 850 <= mixed.count() <= 950


def test_encoding_keeps_every_row(spark, docs, made_up):
    coded = corpus_pipeline.encode(spark, docs, made_up)
    assert coded.columns == [*docs.columns, "piece_ids"] and coded.count() == docs.count()
    assert all(len(r.piece_ids) == 0 for r in coded.where("doc_id IN (600, 601)").collect())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_empty_tables(spark, docs, made_up, name, stage):
    assert stage(spark, docs.limit(0), made_up).count() == 0


def test_all_stages_in_turn(spark, made_up):
    """Each stage reads what the one before wrote, though the tables saved in between are gone."""
    coded = corpus_pipeline.run(spark, made_up)
    found = {r.doc_id for r in coded.select("doc_id").collect()}
    assert 400 < len(found) <= 482 and not any(i % 5 == 0 for i in found if i < 600)
