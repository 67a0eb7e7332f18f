"""Quality scores, ranked lexical search and hard negatives, on small invented rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslift.llm import hard_negatives, jobs, lexical, quality


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


# -- quality ----------------------------------------------------------------------

GOOD = "The ship left the port at noon, and nobody saw it again. It was late."
TEXTS = [None, "", " \n", "word", GOOD, GOOD * 40, "BUY NOW!!! " * 30, "a$$$ b%%% c&&& " * 20, "same same same same", "é ü | 12"]


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string, statistics string")
    stats = quality.measured(docs)
    known = spark.createDataFrame(
        [(4, 1), (5, 1), (3, 1), (6, 0), (7, 0), (7, 0), (8, 0), (4, None), (None, 0)], "doc_id long, quality int")
    model = quality.train(stats, known)
    found = {r.doc_id: r.score for r in quality.scored(stats, model).collect()}
    assert len(found) == len(TEXTS) and all(0 <= s <= 1 for s in found.values())
    assert found[0] == found[1] and min(found[4], found[5]) > 0.5 > max(found[6], found[7])


def test_log_densities_are_those_of_a_normal_distribution():
    rng = np.random.default_rng(0)
    p = len(quality.STATISTICS)
    parts = [quality.Moments(quality.STATISTICS, n, rng.normal(size=p), np.cov(rng.normal(size=(p, 50)), bias=True)) for n in (30, 90)]
    bad, good = quality.discriminant(*parts).classes
    pooled = (30 * parts[0].cov + 90 * parts[1].cov) / 120
    x = rng.normal(size=(4, p))
    for m, g, share in ((parts[0], bad, 0.25), (parts[1], good, 0.75)):
        cov = 0.9 * m.cov + 0.1 * pooled
        cov = 0.9 * cov + 0.1 * np.diag(np.diag(cov)) + quality.FLOOR * np.eye(p)
        away = x - m.mean
        expected = math.log(share) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ni,ij,nj->n", away, np.linalg.inv(cov), away)
        assert g.log_density(x) == pytest.approx(expected)


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    stats = quality.measured(docs)
    assert quality.scored(stats, quality.train(stats, labels)).first().score == 1.0
    assert quality.scored(stats, quality.train(stats, labels.limit(0))).first().score == 0.5
    assert quality.scored(stats.limit(0), quality.train(stats.limit(0), labels)).count() == 0


def test_held_out_quality(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    found = jobs.graded_documents(spark, small)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    assert found.count() == spark.read.parquet(f"{small}/documents.parquet").count()
    rows = found.where("held_out").join(labels.where("quality IS NOT NULL"), "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) >= 0.97
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


# -- lexical search -----------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _best(docs, queries, k):
    """Every document scored for every query by the definition."""
    count = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    bags = [(i, count(t)) for i, t in docs if i is not None]
    held = Counter(t for _, bag in bags for t in bag)
    n, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in held.items()}
    out = []
    for item, text in set(queries):
        scores = []
        for i, bag in bags:
            usual = 75 + 25 * bag.total() * n // total
            score = sum(c * weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 12 * usual)) for t, c in count(text).items() if t in bag)
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block,vocabulary", [(lexical.BLOCK, lexical.VOCABULARY), (1024, 50)])
def test_search_documents(spark, monkeypatch, block, vocabulary):
    monkeypatch.setattr(lexical, "BLOCK", block)
    monkeypatch.setattr(lexical, "VOCABULARY", vocabulary)
    rng = random.Random(3)
    words = ["Éa", "éa", "x9", "The", "tHE", "ñ", *("".join(rng.choices("abcdé", k=rng.randint(1, 3))) for _ in range(60))]
    some = lambda n: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, k=n))
    texts = [None, "", "...", "the", "the", some(20_000), *(some(rng.choice([1, 5, 40])) for _ in range(2500))]
    docs = [(None if i == 9 else i, t) for i, t in enumerate(texts + texts[200:400])]
    queries = [(0, some(12)), (1, "the THE the"), (2, "unheard"), (3, ""), (4, None), (5, texts[300] or ""), (6, some(30)), (6, some(3)), (0, "x9")]
    queries = [*dict(queries).items(), (1, "the THE the")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical.search_documents(table, asked, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _best(docs, queries, 20)
    assert lexical.search_documents(table.limit(0), asked, 20).count() == 0
    assert lexical.search_documents(table, asked.limit(0), 20).count() == 0


def test_documents_for_benchmark(spark, small):
    docs, queries = ([tuple(r) for r in spark.read.parquet(f"{small}/{t}.parquet").select(c, "text").collect()]
                     for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.documents_for_benchmark(spark, small).collect())) == _best(docs, queries, 20)


# -- hard negatives -------------------------------------------------------------------

def _mined(rows, anchors, positives, negatives):
    """Every pair scored; (anchor, positive, rank, negative, scores) by the definition."""
    usable = [(i, [math.floor(256 * v) for v in x], label) for i, x, label in rows
              if i is not None and label is not None and x and all(v is not None and math.isfinite(v) for v in x)]
    out = []
    for i, x, label in usable:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, other) for j, y, other in usable if j != i and len(x) == len(y))
        for score, j, _ in [s for s in scored if s[2] == label][:positives]:
            close = [(-s, k) for s, k, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            out += [(i, j, rank, k, -score, s) for rank, (s, k) in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf,pile", [(hard_negatives.LEAF, hard_negatives.PILE), (60, 20)])
def test_hard_negatives(spark, monkeypatch, leaf, pile):
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "PILE", pile)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 200)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.4 * rng.normal(size=8)).tolist(), int(rng.integers(0, 4))) for i in range(600)]
    rows += [(600 + i, rows[0][1], i % 4) for i in range(90)]  # copies
    rows += [(700, None, 1), (701, [], 1), (702, [None] * 8, 1), (703, [math.nan] * 8, 1), (704, [math.inf] * 8, 1),
             (705, rows[5][1], None), (706, rows[5][1][:5], 1), (707, rows[6][1][:5], 1), (708, rows[6][1][:5], 2), (709, [0.0] * 8, 1),
             (710, [3e6] * 8, 2), (711, [2.9e6] * 8, 2), (712, [2e6] * 8, 3), (None, rows[1][1], 1)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, rank string").repartition(4)
    anchors = {i for i in range(720) if i % 10 == 0 or i > 700}
    found = hard_negatives.hard_negatives(df, (F.col("vec_id") % 10 == 0) | (F.col("vec_id") > 700), 5, 3, 50, 95)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == _mined(rows, anchors, 5, 3)


def test_hard_negatives_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(df, F.lit(True), 5, 3, 50, 95).count() == 0


def test_hard_negative_vectors(spark, small):
    rows = [(r.vec_id, r.embedding, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10)
            for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    found = jobs.hard_negative_vectors(spark, small)
    assert sorted(map(tuple, found.collect())) == _mined(rows, {r[0] for r in rows if r[0] % 50 == 0}, 5, 3)
