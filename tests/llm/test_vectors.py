"""Vector operators against dense NumPy computations on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from saleslift.llm import inner_topk, near_vectors
from saleslift.llm.common import components

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 12))
    many = np.concatenate([base, base[:20] + rng.normal(size=(20, 12)) * 0.15, base[:10], base[:5] * 3]).astype(np.float32)
    return [(i, v.tolist(), i % 2 if i < 60 else (i - 60) % 2) for i, v in enumerate(many)]


@pytest.fixture(scope="module")
def odd():
    return [(900, None, 1), (901, [0.0] * 12, 1), (902, [None] + [1.0] * 11, 1), (903, [float("nan")] * 12, 0), (904, [], 0), (905, [1.0] * 12, None)]


def test_near_duplicates(spark, vectors, odd, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 16)
    x = np.array([v for _, v, _ in vectors], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([k for _, _, k in vectors])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    first = np.arange(len(x))
    for _ in x:
        first = np.array([min([first[i], *first[linked[i]]]) for i in range(len(x))])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(spark.createDataFrame(vectors + odd, SCHEMA)).collect()}
    expected = {i: (int(linked[i].sum()), int(first[i]), bool(first[i] == i)) for i in range(len(x))}
    assert found == expected | {i: (0, i, True) for i, *_ in odd}


def test_top_k(spark, vectors, odd):
    table = spark.createDataFrame(vectors + odd[:5], SCHEMA)
    found = inner_topk.top_k(table, table.where("vec_id % 10 = 0"), 4).collect()
    x = np.floor(256 * np.array([v for _, v, _ in vectors], float)).astype(int)
    expected = set()
    for q in range(0, len(x), 10):
        order = [i for i in np.lexsort((np.arange(len(x)), -(x @ x[q]))) if i != q][:4]
        expected |= {(q, k + 1, int(i), int(x[i] @ x[q])) for k, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_top_k_with_enormous_components(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0**23, 1.0]), (2, [-(2.0**40), 3.0]), (3, [2.0**30, -5.0]), (4, [2.0**30, -4.0]), (5, [2.0**54, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    x = {i: [int(256 * c) for c in v] for i, v in rows}
    expected = set()
    for q in x:
        scores = [(-sum(a * b for a, b in zip(x[q], x[i])), i) for i in x if i != q]
        fit = sorted(s for s in scores if -(2**63) <= -s[0] < 2**63)
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(fit[:3])}
    assert {tuple(r) for r in inner_topk.top_k(table, table, 3).collect()} == expected


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (50, 41), (60, 60), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 41: 40, 50: 40, 60: 60}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
