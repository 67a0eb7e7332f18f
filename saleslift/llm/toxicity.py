"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labelled; a sample of all texts stands for
the rest and may hold more of them.  With the class prior ``pi``, the risk of
a classifier is ``pi`` times its loss on toxic texts plus its loss from calling
all texts clean, less ``pi`` times the part of that loss due to toxic ones.  The
difference estimates a loss on clean texts and is held at zero or above, or a
flexible model would drive it down without limit (Kiryo and others, 2017).

A text's features are its different words and the beginnings of longer ones,
as hashes; only those that confirmed toxic texts share get a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from saleslift.llm.bytehash import StretchHash, chunks, runs
from saleslift.llm.common import saved, uniform

#: Texts the classifier is fitted on, about: confirmed toxic ones, and a sample of all.
TOXIC_TEXTS, ALL_TEXTS = 4000, 20_000
#: Toxic texts of the sample that must share a feature, at least: their number and their share.
SHARED, SHARE = 4, 0.003
#: How many times as frequent a feature must be in toxic texts as in all.
RATIO = 3
#: Bytes of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6)

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, feature) arrays of a text column, chunk by chunk; a feature may come more than once."""
    for first, data, bounds in chunks(texts):
        starts, ends = runs(_WORD[data], bounds)
        rows = first + np.searchsorted(bounds, starts, "right") - 1
        stretch = StretchHash(_LOWER[data])
        found = [(rows, stretch(starts, ends))]
        for k in BEGINNINGS:
            longer = ends - starts > k
            found.append((rows[longer], stretch(starts[longer], starts[longer] + k) + np.uint64(k)))
        yield tuple(np.concatenate(c) for c in zip(*found))


@dataclass
class Model:
    """Weights of sorted features, and the score of a text without any."""

    names: np.ndarray
    weights: np.ndarray
    bias: float

    def filter(self) -> np.ndarray:
        """A bitmap that lets every known feature pass and few others."""
        bits = np.zeros(1 << 20, bool)
        bits[self.names & np.uint64((1 << 20) - 1)] = True
        return bits

    def known(self, texts: pa.Array, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different (row, feature index) pairs of a text column."""
        out = [np.zeros(0, np.int64)]
        for rows, names in features(texts):
            passed = bits[names & np.uint64((1 << 20) - 1)]
            rows, names = rows[passed], names[passed]
            at = np.minimum(np.searchsorted(self.names, names), max(0, len(self.names) - 1))
            real = self.names[at] == names if len(self.names) else np.zeros(len(names), bool)
            out.append(np.unique(rows[real] * len(self.names) + at[real]))
        pairs = np.concatenate(out)
        return np.divmod(pairs, max(1, len(self.names)))

    def scores(self, texts: pa.Array, bits: np.ndarray) -> np.ndarray:
        rows, at = self.known(texts, bits)
        margin = self.bias + np.bincount(rows, self.weights[at], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit_risk(
    toxic: tuple[np.ndarray, np.ndarray, int], every: tuple[np.ndarray, np.ndarray, int], n_features: int, prior: float,
    steps: int = 1000, rate: float = 0.1, decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    Each sample is (row, feature index, number of rows).  Where the estimated
    loss on clean texts is below zero, the step goes up that term instead.
    Weights stay at zero or above: a feature is evidence of toxicity or none.
    """
    w, moment, square = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))

    def margins(sample):
        rows, at, n = sample
        return w[-1] + np.bincount(rows, w[at], minlength=n)

    def pull(sample, slope):
        rows, at, n = sample
        return np.append(np.bincount(at, slope[rows], minlength=n_features), slope.sum()) / n

    softplus = lambda x: np.logaddexp(0, x)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        p, u = margins(toxic), margins(every)
        clean_risk = softplus(u).mean() - prior * softplus(p).mean()
        clean_slope = pull(every, sigmoid(u)) - prior * pull(toxic, sigmoid(p))
        slope = prior * pull(toxic, sigmoid(p) - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += decay * w[:-1]
        moment = 0.9 * moment + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w[:-1] = np.maximum(w[:-1], 0)
    return w[:-1], float(w[-1])


def telling_features(sample: DataFrame, n_toxic: int, n_every: int) -> np.ndarray:
    """Features well over-represented in the toxic texts of a sample: by a factor of ``RATIO`` and far beyond chance.

    ``sample`` holds (toxic, text).  Spark counts in how many texts of either
    kind each feature occurs; only those that tell reach the driver.
    """

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for rows, names in features(batch.column("text")):
                order = np.lexsort((names, rows))
                rows, names = rows[order], names[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (names[1:] != names[:-1])
                found, at = np.unique(names[new], return_inverse=True)
                here = np.bincount(at, toxic[rows[new]], minlength=len(found)).astype(np.int64)
                counts = np.bincount(at, minlength=len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(here), pa.array(counts - here)], names=["name", "here", "every"])

    counted = sample.mapInArrow(seen, "name long, here long, every long").groupBy("name").agg(
        F.sum("here").alias("here"), F.sum("every").alias("every"))
    expected = (F.col("every") + 0.5) * (n_toxic / n_every)
    telling = (F.col("here") >= max(SHARED, SHARE * n_toxic)) & (F.col("here") >= RATIO * expected)
    telling &= F.col("here") - expected >= 5 * F.sqrt(expected)
    return np.sort(counted.where(telling).select("name").toArrow()["name"].to_numpy().view(np.uint64))


def train(docs: DataFrame, labels: DataFrame, seed: int = 5) -> Model:
    """Fit on (doc_id, text) with the confirmed toxic rows of ``labels`` (doc_id, toxic).

    Only the telling features of the bounded samples reach the driver.
    Without a toxic text to learn from, every text scores close to 0.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_toxic, n_labelled = labels.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    n_docs = docs.count()
    nothing = Model(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    if not n_toxic or not n_docs:
        return nothing
    draw = uniform("doc_id", F.lit(seed))
    # About TOXIC_TEXTS ids; the limit, which a draw doesn't reach, bounds what is broadcast.
    confirmed = labels.where("toxic = 1").where(draw < TOXIC_TEXTS / n_toxic).select("doc_id", F.lit(1).alias("toxic"))
    drawn = docs.join(F.broadcast(confirmed.limit(2 * TOXIC_TEXTS)), "doc_id", "left")
    kinds = F.array_compact(F.array("toxic", F.when(draw < ALL_TEXTS / n_docs, 0)))
    sample = saved(drawn.where(F.size(kinds) > 0).select(F.explode(kinds).alias("toxic"), "text"), "sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return nothing
    names = telling_features(sample, sizes[1], sizes[0])
    model = Model(names, np.zeros(len(names)), 0.0)
    bits = model.filter()

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = model.known(batch.column("text"), bits)
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], names=["toxic", "features"])

    rows = sample.mapInArrow(known, "toxic int, features array<int>").toArrow()

    def gathered(toxic: int) -> tuple[np.ndarray, np.ndarray, int]:
        lists = rows.filter(pa.compute.equal(rows["toxic"], toxic))["features"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        lengths = np.asarray(lists.value_lengths())
        return np.repeat(np.arange(len(lengths)), lengths), np.asarray(lists.flatten()), len(lengths)

    prior = min(0.9, max(0.001, n_toxic / n_labelled))
    model.weights, model.bias = fit_risk(gathered(1), gathered(0), len(names), prior)
    return model


def score_texts(docs: DataFrame, model: Model, out: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1) of each whole ``text``; a null text scores as an empty one.

    A column already named as ``out`` is replaced.
    """
    docs = docs.drop(out)
    names = docs.columns
    bits = model.filter()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(names.index("text")), bits), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*names, out])

    schema = StructType([*docs.schema.fields, StructField(out, DoubleType())])
    return docs.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
