"""Text quality by regularised quadratic discriminant analysis.

A text is described by a dozen statistics, each transformed so that it is
roughly normal within a class.  Every class, good and bad, has a mean and a
covariance of its own over all labelled texts; the covariance is shrunk
towards that of both classes together and then towards its own diagonal, so
that a small class and a constant statistic are safe.  A score is the
difference of the two Gaussian log-densities, each from a Mahalanobis distance
by a Cholesky factor that is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from saleslift.llm.bytehash import StretchHash, chunks, runs
from saleslift.operators.moments import Moments, moments_by

#: What is measured of a text, in order.
STATISTICS = (
    "words", "word length", "symbols", "capitals", "sentence marks", "commas", "digits", "different words",
    "words like the one before", "lines", "words ending in a symbol", "words without a letter", "short words",
)
#: Shares of the pooled covariance and of the diagonal in a class covariance.
POOLED, DIAGONAL = 0.1, 0.1
#: Ordinary words added to the length of every text when shares are taken.
SPARE = 5
#: Added to every variance, in units of the transformed statistics.
FLOOR = 1e-4


def _members(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


_SPACE = _members(b" \t\n\r\x0b\x0c")
_CAPITAL, _SMALL, _DIGIT = (_members(bytes(range(*r))) for r in ((65, 91), (97, 123), (48, 58)))
_LETTER = _CAPITAL | _SMALL | _members(bytes(range(128, 256)))
_PROSE = _members(b".,;:?'\"()-")
_SYMBOL = ~(_SPACE | _LETTER | _DIGIT | _PROSE)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; a null text counts as an empty one."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, data, bounds in chunks(texts):
        n = len(bounds) - 1

        def bytes_in(members: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(members[data])])
            return sums[bounds[1:]] - sums[bounds[:-1]]

        starts, ends = runs(~_SPACE[data], bounds)
        row = np.searchsorted(bounds, starts, "right") - 1

        def words_where(chosen: np.ndarray) -> np.ndarray:
            return np.bincount(row[chosen], minlength=n)

        words = np.bincount(row, minlength=n)
        name = StretchHash(data)(starts, ends)
        again = np.zeros(len(row), bool)
        again[1:] = (name[1:] == name[:-1]) & (row[1:] == row[:-1])
        order = np.lexsort((name, row))
        new = np.ones(len(row), bool)
        new[1:] = (name[order][1:] != name[order][:-1]) | (row[order][1:] != row[order][:-1])
        different = np.bincount(row[order][new], minlength=n)
        letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
        # A few words more in every denominator keep one mark in a short text from counting as a habit.
        size, per_word = bounds[1:] - bounds[:-1] + 6 * SPARE, words + SPARE
        last = data[ends - 1]
        out[first : first + n] = np.column_stack([
            np.log1p(words),
            np.log1p(np.bincount(row, ends - starts, minlength=n) / np.maximum(words, 1)),
            np.sqrt(bytes_in(_SYMBOL) / size),
            np.sqrt(bytes_in(_CAPITAL) / (bytes_in(_CAPITAL | _SMALL) + 6 * SPARE)),
            np.sqrt(bytes_in(_members(b".!?")) / per_word),
            np.sqrt(bytes_in(_members(b",")) / per_word),
            np.sqrt(bytes_in(_DIGIT) / size),
            np.log1p(different + SPARE) / np.log1p(per_word),
            np.sqrt(words_where(again) / per_word),
            np.sqrt(bytes_in(_members(b"\n")) / per_word),
            np.sqrt(words_where(_SYMBOL[last]) / per_word),
            np.sqrt(words_where(letters[ends] == letters[starts]) / per_word),
            np.sqrt(words_where(ends - starts <= 3) / per_word),
        ])
    return out


def measured(docs: DataFrame, out: str = "statistics") -> DataFrame:
    """``docs`` with the statistics of each whole ``text`` in place of the text.

    A column already named as ``out`` is replaced.
    """
    docs = docs.drop(out)
    names = docs.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = statistics(batch.column(names.index("text")))
            ends = pa.array(np.arange(len(found) + 1) * len(STATISTICS), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            kept = [c for c, name in zip(batch.columns, names) if name != "text"]
            yield pa.RecordBatch.from_arrays([*kept, lists], names=[*[c for c in names if c != "text"], out])

    fields = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(measure, StructType([*fields, StructField(out, ArrayType(DoubleType()))]))


@dataclass(frozen=True)
class Gaussian:
    """A class: its mean, the inverse Cholesky factor of its covariance, and the constant of its log-density."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class Model:
    """The two classes, bad and good, or the one score that all texts get."""

    classes: tuple[Gaussian, Gaussian] | None
    everywhere: float = 0.5

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.full(len(x), self.everywhere)
        bad, good = (c.log_density(x) for c in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def discriminant(bad: Moments, good: Moments) -> Model:
    """The classifier of two classes with the given moments."""
    total = bad.n + good.n
    pooled = (bad.n * bad.cov + good.n * good.cov) / total

    def gaussian(m: Moments) -> Gaussian:
        cov = (1 - POOLED) * m.cov + POOLED * pooled
        cov = (1 - DIAGONAL) * cov + DIAGONAL * np.diag(np.diag(cov)) + FLOOR * np.eye(len(cov))
        factor = np.linalg.cholesky(cov)
        return Gaussian(m.mean, np.linalg.inv(factor), float(np.log(m.n / total) - np.log(np.diag(factor)).sum()))

    return Model((gaussian(bad), gaussian(good)))


def train(stats: DataFrame, labels: DataFrame) -> Model:
    """Fit on all (doc_id, statistics) rows with a label in ``labels`` (doc_id, quality).

    Of several labels of an id the largest counts; null ids and labels are
    left out.  With texts of one class only, every text gets the score of
    that class, and without any the score 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = stats.join(known, "doc_id").select("quality", *[F.col("statistics")[i].alias(s) for i, s in enumerate(STATISTICS)])
    found = moments_by(rows, STATISTICS, F.when(F.col("quality") >= 1, "good").otherwise("bad"))
    if len(found) < 2:
        return Model(None, 1.0 if "good" in found else 0.0 if "bad" in found else 0.5)
    return discriminant(found["bad"], found["good"])


def scored(stats: DataFrame, model: Model, out: str = "score") -> DataFrame:
    """``stats`` with the score (0 to 1, higher for better texts) in place of the statistics."""
    stats = stats.drop(out)
    names = stats.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(names.index("statistics")).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            kept = [c for c, name in zip(batch.columns, names) if name != "statistics"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(model.scores(x), pa.float64())], names=[*[c for c in names if c != "statistics"], out])

    fields = [f for f in stats.schema.fields if f.name != "statistics"]
    return stats.mapInArrow(score, StructType([*fields, StructField(out, DoubleType())]))
