"""Hashes of any stretch of a text's bytes, computed for whole batches with NumPy.

A polynomial over 64-bit integers is summed once over a chunk of texts; the
hash of any stretch is then a difference of two sums, so that millions of
words, word runs or windows cost a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text taken at a time; a longer text is a chunk of its own.
CHUNK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


_UP, _DOWN = _powers(_BASE, CHUNK + 1), _powers(_INVERSE, CHUNK + 1)


class StretchHash:
    """``h(starts, ends)``: 64-bit hashes of ``data[start:end]``, equal for equal bytes anywhere."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        up, self.down = (_UP, _DOWN) if n <= CHUNK else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:n], out=self.sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string column as (first row, bytes, bounds); row ``first + i`` is ``bytes[bounds[i]:bounds[i + 1]]``.

    A chunk has up to ``size`` bytes, or one row.  A null text has no bytes.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``inside``, cut at ``bounds``."""
    edge = np.empty(len(inside) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = inside[starts] if len(inside) else np.zeros(0, bool)
    return starts[real], ends[real]


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of stretches of the given sizes, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
