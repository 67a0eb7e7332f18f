"""Token ids of a corpus in files of directly addressable codes.

Ids are cut into chunks of eight bits.  The first level holds the lowest chunk
of every id; a bitmap beside it marks the ids that continue, and their next
chunks form the second level, and so on.  A rank directory (set bits before
every 512th position) turns a position on one level into its position on the
next, so any single token can be read without decoding its neighbours, and
small ids take one byte.

The files are written by Spark as Parquet: one row per block of whole
documents, in ascending order of document id, with the coded ids as one
binary value.  Spark's commit makes a lost or repeated task harmless.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslift.session import shared_dir

MAGIC = b"DAC1"
#: Positions between two entries of a rank directory.
STRIDE = 512
#: A block is closed once it holds this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: Words whose ids a Python worker keeps at a time.
CACHED_WORDS = 700_000

FILE_SCHEMA = "part int, block int, n_ids long, doc_ids array<long>, ends array<long>, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as directly addressable codes."""
    rest = ids.astype(np.uint32, copy=False)
    levels = []
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), STRIDE), dtype=np.uint32) if len(more) else more[:0]
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(more) else counts
        levels.append(
            struct.pack("<Q", len(rest)) + (rest & 255).astype(np.uint8).tobytes() + bits.tobytes()
            + ranks.astype("<u4").tobytes()
        )
        if not more.any():
            return MAGIC + struct.pack("<B", len(levels)) + b"".join(levels)
        rest = rest[more] >> 8


class Codes:
    """Read access to packed ids: ``codes[i]`` for one token, ``codes.all()`` for every one."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a block of token codes")
        self.levels, at = [], 5
        for _ in range(data[4]):
            (n,) = struct.unpack_from("<Q", data, at)
            at += 8
            chunks = np.frombuffer(data, np.uint8, n, at)
            at += n
            bits = np.frombuffer(data, np.uint8, (n + 7) // 8, at)
            at += len(bits)
            ranks = np.frombuffer(data, "<u4", -(-n // STRIDE), at)
            at += 4 * len(ranks)
            self.levels.append((chunks, bits, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            start = i // STRIDE * STRIDE
            inside = np.unpackbits(bits[start >> 3 : (i >> 3) + 1], bitorder="little")[: i - start]
            i = int(ranks[i // STRIDE]) + int(inside.sum())
            shift += 8
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)
            level = chunks.astype(np.uint32)
            level[more] |= ids << 8
            ids = level
        return ids


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level models write each byte.

    Printable bytes stand for themselves, the others for U+0100 onwards in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Token ids of whole texts by way of their words, each encoded once and remembered.

    Ids are those that the library gives for the whole text, special tokens
    that the text spells out included.

    The byte-level pattern of the tokenizer always breaks before a single
    space between two characters that aren't white space, so the pieces cut
    there can be encoded apart.  Any other white space stays inside a piece.
    As a mapping, it gives the ids of a piece that follows a space, or that
    starts with the line end before it.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.space = self.letters[32]
        self.marks = {mark: self.plain(mark) for mark in ",."}
        self.line = self.plain("\n")

    def plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        line = word.find("\n", 1)
        if 0 < line < len(word) - 1 and not word[line - 1].isspace() and not word[line + 1].isspace():
            return self[word[:line]] + self[word[line:]]  # a lone line end is a unit of the pattern, too
        space = "" if word[0] == "\n" else " "
        end = self.marks.get(word[-1], b"")
        core = word[not space : len(word) - bool(end)]
        if core.isalpha():  # one unit of the pattern, which the merges can take as it is
            letters = core if core.isascii() else core.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(self.space + letters if space else letters)]).tobytes() + end
            ids = ids if space else self.line + ids
        else:
            ids = self.plain(space + word)
        self[word] = ids
        return ids

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The text cut before single spaces; every piece but the first has lost its space."""
        words = text.split(" ")
        runs = text.split()
        if sum(map(len, runs)) + len(runs) - 1 == len(text):
            return words  # no white space beside other white space, nor at an end
        out = words[:1]
        for word in words[1:]:
            if out[-1] and word and not out[-1][-1].isspace() and not word[0].isspace():
                out.append(word)
            else:
                out[-1] += " " + word
        return out

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *rest = self.pieces(text)
        return self.plain(first) + b"".join(map(self.__getitem__, rest))


_encoders: dict[str, WordEncoder] = {}


def shared_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that its words serve later tasks too."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str | None = None) -> str:
    """Encode ``text`` of every row of (doc_id, text), add ``end_id`` to each, and write the files; returns their folder.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library that every
    executor can read.  A null text is empty; null ids come first; rows with
    the same id follow each other.  Other columns are ignored.
    """
    path = path or f"{shared_dir(docs.sparkSession).rstrip('/')}/saleslift/llm/tokens-{uuid.uuid4().hex}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block = TaskContext.get().partitionId(), 0
        encoder = shared_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        ids: list[int | None] = []
        coded: list[bytes] = []
        size = 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(c) // 4 for c in coded])
            packed = pack(np.frombuffer(b"".join(coded), "<u4"))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([int(ends[-1])], pa.int64()),
                    pa.array([ids], pa.list_(pa.int64())), pa.array([ends.tolist()], pa.list_(pa.int64())),
                    pa.array([packed], pa.binary()),
                ],
                names=["part", "block", "n_ids", "doc_ids", "ends", "codes"],
            )

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                code = encoder.encode(text.as_py() or "")
                ids.append(doc)
                coded.append(code + end)
                size += len(code) // 4 + 1
                if size >= BLOCK_IDS:
                    yield row()
                    ids, coded, size, block = [], [], 0, block + 1
        if ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)
    return path


def read_token_files(spark, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32, in the order of the files.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                data = Codes(r["codes"]).all().astype("<u4").tobytes()
                ends = np.array(r["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["part"]] * n, pa.int32()), pa.array([r["block"]] * n, pa.int32()),
                        pa.array(r["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                        pa.array(ends - starts, pa.int64()), pa.array(sums, pa.int64()),
                    ],
                    names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    decoded = files.mapInArrow(
        decode, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    # Offsets of parts first (one row each), then of the blocks within each part.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = files.select("part", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("block_start"))
    return (
        decoded.join(blocks.join(parts, "part"), ["part", "block"])
        .select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
