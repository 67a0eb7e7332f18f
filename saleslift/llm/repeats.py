"""Remove passages that occur more than once, found with merged Burrows-Wheeler transforms.

The work narrows in three steps, each exact:

1. Every window of ``length`` bytes has an anchor, the stretch inside it with
   the least hash.  Equal windows have equal anchors at the same place, so only
   windows whose anchor occurs elsewhere can repeat.  Neighbouring windows that
   share their anchor form a segment; segments that are equal as a whole are
   counted, and one of each kind goes on.
2. The different segments around one anchor meet in one task.  Shards of them
   get a Burrows-Wheeler transform each, over an alphabet of stretches of
   ``length / 4`` bytes.  The transforms are merged by refining how they
   interleave: after k steps all suffixes are in order by their first k symbols,
   and no suffix is compared or sorted again.  Borders that appear up to step 4
   part suffixes with different windows; what still lies between two borders is
   a repeated interval.
3. Anchors around which very many different segments lie, as at the end of a
   passage that a large part of the corpus shares, are not gathered.  Spark
   counts the hashes of their single windows instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from saleslift.llm.bytehash import StretchHash, chunks
from saleslift.llm.common import saved

#: Symbols that make up one window.
SYMBOLS = 4
#: Bytes between words.
SPACES = np.frombuffer(b" \t\n\r\v\f", np.uint8)
#: Different segments around one anchor beyond which windows are counted by hash.
CROWD = 2000
#: Bytes of segments indexed together, and segments in one shard of them.
INDEXED, SHARD = 1 << 20, 500


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbours, the place of the least hash, the first among equals.

    Hashes are compared by their upper half and carry their place in the lower.
    """
    n = len(hashes) - width + 1
    blocks = -(-len(hashes) // width)
    marked = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    marked[: len(hashes)] = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    marked = marked.reshape(blocks, width)
    ahead = np.minimum.accumulate(marked, axis=1).ravel()
    behind = np.minimum.accumulate(marked[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def segments(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share an anchor: (row, start, n windows, anchor hash, hash of all their bytes)."""
    gram = length // SYMBOLS
    for first, data, bounds in chunks(texts):
        if len(data) < length:
            continue
        stretch = StretchHash(data)
        n = len(data) - length + 1
        grams = stretch(slice(0, len(data) - gram + 1), slice(gram, None))
        anchor = anchors(grams, length - gram + 1)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
        inside = np.arange(length, length + n) <= bounds[row + 1]  # windows never cross texts
        edge = np.ones(n, bool)
        edge[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], n)
        starts, ends = starts[inside[starts]], ends[inside[starts]]
        yield first + row[starts], starts - bounds[row[starts]], ends - starts, grams[anchor[starts]], stretch(starts, ends - 1 + length)


def turns(values: np.ndarray) -> np.ndarray:
    """0 for the first two of equal values, then 1, 2 and so on."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(values[order]) != 0)[: len(values)])
    turn = np.empty(len(values), np.int64)
    turn[order] = np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    return np.maximum(turn - 1, 0)


class Transform:
    """The Burrows-Wheeler transform of some texts over symbols of ``gram`` bytes.

    Every place in a text starts a suffix; the one before it starts ``gram``
    bytes earlier.  ``order`` lists the places in the order of their suffixes'
    first symbols, ``before`` holds the symbol in front of each.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, gram: int) -> None:
        # One place more than bytes in each text: the empty suffix.
        size = np.diff(bounds) + 1
        text = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
        at = bounds[text] + place
        whole = place + gram < size[text]
        symbol = np.zeros(len(text), np.uint64)
        symbol[whole] = StretchHash(data)(at[whole], at[whole] + gram) | np.uint64(1)
        keys = [symbol]
        for _ in range(SYMBOLS - 1):
            later = np.zeros(len(text), np.uint64)
            later[:-gram] = keys[-1][gram:]
            keys.append(np.where(whole, later, 0))
        self.order = np.lexsort(keys[::-1])
        self.text, self.place = text, place
        earlier = np.zeros(len(text), np.uint64)
        earlier[gram:] = symbol[:-gram]
        self.before = np.where(place >= gram, earlier, 0)[self.order]
        self.ends = int((~whole).sum())


def merged_intervals(shards: list[Transform]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of all shards: (shard of each, interval of each).

    Starts from one shard after the other and refines: taking the suffixes in
    the order reached, each is put behind the symbol in front of it.  Suffixes
    lie in one interval when they agree in their first ``SYMBOLS`` symbols.
    """
    source = np.repeat(np.arange(len(shards)), [len(s.order) for s in shards])
    ended = np.repeat(np.arange(len(shards)), [s.ends for s in shards])
    interval = np.zeros(len(source), np.int64)
    for _ in range(SYMBOLS):
        symbol = np.empty(len(source), np.uint64)
        for k, shard in enumerate(shards):
            symbol[source == k] = shard.before
        moved = np.flatnonzero(symbol)
        moved = moved[np.argsort(symbol[moved], kind="stable")]
        border = np.ones(len(moved), bool)
        border[1:] = (symbol[moved[1:]] != symbol[moved[:-1]]) | (interval[moved[1:]] != interval[moved[:-1]])
        source = np.concatenate([ended, source[moved]])
        interval = np.concatenate([np.zeros(len(ended), np.int64), np.cumsum(border)])
    return source, interval


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its windows of ``length`` bytes that occur again in any of ``texts``."""
    gram = length // SYMBOLS
    shards = []
    for at in range(0, len(texts), SHARD):
        some = texts[at : at + SHARD]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in some])])
        shards.append(Transform(np.frombuffer(b"".join(some), np.uint8), bounds, gram))
    source, interval = merged_intervals(shards)
    again = np.bincount(interval)[interval] > 1
    out = []
    for k, shard in enumerate(shards):
        found = shard.order[again[source == k]]
        sizes = np.bincount(shard.text)  # bytes + 1
        found = found[shard.place[found] + length < sizes[shard.text[found]]]
        found.sort()
        cuts = np.searchsorted(shard.text[found], np.arange(len(sizes) + 1))
        out += [shard.place[found[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def joined(starts: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``starts`` whose gaps are ``reach`` at most, as runs (first, last + 1)."""
    cut = np.flatnonzero(np.diff(starts) > reach) + 1
    return starts[np.append(0, cut)], starts[np.append(cut, len(starts)) - 1] + 1


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, spans): runs (first, last) of the starts of repeated windows of each text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, n, anchor, whole in segments(batch.column("text"), length):
                keys = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "text_hash")]
                numbers = [pa.array(start, pa.int64()), pa.array(n, pa.int32()), *(pa.array(x.view(np.int64)) for x in (anchor, whole))]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *numbers, pa.array(turns(anchor), pa.int32())],
                    names=["doc_id", "text_hash", "start", "n", "anchor", "whole", "turn"],
                )

    key = f"doc_id {id_type}, text_hash long"
    parts = docs.mapInArrow(cut, f"{key}, start long, n int, anchor long, whole long, turn int")
    # Most anchors occur once; their segments are neither kept nor shuffled again.
    # A third segment around an anchor within one chunk of texts needs no count, so segments
    # are dealt out by turn, and those around a very common anchor don't meet in one task.
    found = F.count(F.lit(1)).over(Window.partitionBy("anchor", "turn"))
    parts = parts.withColumn("found", found).where("turn > 0 OR found > 1").drop("turn", "found")
    parts = saved(parts, "segments")
    kinds = parts.groupBy("whole", "anchor", "n").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_hash", "doc_id", "start")).alias("one")
    )
    kinds = saved(kinds, "kinds")
    around = saved(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("around")).where("around > 1"), "around")

    # The bytes of one segment of each kind that may share windows with another kind.
    wanted = kinds.join(around, "anchor").groupBy("one.doc_id", "one.text_hash").agg(
        F.collect_list(F.struct(F.col("one.start").alias("start"), "n", "anchor", "whole", (F.col("around") > CROWD).alias("crowded"))).alias("parts")
    )
    same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (docs["text_hash"] == wanted["text_hash"])
    wanted = docs.join(wanted, same).select("text", "parts")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts_ in zip(batch.column("text"), batch.column("parts").to_pylist()):
                data = text.as_buffer().to_pybytes()
                out = []
                for p in parts_:
                    piece = data[p["start"] : p["start"] + p["n"] - 1 + length]
                    windows = None
                    if p["crowded"]:
                        starts = np.arange(p["n"])
                        windows = StretchHash(np.frombuffer(piece, np.uint8))(starts, starts + length).view(np.int64).tolist()
                    out.append((p["anchor"], p["whole"], piece if windows is None else None, windows))
                anchor, whole, piece, windows = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(whole, pa.int64()), pa.array(piece, pa.binary()), pa.array(windows, pa.list_(pa.int64()))],
                    names=["anchor", "whole", "piece", "windows"],
                )

    pieces = saved(wanted.mapInArrow(take, "anchor long, whole long, piece binary, windows array<long>"), "pieces")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, bytes] = {}
        size, last = 0, None

        def found() -> pa.RecordBatch:
            runs = [(whole, *joined(s, 1)) for whole, s in zip(held, repeated_windows(list(held.values()), length)) if len(s)]
            rows = [(whole, a, b) for whole, first, end in runs for a, b in zip(first.tolist(), end.tolist())]
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["whole", "first", "end"])

        for batch in batches:
            for anchor, whole, piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "whole", "piece"))):
                if anchor != last and size >= INDEXED:
                    yield found()
                    held, size = {}, 0
                last = anchor
                size += len(piece) if whole not in held else 0
                held[whole] = piece
        if held:
            yield found()

    span = "whole long, first long, end long"
    near = pieces.where("piece IS NOT NULL").select("anchor", "whole", "piece")
    near = near.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(index, span)
    single = pieces.where("windows IS NOT NULL").select("whole", F.posexplode("windows").alias("first", "window")).distinct()
    again = single.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowd = single.join(again, "window").select("whole", F.col("first").cast("bigint"), (F.col("first") + 1).cast("bigint").alias("end"))
    full = kinds.where("copies > 1").select("whole", F.lit(0).cast("bigint").alias("first"), F.col("n").cast("bigint").alias("end"))
    spans = saved(near.union(crowd).union(full), "spans")
    spans = parts.select("doc_id", "text_hash", "start", "whole").join(spans, "whole")
    return spans.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))).alias("spans")
    )


def wordy_spans(docs: DataFrame, spans: DataFrame, length: int, words: int) -> DataFrame:
    """``spans`` narrowed down to passages of more than ``words`` words that start again elsewhere as a whole.

    A run of repeated windows may be pieced together from shorter passages, so
    each stretch of ``words + 1`` words inside one is looked up again.
    """
    spans = spans.toDF("other_id", "other_hash", "spans")
    same = docs["doc_id"].eqNullSafe(spans["other_id"]) & (docs["text_hash"] == spans["other_hash"])
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, runs) in enumerate(zip(batch.column("text"), batch.column("spans"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], ~np.isin(data, SPACES), [0]]).astype(np.int8)))
                start, end = edges[:-1:2][: -words or None], edges[1::2][words:]
                if not len(end):
                    continue
                first, last = (runs.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(first, kind="stable")
                first, reach = first[order], np.maximum.accumulate(last[order] - 1 + length)
                # Overlapping runs are one.
                opens = np.append(True, first[1:] > reach[:-1])
                first, reach = first[opens], reach[np.append(opens[1:], True)]
                run = np.searchsorted(first, start, "right") - 1
                inside = (run >= 0) & (end <= reach[run])
                start, end = start[inside], end[inside]
                keys = [batch.column(c).take(pa.array(np.full(len(start), i))) for c in ("doc_id", "text_hash")]
                numbers = [start, end - length + 1, StretchHash(data)(start, end).view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *(pa.array(x, pa.int64()) for x in numbers)], names=["doc_id", "text_hash", "first", "end", "stretch"]
                )

    found = docs.join(spans, same).select("doc_id", "text_hash", "text", "spans")
    found = saved(found.mapInArrow(stretches, f"doc_id {id_type}, text_hash long, first long, end long, stretch long"), "stretches")
    again = found.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("stretch")
    return found.join(again, "stretch").groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def remove_repeats(
    docs: DataFrame, length: int = 400, carry: Sequence[str] = (), as_text: bool = False, words: int = 0
) -> DataFrame:
    """Each document without the bytes of passages that also start anywhere else.

    A byte goes if it lies in a stretch of ``length`` bytes (a multiple of 4)
    that starts at another place too, in the same text or another one; all
    copies go, and overlaps count.  Stretches never cross texts and are judged
    on the input.  Returns doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept, the remaining UTF-8 bytes; a cut may fall inside a
    character.  With ``as_text``, kept is a string without the broken
    characters.  With ``words``, only passages of more than that many words go, and
    they go as whole words; ``length`` must not exceed the bytes of the shortest.
    A null text is empty.  Rows that repeat an id are rows of their
    own.  The columns in ``carry`` come along in a struct named row; others are
    ignored.
    """
    rest = F.struct(*[docs[c] for c in carry or ["doc_id"]]).alias("row")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), rest).withColumn("text_hash", F.xxhash64("text"))
    spans = repeated_spans(docs.drop("row"), length)
    if words:
        spans = wordy_spans(docs.drop("row"), spans, length, words)
    spans = spans.toDF("other_id", "other_hash", "spans")
    found = docs.join(spans, docs["doc_id"].eqNullSafe(spans["other_id"]) & (docs["text_hash"] == spans["other_hash"]), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("spans")):
                data = text.as_buffer().to_pybytes()
                kept, removed, gone, at = [], 0, 0, 0
                if runs.is_valid:
                    first, end = (runs.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(first, kind="stable")
                    for a, b in zip(first[order].tolist(), (end[order] - 1 + length).tolist()):
                        if a > at or not gone:
                            kept.append(data[at:a])
                            gone += 1
                            removed += b - a
                            at = b
                        elif b > at:
                            removed += b - at
                            at = b
                left = b"".join(kept) + data[at:]
                rows.append((len(data), removed, gone, left.decode(errors="ignore") if as_text else left))
            counts = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:3]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *counts, pa.array([r[3] for r in rows], pa.string() if as_text else pa.binary())],
                names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    numbers = [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    schema = StructType([docs.schema["row"], *numbers, StructField("kept", StringType() if as_text else BinaryType())])
    kept = found.select("row", "text", "spans").mapInArrow(remove, schema)
    return kept if carry else kept.select(F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
