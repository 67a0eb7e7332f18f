"""SentencePiece encoding and decoding as a shortest path through a transducer.

A model compiles into three parts that are composed with each input: the
normaliser (spaces become the mark U+2581, and one is put in front), the
dictionary of pieces, and byte fallback for characters without a piece.  The
result is a lattice of pieces over the text; the encoding is its shortest path
in the tropical semiring, where weights add along a path and the least wins.

In a unigram model the weights are the pieces' negated scores.  In a merge
(BPE) model they are all zero, and a further acceptor allows a piece to follow
another only where merging their joint text gives back those two; exactly one
path then remains, the one that merging the whole text in order would give.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from saleslift.llm.bytehash import StretchHash, chunks, mixed, stretches

MARK = "▁"
#: Words, and pairs of pieces, that a Python worker remembers at a time.
CACHED = 500_000
#: Bytes of text whose different words are encoded together, and of the longest such word.
TOGETHER, LONGEST = 1_000_000, 64


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a serialized protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


class PieceTransducer(dict):
    """Encoder and decoder of one SentencePiece model file.

    As a mapping, it gives the ids of a word that follows a space, and
    remembers them.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        spec = dict(_fields(model.serialized_model_proto()))
        # Fields of the model: 2 trainer (3: kind, 2 for merges), 3 normaliser (2: character map, 3: front space, 4: squeeze spaces).
        self.merges = dict(_fields(spec[2])).get(3, 1) == 2
        rules = dict(_fields(spec[3]))
        plain = not rules.get(2) and not rules.get(4, 1) and rules.get(3, 1)
        self.normalize = (lambda t: MARK + t.replace(" ", MARK) if t else "") if plain else model.normalize
        ids = range(model.vocab_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.ids = {model.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids if not special(i)}
        # Lengths of the pieces that end in given two characters, longest first.
        endings: dict[str, set[int]] = {}
        for piece in self.ids:
            endings.setdefault(piece[-2:], {1}).add(len(piece))
        self.endings = {end: sorted(sizes, reverse=True) for end, sizes in endings.items()}
        self.unknown = model.unk_id()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.surface = [b"" if model.is_control(i) else model.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        self.surface[self.unknown] = " ⁇ ".encode()
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        # No piece has the mark after another character, so words can be encoded apart.
        self.by_word = all(MARK not in p.lstrip(MARK) for p in self.ids)
        # A full stop or comma after a letter ends a piece, unless some piece holds both.
        self.marks = {m for m in ",." if m in self.ids and not any(a.isalpha() and b == m for p in self.ids for a, b in zip(p, p[1:]))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.lattices = WordLattices(self) if plain and self.merges and self.by_word and len(self.bytes) == 256 else None

    def merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours, best score first and leftmost among equals, until none merge."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts) and (joint := parts[at] + parts[after[at]]) in self.scores:
                heappush(waiting, (-self.scores[joint], at, joint))

        for i in range(len(parts) - 1):
            offer(i)
        while waiting:
            _, at, joint = heappop(waiting)
            right = after[at]
            # An entry is out of date once either neighbour has merged with another.
            if not parts[at] or right >= len(parts) or parts[at] + parts[right] != joint:
                continue
            parts[at], parts[right], after[at] = joint, "", after[right]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p]

    def follows(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between the pieces ``left`` and ``right`` as it is."""
        if len(self.pairs) > CACHED:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def shortest(self, text: str) -> list[int]:
        """Ids on the shortest path through the lattice over normalised ``text``."""
        if self.merges and text[1:2] == MARK:  # pieces of several spaces share one score, so their order matters
            return [i for p in self.merged(text) for i in self.ids_of(p)]
        n = len(text)
        cost: list[float] = [0.0] + [float("inf")] * n
        back: list[str | None] = [None] * (n + 1)  # the last piece on the best path to each place
        ids, pairs, merges = self.ids, self.pairs, self.merges
        for end in range(1, n + 1):
            if text[end - 1] not in ids:
                cost[end], back[end] = cost[end - 1] + (0.0 if merges else 1e6), text[end - 1]
            for size in self.endings.get(text[max(0, end - 2) : end], (1,)):
                start = end - size
                if start < 0 or (piece := text[start:end]) not in ids:
                    continue
                if merges:
                    left = back[start]
                    if left is None or left not in ids or (pairs[left, piece] if (left, piece) in pairs else self.follows(left, piece)):
                        back[end] = piece
                        break  # no other piece can end a path here
                elif (total := cost[start] - self.scores[piece]) < cost[end]:
                    cost[end], back[end] = total, piece
        out: list[int] = []
        while n:
            piece = back[n]
            n -= len(piece)
            if piece in ids:
                out.append(ids[piece])
            else:
                out += reversed(self.ids_of(piece))
        out.reverse()
        return out

    def ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        if self.bytes:
            return [self.bytes[b] for b in piece.encode()]
        return [self.unknown]

    def __missing__(self, word: str) -> bytes:
        core = word[:-1]
        if word[-1:] in self.marks and core.isalpha():
            ids = self[core] + array("i", [self.ids[word[-1]]]).tobytes()
        else:
            ids = array("i", self.shortest(MARK + word)).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        text = self.normalize(text)
        if not self.by_word or not text.startswith(MARK):
            return array("i", self.shortest(text)).tobytes()
        if len(self) > CACHED:
            self.clear()
        words = text[1:].split(MARK)
        if "" in words:  # several spaces in a row belong to the word after them
            units, marks = [], ""
            for word in words[:-1]:
                if word:
                    units.append(marks + word)
                    marks = ""
                else:
                    marks += MARK
            words = [*units, marks + words[-1]]
        return b"".join(map(self.__getitem__, words))

    def encode_column(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Ids of the texts, some rows at a time."""
        if self.lattices:
            yield from self.lattices.encode(texts)
            return
        for at in range(0, len(texts), 500):
            coded = [self.encode(t) if t else b"" for t in texts.slice(at, 500).to_pylist()]
            bounds = pa.array([0, *accumulate(len(c) // 4 for c in coded)], pa.int32())
            yield pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(coded), np.int32)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no valid UTF-8 become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text[:1] == " " else text

    def decode_column(self, lists: pa.ListArray) -> pa.Array:
        if self.lattices:
            return self.lattices.decode(lists)
        texts = [self.decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else "" for i in lists]
        return pa.array(texts, pa.string())


class WordLattices:
    """The lattices of all different words of a text column, searched side by side with NumPy.

    For merge models with byte fallback.  A state is a place in a word; its
    shortest path is told by the last piece on it.  All words take the same
    step at a time, over the pieces of one length that end in the place.
    """

    def __init__(self, model: PieceTransducer):
        self.model = model
        self.n_ids = len(model.surface)
        data = np.frombuffer(b"".join(model.surface), np.uint8)
        self.surface, self.sizes = data, np.array([len(x) for x in model.surface])
        self.starts = np.cumsum(self.sizes) - self.sizes
        ids = np.array(sorted(model.ids.values()))
        names = StretchHash(data)(self.starts[ids], self.starts[ids] + self.sizes[ids])
        order = np.argsort(names)
        self.names, self.ids = names[order], ids[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.names & _LOW] = True
        self.lengths = [n for n in np.unique(self.sizes[ids])[::-1].tolist() if n < 64]
        # Lengths of the pieces that end in given two bytes, as bits.
        self.endings = np.zeros((256, 256), np.uint64)
        for i in ids.tolist():
            *before, end = data[self.starts[i] : self.starts[i] + self.sizes[i]].tolist()
            self.endings[before[-1] if before else slice(None), end] |= np.uint64(1 << min(63, int(self.sizes[i])))
        self.fallback = np.array([model.bytes[b] for b in range(256)])
        # After the start of a word (the last entry), or a byte, any piece may follow.
        self.free = np.zeros(self.n_ids + 1, bool)
        self.free[[*self.fallback, self.n_ids]] = True
        self.pieces = {i: p for p, i in model.ids.items()}
        # Pairs of pieces tried before, twice their number plus the answer, each in the slot of its hash; a newer one takes its place.
        self.pairs = np.full(int(_PAIRS) + 1, -1)
        self.forget()

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between two pieces as it is."""
        out = self.free[left]
        asked = np.flatnonzero(~out)
        pairs = left[asked] * self.n_ids + right[asked]
        slot = mixed(pairs.astype(np.uint64)) & _PAIRS
        known = self.pairs[slot]
        told = (known & 1).astype(bool)
        missing = np.flatnonzero(known >> 1 != pairs)
        if len(missing):
            new, first, which = np.unique(pairs[missing], return_index=True, return_inverse=True)
            found = np.array([self.model.merged(a + b) == [a, b] for a, b in ((self.pieces[p // self.n_ids], self.pieces[p % self.n_ids]) for p in new.tolist())])
            self.pairs[slot[missing[first]]] = 2 * new + found
            told[missing] = found[which]
        out[asked] = told
        return out

    def shortest(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, how many) of the words ``data[start:start + size]``, longest first; a space stands for the mark."""
        hashed = StretchHash(data)
        inner = (data & 0xC0) == 0x80  # bytes within a character
        base = np.cumsum(sizes + 1) - sizes - 1  # the states of a word, one more than its bytes
        last = np.full(int(sizes.sum()) + len(sizes), -1, np.int64)
        last[base] = self.n_ids
        width = np.ones(len(last), np.int64)
        for end in range(1, int(sizes.max(initial=0)) + 1):
            reached = np.searchsorted(-sizes, -end, "right")
            left = np.flatnonzero((sizes[:reached] == end) | ~inner[np.minimum(starts[:reached] + end, len(data) - 1)])
            stop = starts[left] + end
            possible = self.endings[data[stop - 2], data[stop - 1]]
            present = int(np.bitwise_or.reduce(possible, initial=np.uint64(0)))
            for size in self.lengths:
                if size > end or not present >> size & 1:
                    continue
                tried = np.flatnonzero(possible & np.uint64(1 << size))
                name = hashed(stop[tried] - size, stop[tried])
                hits = np.flatnonzero(self.likely[name & _LOW])
                at = np.minimum(np.searchsorted(self.names, name[hits]), len(self.names) - 1)
                real = self.names[at] == name[hits]
                hits, piece = tried[hits[real]], self.ids[at[real]]
                allowed = self.may_follow(last[base[left[hits]] + end - size], piece)
                hits = hits[allowed]
                state = base[left[hits]] + end
                last[state], width[state] = piece[allowed], size
                possible[hits] = 0  # no other piece can end a path here
            left = left[last[base[left] + end] < 0]
            # A character without a piece falls back to its bytes.
            while len(left):
                last[base[left] + end] = self.fallback[data[starts[left] + end - 1]]
                back = inner[starts[left] + end - 1]
                left, end = left[back], end - 1
        counts, steps = np.zeros(len(sizes), np.int64), []
        words, at = np.arange(len(sizes)), sizes.copy()
        while len(words):
            state = base[words] + at
            steps.append((words, last[state]))
            counts[words] += 1
            at = at - width[state]
            words, at = words[at > 0], at[at > 0]
        ids, ends = np.zeros(int(counts.sum()), np.int32), np.cumsum(counts)
        for i, (words, found) in enumerate(steps, 1):
            ids[ends[words] - i] = found
        return ids, counts

    def forget(self) -> None:
        """Start anew with no known words: their hashes in order, where their ids are, how many, and all ids."""
        self.words, self.coded = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begins = self.counts = np.zeros(0, np.int64)

    def learn(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the words ``data[start:end]``, whose hashes are new."""
        sizes = ends - starts
        several = (sizes > 1) & (data[np.minimum(starts + 1, len(data) - 1)] == 32)
        together = np.flatnonzero((sizes <= LONGEST) & ~several)
        together = together[np.argsort(-sizes[together], kind="stable")]
        some = sizes[together]
        ids, found = self.shortest(data[stretches(starts[together], some)], np.cumsum(some) - some, some)
        counts, begins, parts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [ids]
        counts[together], begins[together] = found, np.cumsum(found) - found
        total = len(ids)
        for i in np.flatnonzero((sizes > LONGEST) | several).tolist():
            text = data[starts[i] : ends[i]].tobytes().decode().replace(" ", MARK)
            parts.append(np.array(self.model.shortest(text), np.int32))
            counts[i], begins[i], total = len(parts[-1]), total, total + len(parts[-1])
        order = np.argsort(np.concatenate([self.words, words]))
        self.words = np.concatenate([self.words, words])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.begins = np.concatenate([self.begins, begins + len(self.coded)])[order]
        self.coded = np.concatenate([self.coded, *parts])

    def encode(self, column: pa.Array) -> Iterator[pa.ListArray]:
        """Ids of the texts, some rows at a time."""
        for first, _, bounds in chunks(column, TOGETHER):
            texts = pc.replace_substring(column.slice(first, len(bounds) - 1).fill_null(""), MARK, " ")
            # A mark goes in front of every text that isn't empty.
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            for _, data, bounds in chunks(texts, 2 * TOGETHER):
                space = data == 32
                space[1:] &= ~(space[:-1] & space[1:])  # several spaces in a row belong to the word after them
                space[bounds[:-1][np.diff(bounds) > 0]] = True
                starts = np.flatnonzero(space)
                ends = np.append(starts[1:], len(data))[: len(starts)]
                names, at, word = np.unique(StretchHash(data)(starts, ends), return_index=True, return_inverse=True)
                if len(self.words) > CACHED:
                    self.forget()
                new = ~np.isin(names, self.words, assume_unique=True)
                self.learn(names[new], data, starts[at[new]], ends[at[new]])
                word = np.searchsorted(self.words, names)[word]
                counts = self.counts[word]
                last = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)]
                yield pa.ListArray.from_arrays(pa.array(last, pa.int32()), pa.array(self.coded[stretches(self.begins[word], counts)]))

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; bytes that are no valid UTF-8 become U+FFFD."""
        ids = lists.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy())])
        data = self.surface[stretches(self.starts[ids], self.sizes[ids])]
        bounds = np.concatenate([[0], np.cumsum(self.sizes[ids])])[ends]
        # The mark in front of a text isn't part of it.
        front = bounds[:-1][np.diff(bounds) > 0]
        front = front[data[front] == 32]
        data = np.delete(data, front)
        bounds = bounds - np.searchsorted(front, bounds)
        found = pa.Array.from_buffers(
            pa.large_binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        try:
            return found.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in found.to_pylist()], pa.string())


_LOW, _PAIRS = np.uint64((1 << 20) - 1), np.uint64((1 << 21) - 1)
_loaded: dict[str, PieceTransducer] = {}


def transducer(path: str) -> PieceTransducer:
    """One compiled model per Python worker."""
    if path not in _loaded:
        _loaded[path] = PieceTransducer(path)
    return _loaded[path]


def encode_texts(docs: DataFrame, model: str, out: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each whole ``text`` as an array of integers.

    ``model`` is a SentencePiece file that every executor can read.  A null or
    empty text has no ids.  A column already named as ``out`` is replaced.
    """
    docs = docs.drop(out)
    names = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_ = transducer(model)
        for batch in batches:
            at = 0
            for ids in model_.encode_column(batch.column(names.index("text"))):
                part = batch.slice(at, len(ids))
                at += len(ids)
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*names, out])

    schema = StructType([*docs.schema.fields, StructField(out, ArrayType(IntegerType()))])
    return docs.mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, model: str, ids: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """``rows`` with the text of the array of piece ids in ``ids``; null ids give an empty text.

    Decoding gives back the encoded text exactly, except that a literal
    U+2581 comes back as a space.  A column already named as ``out`` is replaced.
    """
    rows = rows.drop(out)
    names = rows.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_ = transducer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, model_.decode_column(part.column(names.index(ids)))], names=[*names, out])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(out, StringType())]))
