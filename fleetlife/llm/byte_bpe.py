"""Byte-level BPE encoding and decoding with numpy matrices inside Spark tasks.

A rank file lists byte strings by rank, which is also their id.  A text is cut
by the split pattern and every piece is encoded by itself: its bytes start as
single-byte ids, and each round merges the leftmost pair whose joined bytes
have the lowest rank, until no pair is in the vocabulary.  Pieces of similar
length are rows of one padded matrix, so a round is a few numpy operations for
all of them: look the changed pairs up in a hash table, find each row's first
minimum, write the merged id and close the gap.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from fleetlife.llm.pieces import PieceMemory, gathered
from fleetlife.llm.texts import release_memory, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Matrix widths; a piece goes to the first that holds its bytes.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
#: Rows of one matrix.
ROWS = 16384
#: Ids decoded at once, about; they stand for some 2 MB of text.
IDS = 1 << 19
_NONE = np.int32(2**31 - 1)


class PairTable:
    """Hash table from a pair of ids to the id of their joined bytes."""

    def __init__(self, tokens: list[bytes]):
        ids = {t: i for i, t in enumerate(tokens)}
        found = [(ids[t[:k]] << 32 | ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        self._shift = np.uint64(64 - max(8, (4 * len(found)).bit_length()))
        keys, merged = np.array([k for k, _ in found], np.int64), np.array([i for _, i in found], np.int32)
        size = 1 << int(64 - self._shift)
        self._keys, self._merged = np.full(size, -1, np.int64), np.full(size, _NONE, np.int32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):  # the first of those that want a free slot gets it, the rest move on
            want, first = np.unique(slots[left], return_index=True)
            free = self._keys[want] < 0
            self._keys[want[free]] = keys[left[first[free]]]
            self._merged[want[free]] = merged[left[first[free]]]
            left = np.delete(left, first[free])
            slots[left] = (slots[left] + 1) % size

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the joined pairs; pairs outside the vocabulary, and -1, give the largest int."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        there = self._keys[slots]
        out = np.where(there == keys, self._merged[slots], _NONE)
        open_ = np.flatnonzero((there != keys) & (there >= 0) & (keys >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self._keys)
            there = self._keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self._merged[slots[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return out


class ByteBpe:
    """Encoder and decoder of one rank file's content."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        lines = [line.split() for line in ranks.splitlines() if line.strip()]
        listed = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.tokens = [listed.get(i, b"") for i in range(max(listed, default=-1) + 1)]
        ids = {t: i for i, t in listed.items()}
        self._single = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self._pairs = PairTable(self.tokens)
        self._split = regex.compile(pattern)
        self.memory = PieceMemory(self.encode_pieces)
        self._lengths = np.array([len(t) for t in self.tokens], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Encode rows of single-byte ids, padded with -1 on the right, in place."""
        active = np.arange(len(ids))
        rows = ids.copy()
        ranks = self._pairs(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
        columns = np.arange(ids.shape[1])
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost of equal ranks
            best = ranks[np.arange(len(rows)), at]
            done = best == _NONE
            if done.any():
                ids[active[done]] = rows[done]
                active, rows, ranks, at, best = (x[~done] for x in (active, rows, ranks, at, best))
                if not len(rows):
                    break
            line = np.arange(len(rows))
            rows[:, :-1] = np.where(columns[:-1] > at[:, None], rows[:, 1:], rows[:, :-1])
            rows[:, -1] = -1
            rows[line, at] = best
            ranks[:, :-1] = np.where(columns[: ranks.shape[1] - 1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            right = np.minimum(at + 1, rows.shape[1] - 1)
            after = np.where(at + 1 < rows.shape[1], rows[line, right], -1)
            here = at < ranks.shape[1]
            ranks[line[here], at[here]] = self._pairs(best, after)[here]
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self._pairs(rows[inner, at[inner] - 1], best[inner])
        return ids

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with a heap in place of a matrix row."""
        ids = self._single[np.frombuffer(piece, np.uint8)]
        joined = {}

        def rank(a: int, b: int) -> int:
            if (a, b) not in joined:
                joined[a, b] = int(self._pairs(np.array([a], np.int32), np.array([b], np.int32))[0])
            return joined[a, b]

        now, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(int(r), i, a, b) for i, (r, a, b) in enumerate(zip(self._pairs(ids[:-1], ids[1:]), now, now[1:], strict=False)) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            best, i, a, b = heapq.heappop(heap)
            j = after[i] if now[i] == a else len(now)
            if j >= len(now) or now[j] != b:
                continue  # one side was merged meanwhile
            now[i], now[j], after[i] = best, -1, after[j]
            if after[i] < len(now):
                before[after[i]] = i
                if (r := rank(best, now[after[i]])) != _NONE:
                    heapq.heappush(heap, (r, i, best, now[after[i]]))
            if before[i] >= 0 and (r := rank(now[before[i]], best)) != _NONE:
                heapq.heappush(heap, (r, before[i], now[before[i]], best))
        return np.array([x for x in now if x >= 0], np.int32)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and how many each has."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(sizes)
        found: list[np.ndarray] = [np.empty(0, np.int32)] * len(raw)
        for low, width in zip((-1, *WIDTHS), WIDTHS, strict=False):
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            for part in (chosen[k : k + ROWS] for k in range(0, len(chosen), ROWS)):
                inside = np.arange(width) < sizes[part, None]
                ids = np.full(inside.shape, -1, np.int32)
                ids[inside] = self._single[gathered(data, ends[part] - sizes[part], sizes[part])]
                self._merge_rows(ids)
                for i, row, n in zip(part.tolist(), ids, (ids >= 0).sum(axis=1).tolist(), strict=True):
                    found[i] = row[:n]
        for i in np.flatnonzero(sizes > WIDTHS[-1]):
            found[i] = self._merge_long(raw[i])
        return np.concatenate([np.empty(0, np.int32), *found]), np.fromiter(map(len, found), np.int32, len(found))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and each text's offset."""
        return self.memory([self._split.findall(t) if t else [] for t in texts])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all lists of ids, and each list's offset."""
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self.tokens)):
            raise ValueError("an id lies outside the vocabulary")
        lengths = self._lengths[ids]
        return gathered(self._bytes, self._starts[ids], lengths), np.concatenate([[0], np.cumsum(lengths)])[offsets]


@lru_cache(maxsize=2)
def _coder(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks, pattern)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_bytes(documents: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``documents`` with ``ids_column``, the token ids of the whole text, in place of the text.

    A null or empty text has no ids.  No string is treated as a special token.
    A column that is already called ``ids_column`` is replaced.  The rank file
    is read where this function is called and sent with the tasks.
    """
    ranks = _read(ranks_path)
    rest = [c for c in documents.columns if c not in (text_column, ids_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks, pattern)
        for batch in text_slices(batches, text_column):
            ids, offsets = coder.encode(batch.column(text_column).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.ListArray.from_arrays(offsets.astype(np.int32), ids)], [*rest, ids_column])
        coder.memory.clear()  # the worker lives on, for other tasks too
        release_memory()

    schema = documents.select(*rest).schema.add(ids_column, ArrayType(IntegerType()))
    return documents.select(*rest, documents[text_column].cast("string").alias(text_column)).mapInArrow(run, schema)


def decode_bytes(encoded: DataFrame, ranks_path: str, ids_column: str = "ids", data_column: str = "data") -> DataFrame:
    """``encoded`` with ``data_column``, the bytes that the ids stand for.

    Null ids give no bytes; an id outside the vocabulary is an error.
    """
    ranks = _read(ranks_path)
    rest = [c for c in encoded.columns if c != data_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks, SPLIT_PATTERN)
        for batch in text_slices(batches, ids_column, IDS):
            lists = batch.column(ids_column)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            data, offsets = coder.decode(ids, np.concatenate([[0], np.cumsum(sizes)]))
            cells = pa.array([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), cells], [*rest, data_column])

    return encoded.select(*rest).mapInArrow(run, encoded.select(*rest).schema.add(data_column, BinaryType()))
