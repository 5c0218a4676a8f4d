"""Helpers shared by the text operators: word hashes, Arrow batches, stored steps.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; only A-Z are lower-cased, if anything is.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlife.session import new_run_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes hashed at once; bounds the memory of the numpy temporaries.
CHUNK = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Gives freed memory back to the system; only some C libraries have it.
_trim_heap = getattr(ctypes.CDLL(None), "malloc_trim", None)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def result_schema(documents: DataFrame, id_column: str, rest: str) -> StructType:
    """``doc`` with the type of the id column, then the columns ``rest``."""
    return StructType([StructField("doc", documents.schema[id_column].dataType), *StructType.fromDDL(rest).fields])


def crc_bucket(column: Column | str, buckets: int) -> Column:
    """``crc32`` of the column's text modulo ``buckets``."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string")) % buckets


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (invertible)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd multiplier and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK + 4096)
        full = np.full(size, _MULTIPLIER, np.uint64)
        full[0] = 1
        _powers = np.multiply.accumulate(full)
        full[1:] = pow(_MULTIPLIER, -1, 1 << 64)
        _inverses = np.multiply.accumulate(full)
    return _powers, _inverses


def _hash_chunk(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in a piece of text."""
    space = np.empty(len(data) + 2, bool)
    space[0] = space[-1] = True
    np.take(_IS_SPACE, data, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(data))
    codes = _BYTE_CODES[data]
    codes *= powers[: len(data)]
    codes[space[1:-1]] = 0
    hashes = np.add.reduceat(codes, starts)
    hashes *= inverses[starts]
    hashes += (ends - starts).astype(np.uint64)
    return starts, mix(hashes)


def hash_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every run of other bytes than white space.

    Equal runs have equal hashes in every process.
    """
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:  # never cut a word
            ahead = np.flatnonzero(_IS_SPACE[data[end : end + CHUNK]])
            end += int(ahead[0]) if len(ahead) else min(CHUNK, len(data) - end)
        s, h = _hash_chunk(data[at:end])
        starts.append(s + at)
        hashes.append(h)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def joined_bytes(texts: list[str | None], fold_case: bool = True) -> tuple[bytes, np.ndarray]:
    """All texts in UTF-8, a line feed after each, and where each begins and the last ends.

    With ``fold_case`` A-Z are in lower case.
    """
    raw = [t.encode("utf-8", "replace") if t else b"" for t in texts]
    if fold_case:
        raw = [b.lower() for b in raw]
    return b"\n".join([*raw, b""]), np.concatenate([[0], np.cumsum([len(b) + 1 for b in raw])]).astype(np.int64)


def hash_words(texts: list[str | None], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the offset of each text's first word.

    The text of number i has the words ``hashes[offsets[i]:offsets[i + 1]]``.
    A null text has no word.  Unless ``fold_case`` is off, words that differ
    in the case of A-Z alone are equal.
    """
    data, bounds = joined_bytes(texts, fold_case)
    starts, hashes = hash_runs(np.frombuffer(data, np.uint8))
    return hashes, np.searchsorted(starts, bounds).astype(np.int64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``most`` bytes of text each, or elements if the column has lists.

    Rows stay whole: one longer text is a slice of its own.  What Arrow and numpy no longer
    need after a batch goes back to the system, as workers live on between tasks.
    """
    for batch in batches:
        lengths = np.diff(string_offsets(batch.column(column)))
        at, total = 0, 0
        for i, n in enumerate(lengths):
            if total and total + n > most:
                yield batch.slice(at, i - at)
                at, total = i, 0
            total += n
        if at < batch.num_rows:
            yield batch.slice(at)
        release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def string_offsets(array: pa.Array) -> np.ndarray:
    """Where each string, binary value or list starts in the array's data, and where the last one ends."""
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    kind, width = (np.int64, 8) if wide else (np.int32, 4)
    return np.frombuffer(array.buffers()[1], kind, len(array) + 1, array.offset * width) if len(array) else np.zeros(1, kind)
