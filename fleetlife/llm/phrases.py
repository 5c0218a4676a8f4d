"""Frequent phrases of each language, found by joining sorted occurrences.

The occurrences of all words are kept in the order of their texts.  Phrases of
the next length are occurrences joined with those one place further on in the same
piece of text; they are counted, and only occurrences of frequent ones are kept for the
next join.  As the order never changes, the join is a merge inside each stored
row and only counts are shuffled.  Rows are short, as Spark reads thousands at once,
and end where no phrase goes on, so each can be read by itself.

An occurrence is a 64-bit key that stands for a language and a phrase; 0 marks the
end of a piece and phrases that are too rare.  Keys of different phrases meet
with a probability of about n**2 / 2**65 for n phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.texts import hash_runs, joined_bytes, mix, release_memory, stored, string_offsets, text_slices

#: Words of a phrase at most, and how often it has to occur.
LONGEST, LEAST = 4, 30
#: A phrase is dropped if a longer one around it is at least this frequent, in percent.
ABSORBED = 80
#: Phrases listed for each language.
TOP = 2000

#: Bits of the filter that stands for all frequent phrases.  It lets some rare ones
#: pass, which costs time but changes no count, and it never grows.
FILTER_BITS = 1 << 25
#: Occurrences counted at once, and those of a stored row, about.
BLOCK, ROW = 1 << 19, 1 << 9
#: Marks of rows.
MARKS = 256
#: Parts that a language's phrases are ranked in first.
PARTS = 64

_ENDS = np.zeros(256, np.uint8)
_ENDS[list(b".,;:!?\n\v\f\r")] = 1
_AS_SPACE = bytes(32 if _ENDS[b] else b for b in range(256))
_KEYS = "key bigint, n bigint, mark bigint"
#: Spreads a row's mark over a key without overflow.
_SPREAD = 0x5BD1E995
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _word_keys(texts: list[str | None], salts: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
    """Keys of all words in order, with a 0 between pieces.

    Also the texts' bytes, where each word starts in them, and the text of each word (both -1 for a 0).
    """
    data, bounds = joined_bytes(texts)
    starts, hashes = hash_runs(np.frombuffer(data.translate(_AS_SPACE), np.uint8))
    if not len(starts):
        return np.zeros(0, np.uint64), data, np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.searchsorted(bounds, starts, "right") - 1
    piece = np.cumsum(_ENDS[np.frombuffer(data, np.uint8)], dtype=np.int64)[starts]  # texts end with a line feed
    place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[0]) > 0)
    keys, at, text = np.zeros(place[-1] + 2, np.uint64), np.full(place[-1] + 2, -1), np.full(place[-1] + 2, -1)
    keys[place], at[place], text[place] = mix(hashes ^ salts[owner]), starts, owner
    return keys, data, at, text


def _joined(keys: np.ndarray) -> np.ndarray:
    """Each occurrence joined with the next one: phrases one word longer, in the same order."""
    longer = mix(keys[:-1] * _LEFT + keys[1:] * _RIGHT)
    longer[(keys[:-1] == 0) | (keys[1:] == 0)] = 0
    return np.append(longer, np.uint64(0))


def _whole_blocks(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Join arrays until they fill a block."""
    held, total = [], 0
    for part in parts:
        held.append(part)
        total += len(part)
        if total >= BLOCK:
            yield np.concatenate(held)
            held, total = [], 0
    if held:
        yield np.concatenate(held)


def _counted(keys: np.ndarray, n: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(marks)], ["key", "n", "mark"])


def _count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each phrase one word longer occurs in a block, and the mark of a row that holds it."""
    for keys, starts in _blocks(batches):
        longer = _joined(keys)
        used = np.flatnonzero(longer)
        found, at, n = np.unique(longer[used], return_index=True, return_counts=True)
        yield _counted(found, n, _marks(keys, starts, used[at]))


def _marks(keys: np.ndarray, starts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks of the rows that these places are in.  A row keeps its mark, whatever it is read with."""
    marks = (mix(np.add.reduceat(keys, starts)) % np.uint64(MARKS)).astype(np.int64)
    return marks[np.searchsorted(starts, places, "right") - 1]


def _salts(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("salt").to_numpy().view(np.uint64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words, and under the salt of each language all of its words."""
    totals: Counter[int] = Counter()

    def keys() -> Iterator[np.ndarray]:
        for batch in text_slices(batches, "text"):
            found, _, _, text = _word_keys(batch.column("text").to_pylist(), _salts(batch))
            for salt, n in zip(batch.column("salt").to_pylist(), np.bincount(text[text >= 0], minlength=batch.num_rows).tolist(), strict=True):
                totals[salt] += n
            yield found

    for block in _whole_blocks(keys()):
        found, n = np.unique(block[block != 0], return_counts=True)
        yield _counted(found, n, np.zeros(len(n), np.int64))
    yield _counted(np.array(list(totals), np.int64), np.array(list(totals.values()), np.int64), np.zeros(len(totals), np.int64))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stored rows put together to blocks, and where each row starts in its block."""
    for batch in batches:
        rows = batch.column("occurrences")
        bounds = string_offsets(rows).astype(np.int64) // 8
        at = 0
        while at < len(rows):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK, "right")) - 1)
            yield np.frombuffer(rows.buffers()[2], np.uint64, bounds[end] - bounds[at], 8 * bounds[at]), bounds[at:end] - bounds[at]
            at = end
        release_memory()


def _frequent(counts: DataFrame, least: int, name: str) -> DataFrame:
    return stored(counts.groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark")).where(F.col("n") >= least), f"phrases/{name}")


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A bit for each ``key``, in a table of fixed size."""
    slot = F.col("key").bitwiseAND(FILTER_BITS - 1)
    words = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS >> 6, np.int64)
    table[words["at"].to_numpy(np.int64)] = words["bits"]
    return table.view(np.uint64)


def _passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(FILTER_BITS - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool) & (keys != 0)


class _Unseen:
    """Tells which keys come up for the first time in a task."""

    def __init__(self) -> None:
        self.seen = np.zeros(0, np.uint64)

    def firsts(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys that are new, each once."""
        found, at = np.unique(keys, return_index=True)
        if len(self.seen):
            near = np.minimum(np.searchsorted(self.seen, found), len(self.seen) - 1)
            found, at = found[self.seen[near] != found], at[self.seen[near] != found]
        self.seen = np.union1d(self.seen, found)
        return at


def _kept_words(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Occurrences of frequent words in rows, and the text and language (``first``) of each such word."""
    table = texts.sparkSession.sparkContext.broadcast(_filter_of(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen, parts, total = _Unseen(), [], 0
        for batch in text_slices(batches, "text"):
            salts = _salts(batch)
            keys, data, at, text = _word_keys(batch.column("text").to_pylist(), salts)
            keys[~_passes(table.value, keys)] = 0
            used = np.flatnonzero(keys)
            new = used[unseen.firsts(keys[used])]
            words = [data[i : i + _length(data, i)].decode("utf-8", "replace") for i in at[new].tolist()]
            yield _named(words, keys[new], salts[text[new]], None)
            parts.append(keys)
            total += len(keys)
            if total >= BLOCK:
                yield from _stored_rows(np.concatenate(parts))
                parts, total = [], 0
        if parts:
            yield from _stored_rows(np.concatenate(parts))

    return stored(texts.mapInArrow(run, _ROWS), "phrases/words", "zstd")


_ROWS = "occurrences binary, word string, key bigint, first bigint, last bigint"


def _length(data: bytes, start: int) -> int:
    """Bytes of the word that starts here."""
    end = start
    while data[end] not in _WORD_ENDS:
        end += 1
    return end - start


_WORD_ENDS = frozenset(b".,;:!? \t\n\v\f\r")


def _stored_rows(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows with the occurrences that have another one beside them, each row ending with a 0."""
    pairs = np.zeros(len(keys) + 2, bool)
    pairs[2:-1] = (keys[:-1] != 0) & (keys[1:] != 0)
    keys = keys[pairs[2:] | pairs[1:-1] | pairs[:-2]]  # both of a pair, and the 0 after them
    ends = np.flatnonzero(keys == 0) + 1
    if not len(ends):
        return
    wanted = np.searchsorted(ends, np.arange(ROW, len(keys) + ROW, ROW))
    ends = ends[np.unique(np.minimum(wanted, len(ends) - 1))]
    none = [pa.nulls(len(ends), kind) for kind in (pa.string(), pa.int64(), pa.int64(), pa.int64())]
    bounds = np.concatenate([[0], ends * 8])
    rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(keys)])
    yield pa.RecordBatch.from_arrays([rows.cast(pa.binary()), *none], ["occurrences", "word", "key", "first", "last"])


def _named(words: list[str] | None, keys: np.ndarray, first: np.ndarray, last: np.ndarray | None) -> pa.RecordBatch:
    """A row for each key: its word, or what it consists of."""
    n = len(keys)
    word = pa.nulls(n, pa.string()) if words is None else pa.array(words, pa.string())
    end = pa.nulls(n, pa.int64()) if last is None else pa.array(last.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.nulls(n, pa.binary()), word, pa.array(keys.view(np.int64)), pa.array(first.view(np.int64)), end], ["occurrences", "word", "key", "first", "last"])


def _kept_phrases(shorter: DataFrame, frequent: DataFrame, name: str) -> DataFrame:
    """Occurrences of frequent phrases one word longer, and what each consists of: all words but the last, and all but the first.

    Rows with the mark that came with its count tell what a phrase consists of.
    """
    share = shorter.sparkSession.sparkContext.broadcast
    table, tellers = share(_filter_of(frequent)), share(_filter_of(frequent.select(F.col("key").bitwiseXOR(F.col("mark") * _SPREAD).alias("key"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, starts in _blocks(batches):
            longer = _joined(keys)
            longer[~_passes(table.value, longer)] = 0
            used = np.flatnonzero(longer)
            marks = _marks(keys, starts, used) * _SPREAD
            told = used[_passes(tellers.value, longer[used] ^ marks.view(np.uint64))]
            new = told[np.unique(longer[told], return_index=True)[1]]
            yield from _stored_rows(longer)
            yield _named(None, longer[new], keys[new], keys[new + 1])

    return stored(shorter.mapInArrow(run, _ROWS), f"phrases/{name}", "zstd")


def frequent_phrases(documents: DataFrame, text_column: str = "text", language_column: str = "lang", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in a language.

    Columns: ``lang``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
    its two parts where they stick together least), ``score`` = 2,000,000 a / (l + r),
    ``n`` (all words of the language) and ``absorbed``: whether a longer phrase around it
    occurs nearly as often.  Only A-Z are lower-cased, and phrases don't reach over
    punctuation or line ends.  Null and empty texts hold none; a null language is
    ``und``.  Repeated rows count each time.  Other columns are ignored.
    """
    language = F.coalesce(F.col(language_column).cast("string"), F.lit("und"))
    texts = documents.select(F.col(text_column).cast("string").alias("text"), language.alias("lang"), F.xxhash64(language).alias("salt")).where("text != ''")
    words = _frequent(texts.select("text", "salt").mapInArrow(_count_words, _KEYS), least, "word_counts")
    kept = _kept_words(texts.select("text", "salt"), words)

    # firsts and lasts: how often the first or the last one, two, ... words occur.
    named = kept.where("word IS NOT NULL").groupBy("key").agg(F.min("word").alias("word"), F.min("first").alias("salt"))
    known = words.join(named, "key").select("key", "salt", F.array("word").alias("words"), F.array("n").alias("firsts"), F.array("n").alias("lasts"), F.col("n").alias("a"))
    sizes = []
    for size in range(2, longest + 1):
        rows = kept.where("occurrences IS NOT NULL").select("occurrences")
        counts = _frequent(rows.mapInArrow(_count_phrases, _KEYS), least, f"counts_{size}")
        kept = _kept_phrases(rows, counts, f"phrases_{size}")
        parts = kept.where("first IS NOT NULL").select("key", "first", "last").dropDuplicates(["key"])
        before = known.select(F.col("key").alias("first"), "salt", F.col("words").alias("start"), "firsts", F.col("a").alias("a_first"))
        after = known.select(F.col("key").alias("last"), F.col("words").alias("end"), "lasts", F.col("a").alias("a_last"))
        known = counts.withColumnRenamed("n", "a").join(parts, "key").join(before, "first").join(after, "last")
        known = known.withColumns({"words": F.concat("start", F.slice("end", -1, 1)), "firsts": F.concat("firsts", F.array("a")), "lasts": F.concat("lasts", F.array("a"))})
        known = stored(known.drop("start", "end"), f"phrases/known_{size}")
        sizes.append(known)

    out = reduce(DataFrame.unionByName, sizes)
    # What is absorbed by a phrase two words longer is also absorbed by one in between.
    nearly = f"100 * CAST(a AS DECIMAL(20,0)) >= {ABSORBED} * CAST(a_{{0}} AS DECIMAL(20,0)) AND size(words) > 2"
    absorbed = out.where(nearly.format("first")).select(F.col("first").alias("key")).union(out.where(nearly.format("last")).select(F.col("last").alias("key"))).distinct()
    score = "CAST(a AS DECIMAL(20,0)) * 2000000 div (firsts[k - 1] + lasts[size(words) - k - 1])"
    cut = F.expr(f"array_min(transform(sequence(1, size(words) - 1), k -> struct({score} AS score, k, firsts[k - 1] AS l, lasts[size(words) - k - 1] AS r)))")
    languages = texts.select("lang", "salt").distinct().join(words.select(F.col("key").alias("salt"), "n"), "salt")
    scored = out.withColumn("cut", cut).join(absorbed.withColumn("absorbed", F.lit(True)), "key", "left").join(F.broadcast(languages), "salt")  # a row for each language
    return scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score", F.coalesce("absorbed", F.lit(False)).alias("absorbed"))


def top_phrases(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language that no longer one absorbs, with their ``rank``.

    Phrases are ranked in parts first, so no task gets all of a language.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    own = phrases.where("NOT absorbed").drop("absorbed").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    best = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).drop("part")
