"""Token ids in files: Huffman-coded shards that are read in parallel.

``write_token_files`` stores the ids of all documents in ascending order of
their ids.  A shard is one row of the stored table: a run of whole documents,
their ids as one string of canonical Huffman codes, and the bit position of
every 512th id, from where decoding can start.  Codes are limited in length, so
a decoder looks up the next bits in one table, for all blocks of a shard at
once.  The code lengths come from the counts of all ids of the corpus and are
stored beside the shards.

Layout under the output folder:

* ``shards``: ``start`` (ids in all shards before), ``docs`` (document ids),
  ``sizes`` (ids of each document), ``checkpoints`` (little-endian 64-bit bit
  positions), ``data`` (the codes, most significant bit first).
* ``code``: ``id``, ``length`` of every id that occurs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlife.llm.pieces import PieceMemory
from fleetlife.llm.texts import stored, text_slices

#: Ids between two bit positions, and ids of a shard unless one document has more.
BLOCK, SHARD = 512, 1 << 20
#: Bytes of text that one sorted partition is meant to hold.
PART_BYTES = 32 << 20
LONGEST_CODE = 16
#: How the tokenizer cuts words (and where lines end), and what the last token
#: of a part ends with.
_PARTS = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_WORD_END = "</w>"
_LATIN = regex.compile("[\x00-\u017f]*")


def _cut(lines: str) -> list[list[str]]:
    """The parts of every line."""
    parts = _PARTS.findall(lines.lower())
    ends = [i for i, part in enumerate(parts) if part == "\n"]
    return [parts[a:b] for a, b in zip([0, *(i + 1 for i in ends)], [*ends, len(parts)], strict=True)]


class WordTokenizer:
    """A tokenizer whose tokens end words, with a memory of words.

    The tokenizer has to lower-case texts, cut them by ``_PARTS`` and mark the
    last token of each part, so that the ids of many parts encoded in one call
    can be told apart.  Words with letters beyond the Latin blocks, whose lower
    case is less simple, are encoded one by one.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._parts = PieceMemory(self._encode_parts, 300_000)
        self._words = PieceMemory(self._encode_words, 250_000)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, and how many each has."""
        lines = [" ".join(parts[k : k + 100]) for k in range(0, len(parts), 100)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)), np.int32)
        ends = np.flatnonzero(self._last[ids])
        if len(ends) != len(parts):
            raise ValueError("the tokenizer does not cut words as expected")
        return ids, np.diff(ends, prepend=-1)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words between white space, and how many each has."""
        joined = b"\n".join(words).decode("utf-8", "replace")
        if _LATIN.fullmatch(joined):
            ids, offsets = self._parts(_cut(joined))
            return ids, np.diff(offsets)
        texts = joined.split("\n")
        plain = [bool(_LATIN.fullmatch(t)) for t in texts]
        ids, offsets = self._parts(_cut("\n".join(t if simple else "" for t, simple in zip(texts, plain, strict=True))))
        lists = [ids[a:b] if simple else np.array(self._tokenizer.encode(t, add_special_tokens=False).ids, np.int32) for t, simple, a, b in zip(texts, plain, offsets[:-1], offsets[1:], strict=True)]
        return np.concatenate(lists), np.fromiter(map(len, lists), np.int64, len(lists))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and each text's offset."""
        return self._words([t.encode("utf-8", "replace").split() if t else [] for t in texts])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code lengths of an optimal prefix code with no code longer than ``longest``.

    Package-merge: ``longest`` times over, items are paired up from the rarest
    and merged with the single items again; how often an item is among the
    cheapest packages of the last list is its length.  More items than
    ``longest`` bits can tell apart raise the limit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    longest = max(longest, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.float64)
    row, lists = single, [np.ones(n, bool)]
    for _ in range(longest - 1):
        both = np.concatenate([single, row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        merged = np.argsort(both, kind="stable")
        row = both[merged]
        lists.append(merged < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(lists):
        singles = int(is_single[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class HuffmanCode:
    """Canonical codes: shorter first, then by id, numbered upwards."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.longest = int(lengths.max(initial=1))
        room = np.int64(1) << (self.longest - lengths)
        first = np.cumsum(room) - room  # codes filled up to the longest length
        self.lengths, self.codes = np.zeros(int(ids.max(initial=0)) + 1, np.int64), np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.lengths[ids], self.codes[ids] = lengths, (first >> (self.longest - lengths)).astype(np.uint64)
        self._id, self._length = np.repeat(ids, room).astype(np.int32), np.repeat(lengths, room).astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` one after another, and the bit position of every block."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        words = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
        if len(ids):
            codes, word, over = self.codes[ids], at >> 6, (at & 63) + lengths - 64
            head = np.where(over > 0, codes >> np.maximum(over, 0).astype(np.uint64), codes << np.maximum(-over, 0).astype(np.uint64))
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[firsts]] = np.bitwise_or.reduceat(head, firsts)
            cut = over > 0  # one code at most reaches from each word into the next
            words[word[cut] + 1] |= codes[cut] << (64 - over[cut]).astype(np.uint64)
        return words.astype(">u8").tobytes(), at[::BLOCK]

    def decode(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """``n`` ids, all blocks side by side."""
        raw = np.frombuffer(data, np.uint8).astype(np.uint64)
        window = raw[:-4] << np.uint64(32) | raw[1:-3] << np.uint64(24) | raw[2:-2] << np.uint64(16) | raw[3:-1] << np.uint64(8) | raw[4:]
        at, out = checkpoints.copy(), np.empty((BLOCK, len(checkpoints)), np.int32)
        mask, shift = (1 << self.longest) - 1, 40 - self.longest
        window = window.astype(np.int64)
        for k in range(min(BLOCK, n)):
            if k == n - (len(at) - 1) * BLOCK:  # the last block is full of its own
                at = at[:-1]
            value = window[at >> 3] >> (shift - (at & 7)) & mask
            out[k, : len(at)] = self._id[value]
            at = at + self._length[value]
        return out.T.ravel()[:n]


def _encoded(definition: str, end_id: int):
    """Documents of sorted partitions to runs of whole documents with their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = _tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text", 4 * SHARD):
            ids, offsets = tokenizer(batch.column("text").to_pylist())
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            kind = np.uint16 if ids.max(initial=0) < 1 << 16 else np.int32
            docs = pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), batch.column("doc"))
            lengths = pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.array(sizes))
            cells = [pa.array([part]), pa.array([before]), docs, lengths, pa.array([kind().itemsize]), pa.array([ids.astype(kind).tobytes()])]
            yield pa.RecordBatch.from_arrays(cells, ["part", "before", "docs", "sizes", "width", "ids"])
            before += len(ids)

    return run


def _ids(row_ids: bytes, width: int) -> np.ndarray:
    return np.frombuffer(row_ids, np.uint16 if width == 2 else np.int32)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids, width in zip(batch.column("ids").to_pylist(), batch.column("width").to_pylist(), strict=True):
            found = np.bincount(_ids(ids, width), minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize whole texts, close each with ``end_id`` and store all ids under ``path``.

    Documents are stored by ascending id, null ids first, rows with the same id
    by their text.  A null or empty text has only its end id.  Nothing may
    exist at ``path``.  The tokenizer must split at white space.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc"), F.col(text_column).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(1 + size // PART_BYTES, "doc").sortWithinPartitions("doc", "text")
    kinds = "part bigint, before bigint, docs array<bigint>, sizes array<bigint>, width bigint, ids binary"
    tokens = stored(ordered.mapInArrow(_encoded(definition, end_id), kinds), "token_files/ids", compression="zstd")

    # The driver sees one row for each id of the vocabulary and one number for each partition.
    counts = tokens.select("width", "ids").mapInArrow(_counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    amounts = tokens.select("part", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n")).groupBy("part").agg(F.sum("n").alias("n")).toPandas().sort_values("part")
    starts = dict(zip(amounts["part"].tolist(), (amounts["n"].cumsum() - amounts["n"]).tolist(), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(ids, lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                part, before, width, packed = (row.column(c)[0].as_py() for c in ("part", "before", "width", "ids"))
                data, checkpoints = code.encode(_ids(packed, width))
                cells = pa.array([starts[part] + before]), row.column("docs"), row.column("sizes"), pa.array([checkpoints.astype("<i8").tobytes()]), pa.array([data])
                yield pa.RecordBatch.from_arrays(list(cells), ["start", "docs", "sizes", "checkpoints", "data"])

    tokens.mapInArrow(run, "start bigint, docs array<bigint>, sizes array<bigint>, checkpoints binary, data binary").write.parquet(f"{path}/shards", compression="uncompressed")
    documents.sparkSession.createDataFrame(list(zip(ids.tolist(), lengths.tolist(), strict=True)), "id bigint, length bigint").write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored under ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    code = spark.read.schema("id bigint, length bigint").parquet(f"{path}/code").toPandas()
    ids, lengths = code["id"].to_numpy(np.int64), code["length"].to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        huffman = HuffmanCode(ids, lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                sizes = row.column("sizes").flatten().to_numpy()
                ends = np.cumsum(sizes)
                checkpoints = np.frombuffer(row.column("checkpoints")[0].as_py(), "<i8")
                found = huffman.decode(row.column("data")[0].as_py(), checkpoints, int(ends[-1])).astype("<u4")
                cells = pa.array([found[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)], pa.binary())
                first = row.column("start")[0].as_py()
                yield pa.RecordBatch.from_arrays([row.column("docs").flatten(), pa.array(first + ends - sizes), pa.array(sizes), cells], ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.schema("start bigint, docs array<bigint>, sizes array<bigint>, checkpoints binary, data binary").parquet(f"{path}/shards")
    return shards.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
