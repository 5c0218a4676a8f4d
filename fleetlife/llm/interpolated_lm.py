"""Word language model by deleted interpolation, trained and applied on Spark.

The probability of a word mixes three maximum-likelihood estimates: after the
word before it, on its own, and uniform over the vocabulary and one unseen
word.  How much each counts depends on how often the word before was seen:
contexts fall into buckets by the logarithm of their count, and each bucket's
weights come from expectation-maximisation on a tenth of the training texts
whose counts are held out of the estimates for that purpose.

No count table is ever sent to all tasks.  Texts are dealt into blocks of a few
megabytes.  A block sends each of its distinct n-grams once, as sorted hashes
cut by range; the task of a range adds up the counts of all blocks and answers
every block in the order of its question.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlife.llm.texts import crc_bucket, hash_words, mix, release_memory, result_schema, stored

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: What a block's texts are for.
HELD_OUT, DELETED, TRAINING = 0, 1, 2
#: Contexts seen 2**k to 2**(k+1) - 1 times share the weights of bucket k + 1.
BUCKETS = 32
#: Steps per natural-log unit by which held-out events are grouped for the fit.
RESOLUTION = 16

_END = np.uint64(0x2545F4914F6CDD1C)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_ONE = np.uint64(1)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token, of the token before it, of both together, and the offsets of the texts.

    Every text closes with the end token, which is also what the next text's
    first token follows.  Pair keys are odd, single keys even.
    """
    words, offsets = hash_words(texts)
    single = np.insert(words, offsets[1:], _END) & ~_ONE
    before = np.roll(single, 1)
    return single, before, mix(before * _PAIR + single) | _ONE, offsets + np.arange(len(offsets))


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted keys pass from one of ``parts`` equal hash ranges to the next."""
    bounds = [np.uint64((k << 64) // parts) for k in range(1, parts)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(bounds, np.uint64)), [len(keys)]])


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all highest bytes last: these are mostly zero and compress to nothing."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = kind().itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


def _questions(parts: int):
    def run(table: pa.Table) -> pa.Table:
        release_memory()  # what the block before took
        single, _, pairs, _ = _tokens(table.column("text").to_pylist())
        keys, counts = np.unique(np.concatenate([single, pairs]), return_counts=True)
        at, counts = _cuts(keys, parts), counts.astype(np.uint32)
        spans = list(zip(at[:-1], at[1:], strict=True))
        return pa.table(
            {
                "part": pa.array(range(parts), pa.int32()),
                "block": pa.array([table.column("block")[0].as_py()] * parts, pa.int64()),
                "kind": pa.array([table.column("kind")[0].as_py()] * parts, pa.int32()),
                "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                "counts": pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary()),
            }
        )

    return run


def _answers(table: pa.Table) -> pa.Table:
    """Corpus counts for every question of one hash range, and the range's totals as block -1."""
    release_memory()  # what the range before took
    kinds = table.column("kind").to_pylist()
    keys = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
    ends = np.cumsum([0, *map(len, keys)])
    keys = np.concatenate(keys)  # the single ones are no longer held
    known, places = np.unique(keys, return_inverse=True)
    del keys
    counts = [_unpacked(x.as_py(), np.uint32) for x in table.column("counts")]
    total, deleted = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    for kind, n, a, b in zip(kinds, counts, ends[:-1], ends[1:], strict=True):
        if kind != HELD_OUT:
            total[places[a:b]] += n
        if kind == DELETED:
            deleted[places[a:b]] += n
    one = known & _ONE == 0
    totals = [total[one].sum(), (total[one] > 0).sum(), deleted[one].sum(), (total[one] > deleted[one]).sum()]
    rows = [(_packed(total[places[a:b]]), _packed(deleted[places[a:b]]) if kind == DELETED else None) for kind, a, b in zip(kinds, ends[:-1], ends[1:], strict=True)]
    return pa.table(
        {
            "block": pa.array([*table.column("block").to_pylist(), -1], pa.int64()),
            "part": pa.array([table.column("part")[0].as_py()] * (len(rows) + 1), pa.int32()),
            "total": pa.array([*(x for x, _ in rows), None], pa.binary()),
            "deleted": pa.array([*(x for _, x in rows), None], pa.binary()),
            "sums": pa.array([*[None] * len(rows), [int(x) for x in totals]], pa.list_(pa.int64())),
        }
    )


def _counted(texts: pa.Table, answers: pa.Table, column: str) -> tuple[list[np.ndarray], np.ndarray]:
    """Corpus counts of each token, of the token before and of both; the texts' offsets."""
    release_memory()  # what the block before took
    single, before, pairs, offsets = _tokens(texts.column("text").to_pylist())
    order = np.argsort(answers.column("part").to_numpy())
    found = answers.column(column).to_pylist()
    counts = np.concatenate([_unpacked(found[i], np.int64) for i in order])
    keys = np.unique(np.concatenate([single, pairs]))
    one = keys & _ONE == 0
    alone, alone_counts = keys[one], counts[one]
    n = alone_counts[np.searchsorted(alone, single)]
    return [n, np.roll(n, 1), counts[~one][np.searchsorted(keys[~one], pairs)]], offsets


def _estimates(counts: list[np.ndarray], tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context bucket, pair estimate and single estimate of every token."""
    n, before, both = counts
    bucket = np.frexp(before.astype(float))[1]
    return np.minimum(bucket, BUCKETS - 1), both / np.maximum(before, 1), n / max(tokens, 1)


def _events(tokens: int, words: int):
    """The held-out tokens of a block, counted by bucket and by how the estimates compare."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({k: pa.array([], pa.int64()) for k in ("bucket", "pair", "single", "n")})
        every, _ = _counted(texts, answers, "total")
        own, _ = _counted(texts, answers, "deleted")
        bucket, pair, single = _estimates([a - b for a, b in zip(every, own, strict=True)], tokens)
        with np.errstate(divide="ignore"):
            steps = [np.where(p > 0, np.rint(np.log(p * (words + 1)) * RESOLUTION), -9999).astype(np.int64) for p in (pair, single)]
        cells, n = np.unique(np.stack([bucket.astype(np.int64), *steps]), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "pair": cells[1], "single": cells[2], "n": n.astype(np.int64)})

    return run


def fit_weights(bucket: np.ndarray, pair: np.ndarray, single: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, single, uniform) of every context bucket by expectation-maximisation.

    ``pair`` and ``single`` are the estimates of a group of ``n`` held-out
    tokens over the uniform one.  A bucket starts from the weights of all
    buckets together, with the weight of one token behind them, so buckets
    without held-out tokens use those.
    """
    likelihood = np.stack([pair, single, np.ones(len(n))], axis=1)
    shared = np.full(3, 1 / 3)
    for _ in range(rounds):
        share = likelihood * shared
        shared = ((share / share.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) + 1 / 3) / (n.sum() + 1)
    weights = np.tile(shared, (BUCKETS, 1))
    for _ in range(rounds):
        share = likelihood * weights[bucket]
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], axis=1) + shared
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]  # a context never seen has no pair estimate
    return weights


def _scores(weights: np.ndarray, tokens: int, words: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        counts, offsets = _counted(texts, answers, "total")
        bucket, pair, single = _estimates(counts, tokens)
        mixed = weights[bucket]
        likely = np.log10(mixed[:, 0] * pair + mixed[:, 1] * single + mixed[:, 2] / (words + 1))
        base = np.log10((counts[0] + 0.1) / (tokens + 0.1 * (words + 1)))
        firsts = offsets[:-1]
        return pa.table(
            {
                "doc": texts.column("doc"),
                "held_out": pa.array([k == HELD_OUT for k in texts.column("kind").to_pylist()]),
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), firsts),
                "train_tokens": pa.array([tokens] * texts.num_rows, pa.int64()),
                "base_score": np.add.reduceat(base, firsts),
                "score": np.add.reduceat(likely, firsts),
            }
        )

    return run


def interpolated_scores(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", folds: int = 10) -> DataFrame:
    """Log10 probability of every text under a model of the training texts.

    Texts whose ``crc32(id) % folds`` is 0 are held out of training, as are
    rows with a null id.  Returns one row for each input row: the id,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with 0.1 added to
    their counts) and ``score`` (this model).  A null or empty text is its end
    token alone.  Rows that repeat an id are scored one by one.  Other columns
    are ignored.
    """
    fold = crc_bucket(id_column, folds)
    kind = F.when(fold == 1, DELETED).when(fold > 1, TRAINING).otherwise(HELD_OUT)
    texts = documents.select(F.col(id_column).alias("doc"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), kind.alias("kind"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BLOCK_BYTES
    share = F.when(F.col("kind") == TRAINING, F.lit(parts)).otherwise(F.lit(1 + parts // folds))
    # 3 * k + kind, so that a block holds texts of one kind.
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc", "text"), share) * 3 + F.col("kind"))

    questions = blocks.groupBy("block").applyInArrow(_questions(parts), "part int, block bigint, kind int, keys binary, counts binary")
    answers = stored(questions.groupBy("part").applyInArrow(_answers, "block bigint, part int, total binary, deleted binary, sums array<bigint>"), "interpolated_lm/answers")
    sums = answers.where("block < 0").select(*(F.sum(F.col("sums")[k]) for k in range(4))).first()
    tokens, words, held_tokens, kept_words = (int(x or 0) for x in sums)

    def meet(texts: DataFrame, answers: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
        return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(function, schema)

    deleted = meet(blocks.where(F.col("kind") == DELETED), answers.where("deleted IS NOT NULL"), _events(tokens - held_tokens, kept_words), "bucket bigint, pair bigint, single bigint, n bigint")
    # At most buckets x steps x steps groups, however large the corpus.
    cells = deleted.groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64).reshape(-1, 4)
    ratio = [np.where(cells[:, k] > -9999, np.exp(cells[:, k] / RESOLUTION), 0) for k in (1, 2)]
    weights = fit_weights(cells[:, 0], *ratio, cells[:, 3])
    schema = result_schema(documents, id_column, "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return meet(blocks, answers.where("block >= 0"), _scores(weights, tokens, words), schema).withColumnRenamed("doc", id_column)
