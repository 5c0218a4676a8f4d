"""Toxicity scores from many weak voters.

Lexicons of word beginnings, dealt from those that are far more frequent in texts
labelled toxic, and patterns such as shouting each vote toxic or stay silent.  A
generative model explains the votes of all texts: it estimates how often each voter
speaks up on toxic and on other texts, and how much voters merely repeat each other,
by expectation-maximisation.  Its verdicts then teach a linear classifier how much each
lexicon's share of a text says.  That classifier comes down to a weight for each beginning of a
word, and a text's score to the mean weight of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.quality_votes import ABUSIVE_WORDS
from fleetlife.llm.texts import crc_bucket, result_schema, stored, text_slices

#: Labelled texts that lexicons are made from, and texts that the classifier learns from, about.
LABELLED, TAUGHT = 20_000, 6_000
#: Beginnings of words, in bytes, and the table places they are hashed to.
BEGINNINGS, PLACES = (4, 5, 6, 8), 1 << 18
#: A beginning goes into a lexicon if at least so many toxic texts and this share of them hold it,
#: and words start with it so many times as often as in other texts.
LEAST_TEXTS, LEAST_TOXIC, TIMES = 4, 0.02, 8
#: Lexicons for each length of beginnings, and the share of a text's words that makes one vote.
LEXICONS, LEAST_SHARE = 3, 0.007
#: Signs that count as shouting or swearing: the voter's bytes and how many of them for each word.
PATTERNS = ((b"!?", 0.2), (b"#$%&*@", 0.3), (bytes(range(65, 91)), 1.5))
VOTERS = LEXICONS * len(BEGINNINGS) + 1 + len(PATTERNS)

_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_SIGNS = np.array([[b in signs for b in range(256)] for signs, _ in PATTERNS], float)


class Beginnings:
    """The words of some texts, as table places of their beginnings."""

    def __init__(self, texts: list[str | None]):
        raw = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        bounds = np.cumsum([0, *(len(b) + 1 for b in raw)])
        data = np.frombuffer(b"\n".join([*raw, b"\n" * max(BEGINNINGS)]), np.uint8)
        edge = np.flatnonzero(np.diff(_LETTER[data], prepend=False))
        starts, ends = edge[::2], edge[1::2]
        self.offsets = np.searchsorted(starts, bounds)
        self.sizes = np.diff(self.offsets)
        code, self.places = np.zeros(len(starts), np.uint64), []
        for k in range(max(BEGINNINGS)):
            code = code << np.uint64(8) | np.where(starts + k < ends, data[np.minimum(starts + k, len(data) - 1)], 0).astype(np.uint64)
            if k + 1 in BEGINNINGS:
                self.places.append(((code + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of a value for each word."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place and how often, for all places that a text uses."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        cells, n = np.unique(np.concatenate([owner * PLACES + p for p in self.places]), return_counts=True)
        return cells // PLACES, cells % PLACES, n


def _uses(texts: DataFrame) -> np.ndarray:
    """Of texts with ``toxic``: for each place the toxic texts that hold it, and the words of other and of toxic texts that use it.

    The last place stands for all texts and words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, PLACES + 1), np.int64)
        for batch in text_slices(batches, "text"):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            words = Beginnings(batch.column("text").to_pylist())
            owner, place, n = words.counted()
            sums[0] += np.bincount(np.append(place[toxic[owner] > 0], [PLACES] * toxic.sum()), minlength=PLACES + 1)
            for k in range(2):
                own = toxic[owner] == k
                sums[k + 1] += np.bincount(place[own], n[own], PLACES + 1).astype(np.int64)
                sums[k + 1, PLACES] += words.sizes[toxic == k].sum()
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *sums[:, used])], ["place", "texts", "clean", "toxic"])

    columns = ["texts", "clean", "toxic"]
    found = texts.mapInArrow(run, "place bigint, texts bigint, clean bigint, toxic bigint").groupBy("place").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    uses = np.zeros((3, PLACES + 1), np.int64)
    uses[:, found["place"].to_numpy(np.int64)] = found[columns].to_numpy(np.int64).T
    return uses


def lexicons(uses: np.ndarray) -> np.ndarray:
    """For each table place the lexicons it belongs to, a bit for each.

    Each lexicon does without one beginning in ``LEXICONS``, so that they see a text from different
    sides; in order of how many toxic texts hold them, so that none lacks all common ones.
    """
    (texts, clean, toxic), (all_texts, all_clean, all_toxic) = uses[:, :PLACES], uses[:, PLACES].tolist()
    member = np.zeros(PLACES, np.int64)
    strong = (texts >= max(LEAST_TEXTS, LEAST_TOXIC * all_texts)) & (toxic * float(all_clean + 1) > TIMES * (clean + 1) * float(all_toxic + 1))
    order = np.flatnonzero(strong)[np.argsort(-texts[strong], kind="stable")]
    member[order] = (1 << LEXICONS) - 1 ^ 1 << np.arange(len(order)) % LEXICONS
    return member


def _insults() -> np.ndarray:
    """Places of the fixed list's words among the longest beginnings."""
    return Beginnings(list(ABUSIVE_WORDS)).places[-1]


def _shares(words: Beginnings, member: np.ndarray) -> np.ndarray:
    """The share of each text's words in each lexicon, for each length of beginnings, then in the fixed list."""
    found = [words.sums(member[p] >> k & 1) for p in words.places for k in range(LEXICONS)]
    found.append(words.sums(np.isin(words.places[-1], _insults())))
    return np.stack(found, axis=1) / np.maximum(words.sizes, 1)[:, None]


def _votes(texts: list[str | None], words: Beginnings, shares: np.ndarray) -> np.ndarray:
    """Every text's votes, a bit for each voter."""
    signs = np.array([_SIGNS @ np.bincount(np.frombuffer((t or "").encode("utf-8", "replace"), np.uint8), minlength=256) for t in texts]).reshape(-1, len(PATTERNS))
    loud = signs >= np.array([most for _, most in PATTERNS]) * np.maximum(words.sizes, 1)[:, None]
    return np.hstack([shares >= LEAST_SHARE, loud]) @ (1 << np.arange(VOTERS))


def fit_voters(votes: np.ndarray, n: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a text is toxic for each combination of votes.

    ``votes`` has a row of 0 and 1 for each combination; ``n`` counts its texts without a
    label and ``known`` those labelled clean and toxic.  A voter that speaks up together
    with others more often than its accuracy explains counts for less, as its vote is partly theirs.
    """
    total = n + known.sum(axis=1)
    share = (known.sum(axis=0) + 1) / (known.sum() + 2)
    rates = (known.T @ votes + 0.5) / (known.sum(axis=0)[:, None] + 1)  # class, voter
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        rates = rates.clip(1e-5, 1 - 1e-5)
        rates[1] = np.maximum(rates[1], rates[0])  # silence is no sign of toxicity
        odds = np.log(share[1] / share[0]) + (votes * np.log(rates[1] / rates[0]) + (1 - votes) * np.log((1 - rates[1]) / (1 - rates[0]))) @ weight
        toxic = 1 / (1 + np.exp(-odds.clip(-500, 500)))
        held = np.stack([n * (1 - toxic), n * toxic]) + known.T
        share = (held.sum(axis=1) + 1) / (total.sum() + 2)
        rates = (held @ votes + 0.5) / (held.sum(axis=1)[:, None] + 1)
        together = np.zeros((votes.shape[1],) * 2)
        for k in range(2):
            off = votes - rates[k]
            shared = (off * held[k][:, None]).T @ off
            size = np.sqrt(np.maximum(np.diag(shared), 1e-9))
            together += share[k] * np.maximum(shared / size / size[:, None], 0)
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + together.sum(axis=1))
    return toxic


def train_classifier(values: np.ndarray, target: np.ndarray, rounds: int = 30, penalty: float = 10.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the constant last.

    No value makes a text less likely toxic: lexicons that say the same share their weight.
    """
    x = np.hstack([values, np.ones((len(values), 1))])
    penalties = np.append(np.full(values.shape[1], penalty), 1e-6)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        slope = x.T @ (score - target) + penalties * weights
        weights = weights - np.linalg.solve((x * (score * (1 - score))[:, None]).T @ x + np.diag(penalties), slope)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def learn_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> tuple[np.ndarray, float]:
    """A weight for each place of each length of beginnings, and where scores start.

    The voters' lexicons come from about ``LABELLED`` labelled texts, the classifier from about
    ``TAUGHT`` texts, both chosen by a hash of their id; the model of the votes sees all ``documents``.
    """
    marks = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("doc")).agg((F.max(label_column) > 0).alias("toxic"))
    chosen = F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(1_000_000)) / 1_000_000
    marks = marks.where(chosen < LABELLED / max(marks.count(), 1))
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text")).where("text != ''")
    marked = texts.join(F.broadcast(marks), "doc", "left")  # at most about LABELLED rows
    share = TAUGHT / max(texts.count(), 1)
    member = lexicons(_uses(marked.where("toxic IS NOT NULL").select("text", "toxic")))
    table = documents.sparkSession.sparkContext.broadcast(member)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            words = Beginnings(texts)
            shares = _shares(words, table.value)
            taught = [x if t else None for x, t in zip(shares.tolist(), batch.column("taught").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(_votes(texts, words, shares)), batch.column("toxic"), pa.array(taught, pa.list_(pa.float64()))], ["votes", "toxic", "shares"])

    voted = marked.select("text", "toxic", (chosen < share).alias("taught")).mapInArrow(run, "votes bigint, toxic boolean, shares array<double>")
    voted = stored(voted, "toxicity/votes")
    seen = voted.groupBy("votes").agg(F.count_if(F.col("toxic").isNull()).alias("n"), F.count_if(~F.col("toxic")).alias("clean"), F.count_if("toxic").alias("toxic")).toPandas()  # at most 2 ** VOTERS rows
    rows = voted.where("shares IS NOT NULL").select("votes", "shares").collect()  # about TAUGHT rows
    if not rows:
        return np.zeros((len(BEGINNINGS), PLACES)), -1.0
    combinations = seen["votes"].to_numpy(np.int64)
    toxic = fit_voters((combinations[:, None] >> np.arange(VOTERS) & 1).astype(float), seen["n"].to_numpy(float), seen[["clean", "toxic"]].to_numpy(float))
    verdicts = dict(zip(combinations.tolist(), toxic.tolist(), strict=True))

    *found, start = train_classifier(100 * np.array([r["shares"] for r in rows]), np.array([verdicts[r["votes"]] for r in rows]))
    weights = np.stack([sum(w * (member >> k & 1) for k, w in enumerate(found[i * LEXICONS : (i + 1) * LEXICONS])) for i in range(len(BEGINNINGS))])
    weights[-1, np.unique(_insults())] += found[-1]
    return weights, float(start)


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's probability of being toxic: id, ``score`` and ``predicted`` (1 from 0.5 on, else 0).

    Null texts and texts without words get 0.  Rows that repeat an id are scored one by one; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a number for each table place

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, start = shared.value
        for batch in text_slices(batches, "text"):
            words = Beginnings(batch.column("text").to_pylist())
            score = start + 100 * sum(words.sums(w[p]) for w, p in zip(weights, words.places, strict=True)) / np.maximum(words.sizes, 1)
            score = np.where(words.sizes > 0, 1 / (1 + np.exp(-score.clip(-500, 500))), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc", "score", "predicted"])

    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, result_schema(documents, id_column, "score double, predicted int")).withColumnRenamed("doc", id_column)


def score_unseen(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score all texts by what those outside one fold teach.

    A row is held out if ``crc32(id) % folds`` is ``held_out`` or its id is null.  Adds ``held_out`` to
    what ``score_toxicity`` returns.
    """
    outside = F.coalesce(crc_bucket(id_column, folds) == held_out, F.lit(True))
    model = learn_toxicity(documents.where(~outside), labels.where(~outside), id_column, text_column, label_column)
    return score_toxicity(documents, model, id_column, text_column).withColumn("held_out", outside).select(id_column, "held_out", "score", "predicted")
