"""Quality filter by weak supervision: rules vote, a label model weighs them.

Each rule looks at one property of a text and votes good, votes bad or
abstains.  Nobody labels texts: expectation-maximisation over the observed
combinations of votes estimates how often each rule votes for good and for bad
texts, and gives every text the probability that it is good.  Texts below an
even chance are dropped, as are texts that fail a hard limit.

Only the table of vote combinations reaches the driver; it has at most
``3 ** len(RULES)`` rows, however large the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.texts import hash_words, mix, result_schema, stored, text_slices

#: A text with fewer words, or with a larger share of words in repeated
#: three-word windows, is dropped whatever the rules say.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_flagged"]
#: Labelled texts that words of abuse are learnt from, about.
LABELLED = 20_000
#: How often good texts may get a bad vote of each rule at most.  The others look at a
#: text's form and can't tell whether a vote on abuse is right, so few of those may be wrong.
MOST_WRONG = {"abuse": 0.005}
USUALLY_WRONG = 0.05
#: Insults that mark a text as abusive where no labelled texts show which words do.
ABUSIVE_WORDS = ("idiot", "moron", "stupid", "clown", "worthless", "pathetic", "loser", "trash", "garbage", "disgusting", "dumb", "scum", "fool")
#: A beginning of words marks abuse if at least so many toxic texts and this share
#: of them hold it, so many times the share of other texts that do, and it is so
#: many times as frequent among their words.
LEAST_TOXIC, LEAST_TOXIC_SHARE, TIMES_THE_TEXTS, TIMES_THE_WORDS = 3, 0.02, 2, 20
SHORTEST_BEGINNING = 3

def _least_one(column: str) -> Column:
    return F.greatest(column, F.lit(1))


#: Name, what is measured, and the limits: up to the first the rule votes good,
#: from the second on it votes bad, between them it abstains.
RULES = {
    "symbols": (lambda: F.col("n_symbols") / _least_one("n_words"), 0.05, 0.25),
    "repeated_words": (lambda: F.col("n_repeat_words") / _least_one("n_words"), 0.10, 0.35),
    "repeated_lines": (lambda: F.col("n_dup_lines") / _least_one("n_lines"), 0.10, 0.40),
    "capitals": (lambda: F.col("n_capitals") / _least_one("n_letters"), 0.15, 0.50),
    "letters": (lambda: 1 - F.col("n_letters") / _least_one("word_chars"), 0.12, 0.30),
    "word_length": (lambda: F.abs(F.col("word_chars") / _least_one("n_words") - 5.5), 2.5, 6.0),
    "abuse": (lambda: F.col("n_flagged") * 100 / _least_one("n_words"), 0.0, 1.0),
}


_LETTER = r"[^\W_]"


def _beginnings(text: str, wanted: set[str] | None) -> Counter[str]:
    """How many words of a text start with each beginning, of those ``wanted`` or of all.

    A shorter word counts whole.  With each beginning, ``wanted`` has its own starts.
    """
    uses: Counter[str] = Counter()
    for word, n in Counter(re.findall(f"{_LETTER}+", text.lower())).items():
        for k in range(min(SHORTEST_BEGINNING, len(word)), len(word) + 1):
            if wanted is not None and word[:k] not in wanted:
                break
            uses[word[:k]] += n
    return uses


def _count_beginnings(texts: DataFrame, wanted: dict[str, set[str]] | None = None) -> DataFrame:
    """For each language and beginning, the texts that hold it and the words that start with it."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            held: Counter[tuple[str, str]] = Counter()
            words: Counter[tuple[str, str]] = Counter()
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                for beginning, n in _beginnings(text, None if shared.value is None else shared.value.get(lang, set())).items():
                    held[lang, beginning] += 1
                    words[lang, beginning] += n
            langs, beginnings = ([key[i] for key in held] for i in range(2))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(beginnings, pa.string()), pa.array(held.values(), pa.int64()), pa.array(words.values(), pa.int64())], ["lang", "beginning", "texts", "words"])

    counted = texts.select("text", "lang").mapInArrow(run, "lang string, beginning string, texts bigint, words bigint")
    return counted.groupBy("lang", "beginning").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words"))


def learn_abusive_words(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> dict[str, tuple[str, ...]]:
    """For each language, what words begin with that occur far more often in toxic texts.

    ``labels`` has the id and ``toxic``, 1 or 0; about ``LABELLED`` of them, chosen by a hash
    of the id, are used.  Beginnings also cover endings that no labelled text shows.  Only
    those in a fixed share of the toxic texts of a language reach the driver.
    """
    marks = labels.where("toxic IS NOT NULL").groupBy(F.col(id_column).alias("labelled")).agg(F.max("toxic").alias("toxic"))
    marks = F.broadcast(marks.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < 1_000_000 * LABELLED / max(marks.count(), 1)))
    texts = documents.select(F.col(id_column).alias("labelled"), F.col(text_column).cast("string").alias("text"), _language(documents, language_column)).where("text != ''").join(marks, "labelled")
    texts = stored(texts, "quality_votes/labelled")
    sizes = {(r["lang"], r["bad"]): (r["n"], r["chars"]) for r in texts.groupBy("lang", (F.col("toxic") > 0).alias("bad")).agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).collect()}
    least = {lang: max(LEAST_TOXIC, LEAST_TOXIC_SHARE * n) for (lang, bad), (n, _) in sizes.items() if bad}
    if not least:
        return {}
    enough = F.create_map(*(F.lit(x) for lang, n in least.items() for x in (lang, float(n))))
    toxic: dict[str, dict[str, tuple[int, int]]] = {lang: {} for lang in least}
    for r in _count_beginnings(texts.where("toxic > 0")).where(F.col("texts") >= enough[F.col("lang")]).collect():
        toxic[r["lang"]][r["beginning"]] = r["texts"], r["words"]
    others = _count_beginnings(texts.where("toxic <= 0"), {lang: set(found) for lang, found in toxic.items()})
    clean = {(r["lang"], r["beginning"]): (r["texts"], r["words"]) for r in others.collect()}

    words = {}
    for lang, found in toxic.items():
        more_texts, more_chars = (there / here for there, here in zip(sizes.get((lang, False), (0, 0)), sizes[lang, True], strict=True))
        marked = {}
        for b, (n, uses) in found.items():
            clean_texts, clean_uses = clean.get((lang, b), (0, 0))
            if n * more_texts >= TIMES_THE_TEXTS * clean_texts and uses * more_chars >= TIMES_THE_WORDS * (clean_uses + 1):
                marked[b] = uses
        # Where nearly all words go on in the same way, the longer beginning is the more exact one.
        vague = {b[:k] for b, uses in marked.items() for k in range(SHORTEST_BEGINNING, len(b)) if uses >= 0.9 * marked.get(b[:k], np.inf)}
        exact = marked.keys() - vague
        words[lang] = tuple(b if len(b) < SHORTEST_BEGINNING else f"{b}*" for b in sorted(exact) if not any(b[:k] in exact for k in range(SHORTEST_BEGINNING, len(b))))
    return {lang: found for lang, found in words.items() if found}


def _language(documents: DataFrame, column: str) -> Column:
    return (F.coalesce(F.col(column).cast("string"), F.lit("")) if column in documents.columns else F.lit("")).alias("lang")


def _word_pattern(words: set[str]) -> re.Pattern[str]:
    """Finds whole words in lower-case text; ``*`` stands for any ending."""
    either = "|".join(re.escape(w.lower()).replace(r"\*", f"{_LETTER}*") for w in sorted(words)) or "(?!)"
    return re.compile(f"(?<!{_LETTER})(?:{either})(?!{_LETTER})")


def _measured(abusive: dict[str, tuple[str, ...]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = {lang: _word_pattern(set(words)) for lang, words in abusive.items()}
        every = _word_pattern({w for words in abusive.values() for w in words})
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            flagged = [patterns.get(lang, every) for lang in batch.column("lang").to_pylist()]
            words, offsets = hash_words(texts, fold_case=False)
            rows = np.array([_measures(t or "", words[a:b], f) for t, a, b, f in zip(texts, offsets[:-1], offsets[1:], flagged, strict=True)], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(x) for x in rows.reshape(-1, len(MEASURES)).T)], ["doc", *MEASURES])

    return run


_KINDS = np.zeros((4, 256), bool)  # starts of characters in words, symbols, letters, capitals
_KINDS[0] = [b not in (9, 10, 11, 12, 13, 32) and b & 0xC0 != 0x80 for b in range(256)]
_KINDS[1, list(b"#*$%&|<>")] = True
_KINDS[2] = [chr(b).isalpha() if b < 128 else b >= 0xC0 for b in range(256)]
_KINDS[3, 65:91] = True


def _measures(text: str, words: np.ndarray, flagged: re.Pattern[str]) -> list[int]:
    """The values of ``MEASURES`` for one text and its word hashes."""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    chars, symbols, letters, capitals = (_KINDS @ counts).tolist()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    repeated = 0
    if len(words) > 3:
        windows = mix(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(0x9E3779B97F4A7C15) + words[2:] * np.uint64(0xC2B2AE3D27D4EB4F))
        _, place, n = np.unique(windows, return_inverse=True, return_counts=True)
        at, inside = np.flatnonzero(n[place] > 1), np.zeros(len(words), bool)
        for k in range(3):
            inside[at + k] = True
        repeated = int(inside.sum())
    abusive = sum(1 for _ in flagged.finditer(text.lower()))
    return [len(words), chars, symbols, len(lines) - len(set(lines)), repeated, len(lines), letters, capitals, abusive]


def vote(name: str) -> Column:
    """1 for good, -1 for bad, 0 for no opinion."""
    value, good, bad = RULES[name]
    return F.when(value() >= bad, -1).when(value() <= good, 1).otherwise(0)


def fit_votes(votes: np.ndarray, n: np.ndarray, rounds: int = 100, most_wrong: np.ndarray | float = USUALLY_WRONG) -> np.ndarray:
    """Probability that a text is good for each combination of votes.

    ``votes`` has a row of -1, 0 and 1 for each combination seen and ``n``
    counts its texts.  A text is either good or bad in the way that one of the
    rules looks for.  Expectation-maximisation estimates how common each of
    these classes is and how each rule votes on it.  A rule has to be right
    more often than wrong about its own class, and good texts seldom get a bad
    vote (``most_wrong``, for each rule); every rate has one pseudo-count.
    """
    rules = votes.shape[1]
    said = np.stack([votes == v for v in (-1, 1)], axis=2).astype(float)  # combination, rule, vote
    rates = np.tile([0.02, 0.98], (rules + 1, rules, 1))  # class, rule, vote
    rates[np.arange(1, rules + 1), np.arange(rules)] = [0.98, 0.02]
    share = np.array([0.9, *[0.1 / rules] * rules])
    for _ in range(rounds):
        joint = np.log(share) + np.einsum("mrv,crv->mc", said, np.log(rates))
        belongs = np.exp(joint - joint.max(axis=1, keepdims=True))
        belongs /= belongs.sum(axis=1, keepdims=True)
        held = belongs * n[:, None]
        share = (held.sum(axis=0) + 1) / (n.sum() + rules + 1)
        rates = np.einsum("mc,mrv->crv", held, said) + 1 / 2
        rates /= rates.sum(axis=2, keepdims=True)
        own = rates[np.arange(1, rules + 1), np.arange(rules)]
        right = np.maximum(own[:, 0], 0.6)
        rates[np.arange(1, rules + 1), np.arange(rules)] = np.stack([right, 1 - right], axis=1)
        wrong = np.minimum(rates[0, :, 0], most_wrong)
        rates[0] = np.stack([wrong, 1 - wrong], axis=1)
    return belongs[:, 0]


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", abusive_words: tuple[str, ...] | dict[str, tuple[str, ...]] = ABUSIVE_WORDS, language_column: str = "lang") -> DataFrame:
    """Measure, vote on and judge every text.

    Returns one row for each input row: the id, the measures, ``base_failed``
    (fewer than 50 words, or over half of them in repeated windows),
    ``p_good`` and ``kept``.  Null and empty texts have no words and fail.
    Rows that repeat an id are judged one by one.  ``abusive_words`` holds for all
    texts or, as ``learn_abusive_words`` returns it, by language; texts in any other
    language are compared with the words of all.  Other columns are ignored.
    """
    by_language = abusive_words if isinstance(abusive_words, dict) else {"": tuple(abusive_words)}
    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"), _language(documents, language_column))
    measured = texts.mapInArrow(_measured(by_language), result_schema(documents, id_column, ", ".join(f"{m} bigint" for m in MEASURES)))
    code = sum((F.coalesce(vote(name), F.lit(0)) + 1) * 3**k for k, name in enumerate(RULES))
    measured = stored(measured.withColumn("votes", code.cast("int")), "quality_votes/measures")

    seen = measured.where("n_words > 0").groupBy("votes").count().toPandas()  # at most 3 ** rules rows
    codes = seen["votes"].to_numpy(np.int64)
    wrong = np.array([MOST_WRONG.get(name, USUALLY_WRONG) for name in RULES])
    good = fit_votes(codes[:, None] // 3 ** np.arange(len(RULES)) % 3 - 1, seen["count"].to_numpy(np.float64), most_wrong=wrong) if len(seen) else []
    verdicts = documents.sparkSession.createDataFrame([(int(c), float(g)) for c, g in zip(codes, good, strict=True)], "votes int, p_good double")

    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured.join(F.broadcast(verdicts), "votes", "left").withColumn("p_good", F.when(F.col("n_words") > 0, F.col("p_good")).otherwise(0.0))
    return judged.select(F.col("doc").alias(id_column), *MEASURES, failed.alias("base_failed"), "p_good", (~failed & (F.col("p_good") >= 0.5)).alias("kept"))
