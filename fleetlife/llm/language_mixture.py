"""Language identification that allows several languages in one text.

Labelled texts give the frequency of letter sequences in each language.  A text
is taken as a mixture: every sequence in it was drawn from one of its
languages.  Expectation-maximisation finds the proportions, and a language only
stays in the text's set if it raises the likelihood by more than a penalty that
grows with the text's length.

Sequences that favour the languages in the same way behave alike in that model.
Training therefore sorts them into a bounded number of kinds, and a text is
reduced to how often each kind occurs; its whole length counts, at the cost of
one table lookup for each letter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.texts import crc_bucket, result_schema, text_slices

#: Labelled texts per language the model is fitted on, about.
TRAINING_TEXTS = 2000
#: Letter sequences are hashed to this many table places.
PLACES = 1 << 18
#: Kinds of sequences that a text's profile counts, for each language but at least four.
KINDS = 128
#: Texts whose profiles are held at once; short ones would otherwise come by the ten thousand.
PROFILES = 1024
#: Gain in log-likelihood that another language has to bring for each unit of log text length.
PENALTY = 3.0
UNKNOWN = "und"

_SPACE = 32
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = _SPACE


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the four-byte sequences around letters, and the text of each.

    Everything in ASCII that is no letter counts as space.
    """
    raw = [f"  {t} ".encode("utf-8", "replace") for t in texts]
    owner = np.repeat(np.arange(len(raw)), np.fromiter(map(len, raw), np.int64, len(raw)))
    data = _FOLD[np.frombuffer(b"".join(raw), np.uint8)]
    if len(data) < 4:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    wide = data.astype(np.uint32)
    joined = wide[:-3] << np.uint32(24) | wide[1:-2] << np.uint32(16) | wide[2:-1] << np.uint32(8) | wide[3:]
    use = (data[2:-1] != _SPACE) & (owner[3:] == owner[:-3])
    places = joined[use] * np.uint32(2654435761) >> np.uint32(32 - PLACES.bit_length() + 1)
    return places.astype(np.int64), owner[3:][use]


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter."""
    return bool(text) and any(map(str.isalpha, text))


class MixtureModel:
    """Kinds of letter sequences and their frequency in each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts`` has a row for each language and a column for each table place."""
        self.languages = languages
        kinds = min(KINDS * max(len(languages), 4), np.iinfo(np.int16).max)
        rates = (counts + 0.02) / (counts.sum(axis=1, keepdims=True) + 0.02 * counts.shape[1])
        if not len(languages):
            self.kinds, self.rates = np.zeros(PLACES, np.int16), np.zeros((0, 1))
            return
        # Sequences are alike if the languages share them out alike: a coarse
        # grid on the posterior, whose rarest cells are joined.
        share = rates / rates.sum(axis=0)
        grid = np.rint(np.log(share / share.max(axis=0)) * 2).clip(-15, 0).astype(np.int64)
        cells, kind = np.unique(grid, axis=1, return_inverse=True)
        weight = np.bincount(kind.ravel(), rates.sum(axis=0))
        order = np.argsort(-weight, kind="stable")
        name = np.empty(len(order), np.int64)
        name[order] = np.minimum(np.arange(len(order)), kinds - 1)
        self.kinds = name[kind.ravel()].astype(np.int16)
        self.rates = np.stack([np.bincount(self.kinds, r, kinds) for r in rates]) + 1e-12

    def _fit(self, profiles: np.ndarray, chosen: tuple[int, ...], rounds: int = 25) -> tuple[np.ndarray, np.ndarray]:
        """Proportions of the chosen languages in every profile, and the log-likelihood."""
        rates = self.rates[list(chosen)]
        parts = np.full((len(profiles), len(chosen)), 1 / len(chosen))
        total = np.maximum(profiles.sum(axis=1, keepdims=True), 1)
        for _ in range(rounds if len(chosen) > 1 else 0):
            parts = parts * ((profiles / (parts @ rates)) @ rates.T) / total
        return parts, (profiles * np.log(parts @ rates)).sum(axis=1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, list[str]]]:
        """Main language, its proportion and all languages of every text."""
        return [found for k in range(0, len(texts), PROFILES) for found in self._predict(texts[k : k + PROFILES])]

    def _predict(self, texts: list[str | None]) -> list[tuple[str, float, list[str]]]:
        known = [i for i, t in enumerate(texts) if has_letter(t)]
        out: list[tuple[str, float, list[str]]] = [(UNKNOWN, 0.0, [])] * len(texts)
        if not known or not self.languages:
            return out
        places, owner = _sequences([texts[i] for i in known])
        kinds = self.rates.shape[1]
        profiles = np.bincount(owner * kinds + self.kinds[places], minlength=len(known) * kinds).reshape(-1, kinds).astype(float)
        alone = np.stack([self._fit(profiles, (k,))[1] for k in range(len(self.languages))], axis=1)
        best, chosen, parts = alone.max(axis=1), [(int(k),) for k in alone.argmax(axis=1)], [np.ones(1)] * len(known)
        cost = PENALTY * np.log(np.maximum(profiles.sum(axis=1), 2))
        # Grow each text's set by the language that helps it most while it pays.
        grown: dict[int, tuple] = dict.fromkeys(range(len(known)))
        while grown:
            alike: dict[tuple[int, ...], list[int]] = {}
            for i in grown:
                alike.setdefault(chosen[i], []).append(i)
            grown = {}
            for group, rows in alike.items():
                for more in set(range(len(self.languages))) - set(group):
                    p, score = self._fit(profiles[rows], (*group, more))
                    for i, q, s in zip(rows, p, score, strict=True):
                        if s > best[i] + cost[i] and s > grown.get(i, (-np.inf,))[0]:
                            grown[i] = s, (*group, more), q
            for i, (s, group, q) in grown.items():
                best[i], chosen[i], parts[i] = s, group, q
        for i, group, p in zip(known, chosen, parts, strict=True):
            order = np.argsort(-p)
            out[i] = self.languages[group[order[0]]], float(min(1.0, p[order[0]])), [self.languages[group[k]] for k in order]
        return out


def in_known_language(model: MixtureModel, spark: SparkSession) -> Callable[[Column], Column]:
    """A condition on a text column: whether the model finds any language in it."""
    shared = spark.sparkContext.broadcast(model)

    def known(texts: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            found += [lang != UNKNOWN for lang, _, _ in shared.value.predict(part.column("text").to_pylist())]
        return pa.array(found, pa.bool_())

    return F.arrow_udf(known, "boolean")


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", texts: int = TRAINING_TEXTS) -> MixtureModel:
    """A model from about ``texts`` labelled texts of each language, or all if there are fewer.

    The texts are those with the lowest hash, so the choice is the same in
    every run; the sequences are counted in Spark and only the tables of
    ``PLACES`` counts per language come back.
    """
    rows = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return MixtureModel([], np.zeros((0, PLACES)))
    # A hash threshold keeps about the wanted number without sorting.
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), object)
            places, owner = _sequences(batch.column("text").to_pylist())
            for lang in set(langs):
                tables[lang] = tables.get(lang, 0) + np.bincount(places[langs[owner] == lang], minlength=PLACES)
        for lang, table in tables.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(table[used])], ["lang", "place", "n"])

    found = chosen.mapInArrow(count, "lang string, place bigint, n bigint").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    counts = np.zeros((len(languages), PLACES))
    counts[np.searchsorted(languages, found["lang"].to_numpy(str)), found["place"].to_numpy(np.int64)] = found["n"]
    return MixtureModel(languages, counts)


def identify_languages(documents: DataFrame, model: MixtureModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The languages of every text: id, ``lang_pred``, ``score``, ``languages``.

    ``lang_pred`` is the language with the largest share of the text and
    ``score`` that share; ``languages`` lists the whole set, largest first.  A
    text that is null or has no letter gets ``und``, 0 and no languages.  Rows
    that repeat an id get results of their own; other columns are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)  # at most PLACES kinds and languages x KINDS rates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = shared.value.predict(batch.column("text").to_pylist())
            columns = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "lang_pred", "score", "languages"])

    texts = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, result_schema(documents, id_column, "lang_pred string, score double, languages array<string>")).withColumnRenamed("doc", id_column)


def predict_unseen(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", folds: int = 4, held_out: int = 2) -> DataFrame:
    """Languages of all texts by a model of those outside one fold.

    A row is held out if ``crc32(id) % folds`` is ``held_out`` or its id is
    null.  Adds ``held_out`` to what ``identify_languages`` returns.
    """
    outside = F.coalesce(crc_bucket(id_column, folds) == held_out, F.lit(True))
    model = fit_languages(documents.where(~outside), text_column, language_column)
    return identify_languages(documents, model, id_column, text_column).withColumn("held_out", outside)
