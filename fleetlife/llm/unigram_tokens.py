"""Token counts under a unigram vocabulary, without producing the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces with the highest sum
of scores.  An Aho-Corasick automaton finds every piece that ends at each
character; dynamic programming keeps the best score up to there and how many
pieces it took.  Of equally good ways to reach a place, the one whose last piece
is longest counts, as in the tokenizer.

Spaces become U+2581 and pieces hold that sign only at their start, so a text
falls into words that can be counted by themselves, and most words repeat.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetlife.llm.pieces import PieceMemory
from fleetlife.llm.texts import result_schema, text_slices

SPACE = "▁"
#: What an unknown character costs below the lowest score.
UNKNOWN_PENALTY = 10.0

Vocabulary = tuple[tuple[str, float], ...]


def read_vocabulary(model_path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=model_path)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


def scores_from_ranks(vocabulary: Vocabulary) -> Vocabulary:
    """Log-probabilities for a vocabulary whose scores only say in which order its pieces were merged.

    Pieces were merged from the most frequent on, and frequencies fall about as
    one over the rank, so the piece of rank r gets a share of 1/r.  Taken as
    they are, ranks would favour any number of early pieces over one late piece.
    """
    order = sorted(range(len(vocabulary)), key=lambda i: -vocabulary[i][1])  # equal scores keep their order
    total = sum(1 / r for r in range(1, len(order) + 1))
    scores = {i: -math.log(r * total) for r, i in enumerate(order, start=1)}
    return tuple((piece, scores[i]) for i, (piece, _) in enumerate(vocabulary))


class UnigramCounter:
    """Counts the pieces of the best segmentation.

    A character that no piece covers counts as ``len`` of its UTF-8 bytes,
    which is how tokenizers with byte fallback write it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        joined = [p for p, _ in vocabulary if len(p) > 1]
        # Cut where no piece can reach across; else a text is one word.
        whole = any(SPACE in p.lstrip(SPACE) for p in joined)
        lines = not any("\n" in p for p in joined)
        self._words = regex.compile(r"(?s).+" if whole else rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if lines else rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._memory = PieceMemory(self._count_words)

    def count(self, text: str) -> int:
        """Pieces in the best segmentation of ``text``."""
        best, pieces = [0.0], [0]
        matches = self._automaton.iter(text)
        match = next(matches, None)
        for i, char in enumerate(text):
            top, n, covered = -np.inf, 0, False
            while match and match[0] == i:  # from the longest piece to the shortest
                length, score = match[1]
                score += best[i + 1 - length]
                if score > top:
                    top, n = score, pieces[i + 1 - length] + 1
                covered = length == 1
                match = next(matches, None)
            if not covered and best[i] + self._unknown > top:
                top, n = best[i] + self._unknown, pieces[i] + len(char.encode("utf-8", "replace"))
            best.append(top)
            pieces.append(n)
        return pieces[-1]

    def _count_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(map(self.count, words), np.int32, len(words)), np.ones(len(words), np.int32)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """Pieces of every text, with the space in front that tokenizers add."""
        counts, offsets = self._memory([self._words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts])
        return np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[offsets])


@lru_cache(maxsize=1)
def _counter(vocabulary: Vocabulary) -> UnigramCounter:
    return UnigramCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_tokens`` and ``n_chars`` of every text.

    A null or empty text has no tokens.  Rows that repeat an id are counted one
    by one.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(counter(batch.column("text").to_pylist())), batch.column("n_chars")], ["doc", "n_tokens", "n_chars"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = documents.select(F.col(id_column).alias("doc"), text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))
    return texts.mapInArrow(run, result_schema(documents, id_column, "n_tokens bigint, n_chars bigint")).withColumnRenamed("doc", id_column)
