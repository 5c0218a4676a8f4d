"""Phrases against a plain count of all word sequences."""

import random
import re
from collections import Counter

from fleetlife.llm import phrases, texts

PIECES, WORDS = r"[.,;:!?\x0A-\x0D]", r"[^\x20\x09]+"


def brute_force(rows, least, top):
    """The contract of the operator in plain Python: a row for each phrase listed."""
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(PIECES, re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(WORDS, piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        listed = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in listed.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in listed.items():
            if p not in inside:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def found(spark, rows, least=3, top=50):
    table = spark.createDataFrame([(t, g, "x") for t, g in rows], "text string, lang string, word string")
    ranked = phrases.top_phrases(phrases.frequent_phrases(table, least=least), top)
    return sorted(tuple(r) for r in ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def test_same_as_counting_every_sequence(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "a", "über", "ça", "x y", "#", "end"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(90)]
    rows += [(None, "en"), ("", "fr"), ("...", "fr"), rows[0], rows[0], ("go on and on " * 40, "es")]
    expected = brute_force(rows, 3, 50)
    assert len(expected) > 60
    assert found(spark, rows) == expected


def test_a_very_long_text_and_an_empty_table(spark):
    rows = [("ab cd ef. " * 300_000, "en")]
    assert found(spark, rows) == [("en", 1, "ab cd ef", 300_000, 300_000, 300_000, 900_000, 1_000_000)]
    assert found(spark, []) == [] and found(spark, [(None, None)]) == []


def test_occurrences_are_stored_in_short_rows(spark, monkeypatch):
    """A reader holds thousands of rows at once, so their size must not grow with the table."""
    steps = {}

    def stored(df, job, *rest):
        steps[job] = texts.stored(df, job, *rest)
        return steps[job]

    monkeypatch.setattr(phrases, "stored", stored)
    rows = [("ab cd ef gh. " * 20_000, "en")] * 20
    assert found(spark, rows) == [("en", 1, "ab cd ef gh", 400_000, 400_000, 400_000, 1_600_000, 1_000_000)]
    sizes = [r[0] for job in ("phrases/words", "phrases/phrases_2") for r in steps[job].selectExpr("length(occurrences) AS size").where("size > 0").collect()]
    assert len(sizes) > 1000 and max(sizes) < 10_000
