"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from fleetlife.llm import treap_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return Counter(re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def brute_force(docs, items, top=10):
    held = [(i, terms_of(t)) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 100 - 90 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def found(spark, docs, items):
    table = spark.createDataFrame([(t, i, 0) for i, t in docs], "text string, doc_id bigint, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    return sorted(tuple(r) for r in treap_search.rank_documents(table, asked).collect())


def test_same_as_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(treap_search, "OPENED", 3)
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("the", "Über", "x9", "A", "ñ") for b in range(30)]
    draw = lambda n: " ,-_\n"[rng.randrange(5)].join(words[min(int(rng.expovariate(0.05)), 149)] for _ in range(n))
    docs = [(i, draw(rng.randint(0, 80))) for i in rng.sample(range(10_000), 300)]
    docs += [(20_000 + i, docs[7][1]) for i in range(40)]  # ties over more than the list holds
    docs += [(30_000, None), (30_001, ""), (30_002, "!? _"), (30_003, "the0 " * 200_000)]
    items = [(i, draw(rng.randint(1, 30))) for i in range(25)] + [(90, docs[7][1]), (91, None), (92, ""), (93, "unheard of")]
    expected = brute_force(docs, items)
    assert len(expected) > 200
    assert found(spark, docs, items) == expected


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == [] and found(spark, [(1, "a")], []) == []


def test_treap_finds_every_cell():
    rng = np.random.default_rng(1)
    grid = rng.integers(1, 100, (37, 90)) * (rng.random((37, 90)) < 0.1)
    rows, columns = grid.nonzero()
    treap = treap_search.Treap(rows, columns, grid[rows, columns])
    assert treap.peaks[0] == grid.max()
    for r in range(37):
        for c in range(90):
            node = np.zeros(1, np.int64)
            for k in reversed(range(treap.height)):
                node = treap.open(node, np.array([(r >> k & 1) * 2 + (c >> k & 1)]))
            assert (treap.peaks[node[0]] if node[0] >= 0 else 0) == grid[r, c]
