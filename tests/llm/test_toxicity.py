"""Toxicity scores on held-out labels, and on odd rows."""

import numpy as np

from fleetlife.llm import toxicity


def test_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_unseen(docs, labels)
    assert scored.count() == docs.count() and scored.where("score NOT BETWEEN 0 AND 1 OR predicted != int(score >= 0.5)").isEmpty()
    judged = scored.join(labels, "doc_id").join(docs.where("text != ''"), "doc_id").where("held_out").toPandas()
    assert judged.predicted[judged.toxic == 0].mean() <= 0.03
    assert judged.score[judged.toxic == 1].mean() > 10 * judged.score[judged.toxic == 0].mean()


def test_voters_learn_whom_to_trust():
    rng = np.random.default_rng(4)
    toxic = rng.random(20_000) < 0.1
    rates = np.array([[0.01, 0.8], [0.02, 0.7], [0.02, 0.7], [0.3, 0.3]])
    votes = np.stack([rng.random(20_000) < np.where(toxic, hit, false) for false, hit in rates], axis=1)
    votes[:, 2] = votes[:, 1]  # a voter that only repeats another
    kinds, kind, n = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    known = np.zeros((len(kinds), 2))
    for i in range(200):
        known[kind[i], int(toxic[i])] += 1
    found = toxicity.fit_voters(kinds.astype(float), n - known.sum(axis=1), known)[kind]
    assert ((found > 0.5) == toxic).mean() > 0.95
    assert found[(votes == [False, False, False, True]).all(axis=1)].max() < 0.1


def test_odd_rows_and_empty_tables(spark):
    # Made-up insults; the texts repeat so that there is something to learn.
    bad, good = "you utter blarghead go away blarghnose " * 5, "a walk along the river is pleasant today " * 5
    rows = [(i, bad if i % 4 == 0 else good, "x") for i in range(120)] + [(None, bad, "x"), (500, None, "x"), (501, "", "x"), (502, "?!", "x"), (503, good * 20_000, "x"), (503, bad, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(3, None), (None, 1)], "doc_id bigint, toxic int")
    scored = toxicity.score_unseen(docs, labels).collect()
    assert len(scored) == len(rows)
    assert sorted(r.predicted for r in scored if r.doc_id == 503) == [0, 1]
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in scored if r.doc_id is not None and r.doc_id < 120)
    assert all(r.score == 0 for r in scored if r.doc_id in (500, 501, 502))
    assert [r.predicted for r in scored if r.doc_id is None] == [1]
    assert toxicity.score_unseen(docs.where("false"), labels).isEmpty()
    assert {r.predicted for r in toxicity.score_unseen(docs, labels.where("false")).collect()} <= {0, 1}
