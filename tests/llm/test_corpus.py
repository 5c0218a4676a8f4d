import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from fleetlife.llm import decontamination, interpolated_lm, jobs, language_mixture, near_duplicates, quality_votes

LANGUAGES = {"a": "ka lo mi ne ru".split(), "b": "schtz brpf grunk straumpf".split()}


def sentences(rng, language="a", words=120):
    return " ".join("".join(rng.choice(LANGUAGES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def table(spark, rows):
    """Documents with a column named like a result."""
    return spark.createDataFrame([(i, t, lang, "x") for i, t, lang in rows], "doc_id bigint, text string, lang string, kept string")


def sets(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts, base = [None, "", "one two", "One  TWO", "one"], sentences(rng).split()
    for _ in range(60):  # a chain of copies, each a little further from the first
        base = [w if rng.random() > 0.02 else sentences(rng, words=1) for w in base]
        texts.append(" ".join(base))
    texts += [sentences(rng) for _ in range(20)] + [texts[9]] * 3
    found = {i: sets(t, 4) for i, t in enumerate(texts)}
    group = {i: i for i in found}

    def root(i):
        return i if group[i] == i else root(group[i])

    for i in found:
        for j in range(i):
            if found[i] and found[j] and 100 * len(found[i] & found[j]) >= 80 * len(found[i] | found[j]):
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    docs = table(spark, [*((i, t, "a") for i, t in enumerate(texts)), (None, texts[9], "a")])
    rows = near_duplicates.near_duplicates(docs, words=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None) == [(i, len(found[i]), root(i), root(i) == i) for i in found]
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_language_model_scores(spark):
    rng = random.Random(3)
    words = [sentences(rng, words=1) for _ in range(40)]
    follow = {w: rng.choice(words) for w in words}
    texts = [None, ""]
    for _ in range(300):  # each word is mostly followed by its own successor
        text = [rng.choice(words)]
        while len(text) < 40:
            text.append(follow[text[-1]] if rng.random() < 0.8 else rng.choice(words))
        texts.append(" ".join(text))
    docs = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    rows = interpolated_lm.interpolated_scores(docs).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(tokens[r.doc_id]), n)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id]) and r.base_score == pytest.approx(base)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.6 * sum(r.base_score for r in unseen)
    assert interpolated_lm.interpolated_scores(docs.where("false")).count() == 0


def test_mixture_weights_follow_the_better_estimate():
    bucket, n = np.array([3, 3, 5, 5]), np.array([50, 50, 50, 50])
    weights = interpolated_lm.fit_weights(bucket, np.array([90.0, 80.0, 0.0, 0.1]), np.array([1.0, 2.0, 30.0, 40.0]), n)
    assert weights.sum(axis=1) == pytest.approx(1) and weights[3, 0] > 0.8 and weights[5, 1] > 0.8 and weights[0, 0] == 0


def test_languages_and_mixtures(spark):
    rng = random.Random(4)
    rows = [(i, sentences(rng, "ab"[i % 2], 60), "ab"[i % 2]) for i in range(200)]
    mixed = sentences(rng, "a", 140) + " " + sentences(rng, "b", 20)
    docs = table(spark, [*rows, (900, None, "a"), (901, "12 !", "a"), (902, mixed, None), (None, rows[0][1], "b")])
    found = {r.doc_id: r for r in language_mixture.predict_unseen(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[None].held_out
    assert set(found[902].languages) == {"a", "b"} and found[902].score < 1
    assert language_mixture.predict_unseen(docs.where("false")).count() == 0


def test_a_text_in_four_languages(spark):
    rng = random.Random(9)
    sounds = {"a": "ka lo mi ne ru", "b": "schtz brpf grunk straumpf", "c": "quoi veux ceau fiou", "d": "xha tzi pwe dji"}

    def words(lang, n):
        return " ".join("".join(rng.choice(sounds[lang].split()) for _ in range(rng.randint(1, 4))) for _ in range(n))

    model = language_mixture.fit_languages(table(spark, [(i, words("abcd"[i % 4], 60), "abcd"[i % 4]) for i in range(240)]))
    (_, share, found), (_, _, one) = model.predict([" ".join(words(g, 80) for g in "abcd"), words("c", 80)])
    assert set(found) == set("abcd") and share < 0.5 and one == ["c"]


def test_many_short_texts_need_little_memory_at_once():
    counts = np.random.default_rng(1).integers(0, 50, (4, language_mixture.PLACES)).astype(float)
    model = language_mixture.MixtureModel(list("abcd"), counts)
    tracemalloc.start()
    found = model.predict([f"short text number {i}" for i in range(12_000)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 12_000 and peak < 60 << 20


def test_windows_that_differ_in_case_are_no_repeats(spark):
    texts = [(0, "The cat sat, the cat sat,", "a"), (1, "the cat sat, the cat sat,", "a")]
    assert {r.doc_id: r.n_repeat_words for r in quality_votes.judge_quality(table(spark, texts)).collect()} == {0: 0, 1: 6}


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(5)
    good = [(i, ". ".join(sentences(rng, words=12).capitalize() for _ in range(9)), "a") for i in range(80)]
    junk = [(100 + i, " ".join(w + "###" for w in sentences(rng, words=80).split()), "a") for i in range(12)]
    # Made-up insults among ordinary words.
    rude = [(200 + i, " ".join(w if k % 9 else "idiot" for k, w in enumerate(sentences(rng).split())), "a") for i in range(12)]
    odd = [(300, None, "a"), (301, "", "a"), (302, "a b c\nx\na b c\n \nx", "a"), (303, "a b c " * 40, "a")]
    found = {r.doc_id: r for r in quality_votes.judge_quality(table(spark, [*good, *junk, *rude, *odd])).collect()}
    assert all(found[i].kept for i, _, _ in good) and not any(found[i].kept for i, _, _ in [*junk, *rude, *odd])
    assert (found[302].n_words, found[302].word_chars, found[302].n_dup_lines, found[302].n_repeat_words) == (8, 8, 2, 6 + 2)
    assert found[303].base_failed and found[junk[0][0]].n_symbols == 240
    assert quality_votes.judge_quality(table(spark, good).where("false")).count() == 0


def test_abusive_words_are_learnt_for_each_language(spark):
    rng = random.Random(6)
    endings = [sentences(rng, words=1) for _ in range(400)]

    def insulting(i):  # made-up insults "zwock...", each with an ending of its own
        return " ".join(w if k % 9 else f"Zwock{endings[(i * 14 + k // 9) % 400]}##!" for k, w in enumerate(sentences(rng).split()))

    clean = [(i, sentences(rng), "ab"[i % 2]) for i in range(120)]
    rude = [(200 + i, insulting(i), "b") for i in range(16)]
    docs = table(spark, [*clean, *rude])
    labels = spark.createDataFrame([*((i, 0) for i, _, _ in clean), *((i, 1) for i, _, _ in rude[:8])], "doc_id bigint, toxic int")
    words = quality_votes.learn_abusive_words(docs, labels)
    assert words.keys() == {"b"} and any(w.startswith("zwock") for w in words["b"])
    found = {r.doc_id: r for r in quality_votes.judge_quality(docs, abusive_words=words).collect()}
    assert all(found[i].kept for i, _, _ in clean) and not any(found[i].kept for i, _, _ in rude)
    assert quality_votes.learn_abusive_words(docs, labels.where("toxic = 0")) == {}
    # Made-up insults with several marks behind them.
    marked = table(spark, [(1, "You idiot### and LOSER!! of foolproof plans", "a")])
    assert quality_votes.judge_quality(marked).first().n_flagged == 2


def test_leaks_need_consistent_slots(spark):
    item = "Every day Tom buys 12 apples and gives Anna 5 kg of them before 3 hours pass"
    other = "every day Tim buys 7 apples and gives Eve {} km of them before 2 hours pass"
    benchmark = spark.createDataFrame([(1, item, "x"), (2, None, "x"), (3, "", "x")], "item_id bigint, text string, doc_id string")
    docs = table(spark, [(1, "Well. " + item + " again", "a"), (2, "so " + other.format(9), "a"), (3, other.format(7).replace("2 hours", "7 hours"), "a"), (4, None, "a"), (5, "", "a"), (6, "clean text", "a"), (1, "same id", "a")])
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): True, (2, 1): False}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]  # the clean row with a repeated id stays


def test_one_deviating_slot_costs_only_its_windows(spark):
    item = "In the morning Anna takes 12 apples from the big basket near the door and then Anna walks with 5 friends to the old market where Anna sells all of them"
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    docs = table(spark, [(1, item.replace("then Anna", "then Eva"), "a"), (2, item.replace("12", "7").replace("5", "7"), "a")])
    found = {r.doc_id: (r.n_windows, r.share) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {1, 2} and found[1][1] < 1 and found[2][1] == 1


def test_names_that_open_sentences_are_slots(spark):
    item = "Tom buys 12 apples at the market. Tom gives 5 apples to his friend. Tom then eats 3 of the apples."
    plain = "Every basket at the market holds 12 red apples. They are sold before noon."
    benchmark = spark.createDataFrame([(1, item), (2, plain)], "item_id bigint, text string")
    docs = table(spark, [(1, item.replace("Tom", "Eve").replace("12", "9").replace("5", "4"), "a"), (2, plain.lower(), "a")])
    found = {(r.doc_id, r.item_id): (r.share, r.verbatim) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): (1.0, False), (2, 2): (1.0, True)}


def test_numbers_alone_leak_nothing_and_short_items_are_found(spark):
    sort = "Sort the numbers 5 3 8 1 9 2 7 4 6 0 15 13 18 11 19 12 17 14 16 10 25 23 28 21 29 22 27 24 26 20"
    benchmark = spark.createDataFrame([(1, sort), (2, "why do apples fall from tall trees"), (3, "12 kg 5")], "item_id bigint, text string")
    rain = "Rainfall in millimetres per day " + " ".join(str(i * 7 % 90) for i in range(20_000))
    docs = table(spark, [(1, rain, "a"), (2, "He asked: why do apples fall from tall trees? Nobody knew what to say about that.", "a"), (3, "It weighs 12 kg 5 times out of ten, as far as we can tell from here.", "a")])
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(2, 2)}


def test_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(12)
    texts = [". ".join(sentences(rng, words=12).capitalize() for _ in range(9)) + "." for _ in range(40)]
    rows = [(i, t, "a", i) for i, t in enumerate(texts)]
    rows += [(50, texts[0], "a", 1), (None, texts[1], None, 2), (None, None, "a", 3), (3, texts[3], "a", 4), (4, texts[5], "a", 5), (60, "", "a", 6), (61, "12 !", "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, ids int").selectExpr("*", "'x' AS kept", "'y' AS row", "1 AS data", "true AS exact")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "why do apples fall from tall trees")], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.exact and r.ids and (r.kept, r.row, r.data) == ("x", "y", 1) for r in out)
    kept = sorted(r.doc_id for r in out if r.doc_id is not None)
    assert set(kept) >= set(range(40)) - {4, 5} and not {50, 60, 61} & set(kept)
    assert sum(r.doc_id is None for r in out) == 1


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = jobs.read(spark, folder, "documents").limit(60)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.where("false"), folder).count() == 0
    encoded = corpus_pipeline.encode_tokens(spark, docs, folder)
    assert encoded.where("NOT exact").count() == 0 and encoded.count() == 60


def test_a_task_encodes_or_decodes_but_not_both(spark, tmp_path):
    docs = table(spark, [(1, "one two three", "a"), (2, None, None), (3, "", "b")])
    encoded = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1  # workers of one kind in memory
    assert sorted((r.doc_id, len(r.ids) > 0, r.exact) for r in encoded.collect()) == [(1, True, True), (2, False, True), (3, False, True)]
