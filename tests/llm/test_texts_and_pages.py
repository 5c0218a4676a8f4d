import base64
import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from fleetlife.llm import byte_bpe, chat_format, html_text, token_files, unigram_tokens
from fleetlife.llm.pieces import PieceMemory
from fleetlife.llm.texts import hash_words

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(TOKENIZERS, "word_bpe_49k.json")
ODD_TEXTS = [None, "", " \n\t ", "don't  stop 12345 😀é", "a" * 3000, "Ünï ΑΣ ΣΑΣ 日本語 x\x01y <|endoftext|>", "same same", "same same"]


def table(spark, texts):
    """Rows with a repeated id, a null id and columns named like results."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)] + [(0, "again", "x", 1.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, score double")


def reference_encoding():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equal_words_have_equal_hashes_wherever_they_stand():
    hashes, offsets = hash_words(["The cat", None, "", "a\tTHE\n the", "x" * 3_000_000 + " cat"])
    assert np.diff(offsets).tolist() == [2, 0, 0, 3, 2]
    assert hashes[0] == hashes[3] == hashes[4] and hashes[1] == hashes[6]
    assert len(set(hashes.tolist())) == 4


def test_byte_bpe_equals_the_reference_and_round_trips(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *("".join(rng.choice("etaoins ,.1\n") for _ in range(rng.randint(1, 400))) for _ in range(100)), "".join(rng.choice("thern") for _ in range(2000))]
    encoding = reference_encoding()
    encoded = byte_bpe.encode_bytes(table(spark, texts), RANKS)
    assert encoded.columns == ["doc_id", "n_tokens", "score", "ids"]
    rows = byte_bpe.decode_bytes(encoded, RANKS).collect()
    assert sorted((r.ids, bytes(r.data)) for r in rows) == sorted((encoding.encode_ordinary(t or ""), (t or "").encode()) for t in [*texts, "again"])
    assert byte_bpe.encode_bytes(table(spark, []).where("false"), RANKS).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 300])
def test_huffman_codes_are_complete_and_decode(n):
    rng = np.random.default_rng(n)
    counts = (10 ** rng.uniform(0, 9, n)).astype(np.int64)
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.LONGEST_CODE and (n == 1 or (0.5**lengths).sum() == 1)
    ids = rng.permutation(60000)[:n]
    code = token_files.HuffmanCode(ids, lengths)
    for size in (1, 511, 512, 513, 3000):
        message = ids[rng.integers(0, n, size)]
        assert (code.decode(*code.encode(message), size) == message).all()


def test_token_files_give_back_every_document(spark, tmp_path):
    texts = table(spark, ODD_TEXTS)
    token_files.write_token_files(texts, str(tmp_path / "files"), WORDS, 2)
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    at, want = 0, []
    for r in texts.orderBy("doc_id", "text").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.append((r.doc_id, at, len(ids), np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in rows] == want
    token_files.write_token_files(texts.where("false"), str(tmp_path / "none"), WORDS, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_unigram_counts_equal_the_tokenizer(spark):
    vocabulary = unigram_tokens.read_vocabulary(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *vocabulary]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    texts = table(spark, [*ODD_TEXTS, "the  theatre   of\n\nthe absurd", "ab" * 50])
    want = [len(tokenizer.encode("▁" + r.text.replace(" ", "▁")).ids) if r.text else 0 for r in texts.collect()]
    assert [r.n_tokens for r in unigram_tokens.count_tokens(texts, vocabulary).collect()] == want


def test_scores_from_merge_ranks_give_usual_counts():
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    vocabulary = unigram_tokens.scores_from_ranks(unigram_tokens.read_vocabulary(path))
    assert sum(math.exp(score) for _, score in vocabulary) == pytest.approx(1)
    texts = ["The quick brown fox jumps over the lazy dog, and everyone in the village was surprised to see it.", "Die Maschine wurde am Montag gewartet und läuft seitdem ohne Störung."]
    usual = [len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)]
    assert unigram_tokens.UnigramCounter(vocabulary)(texts).tolist() == pytest.approx(usual, rel=0.1)


def test_the_count_is_that_of_the_best_segmentation():
    vocabulary = unigram_tokens.scores_from_ranks(tuple((p, -k) for k, p in enumerate(["a", "b", "ab", "ba", "aba", "bb", "abab"])))
    scores, counter = dict(vocabulary), unigram_tokens.UnigramCounter(vocabulary)

    def ways(text):
        return [(0.0, 0)] if not text else [(s + scores[text[:k]], n + 1) for k in range(1, len(text) + 1) if text[:k] in scores for s, n in ways(text[k:])]

    for word in ("".join(w) for size in range(1, 9) for w in itertools.product("ab", repeat=size)):
        found = ways(word)
        best = max(s for s, _ in found)
        assert counter.count(word) in {n for s, n in found if s > best - 1e-9}


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><a href=x>Home</a></nav>
<div class="content"><h1>A &amp; B</h1><p>First  part,<br>with a <b>bold</b> word.<p>Second part, open paragraph.</div>
<div id="comments"><p>A reader's remark that goes on for quite a while.</p></div><footer>Imprint</footer>"""


def test_pages_keep_the_article_only(spark):
    # Made-up pages.
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (3, PAGE, None)], "page_id bigint, html string, text string")
    rows = html_text.extract_text(pages).collect()
    text = "A & B First part, with a bold word. Second part, open paragraph."
    assert [(r.page_id, r.text, r.n_chars) for r in rows] == [(1, text, len(text)), (2, "", 0), (3, "", 0), (3, text, len(text))]
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_headlines_stay_and_remarks_go_however_deep_they_are(spark):
    # Made-up pages.
    many = '<div class="a b c d e f g h">'
    story = "<p>The first part of the story, which is a whole sentence.</p><p>And a second one, a little longer than the first one was.</p>"
    remark = f'<div id="comments">{many * 3}<p>A remark that goes on for quite a while, and then some more.</p></div></div></div></div>'
    pages = [
        f'<nav><ul><li><a href="x">Home</a></li></ul></nav><article><header><h1>Headline of it</h1></header>{story}</article>{remark}<footer>Imprint</footer>',
        f'<header><p>Name of the site</p></header><article><h1 class="entry-title">Headline of it</h1>{story}{remark}</article>',
    ]
    text = "Headline of it The first part of the story, which is a whole sentence. And a second one, a little longer than the first one was."
    found = html_text.extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string"))
    assert [r.text for r in found.orderBy("page_id").collect()] == [text, text]
    for page in pages:
        blocks = html_text.page_blocks(page)
        assert " ".join(b.text for b in blocks if html_text.named_label(b)) == text


def test_labeller_generalises_to_unseen_layouts():
    rng = np.random.default_rng(9)
    labeller = html_text.train_labeller([PAGE])
    made = [html_text.composed_page(rng, ["Some words that make up a text of their own. " * k for k in range(1, 9)]) for _ in range(200)]
    found = labeller.predict([blocks for blocks, _ in made])
    right = [x == y for (_, labels), guess in zip(made, found, strict=True) for x, y in zip(labels, guess, strict=True)]
    assert np.mean(right) > 0.97


def test_chats_read_back_and_mask_assistant_text(spark):
    # Made-up turns, some of which look like control strings.
    tricky = ["<|end|>", "<\\|turn|>", "\\<|says|>", "plain", None, ""]
    turns = [(1, i, ["user", "assistant"][i % 2], t, "x") for i, t in enumerate(tricky)] + [(None, None, None, "lost", "x")]
    chats = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string, formatted string")
    rows = chat_format.format_chats(chats.withColumn("parts", chat_format.text_part(F.col("text"))))
    got = {r.conv_id: r for r in rows.select("conv_id", "n_turns", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for _, _, r, t, _ in turns[:-1]]
    assert got[1].learnt == "<\\|turn|>plain" and got[None].n_turns == 1


def test_control_strings_that_two_texts_would_form_are_escaped(spark):
    # Made-up turns, cut in the middle of what looks like a control string.
    texts = [["a <", "|end|> b"], ["<", "\\", "|turn|>", None, "x"], ["<", None, "|"], ["", ""]]
    said = [(1, k, "assistant", [("text", t, None, None) for t in parts]) for k, parts in enumerate(texts)]
    said.append((1, 9, "assistant", [("text", "<", None, None), ("image", None, "a.png", 1), ("text", "|end|>", None, None)]))
    chats = chat_format.format_chats(spark.createDataFrame(said, f"conv_id int, turn int, role string, parts {chat_format.PARTS}"))
    row = chats.select(chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt"), "attachments").first()
    whole = ["".join(t or "" for t in parts) for parts in texts]
    assert [t.text for t in row.turns] == [*whole, "<<|attached:image|>|end|>"]
    assert row.learnt == "".join(whole) + "<|end|>" and len(row.attachments) == 1


def test_attachments_follow_their_placeholders(spark):
    parts = "array<struct<kind:string,text:string,reference:string,units:int>>"
    # Made-up turns with attachments.
    rows = [(1, 2, "assistant", [("text", "Nice.", None, None)]), (1, 1, "user", [("text", "Look: ", None, None), ("image", None, "a.png", 2), ("turn", None, "b", None)]), (2, 1, "user", None)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {parts}"))
    one, two = chats.orderBy("conv_id").collect()
    assert one.formatted == "<|turn|>user<|says|>Look: <|attached:image|><|attached:turn|><|end|><|turn|>assistant<|says|>Nice.<|end|>"
    assert [(a.kind, a.reference, a.tokens) for a in one.attachments] == [("image", "a.png", 512), ("turn", "b", 1)]
    assert one.attachment_tokens == 513 and two.attachments == []


def test_digest_of_ids(spark):
    ids = spark.createDataFrame([([1, 22, 333],)], "ids array<int>")
    digest = ids.select(F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)).first()[0]
    assert digest == hashlib.sha256(b"1,22,333").hexdigest()


def test_piece_memory_gives_the_same_numbers_when_it_is_full():
    def work(pieces):
        return np.array([ord(c) for p in pieces for c in p]), np.array([len(p) for p in pieces])

    rng, memory = random.Random(1), PieceMemory(work, 50)
    for _ in range(100):
        texts = [["".join(rng.choice("abcdef") for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(0, 30))] for _ in range(5)]
        values, offsets = memory(texts)
        assert ["".join(map(chr, values[a:b])) for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == ["".join(t) for t in texts]
