"""Ready-made jobs ``(spark, data_dir) -> DataFrame`` over the stored text tables.

Tables in ``data_dir``: ``documents`` (doc_id, text, lang), ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text) and, if there are any, ``labels``
(doc_id, toxic).  Each job applies one operator of
this package to a whole table and returns a row for each of its rows; long
results such as token ids come as counts and digests.  Vocabulary files are
taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import byte_bpe, chat_format, decontamination, html_text, interpolated_lm, language_mixture, near_duplicates, phrases, quality_votes, token_files, toxicity, treap_search, unigram_tokens
from fleetlife.session import new_run_dir
from fleetlife.sources.tables import table_path

BYTE_RANKS, WORD_TOKENIZER, PIECE_MODEL = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"
#: Id that closes a document in token files.
END_ID = 2


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored text table."""
    return spark.read.parquet(table_path(data_dir, table))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts, comments and markup."""
    pages = html_text.extract_text(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by sets of four-word shingles."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), words=4, threshold=0.8)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces a unigram tokenizer makes of every document."""
    vocabulary = unigram_tokens.scores_from_ranks(unigram_tokens.read_vocabulary(tokenizer_file(PIECE_MODEL)))
    return unigram_tokens.count_tokens(read(spark, data_dir, "documents"), vocabulary)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the interpolated model of the others."""
    return interpolated_lm.interpolated_scores(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values filled in."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def abusive_words(spark: SparkSession, docs: DataFrame, data_dir: str) -> dict[str, tuple[str, ...]] | tuple[str, ...]:
    """Words of abuse learnt from the ``labels`` of ``docs``, or a fixed list if ``data_dir`` has none."""
    try:
        labels = read(spark, data_dir, "labels")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return quality_votes.ABUSIVE_WORDS
    return quality_votes.learn_abusive_words(docs, labels)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read(spark, data_dir, "documents")
    return quality_votes.judge_quality(docs, abusive_words=abusive_words(spark, docs, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of every document, learnt from labelled documents outside one fold."""
    return language_mixture.predict_unseen(read(spark, data_dir, "documents"))


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text decoded from them, as digests."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = byte_bpe.encode_bytes(read(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    written = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return byte_bpe.decode_bytes(encoded, ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formatted conversations (conv_id, turn, role, text) read back, as counts and digests."""
    chats = chat_format.format_chats(conversations.withColumn("parts", chat_format.text_part(F.col("text"))))
    turns = F.transform(chat_format.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    chats = chats.select("conv_id", "n_turns", F.array_join(turns, "").alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    return chats.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars"
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, size and checksum of each."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer_file(WORD_TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stick together most in each language."""
    found = phrases.top_phrases(phrases.frequent_phrases(read(spark, data_dir, "documents")))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return treap_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from labelled documents outside one fold."""
    return toxicity.score_unseen(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
