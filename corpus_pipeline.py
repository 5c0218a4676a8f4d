"""From raw documents to token ids, in five steps.

``run(spark, data_dir)`` reads ``documents`` in ``data_dir`` and applies
``STAGES`` one after another, each on what the one before it kept.  A stage takes
``(spark, docs, data_dir)``; all but the last return the columns of ``docs``.
Between stages the documents are stored as Parquet in the shared checkpoint
folder.  Null and empty texts go with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import byte_bpe, decontamination, jobs, language_mixture, near_duplicates, quality_votes
from fleetlife.llm.texts import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in which no language is found."""
    known = language_mixture.in_known_language(language_mixture.fit_languages(docs), spark)
    return docs.where(known(docs["text"].cast("string")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the quality rules judge bad.

    A verdict depends on text and language alone, so it is found again by a hash of both.
    """
    words = jobs.abusive_words(spark, docs, data_dir)
    judged = F.struct(F.xxhash64(docs["text"], docs["lang"]).alias("a"), F.xxhash64(F.lit(1), docs["text"], docs["lang"]).alias("b"))
    texts = docs.select(judged.alias("judged"), docs["text"].alias("text"), docs["lang"].alias("lang"))
    kept = quality_votes.judge_quality(texts, id_column="judged", abusive_words=words).where("kept").select("judged").distinct()
    return docs.join(kept, judged == kept["judged"], "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near-duplicates.

    Rows that repeat an id are one document: those with different texts stay or go together, and
    repeated texts stay once.  Rows without an id are all kept.
    """
    found = near_duplicates.near_duplicates(docs, words=5, threshold=0.8).where("doc_id IS NOT NULL")
    ids = stored(found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("kept"), "corpus_pipeline/groups")
    single = docs.join(ids.where("n = 1"), "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))
    return single.unionByName(docs.join(ids.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table in ``data_dir``."""
    return decontamination.without_leaks(docs, jobs.read(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the text, and whether they decode to exactly that text.

    Columns that are already called ``ids`` or ``exact`` are replaced.  The ids are stored before
    they are decoded: in one pass, every task would hold an encoding and a decoding worker at once.
    """
    kept = [c for c in docs.columns if c not in ("text", "ids", "exact")]
    ranks = jobs.tokenizer_file(jobs.BYTE_RANKS)
    others = F.struct(*(docs[c] for c in kept), F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("text_sha256"))
    encoded = stored(byte_bpe.encode_bytes(docs.select(others.alias("doc"), docs["text"].alias("text")), ranks), "corpus_pipeline/encoded")
    decoded = byte_bpe.decode_bytes(encoded, ranks)
    return decoded.select(*(F.col("doc")[c].alias(c) for c in kept), "ids", (F.sha2("data", 256) == F.col("doc.text_sha256")).alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` table."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, data_dir)
