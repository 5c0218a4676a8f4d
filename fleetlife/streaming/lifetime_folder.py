"""Refit the lifetime models as lifetime files arrive in a folder.

The folder is read as a file stream (headerless, one number per line).
Each micro-batch appends its lifetimes to a table under its ``batch_id``;
when the number of usable lifetimes has grown, both models are refitted on
all lifetimes so far and stored as a new version.  A failed fit keeps the
last good parameters.  The checkpoint records which files were read, so a
restart reads no file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators.fitting import KEPT_LAST, fit_weibull_models, lifetime_counts
from fleetlife.schema import LIFETIME_SCHEMA
from fleetlife.streaming.store import read_table, upto, write_batch

VERSION_SCHEMA = (
    "n bigint, alpha_2p double, beta_2p double, alpha_3p double, beta_3p double, "
    "gamma_3p double, fit_status string"
)


def lifetime_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lifetime files of ``folder`` as a stream of ``lifetime`` values."""
    reader = spark.readStream.schema(LIFETIME_SCHEMA).option("header", "false").option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(folder)


def run_lifetime_refit(spark: SparkSession, folder: str, store: str, available_now: bool = True):
    """Process the folder's files and keep the fitted models current."""
    lifetimes_path = f"{store}/lifetimes"
    versions_path = f"{store}/versions"

    def refit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("lifetime"), lifetimes_path, batch_id)
        table = upto(read_table(spark, lifetimes_path, "lifetime double, batch_id bigint"), batch_id)
        counts = lifetime_counts(table).persist()
        try:
            n = counts.agg(F.sum("w")).first()[0] or 0
            prev_table = upto(read_table(spark, versions_path), batch_id, inclusive=False)
            prev = None
            if prev_table is not None:
                prev = prev_table.orderBy(F.col("batch_id").desc()).limit(1).first()
            if prev is not None and n <= prev["n"]:
                return
            fit2, fit3 = fit_weibull_models(None, counts=counts)
        finally:
            counts.unpersist()
        row = (n, fit2.alpha, fit2.beta, fit3.alpha, fit3.beta, fit3.gamma, fit3.status)
        if prev is not None and (not fit2.ok or not fit3.ok):
            row = (
                n,
                fit2.alpha if fit2.ok else prev["alpha_2p"],
                fit2.beta if fit2.ok else prev["beta_2p"],
                fit3.alpha if fit3.ok else prev["alpha_3p"],
                fit3.beta if fit3.ok else prev["beta_3p"],
                fit3.gamma if fit3.ok else prev["gamma_3p"],
                fit3.status if fit3.ok else KEPT_LAST,
            )
        write_batch(spark.createDataFrame([row], VERSION_SCHEMA), versions_path, batch_id)

    writer = (
        lifetime_file_stream(spark, folder)
        .writeStream.foreachBatch(refit)
        .option("checkpointLocation", f"{store}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def latest_version(spark: SparkSession, store: str) -> DataFrame:
    """The model in force after the last processed file."""
    t = read_table(spark, f"{store}/versions", VERSION_SCHEMA + ", batch_id bigint")
    return t.orderBy(F.col("batch_id").desc()).limit(1).drop("batch_id")

