"""A stored summary of a telemetry topic: one row for each engine and cycle.

Each micro-batch is reduced to what it says about every cycle of every engine,
and stored under its ``batch_id``.  Counts add up and times have a lowest and
highest value, so the summaries of all batches combine into that of the whole
topic, whatever the order of messages and batches.  Questions about engines,
such as which ones fell silent, then need no second pass over the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import with_decoded
from fleetlife.operators.failures import is_failure
from fleetlife.streaming.store import read_table, write_batch

LEDGER_SCHEMA = "id bigint, cycle int, readings bigint, failures bigint, max_cycle int, first_time timestamp, last_time timestamp"


def summarize_messages(messages: DataFrame) -> DataFrame:
    """Readings, failure readings, highest lifetime and message times of each engine and cycle.

    Messages without an engine or cycle, unreadable ones included, are rows with NULL there.
    """
    return with_decoded(messages).groupBy("id", "cycle").agg(
        F.count("*").alias("readings"), F.count_if(is_failure()).alias("failures"), F.max("max_cycle").alias("max_cycle"), F.min("msg_time").alias("first_time"), F.max("msg_time").alias("last_time")
    )


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The summary of everything read so far."""
    batches = read_table(spark, f"{store}/cycles", f"{LEDGER_SCHEMA}, batch_id bigint")
    return batches.groupBy("id", "cycle").agg(
        F.sum("readings").alias("readings"), F.sum("failures").alias("failures"), F.max("max_cycle").alias("max_cycle"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )


def run_ledger(messages: DataFrame, store: str, available_now: bool = True):
    """Keep the ledger of a message stream; what is available now, or until stopped."""
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: write_batch(summarize_messages(batch), f"{store}/cycles", batch_id))
    writer = writer.option("checkpointLocation", f"{store}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
