"""Watch a telemetry topic for engines whose sensors leave the range of young ones.

Every micro-batch stores which sensors were outside their range, under its
``batch_id``; warnings are derived from all that is stored.  A late reading thus
counts at its own cycle, and a restart neither loses nor repeats a warning.  The
ranges are stored too, so that a restarted watch judges by the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.telemetry import decode_telemetry
from fleetlife.operators.wear_onset import outside_range, wear_onsets, young_ranges
from fleetlife.streaming.store import read_table, write_batch

OUTSIDE_SCHEMA = "id bigint, cycle int, seq bigint, outside bigint, judged bigint, batch_id bigint"


def run_wear_watch(messages: DataFrame, history: DataFrame, store: str) -> None:
    """Read what is available of a message stream, going on where the last run on ``store`` stopped."""
    spark = messages.sparkSession
    if read_table(spark, f"{store}/ranges") is None:
        young_ranges(history).coalesce(1).write.mode("append").parquet(f"{store}/ranges")  # at most six rows
    ranges = read_table(spark, f"{store}/ranges")

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(outside_range(decode_telemetry(batch), ranges), f"{store}/outside", batch_id)

    query = messages.writeStream.foreachBatch(keep).option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def wear_warnings(spark: SparkSession, store: str) -> DataFrame:
    """One warning for each engine, from everything read so far."""
    return wear_onsets(read_table(spark, f"{store}/outside", OUTSIDE_SCHEMA))
