"""Simple streaming jobs over the telemetry topic.

Each reads the topic as a stream, decodes it with the same expressions as
the batch decoder and appends to a checkpointed table: the parquet file
sink commits whole micro-batches through its metadata log, so readers of
the table only ever see complete batches and a restart adds none twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import decode_telemetry
from fleetlife.operators.failures import is_failure, project_life_columns, with_true_rul
from fleetlife.operators.quality import ingest_counts
from fleetlife.streaming.store import read_table, write_batch


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    sink: str = "parquet",
    processing_time: str | None = None,
):
    """Append a stream to a table with a checkpoint; wait when draining.

    ``sink`` is ``parquet`` (a table at ``table``), or ``memory`` (an
    in-memory table named ``table``, for interactive use) or ``console``.
    ``processing_time`` (for example ``"1 second"``) sets a fixed trigger
    instead of draining what is available.
    """
    writer = stream.writeStream.format(sink).outputMode("append").option("checkpointLocation", checkpoint)
    if available_now and processing_time is None:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    if sink == "memory":
        writer = writer.queryName(table)
        q = writer.start()
    elif sink == "console":
        q = writer.start()
    else:
        q = writer.start(table)
    if available_now and processing_time is None:
        _run(q)
    return q


def readings_stream(messages: DataFrame) -> DataFrame:
    """Decoded readings reduced to the columns the monitor uses."""
    return project_life_columns(decode_telemetry(messages))


def failures_stream(messages: DataFrame) -> DataFrame:
    """Failure readings of the stream: seq, id, lifetime."""
    return (
        decode_telemetry(messages)
        .where(is_failure())
        .select("seq", "id", F.col("cycle").alias("lifetime"))
    )


def with_ingest_time(df: DataFrame) -> DataFrame:
    """Stamp rows with the processing time; on a stream, that of their micro-batch."""
    return df.withColumn("ingest_time", F.current_timestamp())


def stamped_stream(messages: DataFrame) -> DataFrame:
    """Decoded readings with ``rul`` and the micro-batch's processing time."""
    return with_ingest_time(with_true_rul(decode_telemetry(messages).select("seq", "id", "cycle", "max_cycle")))


def run_ingest_counts(messages: DataFrame, store: str, available_now: bool = True):
    """Keep running counts of readings, decoded readings and failures.

    A streaming global aggregation keeps the totals in the checkpoint's
    state store; each batch's totals are stored under its ``batch_id``.
    """
    counts = ingest_counts(decode_telemetry(messages))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{store}/counts", batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{store}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        _run(q)
    return q


def latest_counts(spark: SparkSession, store: str) -> DataFrame:
    """The counts after the last processed micro-batch."""
    t = read_table(spark, f"{store}/counts", "readings bigint, decoded bigint, failures bigint, batch_id bigint")
    return t.orderBy(F.col("batch_id").desc()).limit(1).select("readings", "decoded", "failures")


def snapshot_table(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Everything a running stream has committed to ``table`` so far.

    With the stream's ``schema`` a table without rows reads as empty.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(table)
    except AnalysisException:  # nothing committed yet
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
