"""Message topics: reading the telemetry stream and publishing records.

A topic is either a Kafka topic (``kafka://host:port/topic``) or, offline,
a folder of parquet files with the topic's columns (``msg_offset, topic,
msg_partition, msg_key, msg_value, msg_time``).  The Kafka paths need the
Spark Kafka connector on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import encode_telemetry_value
from fleetlife.schema import ALERT_TOPIC, MESSAGE_SCHEMA, TELEMETRY_TOPIC
from fleetlife.streaming.store import read_table, upto, write_batch


def _kafka(source: str) -> tuple[str, str] | None:
    if source.startswith("kafka://"):
        rest = source[len("kafka://") :]
        servers, _, topic = rest.partition("/")
        return servers, topic
    return None


def read_message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest record, as a streaming DataFrame.

    Columns are the topic's: msg_offset, topic, msg_partition, msg_key,
    msg_value, msg_time.
    """
    kafka = _kafka(source)
    if kafka:
        servers, topic = kafka
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
            .select(
                F.col("offset").alias("msg_offset"),
                "topic",
                F.col("partition").alias("msg_partition"),
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
                F.col("timestamp").alias("msg_time"),
            )
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, name = split_file_source(source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def split_file_source(source: str) -> tuple[str, str | None]:
    """A stream source must be a folder: a single local file becomes its
    folder plus a file-name filter."""
    local = source[len("file:") :] if source.startswith("file:") else source
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return folder, name
    return source, None


def telemetry_records(history: DataFrame) -> DataFrame:
    """One unkeyed telemetry-topic record per reading, value = JSON bytes."""
    return history.select(
        F.lit(TELEMETRY_TOPIC).alias("topic"),
        F.lit(0).alias("msg_partition"),
        F.lit(None).cast("binary").alias("msg_key"),
        encode_telemetry_value(history).alias("msg_value"),
    )


def alert_records(alerts: DataFrame, message: str = "message") -> DataFrame:
    """One unkeyed alert-topic record per alert, value = UTF-8 message bytes."""
    return alerts.select(
        F.lit(ALERT_TOPIC).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(F.col(message), "UTF-8").alias("msg_value"),
    )


def publish(records: DataFrame, sink: str, batch_id: int | None = None) -> None:
    """Write records to a Kafka topic or append them to a topic folder.

    A topic folder gets the columns a broker would add: ``msg_offset``
    (unique and increasing after the folder's current last offset; gaps are
    possible) and ``msg_time`` (the publishing time), with partition 0 when
    none is given.  One writer per topic folder is assumed.  Records of a
    micro-batch go under its ``batch_id``, so a replayed batch replaces what
    its first attempt published; a folder takes either such records or others.
    Publishing to Kafka is at least once: a retried job may send a record again.
    """
    kafka = _kafka(sink)
    if kafka:
        servers, topic = kafka
        out = records.select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            *([F.col("msg_partition").alias("partition")] if "msg_partition" in records.columns else []),
        )
        out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return
    spark = records.sparkSession
    there = read_table(spark, sink, "msg_offset bigint, batch_id bigint")
    if batch_id is not None:
        there = upto(there, batch_id, inclusive=False)
    last = there.agg(F.max("msg_offset")).first()[0]
    base = 0 if last is None else int(last) + 1
    partition = F.col("msg_partition") if "msg_partition" in records.columns else F.lit(0)
    out = records.select(
        (F.lit(base).cast("bigint") + F.monotonically_increasing_id()).alias("msg_offset"),
        F.col("topic"),
        partition.cast("int").alias("msg_partition"),
        F.col("msg_key"),
        F.col("msg_value"),
        F.current_timestamp().alias("msg_time"),
    )
    if batch_id is None:
        out.write.mode("append").parquet(sink)
    else:
        write_batch(out, sink, batch_id)


def publish_telemetry(history: DataFrame, sink: str) -> None:
    """Publish the telemetry history, one JSON message per reading."""
    publish(telemetry_records(history), sink)


def publish_alerts(alerts: DataFrame, sink: str, batch_id: int | None = None) -> None:
    """Publish one UTF-8 message per alert row (column ``message``)."""
    publish(alert_records(alerts), sink, batch_id)
