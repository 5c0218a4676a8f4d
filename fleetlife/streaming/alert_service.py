"""Alert each engine once, across restarts, with a fixed model.

The stream is scored with a model fitted beforehand.  Each micro-batch is
reduced to every engine's first reading above the threshold (a partially
aggregated ``min_by``, so a busy engine is no burden to one task); engines
that alerted in an earlier batch are left out, and the rest is stored under
the ``batch_id``.  The stored alerts are the service's only state: one row per
engine that ever alerted.  A replayed batch gives the same alerts and replaces
those of its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlife.functions.telemetry import decode_telemetry
from fleetlife.operators import alerts as alert_ops
from fleetlife.operators.scoring import DEFAULT_THRESHOLD, FleetModel
from fleetlife.sources.topics import publish_alerts
from fleetlife.streaming.store import read_partition, read_table, upto, write_batch

STORED_SCHEMA = "id bigint, seq bigint, cycle int, p_failure_3p double, message string, batch_id bigint"


def alert_batch(
    messages: DataFrame, batch_id: int, model: FleetModel, store: str, sink: str, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Store and publish the alerts of one micro-batch of messages."""
    spark = messages.sparkSession
    readings = decode_telemetry(messages).select("seq", "id", "cycle")
    firsts = alert_ops.first_crossings(alert_ops.crossing_readings(readings, model, threshold))
    earlier = upto(read_table(spark, f"{store}/alerts", STORED_SCHEMA), batch_id, inclusive=False)
    new = firsts.join(earlier.select("id"), "id", "left_anti").withColumn("message", alert_ops.alert_message())
    write_batch(new, f"{store}/alerts", batch_id)
    stored = read_partition(spark, f"{store}/alerts", batch_id)
    if stored is not None:
        publish_alerts(stored, sink, batch_id)


def run_alert_service(
    messages: DataFrame,
    model: FleetModel,
    store: str,
    alert_sink: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    available_now: bool = True,
):
    """Alert on a stream of messages; what is available now, or until stopped."""
    sink = alert_sink or f"{store}/alert_topic"
    writer = messages.writeStream.foreachBatch(
        lambda batch, batch_id: alert_batch(batch, batch_id, model, store, sink, threshold)
    ).option("checkpointLocation", f"{store}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def stored_alerts(spark, store: str) -> DataFrame:
    """All alerts the service has stored, one per engine (empty when none)."""
    table = read_table(spark, f"{store}/alerts", STORED_SCHEMA)
    return table.select("id", "seq", "cycle", "p_failure_3p", "message")
