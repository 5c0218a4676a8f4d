"""Streaming jobs over the telemetry topic, run until the topic is drained.

The topic is given as a folder (or file) of messages with the topic's
columns, or as ``kafka://servers/topic``.  Each job runs its checkpointed
query with an available-now trigger under a new folder of the checkpoint
root and returns what it stored, so a caller sees the final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.weibull import SHIFTED_EXPONENTIAL
from fleetlife.operators import alerts as alert_ops
from fleetlife.operators.scoring import FleetModel, latest_readings, mean_model_error as mean_error
from fleetlife.plans.history import batch_training_job, fit_history
from fleetlife.session import checkpoint_root, new_run_dir
from fleetlife.sources.outputs import latest_refresh
from fleetlife.sources.tables import read_history, table_path
from fleetlife.sources.topics import read_message_stream
from fleetlife.streaming import ingest
from fleetlife.streaming.alert_service import run_alert_service, stored_alerts
from fleetlife.streaming.monitor import MonitorConfig, TelemetryMonitor

# For jobs that read the monitor's tables and no report CSV.
NO_EXPORT = MonitorConfig(export_report=False)


def topic_source(data_dir: str) -> str:
    """The stored telemetry topic of a table folder, usable as a stream source."""
    return table_path(data_dir, "sensor_messages")


def materialize_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append decoded readings (seq, id, cycle, max_cycle) to a checkpointed table."""
    root = new_run_dir(spark, "readings_stream")
    stream = ingest.readings_stream(read_message_stream(spark, topic_source(data_dir)))
    ingest.append_to_table(stream, f"{root}/readings", f"{root}/checkpoint")
    return ingest.snapshot_table(spark, f"{root}/readings", stream.schema)


def snapshot_during_run(spark: SparkSession, data_dir: str, source: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Query the readings a running stream has committed so far.

    Starts the readings stream ``files_per_batch`` files per micro-batch, takes a snapshot
    of the readings table as soon as the first micro-batch is committed
    (per-engine reading counts and last cycle, with the number of batches
    in the snapshot), then lets the stream finish.
    """
    root = new_run_dir(spark, "snapshot")
    checkpoint_root(spark)
    messages = read_message_stream(spark, source or topic_source(data_dir), max_files_per_trigger=files_per_batch)
    stream = ingest.with_ingest_time(ingest.readings_stream(messages))
    q = ingest.append_to_table(stream, f"{root}/readings", f"{root}/checkpoint", available_now=False)
    try:
        while not q.recentProgress and q.isActive:
            q.awaitTermination(0.2)
        snap = ingest.snapshot_table(spark, f"{root}/readings", stream.schema)
        # All rows of a micro-batch carry its processing time.
        batches = snap.agg(F.countDistinct("ingest_time")).first()[0]
        rows = (
            snap.groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"), F.max("cycle").alias("last_cycle"))
            .withColumn("batches_committed", F.lit(batches))
            .checkpoint(eager=True)
        )
        q.processAllAvailable()
    finally:
        q.stop()
    return rows


def stream_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate the stream's failure cycles in a checkpointed table."""
    root = new_run_dir(spark, "failures_stream")
    stream = ingest.failures_stream(read_message_stream(spark, topic_source(data_dir)))
    ingest.append_to_table(stream, f"{root}/failures", f"{root}/checkpoint")
    return ingest.snapshot_table(spark, f"{root}/failures", stream.schema)


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings stamped with their micro-batch's processing time."""
    root = new_run_dir(spark, "stamped_stream")
    stream = ingest.stamped_stream(read_message_stream(spark, topic_source(data_dir)))
    ingest.append_to_table(stream, f"{root}/readings", f"{root}/checkpoint")
    return ingest.snapshot_table(spark, f"{root}/readings", stream.schema)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of readings, decoded readings and failures."""
    root = new_run_dir(spark, "ingest_counts")
    ingest.run_ingest_counts(read_message_stream(spark, topic_source(data_dir)), root)
    return ingest.latest_counts(spark, root)


def run_monitor(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig | None = None,
    source: str | None = None,
    store: str | None = None,
    max_files_per_trigger: int | None = None,
) -> TelemetryMonitor:
    """Run the telemetry monitor over the whole topic and return it."""
    monitor = TelemetryMonitor(spark, store or new_run_dir(spark, "monitor"), read_history(spark, data_dir), config)
    messages = read_message_stream(spark, source or topic_source(data_dir), max_files_per_trigger)
    monitor.run(messages)
    return monitor


def stream_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's final health report: one row per message, final models."""
    return run_monitor(spark, data_dir).report()


def stream_monitoring_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor with the shifted-exponential 3P form and the last-alerted-id rule."""
    cfg = MonitorConfig(formula=SHIFTED_EXPONENTIAL, policy=alert_ops.HIGH_WATER)
    return run_monitor(spark, data_dir, cfg).report()


def training_and_monitoring_run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Batch training on the history, then the monitor seeded with its failures.

    The history's failures are stored once, for the training and every refit.
    Run again with the same ``store``, the monitor resumes where it stopped
    and a finished training is not repeated.
    """
    store = store or new_run_dir(spark, "training_and_monitoring")
    monitor = TelemetryMonitor(spark, f"{store}/monitor", read_history(spark, data_dir))
    monitor.prepare_history()
    if latest_refresh(spark, f"{store}/scores") is None:
        batch_training_job(spark, data_dir, f"{store}/scores", monitor.history_lifetimes)
    monitor.run(read_message_stream(spark, topic_source(data_dir)))
    return monitor.report()


def export_health_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health report CSV as operators open it, read back with its types."""
    return run_monitor(spark, data_dir).exported_report()


def latest_report_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 report rows with the highest engine id, then cycle."""
    return latest_readings(run_monitor(spark, data_dir, NO_EXPORT).report())


def mean_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2P and 3P relative lifetime errors over all streamed readings."""
    return mean_error(run_monitor(spark, data_dir, NO_EXPORT).report())


def stream_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model in force after the whole topic is read."""
    return run_monitor(spark, data_dir, NO_EXPORT).final_model()


def model_version_history(spark: SparkSession, data_dir: str, source: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Every stored model version with the micro-batch that produced it.

    ``source`` is the topic to read, ``files_per_batch`` files per micro-batch;
    by default the stored topic of ``data_dir``.
    """
    m = run_monitor(spark, data_dir, NO_EXPORT, source, max_files_per_trigger=files_per_batch).models()
    return m.orderBy("batch_id")


def stream_alerts_with_refit(spark: SparkSession, data_dir: str, source: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Alerts raised while the model is refitted after each micro-batch.

    Each alert carries the micro-batch that raised it and the parameters in
    force then; a later model can make an earlier reading alert.
    """
    alerts = run_monitor(spark, data_dir, NO_EXPORT, source, max_files_per_trigger=files_per_batch).alerts()
    return alerts.orderBy("batch_id", "seq")


def stream_alert_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert each engine once, across restarts, with the history's 3P model."""
    _, fit3 = fit_history(spark, data_dir)
    model = FleetModel(None, None, fit3.alpha, fit3.beta, fit3.gamma)
    root = new_run_dir(spark, "alert_service")
    run_alert_service(read_message_stream(spark, topic_source(data_dir)), model, root)
    return stored_alerts(spark, root)

