"""The telemetry monitor: decode, accumulate, refit, rescore and alert.

One checkpointed streaming query reads the telemetry topic.  Each
micro-batch, in ``foreachBatch``:

1. decodes its messages and appends them to the ``readings`` table;
2. appends its failure readings to the ``failures`` table;
3. when failures arrived, refits the 2P and 3P models on the history's
   lifetimes plus every streamed failure so far and stores the new model
   version (a failed fit keeps the last good parameters);
4. after a refit scores all streamed readings with the new model, else only
   the batch's own, selects the alerts not raised before, stores and
   publishes them;

The health report CSV and the merged lifetimes CSV are written when a drain
ends, or on request.

Every stored table is partitioned by ``batch_id`` and a batch reads state
only from earlier batches, so a retried batch gives the same result and a
restart from the checkpoint neither skips nor repeats a batch.
A replayed batch replaces its alerts in a topic folder; publishing to Kafka
is at least once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import with_decoded
from fleetlife.functions.weibull import WEIBULL
from fleetlife.operators import alerts as alert_ops
from fleetlife.operators.failures import failure_lifetimes, is_failure
from fleetlife.operators.fitting import KEPT_LAST, WeibullFit, fit_weibull_models, lifetime_counts
from fleetlife.operators.scoring import DEFAULT_THRESHOLD, FleetModel, health_report
from fleetlife.schema import LIFETIME_SCHEMA, MESSAGE_SCHEMA, REPORT_CSV_COLUMNS, REPORT_CSV_SCHEMA
from fleetlife.sources.outputs import latest_refresh, read_latest_csv, write_refresh_csv
from fleetlife.sources.topics import publish_alerts
from fleetlife.streaming.store import read_partition, read_table, upto, write_batch

log = logging.getLogger(__name__)

MODEL_SCHEMA = (
    "n bigint, alpha_2p double, beta_2p double, loglik_2p double, status_2p string, "
    "alpha_3p double, beta_3p double, gamma_3p double, loglik_3p double, status_3p string"
)
# Stored tables, as read back (an empty table when a batch wrote no rows).
ALERTS_TABLE = (
    "seq bigint, id bigint, cycle int, p_failure_3p double, alpha_3p double, beta_3p double, "
    "gamma_3p double, message string, batch_id bigint"
)
FAILURES_TABLE = "seq bigint, id bigint, lifetime int, batch_id bigint"
READINGS_TABLE = "seq bigint, id bigint, cycle int, max_cycle int, corrupt_record string"


@dataclass(frozen=True)
class MonitorConfig:
    """Scoring form, alert policy and threshold; how often the report CSV is
    rewritten: always when a drain ends, and every ``report_every``
    micro-batches if that is not 0.  Rewriting the whole report costs work
    proportional to all readings so far; the report view
    (``TelemetryMonitor.report``) is always current."""

    formula: str = WEIBULL
    policy: str = alert_ops.PER_UNIT
    threshold: float = DEFAULT_THRESHOLD
    export_report: bool = True
    report_every: int = 0
    # Arrival order of the readings; alerts.BY_TIME for a topic with several partitions.
    order: tuple[str, ...] = alert_ops.BY_OFFSET


class TelemetryMonitor:
    """A monitor whose tables and checkpoint live under ``store``."""

    def __init__(self, spark: SparkSession, store: str, history: DataFrame, config: MonitorConfig | None = None):
        self.spark = spark
        self.store = store.rstrip("/")
        self.config = config or MonitorConfig()
        self.history = history
        # (batch, model row in force) after the last batch of this run, and
        # the last batch whose report was exported; a retried batch never
        # uses what its own earlier attempt left here.
        self._in_force: tuple[int, dict] | None = None
        self._exported: int | None = None
        self._last_batch: int | None = None

    # -- history -------------------------------------------------------------
    def prepare_history(self) -> None:
        """Store the history's failure lifetimes once per store.

        Refits then read this small table instead of scanning the whole
        history at every micro-batch; it also cuts the lineage.  A write that
        was interrupted left no rows and is done again.
        """
        if read_table(self.spark, self.path("history_lifetimes")) is None:
            failure_lifetimes(self.history).write.mode("append").parquet(self.path("history_lifetimes"))

    @property
    def history_lifetimes(self) -> DataFrame:
        t = read_table(self.spark, self.path("history_lifetimes"))
        if t is None:
            return failure_lifetimes(self.history)
        return t

    @property
    def history_counts(self) -> DataFrame:
        return lifetime_counts(self.history_lifetimes)

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.store}/{name}"

    # -- tables ------------------------------------------------------------
    def readings(self) -> DataFrame:
        """Every reading stored so far (empty before the first one)."""
        order = "".join(f", {c} {MESSAGE_SCHEMA[c].dataType.simpleString()}" for c in self.config.order if c != "seq")
        return read_table(self.spark, self.path("readings"), f"{READINGS_TABLE}{order}, batch_id bigint")

    @property
    def reading_columns(self) -> list[str]:
        """What is stored of every reading, with what orders it."""
        return list(dict.fromkeys(["seq", "id", "cycle", "max_cycle", "corrupt_record", *self.config.order]))

    def failures(self) -> DataFrame:
        """Every streamed failure stored so far (empty when none arrived)."""
        return read_table(self.spark, self.path("failures"), FAILURES_TABLE)

    def models(self) -> DataFrame | None:
        return read_table(self.spark, self.path("models"))

    def alerts(self) -> DataFrame:
        """Every alert stored so far (empty when none was raised)."""
        return read_table(self.spark, self.path("alerts"), ALERTS_TABLE)

    def model_before(self, batch_id: int):
        """The latest stored model version of a batch before ``batch_id``."""
        m = upto(self.models(), batch_id, inclusive=False)
        if m is None:
            return None
        return m.orderBy(F.col("batch_id").desc()).limit(1).first()

    # -- fitting -----------------------------------------------------------
    def _refit(self, batch_id: int, previous) -> dict:
        counts = self.history_counts
        streamed = upto(self.failures(), batch_id)
        if streamed is not None:
            counts = counts.unionByName(
                lifetime_counts(streamed, "lifetime")
            ).groupBy("t").agg(F.sum("w").alias("w"))
        fit2, fit3 = fit_weibull_models(None, counts=counts)
        return _model_row(fit2, fit3, previous)

    # -- the micro-batch -----------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        decoded = with_decoded(batch).withColumnRenamed("msg_offset", "seq").select(*self.reading_columns).persist()
        try:
            # Sorted by cycle, each file's row groups cover narrow cycle
            # ranges, so the alert filter (cycle above a threshold) skips most.
            write_batch(decoded.sortWithinPartitions("cycle"), self.path("readings"), batch_id)
            fails = decoded.where(is_failure()).select("seq", "id", F.col("cycle").alias("lifetime"))
            write_batch(fails, self.path("failures"), batch_id)
        finally:
            decoded.unpersist()
        new_failures = read_partition(spark, self.path("failures"), batch_id) is not None

        if self._in_force is not None and self._in_force[0] < batch_id:
            previous = self._in_force[1]
        else:
            row = self.model_before(batch_id)
            previous = None if row is None else row.asDict()
        refit = new_failures or previous is None
        if refit:
            model_row = self._refit(batch_id, previous)
            write_batch(spark.createDataFrame([model_row], MODEL_SCHEMA), self.path("models"), batch_id)
        else:
            model_row = previous
        model = FleetModel.from_row(model_row)

        # Under an unchanged model earlier readings have raised all they can.
        readings = upto(self.readings(), batch_id)
        self._alert(readings if refit else readings.where(F.col("batch_id") == batch_id), model, batch_id)
        if self.config.export_report and self.config.report_every and batch_id % self.config.report_every == 0:
            self.export(batch_id, model, readings)
            self._exported = batch_id
        self._in_force = (batch_id, dict(model_row))
        self._last_batch = batch_id

    def _alert(self, readings: DataFrame, model: FleetModel, batch_id: int) -> None:
        cfg = self.config
        earlier = upto(self.alerts(), batch_id, inclusive=False)
        if cfg.policy == alert_ops.HIGH_WATER:
            last = 0
            if earlier is not None:
                last = earlier.agg(F.max("id")).first()[0] or 0
            new = alert_ops.select_alerts(readings, model, cfg.threshold, alert_ops.HIGH_WATER, cfg.formula, last, cfg.order)
        else:
            new = alert_ops.select_alerts(readings, model, cfg.threshold, alert_ops.PER_UNIT, cfg.formula, order=cfg.order)
            if earlier is not None:
                new = new.join(earlier.select("id"), "id", "left_anti")
        new = new.withColumn("message", alert_ops.alert_message())
        write_batch(new, self.path("alerts"), batch_id)
        stored = read_partition(self.spark, self.path("alerts"), batch_id)
        if stored is not None:
            publish_alerts(stored, self.path("alert_topic"), batch_id)

    def history_lifetime_rows(self, batch_id: int) -> DataFrame:
        """All lifetimes known after ``batch_id``: history plus streamed."""
        hist = self.history_lifetimes
        streamed = upto(self.failures(), batch_id)
        if streamed is None:
            return hist
        return hist.unionByName(streamed.select(F.col("lifetime").cast("double").alias("lifetime")))

    # -- outputs -------------------------------------------------------------
    def report(self, model: FleetModel | None = None, readings: DataFrame | None = None) -> DataFrame:
        """The health report of all stored readings under the model in force."""
        if model is None:
            latest = self.latest_model()
            model = FleetModel(None, None, None, None, None) if latest is None else FleetModel.from_row(latest)
        if readings is None:
            readings = self.readings()
        return health_report(readings, model, self.config.formula, self.config.threshold, keep=["seq"])

    def export(self, batch_id: int, model: FleetModel, readings: DataFrame) -> None:
        write_refresh_csv(self.report(model, readings).select(*REPORT_CSV_COLUMNS), self.path("report_csv"), batch_id)

    def exported_report(self) -> DataFrame:
        return read_latest_csv(self.spark, self.path("report_csv"), REPORT_CSV_SCHEMA)

    def exported_lifetimes(self) -> DataFrame:
        return read_latest_csv(self.spark, self.path("lifetimes_csv"), LIFETIME_SCHEMA, header=False)

    def latest_model(self):
        m = self.models()
        if m is None:
            return None
        return m.orderBy(F.col("batch_id").desc()).limit(1).first().asDict()

    def final_model(self) -> DataFrame:
        """The model in force after the last batch (no row before the first)."""
        m = self.models()
        if m is None:
            return self.spark.createDataFrame([], MODEL_SCHEMA)
        return m.orderBy(F.col("batch_id").desc()).limit(1).drop("batch_id")

    # -- running -------------------------------------------------------------
    def start(self, messages: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the checkpointed query over a stream with the topic's columns."""
        self.prepare_history()
        writer = messages.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.path("checkpoint")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run(self, messages: DataFrame) -> None:
        """Process everything available now, then stop.

        The report CSV is brought up to date with the last batch.
        """
        q = self.start(messages, available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        self.export_lifetimes()
        if self.config.export_report:
            self.export_final()

    def export_lifetimes(self) -> None:
        """Write the merged lifetimes CSV unless it already covers the last refit."""
        m = self.models()
        last = None if m is None else m.agg(F.max("batch_id")).first()[0]
        done = latest_refresh(self.spark, self.path("lifetimes_csv"))
        if last is not None and (done is None or done[0] < last):
            write_refresh_csv(self.history_lifetime_rows(int(last)), self.path("lifetimes_csv"), int(last), header=False)

    def export_final(self) -> None:
        """Export the report unless the latest export already covers the last batch."""
        if self._last_batch is not None and self._exported == self._last_batch:
            return
        readings = self.readings()
        last = readings.agg(F.max("batch_id")).first()[0]
        done = latest_refresh(self.spark, self.path("report_csv"))
        if last is None or (done is not None and done[0] >= last):
            return
        self.export(int(last), FleetModel.from_row(self.latest_model()), readings)


def _model_row(fit2: WeibullFit, fit3: WeibullFit, previous) -> dict:
    """A model version; failed fits keep the last good parameters."""
    prev = previous.asDict() if previous is not None and hasattr(previous, "asDict") else previous
    row = {
        "n": fit2.n,
        "alpha_2p": fit2.alpha,
        "beta_2p": fit2.beta,
        "loglik_2p": fit2.loglik,
        "status_2p": fit2.status,
        "alpha_3p": fit3.alpha,
        "beta_3p": fit3.beta,
        "gamma_3p": fit3.gamma,
        "loglik_3p": fit3.loglik,
        "status_3p": fit3.status,
    }
    if not fit2.ok and prev and prev.get("alpha_2p") is not None:
        for c in ("alpha_2p", "beta_2p", "loglik_2p"):
            row[c] = prev[c]
        row["status_2p"] = KEPT_LAST
    if not fit3.ok and prev and prev.get("alpha_3p") is not None:
        for c in ("alpha_3p", "beta_3p", "gamma_3p", "loglik_3p"):
            row[c] = prev[c]
        row["status_3p"] = KEPT_LAST
    return row
