"""Jobs over the telemetry topic as stored, together with the history.

These compute, over all messages at once, what the stream monitor holds
once the topic is drained: decoded readings, the merged lifetimes, the
final models and the alerts they raise.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import decode_telemetry as decode
from fleetlife.functions.weibull import SHIFTED_EXPONENTIAL, WEIBULL
from fleetlife.operators import alerts as alert_ops
from fleetlife.operators import failures
from fleetlife.operators.fitting import fit_weibull_models, observed_information
from fleetlife.operators.quality import message_reason
from fleetlife.operators.scoring import FleetModel
from fleetlife.session import checkpoint_root, new_run_dir
from fleetlife.sources.outputs import read_latest_csv, write_lifetimes
from fleetlife.sources.tables import read_history, read_messages
from fleetlife.sources.topics import alert_records, publish_alerts as publish_records
from fleetlife.schema import LIFETIME_SCHEMA


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message decoded into a typed reading (seq = offset)."""
    return decode(read_messages(spark, data_dir))


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with the fixed 27-field schema and a corrupt-record column."""
    return decoded_messages(spark, data_dir)


def quarantine_bad_messages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Messages that cannot become a usable reading, with the reason.

    Bad messages go to a quarantine table and the rest to a readings
    table, both under ``store`` (default: a new folder under the
    checkpoint root).  Returns the quarantined rows.
    """
    root = store or new_run_dir(spark, "quarantine")
    tagged = message_reason(read_messages(spark, data_dir)).persist()
    try:
        bad = tagged.where(F.col("reason").isNotNull()).select(
            F.col("msg_offset").alias("seq"),
            "msg_time",
            "reason",
            F.when(F.col("reason") != "empty", F.col("msg_value").cast("string")).alias("raw"),
        )
        good = tagged.where(F.col("reason").isNull()).select(
            F.col("msg_offset").alias("seq"), "id", "cycle", "max_cycle"
        )
        bad.write.parquet(f"{root}/quarantine")
        good.write.parquet(f"{root}/readings")
    finally:
        tagged.unpersist()
    return spark.read.parquet(f"{root}/quarantine")


def merged_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and streamed failure lifetimes as one bag, with their origin."""
    return failures.merge_lifetimes(read_history(spark, data_dir), decoded_messages(spark, data_dir))


def merge_lifetimes(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge the lifetimes and store them as a headerless one-column CSV.

    The CSV is a new committed version of ``output`` (default: a new folder
    under the checkpoint root), written whole or not at all.
    """
    checkpoint_root(spark)
    # Failures are a small share of the readings: checkpoint them once so the
    # CSV and the returned rows do not decode the topic twice.
    bag = merged_lifetimes(spark, data_dir).checkpoint(eager=True)
    path = output or new_run_dir(spark, "lifetimes")
    write_lifetimes(bag, path)
    return bag


def read_lifetimes_output(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed lifetimes CSV."""
    return read_latest_csv(spark, path, LIFETIME_SCHEMA, header=False)


def final_models(spark: SparkSession, data_dir: str):
    """2P and 3P fits of history plus streamed failures."""
    return fit_weibull_models(merged_lifetimes(spark, data_dir).select("lifetime"))


def _alerts(spark: SparkSession, data_dir: str, policy: str, formula: str) -> DataFrame:
    """Alerts of the final 3P model; the topic is decoded once for both the
    lifetimes and the readings, and the result (one row per alerting
    engine at most) is checkpointed to the shared checkpoint folder before
    that cache is released."""
    checkpoint_root(spark)
    readings = decoded_messages(spark, data_dir).select("seq", "id", "cycle", "max_cycle").persist()
    try:
        bag = failures.merge_lifetimes(read_history(spark, data_dir), readings)
        _, fit3 = fit_weibull_models(bag.select("lifetime"))
        model = FleetModel(None, None, fit3.alpha, fit3.beta, fit3.gamma)
        alerts = alert_ops.select_alerts(readings, model, policy=policy, formula=formula).checkpoint(eager=True)
    finally:
        readings.unpersist()
    return alerts


def select_alerts_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed engine's first reading above 70% under the final 3P model."""
    return _alerts(spark, data_dir, alert_ops.PER_UNIT, WEIBULL).select(
        "id", "seq", "cycle", "p_failure_3p", "alpha_3p", "beta_3p", "gamma_3p"
    )


def select_alerts_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts by the last-alerted-id rule in arrival order (Weibull 3P form)."""
    return _alerts(spark, data_dir, alert_ops.HIGH_WATER, WEIBULL)


def alerts_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in compatibility mode: shifted-exponential 3P form, last-alerted-id rule."""
    a = _alerts(spark, data_dir, alert_ops.HIGH_WATER, SHIFTED_EXPONENTIAL)
    return a.withColumn("message", alert_ops.alert_message())


def format_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert text for each per-engine alert."""
    return alert_ops.format_alerts(_alerts(spark, data_dir, alert_ops.PER_UNIT, WEIBULL))


def publish_alerts(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Send each per-engine alert to the alert topic as UTF-8 text.

    Without a ``sink`` the records go to a new topic folder under the
    checkpoint root; the published records are returned.
    """
    alerts = alert_ops.format_alerts(_alerts(spark, data_dir, alert_ops.PER_UNIT, WEIBULL))
    path = sink or new_run_dir(spark, "alert_topic")
    publish_records(alerts, path)
    if path.startswith("kafka://"):
        return alert_records(alerts)
    return spark.read.parquet(path).select("topic", "msg_key", "msg_value")


def alert_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning rows and alerts under both 3P forms and both alert policies."""
    readings = decoded_messages(spark, data_dir).select("seq", "id", "cycle", "max_cycle").persist()
    rows = []
    try:
        bag = failures.merge_lifetimes(read_history(spark, data_dir), readings)
        _, fit3 = fit_weibull_models(bag.select("lifetime"))
        model = FleetModel(None, None, fit3.alpha, fit3.beta, fit3.gamma)
        for formula in (WEIBULL, SHIFTED_EXPONENTIAL):
            c = alert_ops.alert_counts(readings, model, formula=formula)
            rows.append(
                (formula, c["warning_rows"], c["per_unit_alerts"], c["high_water_alerts"], fit3.alpha, fit3.beta, fit3.gamma)
            )
    finally:
        readings.unpersist()
    return spark.createDataFrame(
        rows,
        "formula string, warning_rows bigint, per_unit_alerts bigint, high_water_alerts bigint, "
        "alpha_3p double, beta_3p double, gamma_3p double",
    )


def fit_goodness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood, AICc and BIC of the 2P and 3P models of all known lifetimes."""
    fit2, fit3 = final_models(spark, data_dir)
    rows = []
    for name, f in (("2P", fit2), ("3P", fit3)):
        k, n, ll = f.k, f.n, f.loglik
        aicc = bic = None
        if ll is not None:
            aicc = 2 * k - 2 * ll + (2 * k * (k + 1) / (n - k - 1) if n - k - 1 > 0 else math.nan)
            aicc = None if math.isnan(aicc) else aicc
            bic = k * math.log(n) - 2 * ll if n > 0 else None
        rows.append((name, n, k, ll, aicc, bic))
    return spark.createDataFrame(rows, "model string, n bigint, k int, loglik double, aicc double, bic double")


def fit_confidence_bounds(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Confidence bounds of the fitted parameters of all known lifetimes.

    From the inverse observed information: scale and shape bounds are normal
    on the log scale; the 3P location bound is normal and kept inside
    [0, min lifetime), and given only when the 3P shape exceeds 2, where the
    location estimate is regular.  One row per model and parameter.
    """
    z = NormalDist().inv_cdf(0.5 + level / 2.0)
    bag = merged_lifetimes(spark, data_dir).select("lifetime").persist()
    rows = []
    try:
        fit2, fit3 = fit_weibull_models(bag)
        tmin = bag.where("lifetime > 0").agg(F.min("lifetime")).first()[0]
        for name, f in (("2P", fit2), ("3P", fit3)):
            se = {"alpha": None, "beta": None, "gamma": None}
            if f.ok:
                info = observed_information(bag, f.alpha, f.beta, f.gamma or 0.0)
                if info is not None:
                    k = 3 if (name == "3P" and f.gamma and f.beta > 2) else 2
                    m = np.array(info)[:k, :k]
                    try:
                        cov = np.linalg.inv(m)
                        diag = np.diag(cov)
                        if np.all(diag > 0):
                            se.update(zip(("alpha", "beta", "gamma")[:k], np.sqrt(diag).tolist()))
                    except np.linalg.LinAlgError:
                        pass
            for param in ("alpha", "beta", "gamma"):
                value = getattr(f, param) if f.ok else None
                s_e = se[param]
                lo = hi = None
                if value is not None and s_e is not None:
                    if param == "gamma":
                        lo = max(value - z * s_e, 0.0)
                        hi = min(value + z * s_e, tmin) if tmin is not None else value + z * s_e
                    elif value > 0:
                        lo = value * math.exp(-z * s_e / value)
                        hi = value * math.exp(z * s_e / value)
                rows.append((name, param, value, s_e, lo, hi, level))
    finally:
        bag.unpersist()
    return spark.createDataFrame(
        rows,
        "model string, parameter string, estimate double, std_error double, lower double, upper double, level double",
    )
