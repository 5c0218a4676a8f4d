"""Jobs about the engines of the fleet, over the history and the telemetry topic.

The topic is read as a stream where its messages tell the state of an engine:
the stream keeps a ledger of cycles (``streaming.cycle_ledger``) and the answer is
taken from it once the topic is drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators import alerts, fleet, regimes, sensors, training_history
from fleetlife.operators.fitting import censored_counts, fit_weibull_models
from fleetlife.operators.scoring import FleetModel, judge_remaining_life
from fleetlife.plans.history import fit_history
from fleetlife.plans.messages import decoded_messages, final_models
from fleetlife.plans.streams import run_monitor, topic_source
from fleetlife.session import new_run_dir
from fleetlife.schema import TELEMETRY_COLUMNS
from fleetlife.sources.outputs import latest_folder, latest_refresh, write_refresh_csv
from fleetlife.sources.tables import read_history, scan_telemetry_csv
from fleetlife.sources.topics import read_message_stream
from fleetlife.streaming.cycle_ledger import read_ledger, run_ledger
from fleetlife.streaming.monitor import MonitorConfig
from fleetlife.streaming.wear_watch import run_wear_watch, wear_warnings

HORIZONS = (10, 25, 50, 100, 200)
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)
PARAMETERS = "alpha_3p double, beta_3p double, gamma_3p double"


def topic_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of the whole stored topic, read as a stream."""
    store = new_run_dir(spark, "cycle_ledger")
    run_ledger(read_message_stream(spark, topic_source(data_dir)), store)
    return read_ledger(spark, store)


def known_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetimes of failed and ages of running engines, of the history and the topic."""
    return fleet.fleet_lifetimes(fleet.cycles_of(read_history(spark, data_dir)), topic_ledger(spark, data_dir))


def censored_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """2P and 3P models of all engines: running ones count as having survived so far.

    A fit of failures alone believes in short lives while most engines still run.
    """
    counts = censored_counts(known_lifetimes(spark, data_dir)).persist()
    try:
        fit2, fit3 = fit_weibull_models(None, counts=counts)
        running = counts.agg(F.sum(F.col("w") - F.col("d"))).first()[0] or 0
    finally:
        counts.unpersist()
    row = (fit2.n, running, fit2.alpha, fit2.beta, fit2.loglik, fit2.status, fit3.alpha, fit3.beta, fit3.gamma, fit3.loglik, fit3.status)
    return spark.createDataFrame(
        [row], f"n_failures bigint, n_running bigint, alpha_2p double, beta_2p double, loglik_2p double, status_2p string, {PARAMETERS}, loglik_3p double, status_3p string"
    )


def fleet_wear_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether streamed engines wear out like those of the history (log-rank test)."""
    test = fleet.log_rank_test(known_lifetimes(spark, data_dir))
    rows = [(f, test["failures"][f], test["running"][f], test["expected"][f], test["chi_square"], test["p_value"]) for f in (fleet.HISTORY, fleet.STREAM)]
    return spark.createDataFrame(rows, "fleet string, failures bigint, running bigint, expected_failures double, chi_square double, p_value double")


def telemetry_gap_report(spark: SparkSession, data_dir: str, silence: str = "1 day") -> DataFrame:
    """Streamed engines with missing cycles, or silent before a failure was seen."""
    return fleet.silent_engines(topic_ledger(spark, data_dir), silence)


def history_model(spark: SparkSession, data_dir: str) -> FleetModel:
    """The 3P model of the history's failures alone."""
    fit = fit_history(spark, data_dir)[1]
    return FleetModel(None, None, fit.alpha, fit.beta, fit.gamma)


def daily_failure_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed failures of each day beside those that the history's model expects."""
    model = history_model(spark, data_dir)
    used = (model.alpha_3p, model.beta_3p, model.gamma_3p)
    days = fleet.daily_failures(topic_ledger(spark, data_dir), model).collect()  # one row a day
    rows = [(*r, None if r["expected_failures"] is None else fleet.poisson_tail(r["failures"], r["expected_failures"]), *used) for r in days]
    return spark.createDataFrame(rows, f"day date, readings bigint, engines bigint, failures bigint, expected_failures double, p_value double, {PARAMETERS}")


def fleet_failure_forecast(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """How many running engines will fail within their next cycles, and the spares that cover it."""
    fit = final_models(spark, data_dir)[1]
    model = FleetModel(None, None, fit.alpha, fit.beta, fit.gamma)
    running = fleet.running_engines(fleet.cycles_of(decoded_messages(spark, data_dir)))
    rows = [(*r, fit.alpha, fit.beta, fit.gamma) for r in fleet.failure_forecast(running, model, list(horizons))]
    return spark.createDataFrame(rows, f"horizon int, running bigint, expected_failures double, spares_95 bigint, {PARAMETERS}")


def all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the history and the topic together."""
    history = read_history(spark, data_dir)
    return history.unionByName(decoded_messages(spark, data_dir).select(*history.columns))


def fleet_survival_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Weibull hazard for each operating regime, from the cycles flown in it."""
    rows = [(*r, "no_fit" if r[3] is None else "ok") for r in regimes.fit_regimes(all_readings(spark, data_dir))]
    return spark.createDataFrame(rows, "regime int, cycles bigint, failures bigint, alpha double, beta double, loglik double, fit_status string")


def sensor_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sensor of each engine drifts with age, apart from jumps between regimes."""
    return sensors.sensor_drift(all_readings(spark, data_dir))


def sensor_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles left of every streamed reading's engine, judged by its sensors as well as its age."""
    model = sensors.learn_remaining_life(read_history(spark, data_dir))
    return sensors.estimate_remaining_life(decoded_messages(spark, data_dir), model).select("seq", "id", "cycle", "max_cycle", "rul_sensor")


def alert_threshold_backtest(spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = THRESHOLDS) -> DataFrame:
    """How many streamed failures each alert threshold would have foreseen, and how early.

    The model knows the history only, so the streamed failures are new to it.
    """
    model = history_model(spark, data_dir)
    return alerts.backtest_thresholds(decoded_messages(spark, data_dir), model, list(thresholds))


def partitioned_topic_alerts(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Each engine's first reading above 70 % in a topic with several partitions.

    ``source`` is the topic (by default the stored one).  The monitor reads it and
    stores every reading with its partition and offset; the alerts are those of the
    final model, with messages in order of time, partition and offset.
    """
    config = MonitorConfig(export_report=False, order=alerts.BY_TIME)
    monitor = run_monitor(spark, data_dir, config, source)
    latest = monitor.latest_model()
    model = FleetModel(None, None, None, None, None) if latest is None else FleetModel.from_row(latest)
    firsts = alerts.select_alerts(monitor.readings(), model, order=alerts.BY_TIME)
    high = alerts.high_water_filter(firsts, order=alerts.BY_TIME).select("id", F.lit(True).alias("high_water"))
    return firsts.join(high, "id", "left").select(
        "id", F.col("msg_partition").alias("partition"), F.col("seq").alias("offset"), "cycle", "p_failure_3p", F.coalesce("high_water", F.lit(False)).alias("high_water"), "alpha_3p", "beta_3p", "gamma_3p"
    )


def next_training_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The history for the next batch training: without copies, and with engines that failed since.

    It is stored as a new version of ``output``, in headerless CSV files with the 27
    telemetry columns; readers see the whole version or the one before.
    """
    store = new_run_dir(spark, "training_history")
    training_history.latest_by_cycle(decoded_messages(spark, data_dir)).write.parquet(f"{store}/latest")
    rows = training_history.next_history(read_history(spark, data_dir), spark.read.parquet(f"{store}/latest"))
    output = output or f"{store}/history"
    before = latest_refresh(spark, output)
    write_refresh_csv(rows, output, before[0] + 1 if before else 0, header=False, folders_by=("source",))
    stored = scan_telemetry_csv(spark, latest_folder(spark, output))
    source = F.col("source") if "source" in stored.columns else F.lit(None).cast("string").alias("source")  # no folders without rows
    return stored.select(source, *TELEMETRY_COLUMNS)


def sensor_wear_onset(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The cycle at which each streamed engine's sensors left the range of young engines for good.

    ``store`` keeps what was read; a later run on it goes on from there.
    """
    store = store or new_run_dir(spark, "wear_watch")
    run_wear_watch(read_message_stream(spark, topic_source(data_dir)), read_history(spark, data_dir), store)
    return wear_warnings(spark, store)


def remaining_life_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the reported remaining life, and of one that counts survival so far, on streamed engines.

    The models know the history only, so these engines are new to them.
    """
    fit2, fit3 = fit_history(spark, data_dir)
    found = judge_remaining_life(decoded_messages(spark, data_dir), FleetModel.from_fits(fit2, fit3))
    used = {"2p": (fit2.alpha, fit2.beta, None if fit2.alpha is None else 0.0), "3p": (fit3.alpha, fit3.beta, fit3.gamma)}
    rows = [(name, *errors, *used[name[-2:]]) for name, errors in found.items()]
    return spark.createDataFrame(rows, "estimate string, engines bigint, mean_error double, mean_abs_error double, mean_penalty double, alpha double, beta double, gamma double")
