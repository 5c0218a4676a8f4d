import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import decode_telemetry
from fleetlife.operators.fitting import fit_weibull_models
from fleetlife.operators.failures import merge_lifetimes
from fleetlife.operators.scoring import FleetModel, health_report
from fleetlife.plans import history, lifetimes, streams
from fleetlife.plans.oracle_sql import ORACLE_SQL
from fleetlife.session import new_run_dir
from fleetlife.sources.tables import read_history, read_messages
from fleetlife.sources.topics import read_message_stream
from fleetlife.sources.outputs import latest_refresh
from fleetlife.streaming.alert_service import alert_batch, run_alert_service, stored_alerts
from fleetlife.streaming.monitor import MonitorConfig, TelemetryMonitor

JOBS = {
    "failure_events": history.failure_events,
    "score_failure_2p": history.score_failure_2p,
    "score_failure_3p": history.score_failure_3p,
    "score_failure_3p_as_written": history.score_failure_3p_as_written,
    "score_density_3p": history.score_density_3p,
    "estimate_rul": history.estimate_rul,
    "relative_error": history.relative_error,
    "fit_weibull_log_moments": lifetimes.fit_weibull_log_moments,
    "empirical_survival": lifetimes.empirical_survival,
    "lifetime_histogram": lifetimes.lifetime_histogram,
    "history_quality_checks": history.history_quality_checks,
}


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for t in ("engine_cycles", "lifetime_samples"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    got_df = JOBS[name](spark, d)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=_key), sorted(expected, key=_key)):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_monitor_equals_batch(spark, sf001):
    """Draining the topic gives the report of the final models over all messages."""
    report = streams.stream_monitoring_job(spark, sf001)
    hist = read_history(spark, sf001)
    decoded = decode_telemetry(read_messages(spark, sf001))
    fit2, fit3 = fit_weibull_models(merge_lifetimes(hist, decoded).select("lifetime"))
    batch = health_report(decoded.select("seq", "id", "cycle", "max_cycle"), FleetModel.from_fits(fit2, fit3))
    got = {r.seq: r for r in report.collect()}
    exp = {r.seq: r for r in batch.collect()}
    assert got.keys() == exp.keys()
    for seq in list(exp)[:500]:
        for c in ("p_failure_2p", "p_failure_3p", "rul_est_2p", "rul_est_3p", "status"):
            assert _same(got[seq][c], exp[seq][c]) or (
                isinstance(exp[seq][c], float) and math.isclose(got[seq][c], exp[seq][c], rel_tol=1e-6)
            ), (seq, c)


def test_monitor_restart_matches_single_run(spark, sf001):
    """Stop after half the topic, restart from the checkpoint: same stored state."""
    hist = read_history(spark, sf001)
    msgs = read_messages(spark, sf001)
    topic = new_run_dir(spark, "test_topic")
    mid = msgs.agg(F.expr("percentile_approx(msg_offset, 0.5)")).first()[0]
    msgs.where(F.col("msg_offset") < mid).coalesce(1).write.parquet(f"{topic}/chunk-0")
    store = new_run_dir(spark, "test_restart")
    TelemetryMonitor(spark, store, hist).run(read_message_stream(spark, f"{topic}/*", 1))
    alerts_before = TelemetryMonitor(spark, store, hist).alerts()
    before = set() if alerts_before is None else {r.id for r in alerts_before.collect()}
    msgs.where(F.col("msg_offset") >= mid).coalesce(1).write.parquet(f"{topic}/chunk-1")
    mon = TelemetryMonitor(spark, store, hist)
    mon.run(read_message_stream(spark, f"{topic}/*", 1))
    readings = mon.readings()
    assert readings.count() == msgs.count()
    assert readings.select("seq").distinct().count() == msgs.count()
    alerts = mon.alerts()
    ids = [r.id for r in alerts.collect()]
    assert len(ids) == len(set(ids))
    assert before <= set(ids)
    n_fail = mon.failures().count()
    hist_fail = hist.where(F.col("cycle") == F.col("max_cycle")).count()
    final = mon.final_model().first()
    assert final.n == n_fail + hist_fail
    # The exported CSV covers every message, whatever batch refitted last.
    exported = mon.exported_report()
    assert exported.count() == msgs.count()
    report = mon.report().select(*exported.columns)
    assert exported.exceptAll(report).count() == 0


def test_monitor_report_export_cadence(spark, sf001):
    hist = read_history(spark, sf001)
    msgs = read_messages(spark, sf001)
    topic = new_run_dir(spark, "test_topic_cadence")
    qs = msgs.agg(F.expr("percentile_approx(msg_offset, array(0.33, 0.66))")).first()[0]
    bounds = [None, *qs, None]
    for i in range(3):
        part = msgs
        if bounds[i] is not None:
            part = part.where(F.col("msg_offset") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("msg_offset") < bounds[i + 1])
        part.coalesce(1).write.parquet(f"{topic}/chunk-{i}")
    mon = TelemetryMonitor(spark, new_run_dir(spark, "test_cadence"), hist, MonitorConfig(report_every=10))
    mon.run(read_message_stream(spark, f"{topic}/*", 1))
    assert mon.readings().select("batch_id").distinct().count() == 3
    assert mon.exported_report().count() == msgs.count()


def test_alert_service_survives_restart(spark, sf001):
    hist_fit = history.fit_history(spark, sf001)[1]
    model = FleetModel(None, None, hist_fit.alpha, hist_fit.beta, hist_fit.gamma)
    msgs = read_messages(spark, sf001)
    topic = new_run_dir(spark, "test_alert_topic")
    store = new_run_dir(spark, "test_alert_service")
    mid = msgs.agg(F.expr("percentile_approx(msg_offset, 0.5)")).first()[0]
    msgs.where(F.col("msg_offset") < mid).coalesce(1).write.parquet(f"{topic}/chunk-0")
    run_alert_service(read_message_stream(spark, f"{topic}/*"), model, store)
    msgs.where(F.col("msg_offset") >= mid).coalesce(1).write.parquet(f"{topic}/chunk-1")
    run_alert_service(read_message_stream(spark, f"{topic}/*"), model, store)
    got = {r.id: r.seq for r in stored_alerts(spark, store).collect()}
    one_run = {r.id: r.seq for r in streams.stream_alert_service(spark, sf001).collect()}
    assert got == one_run
    published = spark.read.parquet(f"{store}/alert_topic").count()
    assert published == len(got)


def test_stream_counts_and_failures(spark, sf001):
    counts = streams.stream_ingest_counts(spark, sf001).first()
    decoded = decode_telemetry(read_messages(spark, sf001))
    assert counts.readings == decoded.count()
    assert counts.decoded == decoded.where("id IS NOT NULL AND cycle IS NOT NULL").count()
    fails = streams.stream_failures(spark, sf001)
    assert fails.count() == counts.failures


def test_hand_sized_alerts_across_a_restart(spark):
    """Messages made up for the test.  With scale 10, shape 1 and location 0,
    cycle 12 gives p = 0.699 (no alert) and cycle 13 gives 0.727."""
    import json
    from datetime import datetime, timezone

    from fleetlife.schema import MESSAGE_SCHEMA

    seq_id_cycle = [(1, 1, 12), (2, 2, 16), (3, 2, 19), (4, 1, 23), (5, 2, 30), (6, 3, None), (7, 3, 13)]
    now = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def message(seq, i, c):
        body = json.dumps({"id": float(i), "cycle": None if c is None else float(c), "MaxCycle": 99.0})
        return (seq, "engine-telemetry", 0, None, bytearray(body.encode()), now)

    model = FleetModel(None, None, 10.0, 1.0, 0.0)
    topic = new_run_dir(spark, "test_hand_topic")
    store = new_run_dir(spark, "test_hand_alerts")
    first = [message(*r) for r in seq_id_cycle if r[0] <= 3]
    rest = [message(*r) for r in seq_id_cycle if r[0] > 3]
    spark.createDataFrame(first, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{topic}/chunk-0")
    run_alert_service(read_message_stream(spark, f"{topic}/*"), model, store)
    assert {r.seq for r in stored_alerts(spark, store).collect()} == {2}
    spark.createDataFrame(rest, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{topic}/chunk-1")
    run_alert_service(read_message_stream(spark, f"{topic}/*"), model, store)
    alerts = {r.seq: r for r in stored_alerts(spark, store).collect()}
    assert set(alerts) == {2, 4, 7}
    assert alerts[7].message.startswith("Motore id: 3 da controllare")
    assert spark.read.parquet(f"{store}/alert_topic").count() == 3


def test_a_replayed_batch_publishes_its_alerts_once(spark, sf0001):
    msgs = read_messages(spark, sf0001)
    model = FleetModel(None, None, 10.0, 1.0, 0.0)
    store = new_run_dir(spark, "test_replayed_alerts")
    for _ in range(2):
        alert_batch(msgs, 0, model, store, f"{store}/alert_topic")
    stored = stored_alerts(spark, store).count()
    assert stored > 0
    assert spark.read.parquet(f"{store}/alert_topic").count() == stored

    monitor = TelemetryMonitor(spark, new_run_dir(spark, "test_replayed_monitor"), read_history(spark, sf0001))
    monitor.prepare_history()
    for _ in range(2):
        monitor.process_batch(msgs, 0)
    raised = monitor.alerts().count()
    assert raised > 0
    assert spark.read.parquet(monitor.path("alert_topic")).count() == raised


def test_training_is_not_repeated_after_a_restart(spark, sf0001):
    store = new_run_dir(spark, "test_training_and_monitoring")
    first = streams.training_and_monitoring_run(spark, sf0001, store).collect()
    scores = latest_refresh(spark, f"{store}/scores")
    second = streams.training_and_monitoring_run(spark, sf0001, store).collect()
    assert scores is not None
    assert latest_refresh(spark, f"{store}/scores") == scores
    assert {r.seq: r for r in first} == {r.seq: r for r in second}


def test_no_alerts_is_an_empty_table(spark, sf0001):
    model = FleetModel(None, None, 1e9, 1.0, 0.0)
    store = new_run_dir(spark, "test_no_alerts")
    msgs = read_messages(spark, sf0001)
    run_alert_service(read_message_stream(spark, f"{sf0001}/sensor_messages.parquet"), model, store)
    alerts = stored_alerts(spark, store)
    assert alerts.count() == 0
    assert alerts.columns == ["id", "seq", "cycle", "p_failure_3p", "message"]
    assert msgs.count() > 0


def test_monitor_over_an_empty_topic(spark, sf0001):
    from fleetlife.schema import MESSAGE_SCHEMA

    topic = new_run_dir(spark, "test_empty_topic")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{topic}/chunk-0")
    mon = TelemetryMonitor(spark, new_run_dir(spark, "test_empty_monitor"), read_history(spark, sf0001))
    mon.run(read_message_stream(spark, f"{topic}/*"))
    assert mon.report().count() == 0
    assert mon.alerts().count() == 0
    # The history alone still gives the model in force.
    hist = read_history(spark, sf0001)
    assert mon.final_model().first().n == hist.where("cycle = max_cycle AND cycle > 0").count()
