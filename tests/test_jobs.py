import math

import pytest
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import decode_telemetry
from fleetlife.operators.fitting import fit_weibull_models
from fleetlife.plans import history, lifetimes, messages, streams
from fleetlife.schema import TELEMETRY_COLUMNS
from fleetlife.session import new_run_dir
from fleetlife.sources.tables import read_history, read_messages


def test_quarantine_partitions_every_message(spark, sf001):
    store = new_run_dir(spark, "test_quarantine")
    bad = messages.quarantine_bad_messages(spark, sf001, store)
    good = spark.read.parquet(f"{store}/readings")
    total = read_messages(spark, sf001).count()
    assert bad.count() + good.count() == total
    assert bad.select("seq").distinct().count() == bad.count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"empty", "not_utf8", "not_json", "no_id", "no_cycle"}
    assert bad.where("reason = 'empty'").where("raw IS NOT NULL").count() == 0
    assert good.where("id IS NULL OR cycle IS NULL").count() == 0


def test_merged_lifetimes_csv_round_trip(spark, sf001):
    out = new_run_dir(spark, "test_lifetimes_csv")
    bag = messages.merge_lifetimes(spark, sf001, out)
    back = messages.read_lifetimes_output(spark, out)
    assert bag.select("lifetime").exceptAll(back).count() == 0
    assert back.exceptAll(bag.select("lifetime")).count() == 0
    hist = read_history(spark, sf001).where(F.col("cycle") == F.col("max_cycle")).count()
    stream = decode_telemetry(read_messages(spark, sf001)).where(F.col("cycle") == F.col("max_cycle")).count()
    assert bag.count() == hist + stream
    assert {r.origin for r in bag.select("origin").distinct().collect()} <= {"history", "stream"}


def test_published_telemetry_decodes_to_input(spark, sf0001):
    records = history.publish_telemetry(spark, sf0001)
    assert records.where("topic != 'engine-telemetry' OR msg_partition != 0 OR msg_key IS NOT NULL").count() == 0
    decoded = decode_telemetry(records.withColumn("msg_offset", F.lit(0)))
    hist = read_history(spark, sf0001)
    cleaned = hist.select(
        *[F.when(~F.isnan(c), F.col(c)).alias(c) if c not in ("id", "cycle", "max_cycle") else F.col(c) for c in TELEMETRY_COLUMNS]
    )
    assert decoded.select(*TELEMETRY_COLUMNS).exceptAll(cleaned).count() == 0
    assert cleaned.exceptAll(decoded.select(*TELEMETRY_COLUMNS)).count() == 0


def test_goodness_of_fit_figures(spark, sf001):
    rows = {r.model: r for r in messages.fit_goodness_summary(spark, sf001).collect()}
    two, three = rows["2P"], rows["3P"]
    assert (two.k, three.k) == (2, 3)
    assert three.loglik >= two.loglik
    n = two.n
    assert two.aicc == pytest.approx(4 - 2 * two.loglik + 12 / (n - 3), rel=1e-12)
    assert three.bic == pytest.approx(3 * math.log(n) - 2 * three.loglik, rel=1e-12)


def test_model_curves_grid_laws(spark, sf001):
    grid = history.model_curves_grid(spark, sf001).orderBy("t").toPandas()
    hist = read_history(spark, sf001)
    last = hist.where(F.col("cycle") == F.col("max_cycle")).agg(F.max("cycle")).first()[0]
    assert list(grid["t"]) == list(range(1, last + 1))
    for c in ("survival_2p", "survival_3p"):
        assert grid[c].between(0, 1).all()
        assert (grid[c].diff().dropna() <= 1e-15).all()
    g3 = grid["gamma_3p"].iloc[0]
    below = grid[grid["t"] <= g3]
    assert (below["pdf_3p"] == 0).all() and (below["survival_3p"] == 1).all()
    assert not grid.isna().any().any()


def test_plot_tables_laws(spark, sf001):
    sp = lifetimes.survival_plot_job(spark, sf001).orderBy("t").toPandas()
    assert sp["empirical_survival"].between(0, 1).all() and sp["fitted_survival"].between(0, 1).all()
    assert (sp["empirical_survival"].diff().dropna() < 0).all()
    dp = lifetimes.density_plot_job(spark, sf001).toPandas()
    hist = lifetimes.lifetime_histogram(spark, sf001).toPandas()
    w = (hist["upper"] - hist["lower"]).iloc[0]
    assert (hist["density"] * w).sum() == pytest.approx(1.0)
    assert dp["bin"].between(1, 10).all() and (dp["pdf_2p"] >= 0).all()
    pp = lifetimes.probability_plot_points(spark, sf001).orderBy("rank").toPandas()
    assert (pp["y"].diff().dropna() > 0).all()


def test_method_comparison_order(spark, sf001):
    rows = {r.method: r for r in lifetimes.fit_method_comparison(spark, sf001).collect()}
    assert rows["3p_mle"].loglik >= rows["2p_mle"].loglik >= rows["log_moments"].loglik
    assert rows["2p_mle"].gamma == 0 and rows["log_moments"].gamma == 0


def test_stream_refit_and_versions(spark, sf001):
    final = streams.stream_refit(spark, sf001).first()
    hist = read_history(spark, sf001)
    decoded = decode_telemetry(read_messages(spark, sf001))
    bag = hist.where(F.col("cycle") == F.col("max_cycle")).select(F.col("cycle").cast("double").alias("lifetime")).unionByName(
        decoded.where(F.col("cycle") == F.col("max_cycle")).select(F.col("cycle").cast("double").alias("lifetime"))
    )
    f2, f3 = fit_weibull_models(bag)
    assert final.n == f2.n
    assert final.alpha_2p == pytest.approx(f2.alpha, rel=1e-6)
    assert final.gamma_3p == pytest.approx(f3.gamma, rel=1e-2)
    assert (final.status_2p, final.status_3p) == ("ok", "ok")


def test_ingest_stamps_per_batch(spark, sf001):
    stamped = streams.stamp_ingest_time(spark, sf001)
    assert stamped.where("ingest_time IS NULL").count() == 0
    assert stamped.count() == read_messages(spark, sf001).count()
    bad = stamped.where(F.col("rul") != F.col("max_cycle") - F.col("cycle")).count()
    assert bad == 0


def test_row_fingerprints_follow_distinct(spark):
    from fleetlife.operators.quality import row_fingerprints

    rows = [
        (None, 1.0), (1.0, None), (None, 1.0),
        (float("nan"), 2.0), (float("nan"), 2.0),
        (-0.0, 3.0), (0.0, 3.0), (None, None), (None, None),
    ]
    df = spark.createDataFrame(rows, "a double, b double")
    assert row_fingerprints(df).distinct().count() == df.distinct().count() == 5


def test_published_history_feeds_the_monitor(spark, sf0001):
    """Publishing to a topic folder gives offsets the monitor can order by."""
    from fleetlife.sources.topics import publish_telemetry, read_message_stream
    from fleetlife.streaming.monitor import TelemetryMonitor

    hist = read_history(spark, sf0001)
    topic = new_run_dir(spark, "test_published_topic")
    publish_telemetry(hist, topic)
    publish_telemetry(hist, topic)
    stored = spark.read.parquet(topic)
    assert stored.select("msg_offset").distinct().count() == 2 * hist.count()
    assert stored.where("msg_time IS NULL OR msg_partition != 0").count() == 0
    mon = TelemetryMonitor(spark, new_run_dir(spark, "test_published_monitor"), hist)
    mon.run(read_message_stream(spark, topic))
    assert mon.readings().count() == 2 * hist.count()
    assert mon.failures().count() == 2 * hist.where("cycle = max_cycle").count()


def test_failed_refit_keeps_last_model():
    from fleetlife.operators.fitting import KEPT_LAST, TOO_FEW, WeibullFit
    from fleetlife.streaming.monitor import _model_row

    good = {"alpha_2p": 200.0, "beta_2p": 5.0, "loglik_2p": -10.0, "alpha_3p": 60.0, "beta_3p": 1.5,
            "gamma_3p": 140.0, "loglik_3p": -9.0}
    failed = WeibullFit(2, 1, 1, None, None, None, None, TOO_FEW)
    row = _model_row(failed, WeibullFit(3, 1, 1, None, None, None, None, TOO_FEW), good)
    assert (row["alpha_2p"], row["status_2p"], row["gamma_3p"], row["status_3p"]) == (200.0, KEPT_LAST, 140.0, KEPT_LAST)
    assert row["n"] == 1
    fresh = _model_row(failed, WeibullFit(3, 1, 1, None, None, None, None, TOO_FEW), None)
    assert fresh["alpha_2p"] is None and fresh["status_2p"] == TOO_FEW


def test_invalid_model_scores_null_and_ok(spark):
    from fleetlife.operators.scoring import FleetModel, health_report

    df = spark.createDataFrame([(1, 10, 20), (2, None, 0), (3, 50, None)], "id bigint, cycle int, max_cycle int")
    rows = health_report(df, FleetModel(-1.0, 2.0, None, 2.0, 100.0)).collect()
    for r in rows:
        assert r.p_failure_2p is None and r.p_failure_3p is None
        assert r.rul_est_2p is None and r.rul_est_3p is None
        assert r.status == "OK"
        assert r.rel_error_2p is None and r.rel_error_3p is None
