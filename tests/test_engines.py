"""Jobs about engines, against plain NumPy and pandas over the same tables."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import decode_telemetry
from fleetlife.operators import alerts, fleet, regimes, sensors
from fleetlife.operators.fitting import censored_counts, fit_weibull_models, lifetime_counts
from fleetlife.operators.scoring import FleetModel
from fleetlife.plans import engines, streams
from fleetlife.schema import SENSOR_COLUMNS
from fleetlife.sources.tables import read_history, read_messages
from fleetlife.streaming.cycle_ledger import summarize_messages

MODEL = FleetModel(None, None, 80.0, 1.5, 150.0)


@pytest.fixture(scope="module")
def history(spark, sf001) -> pd.DataFrame:
    return read_history(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def stream(spark, sf001) -> pd.DataFrame:
    messages = read_messages(spark, sf001)
    times = messages.select(F.col("msg_offset").alias("seq"), "msg_time")
    return decode_telemetry(messages).join(times, "seq").toPandas()


def censored_loglik(failed, running, gamma):
    """The best log-likelihood at one location, and its shape."""
    t, c = failed - gamma, np.maximum(running - gamma, 0)

    def at(beta):
        scale = (np.power(t, beta).sum() + np.power(c, beta).sum()) / len(t)
        return len(t) * (math.log(beta) - math.log(scale) - 1) + (beta - 1) * np.log(t).sum()

    low, high = 0.05, 60.0
    for _ in range(200):  # the likelihood has a single peak
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (a, high) if at(a) < at(b) else (low, b)
    return at(low), low


def lifetimes_of(frames):
    """Failure lifetimes and the ages of engines without one."""
    both = pd.concat([f[["id", "cycle", "max_cycle"]] for f in frames])
    fails = both[both.cycle == both.max_cycle]
    running = both[both.id.notna() & ~both.id.isin(fails.id)].groupby("id").cycle.max()
    return fails.cycle[fails.cycle > 0].to_numpy(float), running[running > 0].to_numpy(float)


def test_running_engines_count_as_survivors(spark, sf001, history, stream):
    failed, running = lifetimes_of([history, stream])
    row = engines.censored_refit(spark, sf001).first()
    assert (row.n_failures, row.n_running) == (len(failed), len(running))
    best, beta = censored_loglik(failed, running, 0.0)
    assert row.loglik_2p == pytest.approx(best, rel=1e-7)
    assert row.beta_2p == pytest.approx(beta, rel=1e-5)
    fits = [censored_loglik(failed, running, g) for g in np.linspace(0, failed.min() - 1e-4, 1500)]
    grid = [loglik for loglik, shape in fits if shape >= 1]  # below 1 the likelihood has no bound
    assert row.loglik_3p >= max(grid) - 1e-6 * abs(max(grid))
    z = np.maximum(np.concatenate([failed, running]) - row.gamma_3p, 0) / row.alpha_3p
    there = len(failed) * math.log(row.beta_3p / row.alpha_3p) + (row.beta_3p - 1) * np.log(z[: len(failed)]).sum() - np.power(z, row.beta_3p).sum()
    assert row.loglik_3p == pytest.approx(there, rel=1e-7)


def test_without_running_engines_the_fit_is_the_usual_one(spark):
    rng = np.random.default_rng(3)
    life = spark.createDataFrame([(float(x),) for x in rng.weibull(3, 80) * 90 + 60], "t double")
    counts = censored_counts(life.select("t", F.lit(1).alias("n"), F.lit(True).alias("failed")))
    for one, other in zip(fit_weibull_models(None, counts=counts), fit_weibull_models(None, counts=lifetime_counts(life, "t")), strict=True):
        assert one == other


def test_log_rank_test(spark, sf001, history, stream):
    at = {"history": lifetimes_of([history]), "stream": lifetimes_of([stream])}
    expected, variance = {f: 0.0 for f in at}, 0.0
    for t in np.unique(np.concatenate([at[f][0] for f in at])):
        d = sum((at[f][0] == t).sum() for f in at)
        n = {f: sum((x >= t).sum() for x in at[f]) for f in at}
        total = sum(n.values())
        for f in at:
            expected[f] += d * n[f] / total
        variance += d * n["history"] * n["stream"] * (total - d) / (total**2 * (total - 1)) if total > 1 else 0
    rows = {r.fleet: r for r in engines.fleet_wear_comparison(spark, sf001).collect()}
    chi = (len(at["history"][0]) - expected["history"]) ** 2 / variance
    for f, r in rows.items():
        assert (r.failures, r.running) == tuple(map(len, at[f]))
        assert r.expected_failures == pytest.approx(expected[f], rel=1e-9)
        assert r.chi_square == pytest.approx(chi, rel=1e-9)
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi / 2)), rel=1e-9)


def test_log_rank_test_of_nothing(spark):
    none = spark.createDataFrame([], "id bigint, cycle int, failures bigint")
    test = fleet.log_rank_test(fleet.fleet_lifetimes(none, none))
    assert test["chi_square"] is None and test["failures"] == {"history": 0, "stream": 0}


def test_gap_report(spark, sf001, stream):
    rows = {r.id: r for r in engines.telemetry_gap_report(spark, sf001).collect()}
    seen = stream[stream.id.notna() & (stream.cycle >= 1)]
    assert set(rows) == set(seen.id)
    for i, g in seen.groupby("id"):
        last, cycles = int(g.cycle.max()), g.cycle.nunique()
        time = g.msg_time[g.cycle == last].min()
        quiet = time < stream.msg_time.max() - dt.timedelta(days=1)
        state = "failed" if (g.cycle == g.max_cycle).any() else "silent" if quiet else "reporting"
        r = rows[i]
        assert (r.readings, r.last_cycle, r.missing_cycles, r.repeats, r.state) == (len(g), last, last - cycles, len(g) - cycles, state)
        assert pd.Timestamp(r.last_time) == time


def test_an_engine_with_recent_news_still_reports(spark):
    rows = [(1, 5, 0, "2026-03-01 00:00:00"), (1, 5, 0, "2026-03-09 00:00:00"), (2, 3, 0, "2026-03-08 12:00:00"), (None, None, 0, "2026-03-09 06:00:00")]
    ledger = spark.createDataFrame(rows, "id bigint, cycle int, failures int, at string").groupBy("id", "cycle").agg(
        F.count("*").alias("readings"), F.sum("failures").alias("failures"), F.min(F.to_timestamp("at")).alias("first_time"), F.max(F.to_timestamp("at")).alias("last_time")
    )
    assert {r.id: (r.state, r.repeats) for r in fleet.silent_engines(ledger).collect()} == {1: ("silent", 1), 2: ("reporting", 0)}


def test_hazard_of_each_regime(spark, sf001):
    counts = regimes.cycles_at_risk(engines.all_readings(spark, sf001)).toPandas()
    for r in engines.fleet_survival_by_regime(spark, sf001).collect():
        c = counts[counts.regime == r.regime]
        assert (r.cycles, r.failures) == (c.n.sum(), c.d.sum())
        if r.fit_status != "ok":
            assert r.alpha is None and r.loglik is None
            continue
        k, d = c.cycle.to_numpy(float), c.d.to_numpy(float)

        def loglik(beta, k=k, d=d, n=c.n.to_numpy(float)):
            risk = (n * (np.power(k, beta) - np.power(k - 1, beta))).sum()
            return d.sum() * (math.log(beta) - math.log(risk / d.sum()) - 1) + (beta - 1) * (d * np.log(k)).sum()

        assert r.loglik == pytest.approx(loglik(r.beta), rel=1e-9)
        assert r.loglik >= max(map(loglik, np.geomspace(0.05, 20, 4000))) - 1e-9


def test_a_regime_without_a_best_shape_has_no_fit(spark):
    # All failures at the last cycle anyone reached: the steeper, the better.
    rows = [(1, k, 0.0, 0.0, 100.0, 9) for k in range(1, 10)] + [(2, 1, 12.0, 0.3, 100.0, None), (3, 1, float("nan"), 0.3, 100.0, 1)]
    found = regimes.fit_regimes(spark.createDataFrame(rows, "id bigint, cycle int, setting1 float, setting2 float, setting3 float, max_cycle int"))
    assert [(r, n, d) for r, n, d, *_ in found if n] == [(0, 1, 1), (1, 9, 1), (2, 1, 0)]
    assert all(alpha is None for *_, alpha, _, _ in found)


def test_sensor_drift(spark, sf001, history):
    found = sensors.sensor_drift(read_history(spark, sf001)).toPandas().set_index(["id", "sensor"])
    place = read_history(spark, sf001).select("id", "cycle", regimes.regime().alias("regime"), *SENSOR_COLUMNS).where("regime > 0 AND id IS NOT NULL AND cycle IS NOT NULL").toPandas()
    assert len(found) == place.id.nunique() * 21
    for i in sorted(place.id.unique())[:6]:
        for s in ("s1", "s7", "s16"):
            g = place.loc[(place.id == i) & np.isfinite(place[s].astype(float)), ["regime", "cycle", s]].astype(float)
            x, y = (g[c] - g.groupby("regime")[c].transform("mean") for c in ("cycle", s))
            r = found.loc[(i, s)]
            assert r.readings == len(g)
            assert r.slope == pytest.approx((x * y).sum() / (x * x).sum(), rel=1e-6, abs=1e-12)
            if not math.isnan(r.r):
                assert r.r == pytest.approx((x * y).sum() / math.sqrt((x * x).sum() * (y * y).sum()), rel=1e-5, abs=1e-9)


def test_sensors_tell_more_than_age(spark, sf001, history):
    out = engines.sensor_remaining_life(spark, sf001).toPandas()
    assert len(out) == read_messages(spark, sf001).count() and out.seq.is_unique
    assert (out.rul_sensor.isna() == out.cycle.isna()).all()
    assert np.isfinite(out.rul_sensor.dropna()).all() and (out.rul_sensor.dropna() >= 0).all()
    known = out[(out.cycle > 0) & (out.cycle <= out.max_cycle)]
    left = known.max_cycle - known.cycle
    usual = history.cycle[history.cycle == history.max_cycle].mean()
    assert (known.rul_sensor - left).abs().mean() <= 0.8 * ((usual - known.cycle).clip(lower=0) - left).abs().mean()


def test_estimates_without_a_history_or_sensors(spark, sf0001):
    history = read_history(spark, sf0001)
    model = sensors.learn_remaining_life(history.where("false"))
    readings = history.limit(5).select("id", "cycle", *(F.lit(None).cast("float").alias(c) for c in history.columns[2:-1]))
    assert {r.rul_sensor for r in sensors.estimate_remaining_life(readings, model).collect()} == {0.0}
    learnt = sensors.estimate_remaining_life(readings, sensors.learn_remaining_life(history))
    assert learnt.where("rul_sensor IS NULL OR isnan(rul_sensor)").isEmpty()


def test_remaining_life_weights_equal_a_ridge_regression(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(5, 2, 200), rng.normal(0, 30, 200), np.ones(200)])
    left = 3 * x[:, 0] - x[:, 1] + rng.normal(0, 9, 200)
    table = np.column_stack([np.ones(200), x, left])
    start, weights = sensors.fit_ridge(table.T @ table)
    rows = spark.createDataFrame([(Vectors.dense(r[:-1]), float(r[-1])) for r in table[:, 1:]], ["x", "left"])
    fitted = LinearRegression(featuresCol="x", labelCol="left", solver="normal", regParam=sensors.RIDGE).fit(rows)
    assert [start, *weights] == pytest.approx([fitted.intercept, *fitted.coefficients], abs=1e-8)


def test_threshold_backtest(spark, sf001, stream):
    rows = engines.alert_threshold_backtest(spark, sf001).collect()
    assert [r.threshold for r in rows] == [0.5, 0.6, 0.7, 0.8, 0.9]
    seen = stream[stream.id.notna() & stream.cycle.notna()]
    for r in rows:
        z = np.maximum(seen.cycle - r.gamma_3p, 0) / r.alpha_3p
        high = seen[-np.expm1(-np.power(z, r.beta_3p)) > r.threshold].groupby("id").cycle.min()
        failed = seen[seen.cycle == seen.max_cycle].groupby("id").cycle.min()
        leads = (failed - high).dropna()
        leads = leads[leads > 0]
        assert (r.failed_engines, r.warned, r.missed) == (len(failed), len(leads), len(failed) - len(leads))
        assert r.running_alerted == len(set(high.index) - set(failed.index))
        assert r.mean_lead == (pytest.approx(leads.mean()) if len(leads) else None)


def test_daily_failures(spark, sf001, stream):
    ledger = summarize_messages(read_messages(spark, sf001))
    rows = {r.day: r for r in fleet.daily_failures(ledger, MODEL).collect()}
    seen = stream[stream.id.notna() & (stream.cycle >= 1)].assign(failed=lambda s: s.cycle == s.max_cycle)
    seen = seen.groupby(["id", "cycle"]).agg(time=("msg_time", "min"), failed=("failed", "any")).reset_index()
    zone = spark.conf.get("spark.sql.session.timeZone")
    seen["day"] = seen.time.dt.tz_localize(zone).dt.tz_convert("UTC").dt.date
    hazard = lambda t: np.power(np.maximum(t - 150.0, 0) / 80.0, 1.5)
    seen["risk"] = hazard(seen.cycle.astype(float)) - hazard(seen.cycle - 1.0)
    assert set(rows) == set(seen.day)
    for day, g in seen.groupby("day"):
        r = rows[day]
        assert (r.readings, r.engines, r.failures) == (len(g), g.id.nunique(), g.failed.sum())
        assert r.expected_failures == pytest.approx(g.risk.sum(), abs=1e-9)


def test_poisson_tail():
    for mean in (0.2, 3.0, 40.0):
        terms = [math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(400)]
        for k in (0, 1, 2, 5, 39, 41, 90):
            assert fleet.poisson_tail(k, mean) == pytest.approx(sum(terms[k:]), rel=1e-9, abs=1e-300)
    assert fleet.poisson_tail(1, 0.0) == 0.0


def test_spares_cover_failures(spark):
    ages = spark.createDataFrame([(150 + i % 70,) for i in range(60)], "age int")
    for horizon, n, mean, spares in fleet.failure_forecast(ages, MODEL, [5, 25, 100]):
        hazard = lambda t: (max(t - 150.0, 0) / 80.0) ** 1.5
        exact = np.ones(1)
        for i in range(60):
            q = 1 - math.exp(hazard(150 + i % 70) - hazard(150 + i % 70 + horizon))
            exact = np.convolve(exact, [1 - q, q])
        assert n == 60 and mean == pytest.approx((exact * np.arange(61)).sum())
        assert abs(spares - int(np.argmax(exact.cumsum() >= 0.95))) <= 1


def test_partitions_change_no_alert(spark, sf001, tmp_path):
    # Offsets repeat between the partitions of this topic.
    topic, messages = str(tmp_path / "topic"), read_messages(spark, sf001)
    part = (F.col("msg_offset") % 3).cast("int")
    messages.withColumn("msg_partition", part).withColumn("msg_offset", F.floor(F.col("msg_offset") / (part + 1))).write.parquet(topic)
    found = {r.id: r for r in engines.partitioned_topic_alerts(spark, sf001, topic).collect()}
    final = streams.stream_refit(spark, sf001).first()
    model = FleetModel(None, None, final.alpha_3p, final.beta_3p, final.gamma_3p)
    original = decode_telemetry(messages).select("seq", "id", "cycle").join(messages.select(F.col("msg_offset").alias("seq"), "msg_partition", "msg_time"), "seq")
    firsts = alerts.select_alerts(original, model, order=("msg_time", "seq")).toPandas()
    assert set(found) == set(firsts.id) and found
    for r in firsts.itertuples():
        assert found[r.id].cycle == r.cycle and found[r.id].partition == r.seq % 3 and found[r.id].offset == r.seq // (r.seq % 3 + 1)
        assert found[r.id].alpha_3p == pytest.approx(model.alpha_3p, rel=1e-9)
    last, high = 0, set()
    for r in sorted(firsts.itertuples(), key=lambda r: (r.msg_time, r.seq % 3, r.seq // (r.seq % 3 + 1))):
        if r.id > last:
            last = r.id
            high.add(r.id)
    assert {i for i, r in found.items() if r.high_water} == high
