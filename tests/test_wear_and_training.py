"""The next training history, wear onsets and remaining-life errors, against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import decode_telemetry
from fleetlife.functions.weibull import mean_remaining_life
from fleetlife.operators import scoring, wear_onset
from fleetlife.operators.regimes import regime
from fleetlife.operators.training_history import latest_by_cycle, next_history
from fleetlife.plans import engines
from fleetlife.schema import SENSOR_COLUMNS, TELEMETRY_COLUMNS
from fleetlife.sources.outputs import latest_refresh
from fleetlife.sources.tables import read_history, read_messages


def as_keys(frame: pd.DataFrame) -> list[tuple]:
    """Sorted rows as text, in which NaN equals NaN and -0.0 equals 0.0."""
    return sorted((frame[TELEMETRY_COLUMNS].astype(float) + 0.0).astype(str).itertuples(index=False, name=None))


def test_next_training_history(spark, sf0001, tmp_path):
    history, stream = read_history(spark, sf0001), decode_telemetry(read_messages(spark, sf0001))
    found = engines.next_training_history(spark, sf0001, str(tmp_path / "out"))
    rows = found.toPandas()
    old = history.distinct().toPandas()
    assert as_keys(rows[rows.source == "history"]) == as_keys(old)
    s = stream.where("id IS NOT NULL AND cycle IS NOT NULL").toPandas().sort_values("seq").groupby(["id", "cycle"]).tail(1)
    failed = set(s.id[s.cycle == s.max_cycle]) - set(old.id.dropna())
    assert failed and as_keys(rows[rows.source == "stream"]) == as_keys(s[s.id.isin(failed)])
    again = next_history(found.select(TELEMETRY_COLUMNS), latest_by_cycle(stream)).toPandas()
    assert set(again.source) == {"history"} and as_keys(again) == as_keys(rows)
    engines.next_training_history(spark, sf0001, str(tmp_path / "out"))
    assert latest_refresh(spark, str(tmp_path / "out"))[0] == 1


def onsets_by_hand(readings: pd.DataFrame, middle: dict, spread: dict) -> dict:
    """Plain loops over each engine's readings in the order of cycles."""
    found = {}
    for i, g in readings.sort_values(["cycle", "seq"]).drop_duplicates(["id", "cycle"]).groupby("id"):
        best = None
        for k, c in enumerate(SENSOR_COLUMNS):
            run, side = 0, None
            for cycle, r, x in zip(g.cycle, g.regime, g[c].astype(float), strict=True):
                m, d = middle.get((r, c)), spread.get((r, c))
                if not math.isfinite(x) or not d:
                    continue
                now = "high" if x - m > 5 * d else "low" if m - x > 5 * d else None
                run = run + 1 if now and now == side else 1 if now else 0
                side = now
                if run == 5:
                    if best is None or (cycle, k) < best[:2]:
                        best = (cycle, k, side)
                    break
        if best:
            found[i] = (best[0], SENSOR_COLUMNS[best[1]], best[2])
    return found


def test_wear_onset(spark, sf0001, sf001, tmp_path, monkeypatch):
    young = read_history(spark, sf0001).where("cycle BETWEEN 1 AND 50").select(regime().alias("regime"), *SENSOR_COLUMNS).where("regime > 0").toPandas()
    middle, spread = {}, {}
    for r, g in young.groupby("regime"):
        for c in SENSOR_COLUMNS:
            x = g[c].astype(float)
            x = x[np.isfinite(x)]
            if len(x):
                middle[r, c] = np.median(x)
                spread[r, c] = np.median(np.abs(x - middle[r, c]))
    stream = decode_telemetry(read_messages(spark, sf0001)).where("id IS NOT NULL AND cycle >= 1").withColumn("regime", regime()).where("regime > 0").toPandas()
    expected = onsets_by_hand(stream, middle, spread)
    store = str(tmp_path / "watch")
    for block in (65_536, 7):  # in one piece and in many; the second run finds no new messages
        monkeypatch.setattr(wear_onset, "BLOCK", block)
        found = engines.sensor_wear_onset(spark, sf0001, store).collect()
        assert expected and {r.id: (r.cycle, r.sensor, r.side) for r in found} == expected
        assert len(found) == len(expected)


def test_runs_pass_over_missing_values_and_end_at_the_other_side(spark):
    high, low, both = 1, 1 << wear_onset.LOW, 1 | 1 << wear_onset.LOW
    runs = {1: [high] * 4 + [None] + [high], 2: [high] * 4 + [low] * 5, 3: [high] * 4 + [0] + [high] * 4, 4: [None]}
    rows = [(i, k, k, v or 0, 0 if v is None else both) for i, values in runs.items() for k, v in enumerate(values, start=1)]
    rows.append((3, 5, 99, high, both))  # sent again with another value: the first counts
    found = wear_onset.wear_onsets(spark.createDataFrame(rows, "id bigint, cycle int, seq bigint, outside bigint, judged bigint"))
    assert {tuple(r) for r in found.collect()} == {(1, 6, "s1", "high"), (2, 9, "s1", "low")}


@pytest.mark.parametrize("alpha, beta, gamma", [(200.0, 4.0, 0.0), (80.0, 1.5, 150.0), (120.0, 1.0, 30.0), (210.0, 30.0, 0.0), (100.0, 0.6, 0.0)])
def test_mean_remaining_life(spark, alpha, beta, gamma):
    for t, found in spark.createDataFrame([(1,), (150,), (160,), (240,), (400,)], "t int").select("t", mean_remaining_life(F.col("t"), alpha, beta, gamma)).collect():
        hazard = lambda x: np.power(np.maximum(x - gamma, 0) / alpha, beta)
        x = t + np.concatenate([[0], np.geomspace(1e-9, 4e5, 400_000)])
        exact = np.trapezoid(np.exp(hazard(float(t)) - hazard(x)), x)
        assert found == pytest.approx(exact, rel=1e-6)


def test_remaining_life_backtest(spark, sf001):
    rows = {r.estimate: r for r in engines.remaining_life_backtest(spark, sf001).collect()}
    ends = decode_telemetry(read_messages(spark, sf001)).where("id IS NOT NULL").groupBy("id").agg(F.max("cycle").alias("c"), F.max("max_cycle").alias("l")).where("c >= 1 AND l > c").toPandas()
    for name in ("mttf_2p", "mttf_3p"):
        r = rows[name]
        e = (math.trunc(r.gamma + r.alpha * math.gamma(1 + 1 / r.beta)) - ends.l).astype(float)
        penalty = np.where(e >= 0, np.exp(e / 10), np.exp(-e / 13)) - 1
        assert r.engines == len(ends)
        assert (r.mean_error, r.mean_abs_error, r.mean_penalty) == pytest.approx((e.mean(), e.abs().mean(), penalty.mean()))
    assert rows["residual_3p"].mean_error > rows["mttf_3p"].mean_error  # survivors have more left


def test_backtest_without_engines_or_model(spark, sf001):
    stream = decode_telemetry(read_messages(spark, sf001))
    nothing = scoring.judge_remaining_life(stream, scoring.FleetModel(None, None, None, None, None))
    assert all(n > 0 and errors == [None] * 3 for n, *errors in nothing.values())
    assert set(scoring.judge_remaining_life(stream.where("false"), scoring.FleetModel(200.0, 4.0, 80.0, 1.5, 150.0)).values()) == {(0, None, None, None)}


def test_empty_tables(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name, rows in (("engine_cycles", read_history(spark, sf0001)), ("sensor_messages", read_messages(spark, sf0001))):
        rows.where("false").write.parquet(f"{folder}/{name}.parquet")
    assert engines.next_training_history(spark, folder).columns == ["source", *TELEMETRY_COLUMNS]
    assert engines.sensor_wear_onset(spark, folder).isEmpty()
    assert {tuple(r)[1:] for r in engines.remaining_life_backtest(spark, folder).collect()} == {(0, *[None] * 6)}
