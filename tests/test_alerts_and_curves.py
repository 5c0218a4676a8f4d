import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import decode_telemetry
from fleetlife.functions.weibull import SHIFTED_EXPONENTIAL, WEIBULL, cdf_3p
from fleetlife.operators import alerts as A
from fleetlife.operators import curves
from fleetlife.operators.scans import exclusive_scan
from fleetlife.operators.scoring import FleetModel
from fleetlife.plans import lifetimes as L

# Hand-sized alert sequence: (seq, id, probability) and the alerts each
# policy raises.
SEQUENCE = [(1, 1, 0.70), (2, 2, 0.80), (3, 2, 0.85), (4, 1, 0.90), (5, 2, 0.95), (6, 3, None), (7, 3, 0.71)]
PER_UNIT = {2, 4, 7}
HIGH_WATER = {2, 7}


def test_hand_sized_alerts(spark):
    rows = spark.createDataFrame(
        [(s, i, 0, p) for s, i, p in SEQUENCE], "seq bigint, id bigint, cycle int, p_failure_3p double"
    )
    crossings = rows.where(F.col("p_failure_3p") > 0.7)
    firsts = A.first_crossings(crossings)
    assert {r.seq for r in firsts.collect()} == PER_UNIT
    assert {r.seq for r in A.high_water_filter(firsts).collect()} == HIGH_WATER
    # A restart that already alerted engine 2 keeps engines up to 2 silent.
    assert {r.seq for r in A.high_water_filter(firsts, last=2).collect()} == {7}


def brute_force_high_water(rows, threshold=0.7):
    last, out = 0, []
    for seq, i, p in sorted(rows, key=lambda r: r[0]):
        if p is not None and i is not None and p > threshold and i > last:
            out.append(seq)
            last = i
    return out


@pytest.mark.parametrize("formula", [WEIBULL, SHIFTED_EXPONENTIAL])
def test_alert_policies_against_walk(spark, sf001, formula):
    model = FleetModel(None, None, 69.0, 1.3, 150.0)
    msgs = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    readings = decode_telemetry(msgs).select("seq", "id", "cycle")
    scored = readings.select("seq", "id", cdf_3p(F.col("cycle"), 69.0, 1.3, 150.0, formula).alias("p")).collect()
    expect_hw = brute_force_high_water([(r.seq, r.id, r.p) for r in scored])
    got_hw = sorted(r.seq for r in A.select_alerts(readings, model, policy=A.HIGH_WATER, formula=formula).collect())
    assert got_hw == expect_hw
    firsts = {}
    for r in sorted(scored, key=lambda r: r.seq):
        if r.id is not None and r.p is not None and r.p > 0.7 and r.id not in firsts:
            firsts[r.id] = r.seq
    got_pu = {r.id: r.seq for r in A.select_alerts(readings, model, policy=A.PER_UNIT, formula=formula).collect()}
    assert got_pu == firsts
    counts = A.alert_counts(readings, model, formula=formula)
    assert counts["warning_rows"] == sum(1 for r in scored if r.id is not None and r.p is not None and r.p > 0.7)
    assert counts["high_water_alerts"] <= counts["per_unit_alerts"] <= counts["warning_rows"]


def test_alert_message_text(spark):
    df = spark.createDataFrame([(7, 0.85), (12, 0.8500000000000001)], "id bigint, p_failure_3p double")
    msgs = [r[0] for r in df.select(A.alert_message()).collect()]
    assert msgs == [
        "Motore id: 7 da controllare, probabilita di rottura al: 85.0%",
        "Motore id: 12 da controllare, probabilita di rottura al: " + repr(0.8500000000000001 * 100) + "%",
    ]


def test_exclusive_scan_matches_cumsum(spark):
    rng = np.random.default_rng(3)
    keys = rng.permutation(5000)
    vals = rng.integers(0, 100, size=5000)
    df = spark.createDataFrame(pd.DataFrame({"k": keys.astype("int64"), "v": vals.astype("int64")}))
    got = exclusive_scan(df, "k", "v", how="sum", out="b", buckets=16, initial=0).toPandas().sort_values("k")
    exp = pd.DataFrame({"k": keys, "v": vals}).sort_values("k")
    exp["b"] = exp["v"].cumsum() - exp["v"]
    assert list(got["b"]) == list(exp["b"])
    gotm = exclusive_scan(df, "k", "v", how="max", out="m", buckets=16, initial=0).toPandas().sort_values("k")
    exp["m"] = exp["v"].cummax().shift(1).fillna(0).clip(lower=0)
    assert list(gotm["m"].astype(int)) == list(exp["m"].astype(int))


def test_lifetime_tables_against_pandas(spark, data_root):
    life_df = spark.read.parquet(f"{data_root}/sf0.01/lifetime_samples.parquet")
    t = pd.Series([r[0] for r in life_df.collect()], dtype=float)
    t = t[t.notna() & (t > 0)].sort_values().reset_index(drop=True)
    n = len(t)
    es = curves.empirical_survival(life_df).toPandas().sort_values("rank")
    assert list(es["rank"]) == list(range(1, n + 1))
    assert np.allclose(es["t"].to_numpy(), t.to_numpy())
    assert np.allclose(es["f"].to_numpy(), (np.arange(1, n + 1) - 0.3) / (n + 0.4))
    hist = curves.lifetime_histogram(life_df, 10).toPandas().sort_values("bin")
    counts, edges = np.histogram(t, bins=10, range=(t.min(), t.max()))
    assert list(hist["count"]) == list(counts)
    w = (t.max() - t.min()) / 10
    assert (hist["density"] * w).sum() == pytest.approx(1.0)
    sp = curves.survival_points(life_df, 200.0, 5.0).toPandas().sort_values("t")
    assert sp["at_or_below"].iloc[-1] == n
    assert list(sp["failures"]) == list(t.value_counts().sort_index())


def test_bathtub_check_values(spark, sf001):
    df = L.hazard_bathtub_components(spark, sf001).toPandas()
    p = L.BATHTUB_CHECK
    for _, r in df.head(20).iterrows():
        t = r["t"]
        hw = (p["beta_w"] / p["alpha_w"]) * (t / p["alpha_w"]) ** (p["beta_w"] - 1)
        u = (math.log(t) - p["mu"]) / p["sigma"]
        phi = math.exp(-u * u / 2) / math.sqrt(2 * math.pi)
        q = 0.5 * math.erfc(u / math.sqrt(2))
        hl = phi / (t * p["sigma"] * q)
        assert r["hazard_weibull"] == pytest.approx(hw, rel=1e-12)
        assert r["hazard_lognormal"] == pytest.approx(hl, rel=1e-9)
        assert r["hazard_combined"] == pytest.approx(hw + p["rate"] + hl, rel=1e-9)


def test_hot_lifetime_ranks_are_chunked(spark, monkeypatch):
    # One value repeated far more often than a rank chunk holds.
    monkeypatch.setattr(curves, "RANK_CHUNK", 7)
    vals = [5.0] * 40 + [3.0] * 3 + [9.0, None, -1.0, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "lifetime double")
    rows = curves.empirical_survival(df).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 45))
    assert [r.t for r in rows] == [3.0] * 3 + [5.0] * 40 + [9.0]
    assert rows[0].f == pytest.approx(0.7 / 44.4)


def test_alert_template(spark):
    df = spark.createDataFrame([(7, 3, 0.854)], "id bigint, seq bigint, p_failure_3p double")
    row = A.format_alerts(df, "Engine %d: failure probability %.2f%%").first()
    assert row.message == "Engine 7: failure probability 85.40%"


def test_hazard_analysis_uses_the_compatibility_mapping(spark, sf001):
    life = spark.read.parquet(f"{sf001}/lifetime_samples.parquet")
    rows = L.hazard_analysis(life).collect()
    values = [r[0] for r in life.collect() if r[0] is not None and r[0] > 0]
    assert sum(r.n for r in rows) == len(values)
    for r in rows[:25]:
        a, b, t = r.alpha, r.beta, r.t
        hw = (b / a) * (t / a) ** (b - 1)
        u = (math.log(t) - a) / b
        phi = math.exp(-u * u / 2) / math.sqrt(2 * math.pi)
        hl = phi / (t * b * 0.5 * math.erfc(u / math.sqrt(2)))
        assert r.hazard_weibull == pytest.approx(hw, rel=1e-12)
        assert r.hazard_exponential == a
        assert r.hazard_lognormal == pytest.approx(hl, rel=1e-6, abs=1e-300)
        assert r.hazard_combined == pytest.approx(hw + a + hl, rel=1e-12)
