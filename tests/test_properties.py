import json
import math
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlife.functions.weibull import SHIFTED_EXPONENTIAL, cdf_2p, cdf_3p
from fleetlife.operators.fitting import fit_weibull_models
from fleetlife.schema import MESSAGE_SCHEMA
from fleetlife.session import new_run_dir
from fleetlife.sources.tables import read_history
from fleetlife.streaming.monitor import TelemetryMonitor

params = st.tuples(
    st.floats(0.5, 500.0), st.floats(0.2, 20.0), st.floats(0.0, 300.0)
)


@settings(max_examples=15, deadline=None)
@given(p=params, cycles=st.lists(st.integers(-5, 2000), min_size=2, max_size=40))
def test_cdf_laws(spark, p, cycles):
    alpha, beta, gamma = p
    df = spark.createDataFrame([(c,) for c in sorted(cycles)], "cycle int")
    rows = df.select(
        "cycle",
        cdf_2p(F.col("cycle"), alpha, beta).alias("p2"),
        cdf_3p(F.col("cycle"), alpha, beta, gamma).alias("p3"),
        cdf_3p(F.col("cycle"), alpha, beta, gamma, SHIFTED_EXPONENTIAL).alias("ps"),
    ).collect()
    for r in rows:
        assert 0.0 <= r.p2 <= 1.0 and 0.0 <= r.p3 <= 1.0 and r.ps <= 1.0
        assert not any(math.isnan(v) for v in (r.p2, r.p3, r.ps))
    for a, b in zip(rows, rows[1:]):
        assert a.p2 <= b.p2 and a.p3 <= b.p3 and a.ps <= b.ps


def test_fits_do_not_depend_on_partitioning(spark, sf001):
    life = spark.read.parquet(f"{sf001}/lifetime_samples.parquet")
    one = fit_weibull_models(life.repartition(1))
    many = fit_weibull_models(life.repartition(13))
    for a, b in zip(one, many):
        for attr in ("alpha", "beta", "gamma", "loglik"):
            assert getattr(a, attr) == pytest.approx(getattr(b, attr), rel=1e-9)


def test_retried_batch_counts_once_and_resent_failure_twice(spark, sf0001):
    """Messages made up for the test: one engine fails, and the failure is sent twice."""
    now = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def message(seq, cycle):
        body = json.dumps({"id": 9.0, "cycle": float(cycle), "MaxCycle": 3.0}).encode()
        return (seq, "engine-telemetry", 0, None, bytearray(body), now)

    batch = spark.createDataFrame([message(1, 1), message(2, 3), message(3, 3)], MESSAGE_SCHEMA)
    mon = TelemetryMonitor(spark, new_run_dir(spark, "test_retry"), read_history(spark, sf0001))
    mon.prepare_history()
    mon.process_batch(batch, 0)
    mon.process_batch(batch, 0)
    assert mon.readings().count() == 3
    assert mon.failures().count() == 2
    assert mon.models().where("batch_id = 0").count() == 1
