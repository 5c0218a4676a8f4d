"""Fits and alert counts on telemetry derived from the shared events table.

Each user is treated as an engine and each of its events as a cycle; the
expected figures were computed independently of this library.
"""

import pytest

from fleetlife.functions.weibull import SHIFTED_EXPONENTIAL, WEIBULL
from fleetlife.operators.alerts import alert_counts
from fleetlife.operators.failures import failure_lifetimes
from fleetlife.operators.fitting import fit_weibull_models
from fleetlife.operators.scoring import FleetModel

DERIVE_SQL = """
SELECT CAST(user_id + 1 AS INT) AS id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS INT) AS cycle,
       CAST(count(*) OVER (PARTITION BY user_id) AS INT) AS max_cycle,
       event_id AS seq,
       user_id % 3 = 0 AS is_live
FROM events
"""

# sf -> (readings, units, 2P alpha, 2P beta, 3P alpha, 3P beta, 3P gamma)
FITS = {
    "sf0.001": (1000, 15, 70.567400, 7.638415, 24.065, 2.591, 45.250),
    "sf0.01": (10000, 150, 70.425651, 8.487126, 22.246, 2.537, 46.937),
    "sf0.1": (100000, 1500, 70.328112, 8.469464, 25.630, 3.035, 43.757),
}

# sf -> formula -> (warning rows, per-unit alerts, high-water alerts) on live rows
ALERTS = {
    "sf0.001": {WEIBULL: (2, 1, 1), SHIFTED_EXPONENTIAL: (47, 5, 1)},
    "sf0.01": {WEIBULL: (107, 17, 3), SHIFTED_EXPONENTIAL: (531, 41, 3)},
    "sf0.1": {WEIBULL: (934, 141, 6), SHIFTED_EXPONENTIAL: (7067, 479, 6)},
}


@pytest.mark.parametrize("sf", sorted(FITS))
def test_fits_and_alerts_on_events_telemetry(spark, data_root, sf):
    spark.read.parquet(f"{data_root}/{sf}/events.parquet").createOrReplaceTempView("events")
    tele = spark.sql(DERIVE_SQL).persist()
    readings, units, a2, b2, a3, b3, g3 = FITS[sf]
    assert tele.count() == readings
    assert tele.select("id").distinct().count() == units
    fit2, fit3 = fit_weibull_models(failure_lifetimes(tele))
    assert fit2.alpha == pytest.approx(a2, rel=1e-6)
    assert fit2.beta == pytest.approx(b2, rel=1e-6)
    for got, want in ((fit3.alpha, a3), (fit3.beta, b3), (fit3.gamma, g3)):
        assert got == pytest.approx(want, rel=1e-2)
    live = tele.where("is_live").select("seq", "id", "cycle")
    model = FleetModel(None, None, fit3.alpha, fit3.beta, fit3.gamma)
    for formula, want in ALERTS[sf].items():
        c = alert_counts(live, model, formula=formula)
        assert (c["warning_rows"], c["per_unit_alerts"], c["high_water_alerts"]) == want
    tele.unpersist()


def test_history_alone_avoids_the_unbounded_edge(spark, data_root):
    """Ten history units: the interior maximum, not the shape-below-1 edge."""
    spark.read.parquet(f"{data_root}/sf0.001/events.parquet").createOrReplaceTempView("events")
    history = spark.sql(DERIVE_SQL).where("NOT is_live")
    _, fit3 = fit_weibull_models(failure_lifetimes(history))
    assert fit3.beta >= 1
    for got, want in ((fit3.alpha, 26.817), (fit3.beta, 2.504), (fit3.gamma, 43.496)):
        assert got == pytest.approx(want, rel=1e-2)
