"""Alert selection and alert text.

Two policies decide which readings raise an alert:

* ``per_unit``: each engine alerts once, at its first reading (in arrival
  order ``seq``) whose 3P failure probability exceeds the threshold.
* ``high_water``: readings are walked in arrival order with ``last = 0``; a
  reading alerts when its probability exceeds the threshold and its id is
  greater than ``last``, which then becomes that id.  Once an engine
  alerts, no engine with a smaller or equal id can.  Kept for
  compatibility with alert logs produced that way.

Every high-water alert is its engine's first crossing, and a first
crossing alerts exactly when its id exceeds every earlier first crossing's
id.  So both policies start from the first crossings (one row per engine,
found with a partially aggregated ``min_by``), and ``high_water`` adds a
distributed running maximum over them.

Both probability forms rise with the cycle, so ``p > threshold`` holds
exactly above one cycle value; readings below it are pruned before any
scoring (the filter reaches the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.weibull import WEIBULL, cdf_3p, threshold_cycle
from fleetlife.operators.failures import is_failure
from fleetlife.operators.scans import exclusive_scan
from fleetlife.operators.scoring import DEFAULT_THRESHOLD, FleetModel

PER_UNIT = "per_unit"
HIGH_WATER = "high_water"
POLICIES = (PER_UNIT, HIGH_WATER)

# Arrival order of the readings.  Offsets order a topic with one partition; with
# several, each counts its own, and the message time decides between them.
BY_OFFSET = ("seq",)
BY_TIME = ("msg_time", "msg_partition", "seq")

# Alert text as operators have always received it: the engine id and the
# failure probability in percent, unrounded.
ALERT_PREFIX = "Motore id: "
ALERT_MIDDLE = " da controllare, probabilita di rottura al: "
ALERT_SUFFIX = "%"

def crossing_readings(
    readings: DataFrame,
    model: FleetModel,
    threshold: float = DEFAULT_THRESHOLD,
    formula: str = WEIBULL,
    order: tuple[str, ...] = BY_OFFSET,
) -> DataFrame:
    """Readings (seq, id, cycle, p_failure_3p) whose probability exceeds the threshold.

    Columns of ``order`` are kept too.
    """
    p = cdf_3p(F.col("cycle"), model.alpha_3p, model.beta_3p, model.gamma_3p, formula)
    c = threshold_cycle(model.alpha_3p, model.beta_3p, model.gamma_3p, threshold, formula)
    base = readings.where(F.col("id").isNotNull() & F.col("cycle").isNotNull())
    if c is None:
        base = base.where(F.lit(False))
    else:
        # A slightly lower bound so rounding can never drop a true crossing;
        # the exact comparison follows.
        base = base.where(F.col("cycle") > F.lit(c - 1e-9 * max(1.0, abs(c))))
    return base.select(*dict.fromkeys(("seq", *order)), "id", "cycle", p.alias("p_failure_3p")).where(
        F.col("p_failure_3p") > F.lit(threshold)
    )


def first_crossings(crossings: DataFrame, order: tuple[str, ...] = BY_OFFSET) -> DataFrame:
    """Per engine, the crossing that arrived first (partial aggregation)."""
    kept = [c for c in crossings.columns if c != "id"]
    first = F.min_by(F.struct(*kept), F.struct(*order))
    return crossings.groupBy("id").agg(first.alias("f")).select("id", "f.*")


def high_water_filter(firsts: DataFrame, last: int | None = 0, order: tuple[str, ...] = BY_OFFSET) -> DataFrame:
    """Keep first crossings whose id exceeds every earlier one's (and ``last``)."""
    scanned = exclusive_scan(firsts, order, "id", how="max", out="_before", initial=last)
    return scanned.where(
        F.col("_before").isNull() | (F.col("id") > F.col("_before"))
    ).drop("_before")


def select_alerts(
    readings: DataFrame,
    model: FleetModel,
    threshold: float = DEFAULT_THRESHOLD,
    policy: str = PER_UNIT,
    formula: str = WEIBULL,
    last: int = 0,
    order: tuple[str, ...] = BY_OFFSET,
) -> DataFrame:
    """Alert rows: seq, id, cycle, p_failure_3p and the 3P parameters used.

    ``readings`` needs seq, id, cycle and the columns of ``order``, which
    are returned too.  ``last`` seeds the high-water rule (the last id alerted
    before these readings).
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, got {policy!r}")
    firsts = first_crossings(crossing_readings(readings, model, threshold, formula, order), order)
    if policy == HIGH_WATER:
        firsts = high_water_filter(firsts, last, order)
    return firsts.select(
        *dict.fromkeys(("seq", *order)),
        "id",
        "cycle",
        "p_failure_3p",
        *model.columns()[2:],
    )


def backtest_thresholds(readings: DataFrame, model: FleetModel, thresholds: list[float]) -> DataFrame:
    """How alerts at each threshold would have foreseen the failures in ``readings``.

    One row for each threshold: engines that failed, those ``warned`` by an earlier
    reading above it and those ``missed``, the mean number of cycles between first
    warning and failure, and the running engines that would have alerted.
    """
    p = cdf_3p(F.col("cycle"), *model.columns()[2:])
    first = [F.min(F.when(p > t, F.col("cycle"))).alias(f"first_{i}") for i, t in enumerate(thresholds)]
    engines = readings.where("id IS NOT NULL AND cycle IS NOT NULL").groupBy("id").agg(F.min(F.when(is_failure(), F.col("cycle"))).alias("failed"), *first)
    # The first crossing of an engine is a warning if it comes before its failure.
    failed, sums = F.col("failed"), [F.count("failed").alias("failed")]
    for i in range(len(thresholds)):
        at = F.col(f"first_{i}")
        sums += [F.count_if(at < failed).alias(f"warned_{i}"), F.avg(F.when(at < failed, failed - at)).alias(f"lead_{i}"), F.count_if(failed.isNull() & at.isNotNull()).alias(f"running_{i}")]
    rows = [F.struct(F.lit(t).alias("threshold"), F.col(f"warned_{i}").alias("warned"), F.col(f"lead_{i}").alias("mean_lead"), F.col(f"running_{i}").alias("running_alerted")) for i, t in enumerate(thresholds)]
    result = engines.agg(*sums).select(F.col("failed").alias("failed_engines"), F.explode(F.array(*rows)).alias("r"))
    return result.select("r.threshold", "failed_engines", "r.warned", (F.col("failed_engines") - F.col("r.warned")).alias("missed"), "r.mean_lead", "r.running_alerted", *model.columns()[2:])


def alert_message(id_col="id", p_col="p_failure_3p") -> "F.Column":
    """The alert text: engine id and probability x 100 in shortest round-trip form."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    p = F.col(p_col) if isinstance(p_col, str) else p_col
    return F.concat(
        F.lit(ALERT_PREFIX),
        i.cast("string"),
        F.lit(ALERT_MIDDLE),
        (p * F.lit(100.0)).cast("string"),
        F.lit(ALERT_SUFFIX),
    )


def format_alerts(alerts: DataFrame, template: str | None = None) -> DataFrame:
    """id, seq and the alert message of each alert row.

    ``template`` is an optional ``format_string`` pattern taking the engine
    id and the probability in percent (for example
    ``"Engine %d: failure probability %.2f%%"``); the default is the
    standard alert text.
    """
    if template is None:
        message = alert_message()
    else:
        message = F.format_string(template, F.col("id"), F.col("p_failure_3p") * F.lit(100.0))
    return alerts.select("id", "seq", message.alias("message"))


def alert_counts(
    readings: DataFrame,
    model: FleetModel,
    threshold: float = DEFAULT_THRESHOLD,
    formula: str = WEIBULL,
) -> dict:
    """Warning rows, per-unit alerts and high-water alerts under one formula.

    A reading without an engine id counts as a warning but can't raise an alert.
    """
    p = cdf_3p(F.col("cycle"), model.alpha_3p, model.beta_3p, model.gamma_3p, formula)
    warning_rows = readings.where(p > F.lit(threshold)).count()
    crossings = crossing_readings(readings, model, threshold, formula).persist()
    try:
        firsts = first_crossings(crossings).persist()
        per_unit = firsts.count()
        high = high_water_filter(firsts).count() if per_unit else 0
        firsts.unpersist()
    finally:
        crossings.unpersist()
    return {"warning_rows": warning_rows, "per_unit_alerts": per_unit, "high_water_alerts": high}
