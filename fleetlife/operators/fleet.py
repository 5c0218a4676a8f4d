"""Engines as a fleet: who failed, who still runs, who went silent, how fleets compare.

The functions take one row for each engine and cycle with ``failures``, the
readings there at which the engine failed.  The rows need not be unique, so a
plain table of readings serves as well as a ledger of a stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.failures import is_failure
from fleetlife.operators.scans import exclusive_scan
from fleetlife.operators.scoring import FleetModel
from fleetlife.functions.weibull import cumulative_hazard

HISTORY, STREAM = "history", "stream"


def cycles_of(readings: DataFrame) -> DataFrame:
    """id, cycle and failures of plain readings."""
    return readings.select("id", "cycle", is_failure().cast("bigint").alias("failures"))


def running_engines(cycles: DataFrame) -> DataFrame:
    """Engines without a failure: their id, highest cycle ``age`` and the ``fleet`` it comes from."""
    fleet = F.col("fleet") if "fleet" in cycles.columns else F.lit(None).cast("string")
    last = F.max(F.struct("cycle", fleet.alias("fleet"))).alias("last")
    engines = cycles.where("id IS NOT NULL").groupBy("id").agg(last, F.sum("failures").alias("failures"))
    return engines.where("failures = 0 AND last.cycle > 0").select("id", F.col("last.cycle").alias("age"), F.col("last.fleet").alias("fleet"))


def fleet_lifetimes(history: DataFrame, streamed: DataFrame) -> DataFrame:
    """Lifetimes of two fleets: ``fleet``, age ``t``, ``n`` of them and whether they ``failed``.

    Repeated failure readings are separate failures.  An engine without one
    counts once, at the highest cycle seen in either fleet.
    """
    cycles = history.select(F.lit(HISTORY).alias("fleet"), "id", "cycle", "failures").unionByName(streamed.select(F.lit(STREAM).alias("fleet"), "id", "cycle", "failures"))
    failed = cycles.where("failures > 0 AND cycle > 0").groupBy("fleet", F.col("cycle").alias("t")).agg(F.sum("failures").alias("n"))
    running = running_engines(cycles).groupBy("fleet", F.col("age").alias("t")).agg(F.count("*").alias("n"))
    return failed.withColumn("failed", F.lit(True)).unionByName(running.withColumn("failed", F.lit(False)))


def log_rank_test(lifetimes: DataFrame) -> dict:
    """Compare the wear of two fleets (see ``fleet_lifetimes``) by the log-rank test.

    At every age with failures, both fleets should fail in proportion to the
    engines that reached it.  Returns failures, running engines and expected
    failures by fleet, and the test's ``chi_square`` and ``p_value`` (None
    without an age at which both outcomes were possible).
    """
    here = {f: F.col("fleet") == f for f in (HISTORY, STREAM)}
    ages = lifetimes.groupBy("t").agg(
        F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("d"),
        *(F.sum(F.when(here[f], F.col("n")).otherwise(0)).alias(f"at_{f}") for f in here),
        *(F.sum(F.when(here[f] & F.col("failed"), F.col("n")).otherwise(0)).alias(f"failed_{f}") for f in here),
    )
    # Engines that reached an age: all but those that ended earlier.  Ages
    # are scanned in buckets, as a fleet can have any number of them.
    younger = exclusive_scan(ages, "t", f"at_{HISTORY}", out=f"before_{HISTORY}")
    younger = exclusive_scan(younger, "t", f"at_{STREAM}", out=f"before_{STREAM}")
    totals = {f: younger.agg(F.sum(f"at_{f}")).first()[0] or 0 for f in here}
    reached = {f: (F.lit(totals[f]) - F.coalesce(f"before_{f}", F.lit(0))).cast("double") for f in here}
    d, n = F.col("d").cast("double"), reached[HISTORY] + reached[STREAM]
    spread = F.when(n > 1, d * reached[HISTORY] / n * (reached[STREAM] / n) * ((n - d) / (n - 1))).otherwise(0.0)
    row = younger.agg(
        F.sum(F.when(F.col("d") > 0, spread)).alias("variance"),
        *(F.sum(d * reached[f] / n).alias(f"expected_{f}") for f in here),
        *(F.sum(f"failed_{f}").alias(f"failed_{f}") for f in here),
    ).first()
    failures = {f: int(row[f"failed_{f}"] or 0) for f in here}
    result = {"failures": failures, "running": {f: totals[f] - failures[f] for f in here}, "expected": {f: float(row[f"expected_{f}"] or 0) for f in here}, "chi_square": None, "p_value": None}
    if row["variance"]:
        result["chi_square"] = (failures[HISTORY] - result["expected"][HISTORY]) ** 2 / row["variance"]
        result["p_value"] = math.erfc(math.sqrt(result["chi_square"] / 2))
    return result


def silent_engines(ledger: DataFrame, silence: str = "1 day") -> DataFrame:
    """What is missing from each engine's telemetry, and whether it failed, fell silent or still reports.

    ``ledger`` has one row for each engine and cycle.  An engine is silent
    if its highest cycle was first sent more than ``silence`` before the latest
    message of all; messages sent again are no sign of life.
    """
    latest = ledger.agg(F.unix_micros(F.max("last_time"))).first()[0]
    last = F.max(F.struct("cycle", F.col("first_time").alias("time"))).alias("last")
    engines = ledger.where("id IS NOT NULL AND cycle >= 1").groupBy("id").agg(F.sum("readings").alias("readings"), F.count("*").alias("cycles"), last, F.sum("failures").alias("failures"))
    quiet = F.col("last.time") < F.timestamp_micros(F.lit(latest).cast("bigint")) - F.expr(f"INTERVAL {silence}")
    return engines.select(
        "id",
        "readings",
        F.col("last.cycle").alias("last_cycle"),
        (F.col("last.cycle") - F.col("cycles")).alias("missing_cycles"),
        (F.col("readings") - F.col("cycles")).alias("repeats"),
        F.col("last.time").alias("last_time"),
        F.when(F.col("failures") > 0, "failed").when(quiet, "silent").otherwise("reporting").alias("state"),
    )


def daily_failures(ledger: DataFrame, model: FleetModel) -> DataFrame:
    """Readings, engines, failures and the failures that the model expects on each UTC day.

    ``ledger`` has one row for each engine and cycle; it belongs to the day it was first sent.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_time") / 86_400_000_000).cast("int"))
    risk = cumulative_hazard(F.col("cycle"), *model.columns()[2:]) - cumulative_hazard(F.col("cycle") - 1, *model.columns()[2:])
    seen = ledger.where("id IS NOT NULL AND cycle >= 1").select(day.alias("day"), "id", (F.col("failures") > 0).cast("bigint").alias("failed"), risk.alias("risk"))
    # Engines first: a day's distinct engines then need no set of ids.
    engines = seen.groupBy("day", "id").agg(F.count("*").alias("readings"), F.sum("failed").alias("failures"), F.sum("risk").alias("expected"))
    return engines.groupBy("day").agg(F.sum("readings").alias("readings"), F.count("*").alias("engines"), F.sum("failures").alias("failures"), F.sum("expected").alias("expected_failures"))


def poisson_tail(k: int, mean: float) -> float:
    """Probability that a Poisson variable is at least ``k``."""
    if k <= 0:
        return 1.0
    if mean <= 0:
        return 0.0
    # Terms are summed away from the mean, where they only shrink.
    up = k > mean
    i, term, total = (k, k * math.log(mean) - mean - math.lgamma(k + 1), 0.0) if up else (k - 1, (k - 1) * math.log(mean) - mean - math.lgamma(k), 0.0)
    term = math.exp(term)
    while term > total * 1e-17 and i >= 0:
        total += term
        term *= mean / (i + 1) if up else i / mean
        i += 1 if up else -1
    return total if up else 1 - total


def failure_forecast(running: DataFrame, model: FleetModel, horizons: list[int]) -> list[tuple[int, int, float | None, int | None]]:
    """For each horizon: running engines, expected failures, and spares enough with 95 % probability.

    Engines fail independently.  The number of failures is close to normal with
    a correction for its skewness, from three sums over the engines.
    """
    age = F.col("age")
    sums = [F.count("*").alias("n")]
    for h in horizons:
        q = -F.expm1(cumulative_hazard(age, *model.columns()[2:]) - cumulative_hazard(age + h, *model.columns()[2:]))
        sums += [F.sum(q).alias(f"mean_{h}"), F.sum(q * (1 - q)).alias(f"var_{h}"), F.sum(q * (1 - q) * (1 - 2 * q)).alias(f"skew_{h}")]
    row = running.agg(*sums).first()
    return [(h, row["n"], row[f"mean_{h}"], _most_failures(row[f"mean_{h}"], row[f"var_{h}"], row[f"skew_{h}"])) for h in horizons]


def _most_failures(mean: float | None, variance: float | None, third: float | None, share: float = 0.95) -> int | None:
    """The smallest count that is not exceeded with probability ``share``."""
    if mean is None:
        return None
    if variance <= 0:
        return round(mean)
    sd = math.sqrt(variance)

    def at_most(k: int) -> float:
        x = (k + 0.5 - mean) / sd
        density = math.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        return math.erfc(-x / math.sqrt(2)) / 2 + third / sd**3 * (1 - x * x) * density / 6

    k = max(0, math.floor(mean))
    while k and at_most(k - 1) >= share:
        k -= 1
    while at_most(k) < share:
        k += 1
    return k
