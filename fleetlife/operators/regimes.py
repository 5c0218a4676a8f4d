"""Operating regimes and how fast engines wear out in each.

Engines change regime from cycle to cycle.  So each reading is one cycle at
risk in its regime, from the cycle before to its own, and the Weibull hazard of a
regime is fitted to those cycles instead of whole lifetimes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.failures import is_failure

#: Altitude, speed and throttle of regimes 1 to 6, and how far a reading may be off.
REGIMES = [(0, 0, 100), (12, 0.3, 100), (18, 0.55, 100), (27, 0.65, 70), (33, 0.78, 100), (39, 0.82, 100)]
TOLERANCE = (1, 0.02, 1)

#: Shapes are searched in this range, this many at once.
SHAPES, LOWEST, HIGHEST = 64, 1e-4, 1e4


def regime() -> Column:
    """The regime of a reading by its three settings, 1 to 6, or 0 for any others."""
    found = F.lit(0)
    for k, settings in enumerate(REGIMES, start=1):
        near = [F.abs(F.col(f"setting{i}").cast("double") - value) <= off for i, (value, off) in enumerate(zip(settings, TOLERANCE, strict=True), start=1)]
        found = F.when(near[0] & near[1] & near[2], k).otherwise(found)
    return found


def cycles_at_risk(readings: DataFrame) -> DataFrame:
    """``n`` readings and ``d`` failures at each regime and cycle from 1 on."""
    at = readings.where("cycle >= 1").select(regime().alias("regime"), "cycle", is_failure().cast("bigint").alias("failed"))
    return at.groupBy("regime", "cycle").agg(F.count("*").alias("n"), F.sum("failed").alias("d"))


def _risks(counts: DataFrame, last: dict[int, float], shapes: dict[int, tuple[float, float]], size: int) -> dict[int, list[tuple[float, float, float, float]]]:
    """For each regime and shape b: b, the risk sum(n (u^b - v^b)) and its two derivatives.

    u and v are a cycle and the one before it over the regime's last cycle.
    ``size`` shapes lie between the lowest and the highest of ``shapes``.
    """
    if not shapes:
        return {}
    end, low, high = (F.create_map(*(F.lit(float(x)) for r in shapes for x in (r, value(r))))[F.col("regime").cast("double")] for value in (last.get, lambda r: shapes[r][0], lambda r: shapes[r][1]))
    rows = counts.where(F.col("regime").isin(*shapes)).select(
        "regime", "n", F.log(F.col("cycle") / end).alias("u"), F.log((F.col("cycle") - 1) / end).alias("v"), F.log(low).alias("low"), (F.log(high / low) / max(size - 1, 1)).alias("step"), F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("k")
    )
    b, v = F.exp(F.col("low") + F.col("k") * F.col("step")), F.coalesce("v", F.lit(0.0))
    to, since = F.exp(b * F.col("u")), F.when(F.col("v").isNull(), 0.0).otherwise(F.exp(b * v))  # cycle 1 starts at 0
    sums = [F.sum(F.col("n") * (to * F.pow("u", F.lit(p)) - since * F.pow(v, F.lit(p)))) for p in range(3)]
    found: dict[int, list[tuple]] = {r: [] for r in shapes}
    for r in rows.groupBy("regime", "k").agg(F.first(b), *sums).collect():  # one for each regime and shape
        found[r[0]].append(tuple(r)[2:])
    return {r: sorted(points) for r, points in found.items()}


def fit_regimes(readings: DataFrame) -> list[tuple[int, int, int, float | None, float | None, float | None]]:
    """Fit a Weibull hazard to the cycles at risk of regimes 0 to 6.

    Returns regime, readings, failures, alpha, beta and log-likelihood; the last
    three are None where no finite, positive shape is the best.  All regimes
    are fitted in the same passes over the counted cycles.
    """
    counts = cycles_at_risk(readings)
    counts = counts.repartition(counts.sparkSession.sparkContext.defaultParallelism).persist()
    try:
        sums = counts.groupBy("regime").agg(F.sum("n"), F.sum("d"), F.max("cycle"), F.sum(F.col("d") * F.log("cycle")))
        known = {r[0]: tuple(r)[1:] for r in sums.collect()}
        failed = [k for k, (_, d, _, _) in known.items() if d]
        last = {k: known[k][2] for k in failed}
        mean_log = {k: known[k][3] / known[k][1] - math.log(last[k]) for k in failed}

        def slope(k: int, point: tuple[float, float, float, float]) -> float:
            """Rises with the shape and is 0 at the best one."""
            b, s0, s1, _ = point
            return s1 / s0 - 1 / b - mean_log[k]

        shapes = {k: (LOWEST, HIGHEST) for k in failed}
        for _ in range(2):  # narrow each regime's range to two neighbours with the best shape between them
            around = {}
            for k, points in _risks(counts, last, shapes, SHAPES).items():
                above = next((i for i, p in enumerate(points) if slope(k, p) >= 0), 0)
                if above:
                    around[k] = points[above - 1][0], points[above][0]
            shapes = around
        best = {k: math.sqrt(low * high) for k, (low, high) in shapes.items()}
        fits = {}
        for _ in range(2):  # Newton steps
            for k, (point,) in _risks(counts, last, {k: (b, b) for k, b in best.items()}, 1).items():
                b, s0, s1, s2 = point
                bend = s2 / s0 - (s1 / s0) ** 2
                step = -slope(k, point) / (bend + 1 / b**2)
                best[k] = b = b + step
                d, logs, log_risk = known[k][1], known[k][3], math.log(s0) + step * s1 / s0 + step**2 / 2 * bend
                log_alpha = math.log(last[k]) + (log_risk - math.log(d)) / b
                fits[k] = math.exp(log_alpha), b, d * math.log(b) - d * b * log_alpha + (b - 1) * logs - d
    finally:
        counts.unpersist()
    return [(k, *known.get(k, (0, 0))[:2], *fits.get(k, (None, None, None))) for k in range(len(REGIMES) + 1)]
