"""What the sensors say about wear: drift, and remaining life learnt from it.

Sensor levels jump with the operating regime, so values are always compared
within one regime.  Sensors also send spikes, NaN and gaps; a departure from
the usual level is therefore bounded, and missing ones just don't count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.regimes import REGIMES, regime
from fleetlife.schema import SENSOR_COLUMNS, SETTING_COLUMNS

#: Departures are averaged over the reading and this many earlier blocks of cycles of its engine.
BLOCK, BLOCKS = 10, 3
#: A departure counts at most this many times the usual spread.
MOST = 3.0
#: How much large weights count against a fit.
RIDGE = 0.1


def _finite(x: Column) -> Column:
    """The value as a double, or NULL if it is NaN or infinite."""
    x = x.cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def sensor_drift(readings: DataFrame) -> DataFrame:
    """How each sensor of each engine changes with its age, regime by regime.

    One row for each id and sensor: ``readings`` with a finite value, ``slope``
    in sensor units per cycle and the correlation ``r``.  Both compare a
    reading with the engine's mean in the same regime.  Readings in no known regime
    are left out.
    """
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), _finite(F.col(c)).alias("y")) for i, c in enumerate(SENSOR_COLUMNS))))
    rows = readings.where("id IS NOT NULL AND cycle IS NOT NULL").withColumn("regime", regime()).where("regime > 0").select("id", "regime", F.col("cycle").cast("double").alias("x"), values.alias("v")).select("id", "regime", "x", "v.*")
    parts = rows.groupBy("id", "i", "regime").agg(F.count("y").alias("n"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    whole = parts.groupBy("id", "i").agg(F.sum("n").alias("readings"), *(F.sum(c).alias(c) for c in ("sxy", "sxx", "syy")))
    r = F.col("sxy") / F.sqrt("sxx") / F.sqrt("syy")
    return whole.select(
        "id",
        F.concat(F.lit("s"), F.col("i") + 1).alias("sensor"),
        "readings",
        F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).alias("slope"),
        F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r"),
    )


@dataclass(frozen=True)
class UsualLevels:
    """Middle and spread of each sensor in each regime, None where unknown."""

    middle: list[list[float | None]]
    spread: list[list[float | None]]

    def departures(self) -> Column:
        """How far each sensor is from its usual level in ``_regime``, in spreads; NULL if that can't be told.

        An array in the order of ``SENSOR_COLUMNS``.
        """
        middle, spread = np.array(self.middle, np.float64), np.array(self.spread, np.float64)

        def away(regimes: pa.Array, *sensors: pa.Array) -> pa.Array:
            of = regimes.to_numpy(zero_copy_only=False)
            x = np.stack([s.to_numpy(zero_copy_only=False).astype(np.float64) for s in sensors], axis=1)
            x[~np.isfinite(x)] = np.nan
            return _lists(np.clip((x - middle[of]) / spread[of], -MOST, MOST))

        return F.arrow_udf(away, "array<double>")("_regime", *SENSOR_COLUMNS)


def _lists(rows: np.ndarray) -> pa.Array:
    """One list for each row, with NULL for NaN."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), from_pandas=True))


def _rows(lists: pa.Array) -> np.ndarray:
    """The lists of all sensors as rows, with NaN for NULL."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, len(SENSOR_COLUMNS))


def usual_levels(readings: DataFrame) -> UsualLevels:
    """Median and distance between the outer tenths of each sensor, by regime."""
    parts = F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))
    rows = readings.withColumn("regime", regime()).where("regime > 0").groupBy("regime").agg(*(F.percentile_approx(_finite(F.col(c)), parts, 1000).alias(c) for c in SENSOR_COLUMNS)).collect()
    unknown = [None] * len(SENSOR_COLUMNS)
    middle, spread = ([unknown] * (len(REGIMES) + 1) for _ in range(2))
    for row in rows:
        levels = [row[c] for c in SENSOR_COLUMNS]
        middle[row["regime"]] = [q and q[1] for q in levels]
        spread[row["regime"]] = [q[2] - q[0] if q and q[2] > q[0] else None for q in levels]
    return UsualLevels(middle, spread)


def with_departures(readings: DataFrame, levels: UsualLevels) -> DataFrame:
    """``readings`` with what the wear of each is averaged from.

    Adds the departures ``_now`` of the reading itself, and their sums ``_sums`` and
    numbers ``_counts`` over its engine's readings in the ``BLOCKS`` blocks of ``BLOCK``
    cycles before its own.  Blocks are joined instead of sliding a window over
    each engine, so an engine that never stops stays no burden.
    """
    sensors = range(len(SENSOR_COLUMNS))
    here = readings.withColumn("_regime", regime()).select(*readings.columns, F.floor(F.col("cycle") / BLOCK).alias("_block"), levels.departures().alias("_now"))
    sums = [x for i in sensors for x in (F.sum(F.col("_now")[i]).alias(f"sum_{i}"), F.count(F.col("_now")[i]).alias(f"n_{i}"))]
    blocks = here.where("id IS NOT NULL AND cycle IS NOT NULL").groupBy("id", "_block").agg(*sums)
    later = blocks.withColumn("_block", F.explode(F.array(*(F.col("_block") + k for k in range(1, BLOCKS + 1)))))
    before = later.groupBy("id", "_block").agg(*(F.sum(c).alias(c) for c in blocks.columns[2:]))
    before = before.select("id", "_block", F.array(*(f"sum_{i}" for i in sensors)).alias("_sums"), F.array(*(f"n_{i}" for i in sensors)).alias("_counts"))
    none = F.array_repeat(F.lit(0), len(SENSOR_COLUMNS))
    found = here.join(before, ["id", "_block"], "left")
    return found.select(*readings.columns, "_now", F.coalesce("_sums", none.cast("array<double>")).alias("_sums"), F.coalesce("_counts", none.cast("array<bigint>")).alias("_counts"))


@dataclass(frozen=True)
class RemainingLifeModel:
    """Usual sensor levels, and the weight of each term in the remaining life."""

    levels: UsualLevels
    start: float
    weights: list[float]


def _terms(cycle: pa.Array, now: pa.Array, sums: pa.Array, counts: pa.Array) -> np.ndarray:
    """Age and wear of each reading, their squares, and how wear counts more with age."""
    here = _rows(now)
    wear = (np.nan_to_num(_rows(sums)) + np.nan_to_num(here)) / np.maximum(_rows(counts) + ~np.isnan(here), 1)
    age = cycle.to_numpy(zero_copy_only=False).astype(np.float64)[:, None] / 100
    return np.concatenate([age, age * age, wear, wear * wear, wear * age], axis=1)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of any two of 1, the terms and the cycles left, numbered row by row."""
    total = 0.0
    for batch in batches:
        left = batch.column("left").to_numpy(zero_copy_only=False)[:, None]
        table = np.concatenate([np.ones_like(left), _terms(*(batch.column(c) for c in ("cycle", "_now", "_sums", "_counts"))), left], axis=1)
        total = total + table.T @ table
    sums = np.ravel(total) if np.ndim(total) else np.empty(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["i", "s"])


def fit_ridge(products: np.ndarray, penalty: float = RIDGE) -> tuple[float, list[float]]:
    """Start and weights of the least-squares line through all rows, from the sums of ``_products``.

    Terms and target are scaled to a spread of 1; ``penalty``, over the target's own
    spread, then counts for each squared weight.  A term that never changes weighs nothing.
    """
    means = products[0] / products[0, 0]
    shared = products / products[0, 0] - np.outer(means, means)
    spread = np.sqrt(np.maximum(np.diag(shared), 0))
    weights = np.zeros(len(means) - 2)
    use = np.flatnonzero(spread[1:-1] > 0)
    if spread[-1] > 0 and len(use):
        scaled = shared[np.ix_(use + 1, use + 1)] / np.outer(spread[use + 1], spread[use + 1])
        target = shared[use + 1, -1] / spread[use + 1]
        weights[use] = np.linalg.solve(scaled + np.eye(len(use)) * penalty / spread[-1], target) / spread[use + 1]
    return float(means[-1] - means[1:-1] @ weights), weights.tolist()


def learn_remaining_life(history: DataFrame) -> RemainingLifeModel:
    """Fit the cycles left of engines with a known lifetime to their age and sensors.

    Only readings up to that lifetime count.  Without any, the model says 0.
    The readings are passed once; only the sums of products reach the driver.
    """
    levels = usual_levels(history)
    # Neighbours of the known readings count too, so wear is averaged over all rows first.
    rows = with_departures(history.select("id", "cycle", "max_cycle", *SETTING_COLUMNS, *SENSOR_COLUMNS), levels).where("cycle > 0 AND cycle <= max_cycle")
    table = rows.select((F.col("max_cycle") - F.col("cycle")).cast("double").alias("left"), "cycle", "_now", "_sums", "_counts")
    sums = table.mapInArrow(_products, "i bigint, s double").groupBy("i").agg(F.sum("s").alias("s")).toPandas().sort_values("i")
    if sums.empty:
        return RemainingLifeModel(levels, 0.0, [])
    size = math.isqrt(len(sums))
    return RemainingLifeModel(levels, *fit_ridge(sums["s"].to_numpy(np.float64).reshape(size, size)))


def estimate_remaining_life(readings: DataFrame, model: RemainingLifeModel, out: str = "rul_sensor") -> DataFrame:
    """Add the cycles that each reading's engine has left; NULL only without a cycle."""
    weights = np.array(model.weights)

    def left(*columns: pa.Array) -> pa.Array:
        found = _terms(*columns) @ weights if len(weights) else np.zeros(len(columns[0]))
        return pa.array(np.maximum(model.start + found, 0.0), from_pandas=True)

    estimate = F.arrow_udf(left, "double")("cycle", "_now", "_sums", "_counts")
    return with_departures(readings, model.levels).select(*readings.columns, F.when(F.col("cycle").isNotNull(), estimate).alias(out))
