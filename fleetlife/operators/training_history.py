"""The next training history: what was known, and the engines that failed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.failures import is_failure
from fleetlife.schema import TELEMETRY_COLUMNS


def latest_by_cycle(readings: DataFrame) -> DataFrame:
    """One reading for each engine and cycle: the one sent last, with all its fields.

    Readings without an engine or a cycle are left out.
    """
    fields = F.struct(*TELEMETRY_COLUMNS)
    known = readings.where("id IS NOT NULL AND cycle IS NOT NULL")
    return known.groupBy("id", "cycle").agg(F.max_by(fields, "seq").alias("reading")).select("reading.*")


def next_history(history: DataFrame, latest: DataFrame) -> DataFrame:
    """``history`` without copies, and all readings of engines in ``latest`` that failed.

    Engines that the history knows already and engines still running add
    nothing, so the result can serve as the history of the next run.  ``source``
    tells where a row is from.  A negative zero of the history becomes zero.
    """
    failed = latest.where(is_failure()).select("id").distinct()
    new = failed.join(history.select("id").distinct(), "id", "left_anti")
    added = latest.join(new, "id", "left_semi")
    return history.select(TELEMETRY_COLUMNS).distinct().select(F.lit("history").alias("source"), "*").unionByName(added.select(F.lit("stream").alias("source"), *TELEMETRY_COLUMNS))
