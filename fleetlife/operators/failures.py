"""Failure events and lifetime bags.

An engine fails at its final cycle: a reading whose ``cycle`` equals its
non-NULL ``max_cycle`` (remaining life 0) is a failure, and that cycle is
a lifetime.  Repeated readings count again, as separate failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.fitting import valid_lifetime


def project_life_columns(df: DataFrame) -> DataFrame:
    """Keep the columns lifetime work needs: ``seq`` when present, id, cycle, max_cycle."""
    cols = (["seq"] if "seq" in df.columns else []) + ["id", "cycle", "max_cycle"]
    return df.select(*cols)


def with_true_rul(df: DataFrame) -> DataFrame:
    """Add ``rul = max_cycle - cycle`` (NULL if either is NULL)."""
    return df.withColumn("rul", F.try_subtract(F.col("max_cycle"), F.col("cycle")))


def is_failure() -> "F.Column":
    """A reading at its engine's final lifetime."""
    return F.col("cycle").isNotNull() & F.col("max_cycle").isNotNull() & (
        F.col("cycle") == F.col("max_cycle")
    )


def failure_events(df: DataFrame) -> DataFrame:
    """Failure readings: id, cycle and rul = 0, one row per failure row.

    Keeps ``seq`` when the input has it.
    """
    cols = (["seq"] if "seq" in df.columns else []) + [
        "id",
        "cycle",
        F.lit(0).alias("rul"),
    ]
    return df.where(is_failure()).select(*cols)


def failure_lifetimes(df: DataFrame, origin: str | None = None) -> DataFrame:
    """The lifetimes of a telemetry table as a bag ``(lifetime double[, origin])``."""
    cols = [F.col("cycle").cast("double").alias("lifetime")]
    if origin is not None:
        cols.append(F.lit(origin).alias("origin"))
    return df.where(is_failure()).select(*cols)


def merge_lifetimes(history: DataFrame, streamed: DataFrame) -> DataFrame:
    """Bag union of historical and streamed lifetimes, duplicates kept.

    Each input is a telemetry table (batch or decoded stream); the result
    has one row per failure of either, with its ``origin``.
    """
    return failure_lifetimes(history, "history").unionByName(failure_lifetimes(streamed, "stream"))


def usable_lifetimes(life: DataFrame, column: str = "lifetime") -> DataFrame:
    """Lifetimes that can enter a fit: not NULL, NaN, infinite or non-positive."""
    return life.select(F.col(column).cast("double").alias("lifetime")).where(
        valid_lifetime("lifetime")
    )
