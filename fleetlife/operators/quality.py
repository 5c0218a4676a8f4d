"""Data checks on telemetry history and message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.telemetry import with_decoded
from fleetlife.operators.failures import is_failure
from fleetlife.schema import FLOAT_COLUMNS

QUALITY_CHECKS = [
    "total",
    "null_id",
    "null_cycle",
    "null_max_cycle",
    "zero_max_cycle",
    "past_failure",
    "repeated_rows",
    "nan_values",
    "failure_rows",
    "engines",
    "engines_without_failure",
]


def history_quality_checks(history: DataFrame) -> DataFrame:
    """Count the defects that change which lifetimes a fit sees.

    One row per check (``check``, ``rows``), every check present.  Nothing
    is dropped: the checks only report.  Two scans: rows are grouped by a
    160-bit fingerprint (equal rows share one, so the shuffle moves about
    20 bytes per distinct row and the row-level counts ride along), and
    engines are grouped by id for the per-engine checks.
    """
    cyc, mc = F.col("cycle"), F.col("max_cycle")
    nan_count = sum((F.isnan(F.col(c)).cast("int") for c in FLOAT_COLUMNS), F.lit(0))
    indicators = {
        "null_id": F.col("id").isNull(),
        "null_cycle": cyc.isNull(),
        "null_max_cycle": mc.isNull(),
        "zero_max_cycle": F.coalesce(mc == 0, F.lit(False)),
        "past_failure": F.coalesce((mc > 0) & (cyc > mc), F.lit(False)),
        "failure_rows": is_failure(),
    }
    flagged = history.select(
        "*", *[c.cast("int").alias(f"_{k}") for k, c in indicators.items()], nan_count.alias("_nan_values")
    )
    names = [*indicators, "nan_values"]
    per_row = (
        row_fingerprints(flagged, history.columns, keep=[f"_{k}" for k in names])
        .groupBy("h1", "h2", "h3")
        .agg(F.count(F.lit(1)).alias("c"), *[F.sum(f"_{k}").alias(k) for k in names])
        .agg(
            F.coalesce(F.sum("c"), F.lit(0)).alias("total"),
            F.count(F.lit(1)).alias("distinct_rows"),
            *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in names],
        )
        .withColumn("repeated_rows", F.col("total") - F.col("distinct_rows"))
    )
    engines = (
        history.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(is_failure().cast("int")).alias("has_failure"))
        .agg(
            F.count(F.lit(1)).alias("engines"),
            F.count_if(F.col("has_failure") == 0).alias("engines_without_failure"),
        )
    )
    row_checks = ["total", *names, "repeated_rows"]
    stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in row_checks)
    long_rows = per_row.selectExpr(f"stack({len(row_checks)}, {stack}) AS (check, rows)")
    long_engines = engines.selectExpr(
        "stack(2, 'engines', CAST(engines AS BIGINT), 'engines_without_failure', "
        "CAST(engines_without_failure AS BIGINT)) AS (check, rows)"
    )
    return long_rows.unionByName(long_engines)


def row_fingerprints(df: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """A 160-bit fingerprint per row: equal rows give equal fingerprints.

    Rows are equal as ``distinct`` sees them: NULL equals NULL (a bit mask
    records which columns are NULL, since hashing skips NULLs), NaN equals
    NaN and -0.0 equals 0.0.  Unequal rows collide with probability about
    n^2 / 2^161, negligible at any table size.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    cols = []
    for field in fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("float", "double"):
            c = F.when(c == 0, F.lit(0.0).cast(field.dataType)).otherwise(c)
        cols.append(c)
    mask = sum(
        (F.col(f.name).isNull().cast("bigint") * F.lit(1 << (i % 62)) for i, f in enumerate(fields)),
        F.lit(0).cast("bigint"),
    )
    return df.select(
        F.xxhash64(mask, *cols).alias("h1"),
        F.xxhash64(*reversed(cols), mask).alias("h2"),
        F.hash(mask, *cols).alias("h3"),
        *(keep or []),
    )


def ingest_counts(readings: DataFrame) -> DataFrame:
    """readings received, decoded (id and cycle present) and failures seen."""
    return readings.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("id").isNotNull() & F.col("cycle").isNotNull()).alias("decoded"),
        F.count_if(is_failure()).alias("failures"),
    )


def message_reason(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Messages with their decoded fields and the reason they are unusable.

    Reasons, first that applies: 'empty', 'not_utf8', 'not_json', 'no_id',
    'no_cycle'; NULL for a usable message.  Problems with sensors, settings
    or the lifetime alone do not make a message unusable.
    """
    v = F.col(value)
    text = v.cast("string")
    decoded = with_decoded(messages, value)
    # The decoder keeps the text of anything that is not a JSON object in
    # corrupt_record, so no second parse is needed to tell them apart.
    reason = (
        F.when(v.isNull(), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(F.col("corrupt_record").isNotNull(), F.lit("not_json"))
        .when(F.col("id").isNull(), F.lit("no_id"))
        .when(F.col("cycle").isNull(), F.lit("no_cycle"))
    )
    return decoded.withColumn("reason", reason)
