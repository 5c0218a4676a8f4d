"""Distributed ordered scans (running sums and maxima over a global order).

A window ordered over a whole table without a partition key runs in a
single task.  These helpers split the order into quantile buckets
instead: each bucket computes its running value with a partitioned
window, and a small table of bucket totals (one row per bucket, at most
``buckets`` rows) supplies the carry from all earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.session import new_run_dir


def _bucket_of(key: str, cuts: list[float]) -> "F.Column":
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(key).cast("double")))


def exclusive_scan(
    df: DataFrame,
    key: str | tuple[str, ...],
    value: str,
    how: str = "sum",
    out: str = "before",
    buckets: int | None = None,
    initial: float | int | None = None,
) -> DataFrame:
    """Add ``out``: the sum (or max) of ``value`` over all rows with a smaller ``key``.

    Keys must be unique, and a single key non-NULL.  Several columns order the
    rows one after another; the first one splits the order into buckets.  ``initial`` seeds the scan (for a
    maximum it is a lower bound; for a sum it is added).  ``df`` is evaluated
    once and stored under the checkpoint root; by default there are as many
    buckets as the cluster runs tasks, and at least 8.  Rows are never
    gathered into one task: the only driver-side data is one total per
    bucket.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    keys = [key] if isinstance(key, str) else list(key)
    key = keys[0]
    spark, schema, path = df.sparkSession, df.schema, new_run_dir(df.sparkSession, "scan")
    df.write.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    buckets = buckets or max(8, spark.sparkContext.defaultParallelism)
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(key).cast("double"), probs, 10000).alias("q")).first()
    cuts = sorted(set(float(c) for c in (row["q"] or []) if c is not None))
    bucketed = df.withColumn("_bucket", _bucket_of(key, cuts))
    agg = F.sum(value) if how == "sum" else F.max(value)
    totals = {r["_bucket"]: r["v"] for r in bucketed.groupBy("_bucket").agg(agg.alias("v")).collect()}
    carry, running = [], initial
    for b in range(len(cuts) + 1):
        carry.append(running)
        v = totals.get(b)
        if v is not None:
            if running is None:
                running = v
            elif how == "sum":
                running = running + v
            else:
                running = max(running, v)
    w = Window.partitionBy("_bucket").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    within = (F.sum(value) if how == "sum" else F.max(value)).over(w)
    carry_col = F.element_at(F.array(*[F.lit(c) for c in carry]), F.col("_bucket") + 1)
    if how == "sum":
        combined = F.coalesce(carry_col, F.lit(0)) + F.coalesce(within, F.lit(0))
        combined = F.when(carry_col.isNull() & within.isNull(), F.lit(None)).otherwise(combined)
    else:
        combined = F.greatest(carry_col, within)
    return bucketed.withColumn(out, combined).drop("_bucket")
