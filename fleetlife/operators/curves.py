"""Reliability curves as ordinary tables.

The numbers behind survival, density, hazard and probability plots, so
dashboards can draw them: hazards at given points, fitted curves on a
cycle grid, a lifetime histogram and median-rank plotting positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.weibull import (
    as_col,
    hazard_3p,
    hazard_exponential,
    hazard_lognormal,
    pdf_3p,
    survival_3p,
)
from fleetlife.operators.fitting import lifetime_counts
from fleetlife.operators.scans import exclusive_scan
from fleetlife.operators.scoring import FleetModel


def hazard_bathtub(points: DataFrame, alpha_w, beta_w, rate, mu, sigma, t: str = "t") -> DataFrame:
    """Weibull, exponential and lognormal hazards at each point and their sum.

    Each failure mode has its own parameters: an early-life Weibull
    (alpha_w, beta_w), a constant random-failure rate, and a lognormal
    wear-out (mu, sigma).
    """
    tc = F.col(t).cast("double")
    hw = hazard_3p(tc, alpha_w, beta_w, 0.0)
    he = hazard_exponential(tc, rate)
    hl = hazard_lognormal(tc, mu, sigma)
    return points.select(
        "*",
        hw.alias("hazard_weibull"),
        he.alias("hazard_exponential"),
        hl.alias("hazard_lognormal"),
        (hw + he + hl).alias("hazard_combined"),
    )


def model_curves(points: DataFrame, model: FleetModel, t: str = "t") -> DataFrame:
    """Survival, density and hazard of both fitted models at each point."""
    tc = F.col(t).cast("double")
    a2, b2 = model.alpha_2p, model.beta_2p
    a3, b3, g3 = model.alpha_3p, model.beta_3p, model.gamma_3p
    return points.select(
        "*",
        *model.columns(),
        survival_3p(tc, a2, b2, 0.0).alias("survival_2p"),
        pdf_3p(tc, a2, b2, 0.0).alias("pdf_2p"),
        hazard_3p(tc, a2, b2, 0.0).alias("hazard_2p"),
        survival_3p(tc, a3, b3, g3).alias("survival_3p"),
        pdf_3p(tc, a3, b3, g3).alias("pdf_3p"),
        hazard_3p(tc, a3, b3, g3).alias("hazard_3p"),
    )


def cycle_grid(spark: SparkSession, last: int | None) -> DataFrame:
    """Whole cycles 1..last as column ``t`` (empty when ``last`` is None or < 1)."""
    if last is None or last < 1:
        return spark.range(0).select(F.col("id").cast("int").alias("t"))
    return spark.range(1, int(last) + 1).select(F.col("id").cast("int").alias("t"))


def lifetime_histogram(life: DataFrame, bins: int = 10, column: str = "lifetime") -> DataFrame:
    """Equal-width bins over [min, max] with counts and a density scale.

    One row per bin (empty bins included): bin, lower, upper, count,
    density = count / (n * width).  The maximum belongs to the last bin.
    With a single distinct value all lifetimes are in bin 1 and the
    density is NULL.
    """
    spark = life.sparkSession
    counts = lifetime_counts(life, column)
    stats = counts.agg(F.min("t").alias("lo"), F.max("t").alias("hi"), F.sum("w").alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    schema = "bin int, lower double, upper double, count bigint, density double"
    if n is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("t") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    filled = counts.groupBy(b.alias("bin")).agg(F.sum("w").alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    w = F.lit(width)
    return (
        all_bins.join(filled, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * w).alias("lower"),
            F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * w).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.when(w > 0, F.coalesce(F.col("count"), F.lit(0)) / (F.lit(float(n)) * w)).alias("density"),
        )
    )


def lifetime_ranks(life: DataFrame, column: str = "lifetime") -> tuple[DataFrame, int]:
    """Distinct lifetimes with the count of lifetimes below each; and n.

    Columns: t, w (how many equal t), below (how many are smaller).
    """
    ranked = exclusive_scan(lifetime_counts(life, column), "t", "w", how="sum", out="below", initial=0)
    n = ranked.agg(F.sum("w")).first()[0] or 0
    return ranked, int(n)


# Ranks of one lifetime value are generated in chunks of at most this many,
# so a value repeated millions of times is spread over many tasks.
RANK_CHUNK = 100_000


def empirical_survival(life: DataFrame, column: str = "lifetime") -> DataFrame:
    """Median-rank plotting positions: one row per ranked lifetime.

    rank 1..n over the sorted lifetimes (ties take consecutive ranks), t,
    f = (rank - 0.3)/(n + 0.4) and s = 1 - f.
    """
    ranked, n = lifetime_ranks(life, column)
    chunk = F.lit(RANK_CHUNK).cast("bigint")
    chunks = ranked.select(
        "t",
        "below",
        "w",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("w") - 1) / chunk).cast("bigint"))).alias("c"),
    )
    first = F.col("below") + 1 + F.col("c") * chunk
    last = F.least(F.col("below") + F.col("w"), first + chunk - 1)
    spans = chunks.select("t", first.alias("first"), last.alias("last"))
    spans = spans.repartition(spans.sparkSession.sparkContext.defaultParallelism)
    rank = F.col("rank")
    f = (rank.cast("double") - F.lit(0.3)) / F.lit(n + 0.4)
    return spans.select(F.explode(F.sequence("first", "last")).alias("rank"), "t").select(
        rank.cast("bigint").alias("rank"), "t", f.alias("f"), (F.lit(1.0) - f).alias("s")
    )


def probability_plot_points(life: DataFrame, alpha, beta, column: str = "lifetime") -> DataFrame:
    """Weibull plot coordinates x = ln t, y = ln(-ln(1 - f)) and the fitted line."""
    pts = empirical_survival(life, column)
    x = F.log("t")
    return pts.select(
        "rank",
        x.alias("x"),
        F.log(-F.log1p(-F.col("f"))).alias("y"),
        (as_col(beta) * (x - F.log(as_col(alpha)))).alias("fitted_y"),
    )


def survival_points(life: DataFrame, alpha, beta, column: str = "lifetime") -> DataFrame:
    """Observed survival beside the fitted 2P survival, per distinct lifetime."""
    ranked, n = lifetime_ranks(life, column)
    at_or_below = F.col("below") + F.col("w")
    return ranked.select(
        "t",
        F.col("w").cast("bigint").alias("failures"),
        at_or_below.cast("bigint").alias("at_or_below"),
        (F.lit(1.0) - (at_or_below.cast("double") - F.lit(0.3)) / F.lit(n + 0.4)).alias("empirical_survival"),
        survival_3p(F.col("t"), alpha, beta, 0.0).alias("fitted_survival"),
    )


def density_points(life: DataFrame, model: FleetModel, bins: int = 10, column: str = "lifetime") -> DataFrame:
    """Fitted 2P and 3P densities at each distinct lifetime beside the histogram density."""
    counts = lifetime_counts(life, column)
    stats = counts.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    width = (hi - lo) / bins if lo is not None else 0.0
    if width and width > 0:
        b = F.least(F.floor((F.col("t") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    hist = lifetime_histogram(life, bins, column).select("bin", F.col("density").alias("hist_density"))
    t = F.col("t")
    return counts.select(
        "t",
        pdf_3p(t, model.alpha_2p, model.beta_2p, 0.0).alias("pdf_2p"),
        pdf_3p(t, model.alpha_3p, model.beta_3p, model.gamma_3p).alias("pdf_3p"),
        b.alias("bin"),
    ).join(F.broadcast(hist), "bin", "left").select("t", "pdf_2p", "pdf_3p", "bin", "hist_density")
