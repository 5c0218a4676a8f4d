"""Jobs over a bag of observed lifetimes: fits, plotting tables, hazards.

The lifetimes come from the ``lifetime_samples`` table or from headerless
one-column text files; NULL, NaN, zero and negative values never enter a
fit, repeats always do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions.weibull import as_col
from fleetlife.operators import curves
from fleetlife.operators.failures import usable_lifetimes
from fleetlife.operators.fitting import (
    fit_log_moments,
    fit_weibull_2p,
    fit_weibull_models,
    lifetime_counts,
    loglik_expr,
)
from fleetlife.operators.scoring import FleetModel
from fleetlife.sources.tables import read_lifetime_samples, scan_lifetimes_csv

FIT_2P_SCHEMA = "n bigint, n_distinct bigint, alpha double, beta double, loglik double, fit_status string"
FIT_3P_SCHEMA = "n bigint, alpha double, beta double, gamma double, loglik double, fit_status string"


def fit_weibull_2p_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood 2P fit of the observed lifetimes (one row)."""
    f = fit_weibull_2p(read_lifetime_samples(spark, data_dir))
    return spark.createDataFrame([(f.n, f.n_distinct, f.alpha, f.beta, f.loglik, f.status)], FIT_2P_SCHEMA)


def fit_weibull_3p_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood 3P fit of the observed lifetimes (one row)."""
    _, f = fit_weibull_models(read_lifetime_samples(spark, data_dir))
    return spark.createDataFrame([(f.n, f.alpha, f.beta, f.gamma, f.loglik, f.status)], FIT_3P_SCHEMA)


def fit_weibull_log_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form log-moment Weibull estimate of the observed lifetimes."""
    return fit_log_moments(read_lifetime_samples(spark, data_dir))


def fit_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """2P MLE, 3P MLE and log-moment estimates side by side, with log-likelihoods."""
    life = read_lifetime_samples(spark, data_dir)
    counts = lifetime_counts(life).persist()
    try:
        fit2, fit3 = fit_weibull_models(life, counts=counts)
        lm = fit_log_moments(life).first()
        lm_alpha, lm_beta = lm["alpha"], lm["beta"]
        # Log-likelihood of the moment estimate, one more aggregation.
        ll = loglik_expr(F.col("t"), lm_alpha, lm_beta, 0.0)
        lm_ll = None
        if lm_alpha is not None and lm_beta is not None:
            lm_ll = counts.agg(F.sum(F.col("w").cast("double") * ll)).first()[0]
    finally:
        counts.unpersist()

    def mttf(alpha, beta, gamma):
        if alpha is None or beta is None or alpha <= 0 or beta <= 0:
            return None
        return gamma + alpha * math.gamma(1.0 + 1.0 / beta)

    rows = [
        ("2p_mle", fit2.n, fit2.alpha, fit2.beta, 0.0, fit2.loglik, mttf(fit2.alpha, fit2.beta, 0.0)),
        ("3p_mle", fit3.n, fit3.alpha, fit3.beta, fit3.gamma, fit3.loglik, mttf(fit3.alpha, fit3.beta, fit3.gamma or 0.0)),
        ("log_moments", int(lm["n"]), lm_alpha, lm_beta, 0.0, lm_ll, mttf(lm_alpha, lm_beta, 0.0)),
    ]
    return spark.createDataFrame(
        rows,
        "method string, n bigint, alpha double, beta double, gamma double, loglik double, mttf double",
    )


def empirical_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-rank failure and survival estimates of every observed lifetime."""
    return curves.empirical_survival(read_lifetime_samples(spark, data_dir))


def probability_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull probability-plot coordinates and the fitted 2P line."""
    life = read_lifetime_samples(spark, data_dir)
    fit2 = fit_weibull_2p(life)
    return curves.probability_plot_points(life, fit2.alpha, fit2.beta)


def lifetime_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width lifetime histogram with a density scale."""
    return curves.lifetime_histogram(read_lifetime_samples(spark, data_dir), bins)


# Component parameters to check the bathtub table by hand: an early-life
# Weibull (alpha 100, beta 0.5), a random-failure rate of 0.002 and a
# lognormal wear-out (mu 5.5, sigma 0.3).
BATHTUB_CHECK = {"alpha_w": 100.0, "beta_w": 0.5, "rate": 0.002, "mu": 5.5, "sigma": 0.3}


def distinct_points(life: DataFrame) -> DataFrame:
    """Distinct usable lifetimes as points ``t``."""
    return usable_lifetimes(life).select(F.col("lifetime").alias("t")).distinct()


def hazard_bathtub_components(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Bathtub hazard from three failure modes at every distinct lifetime."""
    p = params or BATHTUB_CHECK
    pts = distinct_points(read_lifetime_samples(spark, data_dir))
    return curves.hazard_bathtub(pts, p["alpha_w"], p["beta_w"], p["rate"], p["mu"], p["sigma"])


def hazard_analysis(life: DataFrame) -> DataFrame:
    """Fit 3P, then tabulate the bathtub hazards with the compatibility
    parameter mapping: the exponential rate and the lognormal mean are the
    3P scale, the lognormal sigma is the 3P shape, and the location is not
    used.  One row per distinct lifetime with its multiplicity.
    """
    counts = lifetime_counts(life).persist()
    try:
        _, fit3 = fit_weibull_models(life, counts=counts)
    finally:
        counts.unpersist()
    a, b, g = fit3.alpha, fit3.beta, fit3.gamma
    pts = lifetime_counts(life).select("t", F.col("w").cast("bigint").alias("n"))
    pts = pts.select("t", "n", as_col(a).alias("alpha"), as_col(b).alias("beta"), as_col(g).alias("gamma"))
    return curves.hazard_bathtub(pts, a, b, a, a, b)


def hazard_analysis_job(spark: SparkSession, path: str) -> DataFrame:
    """Hazard analysis of a headerless one-column lifetimes file or folder."""
    return hazard_analysis(scan_lifetimes_csv(spark, path))


def survival_plot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted 2P survival beside the observed survival at each distinct lifetime."""
    life = read_lifetime_samples(spark, data_dir)
    fit2 = fit_weibull_2p(life)
    return curves.survival_points(life, fit2.alpha, fit2.beta)


def density_plot_job(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Fitted 2P and 3P densities at each distinct lifetime beside a histogram density."""
    life = read_lifetime_samples(spark, data_dir)
    fit2, fit3 = fit_weibull_models(life)
    return curves.density_points(life, FleetModel.from_fits(fit2, fit3), bins)

