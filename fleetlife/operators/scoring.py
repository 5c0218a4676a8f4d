"""Scoring readings with fitted models: probabilities, RUL, status, error.

A fitted model is a handful of numbers, so it is attached to the readings
as literals.  Catalyst then folds everything that depends only on the
model (parameter checks, the gamma function in the mean time to failure)
into constants, and the per-row work stays in whole-stage generated code:
no join, no shuffle, no Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions.weibull import (
    WEIBULL,
    as_col,
    cdf_2p,
    cdf_3p,
    mean_remaining_life,
    mttf_exact,
    mttf_truncated,
    pdf_3p,
)
from fleetlife.operators.fitting import WeibullFit

DEFAULT_THRESHOLD = 0.7


@dataclass(frozen=True)
class FleetModel:
    """The 2P and 3P parameters in force, as used for scoring."""

    alpha_2p: float | None
    beta_2p: float | None
    alpha_3p: float | None
    beta_3p: float | None
    gamma_3p: float | None

    @classmethod
    def from_fits(cls, fit2: WeibullFit, fit3: WeibullFit) -> "FleetModel":
        return cls(fit2.alpha, fit2.beta, fit3.alpha, fit3.beta, fit3.gamma)

    @classmethod
    def from_row(cls, row) -> "FleetModel":
        """From a model-table row with the five parameter columns."""
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(*(d.get(c) for c in ("alpha_2p", "beta_2p", "alpha_3p", "beta_3p", "gamma_3p")))

    def columns(self) -> list:
        return [
            as_col(self.alpha_2p).alias("alpha_2p"),
            as_col(self.beta_2p).alias("beta_2p"),
            as_col(self.alpha_3p).alias("alpha_3p"),
            as_col(self.beta_3p).alias("beta_3p"),
            as_col(self.gamma_3p).alias("gamma_3p"),
        ]


def attach_model(df: DataFrame, model: FleetModel) -> DataFrame:
    """Add the five model parameters to every reading."""
    return df.select("*", *model.columns())


def score_failure_2p(df: DataFrame, alpha, beta, out: str = "p_failure_2p") -> DataFrame:
    """Add the 2P failure probability 1 - exp(-(cycle/alpha)^beta)."""
    return df.withColumn(out, cdf_2p(F.col("cycle"), alpha, beta))


def score_failure_3p(df: DataFrame, alpha, beta, gamma, formula: str = WEIBULL, out: str = "p_failure_3p") -> DataFrame:
    """Add the 3P failure probability in the chosen form."""
    return df.withColumn(out, cdf_3p(F.col("cycle"), alpha, beta, gamma, formula))


def score_density_3p(df: DataFrame, alpha, beta, gamma, out: str = "pdf_3p") -> DataFrame:
    """Add the 3P failure density; 0 up to the location."""
    return df.withColumn(out, pdf_3p(F.col("cycle"), alpha, beta, gamma))


def mttf_value(alpha, beta, gamma=0.0) -> float | None:
    """gamma + alpha * Gamma(1 + 1/beta) for numeric parameters; None if invalid."""
    if alpha is None or beta is None or gamma is None or alpha <= 0 or beta <= 0:
        return None
    try:
        value = gamma + alpha * math.gamma(1.0 + 1.0 / beta)
    except OverflowError:
        return None
    return value if math.isfinite(value) else None


def _truncated_literal(value: float | None):
    if value is None or not -(2**31) <= math.trunc(value) < 2**31:
        return F.lit(None).cast("int")
    return F.lit(int(math.trunc(value)))


def _numeric(*values) -> bool:
    return all(v is None or isinstance(v, (int, float)) for v in values)


def mttf_columns(model: FleetModel) -> tuple:
    """Truncated 2P and 3P mean times to failure as constant columns.

    A model of plain numbers has its MTTF computed once here, which keeps
    the scoring plan small; parameters given as columns use the column
    form of the gamma function.
    """
    if _numeric(model.alpha_2p, model.beta_2p, model.alpha_3p, model.beta_3p, model.gamma_3p):
        return (
            _truncated_literal(mttf_value(model.alpha_2p, model.beta_2p, 0.0)),
            _truncated_literal(mttf_value(model.alpha_3p, model.beta_3p, model.gamma_3p)),
        )
    return (
        mttf_truncated(model.alpha_2p, model.beta_2p, 0.0),
        mttf_truncated(model.alpha_3p, model.beta_3p, model.gamma_3p),
    )


def mttf_exact_columns(model: FleetModel) -> tuple:
    if _numeric(model.alpha_2p, model.beta_2p, model.alpha_3p, model.beta_3p, model.gamma_3p):
        v2 = mttf_value(model.alpha_2p, model.beta_2p, 0.0)
        v3 = mttf_value(model.alpha_3p, model.beta_3p, model.gamma_3p)
        return tuple(F.lit(v).cast("double") for v in (v2, v3))
    return (
        mttf_exact(model.alpha_2p, model.beta_2p, 0.0),
        mttf_exact(model.alpha_3p, model.beta_3p, model.gamma_3p),
    )


def estimate_rul(df: DataFrame, model: FleetModel) -> DataFrame:
    """Add rul_est_2p and rul_est_3p: truncated MTTF minus the cycle.

    Not conditional on survival so far: it goes negative past the mean life.
    """
    m2, m3 = mttf_columns(model)
    cycle = F.col("cycle")
    return df.withColumn("rul_est_2p", F.try_subtract(m2, cycle)).withColumn(
        "rul_est_3p", F.try_subtract(m3, cycle)
    )


def relative_error(mttf, max_cycle) -> "F.Column":
    """abs(mttf - max_cycle) / max_cycle; NULL for a NULL or zero lifetime."""
    mc = F.col(max_cycle) if isinstance(max_cycle, str) else max_cycle
    return F.try_divide(F.abs(mttf.cast("double") - mc.cast("double")), F.when(mc != 0, mc.cast("double")))


def with_relative_error(df: DataFrame, model: FleetModel) -> DataFrame:
    """Add rel_error_2p and rel_error_3p against the true lifetime."""
    m2, m3 = mttf_columns(model)
    return df.withColumn("rel_error_2p", relative_error(m2, "max_cycle")).withColumn(
        "rel_error_3p", relative_error(m3, "max_cycle")
    )


def status_column(p, threshold: float = DEFAULT_THRESHOLD) -> "F.Column":
    """'Warning' when the probability is strictly above the threshold, else 'OK'."""
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p > F.lit(threshold), F.lit("Warning")).otherwise(F.lit("OK"))


def with_status(df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return df.withColumn("status", status_column("p_failure_3p", threshold))


def health_report(
    df: DataFrame,
    model: FleetModel,
    formula: str = WEIBULL,
    threshold: float = DEFAULT_THRESHOLD,
    keep: list[str] | None = None,
) -> DataFrame:
    """Score every reading with both models in one projection.

    Columns: ``keep`` (default ``seq`` when present), then id, cycle,
    max_cycle, the five parameters, both probabilities, both RUL
    estimates, status and both relative errors.
    """
    if keep is None:
        keep = ["seq"] if "seq" in df.columns else []
    m2, m3 = mttf_columns(model)
    cycle = F.col("cycle")
    p3 = cdf_3p(cycle, model.alpha_3p, model.beta_3p, model.gamma_3p, formula)
    return df.select(
        *keep,
        "id",
        "cycle",
        "max_cycle",
        *model.columns(),
        cdf_2p(cycle, model.alpha_2p, model.beta_2p).alias("p_failure_2p"),
        p3.alias("p_failure_3p"),
        F.try_subtract(m2, cycle).alias("rul_est_2p"),
        F.try_subtract(m3, cycle).alias("rul_est_3p"),
        status_column(p3, threshold).alias("status"),
        relative_error(m2, "max_cycle").alias("rel_error_2p"),
        relative_error(m3, "max_cycle").alias("rel_error_3p"),
    )


def train_and_score(history: DataFrame, fit2: WeibullFit) -> DataFrame:
    """Training output: id, cycle, max_cycle, rul, alpha_2p, beta_2p, p_failure_2p."""
    cycle = F.col("cycle")
    return history.select(
        "id",
        "cycle",
        "max_cycle",
        F.try_subtract(F.col("max_cycle"), cycle).alias("rul"),
        as_col(fit2.alpha).alias("alpha_2p"),
        as_col(fit2.beta).alias("beta_2p"),
        cdf_2p(cycle, fit2.alpha, fit2.beta).alias("p_failure_2p"),
    )


def mean_model_error(report: DataFrame) -> DataFrame:
    """Average relative errors over readings (long-lived engines weigh more)."""
    return report.agg(
        F.count("rel_error_2p").alias("readings"),
        F.avg("rel_error_2p").alias("mean_rel_error_2p"),
        F.avg("rel_error_3p").alias("mean_rel_error_3p"),
    )


def latest_readings(scored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the highest id, then cycle (global top-k, NULLs last)."""
    return scored.orderBy(F.col("id").desc_nulls_last(), F.col("cycle").desc_nulls_last()).limit(n)


__all__ = [
    "FleetModel",
    "attach_model",
    "estimate_rul",
    "health_report",
    "latest_readings",
    "mean_model_error",
    "relative_error",
    "score_density_3p",
    "score_failure_2p",
    "score_failure_3p",
    "status_column",
    "train_and_score",
    "with_relative_error",
    "with_status",
]


def judge_remaining_life(readings: DataFrame, model: FleetModel) -> dict[str, tuple]:
    """How far estimates of remaining life are off for engines whose lifetime is known.

    Each engine is judged at its highest cycle, if it had cycles left there.
    ``mttf_*`` are the estimates of the health report, ``residual_*`` take into
    account that the engine has survived so far.  Each has the number of engines, the
    mean error and absolute error, and a mean penalty that grows exponentially and
    faster for estimates that promise too much.
    """
    engines = readings.where("id IS NOT NULL").groupBy("id").agg(F.max("cycle").alias("cycle"), F.max("max_cycle").alias("end")).where("cycle >= 1 AND end > cycle")
    residual = {"residual_2p": (model.alpha_2p, model.beta_2p, 0.0), "residual_3p": (model.alpha_3p, model.beta_3p, model.gamma_3p)}
    rated = estimate_rul(engines, model).select(
        (F.col("end") - F.col("cycle")).alias("left"), F.col("rul_est_2p").alias("mttf_2p"), F.col("rul_est_3p").alias("mttf_3p"), *(mean_remaining_life(F.col("cycle"), *p).alias(name) for name, p in residual.items())
    )
    names = ["mttf_2p", "mttf_3p", *residual]
    off = rated.select(*((F.col(name).cast("double") - F.col("left")).alias(name) for name in names))
    penalty = {name: F.expm1(F.when(F.col(name) >= 0, F.col(name) / 10).otherwise(-F.col(name) / 13)) for name in names}
    row = off.agg(F.count("*"), *(x for name in names for x in (F.avg(name), F.avg(F.abs(name)), F.avg(penalty[name])))).first()
    return {name: (row[0], *row[3 * k + 1 : 3 * k + 4]) for k, name in enumerate(names)}
