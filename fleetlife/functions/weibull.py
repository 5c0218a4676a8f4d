"""Weibull and companion reliability formulas as column expressions.

Parameters may be literals (a fitted model) or columns (a model table).
Every function returns NULL instead of NaN or an error for invalid input:
a NULL cycle, a NULL or non-positive scale or shape, or a NULL location.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlife.functions.special import gamma_fn, normal_hazard


def null_double() -> Column:
    """A NULL of type double."""
    return F.lit(None).cast("double")


WEIBULL = "weibull"
SHIFTED_EXPONENTIAL = "shifted_exponential"
FORMULAS = (WEIBULL, SHIFTED_EXPONENTIAL)


def as_col(value) -> Column:
    """A parameter given as a number, None or a column, as a double column."""
    if isinstance(value, Column):
        return value.cast("double")
    if value is None:
        return null_double()
    return F.lit(float(value))


def _invalid(t: Column, alpha: Column, beta: Column, gamma: Column | None = None) -> Column:
    bad = t.isNull() | alpha.isNull() | beta.isNull() | (alpha <= 0) | (beta <= 0)
    if gamma is not None:
        bad = bad | gamma.isNull()
    return bad


def cdf_2p(t, alpha, beta) -> Column:
    """Failure probability 1 - exp(-(t/alpha)^beta); 0 for t <= 0."""
    t, alpha, beta = as_col(t), as_col(alpha), as_col(beta)
    return (
        F.when(_invalid(t, alpha, beta), null_double())
        .when(t <= 0, F.lit(0.0))
        .otherwise(-F.expm1(-F.pow(t / alpha, beta)))
    )


def cdf_3p(t, alpha, beta, gamma, formula: str = WEIBULL) -> Column:
    """Three-parameter failure probability.

    ``weibull``: 0 up to the location, then 1 - exp(-((t - gamma)/alpha)^beta).
    ``shifted_exponential``: 1 - exp(-beta (t - gamma)/alpha) for every t,
    unclamped, so negative below the location.  This second form is kept
    for compatibility: statuses and alerts computed with it can be
    reproduced.
    """
    if formula not in FORMULAS:
        raise ValueError(f"formula must be one of {FORMULAS}, got {formula!r}")
    t, alpha, beta, gamma = as_col(t), as_col(alpha), as_col(beta), as_col(gamma)
    bad = _invalid(t, alpha, beta, gamma)
    if formula == SHIFTED_EXPONENTIAL:
        return F.when(bad, null_double()).otherwise(-F.expm1(-beta * (t - gamma) / alpha))
    return (
        F.when(bad, null_double())
        .when(t <= gamma, F.lit(0.0))
        .otherwise(-F.expm1(-F.pow((t - gamma) / alpha, beta)))
    )


def survival_3p(t, alpha, beta, gamma=0.0) -> Column:
    """exp(-((t - gamma)/alpha)^beta); 1 up to the location."""
    t, alpha, beta, gamma = as_col(t), as_col(alpha), as_col(beta), as_col(gamma)
    return (
        F.when(_invalid(t, alpha, beta, gamma), null_double())
        .when(t <= gamma, F.lit(1.0))
        .otherwise(F.exp(-F.pow((t - gamma) / alpha, beta)))
    )


def hazard_3p(t, alpha, beta, gamma=0.0) -> Column:
    """(beta/alpha) ((t - gamma)/alpha)^(beta-1); 0 up to the location."""
    t, alpha, beta, gamma = as_col(t), as_col(alpha), as_col(beta), as_col(gamma)
    return (
        F.when(_invalid(t, alpha, beta, gamma), null_double())
        .when(t <= gamma, F.lit(0.0))
        .otherwise((beta / alpha) * F.pow((t - gamma) / alpha, beta - 1))
    )


def pdf_3p(t, alpha, beta, gamma=0.0) -> Column:
    """Failure density hazard * survival; 0 up to the location."""
    t, alpha, beta, gamma = as_col(t), as_col(alpha), as_col(beta), as_col(gamma)
    z = (t - gamma) / alpha
    return (
        F.when(_invalid(t, alpha, beta, gamma), null_double())
        .when(t <= gamma, F.lit(0.0))
        .otherwise((beta / alpha) * F.pow(z, beta - 1) * F.exp(-F.pow(z, beta)))
    )


def cumulative_hazard(t, alpha, beta, gamma=0.0) -> Column:
    """((t - gamma)/alpha)^beta, the failures to expect up to t; 0 up to the location."""
    t, alpha, beta, gamma = as_col(t), as_col(alpha), as_col(beta), as_col(gamma)
    return F.when(_invalid(t, alpha, beta, gamma), null_double()).when(t <= gamma, F.lit(0.0)).otherwise(F.pow((t - gamma) / alpha, beta))


def conditional_failure(t, horizon, alpha, beta, gamma=0.0) -> Column:
    """Probability of failing within ``horizon`` more cycles, given survival to t.

    1 - S(t + h) / S(t) = 1 - exp(z(t) - z(t + h)) with z(x) = ((x - gamma)/alpha)^beta
    (0 up to the location).  Unlike the unconditional probability it
    accounts for the engine still running.
    """
    t, h = as_col(t), as_col(horizon)
    alpha, beta, gamma = as_col(alpha), as_col(beta), as_col(gamma)

    def z(x):
        return F.when(x <= gamma, F.lit(0.0)).otherwise(F.pow((x - gamma) / alpha, beta))

    bad = _invalid(t, alpha, beta, gamma) | h.isNull() | (h < 0)
    return F.when(bad, null_double()).otherwise(-F.expm1(z(t) - z(t + h)))


def mttf_exact(alpha, beta, gamma=0.0) -> Column:
    """Mean time to failure gamma + alpha * Gamma(1 + 1/beta)."""
    alpha, beta, gamma = as_col(alpha), as_col(beta), as_col(gamma)
    bad = alpha.isNull() | beta.isNull() | gamma.isNull() | (alpha <= 0) | (beta <= 0)
    return F.when(bad, null_double()).otherwise(
        gamma + alpha * gamma_fn(F.lit(1.0) + F.lit(1.0) / beta)
    )


def mttf_truncated(alpha, beta, gamma=0.0) -> Column:
    """The mean time to failure truncated toward zero to whole cycles."""
    return trunc_int(mttf_exact(alpha, beta, gamma))


#: Points and weights for the mean of a function of an exponential variable; they
#: crowd towards 0, where powers below 1 are steep.
_EXPONENTIAL = [(v, 0.1 * v * (1 + math.exp(-s)) * math.exp(-v)) for s in (k / 10 for k in range(-35, 51)) for v in (math.exp(s - math.exp(-s)),)]


def mean_remaining_life(t, alpha, beta, gamma=0.0) -> Column:
    """Cycles that an engine still running at ``t`` has left on average.

    The integral of the survival function from ``t`` on, over its value at
    ``t``.  The hazard that an engine adds until it fails is an exponential
    variable, so the mean is taken over that.
    """
    t, alpha, beta, gamma = as_col(t), as_col(alpha), as_col(beta), as_col(gamma)
    age = t - gamma
    so_far = F.pow(F.greatest(age, F.lit(0.0)) / alpha, beta)
    points = F.array(*(F.struct(F.lit(v).alias("v"), F.lit(w).alias("w")) for v, w in _EXPONENTIAL))

    def left(v: Column) -> Column:
        return F.when(so_far > 1e-200, age * F.expm1(F.log1p(v / so_far) / beta)).otherwise(alpha * F.pow(v, 1 / beta) - age)

    mean = F.aggregate(points, F.lit(0.0), lambda total, p: total + p["w"] * left(p["v"]))
    return F.when(_invalid(t, alpha, beta, gamma), null_double()).otherwise(mean)


def trunc_int(x: Column) -> Column:
    """Truncate a double toward zero to INT; NULL for NaN, infinity or overflow."""
    # try_cast keeps overflow and infinity NULL under ANSI mode.
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int")).otherwise(
        x.try_cast("int")
    )


def hazard_exponential(t, rate) -> Column:
    """Constant hazard of an exponential law; NULL for NULL t or rate."""
    t, rate = as_col(t), as_col(rate)
    return F.when(t.isNull() | rate.isNull(), null_double()).otherwise(rate)


def hazard_lognormal(t, mu, sigma) -> Column:
    """phi(u) / (t sigma (1 - Phi(u))) with u = (ln t - mu)/sigma.

    Evaluated through the normal hazard, which stays finite far in the
    upper tail; values that underflow double precision come out as 0.
    """
    t, mu, sigma = as_col(t), as_col(mu), as_col(sigma)
    u = (F.log(t) - mu) / sigma
    bad = t.isNull() | mu.isNull() | sigma.isNull() | (t <= 0) | (sigma <= 0)
    value = normal_hazard(u) / (t * sigma)
    return F.when(bad, null_double()).otherwise(
        F.when(F.isnan(value), F.lit(0.0)).otherwise(value)
    )


def threshold_cycle(alpha: float, beta: float, gamma: float, threshold: float, formula: str):
    """Smallest cycle above which the 3P probability exceeds ``threshold``.

    Both forms rise with the cycle, so ``p > threshold`` holds exactly for
    cycles above this value.  Used to prune readings before scoring.
    """
    if alpha is None or beta is None or gamma is None or alpha <= 0 or beta <= 0:
        return None
    if not 0.0 <= threshold < 1.0:
        return None
    q = -math.log1p(-threshold)
    if formula == SHIFTED_EXPONENTIAL:
        return gamma + alpha * q / beta
    return gamma + alpha * q ** (1.0 / beta)
