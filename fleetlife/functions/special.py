"""Special functions as Spark column expressions.

Spark SQL has no gamma function and no error function.  Both are needed
here: the mean time to failure of a Weibull model is ``alpha * Gamma(1 +
1/beta)`` and the lognormal hazard needs the normal tail probability.
They are written with built-in column functions so they stay inside the
JVM; applied to model literals Catalyst folds them to constants.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation of the gamma function, g = 7, nine coefficients
# (the widely published double-precision set).
_LANCZOS_G = 7.0
_LANCZOS_COEF = [
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
]

_SQRT_2PI = math.sqrt(2.0 * math.pi)
_SQRT_2 = math.sqrt(2.0)
_TWO_OVER_SQRT_PI = 2.0 / math.sqrt(math.pi)


def _gamma_positive(x: Column) -> Column:
    """Lanczos series for Gamma(x) with x >= 0.5."""
    z = x - F.lit(1.0)
    series = F.lit(_LANCZOS_COEF[0])
    for i, c in enumerate(_LANCZOS_COEF[1:], start=1):
        series = series + F.lit(c) / (z + F.lit(float(i)))
    t = z + F.lit(_LANCZOS_G + 0.5)
    # t^(z+0.5) * exp(-t) computed in log space so large arguments do not
    # overflow before the product is formed.
    return F.lit(_SQRT_2PI) * F.exp((z + F.lit(0.5)) * F.log(t) - t) * series


def gamma_fn(x: Column) -> Column:
    """Gamma(x) for real x; NULL at the poles (0, -1, -2, ...) and for NULL.

    Uses the reflection formula below 0.5.
    """
    x = x.cast("double")
    reflected = F.lit(math.pi) / (
        F.sin(F.lit(math.pi) * x) * _gamma_positive(F.lit(1.0) - x)
    )
    is_pole = (x <= F.lit(0.0)) & (x == F.floor(x))
    return (
        F.when(x.isNull() | is_pole, F.lit(None).cast("double"))
        .when(x < F.lit(0.5), reflected)
        .otherwise(_gamma_positive(x))
    )


def _erf_series(x: Column, terms: int = 90) -> Column:
    """erf(x) by the all-positive series 2/sqrt(pi) e^{-x^2} sum 2^n x^(2n+1)/(2n+1)!!.

    Terms are accumulated with a higher-order ``aggregate`` so the
    expression stays small; it is accurate for |x| below about 3.
    """
    x2 = x * x
    acc = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.struct(x.alias("term"), x.alias("total")),
        lambda s, n: F.struct(
            (s["term"] * F.lit(2.0) * x2 / (F.lit(2.0) * n + F.lit(1.0))).alias("term"),
            (s["total"] + s["term"] * F.lit(2.0) * x2 / (F.lit(2.0) * n + F.lit(1.0))).alias(
                "total"
            ),
        ),
    )["total"]
    return F.lit(_TWO_OVER_SQRT_PI) * F.exp(-x2) * acc


def _erfcx_continued_fraction(x: Column, depth: int = 160) -> Column:
    """Scaled complementary error function exp(x^2) erfc(x) for x >= 2.5.

    Laplace continued fraction erfcx(x) = (1/sqrt(pi)) / (x + (1/2)/(x + 1/(x
    + (3/2)/(x + ...)))), evaluated from the tail with ``aggregate``.
    """
    tail = F.aggregate(
        F.sequence(F.lit(depth), F.lit(1), F.lit(-1)),
        F.lit(0.0),
        lambda acc, k: (k.cast("double") / F.lit(2.0)) / (x + acc),
    )
    return F.lit(1.0 / math.sqrt(math.pi)) / (x + tail)


def erfcx(x: Column) -> Column:
    """exp(x^2) * erfc(x), finite for large positive x (no 0/0 in ratios)."""
    x = x.cast("double")
    small = F.exp(x * x) * (F.lit(1.0) - _erf_series(x))
    return F.when(x >= F.lit(2.5), _erfcx_continued_fraction(x)).otherwise(small)


def erfc(x: Column) -> Column:
    """Complementary error function for any real x."""
    x = x.cast("double")
    ax = F.abs(x)
    upper = F.exp(-ax * ax) * _erfcx_continued_fraction(ax)
    positive = F.when(ax >= F.lit(2.5), upper).otherwise(F.lit(1.0) - _erf_series(ax))
    return F.when(x >= F.lit(0.0), positive).otherwise(F.lit(2.0) - positive)


def normal_pdf(u: Column) -> Column:
    """Standard normal density."""
    return F.exp(-u * u / F.lit(2.0)) / F.lit(_SQRT_2PI)


def normal_hazard(u: Column) -> Column:
    """phi(u) / (1 - Phi(u)), the standard normal hazard (inverse Mills ratio).

    In the upper tail it is sqrt(2/pi) / erfcx(u/sqrt 2), which never forms
    0/0; elsewhere the density is divided by the tail probability directly.
    """
    u = u.cast("double")
    x = u / F.lit(_SQRT_2)
    tail = erfc(x) / F.lit(2.0)
    return F.when(
        x >= F.lit(2.5), F.lit(math.sqrt(2.0 / math.pi)) / _erfcx_continued_fraction(x)
    ).otherwise(normal_pdf(u) / tail)
