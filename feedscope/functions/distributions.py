"""Tail probabilities and quantiles of the distributions used by the statistical tests.

Tail probabilities are computed once per comparison using Commons Math, which ships with Spark. The normal
quantile is computed once per user, so it uses native arithmetic that benefits from Spark's code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wichura (1988), algorithm AS 241: numerator and denominator coefficients of the rational approximations
# to the normal quantile in the central, tail and far-tail regions, in ascending order of degree.
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        0.0012426609473880784,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def _call_special_function(
    cls_name: str, method: str, *arguments: Column | float
) -> Column:
    doubles = [F.lit(argument).cast("double") for argument in arguments]
    return F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{cls_name}"), F.lit(method), *doubles
    ).cast("double")


def t_two_sided(statistic: Column, df: Column) -> Column:
    """Return the two-sided p-value of `statistic` under Student's t-distribution with `df` degrees of freedom."""
    t_squared = statistic * statistic
    # Near 0 the usual argument df / (df + t^2) rounds to 1, so use the complement to preserve precision.
    p_small_t = 1 - _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(t_squared, df + t_squared), 0.5, df / 2
    )
    p_large_t = _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(df, df + t_squared), df / 2, 0.5
    )
    return F.when(t_squared < 1, p_small_t).when(t_squared >= 1, p_large_t)


def normal_two_sided_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at `z`, capped at 1."""
    return F.when(z <= 0, 1.0).when(
        z > 0, _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def chi_square_tail(statistic: Column, df: int) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _call_special_function("Gamma", "regularizedGammaQ", df / 2, statistic / 2)


def kolmogorov_tail(x: Column) -> Column:
    """Return the upper-tail probability of the limiting Kolmogorov distribution.

    Uses one series for x >= 1 and another for x < 1. Each converges to double precision within five terms.
    """
    x_squared = x * x
    terms = range(1, 6)
    large_x_series = sum(
        2 * (-1) ** (k - 1) * F.exp(-2 * k * k * x_squared) for k in terms
    )
    small_x_series = sum(
        F.exp(-(((2 * k - 1) * math.pi) ** 2) / 8 / x_squared) for k in terms
    )
    return (
        F.when(x >= 1, large_x_series)
        .when(x > 0, 1 - math.sqrt(2 * math.pi) / x * small_x_series)
        .when(x <= 0, 1.0)
    )


def _evaluate_rational(coefficients: Sequence[Sequence[float]], x: Column) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coeff: acc * x + coeff, reversed(poly))
        for poly in coefficients
    )
    return numerator / denominator


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile of a probability strictly between 0 and 1."""
    offset = probability - 0.5
    r = F.sqrt(-F.log(F.when(offset < 0, probability).otherwise(1 - probability)))
    tail = F.when(r <= 5, _evaluate_rational(_TAIL_COEFFICIENTS, r - 1.6)).otherwise(
        _evaluate_rational(_FAR_TAIL_COEFFICIENTS, r - 5)
    )
    central = offset * _evaluate_rational(
        _CENTRAL_COEFFICIENTS, 0.180625 - offset * offset
    )
    return F.when(F.abs(offset) <= 0.425, central).otherwise(F.signum(offset) * tail)
