"""Tail probabilities for hypothesis tests. They are evaluated once per tested group, never per record.

The exact variants call special functions from Apache Commons Math, which ships with Spark.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the normal approximation 26.2.17 in Abramowitz and Stegun: p, then b1 to b5.
_SCALE = 0.2316419
_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# Above this threshold, the t tail is within 1e-8 of the normal tail and the exact formula starts to lose precision.
_NORMAL_APPROX_MIN_DOF = 1e8


def approximate_normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z, with an absolute error below 7.5e-8."""
    t = 1 / (F.abs(z) * _SCALE + 1)
    polynomial = t * _COEFFICIENTS[-1]
    for coefficient in reversed(_COEFFICIENTS[:-1]):
        polynomial = (polynomial + coefficient) * t
    tail_prob = F.exp(z * z / -2) / math.sqrt(math.tau) * polynomial
    return F.when(z < 0, 1 - tail_prob).otherwise(tail_prob)


def approximate_t_p_value(t: Column, df: Column) -> Column:
    """Approximate the two-sided p-value with the normal distribution, shrinking ``t`` slightly when ``df`` <= 30.

    This underestimates the p-value for very small samples (0.009 instead of 0.05 at four degrees of freedom).
    """
    shrinkage = F.when(df <= 30, 1 - 0.25 / df).otherwise(1.0)
    return approximate_normal_tail(F.abs(t) * shrinkage) * 2


def approximate_chi_square_p_value(chi2: Column, df: Column) -> Column:
    """Approximate the chi-square upper tail with the Wilson-Hilferty transformation; ``df`` must be positive."""
    variance = 2 / (df * 9.0)
    return approximate_normal_tail(
        (F.cbrt(chi2 / df) - (1 - variance)) / F.sqrt(variance)
    )


def normal_p_value(z: Column) -> Column:
    """Return the exact two-sided p-value under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def t_p_value(t: Column, df: Column) -> Column:
    """Return the exact two-sided p-value under Student's t distribution."""
    p_value = _call_special_function(
        "Beta", "regularizedBeta", df / (df + t * t), df / 2, F.lit(0.5)
    )
    return F.when(df > _NORMAL_APPROX_MIN_DOF, normal_p_value(t)).otherwise(p_value)


def chi_square_p_value(chi2: Column, df: Column) -> Column:
    """Return the exact upper-tail p-value under the chi-square distribution; ``df`` must be positive."""
    return _call_special_function("Gamma", "regularizedGammaQ", df / 2, chi2 / 2)


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method_name),
        *args,
    )
    all_non_null = sum(args[1:], args[0]).isNotNull()
    return F.when(all_non_null, result.cast("double"))
