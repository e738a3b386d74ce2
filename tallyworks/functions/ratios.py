"""Percentage and baseline comparison metrics for reports.

Comparisons take the rounded percentages shown in the report and use decimal arithmetic, so readers can reproduce
them and ties round consistently.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str


def percent(part: Operand, whole: Operand, decimals: int = 1) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half up; null if ``whole`` is zero or null."""
    return F.round(F.try_divide(part, whole) * 100, decimals)


def rate(part: Operand, whole: Operand, decimals: int = 1) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half even; 0 if ``whole`` is zero or null."""
    return _round_or_zero(F.try_divide(part, whole) * 100, decimals)


def lift(value: Operand, baseline: Operand) -> Column:
    """Return the ratio of ``value`` to ``baseline``, to one decimal place; 0 if ``baseline`` is zero or null."""
    return _round_or_zero(F.try_divide(_to_decimal(value), _to_decimal(baseline)))


def delta(value: Operand, baseline: Operand) -> Column:
    """Return ``value`` minus ``baseline`` in percentage points, to one decimal place."""
    return F.bround(_to_decimal(value) - _to_decimal(baseline), 1).cast("double")


def reduction(baseline: Operand, value: Operand) -> Column:
    """Return the percentage decrease from ``baseline``, to one decimal place; 0 if ``baseline`` is zero or null."""
    decimal_baseline = _to_decimal(baseline)
    return _round_or_zero(
        F.try_divide((decimal_baseline - _to_decimal(value)) * 100, decimal_baseline)
    )


def _to_decimal(operand: Operand) -> Column:
    return (F.col(operand) if isinstance(operand, str) else operand).cast(
        "decimal(20, 4)"
    )


def _round_or_zero(value: Column, decimals: int = 1) -> Column:
    return F.zeroifnull(F.bround(value, decimals).cast("double"))
