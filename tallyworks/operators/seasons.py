"""Seasonally adjusted alert thresholds that avoid false alerts on days with predictably low activity."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyworks.frames import fill_gaps
from tallyworks.functions.quoting import sql_literal
from tallyworks.operators.kpis import DEFAULT_ALERT_THRESHOLD

# SQL expressions for a day's position within each seasonal cycle.
SEASON_EXPRESSIONS = {
    "weekly": "dayofweek(day)",
    "monthly": "dayofmonth(day)",
    "yearly": "month(day)",
}


def seasonal_targets(
    daily: DataFrame,
    by: Sequence[str],
    measure: str,
    end_date: date,
    season: str = "weekly",
    window_days: int = 28,
    warmup_days: int = 56,
    threshold: Decimal = DEFAULT_ALERT_THRESHOLD,
) -> DataFrame:
    """Compute each day's ``baseline``, ``season_factor``, ``target`` (their product) and alert flags.

    ``daily`` must have at most one row per group and ``day``. Each series is zero-filled from its first day through
    ``end_date``, and its first ``warmup_days`` days are used only as history. The baseline is the mean of the
    preceding ``window_days`` days. The seasonal factor is the mean of all prior days at the same position in the
    cycle divided by the mean of all prior days, or 1 if undefined.

    ``alert`` flags values below ``threshold`` times the target; ``flat_alert`` uses the baseline instead.
    A day never contributes to its own target, and integer measures are compared using exact arithmetic.
    """
    if season not in SEASON_EXPRESSIONS:
        raise ValueError(
            f"Unknown season {season!r}; choose from {', '.join(SEASON_EXPRESSIONS)}"
        )
    if not 0 < window_days <= warmup_days:
        raise ValueError("The history must be at least as long as the window")

    def trailing_window_sql(days: int | str, *extra_keys: str) -> str:
        partition = ", ".join([*by, *extra_keys]) or "NULL"
        return f"OVER (PARTITION BY {partition} ORDER BY day ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"

    numeric_type = (
        "decimal(38, 0)"
        if isinstance(daily.schema[measure].dataType, IntegralType)
        else "double"
    )
    numerator, denominator = Decimal(str(threshold)).as_integer_ratio()
    return (
        fill_gaps(
            daily.filter(f"day <= {sql_literal(end_date)}"),
            by,
            "day",
            "1 day",
            end_date,
        )
        .selectExpr(*by, "day", f"coalesce({measure}, 0) AS actual")
        .selectExpr(
            "*",
            f"sum(actual) {trailing_window_sql(window_days)} AS recent_total",
            f"sum(actual) {trailing_window_sql('UNBOUNDED')} AS total",
            f"count(*) {trailing_window_sql('UNBOUNDED')} AS days",
            f"sum(actual) {trailing_window_sql('UNBOUNDED', SEASON_EXPRESSIONS[season])} AS like_total",
            f"count(*) {trailing_window_sql('UNBOUNDED', SEASON_EXPRESSIONS[season])} AS like_days",
        )
        .filter(f"days >= {warmup_days:d}")
        .selectExpr(
            "*",
            f"if(like_days = 0 OR total = 0, 1, CAST(like_total AS {numeric_type}) * days) AS factor_top",
            f"if(like_days = 0 OR total = 0, 1, CAST(total AS {numeric_type}) * like_days) AS factor_bottom",
            f"CAST(actual AS {numeric_type}) * {window_days * denominator:d} AS reached",
            f"CAST(recent_total AS {numeric_type}) * {numerator:d} AS expected",
        )
        .selectExpr(
            *by,
            "day",
            f"actual AS {measure}",
            f"double(recent_total) / {window_days:d} AS baseline",
            "double(factor_top) / double(factor_bottom) AS season_factor",
            "baseline * season_factor AS target",
            "signum(reached * factor_bottom - expected * factor_top) * signum(factor_bottom) < 0 AS alert",
            "reached < expected AS flat_alert",
        )
    )
