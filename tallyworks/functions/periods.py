"""Truncation to calendar periods. Weeks start on Sunday, and results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.quoting import identifier

# Avoid ``date_trunc``: its weeks start on Monday, and it interprets timestamps in the session time zone.
_PERIOD_STARTS = {
    "hourly": "CAST(date({0}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({0}))",
    "daily": "date({0})",
    "weekly": "date_sub(date({0}), dayofweek(date({0})) - 1)",
    "monthly": "trunc(date({0}), 'month')",
    "quarterly": "trunc(date({0}), 'quarter')",
    "yearly": "trunc(date({0}), 'year')",
}
GRAINS = tuple(_PERIOD_STARTS)
# SQL interval for each grain of one day or longer.
PERIOD_LENGTHS = {
    "daily": "1 day",
    "weekly": "7 days",
    "monthly": "1 month",
    "quarterly": "3 months",
    "yearly": "1 year",
}


def period_start(col_name: str, grain: str) -> Column:
    """Truncate a date or timestamp to ``grain``. Return a timestamp for the hourly grain, otherwise a date."""
    if grain not in _PERIOD_STARTS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return F.expr(_PERIOD_STARTS[grain].format(identifier(col_name)))


def week_start(col_name: str) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    return period_start(col_name, "weekly")


def month_start(col_name: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return period_start(col_name, "monthly")
