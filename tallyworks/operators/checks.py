"""Data quality checks. Each returns rows with a ``status`` of pass, warn or fail rather than raising an error."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.functions.quoting import identifier, sql_literal


@dataclass(frozen=True)
class TableCheck:
    """A table-level check: a SQL aggregate, the comparison it must satisfy, and a description of the metric."""

    measure: str
    requirement: str
    subject: str


def row_count(minimum: int = 1000) -> TableCheck:
    """Build a check that the table has at least ``minimum`` rows."""
    return TableCheck("count(*)", f">= {minimum}", "number of rows")


def null_rate(column: str, maximum: float = 0.05) -> TableCheck:
    """Build a check that the fraction of nulls in ``column`` is at most ``maximum``."""
    null_count_sql = f"count_if({identifier(column)} IS NULL)"
    return TableCheck(
        f"try_divide({null_count_sql}, count(*))",
        f"<= {maximum}",
        f"null fraction of {column}",
    )


def freshness_check(
    column: str, now: datetime, maximum_hours: float = 72
) -> TableCheck:
    """Build a check that the latest value in ``column`` is at most ``maximum_hours`` old. Dates count as midnight."""
    age_sql = f"{sql_literal(now)} - CAST(max({identifier(column)}) AS TIMESTAMP_NTZ)"
    age_hours_sql = f"double(CAST({age_sql} AS DECIMAL(20, 6))) / 3600"
    return TableCheck(
        age_hours_sql, f"<= {maximum_hours}", f"age in hours of the newest {column}"
    )


def run_table_checks(
    df: DataFrame, table_name: str, checks: Mapping[str, TableCheck]
) -> DataFrame:
    """Run the named checks in a single scan. A check warns if its requirement is not met or its metric is null."""
    results_sql = ", ".join(
        f"""struct({sql_literal(name)} AS check_name, double({check.measure}) AS observed,
                   {check.measure} {check.requirement} AS met,
                   {sql_literal(check.subject)} AS subject, {sql_literal(check.requirement)} AS requirement)"""
        for name, check in checks.items()
    )
    return (
        aggregate(df, [], results=f"array({results_sql})")
        .selectExpr("inline(results)")
        .selectExpr(
            f"{sql_literal(table_name)} AS table_name",
            "check_name",
            "observed",
            "if(met, 'pass', 'warn') AS status",
            """concat(subject, ' is ', coalesce(format_number(observed, '0.####'), 'unknown'),
                      '; expected ', requirement) AS detail""",
        )
    )


def check_rate_bounds(
    metrics: DataFrame, by: Sequence[str], rate_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null percentage in ``rate_columns``. Values outside 0 to 100 are invalid and fail."""
    return (
        metrics.unpivot(list(by), list(rate_columns), "metric", "rate")
        .filter("rate IS NOT NULL")
        .selectExpr("*", "if(rate BETWEEN 0 AND 100, 'pass', 'fail') AS status")
    )


def positive_lift_status(column: str) -> Column:
    """Return a status column that warns when the lift is not positive, which suggests an empty or inactive cohort."""
    return F.expr(f"if({identifier(column)} > 0, 'pass', 'warn')")


def check_totals_reconcile(dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Warn for each group where the sum of ``whole`` differs from the sum of ``parts``.

    Each DataFrame must have the ``by`` columns, plus ``whole``, ``parts`` or both.
    """
    totals = aggregate(
        union_all(dfs),
        by,
        whole="coalesce(sum(whole), 0)",
        parts="coalesce(sum(parts), 0)",
    )
    return totals.selectExpr("*", "if(whole = parts, 'pass', 'warn') AS status")


def check_period_change(
    series: DataFrame,
    by: Sequence[str],
    period: str,
    measure: str,
    maximum: float = 0.5,
) -> DataFrame:
    """Warn where ``measure`` changes period over period by more than the fraction ``maximum``.

    ``series`` must have one row per group and period, without gaps. A row passes if the previous value is null or zero.
    """
    previous = F.lag(measure).over(Window.partitionBy(*by).orderBy(period))
    return (
        series.withColumn("previous", previous)
        .selectExpr(
            "*",
            f"try_divide(abs({identifier(measure)} - previous), previous) AS change",
        )
        .withColumn(
            "status", F.when(F.col("change") > maximum, "warn").otherwise("pass")
        )
    )


def summarize_checks(results: DataFrame) -> DataFrame:
    """Return one row with the counts of checks, failures and warnings. ``passed`` is true if no check failed."""
    return aggregate(
        results,
        [],
        checks="count(*)",
        failures="count_if(status = 'fail')",
        warnings="count_if(status = 'warn')",
        passed="count_if(status = 'fail') = 0",
    )
