"""KPI calculation, traffic light statuses and shortfall alerts."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, fill_gaps, union_all
from tallyworks.functions.cells import blank_to_null, to_number
from tallyworks.functions.periods import GRAINS, PERIOD_LENGTHS, period_start
from tallyworks.functions.ratios import rate
from tallyworks.operators.cell_types import unpivot_cells
from tallyworks.operators.frequent_items import EXTRA_AGGREGATIONS
from tallyworks.operators.joins import null_safe_join
from tallyworks.operators.mergeable import Aggregation, apply_aggregation
from tallyworks.operators.ordering import (
    exact_quantiles,
    exact_quantiles_from_slices,
    with_slice,
)
from tallyworks.scratch import materialize

# Maps each built-in aggregation to its SQL expression over the column statistics.
AGGREGATIONS = {
    "sum": "total",
    "mean": "total / numbers",
    "average": "total / numbers",
    "count": "numbers",
    "count_distinct": "coalesce(distinct_cells, 0)",
    "min": "minimum",
    "max": "maximum",
    "median": "median",
}
DEFINITION_COLUMNS = """
    kpi_id bigint, name string, column_name string, aggregation string, target double, warning_pct double,
    critical_pct double, higher_is_better boolean"""
STATUSES = ("GREEN", "YELLOW", "RED", "NO_TARGET", "ERROR")
DEFINITION_DEFAULTS = {
    "aggregation": "sum",
    "warning_pct": 0.9,
    "critical_pct": 0.8,
    "higher_is_better": True,
}
# Alert when a value falls below this fraction of its target.
DEFAULT_ALERT_THRESHOLD = Decimal("0.9")
# All-null placeholder for any column that a KPI references but is missing from the input.
_MISSING_COLUMN = "_absent"
_ERROR_MESSAGE_SQL = """
    CASE WHEN NOT _is_known THEN concat('There is no aggregation called ', aggregation)
         WHEN measured IS NULL THEN concat('There are no numbers in the column ', column_name)
         WHEN abs(measured) >= double('inf') THEN 'The numbers are too large to add up' END"""
_ROLLUP_AGGREGATES = {
    "rows": "sum(rows)",
    "total": "sum(total)",
    "minimum": "min(minimum)",
    "maximum": "max(maximum)",
}


def traffic_light_status(
    actual: Column,
    target: Column,
    warning: Column | Decimal = Decimal("0.9"),
    critical: Column | Decimal = Decimal("0.8"),
    higher_is_better: Column | bool = True,
) -> Column:
    """Return GREEN if ``actual`` meets the target, YELLOW if it is within tolerance, and RED otherwise.

    When higher is better, a value is within tolerance if it reaches ``target * warning`` or ``target * critical``.
    When lower is better, it is within tolerance if it is at most ``target / warning``.
    """
    is_higher_better = F.lit(higher_is_better)
    on_target = F.when(is_higher_better, actual >= target).otherwise(actual <= target)
    within_tolerance = F.when(
        is_higher_better, actual >= F.least(target * warning, target * critical)
    ).otherwise(actual <= F.try_divide(target, F.lit(warning)))
    return F.when(on_target, "GREEN").when(within_tolerance, "YELLOW").otherwise("RED")


def track_kpis(
    definitions_df: DataFrame,
    df: DataFrame,
    by: Mapping[str, Column] | None = None,
    custom: Mapping[str, Aggregation] = EXTRA_AGGREGATIONS,
) -> DataFrame:
    """Evaluate all KPI definitions against ``df`` in a single scan of the referenced columns.

    An invalid KPI gets the status ERROR and an error message, and does not affect the others.

    Args:
        definitions_df: ``kpi_id, name, column_name, aggregation, target, warning_pct, critical_pct`` and
            ``higher_is_better``, where null means the default. May include an ``error`` column from parsing.
        df: The input data, with columns of any type.
        by: Named grouping expressions over ``df``, such as a period or a dimension. Each KPI is evaluated
            for each combination of their values.
        custom: Additional aggregations by name. Each receives a column's non-blank values as strings and
            requires a separate scan.
    """
    by = by or {}
    kpis_df = definitions_df.fillna(DEFINITION_DEFAULTS).withColumn(
        "_source",
        F.when(F.col("column_name").isin(df.columns), F.col("column_name")).otherwise(
            _MISSING_COLUMN
        ),
    )
    parse_error_sql = "error" if "error" in kpis_df.columns else "NULL"
    when_clauses = " ".join(
        f"WHEN '{name}' THEN double({statistic})"
        for name, statistic in AGGREGATIONS.items()
    )
    requested_aggs = kpis_df.select("_source", "aggregation").distinct().collect()
    group_exprs = {f"_by_{name}": value for name, value in by.items()}
    prepared_df = df.withColumns(group_exprs | {_MISSING_COLUMN: F.lit(None)})
    stats_df = _compute_column_statistics(
        requested_aggs, prepared_df, list(group_exprs)
    ).withColumnRenamed("column_name", "_source")
    flagged_df = kpis_df.withColumn(
        "_is_known", F.col("aggregation").isin(*AGGREGATIONS, *custom)
    )
    joined_df = flagged_df.join(stats_df, "_source", "inner" if by else "left")
    evaluated_df = _with_custom_aggregations(
        joined_df, requested_aggs, prepared_df, list(group_exprs), custom
    ).selectExpr(
        "*",
        f"CASE aggregation {when_clauses} ELSE _custom END AS measured",
        f"coalesce({parse_error_sql}, {_ERROR_MESSAGE_SQL}) AS fault",
        "if(fault IS NULL, measured, NULL) AS actual",
    )
    status = traffic_light_status(
        *map(
            F.col,
            ("actual", "target", "warning_pct", "critical_pct", "higher_is_better"),
        )
    )
    return evaluated_df.withColumn("light", status).selectExpr(
        *(f"_by_{name} AS {name}" for name in by),
        "kpi_id",
        "name",
        "column_name",
        "aggregation",
        "actual",
        "target",
        "actual - target AS variance",
        "if(target = 0 AND actual IS NOT NULL, 0D, try_divide(actual - target, target) * 100) AS variance_pct",
        "CASE WHEN actual IS NULL THEN 'ERROR' WHEN target IS NULL THEN 'NO_TARGET' ELSE light END AS status",
        "fault AS error",
    )


def kpi_trends(
    definitions_df: DataFrame, df: DataFrame, date_col: Column, period: str = "monthly"
) -> DataFrame:
    """Run :func:`track_kpis` for each ``period_start`` that has data, excluding rows where ``date_col`` is null.

    ``change`` is the difference from the previous calendar period, or null if that period has no value.
    """
    if period not in PERIOD_LENGTHS:
        raise ValueError(
            f"Unknown period {period!r}; choose from {', '.join(PERIOD_LENGTHS)}"
        )
    dated_df = df.withColumn("_day", date_col).filter("_day IS NOT NULL")
    kpis_df = track_kpis(
        definitions_df, dated_df, {"period_start": period_start("_day", period)}
    )
    previous = F.lag(F.struct("period_start", "actual")).over(
        Window.partitionBy("kpi_id").orderBy("period_start")
    )
    is_consecutive = (
        f"_before.period_start + INTERVAL {PERIOD_LENGTHS[period]} = period_start"
    )
    return kpis_df.withColumn("_before", previous).selectExpr(
        "* EXCEPT (_before)",
        f"if({is_consecutive}, actual - _before.actual, NULL) AS change",
    )


def kpi_health(kpis_df: DataFrame) -> DataFrame:
    """Return one row with the count of each status and ``health_score``, the percentage of all KPIs that are GREEN."""
    count_exprs = {
        status.lower(): f"count_if(status = '{status}')" for status in STATUSES
    }
    counts_df = aggregate(kpis_df, [], total_kpis="count(*)", **count_exprs)
    return counts_df.withColumn("health_score", rate("green", "total_kpis"))


def kpis_by_period(
    df: DataFrame,
    time_col: str,
    value_col: str,
    entity_col: str,
    dimensions: Sequence[str] = (),
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate ``value_col`` and count distinct entities by grain, period and dimensions.

    The result has ``rows, entities, total, mean, minimum, maximum`` and the exact ``median``; ``total`` keeps the type
    of ``value_col``. ``time_col`` is a timestamp without time zone. Rows with a null time or value are excluded.
    """
    hour = period_start(time_col, "hourly").alias("_hour")
    non_null_df = df.dropna(subset=[time_col, value_col])
    values_df = materialize(
        non_null_df.select(
            *dimensions,
            hour,
            F.col(value_col).alias("number"),
            F.col(entity_col).alias("_who"),
        )
    )
    keys = ["grain", "period_start", *dimensions]

    totals_df = aggregate(
        _explode_grains(_aggregate_hourly(values_df, dimensions, grains), grains),
        keys,
        **_ROLLUP_AGGREGATES,
        mean="double(sum(total)) / sum(rows)",
        entities="sum(newcomers[grain])",
    )
    hourly_counts_df = aggregate(
        values_df, [*dimensions, "_hour", "number"], occurrences="count(*)"
    )
    sliced_df = _explode_grains(
        with_slice(materialize(hourly_counts_df), "number"), grains
    )
    return null_safe_join(
        totals_df, exact_quantiles_from_slices(sliced_df, keys, {"median": 0.5}), keys
    )


def shortfall_alerts(
    daily_df: DataFrame,
    measure: str,
    window: int = 28,
    threshold: Decimal = DEFAULT_ALERT_THRESHOLD,
) -> DataFrame:
    """Return the days on which ``measure`` is below ``threshold`` times its mean over the preceding ``window`` days.

    Alerts require a positive mean. ``daily_df`` must have at most one row per ``day``; missing days count as 0 and
    can also trigger alerts. Decimal measures are compared exactly.
    """
    window_sql = f"(ORDER BY day ROWS BETWEEN {window:d} PRECEDING AND 1 PRECEDING)"
    return (
        fill_gaps(daily_df, [], "day", "1 day")
        .selectExpr("day", f"coalesce({measure}, 0) AS actual")
        .selectExpr(
            "*",
            f"sum(actual) OVER {window_sql} AS earlier_total",
            f"count(*) OVER {window_sql} AS earlier_days",
        )
        .filter(f"earlier_days = {window:d} AND earlier_total > 0")
        .filter(F.col("actual") * window < F.col("earlier_total") * threshold)
        .selectExpr(
            "day",
            f"double(actual) AS {measure}",
            "double(earlier_total) / earlier_days AS target",
            "(target - double(actual)) / target * 100 AS shortfall_pct",
        )
    )


def shortfall_factors(
    daily_df: DataFrame, measure: str, dimension: str, top_n: int = 3, window: int = 28
) -> DataFrame:
    """Return the ``top_n`` values of ``dimension`` by shortfall for each day with an alert on the total.

    ``daily_df`` has one row per dimension value and ``day``. Each value's target is its own trailing mean, so the
    shortfalls and surpluses sum to the day's total shortfall. ``share_pct`` is the value's share of that total.
    """
    segments_df = materialize(daily_df)
    alerts_df = shortfall_alerts(
        aggregate(segments_df, ["day"], total=f"sum({measure})"), "total", window
    )
    exploded_df = segments_df.selectExpr(
        dimension, measure, f"posexplode(sequence(day, day + {window:d})) AS (age, day)"
    )
    comparison_df = aggregate(
        exploded_df,
        ["day", dimension],
        actual=f"coalesce(sum(if(age = 0, {measure}, NULL)), 0)",
        earlier_total=f"coalesce(sum(if(age > 0, {measure}, NULL)), 0)",
    )
    return (
        comparison_df.selectExpr("*", f"earlier_total - actual * {window:d} AS gap")
        .filter("gap > 0")
        .join(alerts_df.selectExpr("day", "target - total AS day_shortfall"), "day")
        .selectExpr(
            "day",
            f"row_number() OVER (PARTITION BY day ORDER BY gap DESC, {dimension} NULLS LAST) AS rank",
            dimension,
            f"double(actual) AS {measure}",
            f"double(earlier_total) / {window:d} AS target",
            f"double(gap) / {window:d} / day_shortfall * 100 AS share_pct",
        )
        .filter(f"rank <= {top_n:d}")
    )


def _aggregate_hourly(
    values_df: DataFrame, dimensions: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Aggregate by hour. For each grain, ``newcomers`` counts the entities seen for the first time in that period.

    Unlike distinct counts, first-seen counts are additive across hours. Each entity's window partition has at most
    one row per hour.
    """
    entity_hours_df = aggregate(
        values_df,
        [*dimensions, "_who", "_hour"],
        rows="count(*)",
        total="sum(number)",
        minimum="min(number)",
        maximum="max(number)",
    ).withColumn(
        "_last_seen",
        F.lag("_hour").over(Window.partitionBy(*dimensions, "_who").orderBy("_hour")),
    )
    last_seen = F.col("_last_seen")
    first_seen_counts = [
        F.count(
            F.when(
                last_seen.isNull() | (last_seen < _truncate_to_grain(grain)),
                F.col("_who"),
            )
        )
        for grain in grains
    ]
    return entity_hours_df.groupBy(*dimensions, "_hour").agg(
        F.map_from_arrays(F.lit(list(grains)), F.array(*first_seen_counts)).alias(
            "newcomers"
        ),
        *(F.expr(sql).alias(name) for name, sql in _ROLLUP_AGGREGATES.items()),
    )


def _explode_grains(hourly_df: DataFrame, grains: Sequence[str]) -> DataFrame:
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), _truncate_to_grain(grain).alias("period_start")
        )
        for grain in grains
    ]
    return hourly_df.select(F.inline(F.array(*periods)), "*")


def _truncate_to_grain(grain: str) -> Column:
    return period_start("_hour", grain).cast("timestamp_ntz")


def _with_custom_aggregations(
    kpis_df: DataFrame,
    requested_aggs: Sequence[Row],
    df: DataFrame,
    group_cols: Sequence[str],
    custom: Mapping[str, Aggregation],
) -> DataFrame:
    """Add a ``_custom`` column with the value of each KPI that uses a ``custom`` aggregation."""
    result_dfs = []
    for name, aggregation in custom.items():
        if columns := [
            column for column, agg_name in requested_aggs if agg_name == name
        ]:
            cells_df = unpivot_cells(df, columns, group_cols).withColumnRenamed(
                "column_name", "_source"
            )
            values_df = apply_aggregation(
                cells_df, [*group_cols, "_source"], blank_to_null("cell"), aggregation
            )
            labelled_df = values_df.withColumn("aggregation", F.lit(name))
            result_dfs.append(
                labelled_df.selectExpr(
                    *group_cols, "_source", "aggregation", "double(value) AS _custom"
                )
            )
    if not result_dfs:
        return kpis_df.withColumn("_custom", F.lit(None))
    return null_safe_join(
        kpis_df, union_all(result_dfs), [*group_cols, "_source", "aggregation"], "left"
    )


def _compute_column_statistics(
    requested_aggs: Sequence[Row], df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row of statistics per group and requested column.

    String values are shuffled only for distinct counts, and medians are computed only where requested.
    """

    def is_requested(aggregation: str) -> Column:
        return F.col("column_name").isin(
            [column for column, agg_name in requested_aggs if agg_name == aggregation]
        )

    cells_df = unpivot_cells(
        df,
        sorted({column for column, _ in requested_aggs}) or [_MISSING_COLUMN],
        group_cols,
    )
    text = F.when(is_requested("count_distinct"), F.col("cell"))
    values_df = cells_df.select(
        *group_cols,
        "column_name",
        to_number("cell").alias("number"),
        text.alias("text"),
    )
    counts_df = materialize(
        aggregate(values_df, values_df.columns, occurrences="count(*)")
    )
    keys = [*group_cols, "column_name"]
    stats_df = aggregate(
        counts_df,
        keys,
        numbers="sum(if(number IS NULL, NULL, occurrences))",
        total="sum(number * occurrences)",
        minimum="min(number)",
        maximum="max(number)",
        distinct_cells="count(text)",
    )
    medians_df = exact_quantiles(
        counts_df.filter(is_requested("median")), keys, {"median": 0.5}
    )
    return null_safe_join(stats_df, medians_df, keys, "left")
