"""Period-over-period revenue and customer metrics, and top accounts by revenue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.functions.quoting import sql_literal
from tallyworks.operators.revenue import deduplicate_orders

# Maps each grain to its truncation unit and its length in months.
_GRAINS = {"monthly": ("month", 1), "quarterly": ("quarter", 3), "yearly": ("year", 12)}


def aggregate_daily_user_revenue(purchases_df: DataFrame) -> DataFrame:
    """Return the exact ``revenue`` and the number of priced ``orders`` per ``user_id`` (including null) and ``day``."""
    orders_df = deduplicate_orders(
        purchases_df.filter("ordered_at IS NOT NULL"),
        "user_id",
        "date(ordered_at) AS day",
        "amount",
    )
    return aggregate(
        orders_df, ["user_id", "day"], revenue="sum(amount)", orders="count(amount)"
    )


def compare_periods(user_daily_df: DataFrame, report_date: date) -> DataFrame:
    """Compute period-over-period metrics for every month, quarter and year from the earliest day to ``report_date``.

    ``user_daily_df`` is the output of :func:`aggregate_daily_user_revenue` and must have no days after ``report_date``.

    Each row has revenue, customers and new customers, plus the previous-period and prior-year revenue (null if there
    is no such period) and the growth over each. An incomplete period is compared with the same period-to-date range
    of the earlier periods, so that a partial month does not appear as a decline.
    """
    first_day = user_daily_df.agg(F.min("day")).first()[0]
    report_date_sql = sql_literal(report_date)
    daily_df = _explode_grains(
        aggregate(user_daily_df, ["day"], revenue="sum(revenue)"), "day"
    )

    def shift_revenue(months_sql: str, alias: str) -> DataFrame:
        # The second condition includes the whole earlier month when the report date is a month end.
        within_cutoff = f"day <= add_months({report_date_sql}, -{months_sql}) OR day < add_months({report_date_sql} + 1, -{months_sql})"
        shifted_period_sql = f"add_months(period_start, {months_sql}) AS period_start"
        return daily_df.filter(within_cutoff).selectExpr(
            "grain", shifted_period_sql, f"revenue AS {alias}"
        )

    user_months_df = (
        user_daily_df.filter("user_id IS NOT NULL")
        .selectExpr("user_id", "trunc(day, 'month') AS month")
        .distinct()
    )
    flagged_df = user_months_df.selectExpr(
        "*", "month = min(month) OVER (PARTITION BY user_id) AS is_first"
    )
    keys = ["grain", "period_start"]
    customers_df = aggregate(
        _explode_grains(flagged_df, "month"),
        ["user_id", *keys],
        is_new="bool_or(is_first)",
    )
    combined_df = union_all(
        [
            daily_df,
            shift_revenue("months", "previous"),
            shift_revenue("12", "year_ago"),
            customers_df,
        ]
    )
    sum_exprs = {name: f"sum({name})" for name in ("revenue", "previous", "year_ago")}
    totals_df = aggregate(
        combined_df,
        keys,
        **sum_exprs,
        customers="count(user_id)",
        new_customers="count_if(is_new)",
    )

    first_day_sql = f"date({sql_literal(first_day)})"
    months_df = user_daily_df.sparkSession.range(1).selectExpr(
        f"explode(sequence(trunc({first_day_sql}, 'month'), {report_date_sql}, INTERVAL 1 MONTH)) AS month"
    )
    calendar_df = _explode_grains(months_df, "month").drop("month").distinct()
    filled_df = calendar_df.join(totals_df, keys, "left").selectExpr(
        *keys,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("revenue", "customers", "new_customers")
        ),
        f"if(period_start > {first_day_sql}, coalesce(previous, 0), NULL) AS previous",
        f"if(add_months(period_start, months - 12) > {first_day_sql}, coalesce(year_ago, 0), NULL) AS year_ago",
    )
    return filled_df.selectExpr(
        *keys,
        "double(revenue) AS revenue",
        "customers",
        "new_customers",
        "double(previous) AS previous_revenue",
        "double(year_ago) AS year_ago_revenue",
        "try_divide(double(revenue - previous), double(previous)) * 100 AS growth_pct",
        "try_divide(double(revenue - year_ago), double(year_ago)) * 100 AS yoy_pct",
    )


def top_accounts(
    user_daily_df: DataFrame, period_col: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users by revenue per ``period_col`` from the output of :func:`aggregate_daily_user_revenue`.

    Ties are broken by the lowest ``user_id``. ``share_pct`` is the share of the period's total revenue, including
    orders without a user, and is null unless that total is positive. Spark applies the top-N limit within each task
    before ranking the whole period.
    """
    accounts_df = aggregate(
        user_daily_df.filter("orders > 0"),
        [period_col, "user_id"],
        orders="sum(orders)",
        revenue="sum(revenue)",
    )
    period_totals_df = F.broadcast(
        aggregate(accounts_df, [period_col], whole="sum(revenue)")
    )
    window_sql = (
        f"PARTITION BY {period_col} ORDER BY user_id IS NULL, revenue DESC, user_id"
    )
    top_accounts_df = accounts_df.withColumn(
        "rank", F.expr(f"row_number() OVER ({window_sql})")
    ).filter(f"rank <= {top_n:d}")
    share_sql = (
        "if(whole > 0, double(revenue) / double(whole) * 100, NULL) AS share_pct"
    )
    joined_df = top_accounts_df.filter("user_id IS NOT NULL").join(
        period_totals_df, period_col
    )
    return joined_df.selectExpr(
        period_col, "rank", "user_id", "orders", "double(revenue) AS revenue", share_sql
    )


def revenue_by_dimension(
    user_daily_df: DataFrame, users_df: DataFrame, dimension: str
) -> DataFrame:
    """Return revenue and revenue share grouped by a column of ``users_df``.

    ``user_daily_df`` is the output of :func:`aggregate_daily_user_revenue`. Unmatched users are grouped under null.
    """
    user_revenue_df = aggregate(user_daily_df, ["user_id"], revenue="sum(revenue)")
    joined_df = user_revenue_df.join(
        users_df.select("user_id", dimension), "user_id", "left"
    )
    return aggregate(
        joined_df,
        [dimension],
        total="coalesce(sum(revenue), 0)",
        customers="count(user_id)",
    ).selectExpr(
        dimension,
        "double(total) AS revenue",
        "customers",
        "try_divide(double(total), double(sum(total) OVER ())) * 100 AS share_pct",
    )


def _explode_grains(df: DataFrame, date_col: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{grain}', trunc({date_col}, '{unit}'), {months}"
        for grain, (unit, months) in _GRAINS.items()
    )
    return df.selectExpr(
        "*", f"stack({len(_GRAINS)}, {stack_args}) AS (grain, period_start, months)"
    )
