"""Business metrics: revenue, order KPIs, customer acquisition and churn, and active users."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, repartition_if_small
from tallyworks.functions.cells import blank_to_null
from tallyworks.functions.periods import period_start
from tallyworks.functions.quoting import sql_literal
from tallyworks.operators import activity, kpis, period_comparison, revenue
from tallyworks.operators.joins import detect_hot_keys, salted_join
from tallyworks.plans.inputs import ROW_ID, load_export
from tallyworks.scratch import materialize
from tallyworks.settings import DEFAULT_SETTINGS
from tallyworks.sources.publishing import publish_json
from tallyworks.sources.warehouse import Warehouse, read_table


def kpi_by_period(
    spark: SparkSession, warehouse_dir: str, target_order: Decimal = Decimal(70)
) -> DataFrame:
    """Return paid-order KPIs by sign-up source at every grain from hourly to yearly.

    The traffic-light ``status`` compares average order value with ``target_order``.
    """
    tables = Warehouse(spark, warehouse_dir)
    paid_df = tables["purchases"].filter("ordered_at IS NOT NULL AND amount > 0")
    orders_df = revenue.deduplicate_orders(paid_df, "user_id", "ordered_at", "amount")
    sources_df = tables["users"].select("user_id", "signup_source")
    enriched_df = salted_join(
        orders_df,
        sources_df,
        "user_id",
        detect_hot_keys(paid_df, "user_id"),
        spread_by="order_id",
        how="left",
    )
    periods_df = kpis.kpis_by_period(
        enriched_df, "ordered_at", "amount", "user_id", ["signup_source"]
    )
    # Compare totals rather than means to keep the decimal arithmetic exact.
    status = kpis.traffic_light_status(F.col("total"), F.col("rows") * target_order)
    return periods_df.withColumn("status", status).selectExpr(
        "grain",
        "period_start",
        "signup_source",
        "rows AS orders",
        "entities AS buyers",
        "double(total) AS revenue",
        "mean AS mean_order",
        "median AS median_order",
        "status",
    )


def kpi_by_segment(
    spark: SparkSession, warehouse_dir: str, dimension: str = "plan_tier"
) -> DataFrame:
    """Return each defined KPI and its traffic-light status per account export segment; blanks form one segment."""
    definitions_df = read_table(spark, warehouse_dir, "kpi_definitions")
    accounts_df = repartition_if_small(load_export(spark, warehouse_dir).drop(ROW_ID))
    kpis_df = kpis.track_kpis(
        definitions_df, accounts_df, {"segment": blank_to_null(dimension)}
    )
    return kpis_df.select(
        "segment", "kpi_id", "name", "actual", "variance", "variance_pct", "status"
    )


def kpi_alerts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the days when revenue fell below 90% of the preceding 28-day average, with the shortfall."""
    return kpis.shortfall_alerts(
        revenue.daily_revenue(read_table(spark, warehouse_dir, "purchases")), "revenue"
    )


def kpi_alert_factors(
    spark: SparkSession, warehouse_dir: str, top: int = 3
) -> DataFrame:
    """Return the sign-up sources that contribute most to the shortfall for each revenue alert."""
    tables = Warehouse(spark, warehouse_dir)
    daily_df = revenue.daily_revenue_by(
        tables["purchases"], tables["users"], "signup_source"
    )
    return kpis.shortfall_factors(daily_df, "revenue", "signup_source", top)


def executive_revenue_report(
    spark: SparkSession,
    warehouse_dir: str,
    report_date: date = DEFAULT_SETTINGS.report_date,
    output_dir: str | None = None,
) -> DataFrame:
    """Return revenue and customers by month, quarter and year, with period-over-period and year-over-year growth.

    Publishes a JSON report: the ``headline`` for the year, quarter and month to date and, for the last twelve
    months, the monthly ``trend``, the revenue by sign-up source as ``sources``, and the ten ``top_accounts``.
    """
    tables = Warehouse(spark, warehouse_dir)
    report_date_sql = sql_literal(report_date)
    orders_df = tables["purchases"].filter(
        f"ordered_at < CAST({report_date_sql} + 1 AS TIMESTAMP_NTZ)"
    )
    daily_df = materialize(period_comparison.aggregate_daily_user_revenue(orders_df))
    periods_df = materialize(period_comparison.compare_periods(daily_df, report_date))

    def latest_metric_sql(grain: str, metric: str) -> str:
        return f"max_by({metric}, if(grain = '{grain}', period_start, NULL))"

    headline_df = aggregate(
        periods_df,
        [],
        report_date=report_date_sql,
        revenue_this_year=latest_metric_sql("yearly", "revenue"),
        yearly_change_pct=latest_metric_sql("yearly", "yoy_pct"),
        revenue_this_quarter=latest_metric_sql("quarterly", "revenue"),
        quarterly_change_pct=latest_metric_sql("quarterly", "growth_pct"),
        customers_this_year=latest_metric_sql("yearly", "customers"),
        new_customers_this_month=latest_metric_sql("monthly", "new_customers"),
    )
    lookback_start = F.expr(f"add_months(trunc({report_date_sql}, 'month'), -11)")
    recent_df = daily_df.withColumn("since", lookback_start).filter("day >= since")
    monthly_df = periods_df.filter(
        (F.col("grain") == "monthly") & (F.col("period_start") >= lookback_start)
    )
    sections = {
        "headline": headline_df,
        "trend": monthly_df.drop("grain").orderBy("period_start"),
        "sources": period_comparison.revenue_by_dimension(
            recent_df, tables["users"], "signup_source"
        ),
        "top_accounts": period_comparison.top_accounts(recent_df, "since"),
    }
    publish_json(spark, output_dir, sections)
    return periods_df


def top_accounts(spark: SparkSession, warehouse_dir: str, top: int = 10) -> DataFrame:
    """Return the top accounts by revenue in each quarter, with their share of quarterly revenue."""
    daily_df = period_comparison.aggregate_daily_user_revenue(
        read_table(spark, warehouse_dir, "purchases")
    )
    return period_comparison.top_accounts(
        daily_df.withColumn("quarter", period_start("day", "quarterly")), "quarter", top
    )


def monthly_growth(
    spark: SparkSession, warehouse_dir: str, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Return order count, customer count, revenue and revenue growth per month."""
    return revenue.monthly_growth(read_table(spark, warehouse_dir, "purchases"), since)


def monthly_cohorts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return monthly customer retention counts for cohorts defined by first order month."""
    return revenue.monthly_cohorts(read_table(spark, warehouse_dir, "purchases"))


def running_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each order with the customer's cumulative spend and previous order amount."""
    return revenue.running_totals(read_table(spark, warehouse_dir, "purchases"))


def acquisition_cost(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return marketing spend per new paying customer (CAC) by month and sign-up source."""
    tables = Warehouse(spark, warehouse_dir)
    return revenue.acquisition_cost(tables["users"], tables["purchases"])


def lifetime_value(
    spark: SparkSession, warehouse_dir: str, gross_margin: float = 0.7
) -> DataFrame:
    """Return customer lifetime value (LTV) by sign-up source."""
    tables = Warehouse(spark, warehouse_dir)
    return revenue.lifetime_value(tables["purchases"], tables["users"], gross_margin)


def recurring_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return monthly recurring revenue (MRR) and subscriber counts by plan."""
    return revenue.recurring_revenue(read_table(spark, warehouse_dir, "user_month"))


def period_churn(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the monthly churn rate of paying customers."""
    return revenue.period_churn(read_table(spark, warehouse_dir, "user_month"))


def visitor_conversion(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the daily visitor-to-purchase conversion rate."""
    return activity.visitor_conversion(read_table(spark, warehouse_dir, "events"))


def event_funnel(spark: SparkSession, warehouse_dir: str, hours: int = 24) -> DataFrame:
    """Return the daily view-click-purchase funnel within a window of ``hours``, with median time to convert."""
    steps = {"viewed": "view", "clicked": "click", "purchased": "purchase"}
    funnel_df = activity.ordered_funnel(
        read_table(spark, warehouse_dir, "events"), steps, hours
    )
    rate_exprs = (
        "clicked / viewed AS click_rate",
        "try_divide(purchased, clicked) AS purchase_rate",
    )
    return funnel_df.selectExpr("day", *steps, *rate_exprs, "median_seconds")


def stickiness(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the DAU/MAU ratio, counting any feature action or message send as activity."""
    tables = Warehouse(spark, warehouse_dir)
    actions_df = tables["feature_actions"].selectExpr("user_id", "action_date AS day")
    return activity.stickiness(
        actions_df.unionByName(
            tables["message_sends"].selectExpr("user_id", "send_date AS day")
        )
    )


def approx_active_users(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate DAU, WAU and MAU per product and day from message sends."""
    sends_df = read_table(spark, warehouse_dir, "message_sends").selectExpr(
        "product", "user_id", "send_date AS day"
    )
    return activity.approximate_active_users(sends_df, ["product"]).withColumnRenamed(
        "rows", "batches"
    )
