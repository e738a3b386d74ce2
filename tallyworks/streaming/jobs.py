"""Streaming jobs that keep report metrics up to date between weekly runs.

None of these streams has a watermark: a row counts toward its event date however late it arrives, and duplicates
are detected however long ago the first copy arrived. State is partitioned by key across the cluster.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.operators import channels, retention
from tallyworks.operators.joins import build_key_bitmap, filter_by_bitmap
from tallyworks.operators.kpis import DEFAULT_ALERT_THRESHOLD
from tallyworks.operators.population import Population, product_usage_conditions
from tallyworks.scratch import materialize
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tallyworks.sources.publishing import (
    get_current_output_dir,
    live_versions,
    publishing,
)
from tallyworks.streaming.runner import StreamJob, deduplicate_stream


def daily_connections_job(settings: ReportSettings = DEFAULT_SETTINGS) -> StreamJob:
    """Build a job that counts connections and sign-ups per channel and day, reusing the weekly report's logic."""

    def summarize(connections: DataFrame) -> DataFrame:
        return channels.daily_connections(
            Population({"connections": connections}, settings)
        )

    return StreamJob("connections", ("channel", "day"), summarize)


def first_sends_job(settings: ReportSettings = DEFAULT_SETTINGS) -> StreamJob:
    """Build a job that tracks first and last use per user and product. A late row can move the first use earlier."""
    usage_filter = " OR ".join(
        f"({condition})" for condition in product_usage_conditions(settings).values()
    )

    def summarize(sends: DataFrame) -> DataFrame:
        usage_events = sends.filter(
            f"user_id IS NOT NULL AND send_date IS NOT NULL AND ({usage_filter})"
        )
        return aggregate(
            usage_events,
            ["user_id", "product"],
            first_use="min(send_date)",
            last_use="max(send_date)",
        )

    return StreamJob(
        "message_sends", ("user_id", "product"), summarize, compact_every=10
    )


def weekly_retention(
    connections: DataFrame, state_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> StreamJob:
    """Build a job that counts active users per cohort and week offset.

    The cohorts in ``connections`` are snapshotted to ``state_dir`` on the first start, because the state is only
    valid for them; to track other cohorts, start a new stream. Only tracked weeks enter the state, and a fixed-size
    bitmap filters out most non-members. Each batch reads cohort members only for the weeks it contains.
    """
    spark = connections.sparkSession
    snapshot_dir = f"{state_dir}/cohorts"
    cohort_keys = ["channel", "cohort_week"]
    members = retention.cohort_members(
        Population({"connections": connections}, settings)
    ).dropna()
    cohort_sizes = F.broadcast(aggregate(members, cohort_keys, cohort_size="count(*)"))
    member_weeks = retention.explode_week_offsets(
        members.join(cohort_sizes, cohort_keys), settings.retention_weeks
    )
    member_weeks = member_weeks.withColumn("user_id", F.col("user_id").cast("bigint"))
    if not live_versions(spark, snapshot_dir):
        with publishing(spark, snapshot_dir) as version_dir:
            member_weeks.hint("rebalance", "week").write.partitionBy("week").parquet(
                version_dir
            )
    snapshot = spark.read.schema(member_weeks.schema).parquet(
        get_current_output_dir(spark, snapshot_dir)
    )
    is_tracked_week = _build_week_filter(snapshot)
    bitmap = materialize(build_key_bitmap(snapshot, "user_id"))

    def summarize(user_weeks: DataFrame) -> DataFrame:
        active_weeks = user_weeks.filter(F.col("wau") & is_tracked_week).select(
            "user_id", "week"
        )
        return deduplicate_stream(filter_by_bitmap(active_weeks, bitmap, "user_id"))

    def join_cohorts(active_weeks: DataFrame) -> DataFrame:
        active_weeks = materialize(active_weeks)
        active_members = active_weeks.join(
            snapshot.filter(_build_week_filter(active_weeks)), ["user_id", "week"]
        )
        return active_members.selectExpr(
            *cohort_keys, "week_offset", "cohort_size", "1L AS active_users"
        )

    totals = {"cohort_size": "max(cohort_size)", "active_users": "sum(active_users)"}
    return StreamJob(
        "user_week",
        (*cohort_keys, "week_offset"),
        summarize,
        totals,
        per_batch=join_cohorts,
    )


def revenue_kpis_job(
    target_order_value: Decimal = Decimal(70),
    threshold: Decimal = DEFAULT_ALERT_THRESHOLD,
) -> StreamJob:
    """Build a job that aggregates daily orders, conversions and revenue.

    A day is flagged with an alert when its mean order value is below ``threshold`` times ``target_order_value``.
    """

    def summarize(purchases: DataFrame) -> DataFrame:
        dated_purchases = purchases.filter("ordered_at IS NOT NULL")
        orders = deduplicate_stream(
            dated_purchases.selectExpr(
                "order_id", "date(ordered_at) AS day", "amount", "new_conversion"
            )
        )
        return orders.selectExpr(
            "day",
            "1L AS orders",
            "if(new_conversion, 1L, 0L) AS conversions",
            "amount AS _exact_revenue",
            "if(amount IS NULL, 0L, 1L) AS _priced_orders",
        )

    totals = {
        "orders": "sum(orders)",
        "conversions": "sum(conversions)",
        "revenue": "double(sum(_exact_revenue))",
        "mean_order": "try_divide(double(sum(_exact_revenue)), sum(_priced_orders))",
        "alert": f"coalesce(sum(_exact_revenue) < {target_order_value * threshold:f} * sum(_priced_orders), false)",
        "_exact_revenue": "CAST(sum(_exact_revenue) AS DECIMAL(28, 2))",
        "_priced_orders": "sum(_priced_orders)",
    }
    return StreamJob("purchases", ("day",), summarize, totals)


def _build_week_filter(df: DataFrame) -> Column:
    return F.col("week").isin(
        [row.week for row in df.select("week").distinct().collect()]
    )
