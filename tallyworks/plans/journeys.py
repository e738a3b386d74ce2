"""Point-in-time and interval analysis of user activity: last-touch attribution, sessions and connection usage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.quoting import sql_literal
from tallyworks.operators.asof import asof_join
from tallyworks.operators.intervals import (
    merge_intervals,
    overlap_join,
    sum_over_intervals,
    aggregate_over_intervals,
)
from tallyworks.operators.joins import prefilter_by_keys
from tallyworks.operators.population import filter_tracked_connections
from tallyworks.operators.revenue import deduplicate_orders
from tallyworks.operators.sessions import aggregate_sessions
from tallyworks.operators.timeline import to_ticks
from tallyworks.scratch import store
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tallyworks.sources.warehouse import Warehouse, read_table_with_extra_columns


def order_last_touch(
    spark: SparkSession, warehouse_dir: str, lookback_days: int | None = None
) -> DataFrame:
    """Return each order with the product, campaign and age in days of the buyer's last send before the order date.

    Same-day ties are broken by product name, then campaign ID, both ascending. Undelivered sends count, and the
    lookback is unbounded unless lookback_days is set. Orders without an earlier send have null attribution columns.
    """
    attributed_orders = _attribute_orders_to_last_touch(
        Warehouse(spark, warehouse_dir), lookback_days
    )
    return attributed_orders.withColumn("amount", F.col("amount").cast("double")).drop(
        "ordered_on"
    )


def revenue_by_last_touch(
    spark: SparkSession, warehouse_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Aggregate monthly orders and net revenue by last-touch product (null if none is within the lookback window)."""
    attributed_orders = _attribute_orders_to_last_touch(
        Warehouse(spark, warehouse_dir), lookback_days
    ).filter("ordered_on IS NOT NULL")
    totals = aggregate(
        attributed_orders,
        [F.trunc("ordered_on", "month").alias("month"), "product"],
        orders="count(*)",
        exact="coalesce(sum(amount), 0)",
        mean_days_since="avg(days_since)",
    )
    share_expr = "try_divide(double(exact) * 100, double(sum(exact) OVER (PARTITION BY month))) AS share_pct"
    return totals.selectExpr(
        "month",
        "product",
        "orders",
        "double(exact) AS revenue",
        share_expr,
        "mean_days_since",
    )


def first_send_after_connecting(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first send on or after each connection date, and the days until it, per user and channel.

    Unlike time-to-value, this also covers users who had sent before they connected.
    """
    tables = Warehouse(spark, warehouse_dir)
    tracked = filter_tracked_connections(tables["connections"], settings).select(
        "user_id", "channel", "connected_on"
    )
    connections = store(tracked.dropna().distinct(), "connections")
    sends = prefilter_by_keys(
        tables["message_sends"].select("user_id", "send_date", "product"),
        connections,
        "user_id",
    )
    first_sends = asof_join(
        connections,
        sends,
        ["user_id"],
        "connected_on",
        "send_date",
        direction="forward",
    )
    return first_sends.withColumn(
        "days_to_send", F.datediff("send_date", "connected_on")
    )


def event_sessions(
    spark: SparkSession, warehouse_dir: str, gap_minutes: float = 30
) -> DataFrame:
    """Sessionize each user's events, splitting on gaps longer than gap_minutes, and flag sessions with a purchase.

    Events are deduplicated on all stored columns; those with a null user or timestamp are dropped.
    """
    valid_events = read_table_with_extra_columns(spark, warehouse_dir, "events").dropna(
        subset=["user_id", "ts"]
    )
    events = store(
        valid_events.distinct().select("user_id", "ts", "event_type"), "events"
    )
    converted_expr = "bool_or(event_type <=> 'purchase')"
    sessions = aggregate_sessions(
        events,
        ["user_id"],
        "ts",
        timedelta(minutes=gap_minutes),
        converted=converted_expr,
    )
    duration = (
        (to_ticks(sessions, "session_end") - to_ticks(sessions, "session_start")) / 1e6
    ).alias("duration_seconds")
    return sessions.select(
        "user_id",
        "session_number",
        "session_start",
        "session_end",
        duration,
        "events",
        "converted",
    )


def connection_usage(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate a user's sends for each tracked connection, from its creation date through its deletion date, if any.

    A send counts toward every connection active on its date. Sends are not deduplicated.
    """
    tables = Warehouse(spark, warehouse_dir)
    intervals = store(_get_connection_intervals(tables, settings).distinct(), "spans")
    sends = prefilter_by_keys(
        tables["message_sends"].dropna(subset=["user_id", "send_date"]),
        intervals,
        "user_id",
    )
    emails_expr = "sum(if(product = 'email', sends.delivered, NULL))"
    daily_sends = store(
        aggregate(sends, ["user_id", "send_date"], rows="count(*)", emails=emails_expr),
        "daily-sends",
    )
    return aggregate_over_intervals(
        daily_sends,
        intervals,
        ["user_id"],
        "send_date",
        "start_day",
        "end_day",
        batches="coalesce(sum(rows), 0)",
        active_days="count(send_date)",
        emails_delivered="coalesce(sum(emails), 0)",
        first_send="min(send_date)",
        last_send="max(send_date)",
    )


def channel_overlaps(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each date interval in which a user was connected to two tracked channels, and which came first.

    Overlapping or adjacent connections to the same channel are merged. An open-ended overlap has a null last_day, and
    its days are counted through the report date. first_channel is null if both channels were connected on the same day.
    """
    intervals = _get_connection_intervals(Warehouse(spark, warehouse_dir), settings)
    merged = merge_intervals(
        intervals, ["user_id", "channel"], "start_day", "end_day", gap=timedelta(days=1)
    )
    left = store(merged.drop("intervals"), "stretches")
    right = left.toDF("user_id", "other_channel", "other_start", "other_end")
    pairs = overlap_join(
        left,
        right,
        ["user_id"],
        ("start_day", "end_day"),
        ("other_start", "other_end"),
        bins=1,
    )
    capped_end_expr = f"least(last_day, {sql_literal(settings.report_date)})"
    return pairs.filter("channel < other_channel").selectExpr(
        "user_id",
        "channel",
        "other_channel",
        "greatest(start_day, other_start) AS first_day",
        "least(end_day, other_end) AS last_day",
        f"greatest(datediff({capped_end_expr}, first_day) + 1, 0) AS days",
        "if(start_day = other_start, NULL, if(start_day < other_start, channel, other_channel)) AS first_channel",
    )


def sends_around_orders(
    spark: SparkSession, warehouse_dir: str, days: int = 7
) -> DataFrame:
    """For each user and order date, aggregate the sends in the given number of days before and after it.

    Both windows exclude the order date. Every send counts as a batch, including duplicates. Orders with a null user
    or date are dropped.
    """
    if days < 1:
        raise ValueError("The sends must be counted over at least one day")
    tables = Warehouse(spark, warehouse_dir)
    orders = deduplicate_orders(
        tables["purchases"], "user_id", "date(ordered_at) AS ordered_on"
    ).dropna()
    order_days = store(
        aggregate(orders, ["user_id", "ordered_on"], orders="count(*)"), "order-days"
    )
    before = f"ordered_on - {days:d}, ordered_on - 1"
    after = f"ordered_on + 1, ordered_on + {days:d}"
    windows = order_days.selectExpr(
        "*", f"stack(2, 'before', {before}, 'after', {after}) AS (side, opens, closes)"
    )
    sends = prefilter_by_keys(tables["message_sends"], order_days, "user_id")
    measures = {
        "batches": "1",
        "emails": "if(product = 'email', sends.delivered, NULL)",
    }
    totals = sum_over_intervals(
        sends, windows, ["user_id"], "send_date", "opens", "closes", **measures
    )
    sides = ("before", "after")
    pivot_exprs = {
        f"{name}_{side}": f"sum(if(side = '{side}', {name}, 0))"
        for name in measures
        for side in sides
    }
    return aggregate(totals, order_days.columns, **pivot_exprs)


def _get_connection_intervals(tables: Warehouse, settings: ReportSettings) -> DataFrame:
    tracked = filter_tracked_connections(tables["connections"], settings).dropna(
        subset=["user_id", "created_at"]
    )
    return tracked.selectExpr(
        "user_id", "channel", "connected_on AS start_day", "date(deleted_at) AS end_day"
    )


def _attribute_orders_to_last_touch(
    tables: Warehouse, lookback_days: int | None
) -> DataFrame:
    orders = deduplicate_orders(
        tables["purchases"], "user_id", "amount", "date(ordered_at) AS ordered_on"
    )
    attributed_orders = asof_join(
        store(orders, "orders"),
        tables["message_sends"].select(
            "user_id", "send_date", "product", "campaign_id"
        ),
        ["user_id"],
        "ordered_on",
        "send_date",
        strict=True,
        tolerance=None if lookback_days is None else timedelta(days=lookback_days),
        prefer=["product", "campaign_id IS NULL"],
    )
    return attributed_orders.withColumn(
        "days_since", F.datediff("ordered_on", "send_date")
    )
