"""Streaming job entry points. Each plan returns its result table once the stream stops."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tallyworks.sources.warehouse import read_table
from tallyworks.streaming import jobs
from tallyworks.streaming.connection_orders import ConnectionOrders
from tallyworks.streaming.inactivity import InactivityAlerts
from tallyworks.streaming.runner import StreamConfig
from tallyworks.streaming.sliding_sends import SlidingSends


def stream_daily_connections(
    spark: SparkSession,
    setup: StreamConfig,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update each channel's daily connections and sign-ups as connection rows arrive."""
    return jobs.daily_connections_job(settings).run(spark, setup)


def stream_first_sends(
    spark: SparkSession,
    setup: StreamConfig,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update each user's first and latest use of each product as sends arrive."""
    return jobs.first_sends_job(settings).run(spark, setup)


def stream_weekly_retention(
    spark: SparkSession,
    setup: StreamConfig,
    warehouse_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update retention for the warehouse's connection cohorts as weekly activity arrives."""
    connections = read_table(spark, warehouse_dir, "connections")
    return jobs.weekly_retention(connections, setup.state_dir, settings).run(
        spark, setup
    )


def stream_revenue_kpis(
    spark: SparkSession, setup: StreamConfig, target_order: Decimal = Decimal(70)
) -> DataFrame:
    """Incrementally update daily revenue KPIs and their below-target alert as orders arrive."""
    return jobs.revenue_kpis_job(target_order).run(spark, setup)


def stream_sliding_sends(
    spark: SparkSession,
    setup: StreamConfig,
    window_days: int = 7,
    lateness_days: int = 3,
) -> DataFrame:
    """Aggregate each product's send volume over a sliding window, tracking and reconciling late rows separately."""
    job = SlidingSends(spark, setup, window_days, lateness_days)
    job.run()
    job.reconcile()
    return job.result()


def stream_inactivity_alerts(
    spark: SparkSession, setup: StreamConfig, quiet_days: int = 14
) -> DataFrame:
    """Raise an alert when a user has no sends for quiet_days days, and resolve it on their next send."""
    job = InactivityAlerts(spark, setup, quiet_days)
    job.run()
    return job.result()


def stream_connection_orders(
    spark: SparkSession,
    setup: StreamConfig,
    settings: ReportSettings = DEFAULT_SETTINGS,
    days: int = 30,
) -> DataFrame:
    """Join the connection and order streams to find connections with no purchase within the given number of days.

    The input directory has the subdirectories ``connections`` and ``purchases``.
    """
    job = ConnectionOrders(spark, setup, settings, days)
    job.run()
    return job.result()
