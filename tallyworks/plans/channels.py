"""Scale, growth and conversion metrics for acquisition channels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import channels
from tallyworks.plans.inputs import load_population
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings

DEFAULT_BENCHMARKS = {"scale": 2500.0, "engagement": 36.0, "attachment": 40.0}


def daily_connections(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count connections and new sign-ups per channel and day."""
    return channels.daily_connections(load_population(spark, warehouse_dir, settings))


def channel_summary(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each channel's age and its counts of users, sign-ups, and total, active and deleted connections."""
    return channels.channel_summary(load_population(spark, warehouse_dir, settings))


def channel_totals(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count users and connections per channel and overall, with subtotals for paying users."""
    return channels.channel_totals(load_population(spark, warehouse_dir, settings))


def growth_velocity(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each channel's daily adds and their seven-day moving average, with its best and worst day."""
    return channels.growth_velocity(load_population(spark, warehouse_dir, settings))


def acquisition_conversion(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the paid conversion rate and days to convert for users who signed up through each channel."""
    return channels.acquisition_conversion(
        load_population(spark, warehouse_dir, settings)
    )


def benchmark_scorecard(
    spark: SparkSession,
    warehouse_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    benchmarks: Mapping[str, float] = DEFAULT_BENCHMARKS,
) -> DataFrame:
    """Compare each channel's scale, engagement and attach rate with external benchmarks and other channels."""
    return channels.benchmark_scorecard(
        load_population(spark, warehouse_dir, settings), benchmarks
    )
