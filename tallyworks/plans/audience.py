"""Audience segmentation and product usage by channel."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import audience
from tallyworks.plans.inputs import load_population
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tallyworks.sources.publishing import publishing, write_table


def plan_distribution(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distribution of plan types among each channel's members."""
    return audience.plan_distribution(load_population(spark, warehouse_dir, settings))


def engagement_by_tier(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weekly active user (WAU) rate by channel and monthly plan."""
    return audience.engagement_by_tier(load_population(spark, warehouse_dir, settings))


def eligible_engagement(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each channel's members who are eligible for the gated feature, and how many of them are active."""
    return audience.eligible_engagement(load_population(spark, warehouse_dir, settings))


def metrics_by_plan(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the WAU rate and segment, automation, SMS and email adoption rates by channel and plan."""
    return audience.metrics_by_plan(load_population(spark, warehouse_dir, settings))


def product_attachment(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the attach rate of each add-on product by channel."""
    return audience.product_attachment(load_population(spark, warehouse_dir, settings))


def attachment_index(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each channel's add-on attach rates as multiples of the platform-wide rates."""
    return audience.attachment_index(load_population(spark, warehouse_dir, settings))


def industry_breakdown(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and percentage of each channel's members by industry."""
    return audience.industry_breakdown(load_population(spark, warehouse_dir, settings))


def geography_breakdown(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and percentage of each channel's members by country, limited to 40 rows for the report."""
    return audience.geography_breakdown(load_population(spark, warehouse_dir, settings))


def language_breakdown(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and percentage of each channel's members by language."""
    return audience.language_breakdown(load_population(spark, warehouse_dir, settings))


def value_segments(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and percentage of e-commerce and high-value accounts per channel."""
    return audience.value_segments(load_population(spark, warehouse_dir, settings))


def user_flags(
    spark: SparkSession,
    warehouse_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each user's channels, first action dates and behaviour flags as a table for downstream jobs."""
    with publishing(spark, output_dir) as publish_dir:
        return write_table(
            audience.user_flags(load_population(spark, warehouse_dir, settings)),
            publish_dir,
        )
