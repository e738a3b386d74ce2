"""Member lifecycle reports: activation, feature adoption, retention and churn."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import funnels, retention
from tallyworks.plans.inputs import load_population
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings


def activation_funnel(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the members of each channel who reach each funnel stage after connecting."""
    return funnels.activation_funnel(load_population(spark, warehouse_dir, settings))


def funnel_dropoff(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the funnel step with the largest drop-off for each channel and sign-up source."""
    funnel = funnels.activation_funnel(
        load_population(spark, warehouse_dir, settings), ["signup_source"]
    )
    return funnels.with_biggest_dropoff(funnel).selectExpr(
        "channel",
        "signup_source",
        "connected",
        "wau_rate",
        "email_30d_rate AS email_rate",
        "segment_30d_rate AS segment_rate",
        "biggest_dropoff",
    )


def time_to_value(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the median days from connecting to the first email and to the first segment action."""
    return funnels.time_to_value(load_population(spark, warehouse_dir, settings))


def feature_conversion(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank features by their associated lift in paid conversion among free members."""
    population = load_population(spark, warehouse_dir, settings)
    return funnels.with_lift_rank(funnels.feature_conversion(population))


def product_stacking(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the WAU rate by number of features adopted, and the increase over the group with the fewest."""
    population = load_population(spark, warehouse_dir, settings)
    return funnels.with_stacking_effect(funnels.product_stacking(population))


def weekly_retention(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute retention curves: the share of each weekly connection cohort that is active in later weeks."""
    population = load_population(spark, warehouse_dir, settings)
    return retention.with_retention_rates(retention.weekly_retention(population))


def churn_timing(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bucket disconnections by days since connecting, with counts and shares per channel."""
    population = load_population(spark, warehouse_dir, settings)
    return retention.with_churn_shares(retention.churn_timing(population))
