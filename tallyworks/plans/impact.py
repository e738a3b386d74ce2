"""Impact analysis and recommendations for the product feature under study."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import findings, impact
from tallyworks.plans.inputs import load_population
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings


def treatment_lift(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare segment and email activity between treated and untreated members."""
    return impact.treatment_lift(load_population(spark, warehouse_dir, settings))


def retention_by_behavior(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute churn and disconnect rates for paying members with and without segment activity."""
    return impact.retention_by_behavior(load_population(spark, warehouse_dir, settings))


def paid_churn(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the overall churn rate of paying members."""
    return impact.paid_churn(load_population(spark, warehouse_dir, settings))


def upgrade_rate(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the standard-to-premium upgrade rate between two snapshots, by prior segment activity."""
    return impact.upgrade_rate(load_population(spark, warehouse_dir, settings))


def free_to_paid(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute free-to-paid conversion rates for the connected, treated and other cohorts."""
    return impact.free_to_paid(load_population(spark, warehouse_dir, settings))


def lift_by_segment(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare treated and untreated users by industry and country."""
    return impact.lift_by_segment(load_population(spark, warehouse_dir, settings))


def treatment_significance(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test for significant differences between treated and untreated members, by channel and feature."""
    return impact.treatment_significance(
        load_population(spark, warehouse_dir, settings)
    )


def rule_findings(
    spark: SparkSession,
    warehouse_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Apply threshold rules to each industry's headline metrics and return prioritized findings.

    Each finding includes ``basis``, the size of its smallest cohort, because small-sample metrics are noisy.
    ``thresholds`` overrides the defaults for the adoption, growth, conversion, upsell or retention rules.
    """
    population = load_population(spark, warehouse_dir, settings)
    return findings.segment_findings(
        population, "industry", findings.override_thresholds(thresholds or {})
    )


def impact_summary(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the weekly report's impact metrics and new connections per day, by country."""
    return impact.impact_summary(
        load_population(spark, warehouse_dir, settings), "country"
    )
