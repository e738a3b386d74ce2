"""Weekly channel report job: sections, data quality checks, headline metrics and findings."""

from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import union_all
from tallyworks.operators import audience, channels, checks, funnels, impact, retention
from tallyworks.operators.findings import apply_rules
from tallyworks.operators.population import Population, channel_connection_condition
from tallyworks.plans.inputs import SOURCE_TABLES, load_population
from tallyworks.scratch import new_scratch_path
from tallyworks.session import map_concurrently
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tallyworks.sources.publishing import (
    get_current_output_dir,
    publishing,
    write_json,
    write_table,
)
from tallyworks.sources.warehouse import require_declared_columns

HEADLINE_METRICS = (
    "segment_lift",
    "email_lift",
    "disconnect_reduction",
    "upgrade_multiplier",
    "member_conversion",
)


@dataclass(frozen=True)
class ReportSection:
    """A report table and its sort columns. Prefix a column with ``-`` to sort descending."""

    compute: Callable[[Population], DataFrame]
    order: tuple[str, ...] = ("channel",)


SECTIONS = {
    "daily_connections": ReportSection(channels.daily_connections, ("channel", "day")),
    "channel_summary": ReportSection(channels.channel_summary, ("name",)),
    "plan_distribution": ReportSection(
        audience.plan_distribution, ("channel", "-users", "primary_plan_type")
    ),
    "engagement_by_tier": ReportSection(
        audience.engagement_by_tier, ("channel", "-total_users", "monthly_plan")
    ),
    "eligible_engagement": ReportSection(audience.eligible_engagement),
    "product_attachment": ReportSection(audience.product_attachment),
    "acquisition_conversion": ReportSection(
        channels.acquisition_conversion, ("-conversion_rate", "channel")
    ),
    "treatment_lift": ReportSection(impact.treatment_lift, ("cohort",)),
    "retention_by_behavior": ReportSection(impact.retention_by_behavior, ("behavior",)),
    "paid_churn": ReportSection(impact.paid_churn, ("total",)),
    "upgrade_rate": ReportSection(impact.upgrade_rate, ("cohort",)),
    "free_to_paid": ReportSection(impact.free_to_paid, ("-conversion_rate", "cohort")),
    "metrics_by_plan": ReportSection(
        audience.metrics_by_plan, ("channel", "-users", "plan")
    ),
    "industry_breakdown": ReportSection(
        audience.industry_breakdown, ("channel", "-users", "industry")
    ),
    "value_segments": ReportSection(audience.value_segments),
    "geography_breakdown": ReportSection(
        audience.geography_breakdown, ("channel", "-users", "country")
    ),
    "language_breakdown": ReportSection(
        audience.language_breakdown, ("channel", "-users", "language")
    ),
    "activation_funnel": ReportSection(funnels.activation_funnel),
    "time_to_value": ReportSection(funnels.time_to_value),
    "feature_conversion": ReportSection(funnels.feature_conversion, ("feature",)),
    "product_stacking": ReportSection(funnels.product_stacking, ("product_count",)),
    "weekly_retention": ReportSection(
        retention.weekly_retention, ("channel", "cohort_week")
    ),
    "churn_timing": ReportSection(retention.churn_timing),
}
# Maps a section name to the name of its derived table and the transform that builds it.
DERIVED_SECTIONS = {
    "activation_funnel": ("funnel_dropoffs", funnels.with_biggest_dropoff),
    "feature_conversion": ("feature_lifts", funnels.with_lift_rank),
    "product_stacking": ("stacking_effect", funnels.with_stacking_effect),
    "weekly_retention": ("retention_curves", retention.with_retention_rates),
    "churn_timing": ("churn_shares", retention.with_churn_shares),
}


def weekly_channel_report(
    spark: SparkSession,
    warehouse_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full weekly analysis for the date and channels in ``settings`` and return the headline metrics row.

    Publishes one Parquet table per section and derived table, and a JSON ``report`` with the headline metrics,
    prioritised findings and check results. Checks are recorded but never fail the run. The new report
    replaces the previous one only once it is complete, so the job is always safe to rerun.
    """
    map_concurrently(
        spark,
        lambda table: require_declared_columns(spark, warehouse_dir, table),
        SOURCE_TABLES,
    )
    population = _materialize_population(
        load_population(spark, warehouse_dir, settings)
    )
    with publishing(spark, output_dir) as folder:

        def write_section(name: str) -> DataFrame:
            section = SECTIONS[name]
            sort_columns = [
                F.desc(key[1:]) if key.startswith("-") else F.asc(key)
                for key in section.order
            ]
            section_df = write_table(
                section.compute(population).orderBy(*sort_columns), f"{folder}/{name}"
            )
            if name in DERIVED_SECTIONS:
                derived_name, transform = DERIVED_SECTIONS[name]
                write_table(transform(section_df), f"{folder}/{derived_name}")
            return section_df

        tables = dict(zip(SECTIONS, map_concurrently(spark, write_section, SECTIONS)))
        headline = write_table(
            _compute_headline_metrics(population), f"{folder}/headline"
        )
        write_json(
            _build_report(headline, _run_quality_checks(tables), settings),
            f"{folder}/report",
        )
    return headline.select(*HEADLINE_METRICS)


def read_section(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from the latest complete report in ``output_dir``."""
    return spark.read.parquet(f"{get_current_output_dir(spark, output_dir)}/{name}")


def _materialize_population(population: Population) -> Population:
    """Filter the large tables once and materialize the section inputs: user traits, connections and current snapshot.

    Most sections only read members, so traits are sorted by ``member`` to enable data skipping.
    """
    settings = population.settings
    spark = population.spark
    relevant_users = population.users(*population.traits).filter(
        "member OR free OR could_upgrade"
    )
    channel_filter = channel_connection_condition(
        (*settings.channels, *settings.comparison_channels), settings
    )
    input_dfs = {
        "traits": relevant_users.sortWithinPartitions("member"),
        "connections": population.tables["connections"].filter(channel_filter),
        "user_month": population.snapshot().distinct(),
    }
    written_dfs = map_concurrently(
        spark,
        lambda name: write_table(input_dfs[name], new_scratch_path(spark, name)),
        input_dfs,
    )
    materialized_tables = dict(zip(input_dfs, written_dfs))
    return Population(
        ChainMap(materialized_tables, population.tables),
        settings,
        materialized_tables["traits"],
    )


def _compute_headline_metrics(population: Population) -> DataFrame:
    """Compute the impact metrics, with the seven-day average of the slowest-growing channel as ``daily_adds``."""
    velocity = channels.growth_velocity(population).filter(
        F.col("day") == population.settings.report_date
    )
    min_velocity = velocity.agg(
        F.when(
            F.count("*") == len(population.settings.channels), F.min("avg_7d")
        ).otherwise(0.0)
    )
    metrics = impact.impact_summary(population).drop("connections_per_day")
    return metrics.select(
        "members",
        min_velocity.scalar().alias("daily_adds"),
        *metrics.drop("members").columns,
    )


def _run_quality_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    checks_by_table = {
        "channel_summary": {"row_count": checks.row_count(minimum=2)},
        "daily_connections": {"null_channel": checks.null_rate("channel")},
    }
    return union_all(
        checks.run_table_checks(tables[name], name, suite)
        for name, suite in checks_by_table.items()
    )


def _build_report(
    headline: DataFrame, results: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Build the single-row report. Its arrays are bounded by the number of rules and checks, not by data volume."""

    def collect_sorted_structs(df: DataFrame) -> DataFrame:
        return df.agg(F.sort_array(F.collect_list(F.struct(*df.columns))))

    return headline.select(
        F.lit(settings.report_date).alias("report_date"),
        F.lit(list(settings.channels)).alias("channels"),
        F.struct(*headline.columns).alias("headline"),
        collect_sorted_structs(apply_rules(headline)).scalar().alias("findings"),
        collect_sorted_structs(results).scalar().alias("checks"),
        checks.summarize_checks(results)
        .select(F.struct("*"))
        .scalar()
        .alias("check_summary"),
    )
