"""Test each plan against its reference SQL query on realistic, edge-case and empty tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyworks.plans import (
    audience,
    audience_sql,
    business,
    business_sql,
    channels,
    channels_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    impact,
    impact_sql,
    journeys,
    journeys_sql,
    lifecycle,
    lifecycle_sql,
    logs,
    logs_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    snapshots,
    snapshots_sql,
    weekly_report,
    weekly_report_sql,
)
from tallyworks.streaming import send_rollup, send_rollup_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    weekly_report.weekly_channel_report: weekly_report_sql.WEEKLY_CHANNEL_REPORT,
    channels.daily_connections: channels_sql.DAILY_CONNECTIONS,
    channels.channel_summary: channels_sql.CHANNEL_SUMMARY,
    channels.channel_totals: channels_sql.CHANNEL_TOTALS,
    channels.growth_velocity: channels_sql.GROWTH_VELOCITY,
    channels.acquisition_conversion: channels_sql.ACQUISITION_CONVERSION,
    channels.benchmark_scorecard: channels_sql.BENCHMARK_SCORECARD,
    audience.plan_distribution: audience_sql.PLAN_DISTRIBUTION,
    audience.engagement_by_tier: audience_sql.ENGAGEMENT_BY_TIER,
    audience.eligible_engagement: audience_sql.ELIGIBLE_ENGAGEMENT,
    audience.metrics_by_plan: audience_sql.METRICS_BY_PLAN,
    audience.product_attachment: audience_sql.PRODUCT_ATTACHMENT,
    audience.attachment_index: audience_sql.ATTACHMENT_INDEX,
    audience.industry_breakdown: audience_sql.INDUSTRY_BREAKDOWN,
    audience.geography_breakdown: audience_sql.GEOGRAPHY_BREAKDOWN,
    audience.language_breakdown: audience_sql.LANGUAGE_BREAKDOWN,
    audience.value_segments: audience_sql.VALUE_SEGMENTS,
    audience.user_flags: audience_sql.USER_FLAGS,
    impact.treatment_lift: impact_sql.TREATMENT_LIFT,
    impact.retention_by_behavior: impact_sql.RETENTION_BY_BEHAVIOR,
    impact.paid_churn: impact_sql.PAID_CHURN,
    impact.upgrade_rate: impact_sql.UPGRADE_RATE,
    impact.free_to_paid: impact_sql.FREE_TO_PAID,
    impact.lift_by_segment: impact_sql.LIFT_BY_SEGMENT,
    impact.treatment_significance: impact_sql.TREATMENT_SIGNIFICANCE,
    impact.impact_summary: impact_sql.IMPACT_SUMMARY,
    lifecycle.activation_funnel: lifecycle_sql.ACTIVATION_FUNNEL,
    lifecycle.funnel_dropoff: lifecycle_sql.FUNNEL_DROPOFF,
    lifecycle.time_to_value: lifecycle_sql.TIME_TO_VALUE,
    lifecycle.feature_conversion: lifecycle_sql.FEATURE_CONVERSION,
    lifecycle.product_stacking: lifecycle_sql.PRODUCT_STACKING,
    lifecycle.weekly_retention: lifecycle_sql.WEEKLY_RETENTION,
    lifecycle.churn_timing: lifecycle_sql.CHURN_TIMING,
    quality.source_quality_checks: quality_sql.SOURCE_QUALITY_CHECKS,
    quality.rate_bounds_check: quality_sql.RATE_BOUNDS_CHECK,
    quality.count_reconciliation: quality_sql.COUNT_RECONCILIATION,
    quality.week_over_week_check: quality_sql.WEEK_OVER_WEEK_CHECK,
    business.kpi_by_period: business_sql.KPI_BY_PERIOD,
    business.kpi_by_segment: business_sql.KPI_BY_SEGMENT,
    business.kpi_alerts: business_sql.KPI_ALERTS,
    business.kpi_alert_factors: business_sql.KPI_ALERT_FACTORS,
    business.executive_revenue_report: business_sql.EXECUTIVE_REVENUE_REPORT,
    business.top_accounts: business_sql.TOP_ACCOUNTS,
    business.event_funnel: business_sql.EVENT_FUNNEL,
    business.monthly_growth: business_sql.MONTHLY_GROWTH,
    business.monthly_cohorts: business_sql.MONTHLY_COHORTS,
    business.running_totals: business_sql.RUNNING_TOTALS,
    business.acquisition_cost: business_sql.ACQUISITION_COST,
    business.lifetime_value: business_sql.LIFETIME_VALUE,
    business.recurring_revenue: business_sql.RECURRING_REVENUE,
    business.period_churn: business_sql.PERIOD_CHURN,
    business.visitor_conversion: business_sql.VISITOR_CONVERSION,
    business.stickiness: business_sql.STICKINESS,
    journeys.order_last_touch: journeys_sql.ORDER_LAST_TOUCH,
    journeys.revenue_by_last_touch: journeys_sql.REVENUE_BY_LAST_TOUCH,
    journeys.first_send_after_connecting: journeys_sql.FIRST_SEND_AFTER_CONNECTING,
    journeys.event_sessions: journeys_sql.EVENT_SESSIONS,
    journeys.connection_usage: journeys_sql.CONNECTION_USAGE,
    journeys.channel_overlaps: journeys_sql.CHANNEL_OVERLAPS,
    journeys.sends_around_orders: journeys_sql.SENDS_AROUND_ORDERS,
    snapshots.segment_cube: snapshots_sql.SEGMENT_CUBE,
    snapshots.segment_rollup: snapshots_sql.SEGMENT_ROLLUP,
    snapshots.snapshot_changes: snapshots_sql.SNAPSHOT_CHANGES,
    monitoring.metric_layer_report: monitoring_sql.METRIC_LAYER_REPORT,
    monitoring.seasonal_alerts: monitoring_sql.SEASONAL_ALERTS,
    profiles.numeric_coercion: profiles_sql.NUMERIC_COERCION,
    profiles.numeric_profile: profiles_sql.NUMERIC_PROFILE,
    profiles.column_skewness: profiles_sql.COLUMN_SKEWNESS,
    profiles.correlation_matrix: profiles_sql.CORRELATION_MATRIX,
    profiles.duplicate_records: profiles_sql.DUPLICATE_RECORDS,
    profiles.text_profile: profiles_sql.TEXT_PROFILE,
    profiles.equal_width_bins: profiles_sql.EQUAL_WIDTH_BINS,
    profiles.group_summary: profiles_sql.GROUP_SUMMARY,
    profiles.mutual_information: profiles_sql.MUTUAL_INFORMATION,
    experiments.paired_ttest: experiments_sql.PAIRED_TTEST,
    experiments.pooled_ttest: experiments_sql.POOLED_TTEST,
    experiments.proportion_ztest: experiments_sql.PROPORTION_ZTEST,
    experiments.ab_analysis: experiments_sql.AB_ANALYSIS,
    experiments.chi_square: experiments_sql.CHI_SQUARE,
    experiments.chi_square_corrected: experiments_sql.CHI_SQUARE_CORRECTED,
    experiments.sample_size: experiments_sql.SAMPLE_SIZE,
    features.numeric_features: features_sql.NUMERIC_FEATURES,
    features.time_features: features_sql.TIME_FEATURES,
    features.category_features: features_sql.CATEGORY_FEATURES,
    features.classifier_metrics: features_sql.CLASSIFIER_METRICS,
    features.precision_recall_curve: features_sql.PRECISION_RECALL_CURVE,
    features.regression_metrics: features_sql.REGRESSION_METRICS,
    logs.best_run_per_metric: logs_sql.BEST_RUN_PER_METRIC,
    logs.run_comparison: logs_sql.RUN_COMPARISON,
    logs.query_log_findings: logs_sql.QUERY_LOG_FINDINGS,
    logs.query_log_audit: logs_sql.QUERY_LOG_AUDIT,
    send_rollup.backfill_send_rollup: send_rollup_sql.WEEKLY_EMAIL_TOTALS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, warehouse_dir) -> dict[Callable, Future]:
    """Return a comparison future per selected plan. Plans run concurrently, as each uses one core on tables this small."""

    def compare_with_sql(plan: Callable) -> None:
        assert_matches_sql(
            plan(spark, warehouse_dir), warehouse_dir, REFERENCE_SQL[plan]
        )

    selected_plans = {
        item.callspec.params["plan"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            plan: pool.submit(compare_with_sql, plan)
            for plan in REFERENCE_SQL
            if plan in selected_plans
        }


@pytest.mark.parametrize("plan", REFERENCE_SQL, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(comparisons, plan):
    comparisons[plan].result()


def test_rules_are_evaluated_per_industry(spark, warehouse_dir):
    columns = ("industry", "rank", "priority", "metric", "value", "basis")
    findings_df = impact.rule_findings(spark, warehouse_dir).select(*columns)
    assert_matches_sql(findings_df, warehouse_dir, impact_sql.TRIGGERED_RULES)
