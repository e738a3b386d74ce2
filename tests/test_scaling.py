"""Test the physical plan properties that determine whether a job scales to 1000x the data."""

import re

import pytest

from tallyworks.plans import (
    audience,
    business,
    channels,
    experiments,
    features,
    impact,
    journeys,
    lifecycle,
    logs,
    monitoring,
    profiles,
    snapshots,
)
from tallyworks.plans.inputs import ROW_ID
from tallyworks.session import configured
from tallyworks.sources.warehouse import read_table
from tests.support import assert_same_rows, get_executed_plan, max_shuffle_rows_per_task

# Enough tasks that a balanced partition is much smaller than the hot key, even if a plan counts each row in six periods.
NUM_TASKS = 64
# Disable automatic broadcast joins and adaptive query execution so that plans do not depend on table size.
LARGE_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": str(NUM_TASKS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
NUM_COPIES = 20
NOON = "timestamp_ntz '2024-01-05 12:00:00'"
# Maps each table to its ID column (if any) and the hot key values assigned to a third of its rows.
HOT_KEY_VALUES = {
    "connections": (None, {"user_id": "1", "name": "'alpha'", "type": "'oauth2'"}),
    "user_week": (None, {"user_id": "1"}),
    "user_month": (None, {"user_id": "1"}),
    "feature_actions": (None, {"user_id": "1"}),
    "message_sends": (None, {"user_id": "1"}),
    "churn": (None, {"user_id": "1"}),
    "users": (None, {}),
    "purchases": (
        "order_id",
        {"user_id": "1", "ordered_at": "timestamp_ntz '2026-01-05 10:00:00'"},
    ),
    "account_export": (ROW_ID, {"plan_tier": "'free'", "postal_code": "'10115'"}),
    "events": (
        "event_id",
        {
            "user_id": "1",
            "ts": f"timestampadd(MILLISECOND, event_id * 20 + copy, {NOON})",
        },
    ),
    "experiment_runs": ("run_id", {"name": "'sweep'"}),
}
# Maps each plan to the large input table whose skew it must handle.
SKEWED_INPUT = {
    channels.acquisition_conversion: "connections",
    channels.channel_totals: "connections",
    audience.metrics_by_plan: "user_month",
    impact.lift_by_segment: "user_month",
    lifecycle.time_to_value: "connections",
    lifecycle.weekly_retention: "user_week",
    business.kpi_by_period: "purchases",
    business.kpi_alert_factors: "purchases",
    business.running_totals: "purchases",
    business.executive_revenue_report: "purchases",
    business.top_accounts: "purchases",
    business.event_funnel: "events",
    business.monthly_cohorts: "purchases",
    business.period_churn: "user_month",
    business.stickiness: "message_sends",
    journeys.order_last_touch: "message_sends",
    journeys.connection_usage: "message_sends",
    journeys.event_sessions: "events",
    snapshots.segment_cube: "user_month",
    snapshots.snapshot_changes: "user_month",
    monitoring.metric_layer_report: "purchases",
    monitoring.seasonal_alerts: "message_sends",
    experiments.chi_square: "user_month",
    features.classifier_metrics: "account_export",
    features.category_features: "account_export",
    features.precision_recall_curve: "account_export",
    profiles.numeric_profile: "account_export",
    profiles.text_profile: "account_export",
    logs.run_comparison: "experiment_runs",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write a scaled-up sample warehouse with one hot key per table and mostly distinct amounts."""
    output_dir = tmp_path_factory.mktemp("skewed")
    for table_name, (id_column, hot_values) in HOT_KEY_VALUES.items():
        source_df = read_table(spark, sample_dir, table_name)
        hash_expr = f"hash({id_column or 'struct(*)'}, copy)"
        overrides = {
            column: f"{column} * {NUM_COPIES} + copy"
            for column in ("user_id", id_column)
        }
        overrides["amount"] = (
            f"CAST(amount + pmod({hash_expr}, 99991) / 100 AS decimal(12, 2))"
        )
        overrides["lead_score"] = f"string(pmod({hash_expr}, 999983) / 1e6)"
        for column, value in hot_values.items():
            overrides[column] = (
                f"if(pmod({hash_expr}, 3) = 0, {value}, {overrides.get(column, column)})"
            )
        replicated_df = source_df.selectExpr(
            "*", f"explode(sequence(0, {NUM_COPIES - 1})) AS copy"
        )
        skewed_df = replicated_df.selectExpr(
            *(
                f"{overrides.get(column, column)} AS {column}"
                for column in source_df.columns
            )
        )
        skewed_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("plan", SKEWED_INPUT, ids=lambda plan: plan.__name__)
def test_hot_key_is_not_shuffled_to_a_single_task(spark, skewed_dir, plan):
    hot_row_count = read_table(spark, skewed_dir, SKEWED_INPUT[plan]).count() / 3
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", plan.__name__)
    try:
        with configured(spark, LARGE_SCALE_CONFIG):
            physical_plan = get_executed_plan(plan(spark, skewed_dir))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < max_shuffle_rows_per_task(spark, plan.__name__) < hot_row_count / 2
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", physical_plan)


def test_scans_use_predicate_pushdown_and_nested_column_pruning(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        physical_plan = get_executed_plan(impact.treatment_lift(spark, sample_dir))
    scans = {
        re.search(r"(\w+)\.parquet", line)[1]: line
        for line in physical_plan.splitlines()
        if "FileScan" in line
    }
    assert set(scans) == {
        "connections",
        "user_month",
        "feature_actions",
        "message_sends",
    }
    assert "EqualTo(month,2026-04-01)" in scans["user_month"]
    assert "EqualTo(product,email)" in scans["message_sends"]
    assert scans["message_sends"].endswith(
        "product:string,sends:struct<delivered:bigint>>"
    )


def test_feature_conversion_uses_broadcast_semi_joins_and_one_shuffle_by_user(
    spark, sample_dir
):
    final_plan = get_executed_plan(
        lifecycle.feature_conversion(spark, sample_dir)
    ).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 5 + 1
    assert final_plan.count("Exchange hashpartitioning(user_id") == 1
    assert all(
        "LeftSemi" in line and "Broadcast" in line
        for line in final_plan.splitlines()
        if "Join" in line
    )


def test_weekly_retention_pushes_down_week_range_filter(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        physical_plan = get_executed_plan(lifecycle.weekly_retention(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(week," in physical_plan
        and "LessThanOrEqual(week," in physical_plan
    )


def test_running_totals_scans_orders_once_and_reuses_exchange(spark, sample_dir):
    final_plan = get_executed_plan(business.running_totals(spark, sample_dir)).split(
        "== Initial Plan =="
    )[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


@pytest.mark.parametrize("plan", [business.kpi_by_period, business.running_totals])
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_dir, plan
):
    result_df = plan(spark, awkward_dir)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df.collect(), expected)
