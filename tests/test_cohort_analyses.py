"""Edge-case tests for channel, funnel, retention and impact analyses, using inputs small enough to verify by hand."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from tallyworks.operators import audience, channels, funnels, impact, retention
from tallyworks.operators.findings import apply_rules
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tests.support import make_df, make_population, collect_tuples

MONTH = DEFAULT_SETTINGS.current_month
WEEK = DEFAULT_SETTINGS.current_week
SUNDAY = datetime(2026, 1, 4)


def connection(user, name="alpha", at=SUNDAY, **more):
    return {"user_id": user, "name": name, "type": "oauth2", "created_at": at} | more


def make_email_send(user, days_after_sunday, delivered=1):
    send_date = SUNDAY.date() + timedelta(days=days_after_sunday)
    return {
        "user_id": user,
        "product": "email",
        "send_date": send_date,
        "sends": {"delivered": delivered},
    }


def test_channel_names_are_case_sensitive_in_summary_and_normalized_in_members(spark):
    rows = [
        connection(1),
        connection(1, "Alpha"),
        connection(None),
        connection(2, "alpha "),
        connection(3, type="api"),
    ]
    population = make_population(spark, connections=rows)
    summary_df = channels.channel_summary(population)
    assert collect_tuples(summary_df, "name", "unique_users", "total_connections") == [
        ("Alpha", 1, 1),
        ("alpha", 1, 2),
    ]
    assert collect_tuples(summary_df, "active", "churned") == [(0, 0), (0, 0)]
    assert collect_tuples(population.channel_members(), "channel", "user_id") == [
        ("alpha", 1)
    ]


def test_tracks_arbitrary_channel_names(spark):
    settings = replace(DEFAULT_SETTINGS, channels=("O'Neil & Co", "b.c", "idle"))
    rows = [
        connection(1, "o'neil & co"),
        connection(1, "B.C"),
        connection(2, "b.c"),
        connection(3),
    ]
    population = make_population(
        spark, settings, connections=rows, users=[{"user_id": 1}, {"user_id": 3}]
    )
    assert collect_tuples(audience.user_flags(population), "user_id", "channels") == [
        (1, "b.c,o'neil & co"),
        (3, ""),
    ]
    scorecard_df = channels.benchmark_scorecard(population, {"scale": 1})
    assert collect_tuples(
        scorecard_df, "channel", "own_value", "leader", "other_value"
    ) == [
        ("b.c", 2, "own", 1),
        ("idle", 0, "benchmark", 2),
        ("o'neil & co", 1, "benchmark", 2),
    ]


def test_rejects_invalid_settings_and_benchmarks(spark):
    with pytest.raises(ValueError, match="channel"):
        ReportSettings(channels=())
    with pytest.raises(ValueError, match="happiness"):
        channels.benchmark_scorecard(make_population(spark), {"happiness": 1})


def test_member_is_counted_once_per_plan_in_snapshot(spark):
    plans = [(1, "standard"), (1, "standard"), (1, "premium"), (2, None), (2, "free")]
    population = make_population(
        spark,
        connections=[connection(user) for user in (1, 2, 3)],
        user_month=[
            {"user_id": user, "month": MONTH, "monthly_plan": plan}
            for user, plan in plans
        ],
        user_week=[
            {"user_id": 3, "week": WEEK, "wau": True},
            {"user_id": 3, "week": WEEK, "wau": False},
        ],
    )
    assert collect_tuples(
        audience.engagement_by_tier(population),
        "monthly_plan",
        "total_users",
        "wau_pct",
    ) == [
        (None, 2, 50),
        ("free", 1, 0),
        ("premium", 1, 0),
        ("standard", 1, 0),
    ]
    assert collect_tuples(audience.metrics_by_plan(population), "plan", "users") == [
        ("free", 2),
        ("premium", 1),
        ("standard", 1),
    ]


def test_geography_breakdown_applies_global_limit_after_computing_shares(spark):
    countries = {1: "US", 2: "US", 3: "FR", 4: "DE", 5: None}
    population = make_population(
        spark,
        connections=[*map(connection, countries), connection(1, "beta")],
        user_month=[
            {"user_id": user, "month": MONTH, "country": country}
            for user, country in countries.items()
        ],
    )
    assert collect_tuples(audience.geography_breakdown(population, rows=2)) == [
        ("alpha", "DE", 1, 25),
        ("alpha", "US", 2, 50),
    ]


def test_days_to_convert_is_weighted_by_connection_count(spark):
    signups = [connection(user, user_created_at=SUNDAY) for user in (1, 1, 1, 2, 3)]
    orders = [
        {"user_id": user, "new_conversion": True, "days_from_signup_to_order": days}
        for user, days in ((1, 2), (2, 11))
    ]
    conversion_df = channels.acquisition_conversion(
        make_population(spark, connections=signups, purchases=orders)
    )
    assert collect_tuples(conversion_df) == [("alpha", 3, 2, 66.67, 4.3)]


def test_undelivered_email_counts_as_attempt_but_not_adoption(spark):
    population = make_population(
        spark,
        connections=[connection(1)],
        message_sends=[make_email_send(1, 0, delivered=0)],
    )
    assert collect_tuples(
        impact.treatment_lift(population), "cohort", "users", "email_pct", "avg_emails"
    ) == [
        ("treated", 0, None, None),
        ("untreated", 1, 100, 0),
    ]
    assert collect_tuples(audience.metrics_by_plan(population), "email_pct") == [(0,)]


def test_large_delivery_counts_do_not_overflow(spark):
    population = make_population(
        spark,
        connections=[connection(1)],
        message_sends=[make_email_send(1, 0, delivered=9 * 10**18)] * 2,
    )
    assert collect_tuples(impact.treatment_lift(population), "avg_emails") == [
        (None,),
        (1.8e19,),
    ]


def test_action_before_connection_counts_toward_activation_but_not_time_to_value(spark):
    sends = [
        make_email_send(1, -1),
        make_email_send(1, 5),
        make_email_send(2, 30),
        make_email_send(3, 31),
        make_email_send(4, 31),
    ]
    rows = [
        *map(connection, (1, 2, 3, 4)),
        connection(4, at=SUNDAY + timedelta(days=29)),
    ]
    population = make_population(spark, connections=rows, message_sends=sends)
    assert collect_tuples(
        funnels.activation_funnel(population),
        "connected",
        "sent_email_30d",
        "email_30d_rate",
    ) == [(4, 3, 75)]
    assert collect_tuples(funnels.time_to_value(population)) == [
        ("alpha", 4, 30, 0, None)
    ]


def test_biggest_dropoff_breaks_ties_by_earliest_stage(spark):
    expected = [
        (70, 40, 10, "connection_to_wau"),
        (80, 70, 30, "email_to_segment"),
        (99.9, 99.7, 99.5, "wau_to_email"),
        (100, 100, 100, "none"),
    ]
    schema = "wau_rate double, email_30d_rate double, segment_30d_rate double"
    rates_df = make_df(spark, schema, [row[:3] for row in expected])
    assert collect_tuples(funnels.with_biggest_dropoff(rates_df)) == expected


def test_lift_is_infinite_when_baseline_conversion_is_zero(spark):
    rates = [
        ("sms", 12, 4),
        ("email", 6, 2),
        ("automation", 0, 0),
        ("segment", None, 5),
    ]
    conversion_df = make_df(
        spark,
        "feature string, conversion_rate_with double, conversion_rate_without double",
        rates,
    )
    assert collect_tuples(
        funnels.with_lift_rank(conversion_df), "rank", "feature", "lift"
    ) == [
        (1, "automation", math.inf),
        (2, "email", 3),
        (3, "sms", 3),
        (4, "segment", 0),
    ]


def test_stacking_effect_uses_lowest_product_count_as_baseline(spark):
    stacking_df = make_df(
        spark, "product_count int, wau_pct double", [(4, 45), (1, 10.1), (2, 25)]
    )
    assert collect_tuples(funnels.with_stacking_effect(stacking_df)) == [
        (1, 10.1, 0),
        (2, 25, 14.9),
        (4, 45, 34.9),
    ]


def test_reconnecting_on_sunday_starts_a_second_cohort(spark):
    rows = [
        connection(1, at=SUNDAY - timedelta(seconds=1)),
        connection(1),
        connection(2),
        connection(3, at=None),
    ]
    weeks = [
        {"user_id": user, "week": date(2026, 1, day), "wau": True}
        for user, day in ((1, 4), (2, 25))
    ]
    population = make_population(
        spark,
        replace(DEFAULT_SETTINGS, retention_weeks=(3, 1)),
        connections=rows,
        user_week=weeks,
    )
    retention_df = retention.with_retention_rates(
        retention.weekly_retention(population)
    )
    assert collect_tuples(
        retention_df, "cohort_week", "cohort_size", "week_1_pct", "week_3_pct"
    ) == [
        (None, 1, 0, 0),
        (date(2025, 12, 28), 1, 100, 0),
        (date(2026, 1, 4), 2, 0, 50),
    ]


def test_lifetime_bucket_upper_bounds_are_inclusive(spark):
    lifetimes = (-1, 7, 7, 8, 30, 31, 60, 61)
    rows = [
        connection(1, is_deleted=True, deleted_at=SUNDAY + timedelta(days=days))
        for days in lifetimes
    ]
    timing_df = retention.churn_timing(
        make_population(spark, connections=[*rows, connection(None, is_deleted=True)])
    )
    assert collect_tuples(retention.with_churn_shares(timing_df)) == [
        ("alpha", 8, 2, 2, 2, 1, 25, 25, 25, 12.5, 28)
    ]


def test_rules_fire_at_thresholds_and_are_ranked_by_priority(spark):
    schema = """case string, segment_lift double, daily_adds double, member_conversion double,
                upgrade_multiplier double, disconnect_reduction double"""
    metrics_df = make_df(
        spark, schema, [("all", 2, 29.9, 4.99, 2, 20), ("none", 1.9, 30, 5, 1.9, 19.9)]
    )
    findings_df = apply_rules(metrics_df, ["case"])
    assert collect_tuples(findings_df, "case", "rank", "priority", "category") == [
        ("all", 1, "critical", "conversion"),
        ("all", 2, "high", "adoption"),
        ("all", 3, "high", "growth"),
        ("all", 4, "medium", "upsell"),
        ("all", 5, "medium", "retention"),
    ]
    assert "4.99%" in findings_df.filter("rank = 1").first().finding


def test_missing_metrics_default_to_zero(spark):
    findings_df = apply_rules(make_df(spark, "daily_adds double", [(None,)]))
    assert collect_tuples(findings_df, "rank", "category", "value") == [
        (1, "conversion", 0),
        (2, "growth", 0),
    ]
