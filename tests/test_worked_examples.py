"""Hand-calculated impact, channel and revenue metrics, covering boundary dates, duplicates and empty cohorts."""

from datetime import date, datetime, timedelta

import pytest

from tallyworks.operators import (
    activity,
    audience,
    channels,
    findings,
    impact,
    period_comparison,
    profiling,
    revenue,
)
from tallyworks.operators.duplicates import find_duplicate_records
from tallyworks.plans import business
from tests.support import (
    assert_same_rows,
    make_df,
    make_population,
    read_published_json,
    table,
    collect_tuples,
)

JANUARY = date(2026, 1, 1)
APRIL = date(2026, 4, 1)


def rows(columns: str, *values: tuple) -> list[dict]:
    """Convert tuples to row dictionaries, duplicating the first row."""
    return [dict(zip(columns.split(), row)) for row in (values[0], *values)]


@pytest.fixture(scope="module")
def users(spark):
    """Build a population where users 1 to 4 are members of alpha and beta has no members.

    Users 1 and 2 are treated; 1, 2 and 3 are on paid plans. Segment activity: user 1 on 1 January, 2 on 31 December,
    3 on 1 December, 5 on 1 October and 6 on 30 September. Users 2, 5, 6 and 7 were eligible to upgrade in January;
    2, 5 and 6 upgraded.
    """
    return make_population(
        spark,
        connections=rows(
            "user_id name type created_at is_deleted user_created_at",
            (1, "alpha", "oauth2", datetime(2026, 4, 21, 23, 59), False),
            (2, "Alpha", "oauth2", datetime(2026, 4, 22), True, datetime(2026, 4, 22)),
            (3, "alpha", "oauth2", datetime(2026, 4, 28, 23, 59)),
            (4, "alpha", "oauth2"),
            (5, "beta", "api_key", datetime(2026, 4, 25)),
        ),
        users=rows(
            "user_id primary_plan_type",
            *enumerate(["monthly", "Free", *["free"] * 3, "prepaid"], 1),
        )[1:],
        user_month=rows(
            "user_id month monthly_plan treated industry",
            (1, APRIL, "standard", True, "retail"),
            (2, APRIL, "premium", True, "retail"),
            (3, APRIL, "legacy", False, "retail"),
            (4, APRIL, None, None, "retail"),
            (5, APRIL, "premium", True, "mining"),
            (6, APRIL, "premium", True, "mining"),
            (1, JANUARY, "standard", False),
            *((user_id, JANUARY, "standard", True) for user_id in (2, 5, 6, 7)),
        ),
        feature_actions=rows(
            "user_id action_date action_type",
            (1, JANUARY, "segment_create"),
            (2, date(2025, 12, 31), "segment_create"),
            (3, date(2025, 12, 1), "saved_segment_use"),
            (4, JANUARY, "Segment_Preview"),
            (5, date(2025, 10, 1), "segment_create"),
            (6, date(2025, 9, 30), "segment_create"),
        ),
        purchases=rows(
            "order_id user_id ordered_at new_conversion",
            (1, 3, datetime(2025, 12, 1), True),
            (2, 4, datetime(2025, 11, 30, 23, 59), True),
            (3, 5, datetime(2026, 1, 1), False),
        ),
        message_sends=rows(
            "user_id product sent", (1, "txn", 1), (2, "txn", 0), (6, "automation")
        ),
        churn=rows("user_id", (3,), (4,)),
    )


def test_upgrade_rate(users):
    assert collect_tuples(impact.upgrade_rate(users)) == [
        ("other", 2, 1, 50),
        ("segmenter", 2, 2, 100),
    ]


def test_free_to_paid(users):
    assert collect_tuples(impact.free_to_paid(users)) == [
        ("connected", 2, 1, 50),
        ("treated", 1, 0, 0),
    ]


def test_retention_by_behavior(users):
    assert collect_tuples(impact.retention_by_behavior(users)) == [
        ("other", 2, 50, 50),
        ("segmenter", 1, 0, 0),
    ]


def test_paid_churn(spark, users):
    assert collect_tuples(impact.paid_churn(users)) == [(3, 1, 33.3)]
    assert collect_tuples(impact.paid_churn(make_population(spark))) == [(0, 0, None)]


def test_lift_by_segment(users):
    assert collect_tuples(impact.lift_by_segment(users)) == [
        ("mining", None, 2, 0, 0, 0, 0, 0, 0, 0, 0, "warn"),
        ("retail", None, 2, 2, 100, 50, 2, 50, 0, 100, 100, "pass"),
    ]


def test_impact_summary(users):
    assert_same_rows(
        impact.impact_summary(users).collect(), [(4, 2 / 7, 2, 0, 100, 2, 50, 0)]
    )


def test_segment_findings_exclude_empty_cohorts(users):
    findings_df = findings.segment_findings(
        users, "industry", findings.override_thresholds({"conversion": 60})
    )
    assert collect_tuples(
        findings_df, "industry", "rank", "metric", "threshold", "basis"
    ) == [
        ("retail", 1, "member_conversion", 60, 2),
        ("retail", 2, "segment_lift", 2, 2),
        ("retail", 3, "connections_per_day", 60, 4),
        ("retail", 4, "disconnect_reduction", 20, 1),
    ]
    with pytest.raises(ValueError, match="no rules for luck"):
        findings.override_thresholds({"luck": 1})


def test_attachment_index(users):
    assert collect_tuples(audience.attachment_index(users)) == [
        ("alpha", "automation", 0, 16.7, 0),
        ("alpha", "chat", 0, 0, 0),
        ("alpha", "sms", 0, 0, 0),
        ("alpha", "txn", 25, 16.7, 1.5),
    ]


def test_channel_totals(users):
    counts = {"all": (4, 5, 2, 1, 1), "paid": (1, 2, 2, 0, 0)}
    expected = [
        (channel, scope, *counts[scope])
        for channel in ("all", "alpha")
        for scope in counts
    ]
    assert collect_tuples(channels.channel_totals(users)) == [
        *expected,
        *(("beta", scope, 0, 0, 0, 0, 0) for scope in counts),
    ]


def test_growth_velocity(users):
    daily_adds = [2, 1, 0, 0, 0, 0, 0, 1]
    rolling_avgs = [2, *(3 / days for days in range(2, 8)), 2 / 7]
    expected = [
        ("alpha", date(2026, 4, 21 + n), daily_adds[n], rolling_avgs[n], n == 0, n == 2)
        for n in range(8)
    ]
    assert_same_rows(channels.growth_velocity(users).collect(), expected)


@pytest.fixture(scope="module")
def accounts(spark):
    signups = [
        (1, datetime(2025, 1, 31, 23, 59), "ads", 30),
        (2, datetime(2025, 2, 1), "ads", 8),
        (3, None, "web", 5),
    ]
    return table(
        spark,
        "users",
        rows("user_id signed_up_at signup_source marketing_spend", *signups)[1:],
    )


@pytest.fixture(scope="module")
def orders(spark):
    order_rows = rows(
        "order_id user_id ordered_at amount new_conversion",
        (1, 1, datetime(2025, 2, 1), 100, True),
        (2, 2, datetime(2025, 2, 28, 23, 59), 40, True),
        (3, 1, datetime(2025, 4, 28, 23, 59), -20, True),
        (4, 9, datetime(2025, 4, 29), 70),
        (5, None, datetime(2026, 4, 28, 23, 59), 30),
    )
    return table(spark, "purchases", order_rows)


def test_acquisition_cost(accounts, orders):
    expected = [
        (date(2025, 1, 1), "ads", 30, 0, None),
        (date(2025, 2, 1), "ads", 8, 2, 4),
    ]
    assert collect_tuples(revenue.acquisition_cost(accounts, orders)) == expected


def test_lifetime_value(accounts, orders):
    expected = [(None, 1, 70, 1, 49), ("ads", 2, 30, 2, 42)]
    assert_same_rows(revenue.lifetime_value(orders, accounts, 0.7).collect(), expected)


def test_recurring_revenue(spark):
    subscriptions = rows(
        "user_id month subscription_status subscription_amount monthly_plan",
        (1, APRIL, "active", 20, "standard"),
        (1, APRIL, "active", 20, None),
        (2, APRIL, "active", 5, "standard"),
        (2, APRIL, "active", 9, None),
        (3, JANUARY, "paused", 7, "standard"),
    )
    revenue_df = revenue.recurring_revenue(table(spark, "user_month", subscriptions))
    assert collect_tuples(revenue_df) == [
        (APRIL, None, 1, 9),
        (APRIL, "standard", 1, 20),
    ]


def test_partial_period_uses_period_to_date_comparison(
    spark, accounts, orders, tmp_path
):
    accounts.write.parquet(f"{tmp_path}/users.parquet")
    orders.write.parquet(f"{tmp_path}/purchases.parquet")
    periods_df = business.executive_revenue_report(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out"
    )
    assert collect_tuples(periods_df.filter("grain = 'yearly'").drop("grain")) == [
        (date(2025, 1, 1), 190, 3, 3, None, None, None, None),
        (date(2026, 1, 1), 30, 0, 0, 120, 120, -75, -75),
    ]
    [headline], trend, [source] = (
        read_published_json(spark, tmp_path / "out", name)
        for name in ("headline", "trend", "sources")
    )
    assert (
        headline["revenue_this_year"],
        headline["yearly_change_pct"],
        len(trend),
    ) == (30, -75, 12)
    assert source == {
        "signup_source": None,
        "revenue": 30,
        "customers": 0,
        "share_pct": 100,
    }


def test_month_ending_on_report_date_is_compared_with_full_previous_month(spark):
    daily_df = make_df(
        spark,
        "user_id bigint, day date, revenue int",
        [(1, date(2026, 1, 31), 4), (1, date(2026, 2, 3), 5)],
    )
    periods_df = period_comparison.compare_periods(daily_df, date(2026, 2, 28))
    assert collect_tuples(
        periods_df.filter("growth_pct IS NOT NULL"), "grain", "growth_pct"
    ) == [("monthly", 25)]


def test_funnel_requires_strict_step_order_within_one_day_of_entry(spark):
    event_offsets = [
        (1, "view", 23),
        (1, "click", 23),
        (1, "purchase", 24),
        (1, "click", 25),
        (1, "purchase", 47),
    ]
    event_offsets += [
        (2, "view", 1),
        (2, "view", 20),
        (2, "click", 26),
        (3, "click", 2),
    ]
    events = [
        (user_id, event_type, datetime(2026, 1, 1) + timedelta(hours=hours))
        for user_id, event_type, hours in event_offsets * 2
    ]
    events_df = make_df(
        spark, "user_id bigint, event_type string, ts timestamp_ntz", events
    )
    funnel_df = activity.ordered_funnel(
        events_df, {"viewed": "view", "clicked": "click", "bought": "purchase"}
    )
    assert collect_tuples(funnel_df) == [(JANUARY, 2, 1, 1, 86_400)]


def test_duplicate_detection_respects_column_boundaries(spark):
    records = [
        (9, "a", "x", None),
        (4, "b", "x", ""),
        (5, "c", "", "x"),
        (6, "d", "X", ""),
        (7, "e", "x", None),
    ]
    duplicates_df = find_duplicate_records(
        make_df(spark, "id int, ref string, one string, two string", records),
        "id",
        ["ref"],
    )
    assert collect_tuples(duplicates_df) == [
        (4, "b", 4, 3, False),
        (7, "e", 4, 3, True),
        (9, "a", 4, 3, True),
    ]


def test_skewness_is_shift_invariant_and_changes_sign_on_negation(spark):
    numbers_df = make_df(spark, "x bigint", zip([0, 0, 1])).selectExpr(
        "x", "x + 1000000000000 AS y", "-x AS z", "1 AS same"
    )
    expected = [
        ("same", 3, None),
        ("x", 3, 0.5**0.5),
        ("y", 3, 0.5**0.5),
        ("z", 3, -(0.5**0.5)),
    ]
    assert_same_rows(profiling.column_skewness(numbers_df).collect(), expected)
