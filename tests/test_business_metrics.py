"""Edge-case tests for the revenue, KPI and feature operators, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tallyworks.frames import create_literal_df
from tallyworks.functions.periods import period_start
from tallyworks.operators import activity, feature_engineering, kpis, revenue
from tests.support import assert_same_rows, make_df, table, collect_tuples

START_DATE = date(2026, 1, 1)


def make_purchases_df(spark, *orders):
    """Create a purchases DataFrame from (order_id, user_id, ordered_at, amount) tuples."""
    columns = ("order_id", "user_id", "ordered_at", "amount")
    return table(spark, "purchases", [dict(zip(columns, row)) for row in orders])


def test_same_day_orders_share_running_total_and_are_ordered_by_id(spark):
    orders_df = make_purchases_df(
        spark,
        (9, 1, datetime(2026, 1, 1), None),
        (2, 1, datetime(2026, 1, 2, 23), 10),
        (2, 1, datetime(2026, 1, 2, 23), 10),
        (7, 1, datetime(2026, 1, 2, 1), -3),
        (1, 1, datetime(2026, 1, 9), 1),
        (5, None, datetime(2026, 1, 9), 1),
    )
    assert collect_tuples(
        revenue.running_totals(orders_df), "order_id", "running_total", "prev_amount"
    ) == [
        (1, 8, -3),
        (2, 7, None),
        (7, 7, 10),
        (9, None, None),
    ]


def test_monthly_growth_uses_previous_month_with_orders_and_rounds_half_away_from_zero(
    spark,
):
    amounts = {1: 2000, 4: 1999, 5: 0, 6: 5}
    orders_df = make_purchases_df(
        spark,
        *(
            (month, 1, datetime(2026, month, 1), amount)
            for month, amount in amounts.items()
        )
    )
    growth = collect_tuples(
        revenue.monthly_growth(orders_df, since=START_DATE), "month", "growth_pct"
    )
    assert [growth_pct for _, growth_pct in growth] == [None, -0.1, -100, None]


def test_all_customers_churn_in_month_without_rows(spark):
    rows = [
        {"user_id": 1, "month": date(2026, month, 15), "monthly_plan": "standard"}
        for month in (1, 2, 4)
    ]
    assert collect_tuples(revenue.period_churn(table(spark, "user_month", rows))) == [
        (date(2026, 2, 1), 1, 0, 0),
        (date(2026, 3, 1), 1, 1, 1),
        (date(2026, 4, 1), 0, 0, None),
    ]


def test_stickiness_includes_first_and_last_day_of_month(spark):
    rows = [
        (1, date(2026, 1, 1)),
        (1, date(2026, 1, 31)),
        (2, date(2026, 1, 31)),
        (2, date(2026, 2, 1)),
    ]
    result_df = activity.stickiness(
        make_df(spark, "user_id bigint, day date", rows * 2)
    )
    assert [row[1:] for row in collect_tuples(result_df)] == [
        (1, 2, 0.5),
        (2, 2, 1),
        (1, 1, 1),
    ]


def test_entity_is_counted_once_in_week_spanning_year_boundary(spark):
    visits = [
        (datetime(2025, 12, 31), "ann", 1),
        (datetime(2026, 1, 1), "ann", 4),
        (datetime(2026, 1, 2), None, 10),
    ]
    visits_df = make_df(spark, "at timestamp_ntz, who string, minutes double", visits)
    kpis_df = kpis.kpis_by_period(
        visits_df, "at", "minutes", "who", grains=["weekly", "yearly"]
    )
    assert collect_tuples(
        kpis_df,
        "grain",
        "period_start",
        "rows",
        "entities",
        "minimum",
        "median",
        "maximum",
    ) == [
        ("weekly", datetime(2025, 12, 28), 3, 1, 1, 4, 10),
        ("yearly", datetime(2025, 1, 1), 1, 1, 1, 1, 1),
        ("yearly", datetime(2026, 1, 1), 2, 1, 4, 7, 10),
    ]


def test_tracks_defined_kpis_per_period_on_typed_table(spark):
    schema = """kpi_id bigint, name string, column_name string, aggregation string, target double,
                warning_pct double, critical_pct double, higher_is_better boolean"""
    definitions_df = create_literal_df(
        spark, [{"kpi_id": 1, "column_name": "amount", "target": 100}], schema
    )
    orders_df = make_purchases_df(
        spark, *((month, 1, datetime(2026, month, 1), 85) for month in (1, 3, 4))
    )
    kpis_df = kpis.track_kpis(
        definitions_df, orders_df, {"quarter": period_start("ordered_at", "quarterly")}
    )
    assert collect_tuples(kpis_df, "quarter", "actual", "status") == [
        (START_DATE, 170, "GREEN"),
        (date(2026, 4, 1), 85, "YELLOW"),
    ]


def test_shortfall_alerts_fire_on_missing_day_but_not_at_exact_threshold(spark):
    amounts = {0: "0.10", 1: "0.09", 3: "5", 4: "4.49"}
    rows = [
        (START_DATE + timedelta(days=offset), Decimal(amount))
        for offset, amount in amounts.items()
    ]
    alerts_df = kpis.shortfall_alerts(
        make_df(spark, "day date, revenue decimal(12, 2)", rows), "revenue", window=1
    )
    assert_same_rows(
        alerts_df.collect(),
        [(date(2026, 1, 3), 0, 0.09, 100), (date(2026, 1, 5), 4.49, 5, 10.2)],
    )


def test_missing_source_ranks_as_top_shortfall_factor(spark):
    next_day = START_DATE + timedelta(days=1)
    rows = [
        ("ads", START_DATE, 60),
        (None, START_DATE, 30),
        (None, next_day, 10),
        ("search", START_DATE, 10),
        ("search", next_day, 50),
    ]
    daily_df = make_df(spark, "source string, day date, revenue int", rows)
    factors_df = kpis.shortfall_factors(daily_df, "revenue", "source", window=1)
    assert collect_tuples(factors_df, "rank", "source", "share_pct") == [
        (1, "ads", 150),
        (2, None, 50),
    ]


def test_numeric_features_at_domain_boundaries(spark):
    amounts_df = make_df(
        spark,
        "x decimal(12, 2)",
        [(Decimal(value),) for value in ("-1", "-0.7", "-0.69", "0.5")],
    )
    features_df = feature_engineering.with_numeric_features(amounts_df, "x")
    result_df = features_df.select(
        "x", "x_bin", F.col("x_log").isNull(), F.col("x_sqrt") == 0
    )
    actual = [row[1:] for row in collect_tuples(result_df)]
    assert actual == [
        (0, True, True),
        (0, False, True),
        (1, False, True),
        (4, False, False),
    ]


def test_target_encoding_does_not_leak_own_label(spark):
    def encode_first_row(label):
        rows = [(1, "a", label), (2, "a", 1), (3, None, 0), (4, "", None)]
        accounts_df = make_df(spark, "id int, city string, label int", rows)
        encoded_df = feature_engineering.with_category_statistics(
            accounts_df, "city", "label", "id", smoothing=1
        )
        return collect_tuples(encoded_df, "id", "city_frequency", "city_target")[0]

    assert (
        encode_first_row(0)
        == encode_first_row(1)
        == encode_first_row(None)
        == (1, 0.5, 0.75)
    )
