"""Tests comparing the approximate plans with exact results."""

from bisect import bisect_left, bisect_right

from tallyworks.operators import activity, profiling
from tallyworks.plans import business, business_sql, profiles, profiles_sql
from tests.support import run_sql, collect_tuples


def is_near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_approx_active_users_are_within_five_percent(spark, warehouse_dir):
    estimates = collect_tuples(business.approx_active_users(spark, warehouse_dir))
    exact_rows = sorted(run_sql(warehouse_dir, business_sql.EXACT_ACTIVE_USERS)[1])
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert all(map(is_near, estimate[3:], exact[3:]))


def test_high_cardinality_estimates_are_accurate_and_unaffected_by_duplicates_or_partitioning(
    spark,
):
    users_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS user_id", "date '2026-01-01' + int(id % 4 * 10) AS day"
    )
    baseline = collect_tuples(
        activity.approximate_active_users(users_df, []), "day", "dau", "wau", "mau"
    )
    with_duplicates_df = activity.approximate_active_users(
        users_df.union(users_df).repartition(5), []
    )
    assert collect_tuples(with_duplicates_df, "day", "dau", "wau", "mau") == baseline
    for (_, *estimates), expected_mau in zip(
        baseline, (50_000, 100_000, 150_000, 150_000), strict=True
    ):
        assert all(map(is_near, estimates, (50_000, 50_000, expected_mau)))


def test_approx_profile_is_close_to_exact_profile(spark, warehouse_dir):
    estimates = {
        row.column_name: row
        for row in profiles.approx_dataset_profile(spark, warehouse_dir).collect()
    }
    exact_stats = {
        name: stats
        for name, *stats in run_sql(warehouse_dir, profiles_sql.EXACT_COLUMN_CONTENTS)[
            1
        ]
    }
    assert len(estimates) == 25
    for name, estimate in estimates.items():
        non_blank_count, distinct_count, numeric_values = exact_stats.get(
            name, (0, 0, [])
        )
        assert (estimate.non_blank, estimate.numbers) == (
            non_blank_count,
            len(numeric_values),
        )
        assert is_near(estimate.approx_unique, distinct_count)
        for quartile, fraction in profiling.QUARTILES.items():
            value = estimate[quartile]
            if len(numeric_values) <= 0.8 * non_blank_count:
                assert value is None
            else:
                assert value in numeric_values
                assert (
                    bisect_left(numeric_values, value) / len(numeric_values) - 0.01
                    <= fraction
                )
                assert (
                    bisect_right(numeric_values, value) / len(numeric_values) + 0.01
                    >= fraction
                )
