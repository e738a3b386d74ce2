"""Check hypothesis tests and model evaluation metrics against worked examples and brute-force results."""

import random
from itertools import zip_longest

import pytest

from tallyworks.operators import contingency, hypothesis
from tests.support import make_df, collect_tuples


def make_samples_df(spark, sample_a, sample_b):
    return make_df(spark, "a double, b double", zip_longest(sample_a, sample_b))


def make_trials_df(spark, successes_a, successes_b, num_trials=100):
    return make_df(
        spark,
        "a int, b int",
        [
            (int(index < successes_a), int(index < successes_b))
            for index in range(num_trials)
        ],
    )


def make_observations_df(spark, table):
    observations = [
        (row, column)
        for row, counts in enumerate(table)
        for column, n in enumerate(counts)
        for _ in range(n)
    ]
    return make_df(spark, "r int, c int", observations)


def test_welch_ttest_with_approximate_and_exact_p_values(spark):
    samples_df = make_samples_df(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    result = hypothesis.welch_ttest(samples_df).first()
    assert (result.t, result.df, result.cohens_d, result.effect_size) == (
        -1.8974,
        5.88,
        -1.2,
        "large",
    )
    assert (result.ci_low, result.ci_high, result.significant) == (-6.099, 0.099, False)
    assert result.p_value == pytest.approx(0.0693, abs=1e-4)
    assert hypothesis.welch_ttest(
        samples_df, exact=True
    ).first().p_value == pytest.approx(0.1075, abs=1e-4)
    assert hypothesis.welch_ttest(samples_df, alpha=0.1).first().significant


def test_constant_samples_are_untestable_despite_floating_point_error(spark):
    samples_df = make_samples_df(spark, [0.1] * 7, [0.7] * 3)
    for ttest in (
        hypothesis.welch_ttest,
        hypothesis.pooled_ttest,
        hypothesis.paired_ttest,
    ):
        assert collect_tuples(
            ttest(samples_df), "testable", "t", "p_value", "significant"
        ) == [(False, None, None, None)]


def test_only_pooled_ttest_supports_a_single_observation(spark):
    samples_df = make_samples_df(spark, [5], [1, 3])
    assert collect_tuples(
        hypothesis.pooled_ttest(samples_df), "t", "df", "p_value"
    ) == [(1.7321, 1, 0.333333)]
    assert collect_tuples(
        hypothesis.welch_ttest(samples_df), "testable", "mean_a", "mean_b"
    ) == [(False, 5, 2)]


def test_paired_ttest_drops_incomplete_pairs_and_preserves_alignment(spark):
    result = hypothesis.paired_ttest(
        make_samples_df(spark, [3, None, 5, 10], [2, 99, 3, 7, 42])
    ).first()
    assert (
        result.n_pairs,
        result.mean_difference,
        result.std_difference,
        result.t,
    ) == (3, 2, 1, 3.4641)


def test_z_and_lift_have_opposite_signs(spark):
    result_df = hypothesis.proportion_ztest(make_trials_df(spark, 20, 30))
    assert collect_tuples(result_df, "z", "lift", "p_value") == [(-1.633, 0.5, 0.10247)]


def test_lift_is_zero_or_null_when_control_has_no_successes(spark):
    assert collect_tuples(
        hypothesis.proportion_ztest(make_trials_df(spark, 0, 9)), "lift", "significant"
    ) == [(0, True)]
    assert collect_tuples(
        hypothesis.analyze_ab_test(make_trials_df(spark, 0, 9)), "lift", "significant"
    ) == [(None, True)]
    assert collect_tuples(
        hypothesis.analyze_ab_test(make_trials_df(spark, 0, 0)),
        "testable",
        "control_rate",
    ) == [(False, 0)]


def test_required_sample_size_depends_on_baseline_rate(spark):
    outcomes = [("typical", int(index == 0)) for index in range(20)] + [
        ("never", 0),
        ("always", 1),
        ("unknown", None),
    ]
    sizes_df = hypothesis.required_sample_size(
        make_df(spark, "g string, outcome int", outcomes), ["g"]
    )
    assert collect_tuples(sizes_df, "g", "per_arm") == [
        ("always", 0),
        ("never", None),
        ("typical", 29826),
    ]


def test_chi_square_includes_zero_count_cells(spark):
    result = contingency.chi_square_test(
        make_observations_df(spark, [[10, 0], [0, 10]]), "r", "c"
    ).first()
    assert (result.n, result.chi2, result.df, result.cramers_v, result.significant) == (
        20,
        20,
        1,
        1,
        True,
    )


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ([[10, 0], [0, 10]], (16.2, 1, 0.000057)),
        ([[3, 2], [2, 2]], (0, 1, 1)),
        ([[2, 0], [2, 2]], (0.0938, 1, 0.759463)),
        ([[10, 0], [0, 10], [5, 5]], (20, 2, 0.000045)),
        ([[4, 9]], (0, 0, 1)),
    ],
)
def test_continuity_correction_applies_only_to_two_by_two_tables(
    spark, table, expected
):
    result_df = contingency.chi_square_test(
        make_observations_df(spark, table), "r", "c", corrected=True
    )
    assert collect_tuples(result_df, "chi2", "df", "p_value") == [expected]


def test_large_counts_do_not_overflow(spark):
    counts_df = make_df(
        spark, "cells array<string>", [(["3e12", "1e12"],), (["1e12", "3e12"],)]
    )
    assert collect_tuples(
        contingency.chi_square_test_from_counts(counts_df), "total", "chi2", "cramers_v"
    ) == [(8 * 10**12, 2e12, 0.5)]
