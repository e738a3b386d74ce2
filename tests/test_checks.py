"""Tests for data-quality checks and the suites that publish their results."""

from datetime import date, datetime

from tallyworks.operators import checks
from tallyworks.plans import quality
from tallyworks.sources.publishing import get_current_output_dir
from tests.support import make_df, read_published_json, collect_tuples

NOW = datetime(2026, 4, 29)


def test_table_check_thresholds_are_inclusive(spark):
    rows = [(None, date(2026, 4, 26), datetime(2026, 4, 25, 23, 59, 59, 999999))] + [
        ("", None, None)
    ] * 19
    table_checks = {
        "enough": checks.row_count(20),
        "too few": checks.row_count(21),
        "few nulls": checks.null_rate("name"),
        "many nulls": checks.null_rate("day"),
        "fresh": checks.freshness_check("day", NOW),
        "stale": checks.freshness_check("at", NOW),
    }
    result_df = checks.run_table_checks(
        make_df(spark, "name string, day date, at timestamp_ntz", rows),
        "t",
        table_checks,
    )
    assert collect_tuples(
        result_df.filter("status = 'pass'"), "check_name", "observed"
    ) == [
        ("enough", 20),
        ("few nulls", 0.05),
        ("fresh", 72),
    ]
    assert collect_tuples(result_df.filter("check_name = 'too few'"), "detail") == [
        ("number of rows is 20; expected >= 21",)
    ]
    assert collect_tuples(checks.summarize_checks(result_df)) == [(6, 0, 3, True)]


def test_null_rate_and_freshness_checks_warn_on_empty_table(spark):
    table_checks = {
        "nulls": checks.null_rate("day"),
        "age": checks.freshness_check("day", NOW),
    }
    result_df = checks.run_table_checks(
        make_df(spark, "day date", []), "t", table_checks
    )
    assert collect_tuples(result_df, "observed", "status") == [
        (None, "warn"),
        (None, "warn"),
    ]


def test_out_of_range_percentage_fails_suite(spark):
    rates_df = make_df(
        spark,
        "id int, a double, b double",
        [(1, 0, 100), (2, -0.1, None), (3, 100.1, 50)],
    )
    result_df = checks.check_rate_bounds(rates_df, ["id"], ["a", "b"])
    assert collect_tuples(result_df.filter("status = 'fail'"), "id", "metric") == [
        (2, "a"),
        (3, "a"),
    ]
    assert collect_tuples(checks.summarize_checks(result_df)) == [(5, 2, 0, False)]


def test_period_change_passes_at_exactly_fifty_percent_or_from_zero(spark):
    series_df = make_df(spark, "week int, n int", enumerate([10, 15, 7, 0, 99]))
    statuses = collect_tuples(
        checks.check_period_change(series_df, [], "week", "n"), "week", "status"
    )
    assert [status for _, status in statuses] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "pass",
    ]


def test_reconciliation_treats_missing_counts_as_zero(spark):
    totals_df = make_df(
        spark, "name string, whole bigint", [("agree", 5), ("no parts", 1)]
    )
    subtotals_df = make_df(
        spark,
        "name string, parts bigint",
        [("agree", 2), ("agree", 3), ("no whole", 4)],
    )
    assert collect_tuples(
        checks.check_totals_reconcile([totals_df, subtotals_df], ["name"])
    ) == [
        ("agree", 5, 5, "pass"),
        ("no parts", 1, 0, "warn"),
        ("no whole", 0, 4, "warn"),
    ]


def test_source_checks_are_published_with_details_and_pass_despite_warnings(
    spark, awkward_dir, tmp_path
):
    result_df = quality.source_quality_checks(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    warning_count = result_df.filter("status = 'warn'").count()
    published_df = spark.read.parquet(
        f"{get_current_output_dir(spark, str(tmp_path))}/checks"
    )
    assert (
        warning_count > 0
        and published_df.filter("detail LIKE '%expected%'").count() == 32
    )
    [summary] = read_published_json(spark, tmp_path, "summary")
    assert summary == {
        "checks": 32,
        "failures": 0,
        "warnings": warning_count,
        "passed": True,
    }


def test_rate_checks_publish_failure_count(spark, awkward_dir, tmp_path):
    failure_count = (
        quality.rate_bounds_check(spark, awkward_dir, str(tmp_path))
        .filter("status = 'fail'")
        .count()
    )
    [summary] = read_published_json(spark, tmp_path, "summary")
    assert failure_count > 0 and (summary["failures"], summary["passed"]) == (
        failure_count,
        False,
    )
