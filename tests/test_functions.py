"""Tests for column expressions: cell parsing, ratios, periods, binning and tail probabilities."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import distributions, ratios
from tallyworks.functions.binning import left_closed_bin_sql, right_closed_bin_sql
from tallyworks.functions.cells import (
    blank_to_null,
    is_non_blank,
    to_number,
    to_binary_label,
)
from tallyworks.functions.periods import GRAINS, period_start, week_start
from tallyworks.functions.quoting import identifier, sql_literal
from tallyworks.session import configured
from tallyworks.settings import ReportSettings
from tests.support import make_df


def evaluate(spark, schema, rows, expression):
    """Evaluate the expression on each row and return the results in input order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        result[0]
        for result in make_df(spark, schema, rows).select(expression).collect()
    ]


def test_to_number_parses_padded_signed_and_scientific_notation_values(spark):
    cells = {
        "7": 7,
        "-2.50": -2.5,
        "+3": 3,
        " 4\t": 4,
        "\u00a05\u3000": 5,
        "6\n": 6,
        ".5": 0.5,
        "5.": 5,
        "1E-2": 0.01,
    }
    assert evaluate(spark, "x string", cells, to_number("x")) == list(cells.values())


def test_to_number_returns_null_for_invalid_and_overflowing_values(spark):
    cells = [
        None,
        "",
        "nan",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "1,250",
        "1 2",
        ".",
        "-",
        "1e",
        "١",
    ]
    cells += ["1e999", "-1e999", "9" * 400, "1" * 100_000 + "x"]
    assert evaluate(spark, "x string", cells, to_number("x")) == [None] * len(cells)


def test_only_null_empty_and_unicode_whitespace_values_are_blank(spark):
    cells = [None, "", " \t\r\n", "\u00a0\u2003\u0085", "\u200b", " x "]
    assert evaluate(spark, "x string", cells, is_non_blank("x")) == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert evaluate(spark, "x string", cells, blank_to_null("x")) == [
        None,
        None,
        None,
        None,
        "\u200b",
        " x ",
    ]


def test_to_binary_label_accepts_zero_and_one_in_any_numeric_format(spark):
    cells = ["0", "-0", "1.0", " 1e0", "2", "0.5", "yes", None]
    assert evaluate(spark, "x string", cells, to_binary_label("x")) == [
        0,
        0,
        1,
        1,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("formula", "pairs", "expected"),
    [
        (ratios.percent, [(2, 3), (1, 16), (7, 0), (7, None)], [66.7, 6.3, None, None]),
        (ratios.rate, [(2, 3), (1, 16), (7, 0), (7, None)], [66.7, 6.2, 0, 0]),
        (
            ratios.lift,
            [(45, 18), (2.7, 6), (2.1, 6), (45, 0), (45, None)],
            [2.5, 0.4, 0.4, 0, 0],
        ),
        (ratios.delta, [(12.5, 30), (0.3, 0.1)], [-17.5, 0.2]),
        (ratios.reduction, [(8, 6), (8, 10), (16, 15), (0, 3)], [25, -25, 6.2, 0]),
    ],
)
def test_ratios_handle_rounding_and_division_by_zero(spark, formula, pairs, expected):
    assert evaluate(spark, "a double, b double", pairs, formula("a", "b")) == expected


def test_weeks_start_on_sunday(spark):
    days = [date(2026, 4, 25), date(2026, 4, 26), date(2026, 4, 27)]
    sundays = [date(2026, 4, 19), date(2026, 4, 26), date(2026, 4, 26)]
    assert evaluate(spark, "day date", days, week_start("day")) == sundays
    assert [ReportSettings(report_date=day).current_week for day in days] == sundays


def test_period_start_ignores_session_time_zone(spark):
    # This local time does not exist in New York because of the DST transition.
    timestamp = datetime(2026, 3, 8, 2, 30)
    period_starts = F.array(
        *(period_start("at", grain).cast("timestamp_ntz") for grain in GRAINS)
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        [actual] = evaluate(spark, "at timestamp_ntz", [timestamp], period_starts)
    days = [(3, 8), (3, 8), (3, 1), (1, 1), (1, 1)]
    assert actual == [datetime(2026, 3, 8, 2), *(datetime(2026, *day) for day in days)]


def test_unknown_grain_is_rejected():
    with pytest.raises(ValueError, match="fortnightly"):
        period_start("at", "fortnightly")


def test_inner_bin_edge_is_assigned_to_closed_side(spark):
    values = [0, 1.9, 2, 2.1, 10, None]
    assert evaluate(
        spark, "x double", values, F.expr(left_closed_bin_sql("x", "0", "10", 5))
    ) == [0, 0, 1, 1, 4, None]
    assert evaluate(
        spark, "x double", values, F.expr(right_closed_bin_sql("x", "0", "10", 5))
    ) == [0, 0, 0, 1, 4, None]


def test_binning_handles_constant_column(spark):
    assert evaluate(
        spark, "x double", [3, None], F.expr(left_closed_bin_sql("x", "3", "3", 5))
    ) == [0, 0]
    assert evaluate(
        spark, "x double", [3, None], F.expr(right_closed_bin_sql("x", "3", "3", 5))
    ) == [2, None]


def test_normal_tail_probabilities_match_erfc(spark):
    z_scores = [-3.5, -1, 0, 0.3, 1.96, 6, 50]
    upper_tails = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    approximate = evaluate(
        spark, "z double", z_scores, distributions.approximate_normal_tail(F.col("z"))
    )
    exact = evaluate(
        spark, "z double", [*z_scores, None], distributions.normal_p_value(F.col("z"))
    )
    assert approximate == pytest.approx(upper_tails, abs=7.5e-8)
    assert exact == pytest.approx(
        [*(2 * min(tail, 1 - tail) for tail in upper_tails), None], abs=1e-12
    )


def test_p_values_are_five_percent_at_tabulated_critical_values(spark):
    t_cases = [
        (12.7062, 1),
        (2.776445, 4),
        (2.042272, 30),
        (1.962339, 1000),
        (1.959964, 10**12),
    ]
    chi_square_cases = [
        (3.841459, 1),
        (5.991465, 2),
        (18.307038, 10),
        (124.342113, 100),
    ]
    for p_value_fn, cases in (
        (distributions.t_p_value, t_cases),
        (distributions.chi_square_p_value, chi_square_cases),
    ):
        p_values = evaluate(
            spark, "x double, df bigint", cases, p_value_fn(F.col("x"), F.col("df"))
        )
        assert p_values == pytest.approx([0.05] * len(cases), abs=1e-6)


def test_quoting_preserves_identifiers_and_literals(spark):
    name = "a.b `c`"
    values = [
        "it's \\ '); --",
        -1e-300,
        float("inf"),
        date(2026, 1, 2),
        datetime(2026, 1, 2, 3, 4, 5, 6),
    ]
    for value in values:
        assert (
            spark.range(1)
            .selectExpr(f"{sql_literal(value)} AS {identifier(name)}")
            .first()[name]
            == value
        )
