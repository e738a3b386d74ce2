"""End-to-end tests for file reports, from input file to published output."""

import csv
import json

import pytest

from tallyworks.plans import file_reports, profiles
from tallyworks.sources.publishing import get_current_output_dir
from tallyworks.sources.warehouse import read_table
from tests.support import read_published_json, collect_tuples


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "report")


@pytest.fixture
def csv_file(tmp_path):
    def write(columns: dict[str, list]) -> str:
        with open(tmp_path / "data.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [list(columns), *zip(*columns.values(), strict=True)]
            )
        return file.name

    return write


@pytest.fixture
def json_file(tmp_path):
    def write(name: str, content: object) -> str:
        (tmp_path / f"{name}.json").write_text(json.dumps(content, indent=1))
        return str(tmp_path / f"{name}.json")

    return write


def test_profile_has_statistics_top_values_and_flags(spark, csv_file, out):
    columns = {
        "net.amount": [1, 2, " 3", "1e1", "\t"],
        "cell": [1, 2, 3, 4, "four in five is too few"],
        "a `b`": ["x,\ny", "x,\ny", "z", "", " "],
        "column_name": ["same"] * 5,
        "blank": [""] * 5,
        "fine": [1, 1, 2, 2, 3],
    }
    file_reports.profile_file(spark, csv_file(columns), top=2, output_dir=out)
    profile = {
        column["column_name"]: column
        for column in read_published_json(spark, out, "columns")
    }

    assert {
        name: (column["data_type"], column["flags"]) for name, column in profile.items()
    } == {
        "net.amount": ("numeric", ["HAS_NULLS", "HIGH_OUTLIER_RATE"]),
        "cell": ("text", ["POTENTIALLY_UNIQUE_KEY"]),
        "a `b`": ("text", ["HAS_NULLS"]),
        "column_name": ("text", ["CONSTANT_VALUE"]),
        "blank": ("text", ["HIGH_NULL_RATE"]),
        "fine": ("numeric", []),
    }
    assert list(profile["net.amount"]["numeric"].values()) == [
        4,
        1,
        10,
        4,
        4.0825,
        1.75,
        2.5,
        4.75,
        1.0182,
        1,
    ]
    assert profile["a `b`"]["text"] == {
        "min_length": 1,
        "max_length": 4,
        "avg_length": 3,
        "top_values": [
            {"rank": 1, "value": "x,\ny", "occurrences": 2},
            {"rank": 2, "value": "z", "occurrences": 1},
        ],
    }
    assert len(profile["cell"]["text"]["top_values"]) == 2
    assert read_published_json(spark, out, "summary") == [
        {"row_count": 5, "column_count": 6, "flagged_columns": 5}
    ]


def test_profile_handles_header_only_file(spark, csv_file):
    profile_df = file_reports.profile_file(spark, csv_file({"a": [], "b": []}))
    assert collect_tuples(
        profile_df, "column_name", "data_type", "total_rows", "flags"
    ) == [
        ("a", "text", 0, []),
        ("b", "text", 0, []),
    ]


def test_summary_highlights_outliers_and_aggregates_by_group(spark, json_file, out):
    records = [{"sales.region": "north", "spend": 1, "seats": "2"}] * 10 + [
        {"spend": 90.004, "seats": "n/a"}
    ]
    summary_df = file_reports.summarize_file(
        spark, json_file("data", records), "Q1's spend", "sales.region", out
    )
    [report] = read_published_json(spark, out, "report")

    assert collect_tuples(summary_df, "column_name", "n", "maximum", "highlighted") == [
        ("seats", 10, 2, False),
        ("spend", 11, 90.004, True),
    ]
    assert report["title"] == "Q1's spend"
    assert (
        report["total_rows"],
        report["total_columns"],
        report["numeric_columns"],
    ) == (11, 3, 2)
    assert list(report["summaries"][1].values()) == [
        "spend",
        11,
        100,
        9.09,
        1,
        1,
        90,
        True,
    ]
    assert report["highlights"] == [
        "spend reaches 90.0, over three times its mean of 9.09"
    ]
    assert {
        tuple(group.values()) for group in read_published_json(spark, out, "groups")
    } == {
        ("north", "seats", 10, 10, 20, 2),
        ("north", "spend", 10, 10, 10, 1),
        ("Unknown", "seats", 1, 0, None, None),
        ("Unknown", "spend", 1, 1, 90, 90),
    }


def test_summary_handles_csv_without_numeric_columns(spark, csv_file, out):
    assert file_reports.summarize_file(
        spark, csv_file({"name": ["a"]}), group_by="name", output_dir=out
    ).isEmpty()
    [report] = read_published_json(spark, out, "report")
    assert (report["total_rows"], report["numeric_columns"], report["summaries"]) == (
        1,
        0,
        [],
    )


def test_kpi_status_respects_higher_is_better(spark, csv_file, json_file):
    expected_statuses = {
        (100, True): "GREEN",
        (85, True): "YELLOW",
        (79, True): "RED",
        (100, False): "GREEN",
        (111, False): "YELLOW",
        (112, False): "RED",
    }
    definitions = [
        {"column": f"v{value}", "target": 100, "higher_is_better": higher}
        for value, higher in expected_statuses
    ]
    data_path = csv_file({f"v{value}": [value] for value, _ in expected_statuses})
    kpis_df = file_reports.track_file_kpis(
        spark, data_path, json_file("kpis", definitions)
    )
    assert collect_tuples(kpis_df, "kpi_id", "status") == list(
        enumerate(expected_statuses.values(), 1)
    )


def test_invalid_kpis_report_errors_without_blocking_valid_kpis(
    spark, csv_file, json_file, out
):
    definitions = [
        {"name": "Mean", "column": "x", "aggregation": "mean", "target": 2},
        {"name": "Spellings", "column": "x", "aggregation": "count_distinct"},
        {"name": "Ratio", "column": "x", "aggregation": "ratio"},
        {"name": "Absent", "column": "y"},
        {"name": "Vague", "column": "x", "target": "high"},
        {"name": "Nowhere"},
        {"name": "Overflow", "column": "huge", "target": 1},
    ]
    data_path = csv_file(
        {"x": [1, "1.0", 5, "", "n/a"], "huge": [1e308, 1e308, -1e308, -1e308, 0]}
    )
    file_reports.track_file_kpis(spark, data_path, json_file("kpis", definitions), out)
    fields = ("actual", "variance_pct", "status", "error")
    assert {
        kpi["name"]: tuple(map(kpi.get, fields))
        for kpi in read_published_json(spark, out, "kpis")
    } == {
        "Mean": (2.33, 16.67, "GREEN", None),
        "Spellings": (5, None, "NO_TARGET", None),
        "Ratio": (None, None, "ERROR", "There is no aggregation called ratio"),
        "Absent": (None, None, "ERROR", "There are no numbers in the column y"),
        "Vague": (None, None, "ERROR", "The target cannot be read"),
        "Nowhere": (None, None, "ERROR", "No column is named"),
        "Overflow": (None, None, "ERROR", "The numbers are too large to add up"),
    }
    assert read_published_json(spark, out, "summary") == [
        {
            "total_kpis": 7,
            "green": 1,
            "yellow": 0,
            "red": 0,
            "no_target": 1,
            "error": 5,
            "health_score": 14.3,
        }
    ]


def test_non_object_definitions_fail_individually_but_malformed_json_raises(
    spark, csv_file, tmp_path
):
    data_path = csv_file({"x": [1]})
    definitions_path = tmp_path / "kpis.json"
    definitions_path.write_text('[7, "x", null, {"column": "x"}]', encoding="utf-8-sig")
    kpis_df = file_reports.track_file_kpis(spark, data_path, str(definitions_path))
    assert collect_tuples(kpis_df, "kpi_id", "status") == [
        (1, "ERROR"),
        (2, "ERROR"),
        (3, "ERROR"),
        (4, "NO_TARGET"),
    ]
    definitions_path.write_text('[{"column": "x"}, {"col')
    with pytest.raises(ValueError, match="must be a JSON list"):
        file_reports.track_file_kpis(spark, data_path, str(definitions_path))


def test_reports_reject_invalid_input(spark, csv_file, json_file):
    header_only_path = csv_file({"x": [], "y": []})
    definitions_path = json_file("kpis", [{"column": "x"}])
    non_list_path = json_file("one", {"column": "x"})
    error_cases = {
        "must be a JSON list": lambda: file_reports.track_file_kpis(
            spark, header_only_path, non_list_path
        ),
        "holds no records": lambda: file_reports.track_file_kpis(
            spark, header_only_path, definitions_path
        ),
        "csv holds no records": lambda: file_reports.summarize_file(
            spark, header_only_path
        ),
        "no records to score": lambda: file_reports.rank_file_features(
            spark, header_only_path, "y"
        ),
        "no target column": lambda: file_reports.rank_file_features(
            spark, header_only_path, "z"
        ),
        "Unknown method": lambda: file_reports.rank_file_features(
            spark, header_only_path, "y", "magic"
        ),
        "lacks the columns z": lambda: file_reports.compare_file_columns(
            spark, header_only_path, "x", "z"
        ),
    }
    for expected_error, run_report in error_cases.items():
        with pytest.raises(ValueError, match=expected_error):
            run_report()


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        (
            "all",
            [(1, "a.copy", 1, 1, 1), (2, "word", None, 1, 1), (3, "noise", 0, 0, 0.35)],
        ),
        (
            "correlation",
            [
                (1, "a.copy", 1, None, 1),
                (2, "word", None, None, 1),
                (3, "noise", 0, None, 0.5),
            ],
        ),
        (
            "information",
            [
                (1, "a.copy", None, 1, 1),
                (2, "word", None, 1, 1),
                (3, "noise", None, 0, 0.5385),
            ],
        ),
    ],
)
def test_features_are_ranked_by_applicable_score_components(
    spark, csv_file, out, method, expected
):
    target = [0, 1] * 4
    columns = {
        "fixed": [7] * 8,
        "noise": [0, 0, 1, 1] * 2,
        "a.copy": target,
        "word": ["n", "y"] * 4,
        "the.y": target,
    }
    ranking_df = file_reports.rank_file_features(
        spark, csv_file(columns), "the.y", method, top=3, output_dir=out
    )
    assert (
        collect_tuples(
            ranking_df, "rank", "feature", "correlation", "information", "score"
        )
        == expected
    )
    published_rows = read_published_json(spark, out, "ranking")
    feature_stats = {
        (row["data_type"], row["null_rate"], row["unique_values"])
        for row in published_rows
    }
    assert feature_stats == {("numeric", 0, 2), ("categorical", 0, 2)}


def test_target_with_too_many_blanks_is_not_numeric(spark, csv_file):
    columns = {"x": list(range(10)), "y": [*range(8), "", ""]}
    assert collect_tuples(
        file_reports.rank_file_features(spark, csv_file(columns), "y"), "correlation"
    ) == [(None,)]
    assert collect_tuples(
        file_reports.rank_file_features(spark, csv_file(columns), "x"), "correlation"
    ) == [(1,)]


def test_experiment_with_too_few_samples_reports_error_alongside_valid_results(
    spark, csv_file, out
):
    columns = {
        "trial.name": ["big"] * 4 + ["tiny", " "],
        "arm": ["control", "control", "treatment", "treatment", "holdout", "control"],
        "spend": [1, 3, 6, 8, 1, 1],
    }
    file_reports.compare_file_arms(
        spark, csv_file(columns), "spend", "trial.name", output_dir=out
    )
    results = {
        (row["trial.name"], row["t"], row["error"])
        for row in read_published_json(spark, out, "tests")
    }
    assert results == {("big", -3.5355, None), ("tiny", None, "A sample is too small")}


def test_column_comparison_supports_independent_and_paired_samples(spark, csv_file):
    path = csv_file({"before": [3, 5, 10, "n/a"], "after": [2, 3, 7, 4]})
    assert collect_tuples(
        file_reports.compare_file_columns(spark, path, "before", "after"), "n_a", "n_b"
    ) == [(3, 4)]
    assert collect_tuples(
        file_reports.compare_file_columns(spark, path, "before", "after", paired=True),
        "t",
    ) == [(3.4641,)]


def test_contingency_table_skips_blank_cells_and_truncates_counts(spark, tmp_path, out):
    (tmp_path / "counts.csv").write_text(
        "a,b,c,d\n10.9,0,0, \n\n,0,10,0\n,,,\n0,0,0.5,\n"
    )
    file_reports.check_file_independence(
        spark, str(tmp_path / "counts.csv"), output_dir=out
    )
    [result] = read_published_json(spark, out, "tests")
    fields = ("n_rows", "n_columns", "total", "chi2", "df", "cramers_v", "error")
    assert tuple(map(result.get, fields)) == (3, 3, 20, 20, 4, 0.7071, None)


def test_contingency_table_allows_rows_much_wider_than_header(spark, tmp_path):
    lines = [
        '"A title, no names"',
        ",".join(['"1"', "0"] * 300),
        ",".join(["0", "1"] * 300),
    ]
    (tmp_path / "counts.csv").write_bytes("\r\n".join(lines).encode())
    result_df = file_reports.check_file_independence(
        spark, str(tmp_path / "counts.csv")
    )
    assert collect_tuples(result_df, "n_columns", "chi2", "cramers_v") == [
        (600, 600, 1)
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ("", "at least two"),
        ("1,2,3", "at least two"),
        ("1\n2", "at least two"),
        ("0,0\n0,0", "zero"),
        ("1,2,3\n1,,3", "differ"),
        ("1,2\n3,many", "not a number"),
        ('1,2,3\n4,"1,250"', "not a number"),
        ("1,2\n3,-4", "negative"),
    ],
)
def test_invalid_contingency_table_reports_error(spark, tmp_path, lines, complaint):
    (tmp_path / "counts.csv").write_text(f"a,b,c\n{lines}")
    result = file_reports.check_file_independence(
        spark, str(tmp_path / "counts.csv")
    ).first()
    assert complaint in result.error and (result.chi2, result.df, result.p_value) == (
        None,
        None,
        None,
    )


def test_numeric_coercion_casts_to_double_and_preserves_string_columns(
    spark, awkward_dir, out
):
    profiles.numeric_coercion(spark, awkward_dir, out)
    typed_df = spark.read.parquet(get_current_output_dir(spark, out))
    source_df = read_table(spark, awkward_dir, "account_export")
    string_columns = [name for name, dtype in typed_df.dtypes if dtype == "string"]
    assert typed_df.columns == [*source_df.columns, "parsed_cells", "dropped_cells"]
    assert ("seats", "double") in typed_df.dtypes and {
        "postal_code",
        "fax",
        "notes",
    } <= set(string_columns)
    assert collect_tuples(typed_df, "row_id", *string_columns) == collect_tuples(
        source_df, "row_id", *string_columns
    )


def test_kpi_trends_compare_only_adjacent_periods_and_count_undated_records(
    spark, csv_file, json_file, out
):
    days = [
        "2026-01-31",
        "2026-01-01",
        "2026-02-01",
        "2026-04-30",
        "2026-02-30",
        "2026-2-1",
        "",
    ]
    definitions_path = json_file(
        "kpis", [{"name": "Sales", "column": "x", "target": 10}, {"column": "absent"}]
    )
    data_path = csv_file({"day": days, "x": [4, 6, 9, 1, 50, 50, 50]})
    trends_df = file_reports.trend_file_kpis(
        spark, data_path, definitions_path, "day", output_dir=out
    )
    monthly_df = trends_df.selectExpr(
        "kpi_id", "month(period_start)", "actual", "status", "change"
    )
    assert collect_tuples(monthly_df)[:3] == [
        (1, 1, 10, "GREEN", None),
        (1, 2, 9, "YELLOW", -1),
        (1, 4, 1, "RED", None),
    ]
    assert read_published_json(spark, out, "summary") == [
        {"records": 7, "undated_records": 3}
    ]
    assert (
        sum(
            "no numbers" in (row["error"] or "")
            for row in read_published_json(spark, out, "trends")
        )
        == 3
    )
    with pytest.raises(ValueError, match="Unknown period"):
        file_reports.trend_file_kpis(
            spark, data_path, definitions_path, "day", "hourly"
        )
