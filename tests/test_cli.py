"""Tests for the command-line interface."""

import pytest

from tallyworks.cli import COMMANDS, main
from tests.support import read_published_json, collect_tuples


def test_every_command_prints_help(capsys):
    for args in (["--help"], *([command, "--help"] for command in COMMANDS)):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert (
            exc_info.value.code == 0 and "usage: tallyworks" in capsys.readouterr().out
        )


def test_passes_options_to_plan_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    options = [
        "--channels",
        "Gamma",
        "--report-date",
        "2026-01-20",
        "--benchmarks",
        '{"scale": 1}',
    ]
    assert (
        main(
            [
                "benchmark-scorecard",
                awkward_dir,
                *options,
                "--save",
                f"{tmp_path}/result",
            ],
            spark,
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/result"), "channel", "leader"
    ) == [("gamma", "own")]
    assert "gamma" in capsys.readouterr().out


def test_ad_hoc_sql_resolves_tables_by_name(spark, awkward_dir, tmp_path):
    query = (
        "SELECT count(*) AS n FROM Users UNION ALL SELECT count(*) FROM account_export"
    )
    assert main(["sql", awkward_dir, query, "--save", f"{tmp_path}/result"], spark) == 0
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result")) == [(40,), (280,)]


def test_compare_file_columns_accepts_boolean_flags(spark, tmp_path):
    (tmp_path / "data.csv").write_text("x,y\n3,2\n5,3\n10,7\n")
    args = [
        f"{tmp_path}/data.csv",
        "x",
        "y",
        "--paired",
        "--exact",
        "--output-dir",
        f"{tmp_path}/out",
    ]
    assert main(["compare-file-columns", *args], spark) == 0
    [result] = read_published_json(spark, tmp_path / "out", "tests")
    assert (result["n_pairs"], result["p_value"]) == (3, 0.07418)


def test_exit_code_distinguishes_failed_checks_from_invalid_input(
    spark, awkward_dir, empty_dir, tmp_path, capsys
):
    assert main(["query-log-audit", empty_dir, "--show", "0"], spark) == 0
    assert main(["query-log-audit", awkward_dir, "--show", "0"], spark) == 1
    assert main(["profile-file", f"{tmp_path}/absent.csv"], spark) == 2
    assert "absent.csv does not exist" in capsys.readouterr().err
