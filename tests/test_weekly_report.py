"""End-to-end tests for the weekly report, from warehouse tables to published output."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyworks.plans import (
    audience_sql,
    channels_sql,
    impact_sql,
    lifecycle_sql,
    weekly_report,
)
from tallyworks.plans.weekly_report import (
    DERIVED_SECTIONS,
    SECTIONS,
    ReportSection,
    read_section,
    weekly_channel_report,
)
from tallyworks.settings import DEFAULT_SETTINGS
from tallyworks.sources.publishing import get_current_output_dir
from tests.awkward_warehouse import write_edge_case_warehouse
from tests.support import (
    assert_matches_sql,
    read_published_json,
    run_sql,
    collect_tuples,
)

# The reference SQL for these sections includes their derived columns.
SECTIONS_WITH_DERIVED_SQL = (
    "feature_conversion",
    "product_stacking",
    "weekly_retention",
    "churn_timing",
)
SECTION_SQL = (
    vars(channels_sql) | vars(audience_sql) | vars(impact_sql) | vars(lifecycle_sql)
)


@pytest.fixture(scope="module")
def output_dir(spark, sample_dir, tmp_path_factory):
    report_dir = tmp_path_factory.mktemp("report")
    weekly_channel_report(spark, sample_dir, output_dir=str(report_dir))
    return report_dir


def test_every_section_and_derived_table_is_published(spark, output_dir):
    published = {
        path.name
        for path in Path(get_current_output_dir(spark, str(output_dir))).iterdir()
        if path.is_dir()
    }
    assert len(SECTIONS) == 23
    assert published == {
        *SECTIONS,
        *(name for name, _ in DERIVED_SECTIONS.values()),
        "headline",
        "report",
    }


@pytest.mark.parametrize("section", SECTIONS)
def test_published_section_matches_reference_sql(
    spark, sample_dir, output_dir, section
):
    table_name = (
        DERIVED_SECTIONS[section][0]
        if section in SECTIONS_WITH_DERIVED_SQL
        else section
    )
    assert_matches_sql(
        read_section(spark, str(output_dir), table_name),
        sample_dir,
        SECTION_SQL[section.upper()],
    )


def test_report_json_contains_headline_findings_and_checks(
    spark, sample_dir, output_dir
):
    [report] = read_published_json(spark, output_dir, "report")
    min_growth_sql = f"SELECT min(avg_7d) FROM ({channels_sql.GROWTH_VELOCITY}) WHERE day = '2026-04-28'"
    _, [(min_growth,)] = run_sql(sample_dir, min_growth_sql)
    assert (report["report_date"], report["channels"]) == (
        "2026-04-28",
        ["alpha", "beta"],
    )
    assert report["headline"]["daily_adds"] == pytest.approx(min_growth)
    assert [finding["rank"] for finding in report["findings"]] == list(
        range(1, len(report["findings"]) + 1)
    )
    assert "growth" in [finding["category"] for finding in report["findings"]]
    assert all(
        finding["value"] == report["headline"][finding["metric"]]
        for finding in report["findings"]
    )
    assert [check["check_name"] for check in report["checks"]] == [
        "row_count",
        "null_channel",
    ]
    assert report["check_summary"] == {
        "checks": 2,
        "failures": 0,
        "warnings": 0,
        "passed": True,
    }


def test_rerun_replaces_report_only_on_success(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_section(_):
        raise RuntimeError("stopped halfway")

    weekly_channel_report(spark, awkward_dir, output_dir=str(tmp_path))
    rerun_settings = replace(
        DEFAULT_SETTINGS, report_date=date(2026, 1, 20), channels=("gamma",)
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="halfway"):
        patch.setattr(
            weekly_report,
            "SECTIONS",
            {
                "channel_summary": SECTIONS["channel_summary"],
                "x": ReportSection(fail_section),
            },
        )
        weekly_channel_report(spark, awkward_dir, rerun_settings, str(tmp_path))
    assert ("alpha",) in collect_tuples(
        read_section(spark, str(tmp_path), "channel_summary"), "name"
    )

    weekly_channel_report(spark, awkward_dir, rerun_settings, str(tmp_path))
    [report] = read_published_json(spark, tmp_path, "report")
    assert collect_tuples(
        read_section(spark, str(tmp_path), "channel_summary"), "name"
    ) == [("gamma",)]
    assert report["report_date"] == "2026-01-20"
    assert report["check_summary"] == {
        "checks": 2,
        "failures": 0,
        "warnings": 1,
        "passed": True,
    }


def test_sections_do_not_rescan_connections_or_snapshots(
    spark, awkward_dir, monkeypatch
):
    def record_scanned_tables(population):
        for section in SECTIONS.values():
            scanned_tables.update(
                Path(path).stem
                for path in section.compute(population).inputFiles()
                if awkward_dir in path
            )
        raise InterruptedError

    scanned_tables = set()
    monkeypatch.setattr(
        weekly_report, "SECTIONS", {"all": ReportSection(record_scanned_tables)}
    )
    with pytest.raises(InterruptedError):
        weekly_channel_report(spark, awkward_dir)
    assert scanned_tables == {"users", "purchases", "user_week"}


def test_missing_column_raises_instead_of_reading_nulls(spark, tmp_path):
    warehouse_dir = write_edge_case_warehouse(tmp_path, seed=1, size=2)
    pq.write_table(
        pq.read_table(tmp_path / "user_week.parquet").drop_columns("wau"),
        tmp_path / "user_week.parquet",
    )
    with pytest.raises(ValueError, match="user_week lacks the columns wau"):
        weekly_channel_report(spark, warehouse_dir)
