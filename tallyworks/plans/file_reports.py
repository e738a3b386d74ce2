"""Jobs that build JSON reports from analyst-supplied CSV or JSON files.

Each job publishes its report to ``output_dir``, or to scratch space if none is given, and returns its main
DataFrame. A path may be a single file or a directory of files, which are read in parallel. Set ``splittable``
for CSV files with no line breaks in quoted fields, so that each file can be split across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, repartition_if_small
from tallyworks.functions.cells import is_non_blank, to_date, to_number
from tallyworks.functions.quoting import identifier, sql_literal
from tallyworks.operators import (
    contingency,
    feature_scoring,
    hypothesis,
    kpis,
    profiling,
    runs,
    summaries,
)
from tallyworks.scratch import materialize
from tallyworks.sources.flat_files import read_count_matrix, read_records
from tallyworks.sources.kpi_definitions import read_kpi_definitions
from tallyworks.sources.publishing import publish_json
from tallyworks.sources.run_log import read_runs


def profile_file(
    spark: SparkSession,
    path: str,
    top: int = 5,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Profile every column: completeness, cardinality, type, distribution or most frequent values, and flags.

    Publishes ``columns`` and a ``summary`` with the counts of rows, columns and flagged columns.
    """
    profile = materialize(
        profiling.profile_columns(
            repartition_if_small(read_records(spark, path, splittable)), top=top
        )
    )
    publish_json(
        spark,
        output_dir,
        {"columns": profile, "summary": profiling.summarize_profile(profile)},
    )
    return profile


def summarize_file(
    spark: SparkSession,
    path: str,
    title: str = "Data summary",
    group_by: str | None = None,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Summarize every numeric column and highlight those whose maximum exceeds three times the mean.

    Publishes the ``report`` rounded to two decimals and, if ``group_by`` is set, a breakdown as ``groups``.
    The returned DataFrame is unrounded. Raises ``ValueError`` if the file has no records.
    """
    records = repartition_if_small(read_records(spark, path, splittable))
    value_counts = profiling.count_numeric_values(records, records.columns)
    cell_count = value_counts.agg(F.sum("occurrences")).first()[0]
    if not cell_count:
        raise ValueError(f"{path} holds no records")
    summary = materialize(summaries.numeric_summary(value_counts))
    numeric_columns = [
        row.column_name for row in summary.select("column_name").collect()
    ]
    shape_exprs = {
        "total_rows": f"{cell_count // len(records.columns)}L",
        "total_columns": str(len(records.columns)),
        "numeric_columns": str(len(numeric_columns)),
    }

    highlight_expr = "concat(column_name, ' reaches ', maximum, ', over three times its mean of ', mean)"
    outputs = {
        "report": aggregate(
            _round_to_two_decimals(
                summary, "total", "mean", "median", "minimum", "maximum"
            ),
            [],
            title=sql_literal(title),
            **shape_exprs,
            summaries=f"sort_array(collect_list(struct({', '.join(summary.columns)})))",
            highlights=f"sort_array(collect_list(if(highlighted, {highlight_expr}, NULL)))",
        )
    }
    if group_by is not None:
        outputs["groups"] = _round_to_two_decimals(
            summaries.group_summary(records, group_by, numeric_columns), "total", "mean"
        )
    publish_json(spark, output_dir, outputs)
    return summary.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in shape_exprs.items())
    )


def track_file_kpis(
    spark: SparkSession,
    path: str,
    definitions_path: str,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Evaluate a list of KPI definitions: value, variance against target, traffic-light status and overall health.

    Publishes the ``kpis`` rounded to two decimals and a ``summary`` with the count of each status. Raises
    ``ValueError`` if the definitions are not a list or the file has no records.
    """
    definitions = read_kpi_definitions(spark, definitions_path)
    records = read_records(spark, path, splittable)
    if records.isEmpty():
        raise ValueError(f"{path} holds no records")
    kpi_results = materialize(
        kpis.track_kpis(definitions, repartition_if_small(records))
    )
    health = kpis.kpi_health(kpi_results)
    rounded_kpis = _round_to_two_decimals(
        kpi_results, "actual", "variance", "variance_pct"
    )
    publish_json(spark, output_dir, {"kpis": rounded_kpis, "summary": health})
    return kpi_results.withColumn(
        "health_score", health.select("health_score").scalar()
    )


def trend_file_kpis(
    spark: SparkSession,
    path: str,
    definitions_path: str,
    date_column: str,
    period: str = "monthly",
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Compute each KPI's value, traffic-light status and change per ``period`` (daily to yearly).

    Publishes the ``trends`` rounded to two decimals and a ``summary`` with the total record count and the number
    excluded because their ``date_column`` is not a valid yyyy-mm-dd date.
    """
    definitions = read_kpi_definitions(spark, definitions_path)
    records = _read_with_required_columns(spark, path, splittable, date_column)
    parsed_date = to_date(date_column)
    trends = materialize(
        kpis.kpi_trends(definitions, repartition_if_small(records), parsed_date, period)
    )
    summary = records.agg(
        F.count("*").alias("records"),
        F.count_if(parsed_date.isNull()).alias("undated_records"),
    )
    rounded_trends = _round_to_two_decimals(
        trends, "actual", "variance", "variance_pct", "change"
    )
    publish_json(spark, output_dir, {"trends": rounded_trends, "summary": summary})
    return trends


def rank_file_features(
    spark: SparkSession,
    path: str,
    target: str,
    method: str = "all",
    top: int | None = None,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Rank every column as a predictor of ``target`` and publish the result as ``ranking``.

    ``method`` is ``all``, or ``correlation`` or ``information`` to use only that measure of association.
    """
    records = repartition_if_small(read_records(spark, path, splittable))
    ranking = materialize(feature_scoring.rank_features(records, target, method, top))
    publish_json(spark, output_dir, {"ranking": ranking})
    return ranking


def compare_file_arms(
    spark: SparkSession,
    path: str,
    measure: str,
    experiment: str = "experiment",
    arm: str = "arm",
    alpha: float = 0.05,
    exact: bool = False,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Run Welch's t-test on ``measure`` between control and treatment in each experiment.

    Publishes ``tests``. An experiment with insufficient data is reported as not ``testable``, with the reason.
    """
    enrolled = _read_with_required_columns(
        spark, path, splittable, measure, experiment, arm
    ).filter(is_non_blank(experiment))
    group_columns = [identifier(experiment)]
    samples = hypothesis.split_by_arm(enrolled, to_number(measure), group_columns, arm)
    return _publish_test_results(
        hypothesis.welch_ttest(samples, group_columns, alpha, exact), output_dir
    )


def compare_file_columns(
    spark: SparkSession,
    path: str,
    column_a: str,
    column_b: str,
    paired: bool = False,
    alpha: float = 0.05,
    exact: bool = False,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Compare two columns using Welch's t-test, or a paired t-test if ``paired`` is set, and publish ``tests``."""
    records = _read_with_required_columns(spark, path, splittable, column_a, column_b)
    samples = records.select(
        to_number(column_a).alias("a"), to_number(column_b).alias("b")
    )
    ttest = hypothesis.paired_ttest if paired else hypothesis.welch_ttest
    return _publish_test_results(ttest(samples, [], alpha, exact), output_dir)


def check_file_independence(
    spark: SparkSession, path: str, alpha: float = 0.05, output_dir: str | None = None
) -> DataFrame:
    """Run a chi-square test on a CSV contingency table with a header and no row labels, and publish ``tests``."""
    header, count_rows = read_count_matrix(spark, path)
    return _publish_test_results(
        contingency.chi_square_test_from_counts(count_rows, header, alpha), output_dir
    )


def rank_logged_runs(
    spark: SparkSession,
    path: str,
    metric: str,
    top: int = 5,
    per_tag: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank logged runs by ``metric`` and publish the full records of the top runs as ``leaderboard``."""
    leaderboard = materialize(
        runs.build_leaderboard(read_runs(spark, path), metric, top, per_tag)
    )
    publish_json(spark, output_dir, {"leaderboard": leaderboard})
    return leaderboard


def compare_logged_runs(
    spark: SparkSession,
    path: str,
    run_ids: Sequence[int],
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the logged runs in ``run_ids`` and publish the result as ``comparison``."""
    comparison = materialize(
        runs.compare_selected_runs(read_runs(spark, path), run_ids)
    )
    publish_json(spark, output_dir, {"comparison": comparison})
    return comparison


def _read_with_required_columns(
    spark: SparkSession, path: str, splittable: bool, *required: str
) -> DataFrame:
    records = read_records(spark, path, splittable)
    if missing := [name for name in required if name not in records.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return records


def _publish_test_results(tests: DataFrame, output_dir: str | None) -> DataFrame:
    results = materialize(tests)
    publish_json(tests.sparkSession, output_dir, {"tests": results})
    return results


def _round_to_two_decimals(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.expr(f"bround({name}, 2)") for name in columns})
