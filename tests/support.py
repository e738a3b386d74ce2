"""Test helpers for creating small DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyworks.frames import create_literal_df
from tallyworks.operators.population import Population
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tallyworks.sources.publishing import get_current_output_dir
from tallyworks.sources.warehouse import SCHEMAS


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = create_literal_df(spark, [], schema).columns
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with a warehouse table's schema from dictionaries. Omitted columns are null."""
    return create_literal_df(spark, rows, SCHEMAS[name])


def make_population(
    spark: SparkSession, settings: ReportSettings = DEFAULT_SETTINGS, **rows: list[dict]
) -> Population:
    """Create a Population from rows keyed by table name. Omitted tables are empty."""
    return Population(
        {name: table(spark, name, rows.get(name, [])) for name in SCHEMAS}, settings
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(warehouse_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the warehouse tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(warehouse_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, warehouse_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query, ignoring row order."""
    columns, expected = run_sql(warehouse_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def read_published_json(spark: SparkSession, output_dir: Path, part: str) -> list[dict]:
    """Read the JSON records for one part of the report currently published in `output_dir`."""
    files = Path(get_current_output_dir(spark, str(output_dir)), part).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffle_rows_per_task(spark: SparkSession, job_group: str) -> float:
    """Return the maximum shuffle records read by any task in the job group, from Spark's in-memory task metrics."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    summaries = [store.taskSummary(stage, 0, quantiles) for stage in stages]
    return max(
        summary.get().shuffleReadMetrics().readRecords().head()
        for summary in summaries
        if summary.isDefined()
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                (0,)
                if value is None
                else (1, round(value, 6) if isinstance(value, float) else value)
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
