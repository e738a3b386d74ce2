"""Shared DataFrame utilities."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.quoting import sql_literal


def aggregate(
    rows: DataFrame, by: Sequence[str | Column], /, **agg_exprs: str
) -> DataFrame:
    """Group by ``by`` and evaluate each SQL aggregate expression, aliased to its keyword name."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in agg_exprs.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def fill_gaps(
    df: DataFrame, by: Sequence[str], period: str, step: str, until: date | None = None
) -> DataFrame:
    """Add a row for each missing period in a time series, with all measure columns set to null.

    ``df`` has one row per group and period, so each window partition is bounded by the number of periods.
    ``step`` is an interval such as ``7 days``. Groups that end before ``until`` are extended to that date.
    """
    measure_cols = [name for name in df.columns if name not in (*by, period)]
    gap_end = (
        f"greatest({period}, coalesce(_next - INTERVAL {step}, {sql_literal(until)}))"
    )
    return (
        df.withColumn(
            "_next", F.lead(period).over(Window.partitionBy(*by).orderBy(period))
        )
        .selectExpr(
            "*",
            f"posexplode(sequence({period}, {gap_end}, INTERVAL {step})) AS (_step, _period)",
        )
        .selectExpr(
            *by,
            f"_period AS {period}",
            *(f"if(_step = 0, {name}, NULL) AS {name}" for name in measure_cols),
        )
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of salt buckets for a skewed key. Many are needed to hash evenly across partitions."""
    num_partitions = get_shuffle_partitions(rows)
    return max(num_partitions, min(8 * num_partitions, 1024))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input that already has at least one partition per core is returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
