"""Jobs on the monthly account snapshots: segment aggregations and month-over-month diffs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.periods import month_start
from tallyworks.operators.cube import iceberg_cube, iceberg_rollup
from tallyworks.operators.differences import summarize_changes, diff_keys
from tallyworks.sources.publishing import publishing, write_json, write_table
from tallyworks.sources.warehouse import read_table

logger = logging.getLogger(__name__)

SEGMENT_DIMENSIONS = ("monthly_plan", "industry", "ecomm_level", "country", "language")
SEGMENT_HIERARCHY = ("country", "industry", "monthly_plan")
_SEGMENT_CONDITIONS = {
    "paying_users": "monthly_plan IS NOT NULL",
    "high_value_users": "is_high_value",
}


def segment_cube(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS,
    min_users: int = 20,
) -> DataFrame:
    """Compute monthly customer segments with at least ``min_users`` users, over all combinations of the dimensions.

    Publishes the ``segments`` table, sorted to enable data skipping for dashboard filters on month and dimensions.
    """
    snapshots = read_table(spark, warehouse_dir, "user_month").filter(
        "month IS NOT NULL"
    )
    cube_df = iceberg_cube(
        snapshots,
        dimensions,
        "user_id",
        min_users,
        within=["month"],
        flags=_SEGMENT_CONDITIONS,
    )
    segments = cube_df.withColumnRenamed("entities", "users").hint(
        "rebalance", "month", "dimensions"
    )
    with publishing(spark, output_dir) as folder:
        return write_table(
            segments.sortWithinPartitions("month", "dimensions"), f"{folder}/segments"
        )


def segment_rollup(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    hierarchy: tuple[str, ...] = SEGMENT_HIERARCHY,
    min_users: int = 20,
) -> DataFrame:
    """Roll up monthly user counts along ``hierarchy``, grouping segments smaller than ``min_users`` as "other".

    Publishes the ``drill_down`` table, sorted to enable data skipping for dashboard filters on month and level.
    """
    snapshots = read_table(spark, warehouse_dir, "user_month").filter(
        "month IS NOT NULL"
    )
    rollup_df = iceberg_rollup(
        snapshots,
        hierarchy,
        "user_id",
        min_users,
        within=["month"],
        flags=_SEGMENT_CONDITIONS,
    )
    segments = rollup_df.withColumnRenamed("entities", "users").hint(
        "rebalance", "month", "level"
    )
    with publishing(spark, output_dir) as folder:
        return write_table(
            segments.sortWithinPartitions("month", "level"), f"{folder}/drill_down"
        )


def snapshot_changes(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the users added, removed or changed between consecutive calendar months, with the changed columns.

    Publishes the ``changes`` table and a JSON ``summary`` of monthly user counts by change type.
    Warns if the diff does not reconcile with the row counts of both snapshots.
    """
    user_month_df = read_table(spark, warehouse_dir, "user_month").filter(
        "month IS NOT NULL"
    )
    snapshots = user_month_df.withColumn("month", month_start("month"))
    keys = ["month", "user_id"]
    first_month, last_month = aggregate(
        snapshots, [], first="min(month)", last="max(month)"
    ).first()
    before_df = snapshots.filter(F.col("month") < last_month).withColumn(
        "month", F.add_months("month", 1)
    )
    after_df = snapshots.filter(F.col("month") > first_month)
    with publishing(spark, output_dir) as folder:
        changes = write_table(diff_keys(before_df, after_df, keys), f"{folder}/changes")
        _publish_diff_summary(
            summarize_changes(before_df, after_df, changes, keys, by=["month"]), folder
        )
        return changes


def compare_tables(
    spark: SparkSession,
    before_path: str,
    after_path: str,
    keys: tuple[str, ...],
    output_dir: str | None = None,
) -> DataFrame:
    """Return the keys added, removed or changed between two Parquet tables with the same columns, such as two loads."""
    before_df = spark.read.parquet(before_path)
    after_df = spark.read.parquet(after_path)
    with publishing(spark, output_dir) as folder:
        changes = write_table(diff_keys(before_df, after_df, keys), f"{folder}/changes")
        _publish_diff_summary(
            summarize_changes(before_df, after_df, changes, keys), folder
        )
        return changes


def _publish_diff_summary(summary: DataFrame, folder: str) -> None:
    write_json(summary, f"{folder}/summary")
    saved_summary = summary.sparkSession.read.json(f"{folder}/summary", summary.schema)
    if unreconciled_row := saved_summary.filter("status = 'warn'").first():
        logger.warning(
            "The differences do not account for all rows: %s", unreconciled_row.asDict()
        )
