"""Weekly email totals per user, updated incrementally to avoid rescanning all sends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.periods import week_start
from tallyworks.functions.quoting import sql_literal
from tallyworks.scratch import materialize, new_scratch_path
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.warehouse import read_table

# The week comes first so that files are sorted by it, and a load can skip unaffected weeks.
_KEYS = ["week", "user_id"]
_SUM_EXPRESSIONS = {"batches": "1L", "delivered": "coalesce(sends.delivered, 0)"}
_OUTPUT_COLUMNS = ("user_id", "week", *_SUM_EXPRESSIONS, "last_loaded_on")
# Table version = ordinal of the last merged load date * this value + number of earlier merges through that date.
_MAX_MERGES_PER_DAY = 1_000_000


def weekly_email_totals(sends: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate email batches and deliveries per user and send week, plus any SQL aggregates in ``extra_aggs``."""
    return aggregate(
        sends.filter(
            "product = 'email' AND user_id IS NOT NULL AND send_date IS NOT NULL"
        ),
        ["user_id", week_start("send_date").alias("week")],
        **{name: f"sum({expr})" for name, expr in _SUM_EXPRESSIONS.items()},
        last_loaded_on="max(loaded_on)",
        **extra_aggs,
    )


def get_unmerged_sends(sends: DataFrame, table_dir: str) -> DataFrame:
    """Return the input for the next merge: rows loaded on or after the last merged date."""
    last_merged_date = _version_to_date(
        KeyedTable(sends.sparkSession, table_dir, _KEYS).last_version()
    )
    return (
        sends.filter(F.col("loaded_on") >= last_merged_date)
        if last_merged_date
        else sends
    )


def merge_new_loads(sends: DataFrame, table_dir: str, through: date) -> None:
    """Merge the rows loaded since the last merge, up to and including ``through``.

    That date may be only partially loaded, so each row stores that date's contribution, which the next merge
    subtracts before reprocessing the date. The date is encoded in the table version, so the totals and their
    high-water mark are published atomically. Rerunning a merge or retrying a failed one never double-counts.
    """
    table = KeyedTable(sends.sparkSession, table_dir, _KEYS)
    last_version = table.last_version()
    last_merged_date = _version_to_date(last_version)
    if last_merged_date and through < last_merged_date:
        return
    partial_day_aggs = {
        f"_open_{name}": f"sum(if(loaded_on = {sql_literal(through)}, {expr}, 0))"
        for name, expr in _SUM_EXPRESSIONS.items()
    }
    new_sends = sends.filter(
        F.col("loaded_on").between(last_merged_date, through)
        if last_merged_date
        else F.col("loaded_on") <= through
    )
    increments = materialize(weekly_email_totals(new_sends, **partial_day_aggs))

    is_reprocessed = (
        f"_changed IS NULL AND last_loaded_on = {sql_literal(last_merged_date)}"
    )
    totals = {
        name: f"sum({name} - if({is_reprocessed}, _open_{name}, 0))"
        for name in _SUM_EXPRESSIONS
    }
    totals |= {"last_loaded_on": "max(last_loaded_on)"} | {
        name: f"max(if(_changed, {name}, NULL))" for name in partial_day_aggs
    }
    affected_weeks = [
        row.week for row in increments.select("week").distinct().collect()
    ]
    version = (
        last_version + 1
        if through == last_merged_date
        else through.toordinal() * _MAX_MERGES_PER_DAY
    )
    table.add(increments, version, totals, among=F.col("week").isin(affected_weeks))


def backfill_send_rollup(
    spark: SparkSession,
    warehouse_dir: str,
    loads: int = 3,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge new sends into the rollup in up to ``loads`` steps, so that a failure loses at most one step.

    Processes up to the latest load date, capped at ``through`` if given. Rows that arrive later for that date
    are counted by the next run.
    """
    table_dir = output_dir or new_scratch_path(spark, "send-rollup")
    sends = get_unmerged_sends(
        read_table(spark, warehouse_dir, "message_sends"), table_dir
    )
    if through:
        sends = sends.filter(F.col("loaded_on") <= through)
    min_date, max_date = sends.agg(F.min("loaded_on"), F.max("loaded_on")).first()
    if min_date:
        for cutoff_date in sorted(
            {
                min_date + (max_date - min_date) * step // loads
                for step in range(1, loads + 1)
            }
        ):
            merge_new_loads(sends, table_dir, cutoff_date)
    elif KeyedTable(spark, table_dir, _KEYS).last_version() is None:
        return weekly_email_totals(sends)
    return read_send_rollup(spark, table_dir)


def read_send_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the stored totals as of the last merge."""
    return KeyedTable(spark, table_dir, _KEYS).read().select(*_OUTPUT_COLUMNS)


def _version_to_date(version: int | None) -> date | None:
    return None if version is None else date.fromordinal(version // _MAX_MERGES_PER_DAY)
