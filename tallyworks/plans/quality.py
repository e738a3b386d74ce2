"""Data quality checks for warehouse source tables and the metrics derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.frames import aggregate, create_literal_df, union_all
from tallyworks.functions.periods import month_start
from tallyworks.operators import channels, checks
from tallyworks.plans.inputs import SOURCE_TABLES, load_population
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tallyworks.sources.publishing import publishing, write_json, write_table
from tallyworks.sources.warehouse import read_table


def source_quality_checks(
    spark: SparkSession,
    warehouse_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Check each source table's row count, key and date null rates, and freshness as of the end of the report date.

    Publishes the ``checks`` table, with a detail message per check, and a ``summary``.
    """
    results = union_all(
        checks.run_table_checks(
            read_table(spark, warehouse_dir, table),
            table,
            {
                "row_count": checks.row_count(),
                "null_user": checks.null_rate("user_id"),
                "null_time": checks.null_rate(time_column),
                "freshness": checks.freshness_check(time_column, settings.closing_time),
            },
        )
        for table, time_column in SOURCE_TABLES.items()
    )
    return _publish_check_results(results, output_dir).drop("detail")


def rate_bounds_check(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that every user's monthly email delivery and open rates lie between 0 and 100.

    Publishes the ``checks`` table and a ``summary`` with the failure count. Any failed check fails the suite.
    """
    sends = read_table(spark, warehouse_dir, "message_sends")
    rates = aggregate(
        sends.filter(
            "product = 'email' AND user_id IS NOT NULL AND send_date IS NOT NULL"
        ),
        ["user_id", month_start("send_date").alias("month")],
        delivery_pct="try_divide(sum(double(sends.delivered)), sum(double(sends.attempted))) * 100",
        open_pct="try_divide(sum(double(sends.opened)), sum(double(sends.delivered))) * 100",
    )
    results = checks.check_rate_bounds(
        rates, ["user_id", "month"], ["delivery_pct", "open_pct"]
    )
    return _publish_check_results(results, output_dir)


def count_reconciliation(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the report's breakdowns against their totals.

    Per channel: active and deleted connections against all connections; members by plan type and by tier against
    all members. Overall: members by channel, and treated and untreated members, against all members.
    """
    population = load_population(spark, warehouse_dir, settings)
    channel_count_sql = " + ".join(
        f"int({flag})" for flag in population.channel_flags.values()
    )
    by_state = population.connections().selectExpr(
        "'state_sum' AS check_name",
        "channel",
        "1 AS whole",
        "int(is_deleted IS NOT NULL) AS parts",
    )
    by_plan_type = population.channel_members("registered").selectExpr(
        "channel",
        "stack(2, 'plan_sum', int(registered), 'tier_sum', 0) AS (check_name, parts)",
        "1 AS whole",
    )
    by_tier = population.with_snapshot(
        population.channel_members(), "monthly_plan"
    ).selectExpr("'tier_sum' AS check_name", "channel", "1 AS parts")
    overall = population.members(
        "treated", "marked_untreated", *population.channel_flags.values()
    ).selectExpr(
        f"'{channels.ALL_CHANNELS}' AS channel",
        f"""stack(2, 'channel_sum', {channel_count_sql}, 'treatment_sum', int(treated) + int(marked_untreated))
            AS (check_name, parts)""",
        "1 AS whole",
    )
    channels_by_check = dict.fromkeys(
        ("state_sum", "plan_sum", "tier_sum"), settings.channels
    )
    channels_by_check |= dict.fromkeys(
        ("channel_sum", "treatment_sum"), (channels.ALL_CHANNELS,)
    )
    expected_checks = create_literal_df(
        spark,
        (
            {"check_name": name, "channel": channel}
            for name, scope in channels_by_check.items()
            for channel in scope
        ),
        "check_name string, channel string",
    )
    return checks.check_totals_reconcile(
        [expected_checks, by_state, by_plan_type, by_tier, overall],
        ["check_name", "channel"],
    )


def week_over_week_check(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Warn when a channel's connection count changes by more than 50% week over week."""
    weekly_counts = channels.weekly_connections(
        load_population(spark, warehouse_dir, settings)
    )
    return checks.check_period_change(weekly_counts, ["channel"], "week", "connections")


def _publish_check_results(results: DataFrame, output_dir: str | None) -> DataFrame:
    with publishing(results.sparkSession, output_dir) as folder:
        checks_df = write_table(results, f"{folder}/checks")
        write_json(checks.summarize_checks(checks_df), f"{folder}/summary")
    return checks_df
