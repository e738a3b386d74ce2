"""Size, growth and sign-up conversion metrics for each acquisition channel."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, fill_gaps, create_literal_df, union_all
from tallyworks.functions.periods import week_start
from tallyworks.functions.quoting import sql_literal
from tallyworks.functions.ratios import delta, percent
from tallyworks.operators.population import Population, channel_connection_condition

ALL_CHANNELS = "all"
PAID_PLAN_TYPES = ("monthly", "prepaid")
SCORECARD_DIMENSIONS = ("scale", "engagement", "attachment")


def daily_connections(population: Population) -> DataFrame:
    """Count connections and sign-ups per day and raw channel name. Also supports streaming input."""
    connections = population.connections().selectExpr(
        "name AS channel", "connected_on AS day", "user_created_at"
    )
    return aggregate(
        connections,
        ["channel", "day"],
        connections="count(*)",
        new_signups="count(user_created_at)",
    )


def weekly_connections(population: Population) -> DataFrame:
    """Count connections per channel and week, zero-filling gaps between each channel's first and last week."""
    dated = population.connections().filter("created_at IS NOT NULL")
    weekly = aggregate(
        dated,
        ["channel", week_start("connected_on").alias("week")],
        connections="count(*)",
    )
    return fill_gaps(weekly, ["channel"], "week", "7 days").fillna(0)


def channel_summary(population: Population) -> DataFrame:
    """Summarise users, sign-ups, active and deleted connections and days since launch per raw channel name and type."""
    return aggregate(
        population.connections(),
        ["name", "type"],
        unique_users="count(DISTINCT user_id)",
        total_connections="count(*)",
        new_signups="count(user_created_at)",
        active="count_if(NOT is_deleted)",
        churned="count_if(is_deleted)",
        first_connection="min(created_at)",
        last_connection="max(created_at)",
        days_since_launch=f"datediff({sql_literal(population.settings.report_date)}, date(min(created_at)))",
    ).select(
        "name",
        "type",
        "unique_users",
        "total_connections",
        "new_signups",
        percent("new_signups", "total_connections", 2).alias("signup_rate_pct"),
        "active",
        "churned",
        "first_connection",
        "last_connection",
        "days_since_launch",
    )


def channel_totals(population: Population) -> DataFrame:
    """Count users and connections per channel and overall, both for all users and for paying users."""
    per_user = aggregate(
        population.connections(),
        ["user_id", "channel"],
        connections="count(*)",
        active="count_if(NOT is_deleted)",
        disconnected="count_if(is_deleted)",
        new_signups="count(user_created_at)",
    )
    paying_users = population.tables["users"].filter(
        F.col("primary_plan_type").isin(*PAID_PLAN_TYPES)
    )
    exploded = (
        per_user.join(
            paying_users.selectExpr("user_id", "true AS paid"), "user_id", "left"
        )
        .withColumn(
            "scope", F.expr("explode(if(paid, array('all', 'paid'), array('all')))")
        )
        .withColumn("channel", F.explode(F.array("channel", F.lit(ALL_CHANNELS))))
    )
    all_groups = create_literal_df(
        population.spark,
        [
            {"channel": channel, "scope": scope}
            for channel in (*population.settings.channels, ALL_CHANNELS)
            for scope in ("all", "paid")
        ],
        "channel string, scope string",
    )
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("connections", "active", "disconnected", "new_signups")
    }
    return aggregate(
        union_all([exploded, all_groups]),
        ["channel", "scope"],
        users="count(DISTINCT user_id)",
        **sums,
    )


def growth_velocity(population: Population) -> DataFrame:
    """Return daily adds per channel up to the report date, with a 7-day moving average and peak and low day flags."""
    dated = (
        population.connections()
        .filter("created_at IS NOT NULL")
        .selectExpr("channel", "connected_on AS day")
    )
    daily = aggregate(dated, ["channel", "day"], adds="count(*)")
    gap_filled = fill_gaps(
        daily, ["channel"], "day", "1 day", population.settings.report_date
    ).fillna(0)
    return gap_filled.selectExpr(
        "*",
        "avg(adds) OVER (PARTITION BY channel ORDER BY day ROWS 6 PRECEDING) AS avg_7d",
        "row_number() OVER (PARTITION BY channel ORDER BY adds DESC, day) = 1 AS is_peak",
        "row_number() OVER (PARTITION BY channel ORDER BY adds, day) = 1 AS is_low",
    )


def acquisition_conversion(population: Population) -> DataFrame:
    """Compute each channel's sign-up-to-paid conversion rate and average days to convert.

    The average is over all pairs of a sign-up row and a converting order for the same user. Both sides are
    pre-aggregated and weighted by their counts, which avoids a many-to-many join.
    """
    settings = population.settings
    channel_filter = channel_connection_condition(
        (*settings.channels, *settings.comparison_channels), settings
    )
    date_filter = f"user_created_at >= CAST({sql_literal(settings.analysis_start)} AS TIMESTAMP_NTZ)"
    signups = aggregate(
        population.tables["connections"]
        .filter(f"{channel_filter} AND {date_filter}")
        .selectExpr("name AS channel", "user_id"),
        ["channel", "user_id"],
        weight="CAST(count(*) AS DECIMAL(18, 0))",
    )
    conversions = aggregate(
        population.tables["purchases"].filter("new_conversion"),
        ["user_id"],
        days="sum(CAST(days_from_signup_to_order AS DECIMAL(19, 0)))",
        timed_orders="count(days_from_signup_to_order)",
    )
    return aggregate(
        signups.join(conversions, "user_id", "left"),
        ["channel"],
        total_signups="count(user_id)",
        paid_conversions="count(timed_orders)",
        avg_days_to_convert="round(try_divide(double(sum(weight * days)), sum(weight * timed_orders)), 1)",
    ).select(
        "channel",
        "total_signups",
        "paid_conversions",
        percent("paid_conversions", "total_signups", 2).alias("conversion_rate"),
        "avg_days_to_convert",
    )


def benchmark_scorecard(
    population: Population, benchmarks: Mapping[str, float]
) -> DataFrame:
    """Compare each channel with an external benchmark and with the best other channel. The benchmark wins ties.

    ``benchmarks`` gives a value for any of ``scale`` (connection count), ``engagement`` (percentage of members
    active this week) and ``attachment`` (percentage of members with an automation).
    """
    if unknown := set(benchmarks) - set(SCORECARD_DIMENSIONS):
        raise ValueError(f"Unknown scorecard dimensions: {', '.join(sorted(unknown))}")
    scale = aggregate(
        population.connections(),
        ["channel"],
        dimension="'scale'",
        measured="double(count(*))",
    )
    shares = (
        population.channel_members("wau", "automation")
        .groupBy("channel")
        .agg(
            percent(F.count_if("wau"), F.count("*")).alias("engagement"),
            percent(F.count_if("automation"), F.count("*")).alias("attachment"),
        )
        .unpivot("channel", None, "dimension", "measured")
    )
    targets = create_literal_df(
        population.spark,
        [
            {"channel": channel, "dimension": dimension, "benchmark": benchmark}
            for channel in population.settings.channels
            for dimension, benchmark in benchmarks.items()
        ],
        "channel string, dimension string, benchmark double",
    )
    scores = aggregate(
        union_all([scale, shares, targets]),
        ["channel", "dimension"],
        own_value="coalesce(max(measured), 0)",
        benchmark="max(benchmark)",
    ).filter("benchmark IS NOT NULL")

    window = Window.partitionBy("dimension").orderBy("channel")
    max_preceding = F.max("own_value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_following = F.max("own_value").over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    return scores.select(
        "*",
        delta("own_value", "benchmark").alias("delta"),
        F.expr("if(own_value > benchmark, 'own', 'benchmark') AS leader"),
        F.greatest(max_preceding, max_following).alias("other_value"),
    )
