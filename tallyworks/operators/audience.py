"""Audience breakdowns for each channel by plan, industry, country and product usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.quoting import sql_literal
from tallyworks.functions.ratios import lift, percent
from tallyworks.operators.population import PRODUCTS, Population

BEHAVIOR_FLAGS = (
    "wau",
    "segment",
    "email",
    *PRODUCTS,
    "converted",
    "churned",
    "disconnected",
)


def share_of_group(
    users: DataFrame, group: str, dimension: str, share_column: str
) -> DataFrame:
    """Count rows per group and dimension as ``users``, with each count's percentage of its group."""
    counts = aggregate(users, [group, dimension], users="count(*)")
    return counts.withColumn(
        share_column, percent("users", F.sum("users").over(Window.partitionBy(group)))
    )


def flag_shares(flags: Sequence[str]) -> list[Column]:
    """Build a ``<flag>_pct`` aggregate for each flag: the percentage of a group's rows where it is true."""
    row_count = F.count("*")
    return [percent(F.count_if(flag), row_count).alias(f"{flag}_pct") for flag in flags]


def plan_distribution(population: Population) -> DataFrame:
    """Break down each channel's registered members by plan type."""
    plans = population.tables["users"].select("user_id", "primary_plan_type")
    return share_of_group(
        population.channel_members().join(plans, "user_id"),
        "channel",
        "primary_plan_type",
        "pct",
    )


def snapshot_breakdown(
    population: Population, dimension: str, keep_unknown: bool
) -> DataFrame:
    """Break down each channel's members by a column of the current month's snapshot.

    Members with a null value form their own group if ``keep_unknown`` is set; otherwise they are excluded
    from both the counts and the denominator.
    """
    members = population.with_snapshot(population.channel_members(), dimension)
    if not keep_unknown:
        members = members.filter(F.col(dimension).isNotNull())
    return share_of_group(members, "channel", dimension, "pct_of_channel")


def industry_breakdown(population: Population) -> DataFrame:
    """Break down each channel's members by industry, including nulls."""
    return snapshot_breakdown(population, "industry", keep_unknown=True)


def language_breakdown(population: Population) -> DataFrame:
    """Break down each channel's members by language, excluding nulls."""
    return snapshot_breakdown(population, "language", keep_unknown=False)


def geography_breakdown(population: Population, rows: int = 40) -> DataFrame:
    """Return the country breakdown, sorted by channel and descending user count, limited to ``rows`` rows in total."""
    countries = snapshot_breakdown(population, "country", keep_unknown=False)
    return countries.orderBy("channel", F.desc("users"), "country").limit(rows)


def value_segments(population: Population) -> DataFrame:
    """Return the count and percentage of online sellers and high-value accounts among each channel's members."""
    return aggregate(
        population.channel_members("sells_online", "high_value"),
        ["channel"],
        total="count(*)",
        ecomm_users="count_if(sells_online)",
        high_value_users="count_if(high_value)",
    ).select(
        "channel",
        "total",
        "ecomm_users",
        percent("ecomm_users", "total").alias("ecomm_pct"),
        "high_value_users",
        percent("high_value_users", "total").alias("high_value_pct"),
    )


def engagement_by_tier(population: Population) -> DataFrame:
    """Return the count and percentage of weekly active members per channel and monthly plan."""
    members = population.with_snapshot(
        population.channel_members("wau"), "monthly_plan"
    )
    tiers = aggregate(
        members,
        ["channel", "monthly_plan"],
        total_users="count(*)",
        wau_users="count_if(wau)",
    )
    return tiers.withColumn("wau_pct", percent("wau_users", "total_users"))


def eligible_engagement(population: Population) -> DataFrame:
    """Count each channel's members eligible for the gated feature, with the percentage of them active this week."""
    return aggregate(
        population.channel_members("eligible", "wau"),
        ["channel"],
        total_users="count(*)",
        eligible="count_if(eligible)",
        eligible_and_active="count_if(eligible AND wau)",
    ).withColumn("engagement_rate", percent("eligible_and_active", "eligible"))


def metrics_by_plan(population: Population) -> DataFrame:
    """Compute weekly activity and feature adoption per channel and plan. A missing plan defaults to ``free``."""
    flags = ("wau", "segment", "automation", "sms", "email")
    members = population.with_snapshot(
        population.channel_members(*flags), "monthly_plan", default="free"
    )
    return members.groupBy("channel", F.col("monthly_plan").alias("plan")).agg(
        F.count("*").alias("users"), *flag_shares(flags)
    )


def product_attachment(population: Population) -> DataFrame:
    """Return the percentage of each channel's members who use each add-on product."""
    members = population.channel_members(*PRODUCTS)
    return members.groupBy("channel").agg(
        F.count("*").alias("total"), *flag_shares(PRODUCTS)
    )


def attachment_index(population: Population) -> DataFrame:
    """Compute each channel's attach rate for each add-on product as a multiple of the rate among all registered users.

    The baseline is aggregated as an extra group with a null channel, so the sends are scanned only once.
    """
    flags = population.channel_flags
    stack_args = "".join(
        f", {sql_literal(channel)}, {flag}" for channel, flag in flags.items()
    )
    return (
        population.users("registered", *flags.values(), *PRODUCTS)
        .selectExpr(
            *PRODUCTS,
            f"stack({len(flags) + 1}, string(NULL), registered{stack_args}) AS (channel, belongs)",
        )
        .filter("belongs")
        .groupBy("channel")
        .agg(*flag_shares(PRODUCTS))
        .toDF("channel", *PRODUCTS)
        .unpivot("channel", None, "product", "channel_pct")
        .selectExpr(
            "*",
            "max(if(channel IS NULL, channel_pct, NULL)) OVER (PARTITION BY product) AS platform_pct",
        )
        .filter("channel IS NOT NULL")
        .withColumn("multiplier", lift("channel_pct", "platform_pct"))
    )


def user_flags(population: Population) -> DataFrame:
    """Return one row per registered user with their channels, first actions and behaviour flags."""
    flags = population.channel_flags
    channel_names_sql = ", ".join(
        f"if({flag}, {sql_literal(channel)}, NULL)" for channel, flag in flags.items()
    )
    user_columns = ("first_email", "first_segment", *BEHAVIOR_FLAGS)
    return (
        population.users("registered", *flags.values(), *user_columns)
        .filter("registered")
        .selectExpr(
            "user_id", f"concat_ws(',', {channel_names_sql}) AS channels", *user_columns
        )
    )
