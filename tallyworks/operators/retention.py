"""Weekly cohort retention and time to churn for channel connections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.periods import week_start
from tallyworks.functions.ratios import rate
from tallyworks.operators.population import Population, prefilter_by_users

# Connection lifetime bands, in days. The first also includes deletions dated before the connection.
LIFETIME_BANDS = {
    "week1": "days <= 7",
    "month1": "days BETWEEN 8 AND 30",
    "month2": "days BETWEEN 31 AND 60",
    "after_60d": "days > 60",
}


def cohort_members(population: Population) -> DataFrame:
    """Return one row per user, channel and ``cohort_week`` in which the user connected to that channel."""
    connections = population.connections().filter("user_id IS NOT NULL")
    return connections.select(
        "user_id", "channel", week_start("connected_on").alias("cohort_week")
    ).distinct()


def explode_week_offsets(members: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Explode each cohort member into one row per ``week_offset``, with the ``week`` to check for activity.

    Using both user and week as the join key avoids a per-user cross product of cohorts and active weeks.
    """
    return members.withColumn(
        "week_offset", F.explode(F.lit(list(offsets)))
    ).selectExpr("*", "date_add(cohort_week, 7 * week_offset) AS week")


def weekly_retention(population: Population) -> DataFrame:
    """Compute each weekly cohort's size and its active user count at each week offset.

    The first and last cohort weeks are collected eagerly so that the activity scan can prune irrelevant weeks.
    """
    offsets = population.settings.retention_weeks
    connections = population.connections()
    cohort_week = week_start("connected_on")
    start, end = connections.agg(
        F.min(cohort_week) + 7 * offsets[0], F.max(cohort_week) + 7 * offsets[-1]
    ).first()
    active_weeks = population.tables["user_week"].filter(
        F.col("wau") & F.col("week").between(start, end)
    )
    active_weeks = prefilter_by_users(
        active_weeks.select("user_id", "week"), connections
    ).distinct()
    member_weeks = explode_week_offsets(cohort_members(population), offsets)
    return aggregate(
        member_weeks.join(
            active_weeks.withColumn("wau", F.lit(True)), ["user_id", "week"], "left"
        ),
        ["channel", "cohort_week"],
        cohort_size=f"count_if(week_offset = {offsets[0]:d})",
        **{
            f"week_{offset}": f"count_if(week_offset = {offset:d} AND wau)"
            for offset in offsets
        },
    )


def with_retention_rates(cohorts: DataFrame) -> DataFrame:
    """Add each ``week_<n>`` count as a percentage of the cohort size, dropping empty cohorts."""
    weeks = [name for name in cohorts.columns if name.startswith("week_")]
    return cohorts.filter("cohort_size > 0").withColumns(
        {f"{name}_pct": rate(name, "cohort_size") for name in weeks}
    )


def churn_timing(population: Population) -> DataFrame:
    """Count deleted connections per channel by lifetime band. Those missing a date count only towards the total."""
    lifetimes = (
        population.connections()
        .filter("is_deleted")
        .selectExpr(
            "user_id", "channel", "connected_on", "date(deleted_at) AS deleted_on"
        )
        .distinct()
        .selectExpr("channel", "datediff(deleted_on, connected_on) AS days")
    )
    return aggregate(
        lifetimes,
        ["channel"],
        total_churned="count(*)",
        **{
            f"churned_{band}": f"count_if({condition})"
            for band, condition in LIFETIME_BANDS.items()
        },
        avg_days_to_churn="round(avg(days), 1)",
    )


def with_churn_shares(timing: DataFrame) -> DataFrame:
    """Add each lifetime band as a percentage of the channel's total churn, dropping channels with no churn."""
    return timing.filter("total_churned > 0").select(
        *(name for name in timing.columns if name != "avg_days_to_churn"),
        *(
            rate(f"churned_{band}", "total_churned").alias(f"{band}_pct")
            for band in LIFETIME_BANDS
        ),
        "avg_days_to_churn",
    )
