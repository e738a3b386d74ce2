"""Daily, weekly and monthly active users, and ordered funnel conversion."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.periods import month_start
from tallyworks.functions.sketches import hll_estimate_sql, hll_sketch_sql
from tallyworks.operators.joins import detect_hot_keys, salted_join
from tallyworks.operators.ordering import exact_quantiles
from tallyworks.scratch import materialize

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def visitor_conversion(events: DataFrame, goal: str = "purchase") -> DataFrame:
    """Return the daily count of users with any event, and the fraction of them with an event of type ``goal``."""
    visits = (
        events.dropna(subset=["user_id", "ts"])
        .groupBy(F.expr("date(ts) AS day"), "user_id")
        .agg(F.bool_or(F.col("event_type") == goal).alias("reached_goal"))
    )
    daily = aggregate(
        visits, ["day"], visitors="count(*)", converted="count_if(reached_goal)"
    )
    return daily.selectExpr("*", "converted / visitors AS conversion_rate")


def ordered_funnel(
    events: DataFrame, steps: Mapping[str, str], hours: int = 24
) -> DataFrame:
    """Count the users per day who complete each of ``steps`` (output column name to ``event_type``) in order.

    A user enters the funnel once a day, at that day's first event of the first step. Each later step is their earliest
    matching event strictly after the previous step and within ``hours`` of entry. ``median_seconds`` is the exact
    median time from entry to the last step. Events are salted-joined only to entries on the few days they could belong
    to, so a very active user's events are neither self-joined nor collected in one place.
    """
    valid_events = events.dropna(subset=["user_id", "ts"])
    (entry_step, entry_type), *later_steps = steps.items()
    visit_key = F.expr("struct(user_id, date(ts) AS day) AS visit")
    funnel = aggregate(
        valid_events.filter(F.col("event_type") == entry_type),
        [visit_key],
        **{entry_step: "min(ts)"},
    )
    prev_step = entry_step
    days_back = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(hours / 24)))).alias(
        "back"
    )
    candidates = valid_events.filter(
        F.col("event_type").isin([event_type for _, event_type in later_steps])
    ).select("*", days_back)
    candidates = candidates.selectExpr(
        "struct(user_id, date(ts) - back AS day) AS visit", "event_type", "ts"
    )
    hot_keys = detect_hot_keys(candidates, "visit")
    for step, event_type in later_steps:
        funnel = materialize(funnel)
        in_window = F.expr(
            f"ts > {prev_step} AND ts <= {entry_step} + INTERVAL {hours:d} HOURS"
        )
        step_events = candidates.filter(F.col("event_type") == event_type).distinct()
        matches = salted_join(
            step_events, funnel, "visit", hot_keys, "ts", "semi", in_window
        )
        funnel = funnel.join(
            aggregate(matches, ["visit"], **{step: "min(ts)"}), "visit", "left"
        )
        prev_step = step

    duration_sql = (
        f"timestampdiff(MICROSECOND, {entry_step}, {prev_step}) / 1e6 AS number"
    )
    step_counts = {step: f"count({step})" for step in steps}
    durations = materialize(
        aggregate(funnel, [F.col("visit.day"), F.expr(duration_sql)], **step_counts)
    )
    medians = exact_quantiles(
        durations.withColumn("occurrences", F.col(prev_step)),
        ["day"],
        {"median_seconds": 0.5},
    )
    return aggregate(
        durations, ["day"], **{step: f"sum({step})" for step in steps}
    ).join(medians, "day", "left")


def stickiness(activity: DataFrame) -> DataFrame:
    """Compute the exact DAU/MAU ratio for each day, using calendar months, from ``user_id, day`` rows.

    Each user's month is encoded as a bitmask with one bit per day, so both counts come from a single shuffle
    of at most one row per user and month from each task.
    """
    user_months = aggregate(
        activity.dropna(subset=["user_id", "day"]),
        ["user_id", month_start("day").alias("month")],
        days="bit_or(shiftleft(1, dayofmonth(day) - 1))",
    )
    daily_counts = ", ".join(f"sum(getbit(days, {offset}))" for offset in range(31))
    return (
        aggregate(
            user_months, ["month"], mau="count(*)", daily=f"array({daily_counts})"
        )
        .selectExpr("month", "mau", "posexplode(daily) AS (offset, dau)")
        .filter("dau > 0")
        .selectExpr(
            "date_add(month, offset) AS day", "dau", "mau", "dau / mau AS stickiness"
        )
    )


def approximate_active_users(
    activity: DataFrame,
    by: Sequence[str],
    trailing_days: Mapping[str, int] = TRAILING_DAYS,
) -> DataFrame:
    """Return the exact ``rows`` count and estimated distinct users over trailing windows, per group and ``day``.

    Each day is reduced to one fixed-size HyperLogLog sketch and the windows merge sketches, so no user id is shuffled.
    """
    daily = aggregate(
        activity.dropna(subset=["user_id", "day"]),
        [*by, "day"],
        rows="count(*)",
        users=hll_sketch_sql("user_id"),
    )
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY day" if by else "ORDER BY day"
    merged_sketches = [
        f"hll_union_agg(users) OVER ({window_spec} RANGE {num_days - 1:d} PRECEDING) AS {name}"
        for name, num_days in trailing_days.items()
    ]
    estimates = [f"{hll_estimate_sql(name)} AS {name}" for name in trailing_days]
    return daily.selectExpr(*by, "day", "rows", *merged_sketches).selectExpr(
        *by, "day", "rows", *estimates
    )
