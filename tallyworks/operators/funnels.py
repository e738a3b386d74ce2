"""Activation funnel metrics and free-to-paid conversion by feature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.ratios import delta, lift, percent
from tallyworks.operators.population import FEATURES, Population

# Maps each stage's count column to its rate column.
_STAGE_RATES = {
    "became_wau": "wau_rate",
    "sent_email_30d": "email_30d_rate",
    "segment_30d": "segment_30d_rate",
    "has_automation": "automation_rate",
}
# Maps each funnel step to the rate column of its destination stage.
_STEPS = {
    "connection_to_wau": "wau_rate",
    "wau_to_email": "email_30d_rate",
    "email_to_segment": "segment_30d_rate",
}


def activation_funnel(
    population: Population, user_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the members who reach each stage, grouped by channel and any ``user_columns`` from ``users``.

    Stages are independent rather than nested. A first action counts if it occurs by the end of the activation
    period following the member's latest connection, so actions before that connection also count.
    """
    members = population.channel_members(
        "ever_wau", "first_email", "first_segment", "automation"
    )
    if user_columns:
        members = members.join(
            population.tables["users"].select("user_id", *user_columns),
            "user_id",
            "left",
        )
    activation_days = population.settings.activation_days
    counts = aggregate(
        members,
        ["channel", *user_columns],
        connected="count(*)",
        became_wau="count_if(ever_wau)",
        sent_email_30d=f"count_if(datediff(first_email, last_connected) <= {activation_days:d})",
        segment_30d=f"count_if(datediff(first_segment, last_connected) <= {activation_days:d})",
        has_automation="count_if(automation)",
    )
    stage_columns: list[str | Column] = []
    for count_column, rate_column in _STAGE_RATES.items():
        stage_columns += [
            count_column,
            percent(count_column, "connected").alias(rate_column),
        ]
    return counts.select("channel", *user_columns, "connected", *stage_columns)


def with_biggest_dropoff(
    funnel: DataFrame, steps: Mapping[str, str] = _STEPS
) -> DataFrame:
    """Add ``biggest_dropoff``: the step with the largest percentage-point drop, or ``none`` if no rate drops.

    ``steps`` maps each step name, in order, to the rate column of its destination stage. Ties go to the earliest step.
    """
    start_rates = [F.lit(100), *steps.values()]
    dropoffs = F.array(
        F.lit(0.0),
        *(delta(start, end) for start, end in zip(start_rates, steps.values())),
    )
    max_position = F.array_position(dropoffs, F.array_max(dropoffs)).cast("int")
    return funnel.withColumn(
        "biggest_dropoff", F.element_at(F.lit(["none", *steps]), max_position)
    )


def time_to_value(population: Population) -> DataFrame:
    """Compute the median days from connection to first email and to first segment action, per channel.

    Each distinct connection date of a member is one observation, unless their first action precedes it.
    The exact lower median is computed from a histogram with one row per number of elapsed days.
    """
    connections = (
        population.connections().select("user_id", "channel", "connected_on").distinct()
    )
    days_to_action = (
        connections.join(population.users("first_email", "first_segment"), "user_id")
        .selectExpr(
            "channel",
            "datediff(first_email, connected_on) AS email",
            "datediff(first_segment, connected_on) AS segment",
        )
        .unpivot("channel", None, "action", "days")
        .filter("days >= 0")
    )
    histogram = aggregate(
        days_to_action, ["channel", "action", "days"], n="count(*)"
    ).selectExpr(
        "*",
        """2 * sum(n) OVER (PARTITION BY channel, action ORDER BY days)
           >= sum(n) OVER (PARTITION BY channel, action) AS past_half""",
    )
    measures = {}
    for action in ("email", "segment"):
        measures[f"n_{action}"] = f"sum(if(action = '{action}', n, 0))"
        measures[f"median_days_to_{action}"] = (
            f"min(if(action = '{action}' AND past_half, days, NULL))"
        )
    return aggregate(histogram, ["channel"], **measures)


def feature_conversion(population: Population) -> DataFrame:
    """Compute conversion rates of free members with and without each feature, even if adopted after converting."""
    count_structs_sql = ", ".join(
        f"""struct('{feature}' AS feature,
                   count_if({feature}) AS users_with_feature,
                   count_if({feature} AND converted) AS converted_with_feature,
                   count_if(NOT {feature}) AS users_without,
                   count_if(NOT {feature} AND converted) AS converted_without)"""
        for feature in FEATURES
    )
    free_members = population.members("free", "converted", *FEATURES).filter("free")
    return (
        aggregate(free_members, [], features=f"array({count_structs_sql})")
        .selectExpr("inline(features)")
        .select(
            "feature",
            "users_with_feature",
            "converted_with_feature",
            percent("converted_with_feature", "users_with_feature").alias(
                "conversion_rate_with"
            ),
            percent("converted_without", "users_without").alias(
                "conversion_rate_without"
            ),
        )
    )


def with_lift_rank(conversion: DataFrame) -> DataFrame:
    """Add ``lift`` and ``rank`` to the feature table. If nobody converts without a feature, its lift is infinite."""
    ratio = F.when(
        F.col("conversion_rate_without") > 0,
        lift("conversion_rate_with", "conversion_rate_without"),
    )
    feature_order_sql = f"find_in_set(feature, '{','.join(FEATURES)}')"
    return conversion.withColumn("lift", ratio.otherwise(float("inf"))).selectExpr(
        "*",
        f"row_number() OVER (ORDER BY lift DESC, {feature_order_sql}, feature) AS rank",
    )


def product_stacking(population: Population) -> DataFrame:
    """Compute members' weekly active user (WAU) counts and rates by number of features adopted."""
    feature_count_sql = " + ".join(f"int({feature})" for feature in FEATURES)
    members = population.members("wau", *FEATURES).selectExpr(
        f"{feature_count_sql} AS product_count", "wau"
    )
    counts = aggregate(
        members, ["product_count"], users="count(*)", wau_users="count_if(wau)"
    )
    return counts.withColumn("wau_pct", percent("wau_users", "users"))


def with_stacking_effect(stacks: DataFrame) -> DataFrame:
    """Add ``incremental_wau``: the percentage-point gain in WAU rate over the group with the fewest features."""
    return stacks.withColumn(
        "incremental_wau",
        delta("wau_pct", F.expr("min_by(wau_pct, product_count) OVER ()")),
    )
