"""Feature impact on activity, retention, upgrades and conversion, by cohort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df
from tallyworks.functions.ratios import delta, lift, percent, rate, reduction
from tallyworks.operators.checks import positive_lift_status
from tallyworks.operators.hypothesis import proportion_ztest, split_by_arm
from tallyworks.operators.population import FEATURES, Population


def _percent_with_flag(
    flag: str, cohort_filter: str = "true", decimals: int = 1
) -> Column:
    """Return an aggregate expression for the percentage of users matching ``cohort_filter`` who have ``flag``."""
    return percent(
        F.expr(f"count_if({flag} AND {cohort_filter})"),
        F.expr(f"count_if({cohort_filter})"),
        decimals,
    )


def treatment_lift(population: Population) -> DataFrame:
    """Compare segment and email activity of treated and untreated members, always returning both cohorts.

    Averages are over per-user totals and exclude users whose total is null.
    """
    members = population.members(
        "treated", "segment", "segment_actions", "tried_email", "emails_delivered"
    )
    cohort_metrics = members.groupBy(
        F.expr("if(treated, 'treated', 'untreated') AS cohort")
    ).agg(
        F.count("*").alias("users"),
        _percent_with_flag("segment").alias("segment_pct"),
        _percent_with_flag("tried_email").alias("email_pct"),
        F.expr("round(avg(segment_actions), 1) AS avg_seg_actions"),
        F.expr("round(avg(emails_delivered), 0) AS avg_emails"),
    )
    cohorts = create_literal_df(
        population.spark,
        [{"cohort": "treated"}, {"cohort": "untreated"}],
        "cohort string",
    )
    return cohorts.join(cohort_metrics, "cohort", "left").fillna({"users": 0})


def retention_by_behavior(population: Population) -> DataFrame:
    """Compute churn and disconnect rates of paying members, with and without recent segment activity."""
    paying_members = population.members(
        "paying", "segmented_lately", "churned", "disconnected"
    ).filter("paying")
    return paying_members.groupBy(
        F.expr("if(segmented_lately, 'segmenter', 'other') AS behavior")
    ).agg(
        F.count("*").alias("users"),
        _percent_with_flag("churned").alias("churn_pct"),
        _percent_with_flag("disconnected").alias("disconnect_pct"),
    )


def paid_churn(population: Population) -> DataFrame:
    """Return a single row with the count and percentage of paying members who have a churn record."""
    paying_members = population.members("paying", "churned").filter("paying")
    totals = aggregate(
        paying_members, [], total="count(*)", churned="count_if(churned)"
    )
    return totals.withColumn("churn_pct", percent("churned", "total"))


def upgrade_rate(population: Population) -> DataFrame:
    """Compute the premium upgrade rate of the base month's treated standard-plan users, by prior segment activity."""
    eligible_users = population.users(
        "could_upgrade", "premium", "segmented_earlier"
    ).filter("could_upgrade")
    cohort = F.expr("if(segmented_earlier, 'segmenter', 'other') AS cohort")
    counts = aggregate(
        eligible_users, [cohort], total="count(*)", upgraded="count_if(premium)"
    )
    return counts.withColumn("upgrade_rate", percent("upgraded", "total", 3))


def free_to_paid(population: Population) -> DataFrame:
    """Compute free-to-paid conversion, assigning users to the first matching cohort: connected, treated or other."""
    free_users = population.users("free", "member", "treated", "converted").filter(
        "free"
    )
    cohort = F.expr(
        "CASE WHEN member THEN 'connected' WHEN treated THEN 'treated' ELSE 'other' END AS cohort"
    )
    counts = aggregate(
        free_users, [cohort], free_users="count(*)", converted="count_if(converted)"
    )
    return counts.withColumn("conversion_rate", percent("converted", "free_users", 2))


def lift_by_segment(
    population: Population, segments: tuple[str, ...] = ("industry", "country")
) -> DataFrame:
    """Compare segment activity and churn of treated and untreated users within each segment of the snapshot."""
    user_segments = aggregate(
        population.snapshot(),
        ["user_id", *segments],
        treated="coalesce(bool_or(treated), false)",
    )
    counts = aggregate(
        user_segments.join(population.users("segment", "churned"), "user_id", "left"),
        segments,
        treated_users="count_if(treated)",
        untreated_users="count_if(NOT treated)",
        treated_active="count_if(treated AND segment)",
        untreated_active="count_if(NOT treated AND segment)",
        treated_churned="count_if(treated AND churned)",
        untreated_churned="count_if(NOT treated AND churned)",
    )
    rates = counts.select(
        "*",
        rate("treated_active", "treated_users").alias("treated_rate"),
        rate("untreated_active", "untreated_users").alias("untreated_rate"),
        rate("treated_churned", "treated_users").alias("treated_churn"),
        rate("untreated_churned", "untreated_users").alias("untreated_churn"),
    )
    return rates.select(
        *segments,
        "treated_users",
        "untreated_users",
        "treated_rate",
        "untreated_rate",
        lift("treated_rate", "untreated_rate").alias("lift"),
        delta("treated_rate", "untreated_rate").alias("delta"),
        "treated_churn",
        "untreated_churn",
        reduction("untreated_churn", "treated_churn").alias("churn_reduction"),
    ).withColumn("lift_check", positive_lift_status("lift"))


def treatment_significance(population: Population) -> DataFrame:
    """Run a z-test comparing adoption rates of untreated and treated members, per channel and feature."""
    members = population.channel_members("treated", *FEATURES)
    adoption = members.unpivot(
        ["channel", "treated"], list(FEATURES), "feature", "adopted"
    )
    by = ["channel", "feature"]
    trials = split_by_arm(
        adoption, F.expr("int(adopted)"), by, arm="treated", arms=(False, True)
    )
    return proportion_ztest(trials, by).selectExpr(
        "channel",
        "feature",
        "trials_a AS n_untreated",
        "successes_a AS with_untreated",
        "trials_b AS n_treated",
        "successes_b AS with_treated",
        "z",
        "p_value",
        "significant",
    )


# Input rates for the headline metrics, as (flag, cohort filter, decimal places).
_HEADLINE_RATES = {
    "segment_treated": ("segment", "member AND treated", 1),
    "segment_untreated": ("segment", "member AND NOT treated", 1),
    "email_treated": ("tried_email", "member AND treated", 1),
    "email_untreated": ("tried_email", "member AND NOT treated", 1),
    "disconnect_segmenters": (
        "disconnected",
        "member AND paying AND segmented_lately",
        1,
    ),
    "disconnect_others": (
        "disconnected",
        "member AND paying AND NOT segmented_lately",
        1,
    ),
    "upgrade_segmenters": ("premium", "could_upgrade AND segmented_earlier", 3),
    "upgrade_others": ("premium", "could_upgrade AND NOT segmented_earlier", 3),
    "member_conversion": ("converted", "free AND member", 2),
    "treated_conversion": ("converted", "free AND treated AND NOT member", 2),
}
_HEADLINE_TRAITS = (
    "member",
    "disconnected",
    "connections_7d",
    "free",
    "converted",
    "treated",
    "paying",
    "premium",
    "could_upgrade",
    "segment",
    "segmented_lately",
    "segmented_earlier",
)
# Maps each metric that can trigger a rule to the rates it is derived from.
_METRIC_RATE_INPUTS = {
    "segment_lift": ("segment_treated", "segment_untreated"),
    "disconnect_reduction": ("disconnect_segmenters", "disconnect_others"),
    "upgrade_multiplier": ("upgrade_segmenters", "upgrade_others"),
    "member_conversion": ("member_conversion",),
}


def impact_summary(
    population: Population,
    segment: str | None = None,
    with_email: bool = True,
    with_bases: bool = False,
) -> DataFrame:
    """Compute the headline impact metrics, as a single row or one row per value of the snapshot column ``segment``.

    An empty cohort has a rate of 0. ``connections_per_day`` is the daily average of new connections across all
    channels over the last seven days. ``with_email=False`` omits ``email_lift`` and avoids a full scan of email
    sends. ``with_bases`` adds ``<metric>_basis``, the size of the smallest cohort used to compute that metric.
    """
    if with_email:
        users = population.users(*_HEADLINE_TRAITS, "tried_email")
    else:
        users = population.users(*_HEADLINE_TRAITS).withColumn(
            "tried_email", F.lit(False)
        )
    by = [segment] if segment else []
    if segment:
        users = population.with_snapshot(
            users.filter("member OR free OR could_upgrade"), segment
        )
    filters = {
        metric: [_HEADLINE_RATES[name][1] for name in names]
        for metric, names in _METRIC_RATE_INPUTS.items()
    }
    filters = filters | {"connections_per_day": ["member"]} if with_bases else {}
    cohort_sizes = {
        f"{metric}_basis": F.array(
            *(F.count_if(F.expr(expr)) for expr in filters[metric])
        )
        for metric in filters
    }
    rates = users.groupBy(*by).agg(
        F.expr("count_if(member) AS members"),
        F.expr("sum(connections_7d) / 7 AS connections_per_day"),
        *(F.array_min(sizes).alias(name) for name, sizes in cohort_sizes.items()),
        *(
            _percent_with_flag(*definition).alias(name)
            for name, definition in _HEADLINE_RATES.items()
        ),
    )
    summary = rates.fillna(0.0, ["connections_per_day", *_HEADLINE_RATES]).select(
        *by,
        "members",
        "connections_per_day",
        lift("segment_treated", "segment_untreated").alias("segment_lift"),
        lift("email_treated", "email_untreated").alias("email_lift"),
        reduction("disconnect_others", "disconnect_segmenters").alias(
            "disconnect_reduction"
        ),
        lift("upgrade_segmenters", "upgrade_others").alias("upgrade_multiplier"),
        "member_conversion",
        "treated_conversion",
        *cohort_sizes,
    )
    return summary if with_email else summary.drop("email_lift")
