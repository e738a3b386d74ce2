"""Threshold rules that turn a metrics table into a prioritised list of findings and recommendations."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.impact import impact_summary
from tallyworks.operators.population import Population
from tallyworks.scratch import materialize

PRIORITIES = ("critical", "high", "medium")


@dataclass(frozen=True)
class Rule:
    """A rule that fires when ``fires(metric, threshold)`` is true. ``finding`` is a printf format for the metric."""

    category: str
    priority: str
    metric: str
    fires: Callable[[Column, Column], Column]
    threshold: float
    finding: str
    recommendation: str


STANDARD_RULES = (
    Rule(
        category="adoption",
        priority="high",
        metric="segment_lift",
        fires=operator.ge,
        threshold=2,
        finding="Members with the feature work with segments %.1f times as often as those without",
        recommendation="Offer the feature inside the channels themselves",
    ),
    Rule(
        category="growth",
        priority="high",
        metric="daily_adds",
        fires=operator.lt,
        threshold=30,
        finding="The last seven days brought only %.1f new connections a day",
        recommendation="Look at how users find a channel and where they give up connecting",
    ),
    Rule(
        category="conversion",
        priority="critical",
        metric="member_conversion",
        fires=operator.lt,
        threshold=5,
        finding="Only %.2f%% of free members have started paying",
        recommendation="Give free members a trial of the feature as a reason to upgrade",
    ),
    Rule(
        category="upsell",
        priority="medium",
        metric="upgrade_multiplier",
        fires=operator.ge,
        threshold=2,
        finding="Users who work with segments move to premium %.1f times as often",
        recommendation="Introduce members on the standard plan to segments",
    ),
    Rule(
        category="retention",
        priority="medium",
        metric="disconnect_reduction",
        fires=operator.ge,
        threshold=20,
        finding="Paying members who work with segments are %.1f%% less likely to disconnect",
        recommendation="Make a first segment part of onboarding",
    ),
)


def override_thresholds(
    thresholds: Mapping[str, float], rules: Sequence[Rule] = STANDARD_RULES
) -> list[Rule]:
    """Return the rules with thresholds overridden by category. Raises ``ValueError`` for an unknown category."""
    if unknown := set(thresholds) - {rule.category for rule in rules}:
        raise ValueError(f"There are no rules for {', '.join(sorted(unknown))}")
    return [
        replace(rule, threshold=thresholds.get(rule.category, rule.threshold))
        for rule in rules
    ]


def apply_rules(
    metrics: DataFrame, by: Sequence[str] = (), rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one finding per ``metrics`` row and triggered rule, ranked by priority and then by rule order.

    A null or missing metric defaults to 0, so a below-threshold rule fires when there is no data. That suits a single
    overall row, but per-segment metrics should provide two more columns. ``<metric>_basis`` is the sample size in
    users, reported as ``basis``; no rule fires when it is 0. ``<metric>_scale`` multiplies the threshold of a metric
    that grows with segment size.
    """

    def col_or_default(name: str, default: float | None) -> Column:
        return F.col(name) if name in metrics.columns else F.lit(default)

    finding_exprs = []
    for rule in sorted(rules, key=lambda rule: PRIORITIES.index(rule.priority)):
        value = F.zeroifnull(col_or_default(rule.metric, 0)).cast("double")
        threshold = col_or_default(f"{rule.metric}_scale", 1) * float(rule.threshold)
        sample_size = col_or_default(f"{rule.metric}_basis", None).cast("bigint")
        finding = F.struct(
            F.lit(rule.priority).alias("priority"),
            F.lit(rule.category).alias("category"),
            F.lit(rule.metric).alias("metric"),
            value.alias("value"),
            threshold.alias("threshold"),
            sample_size.alias("basis"),
            F.format_string(rule.finding, value).alias("finding"),
            F.lit(rule.recommendation).alias("recommendation"),
        )
        finding_exprs.append(
            F.when(rule.fires(value, threshold) & ~sample_size.eqNullSafe(0), finding)
        )
    triggered = metrics.select(
        *by,
        F.posexplode(F.array_compact(F.array(*finding_exprs))).alias("position", "hit"),
    )
    findings = triggered.selectExpr(*by, "position + 1 AS rank", "hit.*")
    return (
        findings
        if any(name.endswith("_basis") for name in metrics.columns)
        else findings.drop("basis")
    )


def segment_findings(
    population: Population, segment_col: str, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Apply the rules to each value of a snapshot column, skipping findings based on an empty cohort.

    The ``daily_adds`` threshold is defined for a whole channel. For a segment, it is scaled by the number of channels
    and the segment's share of members, then compared with ``connections_per_day``.
    """
    metrics = materialize(
        impact_summary(population, segment_col, with_email=False, with_bases=True)
    )
    member_share = F.try_divide("members", metrics.agg(F.sum("members")).scalar())
    metrics_with_scale = metrics.withColumn(
        "connections_per_day_scale", member_share * len(population.settings.channels)
    )
    segment_rules = [
        (
            replace(rule, metric="connections_per_day")
            if rule.metric == "daily_adds"
            else rule
        )
        for rule in rules
    ]
    return apply_rules(metrics_with_scale, [segment_col, "members"], segment_rules)
