"""Experiment sizing and analysis. Tests on the account export cover all of its experiments at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.cells import (
    blank_to_null,
    is_non_blank,
    to_number,
    to_binary_label,
)
from tallyworks.operators import contingency, hypothesis
from tallyworks.plans.inputs import load_export
from tallyworks.sources.warehouse import read_table

ARMS = ("control", "treatment", "holdout")
_BY_EXPERIMENT = ["experiment"]


def paired_ttest(
    spark: SparkSession, warehouse_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Run a paired t-test on spend before and after each experiment, across all arms."""
    pairs = _load_enrolled_accounts(spark, warehouse_dir).select(
        "experiment",
        to_number("spend_before").alias("a"),
        to_number("spend_after").alias("b"),
    )
    return hypothesis.paired_ttest(pairs, _BY_EXPERIMENT, alpha).drop("error")


def pooled_ttest(
    spark: SparkSession, warehouse_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Compare control and treatment spend using an equal-variance t-test with an exact p-value."""
    samples = hypothesis.split_by_arm(
        _load_enrolled_accounts(spark, warehouse_dir),
        to_number("spend_after"),
        _BY_EXPERIMENT,
    )
    return hypothesis.pooled_ttest(samples, _BY_EXPERIMENT, alpha).drop("error")


def proportion_ztest(
    spark: SparkSession, warehouse_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Compare control and treatment churn rates using a two-proportion z-test."""
    trials = hypothesis.split_by_arm(
        _load_enrolled_accounts(spark, warehouse_dir),
        to_binary_label("churned"),
        _BY_EXPERIMENT,
    )
    return hypothesis.proportion_ztest(trials, _BY_EXPERIMENT, alpha).drop("error")


def ab_analysis(
    spark: SparkSession, warehouse_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Return the conversion rates, relative lift, confidence interval and p-value of each A/B test."""
    trials = hypothesis.split_by_arm(
        _load_enrolled_accounts(spark, warehouse_dir),
        to_binary_label("converted"),
        _BY_EXPERIMENT,
    )
    return hypothesis.analyze_ab_test(trials, _BY_EXPERIMENT, alpha).drop("error")


def chi_square_corrected(
    spark: SparkSession, warehouse_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Run a chi-square independence test of arm and conversion, with continuity correction and an exact p-value."""
    assigned_accounts = _load_enrolled_accounts(spark, warehouse_dir).filter(
        F.col("arm").isin(*ARMS)
    )
    outcomes = assigned_accounts.select(
        "experiment", "arm", to_binary_label("converted").alias("outcome")
    ).dropna()
    return contingency.chi_square_test(
        outcomes, "arm", "outcome", _BY_EXPERIMENT, alpha, corrected=True
    ).drop("cramers_v")


def chi_square(
    spark: SparkSession, warehouse_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Run a chi-square independence test of user industry and plan for each month, with effect size."""
    observations = (
        read_table(spark, warehouse_dir, "user_month")
        .filter("month IS NOT NULL AND user_id IS NOT NULL AND industry IS NOT NULL")
        .selectExpr(
            "month", "user_id", "industry", "coalesce(monthly_plan, 'free') AS plan"
        )
        .distinct()
    )
    return contingency.chi_square_test(
        observations, "industry", "plan", ["month"], alpha
    )


def sample_size(
    spark: SparkSession,
    warehouse_dir: str,
    relative_lift: float = 0.1,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Return the baseline conversion rate and per-arm sample size needed to detect a lift, by region and plan tier."""
    segment_columns = ["region", "plan_tier"]
    trials = load_export(spark, warehouse_dir).select(
        *(blank_to_null(name).alias(name) for name in segment_columns),
        to_binary_label("converted").alias("outcome")
    )
    return hypothesis.required_sample_size(
        trials, segment_columns, relative_lift, alpha, power
    )


def _load_enrolled_accounts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return load_export(spark, warehouse_dir).filter(is_non_blank("experiment"))
