"""Two-sample hypothesis tests, evaluated for any number of groups at once.

The input has the grouping columns and the sample columns ``a`` and ``b``, where null means no observation. A
single aggregation computes each group's moments, from which the test statistics are derived. An untestable
group gets ``testable`` false, null statistics and an ``error`` message, without affecting other groups.
Significance is determined before rounding.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions import distributions
from tallyworks.functions.quoting import identifier, sql_literal
from tallyworks.functions.rounding import round_half_even_sql

# Critical z-value for a two-sided 95% confidence interval.
_Z_CRITICAL_95 = 1.96
# Conventional effect size labels for Cohen's d.
_EFFECT_SIZE_SQL = """
    CASE WHEN abs(cohens_d) >= 0.8 THEN 'large' WHEN abs(cohens_d) >= 0.5 THEN 'medium'
         WHEN abs(cohens_d) >= 0.2 THEN 'small' ELSE 'negligible' END"""


def split_by_arm(
    df: DataFrame,
    value: Column,
    by: Sequence[str] = (),
    arm: str = "arm",
    arms: tuple[object, object] = ("control", "treatment"),
) -> DataFrame:
    """Assign each row's ``value`` to ``a`` or ``b`` by its arm. Groups with no rows in either arm are retained."""
    sample_columns = (
        F.when(F.col(identifier(arm)) == label, value).alias(name)
        for name, label in zip("ab", arms)
    )
    return df.select(*by, *sample_columns)


def welch_ttest(
    samples: DataFrame, by: Sequence[str] = (), alpha: float = 0.05, exact: bool = False
) -> DataFrame:
    """Run Welch's t-test on mean ``a`` minus mean ``b``, without assuming equal variances.

    Requires at least two observations per sample and nonzero variance in at least one sample. Unless ``exact``
    is set, the p-value uses a normal approximation that overstates significance for very small samples.
    """
    moments = _two_sample_moments(samples, by, least_size=2)
    stats = _with_columns_if_testable(
        _with_columns_if_testable(
            moments, noise_a="var_a / (n_a - 1)", noise_b="var_b / (n_b - 1)"
        ),
        t="gap / sqrt(noise_a + noise_b)",
        df="try_divide(pow(noise_a + noise_b, 2), pow(noise_a, 2) / (n_a - 1) + pow(noise_b, 2) / (n_b - 1))",
        cohens_d="gap / sqrt((noise_a * n_a + noise_b * n_b) / 2)",
        ci_low=f"gap - {_Z_CRITICAL_95} * sqrt(noise_a + noise_b)",
        ci_high=f"gap + {_Z_CRITICAL_95} * sqrt(noise_a + noise_b)",
    )
    stats = _with_significance(
        _with_columns_if_testable(stats, effect_size=_EFFECT_SIZE_SQL),
        _t_p_value(exact),
        alpha,
    )
    stat_names = (
        "t",
        "df",
        "p_value",
        "significant",
        "cohens_d",
        "effect_size",
        "ci_low",
        "ci_high",
    )
    result = stats.select(
        *by, "n_a", "n_b", "mean_a", "mean_b", "testable", *stat_names, "error"
    )
    return _round_columns(
        result, {"t": 4, "df": 2, "cohens_d": 4, "ci_low": 4, "ci_high": 4}
    )


def pooled_ttest(
    samples: DataFrame, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run Student's equal-variance t-test on mean ``a`` minus mean ``b``, with an exact p-value.

    Cohen's d is standardised by the square root of the mean of the two population variances.
    """
    stats = _with_columns_if_testable(
        _two_sample_moments(samples, by, least_size=1),
        t="gap / sqrt((n_a * var_a + n_b * var_b) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b))",
        df="n_a + n_b - 2",
        cohens_d="gap / sqrt((var_a + var_b) / 2)",
    )
    stats = _with_significance(stats, _t_p_value(exact=True), alpha)
    result = stats.select(
        *by,
        "n_a",
        "n_b",
        "testable",
        "t",
        "df",
        "p_value",
        "significant",
        "cohens_d",
        "error",
    )
    return _round_columns(result, {"t": 4, "cohens_d": 4})


def paired_ttest(
    pairs: DataFrame, by: Sequence[str] = (), alpha: float = 0.05, exact: bool = False
) -> DataFrame:
    """Run a paired t-test on ``a - b`` over rows where both are non-null. See :func:`welch_ttest` for ``exact``."""
    moments = aggregate(
        pairs.select(*by, F.expr("a - b AS difference")),
        by,
        n_pairs="count(difference)",
        varies="coalesce(min(difference) < max(difference) AND stddev_samp(difference) > 0, false)",
        mean="avg(difference)",
        deviation="stddev_samp(difference)",
    )
    stats = _with_columns_if_testable(
        _with_testability(
            moments,
            {
                "n_pairs < 2": "There are too few pairs",
                "NOT varies": "All pairs differ alike",
            },
        ),
        mean_difference="mean",
        std_difference="deviation",
        t="mean / (deviation / sqrt(n_pairs))",
        df="n_pairs - 1",
        cohens_d="mean / deviation",
    )
    stat_names = (
        "mean_difference",
        "std_difference",
        "t",
        "df",
        "p_value",
        "significant",
        "cohens_d",
    )
    result = _with_significance(stats, _t_p_value(exact), alpha).select(
        *by, "n_pairs", "testable", *stat_names, "error"
    )
    return _round_columns(result, {"t": 4, "cohens_d": 4})


def proportion_ztest(
    trials: DataFrame, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run a pooled two-proportion z-test on binary (0 or 1) outcomes.

    ``z`` is for ``a`` minus ``b`` while ``lift`` is the relative gain of ``b`` over ``a`` (0 if ``a`` has no
    successes), so their signs are opposite.
    """
    stats = _with_columns_if_testable(
        _two_sample_proportions(trials, by),
        z="(rate_a - rate_b) / se",
        lift="coalesce(try_divide(rate_b - rate_a, rate_a), 0)",
    )
    stats = _with_significance(
        stats, distributions.approximate_normal_tail(F.abs("z")) * 2, alpha
    )
    count_columns = ("trials_a", "successes_a", "trials_b", "successes_b")
    result = stats.select(
        *by, *count_columns, "testable", "z", "lift", "p_value", "significant", "error"
    )
    return _round_columns(result, {"z": 4, "lift": 4})


def analyze_ab_test(
    trials: DataFrame, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Compute control (``a``) and treatment (``b``) rates, relative lift and an exact p-value.

    The 95% confidence interval is for the absolute difference in rates.
    """
    stats = _with_columns_if_testable(
        _two_sample_proportions(trials, by),
        z="(rate_b - rate_a) / se",
        lift="try_divide(rate_b - rate_a, rate_a)",
        ci_low=f"rate_b - rate_a - {_Z_CRITICAL_95} * se",
        ci_high=f"rate_b - rate_a + {_Z_CRITICAL_95} * se",
    )
    aliases = {
        "trials_a": "n_control",
        "trials_b": "n_treatment",
        "rate_a": "control_rate",
        "rate_b": "treatment_rate",
    }
    return (
        _with_significance(stats, distributions.normal_p_value(F.col("z")), alpha)
        .select(
            *by,
            *aliases,
            "testable",
            "lift",
            "ci_low",
            "ci_high",
            "p_value",
            "significant",
            "error",
        )
        .withColumnsRenamed(aliases)
    )


def required_sample_size(
    trials: DataFrame,
    by: Sequence[str] = (),
    relative_lift: float = 0.1,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the baseline rate of a 0/1 ``outcome`` and the sample size per arm needed to detect ``relative_lift``."""
    if relative_lift <= 0:
        raise ValueError("The lift to detect must be positive")
    z = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    baselines = aggregate(
        trials, by, n="count(outcome)", baseline_rate="avg(outcome)"
    ).filter("n > 0")
    p = F.col("baseline_rate")
    return baselines.withColumn(
        "per_arm",
        F.ceil(F.try_divide(2 * p * (1 - p) * z**2, (p * relative_lift) ** 2)),
    )


def _two_sample_moments(
    samples: DataFrame, by: Sequence[str], least_size: int
) -> DataFrame:
    """Compute sample sizes, means and population variances.

    Constant samples are detected by comparing min and max, which avoids floating-point error.
    """
    moments = aggregate(
        samples,
        by,
        n_a="count(a)",
        n_b="count(b)",
        mean_a="avg(a)",
        mean_b="avg(b)",
        gap="avg(a) - avg(b)",
        var_a="var_pop(a)",
        var_b="var_pop(b)",
        varies="coalesce((min(a) < max(a) OR min(b) < max(b)) AND var_pop(a) + var_pop(b) > 0, false)",
    )
    too_small = f"least(n_a, n_b) < {least_size}"
    return _with_testability(
        moments,
        {too_small: "A sample is too small", "NOT varies": "Both samples are constant"},
    )


def _two_sample_proportions(trials: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = aggregate(
        trials,
        by,
        trials_a="count(a)",
        successes_a="count_if(a = 1)",
        trials_b="count(b)",
        successes_b="count_if(b = 1)",
    )
    rates = counts.selectExpr(
        "*",
        "try_divide(successes_a, trials_a) AS rate_a",
        "try_divide(successes_b, trials_b) AS rate_b",
        "try_divide(successes_a + successes_b, trials_a + trials_b) AS pooled",
        "sqrt(pooled * (1 - pooled) * (try_divide(1, trials_a) + try_divide(1, trials_b))) AS se",
    )
    return _with_testability(
        rates,
        {"se IS NULL": "A sample is empty", "se = 0": "All outcomes are the same"},
    )


def _with_testability(stats: DataFrame, error_rules: Mapping[str, str]) -> DataFrame:
    cases = " ".join(
        f"WHEN {condition} THEN {sql_literal(message)}"
        for condition, message in error_rules.items()
    )
    return stats.selectExpr(
        "*", f"CASE {cases} END AS error", "error IS NULL AS testable"
    )


def _with_columns_if_testable(stats: DataFrame, **exprs: str) -> DataFrame:
    return stats.selectExpr(
        "*", *(f"if(testable, {expr}, NULL) AS {name}" for name, expr in exprs.items())
    )


def _t_p_value(exact: bool) -> Column:
    p_value_fn = (
        distributions.t_p_value if exact else distributions.approximate_t_p_value
    )
    return p_value_fn(F.col("t"), F.col("df"))


def _with_significance(stats: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return stats.withColumn("p", p_value).selectExpr(
        "*",
        f"{round_half_even_sql('p', 6)} AS p_value",
        f"p < {sql_literal(alpha)} AS significant",
    )


def _round_columns(df: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(round_half_even_sql(name, places))
            for name, places in decimals.items()
        }
    )
