"""DuckDB SQL equivalents of the ``experiments`` plans. Exact tail probabilities use standard series expansions."""

from tallyworks.plans.inputs_sql import is_non_blank, number


def approximate_normal_tail(z: str) -> str:
    """Return SQL that approximates P(Z > z) using formula 26.2.17 of Abramowitz and Stegun."""
    t = f"(1 / (1 + 0.2316419 * abs({z})))"
    polynomial = f"""0.319381530 * {t} - 0.356563782 * {t} ** 2 + 1.781477937 * {t} ** 3
                     - 1.821255978 * {t} ** 4 + 1.330274429 * {t} ** 5"""
    return (
        f"abs(({z} < 0)::INT - exp(-({z} * {z}) / 2) / sqrt(2 * pi()) * ({polynomial}))"
    )


def _normal_p_value(z: str) -> str:
    term = f"exp((k + 0.5) * ln({z} * {z} / 2) - {z} * {z} / 2 - lgamma(k + 1.5))"
    return f"""CASE WHEN {z} = 0 THEN 1 WHEN abs({z}) > 9 THEN 0
                    ELSE 1 - list_sum(list_transform(range(200), lambda k: {term})) END"""


def arms_cte(value: str) -> str:
    """Return a CTE that selects each enrolled record's ``value`` as ``a`` for control and ``b`` for treatment."""
    return f"""arms AS (
    SELECT experiment, if(arm = 'control', {value}, NULL) AS a, if(arm = 'treatment', {value}, NULL) AS b
    FROM account_export WHERE {is_non_blank("experiment")})"""


def binary_outcome(column: str) -> str:
    """Return SQL that parses ``column`` as 0 or 1, yielding NULL for any other value."""
    return f"if({number(column)} IN (0, 1), {number(column)}, NULL)"


def wilson_hilferty(statistic: str, dof: str) -> str:
    """Return SQL for the Wilson-Hilferty approximation of the chi-square upper tail probability."""
    return approximate_normal_tail(
        f"((cbrt({statistic} / {dof}) - (1 - 2 / (9 * {dof}))) / sqrt(2 / (9 * {dof})))"
    )


SIGNIFICANCE_COLUMNS = "round(p, 6) + 0 AS p_value, p < 0.05 AS significant"

PAIRED_TTEST = f"""
WITH moments AS (
    SELECT experiment, count(d) AS n_pairs, count(DISTINCT d) > 1 AS testable,
           if(testable, avg(d), NULL) AS mean_difference, if(testable, stddev_samp(d), NULL) AS std_difference
    FROM (SELECT experiment, {number("spend_before")} - {number("spend_after")} AS d FROM account_export)
    WHERE {is_non_blank("experiment")} GROUP BY 1),
tests AS (
    SELECT *, mean_difference / std_difference * sqrt(n_pairs) AS statistic, if(testable, n_pairs - 1, NULL) AS df,
           abs(statistic) * if(df <= 30, 1 - 1 / (4 * df), 1) AS z
    FROM moments)
SELECT experiment, n_pairs, testable, mean_difference, std_difference, round(statistic, 4) AS t, df, {SIGNIFICANCE_COLUMNS},
       round(mean_difference / std_difference, 4) AS cohens_d
FROM (SELECT *, 2 * {approximate_normal_tail("z")} AS p FROM tests)"""

# For integer degrees of freedom, the Student's t CDF is a finite sum of powers of cos(atan(t / sqrt(df))).
POOLED_TTEST = f"""
WITH {arms_cte(number("spend_after"))},
moments AS (
    SELECT experiment, count(a) AS n_a, count(b) AS n_b,
           n_a > 0 AND n_b > 0 AND (count(DISTINCT a) > 1 OR count(DISTINCT b) > 1) AS testable,
           if(testable, avg(a) - avg(b), NULL) AS gap, var_pop(a) AS va, var_pop(b) AS vb
    FROM arms GROUP BY 1),
tests AS (
    SELECT *, if(testable, n_a + n_b - 2, NULL) AS df,
           gap / sqrt((va * n_a + vb * n_b) / df * (1 / n_a + 1 / n_b)) AS statistic,
           atan(abs(statistic) / sqrt(df)) AS angle
    FROM moments),
tails AS (
    SELECT *, 1 - (df % 2) * 2 * angle / pi() - sin(angle) * coalesce(list_sum(list_transform(range(df % 2, df - 1, 2),
                  lambda k: exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) / sqrt(pi()) * cos(angle) ** k)), 0) AS p
    FROM tests)
SELECT experiment, n_a, n_b, testable, round(statistic, 4) AS t, df, {SIGNIFICANCE_COLUMNS},
       round(gap / sqrt((va + vb) / 2), 4) AS cohens_d
FROM tails"""

_PROPORTIONS_CTE = """proportions AS (
    SELECT experiment, count(a) AS n_a, coalesce(sum(a), 0)::BIGINT AS hits_a, avg(a) AS rate_a,
           count(b) AS n_b, coalesce(sum(b), 0)::BIGINT AS hits_b, avg(b) AS rate_b,
           n_a > 0 AND n_b > 0 AND count(DISTINCT coalesce(a, b)) = 2 AS testable,
           if(testable, sqrt(var_pop(coalesce(a, b)) * (1 / n_a + 1 / n_b)), NULL) AS se,
           (rate_a - rate_b) / se AS statistic
    FROM arms GROUP BY 1)"""

PROPORTION_ZTEST = f"""
WITH {arms_cte(binary_outcome("churned"))}, {_PROPORTIONS_CTE}
SELECT experiment, n_a AS trials_a, hits_a AS successes_a, n_b AS trials_b, hits_b AS successes_b, testable,
       round(statistic, 4) AS z,
       if(testable, if(rate_a = 0, 0, round_even((rate_b - rate_a) / rate_a, 4)), NULL) AS lift, {SIGNIFICANCE_COLUMNS}
FROM (SELECT *, 2 * {approximate_normal_tail("abs(statistic)")} AS p FROM proportions)"""

AB_ANALYSIS = f"""
WITH {arms_cte(binary_outcome("converted"))}, {_PROPORTIONS_CTE}
SELECT experiment, n_a AS n_control, n_b AS n_treatment, rate_a AS control_rate, rate_b AS treatment_rate, testable,
       if(testable, rate_b / nullif(rate_a, 0) - 1, NULL) AS lift,
       rate_b - rate_a - 1.96 * se AS ci_low, rate_b - rate_a + 1.96 * se AS ci_high, {SIGNIFICANCE_COLUMNS}
FROM (SELECT *, {_normal_p_value("statistic")} AS p FROM proportions)"""

# Build each group's full contingency table, including zero-count cells, from ``observations(g, r, c)``.
_CONTINGENCY_CTE = """grid AS (
    SELECT g, r, c, coalesce(seen, 0) AS observed, in_row * in_column / n AS expected
    FROM (SELECT g, r, count(*) AS in_row FROM observations GROUP BY ALL)
    JOIN (SELECT g, c, count(*) AS in_column FROM observations GROUP BY ALL) USING (g)
    JOIN (SELECT g, count(*) AS n FROM observations GROUP BY ALL) USING (g)
    LEFT JOIN (SELECT g, r, c, count(*) AS seen FROM observations GROUP BY ALL) USING (g, r, c))"""
_SIZE_AND_DF_COLUMNS = "sum(observed)::BIGINT AS n, (count(DISTINCT r) - 1) * (count(DISTINCT c) - 1) AS df"

CHI_SQUARE = f"""
WITH observations AS (
    SELECT DISTINCT month AS g, user_id, industry AS r, coalesce(monthly_plan, 'free') AS c
    FROM user_month WHERE month IS NOT NULL AND user_id IS NOT NULL AND industry IS NOT NULL),
{_CONTINGENCY_CTE},
tests AS (
    SELECT g, {_SIZE_AND_DF_COLUMNS}, sum((observed - expected) ** 2 / expected) AS statistic,
           least(count(DISTINCT r), count(DISTINCT c)) AS side
    FROM grid GROUP BY 1)
SELECT g AS month, n, round_even(statistic, 4) AS chi2, df, {SIGNIFICANCE_COLUMNS},
       if(df = 0, 0, round_even(sqrt(statistic / n / (side - 1)), 4)) AS cramers_v
FROM (SELECT *, if(df = 0, 1, {wilson_hilferty("statistic", "df")}) AS p FROM tests)"""

CHI_SQUARE_CORRECTED = f"""
WITH observations AS (
    SELECT experiment AS g, arm AS r, {binary_outcome("converted")} AS c FROM account_export
    WHERE {is_non_blank("experiment")} AND arm IN ('control', 'treatment', 'holdout') AND c IS NOT NULL),
{_CONTINGENCY_CTE},
tests AS (
    SELECT g, {_SIZE_AND_DF_COLUMNS}, if(df = 1, sum(greatest(abs(observed - expected) - 0.5, 0) ** 2 / expected),
                           sum((observed - expected) ** 2 / expected)) AS statistic
    FROM grid GROUP BY 1)
SELECT g AS experiment, n, round_even(statistic, 4) AS chi2, df, {SIGNIFICANCE_COLUMNS}
FROM (SELECT *, CASE df WHEN 0 THEN 1 WHEN 1 THEN {_normal_p_value("sqrt(statistic)")}
                        ELSE exp(-statistic / 2) END AS p
      FROM tests)"""

SAMPLE_SIZE = f"""
SELECT region, plan_tier, n, p AS baseline_rate,
       ceil(2 * p * (1 - p) * (1.959963984540054::DOUBLE + 0.8416212335729143) ** 2 / nullif(0.1 * p, 0) ** 2)::BIGINT
           AS per_arm
FROM (SELECT region, plan_tier, count(*) AS n, avg(y) AS p
      FROM (SELECT if({is_non_blank("region")}, region, NULL) AS region,
                   if({is_non_blank("plan_tier")}, plan_tier, NULL) AS plan_tier, {binary_outcome("converted")} AS y
            FROM account_export)
      WHERE y IS NOT NULL GROUP BY 1, 2)"""
