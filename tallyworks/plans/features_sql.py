"""DuckDB SQL equivalents of the ``features`` plans."""

from tallyworks.plans.experiments_sql import binary_outcome
from tallyworks.plans.inputs_sql import ORDERS_CTE, is_non_blank, number

NUMERIC_FEATURES = f"""
WITH {ORDERS_CTE}
SELECT order_id, CASE WHEN x > -1 THEN ln(1 + x) END AS amount_log,
       CASE WHEN x < 0 THEN 0 ELSE sqrt(x) END AS amount_sqrt, x * x AS amount_squared,
       CASE WHEN x IS NULL THEN NULL WHEN low = high THEN 2
            ELSE greatest(ceil((cents - low) * 5 / (high - low)) - 1, 0) END::INT AS amount_bin
FROM (SELECT *, min(cents) OVER () AS low, max(cents) OVER () AS high
      FROM (SELECT order_id, amount::DOUBLE AS x, (amount * 100)::BIGINT AS cents FROM placed))"""

TIME_FEATURES = f"""
WITH {ORDERS_CTE}
SELECT order_id, hour(ordered_at)::INT AS hour, (isodow(ordered_at) - 1)::INT AS weekday,
       month(ordered_at)::INT AS month, if(isodow(ordered_at) IN (6, 7), 1, 0) AS is_weekend,
       round(sin(2 * pi() * hour(ordered_at) / 24), 10) + 0 AS hour_sin,
       round(cos(2 * pi() * hour(ordered_at) / 24), 10) + 0 AS hour_cos
FROM placed"""

CATEGORY_FEATURES = f"""
SELECT row_id, category, count(*) OVER (PARTITION BY category) / count(*) OVER () AS category_frequency,
       (coalesce(sum(y) OVER peers, 0) + 20 * avg(y) OVER everyone_else) / (count(y) OVER peers + 20) AS category_target
FROM (SELECT row_id, if({is_non_blank("postal_code")}, postal_code, NULL) AS category, {binary_outcome("churned")} AS y
      FROM account_export)
WINDOW peers AS (PARTITION BY category ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
       everyone_else AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""

_BY_PLAN_AND_OVERALL_CTE = f"""graded AS (
    SELECT * FROM pairs WHERE {is_non_blank("plan_tier")} AND truth + guess IS NOT NULL
    UNION ALL SELECT NULL, truth, guess FROM pairs WHERE truth + guess IS NOT NULL)"""

# ROC AUC is computed from the average ranks of the positives, as in the Mann-Whitney U statistic.
CLASSIFIER_METRICS = f"""
WITH pairs AS (SELECT plan_tier, {binary_outcome("converted")} AS truth, {number("lead_score")} AS guess FROM account_export),
{_BY_PLAN_AND_OVERALL_CTE},
ranked AS (
    SELECT *, (guess >= 0.5)::INT AS predicted,
           rank() OVER (PARTITION BY plan_tier ORDER BY guess)
               + (count(*) OVER (PARTITION BY plan_tier, guess) - 1) / 2 AS place
    FROM graded)
SELECT plan_tier, count(*) AS n, avg((truth = predicted)::INT) AS accuracy,
       coalesce(avg(truth) FILTER (predicted = 1), 0) AS "precision",
       coalesce(avg(predicted) FILTER (truth = 1), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       (sum(place * truth) - sum(truth) * (sum(truth) + 1) / 2) / nullif(sum(truth) * sum(1 - truth), 0) AS auc
FROM ranked GROUP BY 1
UNION ALL SELECT NULL, 0, 0, 0, 0, 0, NULL WHERE NOT EXISTS (FROM graded)"""

PRECISION_RECALL_CURVE = f"""
WITH pairs AS (SELECT {binary_outcome("converted")} AS truth, {number("lead_score")} + 0 AS threshold FROM account_export),
points AS (
    SELECT DISTINCT threshold, sum(truth) OVER above AS tp, sum(1 - truth) OVER above AS fp, sum(truth) OVER () AS p
    FROM pairs WHERE truth + threshold IS NOT NULL WINDOW above AS (ORDER BY threshold DESC)),
curve AS (
    SELECT threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives, tp / (tp + fp) AS "precision",
           if(p = 0, 0, tp / p) AS recall, 2 * tp / (tp + fp + p) AS f1
    FROM points)
SELECT * EXCLUDE (gain), row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best,
       sum("precision" * gain) OVER () AS average_precision
FROM (SELECT *, recall - lag(recall, 1, 0) OVER (ORDER BY threshold DESC) AS gain FROM curve)"""

REGRESSION_METRICS = f"""
WITH pairs AS (
    SELECT plan_tier, {number("spend_after")} AS truth, {number("spend_estimate")} AS guess FROM account_export),
{_BY_PLAN_AND_OVERALL_CTE}
SELECT plan_tier, count(*) AS n, avg(abs(truth - guess)) AS mae, sqrt(avg((truth - guess) ** 2)) AS rmse,
       CASE WHEN n < 2 THEN NULL WHEN count(DISTINCT truth) = 1 THEN (mae = 0)::INT
            ELSE 1 - avg((truth - guess) ** 2) / var_pop(truth) END AS r2
FROM graded GROUP BY 1
UNION ALL SELECT NULL, 0, NULL, NULL, NULL WHERE NOT EXISTS (FROM graded)"""
