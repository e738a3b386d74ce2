"""DuckDB SQL equivalents of the ``monitoring`` plans."""

from tallyworks.plans.inputs_sql import CELLS_CTES, ORDERS_CTE

METRIC_LAYER_REPORT = f"""
WITH {ORDERS_CTE},
facts AS (
    SELECT 'subscriptions' AS source, user_id, month AS day, subscription_amount AS amount,
           subscription_status = 'active' AS counts
    FROM (SELECT DISTINCT * FROM user_month)
    UNION ALL SELECT 'orders', user_id, ordered_at::DATE, amount, new_conversion FROM placed),
segments AS (
    SELECT source, date_trunc('month', day)::DATE AS period_start, dimension,
           CASE dimension WHEN 'signup_source' THEN signup_source
                          WHEN 'cohort_month' THEN strftime(signed_up_at, '%Y-%m') END AS segment,
           coalesce(sum(amount) FILTER (counts), 0)::DOUBLE AS total, count(DISTINCT user_id) FILTER (counts) AS payers,
           count(*) FILTER (amount < 0) AS refunds, count(*) FILTER (amount > 0) AS sales
    FROM facts LEFT JOIN users USING (user_id), (VALUES ('all'), ('signup_source'), ('cohort_month')) AS d(dimension)
    WHERE day IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT kpi, period_start, dimension, segment,
       CASE kpi WHEN 'revenue_per_subscriber' THEN coalesce(total / nullif(payers, 0), 0)
                WHEN 'refund_rate' THEN coalesce(100 * refunds / nullif(sales, 0), 0) ELSE total END AS actual,
       CASE WHEN kpi <> 'active_revenue' OR dimension <> 'all' THEN 'NO_TARGET'
            WHEN actual >= 1200000 THEN 'GREEN' WHEN actual >= 960000 THEN 'YELLOW' ELSE 'RED' END AS status
FROM segments JOIN (
    VALUES ('subscriptions', 'active_revenue'), ('subscriptions', 'revenue_per_subscriber'),
           ('orders', 'new_revenue'), ('orders', 'refund_rate')) AS k(source, kpi) USING (source)"""

SEASONAL_ALERTS = """
WITH daily AS (
    SELECT product, send_date AS day, count(*) AS n FROM message_sends WHERE day <= DATE '2026-04-28' GROUP BY ALL),
series AS (
    SELECT product, day, coalesce(n, 0) AS n
    FROM (SELECT product, unnest(generate_series(min(day), DATE '2026-04-28', INTERVAL 1 DAY))::DATE AS day
          FROM daily GROUP BY 1) LEFT JOIN daily USING (product, day)),
compared AS (
    SELECT s.product, s.day, s.n AS batches, sum(e.n) FILTER (e.day >= s.day - 28) AS recent, sum(e.n) AS total,
           count(*) AS days, sum(e.n) FILTER ((s.day - e.day) % 7 = 0) AS alike
    FROM series s JOIN series e ON s.product = e.product AND e.day < s.day GROUP BY 1, 2, 3 HAVING count(*) >= 56)
SELECT product, day, batches, recent / 28 AS baseline, alike / (days // 7) / (total / days) AS season_factor,
       baseline * season_factor AS target, 280 * batches * (days // 7) * total < 9 * recent * alike * days AS alert,
       280 * batches < 9 * recent AS flat_alert
FROM compared"""

# The exact counts that ``frequent_values`` approximates.
VALUE_COUNTS = f"""
WITH {CELLS_CTES}
SELECT column_name, cell AS value, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS non_blank, count(*) AS n
FROM cells WHERE filled GROUP BY 1, 2"""
