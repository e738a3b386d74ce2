"""DuckDB reference queries for the ``business`` plans."""

from tallyworks.plans.inputs_sql import CELLS_CTES, ORDERS_CTE, is_non_blank


def build_kpi_query(segment_expr: str) -> str:
    """Build a query that evaluates every KPI over ``account_export``, grouped by a SQL expression."""
    return f"""
WITH {CELLS_CTES},
measured AS (
    SELECT {segment_expr} AS segment, kpi_id, name, target, coalesce(warning_pct, 0.9) AS warning,
           coalesce(critical_pct, 0.8) AS critical, coalesce(higher_is_better, true) AS upward,
           CASE coalesce(aggregation, 'sum') WHEN 'sum' THEN sum(x) WHEN 'mean' THEN avg(x) WHEN 'average' THEN avg(x)
                WHEN 'count' THEN nullif(count(x), 0) WHEN 'min' THEN min(x) WHEN 'max' THEN max(x)
                WHEN 'median' THEN median(x) WHEN 'count_distinct' THEN count(DISTINCT cell) END::DOUBLE AS actual
    FROM (SELECT * FROM kpi_definitions, account_export) LEFT JOIN cells USING (row_id, column_name)
    GROUP BY 1, kpi_id, name, target, warning_pct, critical_pct, higher_is_better, aggregation)
SELECT segment, kpi_id, name, actual, actual - target AS variance,
       CASE WHEN variance IS NULL THEN NULL WHEN target = 0 THEN 0 ELSE variance / target * 100 END AS variance_pct,
       CASE WHEN actual IS NULL THEN 'ERROR' WHEN target IS NULL THEN 'NO_TARGET'
            WHEN upward AND actual >= target OR NOT upward AND actual <= target THEN 'GREEN'
            WHEN upward AND (actual >= target * warning OR actual >= target * critical) THEN 'YELLOW'
            WHEN NOT upward AND actual <= target / nullif(warning, 0) THEN 'YELLOW' ELSE 'RED' END AS status
FROM measured"""


KPI_BY_SEGMENT = build_kpi_query(f"if({is_non_blank('plan_tier')}, plan_tier, NULL)")

KPI_BY_PERIOD = f"""
WITH {ORDERS_CTE},
periods AS (
    SELECT user_id, amount, signup_source, date_trunc('hour', ordered_at) AS hourly,
           ordered_at::DATE::TIMESTAMP AS daily, (ordered_at::DATE - dayofweek(ordered_at)::INT)::TIMESTAMP AS weekly,
           date_trunc('month', ordered_at)::TIMESTAMP AS monthly,
           date_trunc('quarter', ordered_at)::TIMESTAMP AS quarterly,
           date_trunc('year', ordered_at)::TIMESTAMP AS yearly
    FROM placed LEFT JOIN users USING (user_id) WHERE ordered_at IS NOT NULL AND amount > 0)
SELECT grain, period_start, signup_source, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       sum(amount)::DOUBLE AS revenue, avg(amount) AS mean_order, median(amount::DOUBLE) AS median_order,
       CASE WHEN sum(amount) >= 70 * count(*) THEN 'GREEN' WHEN sum(amount) >= 56 * count(*) THEN 'YELLOW'
            ELSE 'RED' END AS status
FROM periods UNPIVOT (period_start FOR grain IN (hourly, daily, weekly, monthly, quarterly, yearly))
GROUP BY 1, 2, 3"""

KPI_ALERTS = f"""
WITH {ORDERS_CTE},
calendar AS (
    SELECT unnest(generate_series(min(ordered_at)::DATE, max(ordered_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM placed),
daily AS (
    SELECT day, coalesce(sum(amount), 0) AS takings FROM calendar LEFT JOIN placed ON ordered_at::DATE = day GROUP BY 1)
SELECT d.day, d.takings::DOUBLE AS revenue, avg(e.takings) AS target, (target - revenue) / target * 100 AS shortfall_pct
FROM daily d JOIN daily e ON e.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY d.day, d.takings HAVING count(*) = 28 AND sum(e.takings) > 0 AND d.takings * 280 < sum(e.takings) * 9"""

KPI_ALERT_FACTORS = f"""
WITH {ORDERS_CTE},
parts AS (
    SELECT day, signup_source, a.target - a.revenue AS day_shortfall,
           coalesce(sum(amount) FILTER (ordered_at::DATE = day), 0) AS takings,
           coalesce(sum(amount) FILTER (ordered_at::DATE < day), 0) AS earlier
    FROM ({KPI_ALERTS}) a JOIN placed ON ordered_at::DATE BETWEEN day - 28 AND day LEFT JOIN users USING (user_id)
    GROUP BY 1, 2, 3)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY earlier - takings * 28 DESC, signup_source)::INT AS rank,
       signup_source, takings::DOUBLE AS revenue, earlier / 28 AS target,
       (target - revenue) / day_shortfall * 100 AS share_pct
FROM parts WHERE earlier > takings * 28 QUALIFY rank <= 3"""

MONTHLY_GROWTH = f"""
WITH {ORDERS_CTE},
months AS (
    SELECT date_trunc('month', ordered_at)::DATE AS month, count(*) AS total_orders,
           count(DISTINCT user_id) AS unique_customers, sum(amount) AS takings
    FROM placed WHERE ordered_at >= DATE '2024-01-01' GROUP BY 1)
SELECT month, total_orders, unique_customers, takings::DOUBLE AS revenue,
       round((takings - previous) * 100000 / nullif(previous * 100, 0)) / 10 AS growth_pct
FROM (SELECT *, lag(takings) OVER (ORDER BY month) AS previous FROM months)"""

MONTHLY_COHORTS = """
SELECT cohort_month, order_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT user_id) AS customers
FROM (SELECT user_id, date_trunc('month', min(ordered_at) OVER (PARTITION BY user_id))::DATE AS cohort_month,
             date_trunc('month', ordered_at)::DATE AS order_month
      FROM purchases WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL)
GROUP BY 1, 2"""

RUNNING_TOTALS = f"""
WITH {ORDERS_CTE}
SELECT order_id, user_id, ordered_at::DATE AS order_date, p.amount::DOUBLE AS amount,
       sum(p.amount) OVER (PARTITION BY user_id ORDER BY ordered_at::DATE)::DOUBLE AS running_total,
       lag(p.amount) OVER (PARTITION BY user_id ORDER BY ordered_at::DATE, order_id)::DOUBLE AS prev_amount
FROM placed p WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL"""

ACQUISITION_COST = """
WITH spending AS (
    SELECT date_trunc('month', signed_up_at)::DATE AS month, signup_source, sum(marketing_spend) AS cost
    FROM users WHERE signed_up_at IS NOT NULL GROUP BY 1, 2),
winning AS (
    SELECT date_trunc('month', first_paid)::DATE AS month, signup_source, count(*) AS won
    FROM users JOIN (SELECT user_id, min(ordered_at) AS first_paid FROM purchases
                     WHERE new_conversion AND ordered_at IS NOT NULL GROUP BY 1) USING (user_id)
    GROUP BY 1, 2)
SELECT coalesce(s.month, w.month) AS month, coalesce(s.signup_source, w.signup_source) AS signup_source,
       coalesce(cost, 0)::DOUBLE AS spend, coalesce(won, 0) AS new_customers, spend / won AS cost_per_customer
FROM spending s FULL JOIN winning w ON s.month = w.month AND s.signup_source IS NOT DISTINCT FROM w.signup_source"""

LIFETIME_VALUE = f"""
WITH {ORDERS_CTE},
buyers AS (
    SELECT user_id, sum(amount) AS takings, date_diff('month', min(ordered_at), max(ordered_at)) + 1 AS lifetime
    FROM placed WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
SELECT signup_source, count(*) AS customers, sum(takings)::DOUBLE / sum(lifetime) AS monthly_arpu,
       avg(lifetime) AS avg_lifetime_months, monthly_arpu * 0.7 * avg_lifetime_months AS ltv
FROM buyers LEFT JOIN users USING (user_id) GROUP BY 1"""

RECURRING_REVENUE = """
SELECT month, monthly_plan, count(*) AS subscribers, sum(subscription_amount)::DOUBLE AS mrr
FROM (SELECT * FROM user_month
      WHERE subscription_status = 'active' AND user_id IS NOT NULL AND month IS NOT NULL
        AND subscription_amount IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, month
                                 ORDER BY subscription_amount DESC, monthly_plan NULLS LAST) = 1)
GROUP BY 1, 2"""

PERIOD_CHURN = """
WITH known AS (
    SELECT user_id, date_trunc('month', month)::DATE AS month, monthly_plan
    FROM user_month WHERE user_id IS NOT NULL AND month IS NOT NULL),
payers AS (SELECT DISTINCT user_id, month FROM known WHERE monthly_plan IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM known)
SELECT c.month, count(was.user_id) AS at_start, count(was.user_id) - count(still.user_id) AS lost,
       lost / nullif(at_start, 0) AS churn_rate
FROM calendar c
LEFT JOIN payers was ON was.month = c.month - INTERVAL 1 MONTH
LEFT JOIN payers still ON still.month = c.month AND still.user_id = was.user_id
GROUP BY 1"""

VISITOR_CONVERSION = """
SELECT ts::DATE AS day, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS converted, converted / visitors AS conversion_rate
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""

STICKINESS = """
WITH activity AS (
    SELECT user_id, day, date_trunc('month', day) AS month
    FROM (SELECT user_id, action_date AS day FROM feature_actions UNION SELECT user_id, send_date FROM message_sends)
    WHERE user_id IS NOT NULL AND day IS NOT NULL)
SELECT day, count(*) AS dau, mau, dau / mau AS stickiness
FROM activity JOIN (SELECT month, count(DISTINCT user_id) AS mau FROM activity GROUP BY 1) USING (month)
GROUP BY day, mau"""

# Exact counts for validating the estimates from ``approx_active_users``.
EXACT_ACTIVE_USERS = """
WITH sending AS (
    SELECT product, send_date AS day, user_id, count(*) AS n
    FROM message_sends WHERE user_id IS NOT NULL AND send_date IS NOT NULL GROUP BY ALL),
days AS (SELECT product, day, sum(n)::BIGINT AS batches FROM sending GROUP BY ALL)
SELECT d.product, d.day, batches, count(DISTINCT user_id) FILTER (s.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (s.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau
FROM days d JOIN sending s ON s.product = d.product AND s.day BETWEEN d.day - 29 AND d.day GROUP BY 1, 2, 3"""

EXECUTIVE_REVENUE_REPORT = """
WITH dated AS (SELECT DISTINCT *, ordered_at::DATE AS day FROM purchases WHERE ordered_at < DATE '2026-04-29'),
grains(grain, unit, months, previous_end) AS (VALUES
    ('monthly', 'month', 1, DATE '2026-03-28'), ('quarterly', 'quarter', 3, DATE '2026-01-28'),
    ('yearly', 'year', 12, DATE '2025-04-28')),
placed AS (
    SELECT *, date_trunc(unit, day)::DATE AS start, min(day) OVER (PARTITION BY user_id) = day AS is_first
    FROM dated, grains),
calendar AS (
    SELECT grain, months, previous_end, min(start) AS earliest,
           unnest(generate_series(min(start), DATE '2026-04-28', to_months(months)))::DATE AS period_start
    FROM placed GROUP BY 1, 2, 3),
periods AS (SELECT *, period_start - to_months(months) AS before, period_start - INTERVAL 1 YEAR AS ago FROM calendar),
figures AS (
    SELECT p.grain, period_start, coalesce(sum(amount) FILTER (start = period_start), 0) AS total,
           count(DISTINCT user_id) FILTER (start = period_start) AS customers,
           count(DISTINCT user_id) FILTER (start = period_start AND is_first) AS new_customers,
           if(before < earliest, NULL, coalesce(sum(amount) FILTER (start = before AND day <= p.previous_end), 0)) AS a,
           if(ago < earliest, NULL, coalesce(sum(amount) FILTER (start = ago AND day <= DATE '2025-04-28'), 0)) AS b
    FROM periods p JOIN placed USING (grain) GROUP BY p.grain, period_start, before, ago, earliest)
SELECT grain, period_start, total::DOUBLE AS revenue, customers, new_customers, a::DOUBLE AS previous_revenue,
       b::DOUBLE AS year_ago_revenue, (total - a) / nullif(a, 0) * 100 AS growth_pct,
       (total - b) / nullif(b, 0) * 100 AS yoy_pct
FROM figures"""

TOP_ACCOUNTS = f"""
WITH {ORDERS_CTE},
accounts AS (
    SELECT date_trunc('quarter', ordered_at)::DATE AS quarter, user_id, count(*) AS orders, sum(amount) AS total,
           sum(sum(amount)) OVER (PARTITION BY quarter) AS whole
    FROM placed WHERE ordered_at IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT quarter, (row_number() OVER (PARTITION BY quarter ORDER BY total DESC, user_id))::INT AS rank, user_id, orders,
       total::DOUBLE AS revenue, CASE WHEN whole > 0 THEN total / whole * 100 END AS share_pct
FROM accounts WHERE user_id IS NOT NULL QUALIFY rank <= 10"""

EVENT_FUNNEL = """
WITH entries AS (
    SELECT user_id, ts::DATE AS day, min(ts) AS entered
    FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
clicks AS (
    SELECT *, (SELECT min(ts) FROM events WHERE user_id = e.user_id AND event_type = 'click'
               AND ts > entered AND ts <= entered + INTERVAL 24 HOURS) AS clicked_at
    FROM entries e),
buys AS (
    SELECT *, (SELECT min(ts) FROM events WHERE user_id = c.user_id AND event_type = 'purchase'
               AND ts > clicked_at AND ts <= entered + INTERVAL 24 HOURS) AS bought_at
    FROM clicks c)
SELECT day, count(*) AS viewed, count(clicked_at) AS clicked, count(bought_at) AS purchased,
       clicked / viewed AS click_rate, purchased / nullif(clicked, 0) AS purchase_rate,
       median((epoch_us(bought_at) - epoch_us(entered)) / 1e6) AS median_seconds
FROM buys GROUP BY 1"""
