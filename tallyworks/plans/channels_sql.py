"""DuckDB SQL equivalents of the ``channels`` plans."""

from tallyworks.plans.inputs_sql import (
    CHANNEL_MEMBERS_CTES,
    TRACKED_CONNECTIONS_CTE,
    count_if,
    flag_columns,
    percent,
    percent_with_flag,
)

DAILY_CONNECTIONS = f"""
WITH {TRACKED_CONNECTIONS_CTE}
SELECT name AS channel, created_at::DATE AS day, count(*) AS connections, count(user_created_at) AS new_signups
FROM tracked GROUP BY 1, 2"""

CHANNEL_SUMMARY = f"""
WITH {TRACKED_CONNECTIONS_CTE}
SELECT name, type, count(DISTINCT user_id) AS unique_users, count(*) AS total_connections,
       count(user_created_at) AS new_signups, {percent("count(user_created_at)", decimals=2)} AS signup_rate_pct,
       {count_if("is_deleted = false")} AS active, {count_if("is_deleted")} AS churned,
       min(created_at) AS first_connection, max(created_at) AS last_connection,
       (DATE '2026-04-28' - min(created_at)::DATE)::INT AS days_since_launch
FROM tracked GROUP BY 1, 2"""

CHANNEL_TOTALS = f"""
WITH {TRACKED_CONNECTIONS_CTE},
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM users WHERE primary_plan_type IN ('monthly', 'prepaid')) AS paid
    FROM tracked),
grid AS (SELECT channel, unnest(['all', 'paid']) AS scope FROM unnest(['alpha', 'beta', 'all']) AS c(channel))
SELECT g.channel, g.scope, count(DISTINCT user_id) AS users, count(m.channel) AS connections,
       {count_if("is_deleted = false")} AS active, {count_if("is_deleted")} AS disconnected,
       count(user_created_at) AS new_signups
FROM grid g LEFT JOIN marked m ON g.channel IN (m.channel, 'all') AND (g.scope = 'all' OR m.paid)
GROUP BY 1, 2"""

GROWTH_VELOCITY = f"""
WITH {TRACKED_CONNECTIONS_CTE},
calendar AS (
    SELECT channel, unnest(generate_series(
               min(created_at)::DATE, greatest(max(created_at)::DATE, DATE '2026-04-28'), INTERVAL 1 DAY))::DATE AS day
    FROM tracked WHERE created_at IS NOT NULL GROUP BY 1),
daily AS (
    SELECT c.channel, c.day, count(t.channel) AS adds
    FROM calendar c LEFT JOIN tracked t ON t.channel = c.channel AND t.created_at::DATE = c.day GROUP BY 1, 2)
SELECT *, avg(adds) OVER (PARTITION BY channel ORDER BY day ROWS 6 PRECEDING) AS avg_7d,
       day = first(day) OVER (PARTITION BY channel ORDER BY adds DESC, day) AS is_peak,
       day = first(day) OVER (PARTITION BY channel ORDER BY adds, day) AS is_low
FROM daily"""

ACQUISITION_CONVERSION = f"""
SELECT c.name AS channel, count(DISTINCT c.user_id) AS total_signups, count(DISTINCT p.user_id) AS paid_conversions,
       {percent("count(DISTINCT p.user_id)", "count(DISTINCT c.user_id)", 2)} AS conversion_rate,
       round(sum(days_from_signup_to_order) * 10 / nullif(count(days_from_signup_to_order), 0)) / 10
           AS avg_days_to_convert
FROM connections c LEFT JOIN purchases p ON p.user_id = c.user_id AND p.new_conversion
WHERE c.type = 'oauth2' AND lower(c.name) IN ('alpha', 'beta', 'gamma') AND c.user_created_at >= DATE '2025-12-01'
GROUP BY 1"""

BENCHMARK_SCORECARD = f"""
WITH {CHANNEL_MEMBERS_CTES},
flagged AS (SELECT channel, {flag_columns("wau", "automation")} FROM members),
measured AS (
    SELECT channel, 'scale' AS dimension, count(*)::DOUBLE AS figure FROM tracked GROUP BY 1
    UNION ALL SELECT channel, 'engagement', {percent_with_flag("wau")} FROM flagged GROUP BY 1
    UNION ALL SELECT channel, 'attachment', {percent_with_flag("automation")} FROM flagged GROUP BY 1),
grid AS (
    SELECT unnest(['alpha', 'beta']) AS channel, dimension, benchmark::DOUBLE AS benchmark
    FROM (VALUES ('scale', 2500), ('engagement', 36), ('attachment', 40)) b(dimension, benchmark)),
scores AS (
    SELECT channel, dimension, coalesce(figure, 0) AS own_value, benchmark
    FROM grid LEFT JOIN measured USING (channel, dimension))
SELECT s.*, round(s.own_value - s.benchmark, 1) AS delta,
       if(s.own_value > s.benchmark, 'own', 'benchmark') AS leader, o.own_value AS other_value
FROM scores s JOIN scores o ON o.dimension = s.dimension AND o.channel <> s.channel"""
