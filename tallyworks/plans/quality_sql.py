"""DuckDB SQL equivalents of the ``quality`` jobs."""

from tallyworks.plans.inputs_sql import (
    CHANNEL_MEMBERS_CTES,
    SNAPSHOT_CTE,
    TRACKED_CONNECTIONS_CTE,
)

_TABLE_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*)::DOUBLE AS row_count, avg((user_id IS NULL)::INT) AS null_user,
               avg(({time_column} IS NULL)::INT) AS null_time,
               (epoch_us(TIMESTAMP '2026-04-29') - epoch_us(max({time_column})::TIMESTAMP)) / 3.6e9 AS freshness
        FROM {table}"""
    for table, time_column in (
        ("users", "signed_up_at"),
        ("connections", "created_at"),
        ("user_week", "week"),
        ("user_month", "month"),
        ("purchases", "ordered_at"),
        ("feature_actions", "action_date"),
        ("message_sends", "send_date"),
        ("churn", "churned_on"),
    )
)

SOURCE_QUALITY_CHECKS = f"""
SELECT table_name, check_name, observed,
       if(CASE check_name WHEN 'row_count' THEN observed >= 1000 WHEN 'freshness' THEN observed <= 72
                          ELSE observed <= 0.05 END, 'pass', 'warn') AS status
FROM ({_TABLE_METRICS_SQL})
     UNPIVOT INCLUDE NULLS (observed FOR check_name IN (row_count, null_user, null_time, freshness))"""

RATE_BOUNDS_CHECK = """
WITH rates AS (
    SELECT user_id, date_trunc('month', send_date)::DATE AS month,
           sum(sends.delivered) / nullif(sum(sends.attempted), 0) * 100 AS delivery_pct,
           sum(sends.opened) / nullif(sum(sends.delivered), 0) * 100 AS open_pct
    FROM message_sends WHERE product = 'email' AND user_id IS NOT NULL AND send_date IS NOT NULL GROUP BY 1, 2)
SELECT user_id, month, metric, rate, if(rate < 0 OR rate > 100, 'fail', 'pass') AS status
FROM rates UNPIVOT (rate FOR metric IN (delivery_pct, open_pct))"""

COUNT_RECONCILIATION = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE},
named(c) AS (VALUES ('alpha'), ('beta')),
tiers AS (SELECT DISTINCT channel, user_id, monthly_plan FROM members LEFT JOIN snapshot USING (user_id)),
sums(check_name, channel, whole, parts) AS (
    SELECT 'state_sum', c, (SELECT count(*) FROM tracked WHERE channel = c),
           (SELECT count(is_deleted) FROM tracked WHERE channel = c) FROM named
    UNION ALL
    SELECT 'plan_sum', c, (SELECT count(*) FROM members WHERE channel = c),
           (SELECT count(*) FROM members JOIN users USING (user_id) WHERE channel = c) FROM named
    UNION ALL
    SELECT 'tier_sum', c, (SELECT count(*) FROM members WHERE channel = c),
           (SELECT count(*) FROM tiers WHERE channel = c) FROM named
    UNION ALL
    SELECT 'channel_sum', 'all', count(DISTINCT user_id), count(*) FROM members
    UNION ALL
    SELECT 'treatment_sum', 'all', count(DISTINCT user_id),
           count(DISTINCT user_id) FILTER (treated) + count(DISTINCT user_id) FILTER (NOT treated)
    FROM members LEFT JOIN snapshot USING (user_id))
SELECT *, if(whole = parts, 'pass', 'warn') AS status FROM sums"""

WEEK_OVER_WEEK_CHECK = f"""
WITH {TRACKED_CONNECTIONS_CTE},
dated AS (
    SELECT channel, created_at::DATE - dayofweek(created_at)::INT AS week, 1 AS present
    FROM tracked WHERE created_at IS NOT NULL),
calendar AS (
    SELECT channel, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM dated GROUP BY 1),
weekly AS (
    SELECT channel, week, count(present) AS connections,
           lag(count(present)) OVER (PARTITION BY channel ORDER BY week) AS previous
    FROM calendar LEFT JOIN dated USING (channel, week) GROUP BY 1, 2)
SELECT *, abs(connections - previous) / nullif(previous, 0) AS change, if(change > 0.5, 'warn', 'pass') AS status
FROM weekly"""
