"""DuckDB reference queries for the ``audience`` plans."""

from tallyworks.plans.inputs_sql import (
    CHANNEL_MEMBERS_CTES,
    TRAIT_SOURCES,
    SNAPSHOT_CTE,
    TRACKED_CONNECTIONS_CTE,
    count_if,
    exact_ratio,
    flag_columns,
    percent,
    percent_with_flag,
)

_SHARE_OF_CHANNEL = percent(
    "count(DISTINCT user_id)",
    "sum(count(DISTINCT user_id)) OVER (PARTITION BY channel)",
)
_PRODUCT_FLAGS = flag_columns("automation", "sms", "txn", "chat")

PLAN_DISTRIBUTION = f"""
WITH {CHANNEL_MEMBERS_CTES}
SELECT channel, primary_plan_type, count(DISTINCT user_id) AS users, {_SHARE_OF_CHANNEL} AS pct
FROM members JOIN users USING (user_id) GROUP BY 1, 2"""

INDUSTRY_BREAKDOWN = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE}
SELECT channel, industry, count(DISTINCT user_id) AS users, {_SHARE_OF_CHANNEL} AS pct_of_channel
FROM members LEFT JOIN snapshot USING (user_id) GROUP BY 1, 2"""

GEOGRAPHY_BREAKDOWN = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE}
SELECT channel, country, count(DISTINCT user_id) AS users, {_SHARE_OF_CHANNEL} AS pct_of_channel
FROM members JOIN snapshot USING (user_id) WHERE country IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2 LIMIT 40"""

LANGUAGE_BREAKDOWN = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE}
SELECT channel, language, count(DISTINCT user_id) AS users, {_SHARE_OF_CHANNEL} AS pct_of_channel
FROM members JOIN snapshot USING (user_id) WHERE language IS NOT NULL GROUP BY 1, 2"""

ENGAGEMENT_BY_TIER = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE},
tiers AS (SELECT DISTINCT channel, user_id, monthly_plan FROM members LEFT JOIN snapshot USING (user_id))
SELECT channel, monthly_plan, count(*) AS total_users, {count_if("wau")} AS wau_users, {percent_with_flag("wau")} AS wau_pct
FROM (SELECT *, {flag_columns("wau")} FROM tiers) GROUP BY 1, 2"""

ELIGIBLE_ENGAGEMENT = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE}
SELECT channel, count(*) AS total_users, {count_if("m.eligible")} AS eligible,
       {count_if("m.eligible AND wau")} AS eligible_and_active, {percent_with_flag("wau", "m.eligible")} AS engagement_rate
FROM (SELECT *, {flag_columns("wau", "eligible")} FROM members) m GROUP BY 1"""

METRICS_BY_PLAN = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE},
tiers AS (
    SELECT DISTINCT channel, user_id, coalesce(monthly_plan, 'free') AS plan
    FROM members LEFT JOIN snapshot USING (user_id))
SELECT channel, plan, count(*) AS users, {percent_with_flag("wau")} AS wau_pct, {percent_with_flag("segment")} AS segment_pct,
       {percent_with_flag("automation")} AS automation_pct, {percent_with_flag("sms")} AS sms_pct, {percent_with_flag("email")} AS email_pct
FROM (SELECT *, {flag_columns("wau", "segment", "automation", "sms", "email")} FROM tiers) GROUP BY 1, 2"""

PRODUCT_ATTACHMENT = f"""
WITH {CHANNEL_MEMBERS_CTES}
SELECT channel, count(*) AS total, {percent_with_flag("automation")} AS automation_pct, {percent_with_flag("sms")} AS sms_pct,
       {percent_with_flag("txn")} AS txn_pct, {percent_with_flag("chat")} AS chat_pct
FROM (SELECT *, {_PRODUCT_FLAGS} FROM members) GROUP BY 1"""

ATTACHMENT_INDEX = f"""
WITH {CHANNEL_MEMBERS_CTES},
in_channel AS (
    SELECT channel, product, {percent_with_flag("used")} AS channel_pct
    FROM (SELECT channel, {_PRODUCT_FLAGS} FROM members) UNPIVOT (used FOR product IN (automation, sms, txn, chat))
    GROUP BY 1, 2),
overall AS (
    SELECT product, {percent_with_flag("used")} AS platform_pct
    FROM (SELECT {_PRODUCT_FLAGS} FROM users) UNPIVOT (used FOR product IN (automation, sms, txn, chat))
    GROUP BY 1)
SELECT channel, product, channel_pct, platform_pct, {exact_ratio("channel_pct", "platform_pct")} AS multiplier
FROM in_channel LEFT JOIN overall USING (product)"""

VALUE_SEGMENTS = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE}
SELECT channel, count(*) AS total, {count_if("sells_online")} AS ecomm_users, {percent_with_flag("sells_online")} AS ecomm_pct,
       {count_if("high_value")} AS high_value_users, {percent_with_flag("high_value")} AS high_value_pct
FROM (SELECT *, {flag_columns("sells_online", "high_value")} FROM members) GROUP BY 1"""

USER_FLAGS = f"""
WITH {TRACKED_CONNECTIONS_CTE}
SELECT user_id,
       coalesce((SELECT string_agg(DISTINCT channel, ',' ORDER BY channel) FROM tracked WHERE user_id = u.user_id), '')
           AS channels,
       (SELECT min(send_date) FROM {TRAIT_SOURCES["email"]} AND user_id = u.user_id) AS first_email,
       (SELECT min(action_date) FROM {TRAIT_SOURCES["segment"]} AND user_id = u.user_id) AS first_segment,
       {flag_columns("wau", "segment", "email")}, {_PRODUCT_FLAGS}, {flag_columns("converted", "churned", "disconnected")}
FROM users u"""
