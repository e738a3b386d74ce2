"""DuckDB SQL equivalents of the ``lifecycle`` plans."""

from tallyworks.plans.inputs_sql import (
    TRAIT_SOURCES,
    MEMBERS_CTES,
    TRACKED_CONNECTIONS_CTE,
    count_if,
    exact_ratio,
    flag_columns,
    percent,
    rate,
    percent_with_flag,
)

_FUNNEL_STEPS_CTES = f"""{TRACKED_CONNECTIONS_CTE},
steps AS (
    SELECT DISTINCT channel, user_id, created_at::DATE AS day, {flag_columns("ever_wau", "automation")},
           (SELECT min(send_date) FROM {TRAIT_SOURCES["email"]} AND user_id = t.user_id) AS first_email,
           (SELECT min(action_date) FROM {TRAIT_SOURCES["segment"]} AND user_id = t.user_id) AS first_segment
    FROM tracked t WHERE user_id IS NOT NULL)"""
_CONNECTED_USER_COUNT = "count(DISTINCT user_id)"
_ACTIVE, _EMAILED, _SEGMENTED, _AUTOMATED = (
    f"{_CONNECTED_USER_COUNT} FILTER ({stage})"
    for stage in (
        "ever_wau",
        "first_email <= day + 30",
        "first_segment <= day + 30",
        "automation",
    )
)

ACTIVATION_FUNNEL = f"""
WITH {_FUNNEL_STEPS_CTES}
SELECT channel, {_CONNECTED_USER_COUNT} AS connected,
       {_ACTIVE} AS became_wau, {percent(_ACTIVE, _CONNECTED_USER_COUNT)} AS wau_rate,
       {_EMAILED} AS sent_email_30d, {percent(_EMAILED, _CONNECTED_USER_COUNT)} AS email_30d_rate,
       {_SEGMENTED} AS segment_30d, {percent(_SEGMENTED, _CONNECTED_USER_COUNT)} AS segment_30d_rate,
       {_AUTOMATED} AS has_automation, {percent(_AUTOMATED, _CONNECTED_USER_COUNT)} AS automation_rate
FROM steps GROUP BY 1"""

FUNNEL_DROPOFF = f"""
WITH {_FUNNEL_STEPS_CTES},
rates AS (
    SELECT channel, signup_source, {_CONNECTED_USER_COUNT} AS connected, {percent(_ACTIVE, _CONNECTED_USER_COUNT)} AS wau_rate,
           {percent(_EMAILED, _CONNECTED_USER_COUNT)} AS email_rate, {percent(_SEGMENTED, _CONNECTED_USER_COUNT)} AS segment_rate
    FROM steps LEFT JOIN users USING (user_id) GROUP BY 1, 2),
losses AS (
    SELECT *, round((100 - wau_rate) * 10) AS a, round((wau_rate - email_rate) * 10) AS b,
           round((email_rate - segment_rate) * 10) AS c
    FROM rates)
SELECT * EXCLUDE (a, b, c),
       CASE WHEN greatest(a, b, c) <= 0 THEN 'none' WHEN a >= b AND a >= c THEN 'connection_to_wau'
            WHEN b >= c THEN 'wau_to_email' ELSE 'email_to_segment' END AS biggest_dropoff
FROM losses"""

TIME_TO_VALUE = f"""
WITH {_FUNNEL_STEPS_CTES},
waits AS (
    SELECT channel, if(first_email >= day, first_email - day, NULL)::INT AS email,
           if(first_segment >= day, first_segment - day, NULL)::INT AS segment
    FROM steps)
SELECT channel, count(email) AS n_email, quantile_disc(email, 0.5) AS median_days_to_email,
       count(segment) AS n_segment, quantile_disc(segment, 0.5) AS median_days_to_segment
FROM waits GROUP BY 1 HAVING n_email + n_segment > 0"""

_FEATURE_ROWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {count_if(name)} AS users_with_feature,
               {count_if(f"{name} AND converted")} AS converted_with_feature,
               {percent_with_flag("converted", name)} AS conversion_rate_with,
               {percent_with_flag("converted", f"NOT {name}")} AS conversion_rate_without, {position} AS place
        FROM flagged WHERE free"""
    for position, name in enumerate(("segment", "email", "automation", "sms"))
)

FEATURE_CONVERSION = f"""
WITH {MEMBERS_CTES},
flagged AS (SELECT {flag_columns("free", "converted", "segment", "email", "automation", "sms")} FROM members),
lifts AS (
    SELECT *, if(coalesce(conversion_rate_without, 0) = 0, 'inf'::DOUBLE,
                 {exact_ratio("conversion_rate_with", "conversion_rate_without")}) AS lift
    FROM ({_FEATURE_ROWS}))
SELECT * EXCLUDE (place), row_number() OVER (ORDER BY lift DESC, place)::INT AS rank FROM lifts"""

PRODUCT_STACKING = f"""
WITH {MEMBERS_CTES},
stacks AS (
    SELECT segment::INT + email::INT + automation::INT + sms::INT AS product_count, count(*) AS users,
           {count_if("wau")} AS wau_users, {percent_with_flag("wau")} AS wau_pct
    FROM (SELECT {flag_columns("wau", "segment", "email", "automation", "sms")} FROM members) GROUP BY 1)
SELECT *, round(wau_pct - first(wau_pct) OVER (ORDER BY product_count), 1) AS incremental_wau FROM stacks"""

_RETAINED_USER_COUNTS = {
    offset: f"count(DISTINCT user_id) FILTER (week = cohort_week + {7 * offset})"
    for offset in (0, 1, 2, 4, 8, 12)
}

WEEKLY_RETENTION = f"""
WITH {TRACKED_CONNECTIONS_CTE},
cohorts AS (
    SELECT DISTINCT channel, user_id, created_at::DATE - dayofweek(created_at)::INT AS cohort_week
    FROM tracked WHERE user_id IS NOT NULL)
SELECT channel, cohort_week, {_CONNECTED_USER_COUNT} AS cohort_size,
       {", ".join(f"{count_expr} AS week_{offset}" for offset, count_expr in _RETAINED_USER_COUNTS.items())},
       {", ".join(f"{rate(count_expr, _CONNECTED_USER_COUNT)} AS week_{offset}_pct" for offset, count_expr in _RETAINED_USER_COUNTS.items())}
FROM cohorts LEFT JOIN (SELECT user_id, week FROM user_week WHERE wau) USING (user_id) GROUP BY 1, 2"""

CHURN_TIMING = f"""
WITH {TRACKED_CONNECTIONS_CTE},
cases AS (
    SELECT DISTINCT channel, user_id, created_at::DATE AS opened, deleted_at::DATE AS closed
    FROM tracked WHERE is_deleted),
bands AS (
    SELECT channel, count(*) AS total_churned, {count_if("closed - opened < 8")} AS churned_week1,
           {count_if("closed - opened BETWEEN 8 AND 30")} AS churned_month1,
           {count_if("closed - opened BETWEEN 31 AND 60")} AS churned_month2,
           {count_if("closed - opened >= 61")} AS churned_after_60d,
           round(avg((closed - opened) * 10)) / 10 AS avg_days_to_churn
    FROM cases GROUP BY 1)
SELECT * EXCLUDE (avg_days_to_churn),
       {rate("churned_week1", "total_churned")} AS week1_pct, {rate("churned_month1", "total_churned")} AS month1_pct,
       {rate("churned_month2", "total_churned")} AS month2_pct,
       {rate("churned_after_60d", "total_churned")} AS after_60d_pct, avg_days_to_churn
FROM bands"""
