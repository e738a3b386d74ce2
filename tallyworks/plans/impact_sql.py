"""DuckDB SQL equivalents of the ``impact`` plans."""

from tallyworks.plans.experiments_sql import approximate_normal_tail
from tallyworks.plans.inputs_sql import (
    CHANNEL_MEMBERS_CTES,
    TRAIT_SOURCES,
    MEMBERS_CTES,
    SNAPSHOT_CTE,
    TRACKED_CONNECTIONS_CTE,
    count_if,
    exact_ratio,
    flag_columns,
    rate,
    percent_with_flag,
)

TREATMENT_LIFT = f"""
WITH {MEMBERS_CTES}, {SNAPSHOT_CTE},
measured AS (
    SELECT user_id, {flag_columns("treated", "segment", "tried_email")},
           (SELECT sum(all_action_count) FROM {TRAIT_SOURCES["segment"]} AND user_id = m.user_id) AS actions,
           (SELECT sum(sends.delivered) FROM {TRAIT_SOURCES["tried_email"]} AND user_id = m.user_id) AS emails
    FROM members m)
SELECT cohort, count(user_id) AS users, {percent_with_flag("segment", "user_id IS NOT NULL")} AS segment_pct,
       {percent_with_flag("tried_email", "user_id IS NOT NULL")} AS email_pct,
       round(avg(actions * 10)) / 10 AS avg_seg_actions, round(avg(emails)) AS avg_emails
FROM (VALUES ('treated', true), ('untreated', false)) c(cohort, treated) LEFT JOIN measured USING (treated)
GROUP BY 1"""

RETENTION_BY_BEHAVIOR = f"""
WITH {MEMBERS_CTES}, {SNAPSHOT_CTE}
SELECT if(segmented_lately, 'segmenter', 'other') AS behavior, count(*) AS users,
       {percent_with_flag("churned")} AS churn_pct, {percent_with_flag("disconnected")} AS disconnect_pct
FROM (SELECT {flag_columns("paying", "segmented_lately", "churned", "disconnected")} FROM members) WHERE paying GROUP BY 1"""

PAID_CHURN = f"""
WITH {MEMBERS_CTES}, {SNAPSHOT_CTE}
SELECT count(*) AS total, {count_if("m.churned")} AS churned, {percent_with_flag("m.churned")} AS churn_pct
FROM (SELECT {flag_columns("paying", "churned")} FROM members) m WHERE paying"""

UPGRADE_RATE = f"""
WITH {SNAPSHOT_CTE}, candidates AS (SELECT DISTINCT user_id FROM {TRAIT_SOURCES["could_upgrade"]} AND user_id IS NOT NULL)
SELECT if(segmented_earlier, 'segmenter', 'other') AS cohort, count(*) AS total,
       {count_if("premium")} AS upgraded, {percent_with_flag("premium", decimals=3)} AS upgrade_rate
FROM (SELECT {flag_columns("segmented_earlier", "premium")} FROM candidates) GROUP BY 1"""

FREE_TO_PAID = f"""
WITH {TRACKED_CONNECTIONS_CTE}, {SNAPSHOT_CTE}
SELECT if(member, 'connected', if(treated, 'treated', 'other')) AS cohort, count(*) AS free_users,
       {count_if("f.converted")} AS converted, {percent_with_flag("f.converted", decimals=2)} AS conversion_rate
FROM (SELECT {flag_columns("member", "treated", "converted")} FROM {TRAIT_SOURCES["free"]}) f GROUP BY 1"""

LIFT_BY_SEGMENT = f"""
WITH {SNAPSHOT_CTE},
placed AS (
    SELECT industry, country, user_id, {count_if("treated")} > 0 AS t
    FROM snapshot WHERE user_id IS NOT NULL GROUP BY ALL),
rates AS (
    SELECT industry, country, {count_if("t")} AS treated_users, {count_if("NOT t")} AS untreated_users,
           {rate(count_if("t AND segment"), count_if("t"))} AS treated_rate,
           {rate(count_if("NOT t AND segment"), count_if("NOT t"))} AS untreated_rate,
           {rate(count_if("t AND churned"), count_if("t"))} AS treated_churn,
           {rate(count_if("NOT t AND churned"), count_if("NOT t"))} AS untreated_churn
    FROM (SELECT *, {flag_columns("segment", "churned")} FROM placed) GROUP BY 1, 2)
SELECT industry, country, treated_users, untreated_users, treated_rate, untreated_rate,
       {exact_ratio("treated_rate", "untreated_rate")} AS lift, round(treated_rate - untreated_rate, 1) AS delta,
       treated_churn, untreated_churn,
       {exact_ratio("(untreated_churn - treated_churn) * 100", "untreated_churn")} AS churn_reduction,
       if(lift > 0, 'pass', 'warn') AS lift_check
FROM rates"""

TREATMENT_SIGNIFICANCE = f"""
WITH {CHANNEL_MEMBERS_CTES}, {SNAPSHOT_CTE},
counts AS (
    SELECT channel, feature, {count_if("NOT treated")} AS n_untreated,
           {count_if("NOT treated AND used")} AS with_untreated, {count_if("treated")} AS n_treated,
           {count_if("treated AND used")} AS with_treated, avg(used::INT) AS pooled
    FROM (SELECT channel, {flag_columns("treated", "segment", "email", "automation", "sms")} FROM members)
         UNPIVOT (used FOR feature IN (segment, email, automation, sms))
    GROUP BY 1, 2),
tests AS (
    SELECT *, CASE WHEN n_untreated > 0 AND n_treated > 0 AND pooled NOT IN (0, 1)
                   THEN (with_untreated / n_untreated - with_treated / n_treated)
                        / sqrt(pooled * (1 - pooled) * (1 / n_untreated + 1 / n_treated)) END AS statistic
    FROM counts)
SELECT * EXCLUDE (pooled, statistic, p), round(statistic, 4) AS z, round(p, 6) AS p_value, p < 0.05 AS significant
FROM (SELECT *, 2 * {approximate_normal_tail("abs(statistic)")} AS p FROM tests)"""

STUDY_POPULATION_CTES = f"""{TRACKED_CONNECTIONS_CTE}, {SNAPSHOT_CTE},
studied AS (
    SELECT user_id, {flag_columns("member", "disconnected", "free", "converted", "treated", "paying", "premium")},
           {flag_columns("could_upgrade", "segment", "segmented_lately", "segmented_earlier", "tried_email")},
           (SELECT count(*) FROM tracked
            WHERE user_id = u.user_id AND created_at::DATE BETWEEN DATE '2026-04-22' AND DATE '2026-04-28') AS adds
    FROM (SELECT user_id FROM tracked UNION SELECT user_id FROM {TRAIT_SOURCES["free"]}
          UNION SELECT user_id FROM {TRAIT_SOURCES["could_upgrade"]}) u
    WHERE user_id IS NOT NULL)"""

_DISCONNECT_RATE_SEGMENTED = f"coalesce({percent_with_flag('disconnected', 'member AND paying AND segmented_lately')}, 0)"
_DISCONNECT_RATE_UNSEGMENTED = percent_with_flag(
    "disconnected", "member AND paying AND NOT segmented_lately"
)
_UPGRADE_RATE_SEGMENTED = percent_with_flag(
    "premium", "could_upgrade AND segmented_earlier", 3
)
_UPGRADE_RATE_UNSEGMENTED = percent_with_flag(
    "premium", "could_upgrade AND NOT segmented_earlier", 3
)
_TREATED = "member AND treated"
_UNTREATED = "member AND NOT treated"
HEADLINE_METRICS = f"""
    {exact_ratio(percent_with_flag("segment", _TREATED), percent_with_flag("segment", _UNTREATED))} AS segment_lift,
    {exact_ratio(percent_with_flag("tried_email", _TREATED), percent_with_flag("tried_email", _UNTREATED))} AS email_lift,
    {exact_ratio(f"({_DISCONNECT_RATE_UNSEGMENTED} - {_DISCONNECT_RATE_SEGMENTED}) * 100", _DISCONNECT_RATE_UNSEGMENTED)} AS disconnect_reduction,
    {exact_ratio(_UPGRADE_RATE_SEGMENTED, _UPGRADE_RATE_UNSEGMENTED)} AS upgrade_multiplier,
    coalesce({percent_with_flag("converted", "free AND member", 2)}, 0) AS member_conversion"""

IMPACT_SUMMARY = f"""
WITH {STUDY_POPULATION_CTES}
SELECT country, {count_if("member")} AS members, sum(adds) / 7 AS connections_per_day, {HEADLINE_METRICS},
       coalesce({percent_with_flag("converted", "free AND treated AND NOT member", 2)}, 0) AS treated_conversion
FROM studied LEFT JOIN (SELECT DISTINCT user_id, country FROM snapshot) USING (user_id) GROUP BY 1"""

# Triggered rules and their metric values. The text of each finding is omitted.
TRIGGERED_RULES = f"""
WITH {STUDY_POPULATION_CTES},
figures AS (
    SELECT industry, sum(adds) / 7 AS connections_per_day, {HEADLINE_METRICS}, {count_if("member")} AS members,
           {count_if("member AND free")} AS free_members, least({count_if(_TREATED)}, {count_if(_UNTREATED)}) AS arm,
           least({count_if("could_upgrade AND segmented_earlier")},
                 {count_if("could_upgrade AND NOT segmented_earlier")}) AS upgraders,
           least({count_if("member AND paying AND segmented_lately")},
                 {count_if("member AND paying AND NOT segmented_lately")}) AS payers
    FROM studied LEFT JOIN (SELECT DISTINCT user_id, industry FROM snapshot) USING (user_id) GROUP BY 1),
rules(industry, place, metric, value, basis, priority, below, threshold) AS (
    SELECT industry, 1, 'member_conversion', member_conversion, free_members, 'critical', true, 5 FROM figures
    UNION ALL SELECT industry, 2, 'segment_lift', segment_lift, arm, 'high', false, 2 FROM figures
    UNION ALL SELECT industry, 3, 'connections_per_day', connections_per_day, members, 'high', true,
                     members / sum(members) OVER () * 2 * 30 FROM figures
    UNION ALL SELECT industry, 4, 'upgrade_multiplier', upgrade_multiplier, upgraders, 'medium', false, 2 FROM figures
    UNION ALL SELECT industry, 5, 'disconnect_reduction', disconnect_reduction, payers, 'medium', false, 20
              FROM figures)
SELECT industry, row_number() OVER (PARTITION BY industry ORDER BY place) AS rank, priority, metric, value, basis
FROM rules WHERE basis > 0 AND below = (value < threshold)"""
