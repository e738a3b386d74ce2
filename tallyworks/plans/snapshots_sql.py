"""DuckDB SQL equivalents of the ``snapshots`` jobs."""

from tallyworks.plans.snapshots import SEGMENT_DIMENSIONS

_DIMENSIONS_SQL = ", ".join(SEGMENT_DIMENSIONS)
_GROUPED_DIMENSIONS_SQL = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in SEGMENT_DIMENSIONS
)

SEGMENT_CUBE = f"""
WITH segments AS (
    SELECT month, concat_ws(',', {_GROUPED_DIMENSIONS_SQL}) AS dimensions, {_DIMENSIONS_SQL}, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (pays) AS paying_users,
           count(DISTINCT user_id) FILTER (is_high_value) AS high_value_users
    FROM (SELECT *, monthly_plan IS NOT NULL AS pays FROM user_month WHERE month IS NOT NULL)
    GROUP BY month, CUBE ({_DIMENSIONS_SQL}))
SELECT *, users * 100 / max(users) OVER (PARTITION BY month) AS share_pct FROM segments WHERE users >= 20"""

SEGMENT_ROLLUP = """
WITH sized AS (
    SELECT *, monthly_plan IS NOT NULL AS pays, [
        count(DISTINCT user_id) OVER (PARTITION BY month),
        count(DISTINCT user_id) OVER (PARTITION BY month, country),
        count(DISTINCT user_id) OVER (PARTITION BY month, country, industry),
        count(DISTINCT user_id) OVER (PARTITION BY month, country, industry, monthly_plan)] AS sizes
    FROM user_month WHERE month IS NOT NULL AND user_id IS NOT NULL),
placed AS (
    SELECT *, sizes[greatest(level, 1)] AS parent_size, level > 0 AND sizes[level + 1] < 20 AS is_other,
           level - is_other::INT AS named
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM sized) WHERE level <= 1 OR parent_size >= 20)
SELECT month, level, is_other, if(named >= 1, country, NULL) AS country, if(named >= 2, industry, NULL) AS industry,
       if(named >= 3, monthly_plan, NULL) AS monthly_plan, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (pays) AS paying_users,
       count(DISTINCT user_id) FILTER (is_high_value) AS high_value_users, users * 100 / max(parent_size) AS share_pct
FROM placed GROUP BY 1, 2, 3, 4, 5, 6"""

_COMPARED_COLUMNS = (
    *(
        "country",
        "ecomm_level",
        "feature_eligible",
        "industry",
        "is_high_value",
        "language",
        "monthly_plan",
    ),
    *("subscription_amount", "subscription_status", "treated"),
)
_DISTINCT_VALUES_SQL = ", ".join(
    f"list_sort(list(DISTINCT [{name}])) AS {name}" for name in _COMPARED_COLUMNS
)
_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(was.{name} IS DISTINCT FROM now.{name}, '{name}', NULL)"
    for name in _COMPARED_COLUMNS
)

SNAPSHOT_CHANGES = f"""
WITH snapshots AS (SELECT * REPLACE (date_trunc('month', month)::DATE AS month) FROM user_month),
earlier AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM snapshots
    WHERE snapshots.month < (SELECT max(month) FROM snapshots)),
later AS (SELECT * FROM snapshots WHERE month > (SELECT min(month) FROM snapshots)),
unpaired AS (
    SELECT month, user_id, count(*) FILTER (is_new) AS rows_added, count(*) FILTER (NOT is_new) AS rows_removed
    FROM (SELECT *, true AS is_new FROM (FROM later EXCEPT ALL FROM earlier)
          UNION ALL SELECT *, false FROM (FROM earlier EXCEPT ALL FROM later))
    GROUP BY 1, 2),
was AS (SELECT month, user_id, {_DISTINCT_VALUES_SQL} FROM earlier GROUP BY 1, 2),
now AS (SELECT month, user_id, {_DISTINCT_VALUES_SQL} FROM later GROUP BY 1, 2)
SELECT u.month, u.user_id,
       CASE WHEN was.month IS NULL THEN 'added' WHEN now.month IS NULL THEN 'removed' ELSE 'changed' END AS change,
       rows_added, rows_removed, if(change = 'changed', concat_ws(',', {_CHANGED_COLUMNS_SQL}), NULL) AS changed_columns
FROM unpaired u
LEFT JOIN was ON was.month = u.month AND was.user_id IS NOT DISTINCT FROM u.user_id
LEFT JOIN now ON now.month = u.month AND now.user_id IS NOT DISTINCT FROM u.user_id"""
