"""DuckDB SQL equivalents of the ``logs`` plans."""

from tallyworks.plans.inputs_sql import WHITESPACE_PATTERN

BEST_RUN_PER_METRIC = """
SELECT name, metric, count(*) AS runs, first(run_id ORDER BY value DESC, run_id) AS run_id, max(value) AS best_value
FROM (SELECT name, run_id, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value
      FROM experiment_runs)
WHERE NOT isnan(value) GROUP BY 1, 2"""

RUN_COMPARISON = """
WITH sweep_keys AS (
    SELECT name, 'parameter' AS kind, unnest(map_keys(parameters)) AS key_name FROM experiment_runs
    UNION SELECT name, 'metric', unnest(map_keys(metrics)) FROM experiment_runs),
grid AS (
    SELECT run_id, name, kind, key_name, if(kind = 'parameter', parameters[key_name], NULL) AS parameter_value,
           if(kind = 'metric' AND NOT isnan(metrics[key_name]), metrics[key_name], NULL) AS metric_value
    FROM experiment_runs JOIN sweep_keys USING (name))
SELECT *, coalesce(metric_value = max(metric_value) OVER (PARTITION BY name, key_name), false) AS is_best FROM grid"""

_WORD_CHAR = r"[\pL\pN_]"
_NON_WORD_CHAR = r"[^\pL\pN_]"
_START = f"(?is)(^|{_NON_WORD_CHAR})"
_END = f"($|{_NON_WORD_CHAR})"
_TOKENS_SQL = f"regexp_extract_all(upper(sql_text), '{_WORD_CHAR}+')"

# Nesting depth, clamped at 0, is the running sum of the parentheses (+1/-1) minus its running minimum.
QUERY_LOG_FINDINGS = rf"""
WITH texts AS (SELECT DISTINCT query_id, sql_text FROM query_log),
lines AS (
    SELECT query_id, unnest(parts) AS sql_text, generate_subscripts(parts, 1) AS line
    FROM (SELECT query_id, regexp_split_to_array(sql_text, '\r\n|\r|\n') AS parts FROM texts)),
pieces AS (
    SELECT query_id, {_TOKENS_SQL} AS words FROM (SELECT query_id, unnest(split(sql_text, ';')) AS sql_text FROM texts)),
marks AS (
    SELECT query_id, unnest(parts) AS mark, generate_subscripts(parts, 1) AS place
    FROM (SELECT query_id, regexp_extract_all(sql_text, '[()]') AS parts FROM texts)),
depths AS (
    SELECT query_id, level - least(0, min(level) OVER (PARTITION BY query_id ORDER BY place)) AS depth
    FROM (SELECT *, sum(if(mark = '(', 1, -1)) OVER (PARTITION BY query_id ORDER BY place) AS level FROM marks)),
found(query_id, rule, line, severity, hits) AS (
    SELECT query_id, 'implicit_cross_join', line, 'critical', 1 FROM lines
    WHERE regexp_matches(sql_text, '{_START}FROM{WHITESPACE_PATTERN}+{_WORD_CHAR}+{WHITESPACE_PATTERN}*,{WHITESPACE_PATTERN}*{_WORD_CHAR}')
    UNION ALL
    SELECT query_id, 'select_star', line, 'warning', 1 FROM lines
    WHERE regexp_matches(sql_text, '{_START}SELECT{WHITESPACE_PATTERN}+\*')
    UNION ALL
    SELECT query_id, 'missing_filter', NULL, 'warning', count(*) FROM pieces
    WHERE list_contains(words, 'FROM') AND NOT list_has_any(words, ['WHERE', 'LIMIT']) GROUP BY 1
    UNION ALL
    SELECT DISTINCT query_id, 'deep_nesting', NULL, 'warning', 1 FROM depths WHERE depth > 3
    UNION ALL
    SELECT query_id, 'function_on_column', NULL, 'warning', 1 FROM texts
    WHERE regexp_matches(sql_text, '{_START}WHERE{_NON_WORD_CHAR}(.*{_NON_WORD_CHAR})?(UPPER|LOWER|TRIM|CAST|DATE){WHITESPACE_PATTERN}*\(')
    UNION ALL
    SELECT query_id, 'many_ors', NULL, 'info', 1 FROM texts WHERE len(list_filter({_TOKENS_SQL}, lambda w: w = 'OR')) >= 5
    UNION ALL
    SELECT query_id, 'sort_without_limit', NULL, 'info', 1 FROM texts
    WHERE regexp_matches(sql_text, '{_START}ORDER{WHITESPACE_PATTERN}+BY{_END}') AND NOT list_contains({_TOKENS_SQL}, 'LIMIT'))
SELECT query_id, rule, line::INT AS line, severity, hits::INT AS hits FROM found"""

QUERY_LOG_AUDIT = f"""
SELECT query_id, coalesce(sum(hits), 0)::INT AS total_issues,
       coalesce(sum(hits) FILTER (severity = 'critical'), 0)::INT AS critical,
       coalesce(sum(hits) FILTER (severity = 'warning'), 0)::INT AS warnings,
       coalesce(sum(hits) FILTER (severity = 'info'), 0)::INT AS infos, critical > 0 AS failed
FROM (SELECT DISTINCT query_id FROM query_log) LEFT JOIN ({QUERY_LOG_FINDINGS}) USING (query_id) GROUP BY 1"""
