"""Detect performance anti-patterns in a SQL query log.

Rules match text patterns instead of parsing SQL, so they work on invalid SQL but also match inside comments
and literals. Each query is checked map-side in time linear in its length. Only the findings are shuffled
to deduplicate log entries, never the SQL text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyworks.frames import aggregate
from tallyworks.functions.quoting import sql_literal

# Maps each severity to its count column, ordered from most to least severe.
SEVERITIES = {"critical": "critical", "warning": "warnings", "info": "infos"}

_WORD_CHAR = r"[\p{L}\p{N}_]"
_WHITESPACE = r"\p{IsWhite_Space}"
_MAX_NESTING_DEPTH = 3


@dataclass(frozen=True)
class AuditRule:
    """A rule that detects a SQL anti-pattern.

    ``hits`` is a SQL count or predicate over ``text``: a single line if ``per_line``, otherwise the full query.
    """

    name: str
    severity: str
    hits: str
    advice: str
    per_line: bool = False


def _whole_word_pattern(alternatives: str) -> str:
    # The lookbehind spans two UTF-16 code units to match letters outside the Basic Multilingual Plane.
    return f"(?=(?:{alternatives}))(?<!{_WORD_CHAR}{{1,2}})(?:{alternatives})(?!{_WORD_CHAR})"


def _regex_match_sql(pattern: str, column: str = "text") -> str:
    return f"{column} RLIKE r'(?isu){pattern}'"


# The depth saturates once it exceeds the limit, so a single integer accumulator is enough.
_EXCEEDS_MAX_DEPTH_SQL = f"""
    aggregate(split(regexp_replace(text, '[^()]++', ''), ''), 0, (depth, mark) ->
        CASE WHEN depth > {_MAX_NESTING_DEPTH} THEN depth WHEN mark = '(' THEN depth + 1 ELSE greatest(depth - 1, 0) END
    ) > {_MAX_NESTING_DEPTH}"""
_UNFILTERED_SCAN_SQL = f"{_regex_match_sql(_whole_word_pattern('FROM'), 'piece')} AND NOT {_regex_match_sql(_whole_word_pattern('WHERE|LIMIT'), 'piece')}"

STANDARD_RULES = (
    AuditRule(
        "implicit_cross_join",
        "critical",
        _regex_match_sql(
            f"{_whole_word_pattern('FROM')}{_WHITESPACE}++{_WORD_CHAR}++{_WHITESPACE}*+,{_WHITESPACE}*+{_WORD_CHAR}"
        ),
        "Tables listed with commas can pair every row with every other; join them on a condition",
        per_line=True,
    ),
    AuditRule(
        "select_star",
        "warning",
        _regex_match_sql(f"{_whole_word_pattern('SELECT')}{_WHITESPACE}++[*]"),
        "Name the columns, so that the others need not be read",
        per_line=True,
    ),
    AuditRule(
        "missing_filter",
        "warning",
        f"size(filter(split(text, ';'), piece -> {_UNFILTERED_SCAN_SQL}))",
        "A statement reads a whole table; narrow it down",
    ),
    AuditRule(
        "deep_nesting",
        "warning",
        _EXCEEDS_MAX_DEPTH_SQL,
        "Give the inner queries names of their own in a WITH clause",
    ),
    AuditRule(
        "function_on_column",
        "warning",
        _regex_match_sql(
            rf"\A(?>.*?{_whole_word_pattern('WHERE')}).*?{_whole_word_pattern('UPPER|LOWER|TRIM|CAST|DATE')}{_WHITESPACE}*+[(]"
        ),
        "A filter on a transformed column cannot skip data; transform the other side instead",
    ),
    AuditRule(
        "many_ors",
        "info",
        f"regexp_count(text, r'(?iu){_whole_word_pattern('OR')}') >= 5",
        "A long chain of alternatives is often clearer and faster as an IN list",
    ),
    AuditRule(
        "sort_without_limit",
        "info",
        _regex_match_sql(
            f"{_whole_word_pattern('ORDER')}{_WHITESPACE}++{_whole_word_pattern('BY')}"
        )
        + f" AND NOT {_regex_match_sql(_whole_word_pattern('LIMIT'))}",
        "Everything gets sorted; add a limit if only the first rows matter",
    ),
)


def audit_queries(
    log_df: DataFrame, rules: Sequence[AuditRule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per ``query_id`` with issue counts by severity, a ``failed`` flag and ``findings``.

    Findings are ordered most severe first. Any critical finding fails the query. Null SQL text has no findings.
    """
    count_exprs = [
        f"aggregate(findings, 0, (total, found) -> total + if(found.severity = '{severity}', found.hits, 0)) AS {name}"
        for severity, name in SEVERITIES.items()
    ]
    return (
        _findings_per_query(log_df, rules)
        .selectExpr("*", *count_exprs)
        .selectExpr(
            "query_id",
            f"{' + '.join(SEVERITIES.values())} AS total_issues",
            *SEVERITIES.values(),
            "critical > 0 AS failed",
            "findings",
        )
    )


def list_findings(
    log_df: DataFrame, rules: Sequence[AuditRule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per query, rule and matching line. ``line`` is null for query-level rules."""
    # With plain ``inline``, Spark would infer a filter on empty arrays and evaluate every rule twice.
    return (
        _findings_per_query(log_df, rules)
        .selectExpr("query_id", "inline_outer(findings)")
        .filter("rule IS NOT NULL")
    )


def summarize_audit(
    audit_df: DataFrame, rules: Sequence[AuditRule] = STANDARD_RULES
) -> DataFrame:
    """Return a single row with query and issue counts, an ``any_failed`` flag and the ``advice`` for each rule."""
    advice_entries = ", ".join(
        f"{sql_literal(rule.name)}, {sql_literal(rule.advice)}" for rule in rules
    )
    return aggregate(
        audit_df,
        [],
        queries="count(*)",
        failed_queries="count_if(failed)",
        any_failed="count_if(failed) > 0",
        **{name: f"coalesce(sum({name}), 0)" for name in SEVERITIES.values()},
        advice=f"map({advice_entries})",
    )


def _findings_per_query(log_df: DataFrame, rules: Sequence[AuditRule]) -> DataFrame:
    sorted_rules = sorted(rules, key=lambda rule: list(SEVERITIES).index(rule.severity))
    candidates_sql = ", ".join(_candidate_findings_sql(rule) for rule in sorted_rules)
    return (
        log_df.selectExpr("query_id", "coalesce(sql_text, '') AS text")
        .selectExpr("*", r"split(text, r'\r\n|[\r\n]') AS lines")
        .selectExpr(
            "query_id",
            f"filter(concat({candidates_sql}), found -> found.hits > 0) AS findings",
        )
        .distinct()
    )


def _candidate_findings_sql(rule: AuditRule) -> str:
    """Build a SQL array of the rule's candidate findings: one per line, or one for the full query."""
    line_expr = "index + 1" if rule.per_line else "int(NULL)"
    finding_expr = (
        f"struct({sql_literal(rule.name)} AS rule, {line_expr} AS line, "
        f"{sql_literal(rule.severity)} AS severity, int({rule.hits}) AS hits)"
    )
    return (
        f"transform(lines, (text, index) -> {finding_expr})"
        if rule.per_line
        else f"array({finding_expr})"
    )
