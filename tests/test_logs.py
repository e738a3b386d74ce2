"""Tests for the SQL query audit and the training run comparison."""

from tallyworks.operators import sql_audit
from tallyworks.plans import logs
from tests.support import make_df, read_published_json, collect_tuples

# Synthetic SQL for each rule: violations, and near misses that must not trigger it.
EXPECTED_FINDINGS = {
    "SELECT 1\r\nselect\t*\rselect * , select *\nselect\n*": [
        ("select_star", 2, 1),
        ("select_star", 3, 1),
    ],
    "preselect * éselect * \U00020000select *": [],
    "from a , b where x": [("implicit_cross_join", 1, 1)],
    "from a x, b y where x; from a,\nb limit 1": [],
    "from a; from b where x; -- from c\n;": [("missing_filter", None, 2)],
    "from rate_limit somewhere": [("missing_filter", None, 1)],
    ")))(((( ": [("deep_nesting", None, 1)],
    "((()))((())())": [],
    "or or OR oR(or)": [("many_ors", None, 1)],
    "or or or or for order": [],
    "where x\n and Date\n(y)": [("function_on_column", None, 1)],
    "upper(x) where update(y)": [],
    "order\nby x": [("sort_without_limit", None, 1)],
    "limit 1; order by x; border by": [],
}


def query_log(spark, sql_texts):
    return make_df(
        spark, "query_id bigint, sql_text string", [*enumerate(sql_texts)] * 2
    )


def test_rules_flag_violations_and_ignore_near_misses(spark):
    actual = collect_tuples(
        sql_audit.list_findings(query_log(spark, EXPECTED_FINDINGS)),
        "query_id",
        "rule",
        "line",
        "hits",
    )
    assert actual == [
        (query_id, *finding)
        for query_id, findings in enumerate(EXPECTED_FINDINGS.values())
        for finding in findings
    ]


def test_audit_scans_long_query_without_truncation(spark):
    num_lines = 100_000
    sql_text = "where (x) = 1\n" * num_lines + "select *"
    assert collect_tuples(
        sql_audit.list_findings(query_log(spark, [sql_text])), "rule", "line"
    ) == [("select_star", num_lines + 1)]


def test_audit_supports_custom_rules(spark):
    rules = [
        sql_audit.AuditRule(
            "drop",
            "critical",
            "text ILIKE '%drop table%'",
            "Archive it instead",
            per_line=True,
        )
    ]
    audit_df = sql_audit.audit_queries(
        query_log(spark, ["DROP TABLE a;\ndrop table b", "select *", None]), rules
    )
    assert collect_tuples(audit_df, "query_id", "total_issues", "failed") == [
        (0, 2, True),
        (1, 0, False),
        (2, 0, False),
    ]


def test_published_audit_sorts_findings_by_severity(spark, awkward_dir, tmp_path):
    audit_df = logs.query_log_audit(spark, awkward_dir, str(tmp_path))
    queries, [summary] = (
        read_published_json(spark, tmp_path, dataset)
        for dataset in ("queries", "summary")
    )
    for query in queries:
        severities = [finding["severity"] for finding in query["findings"]]
        assert severities == sorted(
            severities, key=["critical", "warning", "info"].index
        )
    assert summary["queries"] == len(queries) == audit_df.count()
    assert summary["any_failed"] and summary["failed_queries"] == sum(
        query["failed"] for query in queries
    )


def test_run_comparison_publishes_all_rows(spark, awkward_dir, tmp_path):
    comparison_df = logs.run_comparison(spark, awkward_dir, str(tmp_path))
    assert (
        len(read_published_json(spark, tmp_path, "comparison"))
        == comparison_df.count()
        > 0
    )
