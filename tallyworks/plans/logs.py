"""Reports on experiment and query logs: best training runs and SQL performance issues."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.frames import repartition_if_small
from tallyworks.operators import runs, sql_audit
from tallyworks.scratch import materialize
from tallyworks.sources.publishing import publish_json
from tallyworks.sources.warehouse import read_table


def best_run_per_metric(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the run with the highest value of each metric in each sweep."""
    return runs.best_run_per_metric(read_table(spark, warehouse_dir, "experiment_runs"))


def run_comparison(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the runs of each sweep, flag the best metric values and publish the result as ``comparison``."""
    comparison = materialize(
        runs.compare_runs(
            repartition_if_small(read_table(spark, warehouse_dir, "experiment_runs"))
        )
    )
    publish_json(spark, output_dir, {"comparison": comparison})
    return comparison


def query_log_findings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List every performance rule violation in the query log, with its severity and line number."""
    return sql_audit.list_findings(
        repartition_if_small(read_table(spark, warehouse_dir, "query_log"))
    )


def query_log_audit(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each logged query's issues by severity, and mark queries with a critical issue as failed.

    Publishes the ``queries`` with their findings, most severe first, and a ``summary`` that reports whether any failed.
    """
    audit = materialize(
        sql_audit.audit_queries(
            repartition_if_small(read_table(spark, warehouse_dir, "query_log"))
        )
    )
    publish_json(
        spark,
        output_dir,
        {"queries": audit, "summary": sql_audit.summarize_audit(audit)},
    )
    return audit.drop("findings")
