"""Monitoring reports: metric layer KPIs, seasonally adjusted alerts and the frequent values of an export."""

import logging
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df
from tallyworks.functions.cells import blank_to_null
from tallyworks.functions.rounding import round_half_even_sql
from tallyworks.operators.cell_types import get_data_columns, unpivot_cells
from tallyworks.operators.frequent_items import EXTRA_AGGREGATIONS, FrequentItems
from tallyworks.operators.kpis import DEFINITION_COLUMNS, track_kpis
from tallyworks.operators.mergeable import finish, merge_summaries, summarize
from tallyworks.operators.metric_layer import MetricLayer
from tallyworks.operators.seasons import seasonal_targets
from tallyworks.plans.inputs import ROW_ID, load_export
from tallyworks.scratch import store
from tallyworks.settings import DEFAULT_SETTINGS
from tallyworks.sources.filesystem import FileSystemPath
from tallyworks.sources.flat_files import read_records
from tallyworks.sources.metric_definitions import parse_metrics
from tallyworks.sources.publishing import (
    live_versions,
    publish_json,
    publishing,
    write_json,
    write_table,
)
from tallyworks.sources.warehouse import (
    read_table,
    read_table_with_extra_columns,
    list_tables,
)

logger = logging.getLogger(__name__)


def metric_layer_report(
    spark: SparkSession,
    warehouse_dir: str,
    definitions_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute KPIs and their red/yellow/green status by period and dimension, each with its own source, filters or ratio.

    Without a definitions file, the four KPIs in revenue_metrics.json are computed. A source with a user_id can also use
    the users columns and cohort_month (the sign-up month) as dimensions. The JSON report contains the rounded
    ``values`` with their variance against any target, and the ``errors`` of invalid KPIs, which do not block the others.
    """
    default_definitions = files(__package__) / "revenue_metrics.json"
    text = (
        FileSystemPath(spark, definitions_path).read_text()
        if definitions_path
        else default_definitions.read_text()
    )
    metrics, parse_errors = parse_metrics(text)
    sources = {metric.source for metric in metrics}.intersection(
        list_tables(spark, warehouse_dir)
    )
    tables = {
        name: read_table_with_extra_columns(spark, warehouse_dir, name)
        for name in sources
    }
    cohort_expr = "date_format(date(signed_up_at), 'yyyy-MM') AS cohort_month"
    accounts = read_table(spark, warehouse_dir, "users").selectExpr("*", cohort_expr)
    results, evaluation_errors = MetricLayer(
        tables, accounts, custom=EXTRA_AGGREGATIONS
    ).evaluate(metrics)
    results = store(results, "metrics")
    for error in parse_errors + evaluation_errors:
        logger.warning("%s is left out: %s", *error)

    values = results.selectExpr(
        "* EXCEPT (actual)",
        f"{round_half_even_sql('actual', 2)} AS actual",
        f"{round_half_even_sql('actual - target', 2)} AS variance",
        f"{round_half_even_sql('try_divide(actual - target, target) * 100', 2)} AS variance_pct",
    )
    errors = create_literal_df(
        spark,
        (error._asdict() for error in parse_errors + evaluation_errors),
        "kpi string, error string",
    )
    publish_json(spark, output_dir, {"values": values, "errors": errors})
    return results.drop("target")


def seasonal_alerts(
    spark: SparkSession,
    warehouse_dir: str,
    report_date: date = DEFAULT_SETTINGS.report_date,
    season: str = "weekly",
) -> DataFrame:
    """Compare each product's daily send count with a seasonal target (weekly by default) and a flat baseline."""
    sends = read_table(spark, warehouse_dir, "message_sends")
    daily_sends = aggregate(
        sends, ["product", F.col("send_date").alias("day")], batches="count(*)"
    )
    return seasonal_targets(daily_sends, ["product"], "batches", report_date, season)


def frequent_values(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    loads: int = 4,
    concentration_of: tuple[str, ...] = ("region",),
) -> DataFrame:
    """Find the values with a frequency of at least 0.5% in each account export column, accurate to within 0.05%.

    The export is summarized in several batches, and the merged ``summaries`` are published for add-frequent-values to
    update incrementally. The published ``kpis`` give the most frequent value's share of each concentration_of column.
    """
    export = load_export(spark, warehouse_dir)
    cells = unpivot_cells(
        export,
        get_data_columns(export, [ROW_ID]),
        [f"pmod({ROW_ID}, {loads:d}) AS _load"],
    )
    batch_summaries = summarize(
        cells, ["_load", "column_name"], blank_to_null("cell"), FrequentItems()
    )
    definitions = (
        {
            "kpi_id": kpi_id,
            "name": f"Share of the commonest {name}",
            "column_name": name,
            "aggregation": "top_share",
        }
        for kpi_id, name in enumerate(concentration_of, 1)
    )
    kpis = track_kpis(
        create_literal_df(spark, definitions, DEFINITION_COLUMNS),
        export,
        custom=EXTRA_AGGREGATIONS,
    )
    with publishing(spark, output_dir) as folder:
        write_json(kpis, f"{folder}/kpis")
        return _merge_and_list_frequent_values(batch_summaries.drop("_load"), folder)


def add_frequent_values(
    spark: SparkSession, path: str, output_dir: str, splittable: bool = False
) -> DataFrame:
    """Merge a new CSV or JSON batch into the published summaries and return the frequent values across all batches."""
    records = read_records(spark, path, splittable)
    summaries = summarize(
        unpivot_cells(records, records.columns),
        ["column_name"],
        blank_to_null("cell"),
        FrequentItems(),
    )
    with publishing(spark, output_dir) as folder:
        for version in live_versions(spark, output_dir):
            summaries = summaries.unionByName(
                spark.read.parquet(f"{version.path}/summaries")
            )
        return _merge_and_list_frequent_values(summaries, folder)


def _merge_and_list_frequent_values(summaries: DataFrame, folder: str) -> DataFrame:
    merged = write_table(
        merge_summaries(summaries, FrequentItems()), f"{folder}/summaries"
    )
    return finish(merged, FrequentItems()).selectExpr(
        "column_name",
        "value",
        "total AS non_blank",
        "approx_count",
        "approx_count / total * 100 AS share_pct",
    )
