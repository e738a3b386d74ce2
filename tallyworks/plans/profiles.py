"""Data profiling jobs for the account export. ``file_reports`` profiles arbitrary CSV or JSON files."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.frames import aggregate, repartition_if_small
from tallyworks.functions.cells import to_number
from tallyworks.operators import (
    cell_types,
    duplicates,
    feature_scoring,
    profiling,
    summaries,
)
from tallyworks.plans.inputs import ROW_ID, load_export
from tallyworks.scratch import materialize
from tallyworks.sources.publishing import publish_json, publishing, write_table

_REPORTED_MEASURES = ("seats", "contacts", "balance", "spend_after")


def numeric_coercion(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the export as a typed table and return each record's main measures and parsed/dropped cell counts."""
    export_df = repartition_if_small(load_export(spark, warehouse_dir))
    numeric_columns = list(
        cell_types.numeric_columns(
            export_df, cell_types.get_data_columns(export_df, [ROW_ID])
        )
    )
    with publishing(spark, output_dir) as folder:
        typed_df = write_table(
            cell_types.coerce_numbers(export_df, numeric_columns), folder
        )
    measures = [
        name if name in numeric_columns else to_number(name).alias(name)
        for name in _REPORTED_MEASURES
    ]
    return typed_df.select(ROW_ID, *measures, "parsed_cells", "dropped_cells")


def numeric_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute the exact range, mean, standard deviation, quartiles and outlier count of each numeric column."""
    return profiling.numeric_profile(_load_export_data_columns(spark, warehouse_dir))


def column_skewness(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute the skewness of each numeric column to identify asymmetric distributions before analysis."""
    return profiling.column_skewness(_load_export_data_columns(spark, warehouse_dir))


def correlation_matrix(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns to identify related and redundant measures."""
    return profiling.correlation_matrix(_load_export_data_columns(spark, warehouse_dir))


def duplicate_records(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find duplicate account records, including those with a different ``account_ref``.

    Publishes a ``summary`` with counts of records, duplicate groups and surplus records.
    """
    export_df = load_export(spark, warehouse_dir)
    duplicates_df = materialize(
        duplicates.find_duplicate_records(
            repartition_if_small(export_df), ROW_ID, ["account_ref"]
        )
    )
    count_exprs = {
        "duplicate_groups": "count_if(NOT is_surplus)",
        "surplus_records": "count_if(is_surplus)",
    }
    publish_json(
        spark,
        output_dir,
        {
            "summary": aggregate(
                duplicates_df, [], records=f"{export_df.count()}L", **count_exprs
            )
        },
    )
    return duplicates_df


def text_profile(spark: SparkSession, warehouse_dir: str, top: int = 5) -> DataFrame:
    """Compute length statistics and the most frequent values per text column, breaking ties by first occurrence."""
    return profiling.text_profile(
        repartition_if_small(load_export(spark, warehouse_dir)), ROW_ID, top
    )


def approx_dataset_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles per column, for fast profiling of very large exports."""
    return profiling.approximate_profile(
        _load_export_data_columns(spark, warehouse_dir)
    )


def equal_width_bins(
    spark: SparkSession, warehouse_dir: str, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return profiling.equal_width_bins(
        _load_export_data_columns(spark, warehouse_dir), bins
    )


def group_summary(
    spark: SparkSession, warehouse_dir: str, group_by: str = "region"
) -> DataFrame:
    """Compute the record count and the sum and mean of each numeric column per group."""
    return summaries.group_summary(
        _load_export_data_columns(spark, warehouse_dir), group_by
    )


def mutual_information(
    spark: SparkSession, warehouse_dir: str, target: str = "plan_tier"
) -> DataFrame:
    """Compute each column's entropy and its mutual information with a categorical target."""
    return feature_scoring.mutual_information(
        _load_export_data_columns(spark, warehouse_dir), target
    )


def _load_export_data_columns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return repartition_if_small(load_export(spark, warehouse_dir).drop(ROW_ID))
