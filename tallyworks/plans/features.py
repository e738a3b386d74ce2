"""Feature engineering, and evaluation metrics for the predictions stored in the account export."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.cells import blank_to_null, to_number, to_binary_label
from tallyworks.operators import evaluation, feature_engineering
from tallyworks.operators.revenue import deduplicate_orders
from tallyworks.plans.inputs import ROW_ID, load_export
from tallyworks.scratch import materialize
from tallyworks.sources.warehouse import read_table


def numeric_features(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute the log, square root and square of each order amount, and assign it to one of five bins."""
    orders = deduplicate_orders(read_table(spark, warehouse_dir, "purchases"), "amount")
    return feature_engineering.with_numeric_features(orders, "amount").drop("amount")


def time_features(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the hour, weekday, month, weekend flag and cyclical hour encoding of each order."""
    orders = deduplicate_orders(
        read_table(spark, warehouse_dir, "purchases"), "ordered_at"
    )
    return feature_engineering.with_time_features(orders, "ordered_at").drop(
        "ordered_at"
    )


def category_features(
    spark: SparkSession, warehouse_dir: str, column: str = "postal_code"
) -> DataFrame:
    """Apply frequency encoding and leave-one-out target encoding (on churn) to a high-cardinality column."""
    accounts = load_export(spark, warehouse_dir).select(
        ROW_ID,
        blank_to_null(column).alias("category"),
        to_binary_label("churned").alias("label"),
    )
    encoded = feature_engineering.with_category_statistics(
        materialize(accounts), "category", "label", ROW_ID
    )
    return encoded.drop("label")


def classifier_metrics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Evaluate the lead score as a conversion classifier, per plan tier and overall (null ``plan_tier``)."""
    predictions = load_export(spark, warehouse_dir).select(
        blank_to_null("plan_tier").alias("plan_tier"),
        to_binary_label("converted").alias("label"),
        to_number("lead_score").alias("score"),
    )
    metrics = evaluation.classifier_metrics(
        evaluation.with_overall_group(predictions, "plan_tier"), ["plan_tier"]
    )
    return evaluation.with_overall_row(
        metrics, "plan_tier", ["accuracy", "precision", "recall", "f1"]
    )


def precision_recall_curve(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compute the lead score's precision and recall at every threshold, with average precision and best F1."""
    export = load_export(spark, warehouse_dir)
    predictions = export.select(
        to_binary_label("converted").alias("label"),
        to_number("lead_score").alias("score"),
    )
    return evaluation.precision_recall_curve(predictions)


def regression_metrics(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Evaluate estimated spend against actual spend, per plan tier and overall (null ``plan_tier``)."""
    predictions = load_export(spark, warehouse_dir).select(
        blank_to_null("plan_tier").alias("plan_tier"),
        to_number("spend_after").alias("actual"),
        to_number("spend_estimate").alias("predicted"),
    )
    metrics = evaluation.regression_metrics(
        evaluation.with_overall_group(predictions, "plan_tier"), ["plan_tier"]
    )
    return evaluation.with_overall_row(metrics.drop("mape"), "plan_tier", [])
