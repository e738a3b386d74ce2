"""Input loaders and constants shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.population import Population
from tallyworks.settings import ReportSettings
from tallyworks.sources.warehouse import Warehouse, read_table

# Source tables of the weekly report, each mapped to the column used to check its freshness.
SOURCE_TABLES = {
    "users": "signed_up_at",
    "connections": "created_at",
    "user_week": "week",
    "user_month": "month",
    "purchases": "ordered_at",
    "feature_actions": "action_date",
    "message_sends": "send_date",
    "churn": "churned_on",
}
# Sort key of the account export; not treated as a data column.
ROW_ID = "row_id"


def load_population(
    spark: SparkSession, warehouse_dir: str, settings: ReportSettings
) -> Population:
    """Load the user population from the warehouse in ``warehouse_dir``."""
    return Population(Warehouse(spark, warehouse_dir), settings)


def load_export(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load the analysts' account export, which has a ``row_id`` and any number of string columns."""
    return read_table(spark, warehouse_dir, "account_export")
