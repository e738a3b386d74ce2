"""Declared schemas and readers for the warehouse, a directory of named Parquet tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.sources.filesystem import FileSystemPath

_SUFFIX = ".parquet"

SCHEMAS = {
    "users": """
        user_id bigint, signed_up_at timestamp_ntz, primary_plan_type string, signup_source string,
        marketing_spend decimal(12, 2)""",
    "connections": """
        user_id bigint, name string, type string, created_at timestamp_ntz, user_created_at timestamp_ntz,
        is_deleted boolean, deleted_at timestamp_ntz""",
    "user_week": "user_id bigint, week date, wau boolean, loaded_on date",
    "user_month": """
        user_id bigint, month date, monthly_plan string, treated boolean, feature_eligible boolean,
        industry string, ecomm_level string, is_high_value boolean, country string, language string,
        subscription_status string, subscription_amount decimal(12, 2)""",
    "purchases": """
        order_id bigint, user_id bigint, ordered_at timestamp_ntz, amount decimal(12, 2),
        new_conversion boolean, days_from_signup_to_order bigint""",
    "feature_actions": "user_id bigint, action_date date, action_type string, all_action_count bigint",
    "message_sends": """
        user_id bigint, send_date date, product string, campaign_id bigint,
        sends struct<attempted: bigint, delivered: bigint, opened: bigint>,
        metrics struct<message: struct<outbound: struct<delivered: bigint>>>,
        sent bigint, is_chat boolean, delivery struct<delivered: bigint>, loaded_on date""",
    "churn": "user_id bigint, churned_on date, reason string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "experiment_runs": """
        run_id bigint, name string, logged_at timestamp_ntz, parameters map<string, string>,
        metrics map<string, double>, tags array<string>, notes string""",
    "query_log": "query_id bigint, submitted_at timestamp_ntz, sql_text string",
}


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read ``<warehouse_dir>/<name>.parquet``, either a single file or an optionally partitioned directory.

    The schema is inferred for tables that do not declare one, such as exports whose columns vary.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(_path(warehouse_dir, name))


def read_table_with_extra_columns(
    spark: SparkSession, warehouse_dir: str, name: str
) -> DataFrame:
    """Like :func:`read_table`, but include undeclared columns to distinguish exact duplicates from near-duplicates."""
    declared_schema = read_table(spark, warehouse_dir, name).schema
    path = _path(warehouse_dir, name)
    declared_columns = {column.lower() for column in declared_schema.names}
    extra_fields = [
        field
        for field in spark.read.parquet(path).schema
        if field.name.lower() not in declared_columns
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def list_tables(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Return the sorted names of the tables in ``warehouse_dir``."""
    names = FileSystemPath(spark, warehouse_dir).names()
    return sorted(
        name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)
    )


def require_declared_columns(
    spark: SparkSession, warehouse_dir: str, name: str
) -> None:
    """Raise ``ValueError`` if a stored table lacks a declared column, which would otherwise read as all null."""
    stored_columns = {
        column.lower()
        for column in spark.read.parquet(_path(warehouse_dir, name)).columns
    }
    if missing := [
        column
        for column in read_table(spark, warehouse_dir, name).columns
        if column not in stored_columns
    ]:
        raise ValueError(f"The table {name} lacks the columns {', '.join(missing)}")


def _path(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir}/{name}{_SUFFIX}"


class Warehouse(Mapping[str, DataFrame]):
    """A mapping of declared table names to DataFrames, loaded lazily on first access.

    Operators accept any such mapping, so tables from a catalog can be passed in a plain dictionary.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self._spark = spark
        self._folder = warehouse_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._folder, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
