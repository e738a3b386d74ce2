"""Reader for the analyst-maintained KPI definitions file."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.flat_files import read_json_arrays

_THRESHOLD_FIELD_TYPES = {
    "target": "double",
    "warning_pct": "double",
    "critical_pct": "double",
    "higher_is_better": "boolean",
}
_FIELDS = (
    "kpi_id",
    "name",
    "column",
    "column_name",
    "aggregation",
    *_THRESHOLD_FIELD_TYPES,
)


def read_kpi_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of objects like ``{"name": "Revenue", "column": "amount", "target": 1000}``.

    ``column_name`` is an alias for ``column``, and ``kpi_id`` defaults to the 1-based array position. Entries with a
    missing column or an unparseable setting have ``error`` set. Raises ``ValueError`` if the input is not an array.
    """
    string_schema = ", ".join(f"{name} string" for name in _FIELDS)
    entries_df = _read_array_items(spark, path).selectExpr(
        "index", f"from_json(item, '{string_schema}') AS entry"
    )
    cast_exprs = {
        name: f"try_cast(entry.{name} AS {data_type})"
        for name, data_type in _THRESHOLD_FIELD_TYPES.items()
    }
    cast_error_clauses = " ".join(
        f"WHEN entry.{name} IS NOT NULL AND {expr} IS NULL THEN 'The {name} cannot be read'"
        for name, expr in cast_exprs.items()
    )
    return entries_df.selectExpr(
        "coalesce(try_cast(entry.kpi_id AS bigint), index + 1) AS kpi_id",
        "entry.name",
        "coalesce(entry.column_name, entry.column) AS column_name",
        "entry.aggregation",
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"CASE WHEN column_name IS NULL THEN 'No column is named' {cast_error_clauses} END AS error",
    )


def _read_array_items(spark: SparkSession, path: str) -> DataFrame:
    """Explode a JSON array into strings, so that a malformed element does not affect parsing of the others."""
    arrays_df = read_json_arrays(spark, path)
    if not arrays_df.selectExpr("bool_and(items IS NOT NULL)").first()[0]:
        raise ValueError(f"The KPI definitions in {path} must be a JSON list")
    return arrays_df.selectExpr("posexplode(items) AS (index, item)")
