"""Summary statistics for a flat file's numeric columns, overall and by group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df
from tallyworks.functions.cells import to_number
from tallyworks.functions.quoting import identifier
from tallyworks.operators.cell_types import unpivot_cells, numeric_columns
from tallyworks.operators.ordering import exact_quantiles
from tallyworks.operators.profiling import numeric_totals

_GROUP_SCHEMA = "group_name string, column_name string, records bigint, n bigint, total double, mean double"


def numeric_summary(value_counts_df: DataFrame) -> DataFrame:
    """Compute each numeric column's count, sum, mean, exact median and range from ``count_numeric_values`` output.

    A column is ``highlighted`` if it has more than ten numeric values and its maximum exceeds three times its
    mean, with the maximum and mean rounded to two decimal places as displayed.
    """
    medians_df = exact_quantiles(value_counts_df, ["column_name"], {"median": 0.5})
    return (
        numeric_totals(value_counts_df)
        .join(medians_df, "column_name")
        .selectExpr(
            "column_name",
            "n",
            "total",
            "mean",
            "median",
            "minimum",
            "maximum",
            "n > 10 AND bround(maximum, 2) > 3 * bround(mean, 2) AS highlighted",
        )
    )


def group_summary(
    df: DataFrame, group_by: str, numeric_cols: Sequence[str] | None = None
) -> DataFrame:
    """Compute the record count and the count, sum and mean of numeric values per group and numeric column.

    Group keys are compared without normalization, and nulls are grouped under ``Unknown``. If ``numeric_cols``
    is omitted, it is inferred in an initial scan.
    """
    if group_by not in df.columns:
        raise ValueError(f"There is no column {group_by!r} to group by")
    if numeric_cols is None:
        numeric_cols = list(numeric_columns(df, df.columns))
    if not numeric_cols:
        return create_literal_df(df.sparkSession, [], _GROUP_SCHEMA)
    cells_df = unpivot_cells(
        df,
        numeric_cols,
        [f"coalesce(string({identifier(group_by)}), 'Unknown') AS _group"],
    )
    return aggregate(
        cells_df.withColumn("number", to_number("cell")),
        [F.col("_group").alias("group_name"), "column_name"],
        records="count(*)",
        n="count(number)",
        total="sum(number)",
        mean="avg(number)",
    )
