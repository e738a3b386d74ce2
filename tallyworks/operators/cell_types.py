"""Infer which columns of an all-string table are numeric, and convert them.

Per-column statistics are computed in long format, one row per cell, so the number of scans and shuffles
does not grow with the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df
from tallyworks.functions.cells import (
    cell_array_sql,
    is_non_blank_sql,
    is_non_blank,
    to_number_sql,
    to_number,
)
from tallyworks.functions.quoting import identifier

# A column is numeric if strictly more than 80% of its non-blank cells parse as numbers.
IS_NUMERIC_SQL = "numbers * 5 > non_blank * 4"


def get_data_columns(df: DataFrame, exclude: Sequence[str | None] = ()) -> list[str]:
    """Return the column names not in ``exclude``, in schema order."""
    return [name for name in df.columns if name not in exclude]


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], id_exprs: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name, cell`` rows, keeping the SQL expressions ``id_exprs`` as id columns."""
    wide = df.selectExpr(
        *id_exprs,
        *(
            f"CAST({identifier(name)} AS STRING) AS {identifier(name)}"
            for name in columns
        ),
    )
    quoted_names = [identifier(name) for name in wide.columns]
    return wide.unpivot(
        quoted_names[: len(id_exprs)],
        quoted_names[len(id_exprs) :],
        "column_name",
        "cell",
    )


def parse_cells(cells: DataFrame) -> DataFrame:
    """Add ``filled`` (whether ``cell`` is non-blank) and ``number`` (its numeric value, or null)."""
    return cells.withColumns(
        {"filled": is_non_blank("cell"), "number": to_number("cell")}
    )


def column_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name, position`` row per column, so that results can include columns with no cells."""
    rows = (
        {"column_name": name, "position": position}
        for position, name in enumerate(columns, 1)
    )
    return create_literal_df(df.sparkSession, rows, "column_name string, position int")


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's total, non-blank and numeric cell counts, minimum, maximum and ``is_numeric`` flag."""
    stats = aggregate(
        parse_cells(unpivot_cells(df, columns)),
        ["column_name"],
        total_rows="count(*)",
        non_blank="count_if(filled)",
        numbers="count(number)",
        minimum="min(number)",
        maximum="max(number)",
    )
    return stats.selectExpr("*", f"{IS_NUMERIC_SQL} AS is_numeric")


def numeric_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect the :func:`infer_types` rows for the numeric columns, in ``columns`` order. Triggers a table scan."""
    stats_by_column = {
        row.column_name: row
        for row in infer_types(df, columns).filter("is_numeric").collect()
    }
    return {name: stats_by_column[name] for name in columns if name in stats_by_column}


def parse_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the values in ``columns`` with their parsed numbers.

    A single parser expression runs over an array of the cells. Repeating it per column would make the generated
    method too large for the JVM to JIT-compile, which halves throughput.
    """
    parsed_sql = (
        f"transform({cell_array_sql(columns)}, cell -> {to_number_sql('cell')})"
    )
    parsed_columns = {
        name: F.expr(f"_numbers[{index}]") for index, name in enumerate(columns)
    }
    return (
        df.withColumn("_numbers", F.expr(parsed_sql))
        .withColumns(parsed_columns)
        .drop("_numbers")
    )


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to doubles, and add per-record ``parsed_cells`` and ``dropped_cells`` counts.

    A dropped cell is a non-blank value that could not be parsed and was set to null.
    """
    non_blank_count = F.expr(
        f"size(filter({cell_array_sql(columns)}, cell -> {is_non_blank_sql('cell')}))"
    )
    typed = parse_numeric_columns(df.withColumn("_filled", non_blank_count), columns)
    parsed_count_sql = (
        f"size(array_compact(array({', '.join(map(identifier, columns))})))"
    )
    return typed.selectExpr(
        "* EXCEPT (_filled)",
        f"{parsed_count_sql} AS parsed_cells",
        f"_filled - {parsed_count_sql} AS dropped_cells",
    )
