"""Duplicate record detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.cells import cell_array_sql
from tallyworks.functions.quoting import identifier
from tallyworks.operators.cell_types import get_data_columns
from tallyworks.operators.joins import detect_hot_keys, salted_join
from tallyworks.scratch import materialize


def find_duplicate_records(
    df: DataFrame, row_id_col: str, reference_cols: Sequence[str] = ()
) -> DataFrame:
    """Find records that match another on all columns except the unique ``row_id_col`` and ``reference_cols``.

    Values are compared exactly, as strings, with null equal to the empty string. Each output row has its group's
    ``first_row_id`` and number of ``copies``; ``is_surplus`` is true for all but that first record. Records are
    grouped by a SHA-256 digest of their values, which avoids shuffling wide rows and comparing records pairwise.
    """
    cells_sql = cell_array_sql(get_data_columns(df, [row_id_col, *reference_cols]))
    digest_sql = f"unhex(sha2(to_json(transform({cells_sql}, cell -> coalesce(cell, ''))), 256)) AS _digest"
    passthrough_cols = [identifier(name) for name in (row_id_col, *reference_cols)]
    quoted_id = identifier(row_id_col)
    hashed = materialize(df.selectExpr(*passthrough_cols, digest_sql))
    groups = aggregate(
        hashed, ["_digest"], first_row_id=f"min({quoted_id})", copies="count(*)"
    ).filter("copies > 1")
    duplicates = salted_join(
        hashed,
        groups,
        "_digest",
        detect_hot_keys(hashed, "_digest"),
        spread_by=quoted_id,
    )
    return duplicates.drop("_digest").withColumn(
        "is_surplus", F.expr(f"{quoted_id} != first_row_id")
    )
