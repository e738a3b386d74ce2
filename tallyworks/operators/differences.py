"""Diff two versions of a table with multiset semantics, so duplicate rows are counted.

Keys are hashed to buckets, and each bucket gets a 128-bit checksum: the sum of its row hashes in one version minus the
sum in the other. Sums are order-independent and allow partial aggregation before the shuffle. Buckets with a zero
checksum are treated as unchanged and filtered out in the scan; only the rest are shuffled and compared by value.

Spark sizes tasks by file or shuffle bytes, but rows take many times more space in a hash table. Comparisons are
therefore partitioned by row or cell count, so a larger table adds tasks without making them bigger.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyworks.frames import aggregate, get_shuffle_partitions, union_all
from tallyworks.functions.quoting import identifier
from tallyworks.operators.joins import (
    HotKeys,
    detect_hot_keys,
    prefilter_by_keys,
    salted_join,
)
from tallyworks.scratch import store

DEFAULT_BUCKETS = 1 << 20
_CHANGE_TYPES = ("added", "removed", "changed")
_TASK_ENTRIES = 600_000


def diff_rows(
    before: DataFrame, after: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return each distinct row whose ``rows_before`` and ``rows_after`` counts differ.

    Equivalent to ``EXCEPT ALL`` in both directions, in one shuffle. Comparisons are null-safe. Raises ``ValueError``
    unless both tables have the same columns and types.
    """
    row_counts = _count_rows_by_version(before, after, before.columns, buckets)
    return row_counts.filter("rows_before != rows_after").select(
        "key.*", "rows_before", "rows_after"
    )


def diff_keys(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return ``change``, ``rows_added``, ``rows_removed`` and ``changed_columns`` for each key whose rows differ.

    Keys may be null and need not be unique. A key is ``added`` if missing from ``before``, ``removed`` if missing
    from ``after``, and otherwise ``changed``. For changed keys only, ``changed_columns`` lists alphabetically the
    columns whose distinct values differ; it is empty if the same values are only repeated or combined differently.
    Increasing ``buckets`` prunes more rows, at the cost of one checksum per bucket in every task.
    """
    row_counts = store(
        _count_rows_by_version(before, after, keys, buckets), "row-counts"
    )
    num_cells = row_counts.count() * max(len(before.columns) - len(keys), 1)
    return union_all(
        _classify_key_changes(*split)
        for split in _split_by_key_skew(
            row_counts, detect_hot_keys(row_counts, "key"), num_cells
        )
    )


def summarize_changes(
    before: DataFrame,
    after: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count keys per change type, including ``unchanged``, grouped by the key columns in ``by``.

    Both tables are recounted for reconciliation. ``status`` is ``pass`` if the rows added and removed in ``changes``
    account for the difference between ``rows_before`` and ``rows_after``, and ``warn`` otherwise.
    """
    group_cols = list(map(identifier, by))
    parts = [
        aggregate(before, group_cols, rows_before="count(*)"),
        aggregate(after, list(map(identifier, keys)), rows_after="count(*)").select(
            *group_cols, "rows_after"
        ),
        changes.select(*group_cols, "change", "rows_added", "rows_removed"),
    ]
    row_count_aggs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("rows_before", "rows_after", "rows_added", "rows_removed")
    }
    change_aggs = {
        change_type: f"count_if(change = '{change_type}')"
        for change_type in _CHANGE_TYPES
    }
    unchanged_sql = "count(rows_after) - count_if(change != 'removed')"
    is_reconciled_sql = "rows_before - rows_removed = rows_after - rows_added AND rows_removed <= rows_before"
    summary = aggregate(
        union_all(parts),
        group_cols,
        **change_aggs,
        unchanged=unchanged_sql,
        **row_count_aggs,
    )
    return summary.withColumn(
        "status", F.expr(f"if({is_reconciled_sql}, 'pass', 'warn')")
    )


def _split_by_key_skew(
    rows: DataFrame, hot_keys: HotKeys, num_entries: int
) -> list[tuple[DataFrame, HotKeys]]:
    """Split rows by ``key`` into a non-skewed part and, if needed, a skewed part, each paired with its hot keys.

    Non-skewed rows are repartitioned by key so that each task gets a bounded share of ``num_entries``. Rows with hot
    keys are not repartitioned, so they can still be partially aggregated before a shuffle.
    """
    num_partitions = max(
        math.ceil(num_entries / _TASK_ENTRIES), get_shuffle_partitions(rows)
    )
    if not hot_keys.pieces:
        return [(rows.repartition(num_partitions, "key"), hot_keys)]
    non_skewed = rows.filter(~hot_keys.include("key")).repartition(
        num_partitions, "key"
    )
    return [
        (non_skewed, HotKeys(hot_keys.buckets, {})),
        (rows.filter(hot_keys.include("key")), hot_keys),
    ]


def _classify_key_changes(row_counts: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute the :func:`diff_keys` result for a subset of keys, given all of their row counts."""
    changes = aggregate(
        row_counts,
        ["key"],
        change="CASE WHEN sum(rows_before) = 0 THEN 'added' WHEN sum(rows_after) = 0 THEN 'removed' ELSE 'changed' END",
        rows_added="sum(greatest(rows_after - rows_before, 0))",
        rows_removed="sum(greatest(rows_before - rows_after, 0))",
    ).filter("rows_added + rows_removed > 0")
    if "row" in row_counts.columns:
        changed_keys = changes.filter("change = 'changed'").select("key")
        rows_to_compare = salted_join(
            row_counts, changed_keys, "key", hot_keys, spread_by="row", how="semi"
        )
        changes = changes.join(_find_changed_columns(rows_to_compare), "key", "left")
    names_sql = "coalesce(names, '')" if "names" in changes.columns else "''"
    changed_columns_sql = (
        f"if(change = 'changed', {names_sql}, NULL) AS changed_columns"
    )
    return changes.selectExpr(
        "key.*", "change", "rows_added", "rows_removed", changed_columns_sql
    )


def _count_rows_by_version(
    before: DataFrame, after: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Count each combination of ``key`` and non-key values (``row``) per version, in the buckets that differ."""
    if dict(before.dtypes) != dict(after.dtypes):
        raise ValueError("Both versions must have the same columns and types")
    value_cols = [name for name in before.columns if name not in keys]
    structs = {
        alias: F.struct(*map(identifier, names))
        for alias, names in (("key", keys), ("row", value_cols))
        if names
    }
    projection = structs | {
        "bucket": F.pmod(F.xxhash64(structs["key"]), F.lit(buckets)),
        "first_hash": _row_hash(before.schema, 1),
        "second_hash": _row_hash(before.schema, 2),
    }
    signed_rows = union_all(
        df.select(
            F.lit(sign).alias("sign"),
            *(expr.alias(name) for name, expr in projection.items()),
        )
        for sign, df in ((-1, before), (1, after))
    )
    hash_halves = [
        f"{name} {shift}"
        for name in ("first_hash", "second_hash")
        for shift in (">> 32", "<< 32 >> 32")
    ]
    # ``try_sum`` returns null on overflow, in which case the bucket is treated as changed and compared in full.
    checksums_match_sql = " AND ".join(
        f"try_sum(sign * ({half})) <=> 0" for half in hash_halves
    )
    changed_buckets = aggregate(
        signed_rows, ["bucket"], equal=f"({checksums_match_sql})"
    ).filter("NOT equal")
    candidates = prefilter_by_keys(signed_rows, changed_buckets, "bucket").select(
        "sign", *structs
    )
    return union_all(
        aggregate(
            split,
            list(structs),
            rows_before="count_if(sign < 0)",
            rows_after="count_if(sign > 0)",
        )
        for split, _ in _split_by_key_skew(
            candidates, detect_hot_keys(signed_rows, "key"), signed_rows.count()
        )
    )


def _row_hash(schema: StructType, seed: int) -> Column:
    """Build a null-aware row hash.

    Spark's hash functions skip nulls, so this also hashes a null flag per column and the string form of nested values.
    """
    hash_inputs = [F.lit(seed)]
    for field in schema:
        col = F.col(identifier(field.name))
        hash_inputs += [col.isNull(), col] + [col.cast("string")] * isinstance(
            field.dataType, StructType | ArrayType
        )
    return F.xxhash64(*hash_inputs)


def _find_changed_columns(row_counts: DataFrame) -> DataFrame:
    """Return, for each key, the ``names`` of the columns with a value present in only one version.

    Columns are unpivoted into a struct with one slot per data type, so values are compared in their native types
    without collecting a set of values per key.
    """
    fields = row_counts.schema["row"].dataType.fields
    dtypes = list(dict.fromkeys(field.dataType for field in fields))
    cell_structs = [
        F.struct(
            F.lit(field.name).alias("name"),
            *(
                (
                    F.col("row")[field.name]
                    if dtype == field.dataType
                    else F.lit(None).cast(dtype)
                ).alias(f"slot_{slot}")
                for slot, dtype in enumerate(dtypes)
            ),
        )
        for field in fields
    ]
    unpivoted = row_counts.withColumn("cell", F.explode(F.array(*cell_structs)))
    values = aggregate(
        unpivoted,
        ["key", "cell"],
        in_both="max(rows_before) > 0 AND max(rows_after) > 0",
    )
    return aggregate(
        values.filter("NOT in_both"),
        ["key"],
        names="array_join(sort_array(collect_set(cell.name)), ',')",
    )
