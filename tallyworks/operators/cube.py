"""Iceberg cubes and rollups: distinct counts for all segments that meet a minimum size.

A segment is never larger than its parents, the segments with one fewer dimension. The cube is therefore built level
by level with Apriori pruning: a row is shuffled only for segments whose parents all meet the minimum size. Parents
are looked up in a fixed-size bitmap, and its false positives are removed by the exact count afterwards.

A rollup follows a fixed dimension order. Rows are pruned at the first level where their segment is below the minimum
size, and are counted in their parent's "other" row at that level.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.functions.quoting import identifier
from tallyworks.operators.joins import (
    detect_hot_keys,
    build_key_bitmap,
    prefilter_by_keys,
    salted_join,
    filter_by_bitmap,
)
from tallyworks.scratch import materialize, store

_MAX_DIMENSIONS = 12


def iceberg_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    entity_col: str,
    min_size: int,
    within: Sequence[str] = (),
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per segment with at least ``min_size`` distinct ``entities``.

    Segments are grouped by all ``within`` columns and a subset of ``dimensions``. The ``dimensions`` output column
    lists that subset, which distinguishes a null value from a rolled-up dimension; both appear as null. An entity
    whose rows span several segments is counted once in each. Rows with a null entity are dropped.

    ``flags`` maps output column names to SQL conditions; each counts the entities with a matching row in the segment.
    ``share_pct`` is the segment's percentage of all entities with the same values of ``within``.
    """
    if not 0 < len(dimensions) <= _MAX_DIMENSIONS:
        raise ValueError(f"A cube takes from 1 to {_MAX_DIMENSIONS} dimensions")
    flags = flags or {}
    base_cells, count_cols = _materialize_base_cells(
        df, dimensions, entity_col, within, flags
    )

    levels: list[DataFrame] = []
    for depth in range(len(dimensions) + 1):
        candidates = _expand_candidate_segments(
            base_cells, len(dimensions), depth, levels[-1] if levels else None
        )
        segments = _aggregate_segments(
            candidates, ["scope", "subset", "cell"], count_cols
        )
        levels.append(
            store(segments.filter(F.col("entities") >= min_size), "cube-level")
        )

    cube = union_all(levels)
    totals = levels[0].selectExpr("scope", "entities AS total")
    grouped_dimensions = (
        F.when(_has_bit("subset", bit), name) for bit, name in enumerate(dimensions)
    )
    return salted_join(
        cube,
        totals,
        "scope",
        detect_hot_keys(cube, "scope", at_least=100_000),
        spread_by="cell",
    ).select(
        *_unpack_struct("scope", within),
        F.concat_ws(",", *grouped_dimensions).alias("dimensions"),
        *_unpack_struct("cell", dimensions),
        *(
            F.col(count_col).alias(name)
            for count_col, name in zip(count_cols, ["entities", *flags])
        ),
        F.expr("entities * 100 / total AS share_pct"),
    )


def iceberg_rollup(
    df: DataFrame,
    hierarchy: Sequence[str],
    entity_col: str,
    min_size: int,
    within: Sequence[str] = (),
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a drill-down rollup with the total at ``level`` 0 and one more ``hierarchy`` column at each level.

    The total is always included. Other segments need at least ``min_size`` distinct ``entities``. A parent's smaller
    segments are merged into one ``is_other`` row, which has null in that level's column and is not split further.
    Children therefore cover all of their parent's entities, and their counts sum to the parent's unless an entity
    spans several segments. ``share_pct`` is the percentage of the parent. See :func:`iceberg_cube` for other details.
    """
    if not 0 < len(hierarchy) <= _MAX_DIMENSIONS:
        raise ValueError(f"A rollup takes from 1 to {_MAX_DIMENSIONS} levels")
    flags = flags or {}
    base_cells, count_cols = _materialize_base_cells(
        df, hierarchy, entity_col, within, flags
    )

    def build_segment_key(level: int) -> Column:
        return F.struct(
            "scope", _mask_dimensions(str(2**level - 1), len(hierarchy)).alias("cell")
        )

    members = base_cells.withColumn("parent_size", F.lit(None).cast("bigint"))
    parts = []
    for level in range(len(hierarchy) + 1):
        members = members.withColumns(
            {"segment": build_segment_key(level), "draw": F.xxhash64("cell", "who")}
        )
        segments = _aggregate_segments(members, ["segment", "parent_size"], count_cols)
        large_segments = store(
            segments.filter(F.col("entities") >= (min_size if level else 0)),
            "rollup-level",
        )
        sizes = large_segments.selectExpr("segment", "entities AS size")
        hot_keys = detect_hot_keys(members, "segment", at_least=100_000)
        with_sizes = salted_join(
            members, sizes, "segment", hot_keys, spread_by="draw", how="left"
        )
        with_sizes = store(with_sizes.drop("segment", "draw"), "rollup-members")
        pruned = with_sizes.filter("size IS NULL").withColumn(
            "segment", build_segment_key(max(level - 1, 0))
        )
        for part, is_other in (
            (large_segments, False),
            (_aggregate_segments(pruned, ["segment", "parent_size"], count_cols), True),
        ):
            parts.append(
                part.withColumns({"level": F.lit(level), "is_other": F.lit(is_other)})
            )
        members = (
            with_sizes.filter("size IS NOT NULL")
            .drop("parent_size")
            .withColumnRenamed("size", "parent_size")
        )

    return union_all(parts).select(
        *_unpack_struct("segment.scope", within),
        "level",
        "is_other",
        *_unpack_struct("segment.cell", hierarchy),
        *(
            F.col(count_col).alias(name)
            for count_col, name in zip(count_cols, ["entities", *flags])
        ),
        F.expr("entities * 100 / coalesce(parent_size, entities) AS share_pct"),
    )


def _materialize_base_cells(
    df: DataFrame,
    dimensions: Sequence[str],
    entity_col: str,
    within: Sequence[str],
    flags: Mapping[str, str],
) -> tuple[DataFrame, list[str]]:
    """Materialize the base cells and return them with the names of their count columns."""
    count_cols = ["entities", *(f"flag_{index}" for index in range(len(flags)))]
    facts = df.dropna(subset=[identifier(entity_col)]).select(
        _pack_struct(within).alias("scope"),
        F.col(identifier(entity_col)).alias("who"),
        _pack_struct(dimensions).alias("cell"),
        *(
            F.expr(f"if({condition}, 1L, 0L)").alias(name)
            for name, condition in zip(count_cols, ["true", *flags.values()])
        ),
    )
    return store(_aggregate_base_cells(facts, count_cols), "cube-base"), count_cols


def _aggregate_segments(
    members: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum the base counts per segment, counting each entity at most once per segment."""
    dedup_aggs = {
        name: f"if(who IS NULL, sum({name}), max({name}))" for name in count_cols
    }
    return aggregate(
        aggregate(members, [*by, "who"], **dedup_aggs),
        by,
        **{name: f"sum({name})" for name in count_cols},
    )


def _aggregate_base_cells(facts: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Compute counts at the finest grain, with one cell per combination of all dimensions.

    Nearly all entities fall in a single cell, so their counts are additive and are pre-aggregated under a null
    ``who``. Only entities that span several cells keep individual rows.
    """
    presence_aggs = {name: f"max({name})" for name in count_cols}
    entities = aggregate(
        facts,
        ["scope", "who"],
        cell="min(cell)",
        divided="min(cell) != max(cell)",
        **presence_aggs,
    )
    multi_cell_id = F.expr("if(divided, who, NULL) AS who")
    cell_counts = materialize(
        aggregate(
            entities,
            ["scope", "cell", multi_cell_id],
            **{n: f"sum({n})" for n in count_cols},
        )
    )
    entity_key = F.struct("scope", "who").alias("owner")
    multi_cell_keys = cell_counts.filter("who IS NOT NULL").select(entity_key)
    candidates = prefilter_by_keys(
        facts.select("*", entity_key), multi_cell_keys, "owner"
    )
    candidates = materialize(
        aggregate(candidates, ["scope", "who", "owner", "cell"], **presence_aggs)
    )
    multi_cell_rows = salted_join(
        candidates,
        multi_cell_keys,
        "owner",
        detect_hot_keys(candidates, "owner"),
        spread_by="cell",
        how="semi",
    )
    return union_all([cell_counts.filter("who IS NULL"), multi_cell_rows.drop("owner")])


def _expand_candidate_segments(
    base_cells: DataFrame, width: int, depth: int, parents: DataFrame | None
) -> DataFrame:
    """Explode each base row into the segments with ``depth`` dimensions that may meet the minimum size."""
    subsets_sql = ", ".join(
        f"named_struct('subset', {sum(bits)}, 'bits', array({', '.join(map(str, bits))}))"
        for bits in combinations([1 << bit for bit in range(width)], depth)
    )
    candidates = base_cells.selectExpr("*", f"inline(array({subsets_sql}))")
    if parents is not None:
        parent_bitmap = build_key_bitmap(
            parents.select(F.struct("scope", "subset", "cell").alias("parent")),
            "parent",
        )
        for index in range(depth):
            parent_mask_sql = f"subset - bits[{index}]"
            parent_key = F.struct(
                "scope",
                F.expr(parent_mask_sql),
                _mask_dimensions(parent_mask_sql, width),
            )
            candidates = filter_by_bitmap(
                candidates.withColumn("parent", parent_key), parent_bitmap, "parent"
            )
    return candidates.withColumn("cell", _mask_dimensions("subset", width))


def _mask_dimensions(mask_sql: str, width: int) -> Column:
    return F.struct(
        *(
            F.when(_has_bit(mask_sql, bit), F.col(f"cell.v{bit}")).alias(f"v{bit}")
            for bit in range(width)
        )
    )


def _has_bit(mask_sql: str, bit: int) -> Column:
    return F.expr(f"({mask_sql}) & {1 << bit} != 0")


def _pack_struct(columns: Sequence[str]) -> Column:
    fields = [
        F.col(identifier(name)).alias(f"v{index}") for index, name in enumerate(columns)
    ]
    return F.struct(*fields) if fields else F.lit(0)


def _unpack_struct(struct_col: str, columns: Sequence[str]) -> list[Column]:
    return [
        F.col(f"{struct_col}.v{index}").alias(name)
        for index, name in enumerate(columns)
    ]
