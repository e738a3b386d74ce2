"""Point-in-interval and interval overlap joins, implemented as equi-joins on key and time bin.

Bins have roughly equal row counts, so outlier dates and open-ended intervals do not inflate the bin count. A point
falls in one bin and an interval is exploded to every bin it overlaps, so each pair matches exactly once. Hot keys use
much finer bins to distribute their rows across all tasks. If a join would produce too many pairs, merge the intervals
first or compute sums over them from running totals.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.functions.quoting import identifier
from tallyworks.operators.timeline import (
    FIRST_TICK,
    LAST_TICK,
    TimeSlices,
    has_non_null_key,
    duration_to_ticks,
    build_key_column,
    require_same_time_unit,
    to_ticks,
)
from tallyworks.scratch import store

_BIN_JOIN_CONDITION = "_key = _owner AND _slice = _bin"
_SLICE_WINDOW_SPEC = "PARTITION BY _key, _slice ORDER BY _tick"


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    time: str,
    start: str,
    end: str,
    include_end: bool = True,
    keep_uncovered: bool = False,
    bins: int = 8,
) -> DataFrame:
    """Join each point to every interval with the same key that contains it.

    Returns the point's columns and the interval's non-key columns. Duplicate rows are preserved.

    Args:
        points: Rows with the key columns ``by`` and a ``time``. Points with a null key or time never match.
        intervals: Rows with the same key columns. Non-key column names must differ from those of ``points``.
        by: Join key columns; empty to join on time alone.
        time: A date, timestamp or integer column.
        start: Interval start column, of the same type as ``time``; null means unbounded.
        end: Interval end column; null means unbounded. An interval that ends before it starts is empty.
        include_end: Whether the interval end is inclusive.
        keep_uncovered: Whether to keep unmatched points, with null interval columns (a left join).
        bins: Number of time bins for non-hot keys. Increase it when a key has many short intervals.
    """
    payload_columns = _get_right_payload_columns(points, intervals, by)
    require_same_time_unit((points, time), (intervals, start), (intervals, end))

    key = build_key_column(by, points)
    is_valid = has_non_null_key(by) & F.col(identifier(time)).isNotNull()
    tick = F.coalesce(to_ticks(points, time), F.lit(FIRST_TICK))
    keyed_points = (points if keep_uncovered else points.filter(is_valid)).select(
        key,
        tick.alias("_tick"),
        is_valid.alias("_known"),
        F.struct("*").alias("_point"),
    )
    ranges = _normalize_intervals(
        intervals.filter(has_non_null_key(by)),
        key,
        start,
        end,
        payload_columns,
        include_end,
    )
    slices = TimeSlices.measure(
        keyed_points.select("_key", "_tick").union(ranges.select("_key", "_start")),
        bins,
    )
    binned = _explode_interval_bins(ranges, slices)
    condition = F.expr(
        f"{_BIN_JOIN_CONDITION} AND _known AND _tick BETWEEN _start AND _end"
    )
    joined = slices.with_slice(keyed_points, F.col("_point")).join(
        binned, condition, "left" if keep_uncovered else "inner"
    )
    return joined.select("_point.*", "_interval.*")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    include_end: bool = True,
    bins: int = 8,
) -> DataFrame:
    """Join each ``left`` interval to the non-key columns of every overlapping ``right`` interval with the same key.

    The spans name each side's start and end columns. Null bounds, empty intervals, null keys, duplicate rows and the
    other arguments behave as in :func:`interval_join`. When two intervals overlap, one starts within the other. They
    match only in the bin containing that start, so sharing multiple bins does not produce duplicates.
    """
    payload_columns = _get_right_payload_columns(left, right, by)
    require_same_time_unit(
        *((left, name) for name in left_span), *((right, name) for name in right_span)
    )

    key = build_key_column(by, left)
    left_ranges = _normalize_intervals(
        left.filter(has_non_null_key(by)), key, *left_span, left.columns, include_end
    )
    right_ranges = _normalize_intervals(
        right.filter(has_non_null_key(by)),
        key,
        *right_span,
        payload_columns,
        include_end,
    )
    slices = TimeSlices.measure(
        union_all(
            df.selectExpr("_key", "_start AS _tick")
            for df in (left_ranges, right_ranges)
        ),
        bins,
    )

    def join_on_start(later: DataFrame, earlier: DataFrame, operator: str) -> DataFrame:
        starts = slices.with_slice(
            later.selectExpr("_key", "_start AS _tick", "_interval AS _point"),
            F.col("_point"),
        )
        return starts.join(
            _explode_interval_bins(earlier, slices),
            F.expr(
                f"{_BIN_JOIN_CONDITION} AND _tick {operator} _start AND _tick <= _end"
            ),
        )

    left_starts_in_right = join_on_start(left_ranges, right_ranges, ">=").select(
        "_point.*", "_interval.*"
    )
    return left_starts_in_right.union(
        join_on_start(right_ranges, left_ranges, ">").select("_interval.*", "_point.*")
    )


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    gap: timedelta | int | None = None,
) -> DataFrame:
    """Merge overlapping intervals per key (gaps and islands).

    Returns ``by``, ``start``, ``end`` and an ``intervals`` count per island. An interval extends an island if it starts
    on or before the island's end, or at most ``gap`` after it; a one-day gap merges consecutive dates. Bounds are
    inclusive, and null bounds are unbounded and stay null. Intervals that have a null key or end before they start
    are dropped. Duplicates are counted individually.
    """
    require_same_time_unit((intervals, start), (intervals, end))
    max_gap_ticks = 0 if gap is None else duration_to_ticks(gap, intervals, start)
    ranges = _normalize_intervals(
        intervals.filter(has_non_null_key(by)),
        build_key_column(by, intervals),
        start,
        end,
        [start, end],
    )
    end_aggs = {"_end": "max(_end)", "_interval": "max_by(_interval, _end)"}
    starts = store(
        aggregate(
            ranges,
            ["_key", F.col("_start").alias("_tick")],
            _count="count(*)",
            **end_aggs,
        ),
        "starts",
    )

    slices = TimeSlices.measure(starts)
    prev_max_end_sql = f"max(_end) OVER ({_SLICE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _reach"
    is_island_start_sql = (
        f"coalesce(_tick > try_add(_reach, {max_gap_ticks:d}), _reach IS NULL)"
    )
    flagged_starts = (
        slices.with_seeds(slices.with_slice(starts, F.lit(None)), _end="max")
        .selectExpr("*", prev_max_end_sql)
        .filter("_tick IS NOT NULL")
        .selectExpr("*", f"if({is_island_start_sql}, _tick, NULL) AS _opened")
    )
    island_id_sql = (
        f"max(_opened) OVER ({_SLICE_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING) AS _stretch"
    )
    islands = (
        slices.with_seeds(flagged_starts, _opened="max")
        .selectExpr("*", island_id_sql)
        .filter("_tick IS NOT NULL")
    )
    bound_aggs = {
        "_first": "min_by(_interval, _tick)",
        "_last": "max_by(_interval, _end)",
    }
    return aggregate(
        islands, ["_key", "_stretch"], **bound_aggs, intervals="sum(_count)"
    ).select(
        *(F.col("_key")[name].alias(name) for name in by),
        F.col("_first")[start].alias(start),
        F.col("_last")[end].alias(end),
        "intervals",
    )


def sum_over_intervals(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    time: str,
    start: str,
    end: str,
    /,
    **exprs: str,
) -> DataFrame:
    """Sum the SQL expressions ``exprs`` over the points in each distinct interval, returning 0 if there are none.

    Avoids a join by subtracting the key's running total just before the start from its running total at the end. The
    cost is that of sorting points and endpoints together, regardless of interval overlap. Integer and decimal sums are
    exact; for doubles, which would accumulate rounding error, use :func:`aggregate_over_intervals`.
    """
    if conflicts := set(exprs) & set(intervals.columns):
        raise ValueError(
            f"The intervals already have the columns {', '.join(sorted(conflicts))}"
        )
    require_same_time_unit((points, time), (intervals, start), (intervals, end))

    key = build_key_column(by, points)
    aliases = {name: f"_sum_{index}" for index, name in enumerate(exprs)}
    valid_points = points.filter(
        has_non_null_key(by) & F.col(identifier(time)).isNotNull()
    )
    tick_aggs = {aliases[name]: f"sum({expr})" for name, expr in exprs.items()}
    tick_totals = aggregate(
        valid_points, [key, to_ticks(points, time).alias("_tick")], **tick_aggs
    )
    endpoints = _normalize_intervals(
        intervals.filter(has_non_null_key(by)).distinct(),
        key,
        start,
        end,
        intervals.columns,
    ).selectExpr(
        "_key",
        "_interval",
        "stack(2, _end, true, try_subtract(_start, 1), false) AS (_tick, _is_end)",
    )
    timeline = store(
        union_all([tick_totals, endpoints.filter("_tick IS NOT NULL")]), "timeline"
    )

    slices = TimeSlices.measure(timeline)
    sliced = slices.with_seeds(
        slices.with_slice(timeline, F.col("_interval")),
        **dict.fromkeys(aliases.values(), "sum"),
    )
    window = (
        f"OVER ({_SLICE_WINDOW_SPEC}, _is_end NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    )
    signed_totals = (
        sliced.selectExpr(
            "_interval",
            "_is_end",
            *(f"sum({alias}) {window} AS {alias}" for alias in aliases.values()),
        )
        .filter("_is_end IS NOT NULL")
        .selectExpr(
            "_interval.*",
            *(
                f"if(_is_end, {alias}, -{alias}) AS {alias}"
                for alias in aliases.values()
            ),
        )
    )
    total_aggs = {name: f"coalesce(sum({alias}), 0)" for name, alias in aliases.items()}
    return aggregate(
        union_all([signed_totals, intervals]),
        list(map(identifier, intervals.columns)),
        **total_aggs,
    )


def aggregate_over_intervals(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    time: str,
    start: str,
    end: str,
    /,
    **measures: str,
) -> DataFrame:
    """Compute SQL ``measures`` over the points in each distinct interval, matched as in :func:`interval_join`.

    A null-padded row is added per interval to retain intervals with no points, so count a column rather than ``*``.
    """
    intervals = intervals.distinct()
    joined = interval_join(points, intervals, by, time, start, end)
    return aggregate(
        union_all([joined, intervals]),
        list(map(identifier, intervals.columns)),
        **measures,
    )


def _get_right_payload_columns(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> list[str]:
    payload_columns = [name for name in right.columns if name not in by]
    if conflicts := set(payload_columns) & set(left.columns):
        raise ValueError(f"Both tables have the columns {', '.join(sorted(conflicts))}")
    return payload_columns


def _normalize_intervals(
    intervals: DataFrame,
    key: Column,
    start: str,
    end: str,
    payload_columns: Sequence[str],
    include_end: bool = True,
) -> DataFrame:
    """Convert non-empty intervals to inclusive tick ranges, with ``payload_columns`` in the ``_interval`` struct."""
    return intervals.select(
        key,
        F.coalesce(to_ticks(intervals, start), F.lit(FIRST_TICK)).alias("_start"),
        F.coalesce(
            to_ticks(intervals, end) - int(not include_end), F.lit(LAST_TICK)
        ).alias("_end"),
        F.struct(*map(identifier, payload_columns)).alias("_interval"),
    ).filter("_start <= _end")


def _explode_interval_bins(ranges: DataFrame, slices: TimeSlices) -> DataFrame:
    return slices.with_bounds(ranges, "_start", "_end").selectExpr(
        "_key AS _owner",
        "explode(sequence(_first_slice, _last_slice)) AS _bin",
        "_start",
        "_end",
        "_interval",
    )
