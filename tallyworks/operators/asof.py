"""As-of join: match each row to the nearest earlier, or later, row of another table with the same join key.

Both tables are unioned into one timeline and forward-filled, which costs one shuffle and a sort and avoids a pairwise
range join. To handle skew, a hot key's timeline is split into time slices. Each slice is seeded with the last value
from the preceding slices, computed from one summary row per slice.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.functions.quoting import identifier
from tallyworks.operators.timeline import (
    FIRST_TICK,
    TimeSlices,
    has_non_null_key,
    duration_to_ticks,
    build_key_column,
    require_same_time_unit,
    to_ticks,
)
from tallyworks.scratch import materialize

_DIRECTIONS = {"backward": 1, "forward": -1}


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    direction: str = "backward",
    strict: bool = False,
    tolerance: timedelta | int | None = None,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Return every row of ``left``, including duplicates, with the columns of its as-of match in ``right``, or nulls.

    Null keys and times never match. The result does not depend on row order or on duplicates in ``right``.

    Args:
        left: The rows to be matched.
        right: The candidate matches. Apart from ``by``, its column names must differ from those of ``left``.
        by: The join key columns; empty for a single global timeline.
        left_time: The date, timestamp or integer time column of ``left``.
        right_time: The time column of ``right``, of the same type.
        direction: ``backward`` takes the latest match at or before the row's time; ``forward`` the first at or after.
        strict: Whether to exclude candidates at exactly the row's time.
        tolerance: The maximum time difference between a row and its match.
        prefer: SQL expressions over ``right`` that break ties in time, ascending with nulls first. Remaining ties
            are broken by the columns of ``right``, in order.
    """
    if direction not in _DIRECTIONS:
        raise ValueError(
            f"Unknown direction {direction!r}; choose from {', '.join(_DIRECTIONS)}"
        )
    value_columns = [name for name in right.columns if name not in by]
    if conflicts := set(value_columns) & set(left.columns):
        raise ValueError(f"Both tables have the columns {', '.join(sorted(conflicts))}")
    require_same_time_unit((left, left_time), (right, right_time))

    # A forward join is a backward join on negated times. Strict mode shifts candidates one tick later.
    sign = _DIRECTIONS[direction]
    join_key = build_key_column(by, left)
    left_tick = F.coalesce(sign * to_ticks(left, left_time), F.lit(FIRST_TICK))
    probes = left.select(
        join_key, left_tick.alias("_tick"), F.struct("*").alias("_row")
    )
    tiebreakers = (
        F.expr(expr).alias(f"rank_{index}") for index, expr in enumerate(prefer)
    )
    right_tick = sign * to_ticks(right, right_time)
    values = F.struct(*map(identifier, value_columns))
    candidates = right.filter(has_non_null_key(by) & right_tick.isNotNull()).select(
        join_key,
        (right_tick + int(strict)).alias("_tick"),
        F.struct(right_tick.alias("tick"), *tiebreakers, values.alias("row")).alias(
            "_match"
        ),
    )

    window = Window.partitionBy("_key", "_slice").orderBy(
        "_tick", F.desc_nulls_last("_match")
    )
    last_match = F.last("_match", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = (
        _build_timeline(probes, candidates)
        .withColumn("_match", last_match)
        .filter("_row IS NOT NULL")
    )
    if tolerance is not None:
        within_tolerance = F.try_subtract("_tick", "_match.tick") <= duration_to_ticks(
            tolerance, left, left_time
        )
        matched = matched.withColumn(
            "_match", F.when(within_tolerance, F.col("_match"))
        )
    return matched.select("_row.*", "_match.row.*")


def _build_timeline(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union both sides, assign each row a ``_slice``, and seed each slice of a hot key with the last earlier match."""
    slices = TimeSlices.measure(union_all([probes, candidates]).select("_key", "_tick"))
    if not slices.hot_cuts:
        return union_all([probes, candidates]).withColumn("_slice", F.lit(0))
    deduped_hot = materialize(
        aggregate(
            candidates.filter(slices.is_hot), ["_key", "_tick"], _match="min(_match)"
        )
    )
    hot_rows = slices.with_slice(
        union_all([probes.filter(slices.is_hot), deduped_hot]), F.col("_row")
    )
    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_per_slice = aggregate(hot_rows, ["_key", "_slice"], _match="max(_match)")
    seed_rows = last_per_slice.withColumn(
        "_match", F.max("_match").over(preceding_slices)
    )
    all_rows = union_all([probes, candidates.filter(~slices.is_hot), deduped_hot])
    return union_all([slices.with_slice(all_rows, F.col("_row")), seed_rows])
