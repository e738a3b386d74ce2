"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Sessions are first numbered within each time slice of a key. For hot keys, one summary row per slice is then used to
offset those numbers by the sessions in earlier slices, accounting for sessions that span a slice boundary.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.quoting import identifier
from tallyworks.operators.timeline import (
    TimeSlices,
    has_non_null_key,
    duration_to_ticks,
    build_key_column,
    to_ticks,
)


def assign_session_numbers(
    events: DataFrame, by: Sequence[str], time: str, gap: timedelta | int
) -> DataFrame:
    """Add a ``session_number`` to each event, starting at 1 for each key.

    A new session starts when an event occurs more than ``gap`` after the previous one. Events with equal times share
    a session, and session length is unbounded. Events with a null key or time are dropped; duplicates are kept.
    """
    valid_df = events.filter(has_non_null_key(by) & F.col(identifier(time)).isNotNull())
    timeline = valid_df.select(
        build_key_column(by, valid_df),
        to_ticks(valid_df, time).alias("_tick"),
        F.struct("*").alias("_row"),
    )
    slices = TimeSlices.measure(timeline)
    gap_ticks = duration_to_ticks(gap, events, time)
    numbered = _number_sessions_within_slices(
        slices.with_slice(timeline, F.col("_row")), gap_ticks
    )
    if slices.hot_cuts:
        offsets = _compute_session_offsets(numbered.filter(slices.is_hot), gap_ticks)
        adjusted_number = F.expr("_number + coalesce(_before, 0)")
        numbered = numbered.join(offsets, ["_key", "_slice"], "left").withColumn(
            "_number", adjusted_number
        )
    return numbered.select(
        F.col("_row").withField("session_number", F.col("_number")).alias("_row")
    ).select("_row.*")


def aggregate_sessions(
    events: DataFrame,
    by: Sequence[str],
    time: str,
    gap: timedelta | int,
    /,
    **measures: str,
) -> DataFrame:
    """Return the start, end, event count and SQL ``measures`` of each session from :func:`assign_session_numbers`."""
    bounds = {
        "session_start": f"min({identifier(time)})",
        "session_end": f"max({identifier(time)})",
    }
    keys = [*map(identifier, by), "session_number"]
    return aggregate(
        assign_session_numbers(events, by, time, gap),
        keys,
        **bounds,
        events="count(*)",
        **measures,
    )


def _number_sessions_within_slices(sliced: DataFrame, gap_ticks: int) -> DataFrame:
    window_spec = "PARTITION BY _key, _slice ORDER BY _tick"
    is_session_start = f"coalesce(try_subtract(_tick, lag(_tick) OVER ({window_spec})) > {gap_ticks:d}, true)"
    running_count = f"count_if(_opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return sliced.selectExpr("*", f"{is_session_start} AS _opens").selectExpr(
        "*", f"{running_count} AS _number"
    )


def _compute_session_offsets(numbered: DataFrame, gap_ticks: int) -> DataFrame:
    """Compute the offset that converts each slice's local session numbers to per-key session numbers."""
    window_spec = "PARTITION BY _key ORDER BY _slice"
    continues_session = f"coalesce(try_subtract(first_tick, lag(last_tick) OVER ({window_spec})) <= {gap_ticks:d}, false)"
    return (
        aggregate(
            numbered,
            ["_key", "_slice"],
            first_tick="min(_tick)",
            last_tick="max(_tick)",
            own="max(_number)",
        )
        .selectExpr("*", f"own - int({continues_session}) AS opened")
        .selectExpr(
            "_key", "_slice", f"sum(opened) OVER ({window_spec}) - own AS _before"
        )
    )
