"""Inactivity alerts for users who have stopped sending, using keyed state with event-time timeouts.

A user's state is a list of activity intervals: the first and last day of each run of sends without a long gap. This is
enough to handle arbitrarily late rows, and it does not grow while the user stays active. Every interval is followed by
inactivity, and a timeout set for the next due alert raises it even if no rows arrive for the user.

Tasks pre-aggregate rows into intervals before the shuffle, so very active users do not become hot keys. Users are
hashed into a fixed number of groups, each with one state entry and timeout, which bounds the Python calls per batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyworks.shipping import ship_library
from tallyworks.sources.filesystem import FileSystemPath
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.streaming.progress import get_state_log, monitor_state_metrics
from tallyworks.streaming.runner import (
    StreamConfig,
    arrivals,
    make_idempotent_writer,
    start_stream,
)

_INTERVAL_COLUMNS = ["user_id", "first_day", "last_day"]
_PREAGGREGATED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_INTERVAL_COLUMNS, "loaded")]
)
_DAY_MS = 86_400_000
_MAX_BUFFERED_INTERVALS = 1 << 20
_STATE_GROUPS_FILE = "_STATE_GROUPS"
_STATUSES = np.array(["silent", "resumed", "withdrawn"], object)
_SILENT, _RESUMED, _WITHDRAWN = range(3)


@dataclass(frozen=True)
class InactivityAlerts:
    """Raises an alert on the day after ``quiet_days`` without a send, using the latest ``loaded_on`` as event time.

    The state has at most ``state_groups`` entries, a number fixed when the stream first starts. An entry takes 24 bytes
    per interval and is rewritten in full, so increase the number for more than about ten million users.
    """

    spark: SparkSession
    setup: StreamConfig
    quiet_days: int = 14
    state_groups: int = 1024

    def run(self) -> None:
        """Start or resume the stream and block until it terminates."""
        write_batch = make_idempotent_writer(self._table, self._table.upsert)
        query = start_stream(self._changes(), self.setup, write_batch, count_state=True)
        monitor_state_metrics(query, get_state_log(self.spark, self.setup.output_dir))

    def result(self) -> DataFrame:
        """Return all alerts except withdrawn ones: ``silent``, or ``resumed`` with the date of the next send."""
        return self._table.read().where("status != 'withdrawn'")

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.setup.output_dir}/alerts", ("user_id", "last_send")
        )

    def _state_key(self) -> str:
        """Return the SQL expression for a user's state group, which must stay the same across restarts."""
        checkpoint_dir = FileSystemPath(self.spark, self.setup.state_dir)
        id_block_expr = "user_id >> 8"
        if not checkpoint_dir.has(_STATE_GROUPS_FILE):
            if checkpoint_dir.has("offsets"):
                # Checkpoints created without the marker file have one state entry per block of consecutive IDs.
                return id_block_expr
            checkpoint_dir.create_marker(_STATE_GROUPS_FILE, f"{self.state_groups:d}")
        return f"pmod(xxhash64({id_block_expr}), {int(checkpoint_dir.read_note(_STATE_GROUPS_FILE))})"

    def _changes(self) -> DataFrame:
        """Build the stream of alert changes. Only marker rows have an event time, so the watermark drops no sends."""
        ship_library(self.spark)
        sends = arrivals(self.spark, self.setup, "message_sends").selectExpr(
            "user_id",
            "bigint(unix_date(send_date)) AS day",
            "bigint(unix_date(loaded_on)) AS loaded",
        )
        preaggregated = sends.mapInArrow(
            partial(_preaggregate_sends, quiet_days=self.quiet_days),
            ", ".join(f"{name} bigint" for name in _PREAGGREGATED_SCHEMA.names),
        )
        changes = (
            preaggregated.selectExpr(
                *_INTERVAL_COLUMNS,
                f"{self._state_key()} AS users",
                "timestamp_seconds(loaded * 86400) AS clock",
            )
            .withWatermark("clock", "0 seconds")
            .where("clock IS NULL")
            .groupBy("users")
            .applyInPandasWithState(
                partial(_update_alert_state, quiet_days=self.quiet_days),
                "user_id bigint, last_day int, next_day int, status string",
                "stretches binary, today int",
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return changes.selectExpr(
            "user_id",
            "date_from_unix_date(last_day) AS last_send",
            f"date_from_unix_date(last_day + {self.quiet_days + 1:d}) AS alert_on",
            "if(status = 'resumed', date_from_unix_date(next_day), NULL) AS resumed_on",
            "status",
        )


def merge_intervals(intervals: np.ndarray, quiet_days: int) -> np.ndarray:
    """Sort (user, first day, last day) rows and merge each user's intervals that are at most ``quiet_days`` apart."""
    if not len(intervals):
        return intervals
    user_id, first_day, last_day = intervals[
        np.lexsort((intervals[:, 1], intervals[:, 0]))
    ].T
    # Offset each user's days far past the previous user's so that one running maximum works for all users.
    user_offset = np.cumsum(np.append(False, user_id[1:] != user_id[:-1])) << 34
    running_max = np.maximum.accumulate(last_day + user_offset)
    start_indices = np.flatnonzero(
        np.append(True, (first_day + user_offset)[1:] - running_max[:-1] > quiet_days)
    )
    return np.column_stack(
        [
            user_id[start_indices],
            first_day[start_indices],
            np.maximum.reduceat(last_day, start_indices),
        ]
    )


def _preaggregate_sends(
    batches: Iterator[pa.RecordBatch], quiet_days: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sends as activity intervals, plus marker rows with the latest ``loaded`` day."""

    def merge_to_batch(chunks: list[np.ndarray]) -> pa.RecordBatch:
        intervals = merge_intervals(np.concatenate(chunks), quiet_days)
        return pa.record_batch(
            [*intervals.T, pa.nulls(len(intervals), pa.int64())],
            schema=_PREAGGREGATED_SCHEMA,
        )

    buffer = []
    for batch in batches:
        if (max_load_day := pc.max(batch["loaded"]).as_py()) is not None:
            yield pa.RecordBatch.from_pylist(
                [{"loaded": max_load_day}], _PREAGGREGATED_SCHEMA
            )
        user_id, day = (
            column.to_numpy()
            for column in batch.drop_columns("loaded").drop_null().columns
        )
        buffer.append(merge_intervals(np.column_stack([user_id, day, day]), quiet_days))
        if sum(map(len, buffer)) > _MAX_BUFFERED_INTERVALS:
            yield merge_to_batch(buffer)
            buffer = []
    if buffer:
        yield merge_to_batch(buffer)


def _update_alert_state(
    _: tuple, arrived: Iterator[pd.DataFrame], state: GroupState, quiet_days: int
) -> Iterator[pd.DataFrame]:
    """Update the state with new intervals or a later watermark, set the next timeout, and yield changed alerts."""
    serialized_intervals, previous_day = state.get if state.exists else (b"", 0)
    intervals = np.frombuffer(serialized_intervals, "<i8").reshape(-1, 3)
    watermark_day = state.getCurrentWatermarkMs() // _DAY_MS
    previous_alerts = _compute_due_alerts(intervals, previous_day, quiet_days)
    # On a timeout, Spark passes a row of nulls.
    if not state.hasTimedOut:
        new_intervals = (
            np.column_stack(
                [pdf[name].to_numpy(np.int64) for name in _INTERVAL_COLUMNS]
            )
            for pdf in arrived
        )
        intervals = _merge_new_intervals(intervals, new_intervals, quiet_days)
    state.update((intervals.astype("<i8").tobytes(), watermark_day))
    due_days = intervals[:, 2] + quiet_days + 1
    if (due_days > watermark_day).any():
        # Subtract 1 ms because a timeout fires only after the watermark has passed it.
        state.setTimeoutTimestamp(
            int(due_days[due_days > watermark_day].min()) * _DAY_MS - 1
        )

    user_id, last_day, next_day, status = _diff_alerts(
        previous_alerts, _compute_due_alerts(intervals, watermark_day, quiet_days)
    ).T
    if len(user_id):
        yield pd.DataFrame(
            {
                "user_id": user_id,
                "last_day": last_day,
                "next_day": next_day,
                "status": _STATUSES[status],
            }
        )


def _merge_new_intervals(
    intervals: np.ndarray, new_intervals: Iterator[np.ndarray], quiet_days: int
) -> np.ndarray:
    """Merge in new intervals, buffering them until they outnumber the existing ones to avoid frequent re-sorting."""
    buffer, pending_count = [intervals], 0
    for chunk in new_intervals:
        buffer.append(chunk)
        pending_count += len(chunk)
        if pending_count > len(buffer[0]):
            buffer = [merge_intervals(np.concatenate(buffer), quiet_days)]
            pending_count = 0
    return (
        merge_intervals(np.concatenate(buffer), quiet_days)
        if pending_count
        else buffer[0]
    )


def _compute_due_alerts(
    intervals: np.ndarray, as_of_day: int, quiet_days: int
) -> np.ndarray:
    """Return a (user, last send day, next send day, status) row for each alert due by ``as_of_day``."""
    user_id, first_day, last_day = intervals.T
    is_resumed = np.zeros(len(user_id), bool)
    is_resumed[:-1] = user_id[1:] == user_id[:-1]
    next_day = np.where(is_resumed, np.roll(first_day, -1), 0)
    status = np.where(is_resumed, _RESUMED, _SILENT)
    return np.column_stack([user_id, last_day, next_day, status])[
        last_day + quiet_days < as_of_day
    ]


def _diff_alerts(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    """Return new or changed alerts from ``current``, plus those found only in ``previous``, marked as withdrawn."""
    alerts = np.concatenate([previous, current])
    if not len(alerts):
        return alerts
    # The sort is stable, so an alert's previous version directly precedes its current one.
    sort_order = np.lexsort((alerts[:, 1], alerts[:, 0]))
    alerts = alerts[sort_order]
    equals_next = alerts[1:] == alerts[:-1]
    is_superseded = np.append(equals_next[:, :2].all(axis=1), False)
    is_unchanged = np.append(False, equals_next.all(axis=1))
    alerts[sort_order < len(previous), 2:] = 0, _WITHDRAWN
    return alerts[~is_superseded & ~is_unchanged]
