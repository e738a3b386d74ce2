"""Persistent per-batch metrics for streaming queries, primarily state size."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.frames import create_literal_df
from tallyworks.sources.filesystem import FileSystemPath

logger = logging.getLogger(__name__)

_LOG_ENTRY_TEMPLATE = "{:010d}.json"
_POLL_SECONDS = 5


class BatchLog:
    """An append-only log with one small, atomically written JSON file per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"batch bigint, {schema}"
        self._folder = FileSystemPath(spark, path)

    def entry(self, batch_id: int) -> dict[str, Any] | None:
        """Return a batch's metrics, or ``None`` if none were recorded."""
        filename = _LOG_ENTRY_TEMPLATE.format(batch_id)
        return (
            json.loads(self._folder.read_note(filename))
            if self._folder.has(filename)
            else None
        )

    def record(self, batch_id: int, **metrics: Any) -> None:
        """Record a batch's metrics. A replayed batch keeps its original entry."""
        if not self._folder.has(_LOG_ENTRY_TEMPLATE.format(batch_id)):
            self._folder.create_marker(
                _LOG_ENTRY_TEMPLATE.format(batch_id),
                json.dumps({"batch": batch_id} | metrics),
            )
            logger.info("Batch %d of %s: %s", batch_id, self._path, metrics)

    def read(self) -> DataFrame:
        """Return the log as a DataFrame with one row per batch."""
        if not self._folder.exists():
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.json(self._path, self._schema)


def get_state_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return a bounded-state stream's log of rows retained (``state_rows``) and evicted (``released_rows``) per batch."""
    return BatchLog(
        spark, f"{output_dir}/state_sizes", "state_rows bigint, released_rows bigint"
    )


def monitor_state_metrics(query: StreamingQuery, state_log: BatchLog) -> None:
    """Record Spark's state metrics in ``state_log``, blocking until the query terminates.

    Spark silently drops rows behind the watermark. If that happens, this stops the query and raises
    ``ValueError``. Metrics may be missing for a batch that completes just before the query fails.
    """
    last_batch_id, terminated = -1, False
    try:
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if (
                    progress.batchId <= last_batch_id
                    or "addBatch" not in progress.durationMs
                ):
                    continue
                last_batch_id, (state_metrics,) = (
                    progress.batchId,
                    progress.stateOperators,
                )
                state_log.record(
                    last_batch_id,
                    state_rows=state_metrics.numRowsTotal,
                    released_rows=state_metrics.numRowsRemoved,
                )
                if state_metrics.numRowsDroppedByWatermark:
                    raise ValueError(
                        f"Batch {last_batch_id} has rows whose state was released: loads arrived out of order"
                    )
    finally:
        query.stop()
