"""Run streaming aggregations from a file source into a keyed table."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.frames import aggregate
from tallyworks.session import configured
from tallyworks.sources.filesystem import FileSystemPath
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.warehouse import SCHEMAS

# A foreachBatch callback that takes the micro-batch DataFrame and its batch ID.
BatchWriter = Callable[[DataFrame, int], None]

_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Paths and trigger settings for a stream. All directories must be on shared storage.

    Attributes:
        inbox: Input directory where Parquet files arrive.
        output_dir: Directory of the result table.
        state_dir: Checkpoint directory. Restarting with the same directory resumes the stream.
        files_per_batch: Maximum number of files per batch, which limits batch size after long downtime.
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the stream processes all available
            files and stops.
        state_partitions: Number of state partitions; defaults to the number of shuffle partitions. Each
            writes one file per batch. Spark fixes the number when the stream first starts.
    """

    inbox: str
    output_dir: str
    state_dir: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains one row of metrics per ``keys`` from new rows of the warehouse table ``source``.

    Each batch's output from ``summarize`` is upserted. If ``totals`` is set, it is instead merged with the stored
    rows using those SQL aggregates; totals with a leading underscore are stored but omitted from the result.
    By default each batch rewrites the whole table, which suits small tables such as daily metrics. For large ones,
    increase ``compact_every`` so that batches between compactions write only changed rows. ``per_batch`` applies a
    final transformation to each batch, for operations that a streaming plan does not support.
    """

    source: str
    keys: tuple[str, ...]
    summarize: Callable[[DataFrame], DataFrame]
    totals: Mapping[str, str] | None = None
    compact_every: int = 1
    per_batch: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(self, spark: SparkSession, config: StreamConfig) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        table = KeyedTable(spark, config.output_dir, self.keys, self.compact_every)
        write_batch = make_idempotent_writer(table, partial(self._store, table))
        return start_stream(
            self.summarize(arrivals(spark, config, self.source)), config, write_batch
        )

    def run(self, spark: SparkSession, config: StreamConfig) -> DataFrame:
        """Start the stream, block until it terminates, and return its result."""
        self.start(spark, config).awaitTermination()
        return self.result(spark, config.output_dir)

    def result(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the metrics as of the last completed batch. Safe to call while the stream is running."""
        stored_df = KeyedTable(spark, output_dir, self.keys).read()
        return stored_df.drop(
            *(name for name in stored_df.columns if name.startswith("_"))
        )

    def _store(self, table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals:
            table.add(self.per_batch(batch_df), batch_id, self.totals)
        else:
            table.upsert(self.per_batch(batch_df), batch_id)


def arrivals(spark: SparkSession, config: StreamConfig, source: str) -> DataFrame:
    """Read the input files as a stream, oldest first, using the declared schema of the warehouse table ``source``."""
    reader = spark.readStream.schema(SCHEMAS[source]).option(
        "maxFilesPerTrigger", config.files_per_batch
    )
    return reader.parquet(config.inbox)


def start_stream(
    stream_df: DataFrame,
    config: StreamConfig,
    write_batch: BatchWriter,
    count_state: bool = False,
) -> StreamingQuery:
    """Start or resume a query that passes each batch's new or updated rows to ``write_batch``.

    ``count_state`` makes Spark track the number of state rows, at the cost of one lookup per row written.
    """
    trigger_options = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", config.state_dir)
        .trigger(**trigger_options)
    )
    spark_conf = (
        {"spark.sql.shuffle.partitions": str(config.state_partitions)}
        if config.state_partitions
        else {}
    )
    if count_state:
        spark_conf[_TRACK_STATE_ROWS_KEY] = "true"
    # A streaming query copies the session configuration when it starts.
    with _start_lock, configured(stream_df.sparkSession, spark_conf):
        return writer.foreachBatch(write_batch).start()


def make_idempotent_writer(table: KeyedTable, write_batch: BatchWriter) -> BatchWriter:
    """Wrap ``write_batch`` to skip an already written batch that Spark replays after a restart.

    ``write_batch`` must publish the batch to ``table`` as its final step.
    """

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        last_version = table.last_version()
        _validate_table_matches_checkpoint(table, last_version, batch_id)
        if last_version == batch_id:
            # The rows are already written, but Spark only commits a batch's state once the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return write_if_new


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every copy of a row to a single task, whereas an aggregation combines them
    before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp and stays the same on replay.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    distinct_df = aggregate(
        timestamped_df, stream_df.columns, _is_new="min(_batch_time) = max(_batch_time)"
    )
    return distinct_df.filter("_is_new").drop("_is_new")


def _validate_table_matches_checkpoint(
    table: KeyedTable, last_version: int | None, batch_id: int
) -> None:
    """Raise if the table and checkpoint do not match, which would silently lose or double-count rows."""
    table_dir = FileSystemPath(table.spark, table.path)
    owner_marker = (
        f"_STREAM-{table.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    if last_version is None and not table_dir.has(owner_marker):
        table_dir.create_marker(owner_marker)
    if not table_dir.has(owner_marker):
        raise RuntimeError(
            f"{table.path} was written by a stream with another state folder"
        )
    if last_version not in (batch_id, batch_id - 1 if batch_id else None):
        raise RuntimeError(
            f"{table.path} is at batch {last_version}, which does not fit a stream at batch {batch_id}"
        )
