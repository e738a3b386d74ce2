"""User-defined aggregations in three steps: compute partial summaries, merge them, and finalize the result.

Each task pre-aggregates its own rows, so only summaries are shuffled and groups can be of any size. Summaries are JSON
strings in a regular column, so they can be persisted and merged with later loads without rescanning old rows.
"""

import json
import typing
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import get_shuffle_partitions
from tallyworks.functions.quoting import identifier
from tallyworks.shipping import ship_library

# Any value that round-trips through JSON.
Summary = Any

_MAX_CHUNK_ROWS = 1 << 18
_MAX_CHUNK_BYTES = 32 << 20
_MAX_BUFFERED_SUMMARIES = 1024
_TASKS_PER_MERGE_BUCKET = 32


class Aggregation(ABC):
    """A mergeable aggregation. Its result must be independent of partitioning, within its stated error bound."""

    # Output schema of ``finish``. To be used as a KPI, it must return one row with a numeric ``value``.
    columns = "value double"

    @abstractmethod
    def partial(self, values: pa.Array) -> Summary:
        """Compute a partial summary from a non-empty array of non-null values."""

    @abstractmethod
    def merge(self, first: Summary, second: Summary) -> Summary:
        """Merge two summaries into one."""

    @abstractmethod
    def finish(self, summary: Summary) -> Sequence[Mapping[str, Any]]:
        """Return the result rows: one for a scalar aggregate, any number for a table function."""


def apply_aggregation(
    df: DataFrame, by: Sequence[str], value_col: Column | str, aggregation: Aggregation
) -> DataFrame:
    """Apply ``aggregation`` to each group's non-null values. Groups with only nulls produce no rows."""
    return finish(summarize(df, by, value_col, aggregation), aggregation)


def summarize(
    df: DataFrame, by: Sequence[str], value_col: Column | str, aggregation: Aggregation
) -> DataFrame:
    """Compute one ``summary`` per group of the non-nested columns ``by``. Null keys form their own group."""
    ship_library(df.sparkSession)
    keys = [f"key_{index}" for index in range(len(by) + 1)]
    values_df = (
        df.select(*map(identifier, by), F.lit(0), value_col)
        .toDF(*keys, "summary")
        .filter("summary IS NOT NULL")
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for table in _chunk_batches(batches):
            groups = table.group_by(keys, use_threads=False).aggregate(
                [("summary", "list")]
            )
            schema = table.schema.set(len(keys), pa.field("summary", pa.string()))
            for *key, value_list in zip(*groups.columns):
                key, summary = tuple(part.as_py() for part in key), aggregation.partial(
                    value_list.values
                )
                buffer[key] = (
                    aggregation.merge(buffer[key], summary)
                    if key in buffer
                    else summary
                )
                if len(buffer) >= _MAX_BUFFERED_SUMMARIES:
                    yield _to_record_batch(buffer, schema)
                    buffer = {}
        if buffer:
            yield _to_record_batch(buffer, schema)

    partials_df = values_df.mapInArrow(
        summarize_partition,
        values_df.withColumn("summary", F.lit(None).cast("string")).schema,
    )
    return merge_summaries(partials_df.drop(keys[-1]).toDF(*by, "summary"), aggregation)


def merge_summaries(summaries_df: DataFrame, aggregation: Aggregation) -> DataFrame:
    """Group by all columns except ``summary`` and merge each group's summaries sequentially.

    On a large cluster, a group's summaries are first split into buckets that are merged in parallel.
    """
    ship_library(summaries_df.sparkSession)

    # Spark only streams a group in batches if the function has this exact type annotation.
    def merge_group(
        batches: typing.Iterator[pa.RecordBatch],
    ) -> typing.Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        json_summaries = (
            text.as_py()
            for batch in chain([first_batch], batches)
            for text in batch["summary"]
        )
        merged_json = json.dumps(
            reduce(aggregation.merge, map(json.loads, json_summaries))
        )
        yield first_batch[:1].drop_columns("summary").append_column(
            "summary", pa.array([merged_json])
        )

    keys = [name for name in summaries_df.columns if name != "summary"]
    group_key = F.struct(*map(identifier, keys), F.lit(0).alias("_all")).alias("group")
    merged_df = summaries_df.select(group_key, "summary")
    for num_buckets in dict.fromkeys(
        [max(get_shuffle_partitions(summaries_df) // _TASKS_PER_MERGE_BUCKET, 1), 1]
    ):
        bucketed_df = merged_df.select(
            "group", (F.spark_partition_id() % num_buckets).alias("lane"), "summary"
        )
        merged_df = bucketed_df.groupBy("group", "lane").applyInArrow(
            merge_group, bucketed_df.schema
        )
    return merged_df.select("group.*", "summary").drop("_all")


def finish(summaries_df: DataFrame, aggregation: Aggregation) -> DataFrame:
    """Finalize each ``summary``, replacing it with its result rows."""
    ship_library(summaries_df.sparkSession)

    def finalize_batch(json_summaries: pa.Array) -> pa.Array:
        return pa.array(
            [
                json.dumps(aggregation.finish(json.loads(text)))
                for text in json_summaries.to_pylist()
            ],
            pa.string(),
        )

    result_json = F.arrow_udf(finalize_batch, "string")("summary")
    result_type = f"array<struct<{aggregation.columns}>>"
    return summaries_df.select(
        "*", F.inline(F.from_json(result_json, result_type, {"mode": "FAILFAST"}))
    ).drop("summary")


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer = [*buffer, batch]
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= _MAX_CHUNK_ROWS or num_bytes >= _MAX_CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_record_batch(
    summaries: Mapping[tuple, Summary], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(
        [
            *map(list, zip(*summaries)),
            [json.dumps(summary) for summary in summaries.values()],
        ],
        schema=schema,
    )
