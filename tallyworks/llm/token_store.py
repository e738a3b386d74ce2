"""Random-access storage for tokenized corpora, compressed with one Re-Pair grammar per shard.

A store is a directory with two Parquet tables. ``shards`` has one row per shard, with its document IDs, document
lengths and grammar. Each task writes one ``part``, a range partition of the documents, with token offsets from 0.
``parts`` holds the global token offset of each partition. It is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.llm.grammar import Grammar
from tallyworks.llm.tasks import (
    build_binary_array,
    clean_text,
    lengths_to_offsets,
    slice_by_bytes,
)
from tallyworks.llm.tokenizing import ID_DTYPE, TextEncoder, read_tokenizer
from tallyworks.shipping import broadcast_value, ship_library

_SHARD_SCHEMA = """
    part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    terminals long, rules binary, lengths binary, sequence binary"""
_PART_SCHEMA = "part int, part_start long"
# Small row groups keep read batches small and let readers skip to a position. Grammars do not compress further.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
    "compression": "none",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 17,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the tokens to a new directory in ``doc_id`` order.

    Documents never span shards, and a shard is flushed once it reaches ``shard_tokens``. Null text is treated as
    empty and yields only ``end_id``. Null document IDs sort first, and rows with duplicate IDs are all written, in a
    deterministic order based on their text. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = broadcast_value(spark, TextEncoder(read_tokenizer(tokenizer_path)))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens, offset = [], 0, 0
        for batch in batches:
            for rows in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"])
            ):
                encoded = encoder.value.encode_texts(rows["text"], end_id)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoded.to_pylist()):
                    buffer.append((doc_id, np.frombuffer(ids, ID_DTYPE)))
                    buffered_tokens += len(buffer[-1][1])
                    if buffered_tokens >= shard_tokens:
                        yield _build_shard(buffer, offset)
                        buffer, buffered_tokens, offset = (
                            [],
                            0,
                            offset + buffered_tokens,
                        )
        if buffer:
            yield _build_shard(buffer, offset)

    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        clean_text("text").alias("text"),
        F.hash("text").alias("tie"),
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie", "text"
    )
    sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")
    sizes_df = aggregate(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"),
        ["part"],
        size="sum(n_tokens)",
    )
    sizes_df.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS part_start"
    ).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""

    def extract_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            ids = (
                Grammar.from_fields(shard)
                .extract(0, shard["n_tokens"])
                .astype(ID_DTYPE)
            )
            offsets = lengths_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_binary_array(ids, offsets),
                }
            )

    return _read_shards(spark, path).mapInArrow(
        extract_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token ``ids`` in ``[start, stop)``, as one row per overlapping shard with its own ``start`` offset.

    Only the partitions that contain the range are read, and only the grammar symbols that cover it are expanded.
    """

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            low = max(start - shard["start"], 0)
            high = min(stop - shard["start"], shard["n_tokens"])
            ids = Grammar.from_fields(shard).extract(low, high).astype(ID_DTYPE)
            yield pa.record_batch(
                {"start": [shard["start"] + low], "ids": [ids.tobytes()]}
            )

    endpoints = {"first": start, "last": stop - 1}
    bound_exprs = {
        name: f"coalesce(max(if(part_start <= {pos:d}, part, NULL)), 0)"
        for name, pos in endpoints.items()
    }
    part_range = aggregate(
        spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"), [], **bound_exprs
    ).first()
    shards_df = _read_shards(spark, path).filter(F.col("part").between(*part_range))
    overlapping_df = shards_df.filter(
        f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})"
    )
    return overlapping_df.mapInArrow(extract_spans, "start long, ids binary")


def _build_shard(
    documents: list[tuple[int | None, np.ndarray]], offset: int
) -> pa.RecordBatch:
    doc_ids, ids = zip(*documents)
    lengths = list(map(len, ids))
    metadata = {
        "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
        "offset": [offset],
        "n_tokens": [sum(lengths)],
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_lengths": [lengths],
    }
    grammar_fields = Grammar.compress(np.concatenate(ids)).to_fields()
    return pa.record_batch(
        metadata | {name: [value] for name, value in grammar_fields.items()}
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    ship_library(spark)
    # The parts table has one row per write task, so it is small enough to broadcast.
    parts_df = F.broadcast(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(parts_df, "part")
    )
    return shards_df.withColumn("start", F.expr("part_start + offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
