"""Test that Python workers release memory after processing each slice of texts."""

import re
from pathlib import Path

import pyarrow as pa

from tallyworks.llm.tasks import map_texts


def test_worker_releases_memory_after_each_slice(spark):
    retained_blocks = []

    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    def allocate_and_measure(_):
        rss_before = get_rss_mb()
        blocks = [b"x" * (50_000 + index) for index in range(4000)]
        # Retain a few blocks to fragment the heap, so trimming its top is not enough to release the memory.
        retained_blocks.extend(blocks[99::100])
        return pa.array([[rss_before, get_rss_mb()]], pa.list_(pa.int64()))

    texts_df = spark.range(2, numPartitions=1).selectExpr("'a text' AS text")
    rss_df = texts_df.select(
        map_texts("text", allocate_and_measure, "array<long>", slice_bytes=1)
    )
    ((_, rss_during),), ((rss_after, _),) = rss_df.collect()
    assert rss_after < rss_during - 150
