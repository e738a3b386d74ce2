"""Tests for line deduplication against a brute-force reference that compares each line with all earlier lines."""

import mmap
import os
import random
import re
import sys
from fractions import Fraction

import pytest

from tallyworks.llm import line_dedup
from tallyworks.llm.line_dedup import remove_similar_lines
from tallyworks.session import configured
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.support import get_executed_plan, collect_tuples


def reference_line_dedup(rows, threshold):
    seen = set()
    results = []
    min_similarity = Fraction(str(threshold))
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), []
        for index, line in enumerate(lines):
            words = frozenset(re.findall(r"\S+", line.lower(), re.ASCII))
            if words and any(
                len(words & other) >= min_similarity * len(words | other)
                for other in seen
            ):
                removed.append(index)
            seen.add(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, text and deduped_text, removed))
    return results


def run_line_dedup(spark, rows, threshold=0.8):
    return collect_tuples(
        remove_similar_lines(make_documents_df(spark, rows), threshold, "removed"),
        "doc_id",
        "text",
        "removed",
    )


@pytest.mark.parametrize(("threshold", "vocabulary"), [(0.8, 14), (0.5, 40), (1, 6)])
def test_matches_reference_on_random_lines_from_small_vocabulary(
    spark, threshold, vocabulary
):
    rng = random.Random(6)
    words = [f"w{index}" for index in range(vocabulary)]

    def generate_line():
        return rng.choice(" \t").join(rng.choices(words, k=rng.randint(0, 18)))

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for doc_id in range(200)
    ]
    assert run_line_dedup(spark, rows, threshold) == reference_line_dedup(
        rows, threshold
    )


def test_keeps_below_threshold_lines_in_large_near_duplicate_cluster(spark):
    rng = random.Random(7)
    original = [f"w{index}" for index in range(30)]

    def make_variant(variant_id):
        changed = rng.sample(range(30), 1 if variant_id % 20 else 4)
        return " ".join(
            f"new{variant_id}-{i}" if i in changed else word
            for i, word in enumerate(original)
        )

    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(3000)]
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows, 0.8)


def test_near_threshold_pairs_of_varying_size_with_default_shuffle_partitions(spark):
    rng, rows = random.Random(9), []
    for size in range(30, 100):
        for n_dropped in (size // 5, size // 5 + 1):
            words = [f"w{size}-{n_dropped}-{index}" for index in range(size)]
            rows += enumerate(
                rng.sample([" ".join(words), " ".join(words[n_dropped:])], 2), len(rows)
            )
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        actual = run_line_dedup(spark, rows)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    assert actual == reference_line_dedup(rows, 0.8)
    assert sum(len(removed) for _, _, removed in actual) == 70


def test_handles_edge_case_texts_boundary_similarities_and_long_lines(spark):
    long_line = " ".join(f"w{index}" for index in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d\r\n\nD  C B A e\na b c x\n",
        long_line,
        f"{long_line} more\nown line",
    ]
    rows = list(enumerate(texts))
    actual = run_line_dedup(spark, rows)
    assert actual == reference_line_dedup(rows, 0.8)
    assert [row[1:] for row in actual[-3::2]] == [
        ("a b c d\r\n\na b c x\n", [2]),
        ("own line", [0]),
    ]


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    new_line = generate_text(random.Random(8), 9)
    docs_df = make_documents_df(
        spark,
        [
            (None, "first"),
            (1, f"first\n{new_line}"),
            (1, f"first\n{new_line}"),
            (1, "other"),
            (2, "first"),
        ],
    )
    result_df = remove_similar_lines(docs_df, drop_blank=True)
    extras = ("extra",) * len(CONFLICTING_COLUMNS)
    assert result_df.columns == docs_df.columns
    assert collect_tuples(result_df) == [
        (None, "first", *extras),
        *sorted((1, text, *extras) for text in (new_line, new_line, "other")),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert run_line_dedup(spark, []) == []
    with pytest.raises(ValueError, match="threshold"):
        run_line_dedup(spark, [], threshold=0)


@pytest.mark.parametrize(
    ("threshold", "sizes"), [(0.8, range(44, 66)), (0.3, range(1, 22))]
)
def test_large_buckets_on_both_sides_of_word_pair_limit(
    spark, monkeypatch, threshold, sizes
):
    monkeypatch.setattr(line_dedup, "_CROWD_SIZE", 1)
    monkeypatch.setattr(line_dedup, "_EARLIEST", 0)
    rng, texts = random.Random(10), []
    for cluster_id in range(150):
        words = [f"w{cluster_id}-{index}" for index in range(rng.choice(sizes))]
        texts += [
            " ".join(
                rng.sample(words, rng.randint(int(threshold * len(words)), len(words)))
            )
            for _ in range(4)
        ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert run_line_dedup(spark, rows, threshold) == reference_line_dedup(
        rows, threshold
    )


def test_deduplicates_document_with_many_lines(spark):
    lines = [f"line {index}" for index in range(150_000)]
    [(_, text, removed)] = run_line_dedup(
        spark, [(1, "\n".join(lines + lines[:50_000]))]
    )
    assert text == "\n".join(lines) and removed == list(range(150_000, 200_000))


def test_case_mapping_override_does_not_affect_concurrent_queries(spark, monkeypatch):
    conf_key = "spark.sql.icu.caseMappings.enabled"
    original_store = line_dedup.store
    conf_values = set()

    def store_spy(df, label):
        conf_values.add((spark.conf.get(conf_key), df.sparkSession.conf.get(conf_key)))
        return original_store(df, label)

    monkeypatch.setattr(line_dedup, "store", store_spy)
    assert run_line_dedup(spark, [(1, "Été CHAUD\nété chaud")]) == [
        (1, "Été CHAUD", [1])
    ]
    assert conf_values == {("true", "false")}


def test_preserves_case_mapping_applied_by_caller(spark):
    # ICU and the JVM capitalize a ligature differently.
    rows = [(1, "a \ufb01ne text"), (2, "a \ufb01ne text")]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "doc_id", "initcap(text) AS text"
    )
    assert collect_tuples(remove_similar_lines(docs_df)) == [
        (1, "A Fine Text"),
        (2, ""),
    ]


def test_only_potentially_nondeterministic_input_is_materialized(spark, tmp_path):
    make_documents_df(spark, [(1, "text")]).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    deterministic_dfs = [
        docs_df,
        docs_df.select("doc_id", "text").where("length(text) > 1"),
    ]
    nondeterministic_dfs = [
        docs_df.where("text ILIKE 't%'"),
        docs_df.selectExpr("doc_id", "uuid() AS text"),
        docs_df.selectExpr(
            *(f"{index} AS c{index}" for index in range(40)), "upper(text) AS text"
        ),
    ]
    assert not any(map(line_dedup._may_be_nondeterministic, deterministic_dfs))
    assert all(map(line_dedup._may_be_nondeterministic, nondeterministic_dfs))


def test_small_cluster_needs_one_word_set_comparison_per_duplicate(spark, monkeypatch):
    original_join = line_dedup.salted_join
    pair_counts = []

    def join_spy(pairs_df, lookup_df, *args):
        if "other_words" in lookup_df.columns:
            pair_counts.append(pairs_df.count())
        return original_join(pairs_df, lookup_df, *args)

    monkeypatch.setattr(line_dedup, "salted_join", join_spy)
    common_prefix = " ".join(f"w{index}" for index in range(30))
    rows = [(doc_id, f"{common_prefix} own{doc_id}") for doc_id in range(20)]
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows, 0.8)
    assert sum(pair_counts) == 19


def test_checks_remaining_candidates_when_first_does_not_match(spark, monkeypatch):
    monkeypatch.setattr(line_dedup._JaccardBounds, "filters", "true")
    rng = random.Random(11)
    words = [f"w{index}" for index in range(16)]
    rows = [
        (doc_id, rng.choice([" ", "  "]).join(rng.sample(words, rng.randint(6, 12))))
        for doc_id in range(100)
    ]
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows, 0.8)


def test_single_byte_frequency_masks_order_rarest_words_first(spark):
    hashes_expr = (
        "array(xxhash64('everywhere'), xxhash64('often', id % 5), xxhash64('once', id))"
    )
    hashed_df = spark.range(200).selectExpr("id AS place", f"{hashes_expr} AS hashes")
    assert (
        hashed_df.select(line_dedup._build_frequency_masks(hashed_df)).dtypes[0][1]
        == "array<tinyint>"
    )
    word_sets_df = line_dedup._build_distinct_word_sets(
        hashed_df, line_dedup._JaccardBounds(1, 2)
    )
    assert collect_tuples(
        word_sets_df.selectExpr(*(f"count(DISTINCT prefix[{i}])" for i in range(3)))
    ) == [(200, 5, 1)]


def test_freed_off_heap_memory_is_returned_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000
    blocks = [platform.allocateMemory(block_size) for _ in range(2000)]
    for block in blocks:
        platform.copyMemory(None, blocks[0], None, block, block_size)
    # Keep a few blocks allocated so libc cannot simply trim the top of the heap.
    live_blocks = blocks[99::100]
    freed_blocks = set(blocks) - set(live_blocks)
    for block in freed_blocks:
        platform.freeMemory(block)

    rows = [(1, "one two three"), (2, "three two one")]
    try:
        assert run_line_dedup(spark, rows) == reference_line_dedup(rows, 0.8)
        with open(
            f"/proc/{spark.sparkContext._gateway.proc.pid}/pagemap", "rb"
        ) as pagemap:
            entries = [
                os.pread(
                    pagemap.fileno(), 8, (block + block_size // 2) // mmap.PAGESIZE * 8
                )
                for block in freed_blocks
            ]
    finally:
        for block in live_blocks:
            platform.freeMemory(block)
    resident_pages = sum(
        int.from_bytes(entry, sys.byteorder) >> 63 for entry in entries
    )
    assert resident_pages < len(freed_blocks) / 2
