"""Find and collapse consecutively repeated passages, such as those from looping generators and broken templates.

A run is a maximal span of words with smallest period q and length at least 2q. When it is shifted by q, at least q
of its words match, and they contain an aligned block of ``2 ** k`` words for any k with ``2 ** (k + 1) <= q + 1``.
Each dyadic block is therefore searched for in the neighbouring windows, two to four block lengths to its right
(internal pattern matching; Kociumaka et al., 2015). Each query returns an arithmetic progression whose terms are the
candidate periods. Extending a candidate in both directions either yields the run or rules it out.

Texts are processed independently, so no shuffle is needed. A text of n words has O(n log n) candidates, and its
index takes about ``8 log2 n`` bytes per word.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.suffix_index import SuffixIndex
from tallyworks.llm.tasks import Words, map_texts, lengths_to_offsets

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
# Texts are indexed together in slices small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def find_periodic_runs(text: Column | str, min_length: int = 12) -> Column:
    """Return a struct with a text's ``runs`` of at least ``min_length`` words and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``, a ``length``
    and its smallest ``period``; runs may overlap or nest, and are sorted by start, then period. ``collapsed`` drops
    every word that lies in a run past its first period and joins the rest with single spaces. A null text is treated
    as empty: it has no runs and collapses to the empty string. Texts are searched in full regardless of length.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words")
    return map_texts(
        text,
        partial(_analyse_texts, min_length=min_length),
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Collapse each ``text`` that has runs. Other texts, including nulls, are unchanged, and no rows are dropped."""
    runs_df = docs.select(
        F.struct("*").alias("row"),
        find_periodic_runs("text", min_length).alias("found"),
    )
    text = F.expr("if(size(found.runs) > 0, found.collapsed, row.text)")
    return runs_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def longest_run(runs: Column | str) -> Column:
    """Return a text's longest run, breaking ties by smallest start, then period, or null if it has no runs."""
    ranked = F.transform(
        runs,
        lambda run: F.struct((-run["length"]).alias("shortness"), run.alias("run")),
    )
    return F.array_min(ranked)["run"]


def _analyse_texts(texts: pa.Array, min_length: int) -> pa.StructArray:
    words = Words.of(texts)
    symbols, word_positions, sentinel_positions = _concat_with_sentinels(words)
    start, end, period = _find_runs(SuffixIndex(symbols), min_length)

    run_offsets = np.searchsorted(start, sentinel_positions)
    text_start = np.repeat(sentinel_positions[:-1] + 1, np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [start - text_start, end - start, period], ["start", "length", "period"]
    )

    coverage_delta = np.bincount(start + period, minlength=len(symbols)) - np.bincount(
        end, minlength=len(symbols)
    )
    kept_indices = np.flatnonzero(np.cumsum(coverage_delta)[word_positions] == 0)
    kept_words = _lists(
        np.searchsorted(kept_indices, words.offsets),
        words.vocabulary.take(words.codes[kept_indices]),
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", words.vocabulary.type))
    return pa.StructArray.from_arrays(
        [_lists(run_offsets, runs), collapsed], ["runs", "collapsed"]
    )


def _concat_with_sentinels(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate all texts with unique sentinels around each; return the symbols, word and sentinel positions.

    No two texts share a symbol, so a block can only match within its own text.
    """
    text_ids = np.arange(len(words.offsets))
    word_text_ids = np.repeat(text_ids[:-1], words.counts)
    word_positions = np.arange(len(word_text_ids)) + word_text_ids + 1
    sentinel_positions = words.offsets + text_ids
    symbols = np.empty(len(word_positions) + len(sentinel_positions), np.int64)
    symbols[word_positions], symbols[sentinel_positions] = (
        word_text_ids * len(words.vocabulary) + words.codes,
        -1 - text_ids,
    )
    return symbols, word_positions, sentinel_positions


def _find_runs(index: SuffixIndex, min_length: int) -> np.ndarray:
    """Return the runs as stacked arrays of starts, ends and periods, sorted by start, then period."""
    block, period = _find_candidates(index, min_length)
    start = block - index.common_suffix(block, block + period)
    end = block + period + index.common_prefix(block, block + period)
    runs = np.stack([start, end, period])[
        :, end - start >= np.maximum(2 * period, min_length)
    ]
    # Deduplicate: the same span is found from several blocks and at multiples of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_candidates(
    index: SuffixIndex, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block that recurs in a neighbouring window, paired with each possible smallest period."""
    block, low, high, width, begin, end = _build_range_queries(index, min_length)
    first, step, count = index.occurrences(low, high, begin, end)
    # If the text has period ``step`` from the block to its last occurrence, later terms are just multiples of it.
    multi_match = np.flatnonzero(count > 1)
    required_lcp = (first + (count - 2) * step + width - block)[multi_match]
    count[
        multi_match[
            index.common_prefix(block[multi_match], (block + step)[multi_match])
            >= required_lcp
        ]
    ] = 1
    query_idx = np.repeat(np.arange(len(count)), count)
    term_idx = np.arange(len(query_idx)) - lengths_to_offsets(count)[query_idx]
    return block[query_idx], (first - block)[query_idx] + term_idx * step[query_idx]


def _build_range_queries(index: SuffixIndex, min_length: int) -> np.ndarray:
    """Return stacked arrays of block positions, suffix-array ranges, block widths and search windows.

    Even in the shortest run, half of ``min_length`` words match after the shift, so narrower blocks are skipped.
    """
    first_level = (((min_length + 1) // 2 + 1) // 2).bit_length() - 1
    queries = [np.empty((6, 0), np.int64)]
    min_distance = 1
    for level in range(first_level, index.levels):
        (block, low, high), width = index.repeated_blocks(level), 1 << level
        distance_limit = 4 * width - 1
        for distance in range(min_distance, distance_limit, width):
            window = (block + distance, block + min(distance + width, distance_limit))
            queries.append(
                np.stack([block, low, high, np.full_like(block, width), *window])
            )
        min_distance = distance_limit
    return np.concatenate(queries, axis=1)


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
