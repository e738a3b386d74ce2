"""Group misspellings under more frequent words at edit distance one.

Two distinct words are one insertion, deletion or substitution apart if and only if their lengths differ by at most
one and their common prefix and suffix lengths sum to at least the longer length minus one. Blocks of words are stored
as padded code point matrices, and each pair of blocks (a tile) is tested with a few vectorized comparisons.

Only tiles that can contain a match are generated. If two neighbours first differ within a window of positions, they
share the prefix before it and the suffix after it. Words are therefore grouped by a blocking key (``frame``) built
from that prefix and suffix, and the window of an oversized group is halved until the group is small enough. A word's
windows never overlap, so each pair is counted in exactly one group. A single-position window cannot be split, but its
group size is bounded by the size of the alphabet.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import (
    aggregate,
    get_shuffle_partitions,
    repartition_if_small,
    union_all,
)
from tallyworks.functions.quoting import identifier
from tallyworks.llm.tasks import get_binary_buffers, clean_text, lengths_to_offsets
from tallyworks.operators.joins import (
    detect_hot_keys,
    build_key_bitmap,
    salted_join,
    filter_by_bitmap,
)
from tallyworks.scratch import materialize, store
from tallyworks.shipping import ship_library

LATIN_LETTERS = "[A-Za-zÀ-ÿ]+"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_GROUP_KEYS = ["frame", "longer", "begin", "end"]
# Maximum number of words per tile side, and maximum number of code point comparisons per batch.
_BLOCK_SIZE = 64
_COMPARISONS_PER_BATCH = 1 << 22


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return one ``doc_id, word`` row per match of ``pattern`` in ``text``, lowercasing only A to Z.

    Null or empty texts produce no rows, and duplicate input rows are not deduplicated.
    """
    matches = F.regexp_extract_all(clean_text("text"), F.lit(pattern), 0)
    lowercase_expr = f"if(octet_length(run) = length(run), lower(run), translate(run, '{_ALPHABET.upper()}', '{_ALPHABET}'))"
    return docs.select("doc_id", F.explode(matches).alias("run")).selectExpr(
        "doc_id", f"{lowercase_expr} AS word"
    )


def count_words(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    column: str = "word",
) -> DataFrame:
    """Count each non-null ``word`` of at least ``min_length`` code points, keeping those with ``n >= min_count``."""
    words = occurrences.selectExpr(f"{identifier(column)} AS word").filter(
        F.length("word") >= min_length
    )
    return aggregate(words, ["word"], n="count(*)").filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, dominance: float = 2, group_size: int = 128
) -> DataFrame:
    """Return ``form, root, n, n_near`` and ``form_n`` for each distinct ``word`` with count ``n``.

    ``n_near`` is the number of neighbours at edit distance one. ``form`` is the most frequent neighbour, with ties
    broken by code point order, if its count ``form_n`` is at least ``dominance`` times the word's; otherwise both are
    null. ``root`` is the end of the chain of forms, or the word itself if it has no form. Null or empty words and
    those without a positive count are excluded. Long words are not truncated. ``group_size`` only affects performance.
    """
    if dominance <= 1:
        raise ValueError("A form must be commoner than its variants")
    words = store(
        vocabulary.selectExpr("word", "bigint(n) AS n").filter("word != '' AND n > 0"),
        "words",
    )
    ship_library(words.sparkSession)
    groups = _build_candidate_groups(
        repartition_if_small(words), group_size
    ).repartition(get_shuffle_partitions(words), "frame")
    sorted_groups = groups.sortWithinPartitions(*_GROUP_KEYS, F.desc("n"), "word")
    neighbours = sorted_groups.mapInArrow(
        _compare_groups,
        "word string, n bigint, near bigint, best string, best_n bigint",
    )
    best_expr = "min(if(near > 0, struct(-best_n AS rarity, best AS word), NULL))"
    word_stats = aggregate(
        union_all([neighbours, words]),
        ["word", "n"],
        n_near="coalesce(sum(near), 0)",
        best=best_expr,
    )
    dominant = F.when(-F.col("best.rarity") >= dominance * F.col("n"), F.col("best"))
    forms = word_stats.select(
        "word",
        dominant["word"].alias("form"),
        "n",
        "n_near",
        (-dominant["rarity"]).alias("form_n"),
    )
    return _resolve_roots(store(forms, "forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _build_candidate_groups(words: DataFrame, group_size: int) -> DataFrame:
    """Emit each word under every blocking key it could share with a neighbour, as both the longer and shorter word.

    Oversized groups are detected with a fixed-size bitmap. A false positive only causes an extra split.
    """
    entries = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS longer"
    )
    pending = _split_groups(entries.selectExpr("*", "0 AS begin", "longer AS end"))
    completed = []
    while True:
        completed.append(pending.filter("end - begin = 1"))
        splittable = pending.filter("end - begin > 1")
        oversized_bitmap = materialize(
            build_key_bitmap(
                splittable.groupBy("frame").count().filter(F.col("count") > group_size),
                "frame",
            )
        )
        if oversized_bitmap.isEmpty():
            return union_all([*completed, splittable])
        completed.append(
            filter_by_bitmap(splittable, oversized_bitmap, "frame", how="anti")
        )
        pending = store(
            _split_groups(filter_by_bitmap(splittable, oversized_bitmap, "frame")),
            "frames",
        )


def _split_groups(entries: DataFrame) -> DataFrame:
    midpoint_expr = "int((begin + end) DIV 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "longer",
        f"stack(2, begin, {midpoint_expr}, {midpoint_expr}, end) AS (begin, end)",
    )
    blocking_key_expr = (
        "xxhash64(longer, left(word, begin), right(word, longer - end)) AS frame"
    )
    return halves.filter("end > begin").selectExpr("*", blocking_key_expr)


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find neighbours in sorted batches, buffering the last group of each batch until it is complete."""
    buffered = None
    for batch in batches:
        entries = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = np.stack([entries[name].to_numpy() for name in _GROUP_KEYS])
        group_starts = np.flatnonzero(
            np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        )
        yield _find_neighbours(entries[: group_starts[-1]], group_starts)
        buffered = entries[group_starts[-1] :]
    if buffered is not None:
        yield _find_neighbours(buffered, np.array([0, len(buffered)]))


def _find_neighbours(
    entries: pa.RecordBatch, group_offsets: np.ndarray
) -> pa.RecordBatch:
    """For each word with neighbours in its group, return their number and the first, which is the most frequent."""
    words, counts = entries["word"], entries["n"]
    longer_lengths, begin, end = (entries[name].to_numpy() for name in _GROUP_KEYS[1:])
    code_points = (
        np.frombuffer(
            get_binary_buffers(words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        + 1
    )
    code_points = code_points.astype(np.min_scalar_type(code_points.max(initial=0)))
    build_matrices = partial(
        _build_padded_matrices,
        code_points,
        lengths_to_offsets(pc.utf8_length(words).to_numpy()),
    )
    neighbour_counts = np.zeros(len(words), np.int64)
    best_indices = np.full(len(words), len(words))
    for rows, columns in _iter_tiles(group_offsets, longer_lengths):
        width = longer_lengths[rows[0, 0]]
        first_rows = rows[0]
        prefix_len, suffix_len = map(
            _common_prefix_length,
            build_matrices(rows, width),
            build_matrices(columns, width),
        )
        single_edit = (
            (prefix_len + suffix_len >= width - 1)
            & (prefix_len >= begin[first_rows])
            & (prefix_len < end[first_rows])
        )
        single_edit &= (
            (rows[:, None] != columns) & (rows[:, None] >= 0) & (columns >= 0)
        )
        row, tile = np.nonzero(single_edit.any(axis=1))
        matches = single_edit[row, :, tile]
        np.add.at(neighbour_counts, rows[row, tile], matches.sum(axis=1))
        np.minimum.at(
            best_indices, rows[row, tile], columns[matches.argmax(axis=1), tile]
        )
    matched = np.flatnonzero(neighbour_counts)
    results = [
        words.take(matched),
        counts.take(matched),
        pa.array(neighbour_counts[matched]),
        words.take(best_indices[matched]),
        counts.take(best_indices[matched]),
    ]
    return pa.RecordBatch.from_arrays(results, ["word", "n", "near", "best", "best_n"])


def _iter_tiles(
    group_offsets: np.ndarray, longer_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each group's block pairs, batched by shape, as (position, tile) arrays of entry indices padded with -1."""
    sizes = np.diff(group_offsets)
    starts = group_offsets[:-1][sizes > 1]
    sizes = sizes[sizes > 1]
    block_sizes = np.minimum(2 ** np.ceil(np.log2(sizes)).astype(np.int64), _BLOCK_SIZE)
    block_sizes = np.minimum(
        block_sizes,
        np.maximum(
            np.sqrt(_COMPARISONS_PER_BATCH / longer_lengths[starts]).astype(np.int64), 1
        ),
    )
    for block_size, width in np.unique(
        np.stack([block_sizes, longer_lengths[starts]]), axis=1
    ).T:
        selected_groups = np.flatnonzero(
            (block_sizes == block_size) & (longer_lengths[starts] == width)
        )
        num_blocks = -(-sizes[selected_groups] // block_size)
        tile_groups = np.repeat(np.arange(len(selected_groups)), num_blocks**2)
        block_pairs = np.stack(
            np.divmod(
                np.arange(len(tile_groups))
                - lengths_to_offsets(num_blocks**2)[tile_groups],
                num_blocks[tile_groups],
            )
        )
        tiles_per_batch = max(
            _COMPARISONS_PER_BATCH // (block_size * block_size * width), 1
        )
        for offset in range(0, len(tile_groups), tiles_per_batch):
            batch_groups = selected_groups[
                tile_groups[offset : offset + tiles_per_batch]
            ]
            positions = (
                block_pairs[:, None, offset : offset + tiles_per_batch] * block_size
                + np.arange(block_size)[:, None]
            )
            yield tuple(
                np.where(
                    positions < sizes[batch_groups],
                    starts[batch_groups] + positions,
                    -1,
                )
            )


def _build_padded_matrices(
    code_points: np.ndarray, offsets: np.ndarray, block: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return forward and reversed code points for a batch of blocks, indexed by position and zero-padded to ``width``."""
    block = np.maximum(block, 0)
    position = np.arange(width)[:, None, None]
    start, stop = offsets[block], offsets[block + 1]
    in_bounds = position < stop - start
    return [
        code_points.take(indices, mode="clip") * in_bounds
        for indices in (start + position, stop - 1 - position)
    ]


def _common_prefix_length(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the common prefix length of every pair of words across two blocks. Padding never matches."""
    matches = (rows[:, :, None] == columns[:, None]) & (rows[:, :, None] != 0)
    stride = 1
    while stride < len(matches):
        matches[stride:] &= matches[:-stride]
        stride *= 2
    return matches.sum(axis=0, dtype=np.min_scalar_type(2 * len(matches)))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping: each unresolved word replaces its pointer with its target's pointer."""
    passthrough_cols = ["word", "form", "n", "n_near", "form_n"]
    pointers = forms.selectExpr(
        *passthrough_cols, "coalesce(form, word) AS root", "form IS NULL AS arrived"
    )
    resolved = []
    while True:
        resolved.append(pointers.filter("arrived"))
        unresolved = pointers.filter("NOT arrived")
        if unresolved.isEmpty():
            return union_all(resolved)
        targets = union_all([*resolved, unresolved]).selectExpr(
            "word AS root", "root AS onward", "arrived"
        )
        joined = salted_join(
            unresolved.drop("arrived"),
            targets,
            "root",
            detect_hot_keys(unresolved, "root"),
            spread_by="word",
        )
        pointers = store(
            joined.selectExpr(*passthrough_cols, "onward AS root", "arrived"), "roots"
        )
