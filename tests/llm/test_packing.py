"""Tests for sequence packing: sequence validity, lower bounds and savings from exchange rounds."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import packing
from tests.llm.corpora import (
    as_ids,
    make_documents_df,
    library_ids,
    make_edge_case_rows,
)
from tests.support import make_df, collect_tuples


def optimal_bin_count(lengths, capacity):
    @cache
    def search(n_placed, loads):
        if n_placed == len(lengths):
            return len(loads)
        options = [
            (*loads[:i], load + lengths[n_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(n_placed + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return search(0, ())


def count_valid_sequences(packed_df, capacity):
    placements = collect_tuples(packed_df, "sequence_id", "offset", "length")
    for _, pieces in groupby(placements, key=lambda piece: piece[0]):
        _, offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len({sequence_id for sequence_id, _, _ in placements})


def make_pieces_df(spark, lengths):
    return make_df(spark, "doc_id bigint, length int", enumerate(lengths)).selectExpr(
        "*", "0 AS piece"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), min_size=1)
        )
    )
)
def test_lower_bound_never_exceeds_optimum(case):
    capacity, lengths = case[0], np.array(case[1][:8])
    n_bins = packing.best_fit_decreasing(lengths, capacity)[0].max() + 1
    assert (
        lengths.sum() / capacity
        <= packing.bin_count_lower_bound(lengths, capacity)
        <= optimal_bin_count(lengths, capacity)
        <= n_bins
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 10, 5), ([51] * 10, 10), ([70] * 4 + [31] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert (
        packing.bin_count_lower_bound(np.array(lengths), 100)
        == bound
        > -(-sum(lengths) // 100)
    )


def test_best_fit_assigns_each_item_to_fullest_bin_that_fits():
    bins, offsets = packing.best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 5, 0])


def test_exchanges_reduce_sequence_count_and_preserve_all_pieces(spark):
    rng = random.Random(11)
    lengths = [rng.randint(15, 60) for _ in range(3000)]
    pieces_df = make_pieces_df(spark, lengths).selectExpr(
        "*", "'kept' AS row", "'replaced' AS offset"
    )
    baseline_df, exchanged_df = (
        packing.pack_pieces(pieces_df, 100, partition_pieces=100, exchanges=n)
        for n in (0, 3)
    )
    assert (
        sum(lengths) / 100
        <= count_valid_sequences(exchanged_df, 100)
        < count_valid_sequences(baseline_df, 100)
    )
    assert collect_tuples(exchanged_df, "doc_id", "length", "row") == [
        (*piece, "kept") for piece in enumerate(lengths)
    ]


def test_edge_case_documents_split_only_at_capacity_and_are_recoverable_from_sequences(
    spark,
):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(
            make_documents_df(spark, make_edge_case_rows()), 64, end_id=0
        ),
        64,
    )
    expected = Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, ids in (
            (doc_id, [*library_ids(text), 0]) for doc_id, text in make_edge_case_rows()
        )
        for start in range(0, len(ids), 64)
    )
    rows = packed_df.collect()
    sequences = dict(
        collect_tuples(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(as_ids(row.ids))) for row in rows
        )
        == expected
    )
    assert count_valid_sequences(packed_df, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in rows
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(make_documents_df(spark, []), 64, end_id=0), 64
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(make_pieces_df(spark, [3, length]), 10)
