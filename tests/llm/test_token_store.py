"""Test lossless round trips through Re-Pair grammar compression and the token store."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tallyworks.llm.grammar import Grammar
from tallyworks.llm.token_store import read_documents, read_range, write_token_store
from tallyworks.session import configured
from tests.llm.corpora import (
    as_ids,
    make_documents_df,
    library_ids,
    make_edge_case_rows,
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 12)),
        max_size=12,
    ),
    st.data(),
)
def test_grammar_round_trips_arbitrary_ranges(phrases, data):
    ids = [symbol for phrase, repeats in phrases for symbol in phrase * repeats]
    grammar = Grammar.from_fields(
        Grammar.compress(np.array(ids, np.uint32), min_gain=0).to_fields()
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("phrase", [[7], [1, 2], list(range(70_000, 70_050))])
def test_repeats_compress_to_nested_rules_with_correct_lengths(phrase):
    grammar = Grammar.compress(np.array(phrase * 4096), min_gain=0)

    def get_expanded_length(symbol):
        return (
            1
            if symbol < grammar.terminals
            else sum(
                map(get_expanded_length, grammar.rules[symbol - grammar.terminals])
            )
        )

    assert len(grammar.sequence) + 2 * len(grammar.rules) < 300
    assert grammar.lengths.tolist() == [
        get_expanded_length(grammar.terminals + rule)
        for rule in range(len(grammar.rules))
    ]


def test_most_frequent_overlapping_pair_is_replaced_first():
    assert Grammar.compress(np.array([1, 2, 3] * 5 + [9, 2, 3, 8, 2, 3])).rules[
        0
    ].tolist() == [2, 3]


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            make_documents_df(spark, make_edge_case_rows()),
            path,
            end_id=2,
            shard_tokens=50,
        )
    return path


def test_documents_round_trip_in_doc_id_order(spark, store_dir):
    stored_rows = read_documents(spark, store_dir).orderBy("start").collect()
    expected = Counter(
        (doc_id, (*library_ids(text), 2)) for doc_id, text in make_edge_case_rows()
    )
    assert (
        Counter((row.doc_id, tuple(as_ids(row.ids))) for row in stored_rows) == expected
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(row.doc_id for row in stored_rows[1:]),
    ]


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 1), (20, 400), (30_000, 30_007), (5, 5), (-4, 10**9), (10**8, 10**9)],
)
def test_read_range_matches_slice_of_full_read(spark, store_dir, start, stop):
    all_ids = as_ids(
        b"".join(
            row.ids
            for row in read_documents(spark, store_dir).orderBy("start").collect()
        )
    )
    spans = sorted(read_range(spark, store_dir, start, stop).collect())
    assert as_ids(b"".join(span.ids for span in spans)) == all_ids[max(start, 0) : stop]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(make_documents_df(spark, []), str(tmp_path), end_id=2)
    assert (
        read_documents(spark, str(tmp_path)).collect()
        == read_range(spark, str(tmp_path), 0, 9).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            make_documents_df(spark, [(1, "more")]), str(tmp_path), end_id=2
        )
