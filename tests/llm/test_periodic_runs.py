"""Test periodic run detection and the suffix index against brute-force implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.periodic_runs import (
    _analyse_texts,
    collapse_runs,
    longest_run,
    find_periodic_runs,
)
from tallyworks.llm.suffix_index import WaveletTree
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    reference_periodic_runs,
    generate_text,
)
from tests.support import collect_tuples


def run_periodic_analysis(texts, min_length=12):
    results = _analyse_texts(pa.array(texts, pa.string()), min_length).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in results
    ]


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_range_successor_matches_linear_scan():
    rng = np.random.default_rng(1)
    values, (low, high) = rng.permutation(64), np.sort(
        rng.integers(0, 65, (2, 500)), axis=0
    )
    bounds = rng.integers(0, 65, 500)
    expected = [
        min((v for v in values[a:b] if v >= bound), default=-1)
        for a, b, bound in zip(low, high, bounds)
    ]
    assert WaveletTree(values, 64).successor(low, high, bounds).tolist() == expected


repeats_strategy = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=17), st.integers(1, 9)), max_size=5
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(repeats_strategy, st.integers(1, 3)), min_size=1, max_size=3),
    st.sampled_from([2, 3, 5, 12, 13, 30]),
)
def test_periodic_runs_match_brute_force(text_specs, min_length):
    texts = [
        " ".join("".join(unit * count for unit, count in parts) * repeats)
        for parts, repeats in text_specs
    ]
    assert run_periodic_analysis(texts, min_length) == [
        reference_periodic_runs(text, min_length) for text in texts
    ]


@pytest.mark.parametrize(
    "letters",
    [fibonacci_word(700), "ab" * 150 + "a" + "ab" * 150, "a" * 300 + "b" + "a" * 300],
)
def test_highly_repetitive_texts_match_brute_force(letters):
    text = " ".join(letters)
    assert run_periodic_analysis([text]) == [reference_periodic_runs(text)]


@pytest.mark.parametrize("period", [1, 5, 6, 7, 14, 15, 30, 31, 62, 63])
def test_detects_minimum_length_run_at_every_offset(period):
    length = max(12, 2 * period)
    for num_words, is_run in ((length, True), (length - 1, False)):
        periodic_words = [f"w{i % period}" for i in range(num_words)]
        texts = [
            " ".join([*map(str, range(start)), *periodic_words]) for start in range(40)
        ]
        assert [runs for runs, _ in run_periodic_analysis(texts)] == [
            [(start, length, period)] * is_run for start in range(40)
        ]


def test_collapses_long_single_word_run():
    assert run_periodic_analysis(["go " * 400_000 + "stop"]) == [
        ([(0, 400_000, 1)], "go stop")
    ]


def test_handles_edge_cases_and_empty_input(spark):
    passage = generate_text(random.Random(3), 900)
    rows = [
        *make_edge_case_rows(),
        (50, f"before {passage}\n{passage}\t{passage} after"),
    ]
    docs = make_documents_df(spark, rows)
    actual = docs.select("text", find_periodic_runs("text").alias("found")).collect()
    assert len(actual) == len(rows)
    assert all(
        ([tuple(run) for run in runs], collapsed) == reference_periodic_runs(text)
        for text, (runs, collapsed) in actual
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert collect_tuples(collapsed_df) == collect_tuples(
        make_documents_df(spark, [*rows[:-1], (50, f"before {passage} after")])
    )
    assert collapse_runs(make_documents_df(spark, [])).collect() == []


def test_longest_run_returns_first_on_tie(spark):
    docs = make_documents_df(
        spark, [(1, "x " * 12 + "a b " * 7 + "y " * 14), (2, "no runs")]
    )
    result_df = docs.select("doc_id", longest_run(find_periodic_runs("text")["runs"]))
    assert collect_tuples(result_df) == [(1, (12, 14, 2)), (2, None)]
