"""Tests for GRU numerics and for document scores, using reference counts and held-out likelihood."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.gru import Network
from tallyworks.llm.language_model import ModelSettings, score_documents
from tallyworks.llm.tasks import lengths_to_offsets
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

SYMBOLS, END = 12, 3
SCORE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture(scope="module")
def network():
    """Return a network with random double-precision weights."""
    untrained = Network.untrained(np.arange(SYMBOLS, 0, -1) ** 2, END, hidden=4)
    return untrained.with_flat(
        np.random.default_rng(0).normal(size=len(untrained.flat()))
    )


def reference_scores(rows, is_held_out):
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    params = network.flat()
    window = (*rng.integers(SYMBOLS, size=(2, 6, 5)), rng.normal(size=(5, 4)))
    deltas = 1e-6 * np.eye(len(params))
    losses = [
        [
            network.with_flat(params + sign * delta).gradients(*window)[0]
            for sign in (1, -1)
        ]
        for delta in deltas
    ]
    actual = np.concatenate(
        [grad.ravel() for grad in network.gradients(*window)[1].values()]
    )
    assert actual == pytest.approx(np.subtract(*np.transpose(losses)) / 2e-6, abs=1e-5)


def test_next_symbol_probabilities_sum_to_one(network):
    texts = [[5, 1], *([5, 1, symbol] for symbol in range(SYMBOLS))]
    prefix, *continuations = network.log_likelihoods(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )
    assert np.exp(continuations - prefix).sum() == pytest.approx(1)


def test_hidden_state_carries_across_windows(network):
    text = np.random.default_rng(2).choice([0, 1, 7, 11], 40_000)
    single_window_loss = network.gradients(
        np.append(END, text[:-1])[:, None], text[:, None], np.zeros((1, 4))
    )[0]
    batch_log_likelihoods = network.log_likelihoods(
        np.append([4, 4], text), np.array([0, 2, 40_002])
    )
    assert batch_log_likelihoods[1] == pytest.approx(-single_window_loss, rel=1e-10)


@pytest.mark.parametrize(
    "settings", [ModelSettings(), ModelSettings(shortlist=5, common_words=50)]
)
def test_edge_case_counts_are_exact_regardless_of_broadcast_vocabulary_size(
    spark, settings
):
    rng = random.Random(12)
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(rng, 30, rng.choice(["aa", "bb"])).title())
        for n in range(30)
    ]
    actual = score_documents(
        make_documents_df(spark, rows), F.expr("doc_id % 4 = 0"), settings
    ).select(*SCORE_COLUMNS, "score")
    actual = actual.collect()
    assert_same_rows(
        [row[:-1] for row in actual],
        reference_scores(rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0),
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_averaged_replicas_learn_word_order_regardless_of_partitioning(spark):
    rng = random.Random(13)
    cycle = [f"w{index}" for index in range(20)]
    rows = [(n, " ".join((cycle * 4)[rng.randrange(20) :][:50])) for n in range(600)]
    docs_df = make_documents_df(
        spark,
        [*rows, (-1, " ".join(cycle * 2)), (-2, " ".join(rng.sample(cycle * 2, 40)))],
    )
    held_out = F.col("doc_id") < 0
    settings = ModelSettings(replica_tokens=8000)
    scores, coalesced_scores = (
        collect_tuples(
            score_documents(df, held_out, settings).filter("held_out"),
            "doc_id",
            "base_score",
            "score",
        )
        for df in (docs_df, docs_df.coalesce(1))
    )
    (_, base_score, shuffled_score), (_, _, ordered_score) = scores
    assert shuffled_score < base_score < base_score / 4 < ordered_score
    assert np.array(scores) == pytest.approx(np.array(coalesced_scores), rel=1e-5)


def test_rare_words_split_class_probability_by_count(spark):
    train_rows = [(n, "common " * 9) for n in range(9)] + [(9, "twice twice once")]
    docs_df = make_documents_df(
        spark, [*train_rows, (-3, "twice"), (-2, "once"), (-1, "never")]
    )
    single_class_settings = ModelSettings(
        shortlist=1, common_words=2, hashed_inputs=1, hashed_classes=1
    )
    scored_df = score_documents(docs_df, F.col("doc_id") < 0, single_class_settings)
    p_twice, p_once, p_never = (
        10**score
        for _, score in collect_tuples(scored_df.filter("held_out"), "doc_id", "score")
    )
    assert (p_twice / p_never, p_once / p_never) == pytest.approx((3, 2), rel=1e-4)


@pytest.mark.parametrize(
    "rows", [[], [(1, "all held out"), (2, None)]], ids=["empty", "untrained"]
)
def test_handles_empty_training_set(spark, rows):
    scored_df = score_documents(make_documents_df(spark, rows), F.lit(True))
    assert_same_rows(
        collect_tuples(scored_df.filter("score < 0"), *SCORE_COLUMNS),
        reference_scores(rows, lambda _: True),
    )


def test_rare_words_provide_and_depend_on_context(spark):
    train_rows = [(n, "red apple blue ocean " * 10) for n in range(300)]
    eval_texts = [
        "red apple",
        "red ocean",
        "red apple blue apple",
        "red apple blue ocean",
    ]
    docs_df = make_documents_df(spark, [*train_rows, *enumerate(eval_texts, -4)])
    no_shortlist = ModelSettings(shortlist=0, common_words=0)
    scores = collect_tuples(
        score_documents(docs_df, F.col("doc_id") < 0, no_shortlist).filter("held_out"),
        "doc_id",
        "score",
    )
    red_apple, red_ocean, blue_apple, blue_ocean = (score for _, score in scores)
    assert red_apple > red_ocean + 1 and blue_ocean > blue_apple + 1


def test_untrained_model_predicts_unigram_probabilities_for_all_classes(spark):
    rng = random.Random(15)
    frozen_settings = ModelSettings(shortlist=5, common_words=50, rate=0)
    rows = [(n, generate_text(rng, 40)) for n in range(40)]
    vocab_size = (
        len(
            {word for doc_id, text in rows if doc_id >= 5 for word in split_words(text)}
        )
        + 1
    )
    for row in score_documents(
        make_documents_df(spark, rows), F.col("doc_id") < 5, frozen_settings
    ).collect():
        smoothed_total = row.train_tokens + vocab_size
        expected = row.base_score + row.n_tokens * math.log10(
            (smoothed_total + 1) / (smoothed_total + frozen_settings.hashed_classes)
        )
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_log_likelihood_matches_reference_gru(network):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    text, w, state, expected = [5, 0, 11, 11, 7, END], network.weights, np.zeros(4), 0
    for prev_symbol, symbol in zip([END, *text], text):
        gate_inputs = [
            w["embedding"][prev_symbol] @ w["input"][gate] + w["gate_bias"][gate, 0]
            for gate in range(3)
        ]
        update, reset = (
            1 / (1 + np.exp(-gate_inputs[gate] - state @ w["recurrent"][gate]))
            for gate in range(2)
        )
        state = (1 - update) * state + update * np.tanh(
            gate_inputs[2] + reset * (state @ w["recurrent"][2])
        )
        class_id = sum(start <= symbol for start in network.class_starts) - 1
        class_start, class_end = network.class_starts[class_id : class_id + 2]
        p_within_class = softmax(
            (w["symbol"] @ state + w["symbol_bias"])[class_start:class_end]
        )[symbol - class_start]
        expected += math.log(
            softmax(w["class"] @ state + w["class_bias"])[class_id] * p_within_class
        )
    assert network.log_likelihoods(
        np.array(text), np.array([0, len(text)])
    ) == pytest.approx([expected])


@pytest.mark.parametrize("scale", [1, 40], ids=["usual", "extreme"])
def test_float32_matches_float64_regardless_of_output_weight_scale(network, scale):
    net64 = replace(
        network, weights=network.weights | {"symbol": network.weights["symbol"] * scale}
    )
    net32 = net64.with_flat(net64.flat().astype(np.float32))
    rng = np.random.default_rng(3)
    offsets = lengths_to_offsets(rng.integers(0, 6, 3000))
    texts = (rng.integers(SYMBOLS, size=offsets[-1]), offsets)
    assert net32.log_likelihoods(*texts) == pytest.approx(
        net64.log_likelihoods(*texts), rel=1e-5, abs=1e-5 * scale
    )
    window = rng.integers(SYMBOLS, size=(2, 6, 5))
    actual, expected = (
        net.gradients(*window, np.zeros((5, 4), net.flat().dtype))[1]
        for net in (net32, net64)
    )
    assert all(
        actual[name] == pytest.approx(expected[name], abs=1e-4 * scale)
        for name in expected
    )
