"""Test the pairwise quality ranker and its quantile threshold."""

import random
import tracemalloc

import numpy as np
import pytest

from tallyworks.llm import quality
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import make_df, collect_tuples

# Transformations that produce synthetic low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 30),
)


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus in which every fourth document is corrupted."""
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(10, 200)) for _ in range(200)]
    return make_documents_df(
        spark,
        [
            (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
            for n, text in enumerate(texts)
        ],
    )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows).selectExpr(
        "*", "'extra' AS text", "0 AS strength"
    )


@pytest.fixture(scope="module")
def marks(spark):
    invalid_labels = [(None, 1), (150, None), (151, 7), (153, 0), (153, 1), (999, 0)]
    return make_labels_df(
        spark, [(n, int(n % 4 > 0)) for n in range(100)] * 2 + invalid_labels
    )


@pytest.fixture(scope="module")
def ranker(docs, marks):
    return quality.fit_ranker_from_labels(docs, marks, max_examples=20)


def collect_accepted_docs(docs, ranker, threshold):
    return collect_tuples(docs.filter(threshold.accepts(ranker.strength("text"))))


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    first, second = rng.normal(size=(2, 40_000, 3))
    first_wins = ((first - second) @ true_weights > rng.logistic(size=len(first)))[
        :, None
    ]
    ranker = quality.Ranker.fit(
        np.where(first_wins, first, second),
        np.where(first_wins, second, first),
        penalty=1e-6,
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.06)


def test_drops_unlabelled_low_quality_docs_and_preserves_clean_rows(
    docs, ranker, marks
):
    threshold = quality.fit_threshold_from_labels(ranker.rate(docs), marks)
    assert collect_accepted_docs(docs, ranker, threshold) == collect_tuples(
        docs.filter("doc_id % 4 > 0")
    )
    assert threshold.quantile == 0.25


@pytest.mark.parametrize("quantile", [0, 0.1, 0.5, 1])
def test_quantile_threshold_rejects_expected_fraction(docs, ranker, quantile):
    threshold = quality.threshold_at_quantile(ranker.rate(docs), quantile)
    assert len(collect_accepted_docs(docs, ranker, threshold)) == round(
        200 * (1 - threshold.quantile)
    )
    assert quantile - 0.02 <= threshold.quantile <= quantile


def test_accepts_all_documents_tied_at_threshold(spark, ranker):
    duplicates_df = make_documents_df(spark, [(1, "the same text")] * 6)
    assert (
        len(
            collect_accepted_docs(
                duplicates_df,
                ranker,
                quality.threshold_at_quantile(ranker.rate(duplicates_df), 0.5),
            )
        )
        == 6
    )


def test_ranker_learns_order_from_explicit_preferences(spark):
    rng = random.Random(5)
    pairs = [(generate_text(rng, 80), generate_text(rng, 8)) for _ in range(40)] + [
        ("something", None)
    ]
    ranker = quality.fit_ranker_from_preferences(
        make_df(spark, "better string, worse string", pairs)
    )
    unseen_df = make_documents_df(
        spark, [(1, generate_text(rng, 5)), (2, generate_text(rng, 100))]
    )
    (_, short_strength), (_, long_strength) = collect_tuples(
        unseen_df.select("doc_id", ranker.strength("text"))
    )
    assert short_strength < long_strength


def test_scores_edge_cases_and_treats_null_as_empty_text(spark, ranker):
    scores = (
        make_documents_df(spark, make_edge_case_rows())
        .select("text", quality.QualityThreshold(0, 0.5).score(ranker.strength("text")))
        .collect()
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


@pytest.mark.parametrize("rows", [[], [(1, 1)], [(4, 0)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, docs, rows):
    for corpus in (docs, make_documents_df(spark, [])):
        ranker = quality.fit_ranker_from_labels(corpus, make_labels_df(spark, rows))
        threshold = quality.fit_threshold_from_labels(
            ranker.rate(corpus), make_labels_df(spark, rows)
        )
        assert collect_accepted_docs(corpus, ranker, threshold) == collect_tuples(
            corpus
        )


def test_fit_ignores_unmatched_labels(spark, docs, marks, ranker):
    unmatched_df = spark.range(1000, 200_000).selectExpr(
        "id AS doc_id", "int(id % 2) AS quality"
    )
    refit_ranker = quality.fit_ranker_from_labels(
        docs, marks.select("doc_id", "quality").union(unmatched_df), max_examples=20
    )
    assert np.array_equal(refit_ranker.weights, ranker.weights) and ranker.weights.any()


def test_filter_uses_threshold_with_fewest_misclassifications(docs, ranker, spark):
    noisy_labels = {n: int(n % 4 > 0) ^ (n % 17 == 0) for n in range(200)}
    strengths = dict(ranker.rate(docs).collect())
    min_errors = min(
        sum((strengths[n] >= threshold) != label for n, label in noisy_labels.items())
        for threshold in strengths.values()
    )
    filtered_df = quality.filter_by_quality(
        docs, ranker, make_labels_df(spark, noisy_labels.items())
    )
    ids = [doc_id for doc_id, *_ in collect_tuples(filtered_df)]
    assert collect_tuples(filtered_df) == collect_tuples(
        docs.filter(docs.doc_id.isin(ids))
    )
    assert sum((n in ids) != label for n, label in noisy_labels.items()) == min_errors


def test_fit_does_not_copy_features_per_pair(docs, marks, ranker):
    num_pairs = 20 * 5000
    tracemalloc.start()
    try:
        refit_ranker = quality.fit_ranker_from_labels(
            docs, marks, max_examples=20, rivals=5000
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < num_pairs * quality.NUM_FEATURES * 8 / 2
    assert np.array_equal(
        refit_ranker.limits, ranker.limits
    ) and refit_ranker.centre == pytest.approx(ranker.centre)
