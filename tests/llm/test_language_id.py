"""Tests for language identification: vector algebra, held-out accuracy and edge cases."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyworks.llm.language_id import (
    ProfileSpace,
    filter_by_language_score,
    fit_language_profiles,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (index, generate_text(rng, 60, lang), lang)
        for index, lang in enumerate([*SYLLABLES, "aa", "aa"] * 10)
    ]
    return make_documents_df(
        spark,
        [
            *rows,
            rows[0],
            (None, "unlabelled", None),
            (99, None, "dd"),
            (98, "42", "ee"),
        ],
        "lang",
    )


@pytest.fixture(scope="module")
def profiles(examples):
    return fit_language_profiles(examples)


def predict_languages(df, profiles):
    return [
        (row.text, *row.guess)
        for row in df.select("text", profiles.identify("text").alias("guess")).collect()
    ]


def test_profile_is_weighted_sum_of_rotated_letter_vector_products():
    space = ProfileSpace(dimensions=256)

    def encode_letter(letter, position):
        return np.roll(
            1 - 2 * space.bind(np.array([[ord(letter)]]))[0].astype(int), 8 * position
        )

    trigrams = Counter([" ab", "aba", "bab", "ab ", " ab", "ab ", " é "])
    expected = sum(
        round(4 * count**0.5)
        * np.prod(
            [encode_letter(letter, i) for i, letter in enumerate(trigram)], axis=0
        )
        for trigram, count in trigrams.items()
    )
    assert np.array_equal(
        space.bundle(*space.count_ngrams(["other", "Abab, 7 AB e\u0301", "text"]), 3)[
            1
        ],
        expected,
    )


def test_counts_all_ngrams_in_text_longer_than_one_chunk():
    ngrams, ngram_ids, text_ids, counts = ProfileSpace().count_ngrams(
        ["x", "abcd " * 300_000, "." * 2_000_000, "x"]
    )
    actual = {
        ("".join(map(chr, ngrams[i])), text_id): count
        for i, text_id, count in zip(ngram_ids, text_ids, counts)
    }
    assert actual == {(" x ", 0): 1, (" x ", 3): 1} | {
        (ngram, 1): 300_000 for ngram in (" ab", "abc", "bcd", "cd ")
    }


def test_identifies_language_of_unseen_texts(spark, profiles):
    rng = random.Random(2)
    expected = {
        generate_text(rng, n_words, lang): lang
        for lang in SYLLABLES
        for n_words in (3, 5, 20, 500)
        for _ in range(10)
    }
    predictions = predict_languages(
        make_documents_df(spark, list(enumerate(expected))), profiles
    )
    assert profiles.languages == ("aa", "bb", "cc")
    assert {text: lang for text, lang, _ in predictions} == expected
    assert all(0.1 < score <= 1 for _, _, score in predictions)


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    predictions = predict_languages(
        make_documents_df(spark, make_edge_case_rows()), profiles
    )
    assert len(predictions) == len(make_edge_case_rows())
    for text, lang, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_prototypes_do_not_depend_on_partitioning(examples, profiles):
    assert np.array_equal(
        fit_language_profiles(examples.coalesce(1)).prototypes, profiles.prototypes
    )


def test_ties_break_alphabetically_and_max_languages_is_enforced(spark):
    tied_df = make_documents_df(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], "lang"
    )
    assert {
        lang
        for _, lang, _ in predict_languages(tied_df, fit_language_profiles(tied_df))
    } == {"yy"}
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_profiles(tied_df, max_languages=1)


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_df = make_documents_df(spark, [], "lang")
    assert predict_languages(
        make_documents_df(spark, [(1, "kalo")]), fit_language_profiles(empty_df)
    ) == [("kalo", "und", 0)]
    assert predict_languages(empty_df, profiles) == []


def test_filter_keeps_known_language_rows_unchanged(spark, profiles):
    docs_df = make_documents_df(
        spark,
        [(1, "kalomi tura neka"), (2, "αβγ δεζ ηθι κλμ νξο"), (3, None), (4, "123")],
    )
    assert (
        filter_by_language_score(docs_df, profiles, min_score=0.1).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_prototypes_and_predictions_match_reference_implementation(
    spark, examples, profiles
):
    def reference_profile(texts):
        trigrams = Counter(
            f" {text} "[i : i + 3] for text in texts for i in range(len(text))
        )
        bound = profiles.space.bind(
            np.array(
                [list(map(ord, trigram)) for trigram in trigrams if trigram[1] != " "]
            )
        )
        weights = [
            round(4 * count**0.5)
            for trigram, count in trigrams.items()
            if trigram[1] != " "
        ]
        return np.array(weights) @ (1 - 2 * bound.astype(int))

    rows, rng = examples.collect(), random.Random(3)
    prototypes = np.array(
        [
            reference_profile([row.text for row in rows if row.lang == lang])
            for lang in SYLLABLES
        ]
    )
    assert np.array_equal(profiles.prototypes, prototypes)
    mixed_texts = [
        f"{generate_text(rng, 9, 'aa')} {generate_text(rng, n_words, 'bb')}"
        for n_words in range(1, 20)
    ]
    for text, lang, score in predict_languages(
        make_documents_df(spark, list(enumerate(mixed_texts))), profiles
    ):
        profile = reference_profile([text])
        cosines = (
            prototypes
            @ profile
            / np.linalg.norm(prototypes, axis=1)
            / np.linalg.norm(profile)
        )
        assert (lang, score) == (
            list(SYLLABLES)[cosines.argmax()],
            pytest.approx(cosines.max()),
        )
