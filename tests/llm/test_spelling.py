"""Test spelling variant grouping against all-pairs edit distances on synthetic words."""

import random

import pytest

from tallyworks.llm.queries import spelling_report
from tallyworks.llm.spelling import group_variants, extract_words
from tallyworks.session import configured
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import make_df, collect_tuples


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_groups(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    parent = {
        word: other if other and counts[other] >= 2 * counts[word] else None
        for word, other in top_neighbour.items()
    }

    def find_root(word):
        return find_root(parent[word]) if parent[word] else word

    return sorted(
        (
            w,
            parent[w],
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parent[w]),
        )
        for w in counts
    )


def vocabulary(spark, counts):
    return make_df(spark, "word string, n bigint", counts.items()).selectExpr(
        "*", "'extra' AS frame", "1 AS root"
    )


@pytest.mark.parametrize("group_size", [3, 1000])
def test_groups_match_brute_force_regardless_of_group_size(spark, group_size):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("aaabbbé🙂\0", k=rng.randint(1, 8))) for _ in range(900)
    ]
    words += [f"frame{''.join(rng.choices('abcdef', k=3))}work" for _ in range(300)]
    counts = {word: rng.choice([1, 1, 2, 3, 4, 8, 16, 50]) for word in words}
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        assert collect_tuples(
            group_variants(vocabulary(spark, counts), group_size=group_size)
        ) == reference_spelling_groups(counts)


def test_handles_long_chains_large_alphabets_and_long_words(spark):
    counts = {"z" * length: 2**length for length in range(1, 12)}
    counts |= {f"one{chr(0x4E00 + index)}two": 1 + index % 7 for index in range(150)}
    long_word = "kalomi" * 500
    counts |= {
        long_word: 9,
        long_word[1:]: 4,
        f"{long_word[:700]}x{long_word[701:]}": 3,
        f"x{long_word[1:-1]}x": 1,
    }
    assert collect_tuples(
        group_variants(vocabulary(spark, counts | {None: 5, "": 5, "zero": 0}))
    ) == reference_spelling_groups(counts)


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(spark):
    docs = make_documents_df(spark, [(1, "ÉCOLE's 3×Größe\nİx"), (2, None), (3, "")])
    assert collect_tuples(extract_words(docs)) == [
        (1, "s"),
        (1, "x"),
        (1, "École"),
        (1, "×größe"),
    ]


def test_spelling_report_handles_edge_cases_and_empty_input(spark):
    rows = [
        *make_edge_case_rows()[:11],
        *[(40, "Colour colour color rare tiny")] * 3,
        (None, "seldom"),
    ]
    expected = [
        ("color", "colour", "colour", 3, 1, 6),
        ("colour", None, "colour", 6, 1, None),
    ]
    expected += [("endoftext", None, "endoftext", 3, 0, None)]
    assert (
        collect_tuples(spelling_report(extract_words(make_documents_df(spark, rows))))
        == expected
    )
    assert spelling_report(extract_words(make_documents_df(spark, []))).collect() == []
