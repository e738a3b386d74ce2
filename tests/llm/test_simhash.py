"""Test SimHash fingerprints, ball hashing and connected components against brute-force implementations."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyworks.llm import simhash
from tallyworks.operators.components import connected_components
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_tuples


def reference_simhash(text):
    words = split_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(edges):
    parent = {}

    def find(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        if low != high:
            parent[high] = low
    return {node: find(node) for node in parent}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ball_hashing_components_match_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    values = {0, 2**63, 2**64 - 1}
    while len(values) < 150:
        base_value = (
            rng.choice(sorted(values)) if rng.random() < 0.8 else rng.getrandbits(64)
        )
        values.add(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = dict(enumerate(map(signed, values)))
    edges = collect_tuples(
        simhash.link_similar_fingerprints(
            make_df(spark, "id bigint, fingerprint bigint", fingerprints.items()),
            distance,
        )
    )
    assert {tuple(sorted(edge)) for edge in edges} <= set(
        find_near_duplicate_pairs(fingerprints, distance)
    )
    assert find_connected_components(edges) == find_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    edges = [(node, node + 1) for node in range(100)] + [
        (5000, node) for node in range(1000, 2500)
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)]
    components_df = connected_components(
        make_df(
            spark, "x bigint, y bigint", [*edges, *edges[:9], (None, 3), (7000, 7000)]
        )
    )
    assert collect_tuples(components_df) == sorted(
        find_connected_components(edges).items()
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    rng = random.Random(10)
    original = generate_text(rng, 600)
    rows = (
        make_edge_case_rows()
        + [(100 + n, f"{original} {generate_text(rng, n % 7)}") for n in range(40)]
        + [(200, original.upper())]
    )
    groups_df = simhash.group_near_duplicates(make_documents_df(spark, rows))
    fingerprints = {
        (doc_id, i): reference_simhash(text)
        for i, (doc_id, text) in enumerate(rows)
        if doc_id is not None
    }
    roots = find_connected_components(find_near_duplicate_pairs(fingerprints, 2))
    expected = sorted(
        (key[0], value, roots.get(key, key)[0]) for key, value in fingerprints.items()
    )
    assert collect_tuples(groups_df) == [
        (None, reference_simhash(make_edge_case_rows()[-1][1]), None),
        *expected,
    ]
    assert len({value for _, value, component in expected if component == 100}) > 1


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark):
    rows = [(n, "the same text again") for n in range(5, 1000)] + [
        (5, "the same text again"),
        (None, "nameless"),
    ]
    docs = make_documents_df(
        spark, [*rows, (1, None), (2, ""), (3, "something else entirely")]
    )
    assert collect_tuples(simhash.drop_near_duplicates(docs)) == collect_tuples(
        docs.filter("doc_id IN (1, 3, 5)").distinct()
    )
    assert (
        collect_tuples(simhash.drop_near_duplicates(make_documents_df(spark, []))) == []
    )
