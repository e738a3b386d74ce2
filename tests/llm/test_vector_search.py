"""Test exact and approximate vector search against brute-force search."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyworks.llm.projection_forest import ForestIndex, nearest_neighbours
from tallyworks.llm.projection_trees import Forest, ForestSettings
from tallyworks.llm.threshold_search import (
    RegionBounds,
    SortedLists,
    top_inner_products,
)
from tests.llm.corpora import make_vectors_df
from tests.support import collect_tuples

COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(matrix, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def make_skewed_vectors(size, width, seed):
    """Generate random vectors, one third of which are identical."""
    matrix = np.random.default_rng(seed).normal(size=(size, width)).astype(np.float32)
    matrix[::3] = matrix[0]
    return matrix.astype(float)


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_threshold_algorithm_matches_brute_force(spark, block_rows):
    matrix = make_skewed_vectors(500, 6, seed=1)
    matrix[10] = 0
    vectors_df = make_vectors_df(
        spark,
        [*enumerate(matrix.tolist()), (20, matrix[20].tolist()), *INVALID_VECTORS],
    )
    result_df = top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0 OR vec_id < 0"),
        k=7,
        scale=2,
        block_rows=block_rows,
    )
    assert collect_tuples(result_df, *COLUMNS) == brute_force_top_k(
        np.floor(2 * matrix).astype(int), range(0, 500, 10), 7
    )


def test_threshold_algorithm_terminates_early():
    matrix = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))
    indices, scores, depth = SortedLists(matrix).best(
        np.array([5, -3, 0]), 10, np.zeros(len(matrix), bool)
    )
    assert (
        indices.tolist()
        == np.argsort(-(matrix @ [5, -3, 0]), kind="stable")[:10].tolist()
    )
    assert scores.tolist() == (matrix[indices] @ [5, -3, 0]).tolist() and depth < 2000


@pytest.mark.parametrize("top_depth", [12, 1])
def test_forest_meets_target_recall_on_out_of_sample_queries(spark, top_depth):
    matrix = make_skewed_vectors(6000, 16, seed=3)
    vectors_df = make_vectors_df(spark, [*enumerate(matrix.tolist()), *INVALID_VECTORS])
    settings = ForestSettings(
        leaf_rows=32,
        top_depth=top_depth,
        block_rows=500,
        sample_rows=2000,
        sample_queries=100,
    )
    actual = collect_tuples(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, settings
        ),
        *COLUMNS,
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = brute_force_top_k(unit_vectors, range(0, 6000, 10), 5)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-14)
        for query_id, _, vec_id, score in actual
    )
    unskewed_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in expected if query_id % 3
    }
    assert len(
        unskewed_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(unskewed_pairs)
    assert [row[:3] for row in actual if row[0] % 3 == 0] == [
        row[:3] for row in expected if row[0] % 3 == 0
    ]


def test_forest_walk_visits_query_leaves_first_and_each_leaf_once():
    sample = np.random.default_rng(4).normal(size=(512, 8))
    forest = Forest(sample, 512, ForestSettings(trees=3, leaf_rows=16))
    query = np.random.default_rng(5).normal(size=8)
    costs, visited_leaves = map(list, zip(*forest.walk(query)))
    assert (
        costs == sorted(costs)
        and visited_leaves[:3] == forest.leaves_of(query[None])[0].tolist()
    )
    assert sorted(visited_leaves) == list(range(3 * 32)) and set(forest.sampled) == {16}


def test_returns_all_mixed_dimension_candidates_when_fewer_than_k(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            (1, [1.0]),
            (2, [3.0, 4.0]),
            (2, [3.0, 4.0]),
            (3, [-2.0, 0.0, 0.0]),
            (4, []),
            *INVALID_VECTORS,
        ],
    )
    queries_df = vectors_df.filter("vec_id = 1")
    assert collect_tuples(
        top_inner_products(vectors_df, queries_df, scale=1), *COLUMNS
    ) == [(1, 1, 2, 3), (1, 2, 4, 0), (1, 3, 3, -2)]
    single_row_leaf_settings = ForestSettings(leaf_rows=1, trees=1, recall=0)
    assert collect_tuples(
        nearest_neighbours(vectors_df, queries_df, 5, single_row_leaf_settings),
        *COLUMNS,
    ) == [(1, 1, 2, 0.6), (1, 2, 3, -1)]


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_returns_no_rows_without_candidates_or_queries(spark, search):
    empty_df = make_vectors_df(spark, [])
    single_vector_df = make_vectors_df(spark, [(1, [1.0, 2.0]), *INVALID_VECTORS])
    for vectors_df, queries_df in (
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ):
        assert collect_tuples(search(vectors_df, queries_df), *COLUMNS) == []


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.0]),
        (2, [3e6, 0.0]),
        (100, [0.0, 3e6]),
        (101, [-1e30, -1e30]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert collect_tuples(
        top_inner_products(vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=3),
        *COLUMNS,
    ) == [
        *((0, 1, 2, 3_000_000 << 20), (0, 2, 1, 1 << 19), (0, 3, 100, 0)),
        *((100, 1, 0, 0), (100, 2, 1, 0), (100, 3, 2, 0)),
    ]
    cancellation_df = make_vectors_df(
        spark, [(0, [1e30, 1e30, 1.0]), (1, [1e30, -1e30, 2.0])]
    )
    assert collect_tuples(
        top_inner_products(cancellation_df, cancellation_df, scale=1), "score"
    ) == [(2,), (2,)]
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df.filter("vec_id = 0"), k=4).collect()


def test_external_lower_bound_terminates_search_early_and_prunes_regions():
    matrix = np.random.default_rng(6).integers(-1000, 1000, (20_000, 8))
    indices, _, depth = SortedLists(matrix).best(
        np.ones(8, int), 10, np.zeros(len(matrix), bool), floor=8000
    )
    assert (len(indices), depth) == (0, 10)
    corners = np.array([[0.0, 0], [10, 0], [0, 10]])
    regions = RegionBounds(corners, corners + 1, np.arange(4))
    assert regions.reaching(np.array([[1.0, -1]]), np.array([11.0])).tolist() == [
        [False, True, False]
    ]


def test_forest_excludes_zero_vectors(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, -1.0])]
    )
    assert collect_tuples(nearest_neighbours(vectors_df, vectors_df), *COLUMNS) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]


def test_leaf_size_is_bounded_and_scored_fraction_decreases_with_table_size(spark):
    settings = ForestSettings(
        trees=4, leaf_rows=16, top_depth=4, block_rows=400, sample_rows=1000
    )
    scored_fractions = []
    for size in (1000, 16_000):
        rng = np.random.default_rng(7)
        matrix = rng.normal(size=(size // 20, 16)).repeat(20, axis=0) + rng.normal(
            0, 0.2, (size, 16)
        )
        vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
        step = size // 200
        index = ForestIndex(vectors_df, settings)
        probes, _ = index.calibrate(vectors_df.filter(f"vec_id % {step} = 1"), 5)
        visits_df = index.visits(vectors_df.filter(f"vec_id % {step} = 0"), probes, 5)

        leaf_sizes = Counter(
            leaf
            for row in index.entries.select("leaves").collect()
            for leaf in row.leaves
        )
        assert leaf_sizes.total() == 4 * size and max(leaf_sizes.values()) <= 3 * 16
        scored_fractions.append(
            sum(leaf_sizes[leaf] for row in visits_df.collect() for leaf in row.leaves)
            / 200
            / size
        )
        expected = brute_force_top_k(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
            range(0, size, step),
            5,
        )
        actual = set(collect_tuples(index.rerank(visits_df, 5), "query_id", "vec_id"))
        assert len(
            actual & {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
        ) >= 0.9 * len(expected)
    assert scored_fractions[1] < scored_fractions[0] / 4


def test_duplicate_vectors_are_distributed_across_blocks_below_broadcast_levels(spark):
    vectors_df = make_vectors_df(
        spark, list(enumerate(make_skewed_vectors(6000, 8, seed=8).tolist()))
    )
    entries_df = ForestIndex(
        vectors_df, ForestSettings(trees=2, leaf_rows=16, top_depth=2, block_rows=200)
    ).entries
    block_sizes = Counter(row.block for row in entries_df.select("block").collect())
    assert block_sizes.total() == 2 * 6000 and max(block_sizes.values()) <= 3 * 200


def test_subtree_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [1.0]), (2, [3.0, 4.0]), (3, [-2.0, 0.0, 0.0])]
    )
    subtree_only_settings = ForestSettings(leaf_rows=1, trees=1, top_depth=0, recall=0)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 5, subtree_only_settings
    )
    assert collect_tuples(result_df, *COLUMNS) == [(1, 1, 2, 0.6), (1, 2, 3, -1)]
