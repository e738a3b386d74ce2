"""Test nearest neighbours, SMOTE and DBSCAN against brute-force distance matrices."""

from collections import Counter

import numpy as np
import pytest

from tallyworks.models.density import dbscan
from tallyworks.models.neighbours import (
    KdTree,
    find_nearest_neighbours,
    standardized_point,
)
from tallyworks.models.oversampling import smote
from tallyworks.plans import neighbourhoods
from tallyworks.plans.inputs_sql import number
from tallyworks.sources.publishing import get_current_output_dir
from tests.support import make_df, read_published_json, run_sql, collect_tuples


def make_points_df(spark, matrix):
    return make_df(
        spark, "id bigint, point array<double>", enumerate(matrix.tolist())
    ).repartition(3)


def pairwise_squared_distances(matrix):
    return sum((column[:, None] - column) ** 2 for column in matrix.T)


def numbers(folder, columns):
    """Return the IDs and values of the account export rows that are numeric in all the given columns."""
    rows = run_sql(
        folder,
        f"SELECT row_id, {', '.join(map(number, columns))} FROM account_export ORDER BY 1",
    )[1]
    matrix = np.array([row for row in rows if None not in row]).reshape(
        -1, len(columns) + 1
    )
    return matrix[:, 0].astype(int), matrix[:, 1:]


def z_scores(matrix):
    """Standardise each column to z-scores. A constant column becomes 0."""
    if not len(matrix):
        return matrix
    return (matrix - matrix.mean(axis=0)) / np.where(
        np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), np.inf
    )


def reference_dbscan(ids, matrix, radius, min_neighbours):
    adjacency = pairwise_squared_distances(matrix) <= radius**2
    core_mask, clusters = adjacency.sum(axis=1) >= min_neighbours, {}
    for seed in np.flatnonzero(core_mask):
        frontier = [] if seed in clusters else [seed]
        while frontier:
            reached = [
                row
                for row in np.flatnonzero(adjacency[frontier].any(axis=0) & core_mask)
                if row not in clusters
            ]
            clusters, frontier = clusters | dict.fromkeys(reached, ids[seed]), reached
    labels = [
        min(
            (clusters[neighbour] for neighbour in np.flatnonzero(row & core_mask)),
            default=None,
        )
        for row in adjacency
    ]
    roles = [
        "core" if is_core else "noise" if label is None else "border"
        for is_core, label in zip(core_mask, labels)
    ]
    return list(zip(ids, roles, labels))


@pytest.mark.parametrize("leaf_points", [6, 60])
def test_nearest_neighbours_are_exact_with_ties_duplicates_and_outliers(
    spark, leaf_points
):
    matrix = np.random.default_rng(1).normal(size=(1800, 4))
    matrix[::3], matrix[1::6], matrix[5] = matrix[0], matrix[1::6].round(), 1e6
    distances = pairwise_squared_distances(matrix) + np.diag(
        np.full(len(matrix), np.inf)
    )
    expected = list(
        enumerate(np.argsort(distances, axis=1, kind="stable")[:, :5].tolist())
    )
    assert (
        collect_tuples(
            find_nearest_neighbours(make_points_df(spark, matrix), 5, leaf_points),
            "id",
            "neighbours",
        )
        == expected
    )


def test_kd_tree_search_prunes_most_leaves():
    matrix = np.random.default_rng(2).random((20_000, 3))
    rows, _ = KdTree(matrix, depth=8).leaves_within(
        matrix, np.full(len(matrix), 0.04**2)
    )
    assert len(rows) < 4 * len(matrix)


def test_standardises_extreme_and_constant_features(spark):
    df = make_df(spark, "a double, b double", [(-1e308, 0.1), (1e308, 0.1)])
    assert collect_tuples(df.select(standardized_point(df, ["a", "b"]))) == [
        ([0, 0],),
        ([pytest.approx(2), 0],),
    ]


def test_oversampling_interpolates_between_neighbours_and_balances_classes(
    spark, warehouse_dir, tmp_path
):
    ids, values = numbers(
        warehouse_dir, [*neighbourhoods.CONVERSION_FEATURES, "converted"]
    )
    is_valid = np.isin(values[:, -1], (0, 1))
    ids, labels, values = (
        ids[is_valid],
        values[is_valid, -1].astype(int),
        values[is_valid, :-1],
    )
    class_counts = np.bincount(labels, minlength=2)
    synthetic_rows = collect_tuples(
        neighbourhoods.minority_oversampling(spark, warehouse_dir, str(tmp_path))
    )
    balance = {
        row["label"]: (row["before"], row["after"])
        for row in read_published_json(spark, tmp_path, "class_balance")
    }
    assert len(synthetic_rows) == np.ptp(class_counts) and balance == {
        label: (class_counts[label], class_counts.max()) for label in set(labels)
    }
    balanced_df = spark.read.parquet(
        f"{get_current_output_dir(spark, str(tmp_path))}/balanced"
    )
    assert collect_tuples(balanced_df.filter("NOT synthetic"), "row_id") == [
        (row_id,) for row_id in ids
    ]

    is_minority = labels == class_counts.argmin()
    index_by_id = {row_id: i for i, row_id in enumerate(ids[is_minority])}
    distances = pairwise_squared_distances(z_scores(values)[is_minority])
    samples_per_seed = Counter(row[0] for row in synthetic_rows)
    assert [row[:2] for row in synthetic_rows] == [
        (row_id, i + 1)
        for row_id in index_by_id
        for i in range(samples_per_seed[row_id])
    ]
    assert all(
        0 <= samples_per_seed[row_id] - len(synthetic_rows) // len(index_by_id) <= 1
        for row_id in index_by_id
    )
    for row_id, _, neighbour_id, gap, label, *features in synthetic_rows:
        seed = index_by_id[row_id]
        neighbour = index_by_id[neighbour_id]
        assert seed != neighbour and label == class_counts.argmin() and 0 <= gap < 1
        assert distances[seed, neighbour] <= np.sort(distances[seed])[5] * (1 + 1e-9)
        assert features == pytest.approx(
            values[is_minority][seed]
            + gap * (values[is_minority][neighbour] - values[is_minority][seed])
        )


def test_smote_sampling_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(3008).selectExpr(
        "id AS key", "int(id >= 6) AS y", "double(id * id) AS x"
    )
    synthetic_rows = collect_tuples(smote(df, ["x"], "y", "key"))
    assert synthetic_rows == collect_tuples(smote(df.repartition(5), ["x"], "y", "key"))
    pair_counts = Counter(
        (seed, neighbour) for seed, _, neighbour, *_ in synthetic_rows
    )
    assert len(pair_counts) == 30 and min(pair_counts.values()) > 60
    assert np.histogram([row[3] for row in synthetic_rows], 10, (0, 1))[0].min() > 240
    assert smote(df.filter("key >= 5"), ["x"], "y", "key").collect() == []


@pytest.mark.parametrize(("width", "min_neighbours"), [(1, 30), (2, 3), (3, 25.5)])
def test_dbscan_matches_brute_force(spark, width, min_neighbours):
    rng = np.random.default_rng(width)
    blobs = rng.normal(size=(1500, width)) * 0.5 + rng.integers(0, 3, (1500, 1)) * 3
    chain = np.outer(np.arange(60) * 0.5 + 20, np.eye(width)[0])
    matrix = rng.permutation(
        np.concatenate(
            [blobs, chain, rng.uniform(-5, 15, (200, width)), blobs[[0] * 700]]
        )
    )
    expected = reference_dbscan(range(len(matrix)), matrix, 0.5, min_neighbours)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert (
        collect_tuples(dbscan(make_points_df(spark, matrix), 0.5, min_neighbours))
        == expected
    )


def test_density_clusters_match_reference_dbscan(spark, warehouse_dir, tmp_path):
    ids, values = numbers(warehouse_dir, neighbourhoods.BEHAVIOUR_FEATURES)
    expected = reference_dbscan(ids, z_scores(values), 0.5, max(5, len(ids) / 40))
    assert (
        collect_tuples(
            neighbourhoods.density_clusters(spark, warehouse_dir, str(tmp_path))
        )
        == expected
    )
    cluster_sizes = Counter(cluster for *_, cluster in expected if cluster is not None)
    assert {
        row["cluster"]: row["rows"]
        for row in read_published_json(spark, tmp_path, "clusters")
    } == cluster_sizes
    [summary] = read_published_json(spark, tmp_path, "summary")
    noise_pct = (
        (len(ids) - cluster_sizes.total()) * 100 / len(ids) if len(ids) else None
    )
    assert summary == {
        "accounts": len(ids),
        "clusters": len(cluster_sizes),
        "noise_pct": noise_pct,
    }
