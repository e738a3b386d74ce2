"""Exact k-nearest-neighbour search for every row of a table, by Euclidean distance over a moderate number of features.

A k-d tree, fitted on a bounded sample, partitions the space into leaves of roughly equal size. A point's neighbours
in its own leaf give an upper bound on its search radius, and only the leaves within that radius are searched. The
tree affects performance only, not the result. Duplicate points are queried once.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, get_shuffle_partitions
from tallyworks.functions.quoting import identifier
from tallyworks.operators.joins import detect_hot_keys, salted_join
from tallyworks.scratch import store
from tallyworks.shipping import broadcast_value

# Cap the tree size and limit its sample to about a million points. Beyond 2 ** 16 full leaves, the leaf size grows.
_MAX_DEPTH = 16
_SAMPLE_PER_LEAF = 16
_DISTANCES_PER_BATCH = 1 << 20


class KdTree:
    """A k-d tree stored as a complete binary tree: node ``n`` splits its points between ``2n`` and ``2n + 1``."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.depth, num_dims = depth, sample.shape[1]
        self.axis, (self.cut, self.low, self.high) = np.zeros(
            1 << depth, int
        ), np.zeros((3, 1 << depth))
        pending = {1: (sample, np.full(num_dims, -np.inf), np.full(num_dims, np.inf))}
        for node in range(1, 1 << depth):
            points, low, high = pending.pop(node)
            axis = int(points.var(axis=0).argmax()) if len(points) else 0
            split = (
                _choose_split_value(points[:, axis])
                if len(points)
                else np.clip(0, low[axis], high[axis])
            )
            self.axis[node], self.cut[node], self.low[node], self.high[node] = (
                axis,
                split,
                low[axis],
                high[axis],
            )
            is_above = points[:, axis] > split
            axis_mask = np.arange(num_dims) == axis
            pending[2 * node] = points[~is_above], low, np.where(axis_mask, split, high)
            pending[2 * node + 1] = (
                points[is_above],
                np.where(axis_mask, split, low),
                high,
            )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that contains each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axis[nodes]] > self.cut[nodes])
        return nodes

    def leaves_within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and leaf ids for every leaf within a point's squared radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        for _ in range(self.depth):
            x = points[rows, self.axis[nodes]]
            split = self.cut[nodes]
            near_child = 2 * nodes + (x > split)
            far_sq_dists = (
                sq_dists
                - (x - np.clip(x, self.low[nodes], self.high[nodes])) ** 2
                + (x - split) ** 2
            )
            crosses_split = far_sq_dists <= sq_radii[rows]
            rows = np.append(rows, rows[crosses_split])
            nodes = np.append(near_child, near_child[crosses_split] ^ 1)
            sq_dists = np.append(sq_dists, far_sq_dists[crosses_split])
        return rows, nodes


def standardized_point(df: DataFrame, features: Sequence[str]) -> Column:
    """Return an array of the finite ``features``, each scaled by its population standard deviation (0 if constant).

    Values are offset by the minimum rather than the mean, which gives the same distances without rounding noise.
    Standard deviations are rounded to twelve significant digits so they do not depend on summation order across tasks.
    """
    columns = [F.col(identifier(name)).cast("double") for name in features]
    ranges = df.select(
        *(F.array(F.min(column), F.max(column)) for column in columns)
    ).first()
    shifted = []
    for column, (low, high) in zip(columns, ranges):
        # Dividing by a power of two is exact, and prevents overflow when large values are squared.
        scale = 2.0 ** (math.frexp(max(abs(low or 0), abs(high or 0)))[1] - 1)
        shifted.append(column / scale - (low or 0) / scale)
    stddevs = [
        float(f"{stddev or 1:.12g}")
        for stddev in df.select(*map(F.stddev_pop, shifted)).first()
    ]
    return F.array(*(column / stddev for column, stddev in zip(shifted, stddevs)))


def fit_kd_tree(
    points: DataFrame, num_points: int, leaf_size: int
) -> "Broadcast[KdTree]":
    """Fit a k-d tree on a sample of the ``point`` column, with about ``leaf_size`` rows per leaf, and broadcast it."""
    depth = min(math.ceil(math.log2(max(num_points / leaf_size, 1))), _MAX_DEPTH)
    sample_size = max(_SAMPLE_PER_LEAF << depth, 10_000)
    sample = (
        points.select("point")
        .filter(F.pmod(F.xxhash64("point"), F.lit(num_points or 1)) < sample_size)
        .limit(2 * sample_size)
    )
    return broadcast_value(
        points.sparkSession,
        KdTree(
            _to_matrix(sample.toArrow()["point"]) if depth else np.zeros((0, 1)), depth
        ),
    )


def assign_leaf(tree: "Broadcast[KdTree]") -> Column:
    """Return a column with the leaf id of each row's ``point``."""

    def get_leaf_ids(points: pa.Array) -> pa.Array:
        return pa.array(tree.value.leaves_of(_to_matrix(points)))

    return F.arrow_udf(get_leaf_ids, "bigint")("point")


def find_nearest_neighbours(
    points: DataFrame, k: int, leaf_size: int = 2048
) -> DataFrame:
    """Add a ``neighbours`` column with the ids of each row's ``k`` nearest other rows.

    Neighbours are sorted by distance, then by id. There are fewer than ``k`` only if there are too few other rows.
    Each row needs a unique ``id`` and a ``point``, a fixed-length array of finite doubles. Other columns are kept.
    """
    # Only the first k + 1 duplicates of a point can appear in a result. Spark also applies this limit pre-shuffle.
    duplicate_rank = "row_number() OVER (PARTITION BY point ORDER BY id) AS copy"
    candidates = store(
        points.selectExpr("bigint(id) AS id", "point", duplicate_rank).filter(
            f"copy <= {k + 1:d}"
        ),
        "points",
    )
    matches = _find_nearest_per_leaf(
        candidates, fit_kd_tree(candidates, candidates.count(), leaf_size), k + 1
    )
    ranked = matches.selectExpr(
        "*", "row_number() OVER (PARTITION BY asker ORDER BY squared, found) AS rank"
    )
    neighbours_sql = "sort_array(collect_list(struct(rank, found))).found"
    top_k = aggregate(
        ranked.filter(f"rank <= {k + 1:d}"),
        [F.col("asker").alias("id")],
        neighbours=neighbours_sql,
    )
    neighbours_by_point = top_k.join(candidates, "id").select("point", "neighbours")
    joined = salted_join(
        points,
        neighbours_by_point,
        "point",
        detect_hot_keys(points, "point"),
        spread_by="id",
    )
    return joined.withColumn(
        "neighbours", F.expr(f"slice(array_remove(neighbours, bigint(id)), 1, {k:d})")
    )


def _find_nearest_per_leaf(
    candidates: DataFrame, tree: "Broadcast[KdTree]", k: int
) -> DataFrame:
    """For each distinct point, find up to ``k`` nearest candidates (including itself) per leaf in its search radius."""

    def route_queries(leaf: pa.Table) -> pa.Table:
        query_rows = leaf.filter(leaf["copy"].to_numpy() == 1)
        queries = _to_matrix(query_rows["point"])
        sq_radii = np.full(len(query_rows), np.inf)
        if len(leaf) >= k:
            for batch, approx_sq_dists, error_bound in _approximate_squared_distances(
                queries, _to_matrix(leaf["point"])
            ):
                sq_radii[batch] = (
                    np.partition(approx_sq_dists, k - 1, axis=1)[:, k - 1] + error_bound
                )
        rows, leaf_ids = tree.value.leaves_within(queries, sq_radii)
        routed = query_rows.take(rows)
        return pa.table(
            {
                "asker": routed["id"],
                "at": routed["point"],
                "reach": sq_radii[rows],
                "goal": leaf_ids,
            }
        )

    def search_leaf(leaf: pa.Table, routed: pa.Table) -> pa.Table:
        ids = leaf["id"].to_numpy()
        leaf_points = _to_matrix(leaf["point"])
        query_ids = routed["asker"].to_numpy()
        queries = _to_matrix(routed["at"])
        sq_radii = routed["reach"].to_numpy()
        matches = [(query_ids[:0], ids[:0], sq_radii[:0])]
        for batch, approx_sq_dists, error_bound in _approximate_squared_distances(
            queries, leaf_points
        ):
            query_idx, point_idx = np.nonzero(
                approx_sq_dists <= (sq_radii[batch] + error_bound)[:, None]
            )
            sq_dists = ((queries[batch][query_idx] - leaf_points[point_idx]) ** 2).sum(
                axis=1
            )
            order = np.lexsort((ids[point_idx], sq_dists, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            matches.append(
                (
                    query_ids[batch][query_idx[top_k]],
                    ids[point_idx[top_k]],
                    sq_dists[top_k],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)],
            names=["asker", "found", "squared"],
        )

    # The search is CPU-bound, so fix the partition count rather than let AQE coalesce partitions by data size.
    num_partitions = get_shuffle_partitions(candidates)

    def group_by_leaf() -> GroupedData:
        aliased = candidates.selectExpr("id AS id", "point AS point", "copy AS copy")
        return (
            aliased.withColumn("leaf", assign_leaf(tree))
            .repartition(num_partitions, "leaf")
            .groupBy("leaf")
        )

    routed_queries = group_by_leaf().applyInArrow(
        route_queries, "asker long, at array<double>, reach double, goal long"
    )
    cogrouped = group_by_leaf().cogroup(
        routed_queries.repartition(num_partitions, "goal").groupBy("goal")
    )
    return cogrouped.applyInArrow(search_leaf, "asker long, found long, squared double")


def _approximate_squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query batch's slice, squared distances (via a matrix product) and per-query rounding error bounds."""
    if not len(points):
        return
    centroid = points.mean(axis=0)
    batch_size = max(_DISTANCES_PER_BATCH // len(points), 1)
    points = points - centroid
    point_sq_norms = (points**2).sum(axis=1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size] - centroid
        query_sq_norms = (batch**2).sum(axis=1)
        yield slice(start, start + batch_size), query_sq_norms[
            :, None
        ] + point_sq_norms - 2 * batch @ points.T, 1e-12 * (
            query_sq_norms + point_sq_norms.max()
        )


def _choose_split_value(values: np.ndarray) -> float:
    """Return the median, or the preceding distinct value if ties make that a more balanced split."""
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[np.abs(np.cumsum(counts) - len(values) / 2).argmin()]


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(points).to_numpy().reshape(len(points), -1)
        if len(points)
        else np.zeros((0, 1))
    )
