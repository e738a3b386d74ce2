"""Exact top-k inner product search using Fagin's threshold algorithm.

Each block of rows has one sorted list per dimension. A query scans each list in the direction given by the sign of
its weight and scores each row when first seen. The score of the last values read is an upper bound for unseen rows,
so the scan stops once the k-th score exceeds it: early on skewed or low-dimensional vectors, late on diffuse ones.

Blocks hold nearby rows and share the pruning threshold. A query first searches one promising block, then uses its
k-th score as a lower bound for the others. Blocks whose bounding box cannot reach that score are skipped entirely.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df
from tallyworks.llm.tasks import lengths_to_offsets
from tallyworks.llm.vectors import (
    SearchFn,
    as_matrix,
    top_k_per_query,
    search_blocks,
    clean_vectors,
)
from tallyworks.models.neighbours import fit_kd_tree, assign_leaf
from tallyworks.scratch import store
from tallyworks.shipping import broadcast_value

# Scores use a type wide enough for an overflow sentinel just beyond each end of the int64 range.
_SCORE_TYPE = "decimal(20, 0)"
_BELOW, _ABOVE = -(2**63) - 1, 2**63
# Caps the broadcast region bounds at a small multiple of this many values. Larger tables get more blocks per region.
_MAX_REGION_VALUES = 1 << 19
_VISITS_PER_BATCH = 1 << 16


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 16_384,
) -> DataFrame:
    """For each of ``queries``, find the ``k`` other ``vectors`` with the highest inner product of ``floor(scale * x)``.

    Returns ``query_id, rank, vec_id, score``, with ties broken by the smaller ID. A query has fewer than ``k`` rows
    only if there are fewer candidates. Shorter vectors are zero-padded. Every vector that passes
    :func:`clean_vectors` is included, however long; the job fails only if a score in the result overflows int64.
    A region's rows are hash-partitioned into blocks by ID, so duplicate vectors do not cause skew.
    """
    spark = vectors.sparkSession
    valid_df = store(clean_vectors(vectors), "vectors")
    row_count, width = aggregate(
        valid_df, [], total="count(*)", width="greatest(max(size(embedding)), 1)"
    ).first()
    if not row_count:
        return create_literal_df(
            spark, [], "query_id long, rank int, vec_id long, score long"
        )
    points_df = _quantize_vectors(valid_df, scale, width)
    queries_df = store(
        _quantize_vectors(clean_vectors(queries), scale, width), "queries"
    )
    tree = fit_kd_tree(
        points_df, row_count, max(block_rows, row_count * width // _MAX_REGION_VALUES)
    )
    points_df = store(points_df.withColumn("leaf", assign_leaf(tree)), "vectors")
    leaves, regions = _compute_region_bounds(points_df, width, block_rows)
    regions_bc = broadcast_value(spark, regions)
    num_blocks = int(regions.first_block[-1])

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = regions_bc.value.block_of(
                np.searchsorted(leaves, batch["leaf"]), batch["spread"].to_numpy()
            )
            yield batch.select(["vec_id", "point"]).append_column(
                "block", pa.array(block_ids)
            )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(
                0, len(batch), step := max(_VISITS_PER_BATCH // num_blocks, 1)
            ):
                yield _route_queries(batch[start : start + step], regions_bc.value)

    def search(df: DataFrame) -> DataFrame:
        routed_df = df.mapInArrow(
            route_batches, df.selectExpr("*", "0L AS block").schema
        )
        return search_blocks(
            assigned_df,
            routed_df,
            num_blocks,
            partial(_build_block_index, width=width, k=k),
            _SCORE_TYPE,
        )

    assigned_df = points_df.mapInArrow(
        assign_blocks, "vec_id long, point array<double>, block long"
    )
    first_pass_df = store(search(queries_df), "hits")
    lower_bounds_df = aggregate(
        first_pass_df,
        [F.col("query_id").alias("vec_id")],
        floor=f"if(count(*) = {k:d}, min(score), NULL)",
    )
    top_k_df = top_k_per_query(
        first_pass_df.union(search(queries_df.join(lower_bounds_df, "vec_id", "left"))),
        k,
    )
    overflow_error = "raise_error(concat('The score of ', query_id, ' and ', vec_id, ' does not fit 64 bits'))"
    return top_k_df.withColumn(
        "score", F.expr(f"coalesce(try_cast(score AS bigint), {overflow_error})")
    )


class SortedLists:
    """An index over integer ``rows``, sorted in both descending and ascending order on each dimension."""

    def __init__(self, rows: np.ndarray) -> None:
        self._largest = max(int(np.abs(rows).max()), 1)
        self.rows = _to_overflow_safe_ints(rows, self._largest)
        ascending = np.argsort(rows.T, axis=1).astype(np.int32)
        self._lists = np.concatenate([ascending[:, ::-1], ascending])

    def best(
        self, query: np.ndarray, k: int, excluded: np.ndarray, floor: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the indices of the top ``k`` rows that are not ``excluded``, their scores, and the scan depth.

        Ties are broken by the lower index, and rows scoring below ``floor`` are dropped. The lists are scanned in
        chunks that double in size. The upper bound must be strictly exceeded, because an unseen row could win a tie.
        """
        num_rows, width = self.rows.shape
        query = _to_overflow_safe_ints(
            query, self._largest * sum(map(int, np.abs(query)))
        )
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        list_indices = dimensions + width * (query[dimensions] < 0)
        weights = query[dimensions].tolist()
        seen, depth = excluded.copy(), 0
        top_rows = scores = np.empty(0, np.int64)
        while not seen.all():
            prev_depth = depth
            depth = min(2 * depth + k, num_rows)
            in_chunk = np.zeros(num_rows, bool)
            in_chunk[self._lists[list_indices, prev_depth:depth]] = True
            new_rows = np.flatnonzero(in_chunk & ~seen)
            seen |= in_chunk
            top_rows = np.append(top_rows, new_rows)
            scores = np.append(scores, self.rows[new_rows] @ query)
            if len(top_rows) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            top_rows = top_rows[scores >= floor]
            scores = scores[scores >= floor]
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            last_values = self.rows[
                self._lists[list_indices, depth - 1], dimensions
            ].tolist()
            if floor > sum(map(int.__mul__, last_values, weights)):
                break
        return top_rows, scores, depth


@dataclass(frozen=True)
class RegionBounds:
    """The bounding box (minimum and maximum per dimension) and first block ID of each region."""

    low: np.ndarray
    high: np.ndarray
    first_block: np.ndarray

    def block_of(self, region_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Select one block in each given region by hash."""
        return (
            self.first_block[region_indices]
            + hashes % np.diff(self.first_block)[region_indices]
        )

    def reaching(self, queries: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the regions that could meet each query's score lower bound, allowing for rounding error."""
        upper_bounds = (
            np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        )
        tolerances = 1e-9 * np.abs(queries) @ np.maximum(self.high, -self.low).T
        return ~(upper_bounds + tolerances < lower_bounds[:, None])


def _quantize_vectors(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """Quantize each embedding to a fixed-length integer ``point``, kept as doubles to stay exact at any magnitude."""
    scaled_expr = f"{scale:d} * double(x)"
    floored_expr = f"transform(slice(embedding, 1, {width:d}), x -> rint({scaled_expr}) - double(rint({scaled_expr}) > {scaled_expr}))"
    padded_expr = f"concat({floored_expr}, array_repeat(0D, {width:d} - size(embedding))) AS point"
    return vectors.selectExpr("vec_id", padded_expr, "xxhash64(vec_id) AS spread")


def _compute_region_bounds(
    rows: DataFrame, width: int, block_rows: int
) -> tuple[np.ndarray, RegionBounds]:
    """Return the IDs of the non-empty leaves in ascending order, and their region bounds."""
    components_df = rows.selectExpr("leaf", "posexplode(point) AS (dimension, x)")
    stats = aggregate(
        components_df,
        ["leaf", "dimension"],
        low="min(x)",
        high="max(x)",
        rows="count(*)",
    ).toArrow()
    stats = stats.sort_by([("leaf", "ascending"), ("dimension", "ascending")])
    leaves, _, low, high, row_counts = (
        column.to_numpy().reshape(-1, width) for column in stats.columns
    )
    return leaves[:, 0].copy(), RegionBounds(
        low, high, lengths_to_offsets(-(-row_counts[:, 0] // block_rows))
    )


def _route_queries(
    query_batch: pa.RecordBatch, regions: RegionBounds
) -> pa.RecordBatch:
    """Route each query to a block in its most promising region or, given a ``floor``, to the other candidate blocks."""
    queries = as_matrix(query_batch["point"], regions.low.shape[1], np.float64)
    best_regions = np.array(
        [
            ((regions.low + regions.high) * query).sum(axis=1).argmax()
            for query in queries
        ],
        int,
    )
    initial_blocks = regions.block_of(best_regions, query_batch["spread"].to_numpy())
    if "floor" not in query_batch.schema.names:
        return query_batch.append_column("block", pa.array(initial_blocks))
    is_candidate = regions.reaching(
        queries, np.array(_get_score_lower_bounds(query_batch), float)
    ).repeat(np.diff(regions.first_block), axis=1)
    is_candidate[np.arange(len(initial_blocks)), initial_blocks] = False
    query_indices, block_ids = np.nonzero(is_candidate)
    return query_batch.take(query_indices).append_column("block", pa.array(block_ids))


def _build_block_index(block: pa.RecordBatch, width: int, k: int) -> SearchFn:
    ids = block["vec_id"].to_numpy()
    index = SortedLists(as_matrix(block["point"], width, np.float64))

    def search(query_batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        query_ids = query_batch["vec_id"].to_numpy()
        matrix = as_matrix(query_batch["point"], width, np.float64)
        results = (
            index.best(query, k, ids == query_id, bound)
            for query_id, query, bound in zip(
                query_ids, matrix, _get_score_lower_bounds(query_batch)
            )
        )
        hit_indices, scores, _ = zip(*results)
        clamped_scores = [
            Decimal(min(max(score, _BELOW), _ABOVE))
            for query_scores in scores
            for score in query_scores.tolist()
        ]
        hit_query_ids = np.repeat(query_ids, list(map(len, hit_indices)))
        return (
            hit_query_ids,
            ids[np.concatenate(hit_indices)],
            pa.array(clamped_scores, pa.decimal128(20, 0)),
        )

    return search


def _get_score_lower_bounds(query_batch: pa.RecordBatch) -> list[float]:
    bounds = (
        query_batch["floor"].to_pylist()
        if "floor" in query_batch.schema.names
        else [None] * len(query_batch)
    )
    return [-math.inf if bound in (None, _BELOW) else int(bound) for bound in bounds]


def _to_overflow_safe_ints(values: np.ndarray, max_result: int) -> np.ndarray:
    """Cast to int64 if ``max_result`` fits, and otherwise to arbitrary-precision Python integers."""
    return (
        values.astype(np.int64)
        if max_result < _ABOVE
        else np.frompyfunc(int, 1, 1)(values)
    )
