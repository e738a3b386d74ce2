"""Approximate nearest-neighbour search by cosine similarity, using a forest of random-projection trees.

A query traverses all trees best-first through one priority queue, always expanding the lowest-cost unvisited branch,
and the rows in the probed leaves are reranked by exact cosine. The queue yields leaves in order of cost, so its
stopping point defines a cost budget. Below the broadcast levels, the remaining budget is passed to each subtree, so
the query probes exactly the leaves that a single queue over the full depth would have returned.

Every row is shuffled to its leaf in each tree, and a query only to the leaves it probes. The number of probes needed
for the target recall depends on the data, so it is calibrated against brute force on a sample of the queries.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df
from tallyworks.llm.projection_trees import (
    MAX_COST,
    BLOCK_ASSIGNMENT_SQL,
    Forest,
    ForestSettings,
    assign_to_root,
    build_tiers,
    to_own_leaves,
)
from tallyworks.llm.sampling import sample_by_hash
from tallyworks.llm.tasks import lengths_to_offsets, slice_by_key
from tallyworks.llm.vectors import (
    SearchFn,
    top_k_per_query,
    search_blocks,
    to_unit_vectors,
    clean_vectors,
)
from tallyworks.scratch import store

_SCORES_PER_BATCH = 1 << 20


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors``, excluding itself: ``query_id, rank, vec_id, score``.

    ``score`` is the exact cosine in double precision, with ties broken by the smaller id. A query returns fewer rows
    only if there are fewer candidates. Zero vectors and those dropped by :func:`clean_vectors` are excluded; shorter
    vectors are zero-padded. ``sample_recall`` is the recall measured on the query sample.
    """
    spark = vectors.sparkSession
    is_nonzero = "exists(embedding, x -> x != 0)"
    vectors_df, queries_df = (
        store(clean_vectors(df).filter(is_nonzero), "vectors")
        for df in (vectors, queries)
    )
    if vectors_df.isEmpty() or queries_df.isEmpty():
        return create_literal_df(
            spark,
            [],
            "query_id long, rank int, vec_id long, score double, sample_recall double",
        )
    index = ForestIndex(vectors_df, settings)
    probes, recall = index.calibrate(queries_df, k)
    return index.rerank(index.visits(queries_df, probes, k), k).withColumn(
        "sample_recall", F.lit(recall)
    )


class ForestIndex:
    """A forest index over ``rows``, which must be one or more finite, nonzero vectors with unique ``vec_id`` values.

    ``entries`` contains every row once per tree, with its ``block`` and its single leaf in ``leaves``.
    """

    def __init__(self, rows: DataFrame, settings: ForestSettings) -> None:
        rows = rows.select("vec_id", "embedding")
        total, width = aggregate(
            rows, [], total="count(*)", width="max(size(embedding))"
        ).first()
        sample = to_unit_vectors(
            _collect_sample(rows, settings.sample_rows)["embedding"].combine_chunks(),
            width,
        )
        self._rows = rows
        self._settings = settings
        self._top = Forest(sample, total, settings)
        self._tiers, assigned_df = build_tiers(rows, total, self._top, settings)
        self.entries = assigned_df.selectExpr(
            "vec_id", "embedding", BLOCK_ASSIGNMENT_SQL, "array(leaf) AS leaves"
        )

    def calibrate(self, queries: DataFrame, k: int) -> tuple[float, float]:
        """Return the fewest probes that meet the target recall on a sample of ``queries``, and the achieved recall."""
        width = self._top.width
        sample = _collect_sample(queries, self._settings.sample_queries)
        sample_ids = sample["vec_id"].to_numpy()
        sample_vecs = to_unit_vectors(sample["embedding"].combine_chunks(), width)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_ids = batch["vec_id"].to_numpy()
                row_vecs = to_unit_vectors(batch["embedding"], width)
                query_idx, row_idx, scores = _top_k_pairs(
                    sample_vecs, sample_ids, row_vecs, row_ids, k
                )
                yield batch.take(row_idx).append_column(
                    "query_id", query_idx
                ).append_column("score", scores)

        def route_with_query_cost(
            tree: Forest, pairs: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            """Route each true neighbour to its leaf, accumulating the cost for its query to reach that leaf."""
            leaves = tree.leaves_of(to_unit_vectors(pairs["embedding"], width))[:, 0]
            traversals = map(tree.walk, sample_vecs[pairs["vec_id"].to_numpy() // k])
            extra_costs = [
                next(cost for cost, leaf in traversal if leaf == target)
                for traversal, target in zip(traversals, leaves)
            ]
            yield tree.arrivals(pairs, leaves, pairs["cost"].to_numpy() + extra_costs)

        scored_schema = self._rows.selectExpr(
            "*", "0L AS query_id", "0D AS score"
        ).schema
        ground_truth_df = top_k_per_query(
            self._rows.mapInArrow(brute_force_search, scored_schema), k
        )
        pairs_df = assign_to_root(
            ground_truth_df.selectExpr(
                f"query_id * {k:d} + rank - 1 AS vec_id", "embedding"
            )
        )
        for level, tier in enumerate(self._tiers):
            pairs_df = tier(
                pairs_df,
                route_with_query_cost if level else to_own_leaves,
                pairs_df.schema,
            )
        top_leaf = f"shiftright(leaf, {self._top.levels_below:d})"
        costs_df = aggregate(
            pairs_df,
            ["vec_id"],
            detours=f"map_from_entries(collect_list(struct({top_leaf}, cost)))",
        )
        costs_by_query = aggregate(
            costs_df, [F.expr(f"vec_id DIV {k:d}")], neighbours="collect_list(detours)"
        ).collect()
        probes_needed = [
            n
            for i, costs in costs_by_query
            for n in _count_probes_needed(self._top, sample_vecs[i], costs)
        ] or [0]
        probes = max(
            float(np.quantile(probes_needed, self._settings.recall, method="higher")),
            self._settings.trees,
        )
        return probes, float(np.mean(np.array(probes_needed) <= probes))

    def visits(self, queries: DataFrame, probes: float, k: int) -> DataFrame:
        """Return one row per query and ``block``, with the ``leaves`` to probe in that block."""
        routed_df = assign_to_root(queries)
        output_schema = queries.selectExpr(
            "vec_id", "embedding", "0L AS block", "array(bigint(NULL)) AS leaves"
        ).schema
        for level, tier in enumerate(self._tiers, 1):
            is_last = level == len(self._tiers)
            route_fn = partial(
                _route_to_probed_leaves,
                probes=probes if level == 1 else 0,
                min_rows=k + 1,
                is_last=is_last,
            )
            routed_df = tier(
                routed_df, route_fn, output_schema if is_last else routed_df.schema
            )
        return routed_df

    def rerank(self, visits: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` rows from its probed leaves."""
        num_blocks = math.ceil(self._top.bounds[-1])
        build_index = partial(_build_block_index, width=self._top.width, k=k)
        return top_k_per_query(
            search_blocks(
                self.entries, visits, num_blocks, build_index, "double"
            ).distinct(),
            k,
        )


def _route_to_probed_leaves(
    trees: Forest, queries: pa.RecordBatch, probes: float, min_rows: int, is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Route each query to the leaves it probes. The ``cost`` column holds the query's remaining budget."""
    budgets = queries["cost"].to_pylist()
    for i, query_vec in enumerate(to_unit_vectors(queries["embedding"], trees.width)):
        leaf_budgets = trees.probe(query_vec, min_rows, budgets[i], probes)
        routed = trees.arrivals(
            queries.take([i] * len(leaf_budgets)),
            np.array(list(leaf_budgets)),
            np.array(list(leaf_budgets.values())),
        )
        yield _route_to_blocks(routed) if is_last else routed


def _route_to_blocks(routed: pa.RecordBatch) -> pa.RecordBatch:
    """Fan out a single query to one row per distinct block that its leaves span."""
    start, end = (
        routed[bound].to_numpy().astype(np.int64) for bound in ("low", "high")
    )
    counts = np.maximum(end - start, 1)
    blocks = np.repeat(start - lengths_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )
    order = np.argsort(blocks)
    blocks, offsets = np.unique(blocks[order], return_index=True)
    leaves = np.repeat(routed["leaf"].to_numpy(), counts)[order]
    query = (
        routed.select(["vec_id", "embedding"])
        .take(np.zeros(len(blocks), int))
        .append_column("block", blocks)
    )
    return query.append_column(
        "leaves", pa.ListArray.from_arrays(np.append(offsets, len(leaves)), leaves)
    )


def _count_probes_needed(
    top_forest: Forest, query_vec: np.ndarray, neighbour_costs: list[dict[int, float]]
) -> Iterator[float]:
    """Yield the probes a query needs to find each neighbour, given its top-tier leaves and the cost below each."""
    remaining = [(extra_costs, math.inf) for extra_costs in neighbour_costs]
    prev_cost = 0.0
    for num_probed, (cost, leaf) in enumerate(
        chain(top_forest.walk(query_vec), [(MAX_COST, None)])
    ):
        pending, remaining = remaining, []
        for extra_costs, min_cost in pending:
            if min_cost < cost:
                yield num_probed + (min_cost - prev_cost) / (cost - prev_cost)
            elif extra_costs.get(leaf) == 0:
                yield num_probed + 1
            else:
                remaining.append(
                    (extra_costs, min(min_cost, cost + extra_costs.get(leaf, math.inf)))
                )
        if not remaining:
            return
        prev_cost = cost


def _build_block_index(block: pa.RecordBatch, width: int, k: int) -> SearchFn:
    """Return a search function that scores the probed leaves exactly and keeps each query's top ``k`` in the block."""
    block = block.take(np.argsort(block["leaves"].flatten().to_numpy(), kind="stable"))
    row_ids = block["vec_id"].to_numpy()
    leaves = block["leaves"].flatten()
    row_vecs = to_unit_vectors(block["embedding"], width)
    leaf_slices = {
        leaves[group.start].as_py(): group for group in slice_by_key(leaves.to_numpy())
    }

    def search(queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_ids = queries["vec_id"].to_numpy()
        query_vecs = to_unit_vectors(queries["embedding"], width)
        probed_leaves = queries["leaves"].flatten().to_numpy()
        parent_idx = queries["leaves"].value_parent_indices().to_numpy()
        order, hits = np.argsort(probed_leaves), []
        for group in slice_by_key(probed_leaves[order]):
            leaf_queries = parent_idx[order[group]]
            leaf_rows = leaf_slices.get(probed_leaves[order[group.start]], slice(0, 0))
            query_idx, row_idx, scores = _top_k_pairs(
                query_vecs[leaf_queries],
                query_ids[leaf_queries],
                row_vecs[leaf_rows],
                row_ids[leaf_rows],
                k,
            )
            hits.append(
                (
                    query_ids[leaf_queries[query_idx]],
                    row_ids[leaf_rows][row_idx],
                    scores,
                )
            )
        hits = [np.concatenate(column) for column in zip(*hits)]
        top_idx = _top_k_indices_per_query(*hits, k)
        return tuple(column[top_idx] for column in hits)

    return search


def _top_k_pairs(
    queries: np.ndarray,
    query_ids: np.ndarray,
    row_vecs: np.ndarray,
    row_ids: np.ndarray,
    k: int,
):
    """Return query indices, row indices and cosines for each query's top ``k`` rows, excluding self-matches.

    A matrix product may round identical rows differently, so it is only used to select candidates. These are then
    rescored pair by pair, so a pair gets the same cosine wherever it is computed and identical vectors tie.
    """
    results = []
    batch_size = max(_SCORES_PER_BATCH // max(len(row_ids), 1), 1)
    for start in range(0, len(queries), batch_size):
        approx_scores = queries[start : start + batch_size] @ row_vecs.T
        approx_scores[query_ids[start : start + batch_size, None] == row_ids] = -np.inf
        threshold = (
            np.partition(approx_scores, -k, axis=1)[:, -k, None] - 1e-12
            if len(row_ids) > k
            else -2
        )
        query_idx, row_idx = np.nonzero(approx_scores >= threshold)
        query_idx = query_idx + start
        scores = np.empty(len(row_idx))
        for chunk in slice_by_key(
            np.arange(len(row_idx)) * row_vecs.shape[1] // _SCORES_PER_BATCH
        ):
            scores[chunk] = (queries[query_idx[chunk]] * row_vecs[row_idx[chunk]]).sum(
                axis=1
            )
        top_idx = _top_k_indices_per_query(query_idx, row_ids[row_idx], scores, k)
        results.append((query_idx[top_idx], row_idx[top_idx], scores[top_idx]))
    return [np.concatenate(column) for column in zip(*results)]


def _top_k_indices_per_query(
    queries: np.ndarray, row_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` hits, deduplicating rows found through multiple trees."""
    order = np.lexsort((row_ids, -scores, queries))
    order = np.delete(
        order,
        1
        + np.flatnonzero(
            (np.diff(queries[order]) == 0) & (np.diff(row_ids[order]) == 0)
        ),
    )
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]


def _collect_sample(vectors: DataFrame, limit: int) -> pa.Table:
    sample_df = sample_by_hash(
        vectors.select("vec_id", "embedding"),
        F.xxhash64("vec_id", F.lit("sample")),
        limit,
    )
    return sample_df.toArrow().sort_by("draw")
