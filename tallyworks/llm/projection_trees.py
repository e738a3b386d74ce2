"""Random-projection trees of arbitrary depth, built in tiers to bound the memory used on any one machine.

Each node splits its points at the median of their projections onto the line through two random points. The top
levels of all trees are fitted on one bounded sample and broadcast. If their leaves are still too large, a subtree is
fitted under each leaf on a sample of its rows, recursively; these lower tiers are stored as tables, and vectors are
shuffled to them.

Each leaf maps to a contiguous range of blocks, sized in proportion to its row count. Adjacent leaves can therefore
share a block, while a skewed leaf of identical vectors, which cannot be split, is spread over many blocks.
"""

import heapq
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.frames import get_shuffle_partitions, union_all
from tallyworks.llm.tasks import lengths_to_offsets, slice_by_key
from tallyworks.llm.vectors import to_unit_vectors
from tallyworks.scratch import store
from tallyworks.shipping import broadcast_value

# Exceeds the cost of any leaf: margins are at most 2, and trees have fewer than 64 levels.
MAX_COST = 256.0
# Tolerance so that a vector lying on a split belongs to both sides, regardless of rounding in its projection.
_COST_EPSILON = 1e-24
_SUBTREE_DEPTH = 6
# The largest per-group limit that Spark also applies before the shuffle.
_SUBTREE_SAMPLE_SIZE = 1000
_BLOCK_COUNT_SQL = "greatest(floor(high) - floor(low), 1)"
BLOCK_ASSIGNMENT_SQL = (
    f"floor(low) + pmod(xxhash64(vec_id), {_BLOCK_COUNT_SQL}) AS block"
)


@dataclass(frozen=True)
class ForestSettings:
    """Index parameters and limits on the data collected to fit the index.

    Attributes:
        trees: Number of trees. More trees need fewer probes, but every row is shuffled once per tree.
        leaf_rows: Target number of rows per leaf, regardless of table size.
        top_depth: Limits the broadcast levels to ``trees * 2 ** top_depth`` vectors. Deeper ones are stored in tables.
        sample_rows: Maximum number of vectors used to fit the broadcast levels.
        block_rows: Approximate number of rows per task.
        recall: Target fraction of true neighbours that the query sample must find.
        sample_queries: Size of the query sample.
        seed: Random seed.
    """

    trees: int = 8
    leaf_rows: int = 128
    top_depth: int = 12
    sample_rows: int = 65_536
    block_rows: int = 8192
    recall: float = 0.97
    sample_queries: int = 200
    seed: int = 0

    def depth_for(self, num_rows: int) -> int:
        """Return the tree depth needed to split ``num_rows`` rows into leaves of at most ``leaf_rows``."""
        return max(math.ceil(math.log2(num_rows / self.leaf_rows)), 0)


class Forest:
    """Complete binary trees fitted on a ``sample`` of unit vectors that represents ``total`` rows.

    Node ``n`` has children ``2n`` and ``2n + 1``. Leaves are numbered consecutively across all trees, and leaf ``n``
    maps to the block range from ``bounds[n]`` to ``bounds[n + 1]`` within ``span``.
    """

    def __init__(
        self,
        sample: np.ndarray,
        total: int,
        settings: ForestSettings,
        span: tuple[float, float] | None = None,
    ) -> None:
        self.width = sample.shape[1]
        self.depth = min(settings.depth_for(total), settings.top_depth)
        self.levels_below = settings.depth_for(total) - self.depth
        self.normals = np.zeros((settings.trees, 1 << self.depth, self.width))
        self.medians = np.zeros((settings.trees, 1 << self.depth))
        rng = np.random.default_rng(settings.seed)
        for normals, medians in zip(self.normals, self.medians):
            node_points = {1: sample}
            for node in range(1, 1 << self.depth):
                points = node_points.pop(node)
                direction = (
                    np.subtract(*rng.choice(points, 2, replace=False))
                    if len(points) > 1
                    else 0
                )
                direction = (
                    direction if np.any(direction) else rng.normal(size=self.width)
                )
                normals[node] = direction / np.linalg.norm(direction)
                projections = (points * normals[node]).sum(axis=1)
                medians[node] = np.median(projections) if len(points) else 0
                is_right = projections > medians[node]
                node_points[2 * node], node_points[2 * node + 1] = (
                    points[~is_right],
                    points[is_right],
                )

        self.sampled = np.bincount(
            self.leaves_of(sample).ravel(), minlength=self.medians.size
        )
        low, high = span or (0, settings.trees * math.ceil(total / settings.block_rows))
        cum_weights = lengths_to_offsets(8 * self.sampled + 1)
        self.bounds = low + (high - low) * cum_weights / cum_weights[-1]

    def leaves_of(self, unit_vecs: np.ndarray) -> np.ndarray:
        """Return each vector's leaf in each tree."""
        leaves = np.empty((len(unit_vecs), len(self.normals)), np.int64)
        for tree, (normals, medians) in enumerate(zip(self.normals, self.medians)):
            nodes = np.ones(len(unit_vecs), int)
            for _ in range(self.depth):
                nodes = 2 * nodes + (
                    (unit_vecs * normals[nodes]).sum(axis=1) > medians[nodes]
                )
            leaves[:, tree] = nodes + ((tree - 1) << self.depth)
        return leaves

    def walk(self, unit_vec: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield all leaves by ascending cost: the sum of squared distances from the vector to the splits it crosses."""
        queue = [(0.0, tree, 1) for tree in range(len(self.normals))]
        first_leaf = 1 << self.depth
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(
                    self.normals[tree, node].dot(unit_vec) - self.medians[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield cost, node + (tree - 1) * first_leaf

    def probe(
        self, unit_vec: np.ndarray, min_rows: int, budget: float, probes: float = 0
    ) -> dict[int, float]:
        """Map each leaf within the cost ``budget`` to the budget remaining at that leaf.

        Extra leaves are included if those within budget might hold fewer than ``min_rows`` rows. If ``probes`` is
        set, the budget is the cost after that many leaves, interpolating between two leaves for fractional values.
        """
        leaf_costs = {}
        rows_by_tree = defaultdict(int)
        has_min_rows = False
        for num_probed, (cost, leaf) in enumerate(
            chain(self.walk(unit_vec), [(MAX_COST, None)])
        ):
            if num_probed < probes:
                budget = cost - max(num_probed + 1 - probes, 0) * (cost - budget)
            if leaf is None or (has_min_rows and cost > budget + _COST_EPSILON):
                break
            leaf_costs[leaf] = cost
            if not has_min_rows:
                rows_by_tree[leaf >> self.depth] += self.sampled[leaf]
                has_min_rows = rows_by_tree[leaf >> self.depth] >= min_rows
        return {leaf: max(budget - cost, 0.0) for leaf, cost in leaf_costs.items()}

    def arrivals(
        self, travellers: pa.RecordBatch, leaves: np.ndarray, costs: np.ndarray
    ) -> pa.RecordBatch:
        """Return the routing records, each advanced from the root of these trees to its entry in ``leaves``."""
        return pa.record_batch(
            {
                "vec_id": travellers["vec_id"],
                "embedding": travellers["embedding"],
                "leaf": (travellers["leaf"].to_numpy() << self.depth) + leaves,
                "low": self.bounds[leaves],
                "high": self.bounds[leaves + 1],
                "cost": costs,
            }
        )


# Routes a batch of records from the root of a forest to its leaves.
RouteFn = Callable[[Forest, pa.RecordBatch], Iterator[pa.RecordBatch]]
# Applies a RouteFn to each record, using the trees below its current leaf, and returns rows with the given schema.
Tier = Callable[[DataFrame, RouteFn, StructType], DataFrame]


def assign_to_root(vectors: DataFrame) -> DataFrame:
    """Create routing records at the root, each with a ``leaf``, its block range ``low`` to ``high``, and a ``cost``."""
    return vectors.selectExpr(
        "vec_id", "embedding", "0L AS leaf", "0D AS low", "0D AS high", "0D AS cost"
    )


def to_own_leaves(
    trees: Forest, travellers: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Route each row to the single leaf that contains it in each tree."""
    for leaves in trees.leaves_of(
        to_unit_vectors(travellers["embedding"], trees.width)
    ).T:
        yield trees.arrivals(travellers, leaves, np.zeros(len(leaves)))


def build_tiers(
    rows: DataFrame, total: int, top_forest: Forest, settings: ForestSettings
) -> tuple[list[Tier], DataFrame]:
    """Return the tiers from ``top_forest`` down, and every row routed to its final leaf in each tree."""
    broadcast_forest = broadcast_value(rows.sparkSession, top_forest)

    def broadcast_tier(
        travellers: DataFrame, route_fn: RouteFn, schema: StructType
    ) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from route_fn(broadcast_forest.value, batch)

        return travellers.mapInArrow(route_batches, schema)

    tiers = [broadcast_tier]
    schema = assign_to_root(rows).schema
    assigned_df = broadcast_tier(assign_to_root(rows), to_own_leaves, schema)
    for depth in range(top_forest.depth, settings.depth_for(total), _SUBTREE_DEPTH):
        assigned_df = store(assigned_df, "tree-rows") if len(tiers) > 1 else assigned_df
        subtree_settings = replace(
            settings, trees=1, top_depth=_SUBTREE_DEPTH, seed=settings.seed + depth
        )
        tiers.append(
            _fit_subtree_tier(
                assigned_df,
                math.ceil(total / 2**depth),
                top_forest.width,
                subtree_settings,
            )
        )
        assigned_df = tiers[-1](assigned_df, to_own_leaves, schema)
    return tiers, assigned_df


def _fit_subtree_tier(
    assigned_df: DataFrame, rows_per_leaf: int, width: int, settings: ForestSettings
) -> Tier:
    """Fit a subtree below each leaf. A leaf with no sampled rows gets random splits."""

    def build_subtree(
        sample: np.ndarray, leaf_records: pa.Table | pa.RecordBatch
    ) -> Forest:
        leaf, low, high = (
            leaf_records[name][0].as_py() for name in ("leaf", "low", "high")
        )
        return Forest(
            sample,
            rows_per_leaf,
            replace(settings, seed=(settings.seed << 64) + leaf),
            (low, high),
        )

    def fit_and_serialize(sample: pa.Table) -> pa.Table:
        tree = build_subtree(
            to_unit_vectors(
                sample.sort_by("vec_id")["embedding"].combine_chunks(), width
            ),
            sample,
        )
        return sample.select(["leaf", "low", "high"])[:1].append_column(
            "tree", [[pickle.dumps(tree)]]
        )

    sample_df = assigned_df.withColumn("draw", F.xxhash64("vec_id", "leaf"))
    sample_df = sample_df.filter(
        f"pmod(draw, {rows_per_leaf:d}) < {_SUBTREE_SAMPLE_SIZE}"
    )
    ranked_df = sample_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY leaf ORDER BY draw, vec_id) AS rank"
    )
    samples_by_leaf = ranked_df.filter(f"rank <= {_SUBTREE_SAMPLE_SIZE}").groupBy(
        "leaf"
    )
    subtrees_df = store(
        samples_by_leaf.applyInArrow(
            fit_and_serialize, "leaf long, low double, high double, tree binary"
        ),
        "subtrees",
    )
    replicas_df = subtrees_df.selectExpr(
        "*",
        f"explode(sequence(floor(low), floor(low) + {_BLOCK_COUNT_SQL} - 1)) AS block",
    )

    def subtree_tier(
        travellers: DataFrame, route_fn: RouteFn, schema: StructType
    ) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            leaf = tree = None
            for leaf_batch in (
                batch[group]
                for batch in batches
                for group in slice_by_key(batch["leaf"].to_numpy())
            ):
                if leaf_batch["leaf"][0] != leaf:
                    leaf = leaf_batch["leaf"][0]
                    pickled_tree = leaf_batch["tree"][0].as_py()
                    tree = (
                        pickle.loads(pickled_tree)
                        if pickled_tree
                        else build_subtree(np.empty((0, width)), leaf_batch)
                    )
                if num_vectors := leaf_batch["tree"].null_count:
                    yield from route_fn(tree, leaf_batch[-num_vectors:])

        combined_df = union_all(
            [travellers.selectExpr("*", BLOCK_ASSIGNMENT_SQL), replicas_df]
        )
        partitioned_df = combined_df.repartition(
            get_shuffle_partitions(combined_df), "leaf", "block"
        )
        return partitioned_df.sortWithinPartitions("leaf", F.isnull("tree")).mapInArrow(
            route_batches, schema
        )

    return subtree_tier
