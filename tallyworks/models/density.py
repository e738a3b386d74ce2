"""Exact grid-based DBSCAN (Ester et al., 1996; Gan and Tao, 2015) for low-dimensional data with any number of rows.

Identical points are deduplicated into one weighted site. Space is partitioned into cells whose diagonal is the radius,
so all sites in a cell are neighbours and its core sites share a cluster; a k-d tree splits dense cells further into
blocks. Blocks in nearby cells are compared by bounding box, which usually shows that either all or none of their sites
are neighbours. Pairwise distances are computed only where the bounding boxes are inconclusive, and clusters are the
connected components of cells.
"""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, get_shuffle_partitions, union_all
from tallyworks.functions.quoting import sql_literal
from tallyworks.models.neighbours import fit_kd_tree, assign_leaf
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import detect_hot_keys, salted_join
from tallyworks.scratch import store

# In five dimensions, a cell already has thousands of neighbouring cells within the radius.
MAX_FEATURES = 5
_FEWEST_SITES, _MOST_SITES = 64, 8192


@dataclass(frozen=True)
class _Grid:
    """SQL expressions for the grid geometry.

    Bounding boxes and points use the same distance arithmetic, so rounding cannot make their results disagree.
    """

    width: int
    radius: float

    @property
    def cell(self) -> str:
        """SQL expression for the cell that contains ``point``."""
        return self.along_axes(f"floor(point[{{0}}] / {sql_literal(self._side)})")

    @property
    def steps(self) -> str:
        """SQL array of the offsets to all cells that can contain a neighbour."""
        max_offset = math.ceil(self.radius / self._side)
        offsets = [
            list(offset)
            for offset in product(range(-max_offset, max_offset + 1), repeat=self.width)
            if math.hypot(*(max(abs(step) - 1, 0) for step in offset)) * self._side
            <= self.radius
        ]
        return f"from_json('{offsets}', 'array<array<bigint>>')"

    def along_axes(self, template: str) -> str:
        """Build a SQL array with one element per axis, substituting the axis index for ``{0}`` in ``template``."""
        return (
            f"array({', '.join(template.format(axis) for axis in range(self.width))})"
        )

    def within(self, difference: str) -> str:
        """Build a SQL predicate that checks the Euclidean norm of the per-axis ``difference`` is within the radius."""
        terms = (
            f"({difference}) * ({difference})".format(axis)
            for axis in range(self.width)
        )
        return f"({' + '.join(terms)} <= {sql_literal(self.radius**2)})"

    @property
    def _side(self) -> float:
        return self.radius / math.sqrt(self.width) * (1 - 1e-6)


def dbscan(points: DataFrame, radius: float, min_neighbours: float) -> DataFrame:
    """Assign a ``role`` and ``cluster`` to each row, given a unique integer ``id`` and a ``point`` of finite doubles.

    A row's neighbours are the rows within ``radius``, including itself. Rows with at least ``min_neighbours`` are
    ``core``, and neighbouring core rows share a cluster, identified by their lowest id. Any other row is ``border``
    and takes the lowest cluster id among its core neighbours, or ``noise`` with a null cluster if it has none.
    ``points`` is scanned several times.
    """
    sites = store(
        aggregate(points, ["point"], site="min(id)", weight="count(*)"), "sites"
    )
    num_sites, num_features = aggregate(
        sites, [], total="count(*)", width="coalesce(max(size(point)), 1)"
    ).first()
    if radius <= 0 or not 0 < num_features <= MAX_FEATURES:
        raise ValueError(
            f"Density clustering takes a positive radius and from 1 to {MAX_FEATURES} features"
        )
    grid = _Grid(num_features, radius)
    # A block size of about sqrt(num_sites) keeps the number of block pairs linear in the number of sites.
    tree = fit_kd_tree(
        sites, num_sites, min(max(math.isqrt(num_sites), _FEWEST_SITES), _MOST_SITES)
    )
    indexed_sites = sites.withColumns(
        {"cell": F.expr(grid.cell), "leaf": assign_leaf(tree)}
    )

    blocks = _blocks(
        _flag_core_sites(_blocks(indexed_sites, grid), grid, math.ceil(min_neighbours)),
        grid,
        "is_core",
    )
    pairs = _find_block_pairs(blocks, blocks.filter("is_core"), grid)
    clusters = _cluster_core_blocks(
        blocks.filter("is_core"), pairs.filter("is_core AND cell < other_cell"), grid
    )
    labelled_df = _label_points(blocks, pairs.filter("NOT is_core"), clusters, grid)
    input_df = points.select("id", "point")
    return salted_join(
        input_df,
        labelled_df,
        "point",
        detect_hot_keys(input_df, "point"),
        spread_by="id",
    ).drop("point")


def cluster_sizes(labelled_df: DataFrame) -> DataFrame:
    """Count the ``rows`` and ``core_rows`` of each cluster in the output of :func:`dbscan`."""
    clustered_df = labelled_df.filter("cluster IS NOT NULL")
    return aggregate(
        clustered_df, ["cluster"], rows="count(*)", core_rows="count_if(role = 'core')"
    )


def _blocks(sites: DataFrame, grid: _Grid, *extra_keys: str) -> DataFrame:
    """Group sites into blocks by cell, leaf and ``extra_keys``.

    Each block is identified by its lowest site id and has a total weight, a bounding box and a list of ``sites``.
    """
    blocks = aggregate(
        sites,
        ["cell", "leaf", *extra_keys],
        block="min(site)",
        weight="sum(weight)",
        low=grid.along_axes("min(point[{0}])"),
        high=grid.along_axes("max(point[{0}])"),
        sites="collect_list(struct(site, weight, point))",
    )
    return store(blocks, "blocks")


def _find_block_pairs(
    blocks: DataFrame, other_blocks: DataFrame, grid: _Grid
) -> DataFrame:
    """Find block pairs whose bounding boxes come within the radius; ``whole`` marks those entirely within it."""
    other_cell_expr = f"{grid.along_axes('cell[{0}] + step[{0}]')} AS other_cell"
    exploded_df = (
        blocks.drop("sites")
        .selectExpr("*", f"explode({grid.steps}) AS step")
        .selectExpr("*", other_cell_expr)
    )
    in_range = F.expr(
        grid.within(
            "greatest(low[{0}] - other_high[{0}], other_low[{0}] - high[{0}], 0D)"
        )
    )
    other_df = _add_other_prefix(other_blocks.drop("sites"))
    pairs = salted_join(
        other_df,
        exploded_df,
        "other_cell",
        detect_hot_keys(other_df, "other_cell", 50),
        "other_block",
        "inner",
        in_range,
    )
    fully_in_range = grid.within(
        "greatest(high[{0}] - other_low[{0}], other_high[{0}] - low[{0}])"
    )
    geometry_cols = ("step", "low", "high", "other_low", "other_high")
    return store(
        pairs.withColumn("whole", F.expr(fully_in_range)).drop(*geometry_cols),
        "block-pairs",
    )


def _join_block_sites(
    pairs: DataFrame, blocks: DataFrame, other_blocks: DataFrame
) -> DataFrame:
    """Join each block pair to the sites of both blocks.

    Comparing sites is expensive relative to their size in bytes, so the partition count is fixed, not left to AQE.
    """
    left_df = pairs.join(blocks.select("block", "sites"), "block")
    return left_df.repartition(get_shuffle_partitions(pairs), "other_block").join(
        _add_other_prefix(other_blocks), "other_block"
    )


def _flag_core_sites(blocks: DataFrame, grid: _Grid, min_neighbours: int) -> DataFrame:
    """Return every site with an ``is_core`` flag.

    Exact neighbour counts are computed only for blocks whose lower and upper bounds straddle ``min_neighbours``.
    """
    pairs = _find_block_pairs(blocks, blocks, grid)
    bounds = aggregate(
        pairs,
        ["block"],
        surely="sum(if(whole, other_weight, 0))",
        possibly="sum(other_weight)",
    )
    candidate_pairs = pairs.filter("NOT whole").join(
        bounds.filter(f"surely < {min_neighbours} AND possibly >= {min_neighbours}"),
        "block",
        "semi",
    )
    neighbour_pairs = (
        _join_block_sites(candidate_pairs, blocks, blocks.select("block", "sites"))
        .selectExpr("explode(sites) AS a", "other_sites")
        .selectExpr("a", "explode(other_sites) AS b")
        .filter(grid.within("a.point[{0}] - b.point[{0}]"))
    )
    extra_counts = aggregate(
        neighbour_pairs, [F.col("a.site").alias("site")], further="sum(b.weight)"
    )
    sites = blocks.join(bounds, "block").selectExpr(
        "cell", "leaf", "surely", "inline(sites)"
    )
    return sites.join(extra_counts, "site", "left").selectExpr(
        "*", f"surely + coalesce(further, 0) >= {min_neighbours} AS is_core"
    )


def _cluster_core_blocks(
    core_blocks: DataFrame, pairs: DataFrame, grid: _Grid
) -> DataFrame:
    """Assign a ``cluster`` to each core ``block``.

    One pair of neighbours is enough to connect two cells, so the search short-circuits on the first match.
    """
    edge_cols = ["cell", "other_cell"]
    known_edges = pairs.filter("whole").select(*edge_cols).distinct()
    has_neighbour = f"exists(sites, a -> exists(other_sites, b -> {grid.within('a.point[{0}] - b.point[{0}]')}))"
    candidate_edges = _join_block_sites(
        pairs.join(known_edges, edge_cols, "anti"),
        core_blocks,
        core_blocks.select("block", "sites"),
    )
    cell_roots = connected_components(
        known_edges.union(candidate_edges.filter(has_neighbour).select(*edge_cols))
    ).withColumnRenamed("node", "cell")
    block_roots = store(
        core_blocks.join(cell_roots, "cell", "left").selectExpr(
            "block", "coalesce(root, cell) AS root"
        ),
        "roots",
    )
    cluster_ids = aggregate(block_roots, ["root"], cluster="min(block)")
    return salted_join(
        block_roots,
        cluster_ids,
        "root",
        detect_hot_keys(block_roots, "root"),
        spread_by="block",
    ).drop("root")


def _label_points(
    blocks: DataFrame, border_pairs: DataFrame, clusters: DataFrame, grid: _Grid
) -> DataFrame:
    """Return the ``role`` and ``cluster`` of each distinct ``point``."""
    site_labels = blocks.join(clusters, "block", "left").selectExpr(
        "inline(sites)", "is_core", "cluster"
    )
    has_core_neighbour = (
        f"whole OR exists(other_sites, b -> {grid.within('point[{0}] - b.point[{0}]')})"
    )
    candidates = _join_block_sites(
        border_pairs, blocks, blocks.select("block", "sites").join(clusters, "block")
    )
    border_sites = candidates.selectExpr(
        "inline(sites)", "whole", "other_sites", "other_cluster AS cluster"
    ).filter(has_core_neighbour)
    role_expr = "CASE WHEN bool_or(is_core) THEN 'core' WHEN count(cluster) > 0 THEN 'border' ELSE 'noise' END"
    return aggregate(
        union_all([site_labels, border_sites.select("point", "cluster")]),
        ["point"],
        role=role_expr,
        cluster="min(cluster)",
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
