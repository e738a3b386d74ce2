"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame

from tallyworks.frames import aggregate
from tallyworks.operators.joins import detect_hot_keys, salted_join
from tallyworks.scratch import store


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``links`` is an edge list with two id columns. Nulls, self-loops and duplicate edges are ignored.

    Each step reconnects some of a node's neighbours to its minimum neighbour using an aggregation and a salted join,
    so no task holds a full neighbourhood. The number of steps is polylogarithmic even for a long chain. Each step
    is written to the shared scratch directory.
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = store(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct(),
        "links",
    )
    for step in cycle((_large_star, _small_star)):
        if _is_star_forest(edges):
            return edges
        edges = store(step(edges).distinct(), "links")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _join_min_neighbour(edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    min_neighbours = aggregate(
        adjacency, ["centre"], smallest="least(min(neighbour), centre)"
    )
    return salted_join(
        edges,
        min_neighbours,
        "centre",
        detect_hot_keys(edges, "centre"),
        spread_by="neighbour",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = edges.selectExpr("root AS centre", "node AS neighbour")
    return _join_min_neighbour(larger_neighbours, _symmetrize_edges(edges)).selectExpr(
        "neighbour AS node", "smallest AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smaller_neighbours = edges.toDF("centre", "neighbour")
    node_sql = "if(neighbour = smallest, centre, neighbour) AS node"
    return _join_min_neighbour(smaller_neighbours, smaller_neighbours).selectExpr(
        node_sql, "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = aggregate(
        _symmetrize_edges(edges),
        ["centre"],
        degree="count(*)",
        smallest="min(neighbour)",
    )
    return nodes.filter("smallest < centre AND degree > 1").isEmpty()
