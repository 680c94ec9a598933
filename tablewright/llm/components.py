"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewright.llm.grouping import with_group_aggregates
from tablewright.runtime import materialize


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to its component's minimum node."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the minimum node of its component, for every non-root node with an edge.

    ``edges_df`` has two columns of node ids. The algorithm alternates large-star and small-star steps (Kiveris
    et al., 2014) and converges in a number of iterations polylogarithmic in the component size. Each step is
    materialized, never increases the edge count, and needs only each node's minimum neighbour. That minimum
    is aggregated map-side and joined back with salting, so no task gets all the edges of a high-degree node.
    """
    endpoints = edges_df.toDF("left", "right").filter("left != right")
    edges = endpoints.selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller."""
    bidirectional = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, other)"
    )
    larger_neighbours = _with_min_neighbour(bidirectional, "other").filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(node, least) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its minimum neighbour."""
    relinked = _with_min_neighbour(edges, "root").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )
    return relinked.distinct()


def _with_min_neighbour(edges: DataFrame, neighbour_col: str) -> DataFrame:
    return with_group_aggregates(
        edges, "node", [neighbour_col], {"least": F.min(neighbour_col)}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_upper").alias("is_upper")
    )
    return degrees.filter("is_upper AND degree > 1").count() == 0
