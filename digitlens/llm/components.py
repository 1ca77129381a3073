"""Connected components: distributed for graphs of any size, in memory for those that fit a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from digitlens.operators.joins import Lookup, fits_broadcast
from digitlens.sources.folders import materialize


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    node_status = endpoints.groupBy("id").agg(
        expr("max(is_child) = 1 AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum id, given edges to a smaller ``parent``.

    Each iteration hooks a node and its other parents to its minimum parent, then applies pointer
    jumping, like the small-star and large-star steps of Kiveris et al. (2014). Even long chains
    converge in few iterations. Neighbours are only aggregated or joined, never collected in a list.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    can_broadcast = None
    while not _is_star_forest(edges):
        # The edge count never grows, so once the edges fit in a broadcast they always will.
        can_broadcast = can_broadcast or fits_broadcast(edges)
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        hooked_edges = (
            Lookup(min_parents, ["node"], can_broadcast)
            .join(edges)
            .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        )
        grandparents = Lookup(
            min_parents.withColumnRenamed("node", "parent"), ["parent"], can_broadcast
        )
        shortcut_edges = grandparents.join(hooked_edges, "left").selectExpr(
            "node", "coalesce(least, parent) AS parent"
        )
        edges = materialize(shortcut_edges.distinct())
    return edges
