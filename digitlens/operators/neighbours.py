"""Nearest neighbour search for low-dimensional vectors, without an all-pairs comparison.

A k-d tree partitions the space into cells with roughly equal point counts. Each point is first
matched to its nearest neighbour in its own cell. Other cells are searched only if they are closer
than that neighbour's distance divided by the tolerance.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, pandas_udf

from digitlens.sources.folders import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLE_PER_CELL = 16
_MAX_DEPTH = 17
_QUERIES_PER_CANDIDATE = 16
_DISTANCE_BATCH_SIZE = 4_000_000

# Maximum jitter per coordinate, used only so that a split can separate identical vectors.
_JITTER = 1e-12


@dataclass(frozen=True)
class _KDTree:
    """A full binary tree of median splits. Node 1 is the root; node i has children 2i and 2i + 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> _KDTree:
        axes = np.zeros(2**depth, dtype=int)
        split_values = np.full(2**depth, np.inf)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points) > 1:
                axes[node] = points.var(axis=0).argmax()
                split_values[node] = np.median(points[:, axes[node]])
            above_split = points[:, axes[node]] > split_values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~above_split],
                points[above_split],
            )
        return cls(depth, axes, split_values)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row indices and cells: own cells first, then others within ``radius``."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        cell_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            split_offset = points[indices, axes] - self.cuts[nodes]
            near_nodes = 2 * nodes + (split_offset > 0)
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(indices)), axes] = split_offset
            in_radius = np.linalg.norm(far_offsets, axis=1) < radius[indices]
            indices = np.concatenate([indices, indices[in_radius]])
            nodes = np.concatenate([near_nodes, near_nodes[in_radius] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[in_radius]])
        return indices, nodes


def _find_nearest(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """Add each query's nearest candidate, excluding self-matches if both are the same object."""
    is_self_join = queries is candidates
    if queries.empty or len(candidates) <= is_self_join:
        return queries.assign(neighbour=None, distance=np.inf)
    query_vectors = np.stack(queries["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    centroid = candidate_vectors.mean(axis=0)
    squared_norms = ((candidate_vectors - centroid) ** 2).sum(axis=1)
    nearest_indices = []
    num_batches = math.ceil(
        len(query_vectors) * len(candidate_vectors) / _DISTANCE_BATCH_SIZE
    )
    for batch in np.array_split(np.arange(len(query_vectors)), num_batches):
        scores = (
            squared_norms
            - 2 * (query_vectors[batch] - centroid) @ (candidate_vectors - centroid).T
        )
        if is_self_join:
            scores[np.arange(len(batch)), batch] = np.inf
        nearest_indices.extend(scores.argmin(axis=1))
    return queries.assign(
        neighbour=candidates["id"].to_numpy()[nearest_indices],
        distance=np.linalg.norm(
            query_vectors - candidate_vectors[nearest_indices], axis=1
        ),
    )


def _salt_cells(cell_points: DataFrame, queries_per_salt: int) -> DataFrame:
    """Salt each cell's queries into bounded-size buckets and replicate its candidates to each."""
    salt_counts = cell_points.groupBy("cell").agg(
        expr(f"1 + count_if(NOT at_home) div {queries_per_salt} AS lanes")
    )
    salts_sql = "IF(at_home, sequence(0L, lanes - 1), array(pmod(xxhash64(id), lanes)))"
    return cell_points.join(broadcast(salt_counts), "cell").withColumn(
        "lane", explode(expr(salts_sql))
    )


def nearest_neighbours(
    points: DataFrame, cell_size: int = 1024, seed: int = 0, tolerance: float = 1.0
) -> DataFrame:
    """Return the ``neighbour`` with the nearest ``vector`` for each string ``id`` in ``points``.

    ``distance`` is Euclidean and at most ``tolerance`` times the true nearest distance. The tree is
    fitted on a sample of 16 points per cell and has at most 131,072 cells. The result is empty if
    there are fewer than two points.
    """
    jitter = f"pmod(xxhash64(id, axis), {2**30}) * {_JITTER / 2**30}"
    jittered_df = materialize(
        points.selectExpr(
            "id", "vector", f"transform(vector, (x, axis) -> x + {jitter}) AS spot"
        )
    )
    num_points = jittered_df.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    target_cells = max(
        1, num_points / cell_size, min(parallelism, num_points / (4 * _SAMPLE_PER_CELL))
    )
    depth = min(math.ceil(math.log2(target_cells)), _MAX_DEPTH)
    sample_size = _SAMPLE_PER_CELL * 2**depth
    sample = (
        jittered_df.select("spot")
        .sample(min(1.0, sample_size / max(num_points, 1)), seed)
        .take(sample_size)
    )
    tree = _KDTree.fit(np.array([row.spot for row in sample]), depth if sample else 0)

    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.within(np.stack(vectors), np.zeros(len(vectors)))[1])

    def search_own_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        cell_pdf = cell_pdf.sort_values("id")
        matches = _find_nearest(cell_pdf, cell_pdf)
        radius = matches["distance"].to_numpy() / tolerance
        indices, cell_ids = tree.within(np.stack(matches["spot"]), radius)
        is_own_cell = np.arange(len(indices)) < len(matches)
        return (
            matches.drop(columns="spot")
            .iloc[indices]
            .assign(cell=cell_ids, at_home=is_own_cell)
        )

    def search_nearby_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        candidates = cell_pdf[cell_pdf["at_home"]]
        queries = cell_pdf[~cell_pdf["at_home"]]
        matches = _find_nearest(queries, candidates.sort_values("id"))
        closer_matches = matches[matches["distance"] < queries["distance"]]
        return pd.concat([candidates, closer_matches])[["id", "neighbour", "distance"]]

    result_schema = "id string, neighbour string, distance double"
    cell_points = materialize(
        jittered_df.withColumn("cell", pandas_udf(assign_cell, "int")("spot"))
        .groupBy("cell")
        .applyInPandas(
            search_own_cell,
            f"{result_schema}, vector array<double>, cell int, at_home boolean",
        )
    )
    return (
        _salt_cells(cell_points, _QUERIES_PER_CANDIDATE * cell_size)
        .groupBy("cell", "lane")
        .applyInPandas(search_nearby_cell, result_schema)
        .where("neighbour IS NOT NULL")
        .groupBy("id")
        .agg(expr("min(struct(distance, neighbour)) AS best"))
        .select("id", "best.neighbour", "best.distance")
    )
