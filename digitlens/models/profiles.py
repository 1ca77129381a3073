"""Unsupervised models of first-digit profiles. A profile is a series' nine digit proportions."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from digitlens.dimensions import D1
from digitlens.functions.literals import literal
from digitlens.functions.statistics import CHI_SQUARE_5_PERCENT
from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.plans.inputs import SERIES, quote_tallies, volume_tallies
from digitlens.sources.folders import materialize, resolve_output_folder
from digitlens.sources.stores import Store
from digitlens.sources.tables import read_table

SHARES = tuple(f"share{digit}" for digit in D1.digits)

# Initial k-means centroids: Benford, uniform, and only low, middle or high digits.
INITIAL_CENTROIDS = np.vstack(
    [D1.probabilities, [1 / 9] * 9, np.repeat(np.eye(3), 3, axis=1) / 3]
)

_DISTANCE_TOLERANCE = 1e-12
# Added to the diagonal to keep the covariance invertible with few or identical profiles.
_RIDGE = 1e-6


def _build_profiles(digit_counts: DataFrame, min_values: int) -> DataFrame:
    """Build profiles for series with at least ``min_values`` values, materialized for reuse."""
    share_exprs = (
        f"{share} AS {name}" for share, name in zip(FIRST_DIGIT_COUNTS.shares, SHARES)
    )
    eligible_df = digit_counts.filter(f"n >= {min_values}")
    return materialize(
        eligible_df.selectExpr("*", *share_exprs).drop(*FIRST_DIGIT_COUNTS.counts)
    )


def with_cluster(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of each profile's nearest centroid. Ties go to the lowest id."""
    distances = []
    for centroid in centroids:
        diffs = (
            f"({share} - {literal(coord)})" for share, coord in zip(SHARES, centroid)
        )
        distances.append(" + ".join(f"{diff} * {diff}" for diff in diffs))
    when_clauses = " ".join(
        f"WHEN _distances[{i}] <= array_min(_distances) + {_DISTANCE_TOLERANCE} THEN {i}"
        for i in range(len(centroids))
    )
    distance_df = profiles.selectExpr(
        "*", f"array({', '.join(distances)}) AS _distances"
    )
    return distance_df.selectExpr(
        "* EXCEPT (_distances)", f"CASE {when_clauses} END AS cluster_id"
    )


def fit_centroids(
    profiles: DataFrame, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means from ``INITIAL_CENTROIDS`` and return the centroids and cluster sizes.

    Each iteration is one aggregation with a row per cluster. An empty cluster keeps its centroid.
    Spark's KMeans does not accept initial centroids, which make the cluster ids interpretable.
    """
    centroids = INITIAL_CENTROIDS
    mean = expr(f"array({', '.join(f'avg({share})' for share in SHARES)})")
    while True:
        new_centroids = centroids.copy()
        sizes = np.zeros(len(centroids), dtype=np.int64)
        clusters = (
            with_cluster(profiles, centroids)
            .groupBy("cluster_id")
            .agg(mean, count("*"))
        )
        for cluster_id, centroid, size in clusters.collect():
            new_centroids[cluster_id], sizes[cluster_id] = centroid, size
        if iterations == 0 or np.array_equal(new_centroids, centroids):
            return centroids, sizes
        centroids = new_centroids
        iterations = iterations - 1


def profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_values: int = 30,
    iterations: int = 10,
) -> DataFrame:
    """Cluster the quote series by first-digit profile and save the centroids.

    Clusters 0 to 4 are initialized to Benford, uniform, and only low, middle or high digits, so the
    ``cluster_id`` suggests how a series deviates.
    """
    profiles = _build_profiles(
        quote_tallies(read_table(spark, data_dir, "quotes")), min_values
    )
    centroids, sizes = fit_centroids(profiles, iterations)

    ids = np.arange(len(centroids), dtype=np.int32)
    model = pa.table(
        {"cluster_id": ids, "cluster_size": sizes, "centre": centroids.tolist()}
    )
    store = Store(f"{resolve_output_folder(spark, output_dir)}/cluster_centres")
    store.replace(spark.createDataFrame(model))
    size = lit(sizes.tolist())[col("cluster_id")].cast("bigint")
    return with_cluster(profiles, centroids).select(
        *SERIES, "cluster_id", size.alias("cluster_size")
    )


def fit_mean_and_covariance(
    profiles: DataFrame, share_cols: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and regularized population covariance of ``share_cols`` in one pass."""
    means = ", ".join(f"coalesce(avg({share}), 0)" for share in share_cols)
    pairs = combinations_with_replacement(share_cols, 2)
    products = ", ".join(f"coalesce(avg({left} * {right}), 0)" for left, right in pairs)
    mean, upper_triangle = profiles.selectExpr(
        f"array({means})", f"array({products})"
    ).first()

    moments = np.zeros((len(share_cols), len(share_cols)))
    moments[np.triu_indices(len(share_cols))] = upper_triangle
    covariance = moments + np.triu(moments, 1).T - np.outer(mean, mean)
    return np.array(mean), covariance + _RIDGE * np.eye(len(share_cols))


def profile_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_values: int = 100,
) -> DataFrame:
    """Compute an anomaly score for each symbol's volume profile and save the mean and covariance.

    The score is the squared Mahalanobis distance over the first eight proportions, which determine
    the ninth. About 5% of normally distributed profiles would be flagged as ``unusual``.
    """
    profiles = _build_profiles(
        volume_tallies(read_table(spark, data_dir, "quotes")), min_values
    )
    share_cols = SHARES[:-1]
    mean, covariance = fit_mean_and_covariance(profiles, share_cols)

    model = pa.table(
        {"digit": D1.digits[:-1], "mean": mean, "covariance": covariance.tolist()}
    )
    store = Store(f"{resolve_output_folder(spark, output_dir)}/profile_spread")
    store.replace(spark.createDataFrame(model))

    centred = [
        f"({share} - {literal(share_mean)})"
        for share, share_mean in zip(share_cols, mean)
    ]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    whitened_cols = {
        f"axis{i}": expr(
            " + ".join(f"{literal(w)} * {diff}" for w, diff in zip(row, centred))
        )
        for i, row in enumerate(whitening)
    }
    score = " + ".join(f"{name} * {name}" for name in whitened_cols)
    scored_df = profiles.withColumns(whitened_cols).selectExpr(
        "symbol", "n", f"{score} AS score"
    )
    return scored_df.withColumn("unusual", col("score") > CHI_SQUARE_5_PERCENT)


JOBS = (profile_clusters, profile_anomaly_scores)
