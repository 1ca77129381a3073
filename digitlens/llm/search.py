"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each vector dimension is treated as a term. Candidates are partitioned into shards and queries into
blocks, both of bounded size. Each task indexes one shard and searches it for one block, and the
per-shard results are merged. Pruning is most effective when vectors are sparse or a few terms
dominate a query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from digitlens.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from digitlens.operators.ranking import top_n_per_group

_NO_SCORE = np.iinfo(np.int64).min
# Scan each shard in windows that double in size, so that pruning thresholds rise early.
_FIRST_WINDOW, _LARGEST_WINDOW = 64, 2048
_QUERY_BATCH_SIZE = 64
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with integer ``weights``, computed as ``floor(embedding * scale)``.

    Rows are dropped if the id, the vector or a component is null, or if a component is non-finite
    or so large that an inner product could overflow 64 bits.
    """
    max_weight = sqrt(lit(2.0**62) / greatest(size("embedding"), lit(1)))
    is_valid = forall(
        "embedding", lambda x: F.abs(x.cast("double")) * scale < max_weight
    )
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long"), weights.alias("weights")
    )


class Postings:
    """An inverted index that maps each term to the rows in which it is nonzero."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = [np.flatnonzero(column) for column in vectors.T]
        self.highest = vectors.max(axis=0, initial=0)
        self.lowest = vectors.min(axis=0, initial=0)

    def above(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of each pair above its query's threshold.

        The terms with the lowest upper bounds are non-essential as long as those bounds sum to at
        most the threshold, since a row needs another term to exceed it. Only the postings of
        essential terms are traversed. Non-essential terms are then probed, highest bound first, for
        the rows that can still exceed the threshold.
        """
        upper_bounds = np.maximum(queries * self.highest, queries * self.lowest)
        term_order = np.argsort(upper_bounds, axis=1)
        cum_bounds = np.cumsum(
            np.take_along_axis(upper_bounds, term_order, axis=1), axis=1
        )
        num_nonessential = (cum_bounds <= thresholds[:, None]).sum(axis=1)
        essential = (np.argsort(term_order, axis=1) >= num_nonessential[:, None]) & (
            queries != 0
        )

        partial_scores = np.zeros((len(queries), len(self.vectors)), np.int64)
        for term in np.flatnonzero(essential.any(axis=0)):
            term_queries = np.flatnonzero(essential[:, term])
            rows = self.rows[term]
            flat_idx = np.add.outer(term_queries * len(self.vectors), rows).ravel()
            contributions = np.outer(
                queries[term_queries, term], self.vectors[rows, term]
            ).ravel()
            np.add.at(partial_scores.ravel(), flat_idx, contributions)

        # cutoffs[q, n] is the partial score a row must exceed with n terms of query q unprobed.
        cutoffs = thresholds[:, None] - np.pad(cum_bounds, ((0, 0), (1, 0)))
        query_idx = row_idx = score = np.empty(0, np.int64)
        for unprobed in range(num_nonessential.max(), -1, -1):
            new_queries = np.flatnonzero(num_nonessential == unprobed)
            idx, rows = np.nonzero(
                partial_scores[new_queries] > cutoffs[new_queries, unprobed, None]
            )
            competitive = np.flatnonzero(score > cutoffs[:, unprobed].take(query_idx))
            query_idx = np.append(query_idx.take(competitive), new_queries[idx])
            row_idx = np.append(row_idx.take(competitive), rows)
            score = np.append(
                score.take(competitive), partial_scores[new_queries[idx], rows]
            )
            if unprobed:
                terms = term_order[:, unprobed - 1]
                weights = queries[np.arange(len(queries)), terms]
                score += (
                    weights.take(query_idx)
                    * self.vectors[row_idx, terms.take(query_idx)]
                )
        return query_idx, row_idx, score


def _to_matrix(weights: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width``."""
    values, offsets = from_list_array(weights.combine_chunks())
    terms = concat_ranges(0, np.diff(offsets))
    in_bounds = terms < width
    matrix = np.zeros((len(weights), width), np.int64)
    matrix[row_indices(offsets)[in_bounds], terms[in_bounds]] = values[in_bounds]
    return matrix


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    vec_id: np.ndarray,
    score: np.ndarray,
) -> None:
    """Merge new hits into each query's ``top_scores`` and ``top_ids``, in place."""
    num_queries, k = top_scores.shape
    query_idx = np.append(np.repeat(np.arange(num_queries), k), query_idx)
    score = np.append(top_scores, score)
    vec_id = np.append(top_ids, vec_id)
    order = np.lexsort((vec_id, ~score, query_idx))
    top_idx = order[
        lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
    ]
    top_scores[:], top_ids[:] = score[top_idx], vec_id[top_idx]


def search_shard(block: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return the top ``k`` rows of a shard for each query in a block.

    Rows are scanned in id order, so a later row must strictly exceed the threshold.
    """
    if not block.num_rows or not shard.num_rows:
        return _HITS_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    width = int(np.diff(from_list_array(block["weights"].combine_chunks())[1]).max())
    queries = _to_matrix(block["weights"], width)
    query_ids = block["vec_id"].to_numpy()
    scores = np.full((len(queries), k), _NO_SCORE)
    ids = np.zeros_like(scores)

    start = 0
    while start < shard.num_rows:
        window = shard.slice(start, min(max(start, _FIRST_WINDOW), _LARGEST_WINDOW))
        postings = Postings(_to_matrix(window["weights"], width))
        vec_ids = window["vec_id"].to_numpy()
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            query_idx, row_idx, score = postings.above(
                queries[batch], scores[batch, -1]
            )
            mask = (vec_ids[row_idx] != query_ids[batch][query_idx]) | (not skip_own)
            _update_top_k(
                scores[batch],
                ids[batch],
                query_idx[mask],
                vec_ids[row_idx[mask]],
                score[mask],
            )
        start += window.num_rows

    query_idx, rank = np.nonzero(scores != _NO_SCORE)
    return pa.table(
        [query_ids[query_idx], ids[query_idx, rank], scores[query_idx, rank]],
        schema=_HITS_SCHEMA,
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs must be in the format returned by ``quantize``. The result has ``query_id``, a
    1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and ``skip_own`` excludes
    candidates with the query's own id. Shorter vectors are zero-padded. Duplicate candidates are
    ranked separately, while queries are deduplicated by id, keeping the lexicographically greatest
    vector. The result is empty if either input is empty.

    Each task processes about ``shard_rows`` candidates and ``block_rows`` queries. Both are
    hash-partitioned by id, so identical vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = queries.groupBy("vec_id").agg(F.max("weights").alias("weights"))
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(
        math.ceil(parallelism / num_blocks), math.ceil(candidates.count() / shard_rows)
    )

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets))

    def replicate(
        df: DataFrame, first_cell: Column, step: int, count: int
    ) -> DataFrame:
        cells = sequence(
            first_cell, first_cell + step * (count - 1), lit(step).cast("long")
        )
        return df.select("vec_id", "weights", explode(cells).alias("cell"))

    hits = (
        replicate(queries, hash_bucket(num_blocks) * num_shards, 1, num_shards)
        .groupBy("cell")
        .cogroup(
            replicate(
                candidates, hash_bucket(num_shards), num_shards, num_blocks
            ).groupBy("cell")
        )
        .applyInArrow(
            lambda block, shard: search_shard(block, shard, k, skip_own),
            "query_id long, vec_id long, score long",
        )
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")
