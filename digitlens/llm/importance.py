"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Two generative models are fitted to hashed unigrams and bigrams: one to the target and one to the
raw corpus. A document's importance weight is its likelihood ratio. Adding Gumbel noise to the log
weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit

from digitlens.llm.arrays import GOLDEN_RATIO_64, mix64, row_sums
from digitlens.llm.texts import (
    hashed_runs,
    is_word_byte,
    map_texts,
    apply_text_udf,
    to_bytes,
)
from digitlens.operators.joins import Lookup
from digitlens.operators.ordered import with_global_index
from digitlens.sources.folders import materialize

DEFAULT_BUCKETS = 1 << 16

# A token is a run of letters and digits (1), or of ASCII punctuation (2). Case is preserved.
_IS_PUNCTUATION = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
_TOKEN_KINDS = (
    (is_word_byte(np.arange(256)) * (1 + _IS_PUNCTUATION)).astype(np.uint8).tobytes()
)
# Hold out one in every N labelled documents from the target to estimate how many to select.
_HOLDOUT_INTERVAL = 4


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and the bigram ending at it, plus per-text offsets.

    All bigrams of two identical tokens share one bucket, so that consecutive repeats are detected
    regardless of the token.
    """
    data, offsets = to_bytes(texts)
    kinds = np.frombuffer(data.tobytes().translate(_TOKEN_KINDS), np.uint8)
    tokens, offsets = hashed_runs(data, offsets, kinds)
    previous = np.append(np.uint64(0), tokens)
    previous[offsets] = 0
    bigrams = mix64(previous[:-1] * GOLDEN_RATIO_64 + tokens) * (
        previous[:-1] != tokens
    )
    hashes = np.column_stack([tokens, bigrams]).ravel()
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64), 2 * offsets


def bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket, pre-aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                hashed_ngrams(batch["text"], n_buckets)[0], minlength=n_buckets
            )
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket_ids, "count": counts[bucket_ids]})

    totals = (
        map_texts(docs, count_partition, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
    )
    bucket_ids, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(bucket_ids, counts, minlength=n_buckets)


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The raw counts are scaled to the target's total before ``smoothing`` is added to both, so a
    bucket that is too rare to estimate from the target has a ratio near 1.
    """
    if not target.any() or not raw.any():
        return np.zeros(len(raw))
    return np.log((target + smoothing) / (raw * (target.sum() / raw.sum()) + smoothing))


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    n_buckets: int = DEFAULT_BUCKETS,
    smoothing: float = 8.0,
    length: int = 128,
) -> DataFrame:
    """Return ``doc_id`` and ``log_weight`` for each row of ``docs``, scored against ``target``.

    Each text's log-likelihood ratio is normalised to ``length`` tokens to avoid favouring long
    texts. Texts that are null or have no tokens get a null weight. If the target has no tokens, all
    other log weights are 0. Duplicate rows are counted separately, and other columns are ignored.
    """
    ratios = log_ratios(
        bucket_counts(target, n_buckets), bucket_counts(docs, n_buckets), smoothing
    )
    ratios_bc = docs.sparkSession.sparkContext.broadcast(ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        features, offsets = hashed_ngrams(texts, n_buckets)
        n_tokens = np.diff(offsets) // 2
        sums = row_sums(ratios_bc.value.take(features), offsets)
        return pa.array(sums * length / np.maximum(n_tokens, 1), mask=n_tokens == 0)

    return docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, compute_log_weights, "double").alias(
            "log_weight"
        ),
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample ``k`` rows by ``log_weight``, giving every row a 0-based ``draw`` and a ``kept`` flag.

    The noise depends only on ``doc_id`` and ``seed``, so task retries are deterministic. Ties are
    broken by ascending id, nulls first, and duplicate rows get consecutive ranks. Rows with a null
    weight are never kept, so the sample may have fewer than ``k`` rows. Ranking uses sorted range
    partitions, so ``k`` can be arbitrarily large.
    """
    uniform = (
        f"(shiftrightunsigned(xxhash64(bigint(doc_id), {seed}L), 12) + 0.5d) / {2**52}"
    )
    sort_key = f"-coalesce(log_weight - ln(-ln({uniform})), double('-inf'))"
    keyed = weights.selectExpr("doc_id", "log_weight", f"{sort_key} AS key")
    return with_global_index(keyed, ["key", "doc_id"], "draw").selectExpr(
        "doc_id", "log_weight", "draw", f"draw < {k} AND log_weight IS NOT NULL AS kept"
    )


def _find_best_threshold(holdout: DataFrame) -> float:
    """Return the log weight that best separates ``good`` rows from bad; in a gap, its midpoint."""
    bins = holdout.filter("log_weight IS NOT NULL").groupBy(
        floor("log_weight").alias("step")
    )
    histogram = sorted(bins.agg(expr("sum(IF(good, -1, 1))")).collect())
    gains = np.cumsum([gain for _, gain in histogram])
    if gains.max(initial=0) <= 0:
        return -math.inf
    best_idx = gains.argmax()
    lowest_kept = (
        histogram[best_idx + 1][0]
        if best_idx + 1 < len(histogram)
        else histogram[best_idx][0] + 1
    )
    return (histogram[best_idx][0] + 1 + lowest_kept) / 2


def select_by_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Resample ``docs``, using the documents with a ``quality`` of 1 in ``labels`` as the target.

    Returns the output of ``gumbel_top_k``, with one row per row of ``docs``. By default, ``k`` is
    the estimated number of good documents, so a clean corpus is kept in full. To estimate it, a
    quarter of the labels is held out from the target and used to find the weight threshold that best
    separates good from bad. Documents at or above that threshold are counted. If no threshold helps,
    e.g. with no labels or no negative labels, every document with at least one token is kept.

    Null labels and labels for unknown documents are ignored. Conflicting labels resolve to good.
    """
    labels_by_doc = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    label_lookup = Lookup(
        labels_by_doc.agg(expr("max(quality = 1) AS good")), ["doc_id"]
    )
    is_holdout = expr(f"xxhash64(bigint(doc_id)) % {_HOLDOUT_INTERVAL} = 0") & lit(
        k is None
    )
    target = label_lookup.join(docs.select("doc_id", "text")).filter(
        col("good") & ~is_holdout
    )
    weights = materialize(importance_weights(docs, target))
    if k is None:
        threshold = _find_best_threshold(label_lookup.join(weights.filter(is_holdout)))
        k = weights.filter(col("log_weight") >= threshold).count()
    return gumbel_top_k(weights, k, seed)
