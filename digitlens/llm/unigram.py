"""A unigram model with add-one smoothing, used as a baseline for other language models."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from digitlens.llm.counts import (
    DEFAULT_HEAD_SIZE,
    count_keys,
    most_frequent,
    sum_weights,
)
from digitlens.llm.texts import word_hashes

_END_TOKEN = 0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts)
    return np.insert(
        hashes.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, head_size: int = DEFAULT_HEAD_SIZE
) -> DataFrame:
    """Score every row of ``docs`` using token counts from ``train_docs``.

    Text is tokenized into ASCII-lowercased words, identified by 64-bit hashes, plus an end token.
    The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and ``base_score``. The score is the sum of log10((c + 1) / (N + V + 1)), where c is the token's
    training count, N is the total number of training tokens and V is the vocabulary size.

    Null or empty text consists of the end token only. Duplicate rows are counted and scored
    separately. The id may be null or of any type, and other columns are ignored. With no training
    rows every score is 0, and empty ``docs`` gives an empty result.
    """
    counts = count_keys(train_docs, _tokenize)
    total, vocab_size = counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first()

    def compute_weights(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "key", "double(1) AS known", "log10(count + 1) AS evidence"
        )

    head = compute_weights(most_frequent(counts, head_size))
    log_normalizer = math.log10(total + vocab_size + 1)
    return sum_weights(docs, _tokenize, head, lambda _: compute_weights(counts)).select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(total).cast("long").alias("train_tokens"),
        (col("evidence") - col("n_keys") * log_normalizer).alias("base_score"),
    )
