"""Count words or n-grams across a corpus, and sum their weights per document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    try_element_at,
    xxhash64,
)

from digitlens.llm.arrays import KeyIndex, row_sums, to_list_array
from digitlens.llm.texts import map_texts
from digitlens.operators.joins import Lookup
from digitlens.sources.folders import materialize

# Maps a batch of texts to their signed 64-bit keys, in order, and the per-text offsets.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Number of most frequent keys to broadcast to every task.
DEFAULT_HEAD_SIZE = 1 << 19

_HELD_ROWS = 1 << 20
_LEVELS_PER_DOUBLING = 32


def partial_sum_by_key(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the non-key columns grouped by ``keys``, flushing to bound memory."""

    def aggregate_buffer(buffer: list[pa.Table]) -> pa.Table:
        value_cols = [name for name in buffer[0].column_names if name not in keys]
        groups = pa.concat_tables(buffer).group_by(keys, use_threads=False)
        return groups.aggregate([(name, "sum") for name in value_cols]).rename_columns(
            [*keys, *value_cols]
        )

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > _HELD_ROWS:
            buffer = [aggregate_buffer(buffer)]
            if len(buffer[0]) > _HELD_ROWS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from aggregate_buffer(buffer).to_batches()


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the exact corpus-wide ``count`` per ``key``, materialized in the shared folder."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        keys, counts = np.unique(extract_keys(batch["text"])[0], return_counts=True)
        return pa.table({"key": keys, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_sum_by_key(map(count_batch, batches), ["key"])

    partial_counts = map_texts(docs, count_partition, "key long, count long")
    return materialize(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def most_frequent(
    counts: DataFrame, limit: int, within: str | None = None
) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, optionally per ``within`` group.

    ``within`` should be a low-cardinality column. The cutoff comes from a histogram of the counts,
    which avoids sorting the rows but may return slightly fewer than ``limit``. Ties are broken by
    row hash. ``counts`` is scanned twice.
    """
    tiebreaker = pmod(xxhash64(*counts.columns), lit(1 << 20)) / (1 << 20)
    level = floor(_LEVELS_PER_DOUBLING * log2(col("count") + tiebreaker))
    group = col(within) if within else lit("")
    histogram = (
        counts.groupBy(group.alias("group"), level.alias("level")).count().collect()
    )
    running_totals, cutoffs = Counter(), {}
    for group_key, bin_level, n_rows in sorted(histogram, reverse=True):
        running_totals[group_key] += n_rows
        if running_totals[group_key] > limit:
            cutoffs.setdefault(group_key, bin_level)
    if not cutoffs:
        return counts
    cutoff_map = create_map(*(lit(part) for entry in cutoffs.items() for part in entry))
    return counts.filter(level > coalesce(try_element_at(cutoff_map, group), lit(-1)))


def sum_weights(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    head: DataFrame,
    get_weights: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc_id``, ``n_keys`` and the summed key weights for each row of ``docs``.

    ``head`` is a bounded table of the most frequent keys: a ``key`` column followed by weight
    columns. It is broadcast, so most occurrences are resolved map-side and only the tail keys are
    shuffled. ``get_weights`` takes a DataFrame of tail keys and returns one with the schema of
    ``head``; omitted keys have zero weight. The sums are exact regardless of head or model size.
    """
    head_table = head.toArrow()
    weight_cols = head_table.column_names[1:]
    weights = [np.append(head_table[name].to_numpy(), 0.0) for name in weight_cols]
    head_bc = docs.sparkSession.sparkContext.broadcast(
        (KeyIndex(head_table["key"].to_numpy()), weights)
    )

    def sum_head_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, columns = head_bc.value
        for batch in batches:
            keys, offsets = extract_keys(batch["text"])
            positions = index.find(keys)
            misses = np.flatnonzero(positions < 0)
            tail_keys = to_list_array(keys[misses], np.searchsorted(misses, offsets))
            sums = [row_sums(column.take(positions), offsets) for column in columns]
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), tail_keys, *sums],
                names=["doc_id", "n_keys", "rare", *weight_cols],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = [
        f"doc_id {id_type}, n_keys long, rare array<long>",
        *(f"{name} double" for name in weight_cols),
    ]
    head_sums = map_texts(docs, sum_head_weights, ", ".join(fields), "doc_id")
    head_sums = materialize(head_sums.withColumn("row", monotonically_increasing_id()))
    tail_keys = head_sums.select("row", explode("rare").alias("key"))
    tail_sums = (
        Lookup(get_weights(tail_keys.select("key").distinct()), ["key"], small=False)
        .join(tail_keys)
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rest_{name}") for name in weight_cols))
    )
    totals = (f"{name} + coalesce(rest_{name}, 0) AS {name}" for name in weight_cols)
    return head_sums.join(tail_sums, "row", "left").selectExpr(
        "doc_id", "n_keys", *totals
    )
