"""Helpers for passing text to NumPy in size-limited chunks and splitting it into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode_outer

from digitlens.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from digitlens.llm.words import sanitized_text

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``CHUNK_BYTES`` by at most one text.

    Workers are reused across tasks, so unused Arrow memory is released after the last slice.
    """
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    yield from (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // CHUNK_BYTES).tolist())
    )
    pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    *columns: Column | str,
) -> DataFrame:
    """Apply ``func`` to each partition, in chunks containing the full ``text`` and ``columns``."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[rows] for batch in batches for rows in _chunk_slices(batch["text"])
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(sanitized_text(), *columns).mapInArrow(apply_in_chunks, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of complete ``text`` values.

    The call is wrapped in a single-row generator to stop Spark from inlining it into every filter
    and expression that uses the result. It therefore cannot be nested in another expression.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in _chunk_slices(texts)])

    limit_arrow_batch_size(spark)
    return explode_outer(
        array(arrow_udf(apply_in_chunks, result_type)(sanitized_text()))
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hashed_runs(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's byte runs of the same nonzero class. Return hashes and per-text offsets."""
    boundaries = np.ones(len(data) + 1, bool)
    boundaries[1:-1] = classes[1:] != classes[:-1]
    boundaries[offsets] = True
    in_run = classes.astype(bool, copy=False)
    starts = np.flatnonzero(boundaries[:-1] & in_run)
    lengths = np.flatnonzero(boundaries[1:] & in_run) + 1 - starts
    return _span_hashes(data, starts, lengths), np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each ASCII-lowercased word, and the per-text offsets."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    return hashed_runs(data, offsets, is_word_byte(data))


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length spans in 8-byte blocks. Most spans fit in a single block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = uint64_view[positions] & _BYTE_MASKS.take(np.minimum(remaining, 8))
        return mix64(mix64(block) + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    tail_hashes = hash_blocks(
        starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(extra_blocks)[:-1]
    )
    return hashes
