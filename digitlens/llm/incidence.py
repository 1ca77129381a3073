"""Build and multiply blocks of the incidence matrix of documents and shingles (word n-grams)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from digitlens.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
)
from digitlens.llm.texts import word_hashes

# A column uses dense multiplication if it is nonzero in more than one in every N rows.
_DENSE_COLUMN_THRESHOLD = 24
_PANEL_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text, plus per-text offsets.

    A shingle is ``width`` consecutive words. The words of a shorter text form a single shingle.
    """
    words, word_offsets = word_hashes(texts)
    lengths = np.diff(word_offsets)
    counts = np.clip(lengths - width + 1, 1, lengths)
    padded_words = np.insert(words, np.repeat(word_offsets[1:], width - 1), 0)
    starts = concat_ranges(
        word_offsets[:-1] + (width - 1) * np.arange(len(texts)), counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded_words[step:].take(starts)

    shingles = mix64(hashes).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    duplicates = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
    duplicates = duplicates[~np.isin(duplicates, offsets)]
    return np.delete(shingles, duplicates), offsets - np.searchsorted(
        duplicates, offsets
    )


def fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a 128-bit hash of each row's shingles."""
    rows = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array(map(xxhash.xxh3_128_digest, rows), pa.binary())


def transpose(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert a block from CSR to CSC layout: distinct shingles, row indices and column offsets."""
    order = np.argsort(shingles)
    col_offsets = run_offsets(shingles[order])
    return shingles[order[col_offsets[:-1]]], row_indices(offsets)[order], col_offsets


def pairwise_overlaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of rows by multiplying a block by its transpose.

    Each sparse column increments the count for every pair of its rows. Dense columns use matrix
    multiplication, one bounded-size panel at a time. The diagonal of the result is not meaningful.
    """
    n_rows = len(offsets) - 1
    _, rows, col_offsets = transpose(shingles, offsets)
    starts = col_offsets[:-1]
    col_nnz = np.diff(col_offsets)
    is_dense = col_nnz > max(1, n_rows // _DENSE_COLUMN_THRESHOLD)

    product = np.zeros((n_rows, n_rows), np.int32)
    sparse_cols = np.flatnonzero(~is_dense & (col_nnz > 1))
    positions = concat_ranges(starts[sparse_cols], col_nnz[sparse_cols] - 1)
    ends = np.repeat(col_offsets[sparse_cols + 1], col_nnz[sparse_cols] - 1)
    step = 1
    while len(positions):
        np.add.at(
            product.ravel(),
            rows[positions] * n_rows + rows[positions + step],
            np.int32(1),
        )
        step += 1
        in_bounds = positions + step < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
    product = product + product.T

    dense_cols = np.flatnonzero(is_dense)
    panel_width = max(1, _PANEL_CELLS // max(1, n_rows))
    for panel_start in range(0, len(dense_cols), panel_width):
        cols = dense_cols[panel_start : panel_start + panel_width]
        panel = np.zeros((len(cols), n_rows), np.float32)
        panel[
            row_indices(lengths_to_offsets(col_nnz[cols])),
            rows[concat_ranges(starts[cols], col_nnz[cols])],
        ] = 1
        product += (panel.T @ panel).astype(np.int32)
    return product
