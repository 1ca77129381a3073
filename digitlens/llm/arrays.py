"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the finaliser multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective avalanche mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row in float64, independently of the other rows. Empty rows sum to 0."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1)
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=np.float64
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists become empty rows."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


class KeyIndex:
    """Hash index for vectorized lookups in a set of distinct 64-bit keys.

    The keys are hashed and sorted. A bucket directory over the leading hash bits starts each linear
    probe about one step from its target, which is several times faster than binary search.
    """

    def __init__(self, keys: np.ndarray):
        hashes = self._hash(keys)
        order = np.argsort(hashes)
        bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._places = np.append(order, -1).astype(np.int32)
        buckets = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, buckets).astype(np.int32)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.int64, copy=False).view(np.uint64) * GOLDEN_RATIO_64

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key in the original key array, or -1 if it is missing."""
        hashes = self._hash(keys)
        slots = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes.take(slots) < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._hashes.take(slots[pending]) < hashes[pending]]
        return np.where(
            self._hashes.take(slots) == hashes, self._places.take(slots), np.int64(-1)
        )
