"""Language-model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984).

Each byte is encoded in the longest context in which it was observed. Every longer context costs an
escape, and the bytes observed there are excluded from the shorter contexts. Escape probabilities
use Howard's method D: given n observations of d distinct bytes, a byte seen c times has probability
(2c - 1) / 2n and the escape has probability d / 2n.

The contexts form a trie that branches on the most recent byte first, stored as an unpruned table of
its leaves. Below the first two levels, subtrees are scored independently. Regardless of corpus
size, a subtree has at most ``256 ** (order - 1)`` leaves.

A leaf key is the context followed by the predicted byte, packed into a big-endian integer, so
masking off the leading bytes of a key moves up the trie.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from digitlens.llm.arrays import row_sums, run_offsets
from digitlens.llm.counts import (
    DEFAULT_HEAD_SIZE,
    count_keys,
    most_frequent,
    sum_weights,
)
from digitlens.llm.texts import is_word_byte, to_bytes
from digitlens.sources.folders import materialize

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text marker.
BOUNDARY = b"\xff"

_ALPHABET_SIZE = 256
# Contexts shorter than this are broadcast to every task (at most 65,792 counts).
_SHARED_DEPTH = 2
_LEAVES_PER_TASK = 1 << 19


def _leaf_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key of each byte to encode, and the per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.binary())
    data, offsets = to_bytes(
        pc.binary_join_element_wise(BOUNDARY * order, trimmed, BOUNDARY, b"")
    )
    is_word = is_word_byte(data)
    extra_spaces = np.flatnonzero(~is_word[1:] & ~is_word[:-1]) + 1
    data = np.delete(np.where(is_word, data, ord(" ")), extra_spaces)
    offsets = offsets - np.searchsorted(extra_spaces, offsets)

    padded = np.concatenate([np.zeros(7, np.uint8), data])
    keys = np.ndarray(len(data), ">i8", padded, strides=(1,)) & _context_mask(order)
    padding_idx = (offsets[:-1, None] + np.arange(order)).ravel()
    return np.delete(keys, padding_idx), offsets - order * np.arange(len(offsets))


def _context_mask(depth: int) -> int:
    """Return a bitmask that selects a key's predicted byte and ``depth`` bytes of context."""
    return (1 << 8 * (depth + 1)) - 1


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up ``keys`` in ``sorted_keys``, returning ``values`` (last axis) or 0 if missing."""
    if not len(sorted_keys):
        return np.zeros((*values.shape[:-1], len(keys)))
    idx = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return values[..., idx] * (sorted_keys[idx] == keys)


class TrieLevel:
    """Next-byte counts for all contexts of one length."""

    def __init__(
        self, leaves: np.ndarray, counts: np.ndarray, parent: TrieLevel | None
    ):
        self.depth = parent.depth + 1 if parent else 0
        self._keys, inverse = np.unique(
            leaves & _context_mask(self.depth), return_inverse=True
        )
        self._counts = np.bincount(inverse, counts)
        offsets = run_offsets(self._keys >> 8)
        self._contexts = self._keys[offsets[:-1]] >> 8
        parent_counts = parent.count(self._keys) if parent else self._counts
        self._nodes = np.stack(
            [
                row_sums(self._counts, offsets),
                np.diff(offsets),
                row_sums(parent_counts, offsets),
            ]
        )

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Return how often each key's byte followed its context."""
        return _lookup_sorted(
            self._keys, self._counts, keys & _context_mask(self.depth)
        )

    def node(self, keys: np.ndarray) -> np.ndarray:
        """Return each context's total count, distinct byte count and those bytes' parent total."""
        return _lookup_sorted(
            self._contexts, self._nodes, (keys & _context_mask(self.depth)) >> 8
        )


def _extend_trie(
    levels: Sequence[TrieLevel], leaves: pa.Table, depth: int
) -> list[TrieLevel]:
    """Extend ``levels`` down to contexts of ``depth`` bytes."""
    levels = list(levels)
    keys = leaves["key"].to_numpy()
    counts = leaves["count"].to_numpy()
    while len(levels) <= depth:
        levels.append(TrieLevel(keys, counts, levels[-1] if levels else None))
    return levels


def log10_probabilities(levels: Sequence[TrieLevel], keys: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each key's byte, escaping to shorter contexts as needed.

    A context contains every byte observed in its children, so only the bytes of the child just
    escaped from need to be excluded. After the root, the remaining bytes are equally likely.
    """
    log10_p = np.zeros(len(keys))
    pending = np.ones(len(keys), bool)
    excluded_total = excluded_bytes = np.zeros(len(keys))
    for level in reversed(levels):
        count, (total, distinct, total_in_parent) = level.count(keys), level.node(keys)
        active = pending & (distinct > excluded_bytes)
        numerator = np.where(count > 0, 2 * count - 1, distinct - excluded_bytes)
        log10_p[active] += np.log10(
            numerator[active] / (2 * (total - excluded_total)[active])
        )
        pending &= count == 0
        excluded_total = total_in_parent
        excluded_bytes = distinct
    log10_p[pending] -= np.log10(_ALPHABET_SIZE - excluded_bytes[pending])
    return log10_p


@dataclass(frozen=True)
class PPMModel:
    """A trained PPM model: the ``count`` of every leaf ``key`` with ``order`` bytes of context.

    Text is normalized by lowercasing A-Z, joining words with single spaces and appending an
    end-of-text marker. ``leaves`` is a regular DataFrame that can be saved to rebuild the model.
    """

    leaves: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> PPMModel:
        """Train a model by counting every byte in its context. Duplicate rows count each time."""
        if not _SHARED_DEPTH <= order <= 6:
            raise ValueError(f"the order must be from {_SHARED_DEPTH} to 6")
        return cls(count_keys(docs, partial(_leaf_keys, order=order)), order)

    def score(self, docs: DataFrame, head_size: int = DEFAULT_HEAD_SIZE) -> DataFrame:
        """Return each row's ``doc_id`` with the log10 probability and code length of its text.

        The columns are ``score``, ``code_bits`` and ``n_bytes``, which includes the end-of-text
        marker. Null or empty text consists of that marker only, and duplicate rows are scored
        separately. The id may be null or of any type, other columns are ignored, and empty input
        gives an empty result. A model trained on no data assigns 8 bits per byte. ``head_size``
        limits the broadcast size and does not affect the result.
        """
        shared = self.leaves.groupBy(
            expr(f"key & {_context_mask(_SHARED_DEPTH - 1)} AS key")
        ).agg(F.sum("count").alias("count"), F.count("*").alias("leaves"))
        shared = shared.toArrow()
        sc = docs.sparkSession.sparkContext
        leaf_count = shared["leaves"].to_numpy().sum()
        num_tasks = max(sc.defaultParallelism, math.ceil(leaf_count / _LEAVES_PER_TASK))
        score_fn = partial(
            self._price,
            sc.broadcast(_extend_trie([], shared, _SHARED_DEPTH - 1)),
            num_tasks,
        )

        head = score_fn(most_frequent(self.leaves, head_size))
        key_fn = partial(_leaf_keys, order=self.order)
        return sum_weights(
            docs, key_fn, head, lambda keys: materialize(score_fn(keys))
        ).selectExpr(
            "doc_id",
            "log10_p AS score",
            "-log10_p * log2(10) AS code_bits",
            "n_keys AS n_bytes",
        )

    def _price(
        self, shared_levels: Broadcast, num_tasks: int, keys: DataFrame
    ) -> DataFrame:
        """Compute ``log10_p`` for each distinct ``key`` in the partition that holds its subtree."""
        order = self.order

        def score_partition(table: pa.Table) -> pa.Table:
            query_keys = table["key"].filter(table["count"].is_null()).to_numpy()
            levels = _extend_trie(shared_levels.value, table.drop_null(), order)
            return pa.table(
                {"key": query_keys, "log10_p": log10_probabilities(levels, query_keys)}
            )

        subtree = f"shiftright(key & {_context_mask(_SHARED_DEPTH)}, 8)"
        return (
            self.leaves.unionByName(keys.select("key"), allowMissingColumns=True)
            .withColumn("task", expr(f"int(pmod(xxhash64({subtree}), {num_tasks}))"))
            .repartitionById(num_tasks, "task")
            .groupBy("task")
            .applyInArrow(score_partition, "key long, log10_p double")
        )
