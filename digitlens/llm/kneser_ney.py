"""An interpolated Kneser-Ney character model (Chen and Goodman, 1998) in sorted hash arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from digitlens.llm.arrays import GOLDEN_RATIO_64

# The base distribution is uniform over all Unicode code points.
ALPHABET_SIZE = 0x110000

_DEFAULT_DISCOUNT = 0.75


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= GOLDEN_RATIO_64
        hashes += column
    return hashes


@dataclass(frozen=True)
class HashArray:
    """A lookup table from n-grams to values, sorted by n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Look up each row of ``ngrams`` by binary search, returning ``default`` if missing."""
        hashes = hash_ngrams(ngrams)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


def estimate_discount(counts: np.ndarray) -> float:
    """Return Ney's discount estimate from the numbers of n-grams seen once and twice.

    Falls back to the default discount if either number is zero.
    """
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    return n1 / (n1 + 2 * n2) if n1 and n2 else _DEFAULT_DISCOUNT


class KneserNey:
    """A language model built from n-grams (rows of code points) and their positive ``counts``.

    Each order stores the discounted probability of each n-gram given its context, and the backoff
    weight of each context. Lower orders use continuation counts: the number of distinct characters
    that precede an n-gram.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.orders: list[tuple[HashArray, HashArray]] = []
        while ngrams.size:
            hashes, first_indices, inverse = np.unique(hash_ngrams(ngrams), True, True)
            ngrams = ngrams[first_indices]
            counts = np.bincount(inverse, counts)
            contexts, context_ids = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discount = estimate_discount(counts)
            discounted_probs = HashArray(
                hashes, (counts - discount) / totals[context_ids]
            )
            backoff_weights = HashArray(
                contexts, discount * np.bincount(context_ids) / totals
            )
            self.orders.insert(0, (discounted_probs, backoff_weights))
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for order, (discounted_probs, backoff_weights) in enumerate(self.orders, 1):
            suffix = ngrams[:, -order:]
            probs = (
                discounted_probs.get(suffix, 0)
                + backoff_weights.get(suffix[:, :-1], 1) * probs
            )
        return -np.log2(probs)
