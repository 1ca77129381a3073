"""Array-backed byte-level BPE vocabulary: tokens, merge rules and a trie of token bytes."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from digitlens.llm.arrays import KeyIndex

DEFAULT_FILE = "byte_bpe_50k.json"
# Sentinel rank for a token pair with no merge rule.
NEVER = np.iinfo(np.int32).max


def _byte_alphabet() -> dict[int, int]:
    """Map each code point used in a vocabulary file to the byte it encodes.

    Printable Latin-1 characters other than space map to themselves. The remaining bytes are
    assigned consecutive code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


def _validate_tokenizer_spec(spec: Mapping) -> None:
    """Raise ValueError for settings where our token ids would differ from ``tokenizers``."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(map(model.get, model_options))
        or any(
            token.get(name) for token in spec["added_tokens"] for name in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class Vocabulary:
    """BPE tokens indexed by id, with ``merges`` given as (left, right, merged) in rank order.

    Every byte must be a token. Each token may be produced by at most one merge, which must come
    after the merges that produce its parts.
    """

    def __init__(
        self,
        token_bytes: Mapping[int, bytes],
        merges: Sequence[tuple[int, int, int]],
        special_ids: Sequence[int] = (),
    ):
        bytes_by_id = [
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)
        ]
        id_by_bytes = {byte_seq: token_id for token_id, byte_seq in token_bytes.items()}
        self.spellings = pa.array(bytes_by_id, pa.large_binary())
        self.lengths = np.array(list(map(len, bytes_by_id)))
        self.specials = [bytes_by_id[token_id] for token_id in special_ids]
        self.byte_ids = np.array([id_by_bytes[bytes([byte])] for byte in range(256)])

        self.left, self.right, self.merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = KeyIndex(self.left << 32 | self.right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(len(bytes_by_id), -1)
        self._made_at[self.merged] = ranks
        max_part_ranks = np.maximum(self._made_at[self.left], self._made_at[self.right])
        if (self._made_at[self.merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "each token needs a single merge that follows those of its parts"
            )

        # A token that BPE would not produce from its own bytes cannot appear in any encoding.
        reachable = {*self.byte_ids.tolist(), *special_ids}
        for (left, right, merged), is_valid in zip(
            merges, self.meet(self.left, self.right, ranks)
        ):
            if is_valid and left in reachable and right in reachable:
                reachable.add(merged)
        self._build_trie(
            {token_id: bytes_by_id[token_id] for token_id in sorted(reachable)}
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in $TOKENIZER_DIR."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        spec = json.loads(file.read_bytes())
        _validate_tokenizer_spec(spec)
        alphabet = _byte_alphabet()
        vocab = spec["model"]["vocab"]
        token_bytes = {
            vocab[token]: token.translate(alphabet).encode("latin-1") for token in vocab
        }
        special_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(token_bytes | special_tokens, merges, list(special_tokens))

    def _build_trie(self, token_bytes: Mapping[int, bytes]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for byte_seq in token_bytes.values():
            node = 0
            for byte in byte_seq:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = KeyIndex(np.fromiter(children, np.int64))
        self.token_at = np.full(len(children) + 1, -1)
        self.token_at[terminal_nodes] = list(token_bytes)

    def descend(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the next byte. 0 is both the root and "no match"."""
        return self._edges.find(nodes << 8 | next_bytes) + 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NEVER`` if it has no merge rule."""
        return self._pairs.find(left << 32 | right) & NEVER

    def meet(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Check whether merges below ``rank_limit`` encode each pair's bytes as exactly that pair.

        Undoes the merges that produced the two tokens in reverse order. A pair is invalid if, at
        any step, the tokens on either side of the boundary have a merge that would have been
        applied before the one just undone. Merges of equal rank are applied left to right.
        """
        is_valid = np.ones(len(left), bool)
        indices = np.arange(len(left))
        while len(indices):
            crosses_boundary = self.rank(left, right) < rank_limit
            is_valid[indices[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & ((left_rank >= 0) | (right_rank >= 0))
            )
            indices = indices[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            left_is_later = left_rank > right_rank
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self.right[left_rank], left[active])
            right = np.where(left_is_later, right[active], self.left[right_rank])
        return is_valid
