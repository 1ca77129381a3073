r"""Pre-tokenization for byte-level BPE: split text into the words within which merges apply.

The boundaries match the standard regex, but are computed for a whole chunk of texts at once::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def _classify_code_point(code_point: int) -> int:
    """Return a character's class, deferring to ``tokenizers`` because Unicode versions differ."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _SPACE


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. The input must be valid UTF-8."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.unique(code_points)
    distinct_classes = np.array(
        list(map(_classify_code_point, distinct.tolist())), np.uint8
    )
    char_idx = np.cumsum(data[non_ascii] >= 0xC0) - 1
    classes[non_ascii] = distinct_classes[np.searchsorted(distinct, code_points)][
        char_idx
    ]
    return classes


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> list[tuple[int, int]]:
    """Return the byte spans of special tokens, using leftmost-longest matching."""
    text = data.tobytes()
    present = sorted(
        (token for token in special_tokens if token in text), key=len, reverse=True
    )
    if not present:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present)))
    bounds = pairwise(offsets.tolist())
    return [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(text, start, end)
    ]


def word_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the word offsets for the texts at ``offsets``. Each special token is a single word."""
    spans = _find_special_token_spans(data, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = True
    hard_boundaries[[edge for span in spans for edge in span]] = True

    classes = _classify_bytes(data)
    is_space = classes == _SPACE
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    # Split off the last character of a whitespace run. If it is a space, it prefixes the next word.
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1])
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    boundaries[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + step]]
            matches = matches[data[matches + step] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True

    for start, end in spans:
        boundaries[start + 1 : end] = False
    return np.flatnonzero(boundaries)
