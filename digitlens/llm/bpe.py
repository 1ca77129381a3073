"""Byte-level BPE with a speculative encoder and the matching decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, 2023). The encoder therefore proposes tokens by greedy longest
match, validates all adjacent pairs at once, and runs the merge loop only on words with an invalid
pair. Each distinct word is encoded once per batch of texts. No shuffle is needed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from digitlens.llm.arrays import (
    from_list_array,
    row_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from digitlens.llm.pretokens import word_offsets
from digitlens.llm.texts import (
    limit_arrow_batch_size,
    from_bytes,
    apply_text_udf,
    to_bytes,
)
from digitlens.llm.vocabulary import NEVER, Vocabulary

# Encodings have one entry per byte: the token id at a token's first byte, this sentinel elsewhere.
_COVERED = -1
_LONG_WORD_BYTES = 256


def encode_longest_match(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode each word by greedy longest-prefix matching."""
    word_end = np.repeat(offsets[1:], np.diff(offsets))
    longest = vocabulary.byte_ids[data]
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    depth = 0
    while len(starts):
        nodes = vocabulary.descend(nodes, data[depth:].take(starts))
        tokens = vocabulary.token_at.take(nodes)
        matched = np.flatnonzero(tokens >= 0)
        longest[starts.take(matched)] = tokens.take(matched)
        depth += 1
        active = np.flatnonzero((nodes > 0) & (starts + depth < word_end.take(starts)))
        starts = starts.take(active)
        nodes = nodes.take(active)

    encoding = np.full(len(data), _COVERED)
    positions = offsets[:-1]
    while len(positions):
        encoding[positions] = longest[positions]
        next_positions = positions + vocabulary.lengths[longest[positions]]
        positions = next_positions[next_positions < word_end[positions]]
    return encoding


def find_misencoded_words(
    vocabulary: Vocabulary, encoding: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the indices of words with an adjacent token pair that BPE would not produce."""
    starts = np.flatnonzero(encoding != _COVERED)
    tokens = encoding[starts]
    word_ids = row_indices(offsets)[starts]
    pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
    compatible = vocabulary.meet(tokens[pairs], tokens[pairs + 1], NEVER)
    return np.flatnonzero(np.bincount(word_ids[pairs[~compatible]]))


def _merge_vectorized(
    vocabulary: Vocabulary,
    encoding: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """Apply BPE merges to short words in place. Each pass merges every word's lowest-rank pair."""
    positions = concat_ranges(starts, lengths)
    word_starts = np.repeat(starts, lengths)
    while len(positions):
        tokens = encoding.take(positions)
        bounds = run_offsets(word_starts)
        ranks = vocabulary.rank(tokens, np.roll(tokens, -1))
        ranks[bounds[1:] - 1] = NEVER
        best_merges = np.minimum.reduceat(
            ranks << 32 | np.arange(len(positions)), bounds[:-1]
        )
        can_merge = best_merges >> 32 != NEVER
        left = best_merges[can_merge] & 0xFFFFFFFF
        encoding[positions[left]] = vocabulary.merged[ranks[left]]
        encoding[positions[left + 1]] = _COVERED
        remaining = np.repeat(can_merge, np.diff(bounds))
        remaining[left + 1] = False
        positions = positions[remaining]
        word_starts = word_starts[remaining]


def _merge_with_heap(
    vocabulary: Vocabulary,
    encoding: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """Apply BPE merges to long words in place using a heap, as one pass per merge is quadratic."""
    if not len(starts):
        return
    pairs = zip(vocabulary.left.tolist(), vocabulary.right.tolist())
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged = vocabulary.merged.tolist()
    for start, length in zip(starts.tolist(), lengths.tolist()):
        tokens = [_COVERED, *encoding[start : start + length].tolist(), _COVERED]
        prev_pos = list(range(-1, length + 1))
        next_pos = list(range(1, length + 3))
        heap = [
            (ranks.get((tokens[pos], tokens[pos + 1]), NEVER), pos)
            for pos in range(length + 1)
        ]
        heapq.heapify(heap)
        while heap[0][0] != NEVER:
            rank, pos = heapq.heappop(heap)
            if ranks.get((tokens[pos], tokens[next_pos[pos]])) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = merged[rank], _COVERED
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                heapq.heappush(
                    heap,
                    (ranks.get((tokens[left], tokens[next_pos[left]]), NEVER), left),
                )
        encoding[start : start + length] = tokens[1:-1]


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    data, offsets = to_bytes(words)
    encoding = encode_longest_match(vocabulary, data, offsets)
    misencoded = find_misencoded_words(vocabulary, encoding, offsets)
    starts = offsets[misencoded]
    lengths = np.diff(offsets)[misencoded]
    reset_positions = concat_ranges(starts, lengths)
    encoding[reset_positions] = vocabulary.byte_ids[data[reset_positions]]
    is_long = lengths > _LONG_WORD_BYTES
    _merge_vectorized(vocabulary, encoding, starts[~is_long], lengths[~is_long])
    _merge_with_heap(vocabulary, encoding, starts[is_long], lengths[is_long])
    token_starts = np.flatnonzero(encoding != _COVERED)
    return to_list_array(
        encoding[token_starts].astype(np.int32), np.searchsorted(token_starts, offsets)
    )


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of texts into flat token ids and per-text offsets."""
    data, offsets = to_bytes(texts)
    word_bounds = word_offsets(data, offsets, vocabulary.specials)
    words = from_bytes(data, word_bounds).dictionary_encode()
    ids, word_starts = from_list_array(
        _encode_words(vocabulary, words.dictionary).take(words.indices)
    )
    return ids, word_starts[np.searchsorted(word_bounds, offsets)]


def decode_ids(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.StringArray:
    """Decode a batch of token id lists into strings."""
    ids, offsets = from_list_array(id_lists)
    in_vocabulary = (ids >= 0) & (ids < len(vocabulary.spellings))
    tokens = pa.array(
        np.where(in_vocabulary, ids, 0).astype(np.int32), mask=~in_vocabulary
    )
    data, token_starts = to_bytes(vocabulary.spellings.take(tokens).fill_null(b""))
    texts = from_bytes(data, token_starts[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, output: str = "token_ids"
) -> DataFrame:
    """Tokenize the full ``text`` into the ``output`` column. Ids match the tokenizers library.

    Special tokens are not added, but any that appear in the text map to their ids. Null or empty
    text yields an empty list. Rows, including duplicates, are encoded independently. Other columns
    are preserved, and an existing ``output`` column is replaced. Empty input gives an empty result.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ids = apply_text_udf(
        docs.sparkSession,
        lambda texts: to_list_array(*encode_texts(vocabulary_bc.value, texts)),
        "array<int>",
    )
    return docs.withColumn(output, ids)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode the token ids in ``ids_col``, including special tokens, into the ``output`` column.

    A null list yields an empty string, and null or unknown ids are skipped. Invalid UTF-8, e.g. from
    a list truncated mid-character, becomes U+FFFD. Other columns are handled as in ``encode``.
    """
    vocabulary_bc = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decode_ids(vocabulary_bc.value, id_lists)

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(output, arrow_udf(decode_batch, "string")(ids_col))
