"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece is in size class k if k pieces of its length fit in a sequence but k + 1 do not. Any k
pieces of that class fit together, so each class needs only one open sequence, which is closed at k
pieces regardless of their lengths. Workers therefore need no coordination: each packs its own
partition in one pass, with no shuffle and only a few open sequences in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from digitlens.llm.arrays import lengths_to_offsets, to_list_array
from digitlens.llm.bpe import encode_texts
from digitlens.llm.texts import map_texts
from digitlens.llm.vocabulary import Vocabulary

SPAN_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")

_SPAN_TYPE = pa.struct([(name, pa.int64()) for name in SPAN_FIELDS])
_SCHEMA = (
    "sequence_id long, token_ids array<int>,"
    f" pieces array<struct<{', '.join(f'{name} long' for name in SPAN_FIELDS)}>>"
)
_TOKENS_PER_BATCH = 1 << 18


class Piece(NamedTuple):
    """A span of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split after ``length`` tokens, copying the head so it does not retain the full array."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy())
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Split documents and pack them into sequences of ``capacity`` tokens.

    A piece of class k occupies a slot of 1/k of a sequence. If it would leave more than
    ``max_waste`` tokens of that slot unused, it is split to fill a slot of the next class, and the
    remainder is handled the same way. If ``max_waste`` equals the capacity, only documents longer
    than a sequence are split at this stage.

    Pieces in a class above ``classes`` are concatenated into mixed sequences and split at sequence
    boundaries. Pieces still in open sequences at the end are flushed the same way, so each worker
    leaves at most one incomplete sequence.
    """

    capacity: int = 2048
    classes: int = 16
    max_waste: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.max_waste < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_waste not negative"
            )

    def cut(self, remainder: Piece) -> Iterator[Piece]:
        """Split a document into pieces that each nearly fill a slot of their size class."""
        while length := min(len(remainder.ids), self.capacity):
            size_class = self.capacity // length
            if (
                size_class <= self.classes
                and self.capacity // size_class - length > self.max_waste
            ):
                length = self.capacity // (size_class + 1)
            piece, remainder = remainder.split(length)
            yield piece

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack ``documents`` into sequences, yielding each sequence as soon as it is closed."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        mixed_sequence: list[Piece] = []
        remaining_capacity = self.capacity

        def append_to_mixed(remainder: Piece) -> Iterator[list[Piece]]:
            nonlocal mixed_sequence, remaining_capacity
            while len(remainder.ids):
                piece, remainder = remainder.split(remaining_capacity)
                mixed_sequence.append(piece)
                remaining_capacity -= len(piece.ids)
                if not remaining_capacity:
                    yield mixed_sequence
                    mixed_sequence, remaining_capacity = [], self.capacity

        for document in documents:
            for piece in self.cut(document):
                size_class = self.capacity // len(piece.ids)
                if size_class > self.classes:
                    yield from append_to_mixed(piece)
                    continue
                open_sequences[size_class].append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield open_sequences.pop(size_class)
        for size_class in sorted(open_sequences):
            for piece in open_sequences[size_class]:
                yield from append_to_mixed(piece)
        if mixed_sequence:
            yield mixed_sequence


def _to_batch(numbered: Sequence[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    sequence_ids, sequences = zip(*numbered)
    spans, lengths = [], []
    for pieces in sequences:
        *offsets, length = accumulate((len(piece.ids) for piece in pieces), initial=0)
        with_offsets = zip(pieces, offsets)
        spans.append(
            [
                (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
                for p, offset in with_offsets
            ]
        )
        lengths.append(length)
    token_ids = np.concatenate([piece.ids for pieces in sequences for piece in pieces])
    return pa.record_batch(
        {
            "sequence_id": pa.array(sequence_ids, pa.int64()),
            "token_ids": to_list_array(
                token_ids, lengths_to_offsets(np.array(lengths))
            ),
            "pieces": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize each text in full, append ``end_id`` and pack the tokens into sequences.

    Returns one row per sequence, with a unique ``sequence_id``, unpadded ``token_ids`` and
    ``pieces``. Each piece records its ``doc_id``, its ``start`` within the document's
    ``doc_tokens`` tokens, its ``length`` and its ``offset`` in the sequence.

    Every token belongs to exactly one piece. A null or empty text produces only the end token,
    duplicate rows are each packed, and null IDs stay null. Other columns are ignored, and empty
    input gives an empty result. Each partition is sorted before packing, so a retried task produces
    the same sequences.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            token_ids, offsets = encode_texts(vocabulary_bc.value, batch["text"])
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                yield Piece(
                    doc_id, len(tokens) + 1, 0, np.append(tokens, np.int32(end_id))
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            packer.pack(encode_documents(batches)),
            TaskContext.get().partitionId() << 32,
        )
        return map(
            _to_batch, batched(sequences, max(1, _TOKENS_PER_BATCH // packer.capacity))
        )

    sorted_docs = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        1, 2
    )
    return map_texts(sorted_docs, pack_partition, _SCHEMA, "doc_id")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``sequences`` into one row per piece, with its ``sequence_id`` and ``token_ids``."""
    return sequences.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).selectExpr(
        *SPAN_FIELDS,
        "sequence_id",
        "slice(token_ids, int(offset) + 1, int(length)) AS token_ids",
    )
