import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from digitlens.llm.packing import HarmonicPacker, Piece, pack_documents, explode_pieces
from digitlens.llm.queries import packed_pieces
from tests.llm.corpora import documents, edge_case_texts
from tests.support import frame, collect_sorted_tuples


def pack_lengths(packer, lengths):
    return list(
        packer.pack(
            Piece(i, size, 0, np.arange(size)) for i, size in enumerate(lengths)
        )
    )


@settings(deadline=None, derandomize=True)
@given(
    st.builds(
        HarmonicPacker, st.integers(1, 64), st.integers(1, 20), st.integers(0, 64)
    ),
    st.lists(st.integers(1, 200)),
)
def test_packs_each_token_exactly_once_with_bounded_waste(packer, lengths):
    sequences = pack_lengths(packer, lengths)
    pieces = [piece for sequence in sequences for piece in sequence]
    packed = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids.tolist()
    )
    assert packed == [
        (i, token) for i, size in enumerate(lengths) for token in range(size)
    ]
    assert all(piece.start == piece.ids[0] for piece in pieces)

    padding = [
        packer.capacity - sum(len(piece.ids) for piece in sequence)
        for sequence in sequences
    ]
    assert min(padding, default=0) >= 0
    assert all(
        waste < len(s) * (packer.max_waste + 1)
        for waste, s in zip(padding[:-1], sequences)
    )


def test_size_class_flushes_at_piece_limit_without_splitting_documents():
    sequences = pack_lengths(
        HarmonicPacker(100, max_waste=100), [60, 34, 26, 50, 30, 33, 40]
    )
    assert [[len(piece.ids) for piece in sequence] for sequence in sequences] == [
        [60],
        [34, 50],
        [26, 30, 33],
        [40],
    ]


def test_packed_pieces_match_reference_tokenizer_ids(spark, tiny_dir, tokenizer):
    rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 1], "<u4")
        for row in rows
    }
    pieces = packed_pieces(spark, tiny_dir).collect()

    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.98 * 2048 * len(seq_lengths)


def test_edge_case_texts_round_trip_regardless_of_order_within_partitions(
    spark, vocabulary, tokenizer
):
    docs = documents(spark, edge_case_texts()).repartition(3, "doc_id")
    pieces = collect_sorted_tuples(
        explode_pieces(pack_documents(docs, vocabulary, end_id=7))
    )
    reversed_docs = docs.sortWithinPartitions(-docs.doc_id)
    assert (
        collect_sorted_tuples(
            explode_pieces(pack_documents(reversed_docs, vocabulary, end_id=7))
        )
        == pieces
    )

    restored = defaultdict(list)
    for doc_id, *_, token_ids in pieces:
        restored[doc_id] += token_ids
    assert list(restored.values()) == [
        [*tokenizer.encode(t or "").ids, 7] for t in edge_case_texts()
    ]
    assert len({piece[4:6] for piece in pieces}) == len(pieces)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    docs = frame(
        spark, "doc_id int, text string", [(5, "a"), (5, "a"), (None, None)]
    ).coalesce(1)
    (sequence,) = pack_documents(docs, vocabulary, end_id=1).collect()
    assert sequence.token_ids == [1, 64, 1, 64, 1]
    assert [(piece.doc_id, piece.offset) for piece in sequence.pieces] == [
        (None, 0),
        (5, 1),
        (5, 3),
    ]
    assert pack_documents(docs.limit(0), vocabulary, end_id=1).isEmpty()
