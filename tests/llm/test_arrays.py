"""Tests for the shared helpers that operators use inside a Spark task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from digitlens.llm import counts
from digitlens.llm.arrays import KeyIndex
from digitlens.llm.texts import word_hashes
from tests.llm.corpora import words_of
from tests.support import frame, collect_sorted_tuples

keys = st.integers(-(2**63), 2**63 - 1) | st.integers(-5, 5)
fragments = st.sampled_from(["a", "A", "é", "\0", "abcdefgh", " ", "\n"])


@settings(deadline=None, derandomize=True)
@given(st.lists(keys, unique=True), st.lists(keys))
def test_key_index_finds_only_indexed_keys(indexed_keys, probe_keys):
    positions = KeyIndex(np.array(indexed_keys, np.int64)).find(
        np.array(indexed_keys + probe_keys, np.int64)
    )
    assert positions.tolist() == [
        indexed_keys.index(key) if key in indexed_keys else -1
        for key in indexed_keys + probe_keys
    ]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(fragments).map("".join)))
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_partial_sums_are_correct_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(counts, "_HELD_ROWS", 10)
    tables = [
        pa.table({"key": range(size), "count": [1] * size})
        for size in (3, 3, 3, 3, 9, 2)
    ]
    batches = list(counts.partial_sum_by_key(tables, ["key"]))
    totals = pa.Table.from_batches(batches).to_pandas().groupby("key")["count"].sum()
    assert len(batches) == 2 and totals.tolist() == [6, 6, 5, 1, 1, 1, 1, 1, 1]


def test_most_frequent_respects_limit_with_ties(spark):
    rows = [("tied", key, 1) for key in range(2000)] + [
        ("steep", 0, 2**n) for n in range(40)
    ]
    counts_df = frame(
        spark, "name string, key int, count long", [*rows, *[("steep", 1, 1)] * 500]
    )
    top_df = counts.most_frequent(counts_df, 400, within="name").where(
        "count > 1 OR name = 'tied'"
    )
    (_, steep_count), (_, tied_count) = collect_sorted_tuples(
        top_df.groupBy("name").count()
    )
    assert steep_count == 39 and 300 < tied_count <= 400
