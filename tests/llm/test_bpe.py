import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from digitlens.llm import bpe
from digitlens.llm.arrays import to_list_array
from digitlens.llm.queries import token_round_trip
from digitlens.llm.texts import to_bytes
from digitlens.llm.vocabulary import Vocabulary
from tests.llm.corpora import documents, edge_case_texts, generate_text
from tests.support import frame, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"a1!'é \n\t\0\x1c\x85\xa0　😀",
    "'s",
    "ll",
    "re",
    "the",
    "<|",
    "<|endoftext|>",
]
texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)


def encode_to_lists(vocabulary, input_texts):
    return to_list_array(
        *bpe.encode_texts(vocabulary, pa.array(input_texts))
    ).to_pylist()


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, derandomize=True, max_examples=200)
@given(st.lists(texts, min_size=1))
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, input_texts):
    assert encode_to_lists(vocabulary, input_texts) == [
        reference_token_ids(tokenizer, text) for text in input_texts
    ]


def test_encodes_very_long_words(vocabulary, tokenizer):
    rng = random.Random(4)
    long_words = [
        "a" * 30_001,
        " " * 999,
        *("".join(rng.choices(c, k=40_000)) for c in ("etao", "019")),
    ]
    assert encode_to_lists(vocabulary, long_words) == [
        reference_token_ids(tokenizer, text) for text in long_words
    ]


def test_flags_only_words_misencoded_by_greedy_matching(vocabulary, tokenizer):
    words = generate_text(random.Random(5), 3000).split()
    data, offsets = to_bytes(pa.array(words))
    greedy_ids = bpe.encode_longest_match(vocabulary, data, offsets)
    ids_per_word = (
        part[part >= 0].tolist() for part in np.split(greedy_ids, offsets[1:-1])
    )
    misencoded = [
        i
        for i, ids in enumerate(ids_per_word)
        if ids != reference_token_ids(tokenizer, words[i])
    ]
    assert 0 < len(misencoded) < len(words)
    assert (
        bpe.find_misencoded_words(vocabulary, greedy_ids, offsets).tolist()
        == misencoded
    )


@pytest.mark.parametrize("seed", range(20))
def test_matches_naive_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    token_bytes = {n: bytes([n]) for n in range(256)}
    merges = {}
    while len(merges) < 25:
        pair = tuple(rng.choices([*b"aab", *merges.values()], k=2))
        if (
            merged_bytes := token_bytes[pair[0]] + token_bytes[pair[1]]
        ) not in token_bytes.values():
            merges[pair] = len(token_bytes)
            token_bytes[len(token_bytes)] = merged_bytes

    def apply_merges(tokens):
        while candidates := [
            (merges[p], i) for i, p in enumerate(pairwise(tokens)) if p in merges
        ]:
            token, i = min(candidates)
            tokens[i : i + 2] = [token]
        return tokens

    words = ["".join(rng.choices("ab", k=rng.choice([5, 20, 300]))) for _ in range(40)]
    words += [token_bytes[token].decode() for token in merges.values()]
    random_vocabulary = Vocabulary(
        token_bytes, [(*pair, token) for pair, token in merges.items()]
    )
    assert encode_to_lists(random_vocabulary, words) == [
        apply_merges(list(word.encode())) for word in words
    ]


def test_rejects_unsupported_tokenizer(tokenizer, tmp_path):
    spec = json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.load(f"{tmp_path}/lower.json")


def test_round_trips_edge_case_and_duplicate_rows(spark, vocabulary):
    docs_df = documents(spark, edge_case_texts(700_000)).selectExpr(
        "*", "0 AS token_ids"
    )
    decoded_df = bpe.decode(
        bpe.encode(docs_df.union(docs_df), vocabulary), vocabulary, output="decoded"
    )
    assert decoded_df.columns == [*docs_df.columns, "decoded"]
    assert (
        decoded_df.filter("decoded = coalesce(text, '')").count() == 2 * docs_df.count()
    )
    assert bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary).isEmpty()


def test_decode_handles_malformed_token_lists(spark, vocabulary, tokenizer):
    truncated_ids = reference_token_ids(tokenizer, "a 漢")[:-1]
    token_lists = [None, [], [64, None, -1, 10**6, 65], truncated_ids]
    decoded_df = bpe.decode(
        frame(spark, "token_ids array<int>", zip(token_lists)), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "ab",
        tokenizer.decode(truncated_ids),
    ]


def test_encode_replaces_invalid_utf8(spark, vocabulary, tokenizer):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert bpe.encode(invalid_df, vocabulary).first().token_ids == reference_token_ids(
        tokenizer, "a�b"
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_corpus_dir"])
def test_round_trip_job_returns_token_and_text_digests(
    request, spark, tokenizer, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = reference_token_ids(tokenizer, row["text"])
        contents = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(token_round_trip(spark, data_dir)) == sorted(expected)
