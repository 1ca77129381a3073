import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from digitlens.llm.ppm import BOUNDARY, PPMModel, TrieLevel, log10_probabilities
from digitlens.llm.unigram import unigram_scores
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    generate_text,
    words_of,
)
from tests.support import collect_sorted_tuples


def iter_byte_contexts(text, order):
    """Yield each byte to encode with its contexts, ordered from longest to empty."""
    data = BOUNDARY * order + " ".join(words_of(text)).encode() + BOUNDARY
    for i in range(order, len(data)):
        yield data[i], [data[i - length : i] for length in range(order, -1, -1)]


def reference_ppm_scores(texts, train_texts, order):
    trie = defaultdict(Counter)
    for byte, contexts in (
        step for text in train_texts for step in iter_byte_contexts(text, order)
    ):
        for context in contexts:
            trie[context][byte] += 1

    def probability(byte, contexts):
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            counts = {
                symbol: count
                for symbol, count in trie[context].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * (2 * counts[byte] - 1) / (2 * sum(counts.values()))
            escape_prob *= len(counts) / (2 * sum(counts.values())) if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return [
        sum(math.log10(probability(*step)) for step in iter_byte_contexts(text, order))
        for text in texts
    ]


@pytest.mark.parametrize(("order", "head_size"), [(4, 10**6), (2, 50), (6, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(spark, order, head_size):
    rng = random.Random(14)
    train_texts = [generate_text(rng, 60, lang) for lang in ("en", "de") * 10] + [
        None,
        "Two words",
    ] * 2
    texts = [
        *edge_case_texts(3000),
        train_texts[0],
        generate_text(rng, 50),
        generate_text(rng, 50, "el"),
    ]
    model = PPMModel.train(documents(spark, train_texts), order)
    rows_by_id = collect_by_doc_id(model.score(documents(spark, texts), head_size))
    scores = [rows_by_id[doc_id].score for doc_id in range(len(texts))]
    assert scores == pytest.approx(
        reference_ppm_scores(texts, train_texts, order), rel=1e-9
    )


def test_context_probabilities_sum_to_one_with_exclusion():
    data = generate_text(random.Random(15), 300).encode()
    leaves = np.array([int.from_bytes(data[i : i + 4]) for i in range(len(data) - 3)])
    levels = []
    for _ in range(4):
        levels.append(
            TrieLevel(leaves, np.ones(len(leaves)), levels[-1] if levels else None)
        )
    for context in (data[:3], b"zth", b"zzz"):
        keys = int.from_bytes(context) << 8 | np.arange(256)
        assert (10 ** log10_probabilities(levels, keys)).sum() == pytest.approx(1)


def test_unseen_text_compresses_better_than_shuffled_characters(spark):
    rng = random.Random(16)
    model = PPMModel.train(documents(spark, [generate_text(rng, 200_000)]))
    text = generate_text(rng, 200)
    rows_by_id = collect_by_doc_id(
        model.score(documents(spark, [text, "".join(rng.sample(text, len(text)))]))
    )
    natural_bpb, shuffled_bpb = (
        rows_by_id[i].code_bits / rows_by_id[i].n_bytes for i in (0, 1)
    )
    assert natural_bpb < 2.2 and shuffled_bpb > 3 * natural_bpb


def test_handles_duplicate_rows_and_empty_inputs(spark):
    docs = documents(spark, ["ab"])
    empty_docs = docs.limit(0)
    duplicated_docs = docs.union(docs)
    untrained_scores = PPMModel.train(empty_docs).score(duplicated_docs)
    assert [row.code_bits for row in untrained_scores.collect()] == pytest.approx(
        [24, 24]
    )
    assert PPMModel.train(docs).score(empty_docs).isEmpty()

    assert (
        collect_sorted_tuples(unigram_scores(duplicated_docs, empty_docs))
        == [(0, 2, 0, 0, 0.0)] * 2
    )
    expected = (0, 2, 2, 4, pytest.approx(2 * math.log10(3 / 7)))
    assert (
        collect_sorted_tuples(
            unigram_scores(duplicated_docs, duplicated_docs, head_size=0)
        )
        == [expected] * 2
    )
    assert unigram_scores(empty_docs, docs).isEmpty()
