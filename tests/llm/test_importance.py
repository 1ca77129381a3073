import math
import random

import numpy as np
import pyarrow as pa
import pytest

from digitlens.llm.importance import (
    gumbel_top_k,
    hashed_ngrams,
    importance_weights,
    select_by_quality,
)
from digitlens.llm.queries import read_corpus_table
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    generate_text,
)
from tests.support import frame, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_weights_match_target_to_raw_log_likelihood_ratio(spark):
    rng = random.Random(17)
    texts = [generate_text(rng, rng.randint(1, 50), lang) for lang in ("en", "de") * 20]
    counts = [
        np.bincount(hashed_ngrams(pa.array([t]), 500)[0], minlength=500) for t in texts
    ]
    target, raw = sum(counts[::2]), sum(counts)
    smoothed = [
        histogram * target.sum() / histogram.sum() + 2 for histogram in (target, raw)
    ]
    log_ratios = np.log(
        (smoothed[0] / smoothed[0].sum()) / (smoothed[1] / smoothed[1].sum())
    )

    docs = documents(spark, texts)
    result = importance_weights(
        docs, docs.where("doc_id % 2 = 0"), 500, smoothing=2, length=10
    )
    expected = [
        doc_counts @ log_ratios * 10 / len(text.split())
        for doc_counts, text in zip(counts, texts)
    ]
    assert [weight for _, weight in collect_sorted_tuples(result)] == pytest.approx(
        expected
    )


def test_sampling_is_proportional_to_weight_and_deterministic_per_id_and_seed(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 3) AS log_weight"
    )
    sampled = collect_sorted_tuples(
        gumbel_top_k(weights, 1800).where("kept").select("draw", "doc_id")
    )
    assert [draw for draw, _ in sampled] == list(range(1800))
    counts_by_weight = np.bincount([doc_id % 3 for _, doc_id in sampled])
    assert counts_by_weight == pytest.approx([300, 600, 900], abs=70)

    for seed in (0, 1):
        resampled = gumbel_top_k(weights.repartition(7), 1800, seed).where("kept")
        assert (
            collect_sorted_tuples(resampled.select("draw", "doc_id")) == sampled
        ) == (seed == 0)


def test_selection_separates_held_out_documents_by_quality(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    selection = select_by_quality(
        read_corpus_table(spark, sample_dir), labels.where("doc_id % 3 > 0")
    )
    held_out = selection.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    keep_rates = held_out.groupby("quality")["kept"].mean()
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15


def test_keeps_all_documents_in_clean_corpus(spark, as_if_large):
    rng = random.Random(18)
    docs = documents(spark, [generate_text(rng, 40) for _ in range(100)])
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(i, 1) for i in range(30)] + [(3, None), (500, 0), (None, 0)],
    )
    assert all(row.kept for row in select_by_quality(docs, labels).collect())


def test_handles_edge_case_texts_duplicate_rows_and_empty_inputs(spark):
    texts = edge_case_texts(200_000)
    docs = documents(spark, texts)
    empty_labels = frame(spark, LABELS_SCHEMA, [])
    rows_by_id = collect_by_doc_id(select_by_quality(docs, empty_labels))
    for doc_id, text in enumerate(texts):
        expected = (0.0, True) if (text or "").strip() else (None, False)
        assert (rows_by_id[doc_id].log_weight, rows_by_id[doc_id].kept) == expected

    labels = frame(spark, LABELS_SCHEMA, [(13, 1), (13, 0)])
    selected = (
        select_by_quality(docs.union(docs), labels, k=3)
        .where("kept")
        .orderBy("draw")
        .collect()
    )
    assert (
        len(selected) == 3
        and selected[0][:2] == selected[1][:2]
        and math.isfinite(selected[0].log_weight)
    )
    assert select_by_quality(docs.limit(0), labels).isEmpty()
