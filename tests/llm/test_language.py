import random
import zlib
from collections import Counter

import numpy as np
import pytest

from digitlens.llm.kneser_ney import ALPHABET_SIZE, KneserNey, estimate_discount
from digitlens.llm.language import LanguageIdentifier
from digitlens.llm.queries import document_languages, read_corpus_table
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    generate_text,
    with_colliding_columns,
)
from tests.support import frame, collect_sorted_tuples


def code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_kneser_ney_probability(counts, ngram):
    """Recursively compute the interpolated Kneser-Ney probability from n-gram counts."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_kneser_ney_probability(
        Counter(key[1:] for key in counts), ngram[1:]
    )
    context_counts = [count for key, count in counts.items() if key[:-1] == ngram[:-1]]
    if not context_counts:
        return lower_order_prob
    discount = estimate_discount(np.array(list(counts.values())))
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_kneser_ney_matches_reference_and_sums_to_one():
    text = generate_text(random.Random(10), 150, "de")
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = KneserNey(code_points(counts), np.array(list(counts.values())))

    query_ngrams = [*list(counts)[:30], "scö", "öös", "zzz", "sc漢"]
    expected = [
        reference_kneser_ney_probability(counts, ngram) for ngram in query_ngrams
    ]
    assert 2 ** -model.bits(code_points(query_ngrams)) == pytest.approx(
        expected, rel=1e-9
    )
    continuations = np.tile(code_points(["sch"]), (ALPHABET_SIZE, 1))
    continuations[:, -1] = np.arange(ALPHABET_SIZE)
    assert (2 ** -model.bits(continuations)).sum() == pytest.approx(1)


def train_identifier(spark, rows, **options):
    docs = with_colliding_columns(frame(spark, "lang string, text string", rows))
    return LanguageIdentifier.train(docs, **options)


def predict_languages(spark, identifier, texts):
    predictions = identifier.predict(documents(spark, texts)).select(
        "doc_id", "language"
    )
    return [row.language for row in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(11)
    rows = [
        (lang, generate_text(rng, rng.randint(3, 80), lang))
        for lang in ("en", "de") * 300
    ]
    return train_identifier(
        spark, [*rows, (None, generate_text(rng, 500, "fr")), ("xx", None)]
    )


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    rng = random.Random(12)
    languages = ["en", "de", "fr", "el"] * 50
    predictions = predict_languages(
        spark, identifier, [generate_text(rng, 30, lang).title() for lang in languages]
    )
    assert identifier.languages == ["de", "en"]
    for lang, prediction in zip(languages, predictions):
        assert prediction.rejected == (lang not in identifier.languages)
        assert prediction.rejected or (
            prediction.lang_pred == lang and 0.9 < prediction.score <= 1
        )


def test_handles_edge_case_and_duplicate_texts(spark, identifier):
    predictions = predict_languages(spark, identifier, edge_case_texts(200_000) * 2)
    assert predictions[: len(predictions) // 2] == predictions[len(predictions) // 2 :]
    for text, prediction in zip(edge_case_texts(), predictions):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang_pred in identifier.languages
                and 0.5 <= prediction.score <= 1
            )
        else:
            assert tuple(prediction) == ("und", 0.0, None, True)
    assert (predictions[-1].lang_pred, predictions[-1].rejected) == ("en", False)
    assert predict_languages(spark, identifier, []) == []


def test_tie_predicts_first_language_and_is_rejected(spark):
    tied_identifier = train_identifier(spark, [("b", "same text"), ("a", "same text")])
    (prediction,) = predict_languages(spark, tied_identifier, ["same"])
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "a",
        0.5,
        True,
    )


def test_predicts_undetermined_without_training_labels(spark):
    (prediction,) = predict_languages(
        spark, train_identifier(spark, [(None, "text")]), ["text"]
    )
    assert tuple(prediction) == ("und", 0.0, None, True)


def test_pruned_models_respect_max_ngrams(spark):
    rng = random.Random(13)
    rows = [(lang, generate_text(rng, 2000, lang)) for lang in ("en", "fr")]
    pruned_identifier = train_identifier(spark, rows, max_ngrams=600)
    assert all(
        200 < len(model.orders[-1][0].hashes) <= 300
        for model in pruned_identifier.models
    )
    assert (
        predict_languages(spark, pruned_identifier, [generate_text(rng, 30, "fr")])[
            0
        ].lang_pred
        == "fr"
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_corpus_table(spark, sample_dir)
    result = document_languages(spark, sample_dir)
    rows = (
        result.join(docs, "doc_id")
        .select("doc_id", "held_out", "lang", "lang_pred")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98

    masked_lang = "IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_tuples(result)
