import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_texts,
    generate_text,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Directory of clean, junk, foreign-language and duplicate documents, plus IDs by category."""
    rng = random.Random(20)
    folder = tmp_path_factory.mktemp("planted")
    clean_docs = [
        (lang, generate_text(rng, rng.randint(150, 250), lang))
        for lang in ("en", "de") * 120
    ]
    docs_by_category = {
        "clean": clean_docs,
        # Synthetic low-quality text: regular prose with symbols after every word.
        "junk": [
            ("en", generate_text(rng, 100).replace(" ", "$$$ ")) for _ in range(60)
        ],
        "foreign": [(None, generate_text(rng, 30, "el")), ("en", "1234 5678")],
        "copy": clean_docs[:5]
        + [
            (lang, replace_random_words(rng, text, 1))
            for lang, text in clean_docs[3:10]
        ],
    }
    rows = [
        (category, *doc)
        for category, category_docs in docs_by_category.items()
        for doc in category_docs
    ]
    docs = [
        {"doc_id": i, "text": text, "lang": lang}
        for i, (_, lang, text) in enumerate(rows)
    ]
    labels = [
        {"doc_id": i, "quality": int(rows[i][0] == "clean")} for i in range(0, 300, 3)
    ]
    for name, records in {"documents": docs, "labels": labels}.items():
        pq.write_table(pa.Table.from_pylist(records), folder / f"{name}.parquet")
    doc_ids = {
        category: {i for i, row in enumerate(rows) if row[0] == category}
        for category in docs_by_category
    }
    return str(folder), doc_ids


def test_each_stage_removes_expected_documents(spark, planted, tmp_path):
    folder, doc_ids = planted
    packed_df = corpus_pipeline.run(spark, folder, str(tmp_path))

    def read_doc_ids(stage):
        stage_df = spark.read.parquet(f"{tmp_path}/{stage}")
        assert stage_df.columns == ["doc_id", "text", "lang"]
        return {row.doc_id for row in stage_df.collect()}

    assert (
        read_doc_ids("quality")
        == doc_ids["clean"] | doc_ids["foreign"] | doc_ids["copy"]
    )
    assert read_doc_ids("language") == doc_ids["clean"] | doc_ids["copy"]
    assert read_doc_ids("near_duplicates") == doc_ids["clean"]
    totals = packed_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert {
        doc_id
        for doc_id, doc_tokens, packed_tokens in totals
        if doc_tokens == packed_tokens
    } == doc_ids["clean"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_does_not_modify_edge_case_rows(spark, planted, name, stage):
    base_df = documents(spark, edge_case_texts()).selectExpr("*", "'en' AS lang")
    null_id_df = base_df.withColumn("doc_id", base_df.doc_id + None)
    docs_df = base_df.union(base_df).union(null_id_df)
    result_df = stage(spark, docs_df, planted[0])
    result_rows = collect_sorted_tuples(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert result_rows and set(result_rows) <= set(collect_sorted_tuples(docs_df))
    if name == "near_duplicates":
        assert [row[0] for row in result_rows] == [
            0,
            0,
            1,
            1,
            2,
            2,
            3,
            5,
            *range(7, 14),
        ]


def test_empty_corpus_returns_empty_result(spark, planted, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{planted[0]}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
