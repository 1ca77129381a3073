"""Check that document jobs return one row per input row for edge-case and empty tables."""

import pytest

from digitlens.llm import queries
from tests.llm.corpora import with_colliding_columns
from tests.support import frame

ROWS = [
    (1, "some made-up words", "en", "a"),
    (1, "some made-up words", "en", "a"),
    (2, None, None, None),
    (None, "a text without an id", "de", "b"),
    (None, None, None, None),
]


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_tables")
    docs = frame(
        spark, "doc_id long, text string, lang string, source string", request.param
    )
    with_colliding_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(lang = 'en') AS quality", "text")
    with_colliding_columns(labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir), [row[0] for row in request.param]


@pytest.mark.parametrize(
    "job",
    [
        queries.host_quality,
        queries.token_round_trip,
        queries.packed_pieces,
        queries.document_shards,
        queries.document_languages,
        queries.language_model_scores,
        queries.quality_selection,
    ],
)
def test_job_does_not_drop_or_duplicate_rows(spark, tables, job):
    data_dir, expected_ids = tables
    assert (
        job(spark, data_dir).toArrow().sort_by("doc_id")["doc_id"].to_pylist()
        == expected_ids
    )
