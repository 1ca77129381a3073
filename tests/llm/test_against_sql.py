"""Compare the corpus jobs that can be expressed in SQL with their reference queries."""

import pytest

from digitlens.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.host_quality, queries_sql.TEXT_MEASURES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
    ],
    ids=["measures", "search", "near_duplicates", "unigrams"],
)
def test_job_matches_reference_sql(request, spark, tables, job, statement):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, statement)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir).select(*expected.column_names), expected)
