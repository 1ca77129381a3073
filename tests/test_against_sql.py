"""Compare each job that can be expressed in DuckDB SQL against its reference query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from digitlens.cli import find_jobs
from digitlens.plans import analysis_sql
from digitlens.sources.tables import SCHEMAS
from digitlens.streaming import final_tables_sql
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, run_sql, write_table

JOBS = find_jobs()

# These jobs are approximate, iterative or explanatory. Other modules test them against
# brute-force implementations or known results.
JOBS_WITHOUT_SQL = {
    "approx_distinct_digit_strings",
    "approx_significand_deciles",
    "bootstrap_mad_interval",
    "contamination_mixture",
    "deviation_cause_report",
    "fabrication_classifier",
    "frequent_digit_strings",
    "generalized_law_fit",
    "profile_anomaly_scores",
    "profile_clusters",
    "sampled_conformity",
    "similar_digit_profiles",
    "small_sample_pvalue",
    "trim_to_conform",
}
TIMESTAMPED_JOB_SQL = {
    "quote_analysis": analysis_sql.QUOTE_RESULTS,
    "downloads_to_results": analysis_sql.DOWNLOAD_RESULTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - JOBS_WITHOUT_SQL)
)


def statement(name):
    if name in TIMESTAMPED_JOB_SQL:
        return TIMESTAMPED_JOB_SQL[name]
    if name.startswith("stream_"):
        return getattr(final_tables_sql, name.upper())
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper()
    )


def run_jobs_concurrently(request, spark, data_dir):
    """Yield a dict of futures, keyed by job name, for the selected tests that use the fixture.

    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]

    def run_job(name):
        return JOBS[name](spark, data_dir).drop("run_time").toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    yield from run_jobs_concurrently(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    yield from run_jobs_concurrently(request, session, awkward_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    yield from run_jobs_concurrently(request, spark, empty_dir)


def assert_matches_sql(future, name, data_dir):
    expected = run_sql(data_dir, statement(name))
    assert expected.num_rows > 0
    assert_same_rows(future.result(), expected)


@parametrize_jobs
def test_matches_sql_on_sample_tables(name, sample_results, sample_dir):
    assert_matches_sql(sample_results[name], name, sample_dir)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_data_settings(
    name, awkward_results, awkward_dir
):
    assert_matches_sql(awkward_results[name], name, awkward_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_column_types_on_empty_tables(name, empty_results, empty_dir):
    actual = empty_results[name].result()
    assert pa.null() not in actual.schema.types
    if name not in JOBS_WITHOUT_SQL:
        assert_same_rows(actual, run_sql(empty_dir, statement(name)))


def test_assert_same_rows_detects_small_differences():
    table = pa.table({"key": ["a", None], "p_value": [1e-200, None]})
    assert_same_rows(table, table.take([1, 0]))
    for altered_values in (
        [1.00001e-200, None],
        [1e-200, float("nan")],
        [None, 1e-200],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(table, table.set_column(1, "p_value", [altered_values]))
