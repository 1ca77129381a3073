"""Task counts scale with data size regardless of shuffle partitions, without changing results."""

import datetime as dt
import re
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from digitlens.cli import find_jobs
from digitlens.models.fabrication import best_cutoffs, case_labels
from digitlens.operators.layout import PartitionLayout
from digitlens.operators.ordered import SortedRanges
from digitlens.plans.diagnostics import with_q_values
from digitlens.plans.inputs import quote_histogram
from digitlens.sources.tables import read_table, table_path
from tests.support import (
    FIRST_DIGIT_PROBABILITIES,
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
    write_table,
)
from tests.test_against_sql import statement

JOBS = find_jobs()
ROWS_PER_TASK = 200

SIZED_JOBS = [
    "legacy_digit_changes",
    "padding_effect",
    "custom_law_fit",
    "dense_histogram",
    "digit_spikes",
    "rolling_conformity",
    "mantissa_distance",
    "excess_mad",
    "adjusted_verdicts",
    "false_discovery_screen",
    "legacy_quote_verdicts",
    "summary_stats",
    "report_text",
    "decimal_report",
    "supplier_ledger_verdicts",
    "mad_cutoff_calibration",
    "verdict_audit_agreement",
]

HISTOGRAM_JOBS = [
    "dense_histogram",
    "digit_spikes",
    "excess_mad",
    "adjusted_verdicts",
    "false_discovery_screen",
    "legacy_quote_verdicts",
    "summary_stats",
    "report_text",
    "decimal_report",
    "mad_cutoff_calibration",
    "verdict_audit_agreement",
]

TWO_MEASURE_JOBS = [
    "digit_spikes",
    "excess_mad",
    "summary_stats",
    "report_text",
    "adjusted_verdicts",
    "legacy_quote_verdicts",
    "decimal_report",
]

LONG_HISTORY_JOBS = [
    "dense_histogram",
    "digit_spikes",
    "excess_mad",
    "summary_stats",
    "report_text",
    "adjusted_verdicts",
    "legacy_quote_verdicts",
    "decimal_report",
]


@pytest.fixture(scope="module", params=[0, 5], ids=["even", "skewed"])
def market_dir(request, tmp_path_factory):
    """Write synthetic tables for 60 symbols or suppliers, with even or skewed row counts."""
    rng = np.random.default_rng(0)
    entity_ids = rng.permutation(
        [*range(60)] * 60 + [*range(request.param)] * 300
    ).tolist()
    symbols = [f"S{entity_id}" for entity_id in range(60)]
    values = np.round(10 ** rng.uniform(0, 4, (len(entity_ids), 2)), 2).tolist()
    quotes, line_items = [], []
    for i, (entity_id, (price, volume)) in enumerate(zip(entity_ids, values)):
        date = dt.date(2024, 1, 1) + dt.timedelta(i % 360)
        volume = volume if entity_id % 3 else 15e6
        quote = {"quote_id": i, "symbol": symbols[entity_id], "date": date}
        quotes.append({**quote, "close": price, "volume": volume})
        line_items.append(
            {"l_suppkey": entity_id, "l_extendedprice": price, "l_quantity": volume}
        )
    audits = (
        {"audit_id": i, "symbol": symbol, "audit_year": 2024, "fabricated": i % 3 == 0}
        for i, symbol in enumerate(symbols)
    )
    digit_laws = (
        {"law": "own", "dimension": "d1", "digit": digit, "expected_p": p}
        for digit, p in enumerate(FIRST_DIGIT_PROBABILITIES, 1)
    )
    data_dir = tmp_path_factory.mktemp("a 100% market")
    tables = {
        "quotes": quotes,
        "lineitem": line_items,
        "audits": audits,
        "digit_laws": digit_laws,
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def short_series_dir(tmp_path_factory):
    """Write synthetic tables: 4 audited symbols with 40 quotes each, and 300 symbols with one."""
    symbols = [f"S{symbol_id}" for symbol_id in [*range(4)] * 40 + [*range(4, 304)]]
    values = 10 ** np.random.default_rng(0).uniform(0, 4, (len(symbols), 2))
    date = dt.date(2024, 1, 2)
    quotes = (
        {
            "quote_id": i,
            "symbol": symbol,
            "date": date,
            "close": price,
            "volume": volume,
        }
        for i, (symbol, (price, volume)) in enumerate(
            zip(symbols, values.round(2).tolist())
        )
    )
    audits = (
        {"audit_id": i, "symbol": f"S{i}", "audit_year": 2024, "fabricated": i < 2}
        for i in range(4)
    )
    data_dir = tmp_path_factory.mktemp("short_series")
    write_table(data_dir, "audits", audits)
    return write_table(data_dir, "quotes", quotes)


@pytest.fixture(autouse=True)
def small_shares(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.digitlens.rowsPerTask": ROWS_PER_TASK,
        }
    )


@pytest.fixture
def widest_stage(request, spark):
    """Yield a function that returns the maximum task count of any stage in this test."""
    sc = spark.sparkContext
    job_group = request.node.name
    tracker = sc.statusTracker()

    def get_max_stage_tasks():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_stage_tasks
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("name", SIZED_JOBS)
def test_task_count_scales_with_row_count(spark, market_dir, widest_stage, name):
    assert_same_rows(
        JOBS[name](spark, market_dir), run_sql(market_dir, statement(name))
    )
    assert widest_stage() >= 60 * 60 / ROWS_PER_TASK


def max_rows_per_partition(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_short_series_histogram_has_bounded_partition_size(spark, short_series_dir):
    histogram_df = quote_histogram(read_table(spark, short_series_dir, "quotes"))
    assert max_rows_per_partition(histogram_df) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("name", HISTOGRAM_JOBS)
def test_short_series_task_count_covers_all_seven_bins(
    spark, short_series_dir, widest_stage, name
):
    expected = run_sql(short_series_dir, statement(name))
    assert_same_rows(JOBS[name](spark, short_series_dir), expected)
    assert widest_stage() >= 7 * 300 / ROWS_PER_TASK


@pytest.fixture(scope="module", params=[20, 400], ids=["even", "skewed"])
def dirty_quotes_dir(request, tmp_path_factory):
    """Write synthetic quotes: 600 have a valid close, and some of those have an invalid volume."""
    invalid_values = [None, 0.0, -3.0, float("nan"), float("inf")]
    closes, volumes = (
        (10 ** np.random.default_rng(0).uniform(0, 4, (2, 604))).round(2).tolist()
    )
    # An infinite close is still valid, so its volume is counted.
    closes[-5:] = invalid_values
    volumes[:70:10] = [*invalid_values, 15e6, 1e20]
    symbols = ["S0"] * request.param + [
        f"S{n % 20 + 1}" for n in range(604 - request.param)
    ]
    quotes = (
        {"symbol": symbol, "close": close, "volume": None if symbol == "S1" else volume}
        for symbol, close, volume in zip(symbols, closes, volumes)
    )
    return write_table(tmp_path_factory.mktemp("dirty_quotes"), "quotes", quotes)


@pytest.fixture
def rows_dealt(monkeypatch):
    """Record the input row count of each `PartitionLayout.count` call that repartitions."""
    row_counts = []
    original_count = PartitionLayout.count

    def count_spy(layout, df, count_by_keys):
        if layout.tasks:
            row_counts.append(df.count())
        return original_count(layout, df, count_by_keys)

    monkeypatch.setattr(PartitionLayout, "count", count_spy)
    return row_counts


@pytest.mark.parametrize("name", TWO_MEASURE_JOBS)
def test_quotes_are_repartitioned_once_for_both_measures(
    spark, dirty_quotes_dir, rows_dealt, name
):
    expected = run_sql(dirty_quotes_dir, statement(name))
    assert_same_rows(JOBS[name](spark, dirty_quotes_dir), expected)
    assert rows_dealt == [600]


@pytest.fixture(scope="module")
def long_histories_dir(tmp_path_factory):
    """Write 8,000 synthetic quotes for each of 8 symbols, interleaved across 16 row groups."""
    values = 10 ** np.random.default_rng(0).uniform(0, 4, (64_000, 2))
    quotes = (
        {"symbol": f"S{i % 8}", "close": price, "volume": volume}
        for i, (price, volume) in enumerate(values.round(2).tolist())
    )
    data_dir = write_table(tmp_path_factory.mktemp("long_histories"), "quotes", quotes)
    path = table_path(data_dir, "quotes")
    pq.write_table(pq.read_table(path), path, row_group_size=4000)
    return data_dir


@pytest.fixture
def most_counts(monkeypatch):
    """Return a function giving the maximum rows per output partition of `PartitionLayout.count`."""
    partition_sizes = []
    original_count = PartitionLayout.count

    def count_spy(layout, df, count_by_keys):
        counts_df = original_count(layout, df, count_by_keys)
        partition_sizes.append(max_rows_per_partition(counts_df))
        return counts_df

    monkeypatch.setattr(PartitionLayout, "count", count_spy)
    return lambda: max(partition_sizes)


@pytest.mark.parametrize("name", LONG_HISTORY_JOBS)
def test_long_history_partial_counts_have_bounded_partition_size(
    spark, long_histories_dir, settings, most_counts, name
):
    task_size = 4000
    settings(
        {
            "spark.digitlens.rowsPerTask": task_size,
            "spark.sql.files.maxPartitionBytes": "32k",
        }
    )
    expected = run_sql(long_histories_dir, statement(name))
    assert_same_rows(JOBS[name](spark, long_histories_dir), expected)
    assert most_counts() <= 2 * task_size


def test_few_large_groups_are_counted_without_repartitioning(spark, tmp_path):
    spark.range(0, 8000).selectExpr("id % 8 AS key", "id").write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows").repartition(4, "id")
    layout = PartitionLayout.measure(df, ["key"], counts_per_group=100)
    assert (layout.tasks, len(layout.long)) == (None, 8)


@pytest.mark.parametrize("long_groups", [1, 12])
def test_skewed_keys_including_null_are_partially_aggregated(
    spark, tmp_path, long_groups
):
    key_expr = f"IF(id % 2 = 0, nullif(id div 2 % {long_groups}, 0), -id) AS key"
    spark.range(0, 8000, numPartitions=4).selectExpr(key_expr).write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows").repartition(4)
    layout = PartitionLayout.measure(df, ["key"], counts_per_group=1)
    counts_df = layout.count(df, lambda part_df, keys: part_df.groupBy(*keys).count())
    assert (len(layout.long), counts_df.filter("key IS NULL").count()) == (
        long_groups,
        4,
    )
    totals_df = layout.together(counts_df).groupBy("key").sum("count")
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        df.groupBy("key").count()
    )


def test_legacy_digit_changes_codegen_stays_under_jit_limit(
    spark, market_dir, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    JOBS["legacy_digit_changes"](spark, market_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


@pytest.fixture
def largest_range(monkeypatch):
    """Return a function giving the maximum row count of any sorted range in this test."""
    sizes = []
    original_with_running = SortedRanges.with_running

    def with_running_spy(ranges, aggregates):
        sizes.append(
            ranges.ranged.groupBy("_range").count().agg(F.max("count")).first()[0]
        )
        return original_with_running(ranges, aggregates)

    monkeypatch.setattr(SortedRanges, "with_running", with_running_spy)
    return lambda: max(sizes)


def test_p_value_ranking_uses_bounded_ranges(spark, largest_range):
    tests_df = spark.range(4000).selectExpr(
        "id", "pow((id div 4 + 1) / 1000, 2) AS p_value"
    )
    q_values = [
        row.q_value for row in with_q_values(tests_df, ["id"]).orderBy("id").collect()
    ]
    assert q_values == pytest.approx([(i // 4 + 1) / 1000 for i in range(4000)])
    assert largest_range() <= 2 * ROWS_PER_TASK


def test_second_order_digits_uses_bounded_ranges(spark, tmp_path, largest_range):
    # Synthetic trades.
    trades = (
        {"trade_id": n, "exchange": "X", "amount": Decimal(n * n)} for n in range(4000)
    )
    data_dir = write_table(tmp_path, "trades", trades)
    name = "second_order_digits"
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(data_dir, statement(name)))
    assert largest_range() <= 2 * ROWS_PER_TASK


def test_cutoff_search_uses_bounded_ranges(spark, largest_range):
    cases_df = spark.range(4000).selectExpr(
        "'d1' AS dimension", "id div 2 / 2000 AS mad", "id > 3000 AS fabricated"
    )
    assert collect_sorted_tuples(best_cutoffs(cases_df)) == [
        ("d1", 0.75, 999, 3001, 999, 1)
    ]
    assert largest_range() <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("further_reviews", [0, 1000], ids=["even", "skewed"])
def test_latest_audit_selection_has_bounded_partition_size(
    spark, tmp_path, further_reviews
):
    # Synthetic audits. Higher IDs have earlier review dates.
    spark.range(0, 6000 + further_reviews).selectExpr(
        "id AS audit_id",
        "concat('S', IF(id < 6000, id % 2000, 0)) AS symbol",
        "2024 AS audit_year",
        "date_sub(DATE '2025-12-31', int(id div 2000)) AS reviewed_on",
        "IF(id < 2000, NULL, id < 4000) AS fabricated",
    ).repartition(8).write.parquet(f"{tmp_path}/audits.parquet")
    labels_df = case_labels(read_table(spark, str(tmp_path), "audits"))
    assert collect_sorted_tuples(labels_df) == sorted(
        (f"S{i}", 2024, True) for i in range(2000)
    )
    assert max_rows_per_partition(labels_df) <= 2 * ROWS_PER_TASK
