"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from digitlens.operators.sampling import sample_per_group
from digitlens.plans import (
    analysis,
    diagnostics,
    ingest,
    market,
    reports,
    timeline,
    trades,
    validation,
    warehouse,
)
from digitlens.plans.inputs import SERIES, quote_values
from digitlens.sources.stores import Store
from digitlens.sources.tables import read_table


@pytest.fixture
def plan_of(spark, settings, tiny_dir, capsys):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(job, mode="simple"):
        job(spark, tiny_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (reports.digit_extraction, 0),
        (reports.first_digit_band, 1),
        (reports.decimal_report, 2),
        (warehouse.supplier_ledger_verdicts, 2),
    ],
)
def test_core_jobs_scan_once_without_joins_or_python_udfs(plan_of, job, shuffles):
    plan = plan_of(job)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Join|Python|Pandas", plan)
    assert plan.count("format_number") == 1


def sampled_values(spark, data_dir):
    values = quote_values(read_table(spark, data_dir, "quotes"))
    return sample_per_group(values, SERIES, 100, seed=0)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (timeline.rolling_conformity, 4),
        (diagnostics.mantissa_distance, 5),
        (sampled_values, 2),
    ],
)
def test_ordered_jobs_scan_once_without_range_partitioning(
    plan_of, settings, job, shuffles
):
    """Two shuffles move values; any others move totals per week, leading digits or series."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(job)
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, shuffles)
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (ingest.quotes_ingest, "body:string"),
        (analysis.downloads_to_results, "body:string"),
        (validation.quote_validation, "fetched_at:timestamp_ntz"),
    ],
)
def test_write_jobs_scan_input_once_without_checkpointing(
    plan_of, monkeypatch, job, column
):
    original_replace = Store.replace

    def explain_and_replace(store, df, **options):
        df.explain()
        return original_replace(store, df, **options)

    monkeypatch.setattr(Store, "replace", explain_and_replace)
    plans = plan_of(job)
    assert plans.count(column) == 1 and "ExistingRDD" not in plans


def test_symbol_lookup_pushes_down_filters_and_prunes_columns(plan_of):
    scan = plan_of(reports.symbol_lookup).partition("PushedFilters")[2]
    assert "EqualTo(symbol,ZOQFUND)" in scan and "GreaterThan(close,0.0)" in scan
    assert "struct<symbol:string,close:double,volume:double>" in scan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(market.worst_series_by_sector)
    )


def test_duplicate_amounts_computes_shares_in_one_scan_without_joins(plan_of):
    plan = plan_of(trades.duplicate_amounts)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 3)
    assert re.search(r"WindowGroupLimit .* Partial", plan) and "Join" not in plan


@pytest.mark.parametrize("job", [reports.report_text, diagnostics.radix_sweep])
def test_codegen_methods_stay_below_jit_size_limit(plan_of, job):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))
    assert 0 < max(map(int, method_sizes)) < 8000
