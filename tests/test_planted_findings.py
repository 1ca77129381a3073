"""Audit jobs must detect anomalies injected into synthetic tables without flagging clean rows."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from digitlens.dimensions import D1
from digitlens.functions.grades import ACCEPTABLE, NONCONFORMING, SEVERE
from digitlens.models import fabrication, trimming
from digitlens.plans import diagnostics, ingest, legacy, timeline, trades, validation
from tests.support import collect_sorted_tuples, write_table

START = dt.date(2001, 1, 1)


@pytest.fixture
def rng():
    return np.random.default_rng(21)


def natural(rng, count):
    return (10 ** rng.uniform(3, 9, count)).round()


def write_quotes(data_dir, series, measure="volume", days_apart=1):
    """Write one quote per value in each symbol's series, with ``close`` defaulting to 1."""
    values = [
        (symbol, *indexed_value)
        for symbol in series
        for indexed_value in enumerate(series[symbol])
    ]
    rows = (
        {
            "quote_id": quote_id,
            "symbol": symbol,
            "date": START + dt.timedelta(days_apart * index),
        }
        | {"fetched_at": dt.datetime(2025, 1, 1), "close": 1.0, measure: float(value)}
        for quote_id, (symbol, index, value) in enumerate(values)
    )
    return write_table(data_dir, "quotes", rows)


def collect_volume_rows_by_symbol(df):
    return {row.symbol: row for row in df.filter("measure = 'volume'").collect()}


def test_limit_bunching_distinguishes_bunching_from_steep_distribution(spark, tmp_path):
    lognormal_expr = "exp(7.5 + 0.8 * randn(1)) AS usual"
    baseline = spark.range(0, 1_004_000, numPartitions=4).selectExpr(
        "id AS trade_id", lognormal_expr
    )
    is_bunched = "trade_id < 4000 AND usual BETWEEN 5000 AND 5500"
    baseline.selectExpr(
        "trade_id",
        "IF(trade_id < 4000, 2L, 1L) AS broker_id",
        f"CAST(IF({is_bunched}, usual - 500, usual) AS decimal(24,4)) AS amount",
    ).write.parquet(f"{tmp_path}/trades.parquet")
    result = trades.limit_bunching(spark, str(tmp_path))
    assert collect_sorted_tuples(result.select("broker_id", "round_limit")) == [
        (2, 5000)
    ]


def test_adjusted_verdicts_pass_short_benford_series_and_fail_constant_series(
    spark, tmp_path, rng
):
    series = {
        f"{n}-{trial}": natural(rng, n) for n in (10, 20, 50) for trial in range(300)
    }
    data_dir = write_quotes(tmp_path, series | {"constant": [777] * 101})
    result = collect_volume_rows_by_symbol(
        diagnostics.adjusted_verdicts(spark, data_dir)
    )
    assert result.pop("constant").adjusted_grades == "NNNNNNN"
    for n in (10, 20, 50):
        grades = [row.adjusted_grade for row in result.values() if row.n == n]
        assert np.isin(grades, [NONCONFORMING, SEVERE]).mean() <= 0.05


def test_feed_comparison_detects_unit_mismatch(spark, tmp_path, rng):
    write_quotes(
        tmp_path,
        {symbol: rng.uniform(1000, 3999, 300) for symbol in "AB"},
        days_apart=0,
    )
    price_frames = [
        {
            "symbol": symbol,
            "bars": [
                {
                    "date": START,
                    "close": 1.0,
                    "volume": int(factor * rng.uniform(1000, 3999)),
                }
                for _ in range(300)
            ],
        }
        for symbol, factor in {"A": 1, "B": 2}.items()
    ]
    for name, rows in {
        "price_frames": price_frames,
        "downloads": [],
        "listings": [],
    }.items():
        write_table(tmp_path, name, rows)
    result = collect_volume_rows_by_symbol(
        ingest.feed_comparison(spark, str(tmp_path)).filter("feed = 'quotes'")
    )
    assert result["A"].df == 2 and result["A"].p_value > 0.01
    assert result["B"].df == 6 and result["B"].p_value < 1e-20


def test_digit_persistence_discounts_random_walk_but_not_independent_draws(
    spark, tmp_path, rng
):
    series = {
        "walk": 10 ** (5 + rng.normal(0, 0.01, 1000).cumsum()),
        "invented": rng.uniform(1e4, 1e5, 1000),
    }
    result = collect_volume_rows_by_symbol(
        timeline.digit_persistence(spark, write_quotes(tmp_path, series))
    )
    assert min(row.chi_stat for row in result.values()) > 100
    assert result["walk"].persistence > 0.8 and result["invented"].persistence < 0.05
    assert result["walk"].effective_n < 100 and result["invented"].p_value < 1e-50


def test_mantissa_arc_identifies_dominant_significand(spark, tmp_path, rng):
    series = {"honest": natural(rng, 2000), "sevens": rng.normal(7000, 300, 200)}
    result = collect_volume_rows_by_symbol(
        diagnostics.mantissa_arc(spark, write_quotes(tmp_path, series))
    )
    assert result["honest"].p_value > 0.01 and abs(result["honest"].distortion) < 0.05
    assert result["sevens"].p_value < 1e-20 and result["sevens"].distortion > 0.5
    assert result["sevens"].favourite == pytest.approx(7, abs=0.1)


def test_unit_error_detection_ignores_rebasing_and_spikes(spark, tmp_path):
    series = {
        "slip": [20, 21, 2100, 22],
        "rebased": [20, 21, 2100, 2200],
        "spike": [20, 400, 20],
    }
    result = timeline.unit_slip_quotes(spark, write_quotes(tmp_path, series, "close"))
    assert collect_sorted_tuples(result.select("symbol", "factor", "likely_close")) == [
        ("slip", 100.0, 21.0)
    ]


def test_legacy_grading_fails_near_perfect_fit_and_passes_typical_fit(
    spark, tmp_path, rng
):
    log_spaced = (10 ** np.linspace(8, 9, 9000, endpoint=False)).round()
    series = {"perfect": log_spaced, "usual": natural(rng, 6000)}
    result = collect_volume_rows_by_symbol(
        legacy.legacy_quote_verdicts(spark, write_quotes(tmp_path, series))
    )
    assert result["perfect"].mad_1 < result["usual"].mad_1
    assert (result["perfect"].grades[0], result["usual"].grades[0]) == ("N", "C")


def test_summaries_with_impossible_statistics_are_flagged(spark, tmp_path):
    valid_row = {
        "dimension": D1.name,
        "n": 1000,
        "df": 8,
        "chi_stat": 8.0,
        "mad": "0.007",
    }
    overrides = {
        "sound": {},
        "df": {"df": 9},
        "mad": {"mad": "0.5"},
        "chi": {"chi_stat": 0.01},
    }
    rows = [
        valid_row | override | {"label": label} for label, override in overrides.items()
    ]
    result = validation.impossible_summaries(
        spark, write_table(tmp_path, "mad_summaries", rows)
    )
    assert {row.label for row in result.collect()} == {"df", "mad", "chi"}


def test_verdict_audit_agreement_reports_fabricated_share_per_grade(
    spark, tmp_path, rng
):
    write_quotes(
        tmp_path, {"honest": natural(rng, 20_000), "constant": [777] * 50}, days_apart=0
    )
    audits = [
        {
            "audit_id": i,
            "symbol": symbol,
            "audit_year": START.year,
            "fabricated": bool(i),
        }
        for i, symbol in enumerate(["honest", "constant"])
    ]
    result = fabrication.verdict_audit_agreement(
        spark, write_table(tmp_path, "audits", audits)
    )
    assert collect_sorted_tuples(result.select("final_grade", "fabricated_share")) == [
        (ACCEPTABLE, 0),
        (SEVERE, 1),
    ]


def test_no_brokers_are_trimmed_from_conforming_exchanges(spark, tmp_path, rng):
    rows = [
        {
            "trade_id": i,
            "exchange": "NORTH",
            "broker_id": i % 5,
            "amount": Decimal(int(amount)),
        }
        for i, amount in enumerate(natural(rng, 20_000))
    ]
    steps = trimming.trim_to_conform(spark, write_table(tmp_path, "trades", rows))
    assert dict(steps.dtypes)["broker_id"] == "bigint"
    assert collect_sorted_tuples(steps.select("step", "broker_id")) == [(0, None)]
