"""Test that the cause report detects anomalies injected into synthetic series."""

import datetime as dt

import numpy as np

from digitlens.plans.causes import deviation_cause_report
from digitlens.sources.tables import read_table
from tests.support import write_table


def test_identifies_injected_causes(spark, tmp_path):
    rng = np.random.default_rng(8)
    start, days = dt.date(2015, 1, 1), 1500
    log_uniform = (10 ** rng.uniform(3, 9, days)).round()
    narrow_range = rng.uniform(50_000, 52_000, days).round()
    volumes_by_cause = {
        "too_few_values": log_uniform[:12],
        "stale_prices": np.repeat(log_uniform[:10], days // 10),
        "round_lots": rng.choice([100, 500, 5000, 20_000, 500_000, 7_000_000], days),
        "unit_slips": narrow_range * np.where(np.arange(days) % 10 == 5, 100, 1),
        "narrow_range": narrow_range,
        "made_up_figures": (
            rng.uniform(4, 10, days) * 10.0 ** rng.integers(3, 7, days)
        ).round(),
    }
    quotes = [
        {
            "symbol": symbol,
            "date": start + dt.timedelta(day),
            "close": 1.0,
            "volume": value,
        }
        for symbol, values in {**volumes_by_cause, "sound": log_uniform}.items()
        for day, value in enumerate(map(float, values))
    ]
    write_table(tmp_path, "quotes", quotes)
    write_table(tmp_path, "listings", [{"symbol": "unit_slips", "sector": "mining"}])

    report_df = deviation_cause_report(spark, str(tmp_path)).where("measure = 'volume'")
    actual = {row.symbol: row for row in report_df.collect()}
    assert {symbol: row.cause for symbol, row in actual.items()} == {
        name: name for name in volumes_by_cause
    }
    slip_row = actual["unit_slips"]
    assert (slip_row.sector, slip_row.causes, slip_row.slip_days) == (
        "mining",
        "unit_slips",
        150,
    )
    assert slip_row.explanation.startswith("150 of the days")


def test_flags_uniform_volumes_as_fabricated_and_narrow_range(spark, tmp_path):
    rng = np.random.default_rng(9)
    start = dt.date(2010, 1, 1)
    volumes = {
        "invented": rng.uniform(1e4, 1e5, 3000),
        "natural": 10 ** rng.normal(4.7, 0.25, 3000),
    }
    quotes = [
        {
            "symbol": symbol,
            "date": start + dt.timedelta(day),
            "close": 5.0,
            "volume": value.round(),
        }
        for symbol, values in volumes.items()
        for day, value in enumerate(values)
    ]
    write_table(tmp_path, "quotes", quotes)
    report_rows = deviation_cause_report(
        spark, write_table(tmp_path, "listings", [])
    ).collect()
    causes = {(row.symbol, row.measure): row.causes for row in report_rows}
    assert causes["invented", "volume"] == "made_up_figures,narrow_range"
    assert causes["natural", "volume"] == "narrow_range"
    assert causes["natural", "close"] == "stale_prices,round_prices,narrow_range"


def test_fabrication_flags_agree_with_audits(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labeled_audits = read_table(spark, data_dir, "audits").dropna().toPandas()
    labels_by_symbol = labeled_audits.groupby("symbol").fabricated
    report_df = deviation_cause_report(spark, data_dir).where(
        "measure = 'volume' AND n >= 100"
    )
    flagged = (
        report_df.toPandas().set_index("symbol").causes.str.contains("made_up_figures")
    )
    always_fabricated = labels_by_symbol.all()
    never_fabricated = ~labels_by_symbol.any()
    assert (
        flagged.reindex(always_fabricated.index[always_fabricated]).dropna().mean()
        >= 0.85
    )
    assert (
        flagged.reindex(never_fabricated.index[never_fabricated]).dropna().mean() <= 0.1
    )


def test_every_failing_series_gets_a_cause(spark, any_dir):
    rows = deviation_cause_report(spark, any_dir).collect()
    assert rows and all(row.cause and row.explanation for row in rows)
