"""Tests for the command-line interface."""

import datetime as dt
import re

import pytest

from digitlens.cli import main
from digitlens.functions.grades import SEVERE
from digitlens.plans.analysis import AnalysisStores
from tests.support import collect_sorted_tuples, write_table


@pytest.fixture(autouse=True)
def running_session(spark):
    return spark


def test_verdicts_on_a_csv_file(tmp_path, capsys):
    (tmp_path / "ledger.csv").write_text("branch,net amount\n" + "north,777\n" * 5)
    options = ["--format", "csv", "--keys", "branch", "--measures", "net amount"]
    assert (
        main(["verdicts", f"{tmp_path}/ledger.csv", f"{tmp_path}/out", *options]) == 0
    )
    assert "NNNNNNC" in capsys.readouterr().out
    output = "".join(path.read_text() for path in tmp_path.glob("out/part-*"))
    assert "north net amount" in output and "Severe nonconformity" in output


def test_analyse_reads_requested_symbols_from_directory(spark, tmp_path):
    symbols = ["A+B C%", "BRK.B", "^IDX"]
    (tmp_path / "landed").mkdir()
    for symbol in [*symbols, "UNASKED"]:
        (tmp_path / "landed" / f"{symbol}.csv").write_text(
            "Date,\r\n2020-01-02,1,1,1,7,1,0\r\n"
        )
    assert (
        main(
            ["analyse", f"{tmp_path}/landed", f"{tmp_path}/out", "--symbols", *symbols]
        )
        == 0
    )
    results_df = spark.read.json(f"{tmp_path}/out/results")
    assert sorted(row.symbol for row in results_df.collect()) == symbols


def test_analyse_report_and_grade_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "ACME.csv").write_text("2020-01-02,1,1,1,777,1,0\n" * 5)
    options = ["--symbols", "ACME", "GONE", "--report", "--sink-format", "orc"]
    options += ["--sink-option", "compression=zlib"]
    assert main(["analyse", f"{tmp_path}/ACME.csv", f"{tmp_path}/out", *options]) == 0
    assert re.search(r"GONE *\| *missing", capsys.readouterr().out)
    expected_counts = {
        "raw_quotes": 5,
        "results": 1,
        "bands": 1,
        "decimal_report": 1019,
    }
    for name, row_count in expected_counts.items():
        assert spark.read.orc(f"{tmp_path}/out/{name}/*.zlib.orc").count() == row_count

    paths = [f"{tmp_path}/out/summaries", f"{tmp_path}/graded"]
    assert main(["grade", *paths, "--one-line-rows"]) == 0
    for output_dir in ("graded", "out/verdicts"):
        verdicts_df = spark.read.csv(f"{tmp_path}/{output_dir}", header=True)
        assert collect_sorted_tuples(verdicts_df) == [("ACME close", SEVERE)]


def test_sink_with_table_placeholder_in_options_has_no_path():
    stores = AnalysisStores.under("out", "documents", {"collection": "audit_{table}"})
    assert (stores.raw.path, stores.raw.options) == (
        None,
        {"collection": "audit_raw_quotes"},
    )


def test_backfill_reprocesses_only_requested_years(spark, tmp_path):
    quotes = [
        {"symbol": "A", "date": dt.date(year, 1, 1), "close": 1.0}
        for year in (2020, 2021)
    ]
    command = [
        "run",
        "yearly_backfill",
        str(tmp_path),
        "--output-dir",
        f"{tmp_path}/out",
    ]
    for copies, options in ((1, []), (2, ["--redo", "2021"])):
        write_table(tmp_path, "quotes", quotes * copies)
        assert main(command + options) == 0
    stored_df = spark.read.parquet(f"{tmp_path}/out/yearly_backfill_result")
    assert collect_sorted_tuples(stored_df.select("quote_year", "n")) == [
        (2020, 1),
        (2021, 2),
    ]


def test_job_accepts_parameters_as_cli_options(spark, tiny_dir, tmp_path):
    options = ["--places", "1", "--output-dir", str(tmp_path)]
    assert main(["run", "worst_series_by_sector", tiny_dir, *options]) == 0
    stored_df = spark.read.parquet(f"{tmp_path}/worst_series_by_sector_result")
    assert {row.place for row in stored_df.collect()} == {1}


def test_reports_missing_input(tmp_path, capsys):
    assert main(["grade", f"{tmp_path}/absent.csv", f"{tmp_path}/out"]) == 1
    assert "absent.csv" in capsys.readouterr().err


def test_rejects_output_path_that_would_overwrite_input(tmp_path, capsys):
    (tmp_path / "part-0.csv").write_text("label,dimension,mad\n")
    assert main(["grade", f"{tmp_path}/part-0.csv", f"file://{tmp_path}/"]) == 1
    assert "would replace the input" in capsys.readouterr().err
    assert (tmp_path / "part-0.csv").exists()


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "nonconforming_spells" in capsys.readouterr().out
