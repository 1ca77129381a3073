"""Tests for job side effects (output tables and logs) and write failure handling."""

import csv
import datetime as dt
import json
import logging
from dataclasses import replace
from types import SimpleNamespace

import pytest

from digitlens.functions.grades import CLOSE
from digitlens.plans import analysis, full_report, grading, ingest, reports, validation
from digitlens.sources.folders import SHARED_FOLDER_SETTING, resolve_output_folder
from digitlens.sources.stores import SINGLE_LINE_CSV_OPTIONS, Store, WriteFailed
from digitlens.sources.tables import SchemaMismatchError, read_table
from tests.awkward_tables import EDGE_CASE_LABELS
from tests.support import assert_same_rows, frame, collect_sorted_tuples, write_table


@pytest.fixture
def downloaded(spark, tmp_path):
    """Write synthetic downloads that contain a deliberately truncated CSV line."""
    body = (
        "Date,Open\n1999-05-05,1,1,1,1,1,1\n2020-01-02,1,1,1,12.5,1,300\n2020-01-03,1,1"
    )
    attempts = [
        ("GOOD", None, body),
        ("DOWN", "timed out", body),
        ("IGNORED", None, body),
    ]
    fetched_at = dt.datetime(2025, 1, 1)
    rows = [
        {
            "download_id": i,
            "symbol": symbol,
            "fetched_at": fetched_at,
            "error": error,
            "body": text,
        }
        for i, (symbol, error, text) in enumerate(attempts)
    ]
    write_table(
        tmp_path, "listings", [{"symbol": s, "watched": True} for s in ("GOOD", "DOWN")]
    )
    return write_table(tmp_path, "downloads", rows)


@pytest.fixture
def reported(caplog):
    caplog.set_level(logging.INFO, "digitlens")
    return caplog


@pytest.mark.parametrize("kind", ["csv", "json", "parquet", "orc"])
def test_store_round_trips_rows_and_overwrites_existing_data(spark, tmp_path, kind):
    store = Store(f"{tmp_path}/table", kind)
    schema = "label string, p double"
    df = frame(
        spark, schema, [(label, 1.2345678901234567e-299) for label in EDGE_CASE_LABELS]
    )
    assert store.replace(frame(spark, schema, [("old", None)])) == 1
    assert collect_sorted_tuples(
        store.publish(df, verify=True)
    ) == collect_sorted_tuples(df)
    assert store.publish(df.limit(0), verify=True).isEmpty()


def test_store_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(WriteFailed, match="notes.txt"):
        Store(str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_outputs_default_to_shared_folder(spark):
    folders = {resolve_output_folder(spark), resolve_output_folder(spark)}
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or ""
    assert len(folders) == 2 and all(
        folder.startswith(shared_folder) for folder in folders
    )


def test_cluster_session_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        resolve_output_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_ingest_quarantines_corrupt_lines_and_overwrites_table(
    spark, downloaded, reported
):
    initial_load = ingest.quotes_ingest(
        spark, downloaded, downloaded, start=dt.date(1990, 1, 1)
    )
    assert initial_load.count() == 2
    assert collect_sorted_tuples(
        ingest.quotes_ingest(spark, downloaded, downloaded)
    ) == [(dt.date(2020, 1, 2), 1.0, 1.0, 1.0, 12.5, 300.0, "GOOD")]
    corrupt_lines = spark.read.parquet(f"{downloaded}/ingested/table=corrupt_lines")
    (line,) = corrupt_lines.select("download_id", "symbol", "line").collect()
    assert tuple(line) == (0, "GOOD", "2020-01-03,1,1")
    assert "wrote 1 rows" in reported.messages[-1]


def test_union_batches_tolerates_empty_feeds(spark, downloaded):
    for name in ("quotes", "price_frames"):
        write_table(downloaded, name, [])
    combined = ingest.union_batches(spark, downloaded, downloaded)
    assert collect_sorted_tuples(combined.select("feed")) == [("downloads",)]


@pytest.mark.parametrize("broken", ["lines", "raw"])
def test_analysis_continues_after_failed_raw_write(spark, downloaded, reported, broken):
    default_stores = analysis.AnalysisStores.under(downloaded)
    stores = replace(default_stores, **{broken: Store(None, "no_such_format")})
    downloads = read_table(spark, downloaded, "downloads")
    run = analysis.analyse_downloads(
        downloads, ["GOOD", "DOWN", "ABSENT", "GOOD"], stores
    )

    assert "no_such_format" in run.raw_error and "could not write" in reported.text
    assert run.clean_rows == 1
    assert collect_sorted_tuples(
        run.status.select("symbol", "status", "last_error")
    ) == [
        ("ABSENT", "missing", None),
        ("DOWN", "failed", "timed out"),
        ("GOOD", "ok", None),
    ]
    assert collect_sorted_tuples(run.results.select("symbol", "column")) == [
        ("GOOD", "close"),
        ("GOOD", "volume"),
    ]


def test_full_report_outputs_match_individual_jobs(spark, awkward_dir, downloaded):
    report_dir = f"{downloaded}/report"
    full_report.downloads_to_report(spark, downloaded, report_dir)
    report = full_report.downloads_to_report(spark, awkward_dir, report_dir)
    stores = analysis.AnalysisStores.under(report_dir)
    raw_quotes = spark.read.parquet(f"{stores.lines.path}/table=raw_quotes")
    raw_quotes.write.parquet(f"{downloaded}/quotes.parquet")

    for store, job in [
        (stores.bands, reports.first_digit_band),
        (stores.decimal_page, reports.decimal_report),
        (stores.base_page, reports.base_comparison),
        (stores.results, analysis.quote_analysis),
    ]:
        expected = job(spark, downloaded).drop("run_time")
        assert_same_rows(store.read(spark, expected.schema), expected)
    verdicts = Store(stores.verdicts_path, "csv").read(spark)
    assert_same_rows(verdicts, report.select("label", "final_grade").distinct())


def test_single_line_csv_is_read_into_multiple_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "large.csv").write_text("label,mad\n" + '"a,b",0.001\n' * 500)
    unsplit_df, split_df = (
        Store(str(tmp_path), "csv", options).read(spark)
        for options in ({}, SINGLE_LINE_CSV_OPTIONS)
    )
    assert unsplit_df.rdd.getNumPartitions() == 1 < split_df.rdd.getNumPartitions()
    assert_same_rows(split_df, unsplit_df)


def test_null_keys_produce_distinct_labels(spark, tmp_path):
    df = frame(spark, "a string, b string, v int", [(None, "x", 1), ("x", None, 2)])
    verdicts = analysis.export_verdicts(df, ["a", "b"], ["v"], str(tmp_path))
    assert collect_sorted_tuples(verdicts.select("a", "b", "measure")) == [
        ("x", None, "v"),
        (None, "x", "v"),
    ]
    labels = Store(str(tmp_path), "csv").read(spark).select("label")
    assert collect_sorted_tuples(labels) == [("<null> x v",), ("x <null> v",)]


def test_quote_analysis_writes_one_timestamped_document_per_series(
    spark, tiny_dir, tmp_path
):
    start_time = dt.datetime.now().replace(microsecond=0)
    count = analysis.quote_analysis(spark, tiny_dir, str(tmp_path)).count()
    files = (tmp_path / "results").glob("part-*")
    documents = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    (run_time,) = {document["run_time"] for document in documents}
    assert len(documents) == count
    assert (
        start_time
        <= dt.datetime.strptime(run_time, "%Y-%m-%d %H:%M:%S")
        <= dt.datetime.now()
    )


def test_grading_exported_summaries_matches_direct_verdicts(
    spark, awkward_dir, tmp_path
):
    analysis.summary_stats(spark, awkward_dir, str(tmp_path))
    graded = grading.grade_summary_csv(
        spark, f"{tmp_path}/summaries", f"{tmp_path}/graded"
    )
    expected = analysis.quotes_to_verdicts(spark, awkward_dir, str(tmp_path))
    assert_same_rows(graded, expected.select("label", "final_grade"))
    assert_same_rows(graded, Store(f"{tmp_path}/verdicts", "csv").read(spark))


def test_grades_external_csv_and_reports_conflicts(spark, tmp_path, reported):
    names = [
        f"{digit}({base}进制)" for digit in ["第一位"] for base in ("十", "八", "十六")
    ]
    names += [f"{digit}(十进制)" for digit in ("前两位", "第二位", "第三位", "前三位")]
    rows = [
        ("0.001", "x", name, label) for label in ("sound", "torn") for name in names
    ]
    with open(tmp_path / "sent.csv", "w", newline="", encoding="utf-8") as file:
        header = ("mad", "note", "dimension", "label")
        csv.writer(file).writerows([header, *rows, ("0.5", "", names[0], "torn")])

    grading.grade_summary_csv(spark, f"{tmp_path}/sent.csv", f"{tmp_path}/out")
    assert collect_sorted_tuples(spark.table("digit_verdicts")) == [
        ("sound", CLOSE),
        ("torn", None),
    ]
    assert spark.table("digit_summaries").count() == 15
    conflicts = Store(f"{tmp_path}/out_conflicts", "csv").read(spark)
    assert collect_sorted_tuples(conflicts) == [("torn", "-CCCCCC", "1")]
    assert "1 labels have rows that disagree" in reported.text


def test_every_quote_is_accepted_once_or_quarantined(
    spark, awkward_dir, tmp_path, reported
):
    quarantined = validation.quote_validation(spark, awkward_dir, str(tmp_path))
    accepted = spark.read.parquet(f"{tmp_path}/checked_quotes/table=accepted")
    rejected = quarantined.filter("reasons <> 'repeated'")
    quotes = read_table(spark, awkward_dir, "quotes")
    assert accepted.dtypes == [
        *quotes.dtypes,
        ("copies", "bigint"),
        ("reasons", "string"),
    ]
    output_ids = accepted.select("quote_id").union(rejected.select("quote_id"))
    assert_same_rows(output_ids, quotes.select("quote_id").distinct())
    assert f"'repeated': {quarantined.filter('copies > 1').count()}" in reported.text


def test_quote_validation_raises_on_schema_mismatch(spark, tiny_dir, tmp_path):
    quotes = read_table(spark, tiny_dir, "quotes")
    invalid_quotes = quotes.withColumn("close", quotes.close.cast("string")).drop("low")
    invalid_quotes.write.parquet(f"{tmp_path}/quotes.parquet")
    with pytest.raises(
        SchemaMismatchError, match="low .* missing; close .* double but is string"
    ):
        validation.quote_validation(spark, str(tmp_path))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_invalid_summary_rows_are_quarantined_unmodified(
    spark, settings, tmp_path, adaptive
):
    settings({"spark.sql.adaptive.enabled": adaptive})
    first_digit = "First Digit (Decimal)"
    second_digit = "Second Digit (Decimal)"
    invalid_rows = [
        ("", first_digit, "0.001", "unlabelled"),
        ("a", first_digit, "0.001", "conflicting"),
        ("a", first_digit, "NA", "unreadable"),
        ("a", "Ninth Digit", "0.001", "unknown"),
        ("a", "第一位(十进制)", "0.02", "conflicting"),
        (None, first_digit, "0.001", "unlabelled"),
    ]
    valid_rows = [
        ("a", second_digit, "0.001"),
        ("a", second_digit, "0.002"),
        ("b", first_digit, "0.02"),
    ]
    columns = ("label", "dimension", "mad")
    write_table(
        tmp_path,
        "mad_summaries",
        [dict(zip(columns, row)) for row in invalid_rows + valid_rows],
    )
    validation.summary_validation(spark, str(tmp_path), str(tmp_path))
    quarantined = spark.read.parquet(f"{tmp_path}/quarantined_summaries")
    assert collect_sorted_tuples(quarantined.select(*columns, "reason")) == invalid_rows
