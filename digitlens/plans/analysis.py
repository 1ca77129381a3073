"""The main jobs: compute and write test results, summaries and verdicts from downloads or quotes."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from digitlens.dimensions import D1, D2, D3, D12, DIMENSIONS
from digitlens.functions.laws import dimension_attribute
from digitlens.functions.literals import recode
from digitlens.functions.text import series_label
from digitlens.operators.conformity import TEST_STATISTICS, verdicts
from digitlens.plans.ingest import (
    compute_download_status,
    filter_downloads_by_symbol,
    raw_quotes,
    store_lines,
    get_watched_symbols,
)
from digitlens.plans.inputs import QUOTE_MEASURES, SERIES, compute_quote_tests
from digitlens.sources.feeds import (
    HISTORY_START,
    get_clean_and_corrupt_lines,
    has_valid_close,
)
from digitlens.sources.folders import materialize, resolve_output_folder
from digitlens.sources.stores import Store, WriteFailed
from digitlens.sources.tables import read_table

log = logging.getLogger(__name__)

# Dimensions whose chi-square tests appear in the results table, keyed by column suffix.
RESULT_DIMENSIONS = {"1": D1, "12": D12, "2": D2, "3": D3}
HEADLINE_COLUMNS = ("symbol", "column", "chi_1", "p_1", "mad_1")


def build_results_table(
    quotes: DataFrame, run_time: dt.datetime | None = None
) -> DataFrame:
    """Build the results table from ``quotes``, testing only the ``RESULT_DIMENSIONS``."""
    return build_results_from_tests(
        compute_quote_tests(quotes, list(RESULT_DIMENSIONS.values())), run_time
    )


def build_results_from_tests(
    tests: DataFrame, run_time: dt.datetime | None = None
) -> DataFrame:
    """Pivot to one row per series: four chi-square tests, the first-digit MAD and a timestamp.

    The timestamp is computed once, so all rows of a run share the same value.
    """
    column_specs = [
        (f"{prefix}_{suffix}", statistic, dimension)
        for suffix, dimension in RESULT_DIMENSIONS.items()
        for prefix, statistic in (("chi", "chi_stat"), ("p", "p_value"))
    ]
    columns = (
        expr(f"max(IF(dimension = '{dimension.id}', {statistic}, NULL)) AS {name}")
        for name, statistic, dimension in [*column_specs, ("mad_1", "mad", D1)]
    )
    timestamp = (run_time or dt.datetime.now()).strftime("%Y-%m-%d %H:%M:%S")
    return (
        tests.groupBy(*SERIES)
        .agg(*columns)
        .withColumnRenamed("measure", "column")
        .withColumn("run_time", lit(timestamp))
    )


@dataclass(frozen=True)
class AnalysisStores:
    """Output locations for a run from downloads. Fields after ``results`` are for the full report.

    ``lines`` is a directory for the raw quotes and the corrupt lines. If ``raw`` is set, the raw
    quotes are written there as well. Summaries and verdicts are always written as CSV.
    """

    status: Store
    lines: Store
    raw: Store | None
    results: Store
    bands: Store
    decimal_page: Store
    base_page: Store
    summaries_path: str
    verdicts_path: str

    @classmethod
    def under(
        cls,
        base_dir: str,
        sink_format: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> AnalysisStores:
        """Build the default layout under ``base_dir``: JSON for results, Parquet for other stores.

        If ``sink_format`` is set, the raw quotes, results, bands and pages are written in that
        format with ``options``. A ``{table}`` placeholder in an option value is replaced by the
        table name. Sinks addressed that way, such as databases, get no path.
        """
        options = options or {}
        if options and not sink_format:
            raise ValueError("name the format to which the sink options belong")
        has_table_placeholder = any("{table}" in value for value in options.values())

        def build_sink(name: str, default_format: str = "parquet") -> Store:
            sink_options = {
                key: value.replace("{table}", name) for key, value in options.items()
            }
            path = None if has_table_placeholder else f"{base_dir}/{name}"
            return Store(path, sink_format or default_format, sink_options)

        return cls(
            status=Store(f"{base_dir}/ingest_status"),
            lines=Store(f"{base_dir}/ingested"),
            raw=build_sink("raw_quotes") if sink_format else None,
            results=build_sink("results", "json"),
            bands=build_sink("bands"),
            decimal_page=build_sink("decimal_report"),
            base_page=build_sink("base_comparison"),
            summaries_path=f"{base_dir}/summaries",
            verdicts_path=f"{base_dir}/verdicts",
        )


@dataclass(frozen=True)
class LoadedDownloads:
    """Ingestion output: the clean ``bars``, per-symbol ``status`` and any raw table write error."""

    status: DataFrame
    clean_rows: int
    raw_error: str | None
    bars: DataFrame


@dataclass(frozen=True)
class AnalysisRun(LoadedDownloads):
    """The ingestion output of a run, plus the ``results`` that it wrote."""

    results: DataFrame


def load_downloads(
    downloads: DataFrame,
    symbols: DataFrame | Sequence[str],
    stores: AnalysisStores,
    start: dt.date = HISTORY_START,
) -> LoadedDownloads:
    """Parse the downloads of ``symbols`` once, and write their lines from ``start`` onwards.

    The status table, which holds each symbol's row count or failure, is computed from the stored
    lines. If writing the lines fails, the error is reported and they are re-parsed on each use.
    """
    if not isinstance(symbols, DataFrame):
        symbol_rows = [(symbol,) for symbol in dict.fromkeys(symbols)]
        symbols = downloads.sparkSession.createDataFrame(symbol_rows, "symbol string")
    requested = filter_downloads_by_symbol(downloads, symbols)

    lines = get_clean_and_corrupt_lines(requested, start)
    raw_error = None
    try:
        lines = store_lines(lines, stores.lines)
        if stores.raw:
            stores.raw.replace(raw_quotes(lines))
    except WriteFailed as error:
        raw_error = str(error)
        log.warning("going on without a stored raw table")

    status = stores.status.publish(compute_download_status(requested, lines, symbols))
    clean_rows, failed_count = status.selectExpr(
        "coalesce(sum(clean_rows), 0)", "count_if(status <> 'ok')"
    ).first()
    log.info(
        "%d clean rows in total; %d symbols failed or are missing",
        clean_rows,
        failed_count,
    )
    log.info("each symbol's row count or failure is in %s", stores.status)
    return LoadedDownloads(status, clean_rows, raw_error, raw_quotes(lines))


def analyse_downloads(
    downloads: DataFrame,
    symbols: DataFrame | Sequence[str],
    stores: AnalysisStores,
    start: dt.date = HISTORY_START,
) -> AnalysisRun:
    """Run ``load_downloads`` for ``symbols``, then compute and write their test results."""
    loaded = load_downloads(downloads, symbols, stores, start)
    results = stores.results.publish(build_results_table(loaded.bars), verify=True)
    return AnalysisRun(**vars(loaded), results=results)


def export_summaries(
    tests: DataFrame, keys: Sequence[str], output_path: str
) -> DataFrame:
    """Write test statistics to the CSV used for grading, then read them back and return them.

    The file identifies each series by a ``label`` and each dimension by its English name.
    """
    summaries = tests.select(
        *keys,
        dimension_attribute(lambda dim: dim.name).alias("dimension"),
        series_label(keys).alias("label"),
        *TEST_STATISTICS,
    )
    id_by_name = {dim.name: dim.id for dim in DIMENSIONS}
    stored = Store(output_path, "csv").publish(summaries)
    return stored.withColumn("dimension", expr(recode("dimension", id_by_name)))


def export_verdicts(
    table: DataFrame, keys: Sequence[str], measures: Sequence[str], output_path: str
) -> DataFrame:
    """Grade every series in ``table``, and write its ``label`` and ``final_grade`` as CSV.

    Returns the verdicts with their keys and supporting statistics.
    """
    verdicts_df = materialize(verdicts(table, keys, measures))
    label = series_label([*keys, "measure"]).alias("label")
    Store(output_path, "csv").replace(verdicts_df.select(label, "final_grade"))
    return verdicts_df


def quote_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test every symbol's closing prices and volumes, and overwrite the stored results.

    Writes one JSON document per series. Returns the documents read back, with the count verified.
    """
    store = AnalysisStores.under(resolve_output_folder(spark, output_dir)).results
    return store.publish(
        build_results_table(read_table(spark, data_dir, "quotes")), verify=True
    )


def results_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rows: int = 3
) -> DataFrame:
    """Write all results, then return the first few documents to confirm they are readable."""
    store = AnalysisStores.under(resolve_output_folder(spark, output_dir)).results
    stored = store.publish(build_results_table(read_table(spark, data_dir, "quotes")))
    return stored.select(*HEADLINE_COLUMNS).orderBy("symbol", "column").limit(rows)


def downloads_to_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = HISTORY_START,
) -> DataFrame:
    """Run the end-to-end analysis for the watched symbols, from downloaded files to stored results.

    Applies the cleaning of ``quotes_ingest`` and the tests of ``quote_analysis``. A failed symbol
    has no results and does not affect the others. Use ``analyse_downloads`` for custom symbols and
    stores.
    """
    symbols = get_watched_symbols(read_table(spark, data_dir, "listings"))
    stores = AnalysisStores.under(resolve_output_folder(spark, output_dir))
    downloads = read_table(spark, data_dir, "downloads")
    return analyse_downloads(downloads, symbols, stores, start).results


def summary_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all seven digit tests on every quote series, and export the statistics for grading.

    ``n`` differs by dimension, because short values have no second or third digit. Where it is 0,
    the statistics are null. The export is the CSV that ``grade_summary_csv`` reads.
    """
    tests = compute_quote_tests(read_table(spark, data_dir, "quotes"))
    return export_summaries(
        tests, SERIES, f"{resolve_output_folder(spark, output_dir)}/summaries"
    )


def quotes_to_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test raw quotes on all seven dimensions and write one verdict per series as CSV.

    ``n`` and ``mad_1`` refer to the first digit. ``grades`` has a letter for each of d1, oct1,
    hex1, d12, d2, d3 and d123: C, A or N, or - where no value has that digit.
    """
    quotes = read_table(spark, data_dir, "quotes").filter(has_valid_close())
    output_path = f"{resolve_output_folder(spark, output_dir)}/verdicts"
    verdicts_df = export_verdicts(quotes, ["symbol"], QUOTE_MEASURES, output_path)
    return verdicts_df.select(series_label(SERIES).alias("label"), "*").drop(*SERIES)


JOBS = (
    quote_analysis,
    results_preview,
    downloads_to_results,
    summary_stats,
    quotes_to_verdicts,
)
