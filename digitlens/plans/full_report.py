"""End-to-end pipeline from downloaded files to all output tables, report pages and verdicts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from digitlens.dimensions import D1
from digitlens.functions.grades import band, severity, severity_label
from digitlens.operators.conformity import goodness_of_fit
from digitlens.plans.analysis import (
    AnalysisStores,
    export_summaries,
    load_downloads,
    build_results_from_tests,
)
from digitlens.plans.grading import grade_summary_csv
from digitlens.plans.ingest import get_watched_symbols
from digitlens.plans.inputs import SERIES, quote_histogram
from digitlens.plans.reports import base_page, decimal_page
from digitlens.sources.feeds import HISTORY_START
from digitlens.sources.folders import materialize, resolve_output_folder
from digitlens.sources.tables import read_table


def build_full_report(
    downloads: DataFrame,
    symbols: DataFrame | Sequence[str],
    stores: AnalysisStores,
    start: dt.date = HISTORY_START,
) -> DataFrame:
    """Clean, test and grade the downloads for ``symbols``, overwriting every table in ``stores``.

    The downloads are parsed once and their digits counted once; later steps reuse that histogram.
    Returns each series' seven test results, read back from storage, with its band and verdict.
    """
    bars = load_downloads(downloads, symbols, stores, start).bars
    histogram = materialize(quote_histogram(bars)).repartition(*SERIES)
    stores.decimal_page.replace(decimal_page(histogram))
    stores.base_page.replace(base_page(histogram))

    tests = export_summaries(
        goodness_of_fit(histogram, SERIES), SERIES, stores.summaries_path
    )
    stores.results.publish(build_results_from_tests(tests), verify=True)
    first_digit_tests = tests.filter(tests.dimension == D1.id)
    bands = stores.bands.publish(
        first_digit_tests.select(*SERIES, "n", "mad", band().alias("band"))
    )
    verdicts = grade_summary_csv(
        bars.sparkSession, stores.summaries_path, stores.verdicts_path
    )
    return (
        tests.join(bands.select(*SERIES, "band"), list(SERIES))
        .join(verdicts, "label")
        .withColumn("severity", severity())
        .select(
            *(*SERIES, "dimension", "label", "n", "chi_stat", "p_value", "mad"),
            severity_label().alias("mad_grade"),
            "band",
            "final_grade",
        )
    )


def downloads_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = HISTORY_START,
) -> DataFrame:
    """Analyse and grade the downloads for the watched symbols in a single run.

    Writes each symbol's status, the raw quotes, the results, the bands, the data for both report
    pages, the summary CSV and the verdicts CSV. For custom symbols and stores, use
    ``build_full_report``, or ``analyse --report`` on the command line.
    """
    symbols = get_watched_symbols(read_table(spark, data_dir, "listings"))
    stores = AnalysisStores.under(resolve_output_folder(spark, output_dir))
    return build_full_report(
        read_table(spark, data_dir, "downloads"), symbols, stores, start
    )


JOBS = (downloads_to_report,)
