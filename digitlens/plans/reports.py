"""Report datasets: extracted digits, histograms, chart data and test results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from digitlens.dimensions import DECIMAL_DIMENSIONS, FIRST_DIGIT_DIMENSIONS, Dimension
from digitlens.functions.grades import severity, severity_label
from digitlens.functions.laws import dimension_attribute
from digitlens.functions.text import caption, format_fixed_point, format_p_value
from digitlens.operators.conformity import with_band, with_goodness_of_fit
from digitlens.operators.histogram import (
    fill_missing_bins,
    with_expectation,
    with_chart_columns,
)
from digitlens.operators.series import read_digits, with_dimensions, with_signature
from digitlens.plans.inputs import (
    SERIES,
    TRADE_MEASURES,
    deduplicate_trades,
    quote_histogram,
    quote_tallies,
    compute_quote_tests,
    quote_values,
)
from digitlens.sources.tables import read_table

DEFAULT_SYMBOL = "ZOQFUND"

_DIGIT_COLUMNS = ("digits", "d1", "d12", "d123", "d2", "d3", "oct1", "hex1")
_CHART_COLUMNS = ("x", "xlab", "actual", "expected_p", "chi_stat", "p_value", "mad")


def digit_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the digit string and the seven digit dimensions from every valid close and volume.

    These are the row-level inputs to all quote tests, so any statistic can be traced back to its
    quotes. A digit is null when the string is too short to contain it.
    """
    values = quote_values(read_table(spark, data_dir, "quotes"), ["quote_id", "symbol"])
    return with_dimensions(with_signature(values)).select(
        *values.columns, *_DIGIT_COLUMNS
    )


def exact_digit_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the digits of each trade's shares and amount at full precision.

    Trades are deduplicated, and only positive values are used. Values are never cast to double,
    which would round 199999999999999.9999 to 200000000000000.
    """
    trades = deduplicate_trades(read_table(spark, data_dir, "trades"), *TRADE_MEASURES)
    signatures = read_digits(trades, ["trade_id"], TRADE_MEASURES)
    return with_dimensions(signatures).select("trade_id", "measure", *_DIGIT_COLUMNS)


def dense_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' observed counts and expected Benford counts for all 1,041 bins.

    Empty bins have a count of 0. ``n`` is the total for the dimension, and ``expected`` is ``n``
    times the probability ``expected_p``.
    """
    counts = quote_histogram(read_table(spark, data_dir, "quotes"))
    return fill_missing_bins(with_expectation(counts, SERIES), SERIES)


def _build_chart_data(counts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    filtered_counts = counts.filter(
        col("dimension").isin(*(dim.id for dim in dimensions))
    )
    return with_chart_columns(
        fill_missing_bins(with_goodness_of_fit(filtered_counts, SERIES), SERIES)
    )


def decimal_page(counts: DataFrame) -> DataFrame:
    """Build the ``decimal_report`` rows from a quote histogram."""
    return _build_chart_data(counts, DECIMAL_DIMENSIONS).select(
        *SERIES, "dimension", *_CHART_COLUMNS
    )


def base_page(counts: DataFrame) -> DataFrame:
    """Build the ``base_comparison`` rows from a quote histogram."""
    base = dimension_attribute(lambda dim: dim.base).alias("base")
    return _build_chart_data(counts, FIRST_DIGIT_DIMENSIONS).select(
        *SERIES, base, *_CHART_COLUMNS
    )


def decimal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data and test statistics for each series' five decimal dimensions.

    Rows within a series are contiguous and in domain order. The order of the series is undefined.
    """
    return decimal_page(
        quote_histogram(read_table(spark, data_dir, "quotes"), DECIMAL_DIMENSIONS)
    )


def base_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each series' first digits in bases 8, 10 and 16.

    Rows within a series are contiguous and in domain order, with a to f after 9.
    """
    return base_page(
        quote_histogram(read_table(spark, data_dir, "quotes"), FIRST_DIGIT_DIMENSIONS)
    )


def report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each test's statistics for the run report and the chart caption.

    P-values below 0.0001 use scientific notation. Text columns are null for tests with no values.
    """
    return compute_quote_tests(read_table(spark, data_dir, "quotes")).select(
        *SERIES,
        "dimension",
        format_fixed_point("chi_stat", 2).alias("chi_text"),
        format_p_value("p_value", 6).alias("p_text"),
        format_fixed_point("mad", 6).alias("mad_text"),
        caption().alias("caption"),
    )


def symbol_lookup(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return graded test results for one symbol. The symbol filter is pushed down to the scan."""
    quotes = read_table(spark, data_dir, "quotes").filter(col("symbol") == symbol)
    return (
        compute_quote_tests(quotes)
        .withColumn("severity", severity())
        .withColumn("mad_grade", severity_label())
        .select("measure", "dimension", "n", "chi_stat", "p_value", "mad", "mad_grade")
    )


def first_digit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each quote series into one of four conformity bands by its first-digit MAD.

    This is the cheapest screening job: it needs one scan and nine counters per series.
    """
    counts = quote_tallies(read_table(spark, data_dir, "quotes"))
    return with_band(counts).select(*SERIES, "n", "mad", "band")


JOBS = (
    digit_extraction,
    exact_digit_extraction,
    dense_histogram,
    decimal_report,
    base_comparison,
    report_text,
    symbol_lookup,
    first_digit_band,
)
