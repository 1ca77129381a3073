"""Jobs that ingest the quote feeds into raw tables and report on the ingested data."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    first,
    lag,
    lead,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
)

from digitlens.functions.statistics import chi_square_tail
from digitlens.functions.tally import FIRST_DIGIT_COUNTS, DigitCounts
from digitlens.operators.joins import Lookup
from digitlens.plans.inputs import SERIES, quote_tallies
from digitlens.sources.feeds import (
    BAR_COLUMNS,
    HISTORY_START,
    clean_bars,
    get_clean_and_corrupt_lines,
    parse_download_lines,
    explode_price_frames,
    has_valid_close,
)
from digitlens.sources.folders import materialize, resolve_output_folder
from digitlens.sources.stores import TABLE_COLUMN, Store
from digitlens.sources.tables import read_table

log = logging.getLogger(__name__)


def get_watched_symbols(listings: DataFrame) -> DataFrame:
    """Return the symbols to ingest."""
    return listings.filter("watched").select("symbol")


def filter_downloads_by_symbol(downloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame of download attempts to ``symbols``."""
    return Lookup(symbols, ["symbol"]).join(downloads, "left_semi")


def read_watched_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the download attempts for the watched symbols."""
    symbols = get_watched_symbols(read_table(spark, data_dir, "listings"))
    return filter_downloads_by_symbol(read_table(spark, data_dir, "downloads"), symbols)


def store_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Write ``lines`` to the ``raw_quotes`` and ``corrupt_lines`` tables and read them back.

    Both tables are written in a single pass, so no download is parsed twice.
    """
    target_table = expr("IF(corrupt, 'corrupt_lines', 'raw_quotes')")
    stored = store.publish_tables(
        lines.withColumn(TABLE_COLUMN, target_table).drop("corrupt")
    )
    return stored.withColumn("corrupt", col(TABLE_COLUMN) == "corrupt_lines").drop(
        TABLE_COLUMN
    )


def raw_quotes(lines: DataFrame) -> DataFrame:
    """Select the clean bars from the output of ``get_clean_and_corrupt_lines``."""
    return lines.filter("NOT corrupt").select(*BAR_COLUMNS)


def compute_download_status(
    downloads: DataFrame, lines: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return the download status, attempt counts and line counts for each of ``symbols``.

    The status is 'missing' if there were no attempts, 'failed' if all attempts failed and 'ok'
    otherwise, even with no clean rows. ``last_error`` is the message of the latest failed attempt.
    """
    failure_sort_key = "IF(error IS NULL, NULL, struct(fetched_at, download_id))"
    attempt_stats = downloads.groupBy("symbol").agg(
        expr("count(*) AS attempts"),
        expr("count(error) AS failed_attempts"),
        expr(f"max_by(error, {failure_sort_key}) AS last_error"),
    )
    line_counts = lines.groupBy("symbol").agg(
        expr("count_if(NOT corrupt) AS clean_rows"),
        expr("count_if(corrupt) AS corrupt_lines"),
    )
    count_columns = ["attempts", "failed_attempts", "clean_rows", "corrupt_lines"]
    status = """CASE WHEN attempts = 0 THEN 'missing'
                     WHEN attempts = failed_attempts THEN 'failed' ELSE 'ok' END AS status"""
    return (
        symbols.join(
            attempt_stats.join(line_counts, "symbol", "left"), "symbol", "left"
        )
        .fillna(0, count_columns)
        .selectExpr("symbol", status, *count_columns, "last_error")
    )


def read_quote_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the uncleaned bars of the three feeds, keyed by feed name."""
    return {
        "downloads": parse_download_lines(read_watched_downloads(spark, data_dir)),
        "price_frames": explode_price_frames(
            read_table(spark, data_dir, "price_frames")
        ),
        "quotes": read_table(spark, data_dir, "quotes"),
    }


def union_feeds(
    feeds: Mapping[str, DataFrame], start: dt.date = HISTORY_START
) -> DataFrame:
    """Union the clean bars of all ``feeds``, tagged with the feed name, without deduplicating."""
    tagged_feeds = (
        clean_bars(bars, start).withColumn("feed", lit(name))
        for name, bars in feeds.items()
    )
    return reduce(DataFrame.unionByName, tagged_feeds)


def quotes_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = HISTORY_START,
) -> DataFrame:
    """Overwrite the raw quotes table with the clean lines of the watched symbols' downloads.

    Failed downloads are skipped, and corrupt lines are quarantined in a separate table. Duplicate
    lines and overlapping downloads are retained. Returns the raw table, read back from storage.
    """
    lines = get_clean_and_corrupt_lines(read_watched_downloads(spark, data_dir), start)
    raw_df = raw_quotes(
        store_lines(
            lines, Store(f"{resolve_output_folder(spark, output_dir)}/ingested")
        )
    )
    log.info("wrote %d rows of raw quotes", raw_df.count())
    return raw_df


def ingest_status(
    spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START
) -> DataFrame:
    """Report the download status, row counts and last error for each watched symbol.

    ``clean_rows`` sums to the row count of ``quotes_ingest``. See ``compute_download_status`` for
    the other columns.
    """
    symbols = get_watched_symbols(read_table(spark, data_dir, "listings"))
    downloads = filter_downloads_by_symbol(
        read_table(spark, data_dir, "downloads"), symbols
    )
    return compute_download_status(
        downloads, get_clean_and_corrupt_lines(downloads, start), symbols
    )


def find_missing_date_ranges(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find the ranges of consecutive trading days with no bar for each of ``symbols``.

    The trading calendar is the set of dates in ``bars``. A sentinel end day is appended for each
    symbol, so every gap directly precedes a row. The calendar size bounds both windows.
    """
    symbol_days = materialize(
        bars.select("symbol", unix_date("date").alias("day")).distinct()
    )
    sentinel_day = lit(2**31 - 1)
    days = symbol_days.union(symbols.select("symbol", sentinel_day))
    calendar_window = Window.orderBy("day")
    calendar = (
        days.select("day")
        .distinct()
        .select(
            "day",
            row_number().over(calendar_window).alias("number"),
            first("day").over(calendar_window).alias("opening"),
            lag("day").over(calendar_window).alias("before"),
            lead("day").over(calendar_window).alias("after"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    is_first = lag("day").over(symbol_window).isNull()
    is_sentinel = col("day") == sentinel_day
    gap_kind = (
        when(is_first & is_sentinel, "all")
        .when(is_first, "before")
        .when(is_sentinel, "after")
    )
    first_missing = coalesce(lag("after").over(symbol_window), "opening")
    missing_days = col("number") - lag("number", 1, 0).over(symbol_window) - 1
    return (
        days.join(broadcast(calendar), "day")
        .select(
            "symbol",
            date_from_unix_date(first_missing).alias("first_missing"),
            date_from_unix_date("before").alias("last_missing"),
            missing_days.cast("long").alias("missing_days"),
            gap_kind.otherwise("inside").alias("kind"),
        )
        .filter("missing_days > 0")
    )


def download_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = HISTORY_START,
) -> DataFrame:
    """Write the ranges of trading days missing from each watched symbol's downloads.

    A trading day is a date on which any watched symbol has a clean line. ``kind`` indicates whether
    a gap falls before, inside or after the symbol's history, or covers the whole calendar.
    """
    symbols = get_watched_symbols(read_table(spark, data_dir, "listings"))
    bars = clean_bars(
        parse_download_lines(read_watched_downloads(spark, data_dir)), start
    )
    store = Store(f"{resolve_output_folder(spark, output_dir)}/download_gaps")
    return store.publish(find_missing_date_ranges(bars, symbols))


def ohlcv_project(
    spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START
) -> DataFrame:
    """Flatten the date-indexed price series into clean bars, tagged with their symbol.

    A bar is kept if it is dated ``start`` or later and has a valid close. Duplicate dates and
    overlapping series are retained, and the adjusted price is dropped.
    """
    return clean_bars(
        explode_price_frames(read_table(spark, data_dir, "price_frames")), start
    )


def union_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = HISTORY_START,
) -> DataFrame:
    """Overwrite the combined raw table with the clean bars of all three quote feeds.

    Only the downloads feed is limited to watched symbols. Returns the table, read back from storage.
    """
    store = Store(f"{resolve_output_folder(spark, output_dir)}/combined_quotes")
    return store.publish(union_feeds(read_quote_feeds(spark, data_dir), start))


def feed_comparison(
    spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START
) -> DataFrame:
    """Test whether each feed's first-digit distribution for a series differs from the other feeds'.

    Rounded, adjusted or corrupt values in one feed would make a verdict depend on the source.
    Because prices drift, only months in which the series appears in multiple feeds are compared.
    ``gap`` is the mean absolute difference of the nine digit proportions, and ``chi_stat`` is
    Pearson's chi-square statistic for homogeneity. ``df`` is the number of distinct digits observed
    minus one, and ``p_value`` is null if only one digit is observed.
    """
    bars = union_feeds(read_quote_feeds(spark, data_dir), start)
    bars_with_month = bars.withColumn("month", trunc("date", "month"))
    monthly_counts = quote_tallies(bars_with_month, ["symbol", "feed", "month"])
    pooled = DigitCounts.named("all_")
    series_window = Window.partitionBy(*SERIES)
    totals = {
        f"all_{column}": F.sum(column).over(series_window)
        for column in FIRST_DIGIT_COUNTS.columns
    }
    return (
        monthly_counts.repartition(*SERIES)
        .withColumn("feeds", F.count("*").over(Window.partitionBy(*SERIES, "month")))
        .filter("feeds > 1")
        .groupBy(*SERIES, "feed")
        .agg(expr("count(*) AS months"), *FIRST_DIGIT_COUNTS.pool())
        .withColumns(totals)
        .select(
            *SERIES,
            "feed",
            "months",
            "n",
            expr("all_n - n AS other_n"),
            FIRST_DIGIT_COUNTS.mad(against=pooled - FIRST_DIGIT_COUNTS).alias("gap"),
            FIRST_DIGIT_COUNTS.homogeneity(pooled).alias("chi_stat"),
            expr(
                f"{' + '.join(f'int({count} > 0)' for count in pooled.counts)} - 1 AS df"
            ),
        )
        .withColumn("p_value", chi_square_tail())
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed and clean quote counts and the clean date range, per symbol and in total.

    The total is aggregated separately from the per-symbol rows, because a rollup of an empty table
    would produce no total row.
    """
    quotes = read_table(spark, data_dir, "quotes")
    per_symbol = (
        quotes.withColumn("clean_date", when(has_valid_close(), col("date")))
        .groupBy("symbol")
        .agg(
            expr("count(*) AS landed_rows"),
            expr("count(clean_date) AS clean_rows"),
            expr("min(clean_date) AS first_date"),
            expr("max(clean_date) AS last_date"),
        )
    )
    total_row = per_symbol.selectExpr(
        "true AS is_total",
        "coalesce(sum(landed_rows), 0) AS landed_rows",
        "coalesce(sum(clean_rows), 0) AS clean_rows",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    )
    symbol_rows = per_symbol.selectExpr("false AS is_total", "*")
    return symbol_rows.unionByName(total_row, allowMissingColumns=True)


JOBS = (
    quotes_ingest,
    ingest_status,
    download_gaps,
    ohlcv_project,
    union_batches,
    feed_comparison,
    row_counts,
)
