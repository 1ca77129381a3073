"""Row filters and series definitions shared by the quote and trade jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from digitlens.dimensions import DIMENSIONS, Dimension
from digitlens.functions.digits import exact_first_digit, is_finite_positive
from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.operators.conformity import fit_signatures
from digitlens.operators.histogram import histogram
from digitlens.operators.ranking import latest
from digitlens.operators.series import (
    DigitReader,
    read_as_doubles,
    series_values,
    aggregate_first_digit_counts,
    with_first_digit,
)
from digitlens.sources.feeds import has_valid_close

QUOTE_MEASURES = ("close", "volume")
TRADE_MEASURES = ("shares", "amount")

# Key columns of a quote series. Symbol matching is case- and whitespace-sensitive.
SERIES = ("symbol", "measure")
# Key columns of a bar. The date comes first so that bars sorted by key are stored in date order.
DAILY_BAR_KEYS = ("date", "symbol")
VERSION_ORDER = ("fetched_at", "quote_id")

UNKNOWN = "unknown"

_QUOTE_READER = DigitReader(QUOTE_MEASURES, read_as_doubles)


def quote_values(quotes: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return the usable closes and volumes of quotes with a valid close, retaining duplicates."""
    return series_values(quotes.filter(has_valid_close()), keys, QUOTE_MEASURES)


def quote_tallies(quotes: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Count the first digits in each series of ``quote_values``."""
    return aggregate_first_digit_counts(quote_values(quotes, keys), [*keys, "measure"])


def quote_histogram(
    quotes: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Build the digit histogram of each symbol's closes and volumes."""
    return histogram(
        quotes.filter(has_valid_close()), ["symbol"], dimensions, _QUOTE_READER
    )


def compute_quote_tests(
    quotes: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Compute goodness-of-fit statistics per dimension for each symbol's closes and volumes."""
    return fit_signatures(
        quotes.filter(has_valid_close()), ["symbol"], dimensions, _QUOTE_READER
    )


def with_quote_year(quotes: DataFrame) -> DataFrame:
    """Add ``quote_year``, the year of the trading date, regardless of when the quote arrived."""
    return quotes.selectExpr("*", "year(date) AS quote_year")


def filter_usable_volumes(quotes: DataFrame) -> DataFrame:
    """Return the quotes with a valid close and a finite, positive volume."""
    return quotes.filter(has_valid_close() & is_finite_positive("volume"))


def volume_digits(quotes: DataFrame) -> DataFrame:
    """Apply ``filter_usable_volumes`` and add the first digit of the volume as ``d1``."""
    return with_first_digit(filter_usable_volumes(quotes), "volume")


def volume_tallies(quotes: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Count the first digits of quote volumes, grouped by ``keys``."""
    return volume_digits(quotes).groupBy(*keys).agg(*FIRST_DIGIT_COUNTS.count())


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes to the latest version per symbol and date, whether or not it is valid."""
    return latest(quotes, DAILY_BAR_KEYS, VERSION_ORDER)


def with_listing(
    per_symbol: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """Add string ``columns`` from ``listings``, using 'unknown' for nulls and unlisted symbols.

    This is a plain left join, intended for input already aggregated to a few rows per symbol.
    """
    joined = per_symbol.join(listings.select("symbol", *columns), "symbol", "left")
    return joined.fillna(UNKNOWN, list(columns))


def deduplicate_trades(trades: DataFrame, *columns: str) -> DataFrame:
    """Select ``trade_id`` and ``columns`` and drop duplicate trades.

    Redelivered rows are exact duplicates, so it is enough to compare the columns a job needs.
    """
    return trades.select("trade_id", *columns).distinct()


def amount_digits(trades: DataFrame) -> DataFrame:
    """Filter to trades with a positive amount and add its exact first digit as ``d1``."""
    return trades.filter("amount > 0").withColumn("d1", exact_first_digit("amount"))


def amount_tallies(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the first digits of amounts by ``keys``, excluding duplicate trades and null keys."""
    valid_trades = amount_digits(trades).filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    return (
        deduplicate_trades(valid_trades, *keys, "d1")
        .groupBy(*keys)
        .agg(*FIRST_DIGIT_COUNTS.count())
    )
