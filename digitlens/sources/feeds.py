"""Normalize quote feeds into price bars with a common schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, size, split, when

from digitlens.functions.text import parse_date, parse_number
from digitlens.operators.series import with_pushdown_barrier

HISTORY_START = dt.date(2000, 1, 1)

BAR_MEASURES = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("date", *BAR_MEASURES, "symbol")

# The schema of a downloaded line: its fields in order, each with its parser.
DOWNLOAD_FIELDS = {
    "date": parse_date,
    "open": parse_number,
    "high": parse_number,
    "low": parse_number,
    "close": parse_number,
    "adjusted": parse_number,
    "volume": parse_number,
}
_HEADER_PREFIX = "Date,"


def has_valid_close(close_col: str = "close") -> Column:
    """Check that the close is positive and not NaN. If not, the bar's volume is excluded too."""
    return expr(f"{close_col} > 0 AND NOT isnan({close_col})")


def is_clean(start: dt.date = HISTORY_START) -> Column:
    """Return the raw table's filter: bars dated ``start`` or later with a valid close."""
    return expr(f"date >= DATE'{start.isoformat()}'") & has_valid_close()


def clean_bars(bars: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """Cast bars to the common schema and filter on date and close only. Duplicates are kept."""
    measures = (f"try_cast({name} AS double) AS {name}" for name in BAR_MEASURES)
    return bars.selectExpr(
        "try_cast(date AS date) AS date", *measures, "symbol"
    ).filter(is_clean(start))


def read_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files named ``<symbol>.csv`` under ``folder`` as a table of successful downloads."""
    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return reader.text(folder, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS download_id",
        f"regexp_replace({file_name_expr}, '[.]csv$', '') AS symbol",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        "string(NULL) AS error",
        "value AS body",
    )


def parse_download_lines(downloads: DataFrame) -> DataFrame:
    """Parse successful downloads into one row per data line.

    A line with the wrong field count or an invalid date is flagged ``corrupt`` and gets a null
    ``date``, so it never passes ``is_clean``. Non-numeric measures become null. Empty lines and
    headers are skipped, and quotation marks are treated as literal characters.
    """
    lines = (
        downloads.filter("error IS NULL")
        .selectExpr(
            "download_id",
            "symbol",
            r"explode(split(replace(body, '\r\n', '\n'), '\n')) AS line",
        )
        .filter(f"line <> '' AND NOT startswith(line, '{_HEADER_PREFIX}')")
    )
    split_df = with_pushdown_barrier(lines, {"cells": split("line", ",")})
    fields = {
        name: parse(f"get(cells, {index})")
        for index, (name, parse) in enumerate(DOWNLOAD_FIELDS.items())
    }
    date = when(size("cells") == len(DOWNLOAD_FIELDS), fields.pop("date"))
    dated_df = with_pushdown_barrier(split_df, {"date": date})
    return dated_df.withColumns({**fields, "corrupt": isnull("date")}).drop("cells")


def get_clean_and_corrupt_lines(
    downloads: DataFrame, start: dt.date = HISTORY_START
) -> DataFrame:
    """Parse downloads and return clean bars, plus ``corrupt`` rows with their raw ``line``."""
    filtered_df = parse_download_lines(downloads).filter(
        col("corrupt") | is_clean(start)
    )
    corrupt_line_expr = "IF(corrupt, line, NULL) AS line"
    return filtered_df.selectExpr(
        "download_id", *BAR_COLUMNS, corrupt_line_expr, "corrupt"
    )


def explode_price_frames(price_frames: DataFrame) -> DataFrame:
    """Explode each date-indexed series into one row per bar, keeping its symbol."""
    return price_frames.selectExpr("symbol", "explode(bars) AS bar").select(
        "symbol", "bar.*"
    )
