"""Streaming jobs on downloads and quotes: ingestion, alarms and drift detection."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc

from digitlens.dimensions import D1
from digitlens.functions.statistics import CHI_SQUARE_1_PER_MILLE
from digitlens.functions.tally import FIRST_DIGIT_COUNTS, DigitCounts
from digitlens.operators.joins import Lookup
from digitlens.operators.ordered import distinct_with_cumulative_weight
from digitlens.plans.ingest import filter_downloads_by_symbol, get_watched_symbols
from digitlens.plans.inputs import (
    QUOTE_MEASURES,
    VERSION_ORDER,
    volume_digits,
    volume_tallies,
    with_listing,
)
from digitlens.sources.arrivals import Arrivals
from digitlens.sources.batch_table import BatchTable, CountsTable, KeyedTable
from digitlens.sources.feeds import (
    BAR_COLUMNS,
    HISTORY_START,
    get_clean_and_corrupt_lines,
)
from digitlens.sources.folders import resolve_output_folder
from digitlens.sources.tables import read_table
from digitlens.streaming.job import StreamJob

log = logging.getLogger(__name__)

DEFAULT_DRIFT_FROM = dt.date(2020, 1, 1)


class DownloadIngest(StreamJob):
    """Appends valid lines from the downloads for ``symbols`` to a raw table, exactly once.

    Corrupt lines and failed downloads go to ``rejects``. Raw and rejected rows are sections of the
    same stored table, so each micro-batch is parsed once and both are committed together.
    """

    table = "downloads"
    columns = ("download_id", "symbol", "error", "body")

    _RAW, _REJECTED = range(2)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        symbols: DataFrame,
        start: dt.date = HISTORY_START,
    ):
        super().__init__(spark, folder)
        self.symbols = symbols
        self.history_start = start
        section_expr = f"IF(reason IS NULL, {self._RAW}, {self._REJECTED})"
        self.lines = BatchTable(spark, f"{folder}/lines", section_expr)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return filter_downloads_by_symbol(stream_df, self.symbols)

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        lines_df = get_clean_and_corrupt_lines(batch_df, self.history_start).selectExpr(
            "download_id",
            *BAR_COLUMNS,
            "IF(corrupt, 'corrupt_line', NULL) AS reason",
            "line AS detail",
        )
        failed_df = batch_df.filter("error IS NOT NULL").selectExpr(
            "download_id", "symbol", "'failed_download' AS reason", "error AS detail"
        )
        return self.lines.commit(
            batch_id, lines_df.unionByName(failed_df, allowMissingColumns=True)
        )

    def rejects(self) -> DataFrame:
        """Return corrupt lines and failed downloads, with a ``reason`` and the text in ``detail``."""
        rejected_df = self.lines.read_section(self._REJECTED)
        return rejected_df.select("download_id", "symbol", "reason", "detail")

    def result(self) -> DataFrame:
        return self.lines.read_section(self._RAW).select("download_id", *BAR_COLUMNS)


class BlockAlarms(StreamJob):
    """Splits each symbol's incoming volumes into blocks and chi-square tests each complete block.

    A symbol's state row holds its totals, the digit counts of its partial block and the last quote
    seen. Batches are expected in ``fetched_at`` and ``quote_id`` order, which is guaranteed when
    replaying a landed table. On a live stream, a quote that sorts before the last one seen is a
    redelivery or belongs to an already tested block. Such quotes are written to ``out_of_order``
    and a warning is logged.

    Row positions are computed in hourly buckets to spread a skewed symbol across many tasks.
    """

    table = "quotes"
    columns = ("quote_id", "symbol", *QUOTE_MEASURES)
    order = VERSION_ORDER

    _VERSION = f"struct({', '.join(VERSION_ORDER)})"

    def __init__(self, spark: SparkSession, folder: str, block_size: int = 100):
        super().__init__(spark, folder)
        self.block_size = block_size
        self.symbols = KeyedTable(spark, f"{folder}/symbols", ["symbol"])
        self.out_of_order = BatchTable(spark, f"{folder}/out_of_order")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return volume_digits(stream_df).select("symbol", *VERSION_ORDER, "d1")

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        digits_df = batch_df.selectExpr("*", "1L AS weight")
        if self.symbols.batch_ids():
            state_df = self.symbols.read(matching=batch_df.select("symbol"))
            joined_df = Lookup(state_df.select("symbol", "last_seen"), ["symbol"]).join(
                digits_df, "left"
            )
            self._set_aside(joined_df.filter(f"{self._VERSION} < last_seen"), batch_id)
            new_df = joined_df.filter(
                f"last_seen IS NULL OR {self._VERSION} > last_seen"
            )
            blocks_df = self._tested_blocks(
                self._continued(new_df.drop("last_seen"), state_df)
            )
            blocks_df = blocks_df.unionByName(state_df.selectExpr("*", "-1L AS block"))
        else:
            blocks_df = self._tested_blocks(digits_df)
        partial_count_exprs = (
            f"sum(IF(block >= 0 AND blocks = 0, {c}, 0)) AS {c}"
            for c in FIRST_DIGIT_COUNTS.columns
        )
        totals_df = blocks_df.groupBy("symbol").agg(
            expr("sum(blocks) AS blocks"),
            expr("sum(alarms) AS alarms"),
            expr(
                "min_by(first_alarm_id, IF(alarms > 0, block, NULL)) AS first_alarm_id"
            ),
            expr("max(last_seen) AS last_seen"),
            *map(expr, partial_count_exprs),
        )
        return self.symbols.commit(batch_id, totals_df)

    def _set_aside(self, out_of_order_df: DataFrame, batch_id: int) -> None:
        self.out_of_order.commit(
            batch_id, out_of_order_df.select("symbol", *VERSION_ORDER)
        )
        if count := self.out_of_order.changes(batch_id).count():
            log.warning(
                "%d quotes came out of order; see %s", count, self.out_of_order.path
            )

    def _continued(self, new_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Union new rows with the partial blocks' digit counts, whose null timestamps sort first."""
        stack_args = ", ".join(
            f"{digit}, {count}"
            for digit, count in zip(D1.digits, FIRST_DIGIT_COUNTS.counts)
        )
        partial_df = state_df.selectExpr(
            "symbol", f"stack(9, {stack_args}) AS (d1, weight)"
        )
        return new_df.unionByName(
            partial_df.filter("weight > 0"), allowMissingColumns=True
        )

    def _tested_blocks(self, digits_df: DataFrame) -> DataFrame:
        """Return one row per block, with the same columns as a symbol's state row."""
        hour_bucket = "timestampdiff(HOUR, TIMESTAMP_NTZ'2000-01-01', fetched_at)"
        numbered_df = distinct_with_cumulative_weight(
            digits_df, ["symbol"], [*VERSION_ORDER, "d1"], hour_bucket, "weight"
        )
        last_quote_aggs = (
            expr(f"max_by({column}, place) AS {column}") for column in VERSION_ORDER
        )
        is_complete = f"n = {self.block_size}"
        return (
            numbered_df.groupBy("symbol", expr(f"place div {self.block_size} AS block"))
            .agg(*FIRST_DIGIT_COUNTS.count(weight="weight"), *last_quote_aggs)
            .withColumn("chi_stat", FIRST_DIGIT_COUNTS.chi_square())
            .selectExpr(
                "symbol",
                "block",
                *FIRST_DIGIT_COUNTS.columns,
                f"bigint({is_complete}) AS blocks",
                f"bigint({is_complete} AND chi_stat > {CHI_SQUARE_1_PER_MILLE}) AS alarms",
                "quote_id AS first_alarm_id",
                f"{self._VERSION} AS last_seen",
            )
        )

    def result(self) -> DataFrame:
        return (
            self.symbols.read()
            .filter("blocks > 0")
            .drop("last_seen", *FIRST_DIGIT_COUNTS.columns)
        )


class SectorDrift(StreamJob):
    """Compares each sector's monthly volume digits with its baseline from before ``since``."""

    table = "quotes"
    columns = ("symbol", "date", *QUOTE_MEASURES)

    _BASELINE = DigitCounts.named("baseline_")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame,
        since: dt.date = DEFAULT_DRIFT_FROM,
    ):
        super().__init__(spark, folder)
        self.listings = listings
        self.since = since
        self.baselines = CountsTable(spark, f"{folder}/baselines", ["sector"])
        self.months = CountsTable(spark, f"{folder}/months", ["sector", "month_start"])

    def add_to_baselines(self, batch_id: int, quotes_df: DataFrame) -> None:
        """Add quotes dated before ``since`` to the baseline digit counts of their sectors."""
        if batch_id not in self.baselines.batch_ids():
            sector_groups = self._by_sector(
                quotes_df.filter(col("date") < self.since)
            ).groupBy("sector")
            self.baselines.commit(
                batch_id, sector_groups.agg(*self._BASELINE.pool(FIRST_DIGIT_COUNTS))
            )

    def take(self, arrivals: Arrivals) -> None:
        for batch_id, quotes_df in enumerate(arrivals.deliveries()):
            self.add_to_baselines(batch_id, quotes_df)
        super().take(arrivals)

    def _by_sector(self, quotes_df: DataFrame, *group_keys: str) -> DataFrame:
        return with_listing(
            volume_tallies(quotes_df, ["symbol", *group_keys]), self.listings, "sector"
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        recent_df = stream_df.filter(col("date") >= self.since)
        return recent_df.withColumn("month_start", trunc("date", "month"))

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        month_groups = self._by_sector(batch_df, "month_start").groupBy(
            *self.months.keys
        )
        return self.months.commit(
            batch_id, month_groups.agg(*FIRST_DIGIT_COUNTS.pool())
        )

    def result(self) -> DataFrame:
        return (
            self.months.read()
            .join(self.baselines.read(), "sector", "left")
            .select(
                *self.months.keys,
                "n",
                "baseline_n",
                FIRST_DIGIT_COUNTS.mad(self._BASELINE).alias("drift"),
            )
            .fillna(0, "baseline_n")
        )


def stream_quotes_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the watched symbols' downloads continuously, appending each one exactly once."""
    symbols_df = get_watched_symbols(read_table(spark, data_dir, "listings"))
    folder = f"{resolve_output_folder(spark, output_dir)}/download_ingest"
    return DownloadIngest.over_table(spark, data_dir, folder, symbols=symbols_df)


def stream_first_alarm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the quote that completes each symbol's first volume block to fail at the 0.1% level."""
    folder = f"{resolve_output_folder(spark, output_dir)}/block_alarms"
    return BlockAlarms.over_table(spark, data_dir, folder)


def stream_sector_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: dt.date = DEFAULT_DRIFT_FROM,
) -> DataFrame:
    """Compare each month's incoming volume digits with the sector's stored historical baseline."""
    listings_df = read_table(spark, data_dir, "listings")
    folder = f"{resolve_output_folder(spark, output_dir)}/sector_drift"
    return SectorDrift.over_table(
        spark, data_dir, folder, listings=listings_df, since=since
    )


JOBS = (stream_quotes_ingest, stream_first_alarm, stream_sector_drift)
