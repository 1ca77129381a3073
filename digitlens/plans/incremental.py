"""Incremental jobs that update stored tables without a full recompute and resume after a failure.

When rerun with the same ``output_dir``, a job first completes any interrupted work. The merge jobs
then process all newly landed quotes, regardless of fetch time, and the backfill processes new years.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, expr, when

from digitlens.functions.digits import is_finite_positive
from digitlens.functions.literals import timestamp_ntz_literal
from digitlens.operators.conformity import verdicts
from digitlens.operators.histogram import count_digit_codes, digit_codes_to_histogram
from digitlens.operators.joins import Lookup
from digitlens.operators.series import with_signature
from digitlens.plans.analysis import HEADLINE_COLUMNS, build_results_table
from digitlens.plans.inputs import (
    DAILY_BAR_KEYS,
    QUOTE_MEASURES,
    SERIES,
    VERSION_ORDER,
    get_latest_quotes,
    quote_values,
    with_quote_year,
)
from digitlens.sources.arrivals import DEFAULT_BATCHES, Arrivals
from digitlens.sources.batch_table import CountsTable, KeyedTable
from digitlens.sources.feeds import BAR_MEASURES, has_valid_close
from digitlens.sources.folders import Folder, resolve_output_folder
from digitlens.sources.stores import Store
from digitlens.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_REFRESH_FROM = dt.datetime(2025, 12, 1)


def _affected_months_predicate(quotes: DataFrame) -> str:
    """Build a SQL predicate that restricts ``date`` to the months present in ``quotes``.

    Consecutive months are merged into date ranges, so Parquet predicate pushdown can skip the rest
    of a long history.
    """
    month_index_df = quotes.selectExpr("year(date) * 12 + month(date) - 1").distinct()
    months = {month for (month,) in month_index_df.collect()}
    starts = sorted(month for month in months if month - 1 not in months)
    ends = sorted(month + 1 for month in months if month + 1 not in months)

    def month_start_sql(month: int) -> str:
        return f"make_date({month // 12}, {month % 12 + 1}, 1)"

    ranges = (
        f"date >= {month_start_sql(start)} AND date < {month_start_sql(end)}"
        for start, end in zip(starts, ends)
    )
    return " OR ".join(ranges) or "false"


class CurrentBars:
    """A stored table with the latest version of each bar, keyed by symbol and date.

    An invalid latest version acts as a tombstone: it is stored but filtered out on read, so an
    older valid version that arrives late cannot restore the bar. The result is therefore
    independent of batch boundaries and batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, DAILY_BAR_KEYS)

    def merge(self, batch_id: int, quotes: DataFrame) -> None:
        """Upsert the ``quotes`` that have a new key or are newer than the stored version.

        Each row records the previous close and volume in ``replaced``, for downstream tables.
        """
        version = f"struct({', '.join(VERSION_ORDER)})"
        measures = f"struct({', '.join(QUOTE_MEASURES)})"
        committed_ids = self.table.batch_ids()
        if batch_id in committed_ids:
            return
        stored = (
            self.table.read().filter(_affected_months_predicate(quotes))
            if committed_ids
            else quotes.limit(0)
        )
        stored_versions = stored.selectExpr(
            *DAILY_BAR_KEYS, f"{version} AS held_version", f"{measures} AS replaced"
        )
        upserts = (
            get_latest_quotes(quotes)
            .join(stored_versions, list(DAILY_BAR_KEYS), "left")
            .filter(f"held_version IS NULL OR {version} > held_version")
        )
        self.table.commit(batch_id, upserts.drop("held_version"))

    def read(self) -> DataFrame:
        """Return the bars whose latest version has a valid close."""
        valid_bars = self.table.read().filter(has_valid_close())
        return valid_bars.select("symbol", "date", "quote_id", *BAR_MEASURES)


class CurrentHistogram:
    """Stored digit counts, kept in sync with a ``CurrentBars`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.bars = CurrentBars(spark, f"{folder}/current_bars")
        self.counts = CountsTable(
            spark, f"{folder}/digit_counts", [*SERIES, "dimension", "digit"]
        )

    def merge(self, batch_id: int, quotes: DataFrame) -> None:
        """Increment the digit counts for new bar versions and decrement them for replaced ones.

        The delta is derived from the committed changes to the bars, so a failure between the two
        commits is safe.
        """
        self.bars.merge(batch_id, quotes)
        signed_changes = self.bars.table.changes(batch_id).selectExpr(
            "symbol",
            "stack(2, 1, close, volume, -1, replaced.close, replaced.volume)"
            " AS (weight, close, volume)",
        )
        signatures = with_signature(quote_values(signed_changes, ["symbol", "weight"]))
        delta = digit_codes_to_histogram(
            count_digit_codes(signatures, SERIES, weight="weight"), SERIES
        )
        self.counts.commit(
            batch_id, delta.filter("digit IS NOT NULL AND observed <> 0")
        )

    def read(self) -> DataFrame:
        """Return one row per series, dimension and observed digit."""
        return self.counts.read()


class CurrentResults:
    """A stored results table that is recomputed only for symbols with new quotes.

    ``outcome`` compares a row with the table as of ``since``: 'kept' if its symbol has no quotes
    fetched since then, 'updated' if its series already had values, and 'inserted' otherwise.
    """

    def __init__(
        self, spark: SparkSession, path: str, since: dt.datetime = DEFAULT_REFRESH_FROM
    ):
        self.table = KeyedTable(spark, path, ["symbol", "column"])
        self.earlier = expr(f"fetched_at < {timestamp_ntz_literal(since)}")

    def refresh(
        self,
        batch_id: int,
        history: DataFrame,
        new_quotes: DataFrame | None = None,
        run_time: dt.datetime | None = None,
    ) -> None:
        """Recompute and upsert the results for the symbols in ``new_quotes``, or for all if omitted.

        ``history`` must contain all quotes so far, including ``new_quotes``.
        """
        if batch_id in self.table.batch_ids():
            return
        if new_quotes is not None:
            affected_symbols = Lookup(
                new_quotes.select("symbol").distinct(), ["symbol"]
            )
            history = affected_symbols.join(history, "left_semi")
        results = build_results_table(history, run_time).join(
            self._outcomes(history), self.table.keys
        )
        self.table.commit(batch_id, results)

    def _outcomes(self, history: DataFrame) -> DataFrame:
        def classify_outcome(measure: str) -> Column:
            has_prior_values = bool_or(
                self.earlier & has_valid_close() & is_finite_positive(measure)
            )
            change_type = when(has_prior_values, "updated").otherwise("inserted")
            return (
                when(bool_and(self.earlier), "kept")
                .otherwise(change_type)
                .alias(measure)
            )

        symbol_outcomes = history.groupBy("symbol").agg(
            *map(classify_outcome, QUOTE_MEASURES)
        )
        return symbol_outcomes.unpivot(
            "symbol", list(QUOTE_MEASURES), "column", "outcome"
        )

    def read(self) -> DataFrame:
        """Return the results, including the ``outcome`` column."""
        return self.table.read()


class YearlyVerdicts:
    """Stored verdicts partitioned by calendar year, with completion markers for finished years."""

    SCHEMA = (
        "quote_year int, symbol string, measure string, n bigint, mad_1 double, grades string,"
        " final_grade string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished = Folder(spark, f"{path}/_finished")
        self._reopened = Folder(spark, f"{path}/_reopened")

    def finished_years(self) -> list[int]:
        """Return the years whose partitions are complete and not marked for reprocessing."""
        active_markers = set(self._finished.names()).difference(self._reopened.names())
        return sorted(map(self._year_of, active_markers))

    @staticmethod
    def _year_of(marker: str) -> int:
        return int(marker.rpartition("-")[0])

    def backfill(
        self, quotes: DataFrame, years_per_step: int = 16, redo: Collection[int] = ()
    ) -> list[int]:
        """Compute verdicts for the years that are unfinished or in ``redo``, and return those years.

        Each step scans ``quotes`` once for several years, overwrites their partitions and then
        marks them as finished, so a failure loses at most one step.
        """
        for marker in self._finished.names():
            if self._year_of(marker) in redo:
                self._reopened.mark(marker)
        valid_quotes = with_quote_year(quotes.filter(has_valid_close()))
        years = {
            row.quote_year
            for row in valid_quotes.select("quote_year").distinct().collect()
        }
        years.update(map(self._year_of, self._reopened.names()))
        pending = sorted(years.difference(self.finished_years()))
        for start in range(0, len(pending), years_per_step):
            self._grade_years(valid_quotes, pending[start : start + years_per_step])
        return pending

    def _grade_years(self, quotes: DataFrame, years: list[int]) -> None:
        # The date range is redundant, but unlike the year filter it can prune files and row groups.
        date_range = f"date BETWEEN make_date({years[0]}, 1, 1) AND make_date({years[-1]}, 12, 31)"
        filtered_quotes = quotes.filter(date_range).filter(
            col("quote_year").isin(years)
        )
        verdicts_df = verdicts(
            filtered_quotes, ["quote_year", "symbol"], QUOTE_MEASURES
        )

        # Dynamic overwrite only replaces partitions that receive rows, and a year may now be empty.
        existing_names = Folder(self.spark, self.path).names()
        for partition in {f"quote_year={year}" for year in years}.intersection(
            existing_names
        ):
            Store(f"{self.path}/{partition}").replace(
                verdicts_df.drop("quote_year").limit(0)
            )
        rebalanced = verdicts_df.hint("rebalance", "quote_year")
        writer = rebalanced.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy="quote_year")
        for year in years:
            self._finished.mark(f"{year}-{uuid.uuid4().hex}")
        log.info("finished the years %s in %s", years, self.path)

    def read(self) -> DataFrame:
        """Return the verdicts for the finished years."""
        if not (years := self.finished_years()):
            return self.spark.createDataFrame([], self.SCHEMA)
        stored = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        finished = stored.filter(col("quote_year").isin(years))
        return finished.selectExpr("quote_year", "* EXCEPT (quote_year)")


def quotes_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert quote batches, in arrival order, into a table of the latest valid bars.

    Keeps the most recently fetched version per symbol and date, breaking ties by highest id. If
    that version has no valid close, the bar is removed. Returns the table after the last batch.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/current_bars"
    arrivals = Arrivals(spark, data_dir, "quotes", folder, batches=batches)
    bars = CurrentBars(spark, arrivals.folder)
    for batch_id, batch in enumerate(arrivals.batches()):
        bars.merge(batch_id, batch)
    return bars.read()


def histogram_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the stored digit counts incrementally, retracting the counts of superseded quotes.

    The result equals a full recount over the bars from ``quotes_upsert``, but each batch extracts
    digits only from the bars it changes.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/current_histogram"
    arrivals = Arrivals(spark, data_dir, "quotes", folder, batches=batches)
    counts = CurrentHistogram(spark, arrivals.folder)
    for batch_id, batch in enumerate(arrivals.batches()):
        counts.merge(batch_id, batch)
    return counts.read()


def results_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: dt.datetime = DEFAULT_REFRESH_FROM,
) -> DataFrame:
    """Store the results as of ``since``, then refresh the symbols with quotes fetched since then.

    Those symbols are recomputed over their full history. All other rows are unchanged, including
    their timestamps. ``outcome`` indicates whether a series was kept, updated or inserted.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/current_results"
    columns = ("symbol", *QUOTE_MEASURES)
    arrivals = Arrivals(spark, data_dir, "quotes", folder, columns, batches=1)
    results = CurrentResults(spark, arrivals.folder, since)
    initial_load, *increments = arrivals.deliveries()
    history = arrivals.history()
    results.refresh(0, initial_load.filter(results.earlier))
    for batch_id, new_quotes in enumerate(
        [initial_load.filter(~results.earlier), *increments], start=1
    ):
        results.refresh(batch_id, history, new_quotes)
    return results.read().select(*HEADLINE_COLUMNS, "outcome")


def yearly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Collection[int] = (),
) -> DataFrame:
    """Backfill a verdict for every series and calendar year, skipping finished years.

    Yearly verdicts reveal anomalies that a long history would dilute. The years in ``redo`` are
    reprocessed, e.g. after late-arriving quotes, and only their partitions are overwritten.
    """
    yearly_verdicts = YearlyVerdicts(
        spark, f"{resolve_output_folder(spark, output_dir)}/yearly_verdicts"
    )
    yearly_verdicts.backfill(read_table(spark, data_dir, "quotes"), redo=redo)
    return yearly_verdicts.read()


JOBS = (quotes_upsert, histogram_merge, results_refresh, yearly_backfill)
