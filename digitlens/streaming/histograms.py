"""Streaming jobs that rerun all seven digit tests as each series receives new data."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from digitlens.functions.digits import is_finite_positive
from digitlens.operators.conformity import goodness_of_fit, compute_verdicts
from digitlens.operators.histogram import (
    count_digit_codes,
    digit_codes_to_histogram,
    signature_columns,
)
from digitlens.operators.layout import task_count
from digitlens.operators.series import with_signature
from digitlens.plans.inputs import QUOTE_MEASURES, SERIES, quote_values
from digitlens.sources.batch_table import CountsTable, DeduplicatedTable, KeyedTable
from digitlens.sources.feeds import has_valid_close
from digitlens.sources.folders import resolve_output_folder
from digitlens.streaming.job import StreamJob


class RunningTests(StreamJob):
    """Adds each batch to the stored digit code counts, then retests the affected series.

    Input to ``store`` must include the ``series`` keys and a signature for each value. Counts are
    partitioned by ``section``, and each batch reads only the partitions that it affects.
    """

    series: tuple[str, ...]
    finding_keys: tuple[str, ...]
    section: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = [*self.series, "mark"]
        self.counts = CountsTable(spark, f"{folder}/counts", keys, section=self.section)
        self.findings = KeyedTable(spark, f"{folder}/findings", self.finding_keys)

    @abstractmethod
    def conclude(self, test_results: DataFrame) -> DataFrame:
        """Build the rows to upsert into ``findings`` from the affected series' test results."""

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self.counts.commit(batch_id, count_digit_codes(batch_df, self.series))

    def derive(self, batch_id: int) -> None:
        changed_keys = self.counts.changes(batch_id).select(*self.series)
        deltas = self.counts.increments(matching=changed_keys)
        histogram = digit_codes_to_histogram(
            deltas, self.series, tasks=task_count(deltas)
        )
        self.findings.commit(
            batch_id, self.conclude(goodness_of_fit(histogram, self.series))
        )

    def result(self) -> DataFrame:
        return self.findings.read()


class RunningVerdicts(RunningTests):
    """Maintains a verdict per quote series. Redeliveries are dropped; corrections are counted.

    Each batch is deduplicated by joining against the stored IDs, which is much cheaper than per-ID
    state store reads and writes. Counts are derived from the committed quotes, so the job can
    recover from a failure between the two commits.
    """

    table = "quotes"
    columns = ("quote_id", "symbol", *QUOTE_MEASURES)
    series = finding_keys = SERIES
    section = "pmod(xxhash64(symbol), 16)"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quotes = DeduplicatedTable(spark, f"{folder}/quotes", "quote_id")

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_valid_close()).select(*self.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        was_consumed = self.quotes.commit(batch_id, batch_df)
        super().store(
            with_signature(quote_values(self.quotes.changes(batch_id))), batch_id
        )
        return was_consumed

    def conclude(self, test_results: DataFrame) -> DataFrame:
        return compute_verdicts(test_results, SERIES)


class DailyEventTests(RunningTests):
    """Runs the seven digit tests per event type and day. Events are not deduplicated."""

    table = "events"
    columns = ("event_type", "value")
    series = ("event_type", "event_day")
    finding_keys = (*series, "dimension")
    section = "unix_date(event_day)"

    def plan(self, stream: DataFrame) -> DataFrame:
        events = stream.filter("ts IS NOT NULL").filter(is_finite_positive("value"))
        return with_signature(events).selectExpr(
            "event_type", "date(ts) AS event_day", *signature_columns()
        )

    def conclude(self, test_results: DataFrame) -> DataFrame:
        return test_results.drop("k", "df")


def stream_running_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each series' verdict as quotes arrive, ignoring redeliveries."""
    folder = f"{resolve_output_folder(spark, output_dir)}/running_verdicts"
    return RunningVerdicts.over_table(spark, data_dir, folder)


def stream_event_daily_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all seven digit tests on the event stream's values, grouped by event type and day."""
    folder = f"{resolve_output_folder(spark, output_dir)}/daily_event_tests"
    return DailyEventTests.over_table(spark, data_dir, folder)


JOBS = (stream_running_verdicts, stream_event_daily_tests)
