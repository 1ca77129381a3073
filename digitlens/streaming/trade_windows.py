"""Streaming jobs that aggregate the first digits of trade amounts over event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, lag, window

from digitlens.functions.grades import MIN_ALERT_SAMPLE_SIZE, violates_benford
from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.operators.conformity import with_band
from digitlens.plans.inputs import UNKNOWN, amount_digits
from digitlens.sources.batch_table import BatchTable, CountsTable, KeyedTable
from digitlens.sources.folders import resolve_output_folder
from digitlens.streaming.job import StreamJob


def _deduplicate_broker_trades(stream_df: DataFrame) -> DataFrame:
    trades_df = amount_digits(stream_df.filter("broker_id IS NOT NULL"))
    return trades_df.select("trade_id", "broker_id", "traded_at", "d1").dropDuplicates(
        ["trade_id"]
    )


class HourlyConformity(StreamJob):
    """Scores each exchange over hourly tumbling windows and writes late trades to a separate table.

    Lateness compares ``received_at`` with ``traded_at``, so it does not depend on batch boundaries.
    """

    table = "trades"
    columns = ("trade_id", "exchange", "amount", "traded_at")

    def __init__(self, spark: SparkSession, folder: str, late_after_minutes: int = 60):
        super().__init__(spark, folder)
        self.late_after_minutes = late_after_minutes
        self.late_trades = BatchTable(spark, f"{folder}/late_trades")
        keys = ["exchange", "window_start"]
        day_expr = "unix_date(date(window_start))"
        self.counts = CountsTable(spark, f"{folder}/counts", keys, section=day_expr)
        self.scores = KeyedTable(spark, f"{folder}/scores", keys)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        is_late = expr(
            f"received_at > traded_at + INTERVAL {self.late_after_minutes} MINUTES"
        )
        deduplicated_df = amount_digits(stream_df).dropDuplicates(["trade_id"])
        return deduplicated_df.fillna(UNKNOWN, "exchange").withColumn(
            "is_late", is_late
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        hourly_df = (
            batch_df.select(
                "*", window("traded_at", "1 hour").start.alias("window_start")
            )
            .groupBy(*self.counts.keys)
            .agg(
                *FIRST_DIGIT_COUNTS.count("IF(is_late, NULL, d1)"),
                expr("count_if(is_late) AS late"),
            )
        )
        batch_df.persist()
        try:
            self.late_trades.commit(
                batch_id, batch_df.filter("is_late").drop("is_late", "d1")
            )
            return self.counts.commit(batch_id, hourly_df)
        finally:
            batch_df.unpersist()

    def derive(self, batch_id: int) -> None:
        hourly_df = self.counts.read(
            matching=self.counts.changes(batch_id).select(*self.counts.keys)
        )
        scores_df = hourly_df.select(
            *self.scores.keys, "n", "late", FIRST_DIGIT_COUNTS.mad().alias("mad")
        )
        self.scores.commit(batch_id, scores_df)

    def result(self) -> DataFrame:
        return self.scores.read()


class SlidingAlerts(StreamJob):
    """Alerts on multi-day sliding windows, starting each midnight, that violate Benford's law.

    A window is re-evaluated whenever it receives a new trade, which may retract its alert.
    """

    table = "trades"
    columns = ("trade_id", "broker_id", "amount", "traded_at")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, days: int = 3):
        super().__init__(spark, folder)
        self.days = days
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", ["broker_id", "window_start"]
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        # Counts only increase, so a window below the minimum sample size has no alert to retract.
        windows_df = (
            _deduplicate_broker_trades(stream_df)
            .groupBy("broker_id", window("traded_at", f"{self.days} days", "1 day"))
            .agg(*FIRST_DIGIT_COUNTS.count())
            .filter(f"n >= {MIN_ALERT_SAMPLE_SIZE}")
        )
        scores_df = with_band(windows_df).selectExpr(
            "broker_id", "window.start AS window_start", "n", "chi_stat", "mad"
        )
        return scores_df.withColumn("raised", violates_benford())

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self.alerts.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read().filter("raised").drop("raised")


class BrokerSessions(StreamJob):
    """Scores each broker's trading sessions; a gap longer than ``gap_minutes`` ends a session.

    The stream pre-aggregates trades into tumbling windows (slots) as long as the gap, so a session
    boundary never falls inside a slot. Sessions are built from consecutive slots: a late trade that
    merges two sessions updates one stored row, and a broker's slot count is bounded by elapsed time
    regardless of trade volume.
    """

    table = "trades"
    columns = ("trade_id", "broker_id", "amount", "traded_at")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap = f"{gap_minutes} minutes"
        self.slots = KeyedTable(spark, f"{folder}/slots", ["broker_id", "slot_start"])

    def plan(self, stream_df: DataFrame) -> DataFrame:
        time_range_exprs = (
            "min(traded_at) AS first_trade",
            "max(traded_at) AS last_trade",
        )
        return (
            _deduplicate_broker_trades(stream_df)
            .groupBy("broker_id", window("traded_at", self.gap))
            .agg(*map(expr, time_range_exprs), *FIRST_DIGIT_COUNTS.count())
            .withColumn("slot_start", col("window.start"))
            .drop("window")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self.slots.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        broker_window = Window.partitionBy("broker_id").orderBy("slot_start")
        is_new_session = expr(f"first_trade > previous_trade + INTERVAL {self.gap}")
        time_range_exprs = (
            "min(first_trade) AS first_trade",
            "max(last_trade) AS last_trade",
        )
        return (
            self.slots.read()
            .withColumn("previous_trade", lag("last_trade").over(broker_window))
            .withColumn("session", count_if(is_new_session).over(broker_window))
            .groupBy("broker_id", "session")
            .agg(*map(expr, time_range_exprs), *FIRST_DIGIT_COUNTS.pool())
            .select(
                "broker_id",
                "first_trade",
                "last_trade",
                "n",
                FIRST_DIGIT_COUNTS.mad().alias("mad"),
            )
        )


def stream_hourly_conformity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each exchange's amounts per hour, storing trades over an hour late separately."""
    folder = f"{resolve_output_folder(spark, output_dir)}/hourly_conformity"
    return HourlyConformity.over_table(spark, data_dir, folder)


def stream_sliding_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a broker's amounts in a three-day sliding window clearly violate Benford's law."""
    folder = f"{resolve_output_folder(spark, output_dir)}/sliding_alerts"
    return SlidingAlerts.over_table(spark, data_dir, folder)


def stream_broker_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the first digits of each broker's trading sessions, including open sessions."""
    folder = f"{resolve_output_folder(spark, output_dir)}/broker_sessions"
    return BrokerSessions.over_table(spark, data_dir, folder)


JOBS = (stream_hourly_conformity, stream_sliding_alerts, stream_broker_sessions)
