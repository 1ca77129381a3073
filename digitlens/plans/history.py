"""Verdict history reconstructed for past monthly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, expr, lag, lead, sequence, struct

from digitlens.operators.conformity import compute_verdicts
from digitlens.operators.counters import count_by_first_digit, fit_counters
from digitlens.operators.series import with_signature
from digitlens.plans.inputs import SERIES, quote_values
from digitlens.sources.folders import resolve_output_folder
from digitlens.sources.stores import Store
from digitlens.sources.tables import read_table

_SERIES_MONTH_KEYS = (*SERIES, "month")


def compute_monthly_verdicts(quotes: DataFrame) -> DataFrame:
    """Compute each series' verdict as of the end of each ``month``, from first fetch to last.

    Quotes are counted once, by fetch month. The cumulative counts for each first digit are then
    forward-filled until they change, so a series has at most nine rows per month.
    """
    quotes_with_month = quotes.withColumn(
        "month", expr("year(fetched_at) * 12 + month(fetched_at) - 1")
    )
    counters = count_by_first_digit(
        with_signature(quote_values(quotes_with_month, ["symbol", "month"])),
        _SERIES_MONTH_KEYS,
    )
    partition_clause = f"PARTITION BY {', '.join(SERIES)}"
    over_clause = f"OVER ({partition_clause}, first_digit ORDER BY month)"
    count_columns = counters.drop(*_SERIES_MONTH_KEYS, "first_digit").columns
    cumulative_counts = counters.repartition(*SERIES).selectExpr(
        *_SERIES_MONTH_KEYS,
        "first_digit",
        *(f"sum({column}) {over_clause} AS {column}" for column in count_columns),
        f"coalesce(lead(month) {over_clause} - 1, max(month) OVER ({partition_clause})) AS until",
    )
    filled_counts = cumulative_counts.withColumn(
        "month", explode(sequence("month", "until"))
    )
    verdicts = compute_verdicts(
        fit_counters(filled_counts, _SERIES_MONTH_KEYS), _SERIES_MONTH_KEYS
    )
    return verdicts.withColumn(
        "month", expr("make_date(month div 12, month % 12 + 1, 1)")
    )


def verdict_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each series' verdict changes as an SCD Type 2 table for point-in-time lookups.

    Each monthly run covers the quotes fetched in or before that month. A row holds the statistics
    of the run that first produced its verdict, and is valid from ``from_month`` (inclusive) to
    ``until_month`` (exclusive, or null if current). A late-arriving quote may change any past
    month, so each run overwrites the full history.
    """
    series_window = Window.partitionBy(*SERIES).orderBy("month")
    verdict = struct("final_grade")
    changes = (
        compute_monthly_verdicts(read_table(spark, data_dir, "quotes"))
        .withColumn("unchanged", lag(verdict).over(series_window).eqNullSafe(verdict))
        .filter("NOT unchanged")
        .select(
            *SERIES,
            col("month").alias("from_month"),
            lead("month").over(series_window).alias("until_month"),
            *("n", "mad_1", "grades", "final_grade"),
        )
    )
    return Store(f"{resolve_output_folder(spark, output_dir)}/verdict_history").publish(
        changes
    )


JOBS = (verdict_history,)
