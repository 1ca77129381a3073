"""Benford conformity over time.

Jobs that partition a window by symbol first reduce the data to a few rows per day, quarter or year.
Window partition size is therefore bounded by the date range, regardless of quote frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, log10, row_number, trunc, when

from digitlens.functions.digits import is_finite_positive
from digitlens.functions.statistics import (
    CHI_SQUARE_5_PERCENT,
    chi_square_tail,
    unit_error_exponent,
)
from digitlens.functions.tally import FIRST_DIGIT_COUNTS, DigitCounts
from digitlens.operators.conformity import with_band
from digitlens.operators.layout import task_count
from digitlens.operators.ordered import (
    distinct_with_cumulative_weight,
    sliding_digit_counts,
)
from digitlens.operators.ranking import top_n_per_group
from digitlens.operators.series import with_first_digit
from digitlens.plans.inputs import (
    DAILY_BAR_KEYS,
    QUOTE_MEASURES,
    SERIES,
    VERSION_ORDER,
    get_latest_quotes,
    quote_tallies,
    quote_values,
    volume_digits,
    volume_tallies,
    with_quote_year,
)
from digitlens.sources.feeds import has_valid_close
from digitlens.sources.tables import read_table

# A return is a small difference between two prices, so only its first few digits are significant.
RETURN_PRECISION = 8
FLAT_RETURN_THRESHOLD = 1e-9


def daily_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each day's closes and volumes across all symbols to detect days with feed errors.

    Only the latest quote version for each symbol and date is counted.
    """
    counts = quote_tallies(
        get_latest_quotes(read_table(spark, data_dir, "quotes")), ["date"]
    )
    return with_band(counts).select("date", "measure", "n", "mad", "band")


def rolling_conformity(
    spark: SparkSession, data_dir: str, width: int = 250
) -> DataFrame:
    """Compute, for each quote, the rolling first-digit MAD of the symbol's last ``width`` volumes.

    Redelivered quotes are deduplicated. Versions of the same day count separately, ordered by id.
    Rows are numbered per week and then counted per block, so no task holds all of a symbol's rows.
    """
    volumes = volume_digits(read_table(spark, data_dir, "quotes"))
    digits = volumes.select("quote_id", "symbol", "date", "d1")
    week = "trunc(date, 'week')"
    num_tasks = task_count(digits)
    numbered = distinct_with_cumulative_weight(
        digits, ["symbol"], ["date", "quote_id"], week, tasks=num_tasks
    )
    window_counts = sliding_digit_counts(numbered, ["symbol"], width, tasks=num_tasks)
    return window_counts.select(
        "quote_id", "symbol", "date", FIRST_DIGIT_COUNTS.mad().alias("mad")
    )


def band_transitions(
    spark: SparkSession, data_dir: str, min_values: int = 100
) -> DataFrame:
    """Count series transitions between conformity bands across consecutive years.

    Only years with at least ``min_values`` values count, and same-band transitions are included.
    Many band changes in one year suggest a change in a feed rather than in the companies.
    """
    quotes = with_quote_year(read_table(spark, data_dir, "quotes"))
    yearly_counts = quote_tallies(quotes, ["symbol", "quote_year"]).filter(
        f"n >= {min_values}"
    )
    year_window = Window.partitionBy(*SERIES).orderBy("to_year")
    return (
        with_band(yearly_counts)
        .selectExpr(*SERIES, "quote_year AS to_year", "band AS to_band")
        .withColumns(
            {
                "from_year": lag("to_year").over(year_window),
                "from_band": lag("to_band").over(year_window),
            }
        )
        .filter("from_year = to_year - 1")
        .groupBy("measure", "to_year", "from_band", "to_band")
        .agg(expr("count(*) AS series_count"))
    )


def nonconforming_spells(
    spark: SparkSession, data_dir: str, min_values: int = 30
) -> DataFrame:
    """Find runs of consecutive quarters where a symbol's volumes fail the first-digit test at 5%.

    A quarter that passes, has too few values or is missing ends a run. Uses gaps and islands: the
    quarter index minus its rank among failing quarters is constant within a run and identifies it.
    """
    quotes = read_table(spark, data_dir, "quotes").withColumn(
        "quarter", trunc("date", "quarter")
    )
    failing_quarters = (
        volume_tallies(quotes, ["symbol", "quarter"])
        .withColumn("chi_stat", FIRST_DIGIT_COUNTS.chi_square())
        .filter(f"n >= {min_values} AND chi_stat > {CHI_SQUARE_5_PERCENT}")
    )
    rank = row_number().over(Window.partitionBy("symbol").orderBy("quarter"))
    return (
        failing_quarters.withColumn(
            "spell", expr("year(quarter) * 4 + quarter(quarter)") - rank
        )
        .groupBy("symbol", "spell")
        .agg(
            expr("min(quarter) AS first_quarter"),
            expr("max(quarter) AS last_quarter"),
            expr("int(count(*)) AS quarters"),
            expr("sum(n) AS n"),
            expr("max(chi_stat) AS peak_chi"),
        )
        .drop("spell")
    )


def digit_changepoint(
    spark: SparkSession, data_dir: str, min_side: int = 50
) -> DataFrame:
    """Find the strongest change point in the first-digit distribution of each symbol's volumes.

    Candidate dates need at least ``min_side`` values before them and as many on or after them. They
    are ranked by Pearson's homogeneity statistic rounded to six decimals, then by earliest date.
    """
    before_counts = DigitCounts.named("before_")
    total_counts = DigitCounts.named("whole_")
    window_prefix = (
        "PARTITION BY symbol ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    candidates = (
        volume_digits(read_table(spark, data_dir, "quotes"))
        .groupBy(*DAILY_BAR_KEYS, "d1")
        .agg(expr("count(*) AS observed"))
        .select(
            *DAILY_BAR_KEYS,
            *before_counts.count(
                weight="observed", over=f"{window_prefix} 1 PRECEDING"
            ),
            *total_counts.count(
                weight="observed", over=f"{window_prefix} UNBOUNDED FOLLOWING"
            ),
        )
        .select(
            "symbol",
            expr("date AS change_date"),
            expr("before_n AS n_before"),
            expr("whole_n - before_n AS n_after"),
            before_counts.homogeneity(total_counts).alias("chi_stat"),
        )
        .filter(f"n_before >= {min_side} AND n_after >= {min_side}")
    )
    sort_order = [expr("rint(chi_stat * 1e6)").desc(), "change_date"]
    return top_n_per_group(candidates, ["symbol"], sort_order, 1).drop("place")


def daily_return_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the first digits of each symbol's absolute daily returns.

    Returns span more orders of magnitude than prices, so they suit Benford's law better. Each is
    relative to the previous valid close, regardless of gaps. Unchanged days count as ``flat_days``.
    """
    daily_quotes = get_latest_quotes(read_table(spark, data_dir, "quotes")).filter(
        is_finite_positive("close")
    )
    previous_close = lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    is_valid_return = f"change >= {FLAT_RETURN_THRESHOLD} AND change < double('inf')"
    return (
        daily_quotes.withColumn("previous", previous_close)
        .filter("previous IS NOT NULL")
        .selectExpr("symbol", "abs(close - previous) / previous AS change")
        .selectExpr("*", f"IF({is_valid_return}, change, NULL) AS value")
        .transform(with_first_digit, precision=RETURN_PRECISION)
        .groupBy("symbol")
        .agg(
            *FIRST_DIGIT_COUNTS.count(),
            expr(f"count_if(change < {FLAT_RETURN_THRESHOLD}) AS flat_days"),
        )
        .select("symbol", "n", "flat_days", FIRST_DIGIT_COUNTS.mad().alias("mad"))
    )


def digit_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each series' first-digit test for day-to-day autocorrelation.

    The chi-square test assumes independent values, which prices are not. ``persistence``, from 0
    to 1, measures how much more often the previous day's digit repeats than expected from the
    series' own digit distribution. ``effective_n`` is the resulting effective sample size (at least
    1), and ``p_value`` is computed from the statistic scaled down to that size.
    """
    daily_values = quote_values(
        get_latest_quotes(read_table(spark, data_dir, "quotes")), DAILY_BAR_KEYS
    )
    previous_digit = lag("d1").over(Window.partitionBy(*SERIES).orderBy("date"))
    expected_repeat_rate = (
        f"({' + '.join(f'{share} * {share}' for share in FIRST_DIGIT_COUNTS.shares)})"
    )
    excess_repeat_rate = (
        f"try_divide(repeat_share - {expected_repeat_rate}, 1 - {expected_repeat_rate})"
    )
    return (
        with_first_digit(daily_values)
        .withColumn("previous", previous_digit)
        .groupBy(*SERIES)
        .agg(
            *FIRST_DIGIT_COUNTS.count(), expr("avg(int(d1 = previous)) AS repeat_share")
        )
        .withColumn("chi_stat", FIRST_DIGIT_COUNTS.chi_square())
        .selectExpr(
            *SERIES,
            "n",
            "chi_stat",
            "repeat_share",
            f"greatest(coalesce({excess_repeat_rate}, 1), 0) AS persistence",
        )
        .selectExpr(
            "*", "greatest(n * (1 - persistence) / (1 + persistence), 1) AS effective_n"
        )
        .withColumn("p_value", chi_square_tail("(chi_stat * effective_n / n)", df="8"))
    )


def unit_slip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current closes with a suspected unit error, each with a corrected ``likely_close``.

    A close is flagged when it differs from both the previous and next close by about the same
    ``factor``: 100 or 1,000, up or down. Its decimal digits are unchanged, so decimal tests miss it.
    """
    daily_quotes = get_latest_quotes(read_table(spark, data_dir, "quotes")).filter(
        is_finite_positive("close")
    )
    date_window = Window.partitionBy("symbol").orderBy("date")
    return (
        daily_quotes.withColumn("level", log10("close"))
        .withColumns(
            {
                "before": lag("level").over(date_window),
                "after": lead("level").over(date_window),
            }
        )
        .withColumn(
            "factor", F.pow(10.0, unit_error_exponent("level", "before", "after"))
        )
        .filter("factor IS NOT NULL")
        .select("quote_id", "symbol", "date", "close", "factor")
        .withColumn("likely_close", expr("close / factor"))
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how corrections affect each series by comparing the first and latest quote versions.

    ``digit_changes`` counts the days where both versions are valid and their first digits differ.
    """
    version_struct = f"struct({', '.join(VERSION_ORDER + QUOTE_MEASURES)})"
    stack_args = ", ".join(
        f"'{name}', first.{name}, latest.{name}" for name in QUOTE_MEASURES
    )
    daily_versions = (
        read_table(spark, data_dir, "quotes")
        .groupBy(*DAILY_BAR_KEYS)
        .agg(
            expr(f"min({version_struct}) AS first"),
            expr(f"max({version_struct}) AS latest"),
        )
        .selectExpr(
            "*", f"stack(2, {stack_args}) AS (measure, first_value, latest_value)"
        )
    )
    for version in ("first", "latest"):
        is_valid = has_valid_close(f"{version}.close") & is_finite_positive(
            f"{version}_value"
        )
        valid_values = daily_versions.withColumn(
            "value", when(is_valid, col(f"{version}_value"))
        )
        daily_versions = with_first_digit(valid_values, name=f"{version}_d1")

    first_counts = DigitCounts.named("first_")
    latest_counts = DigitCounts.named("latest_")
    digit_changes = expr("count_if(first_d1 <> latest_d1) AS digit_changes")
    return (
        daily_versions.groupBy(*SERIES)
        .agg(
            *first_counts.count("first_d1"),
            *latest_counts.count("latest_d1"),
            digit_changes,
        )
        .filter("first_n + latest_n > 0")
        .select(
            *SERIES,
            expr("first_n AS n_first"),
            first_counts.mad().alias("mad_first"),
            expr("latest_n AS n_latest"),
            latest_counts.mad().alias("mad_latest"),
            "digit_changes",
        )
    )


JOBS = (
    daily_cross_section,
    rolling_conformity,
    band_transitions,
    nonconforming_spells,
    digit_changepoint,
    daily_return_conformity,
    digit_persistence,
    unit_slip_quotes,
    revision_impact,
)
