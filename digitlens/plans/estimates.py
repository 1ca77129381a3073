"""Estimation jobs based on sampling, simulation, sketches and nearest-neighbour search."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from digitlens.functions.digits import PRECISION
from digitlens.functions.literals import array_literal, literal
from digitlens.functions.resampling import bootstrap_mad_quantiles, monte_carlo_p_value
from digitlens.functions.statistics import MIN_CHI_SQUARE_SAMPLE_SIZE
from digitlens.functions.tally import FIRST_DIGIT_COUNTS, DigitCounts
from digitlens.operators.neighbours import nearest_neighbours
from digitlens.operators.sampling import sample_per_group
from digitlens.operators.series import (
    read_digits,
    with_first_digit,
    with_rounding,
    with_signature,
)
from digitlens.plans.inputs import (
    SERIES,
    TRADE_MEASURES,
    deduplicate_trades,
    quote_tallies,
    quote_values,
    volume_tallies,
    with_quote_year,
)
from digitlens.sources.folders import resolve_output_folder
from digitlens.sources.stores import Store
from digitlens.sources.tables import read_table

# The rank error of each decile is at most n / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 400
# Each theta sketch retains 2 ** _SKETCH_BITS hashes, for a standard error of 0.8%.
_SKETCH_BITS = 14


def sampled_conformity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each series' first-digit MAD from a random sample, and store the sample.

    Series with at most ``size`` values are used in full.
    """
    values = quote_values(read_table(spark, data_dir, "quotes"))
    store = Store(f"{resolve_output_folder(spark, output_dir)}/sampled_values")
    sample = store.publish(sample_per_group(values, SERIES, size, seed))
    sample_counts = DigitCounts.named("sample_")
    digit_counts = (
        with_first_digit(sample).groupBy(*SERIES, "n").agg(*sample_counts.count())
    )
    return digit_counts.select(
        *SERIES, "n", "sample_n", sample_counts.mad().alias("sample_mad")
    )


def bootstrap_mad_interval(
    spark: SparkSession,
    data_dir: str,
    min_values: int = 30,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute a 90% bootstrap interval for each series' first-digit MAD.

    ``mad_low`` and ``mad_high`` estimate the 5th and 95th percentiles of the MAD over same-size
    resamples drawn with replacement. A conformity band is stable if it contains both bounds.
    """
    digit_counts = quote_tallies(read_table(spark, data_dir, "quotes")).filter(
        f"n >= {min_values}"
    )
    interval = bootstrap_mad_quantiles((0.05, 0.95), resamples, seed)
    # The rows are small but costly to resample, so size-based partitioning gives too few tasks.
    return (
        digit_counts.repartition(spark.sparkContext.defaultParallelism)
        .withColumns({"mad": FIRST_DIGIT_COUNTS.mad(), "ends": interval})
        .selectExpr(*SERIES, "n", "mad", "ends[0] AS mad_low", "ends[1] AS mad_high")
    )


def small_sample_pvalue(
    spark: SparkSession, data_dir: str, trials: int = 10_000, seed: int = 0
) -> DataFrame:
    """Estimate Monte Carlo first-digit p-values for series too short for the chi-square test.

    The chi-square approximation needs an expected count of five per bin, which takes 110 values.
    ``p_estimate`` is the fraction of ``trials`` in which a same-size sample from the Benford
    distribution fits at least as poorly as the series.
    """
    max_sample_size = MIN_CHI_SQUARE_SAMPLE_SIZE - 1
    return (
        quote_tallies(read_table(spark, data_dir, "quotes"))
        .filter(f"n <= {max_sample_size}")
        .select(*SERIES, "n", FIRST_DIGIT_COUNTS.chi_square().alias("chi_stat"))
        .withColumn("p_estimate", monte_carlo_p_value(max_sample_size, trials, seed))
    )


def approx_significand_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' significand deciles, alongside those expected under Benford's law.

    Each estimate is an observed significand of the series, with a rank error of at most 0.25%.
    """
    percentiles = array_literal(decile / 10 for decile in range(1, 10))
    return (
        with_rounding(quote_values(read_table(spark, data_dir, "quotes")))
        .groupBy(*SERIES)
        .agg(
            expr("count(*) AS n"),
            expr(
                f"approx_percentile(significand, {percentiles}, {_QUANTILE_ACCURACY}) AS deciles"
            ),
        )
        .selectExpr("*", "posexplode(deciles) AS (place, significand)")
        .selectExpr(
            *SERIES,
            "place + 1 AS decile",
            "n",
            "pow(10, (place + 1) / 10) AS expected",
            f"significand / 1e{PRECISION - 1} AS estimate",
        )
    )


def approx_distinct_digit_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct digit strings across all symbols, per year and overall.

    Low cardinality suggests stale or copied data. The overall row has a null year and is computed
    by merging the yearly sketches, which avoids a second pass.
    """
    quotes = with_quote_year(read_table(spark, data_dir, "quotes"))
    yearly_sketches = (
        with_signature(quote_values(quotes, ["quote_year"]))
        .groupBy("measure", "quote_year")
        .agg(
            expr("count(*) AS n"),
            expr(f"theta_sketch_agg(digits, {_SKETCH_BITS}) AS sketch"),
        )
    )
    union_estimate = f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_BITS}))"
    return yearly_sketches.groupingSets(
        [["measure", "quote_year"], ["measure"]], "measure", "quote_year"
    ).agg(expr("sum(n) AS n"), expr(f"{union_estimate} AS distinct_estimate"))


def frequent_digit_strings(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent digit strings in trades, such as round lots and common amounts.

    The result includes every string with at least ``min_share`` of a measure's values, and none
    with less than half that share. Counts come from a frequent-items sketch with an error of at
    most 3.5 * n / sketch size, sized to keep the error in share below a quarter of ``min_share``.
    """
    trades = deduplicate_trades(read_table(spark, data_dir, "trades"), *TRADE_MEASURES)
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    return (
        read_digits(trades, [], TRADE_MEASURES)
        .groupBy("measure")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k(digits, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr("measure", "n", "inline(top) AS (digits, count_estimate)")
        .filter(f"count_estimate >= {literal(0.75 * min_share)} * n")
        .select("measure", "digits", "n", "count_estimate")
    )


def similar_digit_profiles(
    spark: SparkSession, data_dir: str, min_values: int = 100, tolerance: float = 1.2
) -> DataFrame:
    """Find each symbol's approximate nearest neighbour by first-digit distribution of volume.

    Similar series may share a source. The distance is Euclidean over the nine digit proportions,
    and is at most ``tolerance`` times the distance to the true nearest neighbour. A tolerance of 1
    is exact but searches more candidates.
    """
    digit_counts = volume_tallies(read_table(spark, data_dir, "quotes")).filter(
        f"n >= {min_values}"
    )
    profiles = digit_counts.selectExpr(
        "symbol AS id", f"array({', '.join(FIRST_DIGIT_COUNTS.shares)}) AS vector"
    )
    return nearest_neighbours(profiles, tolerance=tolerance).withColumnRenamed(
        "id", "symbol"
    )


JOBS = (
    sampled_conformity,
    bootstrap_mad_interval,
    small_sample_pvalue,
    approx_significand_deciles,
    approx_distinct_digit_strings,
    frequent_digit_strings,
    similar_digit_profiles,
)
