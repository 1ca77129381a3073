"""Diagnostics for quote series on which the standard tests can be misleading."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, greatest, lit, when

from digitlens.dimensions import D1, D2, D3
from digitlens.functions.digits import PRECISION, is_finite_positive, leading_digit
from digitlens.functions.grades import severity, verdict
from digitlens.functions.laws import bin_count, dimension_attribute
from digitlens.functions.literals import array_literal, literal
from digitlens.functions.statistics import (
    MIN_P_VALUE,
    chance_mad,
    mad_noise_bound,
    z_score,
)
from digitlens.operators.alternatives import compare_signatures, fit_to_laws
from digitlens.operators.conformity import fit_bins, series_grades
from digitlens.operators.histogram import fill_missing_bins, with_expectation
from digitlens.operators.layout import task_count, required_task_count
from digitlens.operators.ordered import (
    RunningAggregate,
    SortedRanges,
    distinct_with_cumulative_weight,
)
from digitlens.operators.series import stack_measures, with_rounding, with_signature
from digitlens.plans.inputs import (
    QUOTE_MEASURES,
    SERIES,
    quote_histogram,
    compute_quote_tests,
    quote_values,
    filter_usable_volumes,
)
from digitlens.sources.feeds import has_valid_close
from digitlens.sources.folders import materialize
from digitlens.sources.tables import read_table

RADIX_SWEEP_BASES = range(3, 17)


def series_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dropped values, cardinality and range of each series before testing.

    Benford's law needs many distinct values across several orders of magnitude (``decades``).
    ``short_values`` counts values with no third digit. Both series of every symbol are returned,
    even if they are empty.
    """
    quotes = read_table(spark, data_dir, "quotes").withColumn(
        "valid", has_valid_close()
    )
    value_counts = (
        stack_measures(quotes, ["symbol", "valid"], QUOTE_MEASURES)
        .withColumn(
            "value", when(col("valid") & is_finite_positive("value"), col("value"))
        )
        .groupBy(*SERIES, "value")
        .agg(expr("count(*) AS copies"))
    )
    return (
        with_signature(value_counts)
        .groupBy(*SERIES)
        .agg(
            expr("sum(IF(value IS NULL, 0, copies)) AS n"),
            expr("sum(IF(value IS NULL, copies, 0)) AS dropped"),
            expr("count(value) AS distinct_values"),
            expr("sum(IF(prefix < 100, copies, 0)) AS short_values"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("int(count(DISTINCT exponent)) AS decades"),
        )
    )


def custom_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series against user-defined distributions, which may omit or disallow digits.

    Use this for data known not to follow Benford's law, such as prices with a fixed tick size.
    Returns one row per series, law and dimension; see ``fit_to_laws`` for the output columns.
    """
    histogram = quote_histogram(read_table(spark, data_dir, "quotes"))
    return fit_to_laws(histogram, SERIES, read_table(spark, data_dir, "digit_laws"))


def padding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the second- and third-digit tests with and without zero-padding of round values.

    12 has no third digit, so the digit 0 is under-counted. The padded tests treat it as 120.
    """
    signatures = with_signature(quote_values(read_table(spark, data_dir, "quotes")))
    pad_factor = "CASE WHEN prefix < 10 THEN 100 WHEN prefix < 100 THEN 10 ELSE 1 END"
    padded = signatures.selectExpr("*", f"prefix * {pad_factor} AS padded_prefix")
    return compare_signatures(padded, SERIES, "padded_", [D2, D3]).drop("changed")


def excess_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each MAD with the MAD expected by chance for the same sample size and bin count.

    Fixed thresholds fail short series and pass dimensions with many bins; the excess MAD avoids
    both biases.
    """
    return (
        compute_quote_tests(read_table(spark, data_dir, "quotes"))
        .select(*SERIES, "dimension", "n", "mad", chance_mad().alias("chance_mad"))
        .filter("n > 0")
        .selectExpr("*", "mad - chance_mad AS excess", "mad / chance_mad AS ratio")
    )


def adjusted_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' verdict with and without adjustment for sample size and bin count.

    With the standard thresholds, short series fail by chance and the first-three-digits test can
    never fail, because a MAD cannot exceed 2 / bins. The adjusted grades use the part of the MAD
    above the noise bound, rescaled to the nine bins that the thresholds were designed for.
    """
    mad_above_noise = greatest(col("mad") - mad_noise_bound(), lit(0.0))
    adjusted_mad = when(expr("n > 0"), mad_above_noise * bin_count() / len(D1.digits))
    return (
        compute_quote_tests(read_table(spark, data_dir, "quotes"))
        .withColumn("adjusted", adjusted_mad)
        .withColumns(
            {"severity": severity(), "adjusted_severity": severity("adjusted")}
        )
        .groupBy(*SERIES)
        .agg(
            expr("max(n) AS n"),
            series_grades().alias("grades"),
            series_grades("adjusted_severity").alias("adjusted_grades"),
        )
        .withColumns(
            {"final_grade": verdict(), "adjusted_grade": verdict("adjusted_grades")}
        )
    )


def with_q_values(tests: DataFrame, keys: list[str]) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` to a family of tests uniquely identified by ``keys``.

    The q-value is the running minimum of m * p / rank in descending p-value order. The first row
    of a tie has the rank shared by the whole tie, so tied p-values get the same q-value.
    """
    family = materialize(tests.withColumn("_family", lit(0)))
    num_tasks = required_task_count(family, family.count())
    ranked = SortedRanges.cut(
        family, ["_family"], [desc("p_value"), *keys], num_tasks
    ).with_running(
        {
            "_larger": RunningAggregate("sum", "1"),
            "_m": RunningAggregate("sum", "1", whole_group=True),
        }
    )
    adjusted_p = "p_value * (_m / (_m - _larger))"
    with_running_min = ranked.with_running(
        {"_least": RunningAggregate("min", adjusted_p)}
    ).rows
    return with_running_min.select(
        *tests.columns, expr(f"least(_least, {adjusted_p}) AS q_value")
    )


def false_discovery_screen(
    spark: SparkSession, data_dir: str, rate: float = 0.05
) -> DataFrame:
    """Flag tests across all series and dimensions at a false discovery rate of ``rate``.

    Among thousands of tests, many have a small p-value by chance. The ``q_value`` corrects for
    multiple comparisons, treating all tests as one family.
    """
    keys = [*SERIES, "dimension"]
    tests = compute_quote_tests(read_table(spark, data_dir, "quotes")).select(
        *keys, "p_value"
    )
    adjusted_tests = with_q_values(tests.filter("p_value IS NOT NULL"), keys)
    return adjusted_tests.withColumn("flagged", col("q_value") <= rate)


def digit_spikes(
    spark: SparkSession, data_dir: str, z_above: float = 3.0, min_expected: float = 5.0
) -> DataFrame:
    """Find strongly over- or under-represented digits in each series, including absent digits.

    ``z`` is the signed distance from the expected count in standard deviations. Bins with an
    expected count below ``min_expected`` are excluded because their z-scores are unreliable.
    """
    bins = with_expectation(
        quote_histogram(read_table(spark, data_dir, "quotes")), SERIES
    )
    # Filter before filling: most series are too short for any of the 900 three-digit bins to qualify.
    max_expected = col("n") * dimension_attribute(lambda dim: max(dim.probabilities))
    return (
        fill_missing_bins(bins.filter(max_expected >= min_expected), SERIES)
        .withColumn("z", z_score("observed", "n", "expected_p"))
        .filter(f"expected >= {literal(min_expected)} AND abs(z) > {literal(z_above)}")
        .select(*SERIES, "dimension", "digit", "observed", "expected", "z")
    )


def mantissa_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' distance from Benford's law on full significands, without binning.

    Under Benford's law the log significands are uniformly distributed. ``max_gap`` is the
    Kolmogorov-Smirnov statistic for uniformity, and ``gap_sum`` is Kuiper's statistic, which is
    scale-invariant.
    """
    values = with_rounding(quote_values(read_table(spark, data_dir, "quotes")))
    counts = values.groupBy(*SERIES, "significand").agg(expr("count(*) AS equal"))
    first_two_digits = f"significand div {10 ** (PRECISION - 2)}"
    num_tasks = task_count(values)
    return (
        distinct_with_cumulative_weight(
            counts, SERIES, ["significand"], first_two_digits, "equal", num_tasks
        )
        .selectExpr("*", "total AS n", f"log10(significand / 1e{PRECISION - 1}) AS u")
        .groupBy(*SERIES, "n")
        .agg(
            expr("max((place + equal) / n - u) AS over"),
            expr("max(u - place / n) AS under"),
        )
        .selectExpr(
            *SERIES, "n", "greatest(over, under) AS max_gap", "over + under AS gap_sum"
        )
    )


def mantissa_arc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mantissa arc test to find each series' direction of bias and where it clusters.

    The log significands are mapped onto the unit circle, where they are uniform under Benford's
    law. ``pull`` is their mean resultant length, from 0 to 1, ``p_value`` is from the Rayleigh
    test, and ``favourite`` is the significand at the mean angle. ``distortion`` is the relative
    excess of the mean significand over the Benford mean, so inflated values make it positive.
    """
    benford_mean = literal(9 / math.log(10))
    return (
        with_rounding(quote_values(read_table(spark, data_dir, "quotes")))
        .selectExpr(*SERIES, f"significand / 1e{PRECISION - 1} AS s")
        .selectExpr("*", "2 * pi() * log10(s) AS angle")
        .groupBy(*SERIES)
        .agg(
            expr("count(*) AS n"),
            expr("avg(cos(angle)) AS x"),
            expr("avg(sin(angle)) AS y"),
            expr(f"avg(s) / {benford_mean} - 1 AS distortion"),
        )
        .selectExpr(
            *SERIES,
            "n",
            "hypot(x, y) AS pull",
            "exp(-n * (x * x + y * y)) AS p_value",
            "pow(10, pmod(atan2(y, x) / (2 * pi()), 1)) AS favourite",
            "distortion",
        )
        .withColumn("p_value", expr(f"IF(p_value < {MIN_P_VALUE}, 0, p_value)"))
    )


def radix_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the true leading digit of each volume's integer part in every base from 3 to 16.

    Natural data follows Benford's law in every base, while data manipulated to pass in base 10
    may not. Volumes below 1 or too large for a signed 64-bit integer are excluded.
    """
    explode_bases = f"explode({array_literal(RADIX_SWEEP_BASES)}) AS base"
    bins = (
        filter_usable_volumes(read_table(spark, data_dir, "quotes"))
        .filter(f"volume >= 1 AND volume < {literal(2.0**63)}")
        .selectExpr("symbol", "bigint(volume) AS whole", explode_bases)
        .groupBy("symbol", "base", leading_digit("whole", "base").alias("digit"))
        .agg(expr("count(*) AS observed"))
        .selectExpr(
            "*",
            "sum(observed) OVER (PARTITION BY symbol, base) AS n",
            "log(base, 1 + 1 / digit) AS expected_p",
        )
    )
    tests = fit_bins(bins, ["symbol", "base"], k=expr("base - 1"))
    return tests.select("symbol", "base", "n", "chi_stat", "mad")


JOBS = (
    series_suitability,
    custom_law_fit,
    padding_effect,
    excess_mad,
    adjusted_verdicts,
    false_discovery_screen,
    digit_spikes,
    mantissa_distance,
    mantissa_arc,
    radix_sweep,
)
