"""Goodness-of-fit tests on digit histograms, and the per-series verdicts derived from them.

The statistics cover all bins of a dimension but are computed from the non-empty bins only. Empty
bins contribute their total probability to the summed deviation, and ``n`` times that probability to
the chi-square statistic. A short series therefore needs a few dozen rows rather than 1,041.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from digitlens.dimensions import (
    D1,
    D3,
    D123,
    DECISIVE_DIMENSIONS,
    DIMENSIONS,
    Dimension,
)
from digitlens.functions.grades import band, grade_letters, severity, verdict
from digitlens.functions.laws import bin_count
from digitlens.functions.statistics import chi_square_tail
from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.operators.counters import fit_counters, series_counters
from digitlens.operators.histogram import dimension_window, histogram, with_expectation
from digitlens.operators.series import PASSTHROUGH_READER, DigitReader, read_digits

TEST_STATISTICS = ("n", "k", "df", "chi_stat", "p_value", "mad")

_RESIDUAL = "(observed - n * expected_p)"
_SUMS_OVER_OCCUPIED_BINS = {
    "_occupied": "count(digit)",
    "_covered": "sum(expected_p)",
    "_squares": f"sum({_RESIDUAL} * {_RESIDUAL} / (n * expected_p))",
    "_gaps": f"sum(abs({_RESIDUAL}))",
}


def _with_test_statistics(sums: DataFrame, k: Column) -> DataFrame:
    # Use exactly 0 when no bin is empty, so a large n cannot amplify rounding error in the sum.
    unseen_mass = "IF(_occupied = k, 0, 1 - _covered)"
    return sums.withColumn("k", k).selectExpr(
        f"* EXCEPT ({', '.join(_SUMS_OVER_OCCUPIED_BINS)})",
        "k - 1 AS df",
        f"_squares + n * {unseen_mass} AS chi_stat",
        f"(try_divide(_gaps, n) + {unseen_mass}) / k AS mad",
    )


def fit_bins(bins: DataFrame, keys: Sequence[str], k: Column) -> DataFrame:
    """Test each group of non-empty ``bins`` (columns: digit, observed, expected_p, n).

    ``n`` is the group's sample size and ``k`` its number of possible digits. ``chi_stat`` is
    Pearson's statistic, ``p_value`` its upper-tail probability at ``df`` degrees of freedom and
    ``mad`` the mean absolute deviation of the proportions. These three are null when ``n`` is 0.
    """
    agg_exprs = (
        expr(f"{sql} AS {name}") for name, sql in _SUMS_OVER_OCCUPIED_BINS.items()
    )
    test_results = _with_test_statistics(bins.groupBy(*keys, "n").agg(*agg_exprs), k)
    return test_results.withColumn("p_value", chi_square_tail()).select(
        *keys, *TEST_STATISTICS
    )


def goodness_of_fit(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Test a histogram against Benford's law, per series and dimension. See ``fit_bins``."""
    return fit_bins(with_expectation(counts, keys), [*keys, "dimension"], bin_count())


def fit_signatures(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[Dimension] = DIMENSIONS,
    reader: DigitReader = PASSTHROUGH_READER,
) -> DataFrame:
    """Count and test digits, using existing signature columns or extracting them with ``reader``.

    A histogram is only needed for the 900 three-digit bins.
    """
    series_keys = reader.series(keys)
    if D123 in dimensions:
        return goodness_of_fit(histogram(df, keys, dimensions, reader), series_keys)
    counters = series_counters(reader.readings(df, keys), series_keys, dimensions)
    return fit_counters(counters, series_keys, dimensions)


def with_goodness_of_fit(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``with_expectation`` and add the dimension's test statistics to each bin."""
    test_window = dimension_window(keys)
    agg_sql = {**_SUMS_OVER_OCCUPIED_BINS, "_last": "max(digit)"}
    window_exprs = {name: expr(sql).over(test_window) for name, sql in agg_sql.items()}
    # The p-value is expensive, so compute it on one bin per test and copy it to the others.
    return (
        _with_test_statistics(
            with_expectation(counts, keys).withColumns(window_exprs), bin_count()
        )
        .withColumn("p_value", when(expr("digit = _last"), chi_square_tail()))
        .withColumn("p_value", F.max("p_value").over(test_window))
        .drop("_last")
    )


def _dimension_statistic_sql(name: str, dimension: Dimension) -> str:
    return f"max(IF(dimension = '{dimension.id}', {name}, NULL))"


def series_grades(severity_col: str = "severity") -> Column:
    """Return an aggregate that builds a series' grade string from one row per dimension.

    Only the rows for ``DECISIVE_DIMENSIONS`` are required.
    """
    severities = {
        dim: _dimension_statistic_sql(severity_col, dim) for dim in DIMENSIONS
    }
    severities[D123] = (
        f"coalesce({severities[D123]}, IF({severities[D3]} IS NULL, NULL, 0))"
    )
    return grade_letters(list(severities.values()))


def compute_verdicts(
    test_results: DataFrame, keys: Sequence[str], scale: Callable[[], Column] = severity
) -> DataFrame:
    """Return ``n``, ``mad_1``, the seven ``grades`` and ``final_grade`` for each tested series.

    Verdicts use only the deviations, graded by ``scale``. The chi-square statistic grows with
    sample size, so it would reject nearly every long series.
    """
    return (
        test_results.withColumn("severity", scale())
        .groupBy(*keys)
        .agg(
            expr(f"{_dimension_statistic_sql('n', D1)} AS n"),
            expr(f"{_dimension_statistic_sql('mad', D1)} AS mad_1"),
            series_grades().alias("grades"),
        )
        .withColumn("final_grade", verdict())
    )


def with_band(counts: DataFrame) -> DataFrame:
    """Add ``chi_stat``, ``mad`` and the conformity ``band`` from each row's first-digit counts."""
    statistics = {
        "chi_stat": FIRST_DIGIT_COUNTS.chi_square(),
        "mad": FIRST_DIGIT_COUNTS.mad(),
    }
    return counts.withColumns(statistics).withColumn("band", band())


def digit_tests(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Test every series in ``df``, extracting digits once. See ``fit_bins`` for the statistics."""
    return fit_signatures(
        read_digits(df, keys, measures), [*keys, "measure"], dimensions
    )


def verdicts(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Grade every series on all seven dimensions. See ``compute_verdicts`` for the columns."""
    return compute_verdicts(
        digit_tests(df, keys, measures, DECISIVE_DIMENSIONS), [*keys, "measure"]
    )
