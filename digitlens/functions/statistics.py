"""Statistical functions that have no Spark SQL built-in."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sqrt, try_divide

from digitlens.dimensions import DIMENSIONS, Dimension
from digitlens.functions.laws import bin_count, dimension_attribute
from digitlens.functions.literals import array_literal, literal

# Chi-square critical values for 8 degrees of freedom at the 5% and 0.1% significance levels.
CHI_SQUARE_5_PERCENT = 15.507
CHI_SQUARE_1_PER_MILLE = 26.124

# Below this sample size, the expected count for leading digit 9 is less than five.
MIN_CHI_SQUARE_SAMPLE_SIZE = 110

MIN_P_VALUE = 1e-300
_BISECTION_STEPS = 44
# The normal approximation is unreliable for bins with a lower expected count.
_MIN_EXPECTED_COUNT = 5


def chi_square_tail(chi_stat: str = "chi_stat", df: str = "df") -> Column:
    """Compute the chi-square upper-tail probability of ``chi_stat`` with ``df`` degrees of freedom.

    Returns null for a null, NaN or negative statistic or for ``df`` < 1, and 0 for probabilities
    below 1e-300. Uses the incomplete gamma function from Apache Commons Math, which ships with
    Spark, so evaluation stays in the JVM. A Chernoff bound short-circuits very large statistics,
    where the result is negligible and the gamma function may not converge.
    """
    ratio = f"({chi_stat} / {df})"
    log_bound = f"{df} / 2 * (1 - {ratio} + ln({ratio}))"
    tail_prob = f"""double(reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ',
                              double({df} / 2), double({chi_stat} / 2)))"""
    return expr(f"""
        CASE WHEN {chi_stat} >= 0 AND NOT isnan({chi_stat}) AND {df} >= 1 THEN
            CASE WHEN {chi_stat} = double('inf') THEN 0D
                 WHEN {ratio} > 1 AND {log_bound} < {literal(math.log(MIN_P_VALUE))} THEN 0D
                 ELSE transform(array({tail_prob}), p -> IF(p < {literal(MIN_P_VALUE)}, 0D, p))[0]
            END
        END""")


def z_score(observed: str, n: str, probability: str) -> Column:
    """Compute the binomial z-score of a bin's observed count in a sample of size ``n``."""
    expected = f"({n} * {probability})"
    return expr(
        f"try_divide({observed} - {expected}, sqrt({expected} * (1 - {probability})))"
    )


def chance_mad(n: str = "n", dimension: str = "dimension") -> Column:
    """Estimate the MAD expected from sampling noise alone in a Benford sample of size ``n``."""

    def compute_mad_coefficient(dim: Dimension) -> float:
        bin_deviations = [
            math.sqrt(2 * p * (1 - p) / math.pi) for p in dim.probabilities
        ]
        return math.fsum(bin_deviations) / len(bin_deviations)

    return try_divide(dimension_attribute(compute_mad_coefficient, dimension), sqrt(n))


def mad_noise_bound(n: str = "n", dimension: str = "dimension") -> Column:
    """Compute a MAD bound that Benford samples of size ``n`` rarely exceed, even for small ``n``.

    The bound is the mean plus two standard deviations, assuming independent bins. Bins with a low
    expected count use de Moivre's exact binomial mean absolute deviation. Null if ``n`` is 0.
    """
    cases = " ".join(
        f"WHEN '{dim.id}' THEN {array_literal(dim.probabilities)}" for dim in DIMENSIONS
    )
    variance = f"{n} * p * (1 - p)"
    exact_deviation = f"""aggregate(
        sequence(0, int({n} * p)), 2 * pow(1 - p, {n} + 1),
        (product, j) -> product * ({n} - j) * p / (1 - p) / greatest(j, 1))"""
    mean_deviation = f"IF({n} * p < {_MIN_EXPECTED_COUNT}, {exact_deviation}, sqrt(2 * {variance} / pi()))"
    bin_moments = f"transform(CASE {dimension} {cases} END, p -> array({mean_deviation}, {variance}))"
    total = f"""aggregate(
        {bin_moments}, array(0D, 0D),
        (sums, bin) -> array(sums[0] + bin[0], sums[1] + bin[1] - bin[0] * bin[0]),
        sums -> sums[0] + 2 * sqrt(sums[1]))"""
    return try_divide(expr(total), col(n) * bin_count(dimension))


def unit_error_exponent(log_value: str, log_prev: str, log_next: str) -> Column:
    """Return the base-10 exponent of a suspected unit error, or null if none is detected.

    The arguments are base-10 logarithms. A value is flagged if it differs from both the previous
    and the next value by the same factor of 100 or 1,000, within about 12%.
    """
    exponent = f"rint({log_value} - {log_prev})"
    residuals = ", ".join(
        f"abs({log_value} - {neighbour} - {exponent})"
        for neighbour in (log_prev, log_next)
    )
    is_unit_error = f"{log_next} IS NOT NULL AND abs({exponent}) IN (2, 3) AND greatest({residuals}) < 0.05"
    return expr(f"IF({is_unit_error}, {exponent}, NULL)")


def bisect_argmax(derivative: Callable[[str], str], low: float, high: float) -> Column:
    """Find the per-row argmax of a unimodal function between ``low`` and ``high`` by bisection.

    ``derivative`` returns SQL for the derivative at a point. The search runs inside one expression,
    so fitting any number of rows takes a single pass. If an endpoint never moves during the search,
    that endpoint is returned exactly.
    """
    start = literal(float(low))
    end = literal(float(high))
    return expr(f"""
        aggregate(
            sequence(1, {_BISECTION_STEPS}),
            array({start}, ({start} + {end}) / 2, {end}),
            (span, step) -> IF({derivative("span[1]")} > 0,
                               array(span[1], (span[1] + span[2]) / 2, span[2]),
                               array(span[0], (span[0] + span[1]) / 2, span[1])),
            span -> CASE WHEN span[0] = {start} THEN {start}
                         WHEN span[2] = {end} THEN {end}
                         ELSE span[1] END)""")
