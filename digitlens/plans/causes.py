"""Root cause analysis for series that fail the digit tests.

Most failures are benign. Each cause is checked against evidence in the series itself, and several
may apply. Fabrication is suspected when a year's digits cannot be explained by how its values move,
or when the deviation is statistically significant and no benign cause accounts for it.
"""

from __future__ import annotations

import math
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, year

from digitlens.dimensions import D1, DECISIVE_DIMENSIONS
from digitlens.functions.grades import (
    ACCEPTABLE_MAD_THRESHOLD,
    NONCONFORMING,
    severity,
    verdict,
)
from digitlens.functions.literals import literal
from digitlens.functions.statistics import (
    CHI_SQUARE_1_PER_MILLE,
    CHI_SQUARE_5_PERCENT,
    unit_error_exponent,
)
from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.operators.conformity import series_grades
from digitlens.operators.series import with_first_digit, with_signature
from digitlens.plans.inputs import (
    SERIES,
    compute_quote_tests,
    quote_values,
    with_listing,
)
from digitlens.sources.tables import read_table


class FailureCause(NamedTuple):
    """A failure cause: its name, SQL predicate, message template and template argument."""

    name: str
    holds: str
    wording: str
    figure: str


# Lognormal values that fail on their range alone have a log10 standard deviation below this.
NARROW_SPREAD_THRESHOLD = 0.35

TOO_FEW_VALUES = FailureCause(
    "too_few_values",
    "n < 30 OR least_p >= IF(n < 300, 0.001, 0.05)",
    "with n = %d, chance alone can fail these tests",
    "n",
)
STALE_PRICES = FailureCause(
    "stale_prices",
    "stale_share >= 0.3",
    "%.0f%% of days repeat the figure of the day before",
    "100 * stale_share",
)
# The threshold is lower when only the later digits fail, as they are more sensitive to rounding.
_ROUNDED_CONDITION = (
    "round_share >= IF(startswith(grades, 'N') AND first_p < 0.001, 0.5, 0.15)"
)
ROUND_LOTS = FailureCause(
    "round_lots",
    f"{_ROUNDED_CONDITION} AND measure = 'volume'",
    "%.0f%% of values have no more than two significant digits",
    "100 * round_share",
)
ROUND_PRICES = ROUND_LOTS._replace(
    name="round_prices", holds=f"{_ROUNDED_CONDITION} AND measure <> 'volume'"
)
NARROW_RANGE = FailureCause(
    "narrow_range",
    f"log_spread < {NARROW_SPREAD_THRESHOLD}",
    "most values lie within a factor of %.1f, too little to span the first digits",
    "pow(10, 2 * log_spread)",
)
SLOW_DRIFT = FailureCause(
    "narrow_range",
    f"log_spread >= {NARROW_SPREAD_THRESHOLD} AND creep_share >= 0.9",
    "%.0f%% of days stay close to the day before, so the values dwell at a few levels",
    "100 * creep_share",
)
FREQUENT_UNIT_ERRORS = FailureCause(
    "unit_slips",
    "slip_days >= 0.05 * days",
    "%d of the days are off by a factor of about 100 or 1,000 from the days around them",
    "slip_days",
)
BENIGN_CAUSES = (
    TOO_FEW_VALUES,
    STALE_PRICES,
    ROUND_LOTS,
    ROUND_PRICES,
    FREQUENT_UNIT_ERRORS,
    NARROW_RANGE,
    SLOW_DRIFT,
)

FABRICATED_YEARS = FailureCause(
    "made_up_figures",
    "contrived_years > 0",
    "in %d of its years the values move freely, yet have flat or very unlikely first digits",
    "contrived_years",
)
_NO_OTHER_CAUSE = " AND ".join(
    f"NOT ({cause.holds})" for cause in (FABRICATED_YEARS, *BENIGN_CAUSES)
)
FABRICATED_SERIES = FailureCause(
    "made_up_figures",
    f"first_p < 0.001 AND {_NO_OTHER_CAUSE}",
    "the values are varied, yet chance gives such first digits only with probability %.1e",
    "first_p",
)
UNCLEAR = FailureCause(
    "unclear",
    f"first_p >= 0.001 AND {_NO_OTHER_CAUSE}",
    "no cause stands out, and chance gives such digits with probability %.1e",
    "least_p",
)
# Rare unit errors are worth reporting, but are too few to fail a series or rule out fabrication.
RARE_UNIT_ERRORS = FREQUENT_UNIT_ERRORS._replace(
    holds=f"slip_days > 0 AND NOT ({FREQUENT_UNIT_ERRORS.holds})"
)

# In order of precedence.
CAUSES = (
    FABRICATED_YEARS,
    *BENIGN_CAUSES,
    FABRICATED_SERIES,
    UNCLEAR,
    RARE_UNIT_ERRORS,
)

# Whether a year looks fabricated. Its values must neither drift slowly nor be limited to a few lot
# sizes. Its first digits must deviate significantly from Benford's law or be significantly skewed
# towards high digits (``lean``). Lognormal values with low volatility (``swing``) also deviate, by
# about ``narrow`` standard deviations, but are never as uniform as randomly chosen digits.
_FABRICATED_YEAR_CONDITION = f"""
    n >= 15 AND creeps < 0.6 * steps
    AND (2 * plain_days < n OR least({", ".join(FIRST_DIGIT_COUNTS.counts)}) > 0)
    AND (sqrt(chi_stat) > sqrt({CHI_SQUARE_1_PER_MILLE}) + narrow OR lean > 3.3 + narrow
         OR chi_stat > {CHI_SQUARE_1_PER_MILLE} AND flat_stat < {CHI_SQUARE_5_PERCENT} + n / 50)"""


def _mean_first_digit_z_score() -> Column:
    """Return the z-score of the mean first digit under Benford's law."""
    mean = math.sumprod(D1.digits, D1.probabilities)
    variance = math.sumprod(
        [(digit - mean) ** 2 for digit in D1.digits], D1.probabilities
    )
    digit_sum = " + ".join(
        f"{digit} * {count}"
        for digit, count in zip(D1.digits, FIRST_DIGIT_COUNTS.counts)
    )
    return expr(f"({digit_sum} - n * {literal(mean)}) / sqrt(n * {literal(variance)})")


def compute_series_evidence(quotes: DataFrame) -> DataFrame:
    """Compute diagnostic metrics for each quote series from its daily aggregates.

    ``log_spread`` is the standard deviation of the log10 values and ``creep_share`` the fraction
    of days within about 25% of the previous day. ``contrived_years`` counts the calendar years
    whose first digits suggest fabrication.
    """
    daily = (
        with_signature(quote_values(quotes, ["symbol", "date"]))
        .selectExpr("*", "log10(value) AS level")
        .groupBy(*SERIES, "date")
        .agg(
            expr("count(*) AS value_count"),
            expr("count_if(trimmed_length <= 2) AS round_values"),
            expr("max(trimmed_length) = 1 AS plain"),
            expr("sum(level) AS levels"),
            expr("sum(level * level) AS squares"),
            expr("max(level) AS level"),
            expr("max(value) AS value"),
        )
    )
    date_window = Window.partitionBy(*SERIES).orderBy("date")
    with_lag_lead = daily.withColumns(
        {
            "before": lag("level").over(date_window),
            "after": lead("level").over(date_window),
        }
    )
    sum_cols = ("value_count", "round_values", "levels", "squares")
    yearly = (
        with_first_digit(with_lag_lead)
        .withColumn("step", expr("abs(level - before)"))
        .groupBy(*SERIES, year("date"))
        .agg(
            *FIRST_DIGIT_COUNTS.count(),
            *(F.sum(name).alias(name) for name in sum_cols),
            expr("count_if(plain) AS plain_days"),
            expr("count(step) AS steps"),
            expr("count_if(step < 0.1) AS creeps"),
            expr("count_if(step = 0) AS repeats"),
            # Estimate log volatility from daily changes, capped so unit errors do not inflate it.
            expr("avg(IF(step > 1.5, 1.5, step)) * sqrt(pi()) / 2 AS swing"),
            F.count(unit_error_exponent("level", "before", "after")).alias("slip_days"),
        )
        .withColumns(
            {
                "chi_stat": FIRST_DIGIT_COUNTS.chi_square(),
                "flat_stat": replace(FIRST_DIGIT_COUNTS, law=(1 / 9,) * 9).chi_square(),
                "lean": _mean_first_digit_z_score(),
                "narrow": expr("sqrt(2 * n * exp(-pow(2 * pi() * swing, 2)))"),
            }
        )
    )
    variance = (
        "sum(squares) / sum(value_count) - pow(sum(levels) / sum(value_count), 2)"
    )
    return yearly.groupBy(*SERIES).agg(
        expr("sum(n) AS days"),
        expr(f"sqrt(greatest({variance}, 0)) AS log_spread"),
        expr("sum(creeps) / greatest(sum(steps), 1) AS creep_share"),
        expr("sum(repeats) / greatest(sum(steps), 1) AS stale_share"),
        expr("sum(round_values) / sum(value_count) AS round_share"),
        expr("sum(slip_days) AS slip_days"),
        expr(f"count_if({_FABRICATED_YEAR_CONDITION}) AS contrived_years"),
    )


def deviation_cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the causes for each failing series, with supporting metrics and listing details.

    A series fails if its first-digit grade or its verdict is nonconforming. ``causes`` lists all
    matching causes, ``cause`` is the first by precedence, and ``explanation`` describes them.
    ``least_p`` is the smallest p-value among the failed dimensions.
    """
    quotes = read_table(spark, data_dir, "quotes")
    failing_series = (
        compute_quote_tests(quotes, DECISIVE_DIMENSIONS)
        .withColumn("severity", severity())
        .groupBy(*SERIES)
        .agg(
            expr("max(n) AS n"),
            expr("max(IF(dimension = 'd1', mad, NULL)) AS mad_1"),
            expr("max(IF(dimension = 'd1', p_value, NULL)) AS first_p"),
            expr(
                f"min(IF(mad >= {ACCEPTABLE_MAD_THRESHOLD}, p_value, NULL)) AS least_p"
            ),
            series_grades().alias("grades"),
        )
        .withColumn("final_grade", verdict())
        .filter(f"startswith(grades, 'N') OR final_grade = {literal(NONCONFORMING)}")
    )
    cause_exprs = (f"IF({cause.holds}, '{cause.name}', NULL)" for cause in CAUSES)
    explanation_exprs = (
        f"IF({cause.holds}, format_string({literal(cause.wording)}, {cause.figure}), NULL)"
        for cause in CAUSES
    )
    return (
        failing_series.join(compute_series_evidence(quotes), list(SERIES))
        .transform(
            with_listing, read_table(spark, data_dir, "listings"), "issuer", "sector"
        )
        .withColumn("causes", expr(f"concat_ws(',', {', '.join(cause_exprs)})"))
        .selectExpr(
            *SERIES,
            "issuer",
            "sector",
            "n",
            "mad_1",
            "grades",
            "final_grade",
            "substring_index(causes, ',', 1) AS cause",
            "causes",
            f"concat_ws('; ', {', '.join(explanation_exprs)}) AS explanation",
            "least_p",
            "log_spread",
            "stale_share",
            "round_share",
            "slip_days",
            "contrived_years",
        )
    )


JOBS = (deviation_cause_report,)
