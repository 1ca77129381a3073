"""Classify mean absolute deviations (MAD) into bands, grades and verdicts.

There are two scales. *Bands* apply only to the first-digit MAD. *Grades* apply the same thresholds
to every dimension, and the seven grades determine the verdict. The grades of a series are encoded
as a seven-letter string in ``DIMENSIONS`` order: C for close, A for acceptable, N for
nonconforming and - for unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from digitlens.dimensions import D1, DIMENSIONS, Dimension, Role
from digitlens.functions.literals import literal, recode
from digitlens.functions.statistics import CHI_SQUARE_1_PER_MILLE

# Grade and verdict labels.
CLOSE = "Close conformity (highly natural)"
ACCEPTABLE = "Acceptable (natural)"
NONCONFORMING = "Nonconformity (unnatural)"
SEVERE = "Severe nonconformity (severely unnatural)"
GRADE_LABELS = {"C": CLOSE, "A": ACCEPTABLE, "N": NONCONFORMING}
UNKNOWN_GRADE = "-"

# Exclusive MAD upper bounds for the close and acceptable grades.
CLOSE_MAD_THRESHOLD = 0.007
ACCEPTABLE_MAD_THRESHOLD = 0.015

# First-digit bands and their exclusive MAD upper bounds.
CONFORMING_MAD_THRESHOLD = 0.006
BANDS = {
    "Conforms to Benford": CONFORMING_MAD_THRESHOLD,
    "Slight deviation": 0.012,
    "Marginal deviation": 0.015,
}
WORST_BAND = "Significant deviation"

MIN_ALERT_SAMPLE_SIZE = 50


def band(mad: str = "mad") -> Column:
    """Map a first-digit MAD to its conformity band, preserving nulls."""
    cases = " ".join(
        f"WHEN {mad} < {literal(threshold)} THEN '{name}'"
        for name, threshold in BANDS.items()
    )
    return expr(f"CASE {cases} WHEN {mad} IS NOT NULL THEN '{WORST_BAND}' END")


def severity(mad: str = "mad") -> Column:
    """Map a MAD to a numeric grade that can be aggregated: 0 for C, 1 for A and 2 for N.

    No test yields a negative or NaN MAD, so those are graded nonconforming. Nulls are preserved.
    """
    return expr(f"""
        CASE WHEN {mad} < 0 OR {mad} >= {literal(ACCEPTABLE_MAD_THRESHOLD)} THEN 2
             WHEN {mad} >= {literal(CLOSE_MAD_THRESHOLD)} THEN 1
             WHEN {mad} >= 0 THEN 0 END""")


def severity_label(level: str = "severity") -> Column:
    """Map a numeric severity level to its grade label."""
    return expr(recode(level, dict(enumerate(GRADE_LABELS.values()))))


def grade_letters(levels: list[str]) -> Column:
    """Build the grade string from one severity expression per dimension."""
    letter_by_level = dict(enumerate(GRADE_LABELS))
    letter_exprs = (
        recode(level, letter_by_level, literal(UNKNOWN_GRADE)) for level in levels
    )
    return expr(f"concat({', '.join(letter_exprs)})")


def _grade_letter_sql(grades: str, dimension: Dimension) -> str:
    return f"substr({grades}, {DIMENSIONS.index(dimension) + 1}, 1)"


def _has_grade_sql(grades: str, dimension: Dimension, grade: str) -> str:
    letter = _grade_letter_sql(grades, dimension)
    return f"IF({letter} = '{UNKNOWN_GRADE}', NULL, {letter} = '{grade}')"


def _failure_count_sql(grades: str, role: Role | None) -> str:
    dimensions = (dim for dim in DIMENSIONS if role in (None, dim.role))
    return " + ".join(f"int({_has_grade_sql(grades, dim, 'N')})" for dim in dimensions)


def dimension_grade_label(dimension: Dimension, grades: str = "grades") -> Column:
    """Return the grade label for one dimension, or null if the grade is unknown."""
    return expr(recode(_grade_letter_sql(grades, dimension), GRADE_LABELS))


def failure_count(role: Role | None = None, grades: str = "grades") -> Column:
    """Count failing dimensions with ``role`` (default: all); null if any of them is unknown."""
    return expr(_failure_count_sql(grades, role))


def verdict(grades: str = "grades") -> Column:
    """Return a series' verdict from the first matching rule, defaulting to nonconformity.

    If unknown grades make a rule evaluate to null, the verdict is null, because falling through
    would treat the rule as false. Grades not needed to reach the matching rule may be unknown.
    """
    core_fails = _has_grade_sql(grades, D1, "N")
    secondary_failures = _failure_count_sql(grades, Role.SECONDARY)
    normal_failures = _failure_count_sql(grades, Role.NORMAL)
    rules = {
        CLOSE: " AND ".join(_has_grade_sql(grades, dim, "C") for dim in DIMENSIONS),
        SEVERE: f"{core_fails} AND {secondary_failures} = 2",
        ACCEPTABLE: f"NOT {core_fails} AND {secondary_failures} < 2 AND {normal_failures} < 3",
    }
    verdict_sql = literal(NONCONFORMING)
    for label, rule in reversed(rules.items()):
        verdict_sql = f"elt(1 + int({rule}), {verdict_sql}, {literal(label)})"
    return expr(verdict_sql)


def violates_benford(
    n: str = "n", mad: str = "mad", chi_stat: str = "chi_stat"
) -> Column:
    """Flag a large, statistically significant first-digit deviation in a large enough sample."""
    return expr(
        f"{n} >= {MIN_ALERT_SAMPLE_SIZE} AND {mad} >= {literal(ACCEPTABLE_MAD_THRESHOLD)}"
        f" AND {chi_stat} > {literal(CHI_SQUARE_1_PER_MILLE)}"
    )
