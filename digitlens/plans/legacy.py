"""Reconcile current results with legacy runs, which extracted digits from formatted numbers.

Legacy runs used scientific notation whenever it was shorter and left the exponent in the digit
string, so 15000000 became 15e+07. They stored integers in 32 bits and graded the mean absolute
deviation (MAD) by the first five characters of its string representation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from digitlens.functions.digits import leading_number
from digitlens.functions.grades import severity, verdict
from digitlens.functions.literals import array_literal, literal
from digitlens.operators.alternatives import compare_signatures
from digitlens.operators.conformity import goodness_of_fit, compute_verdicts
from digitlens.operators.histogram import histogram, signature_columns
from digitlens.operators.series import (
    DigitReader,
    read_as_doubles,
    with_radix_digits,
    with_signature,
)
from digitlens.operators.summaries import consensus_grades, get_graded_rows
from digitlens.plans.inputs import QUOTE_MEASURES, SERIES, quote_values
from digitlens.sources.feeds import has_valid_close
from digitlens.sources.tables import read_table

# MAD values that were not formatted as 0.0 plus two more digits, and so matched no passing grade:
# anything below _PLAIN_NOTATION_MIN, and the values in _SHORT_FORMAT_VALUES.
_PLAIN_NOTATION_MIN = 0.0001
_SHORT_FORMAT_VALUES = (
    0.0001,
    0.0002,
    0.0003,
    0.0004,
    0.0005,
    0.0006,
    0.0007,
    0.0008,
    0.0009,
    0.01,
)


def with_legacy_signature(signatures: DataFrame) -> DataFrame:
    """Replace the digit signature added by ``with_signature`` with its legacy equivalent.

    In scientific notation only the significant digits precede the exponent, and removing the
    decimal point changes the value: 15e+07 is ten times 1.5e+07.
    """
    plain_width = """CASE WHEN exponent < 0 THEN trimmed_length + 1 - exponent
                          WHEN trimmed_length > exponent + 1 THEN trimmed_length + 1
                          ELSE exponent + 1 END"""
    scientific_width = (
        "trimmed_length + int(trimmed_length > 1) + IF(abs(exponent) < 100, 4, 5)"
    )
    misparsed_value = "try_cast(double(concat(_mantissa, 'e', exponent)) AS bigint)"
    return (
        signatures.withColumns(
            {
                "_scientific": expr(f"{scientific_width} < {plain_width}"),
                "_mantissa": leading_number("significand", "trimmed_length"),
            }
        )
        .withColumns(
            {
                "prefix": expr(
                    "IF(_scientific, int(left(string(_mantissa), 3)), prefix)"
                ),
                "whole": expr(f"IF(_scientific, {misparsed_value}, whole)"),
            }
        )
        .withColumn("whole", expr(f"IF(whole > 0 AND whole < {2**31}, whole, NULL)"))
        .transform(with_radix_digits)
        .drop("_scientific", "_mantissa", "digits")
    )


def _read_legacy_values(
    table: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return with_legacy_signature(read_as_doubles(table, keys, measures))


def legacy_severity(mad: str = "mad") -> Column:
    """Return the severity of a MAD on the legacy scale, which graded the best fits as failures."""
    is_misformatted = expr(
        f"{mad} < {literal(_PLAIN_NOTATION_MIN)}"
        f" OR array_contains({array_literal(_SHORT_FORMAT_VALUES)}, {mad})"
    )
    return when(is_misformatted, 2).otherwise(severity(mad))


def legacy_digit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and legacy digit extraction, and the resulting statistics, for each test.

    ``n`` and ``mad`` are the current statistics; ``legacy_n`` and ``legacy_mad`` are the legacy ones.
    ``changed`` counts the values whose digit differs or is present under only one method.
    """
    signatures = with_signature(quote_values(read_table(spark, data_dir, "quotes")))
    signature_cols = signature_columns()
    # Use flat columns: a struct would make the generated code too large for the JVM to compile.
    with_standard = signatures.withColumns(
        {f"standard_{name}": col(name) for name in signature_cols}
    )
    signature_pairs = with_legacy_signature(with_standard).selectExpr(
        *SERIES,
        *(f"standard_{name} AS {name}" for name in signature_cols),
        *(f"{name} AS legacy_{name}" for name in signature_cols),
    )
    return compare_signatures(signature_pairs, SERIES, "legacy_")


def legacy_quote_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce each quote series' historical verdict using legacy digit extraction and grading."""
    quotes = read_table(spark, data_dir, "quotes").filter(has_valid_close())
    counts = histogram(
        quotes, ["symbol"], reader=DigitReader(QUOTE_MEASURES, _read_legacy_values)
    )
    return compute_verdicts(
        goodness_of_fit(counts, SERIES), SERIES, scale=legacy_severity
    )


def legacy_grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the submitted summaries whose verdict would differ on the legacy grading scale.

    That scale failed the best fits because their MAD was formatted with an exponent or with too few
    decimals. Two null (undecided) verdicts count as unchanged.
    """
    return (
        get_graded_rows(read_table(spark, data_dir, "mad_summaries"))
        .withColumn("legacy_severity", legacy_severity())
        .groupBy("label")
        .agg(
            consensus_grades().alias("grades"),
            consensus_grades("legacy_severity").alias("legacy"),
        )
        .select(
            "label",
            verdict().alias("final_grade"),
            verdict("legacy").alias("legacy_grade"),
        )
        .withColumn("changed", expr("final_grade IS DISTINCT FROM legacy_grade"))
    )


JOBS = (legacy_digit_changes, legacy_quote_verdicts, legacy_grade_changes)
