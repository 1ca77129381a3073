"""Parsing and grading of externally computed deviations, supplied as rows of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size

from digitlens.dimensions import DIMENSIONS, Dimension
from digitlens.functions.grades import grade_letters, severity, verdict
from digitlens.functions.literals import recode
from digitlens.functions.text import translate_dimension_name, parse_number
from digitlens.operators.series import with_pushdown_barrier

HAS_LABEL = "label <> ''"


def parse_summaries(summaries: DataFrame) -> DataFrame:
    """Cast ``label`` and ``dimension`` to strings and ``mad`` to a number; keep other columns.

    ``mad`` accepts decimal or scientific notation or the literal NaN. Anything else becomes null.
    """
    columns = ("label", "dimension", "mad")
    as_strings = summaries.withColumns(
        {name: F.expr(f"string({name})") for name in columns}
    )
    mad = coalesce(
        parse_number("mad"), F.expr("IF(trim(mad) = 'NaN', double('NaN'), NULL)")
    )
    return (
        with_pushdown_barrier(as_strings, {"_mad": mad})
        .withColumn("mad", col("_mad"))
        .drop("_mad")
    )


def with_grades(summaries: DataFrame) -> DataFrame:
    """Parse summary rows, translate their dimension name and add ``slot`` and ``severity``.

    ``slot`` is the dimension's index in ``DIMENSIONS``, or null for an unrecognised dimension.
    """
    slot_by_name = {dim.name: i for i, dim in enumerate(DIMENSIONS)}
    return (
        parse_summaries(summaries)
        .withColumn("dimension", translate_dimension_name())
        .withColumns(
            {"slot": F.expr(recode("dimension", slot_by_name)), "severity": severity()}
        )
    )


def get_graded_rows(summaries: DataFrame) -> DataFrame:
    """Apply ``with_grades`` and drop rows whose label is null or empty."""
    return with_grades(summaries).filter(HAS_LABEL)


def value_for_dimension_sql(dimension: Dimension, value: str) -> str:
    """Build SQL that returns ``value`` for the graded rows of ``dimension`` and null otherwise."""
    return f"IF(slot = {DIMENSIONS.index(dimension)}, {value}, NULL)"


def _min_max_exprs(severity_expr: str) -> list[tuple[str, str]]:
    exprs = (value_for_dimension_sql(dim, severity_expr) for dim in DIMENSIONS)
    return [(f"min({expr})", f"max({expr})") for expr in exprs]


def consensus_grades(severity_expr: str = "severity") -> Column:
    """Aggregate a label's rows into a grade string; missing or conflicting grades are unknown."""
    return grade_letters(
        [
            f"IF({low} = {high}, {low}, NULL)"
            for low, high in _min_max_exprs(severity_expr)
        ]
    )


def conflicting_slots() -> Column:
    """Aggregate a label's rows into an array of the slots that have conflicting grades."""
    slot_exprs = (
        f"IF({low} < {high}, array({slot}), array())"
        for slot, (low, high) in enumerate(_min_max_exprs("severity"))
    )
    return F.expr(f"concat({', '.join(slot_exprs)})")


def compute_label_verdicts(graded: DataFrame) -> DataFrame:
    """Compute ``grades``, ``conflicts`` and ``final_grade`` per label from ``get_graded_rows``."""
    label_grades = graded.groupBy("label").agg(
        consensus_grades().alias("grades"), size(conflicting_slots()).alias("conflicts")
    )
    return label_grades.withColumn("final_grade", verdict())
