"""Benford's law and the digit domains as expressions over ``dimension`` and ``digit`` columns.

Expected probabilities are computed inline, so no lookup table or join is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from digitlens.dimensions import D12, D123, DIMENSIONS, HEX1, Dimension
from digitlens.functions.literals import Scalar, array_literal, recode


def dimension_attribute(
    getter: Callable[[Dimension], Scalar], dimension: str = "dimension"
) -> Column:
    """Map a dimension ID to a per-dimension constant, such as its name or bin count."""
    return expr(recode(dimension, {dim.id: getter(dim) for dim in DIMENSIONS}))


def expected_probability(dimension: str = "dimension", digit: str = "digit") -> Column:
    """Return the Benford probability of a digit in a dimension, or null for a null digit."""
    cases = " ".join(
        f"WHEN '{dim.id}' THEN get({array_literal(dim.probabilities)}, {digit} - {dim.digits[0]})"
        for dim in DIMENSIONS
        if dim not in (D12, D123)
    )
    return expr(f"CASE {dimension} {cases} ELSE log10(1 + 1 / {digit}) END")


def bin_count(dimension: str = "dimension") -> Column:
    """Return the number of possible digits in a dimension."""
    return dimension_attribute(lambda dim: len(dim.digits), dimension)


def bin_position(dimension: str = "dimension", digit: str = "digit") -> Column:
    """Return the 1-based index of a digit in its dimension's domain."""
    return col(digit) - dimension_attribute(lambda dim: dim.digits[0] - 1, dimension)


def bin_label(dimension: str = "dimension", digit: str = "digit") -> Column:
    """Format a digit as an axis label, using a to f for hexadecimal digits above 9."""
    return expr(f"IF({dimension} = '{HEX1.id}', lower(hex({digit})), string({digit}))")
