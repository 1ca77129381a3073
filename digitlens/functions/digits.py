"""Digit extraction from numeric columns.

The *digit string* of a number is its plain decimal form without fractional trailing zeros, the
decimal point or leading zeros: 0.00123 gives 123, 5.0 gives 5 and 100 gives 100. It is never
padded. Integers and decimals are handled exactly. Doubles are first rounded to 15 significant
digits to remove floating-point error, as in 2.9999999999999996.

Formatting a double is far more expensive than scanning it, so digits are extracted arithmetically,
falling back to string formatting only for the few ambiguous values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from digitlens.dimensions import Dimension
from digitlens.functions.literals import array_literal, literal

PRECISION = 15

# Powers of ten that are exactly representable as doubles.
_EXACT_POWERS_OF_TEN = array_literal(float(10**power) for power in range(23))

_BASES = range(2, 17)


def _powers_array_sql(base: int) -> str:
    """Build a SQL array of the powers of ``base`` that fit in a bigint."""
    return array_literal(base**power for power in range(63) if base**power < 2**63)


def is_finite_positive(value: str) -> Column:
    """Check that a double is finite and positive. Spark sorts NaN above infinity, so NaN fails."""
    return expr(f"{value} > 0 AND {value} < double('inf')")


def estimated_exponent(value: str) -> Column:
    """Estimate the base-10 exponent of a double.

    The result may be one too high just below a power of ten that is not exactly representable.
    """
    estimate = f"int(floor(ln({value}) * {literal(1 / math.log(10))} + 1e-12))"
    return expr(
        f"{estimate} - IF({value} < get({_EXACT_POWERS_OF_TEN}, {estimate}), 1, 0)"
    )


def scale_to_precision(value: str, exponent: str, precision: int = PRECISION) -> Column:
    """Scale a double to ``precision`` integer digits, with a single rounding error.

    Returns null if the required power of ten is not exactly representable as a double.
    """
    shift = f"({precision - 1} - {exponent})"
    factor = f"get({_EXACT_POWERS_OF_TEN}, abs({shift}))"
    return expr(f"IF({shift} >= 0, {value} * {factor}, {value} / {factor})")


def round_scaled_value(
    value: str, exponent: str, scaled_value: str, precision: int = PRECISION
) -> Column:
    """Round ``scaled_value`` to match exact rounding of ``value``; return null if ambiguous.

    Scaling error can move a value onto a rounding midpoint but never past it. After a division, the
    exact remainder breaks the tie; after a multiplication, the tie cannot be resolved.
    """
    divisor = f"get({_EXACT_POWERS_OF_TEN}, {exponent} - {precision - 1})"
    is_tie = f"abs({scaled_value} - rint({scaled_value})) = 0.5D"
    tie_breaker = f"IF({is_tie}, sign({value} % {divisor} - {divisor} / 2) / 4, 0)"
    low = literal(10.0 ** (precision - 1))
    high = literal(10**precision - 0.5)
    in_range = f"{scaled_value} >= {low} AND {scaled_value} < {high}"
    return expr(f"IF({in_range}, bigint(rint({scaled_value} + {tie_breaker})), NULL)")


def format_if_ambiguous(
    value: str, rounded_value: str, precision: int = PRECISION
) -> Column:
    """Format a double in scientific notation if ``rounded_value`` is null; else return null."""
    pattern = "0." + "0" * (precision - 1) + "E0"
    return expr(
        f"IF({rounded_value} IS NULL, format_number({value}, '{pattern}'), NULL)"
    )


def rounded_significand(rounded_value: str, formatted_value: str) -> Column:
    """Return the significant digits of a double as a bigint, including trailing zeros."""
    parsed_significand = (
        f"bigint(replace(substring_index({formatted_value}, 'E', 1), '.'))"
    )
    return expr(f"coalesce({rounded_value}, {parsed_significand})")


def rounded_exponent(exponent: str, formatted_value: str) -> Column:
    """Return the base-10 exponent of a double after rounding."""
    return expr(
        f"IF({formatted_value} IS NULL, {exponent}, int(substring_index({formatted_value}, 'E', -1)))"
    )


def trimmed_length(significand: str) -> Column:
    """Count the digits of a 15-digit significand, excluding trailing zeros."""
    cases = " ".join(
        f"WHEN {significand} % {10 ** (PRECISION - length)} = 0 THEN {length}"
        for length in range(1, PRECISION + 1)
    )
    return expr(f"CASE {cases} END")


def leading_number(significand: str, length: str) -> Column:
    """Truncate or zero-pad a 15-digit significand to ``length`` digits; null on bigint overflow."""
    power = f"get({_powers_array_sql(10)}, abs({length} - {PRECISION}))"
    return expr(
        f"IF({length} <= {PRECISION}, {significand} div {power},"
        f" try_multiply({significand}, {power}))"
    )


def leading_prefix(significand: str, length: str) -> Column:
    """Extract the first ``min(length, 3)`` digits of a 15-digit significand."""
    prefixes = [
        f"{significand} div {10 ** (PRECISION - num_digits)}"
        for num_digits in (1, 2, 3)
    ]
    return expr(
        f"int(CASE {length} WHEN 1 THEN {prefixes[0]} WHEN 2 THEN {prefixes[1]} ELSE {prefixes[2]} END)"
    )


def leading_digit(number: str, base: int | str) -> Column:
    """Extract the first digit of a positive bigint in ``base`` (2 to 16; an int or a column name).

    An epsilon is subtracted from the logarithm, so the exponent is either correct or, at and just
    above a power of the base, one too low. In that case the quotient equals the base and maps to 1.
    """
    logarithms = array_literal(math.log(radix) for radix in _BASES)
    exponent = f"int(ln({number}) / get({logarithms}, {base} - {_BASES.start}) - 1e-9)"
    if base in (8, 16):
        quotient = f"shiftright({number}, {base.bit_length() - 1} * {exponent})"
    else:
        powers = f"array({', '.join(map(_powers_array_sql, _BASES))})"
        quotient = (
            f"{number} div get(get({powers}, {base} - {_BASES.start}), {exponent})"
        )
    return expr(f"(int({quotient}) - 1) % ({base} - 1) + 1")


def exact_digit_string(value: str, scale: int) -> Column:
    """Return the digit string of a positive integer, or of a decimal with the given ``scale``."""
    text = f"string({value})"
    if scale <= 0:
        return expr(text)
    # With ANSI mode off, Spark casts very small decimals to scientific notation.
    text = f"trim(TRAILING '0' FROM substring_index({text}, 'E', 1))"
    return expr(f"trim(LEADING '0' FROM replace({text}, '.'))")


def exact_first_digit(value: str) -> Column:
    """Extract the first nonzero digit of a positive integer or decimal."""
    return expr(f"ascii(trim(LEADING '0.' FROM string({value}))) - ascii('0')")


def dimension_digit_sql(dimension: Dimension, column_prefix: str = "") -> str:
    """Build SQL for the digit of ``dimension`` from the ``prefix``, ``oct1`` and ``hex1`` columns.

    ``prefix`` holds up to three leading digits of the digit string, as a number. The three columns
    form a value's *signature*, from which all seven dimensions can be derived. Use
    ``column_prefix`` to select the columns of a second signature in the same row.
    """
    prefix = f"{column_prefix}prefix"
    first_two = (
        f"IF({prefix} >= 100, {prefix} div 10, IF({prefix} >= 10, {prefix}, NULL))"
    )
    first_three = f"IF({prefix} >= 100, {prefix}, NULL)"
    digit_exprs = {
        "d1": f"coalesce({first_two} div 10, {prefix})",
        "d12": first_two,
        "d123": first_three,
        "d2": f"{first_two} % 10",
        "d3": f"{first_three} % 10",
        "oct1": f"{column_prefix}oct1",
        "hex1": f"{column_prefix}hex1",
    }
    return f"int({digit_exprs[dimension.id]})"
