"""Digit extraction from the numeric columns of a table.

A *series* is the valid values of one measure column for one value of the key columns. A value is
valid if it is finite and positive; negative values are dropped, not converted to absolute values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegralType

from digitlens.dimensions import DIMENSIONS, Dimension
from digitlens.functions import digits
from digitlens.functions.literals import literal, quoted
from digitlens.functions.tally import FIRST_DIGIT_COUNTS

# Columns added by the analysis, which would shadow a key column of the same name.
RESERVED_NAMES = frozenset(
    "measure value digits significand exponent trimmed_length whole prefix oct1 hex1 bin dimension"
    " digit observed expected expected_p n k df chi_stat p_value mad mad_1 severity grades"
    " final_grade mark first_digit d1 d2 d3".split()
)


def with_pushdown_barrier(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so each is computed once per row.

    Spark pushes a filter through a projection by inlining the projected expressions into it. It
    does not push one through a generator, so the columns are produced by a single-row generator.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def _as_double(name: str, dtype: DataType) -> str:
    # Cast floats via string: a direct cast would turn 0.1 into 0.10000000149011612.
    return (
        f"double(string({name}))" if isinstance(dtype, FloatType) else f"double({name})"
    )


def _validate_measure_types(
    table: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> dict[str, DataType]:
    """Validate the key names and measure columns, and return each measure's data type."""
    if not measures:
        raise ValueError("name at least one measure")
    if invalid := [key for key in keys if key.lower() in RESERVED_NAMES or "." in key]:
        raise ValueError(
            f"rename these key columns before the analysis: {', '.join(invalid)}"
        )
    dtypes = {field.name: field.dataType for field in table.schema}
    numeric_types = (DoubleType, FloatType, DecimalType, IntegralType)
    if invalid := [
        measure
        for measure in measures
        if not isinstance(dtypes.get(measure), numeric_types)
    ]:
        raise ValueError(
            f"these measures are not numeric columns: {', '.join(invalid)}"
        )
    return {measure: dtypes[measure] for measure in measures}


def _stack(
    table: DataFrame, keys: Sequence[str], exprs: Mapping[str, str], name: str
) -> DataFrame:
    pairs = ", ".join(f"{literal(measure)}, {expr}" for measure, expr in exprs.items())
    stack_expr = f"stack({len(exprs)}, {pairs}) AS (measure, {name})"
    return table.selectExpr(*map(quoted, keys), stack_expr)


def stack_measures(
    table: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` into rows of ``keys``, ``measure`` and ``value`` (a double)."""
    dtypes = _validate_measure_types(table, keys, measures)
    exprs = {
        measure: _as_double(quoted(measure), dtype) for measure, dtype in dtypes.items()
    }
    return _stack(table, keys, exprs, "value")


def series_values(
    table: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` and keep the valid values. Each measure is filtered independently."""
    return stack_measures(table, keys, measures).filter(
        digits.is_finite_positive("value")
    )


def with_rounding(
    rows: DataFrame, value: str = "value", precision: int = digits.PRECISION
) -> DataFrame:
    """Add the ``significand`` and ``exponent`` of a valid or null double.

    The significand is an integer of exactly ``precision`` digits: 12.5 has the significand
    125000000000000 and the exponent 1.
    """
    return (
        rows.withColumn("exponent", digits.estimated_exponent(value))
        .withColumn("_scaled", digits.scale_to_precision(value, "exponent", precision))
        .withColumn(
            "_rounded",
            digits.round_scaled_value(value, "exponent", "_scaled", precision),
        )
        .withColumn(
            "_printed", digits.format_if_ambiguous(value, "_rounded", precision)
        )
        .withColumns(
            {
                "significand": digits.rounded_significand("_rounded", "_printed"),
                "exponent": digits.rounded_exponent("exponent", "_printed"),
            }
        )
        .drop("_scaled", "_rounded", "_printed")
    )


def with_first_digit(
    rows: DataFrame,
    value: str = "value",
    name: str = "d1",
    precision: int = digits.PRECISION,
) -> DataFrame:
    """Add the first digit of a valid or null double, after rounding to ``precision`` digits."""
    first_digit = F.expr(f"int(significand div {10 ** (precision - 1)})")
    rounded = with_rounding(rows, value, precision)
    return rounded.withColumn(name, first_digit).drop("significand", "exponent")


def with_radix_digits(rows: DataFrame, whole: str = "whole") -> DataFrame:
    """Add ``oct1`` and ``hex1``, the first octal and hexadecimal digit of a positive bigint."""
    return rows.withColumns(
        {
            "oct1": digits.leading_digit(whole, 8),
            "hex1": digits.leading_digit(whole, 16),
        }
    )


def with_signature(rows: DataFrame, value: str = "value") -> DataFrame:
    """Add the digit string (``digits``) and the digit signature of a valid or null double.

    The octal and hexadecimal digits come from ``whole``, the digit string parsed as an integer,
    so 123.45 is treated as 12345. They are null if that integer overflows 64 bits. Spark prunes
    unused columns, so counting digits never builds a string.
    """
    length = "greatest(trimmed_length, exponent + 1)"
    return (
        with_rounding(rows, value)
        .withColumn("trimmed_length", digits.trimmed_length("significand"))
        .withColumns(
            {
                "digits": F.expr(f"rpad(string(significand), {length}, '0')"),
                "prefix": digits.leading_prefix("significand", length),
                "whole": digits.leading_number("significand", length),
            }
        )
        .transform(with_radix_digits)
    )


def with_dimensions(
    rows: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Derive a column per dimension from the signature; null where a value has too few digits."""
    return rows.withColumns(
        {dim.id: F.expr(digits.dimension_digit_sql(dim)) for dim in dimensions}
    )


def read_as_doubles(
    table: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the rows of ``series_values`` with the columns added by ``with_signature``."""
    return with_signature(series_values(table, keys, measures))


def read_digits(
    table: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per valid value, with ``keys``, ``measure``, ``digits`` and the signature.

    Measures may have different numeric types. Integers and decimals are never cast to double.
    """
    dtypes = _validate_measure_types(table, keys, measures)
    if all(isinstance(dtype, (DoubleType, FloatType)) for dtype in dtypes.values()):
        signatures = read_as_doubles(table, keys, measures)
    else:
        signatures = with_radix_digits(
            _digit_strings(table, keys, dtypes).selectExpr(
                "*",
                "int(left(digits, 3)) AS prefix",
                "try_cast(digits AS bigint) AS whole",
            )
        )
    return signatures.select(*keys, "measure", "digits", "prefix", "oct1", "hex1")


def _digit_strings(
    table: DataFrame, keys: Sequence[str], dtypes: Mapping[str, DataType]
) -> DataFrame:
    """Convert measures to digit strings and then unpivot, since ``stack`` needs a common type."""
    aliases = {measure: f"_cell_{i}" for i, measure in enumerate(dtypes)}
    table = table.select(
        *keys, *(col(quoted(name)).alias(alias) for name, alias in aliases.items())
    )
    for alias, dtype in zip(aliases.values(), dtypes.values()):
        if isinstance(dtype, (DecimalType, IntegralType)):
            digit_string = digits.exact_digit_string(alias, getattr(dtype, "scale", 0))
            table = table.withColumn(alias, when(F.expr(f"{alias} > 0"), digit_string))
        else:
            valid_value = when(
                digits.is_finite_positive(alias), F.expr(_as_double(alias, dtype))
            )
            table = with_signature(table.withColumn(alias, valid_value), alias)
            table = table.withColumn(alias, col("digits"))
    return _stack(table, keys, aliases, "digits").filter("digits IS NOT NULL")


@dataclass(frozen=True)
class DigitReader:
    """Deferred digit extraction for ``measures``, so operators can choose when to apply ``read``.

    With no measures, the input is assumed to have a signature already and is passed through.
    """

    measures: Sequence[str] = ()
    read: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] = read_digits

    @property
    def values_per_row(self) -> int:
        """The maximum number of output rows per input row."""
        return len(self.measures) or 1

    def series(self, keys: Sequence[str]) -> Sequence[str]:
        """Return the key columns that identify a series in the output of ``readings``."""
        return [*keys, "measure"] if self.measures else keys

    def readings(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per valid value, with its digit signature."""
        return self.read(rows, keys, self.measures) if self.measures else rows


PASSTHROUGH_READER = DigitReader()


def aggregate_first_digit_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate valid values into one row of ``FIRST_DIGIT_COUNTS`` per group."""
    return with_first_digit(values).groupBy(*keys).agg(*FIRST_DIGIT_COUNTS.count())
