"""Per-series digit histograms in up to seven dimensions.

Aggregation runs in two stages to keep the main shuffle independent of the number of dimensions and
the size of a series. Values are first counted by *digit code* (the ``mark`` column): one code for
their decimal digits and one for their octal and hexadecimal digits. A series has at most about a
thousand codes, so map-side aggregation is effective. Only these counts are then shuffled by series
and expanded into dimensions. All later per-series work reuses that partitioning. When there are
many series, a ``PartitionLayout`` adds tasks to both stages to bound the load on each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, expr, lead, row_number, when

from digitlens.dimensions import D1, D123, DIMENSIONS, Dimension
from digitlens.functions.digits import dimension_digit_sql
from digitlens.functions.laws import (
    bin_label,
    bin_position,
    expected_probability,
    dimension_attribute,
)
from digitlens.functions.literals import array_literal, quoted
from digitlens.operators.layout import PartitionLayout, repartition_by_keys
from digitlens.operators.series import PASSTHROUGH_READER, DigitReader

_DIGIT_CODES_PER_SERIES = 1100


def signature_columns(dimensions: Sequence[Dimension] = DIMENSIONS) -> list[str]:
    """Return the signature columns that ``dimensions`` depend on."""
    return list(
        dict.fromkeys("prefix" if dim.base == 10 else dim.id for dim in dimensions)
    )


def _digit_code_exprs(dimensions: Sequence[Dimension]) -> dict[str, list[Dimension]]:
    """Map the SQL for each minimal digit code to the ``dimensions`` derived from it.

    Each code is a number below 1,000. The decimal code has the same format as ``prefix``.
    """
    decimal_dims = [dim for dim in dimensions if dim.base == 10]
    dims_by_code = {
        dimension_digit_sql(D1) if decimal_dims == [D1] else "prefix": decimal_dims
    }
    dims_by_code["coalesce(16 * oct1 + hex1, 0)"] = [
        dim for dim in dimensions if dim.base != 10
    ]
    return {code: dims for code, dims in dims_by_code.items() if dims}


def count_digit_codes(
    digits_df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[Dimension] = DIMENSIONS,
    weight: str = "1",
) -> DataFrame:
    """Return additive ``observed`` counts per series and digit code (``mark``)."""
    codes_sql = ", ".join(
        f"{1000 * code_type} + {code}"
        for code_type, code in enumerate(_digit_code_exprs(dimensions))
    )
    codes_df = digits_df.selectExpr(
        *map(quoted, keys),
        f"{weight} AS observed",
        f"explode_outer(array({codes_sql})) AS mark",
    )
    return codes_df.groupBy(*keys, "mark").agg(expr("sum(observed) AS observed"))


def digit_codes_to_histogram(
    code_counts: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[Dimension] = DIMENSIONS,
    tasks: int | None = None,
) -> DataFrame:
    """Convert digit code counts to a histogram: ``keys``, ``dimension``, ``digit``, ``observed``.

    Only observed digits have a row. Values with too few digits for a dimension are counted under a
    null digit, so every series has a row in every dimension.
    """
    return _expand_digit_codes(
        repartition_by_keys(code_counts, keys, tasks), keys, dimensions
    )


def _expand_digit_codes(
    code_counts: DataFrame, keys: Sequence[str], dimensions: Sequence[Dimension]
) -> DataFrame:
    quoted_keys = [quoted(key) for key in keys]

    def bin_struct_sql(dim: Dimension) -> str:
        return f"struct({dimensions.index(dim)} AS place, {dimension_digit_sql(dim)} AS digit)"

    when_clauses = " ".join(
        f"WHEN {code_type} THEN array({', '.join(map(bin_struct_sql, dims))})"
        for code_type, dims in enumerate(_digit_code_exprs(dimensions).values())
    )
    dimension_sql = (
        f"get({array_literal(dim.id for dim in dimensions)}, bin.place) AS dimension"
    )
    return (
        code_counts.selectExpr("*", "mark % 1000 AS prefix")
        .selectExpr(
            "*", "nullif(prefix div 16, 0) AS oct1", "nullif(prefix % 16, 0) AS hex1"
        )
        .selectExpr(
            *quoted_keys,
            f"explode_outer(CASE mark div 1000 {when_clauses} END) AS bin",
            "observed",
        )
        .groupBy(*keys, "bin")
        .agg(expr("sum(observed) AS observed"))
        .selectExpr(*quoted_keys, dimension_sql, "bin.digit", "observed")
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[Dimension] = DIMENSIONS,
    reader: DigitReader = PASSTHROUGH_READER,
) -> DataFrame:
    """Build each series' histogram from digit signatures. See ``digit_codes_to_histogram``.

    With a ``reader``, ``df`` holds source rows and digits are extracted in the task that counts
    them. A scan task may buffer its entire shuffle output, so this limits it to one narrow row per
    source row instead of one wide row per value.
    """

    def count_codes(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return count_digit_codes(
            reader.readings(input_df, group_keys), reader.series(group_keys), dimensions
        )

    # Each value falls into one bin per dimension, so a short series has several times more bins than
    # values. The digit codes account for the three-digit bins, and the null digit adds one bin.
    max_bin_counts = [len(dim.digits) + 1 for dim in dimensions if dim != D123]
    layout = PartitionLayout.measure(
        df, keys, _DIGIT_CODES_PER_SERIES, max_bin_counts, reader.values_per_row
    )
    code_counts = layout.count(df, count_codes)
    if reader.measures:
        # A row's measures were counted in one task; repartitioning by series balances the load better.
        return digit_codes_to_histogram(
            code_counts, reader.series(keys), dimensions, layout.tasks
        )
    return _expand_digit_codes(layout.together(code_counts), keys, dimensions)


def dimension_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all bins of one series and dimension.

    Bins are sorted by digit so that downstream floating-point sums are deterministic.
    """
    digit_window = Window.partitionBy(*keys, "dimension").orderBy("digit")
    return digit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_expectation(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the dimension total ``n`` and each bin's ``expected_p`` and ``expected`` count."""
    total = expr("sum(IF(digit IS NULL, 0, observed))")
    return counts.withColumn("n", total.over(dimension_window(keys))).transform(
        _with_benford_expectation
    )


def _with_benford_expectation(bins: DataFrame) -> DataFrame:
    with_probability = bins.withColumn("expected_p", expected_probability())
    return with_probability.withColumn("expected", expr("n * expected_p"))


def fill_missing_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a zero-count row for every digit missing from the output of ``with_expectation``.

    Each row is exploded to fill the gap up to the next row, which avoids building and joining a
    series-by-digit grid. Any extra columns must be constant within a dimension. Each series' output
    rows are contiguous and sorted by dimension, then digit.
    """
    digit_window = Window.partitionBy(*keys, "dimension").orderBy("digit")
    domain_start = dimension_attribute(lambda dim: dim.digits.start)
    domain_stop = dimension_attribute(lambda dim: dim.digits.stop)
    digit_ranges = bins.withColumns(
        {
            "_from": when(row_number().over(digit_window) == 1, domain_start).otherwise(
                col("digit")
            ),
            "_until": coalesce(lead("digit").over(digit_window), domain_stop),
        }
    )
    observed = expr("IF(digit = _digit, observed, 0)")
    return (
        digit_ranges.filter("_from < _until")
        .sortWithinPartitions(*keys, "dimension", "digit")
        .selectExpr("*", "explode(sequence(_from, _until - 1)) AS _digit")
        .withColumns({"observed": observed, "digit": col("_digit")})
        .drop("_from", "_until", "_digit")
        .transform(_with_benford_expectation)
    )


def with_chart_columns(bins: DataFrame) -> DataFrame:
    """Add each bin's chart position ``x``, label ``xlab`` and observed proportion ``actual``."""
    proportion = expr("try_divide(observed, n)")
    return bins.withColumns(
        {"x": bin_position(), "xlab": bin_label(), "actual": proportion}
    )
