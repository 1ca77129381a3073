"""Digit tests on wide-format counters, for all dimensions except the three-digit one.

Each series has one row per first digit, with a counter column for each bin of the other dimensions.
Each value costs one lookup in a small hash table, and a task shuffles at most nine rows per series.
This is several times faster than a histogram with one row per bin, and is sufficient for verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from digitlens.dimensions import D1, D2, D12, DECISIVE_DIMENSIONS, Dimension
from digitlens.functions.literals import array_literal, quoted
from digitlens.functions.statistics import chi_square_tail
from digitlens.operators.layout import PartitionLayout
from digitlens.operators.series import with_dimensions

# A series' nine counter rows use about as much memory as this many single-count rows.
_COUNTS_PER_SERIES = 40


def _counted_dimensions(dimensions: Sequence[Dimension]) -> list[Dimension]:
    """Return the dimensions that need counter columns. ``D12`` reuses the ``D2`` counters."""
    return list(
        dict.fromkeys(D2 if dim == D12 else dim for dim in dimensions if dim != D1)
    )


def _counter_columns(dimension: Dimension) -> list[str]:
    return [f"_{dimension.id}_{digit}" for digit in dimension.digits]


def count_by_first_digit(
    digits_df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[Dimension] = DECISIVE_DIMENSIONS,
) -> DataFrame:
    """Aggregate digit signatures into additive counts per series and ``first_digit``."""
    counted_dims = _counted_dimensions(dimensions)
    count_exprs = (
        expr(f"count(IF({dim.id} = {digit}, 1, NULL)) AS {name}")
        for dim in counted_dims
        for digit, name in zip(dim.digits, _counter_columns(dim))
    )
    return (
        with_dimensions(digits_df, [D1, *counted_dims])
        .groupBy(*keys, col(D1.id).alias("first_digit"))
        .agg(expr("count(*) AS observed"), *count_exprs)
    )


def series_counters(
    digits_df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[Dimension] = DECISIVE_DIMENSIONS,
) -> DataFrame:
    """Run ``count_by_first_digit``, repartitioning if there are too many series for one task."""
    layout = PartitionLayout.measure(digits_df, keys, _COUNTS_PER_SERIES)
    counters = layout.count(
        digits_df,
        lambda df, group_keys: count_by_first_digit(df, group_keys, dimensions),
    )
    if not (layout.tasks and layout.long):
        return counters
    counter_keys = [*keys, "first_digit"]
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in counters.drop(*counter_keys).columns
    )
    return layout.together(counters).groupBy(*counter_keys).agg(*sum_exprs)


def fit_counters(
    counters: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[Dimension] = DECISIVE_DIMENSIONS,
) -> DataFrame:
    """Compute the ``goodness_of_fit`` statistics from the output of ``count_by_first_digit``."""

    def flatten_counts_sql(count_cols: Sequence[str]) -> str:
        counts_map = f"map_from_entries(collect_list((first_digit, array({', '.join(count_cols)}))))"
        zero_filled = f"coalesce(try_element_at({counts_map}, digit), array_repeat(0L, {len(count_cols)}))"
        return f"flatten(transform({array_literal(D1.digits)}, digit -> {zero_filled}))"

    def dense_counts_sql(dim: Dimension) -> str:
        if dim in (D1, D12):
            return flatten_counts_sql(
                ["observed"] if dim == D1 else _counter_columns(D2)
            )
        return f"array({', '.join(f'sum({name})' for name in _counter_columns(dim))})"

    def sum_over_bins_sql(term: str) -> str:
        return f"aggregate(zip_with(_counts, _law, (o, p) -> {term}), 0D, (sum, x) -> sum + x)"

    quoted_keys = [quoted(key) for key in keys]
    dimension_structs = ", ".join(
        f"('{dim.id}' AS dimension, _{dim.id} AS _counts, {array_literal(dim.probabilities)} AS _law)"
        for dim in dimensions
    )
    return (
        counters.groupBy(*keys)
        .agg(*(expr(f"{dense_counts_sql(dim)} AS _{dim.id}") for dim in dimensions))
        .selectExpr(*quoted_keys, f"inline_outer(array({dimension_structs}))")
        .selectExpr(
            "*", "aggregate(_counts, 0L, (sum, o) -> sum + o) AS n", "size(_law) AS k"
        )
        .selectExpr(
            *(*quoted_keys, "dimension", "n", "k", "k - 1 AS df"),
            f"{sum_over_bins_sql('try_divide((o - n * p) * (o - n * p), n * p)')} AS chi_stat",
            f"try_divide({sum_over_bins_sql('abs(o - n * p)')}, n) / k AS mad",
        )
        .withColumn("p_value", chi_square_tail())
        .selectExpr("* EXCEPT (mad)", "mad")
    )
