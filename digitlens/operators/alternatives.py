"""Goodness-of-fit tests for non-Benford distributions and alternative digit extraction methods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from digitlens.dimensions import D123, DIMENSIONS, Dimension
from digitlens.functions.digits import dimension_digit_sql
from digitlens.functions.laws import bin_count, expected_probability
from digitlens.functions.statistics import chi_square_tail
from digitlens.operators.histogram import dimension_window, signature_columns
from digitlens.operators.joins import Lookup
from digitlens.operators.layout import PartitionLayout

# Each of the 1,000 prefixes can occur with about 40 (octal, hexadecimal) digit pairs.
_SIGNATURES_PER_SERIES = 40_000


def _summarize_laws(laws: DataFrame) -> DataFrame:
    """Aggregate to one row per law and dimension, with totals and a digit-to-probability map."""
    in_range = f"digit BETWEEN 0 AND {D123.digits[-1]}"
    entries = f"collect_list(struct(digit, expected_p)) FILTER (WHERE {in_range})"
    return (
        laws.filter("expected_p IS NOT NULL")
        .groupBy("law", "dimension")
        .agg(
            expr("count(*) AS _bins"),
            expr("sum(abs(expected_p)) AS _mass"),
            expr("int(count_if(expected_p > 0)) AS k"),
            expr("sum(greatest(expected_p, 0)) AS _support"),
            expr(f"map_from_entries({entries}) AS _chances"),
        )
    )


def fit_to_laws(counts: DataFrame, keys: Sequence[str], laws: DataFrame) -> DataFrame:
    """Test a histogram against custom ``laws`` (columns: law, dimension, digit, expected_p).

    A law's bins are its rows with a non-null probability; probabilities are not normalized.
    ``total`` and ``mad`` cover all of those bins. The chi-square test can only use the ``k`` bins
    with a positive probability, which contain ``n`` values.
    """
    test_window = dimension_window([*keys, "law"])
    observed_bins = (
        Lookup(_summarize_laws(laws), ["dimension"])
        .join(counts)
        .withColumn("_p", expr("try_element_at(_chances, digit)"))
        .withColumns(
            {
                "total": expr("sum(IF(_p IS NULL, 0, observed))").over(test_window),
                "n": expr("sum(IF(_p > 0, observed, 0))").over(test_window),
            }
        )
    )
    chi_square_sum = "sum(IF(_p > 0, pow(observed - n * _p, 2) / (n * _p), 0))"
    abs_deviation_sum = "sum(abs(try_divide(observed, total) - _p))"
    unseen_support = "IF(count_if(_p > 0) = k, 0, _support - sum(greatest(_p, 0)))"
    unseen_mass = "IF(count(_p) = _bins, 0, greatest(_mass - sum(abs(_p)), 0))"
    return (
        observed_bins.groupBy(
            *keys, "law", "dimension", "total", "n", "k", "_bins", "_mass", "_support"
        )
        .agg(
            expr(
                f"IF(n > 0 AND k >= 2, {chi_square_sum} + n * {unseen_support}, NULL) AS chi_stat"
            ),
            expr(f"({abs_deviation_sum} + {unseen_mass}) / _bins AS mad"),
        )
        .withColumn("p_value", chi_square_tail(df="(k - 1)"))
        .select(
            *keys, "law", "dimension", "total", "n", "k", "chi_stat", "p_value", "mad"
        )
    )


def _paired_histogram(
    digits_df: DataFrame,
    keys: Sequence[str],
    other_prefix: str,
    dimensions: Sequence[Dimension],
) -> DataFrame:
    """Count each bin's ``own`` and ``other`` values, and those that ``changed`` into the bin."""
    signature_cols = [
        f"{prefix}{name}"
        for prefix in ("", other_prefix)
        for name in signature_columns(dimensions)
    ]
    digit_pairs = ", ".join(
        f"'{dim.id}', {dimension_digit_sql(dim)}, {dimension_digit_sql(dim, other_prefix)}"
        for dim in dimensions
    )
    layout = PartitionLayout.measure(digits_df, keys, _SIGNATURES_PER_SERIES)
    signature_counts = layout.count(
        digits_df,
        lambda df, group_keys: df.groupBy(*group_keys, *signature_cols).agg(
            expr("count(*) AS weight")
        ),
    )
    # Emit one row when both signatures give the same digit, and two rows when they differ.
    return (
        layout.together(signature_counts)
        .selectExpr(
            "*", f"stack({len(dimensions)}, {digit_pairs}) AS (dimension, own, other)"
        )
        .selectExpr("*", "stack(2, true, own, false, other) AS (is_own, digit)")
        .filter("is_own OR own IS DISTINCT FROM other")
        .groupBy(*keys, "dimension", "digit")
        .agg(
            expr("sum(IF(is_own, weight, 0)) AS own"),
            expr("sum(IF(digit <=> other, weight, 0)) AS other"),
            expr("sum(IF(is_own, 0, weight)) AS changed"),
        )
    )


def compare_signatures(
    digits_df: DataFrame,
    keys: Sequence[str],
    other_prefix: str,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Compare two digit extraction methods on the same values in a single scan.

    ``digits_df`` has a second signature in columns prefixed with ``other_prefix``. For each series
    and dimension, return ``n`` and ``mad`` for both signatures, plus ``changed``: the number of
    values whose digit differs or is null in only one signature.
    """

    def total_count(count_col: str) -> Column:
        return expr(f"sum(IF(digit IS NULL, 0, {count_col}))").over(
            dimension_window(keys)
        )

    def mad(count_col: str, total_col: str) -> Column:
        abs_deviation_sum = (
            f"sum(abs(try_divide({count_col}, {total_col}) - expected_p))"
        )
        return expr(f"{abs_deviation_sum} + (1 - sum(expected_p))") / bin_count()

    other_n = f"{other_prefix}n"
    other_mad = f"{other_prefix}mad"
    return (
        _paired_histogram(digits_df, keys, other_prefix, dimensions)
        .withColumns({"n": total_count("own"), other_n: total_count("other")})
        .withColumn("expected_p", expected_probability())
        .groupBy(*keys, "dimension", "n", other_n)
        .agg(
            mad("own", "n").alias("mad"),
            mad("other", other_n).alias(other_mad),
            expr("sum(changed) AS changed"),
        )
        .select(*keys, "dimension", "n", "mad", other_n, other_mad, "changed")
    )
