"""Parse numbers, dates and dimension names from strings, and format test statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, format_string, lit, when

from digitlens.dimensions import D1, D2, D3, D12, D123, HEX1, OCT1
from digitlens.functions.literals import literal, quoted, recode

# Stricter than Spark's casts, which also accept NaN, Infinity, 1d, 2020-1 and surrounding tabs.
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"

# Chinese dimension names. Some upstream sources use U+1474 in place of the last Chinese character.
CHINESE_NAMES = {
    "第一位(十进制)": D1,
    "第一位(八进制)": OCT1,
    "第一位(十六进制)": HEX1,
    "前两位(十进制)": D12,
    "第二位(十进制)": D2,
    "第三位(十进制)": D3,
    "前三位(十进制)": D123,
}
_MISSPELLING = ("制", "ᑴ")

SCIENTIFIC_NOTATION_THRESHOLD = 1e-4


def parse_number(text: str) -> Column:
    """Parse decimal or scientific notation as a double, trimming spaces; null if invalid."""
    return expr(
        f"IF({text} RLIKE {literal(_NUMBER_PATTERN)}, try_cast({text} AS double), NULL)"
    )


def parse_date(text: str) -> Column:
    """Parse a yyyy-MM-dd date, trimming spaces; null if invalid."""
    return expr(
        f"IF({text} RLIKE {literal(_ISO_DATE_PATTERN)}, try_cast({text} AS date), NULL)"
    )


def translate_dimension_name(name: str = "dimension") -> Column:
    """Translate Chinese dimension names (either spelling) to English. Other values pass through."""
    translations = {
        spelling: dimension.name
        for chinese_name, dimension in CHINESE_NAMES.items()
        for spelling in (chinese_name, chinese_name.replace(*_MISSPELLING))
    }
    return expr(recode(name, translations, otherwise=name))


def series_label(keys: Sequence[str]) -> Column:
    """Concatenate the series keys with single spaces, as in ``ACME close`` or ``<null> close``."""
    parts = (f"coalesce(string({quoted(key)}), '<null>')" for key in keys)
    return expr(f"concat_ws(' ', {', '.join(parts)})")


def format_fixed_point(number: str, decimals: int) -> Column:
    """Format a number to ``decimals`` places. Null input yields null, not the string "null"."""
    return expr(f"IF({number} IS NULL, NULL, format_string('%.{decimals}f', {number}))")


def format_p_value(p_value: str, decimals: int) -> Column:
    """Format a p-value to ``decimals`` places, or in scientific notation if it is very small."""
    scientific = format_string("%.6e", p_value)
    use_scientific = col(p_value) < SCIENTIFIC_NOTATION_THRESHOLD
    return when(use_scientific, scientific).otherwise(
        format_fixed_point(p_value, decimals)
    )


def caption(
    chi_stat: str = "chi_stat", p_value: str = "p_value", mad: str = "mad"
) -> Column:
    """Format the test statistics as a chart caption; null if any input is null."""
    return concat(
        lit("chi2="),
        format_fixed_point(chi_stat, 2),
        lit(" p="),
        format_p_value(p_value, 4),
        lit(" MAD="),
        format_fixed_point(mad, 4),
    )
