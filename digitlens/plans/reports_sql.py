"""DuckDB SQL equivalents of the ``reports`` jobs."""

from digitlens.plans.inputs_sql import (
    BAND,
    GRADE,
    QUOTE_BINS,
    QUOTE_DIGITS,
    QUOTE_TESTS,
    QUOTE_VALUES,
    SERIES,
    TRADE_VALUES,
    first_digit_stats_sql,
    extract_digits_sql,
)

_DIGITS = "digits, d1, d12, d123, d2, d3, oct1, hex1"
_CHART_METRICS = "observed / nullif(n, 0) AS actual, expected_p, chi_stat, p_value, mad"
_TESTED_BINS = f"({QUOTE_BINS}) JOIN ({QUOTE_TESTS}) USING ({SERIES}, dimension, n)"

DIGIT_EXTRACTION = f"SELECT quote_id, {SERIES}, value, {_DIGITS} FROM ({QUOTE_DIGITS})"

EXACT_DIGIT_EXTRACTION = (
    f"SELECT trade_id, measure, {_DIGITS} FROM ({extract_digits_sql(TRADE_VALUES)})"
)

DENSE_HISTOGRAM = QUOTE_BINS

DECIMAL_REPORT = f"""
    SELECT {SERIES}, dimension,
           (row_number() OVER (PARTITION BY {SERIES}, dimension ORDER BY digit))::INT AS x,
           digit::VARCHAR AS xlab, {_CHART_METRICS}
    FROM {_TESTED_BINS} WHERE dimension LIKE 'd%'
"""

BASE_COMPARISON = f"""
    SELECT {SERIES}, k + 1 AS base, digit AS x, printf('%x', digit) AS xlab, {_CHART_METRICS}
    FROM {_TESTED_BINS} WHERE dimension IN ('d1', 'oct1', 'hex1')
"""

REPORT_TEXT = f"""
    SELECT {SERIES}, dimension, printf('%.2f', chi_stat) AS chi_text,
           printf(IF(p_value < 1e-4, '%e', '%.6f'), p_value) AS p_text,
           printf('%.6f', mad) AS mad_text,
           printf(IF(p_value < 1e-4, 'chi2=%.2f p=%e MAD=%.4f', 'chi2=%.2f p=%.4f MAD=%.4f'),
                  chi_stat, p_value, mad) AS caption
    FROM ({QUOTE_TESTS})
"""

SYMBOL_LOOKUP = f"""
    SELECT measure, dimension, n, chi_stat, p_value, mad, {GRADE} AS mad_grade
    FROM ({QUOTE_TESTS}) WHERE symbol = 'ZOQFUND'
"""

FIRST_DIGIT_BAND = f"""
    SELECT {SERIES}, n, mad, {BAND} AS band FROM ({first_digit_stats_sql(QUOTE_VALUES, SERIES)})
"""
