"""DuckDB SQL for the exact results that the ``estimates`` jobs approximate."""

from digitlens.plans.inputs_sql import (
    TRADE_VALUES,
    VOLUMES,
    YEARLY_VALUES,
    first_digit_bins_sql,
)

DISTINCT_DIGIT_STRINGS = f"""
    SELECT measure, quote_year, count(*) AS n, count(DISTINCT digits) AS distinct_strings
    FROM ({YEARLY_VALUES}) GROUP BY measure, ROLLUP (quote_year)
"""

DIGIT_STRING_COUNTS = f"""
    SELECT measure, digits, (sum(count(*)) OVER (PARTITION BY measure))::BIGINT AS n,
           count(*) AS occurrences
    FROM ({TRADE_VALUES}) GROUP BY measure, digits
"""

PROFILE_DISTANCES = f"""
    WITH shares AS (SELECT * FROM ({first_digit_bins_sql(VOLUMES, "symbol")}) WHERE n >= 100)
    SELECT a.symbol, b.symbol AS neighbour, sqrt(sum((a.share - b.share) ** 2)) AS distance
    FROM shares a JOIN shares b USING (digit) WHERE a.symbol <> b.symbol GROUP BY ALL
"""
