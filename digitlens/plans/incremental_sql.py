"""DuckDB reference queries for the ``incremental`` jobs, each written as a full recompute."""

from digitlens.plans.analysis_sql import RESULT_HEADLINES
from digitlens.plans.inputs_sql import (
    CURRENT_QUOTES,
    QUOTE_VALUES,
    SERIES,
    YEARLY_VALUES,
    unpivot_digits_sql,
    extract_digits_sql,
    unpivot_measures_sql,
    verdicts,
)

QUOTES_UPSERT = f"""
    SELECT symbol, date, quote_id, open, high, low, close, volume
    FROM ({CURRENT_QUOTES}) WHERE close > 0 AND NOT isnan(close)
"""

HISTOGRAM_MERGE = f"""
    SELECT *, count(*) AS observed
    FROM ({unpivot_digits_sql(extract_digits_sql(unpivot_measures_sql(QUOTES_UPSERT)), SERIES)}) GROUP BY ALL
"""

RESULTS_REFRESH = f"""
    SELECT *, CASE
        WHEN symbol NOT IN (SELECT symbol FROM quotes WHERE fetched_at >= '2025-12-01') THEN 'kept'
        WHEN EXISTS (SELECT 1 FROM ({QUOTE_VALUES}) v WHERE v.symbol = r.symbol
                     AND v.measure = r."column" AND fetched_at < '2025-12-01') THEN 'updated'
        ELSE 'inserted' END AS outcome
    FROM ({RESULT_HEADLINES}) r
"""

YEARLY_BACKFILL = verdicts(YEARLY_VALUES, f"quote_year, {SERIES}")
