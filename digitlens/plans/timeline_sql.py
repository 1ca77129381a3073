"""DuckDB SQL equivalents of the ``timeline`` jobs."""

from digitlens.plans.incremental_sql import QUOTES_UPSERT
from digitlens.plans.inputs_sql import (
    BAND,
    CURRENT_QUOTES,
    SERIES,
    VOLUMES,
    YEARLY_VALUES,
    first_digit,
    first_digit_bins_sql,
    first_digit_stats_sql,
    chi_square_p_value_sql,
    unpivot_measures_sql,
)

DAILY_CROSS_SECTION = f"""
    SELECT date, measure, n, mad, {BAND} AS band
    FROM ({first_digit_stats_sql(unpivot_measures_sql(QUOTES_UPSERT), "date, measure")})
"""

ROLLING_CONFORMITY = f"""
    SELECT quote_id, symbol, date, avg(abs(window_share - p)) AS mad
    FROM (
        SELECT *, avg(share) OVER latest AS window_share, count(*) OVER latest AS filled
        FROM ({first_digit_bins_sql(VOLUMES, "quote_id, symbol, date")})
        WINDOW latest AS (PARTITION BY symbol, digit ORDER BY date, quote_id ROWS 249 PRECEDING))
    WHERE filled = 250 GROUP BY ALL
"""

BAND_TRANSITIONS = f"""
    WITH years AS (
        SELECT *, {BAND} AS band
        FROM ({first_digit_stats_sql(YEARLY_VALUES, f"{SERIES}, quote_year")}) WHERE n >= 100)
    SELECT measure, b.quote_year AS to_year, a.band AS from_band, b.band AS to_band,
           count(*) AS series_count
    FROM years a JOIN years b USING ({SERIES}) WHERE b.quote_year = a.quote_year + 1 GROUP BY ALL
"""

_QUARTERLY_VOLUMES = (
    f"SELECT *, date_trunc('quarter', date)::DATE AS start FROM ({VOLUMES})"
)

NONCONFORMING_SPELLS = f"""
    WITH failing AS (
        SELECT *, start IS DISTINCT FROM
                  lag(start) OVER (PARTITION BY symbol ORDER BY start) + INTERVAL 3 MONTH AS opens
        FROM ({first_digit_stats_sql(_QUARTERLY_VOLUMES, "symbol, start")})
        WHERE n >= 30 AND chi_stat > 15.507)
    SELECT symbol, min(start) AS first_quarter, max(start) AS last_quarter,
           count(*)::INT AS quarters, sum(n)::BIGINT AS n, max(chi_stat) AS peak_chi
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY start) AS spell FROM failing)
    GROUP BY symbol, spell
"""

DIGIT_CHANGEPOINT = f"""
    WITH sides AS (
        SELECT symbol, date,
               sum(n) OVER rising - n AS n_before, sum(n) OVER falling AS n_after,
               sum(observed) OVER rising - observed AS earlier, sum(observed) OVER falling AS later,
               (earlier + later) / (n_before + n_after) AS pooled
        FROM ({first_digit_bins_sql(VOLUMES, "symbol, date")})
        WINDOW rising AS (PARTITION BY symbol, digit ORDER BY date),
               falling AS (PARTITION BY symbol, digit ORDER BY date DESC))
    SELECT * FROM (
        SELECT symbol, date AS change_date,
               n_before::BIGINT AS n_before, n_after::BIGINT AS n_after,
               sum((earlier - n_before * pooled) ** 2 / (n_before * pooled)
                   + (later - n_after * pooled) ** 2 / (n_after * pooled)) AS chi_stat
        FROM sides WHERE n_before >= 50 AND n_after >= 50 AND pooled > 0 GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY round(chi_stat, 6) DESC, change_date) = 1
"""

DAILY_RETURNS = f"""
    SELECT symbol, count(*) FILTER (r < 1e-9) OVER (PARTITION BY symbol) AS flat_days,
           CASE WHEN r >= 1e-9 AND isfinite(r) THEN {first_digit("r", 8)} END AS first_digit
    FROM (
        SELECT symbol, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous,
               abs(close - previous) / previous AS r
        FROM ({CURRENT_QUOTES}) WHERE close > 0 AND isfinite(close))
    WHERE previous IS NOT NULL
"""

DAILY_RETURN_CONFORMITY = f"""
    SELECT symbol, n, flat_days, mad
    FROM ({first_digit_stats_sql(DAILY_RETURNS, "symbol, flat_days")})
"""

FIRST_VERSIONS = """
    SELECT * FROM (
        SELECT * FROM quotes
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, quote_id) = 1)
    WHERE close > 0 AND NOT isnan(close)
"""

REVISION_IMPACT = f"""
    WITH earliest AS ({unpivot_measures_sql(FIRST_VERSIONS)}), latest AS ({unpivot_measures_sql(QUOTES_UPSERT)})
    SELECT {SERIES}, coalesce(f.n, 0) AS n_first, f.mad AS mad_first,
           coalesce(l.n, 0) AS n_latest, l.mad AS mad_latest, coalesce(changes, 0) AS digit_changes
    FROM ({first_digit_stats_sql("FROM earliest", SERIES)}) f
    FULL JOIN ({first_digit_stats_sql("FROM latest", SERIES)}) l USING ({SERIES})
    LEFT JOIN (
        SELECT {SERIES}, count(*) AS changes FROM earliest JOIN latest USING ({SERIES}, date)
        WHERE earliest.first_digit <> latest.first_digit GROUP BY ALL) USING ({SERIES})
"""

DIGIT_PERSISTENCE = f"""
    WITH days AS (
        SELECT *, lag(first_digit) OVER (PARTITION BY {SERIES} ORDER BY date) AS previous,
               count(*) OVER (PARTITION BY {SERIES}, first_digit)
               / count(*) OVER (PARTITION BY {SERIES}) AS own_share
        FROM ({unpivot_measures_sql(QUOTES_UPSERT)})),
    habits AS (
        SELECT {SERIES}, avg((first_digit = previous)::INT) AS repeat_share,
               avg(own_share) AS chance
        FROM days GROUP BY ALL)
    SELECT *, {chi_square_p_value_sql("(chi_stat * effective_n / n)", "8")} AS p_value
    FROM (
        SELECT {SERIES}, n, chi_stat, repeat_share,
               IF(chance = 1, 1, greatest((repeat_share - chance) / (1 - chance), 0))
               AS persistence,
               greatest(n * (1 - persistence) / (1 + persistence), 1) AS effective_n
        FROM ({first_digit_stats_sql("FROM days", SERIES)}) JOIN habits USING ({SERIES}))
"""

UNIT_SLIP_QUOTES = f"""
    SELECT quote_id, symbol, date, close, factor, close / factor AS likely_close
    FROM (
        SELECT *, lag(close) OVER days AS earlier, lead(close) OVER days AS later
        FROM ({CURRENT_QUOTES}) WHERE close > 0 AND isfinite(close)
        WINDOW days AS (PARTITION BY symbol ORDER BY date)),
        unnest([1e-3, 1e-2, 1e2, 1e3]) t(factor)
    WHERE abs(log10(likely_close / earlier)) < 0.05 AND abs(log10(likely_close / later)) < 0.05
"""
