"""DuckDB SQL equivalents of the ``market`` jobs."""

from digitlens.plans.inputs_sql import (
    BAND,
    QUOTE_VALUES,
    SERIES,
    VOLUMES,
    first_digit,
    first_digit_bins_sql,
    first_digit_stats_sql,
    with_sector_sql,
)

POOLED_VALUES = f"""
    SELECT level, symbol, measure, first_digit,
           CASE WHEN level IN ('both', 'exchange') THEN exchange END AS exchange,
           CASE WHEN level IN ('both', 'sector') THEN sector END AS sector
    FROM ({with_sector_sql(QUOTE_VALUES)}), unnest(['both', 'exchange', 'sector', 'market']) t(level)
"""

_POOL = "level, exchange, sector, measure"
_COUNTED_POOLS = f"""
    SELECT *, count(DISTINCT symbol) OVER (PARTITION BY {_POOL}) AS symbols FROM ({POOLED_VALUES})
"""

MARKET_CUBE = f"""
    SELECT * EXCLUDE (chi_stat) FROM ({first_digit_stats_sql(_COUNTED_POOLS, f"{_POOL}, symbols")})
"""

WORST_SERIES_BY_SECTOR = f"""
    SELECT sector, measure,
           (row_number() OVER (
               PARTITION BY sector, measure ORDER BY round(mad, 9) DESC, symbol))::INT AS place,
           symbol, n, mad
    FROM ({with_sector_sql(first_digit_stats_sql(QUOTE_VALUES, SERIES))})
    WHERE n >= 100 QUALIFY place <= 10
"""

PEER_DIVERGENCE = f"""
    SELECT {SERIES}, sector, n, peer_n, avg(abs(share - peer_observed / peer_n)) AS peer_mad
    FROM (
        SELECT *, coalesce(sum(n) OVER peers, 0)::BIGINT AS peer_n,
               sum(observed) OVER peers AS peer_observed
        FROM ({first_digit_bins_sql(QUOTE_VALUES, SERIES)}) JOIN listings USING (symbol)
        WHERE sector IS NOT NULL
        WINDOW peers AS (PARTITION BY sector, measure, digit ROWS BETWEEN UNBOUNDED PRECEDING
                         AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
    GROUP BY ALL
"""

CONVERTED_CLOSES = """
    SELECT symbol, close,
           CASE WHEN close * rate > 0 AND isfinite(close * rate) THEN close * rate END AS converted
    FROM (SELECT * FROM quotes LEFT JOIN listings USING (symbol)) q
    ASOF LEFT JOIN (SELECT DISTINCT * FROM fx_rates WHERE rate > 0 AND isfinite(rate)) f
        ON q.currency = f.currency AND q.date >= f.fixed_on
    WHERE close > 0 AND isfinite(close)
"""


def _converted_close_stats_sql(value_col: str) -> str:
    digit_expr = f"CASE WHEN converted IS NOT NULL THEN {first_digit(value_col)} END"
    digits_sql = f"SELECT symbol, {digit_expr} AS first_digit FROM ({CONVERTED_CLOSES})"
    return first_digit_stats_sql(digits_sql, "symbol")


CURRENCY_INVARIANCE = f"""
    SELECT symbol, n, closes - n AS unconverted, l.mad AS mad_local, c.mad AS mad_converted
    FROM ({_converted_close_stats_sql("close")}) l
    JOIN ({_converted_close_stats_sql("converted")}) c USING (symbol, n)
    JOIN (SELECT symbol, count(*) AS closes FROM ({CONVERTED_CLOSES}) GROUP BY ALL) USING (symbol)
"""

_FAMILY_VOLUMES = f"""
    SELECT coalesce(family, symbol) AS family, coalesce(members, 1) AS members, first_digit
    FROM ({VOLUMES}) LEFT JOIN families USING (symbol)
"""

RENAMED_HISTORY_BANDS = f"""
    WITH RECURSIVE renames AS (
        SELECT symbol AS a, successor AS b FROM listings
        WHERE successor IN (SELECT symbol FROM listings)),
    links AS (SELECT a, b FROM renames UNION SELECT b, a FROM renames),
    reached AS (
        SELECT symbol, symbol AS member FROM listings
        UNION SELECT symbol, b FROM reached JOIN links ON member = a),
    families AS (
        SELECT symbol, min(member) AS family, count(*) AS members FROM reached GROUP BY ALL)
    SELECT family, members, n, mad, {BAND} AS band
    FROM ({first_digit_stats_sql(_FAMILY_VOLUMES, "family, members")})
"""
