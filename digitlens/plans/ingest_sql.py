"""DuckDB reference queries for the ``ingest`` jobs."""

from digitlens.plans.inputs_sql import (
    SERIES,
    VALID_QUOTES,
    first_digit_bins_sql,
    chi_square_p_value_sql,
    unpivot_measures_sql,
)


def _parse_number_sql(index: int) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match(f[{index}], '{pattern}') THEN f[{index}]::DOUBLE END"


_BAR_COLUMNS = "date, open, high, low, close, volume, symbol"

DOWNLOAD_LINES = rf"""
    SELECT download_id, symbol,
           CASE WHEN len(f) = 7 AND regexp_full_match(f[1], '\d\d\d\d-\d\d-\d\d')
                THEN TRY_CAST(f[1] AS DATE) END AS date,
           {_parse_number_sql(2)} AS open, {_parse_number_sql(3)} AS high, {_parse_number_sql(4)} AS low,
           {_parse_number_sql(5)} AS close, {_parse_number_sql(7)} AS volume
    FROM (
        SELECT *, list_transform(string_split(line, ','), lambda cell: trim(cell, ' ')) AS f
        FROM (
            SELECT download_id, symbol, unnest(regexp_split_to_array(body, '\r?\n')) AS line
            FROM downloads JOIN listings USING (symbol) WHERE watched AND error IS NULL)
        WHERE line <> '' AND line NOT LIKE 'Date,%')
"""

CLEAN_LINES = f"""
    SELECT download_id, {_BAR_COLUMNS} FROM ({DOWNLOAD_LINES}) WHERE date >= '2000-01-01' AND close > 0
"""

QUOTES_INGEST = f"SELECT {_BAR_COLUMNS} FROM ({CLEAN_LINES})"

INGEST_STATUS = f"""
    SELECT symbol,
           CASE WHEN attempts = 0 THEN 'missing' WHEN attempts = failed_attempts THEN 'failed'
                ELSE 'ok' END AS status,
           * EXCLUDE (symbol)
    FROM (
        SELECT symbol,
               (SELECT count(*) FROM downloads d WHERE d.symbol = l.symbol) AS attempts,
               (SELECT count(error) FROM downloads d WHERE d.symbol = l.symbol) AS failed_attempts,
               (SELECT count(*) FROM ({CLEAN_LINES}) c WHERE c.symbol = l.symbol) AS clean_rows,
               (SELECT count(*) FROM ({DOWNLOAD_LINES}) c
                WHERE c.symbol = l.symbol AND date IS NULL) AS corrupt_lines,
               (SELECT error FROM downloads d WHERE d.symbol = l.symbol AND error IS NOT NULL
                ORDER BY fetched_at DESC, download_id DESC LIMIT 1) AS last_error
        FROM listings l WHERE watched)
"""

OHLCV_PROJECT = """
    SELECT bar.date, bar.open, bar.high, bar.low, bar.close, bar.volume::DOUBLE AS volume, symbol
    FROM (SELECT symbol, unnest(bars) AS bar FROM price_frames)
    WHERE bar.date >= '2000-01-01' AND bar.close > 0 AND NOT isnan(bar.close)
"""

UNION_BATCHES = f"""
    SELECT *, 'downloads' AS feed FROM ({QUOTES_INGEST})
    UNION ALL SELECT *, 'price_frames' FROM ({OHLCV_PROJECT})
    UNION ALL SELECT {_BAR_COLUMNS}, 'quotes' FROM ({VALID_QUOTES}) WHERE date >= '2000-01-01'
"""

ROW_COUNTS = """
    SELECT grouping(symbol) = 1 AS is_total, symbol, count(*) AS landed_rows,
           count(*) FILTER (clean) AS clean_rows,
           min(date) FILTER (clean) AS first_date, max(date) FILTER (clean) AS last_date
    FROM (SELECT *, close > 0 AND NOT isnan(close) AS clean FROM quotes)
    GROUP BY ROLLUP (symbol)
"""

VALUES_IN_SHARED_MONTHS = f"""
    SELECT * FROM ({unpivot_measures_sql(UNION_BATCHES)})
    QUALIFY count(DISTINCT feed) OVER (PARTITION BY {SERIES}, date_trunc('month', date)) > 1
"""

_FEED_STATISTICS = f"""
    SELECT {SERIES}, feed, months, n, other_n, avg(abs(share - others / other_n)) AS gap,
           sum((observed - n * pooled) ** 2 / (n * pooled)
               + (others - other_n * pooled) ** 2 / (other_n * pooled)) FILTER (pooled > 0)
           AS chi_stat, (count(*) FILTER (pooled > 0) - 1)::INT AS df
    FROM (
        SELECT *, (sum(n) OVER one_digit - n)::BIGINT AS other_n,
               sum(observed) OVER one_digit - observed AS others,
               (observed + others) / (n + other_n) AS pooled
        FROM ({first_digit_bins_sql(VALUES_IN_SHARED_MONTHS, f"{SERIES}, feed")})
        WINDOW one_digit AS (PARTITION BY {SERIES}, digit))
    JOIN (
        SELECT {SERIES}, feed, count(DISTINCT date_trunc('month', date)) AS months
        FROM ({VALUES_IN_SHARED_MONTHS}) GROUP BY ALL) USING ({SERIES}, feed)
    GROUP BY ALL
"""

FEED_COMPARISON = f"SELECT *, {chi_square_p_value_sql('chi_stat', 'df')} AS p_value FROM ({_FEED_STATISTICS})"

DOWNLOAD_GAPS = f"""
    WITH covered AS (SELECT DISTINCT symbol, date, true AS present FROM ({CLEAN_LINES})),
    grid AS (
        SELECT *, count(present) OVER (PARTITION BY symbol ORDER BY date) AS earlier,
               count(present) OVER (PARTITION BY symbol) AS total
        FROM (SELECT symbol FROM listings WHERE watched)
        CROSS JOIN (SELECT DISTINCT date FROM covered) LEFT JOIN covered USING (symbol, date))
    SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days,
           CASE WHEN total = 0 THEN 'all' WHEN earlier = 0 THEN 'before'
                WHEN earlier = total THEN 'after' ELSE 'inside' END AS kind
    FROM grid WHERE present IS NULL GROUP BY symbol, earlier, total
"""
