"""DuckDB reference queries for each streaming job's result after all input is processed."""

from digitlens.plans.grading_sql import GRADED_ROWS, pivot_grades_sql
from digitlens.plans.ingest_sql import CLEAN_LINES
from digitlens.plans.inputs_sql import (
    EVENT_VALUES,
    QUOTE_VALUES,
    SERIES,
    TRADE_AMOUNTS,
    VERDICT,
    VOLUMES,
    first_digit_bins_sql,
    first_digit_stats_sql,
    goodness_of_fit_sql,
    extract_digits_sql,
    verdicts,
    with_sector_sql,
)

STREAM_QUOTES_INGEST = CLEAN_LINES

STREAM_RUNNING_VERDICTS = verdicts(f"SELECT DISTINCT * FROM ({QUOTE_VALUES})", SERIES)

WINNING_SUMMARY_ROWS = f"""
    SELECT *, min(received_at) OVER (PARTITION BY label, id) AS known_at
    FROM ({GRADED_ROWS}) WHERE id IS NOT NULL AND mad IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY label, id ORDER BY received_at DESC, instr('NAC', left(mad_grade, 1))) = 1
"""

STREAM_SUMMARY_GRADING = f"""
    SELECT label, {VERDICT} AS final_grade, complete_at
    FROM ({pivot_grades_sql(WINNING_SUMMARY_ROWS)})
    JOIN (
        SELECT label, max(known_at) AS complete_at FROM ({WINNING_SUMMARY_ROWS})
        GROUP BY label HAVING count(*) = 7) USING (label)
"""

HOURLY_TRADES = f"""
    SELECT venue, date_trunc('hour', traded_at) AS window_start,
           received_at > traded_at + INTERVAL 1 HOUR AS is_late,
           count(*) FILTER (is_late) OVER (PARTITION BY venue, window_start) AS late,
           IF(is_late, NULL, a.first_digit) AS first_digit
    FROM ({TRADE_AMOUNTS}) a
"""

STREAM_HOURLY_CONFORMITY = f"""
    SELECT venue AS exchange, window_start, n, late, mad
    FROM ({first_digit_stats_sql(HOURLY_TRADES, "venue, window_start, late")})
"""

WINDOWED_TRADES = f"""
    SELECT broker_id, (traded_at::DATE - back::INT)::TIMESTAMP AS window_start, first_digit
    FROM ({TRADE_AMOUNTS}), range(3) t(back) WHERE broker_id IS NOT NULL
"""

STREAM_SLIDING_ALERTS = f"""
    SELECT * FROM ({first_digit_stats_sql(WINDOWED_TRADES, "broker_id, window_start")})
    WHERE n >= 50 AND mad >= 0.015 AND chi_stat > 26.124
"""

SESSION_TRADES = f"""
    SELECT *, max(traded_at) OVER (PARTITION BY broker_id, first_trade) AS last_trade
    FROM (
        SELECT *, max(IF(continues, NULL, traded_at))
                  OVER (PARTITION BY broker_id ORDER BY traded_at) AS first_trade
        FROM (
            SELECT *, lag(traded_at) OVER (PARTITION BY broker_id ORDER BY traded_at)
                      >= traded_at - INTERVAL 30 MINUTE AS continues
            FROM ({TRADE_AMOUNTS}) WHERE broker_id IS NOT NULL))
"""

STREAM_BROKER_SESSIONS = f"""
    SELECT * EXCLUDE (chi_stat)
    FROM ({first_digit_stats_sql(SESSION_TRADES, "broker_id, first_trade, last_trade")})
"""

VOLUME_BLOCKS = f"""
    SELECT *, arg_max(quote_id, place) OVER (PARTITION BY symbol, place // 100) AS last_id,
           place // 100 AS block
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, quote_id) - 1 AS place
        FROM (SELECT DISTINCT * FROM ({VOLUMES})))
"""

STREAM_FIRST_ALARM = f"""
    SELECT symbol, count(*) AS blocks, count(*) FILTER (chi_stat > 26.124) AS alarms,
           arg_min(last_id, block) FILTER (chi_stat > 26.124) AS first_alarm_id
    FROM ({first_digit_stats_sql(VOLUME_BLOCKS, "symbol, block, last_id")})
    WHERE n = 100 GROUP BY symbol
"""

_MONTHLY_VOLUMES = f"""
    SELECT *, date_trunc('month', date)::DATE AS month_start FROM ({with_sector_sql(VOLUMES)})
"""

_RECENT_VOLUMES = f"{_MONTHLY_VOLUMES} WHERE quote_year >= 2020"
_BASELINE_VOLUMES = f"{_MONTHLY_VOLUMES} WHERE quote_year < 2020"

STREAM_SECTOR_DRIFT = f"""
    SELECT sector, month_start, m.n, coalesce(b.n, 0) AS baseline_n,
           avg(abs(m.share - b.share)) AS drift
    FROM ({first_digit_bins_sql(_RECENT_VOLUMES, "sector, month_start")}) m
    LEFT JOIN ({first_digit_bins_sql(_BASELINE_VOLUMES, "sector")}) b
    USING (sector, digit)
    GROUP BY ALL
"""

_DATED_EVENTS = extract_digits_sql(
    f"SELECT * FROM ({EVENT_VALUES}) WHERE event_day IS NOT NULL"
)

STREAM_EVENT_DAILY_TESTS = f"""
    SELECT * EXCLUDE (k, df) FROM ({goodness_of_fit_sql(_DATED_EVENTS, "event_type, event_day")})
"""
