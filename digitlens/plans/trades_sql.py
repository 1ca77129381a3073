"""DuckDB SQL equivalents of the ``trades`` jobs."""

from digitlens.plans.inputs_sql import (
    TRADE_AMOUNTS,
    TRADE_VALUES,
    exact_digit_string_sql,
    first_digit_bins_sql,
    first_digit_stats_sql,
    verdicts,
)

TWO_DIGIT_AMOUNTS = f"""
    SELECT *, left(digits, 2)::INT AS d12 FROM ({TRADE_AMOUNTS}) WHERE length(digits) >= 2
"""

BROKER_VERDICTS = verdicts(
    f"SELECT * FROM ({TRADE_VALUES}) WHERE broker_id IS NOT NULL", "broker_id, measure"
)

SLICE_MEMBERS = f"""
    SELECT IF(fixed & 1 > 0, broker_id, NULL) AS b, IF(fixed & 2 > 0, exchange, NULL) AS e,
           IF(fixed & 4 > 0, symbol, NULL) AS s, IF(fixed & 8 > 0, traded_at::DATE, NULL) AS d,
           first_digit
    FROM ({TRADE_AMOUNTS}), range(1, 16) t(fixed)
    WHERE (fixed & 1 = 0 OR broker_id IS NOT NULL) AND (fixed & 2 = 0 OR exchange IS NOT NULL)
"""

SUSPICIOUS_SLICES = f"""
    SELECT b AS broker_id, e AS exchange, s AS symbol, d AS trade_day, n, chi_stat, mad
    FROM ({first_digit_stats_sql(SLICE_MEMBERS, "b, e, s, d")})
    WHERE n >= 50 AND mad >= 0.015 AND chi_stat > 26.124
"""

SUSPECT_TRADES = f"""
    WITH scored AS (
        SELECT *, count(*) OVER (PARTITION BY broker_id) AS n,
               count(*) OVER (PARTITION BY broker_id, d12) AS observed, log10(1 + 1 / d12) AS p,
               (observed - n * p) / sqrt(n * p * (1 - p)) AS z
        FROM ({TWO_DIGIT_AMOUNTS}) WHERE broker_id IS NOT NULL)
    SELECT trade_id, broker_id, amount, d12, z FROM scored
    QUALIFY rank() OVER (PARTITION BY broker_id ORDER BY z DESC, d12) = 1
            AND n >= 50 AND z > 3 AND observed >= 5
"""

DUPLICATE_AMOUNTS = f"""
    SELECT broker_id,
           (row_number() OVER (PARTITION BY broker_id ORDER BY occurrences DESC, amount DESC))::INT
           AS place,
           amount, occurrences,
           occurrences / sum(occurrences) OVER (PARTITION BY broker_id) AS share
    FROM (
        SELECT broker_id, amount, count(*) AS occurrences
        FROM ({TRADE_AMOUNTS}) WHERE broker_id IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10 AND occurrences > 1
"""

SUMMATION_SHARES = f"""
    SELECT *, total::DOUBLE / (sum(total) OVER (PARTITION BY exchange))::DOUBLE AS share
    FROM (
        SELECT venue AS exchange, bin::INT AS d12, count(*) FILTER (a.d12 = bin) AS n,
               sum(IF(a.d12 = bin, amount, 0))::DECIMAL(38, 4) AS total
        FROM ({TWO_DIGIT_AMOUNTS}) a, range(10, 100) t(bin) GROUP BY venue, bin)
"""

AMOUNT_GAPS = f"""
    SELECT venue, left({exact_digit_string_sql("gap")}, 1)::INT AS first_digit
    FROM (
        SELECT venue, amount - lag(amount) OVER (PARTITION BY venue ORDER BY amount) AS gap
        FROM ({TRADE_AMOUNTS}))
    WHERE gap > 0
"""

SECOND_ORDER_DIGITS = f"""
    SELECT venue AS exchange, digit, observed, share AS actual, p AS expected_p
    FROM ({first_digit_bins_sql(AMOUNT_GAPS, "venue")})
"""

LAST_TWO_DIGITS = """
    SELECT broker_id, n, sum((observed - n / 100) ** 2 / (n / 100)) AS chi_stat,
           avg(abs(observed / n - 0.01)) AS mad,
           max(observed / n) FILTER (ending = 0) AS round_share,
           first(ending::INT ORDER BY observed DESC, ending) FILTER (ending > 0 AND observed > 0)
           AS top_ending
    FROM (
        SELECT broker_id, ending, count(*) AS n, count(*) FILTER (shares % 100 = ending) AS observed
        FROM (SELECT DISTINCT * FROM trades), range(100) t(ending)
        WHERE broker_id IS NOT NULL AND shares >= 100 GROUP BY ALL)
    GROUP BY ALL
"""

LIMIT_BUNCHING = f"""
    WITH limits AS (
        SELECT (leading_digit || 'e' || decade)::DECIMAL(25, 4) AS round_limit
        FROM unnest([1, 5]) d(leading_digit), range(-4, 21) e(decade)),
    sides AS (
        SELECT broker_id, round_limit,
               count(*) FILTER (amount < round_limit AND 10 * amount >= 9 * round_limit) AS below,
               count(*) FILTER (amount > round_limit AND 9 * amount <= 10 * round_limit) AS above,
               count(*) FILTER (amount < round_limit) - below + 1 AS lower,
               count(*) FILTER (amount > round_limit) - above + 1 AS higher,
               cbrt(lower) / (cbrt(lower) + cbrt(higher)) AS p,
               (below + above) * p * (1 - p) AS variance
        FROM ({TRADE_AMOUNTS})
        JOIN limits ON 100 * amount >= 81 * round_limit AND 81 * amount <= 100 * round_limit
        WHERE broker_id IS NOT NULL GROUP BY broker_id, round_limit)
    SELECT broker_id, round_limit, below, above, p AS expected_share,
           (below + 0.5) / (above + 0.5) * (1 - p) / p AS excess,
           (below - (below + above) * p)
           / sqrt(variance + variance ** 2 * (1 / lower + 1 / higher) / 9) AS z
    FROM sides WHERE below > 0 AND z > 3 AND excess >= 1.5
"""
