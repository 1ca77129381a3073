"""DuckDB SQL equivalents of the ``diagnostics`` jobs."""

from digitlens.plans.inputs_sql import (
    DIMENSION_ORDER,
    QUOTE_BINS,
    QUOTE_TESTS,
    QUOTE_VALUES,
    SERIES,
    VOLUMES,
    goodness_of_fit_sql,
    verdicts_from_tests_sql,
    extract_digits_sql,
    chi_square_p_value_sql,
)

SERIES_SUITABILITY = f"""
    SELECT {SERIES}, count(value) AS n, landed - count(value) AS dropped,
           count(DISTINCT value) AS distinct_values,
           count(*) FILTER (length(digits) < 3) AS short_values,
           min(value) AS min_value, max(value) AS max_value,
           count(DISTINCT substr(printf('%.14e', value), 18))::INT AS decades
    FROM (
        SELECT symbol, unnest(['close', 'volume']) AS measure, landed
        FROM (SELECT symbol, count(*) AS landed FROM quotes GROUP BY ALL))
    LEFT JOIN ({QUOTE_VALUES}) USING ({SERIES})
    GROUP BY {SERIES}, landed
"""

CUSTOM_LAW_FIT = f"""
    WITH bins AS (
        SELECT {SERIES}, law, dimension, l.expected_p AS p, coalesce(observed, 0) AS o,
               sum(o) OVER one_test AS total, sum(IF(p > 0, o, 0)) OVER one_test AS supported
        FROM (SELECT DISTINCT {SERIES} FROM ({QUOTE_VALUES})) CROSS JOIN digit_laws l
        LEFT JOIN ({QUOTE_BINS}) USING ({SERIES}, dimension, digit)
        WHERE l.expected_p IS NOT NULL AND dimension IN {DIMENSION_ORDER}
        WINDOW one_test AS (PARTITION BY {SERIES}, law, dimension))
    SELECT * EXCLUDE (mad), {chi_square_p_value_sql("chi_stat", "(k - 1)")} AS p_value, mad
    FROM (
        SELECT {SERIES}, law, dimension, total::BIGINT AS total, supported::BIGINT AS n,
               (count(*) FILTER (p > 0))::INT AS k,
               CASE WHEN n > 0 AND k >= 2
                    THEN sum((o - supported * p) ** 2 / (supported * p)) FILTER (p > 0)
               END AS chi_stat,
               avg(abs(o / nullif(total, 0) - p)) AS mad
        FROM bins GROUP BY {SERIES}, law, dimension, bins.total, supported)
"""

_PADDED_VALUES = (
    f"SELECT {SERIES}, rpad(digits, 3, '0') AS digits FROM ({QUOTE_VALUES})"
)

PADDING_EFFECT = f"""
    SELECT {SERIES}, dimension, t.n, t.mad, padded.n AS padded_n, padded.mad AS padded_mad
    FROM ({QUOTE_TESTS}) t
    JOIN ({goodness_of_fit_sql(extract_digits_sql(_PADDED_VALUES), SERIES)}) padded USING ({SERIES}, dimension)
    WHERE dimension IN ('d2', 'd3')
"""

EXCESS_MAD = f"""
    SELECT *, mad - chance_mad AS excess, mad / chance_mad AS ratio
    FROM (
        SELECT {SERIES}, dimension, n, avg(abs(observed / n - expected_p)) AS mad,
               avg(sqrt(2 * expected_p * (1 - expected_p) / (pi() * n))) AS chance_mad
        FROM ({QUOTE_BINS}) WHERE n > 0 GROUP BY ALL)
"""

# The expected absolute deviation of a count X is 2 * E[max(E[X] - X, 0)].
_EXPECTED_ABS_DEVIATION = """IF(expected >= 5, sqrt(2 * expected * (1 - expected_p) / pi()), 2 * list_sum(
    list_transform(range(floor(least(expected, 5))::INT + 1), lambda x: (expected - x)
        * exp(lgamma(n + 1) - lgamma(x + 1) - lgamma(n - x + 1))
        * expected_p ** x * (1 - expected_p) ** (n - x))))"""

_ADJUSTED_TESTS = f"""
    SELECT {SERIES}, dimension, n, greatest(0, sum(abs(observed - expected)) - sum(gap)
           - 2 * sqrt(sum(expected * (1 - expected_p) - gap * gap))) / max(n) / 9 AS mad
    FROM (SELECT *, {_EXPECTED_ABS_DEVIATION} AS gap FROM ({QUOTE_BINS}) WHERE n > 0) GROUP BY ALL
"""

ADJUSTED_VERDICTS = f"""
    SELECT {SERIES}, n, plain.grades, adjusted.grades AS adjusted_grades,
           plain.final_grade, adjusted.final_grade AS adjusted_grade
    FROM ({verdicts_from_tests_sql(QUOTE_TESTS, SERIES)}) plain
    JOIN ({verdicts_from_tests_sql(_ADJUSTED_TESTS, SERIES)}) adjusted USING ({SERIES}, n)
"""

FALSE_DISCOVERY_SCREEN = f"""
    SELECT {SERIES}, dimension, p_value, min(adjusted) OVER (ORDER BY p_value DESC) AS q_value,
           q_value <= 0.05 AS flagged
    FROM (
        SELECT *, count(*) OVER () * p_value / count(*) OVER (ORDER BY p_value) AS adjusted
        FROM ({QUOTE_TESTS}) WHERE p_value IS NOT NULL)
"""

DIGIT_SPIKES = f"""
    SELECT {SERIES}, dimension, digit, observed, expected,
           (observed - expected) / sqrt(expected * (1 - expected_p)) AS z
    FROM ({QUOTE_BINS}) WHERE expected >= 5 AND abs(z) > 3
"""

SIGNIFICANDS = f"""
    SELECT {SERIES}, left(printf('%.14e', value), 16)::DOUBLE AS s,
           row_number() OVER (PARTITION BY {SERIES} ORDER BY s) AS place,
           count(*) OVER (PARTITION BY {SERIES}) AS n
    FROM ({QUOTE_VALUES})
"""

MANTISSA_DISTANCE = f"""
    SELECT {SERIES}, n, greatest(a, b) AS max_gap, a + b AS gap_sum
    FROM (
        SELECT {SERIES}, n, max(place / n - log10(s)) AS a, max(log10(s) - (place - 1) / n) AS b
        FROM ({SIGNIFICANDS}) GROUP BY ALL)
"""

MANTISSA_ARC = f"""
    SELECT {SERIES}, n, sqrt(x ** 2 + y ** 2) AS pull,
           IF(exp(-n * pull ** 2) < 1e-300, 0, exp(-n * pull ** 2)) AS p_value,
           10 ** (atan2(y, x) / (2 * pi()) + (y < 0)::INT) AS favourite, distortion
    FROM (
        SELECT {SERIES}, n, avg(cos(2 * pi() * log10(s))) AS x, avg(sin(2 * pi() * log10(s))) AS y,
               avg(s) * ln(10) / 9 - 1 AS distortion
        FROM ({SIGNIFICANDS}) GROUP BY ALL)
"""

RADIX_SWEEP = f"""
    WITH written AS (
        SELECT symbol, b::INT AS base, count(*) AS copies,
               ('0x' || left(to_base(TRY_CAST(trunc(value) AS BIGINT), b::INT), 1))::INT AS d
        FROM ({VOLUMES}), range(3, 17) t(b) WHERE value >= 1 AND value < 2 ** 63 GROUP BY ALL),
    bins AS (
        SELECT symbol, base, ln(1 + 1 / digit) / ln(base) AS p, sum(copies)::BIGINT AS n,
               sum(IF(d = digit, copies, 0)) AS observed
        FROM written, range(1, 16) t(digit) WHERE digit < base GROUP BY symbol, base, digit)
    SELECT symbol, base, n, sum((observed - n * p) ** 2 / (n * p)) AS chi_stat,
           avg(abs(observed / n - p)) AS mad
    FROM bins GROUP BY ALL
"""
