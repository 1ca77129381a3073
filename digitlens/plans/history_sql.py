"""DuckDB SQL equivalent of the ``history`` job, recomputing each monthly run from scratch."""

from digitlens.plans.inputs_sql import (
    BENFORD_DISTRIBUTION,
    QUOTE_DIGITS,
    SERIES,
    unpivot_digits_sql,
    verdicts_from_tests_sql,
)

_DATED = (
    f"SELECT *, date_trunc('month', fetched_at)::DATE AS arrived FROM ({QUOTE_DIGITS})"
)

VERDICT_HISTORY = f"""
    WITH counts AS (
        SELECT *, count(*) AS observed
        FROM ({unpivot_digits_sql(_DATED, f"{SERIES}, arrived")}) GROUP BY ALL),
    runs AS (SELECT DISTINCT {SERIES}, arrived AS from_month FROM counts),
    seen AS (
        SELECT {SERIES}, from_month, dimension, digit, sum(observed) AS observed
        FROM runs JOIN counts USING ({SERIES}) WHERE arrived <= from_month GROUP BY ALL),
    bins AS (
        SELECT *, sum(observed) OVER (PARTITION BY {SERIES}, from_month, dimension)::BIGINT AS n
        FROM (SELECT * FROM runs, ({BENFORD_DISTRIBUTION}))
        LEFT JOIN seen USING ({SERIES}, from_month, dimension, digit)),
    tests AS (
        SELECT {SERIES}, from_month, dimension, n,
               avg(abs(coalesce(observed, 0) / n - expected_p)) AS mad
        FROM bins GROUP BY ALL),
    changes AS (
        SELECT * FROM ({verdicts_from_tests_sql("SELECT * FROM tests", f"{SERIES}, from_month")})
        QUALIFY final_grade IS DISTINCT FROM
            lag(final_grade, 1, 'none') OVER (PARTITION BY {SERIES} ORDER BY from_month))
    SELECT {SERIES}, from_month,
           lead(from_month) OVER (PARTITION BY {SERIES} ORDER BY from_month) AS until_month,
           n, mad_1, grades, final_grade
    FROM changes
"""
