"""DuckDB SQL equivalents of the ``legacy`` jobs."""

from digitlens.plans.grading_sql import GRADED_ROWS, SUMMARY_GRADING, pivot_grades_sql
from digitlens.plans.inputs_sql import (
    DIMENSION_ORDER,
    GRADE,
    QUOTE_DIGITS,
    QUOTE_TESTS,
    SERIES,
    VERDICT,
    goodness_of_fit_sql,
    verdicts_from_tests_sql,
)

LEGACY_STRINGS = rf"""
    SELECT *, IF(length(scientific) < length(plain), scientific, plain) AS printed,
           ltrim(replace(printed, '.', ''), '0') AS text
    FROM (
        SELECT *, regexp_replace(printf('%.14e', value), '\.?0*e', 'e') AS scientific,
               substr(printf('%.14e', value), 18)::INT AS e,
               CASE WHEN e < 0 THEN '0.' || repeat('0', -e - 1) || digits
                    ELSE rtrim(left(digits, e + 1) || '.' || substr(digits, e + 2), '.')
               END AS plain
        FROM ({QUOTE_DIGITS}))
"""

LEGACY_DIGITS = rf"""
    SELECT {SERIES}, [{", ".join(f"s.{name}" for name in DIMENSION_ORDER)}] AS standard,
           left(text, 1)::INT AS d1,
           TRY_CAST(regexp_extract(text, '^\d\d') AS INT) AS d12,
           TRY_CAST(regexp_extract(text, '^\d\d\d') AS INT) AS d123,
           TRY_CAST(regexp_extract(text, '^\d(\d)', 1) AS INT) AS d2,
           TRY_CAST(regexp_extract(text, '^\d\d(\d)', 1) AS INT) AS d3,
           nullif(TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS INT), 0) AS whole,
           left(to_base(whole, 8), 1)::INT AS oct1,
           ('0x' || left(to_base(whole, 16), 1))::INT AS hex1
    FROM ({LEGACY_STRINGS}) s
"""

LEGACY_DIGIT_CHANGES = f"""
    SELECT {SERIES}, dimension, now.n, now.mad, old.n AS legacy_n, old.mad AS legacy_mad, changed
    FROM ({QUOTE_TESTS}) now
    JOIN ({goodness_of_fit_sql(LEGACY_DIGITS, SERIES)}) old USING ({SERIES}, dimension)
    JOIN (
        SELECT {SERIES}, {DIMENSION_ORDER}[i] AS dimension,
               count(*) FILTER (standard[i] IS DISTINCT FROM [{", ".join(DIMENSION_ORDER)}][i])
               AS changed
        FROM ({LEGACY_DIGITS}), range(1, 8) t(i) GROUP BY ALL) USING ({SERIES}, dimension)
"""

LEGACY_GRADE = f"""
    IF(mad < 1e-4 OR mad IN (1e-4, 2e-4, 3e-4, 4e-4, 5e-4, 6e-4, 7e-4, 8e-4, 9e-4, 1e-2),
       'Nonconformity (unnatural)', {GRADE})
"""

LEGACY_QUOTE_VERDICTS = verdicts_from_tests_sql(
    goodness_of_fit_sql(LEGACY_DIGITS, SERIES), SERIES, LEGACY_GRADE
)

LEGACY_GRADED_ROWS = (
    f"SELECT * REPLACE ({LEGACY_GRADE} AS mad_grade) FROM ({GRADED_ROWS})"
)

LEGACY_GRADE_CHANGES = f"""
    SELECT *, final_grade IS DISTINCT FROM legacy_grade AS changed
    FROM ({SUMMARY_GRADING})
    JOIN (SELECT label, {VERDICT} AS legacy_grade FROM ({pivot_grades_sql(LEGACY_GRADED_ROWS)}))
    USING (label)
"""
