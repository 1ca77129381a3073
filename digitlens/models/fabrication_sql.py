"""DuckDB reference queries for the ``fabrication`` results that can be expressed in SQL."""

from digitlens.plans.inputs_sql import (
    VOLUMES,
    goodness_of_fit_sql,
    extract_digits_sql,
    verdicts,
)

LABELLED_CASES = f"""
    SELECT symbol, quote_year, n,
           (SELECT fabricated FROM audits a
            WHERE a.symbol = c.symbol AND audit_year = quote_year AND fabricated IS NOT NULL
            ORDER BY reviewed_on DESC, audit_id DESC LIMIT 1) AS fabricated
    FROM (SELECT symbol, quote_year, count(*) AS n FROM ({VOLUMES}) GROUP BY ALL) c
    WHERE n >= 30
"""

CASE_FOLDS = f"""
    SELECT symbol, quote_year, n,
           CASE WHEN fabricated IS NULL THEN 'unlabelled' WHEN quote_year % 4 = 0 THEN 'test'
                ELSE 'train' END AS fold
    FROM ({LABELLED_CASES})
"""

MAD_CUTOFF_CALIBRATION = f"""
    WITH cases AS (
        SELECT dimension, round(mad, 9) AS cutoff, fabricated
        FROM ({goodness_of_fit_sql(extract_digits_sql(VOLUMES), "symbol, quote_year")})
        JOIN ({LABELLED_CASES}) USING (symbol, quote_year)
        WHERE mad IS NOT NULL AND fabricated IS NOT NULL)
    SELECT * FROM (
        SELECT dimension, cutoff,
               count(*) FILTER (fabricated) OVER everyone AS positives,
               count(*) FILTER (NOT fabricated) OVER everyone AS negatives,
               count(*) FILTER (fabricated) OVER flagged AS true_flags,
               count(*) FILTER (NOT fabricated) OVER flagged AS false_flags
        FROM cases
        WINDOW everyone AS (PARTITION BY dimension),
               flagged AS (PARTITION BY dimension ORDER BY cutoff DESC))
    WHERE positives > 0 AND negatives > 0
    QUALIFY row_number() OVER (PARTITION BY dimension
        ORDER BY true_flags * negatives - false_flags * positives DESC, cutoff DESC) = 1
"""

VERDICT_AUDIT_AGREEMENT = f"""
    SELECT final_grade, count(*) AS cases, count(fabricated) AS audited,
           count(*) FILTER (fabricated) AS found_fabricated,
           found_fabricated / nullif(audited, 0) AS fabricated_share
    FROM ({verdicts(VOLUMES, "symbol, quote_year")})
    JOIN ({LABELLED_CASES}) USING (symbol, quote_year) GROUP BY final_grade
"""
