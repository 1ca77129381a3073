"""DuckDB SQL equivalents of the ``validation`` jobs."""

from digitlens.plans.grading_sql import GRADED_ROWS
from digitlens.plans.inputs_sql import BENFORD_DISTRIBUTION

QUOTE_VALIDATION = """
    SELECT quote_id, symbol, date, copies, concat_ws(',',
        CASE WHEN (close > 0 AND isfinite(close)) IS NOT TRUE THEN 'bad_close' END,
        CASE WHEN (volume > 0 AND isfinite(volume)) IS NOT TRUE THEN 'bad_volume' END,
        CASE WHEN close > 0 AND isfinite(close) AND isfinite(low) AND isfinite(high)
                  AND close NOT BETWEEN low AND high THEN 'out_of_range' END,
        CASE WHEN copies > 1 THEN 'repeated' END) AS reasons
    FROM (SELECT *, count(*) AS copies FROM quotes GROUP BY ALL)
    WHERE reasons <> ''
"""

SUMMARY_VALIDATION = f"""
    SELECT *, missing = 0 AND conflicting = 0 AS complete FROM (
        SELECT label, sum(sent)::BIGINT AS row_count,
               sum(IF(id IS NULL, sent, 0))::BIGINT AS unknown_rows,
               sum(IF(id IS NULL, 0, sent - readable))::BIGINT AS unreadable_rows,
               (7 - count(id) FILTER (grades > 0))::INT AS missing,
               (count(id) FILTER (sent > 1))::INT AS repeated,
               (count(id) FILTER (grades > 1))::INT AS conflicting
        FROM (
            SELECT label, id, count(*) AS sent, count(mad) AS readable,
                   count(DISTINCT mad_grade) AS grades
            FROM ({GRADED_ROWS}) GROUP BY ALL)
        GROUP BY label)
"""

IMPOSSIBLE_SUMMARIES = f"""
    SELECT label, dimension, n, chi_stat, df, mad, concat_ws(',',
        CASE WHEN n < 1 THEN 'bad_n' END,
        CASE WHEN df + 1 <> k THEN 'wrong_df' END,
        CASE WHEN mad NOT BETWEEN 0 AND 1.05 * most THEN 'bad_mad' END,
        CASE WHEN chi_stat < 0 OR NOT isfinite(chi_stat) THEN 'bad_chi' END,
        CASE WHEN chi_stat >= 0 AND mad BETWEEN 0 AND 1 AND 1.05 * chi_stat < n * (k * mad) ** 2
             THEN 'chi_too_small' END) AS faults
    FROM ({GRADED_ROWS})
    JOIN (
        SELECT dimension AS id, count(*) AS k, max(2 * (1 - expected_p)) / k AS most
        FROM ({BENFORD_DISTRIBUTION}) GROUP BY dimension) USING (id)
    WHERE faults <> ''
"""
