"""DuckDB reference queries for ``analysis``, excluding the run timestamp."""

from digitlens.plans.ingest_sql import QUOTES_INGEST
from digitlens.plans.inputs_sql import (
    QUOTE_TESTS,
    QUOTE_VALUES,
    SERIES,
    VALID_QUOTES,
    goodness_of_fit_sql,
    extract_digits_sql,
    unpivot_measures_sql,
    verdicts,
)


def _results_sql(bars_sql: str) -> str:
    test_exprs = (
        f"max(chi_stat) FILTER (dimension = 'd{suffix}') AS chi_{suffix},"
        f" max(p_value) FILTER (dimension = 'd{suffix}') AS p_{suffix}"
        for suffix in (1, 12, 2, 3)
    )
    return f"""
        SELECT symbol, measure AS "column", {", ".join(test_exprs)},
               max(mad) FILTER (dimension = 'd1') AS mad_1
        FROM ({goodness_of_fit_sql(extract_digits_sql(unpivot_measures_sql(bars_sql)), SERIES)}) GROUP BY ALL"""


QUOTE_RESULTS = _results_sql(VALID_QUOTES)

DOWNLOAD_RESULTS = _results_sql(QUOTES_INGEST)

RESULT_HEADLINES = (
    f"""SELECT symbol, "column", chi_1, p_1, mad_1 FROM ({QUOTE_RESULTS})"""
)

RESULTS_PREVIEW = f"""{RESULT_HEADLINES} ORDER BY symbol, "column" LIMIT 3"""

SUMMARY_STATS = f"""
    SELECT {SERIES}, dimension, symbol || ' ' || measure AS label, n, k, df, chi_stat, p_value, mad
    FROM ({QUOTE_TESTS})
"""

QUOTES_TO_VERDICTS = f"""
    SELECT symbol || ' ' || measure AS label, n, mad_1, grades, final_grade
    FROM ({verdicts(QUOTE_VALUES, SERIES)})
"""
