"""DuckDB SQL equivalent of the ``full_report`` job."""

from digitlens.plans.ingest_sql import QUOTES_INGEST
from digitlens.plans.inputs_sql import (
    BAND,
    GRADE,
    SERIES,
    goodness_of_fit_sql,
    verdicts_from_tests_sql,
    extract_digits_sql,
    unpivot_measures_sql,
)

DOWNLOADS_TO_REPORT = f"""
    WITH tests AS ({goodness_of_fit_sql(extract_digits_sql(unpivot_measures_sql(QUOTES_INGEST)), SERIES)})
    SELECT {SERIES}, dimension, symbol || ' ' || measure AS label, tests.n, chi_stat, p_value, mad,
           {GRADE} AS mad_grade, band, final_grade
    FROM tests
    JOIN (SELECT {SERIES}, {BAND} AS band FROM tests WHERE dimension = 'd1') USING ({SERIES})
    JOIN ({verdicts_from_tests_sql("SELECT * FROM tests", SERIES)}) USING ({SERIES})
"""
