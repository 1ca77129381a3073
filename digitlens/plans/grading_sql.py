"""DuckDB SQL equivalents of the ``grading`` jobs."""

from digitlens.plans.inputs_sql import (
    DIMENSION_ORDER,
    GRADE,
    VERDICT,
    failures,
    chi_square_p_value_sql,
)

# Each dimension's id, English name and Chinese name.
DIMENSION_NAMES = """
    SELECT * FROM (VALUES
        ('d1', 'First Digit (Decimal)', '第一位(十进制)'),
        ('oct1', 'First Digit (Octal)', '第一位(八进制)'),
        ('hex1', 'First Digit (Hexadecimal)', '第一位(十六进制)'),
        ('d12', 'First Two Digits (Decimal)', '前两位(十进制)'),
        ('d2', 'Second Digit (Decimal)', '第二位(十进制)'),
        ('d3', 'Third Digit (Decimal)', '第三位(十进制)'),
        ('d123', 'First Three Digits (Decimal)', '前三位(十进制)')) t(id, english, chinese)
"""

PARSED_MAD = r"""
    CASE WHEN regexp_full_match(mad, ' *(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *')
         THEN mad::DOUBLE END
"""

GRADED_ROWS = f"""
    SELECT * REPLACE (coalesce(english, dimension) AS dimension), {GRADE} AS mad_grade
    FROM (SELECT * REPLACE ({PARSED_MAD} AS mad) FROM mad_summaries)
    LEFT JOIN ({DIMENSION_NAMES}) ON replace(dimension, 'ᑴ', '制') IN (english, chinese)
    WHERE label <> ''
"""


def pivot_grades_sql(graded_rows_sql: str) -> str:
    """Build SQL that pivots each label's grades by dimension, with null for conflicting grades."""
    pivot_columns = (
        f"""CASE WHEN count(DISTINCT mad_grade) FILTER (id = '{dimension_id}') = 1
                 THEN max(mad_grade) FILTER (id = '{dimension_id}') END AS {dimension_id}"""
        for dimension_id in DIMENSION_ORDER
    )
    return f"SELECT label, {', '.join(pivot_columns)} FROM ({graded_rows_sql}) GROUP BY label"


MAD_GRADE = f"SELECT label, dimension, mad, mad_grade FROM ({GRADED_ROWS})"

GRADE_PIVOT = f"""
    SELECT *, {failures(DIMENSION_ORDER)} AS total_n, {failures(DIMENSION_ORDER[1:3])} AS sec_n,
           {failures(DIMENSION_ORDER[3:])} AS normal_n
    FROM ({pivot_grades_sql(GRADED_ROWS)})
"""

SUMMARY_GRADING = (
    f"SELECT label, {VERDICT} AS final_grade FROM ({pivot_grades_sql(GRADED_ROWS)})"
)

CHI_SQUARE_PVALUE = f"""
    SELECT label, dimension, chi_stat, df, {chi_square_p_value_sql("chi_stat", "df")} AS p_value
    FROM mad_summaries
"""
