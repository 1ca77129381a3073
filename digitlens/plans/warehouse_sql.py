"""DuckDB SQL equivalents of the ``warehouse`` jobs."""

from digitlens.plans.inputs_sql import (
    BAND,
    EVENT_VALUES,
    first_digit_stats_sql,
    unpivot_measures_sql,
    verdicts,
)

EVENT_TYPE_BANDS = f"""
    SELECT *, {BAND} AS band FROM ({first_digit_stats_sql(EVENT_VALUES, "event_type")})
"""

SUPPLIER_LEDGER_VERDICTS = verdicts(
    unpivot_measures_sql(
        "SELECT * FROM lineitem WHERE l_suppkey IS NOT NULL",
        ("l_extendedprice", "l_quantity", "l_discount"),
    ),
    "l_suppkey, measure",
)

_COLUMNS = (
    ("lineitem", "l_quantity"),
    ("lineitem", "l_extendedprice"),
    ("lineitem", "l_discount"),
    ("lineitem", "l_tax"),
    ("orders", "o_totalprice"),
    ("customer", "c_acctbal"),
    ("supplier", "s_acctbal"),
    ("part", "p_retailprice"),
    ("events", "value"),
    ("documents", "n_chars"),
)


def _union_per_column_sql(expr_template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {expr_template.format(column)}"
        f" FROM {table}"
        for table, column in _COLUMNS
    )


WAREHOUSE_CELLS = _union_per_column_sql("{} AS cell")

COLUMN_SCREENING = f"""
    SELECT * REPLACE (coalesce(n, 0) AS n, coalesce(grades, '-------') AS grades)
    FROM ({_union_per_column_sql("count(*) AS row_count")})
    LEFT JOIN ({verdicts(unpivot_measures_sql(WAREHOUSE_CELLS, ("cell",)), "table_name, column_name")})
    USING (table_name, column_name)
"""
