"""Test helpers for building small tables, querying Parquet with DuckDB and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from digitlens.operators.joins import BROADCAST_LIMIT_SETTING
from digitlens.sources.tables import SCHEMAS, table_path

# Disable broadcast joins and partition coalescing so small tables exercise large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

FIRST_DIGIT_PROBABILITIES = np.array(
    [math.log10(1 + 1 / digit) for digit in range(1, 10)]
)


def frame(spark, schema, rows):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_table(data_dir, name, rows):
    """Write dict rows to Parquet as the input table ``name``. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema), table_path(str(data_dir), name)
    )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def _sort_table(table):
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in table.column_names if name not in non_float_cols]
    return table.sort_by([(name, "ascending") for name in non_float_cols + float_cols])


def assert_same_rows(actual, expected):
    """Assert columns, types and rows match, ignoring row order and allowing float tolerance."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            # Use only relative tolerance for probabilities, since they can be arbitrarily small.
            atol = 0 if name.startswith(("p_", "q_")) else 1e-13
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=atol, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_idx, 1).to_pylist()
                == expected.slice(mismatch_idx, 1).to_pylist()
            )


def collect_sorted_tuples(df):
    """Collect a small DataFrame as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def first_digit_counts(data_dir, subquery, keys, at_least=1):
    """Count first digits 1-9 with DuckDB for each group with ``at_least`` or more rows."""
    count_exprs = ", ".join(
        f"count(*) FILTER (first_digit = {digit})" for digit in range(1, 10)
    )
    sql = f"SELECT {keys}, [{count_exprs}] FROM ({subquery}) GROUP BY ALL HAVING count(*) >= {at_least}"
    groups = (tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {group[:-1]: np.array(group[-1]) for group in groups}


def mad(counts):
    """Compute mean absolute deviation from Benford's law for each set of nine digit counts."""
    return np.abs(
        counts / counts.sum(axis=-1, keepdims=True) - FIRST_DIGIT_PROBABILITIES
    ).mean(axis=-1)


def chi_square(counts):
    """Compute Pearson's chi-square against Benford's law for each set of nine digit counts."""
    expected = counts.sum(axis=-1, keepdims=True) * FIRST_DIGIT_PROBABILITIES
    return ((counts - expected) ** 2 / expected).sum(axis=-1)
