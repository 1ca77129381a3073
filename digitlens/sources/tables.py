"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PRICES = "open double, high double, low double, close double"

SCHEMAS = {
    "quotes": f"quote_id bigint, symbol string, date date, {_PRICES}, volume double,"
    " fetched_at timestamp_ntz",
    "downloads": "download_id bigint, symbol string, fetched_at timestamp_ntz, error string,"
    " body string",
    "price_frames": "frame_id bigint, symbol string,"
    f" bars array<struct<date date, {_PRICES}, volume bigint, adjusted double>>",
    "listings": "symbol string, issuer string, exchange string, sector string, currency string,"
    " watched boolean, successor string",
    "mad_summaries": "label string, dimension string, n bigint, chi_stat double, df int,"
    " mad string, remark string, received_at timestamp_ntz",
    "trades": "trade_id bigint, symbol string, broker_id bigint, exchange string, shares bigint,"
    " amount decimal(24,4), traded_at timestamp_ntz, received_at timestamp_ntz",
    "audits": "audit_id bigint, symbol string, audit_year int, reviewed_on date,"
    " fabricated boolean",
    "digit_laws": "law string, dimension string, digit int, expected_p double",
    "fx_rates": "currency string, fixed_on date, rate double",
    # Warehouse tables declare only the columns that jobs read.
    "events": "ts timestamp_ntz, event_type string, value double",
    "lineitem": "l_suppkey bigint, l_quantity double, l_extendedprice double, l_discount double,"
    " l_tax double",
    "orders": "o_totalprice double",
    "customer": "c_acctbal double",
    "supplier": "s_acctbal double",
    "part": "p_retailprice double",
    "documents": "n_chars bigint",
}

# For incrementally ingested tables, the timestamp column used to split a single file into batches.
ARRIVAL_COLUMNS = {
    "quotes": "fetched_at",
    "downloads": "fetched_at",
    "mad_summaries": "received_at",
    "trades": "received_at",
    "events": "ts",
}


class SchemaMismatchError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path to the table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its columns and types against the declared schema.

    Applying the declared schema alone would silently read missing columns as null.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    actual = dict(df.dtypes)
    expected = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {dtype} but is {actual.get(column, 'missing')}"
        for column, dtype in expected.items()
        if actual.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*expected)
