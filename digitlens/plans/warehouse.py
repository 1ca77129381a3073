"""Digit tests on tables other than quotes: events, an order ledger and a full warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from digitlens.dimensions import DECISIVE_DIMENSIONS, DIMENSIONS
from digitlens.functions.grades import UNKNOWN_GRADE
from digitlens.functions.literals import array_literal, literal
from digitlens.operators.conformity import (
    fit_signatures,
    compute_verdicts,
    verdicts,
    with_band,
)
from digitlens.operators.series import (
    read_digits,
    series_values,
    aggregate_first_digit_counts,
)
from digitlens.sources.tables import read_table

LEDGER_MEASURES = ("l_extendedprice", "l_quantity", "l_discount")
WAREHOUSE_MEASURES = {
    "lineitem": ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    "orders": ("o_totalprice",),
    "customer": ("c_acctbal",),
    "supplier": ("s_acctbal",),
    "part": ("p_retailprice",),
    "events": ("value",),
    "documents": ("n_chars",),
}


def event_type_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test first-digit Benford conformity per event type. Null types form their own group."""
    values = series_values(
        read_table(spark, data_dir, "events"), ["event_type"], ["value"]
    )
    digit_counts = aggregate_first_digit_counts(values, ["event_type"])
    return with_band(digit_counts).select("event_type", "n", "chi_stat", "mad", "band")


def supplier_ledger_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each supplier's prices, quantities and discounts on all seven dimensions.

    Each measure is filtered independently. Integer quantities below 100 have no third digit, so
    their last two grades are unknown.
    """
    ledger = read_table(spark, data_dir, "lineitem").filter("l_suppkey IS NOT NULL")
    return verdicts(ledger, ["l_suppkey"], LEDGER_MEASURES)


def column_screening(
    spark: SparkSession,
    data_dir: str,
    measures: Mapping[str, Sequence[str]] = WAREHOUSE_MEASURES,
) -> DataFrame:
    """Compute a verdict for each numeric measure across all warehouse tables in one run.

    A column with no valid values still gets a row, with unknown grades and a null verdict.
    """
    digit_dfs, row_count_dfs = [], []
    for name, columns in measures.items():
        table = read_table(spark, data_dir, name)
        digit_dfs.append(
            read_digits(table, [], columns).withColumn("table_name", lit(name))
        )
        row_count_dfs.append(
            table.selectExpr("count(*) AS row_count").selectExpr(
                f"{literal(name)} AS table_name",
                f"explode({array_literal(columns)}) AS measure",
                "*",
            )
        )
    keys = ["table_name", "measure"]
    fit_stats = fit_signatures(
        reduce(DataFrame.unionByName, digit_dfs), keys, DECISIVE_DIMENSIONS
    )
    return (
        reduce(DataFrame.unionByName, row_count_dfs)
        .join(compute_verdicts(fit_stats, keys), keys, "left")
        .fillna({"n": 0, "grades": UNKNOWN_GRADE * len(DIMENSIONS)})
        .withColumnRenamed("measure", "column_name")
    )


JOBS = (event_type_bands, supplier_ledger_verdicts, column_screening)
