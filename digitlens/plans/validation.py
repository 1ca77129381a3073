"""Data quality checks that quarantine invalid input rows before they can distort results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode_outer, expr, size, when

from digitlens.dimensions import DIMENSIONS
from digitlens.functions.digits import is_finite_positive
from digitlens.functions.literals import array_literal
from digitlens.operators.joins import Lookup
from digitlens.operators.summaries import (
    HAS_LABEL,
    conflicting_slots,
    get_graded_rows,
    value_for_dimension_sql,
    with_grades,
)
from digitlens.sources.folders import materialize, resolve_output_folder
from digitlens.sources.stores import TABLE_COLUMN, Store
from digitlens.sources.tables import read_checked_table, read_table

log = logging.getLogger(__name__)

QUOTE_RULES = ("bad_close", "bad_volume", "out_of_range", "repeated")

# Submitted statistics are rounded, so allow them to miss a bound by this factor.
_ROUNDING_TOLERANCE = 1.05


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes, adding each one's count as ``copies`` and failed rules as ``reasons``.

    A correction has its own ID and is not flagged as a duplicate.
    """
    valid_close, valid_volume = (
        is_finite_positive(name).eqNullSafe(True) for name in ("close", "volume")
    )
    outside_range = expr(
        "abs(low) < double('inf') AND abs(high) < double('inf') AND (close < low OR close > high)"
    )
    violations = (
        ~valid_close,
        ~valid_volume,
        valid_close & outside_range,
        expr("copies > 1"),
    )
    reasons = (
        when(condition, rule) for rule, condition in zip(QUOTE_RULES, violations)
    )
    deduplicated = quotes.groupBy(*quotes.columns).agg(expr("count(*) AS copies"))
    return deduplicated.withColumn("reasons", concat_ws(",", *reasons))


def quote_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the quotes that the analysis would drop or double-count, and accept the rest.

    A duplicated but otherwise valid quote is listed in quarantine, and one copy is accepted.
    Writes both tables in one pass, logs failure counts per rule and returns the quarantined rows.
    """
    target_tables = """CASE reasons WHEN '' THEN array('accepted')
                             WHEN 'repeated' THEN array('accepted', 'quarantined')
                             ELSE array('quarantined') END"""
    validated = validate_quotes(read_checked_table(spark, data_dir, "quotes"))
    store = Store(f"{resolve_output_folder(spark, output_dir)}/checked_quotes")
    quarantine = (
        store.publish_tables(
            validated.withColumn(TABLE_COLUMN, explode_outer(expr(target_tables)))
        )
        .filter(col(TABLE_COLUMN) == "quarantined")
        .select("quote_id", "symbol", "date", "copies", "reasons")
    )

    rule_counts = (
        f"count_if(find_in_set('{rule}', reasons) > 0) AS {rule}"
        for rule in QUOTE_RULES
    )
    log.info(
        "quarantined quotes by reason: %s",
        quarantine.selectExpr(*rule_counts).first().asDict(),
    )
    return quarantine


def validate_labels(graded: DataFrame) -> DataFrame:
    """Count invalid summary rows and missing, duplicate or conflicting dimensions per label."""
    missing = " + ".join(
        f"int(count({value_for_dimension_sql(dim, 'severity')}) = 0)"
        for dim in DIMENSIONS
    )
    repeated = " + ".join(
        f"int(count({value_for_dimension_sql(dim, '1')}) > 1)" for dim in DIMENSIONS
    )
    return (
        graded.filter(HAS_LABEL)
        .groupBy("label")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(*) - count(slot) AS unknown_rows"),
            expr("count(IF(mad IS NULL, slot, NULL)) AS unreadable_rows"),
            expr(f"{missing} AS missing"),
            expr(f"{repeated} AS repeated"),
            conflicting_slots().alias("conflicting_slots"),
        )
        .withColumn("conflicting", size("conflicting_slots"))
        .withColumn("complete", expr("missing = 0 AND conflicting = 0"))
    )


def summary_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate submitted summaries and report which labels can be graded on all seven dimensions.

    Rows with a missing label, an unknown dimension, an invalid MAD or a grade that conflicts with
    another row are written unchanged to a quarantine table, along with the reason.
    """
    summaries = read_table(spark, data_dir, "mad_summaries")
    graded = with_grades(
        summaries.selectExpr("label", "dimension", "mad", "struct(*) AS sent")
    )
    labels = materialize(validate_labels(graded))

    conflicts = labels.filter("conflicting > 0").select("label", "conflicting_slots")
    reason = f"""CASE WHEN ({HAS_LABEL}) IS NOT TRUE THEN 'unlabelled'
                      WHEN slot IS NULL THEN 'unknown'
                      WHEN mad IS NULL THEN 'unreadable'
                      WHEN array_contains(conflicting_slots, slot) THEN 'conflicting' END"""
    invalid_rows = (
        Lookup(conflicts, ["label"])
        .join(graded, "left")
        .selectExpr("sent.*", f"{reason} AS reason")
        .filter("reason IS NOT NULL")
    )
    Store(f"{resolve_output_folder(spark, output_dir)}/quarantined_summaries").replace(
        invalid_rows
    )
    return labels.drop("conflicting_slots")


def impossible_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted rows with impossible statistics, listing the failed rules in ``faults``.

    With k bins, the degrees of freedom are k - 1, and the MAD is highest when all values have the
    least probable digit. By the Cauchy-Schwarz inequality the chi-square statistic is at least
    n * (k * mad) ** 2. Grading uses only the MAD and would not detect these violations.
    """
    k = f"get({array_literal(len(dim.digits) for dim in DIMENSIONS)}, slot)"
    min_probability = (
        f"get({array_literal(min(dim.probabilities) for dim in DIMENSIONS)}, slot)"
    )
    rules = {
        "bad_n": "n < 1",
        "wrong_df": f"df <> {k} - 1",
        "bad_mad": f"mad < 0 OR mad > {_ROUNDING_TOLERANCE} * 2 * (1 - {min_probability}) / {k}",
        "bad_chi": "chi_stat < 0 OR chi_stat >= double('inf')",
        "chi_too_small": "chi_stat >= 0 AND mad BETWEEN 0 AND 1"
        f" AND {_ROUNDING_TOLERANCE} * chi_stat < n * pow({k} * mad, 2)",
    }
    failed_rules = concat_ws(
        ",", *(when(expr(condition), rule) for rule, condition in rules.items())
    )
    return (
        get_graded_rows(read_table(spark, data_dir, "mad_summaries"))
        .filter("slot IS NOT NULL")
        .select(
            "label",
            "dimension",
            "n",
            "chi_stat",
            "df",
            "mad",
            failed_rules.alias("faults"),
        )
        .filter("faults <> ''")
    )


JOBS = (quote_validation, summary_validation, impossible_summaries)
