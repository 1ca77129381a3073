"""Jobs that grade externally submitted test statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from digitlens.dimensions import DIMENSIONS, Role
from digitlens.functions.grades import (
    failure_count,
    dimension_grade_label,
    severity_label,
)
from digitlens.functions.statistics import chi_square_tail
from digitlens.operators.summaries import get_graded_rows, compute_label_verdicts
from digitlens.sources.folders import (
    materialize,
    resolve_output_folder,
    validate_output_path,
)
from digitlens.sources.stores import SINGLE_LINE_CSV_OPTIONS, Store
from digitlens.sources.tables import read_table

log = logging.getLogger(__name__)

SUMMARIES_VIEW = "digit_summaries"
VERDICTS_VIEW = "digit_verdicts"


def grade_summary_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    conflicts_path: str | None = None,
    one_line_rows: bool = False,
) -> DataFrame:
    """Compute one verdict per label in a summary CSV, and write the verdicts as CSV.

    The input header must include ``label``, ``dimension`` and ``mad``; other columns are ignored.
    If duplicate rows have conflicting grades, that grade is unknown and the label is written to
    ``conflicts_path``, by default next to the output. The summaries and verdicts are registered
    as the temporary views ``digit_summaries`` and ``digit_verdicts``.

    Fields may span lines, so each file is read by a single task. If there are no multiline fields,
    set ``one_line_rows`` to split large files across tasks.
    """
    validate_output_path(spark, input_path, output_path)
    source = Store(input_path, "csv", SINGLE_LINE_CSV_OPTIONS if one_line_rows else {})
    summaries = source.read(spark).select("label", "dimension", "mad")
    summaries.createOrReplaceTempView(SUMMARIES_VIEW)
    verdicts = materialize(compute_label_verdicts(get_graded_rows(summaries)))

    conflicts_store = Store(
        conflicts_path or f"{output_path.rstrip('/')}_conflicts", "csv"
    )
    if conflict_count := conflicts_store.replace(
        verdicts.filter("conflicts > 0").drop("final_grade")
    ):
        log.warning(
            "%d labels have rows that disagree in grade; see %s",
            conflict_count,
            conflicts_store.path,
        )

    published_verdicts = Store(output_path, "csv").publish(
        verdicts.select("label", "final_grade")
    )
    published_verdicts.createOrReplaceTempView(VERDICTS_VIEW)
    return published_verdicts


def summary_grading(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the submitted summaries as CSV, grade them and write one verdict per series.

    A label's verdict is null if it depends on a missing or conflicting grade. See
    ``grade_summary_csv`` for the other outputs.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    staging_store = Store(f"{output_folder}/submitted_summaries", "csv")
    staging_store.replace(read_table(spark, data_dir, "mad_summaries"))
    return grade_summary_csv(
        spark, staging_store.path, f"{output_folder}/summary_verdicts"
    )


def mad_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each labelled summary row, translate its dimension name and grade its MAD.

    Duplicate rows are kept. An unparseable MAD has a null grade, and a negative or NaN MAD fails.
    """
    graded = get_graded_rows(read_table(spark, data_dir, "mad_summaries"))
    return graded.select(
        "label", "dimension", "mad", severity_label().alias("mad_grade")
    )


def grade_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each label's seven grades into columns, and count its failed dimensions by role.

    A grade is null if it is missing or its rows conflict. ``total_n``, ``sec_n`` and ``normal_n``
    count failures across all, secondary and normal dimensions respectively, and each is null if
    any grade it covers is null.
    """
    return compute_label_verdicts(
        get_graded_rows(read_table(spark, data_dir, "mad_summaries"))
    ).select(
        "label",
        *(dimension_grade_label(dim).alias(dim.id) for dim in DIMENSIONS),
        failure_count().alias("total_n"),
        failure_count(Role.SECONDARY).alias("sec_n"),
        failure_count(Role.NORMAL).alias("normal_n"),
    )


def chi_square_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an upper-tail p-value to every submitted chi-square statistic.

    The p-value is null if the statistic or its degrees of freedom are invalid, and 0 below 1e-300.
    """
    return read_table(spark, data_dir, "mad_summaries").select(
        "label", "dimension", "chi_stat", "df", chi_square_tail().alias("p_value")
    )


JOBS = (summary_grading, mad_grade, grade_pivot, chi_square_pvalue)
