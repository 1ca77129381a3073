"""Streaming job that grades series incrementally as their summary rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from digitlens.dimensions import DIMENSIONS
from digitlens.functions.grades import UNKNOWN_GRADE, grade_letters, verdict
from digitlens.operators.summaries import get_graded_rows, value_for_dimension_sql
from digitlens.sources.batch_table import KeyedTable
from digitlens.sources.folders import resolve_output_folder
from digitlens.streaming.job import StreamJob


class SummaryGrading(StreamJob):
    """Emits a label's verdict once all seven dimensions have arrived, and upserts later revisions.

    The latest row per dimension is used, with ties broken by highest severity. Incomplete labels
    remain in the streaming state. ``complete_at`` is when the seventh dimension first arrived.
    """

    table = "mad_summaries"
    columns = ("label", "dimension", "mad")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.verdicts = KeyedTable(spark, f"{folder}/verdicts", ["label"])

    def plan(self, stream_df: DataFrame) -> DataFrame:
        sort_key = "struct(received_at, severity)"
        latest_severities = [
            f"max({value_for_dimension_sql(dim, sort_key)}).severity"
            for dim in DIMENSIONS
        ]
        first_arrivals = ", ".join(
            f"min({value_for_dimension_sql(dim, 'received_at')})" for dim in DIMENSIONS
        )
        return (
            get_graded_rows(stream_df)
            .filter("slot IS NOT NULL AND mad IS NOT NULL")
            .groupBy("label")
            .agg(
                grade_letters(latest_severities).alias("grades"),
                expr(f"greatest({first_arrivals}) AS complete_at"),
            )
            .filter(f"NOT contains(grades, '{UNKNOWN_GRADE}')")
            .select("label", verdict().alias("final_grade"), "complete_at")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        return self.verdicts.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.verdicts.read()


def stream_summary_grading(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade the submitted summaries as they arrive, updating a verdict on resubmission."""
    folder = f"{resolve_output_folder(spark, output_dir)}/summary_grading"
    return SummaryGrading.over_table(spark, data_dir, folder)


JOBS = (stream_summary_grading,)
