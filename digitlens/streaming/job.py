"""Base class for streaming jobs: starting, resuming, and replaying an input table.

Jobs must count arbitrarily late rows, so they set no watermark, which would make Spark drop late
data. Jobs that deduplicate redeliveries therefore retain every ID, in a stored table or in
streaming state. State is evenly partitioned by ID and stored on disk in RocksDB, unless the
session configures another state store.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from digitlens.session import streaming_defaults
from digitlens.sources.arrivals import Arrivals


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables are stored under one folder.

    After an interruption, Spark replays the last micro-batch with the same ID. Table commits are
    idempotent by batch ID, which gives exactly-once semantics.
    """

    # The input table, the columns to read besides the arrival time, and any required sort order.
    table: str
    columns: tuple[str, ...]
    order: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Commit a micro-batch of the query's output. Return False if it was not consumed."""

    def derive(self, batch_id: int) -> None:
        """Update downstream tables from a committed batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. The default ``trigger`` processes available data and stops."""
        writer = (
            self.plan(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._take_batch)
        )
        with streaming_defaults(stream.sparkSession):
            return writer.start()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(batch_df, batch_id):
            # Force evaluation: Spark commits streaming state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        self.derive(batch_id)

    @classmethod
    def over_table(
        cls, spark: SparkSession, data_dir: str, folder: str, **options: Any
    ) -> DataFrame:
        """Create the job with ``options``, run it over its input table, and return the result.

        Rerunning with the same ``folder`` resumes from the checkpoint and picks up newly arrived
        data. See ``Arrivals`` for details.
        """
        arrivals = Arrivals(spark, data_dir, cls.table, folder, cls.columns, cls.order)
        job = cls(spark, arrivals.folder, **options)
        job.take(arrivals)
        return job.result()

    def take(self, arrivals: Arrivals) -> None:
        """Process all pending batches through the streaming query."""
        if arrivals.in_place:
            self.start(arrivals.stream()).awaitTermination()
            return
        query = self.start(arrivals.stream(), processingTime="0 seconds")
        try:
            for _ in arrivals.batches():
                query.processAllAvailable()
        finally:
            query.stop()
