"""Incremental batch ingestion of a source table, resuming with newly arrived data on each run.

Progress is tracked by a log of ingested files and rows, never by a watermark column. Rows are
therefore included regardless of timestamp, and a rerun produces the same result as a fresh run.

A directory is read in place, and its new files become the new batches. A single-file table is
split into batches in the job's staging directory (``inbox``). When that file changes, new rows are
found by diffing it against the staged rows. If ingested rows were deleted, or can no longer be
identified because a directory was rewritten, the job logs a warning and restarts from scratch in
a ``restart-N`` subdirectory.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, struct
from pyspark.sql.types import StructType

from digitlens.sources.folders import Folder
from digitlens.sources.tables import ARRIVAL_COLUMNS, SCHEMAS, table_path

log = logging.getLogger(__name__)

DEFAULT_BATCHES = 3

# Split a large backlog into more batches, so that an interruption loses little work.
_MAX_FILES_PER_BATCH = 1000
# By default the file stream source ignores files more than a week older than the newest.
_MAX_FILE_AGE = "100000d"


class Delivery(NamedTuple):
    """One run's log entry: new ``files`` as (path, size, mtime), and any staged copy's ID."""

    files: list[tuple[str, int, int]]
    copy: str | None
    batches: int


class Arrivals:
    """A snapshot of the batches in which one job ingests the table ``name``.

    The constructor records data that arrived since the last run, in ``batches`` batches if
    possible. The job stores its tables in ``self.folder``, which is ``job_dir`` unless it had to
    restart from scratch.

    Only the arrival time and ``columns`` (all by default) are read. ``order`` lists the sort keys
    for a job that needs ordered input, starting with the arrival time. Ordered input is always
    staged, and the job restarts if new rows sort before one that was already ingested.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        job_dir: str,
        columns: Sequence[str] = (),
        order: Sequence[str] = (),
        batches: int = DEFAULT_BATCHES,
    ):
        if batches < 1:
            raise ValueError("there must be at least one batch")
        self.spark = spark
        self.order = list(order)
        self.arrival = ARRIVAL_COLUMNS[name]
        table_schema = StructType.fromDDL(SCHEMAS[name])
        selected_cols = {self.arrival, *(columns or table_schema.names)}
        self.schema = StructType(
            [field for field in table_schema if field.name in selected_cols]
        )
        self._table = Folder(spark, table_path(data_dir, name))
        files = self._list_files()
        self.in_place = bool(files) and self._table.is_folder() and not order

        restarts = sum(
            entry.startswith("restart-") for entry in Folder(spark, job_dir).names()
        )
        self._open(f"{job_dir}/restart-{restarts}" if restarts else job_dir)
        if not self._take(files, batches):
            self._open(f"{job_dir}/restart-{restarts + 1}")
            log.warning("cannot go on with %s; starting again in %s", name, self.folder)
            self._take(files, batches)

    def batches(self) -> Iterator[DataFrame]:
        """Yield all recorded batches, with the same contents and order on every run.

        A staged batch becomes visible to ``stream`` atomically when it is first yielded.
        """
        for delivery in self._deliveries:
            for batch_index, paths in enumerate(self._paths(delivery)):
                if delivery.copy:
                    paths = [self._release(delivery, batch_index)]
                yield self._read(paths)

    def deliveries(self) -> list[DataFrame]:
        """Return one DataFrame of ingested rows for each run that found new data."""
        return [self._rows([delivery]) for delivery in self._deliveries]

    def history(self) -> DataFrame:
        """Return all rows ingested so far."""
        return self._rows(self._deliveries)

    def stream(self) -> DataFrame:
        """Return the rows as a streaming DataFrame. Spark tracks which files it has read."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.in_place:
            files_per_batch = len(self._paths(self._deliveries[-1])[0])
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
                self._table.path
            )
        return reader.option("recursiveFileLookup", "true").parquet(self._inbox.path)

    def _open(self, folder: str) -> None:
        self.folder = folder
        self._inbox = Folder(self.spark, f"{folder}/inbox")
        self._record = Folder(self.spark, f"{folder}/_deliveries")
        entries = (
            self._record.read(name) for name in self._record.names() if name.isdigit()
        )
        self._deliveries = [Delivery(**json.loads(entry)) for entry in entries]

    def _list_files(self) -> list[tuple[str, int, int]]:
        """List the table's files, oldest first, without reading their contents."""
        listing = self.spark.read.format("binaryFile").load(self._table.path)
        files = listing.selectExpr(
            "path", "length", "unix_millis(modificationTime)"
        ).collect()
        return sorted(map(tuple, files), key=lambda file: (file[2], file[0]))

    def _take(self, files: list[tuple[str, int, int]], batches: int) -> bool:
        """Record new data in the log. Return False, recording nothing, if the job must restart."""
        ingested = {
            tuple(file) for delivery in self._deliveries for file in delivery.files
        }
        new_files, append_only = [
            file for file in files if file not in ingested
        ], ingested.issubset(files)
        if self._deliveries:
            latest = self._deliveries[-1]
            if self.in_place != (latest.copy is None) or (
                self.in_place and not append_only
            ):
                return False
            if (append_only and not new_files) or list(
                map(tuple, latest.files)
            ) == files:
                return True

        copy_id = None
        if not self.in_place:
            new_files = new_files if append_only else files
            df = self._read_table([path for path, _, _ in new_files])
            if not append_only:
                if not self.history().exceptAll(df).isEmpty():
                    return False
                df = df.exceptAll(self.history())
            if self.order and self._deliveries and self._out_of_order(df):
                return False
            copy_id = self._cut(df, batches)
        delivery = Delivery(new_files, copy_id, batches)
        self._record.write(
            f"{len(self._deliveries):09d}", json.dumps(delivery._asdict())
        )
        self._deliveries.append(delivery)
        return True

    def _out_of_order(self, df: DataFrame) -> bool:
        """Return whether any row sorts before the last ingested row, ignoring redeliveries."""
        history = self.history().select(*self.order)
        sort_key = struct(*self.order)
        string_schema = f"struct<{', '.join(f'{name} string' for name in self.order)}>"
        max_key = history.agg(F.max(sort_key).cast(string_schema)).first()[0]
        if max_key is None:
            return False
        is_late = sort_key < struct(*map(lit, max_key)).cast(history.schema)
        late_rows = df.select(*self.order).filter(is_late)
        return not late_rows.isEmpty() and not late_rows.subtract(history).isEmpty()

    def _cut(self, df: DataFrame, batches: int) -> str:
        """Stage ``df`` once in a hidden directory, partitioned by equal arrival-time intervals."""
        seconds = expr(
            f"timestampdiff(SECOND, TIMESTAMP_NTZ'2000-01-01', {self.arrival})"
        )
        start, end = (
            bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
        )
        batch_index = floor(
            (coalesce(seconds, lit(start)) - start) * batches / (end - start + 1)
        )
        copy_id = uuid.uuid4().hex
        staging_dir = Folder(self.spark, f"{self._inbox.path}/_{copy_id}")
        df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
            staging_dir.path
        )
        for empty_partition in {f"batch={i}" for i in range(batches)}.difference(
            staging_dir.names()
        ):
            df.limit(0).write.parquet(f"{staging_dir.path}/{empty_partition}")
        return copy_id

    def _release(self, delivery: Delivery, batch_index: int) -> str:
        published_name = f"{delivery.copy}-{batch_index}"
        if not self._inbox.has(published_name):
            self._inbox.rename(f"_{delivery.copy}/batch={batch_index}", published_name)
        return f"{self._inbox.path}/{published_name}"

    def _paths(self, delivery: Delivery) -> list[Sequence[str]]:
        """Return the paths for each batch of a delivery."""
        if delivery.copy is None:
            paths = [path for path, _, _ in delivery.files]
            files_per_batch = min(
                max(1, len(paths) // delivery.batches), _MAX_FILES_PER_BATCH
            )
            return list(batched(paths, files_per_batch))
        candidates = (
            (f"{delivery.copy}-{batch_index}", f"_{delivery.copy}/batch={batch_index}")
            for batch_index in range(delivery.batches)
        )
        return [
            [f"{self._inbox.path}/{next(filter(self._inbox.has, names))}"]
            for names in candidates
        ]

    def _rows(self, deliveries: Sequence[Delivery]) -> DataFrame:
        batches = (paths for delivery in deliveries for paths in self._paths(delivery))
        return self._read([path for paths in batches for path in paths])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if self.in_place:
            return self._read_table(paths)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _read_table(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if self._table.is_folder():
            reader = reader.option("basePath", self._table.path)
        # Spark treats paths as glob patterns, so escape special characters.
        escaped_paths = (re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths)
        return reader.parquet(*escaped_paths).select(*self.schema.names)
