"""A Parquet table that incremental and streaming jobs update batch by batch."""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit
from pyspark.sql.types import StructType

from digitlens.operators.layout import repartition_by_keys, required_task_count
from digitlens.operators.ranking import latest
from digitlens.sources.folders import Folder

BATCH_ID = "batch_id"
SECTION = "section"

_SCHEMA_FILE = "_schema"
_MOST_BROADCAST_IDS = 100_000


class _Part(NamedTuple):
    """A committed folder: one batch at level 0, otherwise batches compacted up to ``batch_id``."""

    batch_id: int
    level: int
    name: str

    @classmethod
    def named(cls, name: str) -> _Part:
        batch_id, level, _ = name.split("-")
        return cls(int(batch_id), int(level), name)


class BatchTable:
    """An append-only, single-writer table of numbered batches.

    Each batch is written to a new folder and committed by an empty marker file of the same name.
    An interrupted write leaves the previous version readable, replays are idempotent, and write
    cost scales with batch size rather than table size. Nothing is ever deleted.

    ``section`` is an optional SQL partition expression for a non-null, low-cardinality integer.
    """

    def __init__(self, spark: SparkSession, path: str, section: str | None = None):
        self.spark = spark
        self.path = path
        self.section = section
        self._folder = Folder(spark, path)
        self._markers = Folder(spark, f"{path}/_finished")
        self._known: set[_Part] = set()
        self._is_writer = False

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [part.batch_id for part in self._parts() if part.level == 0]

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Commit ``df`` as a batch. Return False without writing if it is already committed."""
        committed_ids = self.batch_ids()
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {committed_ids[-1]} in {self.path}"
            )
        self._write(df, batch_id, level=0)
        return True

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        parts = [
            part
            for part in self._parts()
            if part.batch_id == batch_id and part.level == 0
        ]
        return self._scan(parts).drop(BATCH_ID)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._scan(self._live_parts()).drop(BATCH_ID)

    def read_section(self, section: int) -> DataFrame:
        """Read the committed rows in one partition."""
        return self._scan(self._live_parts(), [section]).drop(BATCH_ID)

    def superseded_folders(self) -> list[str]:
        """List the folders that reads no longer need. Retention is left to the caller."""
        live_parts = set(self._live_parts())
        latest_id = max(self.batch_ids(), default=0)
        stale = (
            part
            for part in self._parts()
            if part not in live_parts and part.batch_id < latest_id
        )
        return [f"{self.path}/{part.name}" for part in stale]

    def _parts(self) -> list[_Part]:
        # The writer tracks its own commits, so only readers check for new markers.
        if not self._is_writer and self._markers.size() != len(self._known):
            self._known = set(map(_Part.named, self._markers.names()))
        return sorted(self._known)

    def _live_parts(self) -> list[_Part]:
        """Return the parts that have not been compacted into a later, higher-level part."""
        live_parts: list[_Part] = []
        for part in self._parts():
            while live_parts and live_parts[-1].level < part.level:
                live_parts.pop()
            live_parts.append(part)
        return live_parts

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._folder.read(_SCHEMA_FILE)))

    def _scan(
        self, parts: Sequence[_Part], partitions: Collection[int] | None = None
    ) -> DataFrame:
        if not parts:
            raise LookupError(f"{self.path} holds no such finished batch")
        paths = [f"{self.path}/{part.name}" for part in parts]
        if partitions is not None:
            subdirs = {f"{SECTION}={partition}" for partition in partitions}
            listings = ((path, Folder(self.spark, path).names()) for path in paths)
            paths = [
                f"{path}/{name}"
                for path, names in listings
                for name in names
                if name in subdirs
            ]
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, batch_id: int, level: int) -> None:
        name = f"{batch_id:09d}-{level}-{uuid.uuid4().hex}"
        batch_df = df.selectExpr("*", f"bigint({batch_id}) AS {BATCH_ID}")
        if not self._folder.has(_SCHEMA_FILE):
            self._folder.write(_SCHEMA_FILE, batch_df.schema.json())
        writer = batch_df.write
        if self.section:
            writer = batch_df.withColumn(SECTION, expr(self.section)).write.partitionBy(
                SECTION
            )
        writer.parquet(f"{self.path}/{name}")
        self._markers.mark(name)
        self._known.add(_Part.named(name))
        self._is_writer = True


class KeyedTable(BatchTable):
    """A merge-on-read table that upserts each batch by ``keys``, keeping one row per key.

    Once ``merge_every`` folders accumulate at one level, they are compacted into a single folder
    at the next. Reads therefore open few folders, and write amplification is logarithmic. The
    ``section`` partition expression must depend only on the keys, such as a date or hash bucket,
    so that key lookups can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_every: int = 16,
        section: str | None = None,
    ):
        super().__init__(spark, path, section)
        if merge_every < 2:
            raise ValueError("a merge needs at least two folders")
        self.keys = list(keys)
        self.merge_every = merge_every

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        if not super().commit(batch_id, df):
            return False
        for level in itertools.count():
            level_parts = [part for part in self._live_parts() if part.level == level]
            if len(level_parts) < self.merge_every:
                return True
            self._write(self._resolve(self._scan(level_parts)), batch_id, level + 1)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by a semi join on the key columns in ``matching``."""
        return self._resolve(self._stored(matching))

    def _stored(self, matching: DataFrame | None) -> DataFrame:
        if matching is None:
            return self._scan(self._live_parts())
        partitions = None
        if self.section:
            partitions = [
                value
                for (value,) in matching.selectExpr(self.section).distinct().collect()
            ]
        stored_df = self._scan(self._live_parts(), partitions)
        condition = " AND ".join(
            f"stored.`{key}` <=> wanted.`{key}`" for key in matching.columns
        )
        lookup_df = matching.distinct().alias("wanted")
        return stored_df.alias("stored").join(lookup_df, expr(condition), "left_semi")

    def _resolve(self, df: DataFrame) -> DataFrame:
        return latest(df, self.keys, [BATCH_ID]).drop(BATCH_ID)


class DeduplicatedTable(KeyedTable):
    """A table that keeps the first row for each value of an integer ``id_column``.

    A batch's ``changes`` exclude duplicates, however late they arrive. Deduplication reads only
    the stored IDs, and only those within the incoming batch's ID range.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, merge_every: int = 16
    ):
        super().__init__(spark, path, [id_column], merge_every)
        self.id_column = id_column

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        return batch_id not in self.batch_ids() and super().commit(
            batch_id, self._unseen(df)
        )

    def _unseen(self, df: DataFrame) -> DataFrame:
        row_id = col(self.id_column)
        row_count, min_id, max_id = df.agg(
            count("*"), F.min(row_id), F.max(row_id)
        ).first()
        # Null is a valid ID. A null-safe join would not reuse the deduplication shuffle.
        key_exprs = {"_id": coalesce(row_id, lit(0)), "_no_id": row_id.isNull()}
        keyed_df = df.withColumns(key_exprs)
        keys = list(key_exprs)
        deduped_df = repartition_by_keys(
            keyed_df, keys, required_task_count(df, row_count)
        ).dropDuplicates(keys)
        if self.batch_ids():
            in_range_df = self.read().filter(
                row_id.between(min_id, max_id) | row_id.isNull()
            )
            seen_ids = in_range_df.withColumns(key_exprs).select(*keys)
            if row_count <= _MOST_BROADCAST_IDS:
                seen_ids = seen_ids.join(
                    broadcast(keyed_df.select(*keys)), keys, "left_semi"
                )
            deduped_df = deduped_df.join(seen_ids.hint("merge"), keys, "left_anti")
        return deduped_df.select(*df.columns)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df.drop(BATCH_ID)


class CountsTable(KeyedTable):
    """A table of running counts to which each batch adds positive or negative deltas.

    Keys whose counts all sum to zero are omitted.
    """

    def increments(self, matching: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but return unaggregated deltas for callers that sum them anyway."""
        return self._stored(matching).drop(BATCH_ID)

    def _resolve(self, df: DataFrame) -> DataFrame:
        count_cols = [
            column for column in df.columns if column not in (*self.keys, BATCH_ID)
        ]
        totals = df.groupBy(*self.keys).agg(
            *(expr(f"sum({c}) AS {c}") for c in count_cols)
        )
        return totals.filter(" OR ".join(f"{column} <> 0" for column in count_cols))
