"""Shuffle partition sizing based on data volume.

A session has a fixed number of shuffle partitions, which adaptive query execution can only reduce,
so per-task memory for hash tables and sorts would grow with the input. To bound it, large inputs
are counted first, without extracting digits, and partitioned accordingly. Inputs that come from
small files or are not file-backed skip the count and use the session's partition count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from digitlens.sources.folders import input_size_exceeds

ROWS_PER_TASK_SETTING = "spark.digitlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# A single task can safely handle up to this multiple of the rows-per-task target.
_SMALL_INPUT_FACTOR = 4
# A low estimate, used only to decide whether the input is worth counting.
_STORED_BYTES_PER_ROW = 8
# Spark uses a set lookup for IN lists longer than this, but generates code per value for the rest.
# That can make a scan's generated code too large for the JVM to compile.
_SHORT_LIST = 10


def _get_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def _may_be_large(df: DataFrame) -> bool:
    threshold_bytes = (
        _SMALL_INPUT_FACTOR * _get_rows_per_task(df) * _STORED_BYTES_PER_ROW
    )
    return not df.isStreaming and input_size_exceeds(df, threshold_bytes)


def required_task_count(df: DataFrame, num_rows: int) -> int | None:
    """Return the task count needed for ``num_rows``, or None if the session default is enough."""
    num_tasks = math.ceil(num_rows / _get_rows_per_task(df))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(num_tasks, parallelism) if num_tasks > _SMALL_INPUT_FACTOR else None


def task_count(df: DataFrame) -> int | None:
    """Return the ``required_task_count`` for all rows of ``df``."""
    return required_task_count(df, df.count()) if _may_be_large(df) else None


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``num_tasks`` partitions, or the session default."""
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


@dataclass(frozen=True)
class PartitionLayout:
    """The number of ``tasks`` for an aggregation, and the key hashes of skewed (``long``) groups.

    If ``tasks`` is None, there are few enough groups for each scan task to aggregate all of them.
    """

    keys: Sequence[str]
    tasks: int | None = None
    long: Sequence[int] = ()

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        counts_per_group: int,
        extra_counts_per_group: Sequence[int] = (),
        values_per_row: int = 1,
    ) -> PartitionLayout:
        """Compute the layout for groups that aggregate to at most about ``counts_per_group`` rows.

        If rows are counted in several ways, ``extra_counts_per_group`` gives the other bounds.
        Each of a row's ``values_per_row`` values has its own set of counts.
        A skewed group exceeds the rows-per-task target and has a set of counts per input partition.
        Only the key hashes of skewed groups are collected to the driver.
        """
        if not keys or not _may_be_large(df):
            return cls(keys)

        def estimated_rows_sql(num_splits: str) -> str:
            bounds = (counts_per_group, *extra_counts_per_group)
            rows_per_group = " + ".join(
                f"least(n, {bound}L * {num_splits})" for bound in bounds
            )
            return f"{values_per_row} * coalesce(sum({rows_per_group}), 0)"

        key_partitions = df.select(
            xxhash64(*keys).alias("key"), spark_partition_id().alias("part")
        )
        # A group's partition ID range bounds its partition count and needs no extra shuffle.
        span = expr("max(part) - min(part) + 1 AS span")
        group_sizes = key_partitions.groupBy("key").agg(expr("count(*) AS n"), span)
        is_skewed = f"n > {_get_rows_per_task(df)}"
        unsalted_rows, salted_rows, skewed_hashes = group_sizes.selectExpr(
            estimated_rows_sql("1"),
            estimated_rows_sql(f"IF({is_skewed}, span, 1)"),
            f"collect_list(key) FILTER (WHERE {is_skewed})",
        ).first()
        num_tasks = (
            required_task_count(df, salted_rows)
            if required_task_count(df, unsalted_rows)
            else None
        )
        return cls(keys, num_tasks, sorted(skewed_hashes))

    def count(
        self, df: DataFrame, aggregate: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate`` and return partial results for the caller to sum.

        With many groups, ``df`` is first repartitioned so each task aggregates only its own groups.
        Skewed groups are then salted by input partition ID and have separate results per salt.
        """
        if not self.tasks:
            return aggregate(df, self.keys)
        if not self.long:
            return aggregate(repartition_by_keys(df, self.keys, self.tasks), self.keys)
        salt = when(self._is_long(), spark_partition_id()).otherwise(0)
        salted_keys = [*self.keys, "_part"]
        return aggregate(
            repartition_by_keys(df.withColumn("_part", salt), salted_keys, self.tasks),
            salted_keys,
        ).drop("_part")

    def together(self, counts: DataFrame) -> DataFrame:
        """Co-locate each group's ``count`` results in one partition, shuffling only if needed."""
        return (
            counts
            if self.tasks and not self.long
            else repartition_by_keys(counts, self.keys, self.tasks)
        )

    def _is_long(self) -> Column:
        key_hash = xxhash64(*self.keys)
        if len(self.long) > _SHORT_LIST:
            return key_hash.isin(*self.long)
        return array_contains(lit(list(self.long)), key_hash)
