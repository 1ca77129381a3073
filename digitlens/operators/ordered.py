"""Running aggregates over sorted groups that may be too large for one task.

A window function sends each group to a single task. Here the rows are range-partitioned into
partitions of about equal size, regardless of group boundaries, and the window runs within each
partition. A group's aggregates from its other partitions are then merged in from a small broadcast
table. Only groups that span a partition boundary appear in that table, so it has at most two rows
per partition, whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from digitlens.dimensions import D1
from digitlens.functions.literals import array_literal, quoted
from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.operators.layout import repartition_by_keys
from digitlens.sources.folders import materialize

# SQL templates that merge two partial aggregates. Either may be null.
_COMBINE = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """The ``sum``, ``min`` or ``max`` of an expression over the preceding rows in a group.

    With ``whole_group`` it covers all rows of the group instead. The sum of an empty frame is 0.
    """

    aggregate: str
    of: str
    whole_group: bool = False

    @property
    def frame(self) -> tuple[int, int]:
        """The bounds of the window frame."""
        return Window.unboundedPreceding, (
            Window.unboundedFollowing if self.whole_group else -1
        )


@dataclass(frozen=True)
class SortedRanges:
    """A DataFrame that is range-partitioned by ``keys`` and then ``order``."""

    ranged: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    range_count: int

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        tasks: int | None = None,
    ) -> SortedRanges:
        """Range-partition ``df``. ``order`` must uniquely identify each row within its group.

        Spark picks the boundaries by sampling. A checkpoint fixes them, so that later passes and
        retried tasks see the same partitions. ``tasks`` sets the partition count; without it, the
        count is at most the session's number of shuffle partitions.
        """
        sort_cols = [*keys, *order]
        partitioned = (
            df.repartitionByRange(tasks, *sort_cols)
            if tasks
            else df.repartitionByRange(*sort_cols)
        )
        ranged = materialize(partitioned.withColumn("_range", spark_partition_id()))
        return cls(ranged, keys, order, max(1, ranged.rdd.getNumPartitions()))

    @property
    def rows(self) -> DataFrame:
        """The rows with any aggregates added so far, without the partition ID column."""
        return self.ranged.drop("_range")

    def with_running(self, aggregates: Mapping[str, RunningAggregate]) -> SortedRanges:
        """Add a column for each running aggregate in ``aggregates``."""
        range_window = Window.partitionBy(*self.keys, "_range").orderBy(*self.order)
        local_aggs = self.ranged.repartitionById(
            self.range_count, "_range"
        ).withColumns(
            {
                name: expr(f"{agg.aggregate}({agg.of})").over(
                    range_window.rowsBetween(*agg.frame)
                )
                for name, agg in aggregates.items()
            }
        )
        join_condition = " AND ".join(
            f"own.`{key}` <=> other.`{key}`" for key in ("_range", *self.keys)
        )
        cross_range_aggs = broadcast(self._from_other_ranges(aggregates)).alias("other")
        joined = local_aggs.alias("own").join(
            cross_range_aggs, expr(join_condition), "left"
        )

        def build_merge_expr(name: str, agg: RunningAggregate) -> str:
            template = (
                "coalesce({1}, {0})" if agg.whole_group else _COMBINE[agg.aggregate]
            )
            return f"{template.format(f'own.{name}', f'other.{name}')} AS {name}"

        existing_cols = (f"own.`{column}`" for column in self.ranged.columns)
        merged_cols = (build_merge_expr(name, agg) for name, agg in aggregates.items())
        return replace(self, ranged=joined.selectExpr(*existing_cols, *merged_cols))

    def _from_other_ranges(
        self, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute cross-partition aggregates for each partition of a group that spans several."""
        per_range = self.ranged.groupBy("_range", *self.keys).agg(
            *(
                expr(f"{agg.aggregate}({agg.of}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        group_window = Window.partitionBy(*self.keys)
        cross_range_cols = {
            name: expr(f"{agg.aggregate}({name})").over(
                group_window.orderBy("_range").rowsBetween(*agg.frame)
            )
            for name, agg in aggregates.items()
        }
        cross_range_aggs = per_range.withColumns(
            {**cross_range_cols, "_ranges": count("*").over(group_window)}
        )
        return cross_range_aggs.filter("_ranges > 1")


def with_global_index(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 0-based global row index in ``order``, using cumulative partition sizes as offsets."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits hold the row number within the partition, the upper bits the partition ID.
    indexed = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = f"int({name} div {2**33})"
    local_index = f"{name} % {2**33}"
    sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return indexed.withColumn(
        name, expr(f"get({array_literal(offsets)}, {partition_id}) + {local_index}")
    )


def distinct_with_cumulative_weight(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: str,
    weight: str = "1",
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate rows and add the cumulative and total ``weight`` of their group.

    ``place`` is the weight of the preceding rows and ``total`` that of the whole group. ``stretch``
    is a SQL bucketing expression that increases with ``order`` and has bounded cardinality, such as
    a week. One shuffle co-locates each bucket of a group for deduplication and sorting, and offsets
    come from the other buckets' totals. Unlike ``SortedRanges``, this needs no sampling and no
    checkpoint. ``tasks`` is the ``task_count`` of the input, which the caller can often compute
    more cheaply.
    """
    # Use a struct as the join key: unlike plain columns, it matches even when a field is null.
    bucket_key = struct(*keys, expr(stretch).alias("_stretch"))
    deduplicated = repartition_by_keys(
        df.withColumn("_cell", bucket_key).drop(*keys), ["_cell"], tasks
    ).distinct()
    key_cols = [f"_cell.{quoted(key)}" for key in keys]
    running_window = Window.partitionBy(*key_cols).orderBy("_cell._stretch")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        deduplicated.groupBy("_cell")
        .agg(expr(f"sum({weight}) AS _weight"))
        .select(
            "_cell",
            (F.sum("_weight").over(running_window) - col("_weight")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    bucket_window = (
        f"PARTITION BY _cell ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    return (
        deduplicated.selectExpr(
            "*", f"sum({weight}) OVER ({bucket_window}) - {weight} AS _within"
        )
        .join(offsets, "_cell")
        .selectExpr(
            *key_cols,
            "* EXCEPT (_cell, _offset, _within)",
            "_offset + _within AS place",
        )
    )


def sliding_digit_counts(
    df: DataFrame,
    keys: Sequence[str],
    window_size: int,
    block_size: int = 8192,
    tasks: int | None = None,
) -> DataFrame:
    """Compute ``FIRST_DIGIT_COUNTS`` of ``d1`` over a sliding window of ``window_size`` rows.

    Only rows that end a full window are returned. The ``place`` column must hold each row's
    position in its group. Rows are processed in blocks, each of which also gets a copy of the last
    rows of the previous block. The counts are running sums that add the digit entering the window
    and subtract the digit leaving it, so the cost per row does not depend on ``window_size``.
    """
    block_size = max(block_size, window_size)
    block_ids = f"sequence(place div {block_size}, (place + {window_size - 1}) div {block_size})"
    window = f"PARTITION BY {', '.join([*map(quoted, keys), '_block'])} ORDER BY place"
    count_exprs = (
        f"sum(int(d1 = {digit}) - int(_leaving = {digit}))"
        f" OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
        for digit, name in zip(D1.digits, FIRST_DIGIT_COUNTS.counts)
    )
    exploded = df.selectExpr("*", f"explode({block_ids}) AS _block")
    return (
        repartition_by_keys(exploded, [*keys, "_block"], tasks)
        .selectExpr("*", f"lag(d1, {window_size}, 0) OVER ({window}) AS _leaving")
        .selectExpr("*", *count_exprs)
        .withColumn("n", expr(" + ".join(FIRST_DIGIT_COUNTS.counts)))
        .filter(f"_block = place div {block_size} AND n = {window_size}")
        .select(*df.columns, *FIRST_DIGIT_COUNTS.columns)
    )
