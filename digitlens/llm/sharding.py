"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the first shard clockwise
from its position with spare capacity, so no shard exceeds its capacity and few keys move when a
shard is added.

The algorithm is sequential, but keys at the same position are interchangeable. The ring is
therefore traversed once per position using row counts, and each row is matched to a route by its
rank within that position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from digitlens.functions.literals import quoted
from digitlens.llm.arrays import GOLDEN_RATIO_64, mix64
from digitlens.operators.ordered import RunningAggregate, SortedRanges

_ROUTE_COLUMNS = ("position", "first_rank", "end_rank", "shard", "first_slot")
# In a large table, only a duplicated key gives a position this multiple of the mean row count.
_HOT_POSITION_THRESHOLD = 8


@dataclass(frozen=True)
class HashRing:
    """A hash ring with ``virtual_nodes`` points per shard, placed independently of other shards.

    Keys hash to one of ``positions`` evenly spaced points, which should far outnumber ``shards``.
    The number of positions bounds the amount of data collected and broadcast.
    """

    shards: int
    virtual_nodes: int = 512
    positions: int = 1 << 16

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes, self.positions) < 1:
            raise ValueError(
                "a ring needs at least one shard, virtual node and position"
            )

    def position_of(self, key: Column) -> Column:
        """Hash a key to its position on the ring."""
        return pmod(xxhash64(key), lit(self.positions))

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the virtual node positions in clockwise order, and the shard of each."""
        node_ids = np.arange(1, self.shards * self.virtual_nodes + 1, dtype=np.uint64)
        node_positions = mix64(node_ids * GOLDEN_RATIO_64) / 2.0**64 * self.positions
        order = np.argsort(node_positions, kind="stable")
        return node_positions[order], order // self.virtual_nodes

    def capacities(self, num_rows: int, slack: float) -> list[int]:
        """Return each shard's row capacity. With no slack, they sum to exactly ``num_rows``."""
        base_capacity, remainder = divmod(
            num_rows + math.ceil(num_rows * slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def routes(
        self, positions: np.ndarray, counts: np.ndarray, capacities: Sequence[int]
    ) -> pa.Table:
        """Build the routing table that maps each position's rank ranges to shards and slots.

        Positions are processed in a fixed pseudorandom order to spread overflow around the ring. A
        position is split only when a shard fills up, which adds at most one route per shard.
        """
        node_positions, node_shards = self.nodes()
        node_shards = node_shards.tolist()
        loads = [0] * self.shards
        routes = []
        order = np.argsort(mix64(positions.astype(np.uint64)))
        starts = np.column_stack(
            [positions, counts, np.searchsorted(node_positions, positions)]
        )
        for position, count, node in starts[order].tolist():
            rank = 0
            while rank < count:
                shard = node_shards[node % len(node_shards)]
                if num_assigned := min(count - rank, capacities[shard] - loads[shard]):
                    routes.append(
                        (position, rank, rank + num_assigned, shard, loads[shard])
                    )
                    loads[shard] += num_assigned
                    rank += num_assigned
                node += 1
        columns = np.array(routes, np.int64).reshape(-1, len(_ROUTE_COLUMNS)).T
        return pa.table(dict(zip(_ROUTE_COLUMNS, columns)))


def _rank_within_position(df: DataFrame, hot_positions: Sequence[int]) -> DataFrame:
    """Add a 0-based rank per position, range-partitioning ``hot_positions`` to avoid skew."""
    df = df.withColumn("content", xxhash64(col("row").cast("string")))
    rank = (
        row_number().over(Window.partitionBy("position").orderBy("key", "content")) - 1
    )
    if not hot_positions:
        return df.withColumn("rank", rank)
    is_hot = col("position").isin(*hot_positions)
    # Identical rows are interchangeable, so the source partition id is a safe tiebreaker.
    hot_df = df.filter(is_hot).withColumn("origin", spark_partition_id())
    ranges = SortedRanges.cut(hot_df, ["position"], ["key", "content", "origin"])
    ranked_hot_df = ranges.with_running(
        {"rank": RunningAggregate("sum", "1")}
    ).rows.drop("origin")
    return df.filter(~is_hot).withColumn("rank", rank).unionByName(ranked_hot_df)


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: str = "doc_id",
    slack: float = 0.0,
    task_rows: int = 10_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, 0-based ``slot`` within that shard.

    No shard exceeds the mean shard size by more than the fraction ``slack``, rounded up. With no
    slack, shard sizes differ by at most one; with slack, fewer rows move when the ring or the table
    changes. The result does not depend on the ordering or partitioning of ``df``.

    Rows with duplicate or null keys each get a slot and overflow like any other row. A hot key,
    with more than ``task_rows`` rows and far more than the mean, is split across tasks without
    affecting the result. All columns are preserved except an existing ``shard`` or ``slot``. Empty
    input gives an empty result. The keys are read more than once, so ``df`` must not change between
    reads.
    """
    if slack < 0:
        raise ValueError("the slack cannot be negative")
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    hashed_df = df.select(
        ring.position_of(col(key)).alias("position"),
        col(key).alias("key"),
        struct(*map(quoted, data_cols)).alias("row"),
    )
    position_counts = hashed_df.groupBy("position").count().toArrow()
    positions, counts = (column.to_numpy() for column in position_counts.columns)
    routes = ring.routes(positions, counts, ring.capacities(int(counts.sum()), slack))

    hot_positions = positions[
        counts > max(task_rows, _HOT_POSITION_THRESHOLD * counts.sum() / ring.positions)
    ]
    return (
        _rank_within_position(hashed_df, hot_positions.tolist())
        .join(broadcast(df.sparkSession.createDataFrame(routes)), "position")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*", "int(shard) AS shard", "first_slot + rank - first_rank AS slot"
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each shard's files in slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
