import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from digitlens.llm.arrays import mix64
from digitlens.llm.queries import document_shards
from digitlens.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpora import documents, edge_case_texts, with_colliding_columns
from tests.support import frame, collect_sorted_tuples


def assert_balanced_and_gapless(sharded, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_tuples(sharded.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_matches_sequential_insertion(spark, slack):
    ring = HashRing(7, virtual_nodes=3, positions=64)
    keys = spark.range(1003).toDF("doc_id")
    node_positions, node_shards = ring.nodes()
    capacities = ring.capacities(1003, slack)
    loads = Counter()
    expected = []
    key_positions = collect_sorted_tuples(
        keys.select("doc_id", ring.position_of(col("doc_id")))
    )
    for doc_id, position in sorted(
        key_positions, key=lambda row: mix64(np.uint64([row[1]]))[0]
    ):
        probe_order = np.roll(
            node_shards, -bisect.bisect_left(node_positions, position)
        ).tolist()
        shard = next(
            candidate
            for candidate in probe_order
            if loads[candidate] < capacities[candidate]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assert collect_sorted_tuples(
        assign_shards(keys.repartition(5), ring, slack=slack)
    ) == sorted(expected)
    assert max(loads.values()) <= np.ceil((1 + slack) * 1003 / 7)


def test_adding_shard_reassigns_few_keys(spark):
    keys = spark.range(50_000).toDF("doc_id")
    before, after = (
        assign_shards(keys, HashRing(num_shards)).drop("slot")
        for num_shards in (24, 25)
    )
    assert before.exceptAll(after).count() < 2 * 50_000 / 25


def test_balances_duplicate_and_null_keys_and_preserves_columns(spark):
    df = with_colliding_columns(
        frame(spark, "doc_id long", zip([7] * 60 + [None] * 30 + [1, 2]))
    )
    sharded = assign_shards(
        df.selectExpr("*", "map(1, 2) AS extras", "-1 AS Shard"), HashRing(5)
    )
    assert sharded.columns == [*df.columns, "extras", "shard", "slot"]
    assert sharded.count() == 92
    assert_balanced_and_gapless(sharded, 5)
    assert assign_shards(df.limit(0), HashRing(5)).isEmpty()


def test_splits_hot_keys_across_tasks_without_changing_assignment(spark, as_if_large):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS doc_id"
    df = spark.range(0, 6000, 1, 16).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS origin"
    )
    sharded = assign_shards(df, HashRing(5), task_rows=100)
    assert collect_sorted_tuples(sharded) == collect_sorted_tuples(
        assign_shards(df, HashRing(5))
    )
    assert_balanced_and_gapless(sharded, 5)
    rows_per_task = (
        sharded.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(count for _, count in collect_sorted_tuples(rows_per_task)) < 1000


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, edge_case_texts()).select("doc_id", "text")
    write_shards(assign_shards(docs, HashRing(3)), f"{tmp_path}/shards")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards").select(*docs.columns)
    ) == collect_sorted_tuples(docs)
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = pq.read_table(sorted(shard_dir.glob("part-*")))["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_document_shards_returns_metadata_for_every_document(spark, odd_corpus_dir):
    sharded = document_shards(spark, odd_corpus_dir)
    assert_balanced_and_gapless(sharded, 24)
    rows = pq.read_table(f"{odd_corpus_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(sharded.drop("shard", "slot")) == expected
