"""Skew-aware operators must return the same results as their naive equivalents."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.operators.families import resolve_chain_roots
from digitlens.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, as_of_join
from digitlens.operators.neighbours import nearest_neighbours
from digitlens.operators.ordered import (
    RunningAggregate,
    SortedRanges,
    distinct_with_cumulative_weight,
    sliding_digit_counts,
)
from digitlens.operators.sampling import sample_per_group
from tests.support import assert_same_rows, frame, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: mostly the key 'hot', many null keys, and a tail of rare keys."""
    rng = random.Random(1)
    keys = ["hot"] * 1200 + [None] * 500 + [f"k{rng.randrange(60)}" for _ in range(300)]
    rows = [
        (key, row_id, rng.randint(1, 9))
        for row_id, key in enumerate(rng.sample(keys, 2000))
    ]
    return frame(spark, "key string, id int, d1 int", rows)


def test_running_aggregates_match_window_functions(skewed, as_if_large):
    ranges = SortedRanges.cut(skewed, ["key"], [desc("id")])
    aggregates = {
        "total": RunningAggregate("sum", "d1"),
        "lowest": RunningAggregate("min", "id"),
        "highest": RunningAggregate("max", "d1 * id"),
        "size": RunningAggregate("sum", "1", whole_group=True),
    }
    window = """OVER (PARTITION BY key ORDER BY id DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    expected = skewed.selectExpr(
        "*",
        f"coalesce(sum(d1) {window}, 0) AS total",
        f"min(id) {window} AS lowest",
        f"max(d1 * id) {window} AS highest",
        "count(*) OVER (PARTITION BY key) AS size",
    )
    result = ranges.with_running(aggregates).rows
    assert_same_rows(result, expected)
    partition_sizes = (
        result.groupBy(spark_partition_id()).agg(F.count("total")).collect()
    )
    assert max(count for _, count in partition_sizes) < 500


@pytest.mark.parametrize(("width", "block_size"), [(1, 7), (5, 2), (40, 64)])
def test_sliding_digit_counts_match_window_functions(
    skewed, as_if_large, width, block_size
):
    window = f"PARTITION BY key ORDER BY id ROWS {width - 1} PRECEDING"
    expected = skewed.select("*", *FIRST_DIGIT_COUNTS.count(over=window)).filter(
        f"n = {width}"
    )
    ranked = distinct_with_cumulative_weight(
        skewed.union(skewed), ["key"], ["id"], stretch="id div 100"
    )
    result = sliding_digit_counts(ranked, ["key"], width, block_size)
    assert_same_rows(result.drop("place", "total"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize(("limit", "small"), [("10000", True), ("100", False)])
def test_lookup_is_broadcast_only_when_small(
    spark, settings, skewed, how, limit, small
):
    settings({BROADCAST_LIMIT_SETTING: limit})
    lookup_df = frame(
        spark, "key string, name string", [("hot", "a"), ("hot", "b"), ("k1", None)]
    )
    lookup = Lookup(lookup_df, ["key"])
    assert lookup.small is small
    assert_same_rows(lookup.join(skewed, how), skewed.join(lookup_df, "key", how))


def test_salting_spreads_identical_rows_across_partitions(spark, as_if_large):
    duplicates = spark.range(0, 3200, numPartitions=32).selectExpr("id div 3200 AS key")
    joined = Lookup(spark.range(5).toDF("key"), ["key"]).join(duplicates)
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 800


def test_large_lookup_replicates_only_hot_keys(spark, as_if_large):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(60_000).selectExpr("int(id) AS key")
    hot_keys = {
        key
        for (key,) in lookup_df.filter(Lookup(lookup_df, ["key"])._is_hot(df)).collect()
    }
    assert 0 in hot_keys and len(hot_keys) <= 1000
    assert (
        Lookup(lookup_df.union(lookup_df), ["key"]).join(df, once=True).count()
        == 60_000
    )


def test_as_of_join_matches_latest_effective_record(spark):
    def date_at(offset):
        return dt.date(1969, 10, 1) + dt.timedelta(offset)

    starts = {"a": [5, 6, 6, 40, 170], "b": [92], "unused": [0]}
    rates = [(key, date_at(start), start) for key in starts for start in starts[key]]
    queries = [
        (key, offset)
        for key in ("a", "b", "c", None)
        for offset in [*range(200), 90_000]
    ]
    joined = as_of_join(
        frame(
            spark,
            "key string, date date",
            [(key, date_at(offset)) for key, offset in queries],
        ),
        frame(spark, "key string, since date, rate int", rates),
        "key",
        on="date",
        valid_from="since",
    )
    assert collect_sorted_tuples(joined) == [
        (
            key,
            date_at(offset),
            max((s for s in starts.get(key, ()) if s <= offset), default=None),
        )
        for key, offset in queries
    ]


def test_chain_roots_match_naive_traversal(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 1000)
    successors = {node: rng.choice(nodes[:400]) for node in nodes[:380]}
    successors |= dict(zip(nodes[400:700], nodes[401:701]))
    successors |= dict(zip(nodes[701:], [*nodes[702:], nodes[850]]))

    def find_root(node):
        path = []
        while node in successors and node not in path:
            path.append(node)
            node = successors[node]
        return min(path[path.index(node) :]) if node in path else node

    result = resolve_chain_roots(
        frame(spark, "node int, successor int", successors.items())
    )
    assert collect_sorted_tuples(result) == sorted(
        (node, find_root(node)) for node in successors
    )


@pytest.mark.parametrize("tolerance", [1.0, 1.2])
def test_nearest_neighbours_match_brute_force(spark, tolerance):
    rng = np.random.default_rng(3)
    duplicates = np.tile(np.eye(9)[0], (400, 1))
    outlier = np.full(9, 9)
    vectors = np.vstack([rng.dirichlet(np.ones(9), 800), duplicates, outlier])
    rows = [(str(i), vector.tolist()) for i, vector in enumerate(vectors)]
    points = frame(spark, "id string, vector array<double>", rows)
    result = nearest_neighbours(points, cell_size=20, tolerance=tolerance)
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    np.fill_diagonal(distances, np.inf)

    result_rows = result.collect()
    assert sorted(int(row.id) for row in result_rows) == list(range(len(vectors)))
    for point_id, neighbour_id, distance in result_rows:
        assert distance == pytest.approx(
            distances[int(point_id), int(neighbour_id)], abs=1e-12
        )
        assert distance <= tolerance * distances[int(point_id)].min() + 1e-9


@pytest.mark.parametrize(("count", "pairs"), [(0, 0), (1, 0), (2, 2)])
def test_nearest_neighbours_require_at_least_two_points(spark, count, pairs):
    rows = [(str(i), [float(i)]) for i in range(count)]
    points = frame(spark, "id string, vector array<double>", rows)
    assert nearest_neighbours(points).count() == pairs


def test_sample_per_group_is_uniform_with_duplicate_rows(spark):
    values = [0] * 30 + [1] * 10 + list(range(2, 22))
    keys = [*range(999), None]
    df = frame(
        spark, "key int, value int", [(key, value) for key in keys for value in values]
    )
    sample = collect_sorted_tuples(sample_per_group(df, ["key"], size=12, seed=5))

    assert Counter((key, n) for key, _, n in sample) == {(key, 60): 12 for key in keys}
    sample_counts = Counter((key, value) for key, value, _ in sample)
    assert all(
        count <= values.count(value) for (_, value), count in sample_counts.items()
    )
    zero_counts = [sample_counts[key, 0] for key in keys]
    # The mean and variance of a hypergeometric draw of 12 from 60, half of which are zeros.
    assert np.mean(zero_counts) == pytest.approx(6, abs=0.2)
    assert np.var(zero_counts) == pytest.approx(3 * 48 / 59, abs=0.4)

    assert (
        collect_sorted_tuples(
            sample_per_group(df.repartition(5, "value"), ["key"], 12, seed=5)
        )
        == sample
    )
    assert collect_sorted_tuples(sample_per_group(df, ["key"], 12, seed=6)) != sample
