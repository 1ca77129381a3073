import numpy as np
import pyarrow as pa
import pytest

from digitlens.llm.search import Postings, quantize, search_shard, top_k
from tests.llm.corpora import with_colliding_columns
from tests.support import frame, collect_sorted_tuples


def generate_vectors(kind, count):
    rng = np.random.default_rng(6)
    dense = rng.integers(-60, 60, (count, 24))
    return {
        "dense": dense,
        "sparse": np.abs(dense) * (rng.random(dense.shape) < 0.1),
        "tied": dense[rng.integers(0, 3, count)],
        "opposed": np.where(np.arange(count) % 50 == 0, 1, -1)[:, None] * np.abs(dense),
    }[kind]


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_hits = sorted(
            (-score, i) for i, score in enumerate(scores) if i != query_id
        )[:k]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_hits, 1)
        )


@pytest.mark.parametrize("kind", ["dense", "sparse", "tied", "opposed"])
@pytest.mark.parametrize("k", [1, 30])
def test_search_shard_matches_brute_force(kind, k):
    vectors = generate_vectors(kind, 900)
    shard = pa.table({"vec_id": range(900), "weights": vectors.tolist()})
    hits = search_shard(shard[:300], shard.take(np.arange(900)[::-1]), k, skip_own=True)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, range(300), k)
    ]
    assert [tuple(hit.values()) for hit in hits.to_pylist()] == expected


def test_skips_postings_of_non_essential_terms():
    postings = Postings(np.array([[10, 0], [9, 2], [0, 2], [1, 1]]))
    postings.rows[1] = None
    _, rows, scores = postings.above(np.array([[1, 1]]), np.array([10]))
    assert (rows.tolist(), scores.tolist()) == ([1], [11])


@pytest.mark.parametrize("kind", ["dense", "tied"])
def test_top_k_across_shards_and_blocks_matches_brute_force(spark, kind):
    vectors = generate_vectors(kind, 1000)
    rows = enumerate(vectors.tolist())
    df = with_colliding_columns(frame(spark, "vec_id long, weights array<long>", rows))
    result = top_k(df.filter("vec_id % 20 = 0"), df, k=4, shard_rows=300, block_rows=20)
    assert collect_sorted_tuples(result) == list(
        brute_force_top_k(vectors, range(0, 1000, 20), 4)
    )


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    rows = [(0, [1.0, -0.001]), (0, [1.0, -0.001]), (1, [0.5]), (1, [0.5]), (2, [])]
    rows += [(3, [0.0, 1.0, 9.0]), (4, [3e38, 0.0]), (5, None), (None, [1.0, 1.0])]
    vectors = quantize(
        with_colliding_columns(frame(spark, "vec_id int, embedding array<float>", rows))
    )
    assert collect_sorted_tuples(top_k(vectors.filter("vec_id = 0"), vectors)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 1, 256 * 128),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]
    empty_vector = vectors.filter("vec_id = 2")
    assert collect_sorted_tuples(top_k(empty_vector, empty_vector, skip_own=False)) == [
        (2, 1, 2, 0)
    ]
    assert (
        top_k(vectors, vectors.limit(0)).isEmpty()
        and top_k(vectors.limit(0), vectors).isEmpty()
    )
