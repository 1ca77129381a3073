import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from digitlens.llm.arrays import from_list_array
from digitlens.llm.components import connected_components, find_local_roots
from digitlens.llm.incidence import pairwise_overlaps
from digitlens.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_texts,
    generate_text,
    words_of,
)
from tests.support import LARGE_DATA_SETTINGS, frame, collect_sorted_tuples


def reference_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_clusters(texts, width, threshold):
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    ]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(shingles)).tolist()
    roots = reference_component_roots(len(shingles), edges)
    return list(zip(range(len(shingles)), map(len, shingles), roots, degrees))


def degrees_to_flags(rows):
    return [(*rest, degree > 0) for *rest, degree in rows]


def make_near_duplicate_corpus():
    """Build a corpus of exact and near duplicates, sliding windows, boilerplate and edge cases."""
    rng = random.Random(7)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    texts = [base] * 20 + [
        replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 60))}" for _ in range(60)
    ]
    words = generate_text(rng, 600).split()
    texts += [" ".join(words[start : start + 200]) for start in range(0, 400, 8)]
    texts += [" ".join(words[-length:]) for length in range(1, 40)]
    for length in (30, 60, 100, 400) * 6:
        texts += [
            original := generate_text(rng, length),
            replace_random_words(rng, original, rng.randint(1, 4)),
        ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(40)]
    texts += edge_case_texts(3000)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("join", "changes"),
    [
        (JaccardJoin(3, 0.9), {}),
        (JaccardJoin(5, 0.8, strip_rows=16, max_common=40), {}),
        (JaccardJoin(1, 0.6, strip_shingles=5000, max_common=0), LARGE_DATA_SETTINGS),
    ],
    ids=["one_tile", "strips", "shuffled"],
)
def test_components_and_degrees_match_brute_force(spark, settings, join, changes):
    settings(changes)
    texts = make_near_duplicate_corpus()
    docs = documents(spark, texts)
    expected = brute_force_clusters(texts, join.width, join.threshold)
    assert collect_sorted_tuples(join.components(docs)) == expected
    assert collect_sorted_tuples(join.groups(docs)) == degrees_to_flags(expected)


def test_grouping_finds_edges_between_non_adjacent_strips(spark):
    rng = random.Random(10)
    words = [f"w{n}" for n in range(24)]
    texts = [" ".join(rng.sample(words, 12)) for _ in range(300)]
    result = JaccardJoin(1, 0.7, strip_rows=12).groups(documents(spark, texts))
    assert collect_sorted_tuples(result) == degrees_to_flags(
        brute_force_clusters(texts, 1, 0.7)
    )


def test_work_is_linear_for_near_duplicates_of_one_text(spark):
    rng = random.Random(11)
    rows_processed = spark.sparkContext.accumulator(0)

    class CountingJaccardJoin(JaccardJoin):
        def _link_tile(self, tile):
            rows_processed.add(len(tile))
            return super()._link_tile(tile)

    base = generate_text(rng, 100)
    texts = [f"{base} page{n}" for n in range(2000)]
    join = CountingJaccardJoin(strip_rows=32)
    result = join.groups(documents(spark, texts))
    assert collect_sorted_tuples(result.groupBy("component_id", "linked").count()) == [
        (0, True, 2000)
    ]
    assert rows_processed.value == 2 * 2000

    rows_processed.value, outlier = 0, f"{base} {generate_text(rng, 18)}"
    result = join.components(documents(spark, [*texts, outlier]))
    assert collect_sorted_tuples(result.groupBy("component_id", "n_links").count()) == [
        (0, 2000, 2001)
    ]
    assert 2000 < rows_processed.value < 2 * 2000


def test_components_with_multiple_cluster_centers_match_brute_force(spark):
    rng = random.Random(12)
    bases = [
        first := generate_text(rng, 120),
        replace_random_words(rng, first, 2),
        generate_text(rng, 90),
    ]
    texts = [
        replace_random_words(rng, base, rng.choice([0, 1, 1, 1, 2, 3, 4]))
        for base in bases * 100
    ]
    texts += texts[:40]
    result = JaccardJoin(3, 0.8, strip_rows=16).components(documents(spark, texts))
    assert collect_sorted_tuples(result) == brute_force_clusters(texts, 3, 0.8)


def test_handles_threshold_boundary_duplicate_rows_and_null_or_duplicate_ids(spark):
    words = [f"w{n}" for n in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:8])), (3, " ".join(words[3:]))]
    rows += [rows[1], (None, rows[2][1]), (4, None)]
    rows += [(5, "a b c d"), (5, "p q r s"), (6, "a b c d e"), (7, "p q r s t")]
    docs = frame(spark, "doc_id int, text string", rows)
    expected = [
        (1, 10, 1, 2),
        (2, 8, 1, 2),
        (2, 8, 1, 2),
        (3, 7, 3, 0),
        (4, 0, 4, 0),
        (5, 4, 5, 2),
        (5, 4, 5, 2),
        (6, 5, 5, 1),
        (7, 5, 5, 1),
    ]
    assert collect_sorted_tuples(JaccardJoin(1, 0.8).components(docs)) == expected
    assert collect_sorted_tuples(JaccardJoin(1, 0.8).groups(docs)) == degrees_to_flags(
        expected
    )
    assert JaccardJoin().components(docs.limit(0)).isEmpty()
    assert JaccardJoin().groups(docs.limit(0)).isEmpty()


def test_pairwise_overlaps_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(8)
    matrix = rng.random((150, 400)) < rng.choice([0.005, 0.03, 0.5], 400)
    rows = pa.array([np.flatnonzero(row) for row in matrix])
    off_diagonal = ~np.eye(150, dtype=bool)
    assert (pairwise_overlaps(*from_list_array(rows)) == matrix.astype(int) @ matrix.T)[
        off_diagonal
    ].all()


def test_connected_components_of_long_paths_and_star_graph(spark):
    rng = random.Random(9)
    edges = [*pairwise(rng.sample(range(200), 200)), *pairwise(range(200, 400))]
    edges += [(599, leaf) for leaf in range(400, 590)]
    roots = reference_component_roots(600, edges)
    assert find_local_roots(600, *np.array(edges).T).tolist() == roots
    result = connected_components(
        frame(spark, "parent long, node long", map(sorted, edges))
    )
    assert collect_sorted_tuples(result) == [
        (node, root) for node, root in enumerate(roots) if root < node
    ]
