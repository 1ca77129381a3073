import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit

from digitlens.llm.host_rules import (
    apply_host_rules,
    extract_host,
    fit_priors,
    compute_text_metrics,
)
from tests.llm.corpora import (
    documents,
    edge_case_texts,
    generate_text,
    with_colliding_columns,
)
from tests.support import LARGE_DATA_SETTINGS, frame, collect_sorted_tuples


def test_text_metrics_match_expected_counts(spark):
    texts = ["a b c x a b c", "é# <|>\n\né# <|>\n \n \né# <|>\r", "w " * 200_000, None]
    metrics = compute_text_metrics(documents(spark, texts), source="host").drop("host")
    assert collect_sorted_tuples(metrics) == [
        (0, 7, 7, 0, 0, 6, 1),
        (1, 6, 15, 12, 1, 6, 3),
        (2, 200_000, 200_000, 0, 0, 200_000, 1),
        (3, 0, 0, 0, 0, 0, 0),
    ]


def test_extract_host_normalizes_url_variants(spark):
    sources = [
        "https://u@WWW.Example.org.:80/a?b",
        "example.org",
        " Example.org/x",
        "",
        None,
    ]
    hosts = frame(spark, "source string", zip(sources)).select(
        extract_host(col("source"))
    )
    assert [host for (host,) in hosts.collect()] == ["example.org"] * 3 + [None] * 2


@pytest.mark.parametrize(
    "changes", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_host_is_rejected_only_with_sufficient_evidence(spark, settings, changes):
    settings(changes)
    rng = random.Random(2)
    host_counts = {f"fine{n}": (30, n % 3) for n in range(40)}
    host_counts |= {"farm": (10, 30), "unlucky": (1, 2), None: (3, 30)}
    texts = [
        (source, text)
        for source, (good, bad) in host_counts.items()
        for text in [generate_text(rng, 60) for _ in range(good)] + ["too short"] * bad
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    docs = with_colliding_columns(
        frame(spark, "doc_id long, source string, text string", rows)
    )
    result = apply_host_rules(docs)

    kept_counts = dict(result.groupBy("host").agg(count_if("kept")).collect())
    assert kept_counts == {
        host: 0 if host == "farm" else good for host, (good, _) in host_counts.items()
    }
    rejected = (
        result.filter("host_rejected").select("host", "host_worst_rule").distinct()
    )
    assert collect_sorted_tuples(rejected) == [("farm", "short")]


def test_fit_priors_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 200, 4000)
    varied_rate_failures = rng.binomial(doc_counts, rng.beta(2, 8, 4000))
    fixed_rate_failures = rng.binomial(doc_counts, 0.3)
    rows = zip(
        doc_counts.tolist(),
        zip(varied_rate_failures.tolist(), fixed_rate_failures.tolist()),
    )
    hosts = frame(
        spark, "documents long, failures struct<varied long, alike long>", rows
    )
    priors = fit_priors(hosts, ["varied", "alike"])
    assert (priors["varied"].mean, priors["varied"].strength) == pytest.approx(
        (0.2, 10), rel=0.1
    )
    assert priors["alike"].strength > 500


def test_handles_duplicate_rows_single_host_and_empty_input(spark):
    docs = documents(spark, edge_case_texts()).withColumn("source", lit("only"))
    result = apply_host_rules(docs.union(docs))
    assert collect_sorted_tuples(
        result.groupBy("base_failed", "host_rejected", "kept").count()
    ) == [
        (False, True, False, 2),
        (True, True, False, 2 * len(edge_case_texts()) - 2),
    ]
    assert apply_host_rules(docs.limit(0)).isEmpty()


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    compute_text_metrics(
        documents(spark, ["text"]).coalesce(1), source="host"
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("sort_array") == 1
