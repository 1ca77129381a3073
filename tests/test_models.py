"""Test fitted models against brute-force implementations and held-out audit labels."""

import datetime as dt
import logging

import numpy as np
import pytest

from digitlens.models import fabrication, fabrication_sql, laws, profiles, trimming
from digitlens.plans.inputs_sql import QUOTE_VALUES, SERIES, TRADE_AMOUNTS, VOLUMES
from digitlens.sources.tables import read_table
from tests.support import (
    FIRST_DIGIT_PROBABILITIES,
    assert_same_rows,
    first_digit_counts,
    mad,
    run_sql,
    collect_sorted_tuples,
    write_table,
)

BROKER_TRADES_SQL = f"SELECT * FROM ({TRADE_AMOUNTS}) WHERE broker_id IS NOT NULL"


def test_generalized_fit_is_at_least_as_good_as_grid_search(spark, any_dir):
    def compute_log_probs(alphas):
        edges = np.arange(1, 11) ** (1 - np.asarray(alphas)[:, None])
        return np.log(np.diff(edges) / (edges[:, -1:] - 1))

    counts = first_digit_counts(any_dir, QUOTE_VALUES, SERIES, at_least=30)
    grid = np.linspace(-10, 10, 20_000)
    rows = laws.generalized_law_fit(spark, any_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(counts)
    for row in rows:
        grid_log_likelihoods = compute_log_probs(grid) @ counts[row[:2]]
        assert row.alpha == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=1e-3)
        assert row.log_likelihood == pytest.approx(
            compute_log_probs([row.alpha])[0] @ counts[row[:2]]
        )
        assert row.log_likelihood >= grid_log_likelihoods.max() - 1e-8


def test_mixture_fit_matches_grid_search(spark, any_dir):
    counts = first_digit_counts(any_dir, BROKER_TRADES_SQL, "broker_id", at_least=30)
    grid = np.linspace(0, 1, 10_001)[:, None]
    rows = laws.contamination_mixture(spark, any_dir).collect()
    assert sorted(row[:1] for row in rows) == sorted(counts)
    for row in rows:
        grid_log_likelihoods = (
            np.log((1 - grid) * FIRST_DIGIT_PROBABILITIES + grid / 9) @ counts[row[:1]]
        )
        assert row.weight == pytest.approx(
            grid[grid_log_likelihoods.argmax(), 0], abs=1e-4
        )
        assert row.log_likelihood == pytest.approx(grid_log_likelihoods.max(), rel=1e-8)


def test_learned_laws_match_user_defined_law_schema(spark, tiny_dir, tmp_path):
    laws.learned_sector_law(spark, tiny_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/sector_laws")
    assert stored_df.dtypes == read_table(spark, tiny_dir, "digit_laws").dtypes
    totals = stored_df.toPandas().groupby("law")["expected_p"].agg(["sum", "count"])
    assert len(totals) and np.allclose(totals, [1, 90])


def test_trimming_matches_reference_greedy_search(spark, any_dir):
    counts = first_digit_counts(
        any_dir, f"{BROKER_TRADES_SQL} AND exchange NOT NULL", "exchange, broker_id"
    )
    expected = []
    for exchange in sorted({exchange for exchange, _ in counts}):
        broker_counts = {
            broker: hist
            for (venue, broker), hist in counts.items()
            if venue == exchange
        }
        totals, removed_broker = sum(broker_counts.values()), None
        for step in range(11):
            expected.append(
                (
                    exchange,
                    step,
                    removed_broker,
                    totals.sum(),
                    pytest.approx(mad(totals)),
                )
            )
            if mad(totals) < 0.006 or len(broker_counts) == 1:
                break
            best_mad, removed_broker = min(
                (round(mad(totals - broker_counts[b]), 12), b) for b in broker_counts
            )
            if best_mad >= round(mad(totals), 12):
                break
            totals = totals - broker_counts.pop(removed_broker)
    assert collect_sorted_tuples(trimming.trim_to_conform(spark, any_dir)) == expected


def test_clusters_match_reference_k_means(spark, any_dir, tmp_path):
    counts = first_digit_counts(any_dir, QUOTE_VALUES, SERIES, at_least=30)
    proportions = np.array([hist / hist.sum() for hist in counts.values()])
    digit_range_centroids = [
        [(digit // 3 == group) / 3 for digit in range(9)] for group in range(3)
    ]
    centroids = np.array(
        [FIRST_DIGIT_PROBABILITIES, [1 / 9] * 9, *digit_range_centroids]
    )

    def assign_clusters():
        distances = ((proportions[:, None] - centroids) ** 2).sum(axis=2)
        return (distances <= distances.min(axis=1, keepdims=True) + 1e-12).argmax(
            axis=1
        )

    for _ in range(10):
        labels = assign_clusters()
        for cluster in set(labels):
            centroids[cluster] = proportions[labels == cluster].mean(axis=0)
    labels = assign_clusters()

    assert collect_sorted_tuples(
        profiles.profile_clusters(spark, any_dir, str(tmp_path))
    ) == sorted(
        (*series, cluster, (labels == cluster).sum())
        for series, cluster in zip(counts, labels)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/cluster_centres").orderBy("cluster_id")
    assert np.allclose([row.centre for row in stored_df.collect()], centroids)


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, any_dir, tmp_path):
    counts = first_digit_counts(any_dir, VOLUMES, "symbol", at_least=100)
    proportions = np.array([hist[:8] / hist.sum() for hist in counts.values()])
    covariance = np.cov(proportions.T, bias=True) + 1e-6 * np.eye(8)
    scores = [
        delta @ np.linalg.solve(covariance, delta)
        for delta in proportions - proportions.mean(axis=0)
    ]

    assert collect_sorted_tuples(
        profiles.profile_anomaly_scores(spark, any_dir, str(tmp_path))
    ) == sorted(
        (symbol, hist.sum(), pytest.approx(score, rel=1e-9), score > 15.507)
        for ((symbol,), hist), score in zip(counts.items(), scores)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/profile_spread").orderBy("digit")
    assert np.allclose([row.covariance for row in stored_df.collect()], covariance)


def write_audited_market_data(data_dir, label_fn):
    """Write synthetic quotes and audits, with audit labels supplied by ``label_fn``.

    One third of the symbol-years have fabricated volumes.
    """
    rng = np.random.default_rng(4)
    quotes = []
    audits = []
    is_fabricated = {}
    for audit_id in range(240):
        symbol = f"S{audit_id // 4}"
        year = 2020 + audit_id % 4
        is_fabricated[symbol, year] = audit_id % 3 == 0
        lognormal_volumes = 10 ** rng.normal(rng.uniform(4, 5), 0.5, 120)
        for volume in (
            rng.uniform(1e4, 1e5, 120)
            if is_fabricated[symbol, year]
            else lognormal_volumes
        ):
            quote_key = {"symbol": symbol, "date": dt.date(year, 6, 1)}
            quotes.append({**quote_key, "close": 1.0, "volume": volume.round()})
        audit = {"audit_id": audit_id, "symbol": symbol, "audit_year": year}
        audits.append(
            {**audit, "fabricated": label_fn(is_fabricated[symbol, year], year)}
        )
    data_dir.mkdir()
    write_table(data_dir, "quotes", quotes)
    return write_table(data_dir, "audits", audits), is_fabricated


def collect_scores(spark, data_dir):
    rows = fabrication.fabrication_classifier(spark, data_dir, data_dir).collect()
    return {(row.symbol, row.quote_year): row.score for row in rows}


def test_classifier_ranks_held_out_years_without_label_leakage(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "digitlens")
    data_dir, is_fabricated = write_audited_market_data(
        tmp_path / "true", lambda fabricated, year: fabricated
    )
    scores = collect_scores(spark, data_dir)
    held_out = [case for case in scores if case[1] == 2020]
    pos_scores, neg_scores = (
        [scores[c] for c in held_out if is_fabricated[c] is label]
        for label in (True, False)
    )
    auc = np.greater.outer(pos_scores, neg_scores).mean()
    assert auc >= 0.95
    assert f"test fold is {auc:.4f}" in caplog.text

    flipped_dir, _ = write_audited_market_data(
        tmp_path / "flipped", lambda fabricated, year: fabricated != (year == 2020)
    )
    assert collect_scores(spark, flipped_dir) == pytest.approx(scores, abs=1e-9)


def test_classifier_returns_neutral_scores_for_single_class_training_data(
    spark, tmp_path
):
    data_dir, _ = write_audited_market_data(
        tmp_path / "data", lambda fabricated, year: fabricated and year == 2020
    )
    assert set(collect_scores(spark, data_dir).values()) == {0.5}


def test_classifier_cases_and_folds(spark, awkward_dir, tmp_path):
    scored_df = fabrication.fabrication_classifier(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        scored_df.drop("score"), run_sql(awkward_dir, fabrication_sql.CASE_FOLDS)
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == scored_df.count()
