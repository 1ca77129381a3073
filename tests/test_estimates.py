"""Test sampling, Monte Carlo and sketch-based estimates against exact values."""

import numpy as np
import pytest

from digitlens.plans import estimates, estimates_sql
from digitlens.plans.diagnostics_sql import SIGNIFICANDS
from digitlens.plans.inputs_sql import QUOTE_VALUES, SERIES
from tests.support import (
    FIRST_DIGIT_PROBABILITIES,
    chi_square,
    first_digit_counts,
    mad,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def counts(any_dir):
    return first_digit_counts(any_dir, QUOTE_VALUES, SERIES)


def collect_by_series(df):
    rows = df.collect()
    rows_by_series = {(row.symbol, row.measure): row for row in rows}
    assert len(rows_by_series) == len(rows)
    return rows_by_series


def test_sampled_conformity(spark, any_dir, counts, tmp_path):
    actual = collect_by_series(
        estimates.sampled_conformity(spark, any_dir, str(tmp_path))
    )
    assert actual.keys() == counts.keys()
    for series, row in actual.items():
        n = counts[series].sum()
        assert (row.n, row.sample_n) == (n, min(n, 1000))
        assert row.sample_mad == pytest.approx(
            mad(counts[series]), abs=0.02 if n > 1000 else 1e-12
        )
    stored_df = spark.read.parquet(f"{tmp_path}/sampled_values")
    assert stored_df.count() == sum(row.sample_n for row in actual.values())


def test_bootstrap_interval_covers_central_90_percent(spark, any_dir, counts):
    actual = collect_by_series(estimates.bootstrap_mad_interval(spark, any_dir))
    assert actual.keys() == {
        series for series, hist in counts.items() if hist.sum() >= 30
    }
    rng = np.random.default_rng(99)
    for series, row in actual.items():
        resampled_mads = mad(rng.multinomial(row.n, counts[series] / row.n, 20_000))
        bounds = np.quantile(resampled_mads, [0.02, 0.08, 0.92, 0.98]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert row.mad == pytest.approx(mad(counts[series]))
        assert (
            bounds[0] <= row.mad_low <= bounds[1]
            and bounds[2] <= row.mad_high <= bounds[3]
        )


def test_small_sample_pvalue_matches_independent_simulation(spark, any_dir, counts):
    actual = collect_by_series(estimates.small_sample_pvalue(spark, any_dir))
    assert actual.keys() == {
        series for series, hist in counts.items() if hist.sum() <= 109
    }
    rng = np.random.default_rng(99)
    for series, row in actual.items():
        simulated = chi_square(
            rng.multinomial(row.n, FIRST_DIGIT_PROBABILITIES, 50_000)
        )
        assert row.chi_stat == pytest.approx(chi_square(counts[series]))
        assert row.p_estimate == pytest.approx(
            np.mean(simulated >= row.chi_stat - 1e-9), abs=0.02
        )


@pytest.mark.parametrize(
    "job", [estimates.bootstrap_mad_interval, estimates.small_sample_pvalue]
)
def test_sampling_depends_on_seed_but_not_partitioning(
    spark, settings, sample_dir, job
):
    baseline = collect_sorted_tuples(job(spark, sample_dir))
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert collect_sorted_tuples(job(spark, sample_dir)) == baseline
    assert collect_sorted_tuples(job(spark, sample_dir, seed=1)) != baseline


def test_deciles_are_observed_significands_within_rank_tolerance(spark, any_dir):
    exact = (
        run_sql(any_dir, SIGNIFICANDS).to_pandas().groupby(["symbol", "measure"])["s"]
    )
    rows = estimates.approx_significand_deciles(spark, any_dir).collect()
    assert len(rows) == 9 * exact.ngroups
    for row in rows:
        values = np.sort(exact.get_group((row.symbol, row.measure)))
        ranks = 1 + np.flatnonzero(values == row.estimate)
        assert (row.n, row.expected) == (
            len(values),
            pytest.approx(10 ** (row.decile / 10)),
        )
        assert np.abs(ranks - row.n * row.decile / 10).min() <= 0.005 * row.n + 1


def test_distinct_digit_strings_are_within_five_percent(spark, any_dir):
    exact = run_sql(any_dir, estimates_sql.DISTINCT_DIGIT_STRINGS).to_pylist()
    rows = estimates.approx_distinct_digit_strings(spark, any_dir).collect()
    assert {row[:3]: row.distinct_estimate for row in rows} == pytest.approx(
        {
            (row["measure"], row["quote_year"], row["n"]): row["distinct_strings"]
            for row in exact
        },
        rel=0.05,
    )


def test_duplicate_rows_do_not_change_distinct_estimate(spark, tmp_path):
    quotes_df = spark.range(1, 200_001).selectExpr(
        "make_date(2020 + id % 2, 1, 1) AS date", "double(id) AS close"
    )
    results = []
    for name, df in {
        "once": quotes_df,
        "twice": quotes_df.union(quotes_df).repartition(5),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}/quotes.parquet")
        estimates_df = estimates.approx_distinct_digit_strings(
            spark, f"{tmp_path}/{name}"
        )
        results.append(
            collect_sorted_tuples(
                estimates_df.select("quote_year", "distinct_estimate")
            )
        )
    assert results[0] == results[1]
    assert dict(results[0]) == pytest.approx(
        {2020: 100_000, 2021: 100_000, None: 200_000}, rel=0.05
    )


def test_frequent_digit_strings_are_all_found(spark, any_dir):
    actual = {
        row[:3]: row[3]
        for row in estimates.frequent_digit_strings(spark, any_dir).collect()
    }
    assert actual
    for row in run_sql(any_dir, estimates_sql.DIGIT_STRING_COUNTS).to_pylist():
        measure, digits, n, occurrences = row.values()
        if (estimate := actual.pop((measure, digits, n), None)) is None:
            assert occurrences < 0.002 * n
        else:
            assert occurrences >= 0.001 * n >= abs(estimate - occurrences)
    assert not actual


@pytest.mark.parametrize("tolerance", [1.0, 1.2])
def test_similar_profiles_are_nearest_neighbours_within_tolerance(
    spark, any_dir, tolerance
):
    pairs = run_sql(any_dir, estimates_sql.PROFILE_DISTANCES).to_pandas()
    distances = pairs.set_index(["symbol", "neighbour"])["distance"]
    rows = estimates.similar_digit_profiles(
        spark, any_dir, tolerance=tolerance
    ).collect()
    assert sorted(row.symbol for row in rows) == sorted(set(pairs["symbol"]))
    for symbol, neighbour, distance in rows:
        assert distance == pytest.approx(distances[symbol, neighbour], abs=1e-12)
        assert distance <= tolerance * distances[symbol].min() + 1e-9
