"""Bootstrap and Monte Carlo sampling of first-digit counts, using NumPy on Arrow batches.

Sampling needs only the nine digit counts of a series, not its values, so the cost of a draw is
independent of series length. The UDFs are closures, so executors need NumPy but not this package.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array, pandas_udf, struct

from digitlens.dimensions import D1
from digitlens.functions.tally import FIRST_DIGIT_COUNTS

# Treat statistics within this tolerance as equal; they differ only by summation order.
_STATISTIC_TOLERANCE = 1e-9


def bootstrap_mad_quantiles(
    quantiles: tuple[float, ...], num_resamples: int, seed: int
) -> Column:
    """Return an array of bootstrap MAD ``quantiles`` for each row's digit counts.

    Sampling n values with replacement is one multinomial draw. Each row seeds its own generator
    from its counts, so the result does not depend on partitioning.
    """
    expected_probs = np.array(D1.probabilities)

    def compute_quantiles(counts: np.ndarray) -> np.ndarray:
        n = counts.sum()
        samples = np.random.default_rng([seed, *counts]).multinomial(
            n, counts / n, num_resamples
        )
        deviations = np.abs(samples / n - expected_probs).mean(axis=1)
        return np.quantile(deviations, quantiles, method="inverted_cdf")

    @pandas_udf("array<double>")
    def bootstrap(digit_counts: pd.Series) -> pd.Series:
        return digit_counts.map(compute_quantiles)

    return bootstrap(array(*FIRST_DIGIT_COUNTS.counts))


def monte_carlo_p_value(max_sample_size: int, num_trials: int, seed: int) -> Column:
    """Return the fraction of simulated size-``n`` Benford samples with chi-square >= ``chi_stat``.

    The null distribution depends only on ``n``, which must not exceed ``max_sample_size``. Each
    task therefore runs the same simulation once, one digit at a time, and reuses it for all rows.
    """
    expected_probs = np.array(D1.probabilities)
    tolerance = _STATISTIC_TOLERANCE

    def simulate_null_distributions() -> dict[int, np.ndarray]:
        rng = np.random.default_rng(seed)
        counts = np.zeros((num_trials, len(expected_probs)))
        stats_by_size = {}
        for n in range(1, max_sample_size + 1):
            counts[
                np.arange(num_trials),
                rng.choice(len(expected_probs), num_trials, p=expected_probs),
            ] += 1
            stats_by_size[n] = np.sort(
                ((counts - n * expected_probs) ** 2 / (n * expected_probs)).sum(axis=1)
            )
        return stats_by_size

    @pandas_udf("double")
    def compute_p_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        null_distributions = simulate_null_distributions()
        for batch in batches:
            num_below = batch.groupby("n")["chi_stat"].transform(
                lambda chi: np.searchsorted(
                    null_distributions[chi.name], chi - tolerance
                )
            )
            yield 1 - num_below / num_trials

    return compute_p_values(struct("n", "chi_stat"))
