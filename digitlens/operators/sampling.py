"""Fixed-size random sampling per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, count, explode_outer, expr, struct

from digitlens.functions.literals import quoted
from digitlens.operators.joins import Lookup
from digitlens.operators.ranking import top_n_per_group
from digitlens.sources.folders import materialize


def _with_sampling_key(df: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Add an exponentially distributed key ``_time`` that depends only on row content and seed.

    Duplicate rows must not share a key. They are counted instead, and only their ``max_copies``
    smallest keys are generated, as exponential order statistics: with c copies remaining, the gap
    to the next key is exponential with rate c.
    """
    hash_cols = ", ".join(map(quoted, df.columns))

    def build_gap_expr(copy_index: str) -> str:
        uniform = (
            f"(shiftrightunsigned(xxhash64(_seed, {copy_index}), 12) + 0.5D) / {2**52}"
        )
        return f"-ln({uniform}) / (_copies - {copy_index})"

    last_index = f"least(_copies, {max_copies}) - 1"
    sampling_keys = f"""IF({last_index} = 0, array({build_gap_expr("0L")}),
        aggregate(sequence(1L, {last_index}), array({build_gap_expr("0L")}),
                  (done, turn) -> array_append(done, done[turn - 1] + {build_gap_expr("turn")})))"""
    return (
        df.groupBy(*df.columns)
        .agg(
            expr("count(*) AS _copies"), expr(f"xxhash64({seed}, {hash_cols}) AS _seed")
        )
        .selectExpr("*", f"{sampling_keys} AS _times")
        .select(*df.columns, explode_outer("_times").alias("_time"))
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, and add the group's row count ``n``.

    Groups with at most ``size`` rows are returned in full. In larger groups, every row gets a
    random sampling key and the smallest keys are selected. The sample does not depend on the order
    or partitioning of the input, and a retried task selects the same rows. One pass finds the large
    groups, and a second draws the sample.
    """
    # Use a struct as the join key: unlike plain columns, it matches even when a field is null.
    keyed = df.withColumn("_group", struct(*keys))
    large_groups = (
        keyed.groupBy("_group").agg(expr("count(*) AS n")).filter(f"n > {size}")
    )
    with_counts = (
        Lookup(materialize(large_groups), ["_group"]).join(keyed, "left").drop("_group")
    )

    # Pre-filter each large group to about 2 * size + 100 rows to avoid sorting the rest.
    # The probability of keeping too few rows is below 1e-40.
    prefilter = f"n IS NULL OR -expm1(-_time) * n <= {2 * size + 100}"
    candidates = _with_sampling_key(with_counts, size, seed).filter(prefilter)
    sampled = top_n_per_group(candidates, keys, ["_time"], size)
    sampled_count = count("*").over(Window.partitionBy(*keys))
    return sampled.select(*df.columns, coalesce("n", sampled_count).alias("n"))
