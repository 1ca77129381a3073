"""Find the members that contribute most to a group's first-digit deviation from Benford's law."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from digitlens.functions.grades import CONFORMING_MAD_THRESHOLD
from digitlens.functions.tally import FIRST_DIGIT_COUNTS, DigitCounts
from digitlens.operators.joins import Lookup, fits_broadcast
from digitlens.operators.ranking import top_n_per_group
from digitlens.plans.inputs import amount_tallies
from digitlens.sources.folders import materialize
from digitlens.sources.tables import read_table

_POOL_COUNTS = DigitCounts.named("pool_")
# MAD values are rounded to this many decimals before comparison.
_DECIMALS = 12


def trim_pools(
    members: DataFrame, group_col: str, member_col: str, max_steps: int
) -> DataFrame:
    """Greedily remove one member per step from each group to minimize the remaining MAD.

    ``members`` has one row of digit counts per ``group_col`` and ``member_col``. Ties go to the
    lowest member id. A group stops when it conforms, no removal lowers its MAD, or one member is
    left. Each step processes all groups together, evaluating each candidate by subtracting its
    counts from the group totals.
    """
    members = materialize(members)
    totals = members.groupBy(group_col).agg(*_POOL_COUNTS.pool(FIRST_DIGIT_COUNTS))
    groups = materialize(
        totals.withColumns({"mad": _POOL_COUNTS.mad(), "removed": array()})
    )
    can_broadcast = fits_broadcast(groups)
    remaining = _POOL_COUNTS - FIRST_DIGIT_COUNTS
    remaining_exprs = [
        f"{count} AS {name}"
        for count, name in zip(remaining.columns, _POOL_COUNTS.columns)
    ]
    removed_expr = f"concat(removed, array({member_col})) AS removed"
    order_cols = [F.round("rest_mad", _DECIMALS), member_col]

    null_member_expr = (
        f"CAST(NULL AS {dict(members.dtypes)[member_col]}) AS {member_col}"
    )
    steps = [
        groups.selectExpr(
            group_col, "0 AS step", null_member_expr, "pool_n AS n", "mad"
        )
    ]
    for step in range(1, max_steps + 1):
        nonconforming_df = groups.filter(
            f"round(mad, {_DECIMALS}) >= {CONFORMING_MAD_THRESHOLD}"
        ).drop(member_col)
        if nonconforming_df.isEmpty():
            break
        candidates = (
            Lookup(nonconforming_df, [group_col], can_broadcast)
            .join(members)
            .filter(f"n < pool_n AND NOT array_contains(removed, {member_col})")
            .withColumn("rest_mad", remaining.mad())
        )
        groups = materialize(
            top_n_per_group(candidates, [group_col], order_cols, 1)
            .filter(f"round(rest_mad, {_DECIMALS}) < round(mad, {_DECIMALS})")
            .selectExpr(
                group_col, member_col, *remaining_exprs, removed_expr, "rest_mad AS mad"
            )
        )
        steps.append(
            groups.selectExpr(
                group_col, f"{step} AS step", member_col, "pool_n AS n", "mad"
            )
        )
    return reduce(DataFrame.unionByName, steps)


def trim_to_conform(
    spark: SparkSession, data_dir: str, max_steps: int = 10
) -> DataFrame:
    """Find the brokers that contribute most to each exchange's first-digit MAD by greedy removal.

    Step 0 is the whole exchange; each later row has the removed broker and the remaining ``n`` and
    ``mad``.
    """
    broker_counts = amount_tallies(
        read_table(spark, data_dir, "trades"), ["exchange", "broker_id"]
    )
    return trim_pools(broker_counts, "exchange", "broker_id", max_steps)


JOBS = (trim_to_conform,)
