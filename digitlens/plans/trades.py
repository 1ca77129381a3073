"""Trade-level audit tests. Amounts and sizes are read exactly, and trades are deduplicated."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_first, expr, lit, to_date

from digitlens.dimensions import D1, D12
from digitlens.functions.digits import exact_digit_string, exact_first_digit
from digitlens.functions.grades import MIN_ALERT_SAMPLE_SIZE, violates_benford
from digitlens.functions.literals import literal
from digitlens.functions.statistics import z_score
from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.operators.conformity import verdicts, with_band
from digitlens.operators.joins import Lookup
from digitlens.operators.layout import task_count
from digitlens.operators.ordered import RunningAggregate, SortedRanges
from digitlens.operators.ranking import top_n_per_group
from digitlens.operators.series import with_pushdown_barrier
from digitlens.plans.inputs import (
    TRADE_MEASURES,
    UNKNOWN,
    amount_digits,
    deduplicate_trades,
)
from digitlens.sources.folders import materialize
from digitlens.sources.tables import read_table

SLICE_COLUMNS = ("broker_id", "exchange", "symbol", "trade_day")

_VALID_BROKER_TRADE_FILTER = "amount > 0 AND broker_id IS NOT NULL"
_LAST_TWO_DIGIT_BINS = 100
_BUSY_FLAGS = {
    ("broker_id",): "busy_broker",
    ("symbol",): "busy_symbol",
    ("broker_id", "symbol"): "busy_pair",
}


def _with_first_two_digits(trades: DataFrame) -> DataFrame:
    """Filter to positive amounts with at least two digits and add the first two as ``d12``."""
    digits = exact_digit_string("amount", trades.schema["amount"].dataType.scale)
    parsed = with_pushdown_barrier(
        trades.filter("amount > 0"), {"d12": digits.substr(1, 2).cast("int")}
    )
    return parsed.filter(f"d12 >= {D12.digits.start}")


def broker_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every broker's trade sizes and amounts on all seven dimensions.

    Trades with a null broker are excluded. The output schema matches ``verdicts``.
    """
    trades = read_table(spark, data_dir, "trades").filter("broker_id IS NOT NULL")
    return verdicts(
        deduplicate_trades(trades, "broker_id", *TRADE_MEASURES),
        ["broker_id"],
        TRADE_MEASURES,
    )


def _with_busy_flag(trades: DataFrame, candidates: DataFrame, *keys: str) -> DataFrame:
    """Flag trades whose ``keys`` group in ``candidates`` meets the minimum alert sample size."""
    frequent_keys = (
        candidates.groupBy(*keys).count().filter(f"count >= {MIN_ALERT_SAMPLE_SIZE}")
    )
    flags = materialize(frequent_keys.select(*keys, lit(True).alias(_BUSY_FLAGS[keys])))
    return Lookup(flags, keys).join(trades, "left")


def slice_tallies(trades: DataFrame) -> DataFrame:
    """Count first digits for every slice of trades that may meet the minimum alert sample size.

    A slice is never larger than its parents, which allows Apriori-style pruning: find the frequent
    brokers and symbols, then their frequent pairs, and skip slices grouped on an infrequent one.
    Pruning runs before deduplication, which is safe because duplicates can only retain extra
    slices. Exchange and day have low cardinality and are not pruned.
    """
    dated = amount_digits(trades).withColumn("trade_day", to_date("traded_at"))
    flagged = _with_busy_flag(
        _with_busy_flag(dated, dated, "broker_id"), dated, "symbol"
    )
    pair_candidates = flagged.filter("busy_broker AND busy_symbol")
    flagged = _with_busy_flag(flagged, pair_candidates, "broker_id", "symbol")

    def slice_key_sql(group_cols: tuple[str, ...]) -> str:
        conditions = [f"{name} IS NOT NULL" for name in group_cols]
        conditions += [
            flag for keys, flag in _BUSY_FLAGS.items() if set(keys) <= set(group_cols)
        ]
        fields = (
            name if name in group_cols else f"NULL AS {name}" for name in SLICE_COLUMNS
        )
        return f"IF({' AND '.join(conditions)}, struct({', '.join(fields)}), NULL)"

    sizes = range(1, len(SLICE_COLUMNS) + 1)
    slice_keys = [
        slice_key_sql(cols)
        for size in sizes
        for cols in combinations(SLICE_COLUMNS, size)
    ]
    return (
        deduplicate_trades(flagged, *SLICE_COLUMNS, "d1", *_BUSY_FLAGS.values())
        .selectExpr("d1", f"explode_outer(array({', '.join(slice_keys)})) AS slice")
        .filter("slice IS NOT NULL")
        .select("d1", "slice.*")
        .groupBy(*SLICE_COLUMNS)
        .agg(*FIRST_DIGIT_COUNTS.count())
    )


def suspicious_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of broker, exchange, symbol and day whose amounts violate Benford's law.

    A slice groups by one or more of the four columns and has null in the others. A trade with a
    null field therefore belongs only to slices that do not group by that field.
    """
    slices = slice_tallies(read_table(spark, data_dir, "trades"))
    return (
        with_band(slices)
        .filter(violates_benford())
        .select(*SLICE_COLUMNS, "n", "chi_stat", "mad")
    )


def suspect_trades(
    spark: SparkSession,
    data_dir: str,
    z_above: float = 3.0,
    min_trades: int = 50,
    min_in_spike: int = 5,
) -> DataFrame:
    """Return the trades in each broker's most overrepresented first-two-digit bin.

    A broker's spike is the bin with the highest ``z``. It is reported if the broker has at least
    ``min_trades`` trades, the bin has at least ``min_in_spike``, and ``z`` exceeds ``z_above``.
    """
    trades = _with_first_two_digits(
        read_table(spark, data_dir, "trades").filter(_VALID_BROKER_TRADE_FILTER)
    )
    broker_window = Window.partitionBy("broker_id")
    bins = (
        deduplicate_trades(trades, "broker_id", "d12")
        .groupBy("broker_id", "d12")
        .agg(expr("count(*) AS observed"))
        .withColumn("n", F.sum("observed").over(broker_window))
        .withColumn("z", z_score("observed", "n", "log10(1 + 1 / d12)"))
    )
    spikes = materialize(
        top_n_per_group(bins, ["broker_id"], [desc("z"), "d12"], 1)
        .filter(
            f"n >= {min_trades} AND z > {literal(z_above)} AND observed >= {min_in_spike}"
        )
        .select("broker_id", "d12", "z")
    )
    spike_trades = Lookup(spikes, ["broker_id", "d12"]).join(trades)
    return deduplicate_trades(spike_trades, "broker_id", "amount", "d12", "z")


def limit_bunching(
    spark: SparkSession, data_dir: str, z_above: float = 3.0, min_excess: float = 1.5
) -> DataFrame:
    """Find brokers whose amounts bunch just below a round limit, suggesting threshold avoidance.

    The limits are 1 and 5 times each power of ten. Trades within 10% ``below`` a limit are compared
    with those within the same factor ``above`` it; amounts equal to the limit are excluded as
    ordinary round numbers. The next band on either side estimates the local slope of the broker's
    distribution, which gives the ``expected_share`` below the limit. ``z`` accounts for the
    variance of that estimate, and ``excess`` is the ratio of observed to expected odds of being
    below. Both must pass their thresholds, so a small effect does not alert as the sample grows.
    """
    trades = read_table(spark, data_dir, "trades").filter(_VALID_BROKER_TRADE_FILTER)
    exponent = "int(floor(log10(amount) + 0.1))"
    nearest_limit = f"IF(log10(amount) - {exponent} < 0.4, '1e', '5e') || {exponent}"
    band = """CASE WHEN 100 * amount < 81 * round_limit THEN NULL
                   WHEN 10 * amount < 9 * round_limit THEN 'far_below'
                   WHEN amount < round_limit THEN 'below'
                   WHEN amount = round_limit THEN NULL
                   WHEN 9 * amount <= 10 * round_limit THEN 'above'
                   WHEN 81 * amount <= 100 * round_limit THEN 'far_above' END"""
    with_limit = with_pushdown_barrier(
        trades, {"round_limit": expr(nearest_limit).cast("decimal(25,4)")}
    )
    near_limit = with_pushdown_barrier(with_limit, {"band": expr(band)}).filter(
        "band IS NOT NULL"
    )
    band_names = ("far_below", "below", "above", "far_above")
    band_counts = (f"count_if(band = '{name}') AS {name}" for name in band_names)

    # On a log scale the outer bands are three times as far apart as the inner ones.
    variance = "(below + above) * expected_share * (1 - expected_share)"
    log_odds_variance = "(1 / (far_below + 1) + 1 / (far_above + 1)) / 9"
    residual = "below - (below + above) * expected_share"
    z = f"try_divide({residual}, sqrt({variance} * (1 + {variance} * {log_odds_variance})))"
    return (
        deduplicate_trades(near_limit, "broker_id", "round_limit", "band")
        .groupBy("broker_id", "round_limit")
        .agg(*map(expr, band_counts))
        .filter("below > 0")
        .selectExpr("*", "cbrt((far_below + 1) / (far_above + 1)) AS odds")
        .selectExpr("*", "odds / (1 + odds) AS expected_share")
        .selectExpr(
            *("broker_id", "round_limit", "below", "above", "expected_share"),
            "(below + 0.5D) / (above + 0.5D) / odds AS excess",
            f"{z} AS z",
        )
        .filter(f"z > {literal(z_above)} AND excess >= {literal(min_excess)}")
    )


def duplicate_amounts(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List each broker's most frequently repeated amounts, the usual cause of a digit spike.

    Ties rank the larger amount first. ``share`` is relative to all the broker's trades with a
    positive amount. Redelivered rows are deduplicated before counting.
    """
    trades = read_table(spark, data_dir, "trades").filter(_VALID_BROKER_TRADE_FILTER)
    counts = (
        deduplicate_trades(trades, "broker_id", "amount")
        .groupingSets([["broker_id", "amount"], ["broker_id"]], "broker_id", "amount")
        .agg(expr("count(*) AS occurrences"))
    )
    # The broker subtotal has a null amount and sorts first. Keeping it in the top N avoids a join.
    sort_order = [desc("occurrences"), desc_nulls_first("amount")]
    return (
        top_n_per_group(
            counts.filter("occurrences > 1"), ["broker_id"], sort_order, places + 1
        )
        .selectExpr(
            "*", "occurrences / max(occurrences) OVER (PARTITION BY broker_id) AS share"
        )
        .filter("place > 1")
        .selectExpr("broker_id", "place - 1 AS place", "amount", "occurrences", "share")
    )


def summation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the trade amounts in each exchange's 90 first-two-digit bins.

    Under Benford's law the totals are roughly equal, so large outliers or frequently repeated
    amounts stand out. The sums use exact decimal arithmetic.
    """
    trades = _with_first_two_digits(read_table(spark, data_dir, "trades"))
    sums = (
        deduplicate_trades(
            trades.fillna(UNKNOWN, "exchange"), "exchange", "d12", "amount"
        )
        .groupBy("exchange", "d12")
        .agg(expr("count(*) AS n"), expr("sum(CAST(amount AS decimal(38,4))) AS total"))
        .groupBy("exchange")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(d12, struct(n, total)))) AS bins"
            ),
            expr("double(sum(total)) AS money"),
        )
    )
    return (
        sums.selectExpr(
            "*", f"explode(sequence({D12.digits[0]}, {D12.digits[-1]})) AS d12"
        )
        .selectExpr("exchange", "d12", "money", "try_element_at(bins, d12) AS bin")
        .selectExpr(
            "exchange",
            "d12",
            "coalesce(bin.n, 0) AS n",
            "coalesce(bin.total, 0) AS total",
            "coalesce(double(bin.total), 0) / money AS share",
        )
    )


def second_order_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first digits of differences between consecutive sorted amounts per exchange.

    The differences follow Benford's law for most natural data, but not rounded or fabricated data.
    """
    trades = (
        read_table(spark, data_dir, "trades")
        .filter("amount > 0")
        .fillna(UNKNOWN, "exchange")
    )
    amounts = trades.select("exchange", "amount").distinct()
    num_tasks = task_count(trades)
    lagged = SortedRanges.cut(
        amounts, ["exchange"], ["amount"], num_tasks
    ).with_running({"previous": RunningAggregate("max", "amount")})
    bins = ", ".join(
        f"{digit}, {count}, {count} / n, {literal(p)}"
        for digit, count, p in zip(
            D1.digits, FIRST_DIGIT_COUNTS.counts, D1.probabilities
        )
    )
    return (
        lagged.rows.withColumn("d1", exact_first_digit("amount - previous"))
        .groupBy("exchange")
        .agg(*FIRST_DIGIT_COUNTS.count())
        .filter("n > 0")
        .selectExpr(
            "exchange", f"stack(9, {bins}) AS (digit, observed, actual, expected_p)"
        )
    )


def last_two_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the last two digits of each broker's trade sizes are uniformly distributed.

    Only sizes of at least 100 are included. ``round_share`` is the share that ends in 00, and
    ``top_ending`` is the most frequent other ending, with ties going to the smallest.
    """
    trades = read_table(spark, data_dir, "trades").filter(
        f"broker_id IS NOT NULL AND shares >= {_LAST_TWO_DIGIT_BINS}"
    )
    endings = trades.selectExpr("*", f"int(shares % {_LAST_TWO_DIGIT_BINS}) AS ending")
    empty_bin_count = f"({_LAST_TWO_DIGIT_BINS} - count(*))"
    rank_key = f"IF(ending > 0, observed * {_LAST_TWO_DIGIT_BINS} - ending, NULL)"
    return (
        deduplicate_trades(endings, "broker_id", "ending")
        .groupBy("broker_id", "ending")
        .agg(expr("count(*) AS observed"))
        .withColumn("n", F.sum("observed").over(Window.partitionBy("broker_id")))
        .selectExpr("*", f"observed * {_LAST_TWO_DIGIT_BINS} / n - 1 AS surplus")
        .groupBy("broker_id", "n")
        .agg(
            expr(
                f"(sum(surplus * surplus) + {empty_bin_count}) * n / {_LAST_TWO_DIGIT_BINS} AS chi_stat"
            ),
            expr(
                f"(sum(abs(surplus)) + {empty_bin_count}) / {_LAST_TWO_DIGIT_BINS**2} AS mad"
            ),
            expr("sum(IF(ending = 0, observed, 0)) / n AS round_share"),
            expr(f"max_by(ending, {rank_key}) AS top_ending"),
        )
    )


JOBS = (
    broker_verdicts,
    suspicious_slices,
    suspect_trades,
    limit_bunching,
    duplicate_amounts,
    summation_shares,
    second_order_digits,
    last_two_digits,
)
