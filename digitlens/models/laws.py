"""Fit digit distributions that describe a series, broker or sector better than Benford's law."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from digitlens.dimensions import D1, D12
from digitlens.functions.literals import literal
from digitlens.functions.statistics import bisect_argmax
from digitlens.functions.tally import FIRST_DIGIT_COUNTS
from digitlens.functions.text import series_label
from digitlens.operators.series import with_dimensions, with_signature
from digitlens.plans.inputs import (
    SERIES,
    amount_tallies,
    quote_tallies,
    quote_values,
    with_listing,
)
from digitlens.sources.folders import materialize, resolve_output_folder
from digitlens.sources.stores import Store
from digitlens.sources.tables import read_table

ALPHA_LIMIT = 10
DEFAULT_TEST_FROM = dt.date(2015, 1, 1)


def with_generalized_fit(digit_counts: DataFrame) -> DataFrame:
    """Add the generalized Benford law's maximum-likelihood ``alpha`` and its ``log_likelihood``.

    Under this law the significand density is proportional to x ** -alpha, so alpha = 1 is Benford's
    law and alpha = 0 is uniform. With t = 1 - alpha, digit d has probability
    d ** t * expm1(t * ln(1 + 1/d)) / expm1(t * ln(10)), which is numerically stable near alpha = 1.
    """
    ln_10 = literal(math.log(10))
    bins = [
        (count, literal(math.log(digit)), literal(math.log1p(1 / digit)))
        for digit, count in zip(D1.digits, FIRST_DIGIT_COUNTS.counts)
    ]

    def gradient_sql(alpha: str) -> str:
        terms = (
            f"{count} * ({width} / expm1(({alpha} - 1) * {width}) - {start})"
            for count, start, width in bins
        )
        return f"{' + '.join(terms)} - n * {ln_10} / expm1(({alpha} - 1) * {ln_10})"

    t = "(1 - alpha)"
    log_likelihood = " + ".join(
        f"{count} * ({t} * {start} + ln(expm1({t} * {width}) / expm1({t} * {ln_10})))"
        for count, start, width in bins
    )
    fitted_df = digit_counts.withColumn(
        "alpha", bisect_argmax(gradient_sql, -ALPHA_LIMIT, ALPHA_LIMIT)
    )
    return fitted_df.withColumn("log_likelihood", expr(log_likelihood))


def with_mixture_fit(digit_counts: DataFrame) -> DataFrame:
    """Fit a mixture of the Benford and uniform distributions by maximum likelihood.

    Adds the ``weight`` of the uniform component and the ``log_likelihood``.
    """
    bins = [
        (count, literal(p), literal(1 / len(D1.digits) - p))
        for count, p in zip(FIRST_DIGIT_COUNTS.counts, D1.probabilities)
    ]

    def gradient_sql(weight: str) -> str:
        return " + ".join(
            f"{count} * {diff} / ({p} + {weight} * {diff})" for count, p, diff in bins
        )

    log_likelihood = " + ".join(
        f"{count} * ln({p} + weight * {diff})" for count, p, diff in bins
    )
    fitted_df = digit_counts.withColumn("weight", bisect_argmax(gradient_sql, 0, 1))
    return fitted_df.withColumn("log_likelihood", expr(log_likelihood))


def generalized_law_fit(
    spark: SparkSession, data_dir: str, min_values: int = 30
) -> DataFrame:
    """Fit the generalized Benford law to the first digits of each series.

    ``alpha`` above 1 indicates a bias toward low digits, and below 1 toward high digits. The search
    range is -10 to 10, and a series whose first digits are all 1 reaches the upper bound. See
    ``with_generalized_fit`` for the distribution.
    """
    digit_counts = quote_tallies(read_table(spark, data_dir, "quotes")).filter(
        f"n >= {min_values}"
    )
    return with_generalized_fit(digit_counts).select(
        *SERIES, "n", "alpha", "log_likelihood"
    )


def contamination_mixture(
    spark: SparkSession, data_dir: str, min_trades: int = 30
) -> DataFrame:
    """Estimate each broker's fraction of fabricated amounts, modelled as uniform first digits.

    Unlike a deviation metric, the mixture ``weight`` measures how much of the data is contaminated:
    0 for purely Benford-distributed first digits and 1 for purely uniform ones.
    """
    digit_counts = amount_tallies(read_table(spark, data_dir, "trades"), ["broker_id"])
    fitted_df = with_mixture_fit(digit_counts.filter(f"n >= {min_trades}"))
    return fitted_df.select("broker_id", "n", "weight", "log_likelihood")


def learned_sector_law(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Fit each sector's distribution of the first two digits and evaluate it on later data.

    Counts before ``test_from`` are smoothed with a Benford prior of 90 pseudo-observations. Losses
    are the mean negative log-likelihood on the test set, so lower is better. The distributions are
    saved in the schema that ``fit_to_laws`` expects, named by sector and measure.
    """
    group_keys = ["sector", "measure"]
    num_bins = len(D12.digits)
    quotes = read_table(spark, data_dir, "quotes").withColumn(
        "trains", col("date") < test_from
    )
    symbol_counts = (
        with_dimensions(
            with_signature(quote_values(quotes, ["symbol", "trains"])), [D12]
        )
        .groupBy(*SERIES, "d12")
        .agg(expr("sum(int(trains)) AS train"), expr("sum(int(NOT trains)) AS test"))
    )
    sector_counts = (
        with_listing(symbol_counts, read_table(spark, data_dir, "listings"), "sector")
        .groupBy(*group_keys, "d12")
        .agg(expr("struct(sum(train) AS train, sum(test) AS test) AS seen"))
        .groupBy(*group_keys)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(coalesce(d12, 0), seen))) AS seen"
            )
        )
        .selectExpr(
            "*", f"explode(sequence({D12.digits[0]}, {D12.digits[-1]})) AS digit"
        )
        .selectExpr(
            *group_keys,
            "digit",
            "coalesce(try_element_at(seen, digit).train, 0) AS train",
            "coalesce(try_element_at(seen, digit).test, 0) AS test",
            "log10(1 + 1 / digit) AS standard_p",
        )
        .withColumn("train_n", F.sum("train").over(Window.partitionBy(*group_keys)))
    )
    smoothed_p = f"train / (train_n + {num_bins}) + {num_bins} / (train_n + {num_bins}) * standard_p"
    distributions = materialize(
        sector_counts.withColumn("expected_p", expr(smoothed_p))
    )

    id_cols = {"law": series_label(group_keys), "dimension": lit(D12.id)}
    Store(f"{resolve_output_folder(spark, output_dir)}/sector_laws").replace(
        distributions.withColumns(id_cols).select(*id_cols, "digit", "expected_p")
    )
    losses = distributions.groupBy(*group_keys, "train_n").agg(
        expr("sum(test) AS test_n"),
        expr("try_divide(-sum(test * ln(expected_p)), sum(test)) AS learned_loss"),
        expr("try_divide(-sum(test * ln(standard_p)), sum(test)) AS standard_loss"),
    )
    return losses.filter("test_n > 0")


JOBS = (generalized_law_fit, contamination_mixture, learned_sector_law)
