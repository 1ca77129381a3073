"""Benford conformity by listing attribute: exchange, sector, currency and company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from digitlens.functions.digits import is_finite_positive
from digitlens.functions.tally import FIRST_DIGIT_COUNTS, DigitCounts
from digitlens.operators.conformity import with_band
from digitlens.operators.families import resolve_chain_roots
from digitlens.operators.joins import Lookup, as_of_join
from digitlens.operators.ranking import top_n_per_group
from digitlens.operators.series import with_first_digit
from digitlens.plans.inputs import SERIES, quote_tallies, volume_tallies, with_listing
from digitlens.sources.folders import materialize
from digitlens.sources.tables import read_table


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate first-digit counts by exchange, by sector, by both and across the whole market.

    Proportions come from the pooled counts, not from averaging over series. The cube is built on
    pre-aggregated counts per series, so raw quotes are neither joined nor expanded.
    """
    counts = quote_tallies(read_table(spark, data_dir, "quotes"))
    enriched = with_listing(
        counts, read_table(spark, data_dir, "listings"), "exchange", "sector"
    )
    grouping_sets = [
        ["measure", *keys]
        for keys in (["exchange", "sector"], ["exchange"], ["sector"], [])
    ]
    level = (
        "elt(1 + int(grouping_id()), 'both', 'exchange', 'sector', 'market') AS level"
    )
    return (
        enriched.groupingSets(grouping_sets, "measure", "exchange", "sector")
        .agg(expr(level), expr("count(*) AS symbols"), *FIRST_DIGIT_COUNTS.pool())
        .select(
            "level",
            "exchange",
            "sector",
            "measure",
            "symbols",
            "n",
            FIRST_DIGIT_COUNTS.mad().alias("mad"),
        )
    )


def worst_series_by_sector(
    spark: SparkSession, data_dir: str, places: int = 10, min_values: int = 100
) -> DataFrame:
    """Return the series with the highest first-digit MAD for each sector and measure.

    MAD is rounded to nine decimals for ranking, and ties are broken by symbol.
    """
    counts = quote_tallies(read_table(spark, data_dir, "quotes")).filter(
        f"n >= {min_values}"
    )
    deviations = counts.select(*SERIES, "n", FIRST_DIGIT_COUNTS.mad().alias("mad"))
    enriched = with_listing(
        deviations, read_table(spark, data_dir, "listings"), "sector"
    )
    sort_order = [F.round("mad", 9).desc(), "symbol"]
    ranked = top_n_per_group(enriched, ["sector", "measure"], sort_order, places)
    return ranked.select("sector", "measure", "place", "symbol", "n", "mad")


def peer_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' first-digit distribution with that of the other symbols in its sector.

    Peer counts are the sector totals minus the series' own counts, which avoids a pairwise join.
    Symbols without a sector are excluded, and a series without peers has a null ``peer_mad``.
    """
    sectors = (
        read_table(spark, data_dir, "listings").select("symbol", "sector").dropna()
    )
    series_totals = materialize(
        quote_tallies(read_table(spark, data_dir, "quotes")).join(sectors, "symbol")
    )
    sector_counts = DigitCounts.named("sector_")
    sector_totals = series_totals.groupBy("sector", "measure").agg(
        *sector_counts.pool(FIRST_DIGIT_COUNTS)
    )
    peer_counts = sector_counts - FIRST_DIGIT_COUNTS
    return (
        Lookup(sector_totals, ["sector", "measure"])
        .join(series_totals)
        .withColumns(
            {
                "peer_n": expr(peer_counts.n),
                "peer_mad": FIRST_DIGIT_COUNTS.mad(against=peer_counts),
            }
        )
        .select(*SERIES, "sector", "n", "peer_n", "peer_mad")
    )


def currency_invariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the conformity of closing prices before and after conversion to the base currency.

    Benford's law is scale-invariant, so natural prices should fit equally well. Each close uses the
    latest valid FX rate on or before its date. Both MADs cover only the converted closes.
    """
    quotes = read_table(spark, data_dir, "quotes").filter(is_finite_positive("close"))
    currencies = read_table(spark, data_dir, "listings").select("symbol", "currency")
    rates = read_table(spark, data_dir, "fx_rates").filter(is_finite_positive("rate"))

    quotes_with_currency = Lookup(currencies, ["symbol"]).join(quotes, "left")
    quotes_with_rate = as_of_join(
        quotes_with_currency, rates, "currency", "date", "fixed_on"
    )
    converted_close = "(close * rate)"
    digits = (
        quotes_with_rate.withColumn(
            "converted",
            when(is_finite_positive(converted_close), expr(converted_close)),
        )
        .transform(with_first_digit, "close", "local_d1")
        .transform(with_first_digit, "converted")
    )
    local_counts = DigitCounts.named("local_")
    return (
        digits.groupBy("symbol")
        .agg(
            expr("count(*) - count(d1) AS unconverted"),
            *FIRST_DIGIT_COUNTS.count(),
            *local_counts.count("IF(d1 IS NULL, NULL, local_d1)"),
        )
        .withColumns(
            {"mad_local": local_counts.mad(), "mad_converted": FIRST_DIGIT_COUNTS.mad()}
        )
        .select("symbol", "n", "unconverted", "mad_local", "mad_converted")
    )


def renamed_history_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each company's full volume history across all of its current and former symbols.

    A family is a connected component of symbols linked by renames and mergers, cycles included,
    and is identified by its minimum symbol. Successors missing from the listings are ignored.
    """
    listings = read_table(spark, data_dir, "listings")
    listed_symbols = Lookup(listings.selectExpr("symbol AS successor"), ["successor"])
    renames = listings.filter("successor IS NOT NULL").selectExpr(
        "symbol AS node", "successor"
    )
    roots = resolve_chain_roots(listed_symbols.join(renames, "left_semi"))

    counts = volume_tallies(read_table(spark, data_dir, "quotes"))
    families = (
        listings.select("symbol")
        .join(roots.withColumnRenamed("node", "symbol"), "symbol", "left")
        .join(counts, "symbol", "full")
        .groupBy(coalesce("root", "symbol"))
        .agg(
            expr("min(symbol) AS family"),
            expr("count(*) AS members"),
            *FIRST_DIGIT_COUNTS.pool(),
        )
    )
    return with_band(families.filter("n > 0")).select(
        "family", "members", "n", "mad", "band"
    )


JOBS = (
    market_cube,
    worst_series_by_sector,
    peer_divergence,
    currency_invariance,
    renamed_history_bands,
)
