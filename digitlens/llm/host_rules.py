"""Quality rules that filter documents by their own text and by their host's failure rate.

If most of a host's pages fail the rules, its other pages are rejected too. Small samples are noisy,
so each host's failure rate is first shrunk towards the corpus rate, by an amount that depends on the
between-host variance (empirical Bayes). Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    expr,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    trim,
    when,
)

from digitlens.llm.words import WORD_PATTERN, sanitized_text
from digitlens.operators.joins import Lookup
from digitlens.sources.folders import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Failure condition of each rule, as a SQL predicate over the columns of ``compute_text_metrics``.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
}
# These rules reject the document itself. The others only count towards its host's failure rate.
BASE_RULES = ("short", "repetitive")

ANY_RULE = "any"
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over failure rates, defined by its mean and strength (alpha + beta)."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def extract_host(source: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or hostname; null if missing."""
    host_pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    host = regexp_extract(lower(trim(source)), host_pattern, 1)
    return nullif(rtrim(host, lit(".")), lit(""))


def compute_text_metrics(docs: DataFrame, source: str = "source") -> DataFrame:
    """Return each document's ``doc_id``, ``host`` and the text metrics used by the rules.

    ``word_chars`` counts code points in words and ``n_symbols`` counts ``SYMBOL_PATTERN`` matches.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    one. ``n_repeat_words`` counts words covered by a repeated trigram. Repeats are found by sorting
    each document's trigrams, which takes O(n log n) time and needs no shuffle.
    """
    tokenized = docs.select(
        "doc_id", extract_host(col(source)).alias("host"), sanitized_text()
    ).select(
        "*",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    sorted_trigrams = """sort_array(transform(
        slice(words, 3, size(words)),
        (last, i) -> named_struct('gram', concat_ws(' ', words[i], words[i + 1], last), 'at', i)
    ))"""
    repeated_trigrams = """filter(
        windows, (w, i) -> w.gram = get(windows, i - 1).gram OR w.gram = get(windows, i + 1).gram
    )"""
    repeated_positions = (
        f"flatten(transform({repeated_trigrams}, w -> array(w.at, w.at + 1, w.at + 2)))"
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(expr(repeated_positions))),
        "n_lines": size("lines"),
    }
    return tokenized.withColumn("windows", expr(sorted_trigrams)).select(
        "doc_id",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def fit_priors(host_stats: DataFrame, rules: Sequence[str]) -> dict[str, BetaPrior]:
    """Fit a beta prior to each rule's ``failures`` by the method of moments (Kleinman, 1973).

    Host failure rates vary due to sampling noise and true differences. The more overdispersed they
    are, the weaker the prior. With no evidence that hosts differ, the maximum strength is used.
    """
    n_docs = col("documents").cast("double")
    failures = [col("failures")[rule].cast("double") for rule in rules]
    n_hosts, total_docs, sum_sq_docs, total_failures, weighted_sq_rates = (
        host_stats.agg(
            count("*"),
            F.sum(n_docs),
            F.sum(n_docs * n_docs),
            array(*(F.sum(n_failed) for n_failed in failures)),
            array(*(F.sum(n_failed * n_failed / n_docs) for n_failed in failures)),
        ).first()
    )

    def fit_prior(total_failures: float, weighted_sq_rates: float) -> BetaPrior:
        if not n_hosts:
            return BetaPrior(0.0, _MOST_STRENGTH)
        mean = total_failures / total_docs
        denominator = total_docs - sum_sq_docs / total_docs - (n_hosts - 1)
        if not 0 < mean < 1 or denominator <= 0:
            return BetaPrior(mean, _MOST_STRENGTH)
        correlation = (
            (weighted_sq_rates - mean * total_failures) / (mean * (1 - mean))
            - (n_hosts - 1)
        ) / denominator
        strength = 1 / correlation - 1 if correlation > 0 else _MOST_STRENGTH
        return BetaPrior(mean, min(max(strength, _LEAST_STRENGTH), _MOST_STRENGTH))

    return dict(zip(rules, map(fit_prior, total_failures, weighted_sq_rates)))


def evaluate_hosts(
    checked_docs: DataFrame, rules: Sequence[str], max_failure_rate: float
) -> DataFrame:
    """Aggregate per-document ``failed_rules`` into one accept/reject decision per ``host``.

    ``host_failure_rate`` is the smoothed fraction of the host's documents that fail any rule, and
    ``host_worst_rule`` is its failed rule with the highest smoothed rate. A host is rejected when
    both its smoothed and observed rates exceed ``max_failure_rate``, so never by the prior alone.
    """
    conditions = {rule: array_contains("failed_rules", rule) for rule in rules}
    conditions[ANY_RULE] = size("failed_rules") > 0
    failure_counts = struct(
        *(count_if(condition).alias(rule) for rule, condition in conditions.items())
    )
    host_stats = materialize(
        checked_docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("documents"), failure_counts.alias("failures"))
    )
    documents = col("documents")
    failures = col("failures")
    priors = fit_priors(host_stats, list(conditions))
    rates = {
        rule: prior.shrink(failures[rule], documents) for rule, prior in priors.items()
    }
    failed_rule_rates = (
        when(
            failures[rule] > 0,
            struct(rates[rule].alias("rate"), lit(rule).alias("rule")),
        )
        for rule in rules
    )
    lower_rate = least(rates[ANY_RULE], failures[ANY_RULE] / documents)
    return host_stats.select(
        "host",
        rates[ANY_RULE].alias("host_failure_rate"),
        array_max(array(*failed_rule_rates))["rule"].alias("host_worst_rule"),
        (lower_rate > max_failure_rate).alias("host_rejected"),
    )


def apply_host_rules(
    docs: DataFrame,
    source: str = "source",
    max_failure_rate: float = 0.5,
    rules: Mapping[str, str] = RULES,
    base_rules: Sequence[str] = BASE_RULES,
) -> DataFrame:
    """Check every document against ``rules``, evaluate the hosts and flag the documents to keep.

    ``source`` names the URL or hostname column. The result has one row per input row, with the
    columns of ``compute_text_metrics`` and ``evaluate_hosts`` plus ``failed_rules``, ``base_failed``
    and ``kept``. A document is kept if it passes all ``base_rules`` and its host is not rejected.

    Null text is treated as empty, so it fails the ``short`` rule. Documents without a host are
    evaluated on their text alone. Duplicate rows are counted separately, and null ids are preserved.
    A rate equal to ``max_failure_rate`` is accepted. Other columns are ignored, and empty input
    gives an empty result.
    """
    failed_rules = array(
        *(when(expr(condition), lit(rule)) for rule, condition in rules.items())
    )
    metrics = materialize(compute_text_metrics(docs, source))
    checked_docs = metrics.withColumn("failed_rules", array_compact(failed_rules))
    host_results = evaluate_hosts(checked_docs, list(rules), max_failure_rate)
    base_failed = exists("failed_rules", lambda rule: rule.isin(*base_rules))
    return (
        Lookup(host_results, ["host"])
        .join(checked_docs, "left")
        .fillna({"host_rejected": False})
        .withColumn("base_failed", base_failed)
        .withColumn("kept", expr("NOT base_failed AND NOT host_rejected"))
    )
