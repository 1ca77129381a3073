"""First-digit counts in wide format, with one column per digit.

Nine counters form a small, fixed-size aggregation state. Partial aggregation reduces each group to
one row per task before the shuffle, and test statistics are plain arithmetic on the resulting row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from digitlens.dimensions import D1
from digitlens.functions.literals import literal


@dataclass(frozen=True)
class DigitCounts:
    """Column names for a total ``n`` and digit counts (from 1), with the expected distribution."""

    n: str
    counts: tuple[str, ...]
    law: tuple[float, ...] = D1.probabilities

    @classmethod
    def named(cls, prefix: str) -> DigitCounts:
        """Create an instance for the columns ``<prefix>n`` and ``<prefix>c1`` to ``<prefix>c9``."""
        return cls(f"{prefix}n", tuple(f"{prefix}c{digit}" for digit in D1.digits))

    @property
    def columns(self) -> tuple[str, ...]:
        """The total column followed by the count columns."""
        return (self.n, *self.counts)

    @property
    def shares(self) -> tuple[str, ...]:
        """SQL expressions for the proportion of each digit; null if the total is zero."""
        return tuple(f"try_divide({count}, {self.n})" for count in self.counts)

    def count(
        self, digit: str = "d1", weight: str = "1", over: str = ""
    ) -> list[Column]:
        """Build aggregates for the total and counts of the expression ``digit``, ignoring nulls.

        If ``over`` is given as a SQL window specification, return window functions instead.
        """
        window = f" OVER ({over})" if over else ""
        predicates = [
            "IS NOT NULL",
            *(f"= {index + 1}" for index in range(len(self.counts))),
        ]
        return [
            expr(f"sum(IF(({digit}) {predicate}, {weight}, 0)){window} AS {name}")
            for predicate, name in zip(predicates, self.columns)
        ]

    def pool(self, partial_counts: DigitCounts | None = None) -> list[Column]:
        """Build aggregates that sum ``partial_counts`` (default: ``self``) into these columns."""
        column_pairs = zip((partial_counts or self).columns, self.columns)
        return [expr(f"sum({source}) AS {target}") for source, target in column_pairs]

    def __sub__(self, part: DigitCounts) -> DigitCounts:
        """Subtract the total and counts of ``part``, column by column."""
        n, *counts = (
            f"({left} - {right})" for left, right in zip(self.columns, part.columns)
        )
        return DigitCounts(n, tuple(counts), self.law)

    def mad(self, against: DigitCounts | None = None) -> Column:
        """Compute the mean absolute deviation of the proportions from ``law`` or ``against``."""
        expected = against.shares if against else map(literal, self.law)
        deviation_sum = " + ".join(
            f"abs({share} - {p})" for share, p in zip(self.shares, expected)
        )
        return expr(f"({deviation_sum}) / {len(self.counts)}")

    def chi_square(self) -> Column:
        """Compute Pearson's chi-square goodness-of-fit statistic; null if the total is zero."""
        terms = []
        for count, p in zip(self.counts, map(literal, self.law)):
            residual = f"({count} - {self.n} * {p})"
            terms.append(f"{residual} * {residual} / {p}")
        return expr(f"try_divide({' + '.join(terms)}, {self.n})")

    def homogeneity(self, pooled: DigitCounts) -> Column:
        """Compute the chi-square homogeneity statistic: this subset vs. the rest of ``pooled``."""
        terms = []
        for count, total in zip(self.counts, pooled.counts):
            residual = f"(double({count}) * {pooled.n} - double({total}) * {self.n})"
            terms.append(f"{residual} * {residual} / greatest({total}, 1)")
        size_product = f"double({self.n}) * ({pooled.n} - {self.n})"
        return expr(f"try_divide({' + '.join(terms)}, {size_product})")


FIRST_DIGIT_COUNTS = DigitCounts.named("")
