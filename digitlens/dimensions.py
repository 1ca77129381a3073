"""The seven digit dimensions tested for each series, and their expected distributions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from enum import Enum


class Role(Enum):
    """The importance of a dimension in the verdict for a series."""

    CORE = "core"
    SECONDARY = "secondary"
    NORMAL = "normal"


@dataclass(frozen=True)
class Dimension:
    """A digit position, or group of leading digits, to extract from a value.

    ``digits`` is the domain. ``preceded_by`` holds the possible prefixes: 0 (no prefix) for leading
    digits, 1 to 9 for the second digit and 10 to 99 for the third.
    """

    id: str
    name: str
    role: Role
    digits: range
    base: int = 10
    preceded_by: range = range(1)

    def probability(self, digit: int) -> float:
        """Return the Benford probability of ``digit``, summed over all possible prefixes."""
        leading_numbers = (self.base * prefix + digit for prefix in self.preceded_by)
        return math.fsum(
            math.log10(1 + 1 / number) for number in leading_numbers
        ) / math.log10(self.base)

    @property
    def probabilities(self) -> tuple[float, ...]:
        """The Benford distribution over the domain, in ascending digit order."""
        return tuple(self.probability(digit) for digit in self.digits)


D1 = Dimension("d1", "First Digit (Decimal)", Role.CORE, range(1, 10))
OCT1 = Dimension("oct1", "First Digit (Octal)", Role.SECONDARY, range(1, 8), base=8)
HEX1 = Dimension(
    "hex1", "First Digit (Hexadecimal)", Role.SECONDARY, range(1, 16), base=16
)
D12 = Dimension("d12", "First Two Digits (Decimal)", Role.NORMAL, range(10, 100))
D2 = Dimension(
    "d2", "Second Digit (Decimal)", Role.NORMAL, range(10), preceded_by=D1.digits
)
D3 = Dimension(
    "d3", "Third Digit (Decimal)", Role.NORMAL, range(10), preceded_by=D12.digits
)
D123 = Dimension("d123", "First Three Digits (Decimal)", Role.NORMAL, range(100, 1000))

# This also defines the order of the letters in a grade string.
DIMENSIONS = (D1, OCT1, HEX1, D12, D2, D3, D123)
DECIMAL_DIMENSIONS = (D1, D12, D123, D2, D3)
FIRST_DIGIT_DIMENSIONS = (D1, OCT1, HEX1)
# The only dimensions a verdict needs counts for. MAD is bounded by 2 / bins, so D123 always gets
# the best grade as long as some value has a third digit.
DECISIVE_DIMENSIONS = (D1, OCT1, HEX1, D12, D2, D3)
