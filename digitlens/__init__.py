"""Benford's law conformity tests for Spark.

``verdicts`` and ``digit_tests`` work on any table. ``digitlens.plans``, ``digitlens.models`` and
``digitlens.streaming`` provide built-in jobs for market data.
"""

from digitlens.operators.conformity import digit_tests, verdicts
from digitlens.operators.series import read_digits

__all__ = ["digit_tests", "read_digits", "verdicts"]
