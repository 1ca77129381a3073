"""Render Python values as Spark SQL.

Expressions in this package repeat a term for every digit or dimension. Building them as SQL
strings takes one call to Spark per expression instead of one per operator.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

Scalar = str | int | float


def literal(value: Scalar) -> str:
    """Render a SQL literal. Floats get a ``D`` suffix so they parse as doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def timestamp_ntz_literal(timestamp: dt.datetime) -> str:
    """Render a timestamp literal that is independent of the session time zone."""
    return f"TIMESTAMP_NTZ'{timestamp.isoformat()}'"


def array_literal(values: Iterable[Scalar]) -> str:
    """Render a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def recode(
    column: str, mapping: Mapping[Scalar, Scalar], otherwise: str = "NULL"
) -> str:
    """Build a CASE that applies ``mapping`` to ``column``, defaulting to the SQL ``otherwise``."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {column} {cases} ELSE {otherwise} END"


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain spaces or punctuation."""
    return "`" + name.replace("`", "``") + "`"
