"""Tests for digit extraction from doubles, floats, integers and decimals."""

import math
from decimal import Decimal

import numpy as np
import pytest

from digitlens import read_digits
from digitlens.functions.digits import leading_digit
from digitlens.operators.series import with_dimensions, with_rounding, with_signature
from digitlens.plans.legacy import with_legacy_signature
from tests.support import frame, collect_sorted_tuples

DIGIT_COLUMNS = ("d1", "d12", "d123", "d2", "d3", "oct1", "hex1")


def make_doubles_df(spark, values):
    return frame(spark, "value double", [(float(value),) for value in values])


def test_extracts_digits_from_doubles(spark):
    expected = [
        (0.0005, "5", 5, None, None, None, None, 5, 5),
        (0.00123, "123", 1, 12, 123, 2, 3, 1, 7),
        (0.30000000000000004, "3", 3, None, None, None, None, 3, 3),
        (2.9999999999999996, "3", 3, None, None, None, None, 3, 3),
        (12.0, "12", 1, 12, None, 2, None, 1, 12),
        (27.332498550415, "27332498550415", 2, 27, 273, 7, 3, 6, 1),
        (100.0, "100", 1, 10, 100, 0, 0, 1, 6),
        (123.45, "12345", 1, 12, 123, 2, 3, 3, 3),
        (999.9999999999999, "1000", 1, 10, 100, 0, 0, 1, 3),
        (15000000.0, "15000000", 1, 15, 150, 5, 0, 7, 14),
        (2147483648.0, "2147483648", 2, 21, 214, 1, 4, 2, 8),
        (1e19, "10000000000000000000", 1, 10, 100, 0, 0, None, None),
    ]
    digits_df = with_dimensions(
        with_signature(make_doubles_df(spark, (row[0] for row in expected)))
    )
    assert (
        collect_sorted_tuples(digits_df.select("value", "digits", *DIGIT_COLUMNS))
        == expected
    )


@pytest.mark.parametrize("precision", [15, 8])
def test_rounding_matches_python_float_formatting(spark, precision):
    rng = np.random.default_rng(1)
    boundaries = np.array(
        [float(f"{digit}e{power}") for digit in (1, 2, 9) for power in range(-40, 41)]
    )
    midpoints = np.floor(10 ** rng.uniform(precision - 1, precision, 2000)) + 0.5
    values = np.concatenate(
        [
            10 ** rng.uniform(-307, 308, 5000),
            10 ** rng.uniform(-9, 22, 40000),
            *(midpoints * 10.0**shift for shift in (-9, -1, 0, 1, 2)),
            *(boundaries * (1 + steps * 2.0**-53) for steps in range(-60, 4)),
            [np.finfo(float).max, np.finfo(float).tiny],
        ]
    )
    for row in (
        with_rounding(make_doubles_df(spark, values), precision=precision)
        .toArrow()
        .to_pylist()
    ):
        digits, exponent = f"{row['value']:.{precision - 1}e}".replace(".", "").split(
            "e"
        )
        assert (row["significand"], row["exponent"]) == (
            int(digits),
            int(exponent),
        ), row


def test_leading_digit_around_every_power_of_every_base(spark):
    cases = {
        (number, base)
        for base in range(2, 17)
        for power in range(64)
        for boundary in (base**power, 2 * base**power, (base - 1) * base**power, 2**63)
        for number in (boundary - 1, boundary, boundary + 1)
        if 0 < number < 2**63
    }
    digits_df = frame(spark, "number bigint, base int", cases).select(
        "number", "base", *(leading_digit("number", base) for base in ("base", 8, 16))
    )
    for number, base, *actual in digits_df.collect():
        assert actual == [
            int(np.base_repr(number, radix)[0], 16) for radix in (base, 8, 16)
        ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extracts_digits_according_to_numeric_type(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    df = frame(
        spark,
        "`row id` int, count bigint, `net sum` decimal(38,10), exponent double, value float",
        [
            (1, 2**63 - 1, Decimal("199999999999999999.9999"), 0.1 + 0.2, 0.1),
            (2, 1200, Decimal("1200"), 1200.0, 1200.0),
            (3, 0, Decimal("0.00000010"), math.nan, math.inf),
            (4, None, Decimal("-4"), -4.0, None),
        ],
    )
    digits_df = read_digits(df, ["row id"], df.columns[1:])
    assert collect_sorted_tuples(
        digits_df.select("row id", "measure", "digits", "hex1")
    ) == [
        (1, "count", "9223372036854775807", 7),
        (1, "exponent", "3", 3),
        (1, "net sum", "1999999999999999999999", None),
        (1, "value", "1", 1),
        *((2, measure, "1200", 4) for measure in sorted(df.columns[1:])),
        (3, "net sum", "1", 1),
    ]


@pytest.mark.parametrize(
    ("keys", "measures", "complaint"),
    [
        (["digit"], ["price"], "rename"),
        (["name"], ["name"], "not numeric"),
        (["name"], ["absent"], "not numeric"),
        (["name"], [], "at least one"),
    ],
)
def test_rejects_invalid_keys_and_measures(spark, keys, measures, complaint):
    df = frame(spark, "name string, digit int, price double", [])
    with pytest.raises(ValueError, match=complaint):
        read_digits(df, keys, measures)


def test_legacy_parsing_of_scientific_notation_and_long_integers(spark):
    expected = [
        (0.0005, 5, None, None, None, None, None, None),
        (0.00123, 1, 12, 123, 2, 3, 1, 7),
        (10000.0, 1, 10, 100, 0, 0, 2, 2),
        (100000.0, 1, None, None, None, None, 3, 1),
        (1500000.0, 1, 15, 150, 5, 0, 5, 1),
        (15000000.0, 1, 15, None, 5, None, 1, 8),
        (123000000.0, 1, 12, 123, 2, 3, None, None),
        (2147483647.0, 2, 21, 214, 1, 4, 1, 7),
        (2147483648.0, 2, 21, 214, 1, 4, None, None),
    ]
    legacy_df = with_legacy_signature(
        with_signature(make_doubles_df(spark, (row[0] for row in expected)))
    )
    assert (
        collect_sorted_tuples(
            with_dimensions(legacy_df).select("value", *DIGIT_COLUMNS)
        )
        == expected
    )
