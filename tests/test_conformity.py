"""Tests for digit distributions, goodness-of-fit statistics, grades and verdict rules."""

import math
from collections import Counter
from itertools import product

import pytest

from digitlens import digit_tests, verdicts
from digitlens.dimensions import D1, D2, D3, DECISIVE_DIMENSIONS, DIMENSIONS, HEX1
from digitlens.functions import grades
from digitlens.functions.statistics import chi_square_tail
from digitlens.functions.text import caption, format_p_value
from digitlens.operators.conformity import goodness_of_fit
from digitlens.plans.legacy import legacy_severity
from digitlens.plans.reports import base_comparison, decimal_report
from digitlens.sources.tables import read_table
from tests.support import assert_same_rows, frame, collect_sorted_tuples


def test_distributions_sum_to_one_and_match_published_values():
    for dimension in DIMENSIONS:
        assert math.fsum(dimension.probabilities) == pytest.approx(1, abs=1e-13)
    first_probabilities = [dim.probabilities[0] for dim in (D1, D2, D3, HEX1)]
    assert first_probabilities == pytest.approx(
        [0.301029996, 0.119679269, 0.101784365, 0.25]
    )


def test_chi_square_tail(spark):
    cases = [
        (0.0, 8, 1.0),
        (15.507, 8, 5.000521928e-02),
        (16.919, 9, 4.999964085e-02),
        (899.0, 899, 4.937276642e-01),
        (100.0, 8, 4.269159205e-18),
        (1380.0, 2, math.exp(-690)),
        (1384.0, 2, 0.0),
        (1e308, 1, 0.0),
        (math.inf, 8, 0.0),
        (1.0, 2**31 - 1, 1.0),
        *((chi_stat, 8, None) for chi_stat in (None, math.nan, -1.0)),
        *((1.0, dof, None) for dof in (None, 0)),
    ]
    cases_df = frame(spark, "chi_stat double, df int, known double", cases)
    for expected_p, p in cases_df.select("known", chi_square_tail()).collect():
        assert p == (
            None if expected_p is None else pytest.approx(expected_p, rel=1e-9, abs=0)
        )


def test_known_series_get_expected_verdicts_and_statistics(spark):
    fibonacci = [1, 1]
    while len(fibonacci) < 40:
        fibonacci.append(sum(fibonacci[-2:]))
    series = {
        "constant": [777] * 100,
        "counting": range(100, 1000),
        "doubling": [2**power for power in range(1, 63)]
        + [3**power for power in range(1, 40)],
        "fibonacci": fibonacci,
        "growth": [int(10 ** (3 + 12 * (i + 0.5) / 10007)) for i in range(10007)],
        "small": range(1, 51),
    }
    rows = [(name, value) for name, values in series.items() for value in values]
    df = frame(spark, "name string, figure bigint", rows)
    actual = {row.name: row for row in verdicts(df, ["name"], ["figure"]).collect()}
    assert (actual["constant"].grades, actual["constant"].final_grade) == (
        "NNNNNNC",
        grades.SEVERE,
    )
    assert (actual["counting"].grades, actual["counting"].final_grade) == (
        "NNNCACC",
        grades.SEVERE,
    )
    assert actual["fibonacci"].grades == "NNAANNC"
    assert actual["fibonacci"].final_grade == grades.NONCONFORMING
    assert (actual["growth"].grades, actual["growth"].final_grade) == (
        "CCCCCCC",
        grades.CLOSE,
    )
    assert (actual["small"].grades, actual["small"].final_grade) == (
        "NNNAA--",
        grades.SEVERE,
    )

    stats = {
        row.name: row for row in digit_tests(df, ["name"], ["figure"], [D1]).collect()
    }
    assert stats["counting"].chi_stat == pytest.approx(361.5285, abs=1e-4)
    assert stats["fibonacci"].mad == pytest.approx(0.018227, abs=1e-6)


def test_counters_and_histograms_produce_same_statistics(spark, awkward_dir):
    quotes_df = read_table(spark, awkward_dir, "quotes")
    histogram_stats_df = digit_tests(quotes_df, ["symbol"], ["close", "volume"])
    counter_stats_df = digit_tests(
        quotes_df, ["symbol"], ["close", "volume"], DECISIVE_DIMENSIONS
    )
    assert_same_rows(counter_stats_df, histogram_stats_df.filter("dimension <> 'd123'"))


def test_empty_grouping_keys_treat_table_as_one_series(spark):
    df = frame(spark, "price double", [(777.0,)] * 3)
    assert collect_sorted_tuples(
        verdicts(df, [], ["price"]).select("measure", "n")
    ) == [("price", 3)]


def test_chi_square_retains_precision_for_trillions_of_values(spark):
    counts = [
        round(3e12 * p) + 10**5 * (digit - 5)
        for digit, p in enumerate(D1.probabilities, 1)
    ]
    rows = [("d1", digit, count) for digit, count in enumerate(counts, 1)]
    histogram_df = frame(spark, "dimension string, digit int, observed bigint", rows)
    n = sum(counts)
    expected = sum(
        (count - n * p) ** 2 / (n * p) for count, p in zip(counts, D1.probabilities)
    )
    assert goodness_of_fit(histogram_df, []).first().chi_stat == pytest.approx(
        expected, rel=1e-9
    )


def test_band_and_severity_at_mad_thresholds(spark):
    expected = [
        (0.0, "Conforms to Benford", 0, 2),
        (0.0005, "Conforms to Benford", 0, 2),
        (0.00051, "Conforms to Benford", 0, 0),
        (0.006, "Slight deviation", 0, 0),
        (0.007, "Slight deviation", 1, 1),
        (0.01, "Slight deviation", 1, 2),
        (0.012, "Marginal deviation", 1, 1),
        (0.015, "Significant deviation", 2, 2),
        (None, None, None, None),
    ]
    mad_df = frame(spark, "mad double", [row[:1] for row in expected])
    assert (
        collect_sorted_tuples(
            mad_df.select("mad", grades.band(), grades.severity(), legacy_severity())
        )
        == expected
    )


def verdicts_by_grades(spark, grade_strings):
    df = frame(
        spark, "grades string", [(grade_string,) for grade_string in grade_strings]
    )
    return dict(df.select("grades", grades.verdict()).collect())


def test_verdicts_of_all_complete_grade_strings(spark):
    actual = verdicts_by_grades(spark, map("".join, product("CAN", repeat=7)))
    assert Counter(actual.values()) == {
        grades.CLOSE: 1,
        grades.ACCEPTABLE: 1151,
        grades.NONCONFORMING: 954,
        grades.SEVERE: 81,
    }
    assert actual["ANCNNCC"] == grades.ACCEPTABLE
    assert (
        actual["CNNCCCC"]
        == actual["CCCNNNC"]
        == actual["NNCCCCC"]
        == grades.NONCONFORMING
    )


def test_verdict_is_null_only_when_required_grades_are_missing(spark):
    expected = {
        "CCCCC--": None,
        "ACCCCC-": None,
        "N-NCCCC": None,
        "-------": None,
        "NCCCC--": grades.NONCONFORMING,
        "CNN----": grades.NONCONFORMING,
        "NNN----": grades.SEVERE,
    }
    assert verdicts_by_grades(spark, expected) == expected


def test_formats_p_values_and_captions(spark):
    rows = [(1234.567, 4.269159205e-18, 0.01239), (3.0, 1e-4, 0.1), (None, None, None)]
    stats_df = frame(spark, "chi_stat double, p_value double, mad double", rows)
    assert collect_sorted_tuples(
        stats_df.select(format_p_value("p_value", 6), caption())
    ) == [
        ("0.000100", "chi2=3.00 p=0.0001 MAD=0.1000"),
        ("4.269159e-18", "chi2=1234.57 p=4.269159e-18 MAD=0.0124"),
        (None, None),
    ]


@pytest.mark.parametrize("report", [decimal_report, base_comparison])
def test_chart_data_is_sorted_in_domain_order(spark, tiny_dir, report):
    rows = report(spark, tiny_dir).collect()
    for prev_row, row in zip(rows, rows[1:]):
        assert row.x == (prev_row.x + 1 if row[:3] == prev_row[:3] else 1)
