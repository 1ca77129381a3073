"""Shared SQL fragments for the jobs' DuckDB reference queries.

They follow the definitions as directly as possible and share no code with the jobs: digits are
parsed from formatted strings, histograms use a dense grid, and nothing is optimised for speed. Each
constant and function provides a complete query or expression that can be nested in others.
"""

VALID_QUOTES = "SELECT * FROM quotes WHERE close > 0 AND NOT isnan(close)"

CURRENT_QUOTES = """
    SELECT * FROM quotes
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY fetched_at DESC, quote_id DESC) = 1
"""

BENFORD_DISTRIBUTION = """
    SELECT 'd1' AS dimension, d::INT AS digit, log10(1 + 1 / d) AS expected_p FROM range(1, 10) t(d)
    UNION ALL SELECT 'd12', d::INT, log10(1 + 1 / d) FROM range(10, 100) t(d)
    UNION ALL SELECT 'd123', d::INT, log10(1 + 1 / d) FROM range(100, 1000) t(d)
    UNION ALL SELECT 'd2', (d % 10)::INT, sum(log10(1 + 1 / d))
              FROM range(10, 100) t(d) GROUP BY 2
    UNION ALL SELECT 'd3', (d % 10)::INT, sum(log10(1 + 1 / d))
              FROM range(100, 1000) t(d) GROUP BY 2
    UNION ALL SELECT 'oct1', d::INT, ln(1 + 1 / d) / ln(8) FROM range(1, 8) t(d)
    UNION ALL SELECT 'hex1', d::INT, ln(1 + 1 / d) / ln(16) FROM range(1, 16) t(d)
"""

DIMENSION_ORDER = ["d1", "oct1", "hex1", "d12", "d2", "d3", "d123"]

BAND = """CASE WHEN mad < 0.006 THEN 'Conforms to Benford' WHEN mad < 0.012 THEN 'Slight deviation'
               WHEN mad < 0.015 THEN 'Marginal deviation' ELSE 'Significant deviation' END"""

GRADE = """CASE WHEN mad >= 0 AND mad < 0.007 THEN 'Close conformity (highly natural)'
                WHEN mad >= 0.007 AND mad < 0.015 THEN 'Acceptable (natural)'
                WHEN mad IS NOT NULL THEN 'Nonconformity (unnatural)' END"""


def first_digit(value: str, precision: int = 15) -> str:
    """Return SQL for the first digit of a double rounded to ``precision`` significant digits."""
    return f"left(printf('%.{precision - 1}e', {value}), 1)::INT"


def digit_string_sql(value: str) -> str:
    """Return SQL for the digit string of a double."""
    formatted = f"printf('%.14e', {value})"
    significand = f"rtrim(replace(left({formatted}, 16), '.', ''), '0')"
    exponent = f"substr({formatted}, 18)::INT"
    return f"rpad({significand}, greatest(length({significand}), {exponent} + 1)::INT, '0')"


def exact_digit_string_sql(value: str) -> str:
    """Return SQL for the digit string of an integer or decimal."""
    trimmed = rf"regexp_replace({value}::VARCHAR, '(\.\d*?)0+$', '\1')"
    return f"ltrim(replace({trimmed}, '.', ''), '0')"


def unpivot_measures_sql(
    query: str, measures: tuple[str, ...] = ("close", "volume")
) -> str:
    """Return SQL that unpivots ``measures`` to one row per usable value, with its digit string."""
    unpivoted = " UNION ALL ".join(
        f"SELECT *, '{name}' AS measure, {name}::DOUBLE AS value FROM ({query})"
        for name in measures
    )
    return f"""SELECT *, {digit_string_sql("value")} AS digits, {first_digit("value")} AS first_digit
               FROM ({unpivoted}) WHERE value > 0 AND isfinite(value)"""


def extract_digits_sql(query: str) -> str:
    """Return SQL that adds the seven digit dimensions, extracted from the ``digits`` column."""
    return f"""
        SELECT *, left(digits, 1)::INT AS d1,
               CASE WHEN length(digits) >= 2 THEN left(digits, 2)::INT END AS d12,
               CASE WHEN length(digits) >= 3 THEN left(digits, 3)::INT END AS d123,
               TRY_CAST(substr(digits, 2, 1) AS INT) AS d2,
               TRY_CAST(substr(digits, 3, 1) AS INT) AS d3,
               left(to_base(TRY_CAST(digits AS BIGINT), 8), 1)::INT AS oct1,
               ('0x' || left(to_base(TRY_CAST(digits AS BIGINT), 16), 1))::INT AS hex1
        FROM ({query})"""


def unpivot_digits_sql(query: str, keys: str) -> str:
    """Return SQL that unpivots ``extract_digits_sql`` output to one row per non-null digit."""
    return f"""
        SELECT * FROM (SELECT {keys}, {", ".join(DIMENSION_ORDER)} FROM ({query}))
        UNPIVOT (digit FOR dimension IN ({", ".join(DIMENSION_ORDER)}))"""


def dense_bins_sql(query: str, keys: str) -> str:
    """Return SQL for all 1,041 histogram bins per group of ``extract_digits_sql`` output."""
    return f"""
        SELECT *, n * expected_p AS expected FROM (
            SELECT {keys}, dimension, digit, observed,
                   (sum(observed) OVER (PARTITION BY {keys}, dimension))::BIGINT AS n, expected_p
            FROM (
                SELECT {keys}, dimension, digit, sum(seen)::BIGINT AS observed FROM (
                    SELECT *, 1 AS seen FROM ({unpivot_digits_sql(query, keys)})
                    UNION ALL
                    SELECT {keys}, dimension, digit, 0
                    FROM (SELECT DISTINCT {keys} FROM ({query})), ({BENFORD_DISTRIBUTION}))
                GROUP BY ALL)
            JOIN ({BENFORD_DISTRIBUTION}) USING (dimension, digit))"""


def chi_square_p_value_sql(chi_stat: str, dof: str) -> str:
    """Return SQL for the chi-square p-value: a finite sum, plus erfc for odd degrees of freedom."""
    x = f"({chi_stat} / 2)"

    def sum_terms(num_terms: str, offset: str) -> str:
        term = f"exp(-{x} + (j + {offset}) * ln({x}) - lgamma(j + {offset} + 1))"
        return f"coalesce(list_sum(list_transform(range({num_terms}), lambda j: {term})), 0)"

    continued_fraction = (
        f"list_reduce(range(80, 0, -1), lambda f, j: sqrt({x}) + j / 2 / f, sqrt({x}))"
    )
    erfc = f"IF({x} < 4, 1 - {sum_terms('60', '0.5')}, exp(-{x}) / sqrt(pi()) / {continued_fraction})"
    upper_tail = (
        f"{sum_terms(f'{dof} // 2', f'{dof} % 2 / 2')} + IF({dof} % 2 = 1, {erfc}, 0)"
    )
    is_defined = f"{chi_stat} >= 0 AND NOT isnan({chi_stat}) AND {dof} >= 1"
    return f"""CASE WHEN ({is_defined}) IS NOT TRUE THEN NULL
                    WHEN {chi_stat} = 0 THEN 1
                    WHEN isinf({chi_stat}) THEN 0
                    ELSE list_transform([{upper_tail}], lambda p: IF(p < 1e-300, 0, p))[1] END"""


def goodness_of_fit_sql(query: str, keys: str) -> str:
    """Return SQL for the seven goodness-of-fit tests per group of ``extract_digits_sql`` output."""
    return f"""
        SELECT {keys}, dimension, n, k, k - 1 AS df, chi_stat,
               {chi_square_p_value_sql("chi_stat", "(k - 1)")} AS p_value, mad
        FROM (
            SELECT {keys}, dimension, n, count(*)::INT AS k,
                   sum((observed - expected) ** 2 / nullif(expected, 0)) AS chi_stat,
                   avg(abs(observed / nullif(n, 0) - expected_p)) AS mad
            FROM ({dense_bins_sql(query, keys)}) GROUP BY ALL)"""


def failures(dimensions: list[str]) -> str:
    """Return SQL that counts the nonconforming grades in the ``dimensions`` columns."""
    return " + ".join(f"({name} LIKE 'N%')::INT" for name in dimensions)


def _case_when_sql(rules: dict[str, str], otherwise: str) -> str:
    cases = (
        f"WHEN {condition} THEN '{outcome}' WHEN ({condition}) IS NULL THEN NULL"
        for outcome, condition in rules.items()
    )
    return f"CASE {' '.join(cases)} ELSE '{otherwise}' END"


_ALL_CLOSE = " AND ".join(f"{name} LIKE 'C%'" for name in DIMENSION_ORDER)
_SECONDARY = failures(DIMENSION_ORDER[1:3])
_NORMAL = failures(DIMENSION_ORDER[3:])

VERDICT = _case_when_sql(
    {
        "Close conformity (highly natural)": _ALL_CLOSE,
        "Severe nonconformity (severely unnatural)": f"d1 LIKE 'N%' AND {_SECONDARY} = 2",
        "Acceptable (natural)": f"d1 NOT LIKE 'N%' AND {_SECONDARY} < 2 AND {_NORMAL} < 3",
    },
    otherwise="Nonconformity (unnatural)",
)


def verdicts_from_tests_sql(tests_query: str, keys: str, grade: str = GRADE) -> str:
    """Return SQL for the verdict per group of ``goodness_of_fit_sql`` output."""
    grade_columns = (
        f"max({grade}) FILTER (dimension = '{name}') AS {name}"
        for name in DIMENSION_ORDER
    )
    grade_letters = " || ".join(
        f"coalesce(left({name}, 1), '-')" for name in DIMENSION_ORDER
    )
    return f"""
        SELECT {keys}, n, mad_1, {grade_letters} AS grades, {VERDICT} AS final_grade
        FROM (
            SELECT {keys}, max(n) AS n, max(mad) FILTER (dimension = 'd1') AS mad_1,
                   {", ".join(grade_columns)}
            FROM ({tests_query}) GROUP BY ALL)"""


def verdicts(query: str, keys: str) -> str:
    """Return SQL for the verdict per group, computed from the ``digits`` column."""
    return verdicts_from_tests_sql(
        goodness_of_fit_sql(extract_digits_sql(query), keys), keys
    )


def first_digit_bins_sql(query: str, keys: str) -> str:
    """Return SQL for the nine histogram bins of the ``first_digit`` column per group."""
    return f"""
        SELECT {keys}, digit::INT AS digit, count(first_digit) AS n,
               count(*) FILTER (first_digit = digit) AS observed,
               avg((first_digit = digit)::INT) AS share, log10(1 + 1 / digit) AS p
        FROM ({query}), range(1, 10) t(digit) GROUP BY {keys}, t.digit"""


def first_digit_stats_sql(query: str, keys: str) -> str:
    """Return SQL for the chi-square statistic and MAD of the ``first_digit`` column per group."""
    return f"""
        SELECT {keys}, n, sum((observed - n * p) ** 2 / nullif(n * p, 0)) AS chi_stat,
               avg(abs(share - p)) AS mad
        FROM ({first_digit_bins_sql(query, keys)}) GROUP BY ALL"""


def with_sector_sql(query: str) -> str:
    """Return SQL that adds each symbol's exchange and sector to ``query``."""
    return f"""
        SELECT r.*, coalesce(exchange, 'unknown') AS exchange, coalesce(sector, 'unknown') AS sector
        FROM ({query}) r LEFT JOIN listings USING (symbol)"""


SERIES = "symbol, measure"
QUOTE_VALUES = unpivot_measures_sql(VALID_QUOTES)
QUOTE_DIGITS = extract_digits_sql(QUOTE_VALUES)
QUOTE_BINS = dense_bins_sql(QUOTE_DIGITS, SERIES)
QUOTE_TESTS = goodness_of_fit_sql(QUOTE_DIGITS, SERIES)
YEARLY_VALUES = f"SELECT *, year(date)::INT AS quote_year FROM ({QUOTE_VALUES})"
VOLUMES = f"SELECT * FROM ({YEARLY_VALUES}) WHERE measure = 'volume'"

TRADE_AMOUNTS = f"""
    SELECT *, left(digits, 1)::INT AS first_digit, coalesce(exchange, 'unknown') AS venue
    FROM (SELECT DISTINCT *, {exact_digit_string_sql("amount")} AS digits FROM trades WHERE amount > 0)
"""

TRADE_VALUES = " UNION ALL ".join(
    f"""SELECT DISTINCT trade_id, broker_id, '{name}' AS measure,
               {exact_digit_string_sql(name)} AS digits
        FROM trades WHERE {name} > 0""" for name in ("shares", "amount")
)

EVENT_VALUES = unpivot_measures_sql(
    "SELECT event_type, ts::DATE AS event_day, value AS v FROM events", ("v",)
)
