"""Small versions of all input tables, covering the edge cases their schemas allow.

All data is synthetic, including the corrupt downloads. Keys are skewed: one symbol, one broker and
one label each account for about a third of their table, and some rows have hundreds of duplicates.
"""

import datetime as dt
import math
import random
from decimal import Decimal

from digitlens.dimensions import DIMENSIONS
from digitlens.functions.text import CHINESE_NAMES
from tests.support import write_table

HOT_SYMBOL = "ZOQFUND"
SYMBOLS = [
    HOT_SYMBOL,
    "ACME",
    "acme",
    "ACME ",
    " LEAD",
    'Q"T,1',
    "Ünï",
    "～",
    "😀",
    "FLAT",
    "FAKE",
    "STRAY",
]

EDGE_CASE_DOUBLES = [
    None,
    0.0,
    -1.5,
    math.nan,
    math.inf,
    -math.inf,
    2.9999999999999996,
    5.0,
    1e19,
    1e-4,
]
EDGE_CASE_DOUBLES += [
    999.9999999999999,
    99999999999.9999,
    1.5e7,
    2.0**63,
    2.0**31,
    1e-120,
    1.25e120,
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-3.5",
    "0.0001",
    "5",
    "1000",
    "199999999999999.9999",
    "9" * 20 + ".9999",
]
EDGE_CASE_MADS = [
    "0",
    "0.007",
    "0.015",
    "0.0100",
    "5e-04",
    " 0.0081 ",
    "-0.002",
    "NaN",
    "nan",
    "NA",
    "",
]
EDGE_CASE_MADS += [
    None,
    "0,0071",
    "1.2%",
    "Infinity",
    "1e999",
    ".5",
    "0.002d",
    "0.002\n",
    "+0.00051",
]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "成交量",
    "back\\slash\\",
    "#hash",
]
EDGE_CASE_LABELS += ["two\nlines", "two\r\nlines", "cr\rhere", "null", '""', "tab\t"]
EDGE_CASE_BODIES = [None, "", "<html>"]
EDGE_CASE_LINES = [
    "",
    " ",
    "Date,again",
    "2021-02-30,1,1,1,1,1,1",
    "2021-2-3,1,1,1,1,1,1",
    "03/04/2011,1,1,1,1,1,1",
    "2021-03-01,1,1,1",
    "2021-03-01,1,1,1,1,1,1,",
    '"2021-03-01",1,1,1,1,1,1',
    " 2021-03-02 , 1.5 ,NaN,Infinity,+2.5e1,n/a,12K",
    "2021-03-03,,null,-1,10.,0x1F,1d",
    "2021-03-04,1,1,1,0,1,100",
    "2021-03-05,1,1,1,\t7,1,100",
    "1999-12-31,1,1,1,9,1,100",
    "2000-01-01,1,1,1,.5,1,1.5e+07",
]


def _maybe_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_quotes(rng):
    rows = []

    def add_quote(symbol, date, close, volume):
        delay_days = _maybe_edge_case(rng, 0.05, [40, 400, 4000], 0)
        fetched_at = dt.datetime.combine(
            date + dt.timedelta(delay_days), dt.time(rng.choice([0, 22]))
        )
        high, low = (
            _maybe_edge_case(rng, 0.1, EDGE_CASE_DOUBLES, close) for _ in range(2)
        )
        bar = {"date": date, "high": high, "low": low, "close": close, "volume": volume}
        rows.append(
            dict(bar, quote_id=2**40 - len(rows), symbol=symbol, fetched_at=fetched_at)
        )

    for symbol in SYMBOLS:
        start = dt.date(rng.choice([1999, 2014, 2019]), 8, 20)
        for day in range(280):
            for _ in range(
                5 if symbol == HOT_SYMBOL else _maybe_edge_case(rng, 0.1, [2], 1)
            ):
                close, volume = round(10 ** rng.uniform(-1, 3), 2), int(
                    10 ** rng.uniform(1, 7)
                )
                if symbol == "FLAT":
                    close, volume = 7.0, 100
                if symbol == "FAKE" or symbol == "ACME" and day > 133:
                    volume = rng.randrange(5000, 9999)
                bar = (
                    _maybe_edge_case(rng, 0.06, EDGE_CASE_DOUBLES, float(v))
                    for v in (close, volume)
                )
                add_quote(symbol, start + dt.timedelta(day), *bar)
    for day, close in enumerate([12.5, 1260.0, 12.7, 0.0128, 12.9, 1300.0], start=1):
        add_quote("SLIPS", dt.date(2021, 3, day), close, 100.0)
    add_quote("ONCE", dt.date(2025, 12, 24), 3.0, None)
    add_quote("NEVER", dt.date(2025, 12, 1), math.nan, 100.0)
    add_quote("ENDLESS", dt.date(2020, 1, 1), math.inf, 100.0)
    add_quote("", dt.date(2020, 1, 1), 12.5, 1e19)
    rows += rng.sample(rows, 80) + [rows[3]] * 300
    rng.shuffle(rows)
    return rows


def _generate_listings(rng):
    successors = {
        "ACME": "acme",
        "acme": "ACME ",
        "ACME ": "acme",
        "FLAT": "FLAT",
        "FAKE": "STRAY",
    }
    successors |= {f"CHAIN{i}": f"CHAIN{i + 1}" for i in range(20)}
    successors |= {"CHAIN20": "～", "😀": "CHAIN7", "UNQUOTED": "STRAY"}
    sectors = ["energy", "energy", "mining ", None]
    return [
        {
            "symbol": symbol,
            "exchange": rng.choice(["NORTH", "SOUTH", None, "unknown"]),
            "sector": "alone" if symbol == "Ünï" else rng.choice(sectors),
            "currency": rng.choice(["AAA", "AAA", "BBB", "CCC", None]),
            "watched": {"acme": False, "FLAT": None}.get(symbol, True),
            "successor": successors.get(symbol),
        }
        for symbol in dict.fromkeys([*SYMBOLS[:-1], *successors])
    ]


def _generate_downloads(rng):
    for download_id in range(36):
        lines = [
            f"{dt.date(rng.choice([2014, 2019]), 9, 1) + dt.timedelta(day)},1,2,0.5,"
            f"{10 ** rng.uniform(0, 3):.2f},1,{rng.randrange(10**6)}"
            for day in range(rng.randrange(40))
        ]
        lines = [
            "Date,Open,High,Low,Close,Adjusted,Volume",
            *lines,
            *rng.sample(EDGE_CASE_LINES, 6),
        ]
        symbol = rng.choice([HOT_SYMBOL] * 4 + SYMBOLS)
        yield {
            "download_id": download_id,
            "symbol": symbol,
            "fetched_at": dt.datetime(2025, 1, rng.randint(1, 4)),
            "error": _maybe_edge_case(
                rng, 1 if symbol == "ACME" else 0.3, ["", f"no\n{download_id}"], None
            ),
            "body": _maybe_edge_case(
                rng, 0.2, EDGE_CASE_BODIES, rng.choice(["\n", "\r\n"]).join(lines)
            ),
        }


def _generate_price_frames(rng):
    dates = [None, dt.date(1999, 12, 31), dt.date(2000, 1, 1), dt.date(2019, 9, 9)]
    for frame_id, symbol in enumerate(SYMBOLS):
        bars = [
            {
                "date": rng.choice(dates),
                "close": close,
                "volume": rng.choice([None, -1, 2**62 + 1]),
            }
            for close in EDGE_CASE_DOUBLES
        ]
        yield {
            "frame_id": frame_id,
            "symbol": symbol,
            "bars": [[*bars, None], None, []][frame_id % 3],
        }


def _generate_summaries(rng):
    dimension_aliases = [[dim.name] for dim in DIMENSIONS]
    for name, dimension in CHINESE_NAMES.items():
        dimension_aliases[DIMENSIONS.index(dimension)] += [
            name,
            name.replace("制", "ᑴ"),
        ]
    for label in EDGE_CASE_LABELS + [f"series {i}" for i in range(60)] + ["hot"] * 36:
        max_mad = rng.choice([0.006, 0.018, 0.06])
        for aliases in dimension_aliases + rng.sample(dimension_aliases, 1):
            yield {
                "label": label,
                "dimension": _maybe_edge_case(
                    rng, 0.03, [None, "d1", aliases[0] + " "], rng.choice(aliases)
                ),
                "n": rng.choice([None, 0, 500, 10**12]),
                "chi_stat": _maybe_edge_case(
                    rng, 0.3, EDGE_CASE_DOUBLES, 10 ** rng.uniform(-3, 3.6)
                ),
                "df": rng.choice([None, -1, 0, 1, 2, 8, 9, 89, 899]),
                "mad": _maybe_edge_case(
                    rng, 0.12, EDGE_CASE_MADS, f"{rng.uniform(0, max_mad):.4f}"
                ),
                "remark": rng.choice([None, 'one, "two"\nthree\\']),
                "received_at": dt.datetime(2025, rng.randint(1, 3), 1),
            }


def _generate_trades(rng):
    rows = []
    for trade_id in range(2400):
        broker_id = rng.choice([1] * 5 + [None, -7, 2**40, *range(2, 10)])
        base_amount = (
            10 ** rng.uniform(0, 4)
            if broker_id in (1, 2, 3, 4)
            else rng.randrange(470, 500)
        )
        traded_at = dt.datetime(2025, 3, 28) + dt.timedelta(
            minutes=10 * rng.randrange(600)
        )
        amount = Decimal(
            _maybe_edge_case(rng, 0.1, EDGE_CASE_AMOUNTS, f"{base_amount:.2f}")
        )
        trade = {
            "trade_id": trade_id,
            "symbol": rng.choice(SYMBOLS[:3]),
            "broker_id": broker_id,
            "exchange": (
                rng.choice(["NORTH", "north", None, "unknown"])
                if trade_id
                else "LONELY"
            ),
            "shares": _maybe_edge_case(
                rng, 0.3, [None, 0, -100, 7, 100, 2**63 - 1], rng.randrange(9999)
            ),
            "amount": _maybe_edge_case(rng, 0.02, [None], amount),
            "traded_at": traded_at,
            "received_at": traded_at
            + dt.timedelta(seconds=rng.choice([-5, 1, 3600, 3601, 10**6])),
        }
        rows.append(trade)
    rows.append({**rows[1], "trade_id": -1, "broker_id": 99, "shares": 300})
    return rows + rng.sample(rows, 60) + [rows[5]] * 200


def _generate_digit_laws():
    laws = {
        ("partial", "d1"): {0: 0.1, 1: 0.5, 2: 0.0, 3: None, 4: 0.9},
        ("one bin", "d3"): {0: 1.0},
        ("impossible", "oct1"): {8: 0.5, -1: 0.25, 5000: 0.25},
        ("ruled out", "d2"): {0: 0.0, 5: -0.1},
        ("unstated", "d12"): {10: None},
        ("partial", "d9"): {1: 1.0},
        ("flat", "d123"): dict.fromkeys(range(100, 1000), 1 / 900),
    }
    for (law, dimension), bins in laws.items():
        for digit, p in bins.items():
            yield {"law": law, "dimension": dimension, "digit": digit, "expected_p": p}


def _generate_fx_rates(rng):
    day_offsets = {"AAA": rng.sample(range(7600), 500), "BBB": [5700, 5701, 5750]}
    rows = [
        {
            "currency": currency,
            "fixed_on": dt.date(1999, 3, 1) + dt.timedelta(day),
            "rate": _maybe_edge_case(
                rng, 0.2, [*EDGE_CASE_DOUBLES, 1e300, 1e-290], rng.uniform(0.1, 9)
            ),
        }
        for currency in day_offsets
        for day in day_offsets[currency]
    ]
    return rows + rows[::7]


def write_edge_case_tables(folder, seed=7):
    """Write all input tables into ``folder`` and return its path."""
    rng = random.Random(seed)

    def generate_double():
        return _maybe_edge_case(rng, 0.2, EDGE_CASE_DOUBLES, 10 ** rng.uniform(-3, 17))

    audit_keys = [
        (symbol, year)
        for symbol in SYMBOLS
        for year in (1999, 2000, 2014, 2015, 2019, 2020)
    ]
    midnight = dt.datetime(2024, 1, 2)
    tables = {
        "quotes": _generate_quotes(rng),
        "listings": _generate_listings(rng),
        "downloads": _generate_downloads(rng),
        "price_frames": _generate_price_frames(rng),
        "mad_summaries": _generate_summaries(rng),
        "trades": _generate_trades(rng),
        "digit_laws": _generate_digit_laws(),
        "fx_rates": _generate_fx_rates(rng),
        "audits": [
            {
                "audit_id": audit_id,
                "symbol": symbol,
                "audit_year": year,
                "reviewed_on": dt.date(2025, 1, rng.randint(1, 2)),
                "fabricated": rng.choice([True, False, None]),
            }
            for audit_id, (symbol, year) in enumerate(audit_keys * 2)
        ],
        "events": [
            {
                "ts": rng.choice(
                    [None, midnight, midnight - dt.timedelta(microseconds=1)]
                ),
                "event_type": rng.choice([None, "click", "Click", ""]),
                "value": generate_double(),
            }
            for _ in range(600)
        ],
        "lineitem": [
            {
                "l_suppkey": rng.choice([None, 1, 2]),
                "l_quantity": float(rng.randint(0, 50)),
                "l_extendedprice": generate_double(),
                "l_discount": rng.choice([0.0, 0.04, 0.1]),
                "l_tax": 0.0,
            }
            for _ in range(300)
        ],
        "orders": [{"o_totalprice": generate_double()} for _ in range(200)],
        "customer": [{"c_acctbal": -5.0}, {"c_acctbal": 5.0}],
        "supplier": [{"s_acctbal": None}],
        "part": [{"p_retailprice": value} for value in EDGE_CASE_DOUBLES],
        "documents": [{"n_chars": count} for count in (None, 0, 9, 10, 1200)],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)
