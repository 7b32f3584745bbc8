"""Small raw tables dense in edge cases: nulls, ties, duplicates, boundary values and malformed text.

All names, codes and responses here, including the corrupted ones, are synthetic test data.
"""

import json
import random
from datetime import date, timedelta

CODES = range(1, 25)
EDGE_CASE_CODES = (None, 0, -7, 999, 2**62)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    "null",
    "NaN",
    "\u3000wide\u2003",
    "line\nbreak",
    "cr\r\nlf",
    'say "so", twice',
    "back\\slash\\",
    "#hash",
    "o'neil-ÉCOLE_2b",
    "😀" * 20,
    "x" * 21,
    "é" * 600,
    "\u200bzero width",
)
EDGE_CASE_DATES = (
    None,
    "",
    "N/A",
    "soon",
    "2024-02-30",
    "2023-02-29",
    "0000-00-00",
    "0000-01-01",
    "2024-2-1",
    "05-02-2024",
    "05/02/2024",
    "2024-02",
    " 2024-02-01",
    "2024-02-01\n",
    "2024-02-01T00:00",
    "２０２４-02-01",
    "2035-06-01",
    "1899-12-31",
)
EDGE_CASE_MONTHS = (
    None,
    "",
    "2024-13",
    "2024-1",
    "2024-02-01",
    " 2024-02",
    "0000-01",
    "Q3 FY24",
)
EDGE_CASE_BODIES = (
    None,
    "",
    "<html>",
    "null",
    "12",
    '"text"',
    '[{"data":[1]}]',
    '{"data":[{"date":"01-01-2026"',
    "{'data':[1]}",
    '{"data":[1]} and more',
    "{}",
    '{"data":null}',
    '{"data":[]}',
    '{"data":"[1]"}',
    '{"data":{"date":"x"}}',
    ' {"data":[null,7,{"nav":"1"},{"date":"02-01-2026","nav":3.5}]}\n',
)


def _date_range(start_date: str, end_date: str, step: int) -> list[str]:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [
        str(start + timedelta(offset))
        for offset in range(0, (end - start).days + 1, step)
    ]


FUND_HOUSES = ("Alder Funds", "Birch & Co", "Cedar, Ltd")
MANDATES = ("Large Cap", "Liquid")
INDICES = {"Broad 50": (90, 100, 115), "Cash Rate": (100,)}
RETURNS = (-3, 0, 9, 9, 12, 12, 12.01, 15.55, 40)
YEAR_ENDS = [
    f"{year}-12-{day}" for year in (2020, 2022, 2024, 2025) for day in (23, 24, 31)
]
TRADING_DAYS = _date_range("2023-01-02", "2026-02-20", 17) + YEAR_ENDS
ORDER_DAYS = _date_range("2022-11-01", "2026-01-20", 23)
MONTHS = [f"{year}-{month:02}" for year in (2023, 2024) for month in range(1, 13)]


class RandomValueGenerator(random.Random):
    """Generates mostly typical values, with occasional edge cases."""

    def pick(self, values, edge_cases=(None,), rate=0.06):
        return self.choice(edge_cases if self.random() < rate else values)

    def word(self, *values: str):
        variants = [
            transform(text)
            for text in values
            for transform in (str.lower, str.upper, "\t{}\xa0".format)
        ]
        return self.pick(values, [*variants, *EDGE_CASE_TEXTS], 0.12)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = [
            *rows,
            *self.choices(rows, k=len(rows) // 8),
            *[(None,) * len(rows[0])] * 2,
        ]
        self.shuffle(rows)
        return rows


def _generate_master(rng: RandomValueGenerator) -> list[tuple]:
    pick, word = rng.pick, rng.word
    return [
        (
            code,
            word(*FUND_HOUSES),
            word(f"Scheme {index % 20} with a name of some length"),
            word("Equity", "Debt"),
            word(*MANDATES),
            word("Regular", "Direct"),
            pick(TRADING_DAYS, EDGE_CASE_DATES, 0.3),
            word(*INDICES),
            pick((0, 0.25, 1.5, 1.51, 2.5), (None, -0.4, 2.51, 999.99)),
            pick((0, 5), (None, 5.01)),
            pick((1, 500, 501), (None, 0, -1)),
            pick((1000, 2**31 - 1), (None, 0, -5)),
            word("A. Manager"),
            word("Low", "High"),
            word("EQ01"),
        )
        for index, code in enumerate([*CODES, 1, 2, 3, 30, 31, None, 0, 2**62])
    ]


def _generate_prices(rng: RandomValueGenerator) -> list[tuple]:
    """Generate NAV rows. Scheme 4 has a nearly constant price, and scheme 5 has at most two prices."""
    return [
        (
            rng.pick([code], EDGE_CASE_CODES, 0.02),
            rng.pick([day], EDGE_CASE_DATES),
            rng.pick(
                [10 if code == 4 else rng.randrange(99990, 100010) / 10000],
                (None, 0, -1, 0.0001, 99999.9999),
            ),
        )
        for code in CODES[:12]
        for day in rng.choices(TRADING_DAYS, k=2 if code == 5 else 120)
    ]


def _generate_performance(rng: RandomValueGenerator) -> list[tuple]:
    pick, word = rng.pick, rng.word
    return [
        (
            pick([code], EDGE_CASE_CODES),
            word(f"Scheme {code}"),
            word(*FUND_HOUSES),
            word(*MANDATES),
            word("Regular", "Direct"),
            *(
                pick(RETURNS, (None, None, -999999.99, 999999.99), 0.15)
                for _ in range(5)
            ),
            pick((0.9, 0, -1)),
            pick((0, 0.0001, 1.005, 1.005, -1)),
            pick((1, 2)),
            pick((17.99, 18, 25)),
            pick((-20, 0, 12.5)),
            pick((100, 100, 100.01, 2500.5)),
            pick((1, 2)),
            pick((1, 5, 5, 0, 6)),
            word("Moderate"),
        )
        for code in [*CODES[2:], 3, 4, 40]
    ]


def _generate_transactions(rng: RandomValueGenerator) -> list[tuple]:
    pick, word = rng.pick, rng.word
    transactions = [
        (
            word(*(f"I{number}" for number in range(12))),
            pick(ORDER_DAYS, EDGE_CASE_DATES),
            pick([1] * 8 + [*CODES[:14]], EDGE_CASE_CODES),
            word("SIP", "SIP", "Lumpsum", "Redemption", "Switch"),
            pick((0.01, 500, 25000, 25000.01, 50000), (None, 0, -5, 99999999999.99)),
            word("North", "South", "Zenith"),
            word("Port Town"),
            word("T30", "B30"),
            word("18-25", "56+", "not stated"),
            word("Male", "Female", "Other"),
            pick(
                (0, 4.99, 5, 15, 30, rng.randrange(90000) / 100),
                (None, -1, 99999999.99),
            ),
            word("UPI", "NetBanking", "net-banking"),
            word("Verified", "Pending"),
        )
        for _ in range(1200)
    ]
    # A scheme with no other transactions: one redemption is exactly five times the baseline and one is just above.
    amounts = [*[100] * 12, 500, *[100] * 12, 500.01]
    boundary_redemptions = [
        ("I1", day, 20, "Redemption", amount, *[None] * 8)
        for day, amount in zip(_date_range("2025-01-01", "2025-12-31", 9), amounts)
    ]
    return transactions + boundary_redemptions


def _generate_holdings(rng: RandomValueGenerator) -> list[tuple]:
    """Generate holdings where groups of three schemes hold the same stocks and adjacent groups overlap."""
    pick, word = rng.pick, rng.word
    return [
        (
            pick([code], EDGE_CASE_CODES, 0.02),
            word(f"S{stock}") if code > 6 else f"S{stock}",
            word(f"Stock {stock}"),
            word("Banks", "Energy"),
            pick(
                [(25, 25, 20, 10, 10.01, 0)[stock % 6]], (None, -1, 100, 100.01), 0.04
            ),
            pick((1.5, 20)),
            pick((10, 99), (None, 0)),
            pick([day], EDGE_CASE_DATES, 0.02),
        )
        for code in CODES[:20]
        for day in ("2025-10-31", "2025-12-31")[: 1 + code % 2]
        for stock in range(code // 3 * 2, code // 3 * 2 + 6)
    ]


def _generate_industry_series(rng: RandomValueGenerator) -> dict[str, list[tuple]]:
    pick, word = rng.pick, rng.word
    return {
        "aum_by_fund_house": [
            (
                pick([day], EDGE_CASE_DATES),
                word(house),
                pick((1, 1.05, 1.0501)),
                pick((100000, 0), (None, -1)),
                pick((5, -1)),
            )
            for day in _date_range("2024-03-31", "2025-12-31", 91)
            for house in FUND_HOUSES
        ],
        "monthly_sip_inflows": [
            (
                pick(MONTHS, EDGE_CASE_MONTHS),
                pick((0, 3, 800), (None, -1)),
                pick((1,)),
                2,
                3,
                pick((22, -0.04, 0.35, -3.45)),
            )
            for _ in range(40)
        ],
        "category_inflows": [
            (pick(MONTHS, EDGE_CASE_MONTHS), word(*MANDATES), pick((-5.5, 0, 70)))
            for _ in range(60)
        ],
        "industry_folio_count": [
            (
                pick(MONTHS, EDGE_CASE_MONTHS),
                pick((4, 4.1, 4.1001)),
                1,
                1,
                1,
                pick((1,)),
            )
            for _ in range(20)
        ],
        "benchmark_indices": [
            (pick([day], EDGE_CASE_DATES), word(name), pick(levels, (None, 0, -1)))
            for name, levels in INDICES.items()
            for day in rng.choices(TRADING_DAYS, k=150)
        ],
    }


def _generate_response(rng: RandomValueGenerator, fetch_id: int) -> tuple:
    pick = rng.pick
    records = [
        {
            "date": pick(
                [f"{day}-12-2025" for day in range(22, 32)],
                (None, "", "2025-12-31", "31-02-2025"),
            ),
            "nav": pick(
                ("10.00005", "11", "12.5"),
                (None, "N.A.", "1,204.50", "0", "-2", "0.00004", "1e9"),
                0.25,
            ),
        }
        for _ in range(rng.randrange(1, 7))
    ]
    body = pick([json.dumps({"meta": {}, "data": records})], EDGE_CASE_BODIES, 0.35)
    name = rng.choice(("Same Name", "A/B & C\xa0Fund"))
    return (
        fetch_id,
        rng.choice((*CODES[:9], 999)),
        name,
        "2026-01-05",
        pick((200, 399), (None, 400)),
        body,
    )


def _generate_changes() -> list[tuple]:
    chain = [(1, 101), (101, 102), (102, 103)]
    cycles = [(2, 2), (3, 104), (104, 105), (105, 104)]
    conflicts = [(4, 5), (6, 106), (7, 106), (9, 10), (10, 109)]
    others = [(8, None), (8, 107), (8, 108), (777, 778)]
    requests = [
        ("recode", old_code, new_code)
        for old_code, new_code in chain + cycles + conflicts + others
    ]
    requests += [
        ("Delete", 31, None),
        *(("delete", code, None) for code in (1, 30, 30, 40, 888)),
    ]
    return [
        (change_id, *request, "2026-01-05")
        for change_id, request in enumerate(requests)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of all twelve raw tables, without line numbers."""
    rng = RandomValueGenerator(seed)
    sources = {
        "fund_master": _generate_master(rng),
        "nav_history": _generate_prices(rng),
        "scheme_performance": _generate_performance(rng),
        "investor_transactions": _generate_transactions(rng),
        "portfolio_holdings": _generate_holdings(rng),
        **_generate_industry_series(rng),
    }
    feed = [_generate_response(rng, fetch_id) for fetch_id in range(150)]
    changes = _generate_changes()
    feeds_with_duplicates = {
        "nav_feed": feed + feed[:20],
        "scheme_changes": changes + changes[:3],
    }
    tables = {
        name: rng.with_repeats(rows) for name, rows in sources.items()
    } | feeds_with_duplicates
    tables["investor_transactions"] += [
        (f"I{code}", "2025-12-31", code, "SIP", 1, *[None] * 8) for code in CODES[:9]
    ]
    return tables
