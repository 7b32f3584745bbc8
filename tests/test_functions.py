"""Tests for the SQL expression builders, using Python's string, date and fraction operations as the reference."""

import math
import random
import sys
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.functions import dates, numbers, text
from fundloom.functions.expressions import identifier, literal, is_in
from fundloom.functions.finance import growth_factor
from tests.support import make_df


def evaluate(spark, expression, schema, records):
    return [
        row[0]
        for row in make_df(spark, schema, records).selectExpr(expression).collect()
    ]


def evaluate_on_strings(spark, expression, values):
    return evaluate(spark, expression, "x string", [(value,) for value in values])


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    magnitude = Fraction(math.floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return -magnitude if value < 0 else magnitude


def test_literals_and_identifiers_escape_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "new\nline",
        "${java.version}",
        Decimal("0.1"),
        -3,
        date(2024, 2, 29),
    ]
    column_name = "odd `name`.with dot"
    row = (
        spark.range(1)
        .selectExpr(*map(literal, values), f"1 AS {identifier(column_name)}")
        .first()
    )
    assert list(row)[:-1] == values
    assert row[column_name] == 1


def test_is_in_returns_false_for_empty_list(spark):
    assert evaluate_on_strings(spark, is_in("x", []), ["a"]) == [False]


def test_trim_removes_exactly_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    } - set(separators)
    assert set(text.WHITE_SPACE) == whitespace
    padded = f"{text.WHITE_SPACE}a \t b{text.WHITE_SPACE}"
    assert evaluate_on_strings(
        spark, text.trim_whitespace("x"), [padded, " ", None, "\x1ca"]
    ) == ["a \t b", "", None, "\x1ca"]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("abXYéÉжЖ -_'+2\t\xa0", max_size=12), min_size=20, max_size=40))
def test_title_case_matches_python(spark, words):
    assert evaluate_on_strings(spark, text.to_title_case("x"), words) == [
        word.strip().title() for word in words
    ]


def test_canonical_normalizes_enum_values(spark):
    values = [" sip ", "LUMPSUM", "stp", None]
    assert evaluate_on_strings(
        spark, text.canonical("x", ["SIP", "Lumpsum"]), values
    ) == ["SIP", "Lumpsum", "STP", None]


def test_null_if_missing_matches_only_exact_null_markers(spark):
    values = ["", "NA", "N/A", "NULL", "null", "NaN", None, " NA", "na", "None"]
    assert evaluate_on_strings(spark, text.null_if_missing("x"), values) == [
        None
    ] * 7 + [" NA", "na", "None"]


@pytest.mark.parametrize(
    ("parser", "good", "bad"),
    [
        (
            dates.iso_date,
            "2024-02-01",
            [
                "2024-02-30",
                "2024-2-1",
                " 2024-02-01",
                "2024-02-01\n",
                "0000-01-01",
                "2024",
            ],
        ),
        (
            dates.iso_month,
            "2024-02",
            ["2024-13", "2024-2", "2024-02-01", "2024-02 ", "0000-01"],
        ),
        (
            dates.day_first_date,
            "01-02-2024",
            ["29-02-2023", "1-2-2024", "01/02/2024", "2024-02-01", "01-01-0000"],
        ),
    ],
)
def test_date_parsers_require_valid_date_and_exact_format(spark, parser, good, bad):
    assert evaluate_on_strings(spark, parser("x"), [good, None, "", *bad]) == [
        date(2024, 2, 1)
    ] + [None] * (len(bad) + 2)


def test_parse_date_does_not_treat_iso_dates_as_day_first(spark):
    actual = evaluate_on_strings(
        spark,
        dates.parse_date("x"),
        ["2022-01-03", "05-02-2024", "05/02/2024", "2024-02", "05-02/2024"],
    )
    assert actual == [
        date(2022, 1, 3),
        date(2024, 2, 5),
        date(2024, 2, 5),
        date(2024, 2, 1),
        None,
    ]


def test_mean_avoids_double_rounding(spark):
    df = spark.range(100_001).selectExpr(
        "CAST(if(id < 50000, 0.01, 0) AS decimal(8, 2)) AS x"
    )
    assert df.selectExpr(numbers.mean("x", 8, 2)).first()[0] == 0


def test_percent_change_is_exact_near_rounding_midpoints(spark):
    rng = random.Random(3)
    pairs = [(Decimal(1), Decimal("0.01")), (Decimal(0), Decimal(3))]
    for _ in range(200):
        old = Decimal(rng.randrange(1, 10**17) * 200)
        midpoint = old + old // 200 * rng.randrange(-999, 999, 2) / 100
        pairs += [(midpoint + Decimal(offset) / 100, old) for offset in (-1, 0, 1)]
    schema = "new decimal(24,2), old decimal(24,2)"
    actual = evaluate(spark, numbers.percent_change("new", "old", 28, 2), schema, pairs)
    assert actual == [
        round_half_away_from_zero(100 * (Fraction(new) / Fraction(old) - 1), 2)
        for new, old in pairs
    ]


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    assert (
        evaluate(
            spark,
            numbers.ratio("a", "b", 9, 2),
            "a int, b int",
            [(1, 0), (None, 1), (1, None)],
        )
        == [None] * 3
    )


def solve_growth_factors(spark, cases):
    schema = "payments array<struct<years: double, amount: double>>, value double"
    return evaluate(spark, growth_factor("payments", "value"), schema, cases)


def test_growth_factor_recovers_known_rate(spark):
    rng = random.Random(5)
    schedules = [
        [(1.0, 100.0)],
        [(5.0, 0.01), (0.0, 100.0)],
        [(120.0, 1.0), (1.0, 1e6), (0.003, 1e9)],
    ]
    schedules += [
        [(rng.uniform(1, 6), 500.0)]
        + [(rng.uniform(0, 6), 10 ** rng.uniform(0, 6)) for _ in range(size)]
        for size in range(40)
    ]
    factors = (0.2, 0.97, 1.0, 1.12, 7.0, 99.0)
    cases = [
        (payments, sum(amount * factor**years for years, amount in payments))
        for payments in schedules
        for factor in factors
    ]
    assert solve_growth_factors(spark, cases) == pytest.approx(
        factors * len(schedules), rel=1e-8
    )


def test_growth_factor_is_bounded_and_does_not_overflow(spark):
    old_payments = [(2000.0, 1.0), (1.0, 1.0)]
    actual = solve_growth_factors(
        spark,
        [
            ([(1.0, 1.0)], 0.009),
            ([(1.0, 1.0)], 100.5),
            (old_payments, 1.001**2000 + 1.001),
            (old_payments, 0.5),
        ],
    )
    assert actual == [None, None, pytest.approx(1.001), pytest.approx(0.5)]
