"""Loads and statements shuffle only the rows they need. All test data is synthetic."""

from unittest.mock import patch

import pytest

from fundloom.analytics.market import clean_prices_by_scheme
from fundloom.operators import joins
from fundloom.sources.datasets import NAV_HISTORY
from fundloom.warehouse import layout
from tests.market_rows import cleaned
from tests.support import collect_sorted, make_raw_df


def test_filter_by_keys_prefilters_rows_before_joining_large_key_set(spark):
    df = spark.range(40_000).selectExpr(
        "string(nullif(id % 20000, 1)) AS investor_id", "id"
    )
    selected_df = df.filter("id % 10 = 0")
    with patch.object(layout, "lookup", wraps=layout.lookup) as lookup_spy:
        assert collect_sorted(
            layout.filter_by_keys(df, "investor_id", selected_df)
        ) == collect_sorted(selected_df)
    assert lookup_spy.call_args.args[0].count() < 4100


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_filter_by_keys_is_exact_with_saturated_bloom_filter_and_mixed_key_types(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 2)
    df = spark.range(-3000, 3000).toDF("amfi_code")
    keys_df = spark.range(-3000, 3000, 3).selectExpr(f"CAST(id AS {kind}) AS amfi_code")
    assert collect_sorted(
        layout.filter_by_keys(df, "amfi_code", keys_df)
    ) == collect_sorted(keys_df)
    assert {
        *collect_sorted(layout.filter_by_keys(df, "amfi_code", keys_df, exact=False))
    } >= {*collect_sorted(keys_df)}


def test_clean_prices_by_scheme_matches_generic_cleaner_including_null_codes(spark):
    records = [
        (code, day, nav)
        for nav in (0, 7, 3)
        for code in (1, None)
        for day in ("2024-01-02", "soon", None)
    ]
    actual = collect_sorted(
        clean_prices_by_scheme(make_raw_df(spark, "nav_history", records))
    )
    assert len(actual) == 2 and actual == collect_sorted(
        cleaned(spark, "nav_history", records)
    )
