"""Test reports against hand-calculated results on small datasets, including boundary cases."""

from datetime import date

import pytest

from fundloom.analytics.prices import anchor_date_ranges
from fundloom.plans import audits, feed, holdings, industry, investors, prices
from fundloom.quality.cleaning import clean_folder
from fundloom.quality.rules import MAX_LOGGED_EXAMPLES
from tests.support import listed, collect_sorted, write_raw_file, write_raw_folder


def make_order(
    transaction_date: str, kind: str, amount: float, code: int = 1, **overrides
) -> dict:
    defaults = {
        "investor_id": "I",
        "transaction_date": transaction_date,
        "amfi_code": code,
    }
    return defaults | {"transaction_type": kind, "amount_inr": amount} | overrides


def position(code: int, symbol: str, weight: float, **overrides) -> dict:
    return {
        "amfi_code": code,
        "stock_symbol": symbol,
        "weight_pct": weight,
        "portfolio_date": "2025-12-31",
    } | overrides


def test_redemptions_settle_fifo_and_exclude_later_purchases(spark, tmp_path):
    nav_by_date = {
        "2023-01-01": 10,
        "2023-01-02": 20,
        "2024-01-01": 25,
        "2024-02-01": 5,
        "2024-03-01": 8,
    }
    orders = [
        *[make_order("2023-01-01", "SIP", 50)] * 2,
        make_order("2023-01-02", "Lumpsum", 200),
        # Redeem 12 units: 10 held for exactly 365 days and 2 held for 364 days.
        make_order("2024-01-01", "Redemption", 300),
        # Request 20 units when only 8 remain.
        make_order("2024-02-01", "Redemption", 100),
        make_order("2024-03-01", "SIP", 80),
        make_order("2024-03-01", "Redemption", 8),
        make_order("2024-03-01", "Redemption", 3, code=2),
    ]
    data_dir = write_raw_folder(
        tmp_path,
        nav_history=[
            *((1, nav_date, nav) for nav_date, nav in nav_by_date.items()),
            (2, "2020-01-01", 2),
        ],
        investor_transactions=orders,
        fund_master=[
            {"amfi_code": 1, "exit_load_pct": 1.25},
            {"amfi_code": 1, "exit_load_pct": 4},
        ],
    )
    assert [
        row[1:] for row in collect_sorted(investors.settle_redemptions(spark, data_dir))
    ] == [
        (1, "2024-01-01", "12.0000", "12.0000", "2.0000", "160.00", "0.63"),
        (1, "2024-02-01", "20.0000", "8.0000", "0.0000", "-120.00", "0.00"),
        (1, "2024-03-01", "1.0000", "1.0000", "1.0000", "0.00", "0.10"),
        (2, "2024-03-01", "1.5000", "0.0000", "0.0000", "0.00", None),
    ]


def test_stock_exposure_aggregates_across_latest_portfolios(spark, tmp_path):
    orders = [make_order("2025-01-01", "SIP", 100 * code, code) for code in (1, 2, 3)]
    orders += [
        make_order("2025-01-01", "SIP", 7, 3, investor_id="J"),
        make_order("2025-01-01", "Redemption", 7, investor_id="K"),
    ]
    positions = [
        position(1, "B", 20),
        position(2, "B", 15),
        position(1, "A", 50),
        position(2, "A", 0),
    ]
    data_dir = write_raw_folder(
        tmp_path,
        nav_history=[(code, "2025-01-01", 1) for code in (1, 2, 3)],
        investor_transactions=orders,
        portfolio_holdings=[
            *positions,
            position(1, "OLD", 90, portfolio_date="2025-11-30"),
        ],
    )
    assert collect_sorted(investors.investor_stock_exposure(spark, data_dir)) == [
        ("I", 3, "600.00", 2, "100.00", "50.00", "A", "8.33"),
        ("J", 1, "7.00", 0, "0.00", "0.00", None, None),
    ]


def test_off_calendar_price_does_not_split_gap(spark, tmp_path):
    data_dir = write_raw_folder(
        tmp_path,
        benchmark_indices=[
            (f"2024-01-{day:02}", None, None) for day in (2, 3, 4, 5, 8, 9, 10, 11)
        ],
        nav_history=[
            (1, "2024-01-05", 0),
            *((1, f"2024-01-{day:02}", 1) for day in (3, 3, 6, 9, 10, 20)),
        ],
    )
    assert collect_sorted(prices.check_price_calendar(spark, data_dir)) == [
        (1, "2024-01-04", "2024-01-08", "gap", 3),
        (1, "2024-01-06", "2024-01-06", "off_calendar", 1),
        (1, "2024-01-20", "2024-01-20", "off_calendar", 1),
    ]


def test_signal_requires_full_year_of_history_and_crossover(spark, tmp_path):
    navs = [10] * 11 + [7, 13, 22, 1, 1]
    history = [
        (1, f"{2024 + month // 12}-{month % 12 + 1:02}-15", nav)
        for month, nav in enumerate(navs)
    ]
    # The short moving average is below the long one in December and equal to it in January.
    assert collect_sorted(
        prices.nav_crossover_signals(
            spark, write_raw_folder(tmp_path, nav_history=history)
        )
    ) == [
        (1, "2025-02-01", "entry", "14.0000", "11.0000"),
        (1, "2025-04-01", "exit", "8.0000", "9.5000"),
    ]


def test_price_lookback_is_limited_to_seven_days(spark, tmp_path):
    data_dir = write_raw_folder(
        tmp_path,
        nav_history=[
            (1, "2025-12-24", 80),
            (1, "2024-12-31", 64),
            (1, "2022-12-24", 10),
            (1, "2020-12-23", 5),
        ],
        scheme_performance=[
            {
                "amfi_code": 1,
                "return_1yr_pct": 24,
                "return_3yr_pct": 98.99,
                "return_5yr_pct": 1,
            }
        ],
    )
    rows = collect_sorted(
        prices.verify_published_returns(spark, data_dir),
        "horizon_years",
        "computed_pct",
        "mismatch",
    )
    assert rows == [(1, 25, False), (3, pytest.approx(100), True)]
    assert anchor_date_ranges(date(2024, 2, 29))[1] == (
        date(2023, 2, 21),
        date(2023, 2, 28),
    )


def test_beta_is_two_when_fund_returns_are_twice_benchmark_returns(spark, tmp_path):
    nav_by_day = {1: 10, 2: 12, 3: 99, 4: 9.6}
    data_dir = write_raw_folder(
        tmp_path,
        fund_master=[{"amfi_code": code, "benchmark": "X"} for code in (1, 2)],
        benchmark_indices=[
            ("2024-01-01", "X", 100),
            ("2024-01-02", "X", 110),
            ("2024-01-04", "X", 99),
        ],
        nav_history=[
            (code, f"2024-01-0{day}", nav)
            for code in (1, 2)
            for day, nav in nav_by_day.items()
            if day >= code
        ],
    )
    result_df = prices.fund_versus_benchmark(spark, data_dir)
    assert listed(
        result_df, "amfi_code", "paired_days", "beta", "excess_return_pct"
    ) == [pytest.approx((1, 3, 2, -3))]


def test_weight_at_concentration_limit_is_not_a_breach(spark, tmp_path):
    positions = [
        position(code, symbol, 10, sector="S") for code in (1, 2) for symbol in "AB"
    ]
    positions += [position(1, "C", 10, sector="S"), position(2, "C", 10.01, sector="S")]
    breaches_df = holdings.concentration_breaches(
        spark, write_raw_folder(tmp_path, portfolio_holdings=positions)
    )
    assert collect_sorted(
        breaches_df, "amfi_code", "subject", "weight_pct", "excess_pct"
    ) == [
        (2, "C", "10.01", "0.01"),
        (2, "S", "30.01", "0.01"),
    ]


def test_unverified_kyc_redemptions_are_summed_per_day(spark, tmp_path):
    redemptions = [
        (1, 50_000, "Pending"),
        (2, 25_000, "Pending"),
        (2, 25_000.01, "pending "),
        (3, 90_000, "Verified"),
    ]
    orders = [
        make_order(f"2024-01-0{day}", "Redemption", amount, kyc_status=status)
        for day, amount, status in redemptions
    ]
    breaches_df = investors.kyc_redemption_breaches(
        spark, write_raw_folder(tmp_path, investor_transactions=orders)
    )
    assert listed(breaches_df) == [("I", "2024-01-02", "50000.01", 2, 1)]


def test_cumulative_net_flow_carries_over_months_without_flows(spark, tmp_path):
    orders = [
        make_order("2024-01-31", "SIP", 30),
        make_order("2024-01-01", "Redemption", 10),
        make_order("2024-02-01", "Switch", 99),
    ]
    orders += [
        make_order("2024-03-01", "Redemption", 25),
        make_order("2024-03-01", "SIP", 99, code=2),
    ]
    funds = [{"amfi_code": 1, "fund_house": "H", "sub_category": "S"}]
    data_dir = write_raw_folder(
        tmp_path, investor_transactions=orders, fund_master=funds
    )
    assert collect_sorted(investors.category_net_flows(spark, data_dir)) == [
        ("H", "S", "2024-01-01", "30.00", "10.00", "20.00", "20.00"),
        ("H", "S", "2024-03-01", "0.00", "25.00", "-25.00", "-5.00"),
    ]


def test_tied_fund_houses_share_rank_and_aum_change_spans_missing_snapshot(
    spark, tmp_path
):
    aum_rows = [
        ("03", "A", 20),
        ("03", "B", 20),
        ("03", "C", 10),
        ("06", "B", 5),
        ("09", "A", 25),
        ("09", "B", 50),
    ]
    snapshots = [
        (f"2024-{month}-30", fund_house, None, aum_crore, 1)
        for month, fund_house, aum_crore in aum_rows
    ]
    result_df = industry.aum_market_share(
        spark, write_raw_folder(tmp_path, aum_by_fund_house=snapshots)
    )
    assert [row[3:] for row in collect_sorted(result_df)] == [
        *[("40.00", 1, None), ("40.00", 1, None), ("20.00", 3, None)],
        ("100.00", 1, "-15.00"),
        *[("33.33", 2, "5.00"), ("66.67", 1, "45.00")],
    ]


def test_audit_references_full_offenders_table_when_example_limit_is_exceeded(
    spark, tmp_path
):
    codes = range(100, 100 + 2 * MAX_LOGGED_EXAMPLES)
    positions = [position(code, symbol, 60) for symbol in "AB" for code in codes]
    data_dir = write_raw_folder(tmp_path / "raw", portfolio_holdings=positions)
    findings_df = audits.audit_performance_and_holdings(spark, data_dir, tmp_path)
    assert (
        "offenders/portfolio_holdings"
        in findings_df.filter("action = 'PORTFOLIO_OVERWEIGHT'").first().details
    )
    offenders_df = spark.read.parquet(f"{tmp_path}/offenders/portfolio_holdings")
    assert collect_sorted(offenders_df, "offender", "row_count", "first_line_no") == [
        (str(code), 2, code - 99) for code in codes
    ]


def test_cleaning_job_writes_all_offenders_and_rejected_rows(spark, tmp_path):
    tiers = [None, "", "NULL", *(f"ZONE {number}" for number in range(10, 40))]
    orders = [
        make_order("2024-01-02", "SIP", 5, city_tier=tier, kyc_status="Verified")
        for tier in tiers
    ]
    orders += [make_order("soon", "SIP", 5), make_order("2024-01-02", "SIP", 0)] * 2
    write_raw_file(
        tmp_path / "raw" / "investor_transactions.parquet",
        "investor_transactions",
        orders,
    )
    clean_folder(spark, tmp_path / "raw", tmp_path / "cleaned", tmp_path)
    offenders_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{table}/investor_transactions")
        for table in ("offenders", "rejected")
    )
    assert collect_sorted(offenders_df, "offender") == [(tier,) for tier in tiers]
    assert collect_sorted(rejected_df, "transaction_date", "dropped_by") == [
        *[("2024-01-02", "DROP_NON_POSITIVE")] * 2,
        *[("soon", "DROP_INVALID_DATE")] * 2,
    ]


def test_response_body_with_trailing_text_after_injected_sentinel_is_an_error(
    spark, tmp_path
):
    # This body is deliberately corrupted for the test.
    body = '{"data":[{"date":"01-01-2026","nav":"1"}]},"end of body"] <html>'
    data_dir = write_raw_folder(
        tmp_path, nav_feed=[(1, 1, "Scheme", "2026-01-05", 200, body)]
    )
    assert listed(feed.nav_feed_summary(spark, data_dir), "status") == [("error",)]
