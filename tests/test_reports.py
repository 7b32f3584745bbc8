"""Boundary-case tests for the reports, with hand-calculated expected results."""

from datetime import date

import pytest

from fundloom.analytics import (
    funds,
    holdings,
    industry,
    investors,
    performance,
    prices,
    valuation,
)
from fundloom.analytics.market import MarketData
from tests.support import listed, collect_sorted, write_raw_folder

YEAR_END = date(2025, 12, 31)


@pytest.fixture
def market(spark, tmp_path):
    return lambda **tables: MarketData(spark, write_raw_folder(tmp_path, **tables))


def column(values, name, **common_fields):
    return [
        {"amfi_code": code, name: value, **common_fields}
        for code, value in enumerate(values, 1)
    ]


def make_order(day="2024-01-02", kind="SIP", amount=1, **overrides):
    defaults = {"investor_id": "I", "amfi_code": 1}
    return (
        defaults
        | {"transaction_date": day, "transaction_type": kind, "amount_inr": amount}
        | overrides
    )


def test_category_means_round_half_to_even(market):
    master = [
        dict(
            amfi_code=code,
            category="Debt",
            expense_ratio_pct=fee,
            min_sip_amount=sip,
            min_lumpsum_amount=lumpsum,
        )
        for code, fee, sip, lumpsum in ((1, 1.00, 100, 101), (2, 1.01, 101, 102))
    ]
    funds_df = market(fund_master=master).funds
    assert listed(funds.category_summary(funds_df)) == [
        ("Debt", 0, "1.00", "100", "102")
    ]
    assert funds.category_summary(funds_df, rounded=False).first().avg_min_sip == 100.5


def test_expense_buckets_include_lower_bound(market):
    master = column((-0.4, 1.49, 1.5, 1.74, None), "expense_ratio_pct")
    result = funds.expense_distribution(market(fund_master=master).funds)
    assert listed(result) == [
        ("-0.50", "-0.25", 1),
        ("1.25", "1.50", 1),
        ("1.50", "1.75", 2),
    ]


def test_strong_houses_applies_threshold_before_rounding(market):
    tables = market(
        fund_master=column("AAAB", "fund_house"),
        scheme_performance=column((12, 12, 12.01, 12), "return_3yr_pct"),
    )
    result = performance.strong_houses(tables.funds, tables.performance)
    assert listed(result) == [("A", 3, "12.00", None, "12.00", "12.01")]


def test_peer_ranking_gives_ties_equal_rank_and_sorts_nulls_last(market):
    tables = market(
        fund_master=column("abcde", "scheme_name"),
        scheme_performance=column((9, 9, 8, 7, None), "return_3yr_pct"),
    )
    result = performance.peer_ranking(tables.funds, tables.performance)
    assert collect_sorted(
        result, "amfi_code", "rank_3yr_in_category", "quartile_label"
    ) == [
        (1, 1, "🥇 Category Topper"),
        (2, 1, "🥇 Category Topper"),
        (3, 3, "🟡 Second Quartile"),
        (4, 4, "🟠 Third Quartile"),
        (5, 5, "🔴 Bottom Quartile"),
    ]


def test_top_funds_are_sorted_with_ties_broken_by_lowest_code(market):
    metrics_df = market(
        scheme_performance=column((None, 5, 7, 7), "aum_crore")
    ).performance
    assert listed(performance.top_funds_by_aum(metrics_df), "place", "amfi_code") == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 1),
    ]


def test_quadrant_thresholds_are_exclusive_and_null_risk_is_high(market):
    metrics = [
        {
            "amfi_code": code,
            "return_3yr_pct": return_pct,
            "benchmark_3yr_pct": 10,
            "std_dev_ann_pct": risk,
        }
        for code, (return_pct, risk) in enumerate(
            ((10, 18), (10.01, 17.99), (11, None), (None, 1))
        )
    ]
    result = performance.risk_return_quadrants(
        market(scheme_performance=metrics).performance
    )
    assert [
        label for _, label in collect_sorted(result, "amfi_code", "quadrant_label")
    ] == [
        "Inefficient (Low Return, High Risk)",
        "Efficient (High Return, Low Risk)",
        "Outperformer (High Risk)",
        "Underperformer (Low Risk)",
    ]


def test_box_plot_whiskers_are_clamped_to_quartiles(market):
    metrics_df = market(
        scheme_performance=column((0, 0, 0, 100), "return_3yr_pct", category="A")
    ).performance
    result = performance.return_distribution_by_category(metrics_df)
    assert listed(
        result, "q1", "q3", "whisker_low", "whisker_high", "outlier_count"
    ) == [(0, 25, 0, 25, 1)]


def test_income_segment_boundaries_and_null_income(market):
    orders = [
        make_order(investor_id=str(income), annual_income_lakh=income)
        for income in (4.99, 5, 15, 30, None)
    ]
    result = investors.investor_segments(
        market(investor_transactions=orders).transactions
    )
    assert listed(result, "income_segment", "unique_investors") == [
        ("High (30L+)", 2),
        ("Low (<5L)", 1),
        ("Middle (5-15L)", 1),
        ("Upper-Middle (15-30L)", 1),
    ]


def test_volume_by_type_sorts_by_amount_and_computes_share_by_count(market):
    orders = [make_order(), make_order(), make_order(kind="Lumpsum", amount=99.5)]
    assert listed(
        investors.volume_by_type(market(investor_transactions=orders).transactions)
    ) == [
        ("Lumpsum", 1, "99.50", "100", "33.3"),
        ("SIP", 2, "2.00", "1", "66.7"),
    ]


def test_state_distribution_can_exclude_redemptions(market):
    orders = [
        make_order(state="A", amount=10**7),
        make_order(state="B", kind="Redemption", amount=10**8),
    ]
    transactions = market(investor_transactions=orders).transactions
    assert listed(investors.state_distribution(transactions), "state") == [
        ("B",),
        ("A",),
    ]
    assert listed(
        investors.state_distribution(transactions, types=["SIP", "Lumpsum"]), "state"
    ) == [("A",)]


def test_growth_is_null_after_missing_month(market):
    amounts = {"2023-12-31": 200, "2024-01-01": 150, "2024-03-01": 300}
    orders = [make_order(day, "Redemption", amount) for day, amount in amounts.items()]
    result = investors.redemption_trend(
        market(investor_transactions=orders).transactions
    )
    assert listed(result, "growth_pct") == [(None,), ("-25.00",), (None,)]


def test_redemption_spikes_use_trailing_window_as_baseline(market):
    amounts = {
        "2023-01-01": 9000,
        "2024-01-01": 10,
        "2024-01-02": 30,
        "2024-01-03": 100,
        "2024-01-04": 233.34,
    }
    tables = market(
        investor_transactions=[
            make_order(day, "Redemption", amount) for day, amount in amounts.items()
        ]
    )
    result = investors.redemption_spikes(tables.transactions, min_days=2)
    assert listed(result) == [(1, "2024-01-04", 1, "233.34", "46.67")]


def test_sip_continues_across_payment_mode_change(market):
    modes = {
        "2025-08-05": "UPI",
        "2025-08-20": "upi",
        "2025-09-05": "Cheque",
        "2025-11-05": "UPI",
        "2025-12-05": "UPI",
    }
    tables = market(
        investor_transactions=[
            make_order(day, payment_mode=mode) for day, mode in modes.items()
        ]
    )
    result = investors.sip_continuity(tables.transactions, YEAR_END)
    assert listed(result) == [("Upi", 2, 2, "100.0"), ("Cheque", 1, 0, "0.0")]


def test_moving_averages_skip_months_without_prices(market):
    history = market(
        nav_history=[
            (1, "2024-01-05", 10),
            (1, "2024-02-05", 20),
            (1, "2024-06-05", 60),
        ]
    ).prices
    result = collect_sorted(
        prices.monthly_averages(history), "month_start", "nav_3m_moving_avg"
    )
    assert result == [
        ("2024-01-01", "10.0000"),
        ("2024-02-01", "15.0000"),
        ("2024-06-01", "30.0000"),
    ]


def test_annual_return_uses_first_price_of_same_year(market):
    history = [(1, "2023-01-05", 100), (1, "2023-12-05", 110), (1, "2024-06-05", 200)]
    tables = market(fund_master=[{"amfi_code": 1}], nav_history=history)
    result = prices.annual_nav_returns(tables.prices, tables.funds)
    assert collect_sorted(result, "nav_year", "annual_return_pct") == [
        (2023, "10.00"),
        (2024, "0.00"),
    ]


def test_nav_trends_follow_file_order_or_requested_codes(market):
    master = [{"amfi_code": code, "scheme_name": "😀" * 40} for code in (9, 3, 5)]
    tables = market(
        fund_master=master, nav_history=[(code, "2024-01-05", 1) for code in (3, 5, 9)]
    )
    first_trend = prices.compare_nav_trends(tables.prices, tables.funds, count=1)
    assert listed(first_trend) == [(9, "2024-01-05", 1, "😀" * 30, "1.0000")]
    selected_trends = prices.compare_nav_trends(
        tables.prices, tables.funds, codes=[5, 3]
    )
    assert listed(selected_trends, "series_no", "amfi_code") == [(1, 5), (2, 3)]


def test_risk_metrics_for_volatile_and_flat_nav_series(market):
    series = {1: (100, 200, 100, 150), 2: (10, 10, 10), 3: (1, 2)}
    history = [
        (code, f"2024-01-0{day}", nav)
        for code, navs in series.items()
        for day, nav in enumerate(navs, 1)
    ]
    volatile, flat = collect_sorted(
        prices.fund_risk_from_nav(market(nav_history=history).prices, YEAR_END)
    )
    std = (7 / 12) ** 0.5
    downside_dev = (0.25 / 3) ** 0.5
    ann_factor = 252**0.5
    assert volatile == pytest.approx(
        (
            1,
            3,
            100 * std * ann_factor,
            ann_factor / 3 / std,
            ann_factor / 3 / downside_dev,
            -50,
        )
    )
    assert flat == (2, 2, 0, None, None, 0)


def test_holdings_use_as_of_price_and_ignore_future_rows(market):
    history = [(1, "2024-01-05", 3), (1, "2025-06-01", 6), (1, "2026-01-02", 99)]
    orders = [
        make_order("2024-01-04"),
        make_order("2024-12-31", amount=100),
        make_order("2025-06-01", "Redemption", 60),
    ]
    tables = market(
        nav_history=history, investor_transactions=[*orders, make_order("2026-01-01")]
    )
    holdings_value = valuation.investor_holdings_value(
        tables.transactions, tables.prices, YEAR_END
    )
    assert listed(holdings_value) == [("I", 1, 2, "23.3333", "40.00", "140.00")]
    (sip_return,) = listed(
        valuation.sip_money_weighted_return(
            tables.transactions, tables.prices, YEAR_END
        )
    )
    assert sip_return == ("I", 1, 1, "100.00", pytest.approx(200), pytest.approx(2))


def test_sector_concentration_can_filter_by_portfolio_date(market):
    position = {
        "amfi_code": 1,
        "stock_symbol": "A",
        "sector": "Banks",
        "weight_pct": 100,
    }
    tables = market(
        fund_master=[{"amfi_code": 1}],
        portfolio_holdings=[
            position | {"portfolio_date": day} for day in ("2025-11-30", "2025-12-31")
        ],
    )
    for portfolio_date, weight in ((None, "200.00"), (YEAR_END, "100.00")):
        result = holdings.sector_concentration(
            tables.positions, tables.funds, portfolio_date
        )
        assert listed(result, "sector_weight_pct") == [(weight,)]


def test_published_growth_is_formatted_to_one_decimal(market):
    months = [
        (f"2024-0{month}", 1, 1, 1, 1, growth)
        for month, growth in enumerate((22, None, -0.04, -3.45), 1)
    ]
    result = industry.sip_trend(market(monthly_sip_inflows=months).sip_inflows)
    assert listed(result, "yoy_growth_pct") == [
        ("22.0",),
        ("N/A (first year)",),
        ("0.0",),
        ("-3.5",),
    ]


def test_industry_snapshot_returns_one_row_for_empty_input(market):
    tables = market()
    result = industry.industry_snapshot(
        tables.funds, tables.house_assets, tables.sip_inflows, tables.transactions
    )
    assert listed(result) == [(0, 0, None, None, 0, 0)]
