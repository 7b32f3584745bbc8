"""Queries for selected investors or schemes that scan only the relevant part of the warehouse tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundloom.analytics.investors import IS_PURCHASE, IS_REDEMPTION
from fundloom.analytics.prices import compare_nav_trends
from fundloom.analytics.valuation import HOLDING_KEYS, amount_to_units
from fundloom.functions.expressions import named_columns
from fundloom.operators.frames import (
    with_columns,
    repartition_by_row_count,
    union_by_name,
)
from fundloom.operators.joins import lookup
from fundloom.session import materialize
from fundloom.warehouse.layout import Keys, filter_by_keys
from fundloom.warehouse.tables import Warehouse


def account_statements(warehouse: Warehouse, investors: Keys) -> DataFrame:
    """Return one row per investor, scheme and transaction date, for a list or DataFrame of `investor_id`s.

    Each row has the day's `transaction_count`, `purchases_inr` and `redemptions_inr`; the scheme's latest
    price as of that day, with no staleness limit, as `nav_date` and `nav`; the day's `net_units`; and the running
    `balance_units`, which may be negative. Units are rounded per transaction. Switches and
    transactions that predate a scheme's first price do not affect units.
    """
    transactions = filter_by_keys(
        warehouse.read("investor_transactions"), "investor_id", investors
    )
    grouped = transactions.groupBy(
        *HOLDING_KEYS, "transaction_date", "transaction_type", "amount_inr"
    ).agg(*named_columns(times="count(*)"))
    grouped = materialize(grouped, "orders")
    prices = _get_as_of_prices(
        filter_by_keys(
            warehouse.read("nav_history"), "amfi_code", grouped, exact=False
        ),
        grouped,
    )
    sign = f"CASE WHEN {IS_PURCHASE} THEN 1 WHEN {IS_REDEMPTION} THEN -1 END"

    def weighted_sum(value: str, data_type: str, condition: str = "true") -> str:
        return f"CAST(coalesce(sum(times * {value}) FILTER (WHERE {condition}), 0) AS {data_type})"

    by_day = lookup(grouped, prices, ["amfi_code", "transaction_date"]).groupBy(
        *HOLDING_KEYS, "transaction_date"
    )
    daily_totals = by_day.agg(
        *named_columns(
            transaction_count="sum(times)",
            purchases_inr=weighted_sum("amount_inr", "decimal(24, 2)", IS_PURCHASE),
            redemptions_inr=weighted_sum("amount_inr", "decimal(24, 2)", IS_REDEMPTION),
            nav_date="max(nav_date)",
            nav="max(nav)",
            net_units=weighted_sum(
                amount_to_units(f"{sign} * amount_inr"), "decimal(28, 4)"
            ),
        )
    )
    running_window = (
        f"OVER (PARTITION BY {', '.join(HOLDING_KEYS)} ORDER BY transaction_date)"
    )
    return with_columns(
        daily_totals,
        balance_units=f"CAST(sum(net_units) {running_window} AS decimal(28, 4))",
    )


def price_trends(
    warehouse: Warehouse,
    codes: Sequence[int],
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Return the labelled price series of the given schemes, optionally limited to a date range."""
    prices = warehouse.table("nav_history").read_period(start_date, end_date)
    return compare_nav_trends(prices, warehouse.read("fund_master"), codes=codes)


def _get_as_of_prices(prices: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the as-of price per scheme and transaction date. Window partition size is bounded by the date range."""
    lookup_keys = transactions.selectExpr(
        "amfi_code", "transaction_date", "true AS is_asked"
    ).distinct()
    price_history = prices.selectExpr(
        "amfi_code", "nav_date AS transaction_date", "struct(nav_date, nav) AS price"
    )
    latest_price = "last(price, true) OVER (PARTITION BY amfi_code ORDER BY transaction_date, is_asked NULLS FIRST)"
    timeline = with_columns(
        repartition_by_row_count(
            union_by_name([lookup_keys, price_history]),
            transactions.count() + prices.count(),
            "amfi_code",
        ),
        price=latest_price,
    )
    return timeline.filter("is_asked").select(
        "amfi_code", "transaction_date", "price.*"
    )
