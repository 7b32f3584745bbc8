"""Date-range metrics that scan only the relevant year partitions."""

from datetime import date

from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.functions.numbers import percent_change
from fundloom.warehouse.tables import Warehouse


def period_report(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Summarise each scheme's prices, return and transactions over an inclusive date range."""
    prices = (
        warehouse.table("nav_history")
        .read_period(first_day, last_day)
        .groupBy("amfi_code")
    )
    transactions = (
        warehouse.table("investor_transactions")
        .read_period(first_day, last_day)
        .groupBy("amfi_code")
    )
    price_stats = prices.agg(
        *named_columns(
            prices="count(*)",
            start_nav="min_by(nav, nav_date)",
            end_nav="max_by(nav, nav_date)",
        )
    )
    transaction_stats = transactions.agg(
        *named_columns(
            orders="count(*)",
            amount="sum(amount_inr)",
            investors="count(DISTINCT investor_id)",
        )
    )
    return price_stats.join(transaction_stats, "amfi_code", "full").selectExpr(
        "amfi_code",
        "coalesce(prices, 0) AS price_count",
        "start_nav",
        "end_nav",
        f"{percent_change('end_nav', 'start_nav', 18, 2)} AS return_pct",
        "coalesce(orders, 0) AS transaction_count",
        "coalesce(amount, 0) AS total_amount_inr",
        "coalesce(investors, 0) AS unique_investors",
    )
