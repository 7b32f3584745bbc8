"""Valuation of investor holdings and money-weighted returns on SIP instalments."""

from datetime import date

from pyspark.sql import DataFrame

from fundloom.analytics.investors import IS_FLOW, IS_REDEMPTION, IS_SIP
from fundloom.functions.expressions import literal, named_columns
from fundloom.functions.finance import growth_factor
from fundloom.operators.frames import with_columns, repartition_by_row_count
from fundloom.operators.joins import as_of_join
from fundloom.session import materialize

DAYS_PER_YEAR = 365
HOLDING_KEYS = ("investor_id", "amfi_code")


def with_prices(transactions: DataFrame, prices: DataFrame, as_of: date) -> DataFrame:
    """Add the `nav` as of each transaction date and the scheme's `latest_nav` up to `as_of`.

    Transactions after `as_of` or before their scheme's first price are excluded.
    """
    price_history = prices.filter(f"nav_date <= {literal(as_of)}").selectExpr(
        "amfi_code",
        "nav_date",
        "nav",
        "last(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest_nav",
    )
    row_count = transactions.count() + prices.count()
    return as_of_join(
        transactions,
        price_history,
        "amfi_code",
        "transaction_date",
        "nav_date",
        as_of,
        row_count,
    )


def priced_cash_flows(
    transactions: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Return purchases and redemptions priced by `with_prices`, with signed `paid_in` (rupees) and `units`.

    Rows with a null investor ID are excluded. Each transaction's units are rounded to four decimal
    places, as on an account statement.
    """
    cash_flows = transactions.filter(
        f"investor_id IS NOT NULL AND {IS_FLOW}"
    ).selectExpr(
        *HOLDING_KEYS,
        "transaction_date",
        f"if({IS_REDEMPTION}, -amount_inr, amount_inr) AS paid_in",
    )
    return with_columns(
        with_prices(cash_flows, prices, as_of), units=amount_to_units("paid_in")
    )


def amount_to_units(amount_expr: str) -> str:
    """Build a SQL expression that converts a rupee amount to units at `nav`, rounded to four decimal places."""
    # A dividend with scale 4 gives a quotient with scale 17, enough to avoid double rounding errors.
    return f"CAST(CAST({amount_expr} AS decimal(16, 4)) / nav AS decimal(20, 4))"


def investor_holdings_value(
    transactions: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute net units, net investment and value at the latest NAV per investor and scheme."""
    holdings = (
        priced_cash_flows(transactions, prices, as_of)
        .groupBy(*HOLDING_KEYS)
        .agg(
            *named_columns(
                transaction_count="count(*)",
                net_units="CAST(sum(units) AS decimal(24, 4))",
                net_invested_inr="sum(paid_in)",
                price="max(latest_nav)",
            )
        )
    )
    return with_columns(
        holdings, value_inr="CAST(net_units * price AS decimal(32, 2))"
    ).drop("price")


def sip_money_weighted_return(
    transactions: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute the money-weighted SIP return per investor and scheme as an annualized growth factor.

    The factor is null for plans less than a year old, where annualizing would be misleading.
    Instalments are aggregated by day first, so the solver's input array is bounded by the number of dates.
    """
    daily_instalments = materialize(
        transactions.filter(f"investor_id IS NOT NULL AND {IS_SIP}")
        .groupBy(*HOLDING_KEYS, "transaction_date")
        .agg(*named_columns(orders="count(*)", paid_in="sum(amount_inr)")),
        "instalments",
    )
    years_held_expr = f"datediff({literal(as_of)}, transaction_date) / {DAYS_PER_YEAR}"
    plans = (
        repartition_by_row_count(
            with_prices(daily_instalments, prices, as_of),
            daily_instalments.count(),
            *HOLDING_KEYS,
        )
        .groupBy(*HOLDING_KEYS)
        .agg(
            *named_columns(
                instalments="sum(orders)",
                invested_inr="CAST(sum(paid_in) AS decimal(24, 2))",
                value_inr="sum(double(paid_in) / double(nav)) * double(max(latest_nav))",
                started="min(transaction_date)",
                payments=f"collect_list(struct({years_held_expr} AS years, double(paid_in) AS amount))",
            )
        )
    )
    has_full_year = f"started <= add_months({literal(as_of)}, -12)"
    growth_factor_expr = (
        f"CASE WHEN {has_full_year} THEN {growth_factor('payments', 'value_inr')} END"
    )
    return with_columns(plans, growth_factor=growth_factor_expr).drop(
        "started", "payments"
    )
