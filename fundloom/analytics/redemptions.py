"""First-in, first-out (FIFO) redemption settlement without joining sales to purchase lots.

With an investor's units in a scheme ordered by purchase date, cumulative sales consume a prefix of
those units, and each sale covers the range between two consecutive prefixes. The unit count and cost
basis of each prefix are computed from running sums. Transactions are aggregated to one row per day,
so each window is bounded by the number of dates.
"""

from datetime import date

from pyspark.sql import DataFrame

from fundloom.analytics.valuation import DAYS_PER_YEAR, HOLDING_KEYS, priced_cash_flows
from fundloom.functions.expressions import named_columns
from fundloom.operators.frames import with_columns
from fundloom.operators.joins import lookup

_HOLDING_WINDOW = f"PARTITION BY {', '.join(HOLDING_KEYS)}"
_DAILY_WINDOW = f"{_HOLDING_WINDOW} ORDER BY day"


def _cast_units(expr: str) -> str:
    return f"CAST({expr} AS decimal(24, 4))"


def _cast_rupees(expr: str) -> str:
    """Cast to scale 8, the scale of units times price, leaving two spare digits of precision for exact addition."""
    return f"CAST({expr} AS decimal(36, 8))"


def settle_redemptions(
    transactions: DataFrame,
    prices: DataFrame,
    funds: DataFrame,
    as_of: date,
    exit_load_days: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Compute the realised gain and exit load per investor, scheme and redemption date.

    Each sale is matched to the remaining units purchased on or before its date. Any excess stays
    permanently unmatched. The exit load applies to `early_units`, which were held for fewer than
    `exit_load_days`, and is null for schemes without a known rate.
    """
    daily_flows = priced_cash_flows(transactions, prices, as_of).groupBy(
        *HOLDING_KEYS, *named_columns(day="unix_date(transaction_date)")
    )
    daily_flows = daily_flows.agg(
        *named_columns(
            nav="max(nav)",
            bought=_cast_units("sum(greatest(units, 0))"),
            sold=_cast_units("-sum(least(units, 0))"),
            has_sale="bool_or(paid_in < 0)",
        )
    )
    sales = _with_fifo_cost(_with_running_totals(daily_flows, exit_load_days))
    previous_used_expr = f"lag(used, 1, 0) OVER ({_DAILY_WINDOW})"
    settled_sales = with_columns(
        sales,
        matched_units=_cast_units(f"used - {previous_used_expr}"),
        early_units=_cast_units(
            f"greatest(used - greatest({previous_used_expr}, seasoned), 0)"
        ),
        cost=_cast_rupees(
            f"cost_of_used - lag(cost_of_used, 1, 0) OVER ({_DAILY_WINDOW})"
        ),
    )
    # Multiplying rupees by a percentage rate gives paise (1/100 of a rupee).
    exit_load_paise = "CAST(CAST(early_units * nav AS decimal(32, 8)) * exit_load_pct AS decimal(32, 0))"
    return lookup(
        settled_sales, funds.select("amfi_code", "exit_load_pct"), ["amfi_code"], "left"
    ).selectExpr(
        *HOLDING_KEYS,
        "date_from_unix_date(day) AS transaction_date",
        "sold AS redeemed_units",
        "matched_units",
        "early_units",
        "CAST(matched_units * nav - cost AS decimal(32, 2)) AS realised_gain_inr",
        f"CAST({exit_load_paise} * 0.01 AS decimal(32, 2)) AS exit_load_inr",
    )


def _with_running_totals(daily_flows: DataFrame, exit_load_days: int) -> DataFrame:
    """Add running totals for each holding.

    These are the units purchased (`owned`), their cost (`paid`), the units requested for redemption
    (`asked`), the units matched to sales (`used`) and the units past the exit load period (`seasoned`).
    """
    running_totals = with_columns(
        daily_flows,
        owned=_cast_units(f"sum(bought) OVER ({_DAILY_WINDOW})"),
        asked=_cast_units(f"sum(sold) OVER ({_DAILY_WINDOW})"),
        paid=_cast_rupees(f"sum(bought * nav) OVER ({_DAILY_WINDOW})"),
        seasoned=f"sum(bought) OVER ({_DAILY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {exit_load_days} PRECEDING)",
    )
    # Unmatched units to date are the running maximum of cumulative sales in excess of cumulative purchases.
    return with_columns(
        running_totals,
        used=_cast_units(
            f"asked - greatest(max(asked - owned) OVER ({_DAILY_WINDOW}), 0)"
        ),
    )


def _with_fifo_cost(running_totals: DataFrame) -> DataFrame:
    """Return the sale rows with the cumulative FIFO cost basis of their matched units (`cost_of_used`).

    Lots and sales are sorted together by cumulative unit offset, so each sale ends in the nearest preceding lot.
    """
    lot_expr = f"struct(owned - bought AS start, {_cast_rupees('paid - bought * nav')} AS cost_before, nav AS price)"
    events = running_totals.selectExpr(
        "*",
        f"stack(2, owned - bought, bought > 0, {lot_expr}, used - 0BD, has_sale, NULL) AS (place, happens, lot)",
    )
    offset_window = (
        f"{_HOLDING_WINDOW} ORDER BY place, lot IS NULL ROWS UNBOUNDED PRECEDING"
    )
    sales_with_lot = with_columns(
        events.filter("happens"), last_lot=f"last(lot, true) OVER ({offset_window})"
    ).filter("lot IS NULL")
    cost_expr = f"last_lot.cost_before + {_cast_units('used - last_lot.start')} * last_lot.price"
    return with_columns(
        sales_with_lot, cost_of_used=_cast_rupees(f"coalesce({cost_expr}, 0)")
    )
