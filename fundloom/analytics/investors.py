"""Reports on investor demographics, geography, payment modes and transaction flows.

Every report uses partial aggregation before the shuffle. Distinct investor counts are exact and
are partitioned by group and investor, so neither a large group nor a pooled account causes
data skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import asc_nulls_last, desc

from fundloom.analytics.trends import monthly_growth
from fundloom.functions.dates import month_number, month_start
from fundloom.functions.expressions import Number, literal, named_columns, is_in
from fundloom.functions.numbers import mean, percent, ratio
from fundloom.operators import ranking
from fundloom.operators.frames import with_columns
from fundloom.session import materialize

RUPEES_PER_CRORE = 10_000_000

IS_SIP = "transaction_type = 'SIP'"
IS_LUMPSUM = "transaction_type = 'Lumpsum'"
IS_PURCHASE = "transaction_type IN ('SIP', 'Lumpsum')"
IS_REDEMPTION = "transaction_type = 'Redemption'"
IS_FLOW = "transaction_type IN ('SIP', 'Lumpsum', 'Redemption')"

# Income segment labels, keyed by the exclusive upper bound of annual income in lakh.
INCOME_SEGMENTS = {5: "Low (<5L)", 15: "Middle (5-15L)", 30: "Upper-Middle (15-30L)"}
TOP_INCOME_SEGMENT = "High (30L+)"

_INVESTOR_COUNT = "count(DISTINCT investor_id)"
_TICKET_SIZE = mean("amount_inr", 13, 0)
_AMOUNT_IN_CRORE = ratio("sum(amount_inr)", literal(RUPEES_PER_CRORE), 18, 2)


def sum_amount_if(condition: str) -> str:
    """Return a SQL aggregate that sums `amount_inr` where `condition` holds, counting other rows as 0."""
    return f"sum(if({condition}, amount_inr, 0))"


def volume_by_type(transactions: DataFrame) -> DataFrame:
    """Return the count, total amount, mean ticket size and share by count of each transaction type."""
    type_stats = transactions.groupBy("transaction_type").agg(
        *named_columns(
            transaction_count="count(*)",
            total_amount_inr="sum(amount_inr)",
            avg_ticket_size_inr=_TICKET_SIZE,
        )
    )
    return _with_share(type_stats, "pct_of_total").orderBy(
        desc("total_amount_inr"), "transaction_type"
    )


def average_transaction_value(transactions: DataFrame) -> DataFrame:
    """Return one row with the count and mean amount of all transactions."""
    return transactions.agg(
        *named_columns(
            transaction_count="count(*)", avg_transaction_inr=mean("amount_inr", 14, 2)
        )
    )


def investor_demographics(transactions: DataFrame) -> DataFrame:
    """Count investors and transactions by age group and gender. Investors count in every group they appear in."""
    grouped = transactions.groupBy("age_group", "gender")
    counts = grouped.agg(
        *named_columns(unique_investors=_INVESTOR_COUNT, total_transactions="count(*)")
    )
    return counts.orderBy(asc_nulls_last("age_group"), asc_nulls_last("gender"))


def city_tier_flows(transactions: DataFrame) -> DataFrame:
    """Summarize purchases by city tier (the top 30 cities versus the rest)."""
    purchases = transactions.filter(IS_PURCHASE)
    tier_stats = purchases.groupBy("city_tier").agg(
        *named_columns(
            transaction_count="count(*)",
            unique_investors=_INVESTOR_COUNT,
            total_inflow_crore=_AMOUNT_IN_CRORE,
            avg_ticket_size=_TICKET_SIZE,
        )
    )
    return _with_share(tier_stats, "pct_transactions").orderBy(
        desc("total_inflow_crore"), "city_tier"
    )


def payment_modes(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and mean amount per payment mode and transaction type."""
    grouped = transactions.groupBy("payment_mode", "transaction_type")
    mode_stats = grouped.agg(
        *named_columns(transactions="count(*)", avg_amount=_TICKET_SIZE)
    )
    return mode_stats.orderBy(desc("transactions"), "payment_mode", "transaction_type")


def investor_segments(transactions: DataFrame) -> DataFrame:
    """Return investor count, ticket size and purchase mix by age and income segment. Null income counts as high."""
    when_clauses = " ".join(
        f"WHEN annual_income_lakh < {upper_bound} THEN {literal(label)}"
        for upper_bound, label in INCOME_SEGMENTS.items()
    )
    segmented = with_columns(
        transactions,
        income_segment=f"CASE {when_clauses} ELSE {literal(TOP_INCOME_SEGMENT)} END",
    )
    segment_stats = segmented.groupBy("age_group", "income_segment").agg(
        *named_columns(
            unique_investors=_INVESTOR_COUNT,
            avg_ticket_size=_TICKET_SIZE,
            sip_pct=percent(f"count_if({IS_SIP})", "count(*)", 4, 1),
            lumpsum_pct=percent(f"count_if({IS_LUMPSUM})", "count(*)", 4, 1),
        )
    )
    return segment_stats.orderBy(asc_nulls_last("age_group"), "income_segment")


def state_distribution(
    transactions: DataFrame, count: int = 20, types: Sequence[str] | None = None
) -> DataFrame:
    """Return the top `count` combinations of state and city tier by transaction value.

    Redemptions add to the value just as purchases do, unless `types` restricts the transaction types.
    """
    filtered = (
        transactions.filter(is_in("transaction_type", types)) if types else transactions
    )
    location_stats = filtered.groupBy("state", "city_tier").agg(
        *named_columns(
            unique_investors=_INVESTOR_COUNT,
            total_transactions="count(*)",
            total_inflow_crore=_AMOUNT_IN_CRORE,
            avg_ticket_size=_TICKET_SIZE,
        )
    )
    sort_order = [
        desc("total_inflow_crore"),
        asc_nulls_last("state"),
        asc_nulls_last("city_tier"),
    ]
    return ranking.top_n(location_stats, count, sort_order)


def redemption_trend(transactions: DataFrame) -> DataFrame:
    """Return the monthly count and amount of redemptions, with month-over-month growth."""
    monthly_totals = _group_by_month(transactions.filter(IS_REDEMPTION)).agg(
        *named_columns(
            redemption_count="count(*)", redemption_amount_inr="sum(amount_inr)"
        )
    )
    return monthly_growth(monthly_totals, "redemption_amount_inr")


def investment_trend(transactions: DataFrame) -> DataFrame:
    """Return the monthly count and amount of SIP and lump-sum purchases, with month-over-month growth."""
    monthly_totals = _group_by_month(transactions.filter(IS_PURCHASE)).agg(
        *named_columns(
            sip_count=f"count_if({IS_SIP})",
            sip_amount_inr=sum_amount_if(IS_SIP),
            lumpsum_count=f"count_if({IS_LUMPSUM})",
            lumpsum_amount_inr=sum_amount_if(IS_LUMPSUM),
            total_amount_inr="sum(amount_inr)",
        )
    )
    return monthly_growth(monthly_totals, "total_amount_inr")


def kyc_redemption_breaches(
    transactions: DataFrame, limit_inr: Number = 50_000
) -> DataFrame:
    """Return the days on which an investor redeemed more than `limit_inr` without verified KYC."""
    unverified = transactions.filter(
        f"investor_id IS NOT NULL AND {IS_REDEMPTION} AND kyc_status IS DISTINCT FROM 'Verified'"
    )
    daily_totals = unverified.groupBy("investor_id", "transaction_date").agg(
        *named_columns(
            redeemed_inr="sum(amount_inr)",
            redemption_count="count(*)",
            scheme_count="count(DISTINCT amfi_code)",
        )
    )
    return daily_totals.filter(f"redeemed_inr > {literal(limit_inr)}")


def category_net_flows(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Return monthly purchases, redemptions and cumulative net flow per fund house and sub-category.

    Transactions are pre-aggregated by scheme and month before joining to the fund master, so
    high-volume schemes do not skew the join.
    """
    scheme_flows = _group_by_month(transactions.filter(IS_FLOW), "amfi_code").agg(
        *named_columns(
            bought=sum_amount_if(IS_PURCHASE), sold=sum_amount_if(IS_REDEMPTION)
        )
    )
    monthly_totals = (
        scheme_flows.join(funds, "amfi_code")
        .groupBy("fund_house", "sub_category", "month_start")
        .agg(
            *named_columns(
                purchases_inr="CAST(sum(bought) AS decimal(24, 2))",
                redemptions_inr="CAST(sum(sold) AS decimal(24, 2))",
            )
        )
    )
    net_expr = "purchases_inr - redemptions_inr"
    cumulative_expr = f"sum({net_expr}) OVER (PARTITION BY fund_house, sub_category ORDER BY month_start)"
    return with_columns(
        monthly_totals,
        net_flow_inr=net_expr,
        cumulative_net_inr=f"CAST({cumulative_expr} AS decimal(28, 2))",
    )


def daily_fund_flows(transactions: DataFrame) -> DataFrame:
    """Return purchases, redemptions and net flow per scheme and day."""
    flows = transactions.filter(f"amfi_code IS NOT NULL AND {IS_FLOW}")
    daily_totals = flows.groupBy("amfi_code", "transaction_date").agg(
        *named_columns(
            purchase_count=f"count_if({IS_PURCHASE})",
            purchases_inr=sum_amount_if(IS_PURCHASE),
            redemption_count=f"count_if({IS_REDEMPTION})",
            redemptions_inr=sum_amount_if(IS_REDEMPTION),
        )
    )
    return with_columns(daily_totals, net_flow_inr="purchases_inr - redemptions_inr")


def redemption_spikes(
    transactions: DataFrame,
    factor: Number = 5,
    window_days: int = 90,
    min_days: int = 5,
) -> DataFrame:
    """Return the days on which a scheme's redemptions exceeded `factor` times its baseline.

    The baseline is the mean over days with redemptions in the preceding `window_days`, and requires at
    least `min_days` such days. The window runs over daily totals, so each partition has at most one row per day.
    """
    daily_totals = daily_fund_flows(transactions.filter(IS_REDEMPTION))
    lookback_window = (
        "OVER (PARTITION BY amfi_code ORDER BY unix_date(transaction_date) "
        f"RANGE BETWEEN {literal(window_days)} PRECEDING AND 1 PRECEDING)"
    )
    with_baseline = with_columns(
        daily_totals,
        earlier_days=f"count(*) {lookback_window}",
        earlier_inr=f"sum(redemptions_inr) {lookback_window}",
    )
    spikes = with_baseline.filter(
        f"earlier_days >= {literal(min_days)} AND redemptions_inr * earlier_days > {literal(factor)} * earlier_inr"
    )
    return spikes.selectExpr(
        "amfi_code",
        "transaction_date",
        "redemption_count",
        "redemptions_inr",
        f"{ratio('earlier_inr', 'earlier_days', 24, 2)} AS usual_inr",
    )


def sip_continuity(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute the month-to-month SIP retention rate per payment mode.

    A plan is one investor's SIP in one scheme. It is retained if it has an instalment in the next month,
    in any payment mode. A month is evaluated only if the following month has ended by `as_of`.
    """
    plan_keys = ("investor_id", "amfi_code")
    instalments = transactions.filter(
        f"{IS_SIP} AND investor_id IS NOT NULL AND amfi_code IS NOT NULL"
    )
    paid_months = instalments.selectExpr(
        *plan_keys, "payment_mode", f"{month_number('transaction_date')} AS month"
    ).distinct()
    next_month_window = f"PARTITION BY {', '.join(plan_keys)} ORDER BY month RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    first_incomplete_month = month_number(f"date_add({literal(as_of)}, 1)")
    eligible_months = with_columns(
        paid_months, goes_on=f"count(*) OVER ({next_month_window}) > 0"
    ).filter(f"month + 1 < {first_incomplete_month}")
    mode_stats = eligible_months.groupBy("payment_mode").agg(
        *named_columns(
            plan_months="count(*)",
            continued="count_if(goes_on)",
            continuity_pct=percent("count_if(goes_on)", "count(*)", 4, 1),
        )
    )
    return mode_stats.orderBy(desc("plan_months"), "payment_mode")


def _group_by_month(transactions: DataFrame, *keys: str) -> GroupedData:
    return transactions.groupBy(
        *keys, *named_columns(month_start=month_start("transaction_date"))
    )


def _with_share(group_stats: DataFrame, output_column: str) -> DataFrame:
    """Add each group's percentage of all transactions. Unrecognized values make group cardinality unbounded."""
    group_stats = materialize(group_stats, "groups")
    with_total = group_stats.withColumn(
        "_all", group_stats.selectExpr("sum(transaction_count)").scalar()
    )
    return with_columns(
        with_total, **{output_column: percent("transaction_count", "_all", 4, 1)}
    ).drop("_all")
