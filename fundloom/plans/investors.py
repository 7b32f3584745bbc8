"""Queries on investors and their transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import estimates, holdings, investors, redemptions, valuation
from fundloom.analytics.market import MarketData
from fundloom.plans.duckdb_sql import percent_change, mean, ratio, build_query
from fundloom.plans.reporting_dates import YEAR_END

_TICKET_SQL = mean("amount_inr", 13, 0)
_CRORE_SQL = ratio("sum(amount_inr)", "10000000", 18, 2)
_SHARE_SQL = ratio("100 * count(*)", "sum(count(*)) OVER ()", 4, 1)
_MONTH_SQL = "date_trunc('month', transaction_date)::DATE AS month_start"


def _amount_sql(*txn_types: str) -> str:
    return f"coalesce(sum(amount_inr) FILTER (transaction_type IN {list(txn_types)}), 0)::DECIMAL(24, 2)"


def _trend_sql(value_col: str, monthly_sql: str) -> str:
    body = f"""
        SELECT this.*, {percent_change(f"this.{value_col}", f"earlier.{value_col}", 28)} AS growth_pct
        FROM monthly AS this
        LEFT JOIN monthly AS earlier ON earlier.month_start = this.month_start - INTERVAL 1 MONTH"""
    return build_query(body, monthly=monthly_sql)


def volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total amount, average ticket size and share of transactions by type."""
    return investors.volume_by_type(MarketData(spark, data_dir).transactions)


VOLUME_BY_TYPE_SQL = build_query(f"""
    SELECT transaction_type, count(*) AS transaction_count, sum(amount_inr)::DECIMAL(24, 2) AS total_amount_inr,
           {_TICKET_SQL} AS avg_ticket_size_inr, {_SHARE_SQL} AS pct_of_total
    FROM trades GROUP BY transaction_type""")


def average_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall transaction count and average amount."""
    return investors.average_transaction_value(MarketData(spark, data_dir).transactions)


AVERAGE_TRANSACTION_VALUE_SQL = build_query(
    f"SELECT count(*) AS transaction_count, {mean('amount_inr', 14, 2)} AS avg_transaction_inr FROM trades"
)


def investor_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count investors and transactions by age group and gender."""
    return investors.investor_demographics(MarketData(spark, data_dir).transactions)


INVESTOR_DEMOGRAPHICS_SQL = build_query("""
    SELECT age_group, gender, count(DISTINCT investor_id) AS unique_investors, count(*) AS total_transactions
    FROM trades GROUP BY ALL""")


def city_tier_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchases from the top 30 cities with those from the rest of the country."""
    return investors.city_tier_flows(MarketData(spark, data_dir).transactions)


CITY_TIER_FLOWS_SQL = build_query(f"""
    SELECT city_tier, count(*) AS transaction_count, count(DISTINCT investor_id) AS unique_investors,
           {_CRORE_SQL} AS total_inflow_crore, {_TICKET_SQL} AS avg_ticket_size, {_SHARE_SQL} AS pct_transactions
    FROM trades WHERE transaction_type IN ('SIP', 'Lumpsum') GROUP BY city_tier""")


def payment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and average amount by payment mode and transaction type."""
    return investors.payment_modes(MarketData(spark, data_dir).transactions)


PAYMENT_MODES_SQL = build_query(f"""
    SELECT payment_mode, transaction_type, count(*) AS transactions, {_TICKET_SQL} AS avg_amount
    FROM trades GROUP BY ALL""")


def investor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile investors by age group and income band."""
    return investors.investor_segments(MarketData(spark, data_dir).transactions)


INVESTOR_SEGMENTS_SQL = build_query(
    f"""
    SELECT age_group, coalesce(label, '{investors.TOP_INCOME_SEGMENT}') AS income_segment,
           count(DISTINCT investor_id) AS unique_investors, {_TICKET_SQL} AS avg_ticket_size,
           {mean("if(transaction_type = 'SIP', 100, 0)", 4, 1)} AS sip_pct,
           {mean("if(transaction_type = 'Lumpsum', 100, 0)", 4, 1)} AS lumpsum_pct
    FROM trades ASOF LEFT JOIN bands AS band(upper_limit, label) ON annual_income_lakh < upper_limit
    GROUP BY ALL""",
    bands="VALUES " + ", ".join(map(str, investors.INCOME_SEGMENTS.items())),
)


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 combinations of state and city tier by total transaction amount."""
    return investors.state_distribution(MarketData(spark, data_dir).transactions)


STATE_DISTRIBUTION_SQL = build_query(f"""
    SELECT row_number() OVER (ORDER BY total_inflow_crore DESC, state NULLS LAST, city_tier NULLS LAST)::INTEGER
           AS place, *
    FROM (SELECT state, city_tier, count(DISTINCT investor_id) AS unique_investors,
                 count(*) AS total_transactions, {_CRORE_SQL} AS total_inflow_crore,
                 {_TICKET_SQL} AS avg_ticket_size
          FROM trades GROUP BY ALL)
    QUALIFY place <= 20""")


def redemption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate redemptions by month, with month-over-month growth."""
    return investors.redemption_trend(MarketData(spark, data_dir).transactions)


REDEMPTION_TREND_SQL = _trend_sql(
    "redemption_amount_inr",
    f"""SELECT {_MONTH_SQL}, count(*) AS redemption_count, {_amount_sql("Redemption")} AS redemption_amount_inr
        FROM trades WHERE transaction_type = 'Redemption' GROUP BY ALL""",
)


def investment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SIP and lump-sum purchases by month, with month-over-month growth."""
    return investors.investment_trend(MarketData(spark, data_dir).transactions)


INVESTMENT_TREND_SQL = _trend_sql(
    "total_amount_inr",
    f"""SELECT {_MONTH_SQL},
               count(*) FILTER (transaction_type = 'SIP') AS sip_count, {_amount_sql("SIP")} AS sip_amount_inr,
               count(*) FILTER (transaction_type = 'Lumpsum') AS lumpsum_count,
               {_amount_sql("Lumpsum")} AS lumpsum_amount_inr, {_amount_sql("SIP", "Lumpsum")} AS total_amount_inr
        FROM trades WHERE transaction_type IN ('SIP', 'Lumpsum') GROUP BY ALL""",
)


def kyc_redemption_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find investors without verified KYC who redeemed more than 50,000 rupees in a day."""
    return investors.kyc_redemption_breaches(MarketData(spark, data_dir).transactions)


KYC_REDEMPTION_BREACHES_SQL = build_query(f"""
    SELECT investor_id, transaction_date, {_amount_sql("Redemption")} AS redeemed_inr,
           count(*) AS redemption_count, count(DISTINCT amfi_code) AS scheme_count
    FROM trades
    WHERE investor_id IS NOT NULL AND transaction_type = 'Redemption' AND coalesce(kyc_status, '') <> 'Verified'
    GROUP BY ALL HAVING redeemed_inr > 50000""")


def redemption_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a scheme's redemptions exceed five times their trailing 90-day average."""
    return investors.redemption_spikes(MarketData(spark, data_dir).transactions)


REDEMPTION_SPIKES_SQL = build_query(
    f"""
    SELECT this.*, {mean("earlier.redemptions_inr", 24, 2)} AS usual_inr
    FROM daily AS this JOIN daily AS earlier
      ON this.amfi_code = earlier.amfi_code AND this.transaction_date - earlier.transaction_date BETWEEN 1 AND 90
    GROUP BY ALL HAVING count(*) >= 5 AND sum(this.redemptions_inr - 5 * earlier.redemptions_inr) > 0""",
    daily=f"""
        SELECT amfi_code, transaction_date, count(*) AS redemption_count, {_amount_sql("Redemption")} AS redemptions_inr
        FROM trades WHERE transaction_type = 'Redemption' GROUP BY ALL""",
)


def sip_continuity(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute the month-over-month SIP retention rate by payment mode."""
    return investors.sip_continuity(MarketData(spark, data_dir).transactions, as_of)


SIP_CONTINUITY_SQL = build_query(
    f"""
    SELECT payment_mode, count(*) AS plan_months, count(follows) AS continued,
           {ratio("100 * count(follows)", "count(*)", 4, 1)} AS continuity_pct
    FROM paid LEFT JOIN successors USING (investor_id, amfi_code, month_start)
    WHERE last_day(month_start + INTERVAL 1 MONTH) <= DATE '{YEAR_END}' GROUP BY payment_mode""",
    paid=f"""
        SELECT DISTINCT investor_id, amfi_code, payment_mode, {_MONTH_SQL} FROM trades
        WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL AND amfi_code IS NOT NULL""",
    successors="""
        SELECT DISTINCT investor_id, amfi_code, (month_start - INTERVAL 1 MONTH)::DATE AS month_start, true AS follows
        FROM paid""",
)


def category_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions into monthly and cumulative net flows by fund house and sub-category."""
    market = MarketData(spark, data_dir)
    return investors.category_net_flows(market.transactions, market.funds)


CATEGORY_NET_FLOWS_SQL = build_query(f"""
    SELECT *, purchases_inr - redemptions_inr AS net_flow_inr,
           sum(purchases_inr - redemptions_inr)
               OVER (PARTITION BY fund_house, sub_category ORDER BY month_start)::DECIMAL(28, 2)
               AS cumulative_net_inr
    FROM (SELECT fund_house, sub_category, {_MONTH_SQL}, {_amount_sql("SIP", "Lumpsum")} AS purchases_inr,
                 {_amount_sql("Redemption")} AS redemptions_inr
          FROM trades JOIN funds USING (amfi_code)
          WHERE transaction_type IN ('SIP', 'Lumpsum', 'Redemption') GROUP BY ALL)""")

_PRICED_TRADES_SQL = f"""
    SELECT trades.*, nav, latest_nav
    FROM trades
    ASOF JOIN (SELECT *, arg_max(nav, nav_date) OVER (PARTITION BY amfi_code) AS latest_nav
               FROM prices WHERE nav_date <= DATE '{YEAR_END}') AS known
      ON trades.amfi_code = known.amfi_code AND transaction_date >= nav_date
    WHERE investor_id IS NOT NULL AND transaction_date <= DATE '{YEAR_END}'"""


def investor_holdings_value(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Price purchases and redemptions at the NAV as of each transaction date, and value the net units at `as_of`."""
    market = MarketData(spark, data_dir)
    return valuation.investor_holdings_value(
        market.transactions, market.price_series, as_of
    )


_VALUATION_CTES = {
    "priced": _PRICED_TRADES_SQL,
    "movements": f"""
        SELECT *, if(transaction_type = 'Redemption', -1, 1) AS direction,
               {ratio("amount_inr", "nav", 20, 4)} AS units
        FROM priced WHERE transaction_type IN ('SIP', 'Lumpsum', 'Redemption')""",
    "valued": """
        SELECT investor_id, amfi_code, count(*) AS transaction_count,
               sum(direction * units)::DECIMAL(24, 4) AS net_units,
               sum(direction * amount_inr)::DECIMAL(24, 2) AS net_invested_inr,
               round(net_units * latest_nav, 2)::DECIMAL(32, 2) AS value_inr
        FROM movements GROUP BY investor_id, amfi_code, latest_nav""",
}

INVESTOR_HOLDINGS_VALUE_SQL = build_query("FROM valued", **_VALUATION_CTES)


def investor_stock_exposure(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute each investor's look-through stock exposure and the overlap across their schemes."""
    return holdings.stock_exposure(
        investor_holdings_value(spark, data_dir, as_of),
        MarketData(spark, data_dir).positions,
    )


INVESTOR_STOCK_EXPOSURE_SQL = build_query(
    f"""
    SELECT investor_id, scheme_count, total AS value_inr, count(stock_symbol) AS stock_count,
           {ratio("coalesce(sum(weighted), 0)", "100", 34, 2)} AS stock_value_inr,
           {ratio("coalesce(sum(weighted) FILTER (holders >= 2), 0)", "100", 34, 2)} AS overlap_value_inr,
           first(stock_symbol ORDER BY weighted DESC, stock_symbol) AS top_symbol,
           {ratio("max(weighted)", "total", 5, 2)} AS top_pct
    FROM (SELECT investor_id, count(*) AS scheme_count, sum(value_inr)::DECIMAL(34, 2) AS total
          FROM valued WHERE value_inr > 0 GROUP BY ALL)
    LEFT JOIN exposures USING (investor_id) GROUP BY investor_id, scheme_count, total""",
    **_VALUATION_CTES,
    exposures="""
        SELECT investor_id, stock_symbol, sum(value_inr * weight_pct) AS weighted, count(*) AS holders
        FROM valued JOIN (FROM positions QUALIFY rank() OVER (PARTITION BY amfi_code ORDER BY portfolio_date DESC) = 1)
            USING (amfi_code)
        WHERE value_inr > 0 AND weight_pct > 0 GROUP BY ALL""",
)


def settle_redemptions(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Match each investor's daily redemptions to purchase lots (FIFO) to compute realised gain and exit load."""
    market = MarketData(spark, data_dir)
    return redemptions.settle_redemptions(
        market.transactions, market.price_series, market.funds, as_of
    )


# Process each holding's redemptions in date order with a recursive CTE, then join each to the lots it consumes.
SETTLE_REDEMPTIONS_SQL = build_query(
    """
    SELECT investor_id, amfi_code, transaction_date, units AS redeemed_units,
           sum(taken)::DECIMAL(24, 4) AS matched_units, sum(if(age < 365, taken, 0))::DECIMAL(24, 4) AS early_units,
           round(sum(taken * coalesce(nav - lot_nav, 0)::DECIMAL(13, 4)), 2)::DECIMAL(32, 2) AS realised_gain_inr,
           (round(early_units * nav * exit_load_pct) * 0.01)::DECIMAL(32, 2) AS exit_load_inr
    FROM draws LEFT JOIN funds USING (amfi_code)
    GROUP BY investor_id, amfi_code, transaction_date, units, nav, exit_load_pct""",
    recursive=True,
    **_VALUATION_CTES,
    dealt="""
        SELECT *, row_number() OVER (PARTITION BY investor_id, amfi_code, direction ORDER BY transaction_date) AS turn,
               sum(if(direction = 1, units, 0)) OVER (PARTITION BY investor_id, amfi_code ORDER BY transaction_date)
                   AS owned
        FROM (SELECT investor_id, amfi_code, transaction_date, direction, nav, sum(units)::DECIMAL(24, 4) AS units
              FROM movements GROUP BY ALL)""",
    served="""
        SELECT *, 0::DECIMAL(38, 4) AS low, least(units, owned) AS high FROM dealt WHERE direction = -1 AND turn = 1
        UNION ALL
        SELECT dealt.*, high, least(high + dealt.units, dealt.owned)
        FROM served JOIN dealt USING (investor_id, amfi_code, direction) WHERE dealt.turn = served.turn + 1""",
    draws="""
        SELECT sale.*, lot.nav AS lot_nav, sale.transaction_date - lot.transaction_date AS age,
               if(lot.nav IS NULL, 0, least(high, lot.owned) - greatest(low, lot.owned - lot.units))::DECIMAL(24, 4)
                   AS taken
        FROM served AS sale LEFT JOIN dealt AS lot
          ON lot.investor_id = sale.investor_id AND lot.amfi_code = sale.amfi_code AND lot.direction = 1
         AND lot.owned > low AND lot.owned - lot.units < high""",
)


def sip_money_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute the money-weighted SIP return per investor and scheme as an annual growth factor (1 + XIRR)."""
    market = MarketData(spark, data_dir)
    return valuation.sip_money_weighted_return(
        market.transactions, market.price_series, as_of
    )


def _future_value_sql(growth_factor: str) -> str:
    return f"list_sum(list_transform(payments, lambda paid: paid.amount * pow({growth_factor}, paid.age)))"


SIP_MONEY_WEIGHTED_RETURN_SQL = build_query(
    """
    SELECT investor_id, amfi_code, instalments, invested_inr, savings.value_inr, low AS growth_factor
    FROM savings LEFT JOIN (FROM bisection WHERE halvings = 60) USING (investor_id, amfi_code)""",
    recursive=True,
    priced=_PRICED_TRADES_SQL,
    savings=f"""
        SELECT investor_id, amfi_code, count(*) AS instalments, sum(amount_inr)::DECIMAL(24, 2) AS invested_inr,
               sum(amount_inr / nav) * latest_nav AS value_inr, min(transaction_date) AS started,
               list(struct_pack(amount := amount_inr::DOUBLE,
                                age := (DATE '{YEAR_END}' - transaction_date) / 365)) AS payments
        FROM priced WHERE transaction_type = 'SIP' GROUP BY investor_id, amfi_code, latest_nav""",
    bisection=f"""
        SELECT investor_id, amfi_code, payments, value_inr, 0 AS halvings,
               0.01::DOUBLE AS low, 100::DOUBLE AS high
        FROM savings
        WHERE started <= DATE '{YEAR_END}' - INTERVAL 1 YEAR
          AND value_inr BETWEEN {_future_value_sql("0.01")} AND {_future_value_sql("100")}
        UNION ALL
        SELECT investor_id, amfi_code, payments, value_inr, halvings + 1,
               if(too_low, (low + high) / 2, low), if(too_low, high, (low + high) / 2)
        FROM (SELECT *, {_future_value_sql("(low + high) / 2")} < value_inr AS too_low
              FROM bisection WHERE halvings < 60)""",
)


def approx_unique_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active investors per scheme and year, with totals, for a dashboard."""
    return estimates.approx_unique_investors(MarketData(spark, data_dir).transactions)


def approx_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the income quartiles and the percentiles used as outlier thresholds."""
    return estimates.approx_income_percentiles(MarketData(spark, data_dir).transactions)
