"""Queries that load the warehouse, then use its storage layout to read by investor, scheme or bucket."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import prices
from fundloom.plans import prices as price_queries
from fundloom.plans.duckdb_sql import ratio, build_query
from fundloom.plans.reporting_dates import YEAR_END
from fundloom.plans.warehouse import LOAD_CTES, clean_and_load
from fundloom.sources import folders
from fundloom.warehouse.catalog import Catalog
from fundloom.warehouse.statements import account_statements, price_trends

PRICE_TABLES = ("fund_master", "nav_history")


def issue_account_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    active_on: date = YEAR_END,
    investors: Sequence[str] | None = None,
) -> DataFrame:
    """Load the full history and build statements for `investors`, defaulting to all who transacted on `active_on`."""
    warehouse, _ = clean_and_load(
        (*PRICE_TABLES, "investor_transactions"), spark, data_dir, out_dir
    )
    daily_transactions_df = warehouse.table("investor_transactions").read_period(
        active_on, active_on
    )
    return account_statements(
        warehouse, daily_transactions_df if investors is None else investors
    )


ISSUE_ACCOUNT_STATEMENTS_SQL = build_query(
    f"""
    SELECT *, (sum(net_units) OVER (PARTITION BY investor_id, amfi_code ORDER BY transaction_date))::DECIMAL(28, 4)
              AS balance_units
    FROM (SELECT investor_id, amfi_code, transaction_date, count(*) AS transaction_count,
                 sum(if(direction = 1, amount_inr, 0))::DECIMAL(24, 2) AS purchases_inr,
                 sum(if(direction = -1, amount_inr, 0))::DECIMAL(24, 2) AS redemptions_inr, nav_date, nav,
                 coalesce(sum({ratio("direction * amount_inr", "nav", 20, 4)}), 0)::DECIMAL(28, 4) AS net_units
          FROM priced GROUP BY ALL)""",
    **LOAD_CTES,
    priced=f"""
        SELECT orders.*, nav_date, nav,
               CASE transaction_type WHEN 'Switch' THEN 0 WHEN 'Redemption' THEN -1 ELSE 1 END AS direction
        FROM stored_investor_transactions orders ASOF LEFT JOIN stored_nav_history history
             ON orders.amfi_code = history.amfi_code AND transaction_date >= nav_date
        WHERE investor_id IN (
            SELECT investor_id FROM stored_investor_transactions WHERE transaction_date = '{YEAR_END}')""",
)


def stored_nav_trends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: Sequence[int] | None = None,
) -> DataFrame:
    """Load the full NAV history and read back only the given schemes, defaulting to the three lowest AMFI codes."""
    warehouse, _ = clean_and_load(PRICE_TABLES, spark, data_dir, out_dir)
    sorted_codes_df = (
        warehouse.read("fund_master").select("amfi_code").orderBy("amfi_code")
    )
    return price_trends(
        warehouse,
        [code for (code,) in sorted_codes_df.take(3)] if codes is None else codes,
    )


STORED_NAV_TRENDS_SQL = build_query(
    """
    SELECT amfi_code, nav_date, series_no, series_label, nav
    FROM stored_nav_history
    JOIN (SELECT amfi_code, (row_number() OVER (ORDER BY amfi_code))::INTEGER AS series_no,
                 scheme_name[:30] AS series_label
          FROM stored_fund_master QUALIFY series_no <= 3) USING (amfi_code)""",
    **LOAD_CTES,
)


def _build_bucketed_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    warehouse, _ = clean_and_load(PRICE_TABLES, spark, data_dir, out_dir)
    catalog = Catalog(
        spark, f"fundloom_{uuid.uuid4().hex}", folders.join(warehouse.root, "catalog")
    )
    catalog.publish(warehouse, PRICE_TABLES)
    return catalog.read("nav_history"), catalog.read("fund_master")


def _filter_to_stored_funds_sql(report_sql: str) -> str:
    stored_codes_sql = build_query(
        "SELECT amfi_code FROM stored_fund_master", **LOAD_CTES
    )
    return f"SELECT * FROM ({report_sql}) WHERE amfi_code IN ({stored_codes_sql})"


def bucketed_nav_moving_averages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fund and NAV tables bucketed by scheme, then compute moving averages without a shuffle."""
    return prices.nav_moving_averages(*_build_bucketed_tables(spark, data_dir, out_dir))


BUCKETED_NAV_MOVING_AVERAGES_SQL = _filter_to_stored_funds_sql(
    price_queries.NAV_MOVING_AVERAGES_SQL
)


def bucketed_annual_nav_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fund and NAV tables bucketed by scheme, then compute annual returns without a shuffle."""
    return prices.annual_nav_returns(*_build_bucketed_tables(spark, data_dir, out_dir))


BUCKETED_ANNUAL_NAV_RETURNS_SQL = _filter_to_stored_funds_sql(
    price_queries.ANNUAL_NAV_RETURNS_SQL
)
