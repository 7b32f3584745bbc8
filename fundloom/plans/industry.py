"""Queries on industry-wide metrics."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import industry
from fundloom.analytics.market import MarketData
from fundloom.plans.duckdb_sql import (
    keep_first_line,
    percent_change,
    ratio,
    build_query,
)
from fundloom.sources.datasets import DATASETS


def sip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly SIP inflows, account counts and published year-over-year growth."""
    return industry.sip_trend(MarketData(spark, data_dir).sip_inflows)


SIP_TREND_SQL = build_query(f"""
    SELECT strftime(report_month, '%Y-%m') AS report_month, sip_inflow_crore, active_sip_accounts_crore,
           new_sip_accounts_lakh,
           coalesce({ratio("yoy_growth_pct", "1", 8, 1)}::VARCHAR, '{industry.NO_GROWTH_LABEL}') AS yoy_growth_pct
    FROM sip_months""")


def sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year and month-over-month SIP inflow growth, independently of the published growth rate."""
    return industry.sip_yoy_growth(MarketData(spark, data_dir).sip_inflows)


SIP_YOY_GROWTH_SQL = build_query(
    f"""
    SELECT this.report_month AS month_start, this.sip_inflow_crore,
           last_year.sip_inflow_crore AS prior_year_inflow_crore,
           {percent_change("this.sip_inflow_crore", "last_year.sip_inflow_crore", 18)} AS year_growth_pct,
           {percent_change("this.sip_inflow_crore", "last_month.sip_inflow_crore", 18)} AS month_growth_pct
    FROM sip_months AS this
    LEFT JOIN sip_months AS last_year ON last_year.report_month = this.report_month - INTERVAL 1 YEAR
    LEFT JOIN sip_months AS last_month ON last_month.report_month = this.report_month - INTERVAL 1 MONTH"""
)


def category_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each category's net inflow since its previous reported month."""
    return industry.category_mom_change(MarketData(spark, data_dir).category_inflows)


CATEGORY_MOM_CHANGE_SQL = build_query(
    """
    SELECT this.category, this.report_month AS month_start, this.net_inflow_crore,
           this.net_inflow_crore - earlier.net_inflow_crore AS mom_change_crore
    FROM flows AS this
    ASOF LEFT JOIN flows AS earlier ON this.category = earlier.category AND this.report_month > earlier.report_month""",
    flows=f"""
        FROM clean_category_inflows
        WHERE report_month IS NOT NULL AND category IS NOT NULL AND net_inflow_crore IS NOT NULL
        {keep_first_line("report_month", "category")}""",
)


def aum_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund house's market share, rank and AUM change per snapshot."""
    return industry.aum_market_share(MarketData(spark, data_dir).house_assets)


AUM_MARKET_SHARE_SQL = build_query(f"""
    SELECT snapshot_date, fund_house, aum_crore,
           {ratio("100 * aum_crore", "sum(aum_crore) OVER same_day", 5, 2)} AS market_share_pct,
           rank() OVER (same_day ORDER BY aum_crore DESC) AS market_rank,
           aum_crore - lag(aum_crore) OVER same_house AS qoq_aum_change_crore
    FROM house_assets
    WINDOW same_day AS (PARTITION BY snapshot_date),
           same_house AS (PARTITION BY fund_house ORDER BY snapshot_date)""")


def industry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row executive summary of industry KPIs."""
    market = MarketData(spark, data_dir)
    return industry.industry_snapshot(
        market.funds, market.house_assets, market.sip_inflows, market.transactions
    )


INDUSTRY_SNAPSHOT_SQL = build_query("""
    FROM (SELECT count(DISTINCT fund_house) AS total_amcs, count(*) AS total_schemes FROM funds)
    POSITIONAL JOIN (SELECT sum(aum_crore)::DECIMAL(24, 2) AS latest_industry_aum_crore
                     FROM (FROM house_assets QUALIFY rank() OVER (ORDER BY snapshot_date DESC) = 1))
    POSITIONAL JOIN (SELECT arg_max(sip_inflow_crore, report_month) AS latest_monthly_sip_crore FROM sip_months)
    POSITIONAL JOIN (SELECT count(DISTINCT investor_id) AS total_unique_investors, count(*) AS total_transactions
                     FROM trades)""")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the ten datasets after cleaning."""
    market = MarketData(spark, data_dir)
    return industry.table_row_counts({name: market.cleaned(name) for name in DATASETS})


TABLE_ROW_COUNTS_SQL = build_query(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM clean_{name}"
        for name in DATASETS
    )
)
