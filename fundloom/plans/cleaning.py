"""Queries that each clean one dataset, write it, log the audit findings and return the written data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans.duckdb_sql import build_query
from fundloom.plans.reporting_dates import RUN_DATE
from fundloom.quality import cleaners
from fundloom.quality.cleaner import Cleaner
from fundloom.quality.cleaning import clean_dataset
from fundloom.session import create_scratch_dir
from fundloom.sources import files


def _run_cleaner(
    spark: SparkSession, data_dir: str, out_dir: str | None, cleaner: Cleaner
) -> DataFrame:
    out_dir = out_dir or create_scratch_dir(spark, "cleaned")
    return clean_dataset(
        files.read_raw_from_folder(spark, data_dir, cleaner.dataset),
        cleaner,
        out_dir,
        out_dir,
    )


def clean_fund_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the fund master: trim text, parse launch dates and deduplicate by scheme code."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.fund_master())


CLEAN_FUND_MASTER_SQL = build_query("SELECT * FROM clean_fund_master")


def clean_nav_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Clean the NAV history, keeping the first valid price per scheme and date."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.nav_history(run_date))


CLEAN_NAV_HISTORY_SQL = build_query("SELECT * FROM clean_nav_history")


def clean_aum_by_fund_house(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the AUM snapshots, deduplicating by date and fund house."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.aum_by_fund_house())


CLEAN_AUM_BY_FUND_HOUSE_SQL = build_query("SELECT * FROM clean_aum_by_fund_house")


def clean_monthly_sip_inflows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the monthly SIP series: parse months as dates and preserve expected nulls."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.monthly_sip_inflows())


CLEAN_MONTHLY_SIP_INFLOWS_SQL = build_query("SELECT * FROM clean_monthly_sip_inflows")


def clean_category_inflows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the net flows by category: parse months as dates and trim category names."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.category_inflows())


CLEAN_CATEGORY_INFLOWS_SQL = build_query("SELECT * FROM clean_category_inflows")


def clean_industry_folio_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the industry folio counts: parse months as dates and validate totals."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.industry_folio_count())


CLEAN_INDUSTRY_FOLIO_COUNT_SQL = build_query("SELECT * FROM clean_industry_folio_count")


def clean_scheme_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the published performance metrics: trim descriptive columns and negate positive drawdowns."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.scheme_performance())


CLEAN_SCHEME_PERFORMANCE_SQL = build_query("SELECT * FROM clean_scheme_performance")


def clean_investor_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the transactions: drop rows with invalid dates or amounts and normalize categorical values."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.investor_transactions())


CLEAN_INVESTOR_TRANSACTIONS_SQL = build_query(
    "SELECT * FROM clean_investor_transactions"
)


def clean_portfolio_holdings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the portfolio holdings: parse dates, uppercase stock symbols and trim names."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.portfolio_holdings())


CLEAN_PORTFOLIO_HOLDINGS_SQL = build_query("SELECT * FROM clean_portfolio_holdings")


def clean_benchmark_indices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the benchmark indices: drop rows with invalid dates and keep the first close per index and date."""
    return _run_cleaner(spark, data_dir, out_dir, cleaners.benchmark_indices())


CLEAN_BENCHMARK_INDICES_SQL = build_query("SELECT * FROM clean_benchmark_indices")
