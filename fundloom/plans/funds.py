"""Queries on fund counts and expense ratios."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import funds
from fundloom.analytics.market import MarketData
from fundloom.plans.duckdb_sql import mean, build_query


def schemes_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fund house's schemes, in total and by direct and regular plan."""
    return funds.schemes_per_house(MarketData(spark, data_dir).funds)


SCHEMES_PER_HOUSE_SQL = build_query("""
    SELECT fund_house, count(*) AS total_schemes,
           count(*) FILTER (plan = 'Direct') AS direct_plans,
           count(*) FILTER (plan = 'Regular') AS regular_plans
    FROM funds GROUP BY ALL""")


def funds_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funds by asset class."""
    return funds.count_funds_by(MarketData(spark, data_dir).funds, "category")


FUNDS_PER_CATEGORY_SQL = build_query(
    "SELECT category, count(*) AS total_funds FROM funds GROUP BY ALL"
)


def funds_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count funds by fund house."""
    return funds.count_funds_by(MarketData(spark, data_dir).funds, "fund_house")


FUNDS_PER_HOUSE_SQL = build_query(
    "SELECT fund_house, count(*) AS total_funds FROM funds GROUP BY ALL"
)


def expense_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expense ratios across asset classes and plans."""
    return funds.expense_by_category(MarketData(spark, data_dir).funds)


EXPENSE_BY_CATEGORY_SQL = build_query(f"""
    SELECT category, plan, {mean("expense_ratio_pct", 5, 2)} AS avg_expense_ratio_pct,
           min(expense_ratio_pct) AS min_expense_ratio_pct, max(expense_ratio_pct) AS max_expense_ratio_pct,
           count(*) AS fund_count
    FROM funds GROUP BY ALL""")


def expensive_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List funds with an annual expense ratio above 1.5 percent."""
    return funds.expensive_funds(MarketData(spark, data_dir).funds)


EXPENSIVE_FUNDS_SQL = build_query("""
    SELECT amfi_code, scheme_name, fund_house, category, plan, expense_ratio_pct
    FROM funds WHERE expense_ratio_pct > 1.5""")


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fund count, average expense ratio and average minimum investments per asset class."""
    return funds.category_summary(MarketData(spark, data_dir).funds)


CATEGORY_SUMMARY_SQL = build_query(f"""
    SELECT category, count(scheme_name) AS fund_count,
           {mean("expense_ratio_pct", 5, 2, half_even=True)} AS avg_expense_ratio,
           {mean("min_sip_amount", 10, 0, half_even=True)} AS avg_min_sip,
           {mean("min_lumpsum_amount", 10, 0, half_even=True)} AS avg_min_lumpsum
    FROM funds WHERE category IS NOT NULL GROUP BY ALL""")


def expense_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of expense ratios in buckets of 0.25 percentage points."""
    return funds.expense_distribution(MarketData(spark, data_dir).funds)


EXPENSE_DISTRIBUTION_SQL = build_query("""
    SELECT (bucket * 0.25)::DECIMAL(6, 2) AS bucket_start, (bucket * 0.25 + 0.25)::DECIMAL(6, 2) AS bucket_end,
           count(*) AS fund_count
    FROM (SELECT floor(expense_ratio_pct * 4) AS bucket FROM funds)
    WHERE bucket IS NOT NULL GROUP BY bucket""")
