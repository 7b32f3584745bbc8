"""Queries on disclosed portfolio holdings."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import holdings
from fundloom.analytics.market import MarketData
from fundloom.plans.duckdb_sql import mean, build_query

_OVERLAP_CTES = {
    "portfolios": "FROM positions QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code)",
    "overlaps_found": """
        SELECT a.amfi_code AS code_a, b.amfi_code AS code_b,
               sum(least(a.weight_pct, b.weight_pct))::DECIMAL(16, 2) AS overlap_pct, count(*) AS shared_stocks
        FROM portfolios AS a JOIN portfolios AS b ON a.stock_symbol = b.stock_symbol AND a.amfi_code < b.amfi_code
        GROUP BY ALL HAVING overlap_pct >= 50""",
}


def sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's portfolio weight by sector."""
    market = MarketData(spark, data_dir)
    return holdings.sector_concentration(market.positions, market.funds)


SECTOR_CONCENTRATION_SQL = build_query("""
    SELECT scheme_name, fund_house, sector, sum(weight_pct)::DECIMAL(16, 2) AS sector_weight_pct,
           count(*) AS stocks_in_sector
    FROM positions JOIN funds USING (amfi_code) GROUP BY ALL""")


def crowded_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks held by three or more funds."""
    return holdings.crowded_stocks(MarketData(spark, data_dir).positions)


CROWDED_STOCKS_SQL = build_query(f"""
    SELECT stock_symbol, stock_name, sector, count(DISTINCT amfi_code) AS fund_count,
           {mean("weight_pct", 6, 2)} AS avg_weight_pct,
           sum(market_value_cr)::DECIMAL(24, 2) AS total_market_value_cr
    FROM positions GROUP BY ALL HAVING fund_count >= 3""")


def concentration_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag disclosures with over 10 percent in one stock or over 30 percent in one sector."""
    return holdings.concentration_breaches(MarketData(spark, data_dir).positions)


CONCENTRATION_BREACHES_SQL = build_query(
    """
    SELECT amfi_code, portfolio_date, breach_type, subject, sum(weight)::DECIMAL(16, 2) AS weight_pct,
           (sum(weight) - allowed)::DECIMAL(16, 2) AS excess_pct
    FROM (SELECT amfi_code, portfolio_date, weight_pct AS weight, unnest(['stock', 'sector']) AS breach_type,
                 unnest([stock_symbol, sector]) AS subject, unnest([10, 30]) AS allowed
          FROM positions)
    WHERE subject IS NOT NULL
    GROUP BY amfi_code, portfolio_date, breach_type, subject, allowed HAVING sum(weight) > allowed"""
)


def portfolio_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of schemes whose latest portfolios overlap by at least 50 percent."""
    return holdings.portfolio_overlap_pairs(MarketData(spark, data_dir).positions)


PORTFOLIO_OVERLAP_PAIRS_SQL = build_query(
    "SELECT * FROM overlaps_found", **_OVERLAP_CTES
)


def overlap_fund_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schemes into connected components of the portfolio overlap graph."""
    return holdings.overlap_fund_clusters(MarketData(spark, data_dir).positions)


OVERLAP_FUND_CLUSTERS_SQL = build_query(
    """
    SELECT *, count(*) OVER (PARTITION BY cluster_code) AS cluster_size
    FROM (SELECT amfi_code, min(relative) AS cluster_code FROM reachable GROUP BY ALL)""",
    recursive=True,
    **_OVERLAP_CTES,
    links="SELECT unnest([code_a, code_b]) AS here, unnest([code_b, code_a]) AS there FROM overlaps_found",
    reachable="""
        SELECT amfi_code, amfi_code AS relative FROM portfolios
        UNION
        SELECT amfi_code, there FROM reachable JOIN links ON here = relative""",
)
