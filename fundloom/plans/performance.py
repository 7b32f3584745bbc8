"""Queries on published fund performance metrics."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import performance
from fundloom.analytics.market import MarketData
from fundloom.plans.duckdb_sql import mean, ratio, build_query


def _top_funds_sql(metric_col: str, limit: int, columns: str) -> str:
    return build_query(f"""
        SELECT row_number() OVER (ORDER BY {metric_col} DESC NULLS LAST, amfi_code)::INTEGER AS place, {columns}
        FROM published QUALIFY place <= {limit}""")


def fund_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fund's attributes and performance metrics into one record for its detail page."""
    market = MarketData(spark, data_dir)
    return performance.fund_fact_sheet(market.funds, market.performance)


FUND_FACT_SHEET_SQL = build_query("""
    SELECT amfi_code, scheme_name, fund_house, category, sub_category, plan, benchmark, fund_manager,
           launch_date, expense_ratio_pct, exit_load_pct, risk_category, return_1yr_pct, return_3yr_pct,
           return_5yr_pct, benchmark_3yr_pct, return_3yr_pct - benchmark_3yr_pct AS alpha_3yr, beta,
           sharpe_ratio, sortino_ratio, max_drawdown_pct, aum_crore, morningstar_rating, risk_grade
    FROM rated""")


def top_rated_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List funds with a five-star Morningstar rating."""
    market = MarketData(spark, data_dir)
    return performance.top_rated_funds(market.funds, market.performance)


TOP_RATED_FUNDS_SQL = build_query("""
    SELECT amfi_code, scheme_name, fund_house, category, plan, morningstar_rating, return_3yr_pct, sharpe_ratio
    FROM rated WHERE morningstar_rating = 5""")


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five funds by AUM."""
    return performance.top_funds_by_aum(MarketData(spark, data_dir).performance)


TOP_FUNDS_BY_AUM_SQL = _top_funds_sql(
    "aum_crore", 5, "amfi_code, scheme_name, fund_house, category, aum_crore"
)


def top_by_5yr_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten funds by five-year return, with their three-year excess return over the benchmark."""
    return performance.top_by_5yr_return(MarketData(spark, data_dir).performance)


TOP_BY_5YR_RETURN_SQL = _top_funds_sql(
    "return_5yr_pct",
    10,
    """amfi_code, scheme_name, fund_house, category, return_1yr_pct, return_3yr_pct, return_5yr_pct,
    benchmark_3yr_pct, return_3yr_pct - benchmark_3yr_pct AS alpha_vs_benchmark, morningstar_rating""",
)


def top_by_1yr_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten funds by one-year return, with all their performance metrics."""
    return performance.top_by_1yr_return(MarketData(spark, data_dir).performance)


TOP_BY_1YR_RETURN_SQL = _top_funds_sql("return_1yr_pct", 10, "* EXCLUDE (line_no)")


def above_average_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds whose AUM exceeds their category average."""
    return performance.above_average_aum(MarketData(spark, data_dir).performance)


ABOVE_AVERAGE_AUM_SQL = build_query(f"""
    SELECT amfi_code, scheme_name, fund_house, category, aum_crore,
           {ratio("total", "sized", 13, 0)} AS category_avg_aum_crore
    FROM (SELECT *, sum(aum_crore) OVER peers AS total, count(aum_crore) OVER peers AS sized
          FROM published WHERE category IS NOT NULL WINDOW peers AS (PARTITION BY category))
    WHERE aum_crore * sized > total""")


def risk_adjusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all funds with a positive Sharpe ratio."""
    market = MarketData(spark, data_dir)
    return performance.risk_adjusted_ranking(market.funds, market.performance)


RISK_ADJUSTED_RANKING_SQL = build_query("""
    SELECT row_number() OVER (ORDER BY sharpe_ratio DESC, amfi_code) AS place,
           amfi_code, scheme_name, fund_house, category, return_3yr_pct, std_dev_ann_pct, sharpe_ratio,
           sortino_ratio, max_drawdown_pct, risk_grade
    FROM rated WHERE sharpe_ratio > 0""")


def strong_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund houses whose average three-year annualised return exceeds 12 percent."""
    market = MarketData(spark, data_dir)
    return performance.strong_houses(market.funds, market.performance)


STRONG_HOUSES_SQL = build_query(f"""
    SELECT fund_house, count(*) AS schemes_count, {mean("return_3yr_pct", 8, 2)} AS avg_3yr_return,
           {mean("sharpe_ratio", 8, 2)} AS avg_sharpe_ratio,
           min(return_3yr_pct) AS min_3yr_return, max(return_3yr_pct) AS max_3yr_return
    FROM rated GROUP BY fund_house HAVING sum(return_3yr_pct - 12) > 0""")


def peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funds by three-year return within each sub-category and plan, and assign quartile labels."""
    market = MarketData(spark, data_dir)
    return performance.peer_ranking(market.funds, market.performance)


PEER_RANKING_SQL = build_query(f"""
    SELECT *, if(rank_3yr_in_category = 1, '{performance.LEADER_LABEL}',
                 {list(performance.QUARTILE_LABELS)}[4 * (rank_3yr_in_category - 1) // peers_count + 1]
              ) AS quartile_label
    FROM (SELECT amfi_code, scheme_name, fund_house, sub_category, plan, return_3yr_pct,
                 rank() OVER (peers ORDER BY return_3yr_pct DESC NULLS LAST) AS rank_3yr_in_category,
                 count(*) OVER peers AS peers_count
          FROM rated WINDOW peers AS (PARTITION BY sub_category, plan))""")


def benchmark_beaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fund by the number of horizons over which it outperformed its benchmark's three-year return."""
    market = MarketData(spark, data_dir)
    return performance.benchmark_beaters(market.funds, market.performance)


BENCHMARK_BEATERS_SQL = build_query(f"""
    SELECT *, {list(performance.CONSISTENCY_LABELS)}[periods_beating_benchmark + 1] AS performance_label
    FROM (SELECT amfi_code, scheme_name, fund_house, category, plan, return_1yr_pct, return_3yr_pct,
                 return_5yr_pct, benchmark_3yr_pct, alpha,
                 len(list_filter([return_1yr_pct, return_3yr_pct, return_5yr_pct],
                                 lambda earned: earned > benchmark_3yr_pct))::INTEGER AS periods_beating_benchmark
          FROM rated)""")


def risk_return_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fund to a risk-return quadrant."""
    return performance.risk_return_quadrants(MarketData(spark, data_dir).performance)


RISK_RETURN_QUADRANTS_SQL = build_query(
    """
    SELECT amfi_code, scheme_name, fund_house, category, std_dev_ann_pct AS risk_x_axis,
           return_3yr_pct AS return_y_axis, benchmark_3yr_pct AS benchmark_return, sharpe_ratio, quadrant_label
    FROM published JOIN quadrants AS quadrant(beats, calm, quadrant_label)
      ON beats = coalesce(return_3yr_pct > benchmark_3yr_pct, false)
     AND calm = coalesce(std_dev_ann_pct < 18, false)""",
    quadrants="VALUES "
    + ", ".join(
        str((*flags, label)) for flags, label in performance.QUADRANT_LABELS.items()
    ),
)


def return_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for three-year returns by category, using all published rows."""
    return performance.return_distribution_by_category(
        MarketData(spark, data_dir).cleaned("scheme_performance")
    )


RETURN_DISTRIBUTION_BY_CATEGORY_SQL = build_query(
    """
    SELECT category, count(*) AS return_count, avg(points) / 100 AS mean_return,
           stddev_samp(points) / 100 AS std_return, min(points) / 100 AS min_return,
           box[1] / 100 AS q1, box[2] / 100 AS median_return, box[3] / 100 AS q3, max(points) / 100 AS max_return,
           least(min(points) FILTER (points >= box[1] - reach), box[1]) / 100 AS whisker_low,
           greatest(max(points) FILTER (points <= box[3] + reach), box[3]) / 100 AS whisker_high,
           count(*) FILTER (points < box[1] - reach OR points > box[3] + reach) AS outlier_count
    FROM basis_points JOIN (SELECT *, 1.5 * (box[3] - box[1]) AS reach FROM boxes) USING (category)
    GROUP BY category, box""",
    basis_points="""
        SELECT category, (return_3yr_pct * 100)::DOUBLE AS points FROM clean_scheme_performance
        WHERE category IS NOT NULL AND return_3yr_pct IS NOT NULL""",
    boxes="SELECT category, quantile_cont(points, [0.25, 0.5, 0.75]) AS box FROM basis_points GROUP BY ALL",
)
