"""Queries on daily NAV history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics import prices
from fundloom.analytics.market import MarketData
from fundloom.plans.duckdb_sql import percent_change, mean, build_query
from fundloom.plans.reporting_dates import YEAR_END

_MONTHLY_AVERAGES_SQL = f"""
    SELECT *, {mean("avg_monthly_nav", 12, 4, "OVER (series ROWS 2 PRECEDING)")} AS nav_3m_moving_avg,
           {mean("avg_monthly_nav", 12, 4, "OVER (series ROWS 11 PRECEDING)")} AS nav_12m_moving_avg,
           row_number() OVER series AS month_no
    FROM (SELECT amfi_code, date_trunc('month', nav_date)::DATE AS month_start,
                 {mean("nav", 12, 4)} AS avg_monthly_nav
          FROM prices GROUP BY ALL)
    WINDOW series AS (PARTITION BY amfi_code ORDER BY month_start)"""


def nav_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly average NAV with three- and twelve-month moving averages."""
    market = MarketData(spark, data_dir)
    return prices.nav_moving_averages(market.price_series, market.funds)


NAV_MOVING_AVERAGES_SQL = build_query(
    """
    SELECT amfi_code, scheme_name, month_start, avg_monthly_nav, nav_3m_moving_avg, nav_12m_moving_avg
    FROM averages JOIN funds USING (amfi_code)""",
    averages=_MONTHLY_AVERAGES_SQL,
)


def nav_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate entry and exit signals from each scheme's three- and twelve-month moving average crossovers."""
    return prices.nav_crossover_signals(MarketData(spark, data_dir).price_series)


NAV_CROSSOVER_SIGNALS_SQL = build_query(
    """
    SELECT amfi_code, month_start, if(side > 0, 'entry', 'exit') AS signal, nav_3m_moving_avg, nav_12m_moving_avg
    FROM (SELECT *, sign(nav_3m_moving_avg - nav_12m_moving_avg) AS side FROM averages)
    WHERE month_no >= 12 AND side <> 0
    QUALIFY side = -lag(side) OVER (PARTITION BY amfi_code ORDER BY month_start)""",
    averages=_MONTHLY_AVERAGES_SQL,
)


def annual_nav_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's return for every calendar year."""
    market = MarketData(spark, data_dir)
    return prices.annual_nav_returns(market.prices, market.funds)


ANNUAL_NAV_RETURNS_SQL = build_query(f"""
    SELECT amfi_code, scheme_name, fund_house, nav_year, round(opening, 2)::DECIMAL(11, 2) AS year_start_nav,
           round(closing, 2)::DECIMAL(11, 2) AS year_end_nav, {percent_change("closing", "opening", 18)} AS annual_return_pct
    FROM (SELECT amfi_code, year(nav_date)::INTEGER AS nav_year,
                 arg_min(nav, nav_date) AS opening, arg_max(nav, nav_date) AS closing
          FROM prices GROUP BY ALL)
    JOIN funds USING (amfi_code)""")


def average_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average NAV per scheme and across all schemes."""
    return prices.average_nav(MarketData(spark, data_dir).prices)


AVERAGE_NAV_SQL = build_query(f"""
    SELECT amfi_code, count(*) AS price_count, {mean("nav", 12, 4)} AS avg_nav
    FROM prices GROUP BY ROLLUP (amfi_code)""")


def compare_nav_trends(
    spark: SparkSession, data_dir: str, codes: list[int] | None = None
) -> DataFrame:
    """Return the given schemes' NAV series for charting, defaulting to the first three in the fund master."""
    market = MarketData(spark, data_dir)
    return prices.compare_nav_trends(market.prices, market.funds, codes=codes)


COMPARE_NAV_TRENDS_SQL = build_query("""
    SELECT amfi_code, nav_date, series_no, series_label, nav FROM prices
    JOIN (SELECT amfi_code, row_number() OVER (ORDER BY line_no)::INTEGER AS series_no,
                 scheme_name[:30] AS series_label
          FROM funds QUALIFY series_no <= 3) USING (amfi_code)""")


def nav_trend(spark: SparkSession, data_dir: str, code: int | None = None) -> DataFrame:
    """Return one scheme's NAV series in date order, defaulting to the first scheme in the fund master."""
    market = MarketData(spark, data_dir)
    trend_df = prices.compare_nav_trends(
        market.prices, market.funds, 1, None if code is None else [code]
    )
    return trend_df.selectExpr("amfi_code", "nav_date", "nav")


NAV_TREND_SQL = build_query(
    "SELECT amfi_code, nav_date, nav FROM prices WHERE amfi_code = (SELECT arg_min(amfi_code, line_no) FROM funds)"
)


def verify_published_returns(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Reconcile the vendor's one-, three- and five-year returns with returns computed from NAV history."""
    market = MarketData(spark, data_dir)
    anchor_prices_df = market.prices_within(prices.anchor_date_ranges(as_of).values())
    return prices.verify_published_returns(anchor_prices_df, market.performance, as_of)


VERIFY_PUBLISHED_RETURNS_SQL = build_query(
    """
    SELECT amfi_code, opening.years_back AS horizon_years, opening.nav AS start_nav, closing.nav AS end_nav,
           100 * (pow(closing.nav / opening.nav, 1 / opening.years_back) - 1) AS computed_pct,
           [return_1yr_pct, NULL, return_3yr_pct, NULL, return_5yr_pct][opening.years_back] AS published_pct,
           abs(computed_pct - published_pct) > 1 AS mismatch
    FROM published JOIN anchors AS opening USING (amfi_code) JOIN anchors AS closing USING (amfi_code)
    WHERE opening.years_back > 0 AND closing.years_back = 0""",
    anchors=f"""
        SELECT amfi_code, ({YEAR_END.year} - year(nav_date))::INTEGER AS years_back, arg_max(nav, nav_date) AS nav
        FROM prices WHERE strftime(nav_date, '%m-%d') >= '12-24' AND years_back IN (0, 1, 3, 5) GROUP BY ALL""",
)


def fund_risk_from_nav(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute each scheme's volatility, Sharpe and Sortino ratios and maximum drawdown from its NAV history."""
    return prices.fund_risk_from_nav(MarketData(spark, data_dir).price_series, as_of)


FUND_RISK_FROM_NAV_SQL = build_query(
    """
    SELECT amfi_code, return_count, spread * sqrt(252) * 100 AS volatility_pct,
           CASE WHEN spread >= 1e-12 THEN reward / spread * sqrt(252) END AS sharpe_ratio,
           CASE WHEN downside >= 1e-12 THEN reward / downside * sqrt(252) END AS sortino_ratio, max_drawdown_pct
    FROM (SELECT amfi_code, count(*) AS return_count, avg(change) AS reward, stddev_samp(change) AS spread,
                 sqrt(avg(pow(least(change, 0), 2))) AS downside, 100 * min(fall) AS max_drawdown_pct
          FROM changes WHERE change IS NOT NULL GROUP BY ALL)
    WHERE return_count >= 2""",
    changes=f"""
        SELECT amfi_code, nav / lag(nav) OVER series - 1 AS change, nav / max(nav) OVER series - 1 AS fall
        FROM prices WHERE nav_date <= DATE '{YEAR_END}'
        WINDOW series AS (PARTITION BY amfi_code ORDER BY nav_date)""",
)


def fund_versus_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's beta and excess return against its own benchmark index."""
    market = MarketData(spark, data_dir)
    return prices.fund_versus_benchmark(
        market.price_series, market.funds, market.closes
    )


FUND_VERSUS_BENCHMARK_SQL = build_query(
    """
    SELECT amfi_code, benchmark, count(*) AS paired_days,
           CASE WHEN var_samp(index_change) >= 1e-18 THEN regr_slope(fund_change, index_change) END AS beta,
           100 * (arg_max(nav, nav_date) / arg_min(nav, nav_date) - 1) AS fund_return_pct,
           100 * (arg_max(close_value, nav_date) / arg_min(close_value, nav_date) - 1) AS index_return_pct,
           fund_return_pct - index_return_pct AS excess_return_pct
    FROM pairs GROUP BY amfi_code, benchmark HAVING count(*) >= 3""",
    pairs="""
        SELECT amfi_code, benchmark, nav_date, nav, close_value, nav / lag(nav) OVER series - 1 AS fund_change,
               close_value / lag(close_value) OVER series - 1 AS index_change
        FROM prices JOIN funds USING (amfi_code)
        JOIN clean_benchmark_indices ON index_name = benchmark AND index_date = nav_date AND close_value > 0
        WINDOW series AS (PARTITION BY amfi_code ORDER BY nav_date)""",
)


def check_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trading-day gaps in each scheme's NAV history, and NAVs on non-trading days (no index close)."""
    market = MarketData(spark, data_dir)
    return prices.calendar_findings(
        market.price_series, market.cleaned("benchmark_indices").select("index_date")
    )


CHECK_PRICE_CALENDAR_SQL = build_query(
    """
    SELECT amfi_code, min(index_date) AS first_date, max(index_date) AS last_date, 'gap' AS finding,
           count(*) AS day_count
    FROM strides JOIN trading_days ON index_date > previous AND index_date < nav_date GROUP BY amfi_code, nav_date
    UNION ALL
    SELECT amfi_code, nav_date, nav_date, 'off_calendar', 1
    FROM prices ANTI JOIN trading_days ON nav_date = index_date""",
    trading_days="SELECT DISTINCT index_date FROM clean_benchmark_indices",
    strides="""
        SELECT amfi_code, nav_date, lag(nav_date) OVER (PARTITION BY amfi_code ORDER BY nav_date) AS previous
        FROM prices SEMI JOIN trading_days ON nav_date = index_date""",
)
