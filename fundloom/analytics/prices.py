"""Trends, returns and risk metrics computed from daily prices.

Prices have one row per scheme and day, so each per-scheme window is bounded by the number of dates.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fundloom.functions.dates import month_start
from fundloom.functions.expressions import Number, literal, named_columns, is_in
from fundloom.functions.numbers import mean, percent_change, ratio
from fundloom.operators.frames import (
    with_columns,
    create_literal_df,
    repartition_by_row_count,
    union_by_name,
)
from fundloom.operators.joins import fits_broadcast

TRADING_DAYS_PER_YEAR = 252
SHORT_AVERAGE_MONTHS = 3
LONG_AVERAGE_MONTHS = 12
PUBLISHED_RETURNS = {1: "return_1yr_pct", 3: "return_3yr_pct", 5: "return_5yr_pct"}
CHART_LABEL_LENGTH = 30

# Deviations and variances below these thresholds are rounding noise, so dividing by them is meaningless.
NEGLIGIBLE_DEVIATION = 1e-12
NEGLIGIBLE_VARIANCE = 1e-18

_DAILY_WINDOW = "PARTITION BY amfi_code ORDER BY nav_date"
_MONTHLY_WINDOW = "PARTITION BY amfi_code ORDER BY month_start"


def monthly_averages(prices: DataFrame) -> DataFrame:
    """Compute each scheme's mean NAV per month, with moving averages of those rounded means.

    Moving averages skip months without prices and use partial windows at the start of the series.
    """

    def moving_average_expr(months: int) -> str:
        window = f"OVER ({_MONTHLY_WINDOW} ROWS {months - 1} PRECEDING)"
        return (
            f"CAST(sum(avg_monthly_nav) {window} / count(*) {window} AS decimal(12, 4))"
        )

    by_month = prices.groupBy(
        "amfi_code", *named_columns(month_start=month_start("nav_date"))
    )
    return with_columns(
        by_month.agg(*named_columns(avg_monthly_nav=mean("nav", 12, 4))),
        nav_3m_moving_avg=moving_average_expr(SHORT_AVERAGE_MONTHS),
        nav_12m_moving_avg=moving_average_expr(LONG_AVERAGE_MONTHS),
    )


def nav_moving_averages(prices: DataFrame, funds: DataFrame) -> DataFrame:
    """Return `monthly_averages` with scheme names for the funds in the fund master."""
    averages = monthly_averages(prices)
    return averages.join(funds, "amfi_code").selectExpr(
        "amfi_code", "scheme_name", *averages.columns[1:]
    )


def nav_crossover_signals(prices: DataFrame) -> DataFrame:
    """Find months where the short moving average crosses above (`entry`) or below (`exit`) the long one.

    Skips months before the long average has a full window and months where the averages are equal.
    """
    monthly_signals = with_columns(
        monthly_averages(prices),
        month_no=f"row_number() OVER ({_MONTHLY_WINDOW})",
        signal="if(nav_3m_moving_avg > nav_12m_moving_avg, 'entry', 'exit')",
    )
    valid_signals = monthly_signals.filter(
        f"month_no >= {LONG_AVERAGE_MONTHS} AND nav_3m_moving_avg != nav_12m_moving_avg"
    )
    return (
        with_columns(
            valid_signals, previous_signal=f"lag(signal) OVER ({_MONTHLY_WINDOW})"
        )
        .filter("signal != previous_signal")
        .selectExpr(
            "amfi_code",
            "month_start",
            "signal",
            "nav_3m_moving_avg",
            "nav_12m_moving_avg",
        )
    )


def annual_nav_returns(prices: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute each fund's return per calendar year from the first and last NAV within that year."""
    yearly_navs = prices.groupBy(
        "amfi_code", *named_columns(nav_year="year(nav_date)")
    ).agg(
        *named_columns(opening="min_by(nav, nav_date)", closing="max_by(nav, nav_date)")
    )
    return yearly_navs.join(funds, "amfi_code").selectExpr(
        "amfi_code",
        "scheme_name",
        "fund_house",
        "nav_year",
        "CAST(opening AS decimal(11, 2)) AS year_start_nav",
        "CAST(closing AS decimal(11, 2)) AS year_end_nav",
        f"{percent_change('closing', 'opening', 18, 2)} AS annual_return_pct",
    )


def average_nav(prices: DataFrame) -> DataFrame:
    """Compute the mean NAV per scheme, plus the overall mean in a row with a null `amfi_code`."""
    scheme_totals = prices.groupBy("amfi_code").agg(
        *named_columns(price_count="count(*)", total="sum(nav)")
    )
    rollup_rows = with_columns(
        scheme_totals, amfi_code="explode(array(amfi_code, NULL))"
    )
    zero_count_row = create_literal_df(
        prices.sparkSession, [(0,)], {"price_count": "bigint"}
    )
    average_expr = ratio(
        "CAST(sum(total) AS decimal(26, 4))", "sum(price_count)", 12, 4
    )
    grouped = union_by_name([rollup_rows, zero_count_row]).groupBy("amfi_code")
    return grouped.agg(
        *named_columns(price_count="sum(price_count)", avg_nav=average_expr)
    )


def compare_nav_trends(
    prices: DataFrame,
    funds: DataFrame,
    count: int = 3,
    codes: Sequence[int] | None = None,
) -> DataFrame:
    """Return the full, labelled NAV series for `codes`, defaulting to the fund master's first `count` funds.

    The few selected codes are applied as a literal filter so predicate pushdown can skip most prices.
    """
    if codes is None:
        sort_column = "line_no" if "line_no" in funds.columns else "amfi_code"
        codes = [
            fund.amfi_code
            for fund in funds.orderBy(sort_column).select("amfi_code").take(count)
        ]
    code_filter = is_in("amfi_code", codes)
    labels = funds.filter(code_filter).selectExpr(
        "amfi_code",
        f"CAST(array_position(array({', '.join(map(literal, codes))}), amfi_code) AS int) AS series_no",
        f"left(scheme_name, {CHART_LABEL_LENGTH}) AS series_label",
    )
    series = prices.filter(code_filter).join(broadcast(labels), "amfi_code")
    return series.selectExpr(
        "amfi_code", "nav_date", "series_no", "series_label", "nav"
    ).orderBy("series_no", "nav_date")


def anchor_date_ranges(
    as_of: date, max_age_days: int = 7
) -> dict[int, tuple[date, date]]:
    """Return the valid date ranges for published returns' start and end NAVs, keyed by years before `as_of`."""

    def get_date_range(year: int) -> tuple[date, date]:
        anchor_date = date(
            year, as_of.month, min(as_of.day, monthrange(year, as_of.month)[1])
        )
        return anchor_date - timedelta(max_age_days), anchor_date

    return {
        years: get_date_range(as_of.year - years) for years in (0, *PUBLISHED_RETURNS)
    }


def verify_published_returns(
    prices: DataFrame,
    performance: DataFrame,
    as_of: date,
    tolerance_pct: Number = 1,
    max_age_days: int = 7,
) -> DataFrame:
    """Reconcile each published annualized return with the return computed from the scheme's NAVs.

    Each anchor date uses the latest NAV at most `max_age_days` old, so only prices within
    `anchor_date_ranges` are needed. Horizons missing a start or end NAV are excluded.
    """
    date_filters = {
        years: f"nav_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
        for years, (start_date, end_date) in anchor_date_ranges(
            as_of, max_age_days
        ).items()
    }
    nav_exprs = {
        f"nav_{years}": f"max_by(nav, nav_date) FILTER (WHERE {predicate})"
        for years, predicate in date_filters.items()
    }
    anchor_navs = (
        prices.filter(" OR ".join(date_filters.values()))
        .groupBy("amfi_code")
        .agg(*named_columns(**nav_exprs))
    )
    stack_args = ", ".join(
        f"{years}, nav_{years}, {column}" for years, column in PUBLISHED_RETURNS.items()
    )
    cagr_expr = (
        "100 * (pow(double(end_nav) / double(start_nav), 1D / horizon_years) - 1)"
    )
    return (
        anchor_navs.join(performance, "amfi_code")
        .selectExpr(
            "amfi_code",
            "nav_0 AS end_nav",
            f"stack({len(PUBLISHED_RETURNS)}, {stack_args}) AS (horizon_years, start_nav, published_pct)",
        )
        .filter("start_nav IS NOT NULL AND end_nav IS NOT NULL")
        .selectExpr(
            "amfi_code",
            "horizon_years",
            "start_nav",
            "end_nav",
            f"{cagr_expr} AS computed_pct",
            "published_pct",
            f"abs({cagr_expr} - published_pct) > {literal(tolerance_pct)} AS mismatch",
        )
    )


def fund_risk_from_nav(prices: DataFrame, as_of: date) -> DataFrame:
    """Compute annualized volatility, Sharpe and Sortino ratios and maximum drawdown, at a risk-free rate of 0."""
    annualization_factor = f"sqrt({TRADING_DAYS_PER_YEAR})"

    def risk_adjusted_return_expr(risk_expr: str) -> str:
        return f"CASE WHEN {risk_expr} >= {NEGLIGIBLE_DEVIATION} THEN avg(change) / {risk_expr} * {annualization_factor} END"

    daily_returns = prices.filter(f"nav_date <= {literal(as_of)}").selectExpr(
        "amfi_code",
        f"{_daily_return('nav')} AS change",
        f"double(nav) / double(max(nav) OVER ({_DAILY_WINDOW} ROWS UNBOUNDED PRECEDING)) - 1 AS drawdown",
    )
    risk_metrics = daily_returns.groupBy("amfi_code").agg(
        *named_columns(
            return_count="count(change)",
            volatility_pct=f"stddev_samp(change) * {annualization_factor} * 100",
            sharpe_ratio=risk_adjusted_return_expr("stddev_samp(change)"),
            sortino_ratio=risk_adjusted_return_expr(
                "sqrt(avg(change * least(change, 0D)))"
            ),
            max_drawdown_pct="100 * min(drawdown)",
        )
    )
    return risk_metrics.filter("return_count >= 2")


def fund_versus_benchmark(
    prices: DataFrame, funds: DataFrame, index_closes: DataFrame
) -> DataFrame:
    """Compute each fund's beta and excess return against its benchmark index over their common dates."""
    index_levels = index_closes.selectExpr(
        "index_name AS benchmark", "index_date AS nav_date", "close_value"
    )
    fund_prices = prices.join(funds.selectExpr("amfi_code", "benchmark"), "amfi_code")
    join_keys = ["benchmark", "nav_date"]
    if fits_broadcast(index_levels):
        aligned_prices = fund_prices.join(broadcast(index_levels), join_keys)
    else:
        # Including the date in the join key avoids skew when many funds share a benchmark.
        # Each task hashes only its partition of the index levels and streams the fund prices.
        aligned_prices = repartition_by_row_count(
            fund_prices.join(index_levels.hint("shuffle_hash"), join_keys),
            prices.count(),
            "amfi_code",
        )
    daily_returns = with_columns(
        aligned_prices,
        fund_change=_daily_return("nav"),
        index_change=_daily_return("close_value"),
    )

    def cumulative_return_expr(price_column: str) -> str:
        return f"100 * (double(max_by({price_column}, nav_date)) / double(min_by({price_column}, nav_date)) - 1)"

    variance = "var_samp(index_change)"
    covariance = "covar_samp(fund_change, index_change)"
    fund_metrics = daily_returns.groupBy("amfi_code", "benchmark").agg(
        *named_columns(
            paired_days="count(*)",
            beta=f"CASE WHEN {variance} >= {NEGLIGIBLE_VARIANCE} THEN {covariance} / {variance} END",
            fund_return_pct=cumulative_return_expr("nav"),
            index_return_pct=cumulative_return_expr("close_value"),
        )
    )
    return with_columns(
        fund_metrics.filter("paired_days >= 3"),
        excess_return_pct="fund_return_pct - index_return_pct",
    )


def calendar_findings(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find each scheme's runs of unpriced trading days (`gap`) and prices on non-trading days (`off_calendar`).

    `trading_days` must have a single date column. Gaps are only reported between two priced trading
    days, and an off-calendar price neither splits nor ends a gap.
    """
    # There are few enough distinct dates to use a single-partition window and broadcast the result.
    trading_calendar = trading_days.toDF("nav_date").distinct()
    window_exprs = {
        "day_no": "row_number()",
        "day_before": "lag(nav_date)",
        "day_after": "lead(nav_date)",
    }
    trading_calendar = with_columns(
        trading_calendar,
        **{
            name: f"{expr} OVER (ORDER BY nav_date)"
            for name, expr in window_exprs.items()
        },
    )
    prices_with_gaps = with_columns(
        prices.join(broadcast(trading_calendar), "nav_date", "left"),
        missed=f"day_no - 1L - lag(day_no) IGNORE NULLS OVER ({_DAILY_WINDOW})",
        first_missed=f"lag(day_after) IGNORE NULLS OVER ({_DAILY_WINDOW})",
    )
    return prices_with_gaps.filter("day_no IS NULL OR missed > 0").selectExpr(
        "amfi_code",
        "nvl2(day_no, first_missed, nav_date) AS first_date",
        "nvl2(day_no, day_before, nav_date) AS last_date",
        "nvl2(day_no, 'gap', 'off_calendar') AS finding",
        "nvl2(day_no, missed, 1) AS day_count",
    )


def _daily_return(price_column: str) -> str:
    return f"double({price_column}) / double(lag({price_column}) OVER ({_DAILY_WINDOW})) - 1"
