"""Rankings and comparisons based on vendor-published performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from fundloom.functions.expressions import Number, literal, named_columns
from fundloom.functions.numbers import mean, unrounded_mean
from fundloom.operators import ranking
from fundloom.operators.joins import lookup
from fundloom.sources.datasets import SCHEME_PERFORMANCE
from fundloom.session import materialize

FUND_ID_COLUMNS = ("amfi_code", "scheme_name", "fund_house")
RETURN_COLUMNS = ("return_1yr_pct", "return_3yr_pct", "return_5yr_pct")
EXCESS_RETURN = "return_3yr_pct - benchmark_3yr_pct"

# Report labels for the top fund in a peer group and for each quartile, from best to worst.
LEADER_LABEL = "🥇 Category Topper"
QUARTILE_LABELS = (
    "🟢 Top Quartile",
    "🟡 Second Quartile",
    "🟠 Third Quartile",
    "🔴 Bottom Quartile",
)

# Report labels indexed by the number of return horizons (0 to 3) that beat the benchmark.
CONSISTENCY_LABELS = (
    "Underperformer ❌",
    "Inconsistent",
    "Moderate Outperformer",
    "Consistent Outperformer ✅",
)

# Report labels keyed by (beats benchmark, is low risk).
QUADRANT_LABELS = {
    (True, True): "Efficient (High Return, Low Risk)",
    (True, False): "Outperformer (High Risk)",
    (False, True): "Underperformer (Low Risk)",
    (False, False): "Inefficient (Low Return, High Risk)",
}


def join_fund_performance(funds: DataFrame, performance: DataFrame) -> DataFrame:
    """Inner join funds to their published metrics, taking shared columns from the fund master."""
    metric_columns = [name for name in performance.columns if name not in funds.columns]
    return funds.join(performance.selectExpr("amfi_code", *metric_columns), "amfi_code")


def fund_fact_sheet(funds: DataFrame, performance: DataFrame) -> DataFrame:
    """Return the attributes and metrics for each fund's detail page."""
    return join_fund_performance(funds, performance).selectExpr(
        *FUND_ID_COLUMNS,
        "category",
        "sub_category",
        "plan",
        "benchmark",
        "fund_manager",
        "launch_date",
        "expense_ratio_pct",
        "exit_load_pct",
        "risk_category",
        *RETURN_COLUMNS,
        "benchmark_3yr_pct",
        f"{EXCESS_RETURN} AS alpha_3yr",
        "beta",
        "sharpe_ratio",
        "sortino_ratio",
        "max_drawdown_pct",
        "aum_crore",
        "morningstar_rating",
        "risk_grade",
    )


def top_rated_funds(
    funds: DataFrame, performance: DataFrame, stars: int = 5
) -> DataFrame:
    """Return funds rated exactly `stars`, with their three-year return and Sharpe ratio."""
    return (
        join_fund_performance(funds, performance)
        .filter(f"morningstar_rating = {literal(stars)}")
        .selectExpr(
            *FUND_ID_COLUMNS,
            "category",
            "plan",
            "morningstar_rating",
            "return_3yr_pct",
            "sharpe_ratio",
        )
    )


def top_funds_by(performance: DataFrame, metric_column: str, count: int) -> DataFrame:
    """Return the top `count` funds by a metric, ranked in `place`. Nulls sort last; lower AMFI codes win ties."""
    return ranking.top_n(
        performance, count, [desc_nulls_last(metric_column), "amfi_code"]
    )


def top_funds_by_aum(performance: DataFrame, count: int = 5) -> DataFrame:
    """Return the largest schemes by assets under management."""
    return top_funds_by(performance, "aum_crore", count).selectExpr(
        "place", *FUND_ID_COLUMNS, "category", "aum_crore"
    )


def top_by_5yr_return(performance: DataFrame, count: int = 10) -> DataFrame:
    """Return the top funds by five-year return. Excess return uses three years, the only benchmark horizon."""
    return top_funds_by(performance, "return_5yr_pct", count).selectExpr(
        "place",
        *FUND_ID_COLUMNS,
        "category",
        *RETURN_COLUMNS,
        "benchmark_3yr_pct",
        f"{EXCESS_RETURN} AS alpha_vs_benchmark",
        "morningstar_rating",
    )


def top_by_1yr_return(performance: DataFrame, count: int = 10) -> DataFrame:
    """Return the top funds by one-year return, with all performance columns."""
    return top_funds_by(performance, "return_1yr_pct", count).selectExpr(
        "place", *SCHEME_PERFORMANCE.columns
    )


def above_average_aum(performance: DataFrame) -> DataFrame:
    """Return funds whose AUM exceeds the unrounded mean for their category."""
    category_averages = performance.groupBy("category").agg(
        *named_columns(
            exact_mean=unrounded_mean("aum_crore"),
            category_avg_aum_crore=mean("aum_crore", 13, 0),
        )
    )
    return (
        lookup(performance, category_averages, ["category"])
        .filter("aum_crore > exact_mean")
        .selectExpr(*FUND_ID_COLUMNS, "category", "aum_crore", "category_avg_aum_crore")
    )


def risk_adjusted_ranking(funds: DataFrame, performance: DataFrame) -> DataFrame:
    """Rank funds with a positive Sharpe ratio from highest to lowest, storing the rank in `place`."""
    positive_sharpe_funds = join_fund_performance(funds, performance).filter(
        "sharpe_ratio > 0"
    )
    metric_columns = (
        "return_3yr_pct",
        "std_dev_ann_pct",
        "sharpe_ratio",
        "sortino_ratio",
        "max_drawdown_pct",
    )
    fund_metrics = positive_sharpe_funds.selectExpr(
        *FUND_ID_COLUMNS, "category", *metric_columns, "risk_grade"
    )
    return ranking.add_global_row_number(
        fund_metrics, [desc("sharpe_ratio"), "amfi_code"]
    )


def strong_houses(
    funds: DataFrame, performance: DataFrame, min_return_pct: Number = 12
) -> DataFrame:
    """Return fund houses whose unrounded mean three-year return exceeds `min_return_pct`, highest first."""
    by_fund_house = join_fund_performance(funds, performance).groupBy("fund_house")
    return (
        by_fund_house.agg(
            *named_columns(
                schemes_count="count(*)",
                avg_3yr_return=mean("return_3yr_pct", 8, 2),
                avg_sharpe_ratio=mean("sharpe_ratio", 8, 2),
                min_3yr_return="min(return_3yr_pct)",
                max_3yr_return="max(return_3yr_pct)",
                exact_mean=unrounded_mean("return_3yr_pct"),
            )
        )
        .filter(f"exact_mean > {literal(min_return_pct)}")
        .drop("exact_mean")
        .orderBy(desc("avg_3yr_return"), asc_nulls_last("fund_house"))
    )


def peer_ranking(funds: DataFrame, performance: DataFrame) -> DataFrame:
    """Compute each fund's rank and quartile by three-year return within its sub-category and plan.

    Ties share a rank and null returns rank last. Ranks are derived from a cumulative histogram to
    avoid sorting a very large peer group in a single task.
    """
    peer_keys = ["sub_category", "plan"]
    fund_returns = materialize(
        join_fund_performance(funds, performance).selectExpr(
            *FUND_ID_COLUMNS, *peer_keys, "return_3yr_pct"
        ),
        "peers",
    )
    ranks = ranking.compute_cumulative_histogram(
        fund_returns, "return_3yr_pct", by=peer_keys
    ).selectExpr(
        *peer_keys,
        "return_3yr_pct",
        "total - below - frequency + 1 AS standing",
        "total",
    )
    quartile_cases = " ".join(
        f"WHEN standing <= ceil({quartile} * total / 4) THEN {literal(label)}"
        for quartile, label in enumerate(QUARTILE_LABELS, 1)
    )
    return lookup(
        fund_returns, ranks, [*peer_keys, "return_3yr_pct"], nulls_match=True
    ).selectExpr(
        *fund_returns.columns,
        "standing AS rank_3yr_in_category",
        "total AS peers_count",
        f"CASE WHEN standing = 1 THEN {literal(LEADER_LABEL)} {quartile_cases} END AS quartile_label",
    )


def benchmark_beaters(funds: DataFrame, performance: DataFrame) -> DataFrame:
    """Count how many of each fund's three returns beat its three-year benchmark. Nulls are not counted."""
    win_count_expr = " + ".join(
        f"if({column} > benchmark_3yr_pct, 1, 0)" for column in RETURN_COLUMNS
    )
    return join_fund_performance(funds, performance).selectExpr(
        *FUND_ID_COLUMNS,
        "category",
        "plan",
        *RETURN_COLUMNS,
        "benchmark_3yr_pct",
        "alpha",
        f"{win_count_expr} AS periods_beating_benchmark",
        f"array({', '.join(map(literal, CONSISTENCY_LABELS))})[{win_count_expr}] AS performance_label",
    )


def risk_return_quadrants(
    performance: DataFrame, risk_limit_pct: Number = 18
) -> DataFrame:
    """Return each fund's coordinates and quadrant on a risk-return plot. Null risk is treated as high."""
    beats_benchmark_expr = "(return_3yr_pct > benchmark_3yr_pct) IS TRUE"
    low_risk_expr = f"(std_dev_ann_pct < {literal(risk_limit_pct)}) IS TRUE"
    quadrant_cases = " ".join(
        f"WHEN ({beats_benchmark_expr}) = {beats_benchmark} AND ({low_risk_expr}) = {is_low_risk} THEN {literal(label)}"
        for (beats_benchmark, is_low_risk), label in QUADRANT_LABELS.items()
    )
    return performance.selectExpr(
        *FUND_ID_COLUMNS,
        "category",
        "std_dev_ann_pct AS risk_x_axis",
        "return_3yr_pct AS return_y_axis",
        "benchmark_3yr_pct AS benchmark_return",
        "sharpe_ratio",
        f"CASE {quadrant_cases} END AS quadrant_label",
    )


def describe_by(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Compute summary and box plot statistics for a decimal column, per non-null group.

    Quartiles are exact. Whiskers extend to the furthest values within 1.5 interquartile ranges of the
    box, and values beyond that are outliers.
    """
    histogram = ranking.compute_cumulative_histogram(
        df.filter(f"{group_column} IS NOT NULL AND {value_column} IS NOT NULL"),
        value_column,
        by=[group_column],
    )
    group_stats = histogram.groupBy(group_column).agg(
        *named_columns(
            mean=f"double(sum({value_column} * frequency)) / sum(frequency)",
            q1=ranking.quantile(value_column, 0.25),
            median=ranking.quantile(value_column, 0.5),
            q3=ranking.quantile(value_column, 0.75),
        )
    )
    is_inlier = f"{value_column} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    grouped = lookup(histogram, group_stats, [group_column]).groupBy(group_column)
    return grouped.agg(
        *named_columns(
            count="sum(frequency)",
            mean="max(mean)",
            std=f"sqrt(try_divide(sum(frequency * pow({value_column} - mean, 2)), sum(frequency) - 1))",
            min=f"double(min({value_column}))",
            q1="double(max(q1))",
            median="double(max(median))",
            q3="double(max(q3))",
            max=f"double(max({value_column}))",
            whisker_low=f"double(least(min({value_column}) FILTER (WHERE {is_inlier}), max(q1)))",
            whisker_high=f"double(greatest(max({value_column}) FILTER (WHERE {is_inlier}), max(q3)))",
            outlier_count=f"sum(if({is_inlier}, 0, frequency))",
        )
    ).orderBy(group_column)


def return_distribution_by_category(performance: DataFrame) -> DataFrame:
    """Summarize the distribution of three-year returns within each category."""
    column_mapping = {
        stat: f"{stat}_return" for stat in ("mean", "std", "min", "median", "max")
    }
    category_stats = describe_by(performance, "category", "return_3yr_pct")
    return category_stats.withColumnsRenamed(
        {"count": "return_count", **column_mapping}
    )
