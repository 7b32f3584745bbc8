"""Reports on scheme counts and expense ratios."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from fundloom.functions.expressions import Number, literal, named_columns
from fundloom.functions.numbers import mean, unrounded_mean


def schemes_per_house(funds: DataFrame) -> DataFrame:
    """Count each fund house's total, direct and regular schemes; other plans count only toward the total."""
    counts = funds.groupBy("fund_house").agg(
        *named_columns(
            total_schemes="count(*)",
            direct_plans="count_if(plan = 'Direct')",
            regular_plans="count_if(plan = 'Regular')",
        )
    )
    return counts.orderBy(desc("total_schemes"), asc_nulls_last("fund_house"))


def count_funds_by(funds: DataFrame, column: str) -> DataFrame:
    """Count funds per value of `column`, including null, sorted by descending count."""
    counts = funds.groupBy(column).agg(*named_columns(total_funds="count(*)"))
    return counts.orderBy(desc("total_funds"), asc_nulls_last(column))


def expense_by_category(funds: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum expense ratio per category and plan."""
    expense_stats = funds.groupBy("category", "plan").agg(
        *named_columns(
            avg_expense_ratio_pct=mean("expense_ratio_pct", 5, 2),
            min_expense_ratio_pct="min(expense_ratio_pct)",
            max_expense_ratio_pct="max(expense_ratio_pct)",
            fund_count="count(*)",
        )
    )
    return expense_stats.orderBy(asc_nulls_last("category"), asc_nulls_last("plan"))


def expensive_funds(funds: DataFrame, threshold_pct: Number = 1.5) -> DataFrame:
    """Return funds whose expense ratio is strictly above the advisory threshold."""
    return funds.filter(f"expense_ratio_pct > {literal(threshold_pct)}").selectExpr(
        "amfi_code",
        "scheme_name",
        "fund_house",
        "category",
        "plan",
        "expense_ratio_pct",
    )


def category_summary(funds: DataFrame, rounded: bool = True) -> DataFrame:
    """Return the count of named funds, mean expense ratio and mean minimum investments per category.

    With `rounded`, the ratio is rounded to two decimal places and the minimums to integers (half-even).
    """

    def build_avg_expr(column: str, precision: int, scale: int) -> str:
        avg_expr = unrounded_mean(f"CAST({column} AS decimal({precision}, {scale}))")
        return (
            f"CAST(bround({avg_expr}, {scale}) AS decimal({precision}, {scale}))"
            if rounded
            else avg_expr
        )

    by_category = funds.filter("category IS NOT NULL").groupBy("category")
    return by_category.agg(
        *named_columns(
            fund_count="count(scheme_name)",
            avg_expense_ratio=build_avg_expr("expense_ratio_pct", 5, 2),
            avg_min_sip=build_avg_expr("min_sip_amount", 10, 0),
            avg_min_lumpsum=build_avg_expr("min_lumpsum_amount", 10, 0),
        )
    ).orderBy("category")


def expense_distribution(funds: DataFrame, bucket_width: Number = 0.25) -> DataFrame:
    """Return a histogram of expense ratios. Each bucket includes its start and excludes its end."""
    width_expr = literal(bucket_width)
    start_expr = (
        f"CAST(floor(expense_ratio_pct / {width_expr}) * {width_expr} AS decimal(6, 2))"
    )
    return (
        funds.filter("expense_ratio_pct IS NOT NULL")
        .groupBy(*named_columns(bucket_start=start_expr))
        .agg(*named_columns(fund_count="count(*)"))
        .selectExpr(
            "bucket_start",
            f"CAST(bucket_start + {width_expr} AS decimal(6, 2)) AS bucket_end",
            "fund_count",
        )
        .orderBy("bucket_start")
    )
