"""Approximate dashboard metrics from fixed-size sketches, where exact results would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns


def approx_unique_investors(
    transactions: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Return approximate distinct investors and exact transaction counts per scheme and year.

    A null grouping key marks a total. Totals merge the HyperLogLog sketches built per scheme and year,
    so transactions are scanned once. The default sketch size has a standard error below 1%.
    """
    valid_transactions = transactions.filter(
        "investor_id IS NOT NULL AND amfi_code IS NOT NULL"
    )
    # Hash the ID first, because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(investor_id), {log2_registers})"
    sketches = valid_transactions.groupBy(
        "amfi_code", *named_columns(txn_year="year(transaction_date)")
    ).agg(*named_columns(orders="count(*)", investors=sketch_expr))
    return sketches.cube("amfi_code", "txn_year").agg(
        *named_columns(
            transaction_count="sum(orders)",
            approx_investors="hll_sketch_estimate(hll_union_agg(investors))",
        )
    )


def approx_income_percentiles(
    transactions: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Return approximate income percentiles, with exact transaction counts below and above each.

    Each estimate is an observed income with a relative rank error of at most `1 / accuracy`. Memory
    use is fixed, regardless of the number of distinct incomes.
    """
    incomes = transactions.filter("annual_income_lakh IS NOT NULL").selectExpr(
        "annual_income_lakh AS income"
    )
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = incomes.selectExpr(
        f"percentile_approx(income, array({quantiles}), {accuracy})"
    )
    histogram = incomes.groupBy("income").agg(*named_columns(frequency="count(*)"))
    with_estimates = histogram.withColumn("estimates", estimates.scalar()).selectExpr(
        "income", "frequency", "posexplode(estimates) AS (position, income_lakh)"
    )
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    return (
        with_estimates.groupBy(
            *named_columns(percentile_no=f"{percentiles_expr}[position]"), "income_lakh"
        )
        .agg(
            *named_columns(
                value_count="sum(frequency)",
                rows_below="sum(if(income < income_lakh, frequency, 0))",
                rows_above="sum(if(income > income_lakh, frequency, 0))",
            )
        )
        .orderBy("percentile_no")
    )
