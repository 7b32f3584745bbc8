"""Lightweight rebuild of the three core tables that ignores key conflicts and applies no other validation."""

from pyspark.sql import DataFrame

from fundloom.functions.expressions import named_columns
from fundloom.session import run_concurrently
from fundloom.warehouse.tables import Warehouse


def rebuild_core_tables(
    funds: DataFrame, prices: DataFrame, performance: DataFrame, target_dir: str
) -> DataFrame:
    """Overwrite the master, price and performance tables, and return a per-scheme summary.

    Inputs must have one row per key. The master is written first, and the others are filtered to its codes.
    """
    warehouse = Warehouse(funds.sparkSession, target_dir)

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        warehouse.table(name).write(df, mode="replace")
        return warehouse.read(name)

    stored_funds = overwrite_table("fund_master", funds)
    child_dfs = run_concurrently(
        warehouse.spark,
        lambda: overwrite_table(
            "nav_history", prices.join(stored_funds, "amfi_code", "left_semi")
        ),
        lambda: overwrite_table(
            "scheme_performance",
            performance.join(stored_funds, "amfi_code", "left_semi"),
        ),
    )
    return scheme_inventory(stored_funds, *child_dfs)


def scheme_inventory(
    funds: DataFrame, prices: DataFrame, performance: DataFrame
) -> DataFrame:
    """Return each fund's price count, price date range and whether it has performance metrics."""
    price_stats = prices.groupBy("amfi_code").agg(
        *named_columns(
            days="count(*)",
            first_nav_date="min(nav_date)",
            last_nav_date="max(nav_date)",
        )
    )
    performance_metrics = performance.selectExpr(
        "amfi_code", "true AS is_rated", "return_3yr_pct"
    )
    return (
        funds.join(price_stats, "amfi_code", "left")
        .join(performance_metrics, "amfi_code", "left")
        .selectExpr(
            "amfi_code",
            "scheme_name",
            "launch_date",
            "coalesce(days, 0) AS nav_rows",
            "first_nav_date",
            "last_nav_date",
            "is_rated IS TRUE AS has_performance",
            "return_3yr_pct",
        )
    )
