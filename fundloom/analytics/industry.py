"""Reports on published industry time series: SIP inflows, category flows and fund house AUM."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fundloom.analytics.trends import lag_months
from fundloom.functions.expressions import literal, named_columns
from fundloom.functions.numbers import percent, percent_change
from fundloom.operators.frames import with_columns, combine_summaries, union_by_name

# Shown in place of a growth figure that was not published.
NO_GROWTH_LABEL = "N/A (first year)"


def sip_trend(sip_inflows: DataFrame) -> DataFrame:
    """Return monthly SIP metrics for display, with the month and published growth formatted as strings."""
    growth_expr = "CAST(round(yoy_growth_pct, 1) AS string)"
    return sip_inflows.selectExpr(
        "date_format(report_month, 'yyyy-MM') AS report_month",
        "sip_inflow_crore",
        "active_sip_accounts_crore",
        "new_sip_accounts_lakh",
        f"coalesce({growth_expr}, {literal(NO_GROWTH_LABEL)}) AS yoy_growth_pct",
    ).orderBy("report_month")


def sip_yoy_growth(sip_inflows: DataFrame) -> DataFrame:
    """Compute year-over-year and month-over-month SIP growth directly from the inflow amounts."""
    with_lags = with_columns(
        sip_inflows.withColumnRenamed("report_month", "month_start"),
        prior_year_inflow_crore=lag_months("sip_inflow_crore", 12),
        prior_month=lag_months("sip_inflow_crore", 1),
    )
    return with_lags.selectExpr(
        "month_start",
        "sip_inflow_crore",
        "prior_year_inflow_crore",
        f"{percent_change('sip_inflow_crore', 'prior_year_inflow_crore', 18, 2)} AS year_growth_pct",
        f"{percent_change('sip_inflow_crore', 'prior_month', 18, 2)} AS month_growth_pct",
    ).orderBy("month_start")


def category_mom_change(category_inflows: DataFrame) -> DataFrame:
    """Compute each category's change in net inflow since its previous reported month, even across gaps."""
    prev_inflow_expr = (
        "lag(net_inflow_crore) OVER (PARTITION BY category ORDER BY report_month)"
    )
    return category_inflows.selectExpr(
        "category",
        "report_month AS month_start",
        "net_inflow_crore",
        f"net_inflow_crore - {prev_inflow_expr} AS mom_change_crore",
    ).orderBy("category", "month_start")


def aum_market_share(house_assets: DataFrame) -> DataFrame:
    """Return each fund house's market share and rank per snapshot, and its AUM change since its previous one.

    Snapshots are unevenly spaced, so that change may span more than a quarter.
    """
    snapshots = with_columns(
        house_assets,
        market="sum(aum_crore) OVER (PARTITION BY snapshot_date)",
        market_rank="bigint(rank() OVER (PARTITION BY snapshot_date ORDER BY aum_crore DESC))",
        previous="lag(aum_crore) OVER (PARTITION BY fund_house ORDER BY snapshot_date)",
    )
    return snapshots.selectExpr(
        "snapshot_date",
        "fund_house",
        "aum_crore",
        f"{percent('aum_crore', 'market', 5, 2)} AS market_share_pct",
        "market_rank",
        "aum_crore - previous AS qoq_aum_change_crore",
    ).orderBy("snapshot_date", "market_rank", "fund_house")


def latest_total_aum(house_assets: DataFrame) -> DataFrame:
    """Return one row with the latest `aum_date` and its `total_aum_crore` across all fund houses."""
    snapshots = house_assets.groupBy("snapshot_date").agg(
        *named_columns(total="sum(aum_crore)")
    )
    return snapshots.agg(
        *named_columns(
            aum_date="max(snapshot_date)",
            total_aum_crore="max_by(total, snapshot_date)",
        )
    )


def latest_sip(sip_inflows: DataFrame) -> DataFrame:
    """Return one row with the latest `sip_month` and its inflow as `monthly_sip_crore`."""
    return sip_inflows.agg(
        *named_columns(
            sip_month="max(report_month)",
            monthly_sip_crore="max_by(sip_inflow_crore, report_month)",
        )
    )


def industry_snapshot(
    funds: DataFrame,
    house_assets: DataFrame,
    sip_inflows: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Return a one-row summary of fund houses, schemes, latest AUM and SIP inflow, investors and transactions."""
    return combine_summaries(
        funds.agg(
            *named_columns(
                total_amcs="count(DISTINCT fund_house)", total_schemes="count(*)"
            )
        ),
        latest_total_aum(house_assets).selectExpr(
            "total_aum_crore AS latest_industry_aum_crore"
        ),
        latest_sip(sip_inflows).selectExpr(
            "monthly_sip_crore AS latest_monthly_sip_crore"
        ),
        transactions.agg(
            *named_columns(
                total_unique_investors="count(DISTINCT investor_id)",
                total_transactions="count(*)",
            )
        ),
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, largest first."""
    counts = union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return counts.orderBy(desc("row_count"), "table_name")
