"""Queries over NAV feed responses."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics.market import MarketData
from fundloom.plans.duckdb_sql import build_query
from fundloom.plans.warehouse import LOAD_CTES, clean_and_load
from fundloom.session import create_scratch_dir
from fundloom.sources import folders, nav_feed
from fundloom.warehouse.feed_merge import merge_feed
from fundloom.warehouse.star_schema import SOURCES, StarSchema, star_schema_totals
from fundloom.warehouse.tables import Warehouse


def _read_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav_feed.read_responses(spark, folders.join(data_dir, "nav_feed.parquet"))


def nav_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, record count and date range of each NAV fetch."""
    return nav_feed.summarize_feed(_read_feed_responses(spark, data_dir))


NAV_FEED_SUMMARY_SQL = build_query("""
    SELECT fetch_id, amfi_code, scheme_name,
           CASE WHEN NOT answered THEN 'error' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS status,
           len(elements)::INTEGER AS record_count, json_extract_string(elements[1], '$.date') AS first_date,
           json_extract_string(elements[-1], '$.date') AS last_date
    FROM responses""")


def land_nav_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each scheme's latest usable response to a separate NAV file."""
    return nav_feed.land_responses(
        _read_feed_responses(spark, data_dir),
        out_dir or create_scratch_dir(spark, "landed"),
    )


LAND_NAV_FEED_SQL = build_query("""
    SELECT amfi_code, list_position::INTEGER AS list_position, fetch_id,
           'live_nav_' || replace(lower(scheme_name), ' ', '_') AS output_name, date_text, nav
    FROM feed_records QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY amfi_code)""")


def merge_feed_into_nav_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fund master and NAV history into the warehouse, then insert feed prices not already present."""
    market = MarketData(spark, data_dir)
    warehouse = Warehouse(spark, out_dir or create_scratch_dir(spark, "warehouse"))
    warehouse.table("fund_master").write(market.funds, batch_no=1)
    history_df = market.prices.join(
        warehouse.read("fund_master"), "amfi_code", "left_semi"
    )
    warehouse.table("nav_history").write(history_df, batch_no=1)
    return merge_feed(warehouse, _read_feed_responses(spark, data_dir))


MERGE_FEED_INTO_NAV_HISTORY_SQL = build_query(
    """
    SELECT amfi_code, nav_date, nav, origin, fetch_id
    FROM (SELECT amfi_code, nav_date, nav, 'stored' AS origin FROM prices
          UNION ALL BY NAME
          SELECT amfi_code, nav_date, nav, 'feed' AS origin, fetch_id, list_position FROM feed_prices)
    SEMI JOIN fund_master USING (amfi_code)
    QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date ORDER BY fetch_id NULLS FIRST, list_position) = 1"""
)


def follow_warehouse_into_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the loaded warehouse as a star schema, then merge new feed prices and publish them incrementally."""
    out_dir = out_dir or create_scratch_dir(spark, "star")
    warehouse, _ = clean_and_load(SOURCES, spark, data_dir, out_dir)
    star_schema = StarSchema(spark, folders.join(out_dir, "star"))
    star_schema.follow(warehouse)
    merge_feed(warehouse, _read_feed_responses(spark, data_dir))
    star_schema.follow(warehouse)
    return star_schema_totals(star_schema.read())


FOLLOW_WAREHOUSE_INTO_STAR_SQL = build_query(
    """
    SELECT * FROM facts
    UNION ALL
    SELECT 'dim_fund', count(*), NULL, NULL, NULL FROM stored_fund_master
    UNION ALL
    SELECT 'dim_date', coalesce(max(last_date) - min(first_date) + 1, 0), min(first_date), max(last_date), NULL
    FROM facts""",
    **LOAD_CTES,
    topped_up="""
        FROM (SELECT amfi_code, nav_date, nav FROM stored_nav_history
              UNION ALL BY NAME SELECT amfi_code, nav_date, nav, fetch_id, list_position FROM feed_prices)
        SEMI JOIN stored_fund_master USING (amfi_code)
        QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date ORDER BY fetch_id NULLS FIRST, list_position) = 1
    """,
    facts="""
        SELECT 'fact_nav' AS table_name, count(*) AS row_count, min(nav_date) AS first_date,
               max(nav_date) AS last_date, sum(nav)::DECIMAL(30, 4) AS measure_total
        FROM topped_up
        UNION ALL
        SELECT 'fact_transactions', count(*), min(transaction_date), max(transaction_date),
               sum(amount_inr)::DECIMAL(30, 4)
        FROM stored_investor_transactions
        UNION ALL
        SELECT 'fact_performance', count(*), NULL, NULL, sum(aum_crore)::DECIMAL(30, 4) FROM stored_scheme_performance
        UNION ALL
        SELECT 'fact_aum', count(*), min(snapshot_date), max(snapshot_date), sum(aum_crore)::DECIMAL(30, 4)
        FROM stored_aum_by_fund_house""",
)
