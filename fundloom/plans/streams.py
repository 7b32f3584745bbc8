"""Streaming queries that process all available input files and return the resulting table.

When rerun with the same `out_dir`, they resume from their checkpoint and process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from fundloom.plans.duckdb_sql import percent_change, build_query
from fundloom.session import create_scratch_dir
from fundloom.sources import folders
from fundloom.sources.datasets import INVESTOR_TRANSACTIONS, NAV_FEED_SCHEMA
from fundloom.streaming import flows, prices
from fundloom.streaming.upsert import read_landing_stream


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    # A plain path must be a directory, while a glob pattern also matches a single-file table.
    return read_landing_stream(
        spark, folders.join(data_dir, f"{name}[.]parquet"), schema
    )


def _get_table_and_checkpoint_paths(
    spark: SparkSession, out_dir: str | None, name: str
) -> tuple[str, str]:
    out_dir = out_dir or create_scratch_dir(spark, "stream")
    return folders.join(out_dir, name), folders.join(out_dir, "checkpoints", name)


def stream_nav_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest NAV feed responses, keeping the earliest fetched price per scheme and date."""
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(
        spark, out_dir, "feed_prices"
    )
    responses_df = _read_stream(spark, data_dir, "nav_feed", NAV_FEED_SCHEMA)
    prices.ingest_prices(responses_df, table_path, checkpoint_path).awaitTermination()
    return prices.price_table(table_path).read(spark)


STREAM_NAV_FEED_INGEST_SQL = build_query(
    """
    SELECT amfi_code, nav_date, nav, fetch_id FROM feed_prices
    QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date ORDER BY fetch_id, list_position) = 1"""
)


def stream_latest_nav(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each scheme's latest NAV and percent change, applying restatements."""
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(
        spark, out_dir, "price_board"
    )
    responses_df = _read_stream(spark, data_dir, "nav_feed", NAV_FEED_SCHEMA)
    prices.track_latest_prices(
        responses_df, table_path, checkpoint_path
    ).awaitTermination()
    return (
        prices.price_board(table_path).read(spark).drop("fetch_id", "previous_fetch_id")
    )


STREAM_LATEST_NAV_SQL = build_query(
    f"""
    SELECT *, {percent_change("nav", "previous_nav", 18)} AS change_pct
    FROM (SELECT amfi_code, nav_date, nav,
                 lag(nav_date) OVER series AS previous_date, lag(nav) OVER series AS previous_nav
          FROM restated WINDOW series AS (PARTITION BY amfi_code ORDER BY nav_date)
          QUALIFY lead(nav_date) OVER series IS NULL)""",
    restated="""
        FROM feed_prices
        QUALIFY row_number() OVER (PARTITION BY amfi_code, nav_date ORDER BY fetch_id DESC, list_position) = 1""",
)


def stream_daily_fund_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each scheme's daily purchases, redemptions and net flow."""
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(
        spark, out_dir, "daily_flows"
    )
    transactions_df = _read_stream(
        spark, data_dir, INVESTOR_TRANSACTIONS.name, INVESTOR_TRANSACTIONS.raw_schema
    )
    flows.track_daily_flows(
        transactions_df, table_path, checkpoint_path
    ).awaitTermination()
    return flows.flow_table(table_path).read(spark)


STREAM_DAILY_FUND_FLOWS_SQL = build_query("""
    SELECT amfi_code, transaction_date, count(*) FILTER (NOT sells) AS purchase_count,
           coalesce(sum(amount_inr) FILTER (NOT sells), 0)::DECIMAL(24, 2) AS purchases_inr,
           count(*) FILTER (sells) AS redemption_count,
           coalesce(sum(amount_inr) FILTER (sells), 0)::DECIMAL(24, 2) AS redemptions_inr,
           purchases_inr - redemptions_inr AS net_flow_inr
    FROM (SELECT *, transaction_type = 'Redemption' AS sells FROM trades)
    WHERE amfi_code IS NOT NULL AND transaction_type IN ('SIP', 'Lumpsum', 'Redemption')
    GROUP BY amfi_code, transaction_date""")
