"""Streaming aggregation of daily fund flows per scheme, for early detection of outflows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundloom.analytics.investors import daily_fund_flows
from fundloom.functions.expressions import named_columns
from fundloom.quality import cleaners
from fundloom.streaming.upsert import UpsertTable

TOTAL_COLUMN_TYPES = {
    "purchase_count": "bigint",
    "purchases_inr": "decimal(24,2)",
    "redemption_count": "bigint",
    "redemptions_inr": "decimal(24,2)",
    "net_flow_inr": "decimal(25,2)",
}
FLOW_SCHEMA = "amfi_code bigint, transaction_date date, " + ", ".join(
    map(" ".join, TOTAL_COLUMN_TYPES.items())
)


def flow_table(path: str) -> UpsertTable:
    """Return the upsert table of purchases, redemptions and net flow per scheme and day."""
    return UpsertTable(path, FLOW_SCHEMA, _sum_daily_flows)


def track_daily_flows(
    transactions: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of raw transactions into a `flow_table`. Late rows count toward their transaction date."""
    cleaned = cleaners.investor_transactions().clean(transactions)
    projected = cleaned.selectExpr(
        "amfi_code", "transaction_date", "transaction_type", "amount_inr"
    )
    return flow_table(path).follow(projected, daily_fund_flows, checkpoint, every)


def _sum_daily_flows(days: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"CAST(sum({name}) AS {data_type})"
        for name, data_type in TOTAL_COLUMN_TYPES.items()
    }
    return days.groupBy("amfi_code", "transaction_date").agg(
        *named_columns(**sum_exprs)
    )
