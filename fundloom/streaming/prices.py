"""Streaming price tables built from price service responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundloom.functions.expressions import named_columns
from fundloom.functions.numbers import percent_change
from fundloom.operators.dedupe import keep_first, keep_last
from fundloom.operators.frames import with_columns
from fundloom.sources.nav_feed import (
    FETCHED_PRICE_SCHEMA,
    first_fetched_prices,
    get_latest_fetched_prices,
)
from fundloom.streaming.upsert import UpsertTable

PRICE_KEY = ["amfi_code", "nav_date"]
PRICE_SNAPSHOT_SCHEMA = (
    f"{FETCHED_PRICE_SCHEMA}, previous_date date, previous_nav decimal(12,4), previous_fetch_id bigint, "
    "change_pct decimal(18,2)"
)


def price_table(path: str) -> UpsertTable:
    """Return a table that keeps the earliest fetched valid price for each scheme and date."""
    deduplicate = partial(keep_first, keys=PRICE_KEY, order="fetch_id")
    return UpsertTable(path, FETCHED_PRICE_SCHEMA, deduplicate)


def ingest_prices(
    responses: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of responses into a `price_table`.

    A late-arriving earlier fetch replaces a later one, so the result does not depend
    on arrival order.
    """
    return price_table(path).follow(responses, first_fetched_prices, checkpoint, every)


def price_board(path: str) -> UpsertTable:
    """Return a snapshot table of each scheme's latest price, previous price and percent change.

    A refetch restates a price, so the snapshot also stores the fetch ID of both prices.
    Older prices can never re-enter the snapshot and are discarded.
    """
    return UpsertTable(path, PRICE_SNAPSHOT_SCHEMA, _merge_price_snapshots)


def track_latest_prices(
    responses: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of responses into a `price_board`."""
    return price_board(path).follow(
        responses,
        lambda batch_df: _build_price_snapshot(get_latest_fetched_prices(batch_df)),
        checkpoint,
        every,
    )


def _build_price_snapshot(prices: DataFrame) -> DataFrame:
    ranked_df = with_columns(
        prices, age="row_number() OVER (PARTITION BY amfi_code ORDER BY nav_date DESC)"
    )
    column_sources = {
        "nav_date": ("nav_date", 1),
        "nav": ("nav", 1),
        "fetch_id": ("fetch_id", 1),
        "previous_date": ("nav_date", 2),
        "previous_nav": ("nav", 2),
        "previous_fetch_id": ("fetch_id", 2),
    }
    agg_exprs = {
        name: f"max({column}) FILTER (WHERE age = {rank})"
        for name, (column, rank) in column_sources.items()
    }
    snapshot_df = (
        ranked_df.filter("age <= 2")
        .groupBy("amfi_code")
        .agg(*named_columns(**agg_exprs))
    )
    return with_columns(
        snapshot_df, change_pct=percent_change("nav", "previous_nav", 18, 2)
    )


def _merge_price_snapshots(boards: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, nav_date, nav, fetch_id, previous_date, previous_nav, previous_fetch_id)"
    prices = boards.selectExpr(
        "amfi_code", f"{unpivot_expr} AS (nav_date, nav, fetch_id)"
    )
    return _build_price_snapshot(
        keep_last(prices.filter("nav_date IS NOT NULL"), PRICE_KEY, "fetch_id")
    )
