"""Incrementally load prices from the price service into the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundloom.operators.joins import get_new_rows
from fundloom.session import materialize
from fundloom.sources.batches import BatchStore
from fundloom.sources.nav_feed import FETCHED_PRICE_SCHEMA, first_fetched_prices
from fundloom.warehouse.tables import Warehouse

UNKNOWN_SCHEMES_TABLE = "nav_feed"

# Feed batch numbers start above this offset to avoid collisions with future deliveries.
FEED_BATCH_OFFSET = 1_000_000_000


def merge_feed(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append fetched prices with a new (scheme, date) key, and return the merged price table.

    Prices for schemes missing from the master are quarantined, again only for new keys.
    Each target is checked against its own existing rows, so a rerun, even after a failure between the
    two writes, adds no duplicates or empty batches. Only the fetched years of stored prices are scanned.
    """
    table = warehouse.table("nav_history")
    quarantine = BatchStore(
        warehouse.spark, warehouse.quarantine_path(UNKNOWN_SCHEMES_TABLE)
    )
    known_schemes = warehouse.read("fund_master").selectExpr(
        "amfi_code", "true AS is_known"
    )
    fetched_df = materialize(
        first_fetched_prices(responses).join(known_schemes, "amfi_code", "left"),
        "fetched",
    )

    def append_new_rows(
        condition: str,
        existing_df: DataFrame,
        batch_numbers: list[int],
        write: Callable,
    ) -> None:
        new_df = materialize(
            get_new_rows(
                fetched_df.filter(condition).drop("is_known"),
                existing_df,
                table.dataset.key,
            ),
            "news",
        )
        if not new_df.isEmpty():
            write(new_df, max([FEED_BATCH_OFFSET, *batch_numbers]) + 1)

    append_new_rows(
        "is_known IS NULL",
        quarantine.read(FETCHED_PRICE_SCHEMA),
        quarantine.numbers(),
        quarantine.write,
    )
    append_new_rows(
        "is_known",
        table.read_rivals(fetched_df.filter("is_known")),
        table.batches(),
        table.write,
    )
    return table.read().selectExpr(
        "amfi_code",
        "nav_date",
        "nav",
        "if(fetch_id IS NULL, 'stored', 'feed') AS origin",
        "fetch_id",
    )
