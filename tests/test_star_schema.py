"""Incremental star schema updates match a full rebuild while processing only the new batch."""

from contextlib import contextmanager

import pytest

from fundloom.sources.batches import BatchStore
from fundloom.warehouse.star_schema import StarSchema, prepare_sources
from tests.market_rows import (
    cleaned,
    data_file_mtimes,
    fund,
    make_order,
    unreadable,
    make_warehouse,
)
from tests.support import Stopped, collect_sorted, make_raw_df

# Scheme 2 is a late-arriving dimension. Birch's first snapshot is invalid but still takes precedence in deduplication.
FIRST_BATCH = {
    "fund_master": [fund(1)],
    "nav_history": [(1, "2022-12-30", 9), (1, "2024-01-02", 10), (2, "2024-01-02", 20)],
    "investor_transactions": [
        make_order(transaction_date="2022-12-29"),
        *[make_order(amfi_code=2)] * 2,
        make_order(amfi_code=None),
    ],
    "scheme_performance": [{"amfi_code": 2, "aum_crore": 5}],
    "aum_by_fund_house": [
        ("2023-12-31", "Alder", 1, 100, 1),
        ("2023-12-31", "Birch", 1, -1, 1),
    ],
}
SECOND_BATCH = {
    "fund_master": [fund(1, scheme_name="Restated"), fund(2)],
    "nav_history": [
        (1, "2024-01-02", 99),
        (2, "2024-01-02", 99),
        (1, "2024-02-01", 11),
        (3, "2024-09-01", 1),
    ],
    "investor_transactions": [
        make_order(amfi_code=2),
        make_order(transaction_date="2021-06-01"),
    ],
    "aum_by_fund_house": [("2023-12-31", " Birch", 1, 50, 1)],
}


def delivery(spark, *batches: dict) -> dict:
    names = {name for batch in batches for name in batch}
    return prepare_sources(
        {
            name: make_raw_df(
                spark, name, sum((batch.get(name, []) for batch in batches), [])
            )
            for name in names
        }
    )


def collect_tables(star: StarSchema) -> dict:
    return {
        name: collect_sorted(df.drop("batch_no")) for name, df in star.read().items()
    }


@contextmanager
def stopped_at(table: str):
    original_write = BatchStore.write

    def failing_write(store, *args):
        if store.path.endswith(f"/{table}"):
            raise Stopped
        original_write(store, *args)

    with pytest.MonkeyPatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(BatchStore, "write", failing_write)
        yield


def test_incremental_apply_only_appends_and_matches_rebuild_after_failure(
    spark, tmp_path
):
    star = StarSchema(spark, tmp_path / "star")
    rebuilt = StarSchema(spark, tmp_path / "rebuilt")
    assert star.apply(5, delivery(spark, FIRST_BATCH))
    before = collect_tables(star)
    with stopped_at("dim_date"):
        star.apply(2, delivery(spark, SECOND_BATCH))
    assert collect_tables(star) == before

    with unreadable(*tmp_path.glob("star/tables/*/fact_*/*/year=2022/*.parquet")):
        first_batch_mtimes = {
            file: mtime
            for file, mtime in data_file_mtimes(tmp_path).items()
            if "batch_no=5" in file.parts
        }
        assert [star.apply(2, delivery(spark, SECOND_BATCH)) for _ in range(2)] == [
            True,
            False,
        ]
        assert first_batch_mtimes.items() <= data_file_mtimes(tmp_path).items()
    rebuilt.replace(delivery(spark, FIRST_BATCH, SECOND_BATCH))
    actual = collect_tables(star)
    assert actual == collect_tables(rebuilt)
    assert [len(actual[name]) for name in actual] == [2, 976, 4, 5, 1, 1]


def test_star_schema_syncs_new_batches_and_rebuilds_atomically_after_source_overwrite(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark,
        tmp_path / "warehouse",
        fund_master=[fund(1)],
        nav_history=[(1, "2023-01-02", 9)],
    )
    star = StarSchema(spark, tmp_path / "star")
    nav_table = warehouse.table("nav_history")
    star.follow(warehouse)
    nav_table.write(cleaned(spark, "nav_history", [(1, "2024-01-02", 10)]), 2)
    warehouse.table("investor_transactions").write(
        cleaned(spark, "investor_transactions", [make_order()]), 1
    )
    with unreadable(*tmp_path.rglob("year=2023/*.parquet")):
        star.follow(warehouse)
        star.follow(warehouse)
    assert star.deliveries() == [1, 2]
    assert collect_sorted(star.read()["fact_nav"], "int(nav)", "batch_no") == [
        (9, 1),
        (10, 2),
    ]

    nav_table.write(
        cleaned(spark, "nav_history", [(1, "2024-01-03", 12)]), mode="replace"
    )
    before = collect_tables(star)
    with stopped_at("fact_nav"):
        star.follow(warehouse)
    assert collect_tables(star) == before
    star.follow(warehouse)
    assert star.deliveries() == [1]
    assert [len(rows) for rows in collect_tables(star).values()] == [1, 2, 1, 1, 0, 0]
