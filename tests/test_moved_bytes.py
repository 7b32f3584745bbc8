"""Tests for Parquet compression and lossless dictionary encoding during shuffles. All data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from fundloom.operators.frames import with_columns
from fundloom.quality.cleaning import clean_dataset
from fundloom.session import materialize
from fundloom.warehouse.statements import account_statements
from fundloom.warehouse.stored_changes import apply_changes
from fundloom.warehouse.upkeep import recluster
from tests.market_rows import CLEANERS, cleaned, fund, make_order, make_warehouse
from tests.support import collect_sorted, make_raw_df, settings

ORDERS_TABLE = "investor_transactions"


def get_parquet_codecs(df: DataFrame) -> set[str]:
    footers = (pq.read_metadata(Path(urlparse(uri).path)) for uri in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_materialized_dataframes_use_zstd_compression(spark):
    assert get_parquet_codecs(materialize(spark.range(10), "numbers")) == {"ZSTD"}


def test_cleaned_datasets_use_zstd_compression(spark, tmp_path):
    raw_df = make_raw_df(spark, "nav_history", [(1, "2024-01-02", 5)])
    assert get_parquet_codecs(
        clean_dataset(
            raw_df, CLEANERS["nav_history"], tmp_path / "out", tmp_path / "reports"
        )
    ) == {"ZSTD"}


def make_city_orders() -> list[dict]:
    return [
        make_order(investor_id=f"I{i}", city=city)
        for i, city in enumerate(["Pune"] * 7 + [None])
    ]


@pytest.fixture
def shuffled_cities(spark, monkeypatch) -> list[int]:
    """Record the number of rows with an unencoded city in each range shuffle of transactions."""
    monkeypatch.setattr("fundloom.operators.coding.SAMPLE_ROWS", 4)
    df_class = type(spark.range(0))
    unencoded_counts = []
    original_repartition = df_class.repartitionByRange

    def repartition_spy(df: DataFrame, *args) -> DataFrame:
        if "city" in df.columns:
            unencoded_counts.append(df.filter("city IS NOT NULL").count())
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionByRange", repartition_spy)
    return unencoded_counts


def test_load_encodes_frequent_strings_before_shuffle(spark, tmp_path, shuffled_cities):
    expected_df = cleaned(spark, ORDERS_TABLE, make_city_orders())
    warehouse = make_warehouse(
        spark, tmp_path, investor_transactions=make_city_orders()
    )
    assert shuffled_cities == [0]
    assert collect_sorted(
        warehouse.read(ORDERS_TABLE), *expected_df.columns
    ) == collect_sorted(expected_df)


def test_scheme_recode_encodes_frequent_strings_before_shuffle(
    spark, tmp_path, shuffled_cities
):
    warehouse = make_warehouse(
        spark, tmp_path, investor_transactions=make_city_orders()
    )
    expected = collect_sorted(
        with_columns(warehouse.read(ORDERS_TABLE), amfi_code="2L")
    )
    staged_patch = warehouse.table(ORDERS_TABLE).stage_patch(
        "amfi_code", [1], lambda df: with_columns(df, amfi_code="2L")
    )
    warehouse.generations.switch(*staged_patch)
    assert shuffled_cities == [0, 0]
    assert collect_sorted(warehouse.read(ORDERS_TABLE)) == expected


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("10m", 0), ("-1", 1)])
def test_recoded_transactions_are_reclustered_only_after_shuffle_join(
    spark, tmp_path, shuffled_cities, broadcast_limit, shuffles
):
    orders = [
        make_order(investor_id=f"I{n * 7 % 20}", transaction_date=f"202{n % 2}-01-02")
        for n in range(20)
    ]
    warehouse = make_warehouse(
        spark, tmp_path, fund_master=[fund(1)], investor_transactions=orders
    )
    expected = collect_sorted(
        with_columns(warehouse.read(ORDERS_TABLE), amfi_code="2L")
    )
    shuffled_cities.clear()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        apply_changes(
            warehouse,
            make_raw_df(spark, "scheme_changes", [(1, "recode", 1, 2, "2026-01-05")]),
        )
    assert len(shuffled_cities) == shuffles
    assert collect_sorted(warehouse.read(ORDERS_TABLE)) == expected
    patch_tables = [
        pq.ParquetFile(path).read()
        for path in tmp_path.glob(f"{ORDERS_TABLE}/*/_patches/*/year=*/*.parquet")
    ]
    ids_per_file = [table["investor_id"].to_pylist() for table in patch_tables]
    assert list(map(len, ids_per_file)) == [10, 10] and ids_per_file == list(
        map(sorted, ids_per_file)
    )


def test_recluster_encodes_frequent_strings_before_shuffle(
    spark, tmp_path, shuffled_cities
):
    warehouse = make_warehouse(
        spark, tmp_path, investor_transactions=make_city_orders()
    )
    warehouse.table(ORDERS_TABLE).write(
        cleaned(spark, ORDERS_TABLE, make_city_orders()), batch_no=2
    )
    expected = collect_sorted(warehouse.read(ORDERS_TABLE))
    recluster(warehouse)
    assert shuffled_cities == [0, 0, 0]
    assert collect_sorted(warehouse.read(ORDERS_TABLE)) == expected


def test_account_statements_are_correct_after_encoded_shuffle(
    spark, tmp_path, shuffled_cities
):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        investor_transactions=make_city_orders(),
        nav_history=[(1, "2024-01-01", 2)],
    )
    assert shuffled_cities == [0]
    assert collect_sorted(
        account_statements(warehouse, ["I3"]), "purchases_inr", "balance_units"
    ) == [("5.00", "2.5000")]
