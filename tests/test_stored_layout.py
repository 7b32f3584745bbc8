"""Reads, inserts and updates process only the affected data, and bucketed tables avoid shuffles."""

import uuid
from datetime import date

import pytest

from fundloom.analytics import prices
from fundloom.warehouse import layout
from fundloom.warehouse.catalog import Catalog
from fundloom.warehouse.generations import GenerationStore
from fundloom.warehouse.statements import account_statements, price_trends
from fundloom.warehouse.stored_changes import apply_changes
from fundloom.warehouse.tables import TOTALS_FILE, Warehouse
from tests.market_rows import (
    cleaned,
    data_file_mtimes,
    fund,
    make_order,
    count_scanned_rows,
    stop,
    unreadable,
    make_warehouse,
)
from tests.support import (
    Stopped,
    make_df,
    listed,
    collect_sorted,
    make_raw_df,
    settings,
)

HISTORY = [
    (1, "2023-05-01", 10),
    (2, "2023-05-01", 20),
    (2, "2024-05-01", 21),
    (3, "2025-05-01", 30),
]
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    funds = map(fund, (1, 2, 3))
    orders = [make_order(amfi_code=2)]
    return make_warehouse(
        spark,
        tmp_path,
        fund_master=funds,
        nav_history=HISTORY,
        investor_transactions=orders,
    )


def recode(spark, change_id: int, old_code: int, new_code: int):
    return make_raw_df(
        spark,
        "scheme_changes",
        [(change_id, "recode", old_code, new_code, "2026-01-05")],
    )


def test_recode_rewrites_only_files_containing_the_code(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse.table("nav_history")
    mtimes_before = data_file_mtimes(tmp_path)
    rows = collect_sorted(table.read())
    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(GenerationStore, "switch", stop)
        apply_changes(warehouse, recode(spark, 1, 1, 7))
    assert collect_sorted(table.read()) == rows and collect_sorted(
        warehouse.read("fund_master"), "amfi_code"
    ) == [(1,), (2,), (3,)]

    apply_changes(warehouse, recode(spark, 1, 1, 7))
    mtimes_after = data_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    new_file_parts = [
        file.relative_to(tmp_path).parts
        for file in mtimes_after.keys() - mtimes_before.keys()
    ]
    assert sorted(
        (parts[0], parts[-2])
        for parts in new_file_parts
        if parts[0] != "applied_changes"
    ) == [
        ("fund_master", "patch=1"),
        ("nav_history", "year=2023"),
    ]
    with unreadable(*tmp_path.glob("nav_history/a/batch_no=1/year=2023/*.parquet")):
        assert collect_sorted(table.read()) == [
            (key, 7 if code == 1 else code, *rest) for key, code, *rest in rows
        ]


def test_patches_are_cumulative_and_merged_by_compaction(spark, warehouse):
    table = warehouse.table("nav_history")

    def collect_codes(df) -> list[int]:
        return [code for _, code in collect_sorted(df, "nav_id", "amfi_code")]

    for old_code, new_code in [(1, 7), (7, 8)]:
        staged = table.stage_patch(
            "amfi_code",
            [old_code],
            lambda df: df.replace(old_code, new_code, "amfi_code"),
        )
        warehouse.generations.switch(*staged)
    assert table.stage_patch("amfi_code", [1], stop) == []
    table.write(cleaned(spark, "nav_history", [(1, "2023-05-02", 11)]), 2)
    assert (
        collect_codes(table.read()) == [8, 2, 2, 3, 1] and table.count(read_back=2) == 5
    )
    assert collect_codes(table.read_period(date(2023, 1, 1), date(2023, 5, 1))) == [
        8,
        2,
    ]
    rows = collect_sorted(table.read())
    table.compact()
    assert collect_sorted(table.read()) == rows and collect_codes(
        spark.read.parquet(table.path)
    ) == [8, 2, 2, 3, 1]
    table.write(cleaned(spark, "nav_history", HISTORY[:1]), mode="replace")
    assert collect_codes(table.read()) == [1]


def test_surrogate_keys_continue_when_batch_totals_file_is_missing(
    spark, warehouse, tmp_path
):
    (totals_file,) = tmp_path.glob(f"nav_history/*/*/{TOTALS_FILE}")
    totals_file.unlink()
    warehouse.table("nav_history").write(
        cleaned(spark, "nav_history", [(1, "2020-01-01", 1)]), 2
    )
    stored_rows = collect_sorted(warehouse.read("nav_history"), "nav_id", "batch_no")
    assert list(dict(stored_rows).values()) == [1, 1, 1, 1, 2] and totals_file.exists()


@pytest.mark.parametrize(
    ("name", "key"), [("nav_history", 777), ("investor_transactions", "777")]
)
def test_point_lookup_skips_most_rows_and_hot_key_is_split_across_files(
    spark, tmp_path, name, key
):
    table = Warehouse(spark, tmp_path).table(name)
    date_col = table.layout.day
    cluster_col = table.layout.cluster
    df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        f"if(id % 3 = 0, 0, id % 1000) AS {cluster_col}",
        f"date_add('2024-01-01', int(if(id % 3 = 0, 0, id % 701))) AS {date_col}",
    )
    with settings(spark, NO_COALESCE | {"spark.sql.shuffle.partitions": "24"}):
        table.write(df)
    filtered_df = layout.filter_by_keys(table.read(), cluster_col, [key])
    assert filtered_df.count() == 200 and count_scanned_rows(filtered_df) < 30_000
    single_year_df = layout.filter_by_keys(
        table.read_period(date(2025, 1, 1), date(2025, 12, 31)), cluster_col, [key]
    )
    with unreadable(*tmp_path.rglob("year=2024/*.parquet")):
        assert 0 < count_scanned_rows(single_year_df) < 15_000
    rows_per_file_df = (
        spark.read.parquet(table.path).groupBy("_metadata.file_path").count()
    )
    assert listed(rows_per_file_df, "max(count)")[0][0] < 40_000


def test_overwrite_of_existing_directory_is_clustered(spark, warehouse):
    table = warehouse.table("nav_history")
    for _ in range(2):
        table.write(
            cleaned(
                spark, "nav_history", [(code, "2024-01-02", 1) for code in (3, 9, 1, 5)]
            ),
            mode="replace",
        )
        assert listed(table.read(), "amfi_code") == [(1,), (3,), (5,), (9,)]


def test_account_statements_match_hand_calculated_values(spark, tmp_path, monkeypatch):
    orders = [
        make_order(transaction_date="2019-12-31"),
        *[make_order(amount_inr=1)] * 2,
        make_order(transaction_type="Switch", amount_inr=9),
        make_order(
            transaction_date="2024-01-03",
            transaction_type="Redemption",
            amount_inr=200.01,
        ),
        make_order(investor_id="i"),
    ]
    history = [
        (1, "2020-01-01", 3),
        (1, "2024-01-03", 200),
        (1, "2024-01-04", 1),
        (2, "2024-01-02", 50),
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        fund_master=[fund(1)],
        nav_history=history,
        investor_transactions=orders,
    )
    expected = [
        ("I", 1, "2019-12-31", 1, "5.00", "0.00", None, None, "0.0000", "0.0000"),
        (
            "I",
            1,
            "2024-01-02",
            3,
            "2.00",
            "0.00",
            "2020-01-01",
            "3.0000",
            "0.6666",
            "0.6666",
        ),
        (
            "I",
            1,
            "2024-01-03",
            1,
            "0.00",
            "200.01",
            "2024-01-03",
            "200.0000",
            "-1.0001",
            "-0.3335",
        ),
    ]
    assert collect_sorted(account_statements(warehouse, ["I", "nobody"])) == expected
    monkeypatch.setattr(layout, "MOST_LISTED_KEYS", 1)
    investors_df = make_df(
        spark, "investor_id string", [("I",), ("I",), ("nobody",), (None,)]
    )
    assert collect_sorted(account_statements(warehouse, investors_df)) == expected
    assert listed(price_trends(warehouse, [1], date(2024, 1, 1)), "int(nav)") == [
        (200,),
        (1,),
    ]


def test_bucketed_prices_avoid_shuffle_after_catalog_is_reattached(
    spark, warehouse, tmp_path, capsys
):
    Catalog(spark, f"first_{uuid.uuid4().hex}", tmp_path / "catalog").publish(
        warehouse, buckets=3
    )
    catalog = Catalog(spark, f"later_{uuid.uuid4().hex}", tmp_path / "catalog")
    assert len(catalog.attach()) == 10
    assert listed(
        spark.sql(
            f"SELECT count(*) FROM {catalog.database}.nav_history WHERE year = 2023"
        )
    ) == [(2,)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for report in (prices.nav_moving_averages, prices.annual_nav_returns):
            result_df = report(catalog.read("nav_history"), catalog.read("fund_master"))
            result_df.explain()
            plan = capsys.readouterr().out
            assert "Exchange" not in plan and "SortMergeJoin" in plan
            assert collect_sorted(result_df) == collect_sorted(
                report(warehouse.read("nav_history"), warehouse.read("fund_master"))
            )


def test_catalog_write_modes(spark, warehouse, tmp_path):
    catalog = Catalog(spark, f"modes_{uuid.uuid4().hex}", tmp_path / "catalog")
    df = warehouse.read("nav_history")
    catalog.save("nav_history", df, "fail", buckets=2)
    catalog.save("nav_history", df.filter("nav = 10"), buckets=5)
    with pytest.raises(FileExistsError):
        catalog.save("nav_history", df, "fail")
    with pytest.raises(Exception, match="Lost on purpose"):
        catalog.save(
            "nav_history",
            df.filter("assert_true(nav < 30, 'Lost on purpose') IS NULL"),
            "replace",
        )
    assert collect_sorted(catalog.read("nav_history"), "int(nav)") == [
        (10,),
        (10,),
        (20,),
        (21,),
        (30,),
    ]
    catalog.save("nav_history", df.filter("nav = 21"), "replace")
    assert listed(catalog.read("nav_history"), "int(nav)", "year") == [(21, 2024)]
