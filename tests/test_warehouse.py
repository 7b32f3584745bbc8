"""Tests for warehouse constraints, batch writes, restarts and scheme changes."""

from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from fundloom.analytics.market import MarketData
from fundloom.plans import warehouse as queries
from fundloom.sources import files
from fundloom.sources.batches import batch_path
from fundloom.sources.datasets import DATASETS
from fundloom.warehouse import dashboard
from fundloom.warehouse.feed_merge import FEED_BATCH_OFFSET, merge_feed
from fundloom.warehouse.periods import period_report
from fundloom.warehouse.scheme_changes import SCHEME_TABLES
from fundloom.warehouse.star_schema import FACTS, StarSchema
from fundloom.warehouse.stored_changes import apply_changes
from fundloom.warehouse.tables import Table, Warehouse
from tests.market_rows import cleaned, fund, make_order, stop
from tests.support import (
    Stopped,
    listed,
    collect_sorted,
    make_raw_df,
    response,
    write_raw_folder,
)


def write_cleaned_folder(spark, folder, file_format="parquet", **tables):
    for name, records in tables.items():
        files.write_cleaned(
            cleaned(spark, name, records), folder, DATASETS[name], file_format
        )
    return folder


def write_uncommitted_batch(table: Table, batch_no: int) -> None:
    """Write rows to the batch path without a _SUCCESS marker, simulating a job killed during commit."""
    writer = table.spark.range(3).toDF("amfi_code").write.mode("overwrite")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        batch_path(table.path, batch_no)
    )


def inject_table_write_failure(monkeypatch, table_name: str) -> None:
    original_write = Table.write

    def failing_write(table, *args, **kwargs):
        if table.dataset.name == table_name:
            write_uncommitted_batch(table, 1)
            raise Stopped
        return original_write(table, *args, **kwargs)

    monkeypatch.setattr(Table, "write", failing_write)


def test_batch_appends_preserve_duplicate_rows_and_existing_ids(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("investor_transactions")
    duplicates_df = cleaned(
        spark, "investor_transactions", [make_order()] * 20
    ).repartition(3)
    loaded_at = datetime(2026, 1, 31, 12, tzinfo=timezone.utc)
    assert table.write(duplicates_df, 1, load_time=loaded_at)
    first_batch_rows = collect_sorted(table.read())
    assert set(listed(table.read(), "unix_seconds(created_at)")) == {
        (loaded_at.timestamp(),)
    }

    write_uncommitted_batch(table, 2)
    assert collect_sorted(table.read()) == first_batch_rows
    assert [table.write(duplicates_df, batch_no) for batch_no in (3, 2, 2, 4)] == [
        True,
        True,
        False,
        True,
    ]

    assert collect_sorted(table.read().filter("batch_no = 1")) == first_batch_rows
    ids = collect_sorted(table.read(), "transaction_id", "batch_no")
    assert [batch_no for _, batch_no in ids] == [1] * 20 + [3] * 20 + [2] * 20 + [
        4
    ] * 20
    assert len(dict(ids)) == 80 and ids[0][0] > 0


def test_write_modes(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("investor_transactions")
    df = cleaned(spark, "investor_transactions", [make_order()])
    table.write(df, mode="fail")
    table.write(df, 2, mode="append")
    with pytest.raises(FileExistsError):
        table.write(df, mode="fail")
    with pytest.raises(ValueError, match="mode"):
        table.write(df, mode="merge")
    assert table.batches() == [1, 2]
    table.write(df, 2, mode="replace")
    assert listed(table.read(), "batch_no", "amount_inr") == [(2, "5.00")]
    table.write(df.filter("amount_inr > 5"), 3, mode="replace")
    assert (table.batches(), spark.read.parquet(table.path).count()) == ([3], 0)


def test_failed_overwrite_leaves_existing_rows_readable(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table("investor_transactions")
    failing_df = spark.range(50).selectExpr(
        "if(id < 49, id, raise_error('Lost on purpose')) AS amfi_code"
    )
    for amount in (5, 6):
        table.write(
            cleaned(spark, "investor_transactions", [make_order(amount_inr=amount)]),
            mode="replace",
        )
        with pytest.raises(Exception, match="Lost on purpose"):
            table.write(failing_df, mode="replace")
        assert listed(table.read(), "int(amount_inr)") == [(amount,)]


def test_period_report_prunes_year_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    days = [
        "2023-12-31",
        "2024-03-31",
        "2024-04-01",
        "2025-03-31",
        "2025-04-01",
        "2026-01-01",
    ]
    prices = [(1, day, i + 1) for i, day in enumerate(days)]
    orders = [make_order(transaction_date=day, amfi_code=2) for day in days * 2]
    warehouse.table("nav_history").write(cleaned(spark, "nav_history", prices))
    warehouse.table("investor_transactions").write(
        cleaned(spark, "investor_transactions", orders)
    )
    # Deliberately corrupt the other years' files so that reading them fails the test.
    out_of_range_files = list(tmp_path.glob("*/*/*/year=202[36]/*.parquet"))
    for part_file in out_of_range_files:
        part_file.write_text("not Parquet")
    assert len(out_of_range_files) >= 4
    assert collect_sorted(
        period_report(warehouse, date(2024, 4, 1), date(2025, 3, 31))
    ) == [
        (1, 2, "3.0000", "4.0000", "33.33", 0, "0.00", 0),
        (2, 0, None, None, None, 4, "20.00", 1),
    ]


def test_dataset_constraints_match_spec():
    def get_constraints(rule: str) -> dict:
        constraints = {}
        for name, dataset in DATASETS.items():
            for field in dataset.fields:
                if getattr(field, rule) not in (None, False, (None, None)):
                    constraints.setdefault(name, {})[field.name] = getattr(field, rule)
        return constraints

    shared_lengths = {"scheme_name": 500, "fund_house": 200, "category": 100}
    fund_master_lengths = {
        "sub_category": 100,
        "benchmark": 200,
        "fund_manager": 300,
        "risk_category": 50,
        "sebi_category_code": 20,
    }
    assert get_constraints("max_length") == {
        "fund_master": shared_lengths | fund_master_lengths,
        "scheme_performance": shared_lengths | {"plan": 50, "risk_grade": 50},
        "investor_transactions": {
            "investor_id": 20,
            "state": 100,
            "city": 100,
            "age_group": 20,
            "payment_mode": 50,
        },
        "portfolio_holdings": {"stock_symbol": 20, "stock_name": 300, "sector": 100},
        "aum_by_fund_house": {"fund_house": 200},
        "category_inflows": {"category": 100},
        "benchmark_indices": {"index_name": 100},
    }
    assert get_constraints("bounds") == {
        "fund_master": {"expense_ratio_pct": (0, 2.5), "exit_load_pct": (0, 5)},
        "scheme_performance": {
            "max_drawdown_pct": (None, 0),
            "morningstar_rating": (1, 5),
        },
        "investor_transactions": {"annual_income_lakh": (0, None)},
        "portfolio_holdings": {"weight_pct": (0, 100)},
        "aum_by_fund_house": {"aum_crore": (0, None), "num_schemes": (0, None)},
        "monthly_sip_inflows": {"sip_inflow_crore": (0, None)},
    }
    positive_columns = [
        column for columns in get_constraints("positive").values() for column in columns
    ]
    assert positive_columns == [
        "min_sip_amount",
        "min_lumpsum_amount",
        "nav",
        "amount_inr",
        "current_price_inr",
        "close_value",
    ]


def test_dashboard_resumes_failed_run_and_rebuilds_for_new_run(
    spark, tmp_path, monkeypatch
):
    def write_raw_input(name, amounts):
        orders = [make_order(amount_inr=amount) for amount in amounts]
        return write_raw_folder(
            tmp_path / name, fund_master=[fund(1)], investor_transactions=orders
        )

    def refresh(raw_dir, run_id):
        metrics_df = dashboard.refresh_dashboard(
            spark, raw_dir, tmp_path / "out", run_id
        )
        return listed(metrics_df, "total_transactions", "avg_transaction_inr")

    monday_dir = write_raw_input("monday", [1, 1, 2])
    tuesday_dir = write_raw_input("tuesday", [10, 20])
    assert refresh(monday_dir, None) == [(3, "1.33")]
    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        inject_table_write_failure(patcher, "investor_transactions")
        refresh(tuesday_dir, "tuesday")
    assert (
        spark.read.parquet(f"{tmp_path}/out/dashboard").first().total_transactions == 3
    )

    monkeypatch.setattr(
        dashboard, "clean_folder", lambda *_: pytest.fail("cleaned again")
    )
    assert refresh(tuesday_dir, "tuesday") == [(2, "15.00")]


def test_every_transaction_is_stored_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    queries.quarantine_transactions(spark, awkward_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    columns = DATASETS["investor_transactions"].columns
    quarantined_df = spark.read.parquet(
        warehouse.quarantine_path("investor_transactions")
    ).select(columns)
    combined_df = (
        warehouse.read("investor_transactions").select(columns).union(quarantined_df)
    )
    assert collect_sorted(combined_df) == collect_sorted(
        MarketData(spark, awkward_dir).transactions
    )


def test_rebuild_discards_output_of_previous_and_failed_runs(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse_dir = tmp_path / "warehouse"
    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        inject_table_write_failure(patcher, "scheme_performance")
        queries.rebuild_core_tables(spark, awkward_dir, warehouse_dir)
    prices = [(1, "2024-01-02", 10), (1, "2024-01-03", 10), (2, "2024-01-02", 10)]
    raw_dir = write_raw_folder(
        tmp_path / "raw", fund_master=[fund(1, plan="Other")], nav_history=prices
    )
    inventory_df = queries.rebuild_core_tables(spark, raw_dir, warehouse_dir)
    assert listed(inventory_df) == [
        (1, "x", None, 2, "2024-01-02", "2024-01-03", False, None)
    ]
    stored_df = spark.read.parquet(
        Warehouse(spark, warehouse_dir).table("nav_history").path
    )
    assert listed(
        stored_df, "count(*)", "count(DISTINCT nav_id)", "count(created_at)"
    ) == [(2, 2, 2)]


def test_merge_feed_inserts_only_missing_prices_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.table("fund_master").write(cleaned(spark, "fund_master", [fund(1)]))
    warehouse.table("nav_history").write(
        cleaned(spark, "nav_history", [(1, "2026-01-02", 10)])
    )
    feed_batch_no = FEED_BATCH_OFFSET + 1
    write_uncommitted_batch(warehouse.table("nav_history"), feed_batch_no)
    responses = [
        response(
            5,
            1,
            ("02-01-2026", "99"),
            ("01-01-2020", "0"),
            ("03-01-2026", "12"),
            ("03-01-2026", "13"),
        ),
        response(6, 1, ("03-01-2026", "14"), ("01-01-2020", "7")),
        response(7, 2, ("03-01-2026", "1")),
    ]
    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(Table, "write", stop)
        merge_feed(warehouse, make_raw_df(spark, "nav_feed", responses))
    for _ in range(2):
        assert collect_sorted(
            merge_feed(warehouse, make_raw_df(spark, "nav_feed", responses))
        ) == [
            (1, "2020-01-01", "7.0000", "feed", 6),
            (1, "2026-01-02", "10.0000", "stored", None),
            (1, "2026-01-03", "12.0000", "feed", 5),
        ]
    quarantined_df = spark.read.parquet(warehouse.quarantine_path("nav_feed"))
    assert listed(quarantined_df) == [(2, "2026-01-03", "1.0000", 7, feed_batch_no)]
    assert warehouse.table("nav_history").batches() == [1, feed_batch_no]
    assert warehouse.table("nav_history").wants(2, "append")


def test_star_schema_keeps_referential_integrity_after_rerun(
    spark, tiny_dir, awkward_dir, tmp_path
):
    queries.build_star_schema(spark, tiny_dir, tmp_path)
    queries.build_star_schema(spark, awkward_dir, tmp_path)
    tables = {
        table_dir.name: spark.read.parquet(str(table_dir))
        for table_dir in Path(StarSchema(spark, tmp_path).path).iterdir()
    }
    for name, fact in FACTS.items():
        if fact.dataset.child:
            assert (
                tables[name]
                .join(tables["dim_fund"], "amfi_code", "left_anti")
                .isEmpty()
            )
        if fact.date:
            assert (
                tables[name]
                .select(fact.date)
                .subtract(tables["dim_date"].select("date"))
                .isEmpty()
            )
    assert listed(tables["dim_date"].filter("date = '2024-11-30'")) == [
        ("2024-11-30", 2024, 4, 11, 1)
    ]


def test_deletes_remove_only_unreferenced_schemes(spark, awkward_dir, tmp_path):
    outcomes = collect_sorted(
        queries.restrict_scheme_deletes(spark, awkward_dir, tmp_path),
        "amfi_code",
        "outcome",
    )
    assert outcomes == [
        (1, "blocked"),
        (30, "deleted"),
        (40, "unknown"),
        (888, "unknown"),
    ]
    before = collect_sorted(MarketData(spark, awkward_dir).raw("fund_master"))
    assert collect_sorted(MarketData(spark, tmp_path).raw("fund_master")) == [
        row for row in before if row[1] != 30
    ]


def test_recodes_update_only_scheme_codes(spark, awkward_dir, tmp_path):
    outcomes = queries.cascade_scheme_codes(spark, awkward_dir, tmp_path).collect()
    assert {row.status for row in outcomes} == {"moved", "loop", "conflict"}
    final_codes = {row.amfi_code: row.final_code for row in outcomes}
    assert (final_codes[1], final_codes[2], final_codes[3], final_codes[8]) == (
        103,
        2,
        3,
        107,
    )
    for name in SCHEME_TABLES:
        before, after = (
            MarketData(spark, folder).raw(name).collect()
            for folder in (awkward_dir, tmp_path)
        )
        expected = [
            row.asDict() | {"amfi_code": final_codes.get(row.amfi_code, row.amfi_code)}
            for row in before
        ]
        assert sorted(repr(row.asDict()) for row in after) == sorted(
            map(repr, expected)
        )
