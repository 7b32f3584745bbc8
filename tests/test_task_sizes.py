"""Larger inputs must increase the task count, not the task size. All test data is synthetic."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from fundloom.analytics import holdings
from fundloom.analytics.market import MarketData
from fundloom.operators import frames
from fundloom.plans import investors, prices
from fundloom.quality import screening
from fundloom.sources import csv_records
from fundloom.warehouse import star_schema
from tests.market_rows import fund, make_order, make_warehouse
from tests.support import assert_matches_sql, collect_sorted, settings, write_raw_folder

SCHEMES, DAYS, ROWS_PER_TASK = 30, 5, 10


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_sized_shuffle(df: DataFrame, key_pattern: str) -> None:
    """Assert that the last shuffle on exactly these keys has an explicit partition count scaled to the row count."""
    num_partitions, origin = re.search(
        rf"Exchange hashpartitioning\({key_pattern}#\d+L?, (\d+)\), (\w+)",
        get_executed_plan(df),
    ).groups()
    assert origin == "REPARTITION_BY_NUM"
    assert int(num_partitions) >= SCHEMES * DAYS / ROWS_PER_TASK


@pytest.fixture
def market_dir(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    days = {f"2024-01-0{day}": day for day in range(1, DAYS + 1)}
    return write_raw_folder(
        tmp_path,
        fund_master=[fund(code, benchmark="Index") for code in range(SCHEMES)],
        nav_history=[
            (code, day, 9 + code * days[day] % 7)
            for code in range(SCHEMES)
            for day in days
        ],
        benchmark_indices=[
            {"index_name": "Index", "index_date": day, "close_value": 90 + days[day]}
            for day in days
        ],
        investor_transactions=[
            make_order(amfi_code=code, transaction_date=day)
            for code in range(SCHEMES)
            for day in days
        ],
    )


def test_stock_exposure_avoids_shuffle_by_investor_and_stock(spark, tiny_dir):
    plan = get_executed_plan(investors.investor_stock_exposure(spark, tiny_dir))
    assert not re.search(r"hashpartitioning\(investor_id#\d+, stock", plan)


def test_stock_exposure_partitions_skewed_investors_by_stock(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(holdings, "MOST_SCHEMES_PER_INVESTOR", 2)
    result_df = investors.investor_stock_exposure(spark, tiny_dir)
    assert re.search(
        r"hashpartitioning\(investor_id#\d+, stock", get_executed_plan(result_df)
    )
    assert assert_matches_sql(
        result_df, investors.INVESTOR_STOCK_EXPOSURE_SQL, tiny_dir
    )


def test_multiline_csv_records_are_reassembled_in_small_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(csv_records, "PORTION_BITS", 2, raising=False)
    monkeypatch.setattr(screening, "RUN_RECORDS", 4, raising=False)
    notes = {f"{i:02}": "a,\n" * (0 if i % 5 else i // 2) + "z" for i in range(30)}
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "notes.csv").write_text(
        "n,note\n" + "".join(f'{n},"{note}"\n' for n, note in notes.items())
    )
    with patch.object(
        screening, "parse_records", wraps=screening.parse_records
    ) as parse_spy:
        screening.validate_and_stage_csv(spark, tmp_path / "raw", tmp_path / "out")
    assert "REPARTITION_BY_NUM" in get_executed_plan(parse_spy.call_args.args[0])
    assert collect_sorted(
        screening.read_accepted(spark, tmp_path / "out"), "n", "note"
    ) == list(notes.items())


def test_csv_validation_avoids_sort_aggregate(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n1,2\n")
    with patch.object(
        csv_records, "materialize", wraps=csv_records.materialize
    ) as materialize_spy:
        csv_records.validate_path(spark, str(tmp_path / "plain.csv"))
    assert materialize_spy.called
    assert not any(
        "SortAggregate" in get_executed_plan(call.args[0])
        for call in materialize_spy.call_args_list
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_benchmark_comparison_partitions_scale_with_input(
    spark, market_dir, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = prices.fund_versus_benchmark(spark, market_dir)
        assert_sized_shuffle(result_df, "amfi_code")
        assert (
            assert_matches_sql(result_df, prices.FUND_VERSUS_BENCHMARK_SQL, market_dir)
            == SCHEMES
        )


def test_holdings_valuation_partitions_scale_with_input(spark, market_dir):
    result_df = investors.investor_holdings_value(spark, market_dir)
    assert_sized_shuffle(result_df, "amfi_code")
    assert_sized_shuffle(result_df, r"amfi_code#\d+L, _bin#\d+L, _salt")
    assert (
        assert_matches_sql(result_df, investors.INVESTOR_HOLDINGS_VALUE_SQL, market_dir)
        == SCHEMES
    )


def test_sip_return_partitions_scale_with_input(spark, market_dir):
    result_df = investors.sip_money_weighted_return(spark, market_dir)
    assert_sized_shuffle(result_df, r"investor_id#\d+, amfi_code")
    assert (
        assert_matches_sql(
            result_df, investors.SIP_MONEY_WEIGHTED_RETURN_SQL, market_dir
        )
        == SCHEMES
    )


def test_risk_metric_partitions_scale_with_input(spark, market_dir):
    result_df = prices.fund_risk_from_nav(spark, market_dir)
    assert_sized_shuffle(result_df, "amfi_code")
    assert (
        assert_matches_sql(result_df, prices.FUND_RISK_FROM_NAV_SQL, market_dir)
        == SCHEMES
    )


def test_risk_metrics_use_single_sort_and_no_per_date_aggregate(spark, tmp_path):
    records = [
        ("03", 12),
        ("01", 0),
        ("01", 10),
        ("02", 9),
        ("01", 99),
        ("03", 12),
        ("02", 50),
        ("99", 1),
    ]
    raw_dir = write_raw_folder(
        tmp_path, nav_history=[(1, f"2024-01-{day}", nav) for day, nav in records]
    )
    result_df = prices.fund_risk_from_nav(spark, raw_dir)
    assert get_executed_plan(result_df).count("Sort [") == 1
    assert not re.search(
        r"Aggregate\(keys?=\[amfi_code#\d+L, nav_date", get_executed_plan(result_df)
    )
    assert assert_matches_sql(result_df, prices.FUND_RISK_FROM_NAV_SQL, raw_dir) == 1


def test_fact_writes_use_concurrent_writers_to_avoid_sorting_by_year(spark, tmp_path):
    orders = [
        make_order(transaction_date=f"{year}-01-02") for year in (2024, 2023, 2024)
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path / "warehouse",
        fund_master=[fund(1)],
        investor_transactions=orders,
    )
    star = star_schema.StarSchema(spark, str(tmp_path / "star"))
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def write_spy(*args, **kwargs) -> None:
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(*args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        star.follow(warehouse)
    assert min(writer_limits) > 1
    assert spark.conf.get(conf_key) == "0"
    assert collect_sorted(star.read()["fact_transactions"], "year") == [
        (2023,),
        (2024,),
        (2024,),
    ]


def test_star_schema_price_deduplication_partitions_scale_with_input(spark, market_dir):
    market = MarketData(spark, market_dir)
    result_df = star_schema.prepare_sources({"nav_history": market.raw("nav_history")})[
        "nav_history"
    ]
    assert_sized_shuffle(result_df, "amfi_code")
    assert collect_sorted(result_df) == collect_sorted(market.prices)
