"""End-to-end tests that run every CLI command in typical workflow order."""

import pytest

from fundloom.cli import main
from tests.support import response, write_raw_file


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def raw(tmp_path):
    csv_contents = {
        "01_fund_master": (
            "amfi_code,fund_house,scheme_name,category,sub_category,plan,expense_ratio_pct,"
            "min_sip_amount,min_lumpsum_amount,risk_category\n1,Alder,Growth,Equity,Large,Direct,1,500,500,High\n"
        ),
        "02_nav_history": "amfi_code,date,nav\n1,2026-01-02,10\n1,2026-01-02,10\n",
        "07_scheme_performance": "amfi_code,return_3yr_pct\n1,12.5\n",
        "08_investor_transactions": (
            "investor_id,transaction_date,amfi_code,transaction_type,amount_inr\nI,2026-01-02,1,sip,5\n"
        ),
    }
    (tmp_path / "raw").mkdir()
    for name, content in csv_contents.items():
        (tmp_path / "raw" / f"{name}.csv").write_text(content)
    return tmp_path / "raw"


@pytest.fixture
def feed(spark, tmp_path):
    write_raw_file(
        tmp_path / "feed" / "1.parquet",
        "nav_feed",
        [response(1, 1, ("05-01-2026", "11"))],
    )
    return tmp_path / "feed"


def test_pipeline_from_raw_files_to_reports(run, raw, feed, tmp_path):
    cleaned_dir = tmp_path / "cleaned"
    warehouse_dir = tmp_path / "warehouse"
    assert "|nav_history|2|1|0|" in run(
        "clean", raw, cleaned_dir, tmp_path / "log", "--format", "csv"
    )
    assert "|nav_history|1|0|0|0|0|1|" in run(
        "load", cleaned_dir, warehouse_dir, "--strict"
    )
    assert "|2|1|" in run("append", raw, warehouse_dir, "--batch", 2)
    assert "|feed|1|" in run("merge-feed", feed, warehouse_dir)
    assert "|fact_nav|2|2026-01-02|2026-01-05|21.0000|" in run(
        "star", warehouse_dir, tmp_path / "star"
    )
    (tmp_path / "mine.sql").write_text(
        "-- report: orders\nSELECT amount_inr FROM investor_transactions"
    )
    assert "|1|orders|1|2|" in run(
        "reports", warehouse_dir, tmp_path / "reports", "--sql", tmp_path / "mine.sql"
    )
    write_raw_file(
        tmp_path / "changes.parquet",
        "scheme_changes",
        [(1, "recode", 1, 7, "2026-01-06")],
    )
    assert "|NULL|moved|1|" in run(
        "apply-changes", tmp_path / "changes.parquet", warehouse_dir
    )
    assert "|7|2|10.0000|11.0000|10.00|2|10.00|1|" in run(
        "period", warehouse_dir, "2026-01-01", "2026-01-31"
    )
    run("compact", warehouse_dir)
    assert "|7|2026-01-05|1|Growth|11.0000|" in run(
        "trends", warehouse_dir, 7, "--first-day", "2026-01-03"
    )


def test_pipeline_from_delivery_folder_to_statements_and_catalog_tables(
    run, raw, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    assert "|02_nav_history.csv|loaded|2|1|0|1|10.0000|" in run(
        "intake", raw, warehouse_dir
    )
    assert "|I|1|2026-01-02|1|5.00|0.00|2026-01-02|10.0000|0.5000|0.5000|" in run(
        "statements", warehouse_dir, "I"
    )
    assert "|1|2026-01-02|1|Growth|10.0000|" in run("trends", warehouse_dir, 1)
    assert "|market|nav_history|" in run(
        "catalog", warehouse_dir, tmp_path / "catalog", "--database", "market"
    )
    assert "|fact_nav|1|2026-01-02|2026-01-02|10.0000|" in run(
        "star-delivery", raw, tmp_path / "star", 1
    )


def test_raw_file_jobs(run, raw, tmp_path):
    assert "|nav_history|date|2|date|2|3|0|0.00|" in run(
        "profile", raw, tmp_path / "profile"
    )
    assert "|02_nav_history.csv|accepted|2|" in run(
        "screen", raw, tmp_path / "screened"
    )
    assert "|nav_history|2|1|0|" in run("quick-clean", raw, tmp_path / "quick")
    assert "|true|12.50|" in run("rebuild", raw, tmp_path / "core")
    assert "|1|5.00|10.0000|" in run(
        "dashboard", raw, tmp_path / "all", "--run-id", "today"
    )


def test_feed_jobs(spark, run, feed, tmp_path):
    assert "|05-01-2026|11.0000|" in run("land-feed", feed, tmp_path / "landed")
    run("stream", "board", feed, tmp_path / "board", tmp_path / "checkpoint")
    assert spark.read.parquet(f"{tmp_path}/board").first().nav == 11


def test_named_queries(spark, run, raw, tmp_path):
    assert "\npeer_rankingRank" in run("list")
    assert "|Alder|1|1|0|" in run("query", "schemes_per_house", raw)
    assert "|I|1|1|0.5000|5.00|5.00|" in run(
        "query", "investor_holdings_value", raw, "--date", "2026-01-02"
    )
    run(
        "query",
        "clean_nav_history",
        raw,
        "--out-dir",
        tmp_path / "out",
        "--save",
        tmp_path / "prices.csv",
    )
    assert (tmp_path / "out" / "audit_log" / "nav_history").is_dir()
    assert spark.read.csv(f"{tmp_path}/prices.csv", header=True).count() == 1
    with pytest.raises(SystemExit, match="--save"):
        run("query", "schemes_per_house", raw, "--out-dir", tmp_path / "unused")
