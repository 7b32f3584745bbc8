"""Tests for the SQL report runner and for parity between the standard SQL and DataFrame reports."""

from functools import partial

import pytest

from fundloom.analytics import funds, holdings, industry, investors, performance, prices
from fundloom.plans.warehouse import run_report_library
from fundloom.session import run_concurrently
from fundloom.sources.csv_files import CSV_OPTIONS
from fundloom.warehouse import report_library
from fundloom.warehouse.tables import Warehouse
from tests.support import listed, collect_sorted, settings

MASTER = "fund_master"
FIGURES = "scheme_performance"
ORDERS = "investor_transactions"

# Maps the DataFrame equivalent of each standard report to its input tables.
EQUIVALENT_DF_REPORTS = {
    funds.schemes_per_house: [MASTER],
    funds.expense_by_category: [MASTER],
    funds.expensive_funds: [MASTER],
    performance.top_rated_funds: [MASTER, FIGURES],
    performance.risk_adjusted_ranking: [MASTER, FIGURES],
    performance.strong_houses: [MASTER, FIGURES],
    performance.peer_ranking: [MASTER, FIGURES],
    performance.benchmark_beaters: [MASTER, FIGURES],
    performance.fund_fact_sheet: [MASTER, FIGURES],
    performance.top_by_5yr_return: [FIGURES],
    performance.top_by_1yr_return: [FIGURES],
    performance.above_average_aum: [FIGURES],
    performance.risk_return_quadrants: [FIGURES],
    investors.volume_by_type: [ORDERS],
    investors.investor_demographics: [ORDERS],
    investors.city_tier_flows: [ORDERS],
    investors.payment_modes: [ORDERS],
    investors.investor_segments: [ORDERS],
    investors.state_distribution: [ORDERS],
    prices.nav_moving_averages: ["nav_history", MASTER],
    prices.annual_nav_returns: ["nav_history", MASTER],
    holdings.sector_concentration: ["portfolio_holdings", MASTER],
    holdings.crowded_stocks: ["portfolio_holdings"],
    industry.sip_trend: ["monthly_sip_inflows"],
    industry.category_mom_change: ["category_inflows"],
    industry.aum_market_share: ["aum_by_fund_house"],
    industry.industry_snapshot: [
        MASTER,
        "aum_by_fund_house",
        "monthly_sip_inflows",
        ORDERS,
    ],
}


def test_semicolons_in_comments_and_quotes_do_not_end_a_statement():
    first_statement = (
        "-- it's; a comment\nSELECT 'a;\\';', \"b;\", `c;`, r'\\' /* d; */"
    )
    assert report_library.statements(f"{first_statement};; SELECT 2; -- the end;") == [
        first_statement,
        "SELECT 2",
    ]


def test_script_temp_views_do_not_leak_into_session(spark, tmp_path):
    script = """
        CREATE TEMPORARY VIEW sizes AS SELECT count(*) AS funds FROM fund_master;
        -- report: zone
        SELECT funds, current_timezone() AS zone FROM sizes;
        SELECT * FROM sizes WHERE funds > 0"""
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        manifest = report_library.run_reports(
            Warehouse(spark, tmp_path / "warehouse"), tmp_path / "out", script
        )
    assert listed(manifest) == [(1, "zone", 2, 1), (2, "report", 1, 0)]
    assert listed(spark.read.csv(f"{tmp_path}/out/01_zone.csv", header=True)) == [
        ("0", "Asia/Kolkata")
    ]
    assert not spark.catalog.tableExists("sizes") and not spark.catalog.tableExists(
        "fund_master"
    )


def test_report_reflects_only_preceding_statements(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    script = f"""
        CREATE TEMPORARY VIEW notes (n int) USING parquet OPTIONS (path '{tmp_path}/notes');
        INSERT INTO notes VALUES (1);
        SELECT * FROM notes;
        WITH more AS (SELECT explode(array(2, 3))) INSERT INTO notes SELECT * FROM more;
        SELECT * FROM notes"""
    manifest = report_library.run_reports(
        Warehouse(spark, tmp_path / "warehouse"), tmp_path / "out", script
    )
    assert listed(manifest, "report_no", "row_count") == [(1, 1), (2, 3)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sql_reports_match_dataframe_equivalents(spark, request, tmp_path, tables):
    manifest = run_report_library(
        spark, request.getfixturevalue(tables), tmp_path
    ).collect()
    table_dfs = Warehouse(spark, tmp_path / "warehouse").read_all()
    expected_dfs = {
        report.__name__: report(*(table_dfs[name] for name in names))
        for report, names in EQUIVALENT_DF_REPORTS.items()
    } | {
        "funds_per_category": funds.count_funds_by(table_dfs[MASTER], "category"),
        "funds_per_house": funds.count_funds_by(table_dfs[MASTER], "fund_house"),
        "table_row_counts": industry.table_row_counts(table_dfs),
    }
    assert len(manifest) == len(expected_dfs) == 30

    def compare(report_no: int, name: str, column_count: int, row_count: int) -> None:
        expected_df = expected_dfs[name].drop("place")
        reader = spark.read.schema(expected_df.schema).options(
            multiLine=True, enforceSchema=False, **CSV_OPTIONS
        )
        rows = collect_sorted(
            reader.csv(f"{tmp_path}/reports/{report_no:02}_{name}.csv")
        )
        assert rows == collect_sorted(expected_df.replace("", None)), name
        assert (column_count, row_count) == (len(expected_df.columns), len(rows))

    run_concurrently(spark, *(partial(compare, *report) for report in manifest))
