"""Queries that load, update and publish the warehouse."""

from collections.abc import Iterable
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics.market import MarketData, clean_prices_by_scheme
from fundloom.plans.duckdb_sql import keep_first_line, percent_change, mean, build_query
from fundloom.plans.reporting_dates import FISCAL_YEAR_END, FISCAL_YEAR_START
from fundloom.session import create_scratch_dir
from fundloom.sources import files, folders
from fundloom.sources.datasets import DATASETS, Dataset, Field
from fundloom.warehouse import (
    core_tables,
    dashboard,
    report_library,
    scheme_changes,
    star_schema,
    stored_changes,
)
from fundloom.warehouse.loading import Load
from fundloom.warehouse.periods import period_report
from fundloom.warehouse.tables import Warehouse


def _field_is_valid_sql(field: Field) -> str:
    name = field.name
    low, high = field.bounds
    constraints = [
        f"length({name}) <= {field.max_length}" if field.max_length else "true",
        f"{name} IN {list(field.words)}" if field.words else "true",
        f"{name} > 0" if field.positive else "true",
        f"{name} >= {low}" if low is not None else "true",
        f"{name} <= {high}" if high is not None else "true",
    ]
    return f"if({name} IS NULL, {not field.required}, {' AND '.join(constraints)})"


def _load_stages_sql(dataset: Dataset) -> dict[str, str]:
    name = dataset.name
    parent_join = (
        "SEMI JOIN stored_fund_master USING (amfi_code)" if dataset.child else ""
    )
    return {
        f"filled_{name}": f"FROM clean_{name} WHERE {' OR '.join(f'{c} IS NOT NULL' for c in dataset.columns)}",
        f"valid_{name}": f"FROM filled_{name} WHERE {' AND '.join(map(_field_is_valid_sql, dataset.fields))}",
        f"parented_{name}": f"FROM valid_{name} {parent_join}",
        f"stored_{name}": f"FROM parented_{name} {keep_first_line(*dataset.key) if dataset.key else ''}",
    }


LOAD_CTES = {
    name: sql
    for dataset in DATASETS.values()
    for name, sql in _load_stages_sql(dataset).items()
}


def clean_and_load(
    dataset_names: Iterable[str],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
) -> tuple[Warehouse, DataFrame]:
    """Clean the given datasets into `cleaned`, load them into `warehouse` and return the warehouse and load report."""
    market = MarketData(spark, data_dir)
    out_dir = out_dir or create_scratch_dir(spark, "warehouse")
    loader = Load(
        Warehouse(spark, folders.join(out_dir, "warehouse")),
        load_time=datetime.now(timezone.utc),
    )

    def clean_and_write(name: str) -> DataFrame:
        cleaned_df = (
            clean_prices_by_scheme(market.raw(name))
            if name == "nav_history"
            else market.cleaned(name)
        )
        return files.write_cleaned(
            cleaned_df, folders.join(out_dir, "cleaned"), DATASETS[name]
        )

    return loader.warehouse, loader.store_all(
        {name: partial(clean_and_write, name) for name in dataset_names}
    )


def load_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the ten datasets into `cleaned`, load them into `warehouse` and return a row count reconciliation."""
    _, report_df = clean_and_load(DATASETS, spark, data_dir, out_dir)
    return report_df


LOAD_WAREHOUSE_SQL = build_query(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, offered AS rows_offered, offered - filled AS empty_rows,
                   filled - valid AS invalid_rows, valid - parented AS orphan_rows,
                   parented - kept AS duplicate_rows, kept AS row_count
            FROM (SELECT (SELECT count(*) FROM clean_{name}) AS offered,
                         (SELECT count(*) FROM filled_{name}) AS filled,
                         (SELECT count(*) FROM valid_{name}) AS valid,
                         (SELECT count(*) FROM parented_{name}) AS parented,
                         (SELECT count(*) FROM stored_{name}) AS kept)"""
        for name in DATASETS
    ),
    **LOAD_CTES,
)


def report_stored_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_date: date = FISCAL_YEAR_END,
    start_date: date = FISCAL_YEAR_START,
) -> DataFrame:
    """Load all prices and transactions, then report per-scheme metrics from the files for the given period."""
    warehouse, _ = clean_and_load(
        ("fund_master", "nav_history", "investor_transactions"),
        spark,
        data_dir,
        out_dir,
    )
    return period_report(warehouse, start_date, end_date)


_IN_PERIOD_SQL = f"BETWEEN '{FISCAL_YEAR_START}' AND '{FISCAL_YEAR_END}'"

REPORT_STORED_PERIOD_SQL = build_query(
    f"""
    SELECT amfi_code, count(nav) AS price_count, arg_min(nav, nav_date) AS start_nav, arg_max(nav, nav_date) AS end_nav,
           {percent_change("end_nav", "start_nav", 18)} AS return_pct, count(amount_inr) AS transaction_count,
           coalesce(sum(amount_inr), 0)::DECIMAL(24, 2) AS total_amount_inr,
           count(DISTINCT investor_id) AS unique_investors
    FROM (FROM stored_nav_history WHERE nav_date {_IN_PERIOD_SQL}
          UNION ALL BY NAME FROM stored_investor_transactions WHERE transaction_date {_IN_PERIOD_SQL})
    GROUP BY amfi_code""",
    **LOAD_CTES,
)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: clean the raw tables, load them and compute the dashboard KPIs."""
    return dashboard.refresh_dashboard(
        spark, data_dir, out_dir or create_scratch_dir(spark, "dashboard")
    )


REFRESH_DASHBOARD_SQL = build_query(
    f"""
    FROM (SELECT count(*) AS total_schemes FROM stored_fund_master)
    POSITIONAL JOIN (SELECT max(snapshot_date) AS aum_date, sum(aum_crore)::DECIMAL(24, 2) AS total_aum_crore
                     FROM (FROM stored_aum_by_fund_house QUALIFY rank() OVER (ORDER BY snapshot_date DESC) = 1))
    POSITIONAL JOIN (SELECT max(report_month) AS sip_month,
                            arg_max(sip_inflow_crore, report_month) AS monthly_sip_crore
                     FROM stored_monthly_sip_inflows)
    POSITIONAL JOIN (SELECT count(*) AS total_transactions, {mean("amount_inr", 14, 2)} AS avg_transaction_inr
                     FROM stored_investor_transactions)
    POSITIONAL JOIN (SELECT {mean("nav", 12, 4)} AS avg_nav FROM stored_nav_history)""",
    **LOAD_CTES,
)


def run_report_library(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Load the warehouse, write the thirty business reports to `reports` and return a manifest of them."""
    out_dir = out_dir or create_scratch_dir(spark, "reports")
    load_warehouse(spark, data_dir, out_dir)
    warehouse = Warehouse(spark, folders.join(out_dir, "warehouse"))
    return report_library.run_reports(
        warehouse, folders.join(out_dir, "reports"), script
    )


def quarantine_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load transactions that meet every constraint and return the rejected ones with their failing columns."""
    market = MarketData(spark, data_dir)
    loader = Load(Warehouse(spark, out_dir or create_scratch_dir(spark, "warehouse")))
    rejected_df = loader.store(
        "investor_transactions", market.transactions, market.funds
    )
    return rejected_df.selectExpr(
        "investor_id", "transaction_date", "amfi_code", "amount_inr", "failed_columns"
    )


QUARANTINE_TRANSACTIONS_SQL = build_query("""
    FROM (SELECT investor_id, transaction_date, trades.amfi_code, amount_inr, concat_ws(',',
              if(length(age_group) > 20, 'age_group', NULL),
              if(funds.amfi_code IS NULL, 'amfi_code', NULL),
              if(annual_income_lakh < 0, 'annual_income_lakh', NULL),
              if(length(city) > 100, 'city', NULL),
              if(city_tier NOT IN ('T30', 'B30'), 'city_tier', NULL),
              if(gender NOT IN ('Male', 'Female', 'Other'), 'gender', NULL),
              if(length(investor_id) <= 20, NULL, 'investor_id'),
              if(kyc_status NOT IN ('Verified', 'Pending'), 'kyc_status', NULL),
              if(length(payment_mode) > 50, 'payment_mode', NULL),
              if(length(state) > 100, 'state', NULL),
              if(transaction_type IN ('SIP', 'Lumpsum', 'Redemption', 'Switch'), NULL, 'transaction_type')
          ) AS failed_columns
          FROM trades LEFT JOIN funds ON trades.amfi_code = funds.amfi_code)
    WHERE failed_columns <> ''""")


def rebuild_core_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the scheme, price and performance tables from scratch and return data coverage per scheme."""
    market = MarketData(spark, data_dir)
    target_dir = out_dir or create_scratch_dir(spark, "warehouse")
    return core_tables.rebuild_core_tables(
        market.funds, market.prices, market.performance, target_dir
    )


REBUILD_CORE_TABLES_SQL = build_query(
    """
    SELECT amfi_code, funds.scheme_name, launch_date, count(nav) AS nav_rows, min(nav_date) AS first_nav_date,
           max(nav_date) AS last_nav_date, published.line_no IS NOT NULL AS has_performance, return_3yr_pct
    FROM funds LEFT JOIN published USING (amfi_code) LEFT JOIN prices USING (amfi_code) GROUP BY ALL"""
)


def build_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's two dimension tables and four fact tables, and return their control totals."""
    market = MarketData(spark, data_dir)
    star = star_schema.StarSchema(spark, out_dir or create_scratch_dir(spark, "star"))
    star.replace(
        star_schema.prepare_sources(
            {name: market.raw(name) for name in star_schema.SOURCES}
        )
    )
    return star_schema.star_schema_totals(star.read())


BUILD_STAR_SCHEMA_SQL = build_query(
    """
    SELECT * FROM facts
    UNION ALL
    SELECT 'dim_fund', count(*), NULL, NULL, NULL FROM funds
    UNION ALL
    SELECT 'dim_date', coalesce(max(last_date) - min(first_date) + 1, 0), min(first_date), max(last_date), NULL
    FROM facts""",
    facts="""
        SELECT 'fact_nav' AS table_name, count(*) AS row_count, min(nav_date) AS first_date,
               max(nav_date) AS last_date, sum(nav)::DECIMAL(30, 4) AS measure_total
        FROM prices SEMI JOIN funds USING (amfi_code)
        UNION ALL
        SELECT 'fact_transactions', count(*), min(transaction_date), max(transaction_date),
               sum(amount_inr)::DECIMAL(30, 4)
        FROM trades SEMI JOIN funds USING (amfi_code)
        UNION ALL
        SELECT 'fact_performance', count(*), NULL, NULL, sum(aum_crore)::DECIMAL(30, 4) FROM rated
        UNION ALL
        SELECT 'fact_aum', count(*), min(snapshot_date), max(snapshot_date), sum(aum_crore)::DECIMAL(30, 4)
        FROM house_assets""",
)


def _read_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheme_changes.read_requests(
        spark, folders.join(data_dir, "scheme_changes.parquet")
    )


def _read_change_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    market = MarketData(spark, data_dir)
    return _read_change_requests(spark, data_dir), {
        name: market.raw(name) for name in scheme_changes.SCHEME_TABLES
    }


def _count_rows_with_code_sql(table: str, code_column: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE {table}.amfi_code = {code_column})"


def restrict_scheme_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested schemes from the fund master unless other tables still reference them."""
    requests_df, tables = _read_change_inputs(spark, data_dir)
    return scheme_changes.apply_deletes(
        requests_df, tables, out_dir or create_scratch_dir(spark, "deletes")
    )


RESTRICT_SCHEME_DELETES_SQL = f"""
    SELECT amfi_code,
           CASE WHEN listed = 0 THEN 'unknown'
                WHEN greatest(nav_rows, performance_rows, transaction_rows, holding_rows) > 0 THEN 'blocked'
                ELSE 'deleted' END AS outcome,
           nav_rows, performance_rows, transaction_rows, holding_rows
    FROM (SELECT code AS amfi_code, {_count_rows_with_code_sql("fund_master", "code")} AS listed,
                 {_count_rows_with_code_sql("nav_history", "code")} AS nav_rows,
                 {_count_rows_with_code_sql("scheme_performance", "code")} AS performance_rows,
                 {_count_rows_with_code_sql("investor_transactions", "code")} AS transaction_rows,
                 {_count_rows_with_code_sql("portfolio_holdings", "code")} AS holding_rows
          FROM (SELECT DISTINCT amfi_code AS code FROM scheme_changes WHERE change_type = 'delete'))"""


def cascade_scheme_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve chains of code changes and cascade the final codes to all five scheme tables."""
    requests_df, tables = _read_change_inputs(spark, data_dir)
    return scheme_changes.apply_recodes(
        requests_df, tables, out_dir or create_scratch_dir(spark, "recodes")
    )


def _build_recode_ctes(master_table: str) -> dict[str, str]:
    return {
        "recodes": """
            SELECT amfi_code, arg_min(new_amfi_code, change_id) AS new_code FROM scheme_changes
            WHERE change_type = 'recode' AND new_amfi_code IS NOT NULL GROUP BY ALL""",
        "visited": f"""
            SELECT amfi_code AS fund, amfi_code AS code FROM {master_table} WHERE amfi_code IS NOT NULL
            UNION
            SELECT fund, new_code FROM visited JOIN recodes ON code = amfi_code""",
        "verdicts": """
            SELECT fund, code,
                   CASE WHEN code IS NULL THEN 'loop' WHEN count(*) OVER (PARTITION BY code) > 1 THEN 'conflict'
                        ELSE 'moved' END AS status
            FROM (SELECT fund, max(code) FILTER (new_code IS NULL) AS code
                  FROM visited LEFT JOIN recodes ON code = amfi_code GROUP BY fund)""",
    }


CASCADE_SCHEME_CODES_SQL = build_query(
    f"""
    SELECT fund AS amfi_code, if(status = 'moved', code, fund) AS final_code, status,
           if(status = 'moved',
              {" + ".join(_count_rows_with_code_sql(table, "fund") for table in scheme_changes.SCHEME_TABLES)},
              0) AS rows_changed
    FROM verdicts SEMI JOIN recodes ON fund = recodes.amfi_code""",
    recursive=True,
    **_build_recode_ctes("fund_master"),
)


def apply_warehouse_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the five scheme tables, apply the deletes and recodes, and return the outcome for each fund."""
    warehouse, _ = clean_and_load(
        scheme_changes.SCHEME_TABLES, spark, data_dir, out_dir
    )
    return stored_changes.change_report(
        warehouse,
        stored_changes.apply_changes(warehouse, _read_change_requests(spark, data_dir)),
    )


APPLY_WAREHOUSE_CHANGES_SQL = build_query(
    """
    SELECT fund AS amfi_code, delete_outcome, status AS recode_status,
           CASE WHEN status = 'moved' THEN code WHEN stays THEN fund END AS final_code,
           if(stays, scheme_name, NULL) AS scheme_name, nav_rows, performance_rows, transaction_rows, holding_rows
    FROM decided LEFT JOIN (FROM verdicts SEMI JOIN recodes ON fund = amfi_code) USING (fund)""",
    recursive=True,
    **LOAD_CTES,
    counted="SELECT fund, scheme_name, {} FROM (SELECT amfi_code AS fund, scheme_name FROM stored_fund_master)".format(
        ", ".join(
            f"{_count_rows_with_code_sql(f'stored_{name}', 'fund')} AS {count_column}"
            for name, count_column in scheme_changes.CHILD_ROW_COUNT_COLUMNS.items()
        )
    ),
    decided="""
        SELECT *, delete_outcome IS DISTINCT FROM 'deleted' AS stays
        FROM (SELECT *, CASE WHEN fund NOT IN (SELECT amfi_code FROM scheme_changes WHERE change_type = 'delete')
                             THEN NULL
                             WHEN nav_rows + performance_rows + transaction_rows + holding_rows > 0 THEN 'blocked'
                             ELSE 'deleted' END AS delete_outcome
              FROM counted)""",
    **_build_recode_ctes("(SELECT fund AS amfi_code FROM decided WHERE stays)"),
)
