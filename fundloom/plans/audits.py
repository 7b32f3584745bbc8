"""Queries that audit the data quality of the raw datasets without modifying them.

The reference SQL covers every audit column except the free-text `details`.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.expressions import literal, is_in
from fundloom.operators.frames import union_by_name
from fundloom.plans.duckdb_sql import MASTER_TEXT_COLUMNS, day, build_query, trim
from fundloom.plans.reporting_dates import RUN_DATE
from fundloom.quality import cleaners, rules
from fundloom.quality.cleaner import AUDIT_COLUMNS, Cleaner
from fundloom.quality.cleaning import audit_dataset
from fundloom.session import run_concurrently, create_scratch_dir
from fundloom.sources import files, folders
from fundloom.sources.datasets import DATASETS, LINE_NO, PORTFOLIO_HOLDINGS

LISTED_ACTIONS = ("ENUM_VIOLATION", "RANGE_VIOLATION", "PORTFOLIO_OVERWEIGHT")


def _run_audit(
    spark: SparkSession,
    data_dir: str,
    *dataset_cleaners: Cleaner,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the audit findings for each cleaner's dataset and write the related violation tables to `out_dir`."""
    out_dir = out_dir or create_scratch_dir(spark, "audit")

    def audit(cleaner: Cleaner) -> DataFrame:
        return audit_dataset(
            files.read_raw_from_folder(spark, data_dir, cleaner.dataset),
            cleaner,
            out_dir,
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(audit, cleaner) for cleaner in dataset_cleaners)
        )
    ).selectExpr(*AUDIT_COLUMNS)


def _finding_sql(
    dataset: str, column: str, action: str, from_clause: str, count_filter: str = "> 0"
) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, '{column}' AS column_name, '{action}' AS action, count(*) AS rows_affected
        FROM {from_clause} HAVING count(*) {count_filter}"""


def _check_sql(
    dataset: str, column: str, action: str, condition: str, count_filter: str = "> 0"
) -> str:
    return _finding_sql(
        dataset, column, action, f"{dataset} WHERE {condition}", count_filter
    )


def _dropped_rows_sql(dataset: str) -> str:
    return f"{dataset} ANTI JOIN clean_{dataset} USING (line_no)"


def _summary_sql(dataset: str) -> str:
    return _finding_sql(dataset, "*", "SUMMARY", _dropped_rows_sql(dataset), ">= 0")


def _audit_sql(*finding_queries: str, **ctes: str) -> str:
    return build_query(" UNION ALL ".join(finding_queries), **ctes)


_UNKNOWN_PLAN_SQL = f"coalesce({trim('plan')}, '') NOT IN ('Regular', 'Direct')"


def audit_fund_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the fund master for whitespace, invalid dates and plans, fee outliers, duplicates and negative minimums."""
    return _run_audit(spark, data_dir, cleaners.fund_master(), out_dir=out_dir)


AUDIT_FUND_MASTER_SQL = _audit_sql(
    *(
        _check_sql(
            "fund_master", column, "STRIP_WHITESPACE", f"{column} <> {trim(column)}"
        )
        for column in (*MASTER_TEXT_COLUMNS, "launch_date")
    ),
    _check_sql(
        "fund_master",
        "launch_date",
        "DATE_PARSE_ERROR",
        f"{day(trim('launch_date'))} IS NULL",
    ),
    _check_sql(
        "fund_master",
        "expense_ratio_pct",
        "OUTLIER_DETECTED",
        "expense_ratio_pct NOT BETWEEN 0 AND 2.5",
    ),
    _check_sql("fund_master", "plan", "ENUM_VIOLATION", _UNKNOWN_PLAN_SQL),
    _finding_sql(
        "fund_master",
        "amfi_code",
        "DROP_DUPLICATE_PK",
        _dropped_rows_sql("fund_master"),
    ),
    _finding_sql(
        "fund_master",
        "amfi_code",
        "UNIQUENESS_CHECK",
        _dropped_rows_sql("fund_master"),
        "= 0",
    ),
    *(
        _finding_sql(
            "fund_master",
            column,
            "NEGATIVE_VALUE",
            f"clean_fund_master WHERE {column} < 0",
        )
        for column in ("min_sip_amount", "min_lumpsum_amount")
    ),
    _summary_sql("fund_master"),
)


def audit_price_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Audit scheme prices and index closes for invalid dates, invalid values and duplicate dates."""
    return _run_audit(
        spark, data_dir, cleaners.nav_history(run_date), cleaners.benchmark_indices()
    )


_DATED_PRICE_SQL = f"{day('nav_date')} IS NOT NULL"
_DATED_CLOSE_SQL = f"{day('index_date')} IS NOT NULL"

AUDIT_PRICE_SERIES_SQL = _audit_sql(
    _check_sql(
        "nav_history", "nav_date", "DROP_INVALID_DATE", f"NOT {_DATED_PRICE_SQL}"
    ),
    _check_sql(
        "nav_history",
        "nav",
        "DROP_INVALID_NAV",
        f"{_DATED_PRICE_SQL} AND coalesce(nav, 0) <= 0",
    ),
    _finding_sql(
        "nav_history",
        "amfi_code+nav_date",
        "DROP_DUPLICATE",
        f"{_dropped_rows_sql('nav_history')} WHERE {_DATED_PRICE_SQL} AND nav > 0",
    ),
    _finding_sql(
        "nav_history",
        "nav_date",
        "FUTURE_DATE_WARNING",
        f"clean_nav_history WHERE nav_date > '{RUN_DATE}'",
    ),
    _summary_sql("nav_history"),
    _check_sql(
        "benchmark_indices",
        "index_date",
        "DROP_INVALID_DATE",
        f"NOT {_DATED_CLOSE_SQL}",
    ),
    _check_sql(
        "benchmark_indices",
        "close_value",
        "NON_POSITIVE_CLOSE",
        f"{_DATED_CLOSE_SQL} AND close_value <= 0",
    ),
    _finding_sql(
        "benchmark_indices",
        "index_date+index_name",
        "DROP_DUPLICATE",
        f"{_dropped_rows_sql('benchmark_indices')} WHERE {_DATED_CLOSE_SQL}",
    ),
    _summary_sql("benchmark_indices"),
)


def audit_investor_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit transactions for invalid dates and amounts, enum violations and income outliers."""
    return _run_audit(
        spark, data_dir, cleaners.investor_transactions(), out_dir=out_dir
    )


AUDIT_INVESTOR_TRANSACTIONS_SQL = _audit_sql(
    *(
        _finding_sql("investor_transactions", *finding)
        for finding in (
            (
                "transaction_date",
                "DROP_INVALID_DATE",
                "standard_transactions WHERE transaction_date IS NULL",
            ),
            (
                "transaction_type",
                "ENUM_VIOLATION",
                "dated WHERE coalesce(transaction_type, '') NOT IN ('SIP', 'Lumpsum', 'Redemption', 'Switch')",
            ),
            (
                "amount_inr",
                "DROP_NON_POSITIVE",
                "dated WHERE coalesce(amount_inr, 0) <= 0",
            ),
            (
                "city_tier",
                "ENUM_VIOLATION",
                "trades WHERE coalesce(city_tier, '') NOT IN ('T30', 'B30')",
            ),
            (
                "kyc_status",
                "ENUM_VIOLATION",
                "trades WHERE coalesce(kyc_status, '') NOT IN ('Verified', 'Pending')",
            ),
            (
                "annual_income_lakh",
                "OUTLIER_FLAGGED",
                """incomes WHERE income < (SELECT quantile_cont(income, 0.01) FROM incomes)
                              OR income > (SELECT quantile_cont(income, 0.99) FROM incomes)""",
            ),
            (
                "*",
                "SUMMARY",
                "standard_transactions WHERE transaction_date IS NULL OR coalesce(amount_inr, 0) <= 0",
                ">= 0",
            ),
        )
    ),
    dated="FROM standard_transactions WHERE transaction_date IS NOT NULL",
    incomes="SELECT (annual_income_lakh * 100)::BIGINT AS income FROM trades",
)


def audit_performance_and_holdings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report invalid ratings, drawdown signs, plans and weights, as well as anomalous betas and overweight schemes."""
    return _run_audit(
        spark,
        data_dir,
        cleaners.scheme_performance(),
        cleaners.portfolio_holdings(),
        out_dir=out_dir,
    )


AUDIT_PERFORMANCE_AND_HOLDINGS_SQL = _audit_sql(
    *(
        _check_sql("scheme_performance", *check)
        for check in (
            (
                "morningstar_rating",
                "RANGE_VIOLATION",
                "coalesce(morningstar_rating, 0) NOT BETWEEN 1 AND 5",
            ),
            ("beta", "ANOMALY_FLAG", "beta <= 0"),
            ("max_drawdown_pct", "SIGN_ERROR", "max_drawdown_pct > 0"),
            ("plan", "ENUM_VIOLATION", _UNKNOWN_PLAN_SQL),
        )
    ),
    _summary_sql("scheme_performance"),
    _check_sql(
        "portfolio_holdings",
        "weight_pct",
        "RANGE_VIOLATION",
        "coalesce(weight_pct, -1) NOT BETWEEN 0 AND 100",
    ),
    _finding_sql(
        "portfolio_holdings", "weight_pct", "PORTFOLIO_OVERWEIGHT", "overweight"
    ),
    _summary_sql("portfolio_holdings"),
    overweight="""
        SELECT amfi_code FROM portfolio_holdings WHERE amfi_code IS NOT NULL
        GROUP BY ALL HAVING sum(weight_pct) > 101""",
)


def list_audit_offenders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every invalid enum value, out-of-range value and overweight scheme to the `audit_offenders` table."""
    dataset_cleaners = (
        cleaners.fund_master(),
        cleaners.scheme_performance(),
        cleaners.investor_transactions(),
        cleaners.portfolio_holdings(),
    )
    tasks = (
        partial(
            cleaner.offenders,
            files.read_raw_from_folder(spark, data_dir, cleaner.dataset),
        )
        for cleaner in dataset_cleaners
    )
    violations_df = union_by_name(run_concurrently(spark, *tasks)).filter(
        is_in("action", LISTED_ACTIONS)
    )
    return files.replace_table(
        violations_df,
        folders.join(out_dir or create_scratch_dir(spark, "audit"), "audit_offenders"),
    )


def _offenders_sql(
    dataset: str,
    column: str,
    action: str,
    from_clause: str,
    constraint: str,
    expr: str = "",
) -> str:
    first_line_expr = "min(line_no)" if DATASETS[dataset].key else "NULL"
    return f"""
        SELECT '{dataset}' AS dataset, '{column}' AS column_name, '{action}' AS action,
               ({expr or column})::VARCHAR AS offender, count(*) AS row_count, {first_line_expr} AS first_line_no
        FROM {from_clause} WHERE ({expr or column} {constraint}) IS NOT TRUE GROUP BY offender"""


LIST_AUDIT_OFFENDERS_SQL = _audit_sql(
    *(
        _offenders_sql(
            dataset,
            "plan",
            "ENUM_VIOLATION",
            dataset,
            "IN ('Regular', 'Direct')",
            trim("plan"),
        )
        for dataset in ("fund_master", "scheme_performance")
    ),
    *(
        _offenders_sql(
            "investor_transactions", column, "ENUM_VIOLATION", from_clause, constraint
        )
        for column, from_clause, constraint in (
            (
                "transaction_type",
                "dated",
                "IN ('SIP', 'Lumpsum', 'Redemption', 'Switch')",
            ),
            ("city_tier", "trades", "IN ('T30', 'B30')"),
            ("kyc_status", "trades", "IN ('Verified', 'Pending')"),
        )
    ),
    *(
        _offenders_sql(dataset, column, "RANGE_VIOLATION", dataset, constraint)
        for dataset, column, constraint in (
            ("scheme_performance", "morningstar_rating", "BETWEEN 1 AND 5"),
            ("portfolio_holdings", "weight_pct", "BETWEEN 0 AND 100"),
        )
    ),
    """SELECT 'portfolio_holdings', 'weight_pct', 'PORTFOLIO_OVERWEIGHT', amfi_code::VARCHAR, count(*), min(line_no)
       FROM portfolio_holdings WHERE amfi_code IS NOT NULL GROUP BY amfi_code HAVING sum(weight_pct) > 101""",
    dated="FROM standard_transactions WHERE transaction_date IS NOT NULL",
)


def overweight_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all schemes that the audit flags as overweight, with their total portfolio weight."""
    raw_df = files.read_raw_from_folder(spark, data_dir, PORTFOLIO_HOLDINGS)
    totals_df = rules.find_totals_above(
        raw_df, "amfi_code", "weight_pct", cleaners.PORTFOLIO_WEIGHT_LIMIT
    )
    return totals_df.withColumnRenamed("total", "total_weight_pct")


OVERWEIGHT_PORTFOLIOS_SQL = """
    SELECT amfi_code, sum(weight_pct)::DECIMAL(16, 2) AS total_weight_pct FROM portfolio_holdings
    WHERE amfi_code IS NOT NULL GROUP BY ALL HAVING total_weight_pct > 101"""


def audit_industry_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the four industry series for unit mismatches, duplicates, expected nulls and inconsistent totals."""
    return _run_audit(
        spark,
        data_dir,
        cleaners.aum_by_fund_house(),
        cleaners.monthly_sip_inflows(),
        cleaners.category_inflows(),
        cleaners.industry_folio_count(),
    )


_UNITS_DIFFER_SQL = "abs(aum_crore - 100000 * aum_lakh_crore) > 5000"
_TOTAL_DIFFERS_SQL = """
    abs(total_folios_crore - equity_folios_crore - debt_folios_crore - hybrid_folios_crore - others_folios_crore)
    > 0.1"""

AUDIT_INDUSTRY_SERIES_SQL = _audit_sql(
    _check_sql(
        "aum_by_fund_house",
        "aum_crore/aum_lakh_crore",
        "CONSISTENCY_WARNING",
        _UNITS_DIFFER_SQL,
    ),
    _check_sql(
        "aum_by_fund_house", "aum_crore", "CONSISTENCY_CHECK", _UNITS_DIFFER_SQL, "= 0"
    ),
    _finding_sql(
        "aum_by_fund_house",
        "snapshot_date+fund_house",
        "DROP_DUPLICATE",
        _dropped_rows_sql("aum_by_fund_house"),
    ),
    _check_sql(
        "monthly_sip_inflows",
        "yoy_growth_pct",
        "NULL_DOCUMENTED_BUSINESS_LOGIC",
        "yoy_growth_pct IS NULL",
        ">= 0",
    ),
    _check_sql(
        "monthly_sip_inflows",
        "sip_inflow_crore",
        "NEGATIVE_VALUE_ERROR",
        "sip_inflow_crore < 0",
    ),
    _check_sql(
        "industry_folio_count",
        "total_folios_crore",
        "SUM_MISMATCH_WARNING",
        _TOTAL_DIFFERS_SQL,
    ),
    _check_sql(
        "industry_folio_count",
        "total_folios_crore",
        "INTEGRITY_CHECK",
        _TOTAL_DIFFERS_SQL,
        "= 0",
    ),
    *map(
        _summary_sql,
        (
            "aum_by_fund_house",
            "monthly_sip_inflows",
            "category_inflows",
            "industry_folio_count",
        ),
    ),
)


def _record_sql(dataset: str) -> str:
    """Build a SQL expression, valid in both Spark and DuckDB, that concatenates a raw row's values with commas."""
    column_exprs = (
        f"coalesce(CAST({column} AS string), '')"
        for column in DATASETS[dataset].columns
    )
    return f"concat_ws(',', {', '.join(column_exprs)}) AS record"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source row rejected during cleaning, with the reason, so that the data provider can fix it.

    Transactions have no line number and are identified by their `record` column.
    """
    dataset_cleaners = (
        cleaners.fund_master(),
        cleaners.nav_history(),
        cleaners.aum_by_fund_house(),
        cleaners.investor_transactions(),
        cleaners.benchmark_indices(),
    )

    def get_rejected_rows(cleaner: Cleaner) -> DataFrame:
        dataset = cleaner.dataset
        line_no_cols = [LINE_NO] if dataset.key else []
        rejected_df = cleaner.rejected(
            files.read_raw_from_folder(spark, data_dir, dataset)
        )
        return rejected_df.selectExpr(
            f"{literal(dataset.name)} AS dataset",
            *line_no_cols,
            "dropped_by",
            _record_sql(dataset.name),
        )

    return union_by_name(map(get_rejected_rows, dataset_cleaners))


REJECTED_LINES_SQL = build_query(f"""
    SELECT 'fund_master' AS dataset, line_no, 'DROP_DUPLICATE_PK' AS dropped_by, {_record_sql("fund_master")}
    FROM {_dropped_rows_sql("fund_master")}
    UNION ALL
    SELECT 'nav_history', line_no,
           if({_DATED_PRICE_SQL}, if(nav > 0, 'DROP_DUPLICATE', 'DROP_INVALID_NAV'), 'DROP_INVALID_DATE'),
           {_record_sql("nav_history")}
    FROM {_dropped_rows_sql("nav_history")}
    UNION ALL
    SELECT 'aum_by_fund_house', line_no, 'DROP_DUPLICATE', {_record_sql("aum_by_fund_house")}
    FROM {_dropped_rows_sql("aum_by_fund_house")}
    UNION ALL
    SELECT 'investor_transactions', NULL,
           if({day("transaction_date")} IS NULL, 'DROP_INVALID_DATE', 'DROP_NON_POSITIVE'),
           {_record_sql("investor_transactions")}
    FROM investor_transactions WHERE {day("transaction_date")} IS NULL OR coalesce(amount_inr, 0) <= 0
    UNION ALL
    SELECT 'benchmark_indices', line_no, if({_DATED_CLOSE_SQL}, 'DROP_DUPLICATE', 'DROP_INVALID_DATE'),
           {_record_sql("benchmark_indices")}
    FROM {_dropped_rows_sql("benchmark_indices")}""")
