"""SQL fragments shared by the DuckDB reference queries that cross-check results. Spark never runs them."""

import re


def trim(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def title(expr: str) -> str:
    """Trim a string and title-case each sequence of letters."""
    tokens = rf"regexp_extract_all({trim(expr)}, '\pL+|\PL+|^$')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def day(expr: str, date_format: str = "%Y-%m-%d") -> str:
    """Parse a date strictly, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '{date_format}')"
    return f"CASE WHEN year({parsed}) >= 1 AND strftime({parsed}, '{date_format}') = {expr} THEN {parsed}::DATE END"


def month(expr: str) -> str:
    """Parse a `YYYY-MM` string as the first day of that month."""
    return day(expr, "%Y-%m")


def ratio(
    numerator: str,
    denominator: str,
    precision: int,
    scale: int,
    half_even: bool = False,
) -> str:
    """Divide by a non-negative number and round using integer arithmetic, since DuckDB division uses doubles."""
    dividend = f"(({numerator})::DECIMAL(32, 4) * 10000)::HUGEINT"
    divisor = f"nullif((({denominator})::DECIMAL(32, 4) * 10000)::HUGEINT, 0)"
    adjusted_dividend = f"(2 * abs({dividend}) * {10**scale} + {divisor})"
    quotient = f"{adjusted_dividend} // (2 * {divisor})"
    if half_even:
        quotient += (
            f" - ({adjusted_dividend} % (4 * {divisor}) = 2 * {divisor})::INTEGER"
        )
    return f"((sign({dividend}) * ({quotient}))::DECIMAL(32, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def mean(
    expr: str,
    precision: int,
    scale: int,
    over_clause: str = "",
    half_even: bool = False,
) -> str:
    """Compute the exactly rounded mean, as an aggregate or over a window."""
    return ratio(
        f"sum({expr}) {over_clause}",
        f"count({expr}) {over_clause}",
        precision,
        scale,
        half_even,
    )


def percent_change(new: str, old: str, precision: int) -> str:
    """Compute the percent change, exactly rounded to two decimal places."""
    return ratio(f"100 * (({new})::DECIMAL(30, 4) - {old})", old, precision, 2)


def trim_columns(*columns: str) -> str:
    """Build the expression list for a REPLACE clause that trims the given columns."""
    return ", ".join(f"{trim(column)} AS {column}" for column in columns)


def keep_first_line(*key_cols: str) -> str:
    """Build a QUALIFY clause that deduplicates by key, keeping the row with the lowest `line_no`."""
    return f"QUALIFY row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY line_no) = 1"


MASTER_TEXT_COLUMNS = (
    "fund_house",
    "scheme_name",
    "category",
    "sub_category",
    "plan",
    "benchmark",
    "fund_manager",
    "risk_category",
    "sebi_category_code",
)

# Each CTE may reference the raw tables and the CTEs defined above it.
SHARED_CTES = {
    "clean_fund_master": f"""
        SELECT * REPLACE ({trim_columns(*MASTER_TEXT_COLUMNS)}, {day(trim("launch_date"))} AS launch_date)
        FROM fund_master {keep_first_line("amfi_code")}""",
    "clean_nav_history": f"""
        FROM (SELECT * REPLACE ({day("nav_date")} AS nav_date) FROM nav_history)
        WHERE nav_date IS NOT NULL AND nav > 0 {keep_first_line("amfi_code", "nav_date")}""",
    "clean_aum_by_fund_house": f"""
        FROM (SELECT * REPLACE ({day("snapshot_date")} AS snapshot_date, {trim_columns("fund_house")})
              FROM aum_by_fund_house) {keep_first_line("snapshot_date", "fund_house")}""",
    "clean_monthly_sip_inflows": f"""
        SELECT * REPLACE ({month("report_month")} AS report_month) FROM monthly_sip_inflows""",
    "clean_category_inflows": f"""
        SELECT * REPLACE ({month("report_month")} AS report_month, {trim_columns("category")})
        FROM category_inflows""",
    "clean_industry_folio_count": f"""
        SELECT * REPLACE ({month("report_month")} AS report_month) FROM industry_folio_count""",
    "clean_scheme_performance": f"""
        SELECT * REPLACE (
            {trim_columns("scheme_name", "fund_house", "category", "plan")},
            if(max_drawdown_pct > 0, -max_drawdown_pct, max_drawdown_pct) AS max_drawdown_pct)
        FROM scheme_performance""",
    "standard_transactions": f"""
        SELECT * REPLACE (
            {day("transaction_date")} AS transaction_date,
            CASE upper({trim("transaction_type")})
                WHEN 'LUMPSUM' THEN 'Lumpsum' WHEN 'REDEMPTION' THEN 'Redemption' WHEN 'SWITCH' THEN 'Switch'
                ELSE upper({trim("transaction_type")}) END AS transaction_type,
            upper({trim("city_tier")}) AS city_tier,
            {title("age_group")} AS age_group, {title("gender")} AS gender,
            {title("payment_mode")} AS payment_mode, {title("kyc_status")} AS kyc_status)
        FROM investor_transactions""",
    "clean_investor_transactions": """
        FROM standard_transactions WHERE transaction_date IS NOT NULL AND amount_inr > 0""",
    "clean_portfolio_holdings": f"""
        SELECT * REPLACE (
            upper({trim("stock_symbol")}) AS stock_symbol, {trim_columns("stock_name", "sector")},
            {day("portfolio_date")} AS portfolio_date)
        FROM portfolio_holdings""",
    "clean_benchmark_indices": f"""
        FROM (SELECT * REPLACE ({day("index_date")} AS index_date, {trim_columns("index_name")})
              FROM benchmark_indices)
        WHERE index_date IS NOT NULL {keep_first_line("index_date", "index_name")}""",
    "funds": "FROM clean_fund_master WHERE amfi_code IS NOT NULL",
    "published": f"""
        SELECT * REPLACE ({trim_columns("risk_grade")}) FROM clean_scheme_performance
        WHERE amfi_code IS NOT NULL {keep_first_line("amfi_code")}""",
    "rated": """
        SELECT funds.*, published.* EXCLUDE (
            line_no, amfi_code, scheme_name, fund_house, category, plan, expense_ratio_pct)
        FROM funds JOIN published ON funds.amfi_code = published.amfi_code""",
    "prices": "FROM clean_nav_history WHERE amfi_code IS NOT NULL",
    "trades": "FROM clean_investor_transactions",
    "positions": f"""
        FROM clean_portfolio_holdings
        WHERE amfi_code IS NOT NULL AND stock_symbol IS NOT NULL AND portfolio_date IS NOT NULL
          AND weight_pct BETWEEN 0 AND 100 {keep_first_line("amfi_code", "stock_symbol", "portfolio_date")}""",
    "house_assets": """
        FROM clean_aum_by_fund_house
        WHERE snapshot_date IS NOT NULL AND fund_house IS NOT NULL AND aum_crore >= 0""",
    "sip_months": f"""
        FROM clean_monthly_sip_inflows
        WHERE report_month IS NOT NULL AND sip_inflow_crore >= 0 {keep_first_line("report_month")}""",
    "responses": """
        SELECT fetch_id, amfi_code, scheme_name, coalesce(json_type(document) = 'OBJECT', false) AS answered,
               CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
                    ELSE [] END AS elements
        FROM (SELECT DISTINCT fetch_id, amfi_code, scheme_name,
                     CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS document
              FROM nav_feed)""",
    "feed_records": """
        SELECT fetch_id, amfi_code, scheme_name, list_position,
               json_extract_string(element, '$.date') AS date_text,
               try_cast(json_extract_string(element, '$.nav') AS DECIMAL(12, 4)) AS nav
        FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS list_position
              FROM responses)""",
    "feed_prices": f"""
        FROM (SELECT *, {day("date_text", "%d-%m-%Y")} AS nav_date FROM feed_records)
        WHERE nav_date IS NOT NULL AND nav > 0""",
}


def build_query(body: str, recursive: bool = False, **extra_ctes: str) -> str:
    """Prepend a WITH clause containing only the shared and query-specific CTEs that the query depends on."""
    required_ctes: list[str] = []
    for name, definition in reversed((SHARED_CTES | extra_ctes).items()):
        if re.search(rf"\b{name}\b", " ".join([body, *required_ctes])):
            required_ctes.insert(0, f"{name} AS ({definition})")
    with_keyword = "WITH RECURSIVE " if recursive else "WITH "
    return (
        with_keyword + ",\n".join(required_ctes) + "\n" + body
        if required_ctes
        else body
    )
