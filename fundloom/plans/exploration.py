"""Queries that profile the raw tables and validate their keys."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.analytics.market import MarketData
from fundloom.functions.expressions import literal
from fundloom.operators.frames import union_by_name
from fundloom.plans.duckdb_sql import day, build_query
from fundloom.quality import integrity, profile, scheme_names
from fundloom.quality.cleaning import check_child_codes
from fundloom.session import create_scratch_dir
from fundloom.sources import folders, nav_feed
from fundloom.sources.datasets import CHILD_DATASETS, DATASETS

MASTER_ATTRIBUTES = ("fund_house", "category", "sub_category", "risk_category")


def explore_fund_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct fund houses, categories and risk levels in the raw fund master, with row counts."""
    return profile.distinct_values(
        MarketData(spark, data_dir).raw("fund_master"), MASTER_ATTRIBUTES
    )


EXPLORE_FUND_MASTER_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS attribute, {column} AS attribute_value, count(*) AS row_count,
               count({column}) OVER () AS distinct_values
        FROM fund_master GROUP BY {column}"""
    for column in MASTER_ATTRIBUTES
)


def risk_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the funds in each declared risk category, most frequent first."""
    return profile.value_counts(MarketData(spark, data_dir).funds, "risk_category")


RISK_CATEGORY_COUNTS_SQL = build_query(
    "SELECT risk_category, count(*) AS row_count FROM funds WHERE risk_category IS NOT NULL GROUP BY ALL"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts for the raw table columns that contain nulls."""
    market = MarketData(spark, data_dir)
    return union_by_name(
        profile.null_profile(market.raw(name)).selectExpr(
            f"{literal(name)} AS dataset", "*"
        )
        for name in DATASETS
    )


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, column_name, row_count - filled AS null_count,
               ((20000 * null_count + row_count) // (2 * row_count) * 0.01)::DECIMAL(5, 2) AS null_pct
        FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {name})
              ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
        WHERE filled < row_count""" for name in DATASETS
)


def validate_scheme_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schemes in the raw fund master that have no NAV history."""
    market = MarketData(spark, data_dir)
    return integrity.check_price_coverage(
        market.raw("fund_master"), market.raw("nav_history")
    )


VALIDATE_SCHEME_CODES_SQL = build_query(
    """
    SELECT unnest(coalesce(list(amfi_code), [NULL])) AS missing_code,
           (SELECT count(DISTINCT amfi_code) FROM fund_master) AS master_codes,
           (SELECT count(DISTINCT amfi_code) FROM nav_history) AS nav_codes, count(*) AS missing_codes
    FROM uncovered""",
    uncovered="SELECT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL EXCEPT SELECT amfi_code FROM nav_history",
)


def find_orphan_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List codes in cleaned child datasets that are missing from the fund master, and log a result per dataset."""
    market = MarketData(spark, data_dir)
    child_dfs = {name: market.cleaned(name) for name in CHILD_DATASETS}
    return check_child_codes(
        market.raw("fund_master"),
        child_dfs,
        out_dir or create_scratch_dir(spark, "orphans"),
    )


FIND_ORPHAN_CODES_SQL = build_query(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset, amfi_code, count(*) AS row_count
            FROM clean_{name} ANTI JOIN fund_master USING (amfi_code) GROUP BY amfi_code"""
        for name in CHILD_DATASETS
    )
)


def find_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that occur more than once in the scheme-level datasets, and the line that wins."""
    market = MarketData(spark, data_dir)
    return integrity.key_violations(
        {name: market.raw(name) for name in integrity.SCHEME_KEYS}
    )


FIND_KEY_VIOLATIONS_SQL = build_query(
    """
    SELECT table_name, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           amfi_code, key_date, stock_symbol, count(*) AS row_count
    FROM keyed WHERE amfi_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
    keyed=f"""
        SELECT 'portfolio_holdings' AS table_name, line_no, amfi_code, portfolio_date AS key_date, stock_symbol
        FROM clean_portfolio_holdings WHERE portfolio_date IS NOT NULL AND stock_symbol IS NOT NULL
        UNION ALL
        SELECT 'nav_history', line_no, amfi_code, {day("nav_date")} AS key_date, NULL
        FROM nav_history WHERE key_date IS NOT NULL
        UNION ALL
        SELECT 'fund_master', line_no, amfi_code, NULL, NULL FROM fund_master
        UNION ALL
        SELECT 'scheme_performance', line_no, amfi_code, NULL, NULL FROM scheme_performance""",
)


def match_scheme_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match vendor and NAV feed scheme names against the fund master to confirm or propose their codes."""
    market = MarketData(spark, data_dir)
    source_dfs = {
        "scheme_performance": market.raw("scheme_performance"),
        "nav_feed": nav_feed.read_responses(
            spark, folders.join(data_dir, "nav_feed.parquet")
        ),
    }
    return scheme_names.match_scheme_names(market.funds, source_dfs)


_TRIGRAMS_SQL = r"""list_distinct(flatten([
    [('  ' || word || ' ')[i : i + 2] FOR i IN range(1, length(word) + 2)]
    FOR word IN regexp_extract_all(lower(scheme_name), '[\pL\p{Nd}]+')]))"""

MATCH_SCHEME_NAMES_SQL = build_query(
    """
    SELECT dataset, amfi_code, scheme_name, matched_code, similarity,
           CASE WHEN matched_code IS NULL THEN 'unmatched' WHEN matched_code = amfi_code THEN 'confirmed'
                ELSE 'proposed' END AS status
    FROM mentions LEFT JOIN (FROM compared WHERE similarity >= 0.3) USING (scheme_name)
    QUALIFY row_number() OVER (PARTITION BY dataset, amfi_code, scheme_name
                               ORDER BY similarity DESC, matched_code IS DISTINCT FROM amfi_code, matched_code) = 1""",
    mentions="""
        FROM (SELECT 'scheme_performance' AS dataset, amfi_code, scheme_name FROM scheme_performance
              UNION SELECT 'nav_feed', amfi_code, scheme_name FROM nav_feed)
        WHERE scheme_name IS NOT NULL""",
    compared=f"""
        SELECT scheme_name, matched_code, count(*) / (len(own) + len(theirs) - count(*)) AS similarity
        FROM (SELECT *, unnest(own) AS trigram FROM (SELECT DISTINCT scheme_name, list_sort({_TRIGRAMS_SQL}) AS own
                                                     FROM mentions))
        JOIN (SELECT *, unnest(theirs) AS trigram
              FROM (SELECT amfi_code AS matched_code, {_TRIGRAMS_SQL} AS theirs FROM funds)) USING (trigram)
        GROUP BY scheme_name, matched_code, len(own), len(theirs)""",
)
