"""Key integrity checks within and across datasets. Violations are reported but never fail the pipeline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fundloom.functions.dates import iso_date
from fundloom.functions.expressions import literal, named_columns
from fundloom.functions.text import to_upper_case
from fundloom.operators.frames import (
    with_columns,
    with_columns_no_pushdown,
    create_literal_df,
    union_by_name,
)
from fundloom.quality.rules import summarize_top_values

# Sorts the referential integrity finding after all of a dataset's own cleaning steps.
REFERENTIAL_STEP = 1000

# Key columns of each scheme-level dataset, as SQL expressions over its raw columns.
SCHEME_KEYS = {
    "fund_master": {"amfi_code": "amfi_code"},
    "scheme_performance": {"amfi_code": "amfi_code"},
    "nav_history": {"amfi_code": "amfi_code", "key_date": iso_date("nav_date")},
    "portfolio_holdings": {
        "amfi_code": "amfi_code",
        "key_date": iso_date("portfolio_date"),
        "stock_symbol": to_upper_case("stock_symbol"),
    },
}


def count_rows_per_code(df: DataFrame) -> DataFrame:
    """Count the rows for each scheme code, including null."""
    return df.groupBy("amfi_code").agg(*named_columns(row_count="count(*)"))


def orphan_codes(master_df: DataFrame, child_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each child dataset's codes missing from the master, with row counts. Null is always an orphan."""
    code_counts_df = union_by_name(
        count_rows_per_code(df).selectExpr(f"{literal(name)} AS dataset", "*")
        for name, df in child_dfs.items()
    )
    orphans_df = code_counts_df.join(
        master_df.select("amfi_code").distinct(), "amfi_code", "left_anti"
    )
    return orphans_df.selectExpr("dataset", "amfi_code", "row_count")


def build_referential_findings(
    orphans_df: DataFrame, child_names: Sequence[str]
) -> DataFrame:
    """Build one audit row per child dataset, with a pass or fail status and its number of `orphan_codes`."""
    datasets_df = create_literal_df(
        orphans_df.sparkSession,
        [(name,) for name in child_names],
        {"dataset": "string"},
    )
    notes_df = summarize_top_values(
        orphans_df.selectExpr(
            "dataset", "amfi_code AS value", "row_count AS frequency"
        ),
        "dataset",
    )
    by_dataset = union_by_name([datasets_df, orphans_df, notes_df]).groupBy("dataset")
    return by_dataset.agg(
        *named_columns(hits="count(row_count)", codes="max(note)")
    ).select(
        "dataset",
        *named_columns(
            column_name="'amfi_code'",
            action="if(hits > 0, 'REFERENTIAL_INTEGRITY_FAIL', 'REFERENTIAL_INTEGRITY_PASS')",
            rows_affected="hits",
            details="if(hits > 0, concat('Unknown codes (all listed in orphan_codes): ', codes), 'No unknown code')",
            step=str(REFERENTIAL_STEP),
        ),
    )


def check_price_coverage(master_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return the master codes that have no price rows, along with the distinct code count of each input.

    If every scheme is covered, the counts are returned in a single row with a null `missing_code`.
    """
    combined_df = master_df.selectExpr(
        "amfi_code", "true AS listed", "false AS priced"
    ).union(prices_df.selectExpr("amfi_code", "false", "true"))
    codes_df = (
        combined_df.filter("amfi_code IS NOT NULL")
        .groupBy("amfi_code")
        .agg(*named_columns(listed="bool_or(listed)", priced="bool_or(priced)"))
    )
    is_missing = "listed AND NOT priced"
    totals_df = codes_df.agg(
        *named_columns(
            master_codes="count_if(listed)",
            nav_codes="count_if(priced)",
            missing_codes=f"count_if({is_missing})",
        )
    )
    missing_df = codes_df.filter(is_missing).withColumn(
        "totals", totals_df.selectExpr("struct(*)").scalar()
    )
    return union_by_name(
        [
            missing_df.selectExpr("amfi_code AS missing_code", "totals.*"),
            totals_df.filter("missing_codes = 0"),
        ]
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Each complete key that occurs more than once, with its first line, which wins, and its last."""
    by_key = df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    ).groupBy(*key_columns)
    aggregates = named_columns(
        first_line_no="min(line_no)", last_line_no="max(line_no)", row_count="count(*)"
    )
    return by_key.agg(*aggregates).filter("row_count > 1")


def key_violations(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Run `find_duplicate_keys` on each raw dataset in `SCHEME_KEYS`. Key columns that do not apply are null."""
    violations_df = union_by_name(
        with_columns(
            find_duplicate_keys(
                with_columns_no_pushdown(raw_dfs[name], **key_exprs), list(key_exprs)
            ),
            table_name=literal(name),
        )
        for name, key_exprs in SCHEME_KEYS.items()
    )
    return violations_df.selectExpr(
        "table_name",
        "first_line_no",
        "last_line_no",
        "amfi_code",
        "key_date",
        "stock_symbol",
        "row_count",
    )
