"""Cleaning rules for the ten source datasets.

Cleaning drops only unusable rows. Suspicious values are kept and reported; the warehouse
constraints later determine whether they can be loaded.
"""

from datetime import date

from fundloom.functions.dates import iso_month
from fundloom.quality import rules
from fundloom.quality.cleaner import Cleaner
from fundloom.sources import datasets

CRORE_PER_LAKH_CRORE = 100_000

# Rounding tolerances for published figures; larger discrepancies are reported.
AUM_TOLERANCE_CRORE = 5000
FOLIO_TOLERANCE_CRORE = 0.1
PORTFOLIO_WEIGHT_LIMIT = 101

# Standard spellings used by nearly all transactions for these columns.
USUAL_AGE_GROUPS = ("18-25", "26-35", "36-45", "46-55", "56+")
USUAL_PAYMENT_MODES = ("UPI", "Mandate", "Cheque", "NetBanking")


def fund_master() -> Cleaner:
    """Trim text, parse launch dates and keep the first row per scheme code."""
    dataset = datasets.FUND_MASTER
    return Cleaner(
        dataset,
        rules=(
            *map(rules.check_padding, dataset.text_columns),
            rules.trim(*dataset.text_columns),
            rules.parse_date("launch_date"),
            rules.check_valid_dates("launch_date"),
            rules.check_range(
                "expense_ratio_pct",
                *datasets.EXPENSE_RATIO_RANGE,
                "OUTLIER_DETECTED",
                null_fails=False,
            ),
            rules.check_allowed_values("plan", datasets.PLANS),
        ),
        unique=rules.drop_duplicate_primary_keys("amfi_code"),
        final_checks=(
            rules.check_sign("min_sip_amount", "NEGATIVE_VALUE"),
            rules.check_sign("min_lumpsum_amount", "NEGATIVE_VALUE"),
        ),
    )


def nav_history(run_date: date | None = None) -> Cleaner:
    """Drop invalid dates and prices before deduplicating, so a later correction replaces an invalid row."""
    dataset = datasets.NAV_HISTORY
    return Cleaner(
        dataset,
        rules=(
            rules.parse_date("nav_date"),
            rules.drop_invalid_dates("nav_date"),
            rules.drop_non_positive("nav", "DROP_INVALID_NAV"),
        ),
        unique=rules.drop_duplicate_keys(dataset.key),
        final_checks=(rules.check_future_dates("nav_date", run_date),),
    )


def aum_by_fund_house() -> Cleaner:
    """Keep the first snapshot per date and fund house, and check that AUM in crore and lakh crore agree."""
    dataset = datasets.AUM_BY_FUND_HOUSE
    return Cleaner(
        dataset,
        rules=(
            rules.parse_date("snapshot_date"),
            rules.trim("fund_house"),
            rules.check_unit_consistency(
                "aum_crore", "aum_lakh_crore", CRORE_PER_LAKH_CRORE, AUM_TOLERANCE_CRORE
            ),
        ),
        unique=rules.drop_duplicate_keys(dataset.key),
    )


def monthly_sip_inflows() -> Cleaner:
    """Parse months. Null growth values are expected and never imputed."""
    return Cleaner(
        datasets.MONTHLY_SIP_INFLOWS,
        rules=(
            rules.parse_date("report_month", iso_month),
            rules.log_expected_nulls(
                "yoy_growth_pct", "The first year has nothing to compare with"
            ),
            rules.check_sign("sip_inflow_crore", "NEGATIVE_VALUE_ERROR"),
        ),
    )


def category_inflows() -> Cleaner:
    """Parse months and trim categories. Negative flows are valid."""
    return Cleaner(
        datasets.CATEGORY_INFLOWS,
        rules=(rules.parse_date("report_month", iso_month), rules.trim("category")),
    )


def industry_folio_count() -> Cleaner:
    """Parse months and check each total against the sum of its four components."""
    component_columns = [
        f"{category}_folios_crore"
        for category in ("equity", "debt", "hybrid", "others")
    ]
    return Cleaner(
        datasets.INDUSTRY_FOLIO_COUNT,
        rules=(
            rules.parse_date("report_month", iso_month),
            rules.check_component_sum(
                "total_folios_crore", component_columns, FOLIO_TOLERANCE_CRORE
            ),
        ),
    )


def scheme_performance() -> Cleaner:
    """Trim the descriptive columns, correct the sign of drawdowns and report anomalous values."""
    return Cleaner(
        datasets.SCHEME_PERFORMANCE,
        rules=(
            rules.trim("scheme_name", "fund_house", "category", "plan"),
            rules.check_range(
                "morningstar_rating",
                *datasets.RATING_RANGE,
                "RANGE_VIOLATION",
                null_fails=True,
            ),
            rules.check_sign("beta", "ANOMALY_FLAG", zero_fails=True),
            *rules.force_non_positive("max_drawdown_pct"),
            rules.check_allowed_values("plan", datasets.PLANS),
        ),
    )


def investor_transactions() -> Cleaner:
    """Drop invalid dates and amounts and normalize categorical columns. Identical rows are kept as separate orders."""
    return Cleaner(
        datasets.INVESTOR_TRANSACTIONS,
        rules=(
            rules.parse_date("transaction_date"),
            rules.canonicalize("transaction_type", datasets.TRANSACTION_TYPES),
            rules.upper_case("city_tier", datasets.CITY_TIERS),
            rules.title_case("age_group", USUAL_AGE_GROUPS),
            rules.title_case("gender", datasets.GENDERS),
            rules.title_case("payment_mode", USUAL_PAYMENT_MODES),
            rules.title_case("kyc_status", datasets.KYC_STATUSES),
            rules.drop_invalid_dates("transaction_date"),
            rules.check_allowed_values("transaction_type", datasets.TRANSACTION_TYPES),
            rules.drop_non_positive("amount_inr"),
            rules.check_allowed_values("city_tier", datasets.CITY_TIERS),
            rules.check_allowed_values("kyc_status", datasets.KYC_STATUSES),
        ),
        final_checks=(rules.flag_percentile_outliers("annual_income_lakh"),),
    )


def portfolio_holdings() -> Cleaner:
    """Parse dates, normalize symbols and report out-of-range weights and schemes over the total weight limit."""
    return Cleaner(
        datasets.PORTFOLIO_HOLDINGS,
        rules=(
            rules.parse_date("portfolio_date"),
            rules.trim("stock_name", "sector"),
            rules.upper_case("stock_symbol"),
            rules.check_range(
                "weight_pct", *datasets.WEIGHT_RANGE, "RANGE_VIOLATION", null_fails=True
            ),
        ),
        final_checks=(
            rules.check_group_total(
                "amfi_code",
                "weight_pct",
                PORTFOLIO_WEIGHT_LIMIT,
                "PORTFOLIO_OVERWEIGHT",
            ),
        ),
    )


def benchmark_indices() -> Cleaner:
    """Drop invalid dates and keep the first close per index and date, even if it is non-positive."""
    dataset = datasets.BENCHMARK_INDICES
    return Cleaner(
        dataset,
        rules=(
            rules.parse_date("index_date"),
            rules.trim("index_name"),
            rules.drop_invalid_dates("index_date"),
            rules.check_sign("close_value", "NON_POSITIVE_CLOSE", zero_fails=True),
        ),
        unique=rules.drop_duplicate_keys(dataset.key),
    )


def get_standard_cleaners(run_date: date | None = None) -> dict[str, Cleaner]:
    """Return the cleaner registry, keyed by dataset name. Add an entry to clean another dataset."""
    cleaners = (
        fund_master(),
        nav_history(run_date),
        aum_by_fund_house(),
        monthly_sip_inflows(),
        category_inflows(),
        industry_folio_count(),
        scheme_performance(),
        investor_transactions(),
        portfolio_holdings(),
        benchmark_indices(),
    )
    return {cleaner.dataset.name: cleaner for cleaner in cleaners}
