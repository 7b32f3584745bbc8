"""Boundary tests for the cleaning rules, with manually computed expected results."""

from datetime import date

import pytest

from fundloom.quality import cleaners, rules
from fundloom.quality.cleaner import Cleaner
from fundloom.sources import datasets, files
from tests.support import collect_sorted, make_raw_df

CLEANERS = cleaners.get_standard_cleaners(date(2026, 1, 31))


def collect_findings(spark, name, records):
    audit_df = CLEANERS[name].audit(make_raw_df(spark, name, records)).orderBy("step")
    return {(row.action, row.column_name): row for row in audit_df.collect()}


def counts(spark, name, records):
    return {
        key: row.rows_affected
        for key, row in collect_findings(spark, name, records).items()
    }


def make_order(**overrides):
    defaults = {
        "transaction_date": "2024-01-02",
        "transaction_type": "SIP",
        "amount_inr": 1,
    }
    return defaults | {"city_tier": "T30", "kyc_status": "Verified"} | overrides


@pytest.mark.parametrize("name", CLEANERS)
def test_cleaning_accounts_for_all_rows_and_is_idempotent(spark, awkward_dir, name):
    cleaner = CLEANERS[name]
    raw_df = files.read_raw_from_folder(spark, awkward_dir, cleaner.dataset)
    cleaned_rows = collect_sorted(cleaner.clean(raw_df))
    assert len(cleaned_rows) + cleaner.rejected(raw_df).count() == raw_df.count()
    assert (
        collect_sorted(cleaner.clean(cleaner.clean(raw_df.repartition(5))))
        == cleaned_rows
    )


def test_invalid_nav_is_dropped_before_deduplication(spark):
    records = [
        (1, "2024-01-02", 0),
        (1, "2024-01-02", 10),
        (1, "2024-01-02", 11),
        (1, "02-01-2024", None),
    ]
    records += [(1, "2026-01-31", 5), (1, "2026-02-01", 5), (1, "2026-02-01", 5)]
    raw_df = make_raw_df(spark, "nav_history", records)
    assert collect_sorted(CLEANERS["nav_history"].clean(raw_df), "line_no") == [
        (2,),
        (5,),
        (6,),
    ]
    assert collect_sorted(
        CLEANERS["nav_history"].rejected(raw_df), "line_no", "nav_date", "dropped_by"
    ) == [
        (1, "2024-01-02", "DROP_INVALID_NAV"),
        (3, "2024-01-02", "DROP_DUPLICATE"),
        (4, "02-01-2024", "DROP_INVALID_DATE"),
        (7, "2026-02-01", "DROP_DUPLICATE"),
    ]
    assert list(counts(spark, "nav_history", records).items()) == [
        (("DROP_INVALID_DATE", "nav_date"), 1),
        (("DROP_INVALID_NAV", "nav"), 1),
        (("DROP_DUPLICATE", "amfi_code+nav_date"), 2),
        (("FUTURE_DATE_WARNING", "nav_date"), 1),
        (("SUMMARY", "*"), 4),
    ]


def test_fund_master_audit_findings(spark):
    fund = {"plan": "Direct", "launch_date": "2020-01-01"}
    records = [
        fund
        | {
            "amfi_code": 1,
            "expense_ratio_pct": 2.5,
            "min_sip_amount": 0,
            "plan": " Direct",
        },
        fund
        | {
            "amfi_code": 2,
            "expense_ratio_pct": 2.51,
            "min_sip_amount": -1,
            "launch_date": "2020-01-01\t",
        },
        fund | {"amfi_code": 3, "plan": None, "launch_date": "soon"},
    ]
    assert counts(spark, "fund_master", records) == {
        ("STRIP_WHITESPACE", "plan"): 1,
        ("STRIP_WHITESPACE", "launch_date"): 1,
        ("DATE_PARSE_ERROR", "launch_date"): 1,
        ("OUTLIER_DETECTED", "expense_ratio_pct"): 1,
        ("ENUM_VIOLATION", "plan"): 1,
        ("UNIQUENESS_CHECK", "amfi_code"): 0,
        ("NEGATIVE_VALUE", "min_sip_amount"): 1,
        ("SUMMARY", "*"): 0,
    }


def test_transaction_checks_skip_rows_dropped_by_earlier_rules(spark):
    records = [
        make_order(transaction_date="soon", transaction_type="gift"),
        make_order(amount_inr=None, transaction_type="stp", city_tier="metro"),
        make_order(transaction_type=None, city_tier=" b30", kyc_status=None),
    ]
    findings = collect_findings(spark, "investor_transactions", records)
    assert {key: row.rows_affected for key, row in findings.items()} == {
        ("DROP_INVALID_DATE", "transaction_date"): 1,
        ("ENUM_VIOLATION", "transaction_type"): 2,
        ("DROP_NON_POSITIVE", "amount_inr"): 1,
        ("ENUM_VIOLATION", "kyc_status"): 1,
        ("SUMMARY", "*"): 2,
    }
    assert findings["ENUM_VIOLATION", "transaction_type"].details.endswith(
        ": STP, null"
    )


def test_payment_mode_is_normalized_to_title_case(spark):
    records = [
        make_order(payment_mode=mode)
        for mode in ("UPI", " upi", "NetBanking", "net-banking", "chèque")
    ]
    cleaned_df = CLEANERS["investor_transactions"].clean(
        make_raw_df(spark, "investor_transactions", records)
    )
    assert collect_sorted(cleaned_df, "payment_mode") == [
        ("Chèque",),
        ("Net-Banking",),
        ("Netbanking",),
        ("Upi",),
        ("Upi",),
    ]


def test_income_outlier_finding_reports_count_and_bounds(spark):
    records = [make_order(annual_income_lakh=income) for income in (1, 2, 3, 10, None)]
    finding = collect_findings(spark, "investor_transactions", records)[
        "OUTLIER_FLAGGED", "annual_income_lakh"
    ]
    assert finding.rows_affected == 2
    assert finding.details.endswith("1.0300 to 9.7900")


def test_finding_truncates_examples_but_reports_exact_count(spark):
    records = [make_order(city_tier=f"ZONE {i}") for i in [*range(50), 49]]
    finding = collect_findings(spark, "investor_transactions", records)[
        "ENUM_VIOLATION", "city_tier"
    ]
    assert finding.rows_affected == 51
    assert ": ZONE 49, ZONE 0, " in finding.details
    assert finding.details.count("ZONE") == rules.MAX_LOGGED_EXAMPLES
    assert finding.details.endswith("and others")


def test_finding_lists_examples_when_all_values_are_distinct(spark):
    records = [make_order(city_tier=f"Z{i:04}") for i in range(5000)]
    finding = collect_findings(spark, "investor_transactions", records)[
        "ENUM_VIOLATION", "city_tier"
    ]
    assert finding.rows_affected == 5000
    assert finding.details.endswith("Z0018, Z0019, and others")


def test_performance_findings_and_drawdown_sign_correction(spark):
    records = [
        {
            "plan": "Direct",
            "morningstar_rating": rating,
            "beta": beta,
            "max_drawdown_pct": drawdown,
        }
        for rating, beta, drawdown in ((5, 0, 12.5), (6, None, 0), (None, 1, -3))
    ]
    assert counts(spark, "scheme_performance", records) == {
        ("RANGE_VIOLATION", "morningstar_rating"): 2,
        ("ANOMALY_FLAG", "beta"): 1,
        ("SIGN_ERROR", "max_drawdown_pct"): 1,
        ("SUMMARY", "*"): 0,
    }
    cleaned_df = CLEANERS["scheme_performance"].clean(
        make_raw_df(spark, "scheme_performance", records)
    )
    assert collect_sorted(cleaned_df, "max_drawdown_pct") == [
        ("-12.50",),
        ("-3.00",),
        ("0.00",),
    ]


def test_overweight_finding_counts_and_lists_schemes(spark):
    weights = ((71, 100), (71, 1), (72, 100), (72, 1.01), (None, 100), (None, 100))
    records = [{"amfi_code": code, "weight_pct": weight} for code, weight in weights]
    finding = collect_findings(spark, "portfolio_holdings", records)[
        "PORTFOLIO_OVERWEIGHT", "weight_pct"
    ]
    assert finding.rows_affected == 1
    assert finding.details.endswith(": 72")


@pytest.mark.parametrize(
    ("name", "line", "finding", "rows"),
    [
        (
            "aum_by_fund_house",
            (None, "A", 1, 105_000, 1),
            ("CONSISTENCY_CHECK", "aum_crore"),
            0,
        ),
        (
            "aum_by_fund_house",
            (None, "A", 1, 105_001, 1),
            ("CONSISTENCY_WARNING", "aum_crore/aum_lakh_crore"),
            1,
        ),
        (
            "industry_folio_count",
            (None, 4.1, 1, 1, 1, 1),
            ("INTEGRITY_CHECK", "total_folios_crore"),
            0,
        ),
        (
            "industry_folio_count",
            (None, 9, 1, 1, 1, None),
            ("INTEGRITY_CHECK", "total_folios_crore"),
            0,
        ),
        (
            "industry_folio_count",
            (None, 4.11, 1, 1, 1, 1),
            ("SUM_MISMATCH_WARNING", "total_folios_crore"),
            1,
        ),
        (
            "monthly_sip_inflows",
            (None, 0, 1, 1, 1, 1),
            ("NULL_DOCUMENTED_BUSINESS_LOGIC", "yoy_growth_pct"),
            0,
        ),
    ],
)
def test_industry_tolerances(spark, name, line, finding, rows):
    assert counts(spark, name, [line]) == {finding: rows, ("SUMMARY", "*"): 0}


def test_invalid_cleaner_config_raises():
    with pytest.raises(ValueError, match="no key"):
        Cleaner(
            datasets.INVESTOR_TRANSACTIONS,
            (),
            unique=rules.drop_duplicate_keys(["investor_id"]),
        )
    with pytest.raises(ValueError, match="drops rows"):
        Cleaner(datasets.NAV_HISTORY, (), final_checks=[rules.drop_non_positive("nav")])
