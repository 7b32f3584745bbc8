"""Tests for the profiling, quick-cleaning and production cleaning jobs on folders of CSV files."""

import csv
import json
from pathlib import Path

import pytest

from fundloom.analytics.market import MarketData
from fundloom.plans.cleaning import clean_nav_history
from fundloom.plans.exploration import find_orphan_codes
from fundloom.quality import integrity, profile, rules
from fundloom.quality.audit_log import read_audit_log
from fundloom.quality.cleaner import Cleaner
from fundloom.quality.cleaners import get_standard_cleaners
from fundloom.quality.cleaning import clean_dataset, clean_folder
from fundloom.sources.datasets import Dataset, Field
from tests.support import make_df, listed, collect_sorted, settings, write_raw_folder


def write_text_files(path: Path, **texts: str) -> Path:
    path.mkdir()
    for name, text in texts.items():
        (path / f"{name}.csv").write_text(text, encoding="utf-8")
    return path


def read_csv_rows(folder: Path) -> list[dict]:
    texts = (part.read_text(encoding="utf-8") for part in sorted(folder.glob("*.csv")))
    return [
        row for text in texts for row in csv.DictReader(text.splitlines(keepends=True))
    ]


@pytest.fixture
def raw(tmp_path) -> Path:
    return write_text_files(
        tmp_path / "raw",
        fund_master=(
            "amfi_code,fund_house,scheme_name,category,sub_category,plan,expense_ratio_pct,"
            "min_sip_amount,min_lumpsum_amount,risk_category,launch_date\n"
            "1,Alder, Growth ,Equity,Large Cap,Direct,1,500,500,High,2020-01-01\n"
        ),
        nav_history="amfi_code,date,nav\n1,2024-01-02,10\n1,2024-01-02,11\n9,2024-01-02,5\n,2024-01-02,5\n8,NA,5\n",
        scheme_performance="amfi_code,plan,morningstar_rating\n1,Direct,5\n",
        dividends="amfi_code,paid_on,rupees\n1,2024-01-02,3\n1,2024-01-03,-3\n",
    )


def test_profiles_files_with_unknown_schemas(spark, tmp_path):
    body = (
        '1,1.5,2024-01-31,"two\nlines, quoted",\nNA,2,N/A, NA,null\n'
        + "3,1e3,2024-02-29,7,\n" * 4
    )
    folder = write_text_files(
        tmp_path / "raw",
        odd=f"id,price (₹),on.day,it's `x`,blank\n{body}",
        none="a,b\n",
    )
    result = profile.profile_folder(spark, folder, tmp_path / "report").orderBy(
        "dataset", "column_position"
    )
    assert listed(result) == [
        ("none", "a", 1, "string", 0, 2, 0, None),
        ("none", "b", 2, "string", 0, 2, 0, None),
        ("odd", "id", 1, "bigint", 6, 5, 1, "16.67"),
        ("odd", "price (₹)", 2, "double", 6, 5, 0, "0.00"),
        ("odd", "on.day", 3, "date", 6, 5, 1, "16.67"),
        ("odd", "it's `x`", 4, "string", 6, 5, 0, "0.00"),
        ("odd", "blank", 5, "string", 6, 5, 6, "100.00"),
    ]
    sample = (
        (tmp_path / "report" / "samples" / "odd.json")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert [json.loads(line)["price (₹)"] for line in sample] == [
        1.5,
        2,
        1000,
        1000,
        1000,
    ]


def test_files_with_same_header_get_separate_profiles_with_bounded_job_count(
    spark, tmp_path
):
    def count_profile_jobs(file_count: int) -> int:
        texts = {
            f"day{i}": ["a\n1\nNA\n", "a\nx\n", "a\n"][i % 3] for i in range(file_count)
        }
        folder = write_text_files(tmp_path / str(file_count), **texts)
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        result = listed(
            profile.profile_folder(spark, folder, folder / "out"),
            "dataset",
            "inferred_type",
            "row_count",
        )
        expected_profiles = [("bigint", 2), ("string", 1), ("string", 0)]
        assert sorted(result) == sorted(
            (name, *expected_profiles[i % 3]) for i, name in enumerate(texts)
        )
        samples = [
            (folder / "out" / "samples" / f"{name}.json").read_text() for name in texts
        ]
        assert samples == ['{"a":1}\n{"a":null}\n', '{"a":"x"}\n', ""] * (
            file_count // 3
        )
        return scheduler.numTotalJobs() - jobs_before

    assert count_profile_jobs(30) <= count_profile_jobs(3) + 2


def test_samples_are_first_records_regardless_of_file_splits(spark, tmp_path):
    folder = write_text_files(
        tmp_path / "raw",
        long="n,text\n" + "".join(f"{n},{'x' * 60}\n" for n in range(20)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        profile.profile_folder(spark, folder, tmp_path)
    lines = (tmp_path / "samples" / "long.json").read_text().splitlines()
    assert [json.loads(line)["n"] for line in lines] == [0, 1, 2, 3, 4]


def test_value_counts_exclude_nulls(spark):
    df = make_df(spark, "risk string", [("Low",), ("High",), ("High",), (None,)])
    assert listed(profile.value_counts(df, "risk")) == [("High", 2), ("Low", 1)]


def test_full_price_coverage_still_returns_one_row(spark):
    master, prices = (
        make_df(spark, "amfi_code bigint", zip(codes))
        for codes in ([1, 1, None], [1, 2, None])
    )
    assert listed(integrity.check_price_coverage(master, prices)) == [(None, 1, 2, 0)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_cleaning_job_writes_data_log_and_report_idempotently(
    spark, raw, tmp_path, caplog, file_format
):
    out_dir = tmp_path / "out"
    reports_dir = tmp_path / "reports"
    for _ in range(2):
        summary = clean_folder(
            spark, raw, out_dir, reports_dir, file_format=file_format
        )
        assert collect_sorted(summary) == [
            ("fund_master", 1, 1, None),
            ("nav_history", 5, 3, 2),
            ("scheme_performance", 1, 1, 0),
        ]
    assert "Skipping benchmark_indices" in caplog.text
    assert (out_dir / f"cleaned_nav_history.{file_format}" / "_SUCCESS").exists()

    parts = reports_dir.glob("audit_log/*/*.json")
    records = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert all(
        {"timestamp", "dataset", "column", "action", "details", "rows_affected"}
        <= set(r)
        for r in records
    )
    report = read_csv_rows(reports_dir / "quality_report.csv")
    assert [
        (row["dataset"], row["action"], row["rows_affected"]) for row in report
    ] == [
        ("fund_master", "STRIP_WHITESPACE", "1"),
        ("fund_master", "UNIQUENESS_CHECK", "0"),
        ("fund_master", "SUMMARY", "0"),
        ("nav_history", "DROP_INVALID_DATE", "1"),
        ("nav_history", "DROP_DUPLICATE", "1"),
        ("nav_history", "SUMMARY", "2"),
        ("nav_history", "REFERENTIAL_INTEGRITY_FAIL", "2"),
        ("scheme_performance", "SUMMARY", "0"),
        ("scheme_performance", "REFERENTIAL_INTEGRITY_PASS", "0"),
    ]
    assert {row["total_findings"] for row in report} == {str(len(records))}


@pytest.mark.parametrize(
    "name", ["investor_transactions", "nav_history", "fund_master", "aum_by_fund_house"]
)
def test_single_scan_produces_clean_rows_rejects_and_findings(
    spark, awkward_dir, tmp_path, name
):
    raw_df = MarketData(spark, awkward_dir).raw(name)
    cleaner = get_standard_cleaners()[name]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    cleaned_df = clean_dataset(
        raw_df.mapInArrow(count_rows, raw_df.schema), cleaner, tmp_path, tmp_path
    )
    assert collect_sorted(cleaned_df) == collect_sorted(cleaner.clean(raw_df))
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/rejected/{name}")
    ) == collect_sorted(cleaner.rejected(raw_df))
    audit_cols = ("step", "action", "rows_affected")
    assert collect_sorted(
        read_audit_log(spark, tmp_path), *audit_cols
    ) == collect_sorted(cleaner.audit(raw_df), *audit_cols)
    assert rows_read.value == raw_df.count()


def test_new_registry_entry_adds_dataset(spark, raw, tmp_path):
    fields = (
        Field("amfi_code", "bigint", "Scheme"),
        Field("paid_on", "date", "Day"),
        Field("rupees", "int", "Sum"),
    )
    dividends_cleaner = Cleaner(
        Dataset("dividends", fields, child=True),
        [rules.parse_date("paid_on"), rules.drop_non_positive("rupees")],
    )
    registry = get_standard_cleaners() | {"dividends": dividends_cleaner}
    summary = clean_folder(spark, raw, tmp_path / "out", tmp_path / "reports", registry)
    assert collect_sorted(summary)[0] == ("dividends", 2, 1, 0)
    assert listed(spark.read.parquet(f"{tmp_path}/out/cleaned_dividends.parquet")) == [
        (1, "2024-01-02", 3)
    ]


def test_single_dataset_queries_write_findings_to_audit_log(spark, tmp_path):
    prices = [(1, "2024-01-02", 1), *[(9, f"2024-01-0{day}", 1) for day in (1, 2, 3)]]
    data_dir = write_raw_folder(
        tmp_path / "raw", fund_master=[{"amfi_code": 1}], nav_history=prices
    )
    clean_nav_history(spark, data_dir, tmp_path / "out")
    assert listed(find_orphan_codes(spark, data_dir, tmp_path / "out")) == [
        ("nav_history", 9, 3)
    ]
    assert collect_sorted(
        read_audit_log(spark, tmp_path / "out"), "dataset", "action", "rows_affected"
    ) == [
        ("investor_transactions", "REFERENTIAL_INTEGRITY_PASS", 0),
        ("nav_history", "REFERENTIAL_INTEGRITY_FAIL", 1),
        ("nav_history", "SUMMARY", 0),
        ("portfolio_holdings", "REFERENTIAL_INTEGRITY_PASS", 0),
        ("scheme_performance", "REFERENTIAL_INTEGRITY_PASS", 0),
    ]
