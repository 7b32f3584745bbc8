"""The production cleaning job: reads raw datasets and writes cleaned datasets, an audit log and a quality report."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.expressions import literal, named_columns
from fundloom.operators.frames import union_by_name
from fundloom.quality import integrity
from fundloom.quality.audit_log import (
    read_audit_log,
    write_audit_log,
    write_quality_report,
)
from fundloom.quality.cleaner import Cleaner, Tally
from fundloom.quality.cleaners import get_standard_cleaners
from fundloom.session import run_concurrently
from fundloom.sources import files, folders
from fundloom.sources.datasets import FUND_MASTER

INTEGRITY_SECTION = "referential_integrity"
OFFENDERS_FOLDER = "offenders"
REJECTED_FOLDER = "rejected"


def audit_dataset(
    raw_df: DataFrame,
    cleaner: Cleaner,
    report_dir: str,
    cleaned_df: DataFrame | None = None,
    tally: Tally | None = None,
) -> DataFrame:
    """Return a dataset's audit findings and overwrite the full table of failing values they reference, if any."""
    if not cleaner.names_offenders:
        return cleaner.audit(raw_df, cleaned_df, tally)
    tally, offenders_table = tally or cleaner.tally(raw_df), folders.join(
        OFFENDERS_FOLDER, cleaner.dataset.name
    )
    findings_df, _ = run_concurrently(
        raw_df.sparkSession,
        lambda: cleaner.audit(raw_df, cleaned_df, tally, offenders_table),
        lambda: files.replace_table(
            cleaner.offenders(raw_df, cleaned_df, tally),
            folders.join(report_dir, offenders_table),
        ),
    )
    return findings_df


def clean_dataset(
    raw_df: DataFrame,
    cleaner: Cleaner,
    out_dir: str,
    report_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a dataset's cleaned rows, rejected rows, findings and failing values; return the stored cleaned rows.

    The raw rows are read and repaired only once for all outputs.
    """
    name = cleaner.dataset.name
    with cleaner.routed(raw_df) as result:

        def log_findings() -> None:
            write_audit_log(
                audit_dataset(
                    raw_df, cleaner, report_dir, result.clean, result.tally()
                ),
                report_dir,
                name,
            )

        write_cleaned = partial(
            files.write_cleaned, result.clean, out_dir, cleaner.dataset, file_format
        )
        write_rejected = partial(
            files.replace_table,
            result.rejected,
            folders.join(report_dir, REJECTED_FOLDER, name),
        )
        cleaned_df, *_ = run_concurrently(
            raw_df.sparkSession, write_cleaned, log_findings, write_rejected
        )
    return cleaned_df


def check_child_codes(
    master_df: DataFrame, child_dfs: Mapping[str, DataFrame], report_dir: str
) -> DataFrame:
    """Write and return the `orphan_codes` table, and log whether each child dataset has orphan codes."""
    orphans_df = files.replace_table(
        integrity.orphan_codes(master_df, child_dfs),
        folders.join(report_dir, "orphan_codes"),
    )
    write_audit_log(
        integrity.build_referential_findings(orphans_df, list(child_dfs)),
        report_dir,
        INTEGRITY_SECTION,
    )
    return orphans_df


def clean_folder(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    report_dir: str,
    cleaners: Mapping[str, Cleaner] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Clean every registered dataset in `raw_dir`, skipping missing ones with a warning.

    In addition to the audit log, writes all failing values to `offenders` and all dropped rows to
    `rejected` under `report_dir`. Every output is overwritten, so reruns are idempotent.

    Child dataset codes are checked against the cleaned fund master after the write, so orphans never block it.
    Returns each dataset's `rows_in`, `rows_out` and number of `orphan_codes`.
    """
    cleaners = get_standard_cleaners() if cleaners is None else cleaners
    paths = files.locate_datasets(spark, raw_dir, cleaners)
    if not paths:
        raise FileNotFoundError(f"{raw_dir} holds none of the registered datasets")

    def read_and_clean(name: str) -> DataFrame:
        raw_df = files.read_raw(spark, paths[name], cleaners[name].dataset)
        return clean_dataset(raw_df, cleaners[name], out_dir, report_dir, file_format)

    cleaned_dfs = dict(
        zip(
            paths,
            run_concurrently(spark, *(partial(read_and_clean, name) for name in paths)),
        )
    )
    sections = list(cleaned_dfs)
    child_dfs = {
        name: df for name, df in cleaned_dfs.items() if cleaners[name].dataset.child
    }
    if child_dfs and FUND_MASTER.name in cleaned_dfs:
        check_child_codes(cleaned_dfs[FUND_MASTER.name], child_dfs, report_dir)
        sections.append(INTEGRITY_SECTION)
    log_df = read_audit_log(spark, report_dir, sections)
    write_quality_report(log_df, list(cleaned_dfs), report_dir)
    return _build_cleaning_summary(cleaned_dfs, log_df)


def _build_cleaning_summary(
    cleaned_dfs: Mapping[str, DataFrame], log_df: DataFrame
) -> DataFrame:
    """Return counts per dataset. `rows_in` is the stored row count plus the dropped count from the log's summary."""
    count_dfs = (
        df.selectExpr(f"{literal(name)} AS dataset", "count(*) AS stored")
        for name, df in cleaned_dfs.items()
    )
    grouped = union_by_name([log_df, *count_dfs]).groupBy("dataset")
    return grouped.agg(
        *named_columns(
            rows_in="sum(stored) + sum(rows_affected) FILTER (WHERE action = 'SUMMARY')",
            rows_out="sum(stored)",
            orphan_codes="sum(rows_affected) FILTER (WHERE startswith(action, 'REFERENTIAL'))",
        )
    )
