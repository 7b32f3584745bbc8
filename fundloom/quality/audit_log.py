"""Read and write the audit log, and build the quality report from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.expressions import literal
from fundloom.sources import folders
from fundloom.sources.csv_files import write_csv

LOG_FOLDER = "audit_log"
QUALITY_REPORT = "quality_report.csv"
LOG_SCHEMA = (
    "timestamp timestamp, dataset string, column string, action string, details string, "
    "rows_affected bigint, step int"
)


def write_audit_log(findings_df: DataFrame, report_dir: str, section: str) -> None:
    """Overwrite one section of the log, usually for a single dataset, with timestamped JSON lines."""
    log_df = findings_df.selectExpr(
        "current_timestamp() AS timestamp",
        "dataset",
        "column_name AS column",
        "action",
        "details",
        "rows_affected",
        "step",
    )
    log_df.write.mode("overwrite").json(folders.join(report_dir, LOG_FOLDER, section))


def read_audit_log(
    spark: SparkSession, report_dir: str, sections: Sequence[str] = ("*",)
) -> DataFrame:
    """Read the given sections of the log, or all sections by default."""
    paths = [folders.join(report_dir, LOG_FOLDER, section) for section in sections]
    return spark.read.schema(LOG_SCHEMA).json(paths)


def quality_report(log_df: DataFrame, dataset_names: Sequence[str]) -> DataFrame:
    """Return the findings in `dataset_names` order, then by step, with per-dataset and overall counts.

    The log has one row per rule regardless of data volume, so it is safe to sort in a single partition.
    """
    dataset_order_expr = (
        f"array_position(array({', '.join(map(literal, dataset_names))}), dataset)"
    )
    return (
        log_df.coalesce(1)
        .selectExpr(
            f"row_number() OVER (ORDER BY {dataset_order_expr}, step) AS finding_no",
            "dataset",
            "column AS column_name",
            "action",
            "rows_affected",
            "details",
            "count(*) OVER (PARTITION BY dataset) AS dataset_findings",
            "count(*) OVER () AS total_findings",
        )
        .orderBy("finding_no")
    )


def write_quality_report(
    log_df: DataFrame, dataset_names: Sequence[str], report_dir: str
) -> None:
    """Overwrite the quality report, a single human-readable CSV file."""
    write_csv(
        quality_report(log_df, dataset_names), folders.join(report_dir, QUALITY_REPORT)
    )
