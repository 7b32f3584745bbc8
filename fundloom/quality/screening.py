"""Ingest supplier CSV files. Each file is either staged in full or rejected, never partially loaded."""

import hashlib
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fundloom.functions.expressions import is_in
from fundloom.operators.frames import (
    create_empty_df,
    create_literal_df,
    repartition_by_row_count,
    union_by_name,
)
from fundloom.session import run_concurrently
from fundloom.sources import files, folders
from fundloom.sources.csv_files import parse_records
from fundloom.sources.csv_records import (
    ACCEPTED,
    RECORD_NO,
    SOURCE_FILE,
    validate_folder,
)

# Number of consecutive records of a file that stay together when repartitioning for the write.
RUN_RECORDS = 100_000

LOG_TABLE = "screening_log"
LOG_COLUMNS = {
    "delivery": "string",
    "outcome": "string",
    "row_count": "bigint",
    "details": "string",
    "header": "array<string>",
}

log = logging.getLogger(__name__)


def validate_and_stage_csv(spark: SparkSession, raw_dir: str, target: str) -> DataFrame:
    """Stage every well-formed CSV file in `raw_dir` as string columns under `target`, for `read_accepted` to read.

    Missing and empty fields become null, and all other values are unchanged. A malformed file is
    rejected without affecting the others. Overwrites and returns the `screening_log` table, which
    lists each file name (`delivery`) as `accepted` or with the reason it was rejected.

    All files are validated in one scan, and files that share a header are staged in one write.
    """
    screening = validate_folder(spark, raw_dir, files.list_csv_files(spark, raw_dir))

    def stage_files(columns: Sequence[str], file_names: list[str]) -> None:
        records_df = screening.records(file_names)
        row_count = sum(
            screening.verdicts[file_name].row_count for file_name in file_names
        )
        if row_count > RUN_RECORDS:
            records_df = repartition_by_row_count(
                records_df, row_count, SOURCE_FILE, f"{RECORD_NO} div {RUN_RECORDS}"
            )
        parsed_df = parse_records(records_df, columns, missing=[""]).drop(RECORD_NO)
        files.replace_table(parsed_df, _table_path(target, columns), [SOURCE_FILE])

    run_concurrently(
        spark,
        *(
            partial(stage_files, *group)
            for group in screening.by_columns(screening.verdicts).items()
        ),
    )
    log_rows = []
    for file_name, result in screening.verdicts.items():
        log_rows.append(
            (
                file_name,
                result.outcome,
                result.row_count,
                result.details,
                result.columns,
            )
        )
        if result.outcome != ACCEPTED:
            log.warning("Refused: %s", result.details)
    return files.replace_table(
        create_literal_df(spark, log_rows, LOG_COLUMNS), folders.join(target, LOG_TABLE)
    )


def read_accepted(spark: SparkSession, target: str, *deliveries: str) -> DataFrame:
    """Read the staged rows of the given files (default: all), with `source_file` first. Rejected files have no rows."""
    accepted_df = spark.read.parquet(folders.join(target, LOG_TABLE)).filter(
        f"outcome = '{ACCEPTED}'"
    )
    selected_df = (
        accepted_df.filter(is_in("delivery", deliveries)) if deliveries else accepted_df
    )
    staged_dfs = [create_empty_df(spark, f"{SOURCE_FILE} string")]
    for columns, file_names in (
        selected_df.groupBy("header").agg({"delivery": "collect_list"}).collect()
    ):
        schema = StructType(
            [StructField(name, StringType()) for name in (*columns, SOURCE_FILE)]
        )
        staged_dfs.append(
            spark.read.schema(schema)
            .parquet(_table_path(target, columns))
            .filter(is_in(SOURCE_FILE, file_names))
        )
    return union_by_name(staged_dfs)


def _table_path(target: str, columns: Sequence[str]) -> str:
    return folders.join(
        target,
        "accepted",
        hashlib.sha256(repr(tuple(columns)).encode()).hexdigest()[:32],
    )
