"""Read and write UTF-8 CSV with a header row. Quotes are escaped by doubling, and quoted values may span lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline

from fundloom.functions.expressions import identifier
from fundloom.functions.text import MISSING_MARKERS, null_if_missing
from fundloom.sources.csv_records import (
    ACCEPTED,
    RECORD_NO,
    SOURCE_FILE,
    Screening,
    validate_path,
)
from fundloom.sources.datasets import LINE_NO

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MalformedCsv(ValueError):
    """Raised when a CSV file is rejected. `reason` is the outcome of its `ValidationResult`."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.reason = reason


def read_csv(
    spark: SparkSession,
    path: str,
    numbered: bool = False,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read a CSV file or directory as string columns, converting absent fields and `missing` markers to null.

    Results do not depend on file size. Raises `MalformedCsv` if a file is not UTF-8, has an unclosed quote or
    has a record with more fields than its header. With `numbered`, a `line_no` column is added in file order
    unless the source already has one.
    """
    return read_validated_csv(
        require_all_accepted(validate_path(spark, str(path))),
        str(path),
        numbered,
        missing,
    )


def require_all_accepted(screening: Screening) -> Screening:
    """Return `screening`, or raise `MalformedCsv` with the first rejection reason and every rejection's details."""
    if rejected := [
        result for result in screening.verdicts.values() if result.outcome != ACCEPTED
    ]:
        raise MalformedCsv(
            rejected[0].outcome, "\n".join(result.details for result in rejected)
        )
    return screening


def read_validated_csv(
    screening: Screening,
    source_name: str,
    numbered: bool = False,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Like `read_csv`, but read one accepted source from an existing `Screening`."""
    parsed_df = parse_records(
        screening.records([source_name]),
        screening.verdicts[source_name].columns,
        missing,
    ).drop(SOURCE_FILE)
    if numbered and LINE_NO not in parsed_df.columns:
        return parsed_df.withColumnRenamed(RECORD_NO, LINE_NO)
    return parsed_df.drop(RECORD_NO)


def parse_records(
    records: DataFrame, columns: Sequence[str], missing: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse the raw records of a `Screening` into string columns, preceded by `source_file` and `record_no`."""
    field_names = [f"cell_{position}" for position in range(len(columns))]
    options = CSV_OPTIONS | {"maxColumns": 2 * len(columns) + 1024}
    parsed_struct = from_csv(
        "record", ", ".join(f"{field} string" for field in field_names), options
    )
    # Use a generator so each record is parsed only once, however many filters reference its fields.
    parsed_df = records.select(SOURCE_FILE, RECORD_NO, inline(array(parsed_struct)))
    column_exprs = (
        f"{null_if_missing(field, missing)} AS {identifier(name)}"
        for field, name in zip(field_names, columns)
    )
    return parsed_df.selectExpr(SOURCE_FILE, RECORD_NO, *column_exprs)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV part files, writing dates in ISO format, strings as is and nulls as empty fields."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(str(path))
