"""Discover, read and write the datasets in a folder.

A dataset is stored as `<name>.csv` or `<name>.parquet`, either a single file or a folder of part files. A
two-digit sort prefix, as in `01_fund_master.csv`, is not part of the name, and the extension is
case-insensitive. Names starting with a dot or an underscore are ignored, following Spark's convention.
"""

import logging
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import iso_date, iso_month
from fundloom.functions.expressions import identifier, literal
from fundloom.functions.numbers import is_number, parse_decimal, to_exact_integer
from fundloom.session import PARQUET_CODEC
from fundloom.sources import folders
from fundloom.sources.csv_files import require_all_accepted, read_csv, write_csv
from fundloom.sources.csv_records import Screening, validate_folder
from fundloom.sources.datasets import LINE_NO, Dataset, Field

CLEANED_PREFIX = "cleaned_"
FORMATS = ("parquet", "csv")

_SORT_PREFIX = r"(?:\d\d_)?"

log = logging.getLogger(__name__)


def discover_datasets(
    spark: SparkSession, folder: str, prefix: str = ""
) -> dict[str, str]:
    """Map the name of every dataset in a folder to its path, in file-name order."""
    pattern = re.compile(
        rf"{re.escape(prefix)}{_SORT_PREFIX}([^._].*)\.(?i:{'|'.join(FORMATS)})"
    )
    paths: dict[str, str] = {}
    for match in filter(None, map(pattern.fullmatch, _list_source_dir(spark, folder))):
        if match[1] in paths:
            raise ValueError(f"{folder} holds the dataset {match[1]} more than once")
        paths[match[1]] = folders.join(folder, match[0])
    return paths


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the CSV files in a folder."""
    return [
        name
        for name in _list_source_dir(spark, folder)
        if name.lower().endswith(".csv") and name[0] not in "._"
    ]


def discover_csv(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map table names to CSV paths, using the dataset name or, if that is ambiguous, the file name."""
    dataset_names = {
        name: re.sub(f"^{_SORT_PREFIX}(?=[^._])", "", name[: -len(".csv")])
        for name in list_csv_files(spark, folder)
    }
    name_counts = Counter([*dataset_names, *dataset_names.values()])
    return {
        (
            dataset_names[name] if name_counts[dataset_names[name]] == 1 else name
        ): folders.join(folder, name)
        for name in dataset_names
    }


def validate_csv_files(
    spark: SparkSession, folder: str
) -> tuple[Screening, dict[str, str]]:
    """Validate all CSV files in a folder in one scan, and map each file name to its table name.

    Raises `MalformedCsv` listing every malformed file before the job writes any output.
    """
    table_by_file = {
        path.rpartition("/")[2]: name
        for name, path in discover_csv(spark, folder).items()
    }
    return (
        require_all_accepted(validate_folder(spark, folder, list(table_by_file))),
        table_by_file,
    )


def _list_source_dir(spark: SparkSession, folder: str) -> list[str]:
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    return folders.list_dir(spark, folder)


def locate_datasets(
    spark: SparkSession, folder: str, names: Iterable[str], prefix: str = ""
) -> dict[str, str]:
    """Find the paths of the named datasets, skipping missing ones with a warning."""
    available_paths = discover_datasets(spark, folder, prefix)
    paths = {}
    for name in names:
        if name in available_paths:
            paths[name] = available_paths[name]
        else:
            log.warning("Skipping %s%s: it is not in %s", prefix, name, folder)
    return paths


def read_raw_from_folder(
    spark: SparkSession, folder: str, dataset: Dataset
) -> DataFrame:
    """Read a raw dataset from a folder, detecting its file format."""
    path = folders.join(folder, f"{dataset.name}.parquet")
    if not folders.exists(spark, path):
        path = discover_datasets(spark, folder).get(dataset.name)
    if path is None:
        raise FileNotFoundError(f"{folder} has no dataset {dataset.name}")
    return read_raw(spark, path, dataset)


def read_raw(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a raw dataset with its declared schema. Numeric columns are typed, and dates remain strings."""
    if not path.lower().endswith(".parquet"):
        return conform_to_schema(
            read_csv(spark, path, numbered=bool(dataset.key)),
            dataset,
            parse_dates=False,
        )
    return _require_line_numbers(
        spark.read.schema(dataset.raw_schema).parquet(path), dataset
    )


def read_cleaned(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a cleaned dataset with its declared types."""
    if path.lower().endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(path), dataset)
    return conform_to_schema(read_csv(spark, path, numbered=bool(dataset.key)), dataset)


def write_cleaned(
    rows: DataFrame, folder: str, dataset: Dataset, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite `cleaned_<dataset>` in a folder and return the data read back from storage."""
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}")
    path = folders.join(folder, f"{CLEANED_PREFIX}{dataset.name}.{file_format}")
    if file_format == "parquet":
        return replace_table(rows, path)
    write_csv(rows, path)
    return read_cleaned(rows.sparkSession, path, dataset)


def replace_table(
    rows: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table, including all partitions, and return the data read back from storage."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).parquet(str(path), compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def conform_to_schema(
    rows: DataFrame,
    dataset: Dataset,
    parse_dates: bool = True,
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """Rename, reorder and cast columns to match the dataset schema. Values that cannot be cast become null.

    Missing columns get their default, while explicit nulls are preserved. A missing required column raises
    an error, since every row would fail validation. Undeclared columns are dropped unless in `extra_columns`.
    """
    source_types = dict(rows.dtypes)
    line_no_fields = (
        [Field(LINE_NO, "bigint", "Place in the source", required=True)]
        if dataset.key
        else []
    )
    select_exprs = []
    for field in (*line_no_fields, *dataset.fields):
        target_type = field.type if parse_dates else field.raw_type
        source_column = field.name if field.name in source_types else field.header
        if source_column in source_types:
            expr = _cast_expr(
                identifier(source_column), source_types[source_column], target_type
            )
        elif field.required:
            raise ValueError(f"{dataset.name} lacks the required column {field.name}")
        else:
            expr = f"CAST({field.default} AS {target_type})"
        select_exprs.append(f"{expr} AS {identifier(field.name)}")
    return _require_line_numbers(
        rows.selectExpr(*select_exprs, *extra_columns), dataset
    )


def _require_line_numbers(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Fail on null line numbers, which would silently leave the deduplication order undefined."""
    if not dataset.key:
        return rows
    error_message = literal(f"{dataset.name} has a row without {LINE_NO}")
    return rows.withColumn(
        LINE_NO, F.expr(f"coalesce({LINE_NO}, raise_error({error_message}))")
    )


def _cast_expr(expr: str, source_type: str, target_type: str) -> str:
    if source_type == target_type:
        return expr
    if source_type == "string" and target_type == "date":
        return f"coalesce({iso_date(expr)}, {iso_month(expr)})"
    cast = f"try_cast({expr} AS {target_type})"
    if target_type in ("int", "bigint") and source_type == "string":
        # Exports often format integers as 1000.0, which a direct cast rejects.
        return f"coalesce({cast}, {to_exact_integer(parse_decimal(expr, 38, 19), target_type)})"
    if target_type in ("int", "bigint") and source_type.startswith(
        ("decimal", "double", "float")
    ):
        return to_exact_integer(expr, target_type)
    if target_type.startswith("decimal") and source_type == "string":
        return f"CASE WHEN {is_number(expr)} THEN {cast} END"
    return cast
