"""Data profiling: row and column counts, inferred types, missing values and value frequencies."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from fundloom.functions.dates import iso_date
from fundloom.functions.expressions import identifier, literal, named_columns
from fundloom.functions.numbers import is_number, percent
from fundloom.operators.frames import with_columns, create_literal_df, union_by_name
from fundloom.session import run_concurrently
from fundloom.sources import files, folders
from fundloom.sources.csv_files import parse_records
from fundloom.sources.csv_records import RECORD_NO, SOURCE_FILE, Screening

SAMPLE_ROWS = 5

# Bit flags for a value's detected type, so a single aggregate can collect all the types in a column.
_WHOLE, _FRACTION, _DATE, _TEXT = 1, 2, 4, 8
_INFERRED_TYPE_SQL = (
    f"CASE WHEN looks = {_WHOLE} THEN 'bigint' "
    f"WHEN looks IN ({_FRACTION}, {_WHOLE | _FRACTION}) THEN 'double' "
    f"WHEN looks = {_DATE} THEN 'date' ELSE stored_type END"
)

log = logging.getLogger(__name__)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null count, computed in a single pass.

    For a string column, `inferred_type` is the narrowest type that fits all its non-null values.
    """
    return _profile_columns(df, df.dtypes, "count(*)")


def _profile_columns(
    df: DataFrame, dtypes: Sequence[tuple[str, str]], row_count_expr: str, *keys: str
) -> DataFrame:
    """Profile the columns in `dtypes`, grouped by `keys`."""
    column_structs = []
    for position, (name, dtype) in enumerate(dtypes, 1):
        type_flags = (
            f"bit_or({_type_flag_expr(identifier(name))})"
            if dtype == "string"
            else "CAST(NULL AS int)"
        )
        column_structs.append(
            f"struct({literal(name)} AS column_name, {position} AS column_position, "
            f"{literal(dtype)} AS stored_type, {type_flags} AS looks, count({identifier(name)}) AS filled)"
        )
    stats_df = df.groupBy(*keys).agg(
        *named_columns(
            row_count=row_count_expr, columns=f"array({', '.join(column_structs)})"
        )
    )
    return stats_df.selectExpr(*keys, "row_count", "inline(columns)").selectExpr(
        *keys,
        "column_name",
        "column_position",
        f"{_INFERRED_TYPE_SQL} AS inferred_type",
        "row_count",
        f"{len(column_structs)} AS column_count",
        "row_count - filled AS missing_count",
        f"{percent('row_count - filled', 'row_count', 5, 2)} AS missing_pct",
    )


def _type_flag_expr(column: str) -> str:
    # Signs and digits sort before the colon, so one comparison classifies most text without a regex match.
    return (
        f"CASE WHEN {column} IS NULL THEN NULL WHEN {column} >= ':' THEN {_TEXT} "
        rf"WHEN {column} RLIKE r'\A[+-]?\d{{1,18}}+\z' THEN {_WHOLE} "
        f"WHEN {is_number(column)} THEN {_FRACTION} "
        f"WHEN {iso_date(column)} IS NOT NULL THEN {_DATE} ELSE {_TEXT} END"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    null_count_entries = ", ".join(
        f"{literal(name)}, count_if({identifier(name)} IS NULL)" for name in df.columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({null_count_entries}) AS counts")
        .selectExpr("row_count", "explode(counts) AS (column_name, null_count)")
        .filter("null_count > 0")
        .selectExpr(
            "column_name",
            "null_count",
            f"{percent('null_count', 'row_count', 5, 2)} AS null_pct",
        )
    )


def cast_to_inferred_types(
    df: DataFrame, profile_df: DataFrame | None = None
) -> DataFrame:
    """Cast string columns to the inferred types in `profile_df` (one row per column; computed if omitted)."""
    profile_df = profile_table(df) if profile_df is None else profile_df
    return _cast_columns(
        df, dict(profile_df.selectExpr("column_name", "inferred_type").collect())
    )


def _cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return with_columns(
        df,
        **{
            name: f"CAST({identifier(name)} AS {dtype})"
            for name, dtype in column_types.items()
        },
    )


def profile_folder(spark: SparkSession, raw_dir: str, report_dir: str) -> DataFrame:
    """Profile every CSV dataset in a directory, regardless of its name or schema.

    Overwrites and returns the `profiles` table. The first five rows of each dataset are cast to the inferred
    types and written to `samples/<dataset>.json`. All files are validated in one scan, and files that share a
    header are profiled in one aggregation, so the job count scales with distinct schemas rather than with files.
    """
    screening, dataset_by_file = files.validate_csv_files(spark, raw_dir)
    if not dataset_by_file:
        raise FileNotFoundError(f"{raw_dir} holds no CSV dataset")
    file_profiles_df = union_by_name(
        _profile_files(screening, *group)
        for group in screening.by_columns(dataset_by_file).items()
    )
    datasets_df = create_literal_df(
        spark,
        list(dataset_by_file.items()),
        {SOURCE_FILE: "string", "dataset": "string"},
    )
    profiles_df = datasets_df.join(file_profiles_df, SOURCE_FILE).drop(SOURCE_FILE)
    profiles_df = files.replace_table(profiles_df, folders.join(report_dir, "profiles"))
    for name, sample in _collect_samples(
        screening.opening(SAMPLE_ROWS), dataset_by_file, profiles_df
    ).items():
        log.info("Sample rows of %s:\n%s", name, sample)
        folders.write_text(
            spark, folders.join(report_dir, "samples", f"{name}.json"), sample
        )
    return profiles_df


def _profile_files(
    screening: Screening, columns: Sequence[str], file_names: Sequence[str]
) -> DataFrame:
    """Profile each file, adding a placeholder row so that header-only files also get a profile."""
    parsed_df = parse_records(screening.records(file_names), columns)
    placeholders_df = create_literal_df(
        parsed_df.sparkSession, list(zip(file_names)), {SOURCE_FILE: "string"}
    )
    return _profile_columns(
        union_by_name([parsed_df, placeholders_df]),
        [(name, "string") for name in columns],
        f"count({RECORD_NO})",
        SOURCE_FILE,
    )


def _collect_samples(
    screening: Screening, dataset_by_file: Mapping[str, str], profiles_df: DataFrame
) -> dict[str, str]:
    """Return the first rows of each dataset as JSON Lines. Files with the same schema are read together."""
    schema_by_dataset, files_by_schema = {}, {}
    for row in sorted(profiles_df.collect(), key=lambda row: row.column_position):
        schema_by_dataset.setdefault(row.dataset, []).append(
            (row.column_name, row.inferred_type)
        )
    for file_name, dataset in dataset_by_file.items():
        files_by_schema.setdefault(tuple(schema_by_dataset[dataset]), []).append(
            file_name
        )

    def read_sample_rows(
        column_types: Mapping[str, str], file_names: Sequence[str]
    ) -> list:
        sample_df = parse_records(
            screening.records(file_names).filter(f"{RECORD_NO} <= {SAMPLE_ROWS}"),
            list(column_types),
        )
        json_expr = f"to_json(struct({', '.join(map(identifier, column_types))}), map('ignoreNullFields', 'false'))"
        return (
            _cast_columns(sample_df, column_types)
            .selectExpr(SOURCE_FILE, RECORD_NO, json_expr)
            .collect()
        )

    samples = dict.fromkeys(dataset_by_file.values(), "")
    readers = (
        partial(read_sample_rows, dict(schema), file_names)
        for schema, file_names in files_by_schema.items()
    )
    for sample_rows in run_concurrently(profiles_df.sparkSession, *readers):
        for file_name, _, json_line in sorted(sample_rows):
            samples[dataset_by_file[file_name]] += f"{json_line}\n"
    return samples


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values, including null, with row counts and the column's non-null cardinality."""
    map_entries = ", ".join(
        f"{literal(name)}, CAST({identifier(name)} AS string)" for name in columns
    )
    counts_df = (
        df.selectExpr(f"explode(map({map_entries})) AS (attribute, attribute_value)")
        .groupBy("attribute", "attribute_value")
        .agg(*named_columns(row_count="count(*)"))
    )
    # One row per column, so this is small enough to broadcast.
    cardinalities_df = counts_df.groupBy("attribute").agg(
        *named_columns(distinct_values="count(attribute_value)")
    )
    return counts_df.join(broadcast(cardinalities_df), "attribute")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each non-null value in a column, most frequent first."""
    quoted_column = identifier(column)
    counts_df = (
        df.filter(f"{quoted_column} IS NOT NULL")
        .groupBy(quoted_column)
        .agg(*named_columns(row_count="count(*)"))
    )
    return counts_df.orderBy(desc("row_count"), quoted_column)
