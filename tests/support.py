"""Helpers for building small tables and for comparing a DataFrame with DuckDB SQL."""

import json
import math
import threading
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.sources.datasets import DATASETS, NAV_FEED_SCHEMA, SCHEME_CHANGES_SCHEMA

RAW_SCHEMAS = {name: dataset.raw_schema for name, dataset in DATASETS.items()} | {
    "nav_feed": NAV_FEED_SCHEMA,
    "scheme_changes": SCHEME_CHANGES_SCHEMA,
}

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def make_arrow_table(schema: str, records: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, coercing decimals, dates and timestamps. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in records
    ]
    assert all(set(row) <= set(arrow_schema.names) for row in rows)
    return pa.table(
        [
            [_coerce_value(row.get(field.name), field.type) for row in rows]
            for field in arrow_schema
        ],
        schema=arrow_schema,
    )


def _coerce_value(value, dtype: pa.DataType):
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    return value


def make_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a small DataFrame from a DDL schema and tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def _add_line_numbers(name: str, records: Iterable[tuple | Mapping]) -> list:
    if not RAW_SCHEMAS[name].startswith("line_no"):
        return list(records)
    return [
        {"line_no": line_no, **row} if isinstance(row, Mapping) else (line_no, *row)
        for line_no, row in enumerate(records, 1)
    ]


def make_raw_df(
    spark: SparkSession, name: str, records: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame for a raw table, assigning line numbers in input order."""
    return make_df(spark, RAW_SCHEMAS[name], _add_line_numbers(name, records))


def write_raw_file(path: Path, name: str, records: Iterable[tuple | Mapping]) -> None:
    """Write a raw table's records to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(RAW_SCHEMAS[name], _add_line_numbers(name, records)), path
    )


def write_raw_folder(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write all twelve raw tables to a directory and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(RAW_SCHEMAS)
    for name in RAW_SCHEMAS:
        write_raw_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _normalize_value(value):
    return str(value) if isinstance(value, (Decimal, date)) else value


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order. Dates and decimals become strings, which exposes decimal scale."""
    return [
        tuple(map(_normalize_value, row))
        for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows like `listed`, sorted by all columns with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [tuple(map(_normalize_value, row)) for row in rows]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match a DuckDB query, ignoring row order, and return the row count.

    Doubles are compared with a small tolerance; all other values must match exactly.
    """
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_types = (str(dtype).lower().replace(" ", "") for dtype in expected.types)
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    non_double_indices = [
        i for i, (_, dtype) in enumerate(df.dtypes) if dtype != "double"
    ]

    def sort_key(row: tuple) -> list:
        return [(row[i] is not None, row[i]) for i in non_double_indices]

    actual_rows = sorted(map(tuple, df.collect()), key=sort_key)
    expected_rows = sorted(expected.fetchall(), key=sort_key)
    assert len(actual_rows) == len(expected_rows), data_dir
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or all(
            map(_is_close, got, want)
        ), f"{data_dir}: {got} != {want}"
    return len(actual_rows)


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_shuffle_outputs(spark: SparkSession):
    """Repeatedly simulate the loss of the worker holding all shuffle outputs while the context is active.

    Each job is affected at most once, so no stage exhausts its retries.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = set()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.1):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                scheduler.workerRemoved("worker", host, "Lost on purpose")
                affected_job_ids.update(active_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids


def response(
    fetch_id: int, code: int, *prices: tuple, status: int = 200, name: str = "Scheme"
) -> tuple:
    """Build a synthetic NAV feed row whose JSON body contains the given `(date, nav)` records."""
    body = json.dumps(
        {"data": [{"date": nav_date, "nav": nav} for nav_date, nav in prices]}
    )
    return fetch_id, code, name, "2026-01-05", status, body


class Stopped(Exception):
    """Raised to simulate a killed job."""
