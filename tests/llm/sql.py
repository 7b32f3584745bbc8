"""Helper for comparing a corpus query with its DuckDB reference SQL."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support import collect_sorted


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` starts with the columns of the SQL result and has the same rows in those columns."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    expected = connection.sql(sql)
    assert df.columns[: len(expected.columns)] == expected.columns
    assert collect_sorted(df, *expected.columns) == sorted(expected.fetchall())
