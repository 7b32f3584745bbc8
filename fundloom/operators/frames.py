"""Helpers for creating, projecting, repartitioning and combining DataFrames."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fundloom.functions.expressions import identifier, literal

# A task needs about 100 MB to sort or group this many rows of typical width.
ROWS_PER_TASK = 500_000


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as `name="SQL"`, in one projection."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `with_columns`, but block predicate pushdown for expensive columns that are filtered on later.

    Spark inlines a projected expression into every predicate that references it, evaluating it several
    times per row. Wrapping the expressions in a single-row generator prevents this.
    """
    aliases = {name: f"_once_{i}" for i, name in enumerate(expressions)}
    generator = f"inline(array(struct({', '.join(expressions.values())}))) AS ({', '.join(aliases.values())})"
    sources = {name: identifier(name) for name in rows.columns} | aliases
    generated = rows.selectExpr("*", generator)
    return generated.selectExpr(
        *(f"{source} AS {identifier(name)}" for name, source in sources.items())
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit count so AQE does not coalesce the still-small partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def fits_single_partition(row_count: int) -> bool:
    """Return whether `row_count` rows fit in one task, so that partitioning does not matter."""
    return row_count <= ROWS_PER_TASK


def estimate_num_partitions(rows: DataFrame, row_count: int) -> int:
    """Return a partition count for `row_count` rows that bounds the rows per task and uses every core."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about `row_count` rows by SQL key expressions, for a step that holds a whole partition in memory.

    By default, Spark sizes partitions by compressed bytes and never exceeds `spark.sql.shuffle.partitions`.
    """
    return rows.repartition(
        *_get_num_partitions_args(rows, row_count), *map(expr, keys)
    )


def range_repartition_by_row_count(
    rows: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Like `repartition_by_row_count`, but range-partition on the given columns."""
    return rows.repartitionByRange(*_get_num_partitions_args(rows, row_count), *keys)


def _get_num_partitions_args(rows: DataFrame, row_count: int) -> list[int]:
    return (
        []
        if fits_single_partition(row_count)
        else [estimate_num_partitions(rows, row_count)]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    if len(summaries) == 1:
        return summaries[0]
    unioned_df = union_by_name(summaries)
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in map(identifier, unioned_df.columns))
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a job summary, without starting Python workers."""
    fields = ", ".join(
        f"{identifier(name)}: {data_type}" for name, data_type in columns.items()
    )
    values = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    df = spark.sql(f"SELECT inline(CAST(array({values}) AS array<struct<{fields}>>))")
    return df.limit(len(rows))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema, using a plan that the optimizer recognizes as empty."""
    return spark.sql("SELECT 1 AS _nothing WHERE false").to(StructType.fromDDL(schema))
