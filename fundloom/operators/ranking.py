"""Row numbers, ranks and exact quantiles that never sort a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from fundloom.functions.expressions import Number, literal, named_columns
from fundloom.operators.joins import broadcast_if_small, lookup
from fundloom.session import materialize


def top_n(
    df: DataFrame, n: int, order: Sequence[Column | str], rank_col: str = "place"
) -> DataFrame:
    """Return the first `n` rows in a total order, numbered from 1. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def top_n_per_group(df: DataFrame, by: Sequence[str], n: int, order: str) -> DataFrame:
    """Return the first `n` rows per group by the SQL ordering `order`, with the row number in `place`.

    Spark also applies the limit before the shuffle, so each task emits only its local top `n` per group.
    """
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({_partition_by_sql(by)} ORDER BY {order}) AS place"
    )
    return ranked_df.filter(f"place <= {n}")


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], rank_col: str = "place"
) -> DataFrame:
    """Number all rows from 1 in a total order.

    The rows are range-partitioned, sorted and materialized so that partitions stay stable across retries.
    The global row number is the position within a partition plus the row counts of all preceding partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        ),
        "slices",
    )
    partition_sizes_df = sorted_df.groupBy("_slice").agg(
        *named_columns(_first="min(_row)", _size="count(*)")
    )
    offsets_df = partition_sizes_df.selectExpr(
        "*", "sum(_size) OVER (ORDER BY _slice) - _size AS _before"
    )
    joined_df = sorted_df.join(broadcast_if_small(offsets_df), "_slice")
    return joined_df.selectExpr(
        f"_before + _row - _first + 1 AS {rank_col}", *df.columns
    )


def compute_cumulative_histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bin_width: Number = 100
) -> DataFrame:
    """Compute the cumulative histogram of a decimal column per group, treating null as the lowest value.

    Returns `by`, `column`, `frequency`, `below` (rows in the group with a lower value) and `total`.
    Value counts are partially aggregated before the shuffle. The running sum is then computed within bins of
    `bin_width` and across the bin totals, so the column's data type bounds the size of both windows.
    """
    return accumulate_histogram(histogram(df, column, by), column, by, bin_width)


def histogram(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each value per group as `frequency`."""
    return df.groupBy(*by, column).agg(*named_columns(frequency="count(*)"))


def accumulate_histogram(
    counts_df: DataFrame, column: str, by: Sequence[str] = (), bin_width: Number = 100
) -> DataFrame:
    """Make a `histogram` cumulative. The input is read twice, so materialize it if it is expensive to compute."""
    counts_df = counts_df.selectExpr(
        "*", f"floor({column} / {literal(bin_width)}) AS _band"
    )
    partition_clause = _partition_by_sql(by)
    bin_keys = [*by, "_band"]
    bins_df = (
        counts_df.groupBy(*bin_keys)
        .agg(*named_columns(_size="sum(frequency)"))
        .selectExpr(
            *bin_keys,
            f"sum(_size) OVER ({partition_clause} ORDER BY _band) - _size AS _before",
            f"sum(_size) OVER ({partition_clause}) AS total",
        )
    )
    offset_in_bin = f"sum(frequency) OVER ({_partition_by_sql(bin_keys)} ORDER BY {column}) - frequency"
    return lookup(counts_df, bins_df, bin_keys, nulls_match=True).selectExpr(
        *by, column, "frequency", f"_before + {offset_in_bin} AS below", "total"
    )


def quantile(column: str, probability: Number) -> str:
    """Build a SQL aggregate for the exact, linearly interpolated quantile of a cumulative histogram."""
    position = _quantile_position_sql(probability)
    lower = f"max({column}) FILTER (WHERE below <= floor({position}))"
    upper = f"max({column}) FILTER (WHERE below <= ceil({position}))"
    return f"({lower} + ({upper} - {lower}) * max({position} % 1))"


def is_below_quantile(probability: Number) -> str:
    """Build a SQL predicate for cumulative histogram rows whose value is strictly below the quantile."""
    return f"below + frequency - 1 < {_quantile_position_sql(probability)}"


def is_above_quantile(probability: Number) -> str:
    """Build a SQL predicate for cumulative histogram rows whose value is strictly above the quantile."""
    return f"below > {_quantile_position_sql(probability)}"


def _quantile_position_sql(probability: Number) -> str:
    return f"({literal(probability)} * (total - 1))"


def _partition_by_sql(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""
