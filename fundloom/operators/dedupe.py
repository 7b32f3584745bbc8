"""Choosing one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundloom.functions.expressions import identifier, named_columns


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Keep the row with the lowest `order` per key; null keys are equal.

    `order` is a SQL expression that is never null and ties only between copies. This is an
    aggregation, so each task passes on one row per key however often the key repeats.
    """
    return _deduplicate(rows, keys, order, "min_by")


def keep_last(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest `order` per key, in the manner of `keep_first`."""
    return _deduplicate(rows, keys, order, "max_by")


def _deduplicate(
    rows: DataFrame, keys: Sequence[str], order: str, pick: str
) -> DataFrame:
    # One aggregate per column, in place of one over a struct, lets unused columns be pruned.
    values = {
        name: f"{pick}({identifier(name)}, {order})"
        for name in rows.columns
        if name not in keys
    }
    if not values:
        return rows.distinct()
    winners = rows.groupBy(*map(identifier, keys)).agg(*named_columns(**values))
    return winners.selectExpr(*map(identifier, rows.columns))
