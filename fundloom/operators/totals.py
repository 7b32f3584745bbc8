"""Aggregate metrics observed during a write, avoiding a second scan of the data."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation

from fundloom.functions.expressions import named_columns

Written = TypeVar("Written")


def write_with_totals(
    df: DataFrame, write_fn: Callable[[DataFrame], Written], *agg_exprs: str
) -> tuple[Written, tuple]:
    """Return the result of `write_fn(df)` and the observed sums or counts, which are 0 for empty input.

    `write_fn` must not shuffle. This keeps the metrics in the job's final stage, where Spark counts
    every task exactly once regardless of retries.
    """
    aggregates = {f"total_{index}": sql for index, sql in enumerate(agg_exprs)}
    observation = Observation()
    write_result = write_fn(df.observe(observation, *named_columns(**aggregates)))
    metrics = observation.get
    return write_result, tuple(metrics.get(name) or 0 for name in aggregates)
