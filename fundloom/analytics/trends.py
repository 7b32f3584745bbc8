"""Growth metrics for time series with one row per calendar month."""

from pyspark.sql import DataFrame

from fundloom.functions.dates import month_number
from fundloom.functions.numbers import percent_change
from fundloom.operators.frames import with_columns


def lag_months(
    value_column: str, months: int, month_column: str = "month_start"
) -> str:
    """Build a window expression for the value `months` calendar months earlier, or null if that month is missing.

    The window is unpartitioned, which is safe because a monthly series has few rows.
    """
    frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
    return f"max({value_column}) OVER (ORDER BY {month_number(month_column)} {frame})"


def monthly_growth(
    series: DataFrame, value_column: str, month_column: str = "month_start"
) -> DataFrame:
    """Add month-over-month `growth_pct` and sort by month. Growth is null if the previous month is missing."""
    lagged_series = with_columns(
        series, _base=lag_months(value_column, 1, month_column)
    )
    return (
        with_columns(
            lagged_series, growth_pct=percent_change(value_column, "_base", 28, 2)
        )
        .drop("_base")
        .orderBy(month_column)
    )
