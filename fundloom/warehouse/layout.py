"""Physical layout of the large tables, and filters for partition pruning and data skipping.

Prices and transactions are partitioned by year. Within a year they are clustered by scheme or by investor,
so Parquet statistics narrow a single-key lookup to a page or two of one file.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fundloom.functions.expressions import literal, is_in
from fundloom.operators.coding import Codebook
from fundloom.operators.frames import with_columns, range_repartition_by_row_count
from fundloom.operators.joins import lookup, prefilter_by_key_bitmap
from fundloom.sources.csv_records import SOURCE_FILE

YEAR = "year"
# Up to this many keys are inlined in a filter that is pushed down to the scan. Larger sets use a join.
MOST_LISTED_KEYS = 1000

Keys = DataFrame | Iterable[str | int]


@dataclass(frozen=True)
class TableLayout:
    """A table's date column, used to partition by year, and its clustering column."""

    day: str
    cluster: str

    def dealt(self, rows: DataFrame, *outer_partition_cols: str) -> DataFrame:
        """Add `year` and range-partition the rows. Hot keys are split by date, and hot dates by source partition.

        Repeated strings make up most of a transaction's size, so they are dictionary-encoded for the shuffle.
        Rows are counted first so that the partition count scales with the table and sorts do not spill.
        """
        string_cols = [
            name
            for name, dtype in rows.dtypes
            if dtype == "string" and name not in (self.cluster, SOURCE_FILE)
        ]
        codebook, rows = Codebook.of(rows, string_cols), with_columns(
            rows, **{YEAR: f"year({self.day})"}
        )
        encoded_df = with_columns(codebook.encode(rows), _origin="spark_partition_id()")
        repartitioned_df = range_repartition_by_row_count(
            encoded_df,
            rows.count(),
            *outer_partition_cols,
            YEAR,
            self.cluster,
            self.day,
            "_origin",
        )
        return codebook.decode(repartitioned_df).to(rows.schema.toNullable())

    def sorted(self, rows: DataFrame, *outer_partition_cols: str) -> DataFrame:
        """Sort the output of `dealt` into write order within each partition."""
        return rows.sortWithinPartitions(
            *outer_partition_cols, YEAR, self.cluster, self.day
        )

    def period(self, first_day: date, last_day: date) -> str:
        """Build a predicate for stored rows in an inclusive date range."""
        year_filter = f"{YEAR} BETWEEN {first_day.year} AND {last_day.year}"
        return f"{year_filter} AND {self.day} BETWEEN {literal(first_day)} AND {literal(last_day)}"

    def dates_of(self, incoming_df: DataFrame) -> str:
        """Build a predicate that limits stored rows to the years and date range of `incoming_df`.

        Spark's dynamic partition pruning only applies when it broadcasts the incoming keys. There are few
        distinct years at any data size, so they are collected up front.
        """
        dates_df = incoming_df.selectExpr(
            f"year({self.day}) AS year", f"unix_date({self.day}) AS day"
        )
        years, min_day, max_day = dates_df.selectExpr(
            "collect_set(year)", "min(day)", "max(day)"
        ).first()
        date_filter = f"{self.day} BETWEEN date_from_unix_date({min_day}) AND date_from_unix_date({max_day})"
        return f"{is_in(YEAR, years)} AND {date_filter}" if years else "false"


LAYOUTS = {
    "nav_history": TableLayout("nav_date", "amfi_code"),
    "investor_transactions": TableLayout("transaction_date", "investor_id"),
}


def filter_by_keys(
    rows: DataFrame, column: str, keys: Keys, exact: bool = True
) -> DataFrame:
    """Filter to rows whose `column` is in `keys`, given as values or as a DataFrame with the same column.

    Most non-matching rows are dropped before any shuffle. With `exact=False`, a few false positives may
    remain, and `rows` is not shuffled.
    """
    if isinstance(keys, DataFrame):
        distinct_keys = keys.select(column).dropna().distinct()
        keys = [key for (key,) in distinct_keys.take(MOST_LISTED_KEYS + 1)]
        if len(keys) > MOST_LISTED_KEYS:
            candidates_df = prefilter_by_key_bitmap(rows, distinct_keys, column)
            return (
                lookup(candidates_df, distinct_keys, [column], "left_semi").select(
                    rows.columns
                )
                if exact
                else candidates_df
            )
    return rows.filter(is_in(column, keys))
