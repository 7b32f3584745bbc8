"""Input tables for reports, built on demand from a directory of raw datasets."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundloom.functions.text import trim_whitespace
from fundloom.operators.dedupe import keep_first
from fundloom.operators.frames import with_columns, repartition_by_row_count
from fundloom.quality.cleaners import get_standard_cleaners
from fundloom.sources import datasets, files

MOST_LINES_PER_SCHEME = 1_000_000


def prices_by_scheme(raw_prices: DataFrame) -> DataFrame:
    """Return one positive price per scheme code and day from a raw NAV history, partitioned by scheme."""
    return clean_prices_by_scheme(raw_prices.filter("amfi_code IS NOT NULL"))


def clean_prices_by_scheme(raw_prices: DataFrame) -> DataFrame:
    """Clean and deduplicate a raw NAV history, and partition it by scheme.

    Deduplication reuses the shuffle and sort required by per-scheme windows, so each task holds its prices
    only once. It runs up front in a separate shuffle only if a scheme has far more rows than days (over
    `MOST_LINES_PER_SCHEME`). The same row counts set the number of partitions, so task size does not
    grow with the history.
    """
    cleaner = get_standard_cleaners()["nav_history"]
    scheme_counts = raw_prices.groupBy("amfi_code").count()
    total_rows, max_scheme_rows = scheme_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    if max_scheme_rows > MOST_LINES_PER_SCHEME:
        return repartition_by_row_count(
            cleaner.clean(raw_prices), total_rows, "amfi_code"
        )
    valid_prices = repartition_by_row_count(
        replace(cleaner, unique=None).clean(raw_prices), total_rows, "amfi_code"
    )
    prev_date_expr = f"lag(nav_date) OVER (PARTITION BY amfi_code ORDER BY nav_date, {datasets.LINE_NO})"
    return (
        with_columns(valid_prices, _day_before=prev_date_expr)
        .filter("nav_date IS DISTINCT FROM _day_before")
        .drop("_day_before")
    )


class MarketData:
    """Lazy views over a raw data directory: cleaned, filtered to valid rows and deduplicated by key.

    Nothing is persisted, so each report reads and cleans only the columns it uses. Unlike the
    warehouse, these views keep rows that only violate a load rule, such as a fee above the limit.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self._cleaners = get_standard_cleaners()

    def raw(self, name: str) -> DataFrame:
        """Read a raw dataset without cleaning it."""
        return files.read_raw_from_folder(
            self.spark, self.data_dir, datasets.DATASETS[name]
        )

    def cleaned(self, name: str) -> DataFrame:
        """Read a dataset and apply its cleaner."""
        return self._cleaners[name].clean(self.raw(name))

    @cached_property
    def funds(self) -> DataFrame:
        """One fund master row per scheme code."""
        return self.cleaned("fund_master").filter("amfi_code IS NOT NULL")

    @cached_property
    def performance(self) -> DataFrame:
        """One row of published performance metrics per scheme code."""
        return with_columns(
            self._first("scheme_performance"), risk_grade=trim_whitespace("risk_grade")
        )

    @cached_property
    def prices(self) -> DataFrame:
        """One positive price per scheme code and day."""
        return self.cleaned("nav_history").filter("amfi_code IS NOT NULL")

    @cached_property
    def price_series(self) -> DataFrame:
        """The same rows as `prices`, partitioned by scheme for downstream window functions."""
        return prices_by_scheme(self.raw("nav_history"))

    def prices_within(self, periods: Iterable[tuple[date, date]]) -> DataFrame:
        """Return `prices` within `periods`. Valid dates sort as strings, which allows predicate pushdown."""
        date_predicate = " OR ".join(
            f"nav_date BETWEEN '{start}' AND '{end}'" for start, end in periods
        )
        return (
            self._cleaners["nav_history"]
            .clean(self.raw("nav_history").filter(date_predicate))
            .filter("amfi_code IS NOT NULL")
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """All transactions with a valid date and a positive amount."""
        return self.cleaned("investor_transactions")

    @cached_property
    def positions(self) -> DataFrame:
        """One position with a weight in the valid range per scheme code, stock and disclosure."""
        min_weight, max_weight = datasets.WEIGHT_RANGE
        return self._first(
            "portfolio_holdings", f"weight_pct BETWEEN {min_weight} AND {max_weight}"
        )

    @cached_property
    def closes(self) -> DataFrame:
        """The first closing value per index and day, kept only if positive."""
        return self.cleaned("benchmark_indices").filter("close_value > 0")

    @cached_property
    def house_assets(self) -> DataFrame:
        """The first snapshot per date and fund house, kept only if its AUM is non-negative."""
        snapshots = self.cleaned("aum_by_fund_house")
        return snapshots.filter(
            "snapshot_date IS NOT NULL AND fund_house IS NOT NULL AND aum_crore >= 0"
        )

    @cached_property
    def sip_inflows(self) -> DataFrame:
        """The first row with a non-negative SIP inflow per month."""
        return self._first("monthly_sip_inflows", "sip_inflow_crore >= 0")

    @cached_property
    def category_inflows(self) -> DataFrame:
        """The first row with a non-null net inflow per month and category."""
        return self._first("category_inflows", "net_inflow_crore IS NOT NULL")

    def _first(self, name: str, *conditions: str) -> DataFrame:
        key_columns = datasets.DATASETS[name].key
        predicate = " AND ".join(
            [*(f"{column} IS NOT NULL" for column in key_columns), *conditions]
        )
        return keep_first(self.cleaned(name).filter(predicate), key_columns)
