"""The dashboard's star schema: two dimensions and four facts, loaded incrementally in numbered batches.

Each table is Parquet partitioned by batch, and a batch writes only its new rows. The date dimension is
written last and acts as the commit marker. Until then `StarSchema.read` ignores the batch, and a retry
overwrites any partial output. A rebuild is staged in a new generation and swapped in when it is complete.

Rows that cannot be published go to the fact's `held_*` table. Their keys still count for deduplication, and
rows that only lacked their fund are published when it arrives, so incremental loads match a full rebuild.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundloom.analytics.market import prices_by_scheme
from fundloom.functions.expressions import literal
from fundloom.operators.dedupe import keep_first
from fundloom.operators.frames import (
    with_columns,
    create_empty_df,
    create_literal_df,
    union_by_name,
)
from fundloom.operators.joins import get_new_rows, adaptive_lookup
from fundloom.quality.cleaners import get_standard_cleaners
from fundloom.session import materialize, run_concurrently, unsorted_writes
from fundloom.sources import datasets, folders
from fundloom.sources.batches import BatchStore
from fundloom.sources.datasets import FUND_MASTER, Dataset
from fundloom.warehouse.generations import GenerationStore
from fundloom.warehouse.layout import LAYOUTS, YEAR
from fundloom.warehouse.tables import Warehouse


@dataclass(frozen=True)
class FactTable:
    """A fact table definition: source dataset, additive measure, date column and filter for published rows."""

    dataset: Dataset
    measure: str
    date: str | None = None
    condition: str = "true"


FACTS = {
    "fact_nav": FactTable(datasets.NAV_HISTORY, "nav", "nav_date"),
    "fact_transactions": FactTable(
        datasets.INVESTOR_TRANSACTIONS, "amount_inr", "transaction_date"
    ),
    "fact_performance": FactTable(datasets.SCHEME_PERFORMANCE, "aum_crore"),
    "fact_aum": FactTable(
        datasets.AUM_BY_FUND_HOUSE, "aum_crore", "snapshot_date", "aum_crore >= 0"
    ),
}
TABLES = ("dim_fund", "dim_date", *FACTS)
SOURCES = (FUND_MASTER.name, *(fact.dataset.name for fact in FACTS.values()))
# Maximum number of year partitions a task writes concurrently without buffering rows for a sort.
MAX_OPEN_YEAR_WRITERS = 32

_DATASETS = {"dim_fund": FUND_MASTER} | {
    table: fact.dataset
    for name, fact in FACTS.items()
    for table in (name, f"held_{name}")
}
_OTHER_SCHEMAS = {
    "dim_date": "date date, year int, quarter int, month int",
    "origins": "origin string",
}
_ALL_TABLES = "tables"


@dataclass(frozen=True)
class StarSchema:
    """The six star schema tables under one root directory.

    A batch maps a subset of `SOURCES` to cleaned, deduplicated rows, as returned by `prepare_sources` or the
    warehouse. If a key appears in several batches, the first row loaded is kept.
    """

    spark: SparkSession
    root: str

    @property
    def path(self) -> str:
        """The directory of the current generation, with one subdirectory per table."""
        return GenerationStore(self.spark, self.root).current(_ALL_TABLES)

    def deliveries(self) -> list[int]:
        """Return the committed batch numbers."""
        return _batches(_Generation(self.spark, self.path), "dim_date").numbers()

    def read(self) -> dict[str, DataFrame]:
        """Return a snapshot of the six tables by name. Each row has the `batch_no` of the batch that published it."""
        generation = _Generation(self.spark, self.path)
        committed_batches = _batches(generation, "dim_date").numbers()
        return {name: _read(generation, name, committed_batches) for name in TABLES}

    def replace(
        self, tables: Mapping[str, DataFrame], origins: Sequence[str] = ()
    ) -> None:
        """Atomically replace all tables with a new first batch. `origins` are free-form lineage labels."""
        self._publish(1, [], tables, origins)

    def apply(
        self,
        batch_no: int,
        tables: Mapping[str, DataFrame],
        origins: Sequence[str] = (),
    ) -> bool:
        """Append a batch, scanning stored facts only for the years it covers. Return False if already applied."""
        prior_batches = self.deliveries()
        if batch_no not in prior_batches:
            self._publish(batch_no, prior_batches, tables, origins)
        return batch_no not in prior_batches

    def follow(self, warehouse: Warehouse) -> None:
        """Load all new warehouse batches as one batch. Rebuild only if published rows have changed upstream."""
        tables = [warehouse.table(name) for name in SOURCES]
        batches = {
            f"{table.version}/{batch_no}": (table, batch_no)
            for table in tables
            for batch_no in table.batches()
        }
        prior_batches = self.deliveries()
        published = {
            row.origin
            for row in _read(
                _Generation(self.spark, self.path), "origins", prior_batches
            ).collect()
        }
        if not published or not published <= batches.keys():
            prior_batches, published = [], set()
        new_origins = sorted(batches.keys() - published)
        batches_by_table = {}
        for table, batch_no in map(batches.get, new_origins):
            batches_by_table.setdefault(table.dataset.name, []).append(batch_no)
        if new_origins or not prior_batches:
            sources = {
                name: warehouse.table(name).read_batches(numbers)
                for name, numbers in batches_by_table.items()
            }
            self._publish(
                max(prior_batches, default=0) + 1, prior_batches, sources, new_origins
            )

    def _publish(
        self,
        batch_no: int,
        prior_batches: Sequence[int],
        tables: Mapping[str, DataFrame],
        origins: Sequence[str],
    ) -> None:
        generations = GenerationStore(self.spark, self.root)
        target = _Generation(
            self.spark, self.path if prior_batches else generations.spare(_ALL_TABLES)
        )
        with unsorted_writes(self.spark, MAX_OPEN_YEAR_WRITERS):
            _BatchLoad(target, batch_no, prior_batches).publish(tables, origins)
        if not prior_batches:
            generations.switch(_ALL_TABLES)


def prepare_sources(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build a batch from raw datasets: clean each one, drop null keys and keep the first row per key."""
    cleaners, tables = get_standard_cleaners(), {}
    for name, raw_df in raw_tables.items():
        if name == datasets.NAV_HISTORY.name:
            tables[name] = prices_by_scheme(raw_df)
            continue
        df = cleaners[name].clean(raw_df)
        key = cleaners[name].dataset.key
        df = df.dropna(subset=list(key)) if key else df
        tables[name] = keep_first(df, key) if key and not cleaners[name].unique else df
    return tables


@dataclass(frozen=True)
class _Generation:
    """One generation of the tables."""

    spark: SparkSession
    root: str


@dataclass(frozen=True)
class _BatchLoad:
    """Loads one batch on top of the `earlier` batches, or overwrites the tables if there are none."""

    star: _Generation
    number: int
    earlier: Sequence[int]

    def publish(self, tables: Mapping[str, DataFrame], origins: Sequence[str]) -> None:
        spark = self.star.spark
        if unknown := tables.keys() - set(SOURCES):
            raise ValueError(
                f"The star schema has no place for {', '.join(sorted(unknown))}"
            )
        funds = self._write("dim_fund", self._unclaimed(tables, "dim_fund"))
        has_new_funds = (
            FUND_MASTER.name in tables and bool(self.earlier) and not funds.isEmpty()
        )
        facts = [
            name
            for name in FACTS
            if FACTS[name].dataset.name in tables or has_new_funds or not self.earlier
        ]
        write_origins = partial(
            self._write,
            "origins",
            create_literal_df(spark, list(zip(origins)), {"origin": "string"}),
        )
        fact_loads = (
            partial(self._publish_fact, name, tables, funds if has_new_funds else None)
            for name in facts
        )
        inserted = dict(zip(facts, run_concurrently(spark, *fact_loads, write_origins)))

        existing_dates = _read(self.star, "dim_date", self.earlier).select("date")
        dates = (
            df.selectExpr(f"{FACTS[name].date} AS date")
            for name, df in inserted.items()
            if FACTS[name].date
        )
        self._write(
            "dim_date",
            build_date_dimension(union_by_name([existing_dates, *dates])).join(
                existing_dates, "date", "left_anti"
            ),
        )

    def _publish_fact(
        self, name: str, tables: Mapping[str, DataFrame], new_funds: DataFrame | None
    ) -> DataFrame:
        fact, held_table = FACTS[name], f"held_{name}"
        df = self._unclaimed(tables, name, held_table)
        valid_df = df.filter(fact.condition)
        held_df = df.filter(f"({fact.condition}) IS NOT TRUE")
        if fact.dataset.child:
            codes = _read(
                self.star, "dim_fund", [*self.earlier, self.number]
            ).selectExpr("amfi_code", "true AS _known")
            joined_df = adaptive_lookup(
                valid_df, codes, ["amfi_code"], "left", reused=True
            )
            valid_df = joined_df.filter("_known")
            held_df = union_by_name([held_df, joined_df.filter("_known IS NULL")])
            if new_funds:
                prior_held_df = _read(self.star, held_table, self.earlier).filter(
                    fact.condition
                )
                matched_df = adaptive_lookup(
                    prior_held_df,
                    new_funds.select("amfi_code"),
                    ["amfi_code"],
                    "left_semi",
                )
                valid_df = union_by_name([valid_df, matched_df])
        writes = partial(self._write, name, valid_df), partial(
            self._write, held_table, held_df
        )
        return run_concurrently(self.star.spark, *writes)[0]

    def _unclaimed(
        self, tables: Mapping[str, DataFrame], *target_tables: str
    ) -> DataFrame:
        """Return the incoming rows of a dataset whose key is not in an earlier batch of any target table."""
        dataset = _DATASETS[target_tables[0]]
        if dataset.name not in tables:
            return create_empty_df(self.star.spark, _get_table_schema(target_tables[0]))
        incoming_df = tables[dataset.name].selectExpr(*dataset.columns)
        if not (dataset.key and self.earlier):
            return incoming_df
        incoming_df = materialize(incoming_df, "delivery")
        existing_df = union_by_name(
            _read(self.star, table, self.earlier) for table in target_tables
        )
        if layout := LAYOUTS.get(dataset.name):
            existing_df = existing_df.filter(layout.dates_of(incoming_df))
        return materialize(
            get_new_rows(incoming_df, existing_df, dataset.key), "delivery"
        )

    def _write(self, table: str, df: DataFrame) -> DataFrame:
        batches = _batches(self.star, table)
        df = df.to(StructType.fromDDL(_get_table_schema(table)))
        if batches.subfolders:
            df = with_columns(
                df, **{YEAR: f"year({LAYOUTS[_DATASETS[table].name].day})"}
            )
        (batches.write if self.earlier else batches.start_with)(df, self.number)
        return _read(self.star, table, [self.number])


def _batches(generation: _Generation, table: str) -> BatchStore:
    is_large = table in _DATASETS and _DATASETS[table].name in LAYOUTS
    return BatchStore(
        generation.spark,
        folders.join(generation.root, table),
        [YEAR] if is_large else [],
    )


def _get_table_schema(table: str) -> str:
    return _OTHER_SCHEMAS.get(table) or ", ".join(
        f"{field.name} {field.type}" for field in _DATASETS[table].fields
    )


def _read(
    generation: _Generation, table: str, batch_numbers: Sequence[int]
) -> DataFrame:
    batches = _batches(generation, table)
    return batches.read(
        _get_table_schema(table), set(batches.numbers()).intersection(batch_numbers)
    )


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Return one row per calendar day from the earliest `date` to the latest, with year, quarter and month."""
    bounds = dates.selectExpr(
        "unix_date(min(date)) AS first_day", "unix_date(max(date)) AS last_day"
    )
    calendar = bounds.selectExpr("explode(sequence(first_day, last_day)) AS day")
    return calendar.selectExpr("date_from_unix_date(day) AS date").selectExpr(
        "date", "year(date) AS year", "quarter(date) AS quarter", "month(date) AS month"
    )


def star_schema_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for the published tables: row count, date range and the sum of each fact's measure."""
    date_columns = {"dim_date": "date"} | {
        name: fact.date for name, fact in FACTS.items() if fact.date
    }
    measures = {name: f"sum({fact.measure})" for name, fact in FACTS.items()}
    return union_by_name(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
            f"date(min({date_columns.get(name, 'NULL')})) AS first_date",
            f"date(max({date_columns.get(name, 'NULL')})) AS last_date",
            f"CAST({measures.get(name, 'NULL')} AS decimal(30, 4)) AS measure_total",
        )
        for name, df in tables.items()
    )
