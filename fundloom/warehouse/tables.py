"""Warehouse tables, stored as plain Parquet and partitioned by ingestion batch.

Reloading a committed batch is a no-op, which makes loads idempotent even for rows without a
key. Prices and transactions also have a `layout`, which makes reads by date range, scheme or investor
cheap. A table is replaced by switching to a new generation, and updated through `patches`.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundloom.functions.expressions import literal, is_in
from fundloom.operators.frames import with_columns
from fundloom.operators.totals import write_with_totals
from fundloom.sources import folders
from fundloom.sources.batches import BATCH_NO, BatchStore, batch_path
from fundloom.sources.csv_records import SOURCE_FILE
from fundloom.sources.datasets import DATASETS, Dataset, Field
from fundloom.warehouse.generations import GenerationStore
from fundloom.warehouse.layout import LAYOUTS, YEAR, Keys, TableLayout, filter_by_keys
from fundloom.warehouse.patches import FILE_COLUMN, PatchLog

WRITE_MODES = ("append", "replace", "fail")
TOTALS_FILE = "_totals.json"

LOAD_TIMESTAMP_FIELDS = {
    "created_at": Field("created_at", "timestamp", "When the row was loaded"),
    "updated_at": Field("updated_at", "timestamp", "When the row was last changed"),
    "as_of_date": Field("as_of_date", "date", "Day on which the figures were loaded"),
}

# Columns that are not present in any source file.
EXTRA_FIELDS = {
    "nav_history": (
        Field("fetch_id", "bigint", "The fetch that supplied the price, if any"),
    )
}
SOURCE_FIELD = Field(
    SOURCE_FILE, "string", "The supplier's file that the row came in, if any"
)

log = logging.getLogger(__name__)


class Totals(NamedTuple):
    """Batch statistics, stored in a sidecar file so that later loads do not have to scan the batch."""

    rows: int
    highest_id: int


@dataclass(frozen=True)
class Table:
    """The warehouse table for one dataset."""

    spark: SparkSession
    generations: GenerationStore
    dataset: Dataset

    @property
    def path(self) -> str:
        """The directory of the table's current generation."""
        return self.generations.current(self.dataset.name)

    @property
    def layout(self) -> TableLayout | None:
        """The partitioning and clustering layout. Only large tables have one."""
        return LAYOUTS.get(self.dataset.name)

    @property
    def version(self) -> str:
        """An identifier that changes whenever existing rows may have changed, but not on appends or file merges."""
        patches = self._patches()
        return f"{patches.counter}.{patches.changes()}"

    @property
    def schema(self) -> str:
        """The declared schema as DDL, including column comments."""
        dataset = self.dataset
        fields = (
            *(
                [Field(dataset.id_column, "bigint", "Surrogate id")]
                if dataset.id_column
                else []
            ),
            *dataset.fields,
            *EXTRA_FIELDS.get(dataset.name, ()),
            SOURCE_FIELD,
            *(LOAD_TIMESTAMP_FIELDS[name] for name in dataset.load_times),
        )
        return ", ".join(
            f"{field.name} {field.type} COMMENT {literal(field.about)}"
            for field in fields
        )

    def batches(self) -> list[int]:
        """Return the committed batch numbers in order."""
        return self._batches(self.path).numbers()

    def read(self) -> DataFrame:
        """Read all committed batches, including the `batch_no` column."""
        return self._read_where("true")

    def read_batches(self, batch_numbers: Iterable[int]) -> DataFrame:
        """Read the given batches, skipping file listing for other batches and for patches that affect only those."""
        return self._patches().read(self.schema, batch_numbers).drop(YEAR, FILE_COLUMN)

    def read_period(self, start_date: date, end_date: date) -> DataFrame:
        """Read prices or transactions in an inclusive date range, pruning other year partitions."""
        return self._read_where(self.layout.period(start_date, end_date))

    def read_rivals(self, incoming_df: DataFrame) -> DataFrame:
        """Read a superset of the rows that share a key with `incoming_df`, pruning years it does not contain."""
        return self._read_where(
            self.layout.dates_of(incoming_df) if self.layout else "true"
        )

    def count(self, read_back: int) -> int:
        """Return the row count. If no rows were ever patched, only the batch `read_back` is scanned."""
        if self._patches().changes():
            return self.read().count()
        recorded_count = sum(
            self._totals(number).rows
            for number in self.batches()
            if number != read_back
        )
        return recorded_count + self.read_batches([read_back]).count()

    def wants(self, batch_no: int, mode: str) -> bool:
        """Return whether the batch should be written. Only `append` mode skips an existing batch."""
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}")
        committed_batches = self.batches()
        if mode == "fail" and committed_batches:
            raise FileExistsError(f"The table {self.path} exists already")
        if mode == "append" and batch_no in committed_batches:
            log.warning(
                "Batch %s of %s is stored already and stays as it is",
                batch_no,
                self.path,
            )
            return False
        return True

    def write(
        self,
        rows: DataFrame,
        batch_no: int = 1,
        mode: str = "append",
        load_time: datetime | None = None,
        staged_tables: Sequence[str] = (),
    ) -> bool:
        """Write a batch with surrogate ids and load times. Return False if it was already written.

        The modes `append` to the table, `replace` all its batches, or `fail` if it exists. Readers see
        the old rows until a replacement is complete. It is committed together with any
        `staged_tables` whose next generation the caller has already written.

        Ids are positive, unique and greater than all earlier ones, but not consecutive. Each task assigns
        ids from its own range, which needs no shuffle and is safe under task retries.
        """
        if not self.wants(batch_no, mode):
            return False
        now = literal(load_time) if load_time else "current_timestamp()"
        audit_columns = {
            name: f"CAST({now} AS {LOAD_TIMESTAMP_FIELDS[name].type})"
            for name in self.dataset.load_times
        }
        output_df = self._dealt(
            with_columns(rows, **audit_columns).to(StructType.fromDDL(self.schema))
        )
        if id_column := self.dataset.id_column:
            prior_batches = [] if mode == "replace" else self.batches()
            first_id = (
                max(
                    (self._totals(number).highest_id for number in prior_batches),
                    default=0,
                )
                + 1
            )
            output_df = with_columns(
                output_df, **{id_column: f"monotonically_increasing_id() + {first_id}L"}
            ).to(output_df.schema)
        batches = self._batches(
            self.generations.spare(self.dataset.name)
            if mode == "replace"
            else self.path
        )
        write_batch = batches.start_with if mode == "replace" else batches.write
        _, totals = write_with_totals(
            output_df,
            lambda df: write_batch(self._sorted(df), batch_no),
            *self._totals_sql(),
        )
        folders.write_text(
            self.spark, _totals_path(batches.path, batch_no), json.dumps(totals)
        )
        if mode == "replace":
            self.generations.switch(self.dataset.name, *staged_tables)
        return True

    def stage_patch(
        self,
        column: str,
        keys: Keys,
        transform: Callable[[DataFrame], DataFrame],
        preserves_order: bool = False,
    ) -> list[str]:
        """Stage a copy-on-write patch of the files containing any of `keys`, and return the names to switch.

        `transform` receives all rows of those files and returns their replacements. Set `preserves_order` if
        it modifies only `column` and does not shuffle. Unless the layout depends on that column, the rows
        then remain clustered and are written without repartitioning or sorting.
        """
        patches = self._patches()
        rows = patches.read(self.schema)
        matching_files = (
            filter_by_keys(rows.select(column, FILE_COLUMN).distinct(), column, keys)
            .select(FILE_COLUMN)
            .distinct()
        )
        files_to_rewrite = [file for (file,) in matching_files.collect()]
        if not files_to_rewrite:
            return []
        patched_df = transform(
            rows.filter(is_in(FILE_COLUMN, files_to_rewrite)).drop(YEAR, FILE_COLUMN)
        )
        if (
            preserves_order
            and self.layout
            and column not in (self.layout.day, self.layout.cluster)
        ):
            patched_df = with_columns(patched_df, **{YEAR: f"year({self.layout.day})"})
        else:
            patched_df = self._sorted(self._dealt(patched_df))
        patches.stage(patched_df, files_to_rewrite, changes_rows=True)
        return [patches.counter]

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each active file, keyed by its path starting at the batch or patch directory."""
        return self._patches().file_sizes()

    def merge_files(self, file_names: Sequence[str]) -> None:
        """Atomically merge and recluster the given files. Row values, including `batch_no`, are unchanged."""
        patches = self._patches()
        rows = (
            patches.read(self.schema)
            .filter(is_in(FILE_COLUMN, file_names))
            .drop(YEAR, FILE_COLUMN)
        )
        patches.stage(self._sorted(self._dealt(rows)), file_names, changes_rows=False)
        self.generations.switch(patches.counter)

    def compact(self) -> None:
        """Compact patched rows into a new generation, so that any Parquet reader can read the table from `path`."""
        if self._patches().changes():
            staging_store = self._batches(self.generations.spare(self.dataset.name))
            staging_store.write_all(
                self._sorted(self._dealt(self.read(), BATCH_NO), BATCH_NO),
                self.batches(),
            )
            self.generations.switch(self.dataset.name)
            for number in self.batches():
                self._totals(number)

    def _batches(self, folder: str) -> BatchStore:
        return BatchStore(self.spark, folder, [YEAR] if self.layout else [])

    def _patches(self) -> PatchLog:
        name = self.dataset.name
        return PatchLog(
            self._batches(self.path),
            self.generations,
            f"{name}@{self.generations.number(name)}",
        )

    def _read_where(self, condition: str) -> DataFrame:
        return (
            self._patches().read(self.schema).filter(condition).drop(YEAR, FILE_COLUMN)
        )

    def _dealt(self, rows: DataFrame, *outer_partitions: str) -> DataFrame:
        return self.layout.dealt(rows, *outer_partitions) if self.layout else rows

    def _sorted(self, rows: DataFrame, *outer_partitions: str) -> DataFrame:
        return self.layout.sorted(rows, *outer_partitions) if self.layout else rows

    def _totals_sql(self) -> tuple[str, str]:
        return "count(*)", f"coalesce(max({self.dataset.id_column or 0}), 0)"

    def _totals(self, batch_no: int) -> Totals:
        """Return a batch's totals, rebuilding the sidecar if it is missing (e.g. a crash just after the data write)."""
        path = _totals_path(self.path, batch_no)
        totals_json = folders.exists(self.spark, path) and folders.read_text(
            self.spark, path
        )
        if not totals_json:
            totals_json = json.dumps(
                self.read_batches([batch_no]).selectExpr(*self._totals_sql()).first()
            )
            folders.write_text(self.spark, path, totals_json)
        return Totals(*json.loads(totals_json))


def _totals_path(table_path: str, batch_no: int) -> str:
    return folders.join(batch_path(table_path, batch_no), TOTALS_FILE)


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one table per dataset and a `quarantine` for each table's rejected rows."""

    spark: SparkSession
    root: str

    @property
    def generations(self) -> GenerationStore:
        """The store that tracks each table's current directory."""
        return GenerationStore(self.spark, self.root)

    def table(self, name: str) -> Table:
        """Return the table for a dataset, whether or not it exists yet."""
        return Table(self.spark, self.generations, DATASETS[name])

    def read(self, name: str) -> DataFrame:
        """Read a dataset's table."""
        return self.table(name).read()

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables, keyed by dataset name."""
        return {name: self.read(name) for name in DATASETS}

    def quarantine_path(self, name: str) -> str:
        """Return the path of a dataset's rejected rows, which are partitioned by batch like its table."""
        return self.generations.current(quarantine_table_name(name))


def quarantine_table_name(name: str) -> str:
    """Return the name of the table that stores a dataset's rejected rows."""
    return f"quarantine.{name}"
