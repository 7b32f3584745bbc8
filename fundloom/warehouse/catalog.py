"""Register warehouse tables in the Spark catalog, bucketed by scheme.

Spark tracks bucketing for catalog tables, so joins, aggregations and windows by scheme need no shuffle.
Only tables whose key starts with the scheme are bucketed, because the key bounds the rows per scheme.
Transactions are too skewed to bucket: one scheme may hold a third of them, and each bucket is one task.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundloom.functions.expressions import identifier, literal
from fundloom.operators.frames import with_columns, get_shuffle_partitions
from fundloom.session import run_concurrently
from fundloom.sources import folders
from fundloom.sources.datasets import DATASETS, SCHEME_CODE
from fundloom.sources.jdbc import SAVE_MODES
from fundloom.warehouse.generations import GenerationStore
from fundloom.warehouse.layout import LAYOUTS, YEAR
from fundloom.warehouse.tables import Warehouse

DEFINITION_FILE = "_definition.json"


@dataclass(frozen=True)
class Catalog:
    """A `database` in the session catalog, with its tables stored under `root`.

    Each table's definition is stored with its data files, so a later session can re-register it, even
    when using Spark's in-memory catalog.
    """

    spark: SparkSession
    database: str
    root: str

    def publish(
        self,
        warehouse: Warehouse,
        names: Iterable[str] = DATASETS,
        buckets: int | None = None,
    ) -> None:
        """Overwrite the named catalog tables (all ten by default) with the warehouse's data."""
        tasks = (
            partial(self.save, name, warehouse.read(name), "replace", buckets)
            for name in names
        )
        run_concurrently(self.spark, *tasks)

    def save(
        self, name: str, df: DataFrame, mode: str = "append", buckets: int | None = None
    ) -> None:
        """Write a dataset: `append` to its table, `replace` it, or `fail` if it exists.

        `buckets` is fixed at table creation and defaults to the number of shuffle partitions.
        A replacement is written to a staging directory, so a failed write leaves the existing rows intact.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"mode must be one of {tuple(SAVE_MODES)}")
        generations = GenerationStore(self.spark, self.root)
        existing_definition = self._attach(name)
        if existing_definition and mode == "fail":
            raise FileExistsError(f"The table {self._full_name(name)} exists already")
        is_new = mode == "replace" or not existing_definition
        buckets = (
            (buckets or get_shuffle_partitions(df))
            if is_new
            else existing_definition["buckets"]
        )
        path = generations.spare(name) if is_new else generations.current(name)

        partition_exprs = (
            {YEAR: f"year({LAYOUTS[name].day})"} if name in LAYOUTS else {}
        )
        df = with_columns(df, **partition_exprs)
        if sort_key := _sort_key(name):
            # Match Spark's bucket assignment so each task writes whole buckets: one file per bucket and year.
            repartitioned_df = df.repartition(
                *partition_exprs, expr(f"pmod(hash({SCHEME_CODE}), {buckets})")
            )
            writer = repartitioned_df.write.bucketBy(buckets, SCHEME_CODE).sortBy(
                *sort_key
            )
        else:
            writer = df.write
        writer = (
            writer.format("parquet")
            .partitionBy(*partition_exprs)
            .option("partitionOverwriteMode", "static")
        )
        writer.option("path", folders.qualify_path(self.spark, path))
        writer.mode("overwrite" if is_new else "append").saveAsTable(
            self._full_name(name)
        )
        if is_new:
            definition = {"columns": df.schema.toNullable().toDDL(), "buckets": buckets}
            folders.write_text(
                self.spark, folders.join(path, DEFINITION_FILE), json.dumps(definition)
            )
            generations.switch(name)

    def attach(self) -> list[str]:
        """Register all stored tables in this session as `<database>.<dataset>` and return those names."""
        return [f"{self.database}.{name}" for name in DATASETS if self._attach(name)]

    def read(self, name: str) -> DataFrame:
        """Read a table. Prices and transactions include the `year` partition column."""
        self._attach(name)
        return self.spark.table(self._full_name(name))

    def _attach(self, name: str) -> dict | None:
        """Register a stored table in the catalog if needed, and return its definition."""
        spark, table = self.spark, self._full_name(name)
        root = folders.qualify_path(spark, self.root)
        path = GenerationStore(spark, root).current(name)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} LOCATION {literal(root)}"
        )
        if not folders.exists(spark, folders.join(path, DEFINITION_FILE)):
            return None
        definition = json.loads(
            folders.read_text(spark, folders.join(path, DEFINITION_FILE))
        )
        if not spark.catalog.tableExists(table):
            clauses = [f"PARTITIONED BY ({YEAR})"] if name in LAYOUTS else []
            if sort_key := _sort_key(name):
                clauses += [
                    f"CLUSTERED BY ({SCHEME_CODE}) SORTED BY ({', '.join(sort_key)})"
                ]
                clauses += [f"INTO {definition['buckets']} BUCKETS"]
            clauses += [f"LOCATION {literal(path)}"]
            spark.sql(
                f"CREATE TABLE {table} ({definition['columns']}) USING parquet {' '.join(clauses)}"
            )
            if name in LAYOUTS:
                spark.catalog.recoverPartitions(table)
        return definition

    def _full_name(self, name: str) -> str:
        return f"{identifier(self.database)}.{name}"


def _sort_key(name: str) -> tuple[str, ...]:
    """Return a table's bucket sort columns, or an empty tuple if it is not bucketed."""
    key = DATASETS[name].key
    return key if key[:1] == (SCHEME_CODE,) else ()
