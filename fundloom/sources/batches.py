"""Parquet tables written incrementally in numbered batches, each of which is committed atomically.

A batch is committed once its directory has a success marker. A partially written batch is invisible to
readers and is overwritten by the next attempt. Each table supports only one writer at a time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.frames import create_empty_df
from fundloom.sources import files, folders

BATCH_NO = "batch_no"


def batch_path(table_path: str, batch_no: int) -> str:
    """Return the partition directory of a batch."""
    return folders.join(table_path, f"{BATCH_NO}={batch_no}")


@dataclass(frozen=True)
class BatchStore:
    """A table partitioned by batch number, and optionally by the integer columns in `subfolders`."""

    spark: SparkSession
    path: str
    subfolders: Sequence[str] = ()

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        partition_specs = (
            name.partition("=") for name in folders.list_dir(self.spark, self.path)
        )
        batch_numbers = sorted(
            int(number) for column, _, number in partition_specs if column == BATCH_NO
        )
        return [
            number
            for number in batch_numbers
            if folders.is_complete(self.spark, batch_path(self.path, number))
        ]

    def read(
        self, schema: str, batch_numbers: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given batches (default: all committed batches), including their partition columns."""
        schema = self._with_partitions(schema)
        paths = [
            batch_path(self.path, number)
            for number in (self.numbers() if batch_numbers is None else batch_numbers)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(self.path))
            .parquet(*paths)
        )

    def write(self, rows: DataFrame, number: int) -> None:
        """Overwrite one batch."""
        files.replace_table(rows, batch_path(self.path, number), self.subfolders)
        if self.subfolders:
            self._state_columns(rows, number)

    def start_with(self, rows: DataFrame, number: int) -> None:
        """Overwrite the entire table with a single batch."""
        if folders.exists(self.spark, self.path):
            # Truncate separately: partitioning by the constant batch number would trigger a sort and lose row order.
            self.write_all(
                create_empty_df(self.spark, self._with_partitions("nothing int")), []
            )
        self.write(rows, number)

    def write_all(self, rows: DataFrame, batch_numbers: Iterable[int]) -> None:
        """Overwrite the entire table with the given batches, partitioning `rows` by their `batch_no` column."""
        files.replace_table(rows, self.path, [BATCH_NO, *self.subfolders])
        for number in batch_numbers:
            self._state_columns(rows.drop(BATCH_NO), number)
            folders.mark_complete(self.spark, batch_path(self.path, number))

    def _with_partitions(self, schema: str) -> str:
        return ", ".join(
            [schema, *(f"{name} int" for name in (BATCH_NO, *self.subfolders))]
        )

    def _state_columns(self, rows: DataFrame, number: int) -> None:
        """Write a schema-only file if an empty partitioned write left no file for readers to infer the schema from."""
        path = batch_path(self.path, number)
        if set(folders.list_dir(self.spark, path)) <= {folders.SUCCESS_MARKER}:
            leaf_partition_path = folders.join(
                path, *(f"{name}=0" for name in self.subfolders)
            )
            files.replace_table(
                rows.drop(*self.subfolders).limit(0), leaf_partition_path
            )
