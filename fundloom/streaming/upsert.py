"""Exactly-once streaming upserts into a Parquet table, with cost proportional to batch size, not table size.

Each batch stores only its own changes under its batch number, and readers merge them on read. To limit
the number of stored batches, a full level is compacted into one batch at the next level, which
inherits the last batch number. Each row is therefore rewritten once per level, and the level count grows
logarithmically with the batch count. A batch is live if it is complete and no higher level has reached
its number, so readers never see a partial batch, or a row both before and after compaction.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fundloom.operators.frames import create_empty_df, union_by_name
from fundloom.sources import folders
from fundloom.sources.batches import BATCH_NO, BatchStore

LEVEL_BATCHES = 16


def read_landing_stream(
    spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory or glob pattern."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(str(landing))


@dataclass(frozen=True)
class UpsertTable:
    """A streaming upsert target, tied to a single stream and its checkpoint.

    `combine` reduces rows with the given `schema` from multiple batches to the rows to keep. It must
    return the same result regardless of how the batches are grouped.
    """

    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current rows. Re-read for each use, as later batches reuse the directories of compacted ones."""
        live_batches = self._live(spark)
        level_dfs = [
            self._read(spark, level, numbers)
            for level, numbers in enumerate(live_batches)
        ]
        rows = union_by_name([create_empty_df(spark, self.schema), *level_dfs])
        return self.combine(rows) if sum(map(len, live_batches)) > 1 else rows

    def follow(
        self,
        stream: DataFrame,
        changes: Callable[[DataFrame], DataFrame],
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the upsert query, running at an interval or until all available data is processed.

        `changes` transforms a micro-batch into the rows the table would hold if it were the only batch.
        """
        spark = stream.sparkSession
        checkpoint_path = folders.join(checkpoint, "progress")
        if any(self._live(spark)) and not folders.exists(spark, checkpoint_path):
            raise ValueError(
                f"{self.path} was filled under another checkpoint than {checkpoint}"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(
                lambda batch_df, number: self.merge(changes(batch_df), number)
            )
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def merge(self, changes: DataFrame, number: int) -> None:
        """Write a batch's changes, unless it is a replay after a restart, and compact any full levels."""
        spark = changes.sparkSession
        if all(
            stored_number < number
            for numbers in self._live(spark)
            for stored_number in numbers
        ):
            self._append(changes, 0, number)
        while full_levels := [
            (level, batches)
            for level, batches in enumerate(self._live(spark))
            if len(batches) >= LEVEL_BATCHES
        ]:
            level, numbers = full_levels[-1]
            self._append(
                self.combine(self._read(spark, level, numbers)), level + 1, numbers[-1]
            )

    def _append(self, rows: DataFrame, level: int, number: int) -> None:
        """Append a batch to a level. The first live batch replaces those already compacted."""
        store = self._level(rows.sparkSession, level)
        write = (
            store.write
            if any(self._live(rows.sparkSession)[level : level + 1])
            else store.start_with
        )
        write(rows.to(StructType.fromDDL(self.schema)), number)

    def _live(self, spark: SparkSession) -> list[list[int]]:
        """Return the live batch numbers for each level, lowest level first."""
        dir_parts = (name.partition("=") for name in folders.list_dir(spark, self.path))
        max_level = max(
            (int(level) for column, _, level in dir_parts if column == "level"),
            default=-1,
        )
        live_batches, high_water_mark = [], -1
        for level in range(max_level, -1, -1):
            live_batches.insert(
                0,
                [
                    number
                    for number in self._level(spark, level).numbers()
                    if number > high_water_mark
                ],
            )
            high_water_mark = max([high_water_mark, *live_batches[0]])
        return live_batches

    def _read(self, spark: SparkSession, level: int, numbers: list[int]) -> DataFrame:
        return self._level(spark, level).read(self.schema, numbers).drop(BATCH_NO)

    def _level(self, spark: SparkSession, level: int) -> BatchStore:
        return BatchStore(spark, folders.join(self.path, f"level={level}"))
