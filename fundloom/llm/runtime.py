"""Helpers for running Python code in Spark tasks and materializing intermediate results."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from fundloom.llm.worker_memory import task_of
from fundloom.session import (
    make_rolling_materializer,
    create_scratch_dir,
    temporary_dir,
)
from fundloom.sources import folders

Store = Callable[[DataFrame], DataFrame]

# Keep row groups small even when rows are large, so files stay splittable and row groups fit in memory.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Delete shuffle files when their job ends instead of waiting for garbage collection, and keep Arrow batches small.
LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


def map_batches(
    rows: DataFrame, func: Callable[..., Iterator], schema: str, **kwargs
) -> DataFrame:
    """Run `func(batches, **kwargs)` on each partition. `func` must yield columns in `schema` order."""
    _ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    step_id = uuid.uuid4()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_of(step_id):
            for columns in func(batches, **kwargs):
                arrays = [
                    _as_array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    run.__name__ = func.__name__
    return rows.mapInArrow(run, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], Iterator],
    return_type: str,
) -> Column:
    """Apply `func` to each batch of a column. `func` must yield one value per row, in any number of chunks."""
    _ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    step_id = uuid.uuid4()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_of(step_id):
            for batch in batches:
                for chunk in func(batch):
                    yield _as_array(chunk, arrow_type)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF into every filter on its result.
    return arrow_udf(run, return_type).asNondeterministic()(column)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared scratch directory and read them back. The files last until the application ends."""
    return _store(rows, create_scratch_dir(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a materializer like `stored` whose tables are deleted when the context exits."""
    with temporary_dir(spark, label) as folder:
        yield partial(_store, folder=folder)


def latest_only(label: str) -> Store:
    """Return a materializer like `stored` for loops, which deletes the previous table after writing a new one."""
    return make_rolling_materializer(label, _store)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the output of a completed attempt under `folder`, or run `compute()` and save it there permanently.

    Each attempt writes to its own subdirectory, so nothing is ever overwritten.
    """
    attempt_paths = (
        folders.join(folder, name) for name in folders.list_dir(spark, folder)
    )
    if completed_path := next(
        filter(partial(folders.is_complete, spark), attempt_paths), None
    ):
        return spark.read.parquet(completed_path)
    return _store(compute(), folder)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    path = folders.join(folder, uuid.uuid4().hex)
    with frugal(spark):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `LOW_RESOURCE_CONF` to the session. These settings do not affect results."""
    original_conf = {
        key: old
        for key, new in LOW_RESOURCE_CONF.items()
        if (old := spark.conf.get(key)) != new
    }
    for key in original_conf:
        spark.conf.set(key, LOW_RESOURCE_CONF[key])
    try:
        yield
    finally:
        for key, old in original_conf.items():
            spark.conf.set(key, old)


def _as_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _ship_library(spark: SparkSession) -> None:
    """Ship the package source to the executors, unless the package was itself imported from an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = folders.join(
            create_scratch_dir(spark, "code"),
            f"{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        folders.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
