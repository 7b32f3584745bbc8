"""Spark session settings, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundloom.sources import folders

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_JOBS = 16
# Zstd compresses lines of text to about half the size that Snappy does.
PARQUET_CODEC = "zstd"

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "fundloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    local_dir = Path(tempfile.gettempdir(), f"fundloom-{uuid.uuid4().hex}").as_uri()
    folders.make_temp_dir(spark, local_dir)
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the checkpoint directory. It is kept until the application exits."""
    path = _unique_temp_path(spark, label)
    folders.make_temp_dir(spark, path)
    return path


def temporary_dir(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Like `create_scratch_dir`, but as a context manager that deletes the directory on exit."""
    return folders.temporary(spark, _unique_temp_path(spark, label))


def _unique_temp_path(spark: SparkSession, label: str) -> str:
    return folders.join(
        get_checkpoint_dir(spark), f"fundloom-{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and it gives the
    optimizer the actual data size instead of an estimate.
    """
    return _materialize_parquet(rows, create_scratch_dir(rows.sparkSession, label))


def make_rolling_materializer(
    label: str, writer: Callable[[DataFrame, str], DataFrame] | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for loops that deletes the previous iteration's output after each write.

    To customize the write, pass a `writer(rows, folder)` that returns the materialized DataFrame.
    """
    cleanup_callbacks = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folder = _unique_temp_path(rows.sparkSession, label)
        cleanup_callbacks.append(folders.make_temp_dir(rows.sparkSession, folder))
        materialized_df = (writer or _materialize_parquet)(rows, folder)
        while len(cleanup_callbacks) > 1:
            cleanup_callbacks.pop(0)()
        return materialized_df

    return materialize_iteration


def _materialize_parquet(rows: DataFrame, folder: str) -> DataFrame:
    path = folders.join(folder, "rows")
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Temporarily let each task write up to `open_files` partitions concurrently before falling back to sorting.

    This does not affect results. If the session already sets a limit, it is left unchanged.
    """
    if int(spark.conf.get(MAX_FILE_WRITERS_SETTING)):
        yield
        return
    spark.conf.set(MAX_FILE_WRITERS_SETTING, open_files)
    try:
        yield
    finally:
        spark.conf.unset(MAX_FILE_WRITERS_SETTING)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Submit independent Spark jobs concurrently, so small jobs can use the capacity that large ones leave idle.

    Returns the results in submission order. An exception is raised only after all tasks have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
