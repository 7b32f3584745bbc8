"""Hadoop FileSystem helpers for folders and small files on local disk, HDFS or object storage."""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join((str(folder).rstrip("/"), *names))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a `_SUCCESS` marker, indicating a completed write."""
    return exists(spark, join(path, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write a `_SUCCESS` marker to a completed partition, since Spark only writes one at the table root."""
    write_text(spark, join(path, SUCCESS_MARKER), "")


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a SQL script."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Overwrite a small file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temp_dir(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit, and return a callback to delete it earlier.

    Raises `FileExistsError` if the path already exists.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return cleanup


@contextmanager
def temporary(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a folder that is deleted when the context exits. Raises `FileExistsError` if the path exists."""
    cleanup = make_temp_dir(spark, path)
    try:
        yield path
    finally:
        cleanup()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
