"""Direct file I/O from Spark tasks, on a mounted path, HDFS or an object store."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from fundloom.sources import folders


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, even if multiple task attempts write the same path."""
    filesystem, fs_path = resolve_path(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a task output directory and return its fully qualified path. Raises if it is not empty."""
    if folders.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folders.make_dirs(spark, folder)
    return folders.qualify_path(spark, folder)
