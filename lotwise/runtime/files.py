"""File utilities built on the Hadoop FileSystem API, for any file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str
    name: str
    is_folder: bool
    modified: int


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _describe(statuses) -> list[FileInfo]:
    return sorted(
        FileInfo(
            status.getPath().toString(),
            status.getPath().getName(),
            status.isDirectory(),
            status.getModificationTime(),
        )
        for status in statuses or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[FileInfo]:
    """List a folder's entries sorted by path, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return _describe(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def glob(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and folders that match a Hadoop glob, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return _describe(fs.globStatus(hadoop_path))


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{unique_name()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has been written by another job")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read a file's first line, decompressing based on its extension. Return "" if it is empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(
        hadoop_path
    )
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
        return (line or "").removeprefix("\ufeff")
    finally:
        stream.close()


class ManagedFolder:
    """A folder in ``parent`` with a generated name. The library only deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{unique_name()}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a new folder in ``parent``. Only that folder is deleted when the application exits."""
    folder = ManagedFolder(spark, parent, "temporary-")
    folder.remove_on_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder path in ``parent`` and delete the folder when the context exits."""
    folder = ManagedFolder(spark, parent, "temporary-")
    try:
        yield folder.path
    finally:
        folder.remove()
