"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` rather than overwrite."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set the modification time of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


class TemporaryFolder:
    """A uniquely named temporary folder that the library creates and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._system, self._location = _resolve_hadoop_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self.path: str = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
