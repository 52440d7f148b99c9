"""Directory utilities built on the same Hadoop FileSystem API that Spark uses for I/O.

This module handles only paths and small metadata files. Data files are processed on the executors
by :mod:`sliceworks.sources.files`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def count_entries(spark: SparkSession, path: str, pattern: str = "*") -> int:
    """Count a directory's direct children that match a glob pattern. A file path counts as its own entry."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(hadoop_path, _get_hadoop_class(spark, "fs.GlobFilter")(pattern))
    )


def move_files(
    spark: SparkSession, source: str, destination: str, pattern: str
) -> None:
    """Move the files in ``source`` that match a glob pattern to a directory on the same file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    path_cls = _get_hadoop_class(spark, "fs.Path")
    if not fs.exists(destination_path := path_cls(destination)):
        fs.mkdirs(destination_path)
    for status in fs.listStatus(
        source_path, _get_hadoop_class(spark, "fs.GlobFilter")(pattern)
    ):
        file_path = status.getPath()
        if not fs.rename(file_path, path_cls(destination_path, file_path.getName())):
            raise OSError(f"{file_path.toString()} could not be moved to {destination}")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TempDirectory:
    """A uniquely named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._filesystem.deleteOnExit(self._location)
