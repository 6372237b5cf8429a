"""Helpers for small control files on any file system in the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so that every node resolves it the same way."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolved(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount table to its physical location."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.resolvePath(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names of a small folder, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises FileExistsError if the target already exists."""
    filesystem, target_path = _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    if not filesystem.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class ManagedFolder:
    """A folder with a unique random name. Only these folders are ever deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = qualify_path(spark, f"{parent}/{uuid.uuid4().hex}")
        self._system, self._location = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
