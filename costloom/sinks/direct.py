"""Write named files directly from tasks using Arrow file systems.

Spark's writers generate their own file names and cannot write workbooks, but a message must reference
its attachment by exact name. Writes are atomic and idempotent: a file appears only once complete, and a retried
task writes the same bytes to the same name, so executor loss leaves no partial or duplicate output.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from costloom.runtime import files

# Object store writes are already atomic. Other file systems need a temporary file and a rename.
_OBJECT_STORES = ("s3", "gs", "abfs", "abfss")
_SCHEMES = ("file", "hdfs", *_OBJECT_STORES)


@dataclass(frozen=True)
class Target:
    """An output location: its Spark path (`folder`) and the `uri` that tasks use to access it."""

    folder: str
    uri: str

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> Target:
        """Create the folder if needed. Raises OSError for storage that tasks cannot write to."""
        files.make_folder(spark, folder)
        uri = re.sub(
            r"^s3[an]:", "s3:", quote(files.resolved(spark, folder), safe=":/@")
        )
        if urlsplit(uri).scheme not in _SCHEMES:
            raise OSError(
                f"tasks cannot write files to {folder}; use one of {', '.join(_SCHEMES)}"
            )
        return cls(folder, uri)

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        if filesystem.get_file_info(root).type != fs.FileType.Directory:
            raise OSError(f"{self.folder} is not shared with this executor")
        return filesystem, root

    def store(self, name: str, chunks: Iterable[bytes | pa.Buffer]) -> tuple[str, int]:
        """Write one file from a task, and return its location and size in bytes."""
        filesystem, root = self._opened
        path = f"{root}/{name}"
        parent = posixpath.dirname(path)
        write_path = (
            path
            if urlsplit(self.uri).scheme in _OBJECT_STORES
            else f"{parent}/.{uuid.uuid4().hex}.draft"
        )
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(write_path, compression=None) as stream:
            size_bytes = sum(map(stream.write, chunks))
        if write_path != path:
            filesystem.move(write_path, path)
        return f"{self.folder}/{name}", size_bytes

    def open(self, location: str) -> pa.NativeFile:
        """Open a stored file from a task."""
        filesystem, root = self._opened
        return filesystem.open_input_file(root + location.removeprefix(self.folder))

    def load(self, location: str) -> bytes:
        """Read a stored file from a task."""
        with self.open(location) as stream:
            return stream.read()


def index_table_name(name: str) -> str:
    """Return the name of the table that indexes the files in a run's `name` folder."""
    return f"{name}_index"
