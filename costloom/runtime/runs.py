"""Atomic job runs backed by a file-based commit log.

Each run writes to its own folder and becomes visible only when a small JSON commit file in the state
location points to that folder. The same file holds the job's watermark, so outputs and progress are
updated atomically and nothing is overwritten. Committing also cleans up aborted attempts of the same run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costloom.runtime import files
from costloom.runtime.scratch import scratch_root

# Folders of this process's uncommitted attempts, keyed by their parent run folder.
_attempts: dict[str, list[files.ManagedFolder]] = {}


@dataclass(frozen=True)
class Workspace:
    """The output and state locations used by jobs."""

    spark: SparkSession
    output: str
    state: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Workspace:
        """Return an empty workspace in the shared checkpoint folder, for a run with no prior state."""
        root = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
        return cls(spark, f"{root}/output", f"{root}/state")

    def log(self, job: str) -> RunLog:
        return RunLog(self.spark, job, f"{self.output}/{job}", f"{self.state}/{job}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit the next version of a single table and return the written rows."""
        run = self.log(name).begin()
        written_df = run.write(name, df, partition_by)
        run.commit()
        return written_df


@dataclass
class Run:
    """A single job attempt: the tables it wrote and the metadata (`facts`) to commit with them."""

    log: RunLog
    number: int
    folder: str
    schemas: dict[str, str] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @cached_property
    def previous(self) -> Run | None:
        """The previous committed run, or None for the first run."""
        return self.log.get(self.number - 1)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self.schemas[name]))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table for this run and return the written rows."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        self.schemas[name] = df.schema.json()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read one of this run's tables. Tables are immutable, so their files are listed only once."""
        if name not in self._opened:
            self._opened[name] = self.log.spark.read.schema(self.schema(name)).parquet(
                self.path(name)
            )
        return self._opened[name]

    def commit(self) -> Run:
        """Commit this run as the latest version. Raises FileExistsError if another attempt committed first."""
        record = {**self.facts, "folder": self.folder, "schemas": self.schemas}
        if label := self.facts.get("label"):
            files.make_folder(
                self.log.spark, f"{self.log.label_path(label)}/{self.number}"
            )
        files.write_text_atomically(
            self.log.spark,
            self.log.commit_path(self.number),
            json.dumps(record, indent=2),
        )
        self._replace_stopped_attempts()
        return self

    def _replace_stopped_attempts(self) -> None:
        """Delete this process's aborted attempts, and rename those of other processes so Spark readers skip them."""
        spark, (parent, _, current_attempt) = self.log.spark, self.folder.rpartition(
            "/"
        )
        for attempt in _attempts.pop(parent, ()):
            if attempt.path != self.folder:
                attempt.remove()
        for name in files.list_folder(spark, parent):
            if name != current_attempt and not name.startswith("_"):
                files.move(spark, f"{parent}/{name}", f"{parent}/_stopped-{name}")


@dataclass(frozen=True)
class RunLog:
    """The commit log of one job. Runs are numbered consecutively from 1."""

    spark: SparkSession
    name: str
    output: str
    state: str

    def commit_path(self, run_number: int) -> str:
        return f"{self.state}/commits/{run_number:08d}.json"

    def label_path(self, label: str) -> str:
        """Return the folder that indexes the run numbers that may have been committed with this label."""
        return f"{self.state}/labels/{quote(label, safe='')}"

    def has(self, run_number: int) -> bool:
        return files.exists(self.spark, self.commit_path(run_number))

    def count(self) -> int:
        """Count the committed runs, using binary search to avoid listing a long history."""
        low, high = 0, 1
        while self.has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(mid) else (low, mid)
        return low

    def begin(self, **facts: Any) -> Run:
        run_number = self.count() + 1
        folder = files.ManagedFolder(self.spark, f"{self.output}/{run_number:08d}")
        _attempts.setdefault(folder.path.rpartition("/")[0], []).append(folder)
        return Run(self, run_number, folder.path, facts=facts)

    def get(self, run_number: int) -> Run | None:
        """Return the committed run with this number, or None for 0 (the state before the first run)."""
        if run_number == 0:
            return None
        record = json.loads(files.read_bytes(self.spark, self.commit_path(run_number)))
        return Run(
            self, run_number, record.pop("folder"), record.pop("schemas"), record
        )

    def latest(self) -> Run | None:
        return self.get(self.count())

    def history(self, start: int = 1) -> list[Run]:
        return [self.get(run_number) for run_number in range(start, self.count() + 1)]

    def find(self, label: str) -> Run | None:
        """Return the latest committed run with this label, if any."""
        run_numbers = sorted(
            map(int, files.list_folder(self.spark, self.label_path(label))),
            reverse=True,
        )
        runs = map(self.get, filter(self.has, run_numbers))
        return next((run for run in runs if run.facts.get("label") == label), None)

    def read_all(self, name: str) -> DataFrame | None:
        """Read an unpartitioned table to which every run appends. Returns None before the first commit."""
        runs = self.history()
        if not runs:
            return None
        return self.spark.read.schema(runs[-1].schema(name)).parquet(
            *(run.path(name) for run in runs)
        )
