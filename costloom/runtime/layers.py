"""Merge-on-read tables to which each run writes only its delta."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.cells import by_name
from costloom.runtime.runs import Run
from costloom.runtime.scratch import materialize

BUCKET = "tenant_bucket"
BUCKETS = 1024


def _tenant_bucket() -> Column:
    return F.pmod(F.hash("tenant_id"), BUCKETS)


@dataclass(frozen=True)
class ReadFilter:
    """Restricts a table read to a batch's tenant `buckets` and, optionally, to the rows that match `keys`."""

    buckets: Sequence[int]
    keys: DataFrame | None = None

    @classmethod
    def by(cls, batch: DataFrame, join_keys: Sequence[str]) -> ReadFilter:
        """Build a filter from a materialized batch. Its size is known, so a small one joins without shuffling state."""
        return cls(
            [
                bucket
                for (bucket,) in batch.select(_tenant_bucket()).distinct().collect()
            ],
            batch.select(*join_keys),
        )

    def of(self, df: DataFrame) -> DataFrame:
        if BUCKET in df.columns:
            df = df.filter(
                f"{BUCKET} IN ({', '.join(map(str, self.buckets)) or 'NULL'})"
            )
        if self.keys is None:
            return df
        return df.join(self.keys, self.keys.columns, "left_semi").select(
            *map(by_name, df.columns)
        )


@dataclass(frozen=True)
class LayeredTable:
    """A table that is read by merging its latest full snapshot with the deltas of later runs.

    With `keys`, rows are upserted; without, the table is append-only. The first run's rows form the
    initial snapshot, and compacting into a new one every `snapshot_every` runs keeps reads fast.
    With `by_tenant`, rows are sorted by BUCKET so that Parquet can skip data that a batch does not need.
    """

    name: str
    keys: Sequence[str] = ()
    snapshot_every: int = 20
    by_tenant: bool = False

    def add(self, df: DataFrame, run: Run) -> DataFrame:
        """Write a run's delta, which must have unique keys, and return the written rows."""
        written_df = self._write(run, self.name, df)
        if run.previous and self._snapshot_number(run) == run.number:
            self._write(
                run,
                self._snapshot_name(run.number),
                self._overlay(self.as_of(run.previous), [written_df]),
            )
        return written_df

    def as_of(self, run: Run, read_filter: ReadFilter | None = None) -> DataFrame:
        """Return the table as of `run`, applying `read_filter` to each layer before merging."""
        snapshot, *deltas = self._layers(run, read_filter)
        return self._overlay(snapshot, deltas)

    def every_version(self, run: Run, buckets: Sequence[int]) -> DataFrame:
        """Return the rows in `buckets`, including superseded ones. Avoids the merge when reading immutable values."""
        return reduce(DataFrame.unionByName, self._layers(run, ReadFilter(buckets)))

    def unseen(self, df: DataFrame, join_keys: Sequence[str], run: Run) -> DataFrame:
        """Return the rows of the materialized `df` whose `join_keys` match no row added before `run`."""
        if not run.previous:
            return df
        existing_keys = materialize(
            self.as_of(run.previous, ReadFilter.by(df, join_keys)).select(*join_keys)
        )
        return df.join(existing_keys, list(join_keys), "left_anti")

    def _layers(self, run: Run, read_filter: ReadFilter | None) -> list[DataFrame]:
        start = self._snapshot_number(run)
        snapshot_run, *delta_runs = *map(run.log.get, range(start, run.number)), run
        layers = [
            snapshot_run.read(self._snapshot_name(start)),
            *(r.read(self.name) for r in delta_runs),
        ]
        return [
            (read_filter.of(df) if read_filter else df).drop(BUCKET) for df in layers
        ]

    def _write(self, run: Run, name: str, df: DataFrame) -> DataFrame:
        if self.by_tenant:
            df = (
                df.withColumn(BUCKET, _tenant_bucket())
                .hint("rebalance", BUCKET)
                .sortWithinPartitions(BUCKET)
            )
        return run.write(name, df).drop(BUCKET)

    def _snapshot_number(self, run: Run) -> int:
        return run.number - (run.number - 1) % self.snapshot_every

    def _snapshot_name(self, run_number: int) -> str:
        return self.name if run_number == 1 else f"{self.name}_snapshot"

    def _overlay(self, snapshot: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        if not (self.keys and deltas):
            return reduce(DataFrame.unionByName, deltas, snapshot)
        indexed_deltas = (
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(deltas)
        )
        updates = reduce(DataFrame.unionByName, indexed_deltas)
        columns = {name: by_name(name) for name in snapshot.columns}
        latest_values = (
            F.max_by(col, "_layer").alias(name)
            for name, col in columns.items()
            if name not in self.keys
        )
        unchanged_df = snapshot.join(updates, list(self.keys), "left_anti")
        return unchanged_df.unionByName(
            updates.groupBy(*self.keys).agg(*latest_values)
        ).select(*columns.values())
