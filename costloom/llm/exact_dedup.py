"""Exact deduplication with an extendible hash index on shared storage.

Each text is keyed by its 64-bit hash. The directory maps the leading bits of a key to a bucket, which is
a Parquet folder with one entry per distinct text. An overflowing bucket is split on its next bit, and the
directory doubles when that exceeds its global depth (Fagin et al., "Extendible Hashing", 1979).
Each bucket's key range is processed by one task, which resolves hash collisions by chaining and byte
comparison, so different texts are never merged.

Duplicates are combined map-side, so even a text that makes up a third of the corpus is shuffled only
once per batch. The ids of the combined duplicates are left out of that shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm.arrays import sizes_to_offsets, chunk_slices
from costloom.llm.frames import ddl_to_arrow_schema, map_texts, materialize_join_side
from costloom.operators.skew import lookup_join
from costloom.runtime import files
from costloom.runtime.concurrency import target_partition_count
from costloom.runtime.scratch import materialize, temporary_folder

BUCKET_BYTES = 512 << 20

# Caps the directory at 16 MB. If a bucket still overflows at this depth, its task spills the sort to disk.
MAX_DEPTH = 22

_ENTRY_SCHEMA = "key bigint, slot int, chain_length int, text binary, n_bytes int, keep_id bigint, group_size bigint"
_ROUTED_SCHEMA = (
    "bucket int, owner int, key bigint, text binary, keep_id bigint, group_size bigint"
)
_ENTRY_OVERHEAD = 40
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Directory:
    """Mapping from each `depth`-bit key prefix to a bucket. A bucket id is a 1 bit followed by the bucket's prefix."""

    cells: np.ndarray = field(default_factory=lambda: np.ones(1, np.int32))

    @property
    def depth(self) -> int:
        return len(self.cells).bit_length() - 1

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        return self.cells[keys.view(np.uint64) >> 1 >> (63 - self.depth)]

    def loaded(self, loads: np.ndarray) -> np.ndarray:
        """Return the buckets with a nonzero load. `loads` holds the bytes per key prefix of at least `depth` bits."""
        return np.unique(self.cells[loads.reshape(len(self.cells), -1).any(axis=1)])

    def split(self, loads: np.ndarray, capacity: int) -> Directory:
        """Split buckets until each fits within `capacity` or covers a single prefix of `loads`."""
        max_depth, offsets, cells = (
            len(loads).bit_length() - 1,
            sizes_to_offsets(loads),
            self.cells,
        )
        while True:
            depth, local_depths = len(cells).bit_length() - 1, np.frexp(cells)[1] - 1
            start, stop = (
                ((cells + step) << (max_depth - local_depths)) - len(loads)
                for step in (0, 1)
            )
            overfull = np.flatnonzero(
                (offsets[stop] - offsets[start] > capacity) & (local_depths < max_depth)
            )
            if not len(overfull):
                return Directory(cells)
            if local_depths[overfull].max() == depth:
                cells = np.repeat(cells, 2)
            else:
                cells = cells.copy()
                cells[overfull] = 2 * cells[overfull] + (
                    overfull >> (depth - local_depths[overfull] - 1) & 1
                )


@dataclass(frozen=True)
class HashIndex:
    """One version of the index, backed by immutable files. `HashIndex(spark)` creates an empty index.

    `pages` maps each non-empty bucket to its folder. Lowering `key_bits` lengthens the collision chains
    but does not change the results.
    """

    spark: SparkSession
    key_bits: int = 64
    directory: Directory = field(default_factory=Directory)
    pages: Mapping[int, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> HashIndex:
        metadata = json.loads(files.read_bytes(spark, f"{folder}/directory.json"))
        return cls(
            spark,
            metadata["key_bits"],
            Directory(np.array(metadata["cells"], np.int32)),
            dict(metadata["pages"]),
        )

    def texts(self) -> DataFrame:
        """Return the deduplicated corpus: each distinct `text` with its `keep_id`, `group_size`, `key` and `slot`."""
        return self._entries(self.pages).select(
            F.col("text").cast("string"), "keep_id", "group_size", "key", "slot"
        )

    def add(
        self, docs: DataFrame, folder: str, bucket_bytes: int = BUCKET_BYTES
    ) -> tuple[HashIndex, DataFrame]:
        """Write the next index version to a new `folder`, and return it with the duplicate group of each row of `docs`.

        Only buckets that receive documents or are split are written; the rest stay in earlier versions' folders.
        The directory file is written last, so any version that can be opened is complete. See `deduplicate`.
        """
        text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
        key = F.shiftleft(F.xxhash64(text), 64 - self.key_bits)
        keyed_docs = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            key.alias("key"),
            text.alias("text"),
        )
        doc_keys = materialize(
            keyed_docs.select("doc_id", "key", F.length("text").alias("n_bytes"))
        )

        directory, has_new_docs, loads = self._make_room(doc_keys, bucket_bytes)
        affected = set(self.directory.loaded(has_new_docs).tolist()) | (
            self.pages.keys() - directory.cells.tolist()
        )
        unchanged_pages = {
            bucket: page
            for bucket, page in self.pages.items()
            if bucket not in affected
        }
        target_buckets = np.setdiff1d(directory.loaded(loads), list(unchanged_pages))
        existing = self._entries(affected & self.pages.keys()).select(
            "key", "text", "keep_id", "group_size"
        )
        combined = keyed_docs.selectExpr(
            "key", "text", "doc_id AS keep_id", "1L AS group_size"
        ).unionByName(existing)
        _write_buckets(combined, directory, target_buckets, f"{folder}/buckets")

        new_pages = {
            bucket: f"{folder}/buckets/bucket={bucket}"
            for bucket in target_buckets.tolist()
        }
        index = replace(self, directory=directory, pages=unchanged_pages | new_pages)
        metadata = {
            "key_bits": self.key_bits,
            "cells": directory.cells.tolist(),
            "pages": list(index.pages.items()),
        }
        files.write_text_atomically(
            self.spark, f"{folder}/directory.json", json.dumps(metadata)
        )
        return index, index._groups(doc_keys, keyed_docs)

    def _entries(self, buckets: Iterable[int]) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(self.pages[bucket] for bucket in buckets)
        )

    def _make_room(
        self, doc_keys: DataFrame, bucket_bytes: int
    ) -> tuple[Directory, np.ndarray, np.ndarray]:
        """Return the resized directory, plus a new-documents flag and projected bytes per fine-grained key prefix."""
        existing = self._entries(self.pages).select(
            "key", "n_bytes", F.lit(0).alias("new")
        )
        sizes = doc_keys.select("key", "n_bytes", F.lit(1).alias("new")).unionByName(
            existing
        )
        sizes = sizes.groupBy("key", "n_bytes").agg(F.max("new").alias("new"))
        sizes = sizes.select(
            _hash_prefix("key", 64, MAX_DEPTH),
            (F.col("n_bytes") + _ENTRY_OVERHEAD).alias("load"),
            "new",
        )
        aggregates = F.sum("load").alias("load"), F.max("new").alias("new")
        prefix_stats = materialize(sizes.groupBy("prefix").agg(*aggregates))
        total_bytes = prefix_stats.agg(F.sum("load")).first()[0] or 0
        # Use smaller buckets for a small corpus so that every core gets a task.
        capacity = min(
            bucket_bytes,
            max(2 * total_bytes // target_partition_count(self.spark), _BATCH_BYTES),
        )
        depth = min(
            MAX_DEPTH,
            max(self.directory.depth, (total_bytes // capacity).bit_length() + 2),
        )
        histogram = (
            prefix_stats.groupBy(_hash_prefix("prefix", MAX_DEPTH, depth))
            .agg(*aggregates)
            .toArrow()
        )
        has_new_docs, loads = np.zeros((2, 1 << depth), np.int64)
        has_new_docs[histogram["prefix"].to_numpy()] = histogram["new"].to_numpy()
        loads[histogram["prefix"].to_numpy()] = histogram["load"].to_numpy()
        return self.directory.split(loads, capacity), has_new_docs, loads

    def _groups(self, doc_keys: DataFrame, keyed_docs: DataFrame) -> DataFrame:
        """Join documents to their duplicate groups by key, comparing text only for keys with hash collisions."""
        entries = self._entries(self.pages).drop("n_bytes")
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        columns = "doc_id", "keep_id", "group_size", is_kept, "key", "slot"
        groups = lookup_join(
            doc_keys, entries.filter("chain_length = 1"), ["key"], "inner"
        ).select(*columns)
        collisions = entries.filter("chain_length > 1")
        if collisions.isEmpty():
            return groups
        colliding_docs = keyed_docs.join(
            materialize_join_side(collisions.select("key")), "key", "left_semi"
        )
        return groups.unionByName(
            lookup_join(colliding_docs, collisions, ["key", "text"], "inner").select(
                *columns
            )
        )


def deduplicate(
    docs: DataFrame, folder: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> tuple[HashIndex, DataFrame]:
    """Index `docs` in a new `folder` (temporary by default), and return the index and the duplicate groups.

    The groups have one row per input row: `doc_id`, the largest id among identical texts (`keep_id`), their
    count (`group_size`), whether this row has that id (`kept`), and its index entry's `key` and `slot`.

    Texts are compared byte for byte at any length, and null is treated as empty. Duplicate rows are each
    counted and returned with the same result. A row with a null id is kept only if all ids in its group
    are null. Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    return HashIndex(spark).add(docs, folder or temporary_folder(spark), bucket_bytes)


def _hash_prefix(col_name: str, bits: int, depth: int) -> Column:
    return F.shiftrightunsigned(col_name, bits - depth).alias("prefix")


def _write_buckets(
    df: DataFrame, directory: Directory, owned: np.ndarray, path: str
) -> None:
    routed = map_texts(
        df,
        partial(_combine_and_route, directory=directory, owned=owned),
        _ROUTED_SCHEMA,
        _BATCH_BYTES,
    )
    partitioned = (
        routed.repartitionById(max(len(owned), 1), "owner")
        .sortWithinPartitions("key")
        .drop("owner")
    )
    schema = f"bucket int, {_ENTRY_SCHEMA}"
    entries = partitioned.mapInArrow(
        partial(_build_range_entries, schema=ddl_to_arrow_schema(schema)), schema
    )
    entries.write.partitionBy("bucket").parquet(path, compression="zstd")


def _combine_and_route(
    batch: pa.RecordBatch, directory: Directory, owned: np.ndarray
) -> dict:
    grouped = pa.table(batch).group_by(["key", "text"], use_threads=False)
    combined = grouped.aggregate([("keep_id", "max"), ("group_size", "sum")])
    combined = combined.rename_columns(
        {"keep_id_max": "keep_id", "group_size_sum": "group_size"}
    )
    buckets = directory.buckets_of(combined["key"].to_numpy())
    columns = {name: combined[name].combine_chunks() for name in combined.column_names}
    return {"bucket": buckets, "owner": np.searchsorted(owned, buckets), **columns}


def _build_range_entries(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Build index entries from a key range's rows, sorted by key, streaming one collision chain at a time."""
    rows = (
        row
        for batch in batches
        for chunk in chunk_slices(batch["text"])
        for row in batch[chunk].to_pylist()
    )
    entries, buffered_bytes = [], 0
    for _, key_rows in groupby(rows, itemgetter("key")):
        chain = _build_collision_chain(key_rows)
        for slot, entry in enumerate(chain):
            entries.append(
                entry
                | {
                    "slot": slot,
                    "chain_length": len(chain),
                    "n_bytes": len(entry["text"]),
                }
            )
            buffered_bytes += len(entry["text"]) + _ENTRY_OVERHEAD
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(entries, schema)
            entries, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(entries, schema)


def _build_collision_chain(rows: Iterable[dict]) -> list[dict]:
    """Merge one key's rows into one entry per distinct text, sorted by bytes so slots are stable across retries."""
    chain = []
    for row in rows:
        entry = next((entry for entry in chain if entry["text"] == row["text"]), None)
        if entry is None:
            chain.append(row)
        else:
            entry["group_size"] += row["group_size"]
            entry["keep_id"] = max(
                {entry["keep_id"], row["keep_id"]} - {None}, default=None
            )
    return sorted(chain, key=itemgetter("text"))
