"""Exactly-once processing of streaming micro-batches."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from costloom.runtime import files
from costloom.runtime.runs import Run, RunLog
from costloom.runtime.scratch import scratch_scope
from costloom.sources.registry import get_eligible_tenants
from costloom.sources.tables import Tables
from costloom.sources.watermarks import (
    WATERMARK_FIELD,
    stored_watermark,
    read_pending_purchases,
)


def build_idempotent_writer(
    stream: DataFrame, log: RunLog, process_batch: Callable[[DataFrame, Run], object]
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch as one run of `log`.

    Spark replays the last batch after a failure. If its run was already committed, it is not applied again.
    """
    if log.has(1) and not files.exists(log.spark, get_checkpoint_path(log)):
        raise RuntimeError(
            f"{log.state} has commits but no checkpoint; new batches would pass for replayed ones"
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        run = log.begin(batch_id=batch_id)
        if batch_id == run.number - 1:
            with scratch_scope(log.spark):
                process_batch(batch, run)
            run.commit()
        elif batch_id == run.number - 2:
            # Already committed, but stateful operators must still process the rows to rebuild their state.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"batch {batch_id} does not follow the {run.number - 1} commits in {log.state}"
            )

    return stream.writeStream.option(
        "checkpointLocation", get_checkpoint_path(log)
    ).foreachBatch(handle_batch)


def get_checkpoint_path(log: RunLog) -> str:
    return f"{log.state}/checkpoint"


def filter_pending_by_initial_snapshot(
    purchases: DataFrame, tables: Tables, job: str, log: RunLog
) -> DataFrame:
    """Filter to purchases pending for `job`, using the tenant registry and watermark as of the stream's first start.

    Both are snapshotted then, so later changes can't cause a restarted stream to consume a row without emitting it.
    """
    snapshot_path = f"{log.state}/start.json"
    if not files.exists(log.spark, snapshot_path):
        tables.validate("tenants", "job_watermarks")
        registry_path = files.ManagedFolder(log.spark, f"{log.state}/tenants").path
        get_eligible_tenants(tables.read("tenants"), job).write.parquet(registry_path)
        snapshot = {
            "tenants": registry_path,
            WATERMARK_FIELD: stored_watermark(tables, job).isoformat(),
        }
        files.write_text_atomically(log.spark, snapshot_path, json.dumps(snapshot))
    snapshot = json.loads(files.read_bytes(log.spark, snapshot_path))
    snapshot_tables = tables.using(purchases=purchases, tenants=snapshot["tenants"])
    return read_pending_purchases(
        snapshot_tables, job, dt.date.fromisoformat(snapshot[WATERMARK_FIELD])
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the writers until all available data is processed, then stop."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
