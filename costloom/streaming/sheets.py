"""Extract a stream of new rows from successive full snapshots of sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costloom.plans.sheets.diff import fingerprint_records
from costloom.plans.sheets.ingest import parse_new_files, register_files
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.layers import LayeredTable
from costloom.runtime.runs import Run, RunLog, Workspace
from costloom.runtime.scratch import materialize
from costloom.sources.tables import PURCHASE_CELLS, Tables
from costloom.streaming.arrivals import replay
from costloom.streaming.batches import build_idempotent_writer, run_available_now

NEW_ROWS = LayeredTable("new_rows", by_tenant=True)

_ROW_KEY = ["fingerprint", "tenant_id", "occurrence"]


def _append_new_rows(batch: DataFrame, run: Run) -> None:
    sheets = parse_new_files(batch, run)
    earliest_record = F.min_by(
        F.struct("file_id", "record_no", *PURCHASE_CELLS), "file_id"
    )
    deduplicated = (
        fingerprint_records(sheets)
        .groupBy(_ROW_KEY)
        .agg(earliest_record.alias("record"))
        .select(*_ROW_KEY, "record.*")
    )
    new_rows = NEW_ROWS.unseen(materialize(deduplicated), _ROW_KEY, run)
    run_concurrently(
        run.log.spark,
        lambda: NEW_ROWS.add(new_rows, run),
        lambda: register_files(sheets, run),
    )


def extract_new_rows(sheet_files: DataFrame, log: RunLog) -> DataStreamWriter:
    """Append to NEW_ROWS each record absent from the tenant's earlier snapshots, regardless of its date.

    Files must arrive in id order. The nth occurrence of a row is new the first time a single file contains
    n copies; a row that is deleted and later restored is not new. Invalid files go to `quarantine`.
    """
    return build_idempotent_writer(sheet_files, log, _append_new_rows)


def stream_sheet_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate successive sheet snapshots into a stream of previously unseen rows, and return those rows."""
    log = Workspace.fresh(spark, "stream").log("sheet_new_rows")
    for sheet_files in replay(Tables(spark, data_dir), "sheet_files", "file_id"):
        run_available_now(extract_new_rows(sheet_files, log))
    new_rows = NEW_ROWS.as_of(log.latest())
    return new_rows.select(
        "file_id", "record_no", "tenant_id", "occurrence", "date_text", "asin", "cogs"
    )
