"""Ingest fetched sheets of any layout into a single table of raw string cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.layers import LayeredTable
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sources import csv_files
from costloom.sources.tables import PURCHASE_CELLS, Tables

INGEST = "sheet_ingest"

FILES = LayeredTable("files", by_tenant=True)


def parse_new_files(sheet_files: DataFrame, run: Run) -> DataFrame:
    """Deduplicate and parse the files that no earlier run of the job has registered."""
    if run.previous:
        new_files = FILES.unseen(
            materialize(sheet_files.select("file_id", "tenant_id")), ["file_id"], run
        )
        sheet_files = sheet_files.join(materialize(new_files), "file_id", "left_semi")
    return materialize(
        csv_files.parse(csv_files.deduplicate_files(sheet_files, "file_id"))
    )


def register_files(sheets: DataFrame, run: Run) -> None:
    """Register all `sheets` in FILES, and write invalid ones to `quarantine` with their status and full body."""
    metadata_columns = ("file_id", "tenant_id", "fetched_at", "status")
    FILES.add(sheets.select(*metadata_columns), run)
    run.write(
        "quarantine",
        sheets.filter(~csv_files.is_valid_file()).select(*metadata_columns, "body"),
    )


@frees_scratch
def stage_ingest(tables: Tables, workspace: Workspace) -> Run:
    """Append the `records` of new valid files and quarantine new invalid ones. Registered files are skipped."""
    tables.validate("sheet_files")
    run = workspace.log(INGEST).begin()
    sheets = parse_new_files(tables.read("sheet_files"), run)
    run_concurrently(
        tables.spark,
        lambda: run.write("records", csv_files.extract_purchase_records(sheets)),
        lambda: register_files(sheets, run),
    )
    return run


def sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every valid fetched sheet and return its records with their position and ten raw cells."""
    run = stage_ingest(
        Tables(spark, folder), Workspace.fresh(spark, "sheet-ingest")
    ).commit()
    return run.log.read_all("records").select(
        "file_id", "record_no", "tenant_id", *PURCHASE_CELLS
    )
