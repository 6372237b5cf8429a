"""Replace stored catalogues with tenant uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators.running import with_row_number
from costloom.plans.reconcile.versions import (
    CATALOGUE,
    LAST_FILE_ID_FIELDS,
    LAYOUTS,
    begin_version,
    read_state_table,
    write_state_table,
    read_previous_catalogue,
)
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sources.catalogue_files import (
    FILE_KEY,
    KNOWN_HEADERS,
    CUSTOM_CELLS,
    UPLOAD,
    UPLOAD_ORDER,
    WORKBOOK,
    CatalogueFiles,
    select_catalogue_columns,
    available_sources,
    layouts,
)
from costloom.sources.tables import Tables


@frees_scratch
def stage_uploaded_catalogues(
    tables: Tables, workspace: Workspace, sources: Sequence[str] | None = None
) -> Run:
    """Write a catalogue version in which each tenant's latest valid file replaces all its entries.

    Custom columns are preserved, and the `applied` and `rejected` tables list the files. Files processed by an
    earlier run are skipped, so reruns are idempotent and never undo an intervening reconciliation.
    Files are ordered by id for a single source, and by upload time when both sources are read.
    """
    sources = sources or available_sources(tables)
    tables.validate("cost_catalogue")
    run = begin_version(workspace, "upload")
    last_file_ids = {
        source: run.facts[field]
        for source, field in LAST_FILE_ID_FIELDS.items()
        if field in run.facts
    }
    files = CatalogueFiles.read(tables, sources, last_file_ids)

    def replace_catalogues() -> None:
        applied_files = run.write(
            "applied", files.last_valid(UPLOAD_ORDER if len(sources) > 1 else FILE_KEY)
        )
        entries = materialize(files.entries(applied_files).drop("cells"))
        tenant_layouts, previous_layouts = layouts(
            applied_files, entries
        ), read_state_table(run, LAYOUTS)
        if previous_layouts is not None:
            tenant_layouts = tenant_layouts.unionByName(
                previous_layouts.join(applied_files, "tenant_id", "left_anti")
            )
        unchanged_entries = read_previous_catalogue(tables, run).join(
            applied_files, "tenant_id", "left_anti"
        )
        run_concurrently(
            tables.spark,
            lambda: run.write(
                CATALOGUE,
                unchanged_entries.unionByName(
                    select_catalogue_columns(entries), allowMissingColumns=True
                ),
            ),
            lambda: write_state_table(run, LAYOUTS, tenant_layouts),
        )

    def record_processed_files() -> None:
        run.write("rejected", files.rejected())
        max_file_ids = (
            files.checked().groupBy("source").agg(F.max("source_id")).collect()
        )
        run.facts.update(
            {
                LAST_FILE_ID_FIELDS[source]: source_id
                for source, source_id in max_file_ids
            }
        )

    run_concurrently(tables.spark, replace_catalogues, record_processed_files)
    return run


def _replace_catalogue_from_source(
    source: str, tables: Tables, *columns: str
) -> DataFrame:
    """Apply one source's files and return the catalogue, numbered per tenant, with any applied file's `source_id`."""
    run = stage_uploaded_catalogues(
        tables, Workspace.fresh(tables.spark, "catalogue-upload"), [source]
    ).commit()
    entries = run.read(CATALOGUE).select("tenant_id", "entry_id", *columns)
    numbered_entries = with_row_number(entries, "entry_no", ["tenant_id"], ["entry_id"])
    return numbered_entries.join(
        run.read("applied").select("tenant_id", "source_id"), "tenant_id", "left"
    )


def catalogue_upload_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the valid catalogue uploads and return the resulting catalogue, numbered per tenant."""
    columns = ("asin", "sku", "title", "cost")
    origin = F.when(F.isnull("source_id"), "stored").otherwise("upload")
    entries = _replace_catalogue_from_source(UPLOAD, Tables(spark, folder), *columns)
    return entries.select("tenant_id", "entry_no", origin.alias("origin"), *columns)


def catalogue_workbook_import(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the valid catalogue workbooks and return the resulting catalogue, including custom cells."""
    custom_cells = F.transform(
        CUSTOM_CELLS, lambda cell: F.concat_ws("=", cell.header, cell.text)
    )
    return _replace_catalogue_from_source(
        WORKBOOK, Tables(spark, folder), *KNOWN_HEADERS, CUSTOM_CELLS
    ).select(
        "tenant_id",
        "entry_no",
        F.col("source_id").alias("workbook_id"),
        *KNOWN_HEADERS,
        F.coalesce(custom_cells, F.array()).alias(CUSTOM_CELLS),
    )
