"""Reconcile each tenant's latest fetched sheet against its uploaded catalogue file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.errors import InvalidTemplateError
from costloom.functions import csv_text
from costloom.functions.dates import date_literal
from costloom.operators.reconciliation import (
    BATCH_TEXTS,
    NOOP,
    reconcile,
    materialize_batch,
)
from costloom.operators.running import with_row_number
from costloom.plans.listing.rows import validate_sale_prices, write_listings
from costloom.plans.options import JobOptions
from costloom.plans.reconcile.job import advance_shared_mark, write_reports
from costloom.plans.reconcile.versions import CATALOGUE, LAYOUTS, write_state_table
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sinks.text_files import write_custom_layout_csv
from costloom.sources import csv_files, typed
from costloom.sources.catalogue_files import (
    CATALOGUE_HEADERS,
    FILE_KEY,
    CatalogueFiles,
    select_catalogue_columns,
    catalogue_uploads,
    layouts,
)
from costloom.sources.registry import RECONCILE, get_eligible_tenants, skip_reason
from costloom.sources.tables import PURCHASE_HEADERS, Tables
from costloom.sources.watermarks import (
    WATERMARK_FIELD,
    hold_tenant_watermarks,
    resolve_starting_watermark,
    stored_watermark,
    with_tenant_watermark,
)

logger = logging.getLogger(__name__)

RECONCILE_FROM_FILES = "reconcile_from_files"
FILES_TO_LISTINGS = "files_to_listings"

_REQUIRED_CELLS = ("date_text", "item_name", "asin", "cogs", "sale_price")

_CHANGES_SCHEMA = (
    "tenant_id bigint, record_no bigint, kind string, asin string, sku string, item_name string, "
    "old_cost double, new_cost double, price string, listing_row bigint, next_watermark date"
)


def _latest_sheets(tables: Tables) -> DataFrame:
    return materialize(
        csv_files.parse(
            csv_files.latest_per_tenant(tables.read("sheet_files"), "file_id")
        )
    )


def _tenants_with_skip_reason(
    tenants: DataFrame, sheets: DataFrame, catalogues: DataFrame
) -> DataFrame:
    """Return each registered tenant with its skip `reason`, null if it is eligible and both files are valid."""
    has_missing_headers = (
        csv_text.absent_headers(
            "headers", [PURCHASE_HEADERS[name] for name in _REQUIRED_CELLS]
        )
        != ""
    )
    reason = F.coalesce(
        skip_reason(RECONCILE),
        F.when(F.isnull("file_id"), csv_files.NO_SHEET_FILE).otherwise(
            F.col("sheet_problem")
        ),
        F.when(F.isnull("source_id"), "no_upload").otherwise(F.col("upload_problem")),
    )
    checked_sheets = sheets.select(
        "tenant_id",
        "file_id",
        csv_files.sheet_problem(has_missing_headers).alias("sheet_problem"),
    )
    checked_uploads = catalogues.select(
        "tenant_id", *FILE_KEY, csv_files.upload_problem().alias("upload_problem")
    )
    joined = tenants.join(checked_sheets, "tenant_id", "left").join(
        checked_uploads, "tenant_id", "left"
    )
    return joined.select("tenant_id", "file_id", *FILE_KEY, reason.alias("reason"))


def _pending_records(sheets: DataFrame) -> DataFrame:
    """Return the typed purchase records dated on or after each sheet's `since` watermark."""
    records = typed.type_purchases(
        csv_files.extract_purchase_records(sheets, keep=["since"]), having=["day"]
    )
    return records.filter("day >= since").withColumnRenamed("record_no", "purchase_id")


def _write_catalogue_files(
    run: Run, entries: DataFrame, tenant_headers: DataFrame
) -> None:
    """Write each tenant's catalogue as CSV with its original columns, followed by any missing standard ones."""
    missing_headers = F.array_except(F.lit(list(CATALOGUE_HEADERS.values())), "headers")
    headers = materialize(
        tenant_headers.select(
            "tenant_id", F.concat("headers", missing_headers).alias("headers")
        )
    )
    values = {
        header: F.col(name).cast("string") for name, header in CATALOGUE_HEADERS.items()
    }
    records = entries.join(headers, "tenant_id").withColumn(
        "cells", csv_text.replace_cells("headers", "cells", values)
    )
    write_custom_layout_csv(
        run, "catalogues", headers, records, "tenant_id", order=["added_in", "entry_id"]
    )


@frees_scratch
def stage_reconcile_from_files(
    tables: Tables, workspace: Workspace, options: JobOptions
) -> Run:
    """Write `events`, `tenants` (with skip reasons) and `catalogues` (one CSV per tenant).

    This is a preview of `stage_files_to_listings`: it uses each tenant's latest upload with no fallback to
    an earlier valid one, writes no listings, and reads the watermark without advancing it.
    """
    tables.validate("sheet_files", "uploads", "tenants", "job_watermarks")
    raw_uploads = catalogue_uploads(tables.read("uploads"))
    since, sheets, uploads = run_concurrently(
        tables.spark,
        lambda: stored_watermark(tables, RECONCILE),
        lambda: _latest_sheets(tables),
        lambda: CatalogueFiles(
            materialize(
                csv_files.parse_uploads(
                    csv_files.latest_per_tenant(raw_uploads, "upload_id")
                )
            )
        ),
    )
    run = workspace.log(RECONCILE_FROM_FILES).begin(
        label=options.label, started_from=since.isoformat()
    )
    ready_tenants = run.write(
        "tenants",
        _tenants_with_skip_reason(tables.read("tenants"), sheets, uploads.checked()),
    ).filter("reason IS NULL")
    sheets, catalogues = (
        files.join(ready_tenants, "tenant_id", "left_semi")
        for files in (sheets, uploads.checked())
    )
    batch, entries = run_concurrently(
        tables.spark,
        lambda: materialize_batch(
            _pending_records(sheets.withColumn("since", date_literal(since))),
            "item_name",
        ),
        lambda: materialize(uploads.entries(catalogues)),
    )
    reconciliation = reconcile(batch, entries).with_skus()
    events = reconciliation.events().selectExpr(
        "tenant_id",
        "purchase_id AS record_no",
        "asin",
        "kind",
        "old_cost",
        "new_cost",
        "sku",
    )
    run_concurrently(
        tables.spark,
        lambda: run.write("events", events),
        lambda: _write_catalogue_files(
            run, reconciliation.catalogue_after(), catalogues
        ),
    )
    return run


def reconcile_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile fetched sheets against uploaded catalogues and return the event `kind` of each pending record."""
    run = stage_reconcile_from_files(
        Tables(spark, folder),
        Workspace.fresh(spark, RECONCILE_FROM_FILES),
        JobOptions(),
    )
    return run.commit().read("events").drop("sku")


@frees_scratch
def stage_files_to_listings(
    tables: Tables, workspace: Workspace, options: JobOptions
) -> Run:
    """Write all reconcile outputs from each tenant's latest sheet and latest valid catalogue file.

    `catalogues` holds each updated catalogue as CSV in the tenant's column layout, `tenants` the skip
    reasons, and `rejected` the invalid catalogue files. The shared watermark advances, but a skipped tenant
    keeps its starting watermark so that its pending rows are processed once its files are valid.
    """
    tables.validate("sheet_files", "tenants", "job_watermarks", "template_cells")
    layout = options.layout(tables)
    tenants = tables.read("tenants")
    run = workspace.log(FILES_TO_LISTINGS).begin(
        label=options.label, template_rows=layout.last_row
    )
    since, sheets, catalogue_files = run_concurrently(
        tables.spark,
        lambda: resolve_starting_watermark(tables, RECONCILE, run),
        lambda: _latest_sheets(tables),
        lambda: CatalogueFiles.read(tables),
    )
    ready_tenants = run.write(
        "tenants",
        _tenants_with_skip_reason(tenants, sheets, catalogue_files.last_valid()),
    ).filter("reason IS NULL")
    sheets = with_tenant_watermark(
        sheets.join(ready_tenants, "tenant_id", "left_semi"), run, since
    )
    selected_files = catalogue_files.valid().join(ready_tenants, FILE_KEY, "left_semi")
    batch, entries = run_concurrently(
        tables.spark,
        lambda: materialize_batch(_pending_records(sheets), "day", *BATCH_TEXTS),
        lambda: materialize(catalogue_files.entries(selected_files)),
    )
    reconciliation = reconcile(
        typed.filter_with_product_key(batch) if options.identified_only else batch,
        entries,
    ).with_skus()
    if options.strict:
        validate_sale_prices(reconciliation.new_products())
    updated_catalogue = reconciliation.catalogue_after(run.number)
    run_concurrently(
        tables.spark,
        lambda: run.write(CATALOGUE, select_catalogue_columns(updated_catalogue)),
        lambda: _write_catalogue_files(
            run,
            updated_catalogue,
            write_state_table(run, LAYOUTS, layouts(selected_files, entries)),
        ),
        lambda: write_reports(run, reconciliation),
        lambda: write_listings(
            run, reconciliation.new_products(), layout, ready_tenants
        ),
        lambda: run.write("rejected", catalogue_files.rejected()),
        lambda: hold_tenant_watermarks(
            get_eligible_tenants(tenants, RECONCILE).join(
                ready_tenants, "tenant_id", "left_anti"
            ),
            run,
            since,
        ),
        lambda: advance_shared_mark(run, batch, since),
    )
    return run


def files_to_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build catalogues, listings and reports from the tenants' files and return all events except no-ops.

    Each listable new product includes its `price` and its row number in the tenant's populated template.
    If the template is invalid, nothing is written and the result is empty.
    """
    try:
        run = stage_files_to_listings(
            Tables(spark, folder),
            Workspace.fresh(spark, FILES_TO_LISTINGS),
            JobOptions(),
        )
    except InvalidTemplateError as exc:
        logger.warning("%s; nothing was reconciled", exc)
        return spark.createDataFrame([], _CHANGES_SCHEMA)
    listings = run.commit().read("listings").select("tenant_id", "purchase_id", "price")
    numbered_listings = with_row_number(
        listings, "place", ["tenant_id"], ["purchase_id"]
    )
    changes = (
        run.read("reports")
        .filter(F.col("kind") != NOOP)
        .join(numbered_listings, ["purchase_id", "tenant_id"], "left")
    )
    return changes.select(
        "tenant_id",
        F.col("purchase_id").alias("record_no"),
        *("kind", "asin", "sku", "item_name", "old_cost", "new_cost", "price"),
        (F.col("place") + run.facts["template_rows"]).alias("listing_row"),
        F.lit(run.facts[WATERMARK_FIELD]).cast("date").alias("next_watermark"),
    )
