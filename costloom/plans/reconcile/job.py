"""The reconcile job.

Each run writes a full `catalogue` snapshot (new entries follow existing ones when sorted by `added_in` and
`entry_id`), the `reports` (partitioned into new products, completed updates, suggested updates and
unchanged rows) and the listings. The watermark advances to the latest purchase date seen, including
restocks. It is committed atomically with the catalogue, so the two stay consistent.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.errors import InputError
from costloom.functions.dates import date_literal
from costloom.operators.reconciliation import (
    ACTUAL,
    BATCH_TEXTS,
    NEW,
    NOOP,
    POTENTIAL,
    Reconciliation,
    entry_origin,
    reconcile,
    materialize_batch,
)
from costloom.plans.listing.rows import validate_sale_prices, write_listings
from costloom.plans.options import JobOptions
from costloom.plans.reconcile.reports import build_report_lines
from costloom.plans.reconcile.versions import (
    CATALOGUE,
    TENANT_WATERMARKS,
    begin_version,
    read_state_table,
    write_state_table,
    read_previous_catalogue,
)
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sources import typed
from costloom.sources.registry import RECONCILE, get_eligible_tenants
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.sources.watermarks import (
    WATERMARK_FIELD,
    read_purchases_since_tenant_watermarks,
    resolve_starting_watermark,
    read_pending_purchases,
)

logger = logging.getLogger(__name__)

RECONCILE_INPUTS = (
    "purchases",
    "tenants",
    "cost_catalogue",
    "job_watermarks",
    "template_cells",
)

REPORT_BY_KIND = {
    NEW: "new_products",
    ACTUAL: "completed_updates",
    POTENTIAL: "suggested_updates",
    NOOP: "unchanged",
}


@frees_scratch
def stage_reconcile(tables: Tables, workspace: Workspace, options: JobOptions) -> Run:
    """Stage all outputs of a reconcile run. They take effect only when the run is committed."""
    tables.validate(*RECONCILE_INPUTS)
    run = begin_version(workspace, RECONCILE, options.label)
    _, since, catalogue, layout = run_concurrently(
        tables.spark,
        lambda: _require_tenant_with_sheet(tables),
        lambda: resolve_starting_watermark(tables, RECONCILE, run),
        lambda: read_previous_catalogue(tables, run),
        lambda: options.layout(tables) if options.listings else None,
    )
    batch = materialize_batch(
        _read_pending_purchases(tables, since, run), "day", *BATCH_TEXTS
    )
    pending = reconcile(
        typed.filter_with_product_key(batch) if options.identified_only else batch,
        catalogue,
    )
    if options.strict:
        validate_sale_prices(pending.new_products())
    advance_watermark = (
        _advance_tenant_watermarks if options.tenant_watermarks else advance_shared_mark
    )
    reconciliation, _ = run_concurrently(
        tables.spark, pending.with_skus, lambda: advance_watermark(run, batch, since)
    )
    if run.facts[WATERMARK_FIELD] > options.today.isoformat():
        logger.warning(
            "a purchase dated %s moves the shared watermark into the future",
            run.facts[WATERMARK_FIELD],
        )
    write_tasks = [
        lambda: run.write(CATALOGUE, reconciliation.catalogue_after(run.number)),
        lambda: write_reports(run, reconciliation),
    ]
    if layout:
        run.facts["template_id"] = layout.template_id
        write_tasks.append(
            lambda: write_listings(run, reconciliation.new_products(), layout)
        )
    run_concurrently(tables.spark, *write_tasks)
    return run


def _require_tenant_with_sheet(tables: Tables) -> None:
    if get_eligible_tenants(tables.read("tenants"), RECONCILE).isEmpty():
        raise InputError("no tenant has a sheet")


def write_reports(run: Run, reconciliation: Reconciliation) -> None:
    report_name = F.coalesce(
        *(F.when(F.col("kind") == kind, name) for kind, name in REPORT_BY_KIND.items())
    )
    run.write(
        "reports",
        build_report_lines(reconciliation).withColumn("report", report_name),
        partition_by=["report"],
    )


def _read_pending_purchases(tables: Tables, since: dt.date, run: Run) -> DataFrame:
    """Read purchases dated on or after the shared watermark or the tenant's watermark, whichever is later."""
    watermarks = read_state_table(run, TENANT_WATERMARKS)
    if watermarks is None:
        return read_pending_purchases(tables, RECONCILE, since)
    tenant_watermarks = get_eligible_tenants(tables.read("tenants"), RECONCILE).join(
        watermarks, "tenant_id", "left"
    )
    start_dates = tenant_watermarks.select(
        "tenant_id", F.greatest("mark", date_literal(since)).alias("since")
    )
    return read_purchases_since_tenant_watermarks(tables, materialize(start_dates))


def advance_shared_mark(run: Run, waiting: DataFrame, since: dt.date) -> None:
    max_date = waiting.agg(F.max("day")).first()[0]
    run.facts[WATERMARK_FIELD] = (max_date or since).isoformat()


def _advance_tenant_watermarks(run: Run, waiting: DataFrame, since: dt.date) -> None:
    """Advance each tenant's watermark. The shared one is left unchanged as the default for tenants with none."""
    watermarks = waiting.select("tenant_id", F.col("day").alias("mark"))
    previous_watermarks = read_state_table(run, TENANT_WATERMARKS)
    if previous_watermarks is not None:
        watermarks = watermarks.unionByName(previous_watermarks)
    write_state_table(
        run,
        TENANT_WATERMARKS,
        watermarks.groupBy("tenant_id").agg(F.max("mark").alias("mark")),
    )
    run.facts[WATERMARK_FIELD] = since.isoformat()


def reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reconcile job and return the published catalogue, including existing and new entries."""
    run = stage_reconcile(
        Tables(spark, folder), Workspace.fresh(spark, RECONCILE), JobOptions()
    ).commit()
    return run.read(CATALOGUE).select(
        *entry_origin(),
        *PRODUCT_KEY,
        "sku",
        "title",
        "labels",
        "cost",
        "vat_category",
        "hide",
        "marketplace",
    )
