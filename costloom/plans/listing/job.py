"""Build listings for the products that the next reconciliation will add, without modifying any catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.plans.listing.rows import (
    get_quarantined_rows,
    validate_sale_prices,
    write_listings,
)
from costloom.plans.reconcile.pending import pending_reconciliation_for_listings
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch
from costloom.sources.tables import Tables
from costloom.sources.template import DEFAULT_LAYOUT, TemplateLayout

LISTING = "listing"


@frees_scratch
def stage_listings(
    tables: Tables,
    workspace: Workspace,
    layout: TemplateLayout = DEFAULT_LAYOUT,
    *,
    strict: bool = False,
) -> Run:
    """Write listings and quarantined rows. With `strict`, an unparseable price fails the run before any write."""
    tables.validate("purchases", "tenants", "cost_catalogue", "job_watermarks")
    reconciliation = pending_reconciliation_for_listings(tables)
    if strict:
        validate_sale_prices(reconciliation.new_products())
    run = workspace.log(LISTING).begin()
    write_listings(run, reconciliation.with_skus().new_products(), layout)
    return run


def listing_upload_job(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write and return a listing for each product bought for the first time, priced with the markup."""
    run = stage_listings(
        Tables(spark, folder), Workspace.fresh(spark, LISTING), strict=strict
    )
    return run.commit().read("listings")


def listing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the new products that cannot be listed because their sale price is unparseable."""
    quarantined = get_quarantined_rows(
        pending_reconciliation_for_listings(Tables(spark, folder)).new_products()
    )
    return Workspace.fresh(spark, "listing-quarantine").publish(
        "quarantine", quarantined
    )
