"""Validate listing template versions and map listings to cells in the current version."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators.running import with_row_number
from costloom.plans.listing.rows import build_listing_rows, write_listing_files
from costloom.plans.reconcile.pending import pending_reconciliation_for_listings
from costloom.runtime.runs import Workspace
from costloom.sources.tables import Tables
from costloom.sources.template import (
    LISTING_HEADERS,
    TemplateLayout,
    get_current_layout,
    summarize_template_versions,
)

logger = logging.getLogger(__name__)

_CELL_SCHEMA = (
    "tenant_id bigint, row_no bigint, col_no int, purchase_id bigint, cell_text string"
)


def template_check(spark: SparkSession, folder: str) -> DataFrame:
    """Locate the nine named listing columns in each template version and report whether it is usable."""
    header_positions = (
        F.struct(F.lit(header).alias("header"), F.col(name).alias("col_no"))
        for name, header in LISTING_HEADERS.items()
    )
    versions = summarize_template_versions(Tables(spark, folder).read("template_cells"))
    return versions.select(
        "template_id", F.inline(F.array(*header_positions)), "width", "usable"
    )


def build_listing_cells(listings: DataFrame, layout: TemplateLayout) -> DataFrame:
    """Explode each tenant's listings into one row per cell, positioned below the template's last row."""
    cells = (
        F.struct(
            F.lit(col_no).alias("col_no"),
            F.col("purchase_id"),
            F.col(name).alias("cell_text"),
        )
        for col_no, name in layout.values.items()
    )
    numbered = with_row_number(listings, "place", ["tenant_id"], ["purchase_id"])
    row_no = F.col("place") + layout.last_row
    return numbered.select(
        "tenant_id", row_no.alias("row_no"), F.inline(F.array(*cells))
    )


def listing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Write each tenant's listings in the latest template's layout and return the populated cells.

    SKUs are written to the files but are null in the returned cells, so results can be compared regardless
    of the assigned SKUs. If the template is unusable, nothing is written and the result is empty.
    """
    tables = Tables(spark, folder)
    layout = get_current_layout(tables.read("template_cells"))
    if layout is None:
        logger.warning(
            "the newest listing template is unusable; no listings were placed"
        )
        return spark.createDataFrame([], _CELL_SCHEMA)
    listings = build_listing_rows(
        pending_reconciliation_for_listings(tables).with_skus().new_products()
    )
    run = (
        Workspace.fresh(spark, "listing-cells")
        .log("listing_files")
        .begin(template_id=layout.template_id)
    )
    write_listing_files(run, listings, layout)
    run.commit()
    return build_listing_cells(
        listings.withColumn("seller_sku", F.lit(None).cast("string")), layout
    )
