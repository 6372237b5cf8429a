"""Export each tenant's reconciled catalogue as a workbook in the layout it was uploaded in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import csv_text
from costloom.operators.reconciliation import reconcile, materialize_batch
from costloom.plans.delivery.workbooks import (
    CATALOGUE_WORKBOOKS,
    write_catalogue_workbooks,
)
from costloom.plans.reconcile.versions import CATALOGUE, LAYOUTS
from costloom.runtime.concurrency import target_partition_count, run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sinks.direct import Target, index_table_name
from costloom.sources.catalogue_files import (
    CATALOGUE_HEADERS,
    CatalogueFiles,
    select_catalogue_columns,
    layouts,
)
from costloom.sources.registry import RECONCILE, filter_by_eligible_tenants
from costloom.sources.tables import Tables
from costloom.sources.watermarks import read_purchases_since, stored_watermark
from costloom.sources.workbook_files import read_first_tab_rows

ROUND_TRIP = "round_trip"


@frees_scratch
def stage_round_trip(tables: Tables, workspace: Workspace) -> Run:
    """Merge pending purchases into each tenant's latest valid catalogue file and write the result as a workbook.

    Also writes the `catalogue` table and a `rejected` table of invalid files. The watermark is read but
    not advanced, because it is up to the tenant to re-upload the workbook.
    """
    tables.validate("purchases", "tenants", "job_watermarks")
    watermark, files = run_concurrently(
        tables.spark,
        lambda: stored_watermark(tables, RECONCILE),
        lambda: CatalogueFiles.read(tables),
    )
    run = workspace.log(ROUND_TRIP).begin(started_from=watermark.isoformat())
    applied_files = run.write(
        "applied",
        filter_by_eligible_tenants(
            files.last_valid(), tables.read("tenants"), RECONCILE
        ),
    )
    batch, entries, _ = run_concurrently(
        tables.spark,
        lambda: materialize_batch(
            read_purchases_since(tables, watermark).join(
                applied_files, "tenant_id", "left_semi"
            ),
            "item_name",
        ),
        lambda: materialize(files.entries(applied_files).drop("cells")),
        lambda: run.write("rejected", files.rejected()),
    )
    catalogue, tenant_layouts = run_concurrently(
        tables.spark,
        lambda: run.write(
            CATALOGUE,
            reconcile(batch, select_catalogue_columns(entries))
            .with_skus()
            .catalogue_after(run.number),
        ),
        lambda: run.write(LAYOUTS, layouts(applied_files, entries)),
    )
    write_catalogue_workbooks(run, applied_files, catalogue, tenant_layouts)
    return run


def catalogue_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each tenant's catalogue file, write it as a workbook, and return the cells read back from it.

    Newly generated SKUs are written to the workbooks but are null in the returned cells, so that
    results are comparable regardless of which SKUs were assigned.
    """
    run = stage_round_trip(
        Tables(spark, folder), Workspace.fresh(spark, ROUND_TRIP)
    ).commit()
    workbook_index = run.read(index_table_name(CATALOGUE_WORKBOOKS)).select(
        "tenant_id", "first_place", "location"
    )
    load_file = Target.create(spark, run.path(CATALOGUE_WORKBOOKS)).load
    rows = read_first_tab_rows(
        workbook_index.repartition(target_partition_count(spark)), "location", load_file
    )
    rows = rows.filter("record_no > 0 OR first_place = 1").withColumn(
        "row_no", F.expr("record_no + first_place")
    )

    uploaded_counts = (
        run.read(CATALOGUE)
        .groupBy("tenant_id")
        .agg(F.count_if(F.col("added_in") == 0).alias("uploaded"))
    )
    sku_positions = run.read(LAYOUTS).select(
        "tenant_id",
        csv_text.header_position("headers", CATALOGUE_HEADERS["sku"]).alias("sku"),
    )
    rows = rows.join(
        materialize(sku_positions.join(uploaded_counts, "tenant_id", "left")),
        "tenant_id",
    )
    cells = rows.select("*", F.posexplode("cells").alias("index", "text")).filter(
        "text != ''"
    )
    cell_text_expr = (
        "if(index + 1 = sku AND row_no > uploaded + 1, NULL, text) AS cell_text"
    )
    return cells.selectExpr(
        "tenant_id", "row_no", "index + 1 AS col_no", cell_text_expr
    )
