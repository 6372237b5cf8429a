"""Export each tenant's catalogue and filled listing template as spreadsheet workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom import xlsx
from costloom.errors import InputError
from costloom.functions.cells import by_name
from costloom.functions.csv_text import header_position
from costloom.functions.markup import sheet_cell
from costloom.operators.reconciliation import BATCH_TEXTS, reconcile, materialize_batch
from costloom.plans.listing.rows import build_listing_rows
from costloom.plans.options import JobOptions
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import materialize, scratch_scope
from costloom.sinks.workbooks import write_tenant_workbooks
from costloom.sources import typed
from costloom.sources.catalogue_files import (
    CATALOGUE_HEADERS,
    KNOWN_HEADERS,
    CUSTOM_CELLS,
)
from costloom.sources.registry import RECONCILE, get_eligible_tenants
from costloom.sources.tables import Tables
from costloom.sources.template import DEFAULT_LAYOUT, TEMPLATE_TAB, TemplateLayout
from costloom.sources.watermarks import read_pending_purchases

CATALOGUE_WORKBOOKS = "catalogue_workbooks"
LISTING_WORKBOOKS = "listing_workbooks"

# The blank template is serialized with every task, so its size is limited.
MAX_TEMPLATE_CELLS = 200_000
MAX_TEMPLATE_BYTES = 20 * 2**20

_CATALOGUE_TAB = "Catalogue"


def _load_template_workbook(
    tables: Tables, layout: TemplateLayout, workbook: bytes | None
) -> bytes:
    """Return the template version for `layout` with all its tabs: `workbook` if given, else rebuilt from cells."""
    if layout is DEFAULT_LAYOUT:
        return xlsx.create_workbook(
            (TEMPLATE_TAB, 1, *header) for header in layout.headers.items()
        )
    if workbook:
        if len(workbook) > MAX_TEMPLATE_BYTES:
            raise InputError(
                f"the listing template is larger than {MAX_TEMPLATE_BYTES} bytes"
            )
        return workbook
    template_cells = tables.read("template_cells").filter(
        F.col("template_id") == layout.template_id
    )
    collected_cells = template_cells.select(
        "tab_name", "row_no", "col_no", "cell_text"
    ).take(MAX_TEMPLATE_CELLS + 1)
    if len(collected_cells) > MAX_TEMPLATE_CELLS:
        raise InputError(
            "the listing template is too large to rebuild from cells; pass its workbook instead"
        )
    return xlsx.create_workbook(collected_cells)


def write_listing_workbooks(
    run: Run,
    tenants: DataFrame,
    listings: DataFrame,
    tables: Tables,
    options: JobOptions,
) -> DataFrame:
    """Fill the latest template for each tenant and return the file index.

    Macros, styles and other tabs in the marketplace's original workbook are preserved byte for byte.
    """
    layout = options.layout(tables)
    template = xlsx.WorkbookTemplate(
        _load_template_workbook(tables, layout, options.template_workbook), TEMPLATE_TAB
    )
    cells = F.array(
        *(sheet_cell(col_no, name) for col_no, name in layout.values.items())
    )
    return write_tenant_workbooks(
        run, LISTING_WORKBOOKS, template, tenants, listings, ["purchase_id"], cells
    )


def write_catalogue_workbooks(
    run: Run,
    tenants: DataFrame,
    catalogue: DataFrame,
    layouts: DataFrame | None = None,
    max_rows: int = xlsx.MAX_ROWS,
) -> DataFrame:
    """Write each tenant's catalogue and return the file index.

    A tenant with `headers` in `layouts` keeps its own columns and column order. If it has added entries,
    any missing standard columns are appended. All other tenants get the standard columns followed by the
    catalogue's extra columns, with the column names as headers.
    """
    order_by = ["added_in", "entry_id"]
    extra_columns = [
        name
        for name in catalogue.columns
        if name not in {*KNOWN_HEADERS, *order_by, "tenant_id", CUSTOM_CELLS}
    ]
    headers = KNOWN_HEADERS | dict(zip(extra_columns, extra_columns))
    tenants = materialize(
        _with_headers(
            tenants.select("tenant_id"), catalogue, layouts, list(headers.values())
        )
    )

    def build_cell(name: str, header: str) -> Column:
        return sheet_cell(
            header_position("_headers", header),
            by_name(name),
            xlsx.NUMBER if name == "cost" else xlsx.TEXT,
        )

    cells = F.array(*(build_cell(*column) for column in headers.items()))
    if CUSTOM_CELLS in catalogue.columns:
        custom_cells = F.transform(
            CUSTOM_CELLS, lambda cell: sheet_cell(cell.col_no, cell.text, cell.kind)
        )
        cells = F.concat(cells, F.coalesce(custom_cells, F.array()))
    header_row = F.transform(
        "_headers", lambda header, index: sheet_cell(index + 1, header)
    ).alias("header_cells")
    template = xlsx.WorkbookTemplate(
        xlsx.create_workbook(first_tab=_CATALOGUE_TAB), _CATALOGUE_TAB
    )
    rows = catalogue.join(tenants, "tenant_id")
    tenants = tenants.select("tenant_id", header_row)
    return write_tenant_workbooks(
        run, CATALOGUE_WORKBOOKS, template, tenants, rows, order_by, cells, max_rows
    )


def _with_headers(
    tenants: DataFrame,
    catalogue: DataFrame,
    layouts: DataFrame | None,
    default_headers: list[str],
) -> DataFrame:
    if layouts is None:
        return tenants.withColumn("_headers", F.lit(default_headers))
    added_counts = catalogue.filter("added_in > 0").groupBy("tenant_id").count()
    missing_headers = F.array_except(F.lit(list(CATALOGUE_HEADERS.values())), "headers")
    tenant_headers = F.when(F.isnull("count"), F.col("headers")).otherwise(
        F.concat("headers", missing_headers)
    )
    joined = tenants.join(layouts, "tenant_id", "left").join(
        added_counts, "tenant_id", "left"
    )
    return joined.select(
        "tenant_id",
        F.coalesce(tenant_headers, F.lit(default_headers)).alias("_headers"),
    )


def workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each tenant's reconciled catalogue and filled listing template as workbooks and return the file index."""
    tables = Tables(spark, folder)
    run = Workspace.fresh(spark, "workbooks").log("workbooks").begin()
    tenants = get_eligible_tenants(tables.read("tenants"), RECONCILE)
    with scratch_scope(spark):
        batch = materialize_batch(
            read_pending_purchases(tables, RECONCILE), *BATCH_TEXTS
        )
        reconciliation = reconcile(batch, typed.read_full_catalogue(tables)).with_skus()
        catalogues, listings = run_concurrently(
            spark,
            lambda: write_catalogue_workbooks(
                run, tenants, materialize(reconciliation.catalogue_after())
            ),
            lambda: write_listing_workbooks(
                run,
                tenants,
                build_listing_rows(reconciliation.new_products()),
                tables,
                JobOptions(),
            ),
        )
    run.commit()
    columns = "volume", "row_count", "size_bytes", "location"
    catalogues = catalogues.selectExpr("tenant_id", "'catalogue' AS workbook", *columns)
    return catalogues.union(listings.selectExpr("tenant_id", "'listings'", *columns))
