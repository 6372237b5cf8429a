"""Build, write and read the sixteen-column prep sheet."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions import cells, money
from costloom.runtime.runs import Run
from costloom.sinks.text_files import read_tenant_csv, write_tenant_csv

SHEETS = "sheets"

# CSV headers, in the order the prep centre expects.
PREP_HEADERS = {
    "order_date": "Order Date",
    "supplier": "Supplier / Retailer",
    "item_name": "Item Name / Description",
    "size_color": "Size / Color",
    "bundled": "Bundled?",
    "units_in_bundle": "# Units in Bundle",
    "units_expected": "# Units Expected",
    "asin": "ASIN",
    "cogs": "COGS",
    "list_price": "Requested List Price",
    "seller_notes": "Seller Notes / Prep Request",
    "tracking_no": "Tracking #",
    "custom_msku": "Custom MSKU",
    "order_no": "Order #",
    "upc": "UPC #",
    "fba_or_fbm": "FBA or FBM",
}


def _list_price() -> Column:
    return (
        F.when(cells.null_if_missing("sale_price").isNull(), cells.MISSING_TEXT)
        .when(
            cells.mentions_restock(cells.strip_currency_formatting("sale_price")),
            cells.RESTOCK_TEXT,
        )
        .otherwise(
            F.coalesce(
                money.short_decimals(money.apply_markup("sale_amount")), F.lit("")
            )
        )
    )


@cache
def sheet_values() -> Mapping[str, Column]:
    """Map each sheet column to its text for a typed purchase. Copied cells keep their raw text and are never null."""
    bundle = cells.text_or_default("bundled", "")
    return {
        "order_date": F.col("day").cast("string"),
        "supplier": F.lit("N/A"),
        "item_name": cells.text_or_default("item_name"),
        "size_color": cells.text_or_default("size_color"),
        "bundled": F.when(cells.trimmed(bundle) == "", "No").otherwise("Yes"),
        "units_in_bundle": bundle,
        "units_expected": cells.text_or_default("amount_purchased"),
        "asin": cells.text_or_default("asin_text"),
        "cogs": cells.text_or_default("cogs"),
        "list_price": _list_price(),
        "seller_notes": cells.text_or_default("prep_notes", ""),
        "tracking_no": F.lit(""),
        "custom_msku": F.lit(""),
        "order_no": cells.text_or_default("order_no"),
        "upc": F.lit(""),
        "fba_or_fbm": F.lit("FBA"),
    }


def build_sheet_rows(purchases: DataFrame) -> DataFrame:
    """Build one sheet row per typed purchase."""
    values = (value.alias(name) for name, value in sheet_values().items())
    return purchases.select("purchase_id", "tenant_id", *values)


def write_sheets(
    run: Run,
    rows: DataFrame,
    order_by: str = "purchase_id",
    sizes: DataFrame | None = None,
) -> None:
    """Write each tenant's rows to SHEETS sorted by `order_by`, with the prep centre's headers and all fields quoted."""
    columns = [(header, F.col(name)) for name, header in PREP_HEADERS.items()]
    write_tenant_csv(
        run, SHEETS, rows, [order_by], columns, quote_all=True, sizes=sizes
    )


def read_sheets(run: Run) -> DataFrame:
    """Read the records in a run's SHEETS output, with `tenant_id` and `line_no`."""
    return read_tenant_csv(run, SHEETS, list(PREP_HEADERS))
