"""Convert new products to listing rows, quarantining those with an unparseable price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import InputError
from costloom.functions import cells, money
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run
from costloom.sinks.text_files import write_tenant_csv
from costloom.sources.tables import PRODUCT_KEY
from costloom.sources.template import TemplateLayout


def _sale_price() -> Column:
    # Unlike on the prep sheet, commas are not removed: '12,99' must not be listed at 1,299 dollars.
    return cells.number(cells.strip_dollar_signs("first_price"))


def _has_invalid_price() -> Column:
    return F.col("first_price").isNotNull() & _sale_price().isNull()


def build_listing_rows(new_products: DataFrame) -> DataFrame:
    """Build a listing for each new product whose first purchase has a valid or missing sale price."""
    price = F.coalesce(
        money.two_decimals(money.apply_markup(_sale_price())), F.lit(cells.MISSING_TEXT)
    )
    # The literals are the values the marketplace expects for a new, marketplace-fulfilled offer.
    return new_products.filter(~_has_invalid_price()).select(
        F.col("first_id").alias("purchase_id"),
        "tenant_id",
        F.col("asin").alias("search_term"),
        F.lit("Ready To list > Enter required details.").alias("recommended_action"),
        F.col("first_name").alias("title"),
        F.lit("Add Product").alias("record_action"),
        F.col("sku").alias("seller_sku"),
        F.col("asin").alias("suggested_asin"),
        F.lit("New").alias("condition_type"),
        F.lit("AMAZON_NA").alias("fulfillment_channel"),
        price.alias("price"),
        F.lit("No").alias("batteries_required"),
        F.lit("Unknown").alias("dangerous_goods"),
    )


def get_quarantined_rows(new_products: DataFrame) -> DataFrame:
    """Return the new products excluded by `build_listing_rows`, with the rejection reason."""
    reason = (
        F.when(cells.parse_amount("first_price").isNotNull(), "comma")
        .when(cells.mentions_restock("first_price"), "restock_spelling")
        .otherwise("not_a_number")
    )
    return new_products.filter(_has_invalid_price()).select(
        F.col("first_id").alias("purchase_id"),
        *PRODUCT_KEY,
        F.col("first_price").alias("sale_price"),
        reason.alias("reason"),
    )


def validate_sale_prices(new_products: DataFrame) -> None:
    if row := get_quarantined_rows(new_products).first():
        raise InputError(
            f"purchase {row.purchase_id} has the unreadable sale price {row.sale_price!r}"
        )


def write_listing_files(
    run: Run,
    listings: DataFrame,
    layout: TemplateLayout,
    tenants: DataFrame | None = None,
) -> None:
    """Write each tenant's listings as CSV in sheet order, with all of the layout's columns and headers."""
    values = {col_no: F.col(name) for col_no, name in layout.values.items()}
    columns = [
        (layout.headers.get(col_no, ""), values.get(col_no))
        for col_no in range(1, layout.width + 1)
    ]
    write_tenant_csv(
        run, "listing_files", listings, ["purchase_id"], columns, tenants=tenants
    )


def write_listings(
    run: Run,
    new_products: DataFrame,
    layout: TemplateLayout,
    tenants: DataFrame | None = None,
) -> None:
    """Write the `listings` and `quarantine` tables, and `listing_files` (one new CSV per tenant).

    Every tenant in `tenants` gets a file, even if it has no listings.
    """
    listings = build_listing_rows(new_products)
    run_concurrently(
        new_products.sparkSession,
        lambda: write_listing_files(run, listings, layout, tenants),
        lambda: run.write("listings", listings),
        lambda: run.write("quarantine", get_quarantined_rows(new_products)),
    )
