"""The cost fill job.

A run writes `offers` (all offers after the fill), `exports` (one CSV per tenant), `filled_rows` and
`filled_counts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.errors import InputError
from costloom.functions import cells
from costloom.plans.fill.matching import fill_costs
from costloom.plans.options import JobOptions
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch
from costloom.sinks.text_files import write_tenant_csv
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables

FILL = "fill"
FILL_INPUTS = ("repricer_offers", "purchases")


def read_export(tables: Tables) -> DataFrame:
    """Read typed offers, nesting the source columns in the `own` struct so derived columns cannot overwrite them."""
    raw_offers = tables.as_stored("repricer_offers")
    source_columns = (
        (
            cells.null_if_missing(cells.by_name(name))
            if dtype == "string"
            else cells.by_name(name)
        ).alias(name)
        for name, dtype in raw_offers.drop("tenant_id").dtypes
    )
    return typed.normalize_offers(
        raw_offers.select(
            "offer_id", *PRODUCT_KEY, "cost", F.struct(*source_columns).alias("own")
        )
    )


def write_exports(run: Run, offers: DataFrame) -> None:
    """Write each tenant's offers as CSV, preserving the export's original columns and order."""
    source_columns = {
        name: F.col("own")[name] for name in offers.schema["own"].dataType.names
    }
    columns = source_columns | {"asin": F.col("asin"), "cost": F.col("cost")}
    write_tenant_csv(run, "exports", offers, ["offer_id"], list(columns.items()))


@frees_scratch
def stage_fill(tables: Tables, workspace: Workspace, options: JobOptions) -> Run:
    """Write all outputs of a fill run. An export without an `asin` or `cost` column is rejected."""
    tables.validate(*FILL_INPUTS)
    purchases = typed.purchases(tables)
    if options.strict and (
        row := purchases.filter(cells.is_invalid_amount("cogs")).first()
    ):
        raise InputError(
            f"purchase {row.purchase_id} has the unreadable cost {row.cogs!r}"
        )
    run = workspace.log(FILL).begin(label=options.label)
    filled = fill_costs(
        read_export(tables),
        (
            typed.filter_with_product_key(purchases)
            if options.identified_only
            else purchases
        ),
    )
    offers = run.write("offers", filled.drop("purchase_cost", "ever_costed"))
    changed_rows = offers.filter("filled").select(
        "offer_id", *PRODUCT_KEY, "cost_text", "cost", "purchase_id"
    )
    counts = offers.groupBy("tenant_id").agg(F.count_if("filled").alias("filled"))
    run_concurrently(
        tables.spark,
        lambda: write_exports(run, offers),
        lambda: run.write("filled_rows", changed_rows),
        lambda: run.write("filled_counts", counts),
    )
    return run


def cost_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fill job and return every offer with its existing cost or, if missing, its first purchase cost."""
    run = stage_fill(
        Tables(spark, folder), Workspace.fresh(spark, FILL), JobOptions()
    ).commit()
    offers = run.read("offers")
    source_columns = offers.schema["own"].dataType.names
    sku, title, min_price, price = (
        (
            F.col("own")[name] if name in source_columns else F.lit(None).cast("string")
        ).alias(name)
        for name in ("sku", "title", "min_price", "price")
    )
    return offers.select(
        "offer_id", "tenant_id", sku, "asin", title, "cost", min_price, price, "filled"
    )
