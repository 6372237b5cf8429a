"""Per-purchase and summary reports that preview the next reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import cells, money
from costloom.operators.reconciliation import (
    ACTUAL,
    NEW,
    NOOP,
    POTENTIAL,
    Reconciliation,
    reconcile,
    materialize_batch,
)
from costloom.operators.totals import with_tenant_counts
from costloom.plans.reconcile.pending import pending_reconciliation_for_events
from costloom.sources import typed
from costloom.sources.registry import RECONCILE, get_eligible_tenants
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.sources.watermarks import read_pending_purchases

EVENT_COLUMNS = ("purchase_id", *PRODUCT_KEY, "kind", "old_cost", "new_cost")


def build_report_lines(reconciliation: Reconciliation) -> DataFrame:
    """Format events for tenant reports, with SKU, item name and signed cost difference. Call `with_skus` first."""
    return reconciliation.events().select(
        *EVENT_COLUMNS,
        "sku",
        cells.text_or_default("item_name").alias("item_name"),
        money.signed_decimals(F.col("new_cost") - F.col("old_cost")).alias(
            "difference"
        ),
        F.when(F.col("new_cost") > F.col("old_cost"), "up")
        .otherwise("down")
        .alias("direction"),
    )


def _pending_report_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    lines = build_report_lines(
        pending_reconciliation_for_events(
            Tables(spark, folder), "item_name"
        ).with_skus()
    )
    return lines.filter(F.col("kind") == kind)


def reconcile_events(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each pending purchase against the catalogue state as of that row."""
    return (
        pending_reconciliation_for_events(Tables(spark, folder))
        .events()
        .select(*EVENT_COLUMNS)
    )


def suggested_cost_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Report purchases whose cost is missing or differs from the catalogue cost, with the difference."""
    return _pending_report_lines(spark, folder, POTENTIAL).select(
        "purchase_id",
        *PRODUCT_KEY,
        "sku",
        "item_name",
        "old_cost",
        "new_cost",
        "difference",
        "direction",
    )


def completed_cost_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Report purchases of products with a null catalogue cost, up to and including the first with a cost."""
    lines = _pending_report_lines(spark, folder, ACTUAL)
    return lines.select("purchase_id", *PRODUCT_KEY, "sku", "item_name", "new_cost")


def new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Report the products a run would add, each with the values from its first purchase and a unique SKU."""
    return (
        pending_reconciliation_for_events(Tables(spark, folder), "item_name")
        .with_skus()
        .new_products()
        .select(
            *PRODUCT_KEY,
            F.col("first_id").alias("purchase_id"),
            "sku",
            cells.text_or_default("first_name").alias("item_name"),
            F.col("first_cost").alias("initial_cost"),
        )
    )


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the control totals of the next reconciliation for each tenant with a sheet.

    `waiting` equals `restocks` plus the four event counts; `entries_after` is `entries_before` plus `new_rows`.
    """
    tables = Tables(spark, folder)
    batch = materialize_batch(read_pending_purchases(tables, RECONCILE))
    catalogue = typed.catalogue(tables).withColumn(
        "was_costless", F.col("cost").isNull()
    )
    reconciliation = reconcile(batch, catalogue)
    kind = F.col("kind")
    event_counts = {
        f"{name.lower()}_rows": F.count_if(kind == name)
        for name in (NEW, ACTUAL, POTENTIAL, NOOP)
    }
    new_without_cost_count = F.count_if((kind == NEW) & F.col("batch_cost").isNull())
    entry_counts = {
        "entries_before": F.count("*"),
        "costless_before": F.count_if("was_costless"),
        "still_costless": F.count_if(F.col("cost").isNull()),
    }
    totals = with_tenant_counts(
        get_eligible_tenants(tables.read("tenants"), RECONCILE),
        (batch, {"waiting": F.count("*"), "restocks": F.count_if("is_restock")}),
        (
            reconciliation.events(),
            {**event_counts, "added_costless": new_without_cost_count},
        ),
        (reconciliation.stored_entries(), entry_counts),
    )
    return totals.selectExpr(
        "tenant_id",
        "waiting",
        "restocks",
        *event_counts,
        "entries_before",
        "entries_before + new_rows AS entries_after",
        "costless_before",
        "still_costless + added_costless AS costless_after",
    )
