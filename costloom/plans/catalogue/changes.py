"""Catalogue updates from pending purchases: change feed, bulk accept and tolerance-based auto-update."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.aggregates import latest_purchase
from costloom.operators.deadband import detect_cost_changes
from costloom.operators.skew import lookup_join
from costloom.plans.reconcile.pending import pending_reconciliation
from costloom.plans.reconcile.versions import (
    CATALOGUE,
    begin_version,
    read_previous_catalogue,
)
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sources import typed
from costloom.sources.registry import RECONCILE
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.sources.watermarks import (
    resolve_starting_watermark,
    read_pending_purchases,
)

AUTO_UPDATE_TOLERANCE = 0.1


def _pending_purchases_with_cost(
    tables: Tables, watermark: dt.date | None = None
) -> DataFrame:
    return read_pending_purchases(
        tables, RECONCILE, watermark, having=["asin", "cost"]
    ).filter("NOT is_restock")


def catalogue_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the entry-level changes the next reconciliation will make, including the old costs.

    Downstream systems can apply the feed, and it allows overwritten or erased costs to be restored.
    """
    pending = pending_reconciliation(Tables(spark, data_dir))
    products = materialize(
        pending.products.filter("head_cost IS NULL").selectExpr(
            *PRODUCT_KEY,
            "head_id",
            "batch_cost AS new_cost",
            "coalesce(costed_id, first_id) AS purchase_id",
        )
    )
    entries = pending.catalogue.select(
        *PRODUCT_KEY, "entry_id", F.col("cost").alias("old_cost")
    )
    updates = entries.join(products, list(PRODUCT_KEY)).filter(
        "NOT old_cost <=> new_cost"
    )
    inserts = products.filter("head_id IS NULL")
    change_type = (
        F.when(F.col("entry_id").isNull(), "insert")
        .when(F.col("old_cost").isNull(), "fill")
        .when(F.col("new_cost").isNull(), "erase")
        .otherwise("overwrite")
    )
    changes = updates.unionByName(inserts, allowMissingColumns=True).select(
        *PRODUCT_KEY,
        "entry_id",
        change_type.alias("change"),
        "old_cost",
        "new_cost",
        "purchase_id",
    )
    return Workspace.fresh(spark, "change-feed").publish("catalogue_changes", changes)


@frees_scratch
def stage_accepted_suggestions(tables: Tables, workspace: Workspace) -> Run:
    """Stage a catalogue version that updates each product's cost from its latest pending purchase.

    Run this before the reconcile job, which advances the watermark past those purchases. The `accepted`
    table lists every entry with its old and new cost. Previous versions remain readable.
    """
    tables.validate("purchases", "tenants", "cost_catalogue", "job_watermarks")
    run = begin_version(workspace, "accept_suggestions")
    batch = _pending_purchases_with_cost(
        tables, resolve_starting_watermark(tables, RECONCILE, run)
    )
    latest_costs = batch.groupBy(*PRODUCT_KEY).agg(
        latest_purchase("cost").alias("_latest")
    )
    merged = read_previous_catalogue(tables, run).join(
        materialize(latest_costs), list(PRODUCT_KEY), "left"
    )
    new_cost = F.coalesce("_latest.cost", "cost")
    accepted = merged.select(
        "entry_id",
        *PRODUCT_KEY,
        F.col("cost").alias("old_cost"),
        new_cost.alias("new_cost"),
        F.when(~new_cost.eqNullSafe(F.col("cost")), F.col("_latest.purchase_id")).alias(
            "purchase_id"
        ),
    )
    run_concurrently(
        tables.spark,
        lambda: run.write(
            CATALOGUE, merged.withColumn("cost", new_cost).drop("_latest")
        ),
        lambda: run.write("accepted", accepted),
    )
    return run


def catalogue_accept_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a catalogue with each product's latest purchase cost and return every entry's old and new cost."""
    run = stage_accepted_suggestions(
        Tables(spark, data_dir), Workspace.fresh(spark, "accept-suggestions")
    )
    return run.commit().read("accepted")


def catalogue_auto_update(
    spark: SparkSession, data_dir: str, tolerance: float = AUTO_UPDATE_TOLERANCE
) -> DataFrame:
    """Return pending purchases that trigger an update by deviating from the current cost by more than `tolerance`."""
    tables = Tables(spark, data_dir)
    head_entries = typed.heads(typed.catalogue(tables)).filter("head_cost > 0")
    current_costs = head_entries.select(
        *PRODUCT_KEY, F.col("head_cost").alias("standing")
    )
    purchases = lookup_join(
        _pending_purchases_with_cost(tables), current_costs, PRODUCT_KEY
    )
    return detect_cost_changes(purchases, tolerance).select(
        "purchase_id", *PRODUCT_KEY, "change_no", "old_cost", "new_cost"
    )
