"""Detect updates lost when a tenant's stale upload overwrites the catalogue maintained by the jobs.

A tenant's valid uploads split its history into periods. Each period is initialised from its own file only (the
first from the stored catalogue), so all periods are reconciled in parallel instead of being replayed sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.aggregates import first_non_null
from costloom.operators.running import SUM, with_row_number, with_running_aggregate
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sources import typed
from costloom.sources.catalogue_files import FILE_KEY, UPLOAD_ORDER, CatalogueFiles
from costloom.sources.registry import RECONCILE, filter_by_eligible_tenants
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.sources.watermarks import read_pending_purchases


def _assign_periods(purchases: DataFrame, files: DataFrame) -> DataFrame:
    """Add `period`, the tenant's running upload count as of each purchase's `entered_at`, using a merged timeline."""
    uploads = files.select(
        "tenant_id",
        F.col("uploaded_at").alias("entered_at"),
        F.col("period").alias("file_no"),
    )
    timeline = purchases.join(files, "tenant_id", "left_semi").unionByName(
        uploads, allowMissingColumns=True
    )
    # Uploads have a null purchase_id, so they sort before purchases with the same timestamp.
    order = ["entered_at", "purchase_id", "file_no"]
    is_file = F.col("file_no").isNotNull()
    return with_running_aggregate(
        timeline, "period", SUM, is_file.cast("int"), ["tenant_id"], order
    ).filter(~is_file)


def _product_period_states(entries: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return, per product and period, whether the period's file `listed` it, its listed cost and its final cost."""
    listed_cost = F.min_by("cost", "entry_id")
    combined = entries.unionByName(
        purchases.withColumnRenamed("cost", "paid"), allowMissingColumns=True
    )
    return combined.groupBy(*PRODUCT_KEY, "period").agg(
        (F.count("entry_id") > 0).alias("listed"),
        listed_cost.alias("listed_cost"),
        F.coalesce(listed_cost, first_non_null("paid", "purchase_id")).alias(
            "final_cost"
        ),
    )


@frees_scratch
def publish_lost_updates(tables: Tables, workspace: Workspace) -> DataFrame:
    """Commit and return the `lost_updates` table."""
    tables.validate("purchases", "cost_catalogue", "tenants", "job_watermarks")
    batch = read_pending_purchases(tables, RECONCILE, having=["asin"]).filter(
        "NOT is_restock"
    )
    uploads, purchases = run_concurrently(
        tables.spark,
        lambda: CatalogueFiles.read(tables),
        lambda: materialize(
            batch.select(*PRODUCT_KEY, "purchase_id", "entered_at", "cost")
        ),
    )
    valid_files = filter_by_eligible_tenants(
        uploads.valid(), tables.read("tenants"), RECONCILE
    )
    files = materialize(
        with_row_number(valid_files, "period", ["tenant_id"], UPLOAD_ORDER)
    )
    columns = *PRODUCT_KEY, "period", "entry_id", "cost"
    stored_entries = (
        typed.catalogue(tables)
        .join(files, "tenant_id", "left_semi")
        .withColumn("period", F.lit(0))
    )
    uploaded_entries = uploads.entries(files).join(
        files.select(*FILE_KEY, "period"), FILE_KEY
    )
    entries = typed.filter_with_product_key(
        uploaded_entries.select(*columns).union(stored_entries.select(*columns))
    )
    states = materialize(
        _product_period_states(entries, _assign_periods(purchases, files))
    )

    previous = states.selectExpr(
        *PRODUCT_KEY, "period + 1 AS period", "final_cost AS old_cost"
    )
    joined = previous.join(states, [*PRODUCT_KEY, "period"], "left").withColumnRenamed(
        "listed_cost", "new_cost"
    )
    change_type = (
        F.when(F.expr("listed IS NOT TRUE"), "dropped")
        .when(F.expr("old_cost IS NOT NULL AND new_cost IS NULL"), "cost_erased")
        .when(F.expr("old_cost != new_cost"), "cost_changed")
    )
    changes = (
        joined.withColumn("change", change_type)
        .dropna(subset="change")
        .join(files, ["tenant_id", "period"])
    )
    columns = (
        *FILE_KEY,
        "asin",
        "tenant_id",
        "change",
        "old_cost",
        "new_cost",
        "listed IS FALSE AS new_again",
    )
    return workspace.publish("lost_updates", changes.selectExpr(*columns))


def catalogue_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products dropped and costs erased or changed by each upload, flagging products that were re-added."""
    return publish_lost_updates(
        Tables(spark, data_dir), Workspace.fresh(spark, "lost-updates")
    )
