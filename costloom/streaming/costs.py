"""Streaming jobs that maintain the catalogue, cost alerts and each product's latest cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costloom.functions.aggregates import latest_purchase
from costloom.functions.money import per_unit
from costloom.operators.reconciliation import BATCH_TEXTS, entry_origin, reconcile
from costloom.operators.running import SUM, with_running_aggregate
from costloom.operators.skew import lookup_join
from costloom.plans.listing.rows import build_listing_rows, get_quarantined_rows
from costloom.plans.reconcile.reports import build_report_lines
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.layers import LayeredTable, ReadFilter
from costloom.runtime.runs import Run, RunLog, Workspace
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.registry import RECONCILE
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.streaming.arrivals import replay
from costloom.streaming.batches import (
    build_idempotent_writer,
    run_available_now,
    filter_pending_by_initial_snapshot,
)

CATALOGUE = LayeredTable(
    "catalogue", ("entry_id", "added_in", "tenant_id"), by_tenant=True
)
COSTS_SEEN = LayeredTable("costs", by_tenant=True)
LATEST_COSTS = LayeredTable("latest_costs", PRODUCT_KEY)


def _filter_pending_purchases(
    purchases: DataFrame, tables: Tables, log: RunLog
) -> DataFrame:
    return filter_pending_by_initial_snapshot(purchases, tables, RECONCILE, log).filter(
        "NOT is_restock"
    )


def merge_into_catalogue(
    purchases: DataFrame, tables: Tables, log: RunLog
) -> DataStreamWriter:
    """Commit one CATALOGUE version per micro-batch, along with its `events`, `listings` and `quarantine`.

    Purchases must arrive in sheet order. The catalogue is the only state. After the first batch, the
    merge is limited to the entries for the batch's products, and only changed entries are written.
    """

    def merge_batch(batch: DataFrame, run: Run) -> None:
        batch = materialize(batch)
        if run.previous:
            read_filter = ReadFilter.by(batch, PRODUCT_KEY)
            existing_entries = materialize(CATALOGUE.as_of(run.previous, read_filter))
            merged = reconcile(batch, existing_entries).with_skus(
                CATALOGUE.every_version(run.previous, read_filter.buckets)
            )
        else:
            merged = reconcile(batch, typed.read_full_catalogue(tables)).with_skus()
        run_concurrently(
            tables.spark,
            lambda: CATALOGUE.add(
                merged.catalogue_after(run.number, changed_only=run.number > 1), run
            ),
            lambda: run.write("events", build_report_lines(merged)),
            lambda: run.write("listings", build_listing_rows(merged.new_products())),
            lambda: run.write(
                "quarantine", get_quarantined_rows(merged.new_products())
            ),
        )

    input_columns = ("purchase_id", *PRODUCT_KEY, "cost", "is_restock", *BATCH_TEXTS)
    return build_idempotent_writer(
        _filter_pending_purchases(purchases, tables, log).select(*input_columns),
        log,
        merge_batch,
    )


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming purchases into the catalogues, each batch exactly once, and return the latest version."""
    tables = Tables(spark, data_dir)
    log = Workspace.fresh(spark, "stream").log("reconcile")
    for purchases in replay(tables, "purchases", "purchase_id"):
        run_available_now(merge_into_catalogue(purchases, tables, log))
    return CATALOGUE.as_of(log.latest()).select(
        *entry_origin(), *PRODUCT_KEY, "sku", "cost"
    )


def _assign_alert_numbers(new_costs: DataFrame, seen_costs: DataFrame) -> DataFrame:
    """Add the baseline `old_cost` to previously unseen costs, and an `alert_no` to those that differ from it."""
    product_state = (
        seen_costs.unionByName(new_costs, allowMissingColumns=True)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.coalesce(F.max("old_cost"), F.min_by("new_cost", "purchase_id")).alias(
                "old_cost"
            ),
            F.coalesce(F.max("alert_no"), F.lit(0)).alias("earlier_alerts"),
        )
    )
    cost_changed = F.col("new_cost") != F.col("old_cost")
    with_alert_counts = with_running_aggregate(
        lookup_join(new_costs, product_state, PRODUCT_KEY),
        "alerts",
        SUM,
        cost_changed.cast("int"),
        PRODUCT_KEY,
        ["purchase_id"],
    )
    return with_alert_counts.select(
        "purchase_id",
        *PRODUCT_KEY,
        F.when(cost_changed, F.col("earlier_alerts") + F.col("alerts")).alias(
            "alert_no"
        ),
        "old_cost",
        "new_cost",
    )


def raise_cost_alerts(
    purchases: DataFrame, tables: Tables, log: RunLog
) -> DataStreamWriter:
    """Append the first occurrence of each cost per product to COSTS_SEEN. Rows with an `alert_no` are alerts.

    Purchases must arrive in sheet order. The table also serves as deduplication state, with one row per
    cost, so a product's history is never collected into a single state value. It is seeded with the
    catalogue's costs, so later batches only need to read the rows for their own products.
    """

    def detect_cost_changes(batch: DataFrame, run: Run) -> None:
        batch_costs = materialize(
            batch.groupBy(*PRODUCT_KEY, "new_cost").agg(
                F.min("purchase_id").alias("purchase_id")
            )
        )
        if run.previous:
            seen_costs = materialize(
                COSTS_SEEN.as_of(run.previous, ReadFilter.by(batch_costs, PRODUCT_KEY))
            )
        else:
            head_entries = typed.heads(typed.catalogue(tables)).filter(
                "head_cost IS NOT NULL"
            )
            seed_exprs = (
                "bigint(NULL) AS alert_no",
                "head_cost AS old_cost",
                "head_cost AS new_cost",
            )
            seen_costs = materialize(head_entries.selectExpr(*PRODUCT_KEY, *seed_exprs))
        new_costs = batch_costs.join(
            seen_costs, [*PRODUCT_KEY, "new_cost"], "left_anti"
        )
        numbered_costs = _assign_alert_numbers(
            new_costs, seen_costs.select(*PRODUCT_KEY, "old_cost", "alert_no")
        )
        COSTS_SEEN.add(
            (
                numbered_costs
                if run.previous
                else numbered_costs.unionByName(seen_costs, allowMissingColumns=True)
            ),
            run,
        )

    purchases_with_cost = typed.filter_with_product_key(
        _filter_pending_purchases(purchases, tables, log)
    ).filter("cost IS NOT NULL")
    return build_idempotent_writer(
        purchases_with_cost.selectExpr("purchase_id", *PRODUCT_KEY, "cost AS new_cost"),
        log,
        detect_cost_changes,
    )


def cost_alerts(log: RunLog) -> DataFrame:
    return COSTS_SEEN.as_of(log.latest()).filter("alert_no IS NOT NULL")


def stream_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per distinct purchase cost that differs from the product's baseline, and return all alerts."""
    tables = Tables(spark, data_dir)
    log = Workspace.fresh(spark, "stream").log("cost_alerts")
    for purchases in replay(tables, "purchases", "purchase_id"):
        run_available_now(raise_cost_alerts(purchases, tables, log))
    return cost_alerts(log)


def track_latest_costs(purchases: DataFrame, log: RunLog) -> DataStreamWriter:
    """Upsert into LATEST_COSTS. The state is one small aggregate per product, so arrival order doesn't matter."""
    product_aggregates = (
        typed.type_purchases(purchases, having=typed.REQUIRED_PURCHASE_COLUMNS)
        .groupBy(*PRODUCT_KEY)
        .agg(
            latest_purchase("cost").alias("last"),
            F.sum("units").alias("units"),
            F.sum(typed.spend()).alias("spend"),
        )
    )
    latest_costs = product_aggregates.select(
        *PRODUCT_KEY,
        "last.purchase_id",
        F.col("last.day").alias("last_day"),
        F.col("last.cost").alias("last_cost"),
        "units",
        per_unit("spend", "units").alias("average_cost"),
    )
    return build_idempotent_writer(latest_costs, log, LATEST_COSTS.add).outputMode(
        "update"
    )


def stream_latest_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's latest and average cost from purchases in any order, and return the table."""
    log = Workspace.fresh(spark, "stream").log("latest_cost")
    for purchases in replay(Tables(spark, data_dir), "purchases", "entered_at"):
        run_available_now(track_latest_costs(purchases, log))
    return LATEST_COSTS.as_of(log.latest())
