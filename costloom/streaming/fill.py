"""Streaming jobs that fill missing repricer costs in individual offers and uploaded exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costloom.functions import cells
from costloom.operators.running import MIN, with_running_aggregate
from costloom.operators.skew import lookup_join
from costloom.plans.fill.from_files import (
    parse_exports,
    extract_uploaded_offers,
    write_filled_uploads,
)
from costloom.plans.fill.matching import apply_fill, first_purchases
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.layers import LayeredTable, ReadFilter
from costloom.runtime.runs import Run, RunLog, Workspace
from costloom.runtime.scratch import materialize
from costloom.sources import csv_files, typed
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.streaming.arrivals import replay
from costloom.streaming.batches import build_idempotent_writer, run_available_now

FIRST_PURCHASES = LayeredTable("first_purchases", PRODUCT_KEY, by_tenant=True)
FILLED_OFFERS = LayeredTable("offers", ("offer_id", "tenant_id"), by_tenant=True)
UPLOAD_RESULTS = LayeredTable("answers")


def _fill_batch(batch: DataFrame, run: Run) -> None:
    batch = materialize(batch)
    first_by_product = first_purchases(batch.filter("purchase_id IS NOT NULL")).drop(
        "ever_costed"
    )
    offers = batch.filter("offer_id IS NOT NULL").select("offer_id", *PRODUCT_KEY)
    if run.previous:
        read_filter = ReadFilter.by(batch, PRODUCT_KEY)
        stored_purchases = materialize(FIRST_PURCHASES.as_of(run.previous, read_filter))
        joined = first_by_product.join(
            stored_purchases.selectExpr(*PRODUCT_KEY, "purchase_id AS known_id"),
            list(PRODUCT_KEY),
            "left",
        )
        updates = joined.filter("known_id IS NULL OR purchase_id < known_id").drop(
            "known_id"
        )
        upserted = FIRST_PURCHASES.add(updates, run)
        stale_offers = FILLED_OFFERS.as_of(
            run.previous, ReadFilter(read_filter.buckets, upserted.select(*PRODUCT_KEY))
        )
        offers = offers.unionByName(stale_offers.select(offers.columns))
        first_by_product = stored_purchases.join(
            upserted, list(PRODUCT_KEY), "left_anti"
        ).unionByName(upserted)
    else:
        first_by_product = FIRST_PURCHASES.add(first_by_product, run)
    status = (
        F.when(F.col("purchase_id").isNull(), "waiting")
        .when(F.col("purchase_cost").isNull(), "first_costless")
        .otherwise("filled")
    )
    filled_offers = offers.join(first_by_product, list(PRODUCT_KEY), "left").select(
        "offer_id",
        *PRODUCT_KEY,
        "purchase_id",
        F.col("purchase_cost").alias("cost"),
        status.alias("status"),
    )
    FILLED_OFFERS.add(filled_offers, run)


def maintain_filled_offers(
    offers: DataFrame, purchases: DataFrame, log: RunLog
) -> DataStreamWriter:
    """Upsert into FILLED_OFFERS as offers and purchases arrive in any order.

    Each micro-batch reads only the state for its own products. It upserts its own offers, plus existing
    offers whose product has a new or earlier first purchase.
    """
    offers_without_cost = (
        typed.normalize_offers(offers)
        .filter("cost IS NULL")
        .select("offer_id", *PRODUCT_KEY)
    )
    typed_purchases = typed.type_purchases(purchases).select(
        "purchase_id", *PRODUCT_KEY, "cost"
    )
    return build_idempotent_writer(
        offers_without_cost.unionByName(typed_purchases, allowMissingColumns=True),
        log,
        _fill_batch,
    )


def stream_cost_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill costs from streams of offers and purchases, and return every offer that arrived without a cost."""
    tables = Tables(spark, data_dir)
    log = Workspace.fresh(spark, "stream").log("cost_fill")
    replays = replay(tables, "repricer_offers", "offer_id"), replay(
        tables, "purchases", "entered_at"
    )
    for offers, purchases in zip(*replays):
        run_available_now(maintain_filled_offers(offers, purchases, log))
    return FILLED_OFFERS.as_of(log.latest())


def materialize_first_purchase_candidates(tables: Tables) -> DataFrame:
    """Materialize the purchases that may have been their product's first at some point, about one per product.

    Purchases entered after the one with the lowest id can never have been first, so they are excluded.
    """
    purchases = typed.purchases(tables).select(
        *PRODUCT_KEY, "purchase_id", "entered_at", "cogs"
    )
    cutoffs = purchases.groupBy(*PRODUCT_KEY).agg(
        F.min_by("entered_at", "purchase_id").alias("settled_at")
    )
    candidates = lookup_join(purchases, cutoffs, PRODUCT_KEY, "inner").filter(
        "entered_at <= settled_at"
    )
    return materialize(
        candidates.select(
            *PRODUCT_KEY,
            "purchase_id",
            "entered_at",
            cells.parse_amount("cogs").alias("cost"),
        )
    )


def fill_as_of_upload(offers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Fill each offer's missing cost from its product's first purchase as of `uploaded_at`.

    This as-of join unions uploads and purchases into one timeline per product and takes the running
    minimum purchase id, which avoids joining each upload to every purchase of a high-volume product.
    """
    requests = offers.filter("cost IS NULL").selectExpr(
        *PRODUCT_KEY, "uploaded_at", "true AS asked"
    )
    purchase_events = purchases.join(requests, list(PRODUCT_KEY), "left_semi").select(
        *PRODUCT_KEY,
        F.col("entered_at").alias("uploaded_at"),
        F.struct("purchase_id", "cost").alias("bought"),
    )
    timeline_key = [*PRODUCT_KEY, "uploaded_at"]
    timeline = (
        purchase_events.unionByName(requests, allowMissingColumns=True)
        .groupBy(*timeline_key)
        .agg(F.min("bought").alias("bought"), F.bool_or("asked").alias("asked"))
    )
    with_first_purchase = with_running_aggregate(
        materialize(timeline),
        "first",
        MIN,
        F.col("bought"),
        PRODUCT_KEY,
        ["uploaded_at"],
    )
    cost_lookup = with_first_purchase.filter("asked").select(
        *timeline_key, F.col("first.cost").alias("purchase_cost")
    )
    return apply_fill(lookup_join(offers, cost_lookup, timeline_key))


def _build_upload_results(exports: DataFrame, offers: DataFrame) -> DataFrame:
    count_exprs = {
        "records": F.count("*"),
        "updated": F.count_if("filled"),
        "still_missing": F.count_if(F.col("cost").isNull()),
    }
    upload_counts = offers.groupBy("upload_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    is_valid = csv_files.is_valid_file()
    return exports.join(upload_counts, "upload_id", "left").select(
        "upload_id",
        "tenant_id",
        F.when(is_valid, "done").otherwise(F.col("status")).alias("status"),
        *(F.when(is_valid, F.zeroifnull(name)).alias(name) for name in count_exprs),
    )


def process_uploads(
    uploads: DataFrame, purchases: DataFrame, log: RunLog
) -> DataStreamWriter:
    """Write `exports` and append to UPLOAD_RESULTS for each unprocessed export. Invalid files are only reported.

    Every batch scans the typed `purchases`, so pass only those from `materialize_first_purchase_candidates`.
    """

    def process_batch(batch: DataFrame, run: Run) -> None:
        exports = materialize(
            parse_exports(UPLOAD_RESULTS.unseen(materialize(batch), ["upload_id"], run))
        )
        offers = extract_uploaded_offers(exports, keep=["uploaded_at"])
        filled_offers = materialize(fill_as_of_upload(offers, purchases))
        run_concurrently(
            log.spark,
            lambda: write_filled_uploads(
                run, exports.filter(csv_files.is_valid_file()), filled_offers
            ),
            lambda: UPLOAD_RESULTS.add(
                _build_upload_results(exports, filled_offers), run
            ),
        )

    return build_idempotent_writer(
        uploads.filter(F.col("kind") == csv_files.OFFERS), log, process_batch
    )


def stream_upload_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cost-filled file for each uploaded export as it arrives, and return the counts per upload."""
    tables = Tables(spark, data_dir)
    log = Workspace.fresh(spark, "stream").log("upload_fill")
    purchases = materialize_first_purchase_candidates(tables)
    for uploads in replay(tables, "uploads", "uploaded_at"):
        run_available_now(process_uploads(uploads, purchases, log))
    return UPLOAD_RESULTS.as_of(log.latest())
