"""Audit past prep runs for duplicate and missed deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.dates import date_literal, month_number, utc_date
from costloom.operators.skew import NUM_SALTS
from costloom.sources import typed
from costloom.sources.registry import PREP, filter_by_eligible_tenants
from costloom.sources.tables import Tables
from costloom.sources.watermarks import read_run_history, stored_watermark


def _explode_months(
    rows: DataFrame, start: Column, end: Column, first_month_col: str
) -> DataFrame:
    """Explode to one row per `month` from the earlier date through `end`. A null `end` gives one null month."""
    with_first_month = rows.withColumn(
        first_month_col, month_number(F.least(start, end))
    )
    return with_first_month.withColumn(
        "month", F.explode_outer(F.sequence(first_month_col, month_number(end)))
    )


def count_deliveries(purchases: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the runs that delivered each typed purchase and identify the first one.

    A run delivers purchases entered by its commit time and dated on or after its starting watermark.
    The run's interval (watermark to commit) must therefore overlap the purchase's (entry to purchase
    date, if future-dated). This range join is bucketed by month, and each pair is counted only in its
    first shared month, so a purchase is compared with a few nearby runs instead of the full history.
    Month is a low-cardinality join key, so it is salted to spread the work across tasks.
    """
    purchase_months = _explode_months(
        purchases, utc_date("entered_at"), F.col("day"), "purchase_from"
    )
    run_months = _explode_months(
        runs, F.col("started_from"), utc_date("committed_at"), "run_from"
    )
    purchase_months = purchase_months.withColumn(
        "salt", F.pmod(F.hash("purchase_id"), NUM_SALTS)
    )
    run_months = run_months.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    is_delivered = F.expr(
        "entered_at <= committed_at AND day >= started_from AND month = greatest(purchase_from, run_from)"
    )
    return (
        purchase_months.join(run_months, ["month", "salt"], "left")
        .groupBy("purchase_id", "tenant_id", "day")
        .agg(
            F.count_if(is_delivered).alias("deliveries"),
            F.min(F.when(is_delivered, F.col("mark_id"))).alias("first_mark_id"),
        )
    )


def prep_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each purchase's prep delivery status as once, repeated, pending, lost or undated."""
    tables = Tables(spark, folder)
    purchases = filter_by_eligible_tenants(
        typed.purchases(tables), tables.read("tenants"), PREP
    )
    status = (
        F.when(F.col("day").isNull(), "undated")
        .when(F.col("deliveries") > 1, "repeated")
        .when(F.col("deliveries") == 1, "once")
        .when(F.col("day") >= date_literal(stored_watermark(tables, PREP)), "pending")
        .otherwise("lost")
    )
    return count_deliveries(purchases, read_run_history(tables, PREP)).select(
        "purchase_id",
        "tenant_id",
        "deliveries",
        "first_mark_id",
        status.alias("status"),
    )
