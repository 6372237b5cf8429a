"""Spend and margin reports, exact to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.money import MONEY_TYPE, money_total, to_cents
from costloom.operators.ranking import top_per_group
from costloom.sources import typed
from costloom.sources.registry import RECONCILE
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.sources.watermarks import read_pending_purchases

# Indexed by grouping_id().
_GRAINS = ["tenant_month", "tenant", "month", "all"]


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complete purchases by tenant and month, with subtotals for each and a grand total.

    Purchases are pre-aggregated by product and month, so the cube expands only those rows into the four grains.
    """
    purchases = typed.purchases(
        Tables(spark, data_dir), having=typed.REQUIRED_PURCHASE_COLUMNS
    )
    monthly = purchases.groupBy(
        *PRODUCT_KEY, F.trunc("day", "month").alias("purchase_month")
    ).agg(
        F.count("*").alias("purchases"),
        F.sum("units").alias("units"),
        F.sum(typed.spend()).alias("spend"),
        F.sum(F.when(F.col("is_restock"), typed.spend())).alias("restock_spend"),
    )
    totals = monthly.cube("tenant_id", "purchase_month").agg(
        F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("purchases").alias("purchases"),
        F.count_distinct("asin").alias("products"),
        F.sum("units").alias("units"),
        money_total("spend").alias("spend"),
        money_total("restock_spend").alias("restock_spend"),
    )
    return totals.select("grain", *(name for name in totals.columns if name != "grain"))


def top_products_by_margin(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by expected gross margin for each tenant and calendar quarter."""
    purchases = typed.purchases(
        Tables(spark, data_dir),
        having=[*typed.REQUIRED_PURCHASE_COLUMNS, "sale_amount"],
    )
    revenue = F.col("units") * to_cents("sale_amount")
    quarterly = purchases.groupBy(
        *PRODUCT_KEY, F.trunc("day", "quarter").alias("quarter_start")
    ).agg(
        F.sum("units").alias("units"),
        money_total(typed.spend()).alias("spend"),
        money_total(revenue).alias("revenue"),
    )
    quarterly = quarterly.withColumn(
        "margin", (F.col("revenue") - F.col("spend")).cast(MONEY_TYPE)
    )
    top_products = top_per_group(
        quarterly,
        ["tenant_id", "quarter_start"],
        [F.desc("margin"), F.asc("asin")],
        top_n,
    )
    return top_products.select(
        "tenant_id",
        "quarter_start",
        "place",
        "asin",
        "units",
        "spend",
        "revenue",
        "margin",
    )


def stale_cost_impact(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank each tenant's products by the absolute gap between actual and catalogue cost of pending purchases."""
    tables = Tables(spark, data_dir)
    totals = (
        read_pending_purchases(
            tables, RECONCILE, having=typed.REQUIRED_PURCHASE_COLUMNS
        )
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("units").alias("units"), money_total(typed.spend()).alias("paid"))
    )
    gaps = (
        totals.join(
            typed.heads(typed.catalogue(tables)).filter("head_cost IS NOT NULL"),
            list(PRODUCT_KEY),
        )
        .withColumn("booked", (F.col("units") * to_cents("head_cost")).cast(MONEY_TYPE))
        .withColumn("gap", (F.col("paid") - F.col("booked")).cast(MONEY_TYPE))
        .filter("gap != 0")
    )
    top_gaps = top_per_group(
        gaps, ["tenant_id"], [F.abs("gap").desc(), F.asc("asin")], top_n
    )
    return top_gaps.select(
        "tenant_id", "place", "asin", "units", "paid", "booked", "gap"
    )
