"""Reports on which offer costs are filled and why the others are not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators.running import with_row_number
from costloom.operators.skew import lookup_join
from costloom.plans.fill.matching import first_purchases
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables

_FIRST_PURCHASE_MISSING_COST = (
    "cost IS NULL AND purchase_id IS NOT NULL AND purchase_cost IS NULL"
)
_SUMMARY_COUNTS = {
    "had_cost": "cost IS NOT NULL",
    "filled": "cost IS NULL AND purchase_cost IS NOT NULL",
    "no_purchase": "cost IS NULL AND purchase_id IS NULL",
    "first_costless": _FIRST_PURCHASE_MISSING_COST,
    "recoverable": f"{_FIRST_PURCHASE_MISSING_COST} AND ever_costed",
}


def cost_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filled offer with its zero-based row index in the export and its source purchase."""
    tables = Tables(spark, folder)
    numbered = with_row_number(
        tables.read("repricer_offers"), "place", ["tenant_id"], ["offer_id"]
    )
    purchase_costs = first_purchases(typed.purchases(tables)).filter(
        "purchase_cost IS NOT NULL"
    )
    return lookup_join(
        typed.normalize_offers(numbered).filter("cost IS NULL"),
        purchase_costs,
        PRODUCT_KEY,
        "inner",
    ).select(
        "offer_id",
        "tenant_id",
        (F.col("place") - 1).alias("row_index"),
        "asin",
        F.col("cost_text").alias("old_text"),
        F.col("purchase_cost").alias("new_cost"),
        "purchase_id",
    )


def cost_fill_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each tenant's offers by outcome: already had a cost, filled, or unfilled (by reason).

    `recoverable` counts unfilled offers whose first purchase has no cost but a later purchase does.
    """
    tables = Tables(spark, folder)
    joined = lookup_join(
        typed.offers(tables), first_purchases(typed.purchases(tables)), PRODUCT_KEY
    )
    return joined.groupBy("tenant_id").agg(
        F.count("*").alias("offers"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in _SUMMARY_COUNTS.items()
        ),
    )
