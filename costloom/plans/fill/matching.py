"""Match offers to the first purchase of their product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.operators.skew import lookup_join
from costloom.sources.tables import PRODUCT_KEY


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Return the `purchase_id` and `purchase_cost` of each product's first purchase, even if its cost is null.

    `ever_costed` is true if any purchase of the product has a cost.
    """
    return purchases.groupBy(*PRODUCT_KEY).agg(
        F.min("purchase_id").alias("purchase_id"),
        F.min_by("cost", "purchase_id").alias("purchase_cost"),
        (F.count("cost") > 0).alias("ever_costed"),
    )


def fill_costs(offers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Fill null costs in typed offers from the product's first purchase and flag those rows as `filled`.

    No offers are added or dropped, and existing costs are never overwritten. There is no fallback to
    later purchases when the first has no cost.
    """
    return apply_fill(lookup_join(offers, first_purchases(purchases), PRODUCT_KEY))


def apply_fill(joined_offers: DataFrame) -> DataFrame:
    """Set `cost` and `filled` on offers that already have a `purchase_cost` column."""
    return joined_offers.withColumns(
        {
            "filled": F.expr("cost IS NULL AND purchase_cost IS NOT NULL"),
            "cost": F.coalesce("cost", "purchase_cost"),
        }
    )
