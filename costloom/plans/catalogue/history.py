"""Product cost history as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.runtime.runs import Workspace
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables


def build_cost_periods(purchases: DataFrame) -> DataFrame:
    """Return one row per product and period of constant cost. The last purchase of each day sets that day's cost.

    Purchases are pre-aggregated by day, so each window partition holds at most one row per date.
    """
    typed_purchases = typed.type_purchases(purchases, having=["asin", "cost", "day"])
    daily_costs = typed_purchases.groupBy(*PRODUCT_KEY, "day").agg(
        F.max_by("cost", "purchase_id").alias("cost"),
        F.max("purchase_id").alias("purchase_id"),
    )
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("day")
    period_starts = daily_costs.withColumn(
        "cost_before", F.lag("cost").over(window)
    ).filter("NOT cost <=> cost_before")
    return period_starts.select(
        *PRODUCT_KEY,
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
        F.row_number().over(window).alias("period_no"),
        "cost",
        "purchase_id",
    )


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cost periods, for point-in-time valuation of past orders.

    `valid_to` is exclusive, and null for the current period.
    """
    periods = build_cost_periods(Tables(spark, data_dir).read("purchases"))
    return Workspace.fresh(spark, "cost-history").publish("cost_history", periods)
