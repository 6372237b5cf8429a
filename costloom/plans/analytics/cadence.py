"""Product restock cadence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions.dates import date_literal
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables

TODAY = dt.date(2025, 7, 1)
MIN_BUYING_DAYS = 3


def restock_cadence(
    spark: SparkSession, data_dir: str, as_of_date: dt.date = TODAY
) -> DataFrame:
    """Compute the lower median interval between each product's purchase dates and flag overdue restocks.

    Only distinct dates are collected per product, so array size is bounded by the date range, not purchase volume.
    """
    cutoff = date_literal(as_of_date)
    purchases = typed.purchases(Tables(spark, data_dir), having=["asin", "day"]).filter(
        F.col("day") < cutoff
    )
    products = purchases.groupBy(*PRODUCT_KEY).agg(
        F.sort_array(F.collect_set("day")).alias("days")
    )
    gap_count = F.size("days") - 1
    gaps = F.zip_with(
        F.slice("days", 2, gap_count), F.slice("days", 1, gap_count), F.datediff
    )
    return (
        products.filter(F.size("days") >= MIN_BUYING_DAYS)
        .select(
            *PRODUCT_KEY,
            F.size("days").alias("buying_days"),
            F.array_max("days").alias("last_day"),
            F.element_at(F.sort_array(gaps), F.ceil(gap_count / 2).cast("int")).alias(
                "usual_gap"
            ),
        )
        .withColumn("due_day", F.date_add("last_day", "usual_gap"))
        .withColumn("overdue", F.col("due_day") < cutoff)
    )
