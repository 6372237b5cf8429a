"""Reports that accompany the next prep sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions import cells, money
from costloom.functions.aggregates import last_non_null, total, order_if_not_null
from costloom.operators.skew import lookup_join
from costloom.sources import typed
from costloom.sources.registry import PREP
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.sources.watermarks import read_pending_purchases


def inbound_order_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the next prep sheet by order, so that the prep centre can check each delivery.

    `sellable` counts complete bundles and `leftover` the remaining units. Rows without an order
    number form one group per tenant.
    """
    lines = read_pending_purchases(Tables(spark, folder), PREP).withColumns(
        {
            "order_no": cells.trimmed(cells.text_or_default("order_no", "")),
            "bundle_size": F.coalesce(cells.units("bundled"), F.lit(1)),
        }
    )
    return lines.groupBy("tenant_id", "order_no").agg(
        F.min("day").alias("first_day"),
        F.count("*").alias("lines"),
        F.count_distinct(F.when(cells.is_identified("asin"), F.col("asin"))).alias(
            "products"
        ),
        total("units").alias("units"),
        F.count_if(F.col("units").isNull()).alias("lines_without_units"),
        total(F.expr("units DIV bundle_size")).alias("sellable"),
        total(F.col("units") % F.col("bundle_size")).alias("leftover"),
    )


def restock_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each pending restock's list price from the product's latest sale price as of the restock date.

    The as-of join is pre-aggregated to one row per product and day. This bounds the window size for hot
    products by the number of days and ensures that each restock matches at most one price.
    """
    tables = Tables(spark, folder)
    price = F.when(F.col("sale_amount") > 0, F.col("sale_amount"))
    purchases = typed.purchases(tables, having=["asin", "day"])
    daily_prices = purchases.groupBy(*PRODUCT_KEY, "day").agg(
        F.max(order_if_not_null(price, "purchase_id")).alias("source_id"),
        last_non_null(price, "purchase_id").alias("price"),
        F.bool_or("is_restock").alias("restocked"),
    )
    price_record = F.when(
        F.col("price").isNotNull(), F.struct("day", "source_id", "price")
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("day")
    forward_filled = daily_prices.withColumn(
        "source", F.last(price_record, ignorenulls=True).over(product_window)
    )
    price_lookup = forward_filled.filter("restocked").select(
        *PRODUCT_KEY, "day", "source"
    )
    restocks = read_pending_purchases(tables, PREP).filter("is_restock")
    return lookup_join(restocks, price_lookup, [*PRODUCT_KEY, "day"]).select(
        "purchase_id",
        *PRODUCT_KEY,
        F.col("source.source_id").alias("source_purchase_id"),
        F.datediff("day", "source.day").alias("age_days"),
        money.two_decimals(money.apply_markup("source.price"))
        .cast(money.MONEY_TYPE)
        .alias("list_price"),
    )
