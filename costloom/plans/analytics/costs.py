"""Unit cost analytics: rolling averages, below-cost offers and a cross-tenant cost index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions import cells
from costloom.functions.aggregates import latest_purchase
from costloom.functions.money import MONEY_TYPE, per_unit, to_cents
from costloom.operators.skew import lookup_join
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables

COST_INDEX_ITERATIONS = 10

# Iterations within one query plan reuse the large table's shuffles, but a deep plan is slow to optimise.
_ITERATIONS_PER_PLAN = 5


def rolling_average_cost(
    spark: SparkSession, data_dir: str, window_days: int = 90
) -> DataFrame:
    """Compute each product's unit-weighted average cost over a trailing window ending on each purchase date.

    Purchases are pre-aggregated by day, so each window holds at most one row per date.
    """
    daily = (
        typed.purchases(Tables(spark, data_dir), having=typed.REQUIRED_PURCHASE_COLUMNS)
        .groupBy(*PRODUCT_KEY, "day")
        .agg(F.sum("units").alias("units"), F.sum(typed.spend()).alias("spend"))
    )
    window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        *PRODUCT_KEY,
        F.col("day").alias("purchase_day"),
        F.sum("units").over(window).alias("window_units"),
        F.sum("spend").over(window).cast(MONEY_TYPE).alias("window_spend"),
    ).withColumn("average_cost", per_unit("window_spend", "window_units"))


def offers_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose minimum price is below the tenant's latest purchase cost for the product."""
    tables = Tables(spark, data_dir)
    latest_costs = (
        typed.purchases(tables, having=typed.REQUIRED_PURCHASE_COLUMNS)
        .groupBy(*PRODUCT_KEY)
        .agg(latest_purchase("cost").alias("last"))
    )
    offers = typed.offers(tables).withColumn("floor_price", cells.number("min_price"))
    return (
        lookup_join(offers, latest_costs, PRODUCT_KEY, "inner")
        .filter("floor_price < last.cost")
        .select(
            "offer_id",
            *PRODUCT_KEY,
            "last.purchase_id",
            F.col("last.cost").alias("last_cost"),
            "floor_price",
            (to_cents("last.cost") - to_cents("floor_price"))
            .cast(MONEY_TYPE)
            .alias("shortfall"),
            (cells.number("price") < F.col("last.cost")).alias("selling_at_loss"),
        )
    )


def _estimate_effects(
    log_costs: DataFrame, factor_col: str, other_effects: DataFrame, other_col: str
) -> DataFrame:
    """Estimate the effects of `factor_col` as the mean residual after subtracting the other factor's effects."""
    residual = F.col("level") - F.col("effect")
    return (
        lookup_join(
            log_costs, other_effects.select(other_col, "effect"), [other_col], "inner"
        )
        .groupBy(factor_col)
        .agg(F.avg(residual).alias("effect"), F.count("*").alias("levels"))
    )


def tenant_cost_index(
    spark: SparkSession, data_dir: str, num_iterations: int = COST_INDEX_ITERATIONS
) -> DataFrame:
    """Estimate each tenant's purchase costs relative to other tenants, controlling for product mix.

    Log costs are decomposed into product and tenant fixed effects by alternating means, using only
    products purchased by at least two tenants. The indexes are normalised to a geometric mean of 1.
    """
    purchases = typed.purchases(Tables(spark, data_dir), having=["asin", "cost"])
    log_costs = materialize(
        purchases.groupBy(*PRODUCT_KEY).agg(F.avg(F.log("cost")).alias("level"))
    )
    shared_products = log_costs.groupBy("asin").count().filter("count > 1")
    log_costs = materialize(
        lookup_join(log_costs, shared_products, ["asin"], "left_semi")
    )
    tenant_effects = log_costs.groupBy("tenant_id").agg(
        F.lit(0.0).alias("effect"), F.count("*").alias("levels")
    )
    for iteration in range(1, num_iterations + 1):
        product_effects = _estimate_effects(
            log_costs, "asin", tenant_effects, "tenant_id"
        )
        tenant_effects = _estimate_effects(
            log_costs, "tenant_id", product_effects, "asin"
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == num_iterations:
            tenant_effects = materialize(tenant_effects)
    centred = F.col("effect") - tenant_effects.agg(F.avg("effect")).scalar()
    return tenant_effects.select(
        "tenant_id",
        F.col("levels").alias("products"),
        F.exp(centred).alias("cost_index"),
    )
