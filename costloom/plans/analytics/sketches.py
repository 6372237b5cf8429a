"""Approximate analytics that use fixed-size sketches to avoid shuffling or sorting every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators.skew import lookup_join
from costloom.runtime.runs import Workspace
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables

# 2**14 registers give a standard error of 0.8 percent in 8 to 16 KB.
_SKETCH_BITS = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

POPULAR_SHARE = 0.001


def monthly_summaries(purchases: DataFrame) -> DataFrame:
    """Compute monthly purchase counts and HyperLogLog sketches of products and tenant-product pairs."""
    typed_purchases = typed.type_purchases(purchases, having=["asin", "day"])
    return typed_purchases.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("purchases"),
        F.hll_sketch_agg("asin", _SKETCH_BITS).alias("products"),
        F.hll_sketch_agg(F.xxhash64(*PRODUCT_KEY), _SKETCH_BITS).alias(
            "tenant_products"
        ),
    )


def distinct_products_by_period(summaries: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct products per month, per quarter and overall ('all')."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy-'Q'Q"),
        F.lit("all"),
    )
    return (
        summaries.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("purchases").alias("purchases"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("products", "tenant_products")
            ),
        )
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly summaries and use them to estimate the number of distinct products purchased."""
    summaries = monthly_summaries(Tables(spark, data_dir).read("purchases"))
    published = Workspace.fresh(spark, "product-summaries").publish(
        "monthly_summaries", summaries
    )
    return distinct_products_by_period(published)


def approx_cost_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-tenant quantiles of the ratio of purchase cost to catalogue cost."""
    tables = Tables(spark, data_dir)
    purchases = typed.purchases(tables, having=["asin", "cost"])
    joined = lookup_join(
        purchases,
        typed.heads(typed.catalogue(tables)).filter("head_cost > 0"),
        PRODUCT_KEY,
        "inner",
    )
    quantiles = F.percentile_approx(
        F.col("cost") / F.col("head_cost"), [*QUANTILES.values()], _QUANTILE_ACCURACY
    )
    tenant_stats = joined.groupBy("tenant_id").agg(
        F.count("*").alias("compared"), quantiles.alias("ratios")
    )
    quantile_cols = (F.col("ratios")[i].alias(name) for i, name in enumerate(QUANTILES))
    return tenant_stats.select("tenant_id", "compared", *quantile_cols)


def approx_most_bought_products(
    spark: SparkSession, data_dir: str, min_share: float = POPULAR_SHARE
) -> DataFrame:
    """Find products that account for at least `min_share` of all purchases with an ASIN, across tenants.

    The counts are exact. Each task computes partial counts that are merged in parallel, whereas
    frequent-items sketches would all have to be merged in a single task.
    """
    purchases = typed.purchases(Tables(spark, data_dir), having=["asin"])
    counts = materialize(purchases.groupBy("asin").agg(F.count("*").alias("purchases")))
    counts_with_total = counts.withColumn(
        "total", counts.agg(F.sum("purchases")).scalar()
    )
    return counts_with_total.filter(F.col("purchases") / F.col("total") >= min_share)
