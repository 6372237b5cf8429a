"""Data quality checks for malformed product codes and SKUs shared by multiple products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions import cells
from costloom.functions.aggregates import first_non_null, order_if_not_null
from costloom.operators.components import connected_components
from costloom.operators.skew import lookup_join
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables

_SKU_KEY = ("tenant_id", "sku")


def asin_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Find malformed product codes and suggest a repair by uppercasing or restoring leading zeros.

    A repair is `confirmed` if the repaired code appears in the tenant's purchases, catalogue or offers.
    """
    product_refs = typed.filter_with_product_key(
        typed.union_product_sources(Tables(spark, folder))
    )
    code_counts = product_refs.groupBy("source", *PRODUCT_KEY).agg(
        F.count("*").alias("row_count")
    )
    is_numeric_code = F.col("asin").rlike(
        rf"\A[0-9]{{1,{cells.PRODUCT_CODE_LENGTH}}}\z"
    )
    repaired = F.when(
        is_numeric_code, F.lpad("asin", cells.PRODUCT_CODE_LENGTH, "0")
    ).otherwise(cells.ascii_upper("asin"))
    # Window partitions stay small: a code has at most 1,024 variants, and each unrepairable code gets its own.
    variant_window = Window.partitionBy("tenant_id", F.coalesce("repaired", "asin"))
    return (
        code_counts.withColumn(
            "repaired", F.when(cells.is_valid_product_code(repaired), repaired)
        )
        .withColumn(
            "confirmed",
            F.bool_or(cells.is_valid_product_code("asin")).over(variant_window),
        )
        .filter(~cells.is_valid_product_code("asin"))
    )


def _read_sku_usages(tables: Tables) -> DataFrame:
    """Read the catalogue entries and offers that have a product key, with `sku` trimmed (null if blank).

    `entry_id` and `cost` are null for offers.
    """
    trimmed_sku = F.nullif(cells.trimmed(cells.null_if_missing("sku")), F.lit(""))
    entries = typed.normalize_catalogue(
        tables.read("cost_catalogue").withColumn("used_sku", trimmed_sku)
    )
    offers = typed.offers(tables).select(*PRODUCT_KEY, trimmed_sku.alias("sku"))
    entry_usages = entries.selectExpr(
        *PRODUCT_KEY, "used_sku AS sku", "entry_id", "cost"
    )
    return typed.filter_with_product_key(
        entry_usages.unionByName(offers, allowMissingColumns=True)
    )


def sku_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find SKUs that a tenant uses for more than one product across its catalogue and repricer.

    Rows are pre-aggregated by product, so `collect_list` holds only the distinct ASINs of each SKU.
    """
    usages = _read_sku_usages(Tables(spark, folder)).filter("sku IS NOT NULL")
    per_product = usages.groupBy(*_SKU_KEY, "asin").agg(
        F.count("entry_id").alias("entries"), F.count("*").alias("rows")
    )
    per_sku = per_product.groupBy(*_SKU_KEY).agg(
        F.count("*").alias("products"),
        F.sort_array(F.collect_list("asin")).alias("asins"),
        F.sum("entries").alias("catalogue_rows"),
        F.sum(F.col("rows") - F.col("entries")).alias("offer_rows"),
    )
    return per_sku.filter("products > 1")


def product_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each tenant's product codes connected by shared SKUs, with each group's first non-null cost.

    Each product has an edge only to the minimum ASIN of its SKU, so a SKU on n products yields O(n) edges.
    """
    usages = _read_sku_usages(Tables(spark, folder))
    sku_products = usages.filter("sku IS NOT NULL").select(*_SKU_KEY, "asin").distinct()
    per_sku = sku_products.groupBy(*_SKU_KEY).agg(
        F.min("asin").alias("lower"), F.count("*").alias("products")
    )
    edges = lookup_join(
        sku_products, per_sku.filter("products > 1"), _SKU_KEY, "inner"
    ).filter("asin != lower")
    components = connected_components(
        edges.withColumnRenamed("asin", "node")
    ).withColumnRenamed("node", "asin")
    products = usages.groupBy(*PRODUCT_KEY).agg(
        F.min(order_if_not_null("cost", "entry_id")).alias("entry_id"),
        first_non_null("cost", "entry_id").alias("cost"),
    )
    members = materialize(
        products.join(components, list(PRODUCT_KEY), "left").withColumn(
            "group_asin", F.coalesce("lower", "asin")
        )
    )
    group_keys = ["tenant_id", "group_asin"]
    group_stats = members.groupBy(*group_keys).agg(
        F.count("*").alias("group_size"),
        first_non_null("cost", "entry_id").alias("group_cost"),
    )
    return lookup_join(members, group_stats, group_keys).select(
        *PRODUCT_KEY, "group_asin", "group_size", "group_cost"
    )
