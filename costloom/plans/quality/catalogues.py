"""Detect missing entries, duplicates and cost mismatches in the cost catalogues."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import cells
from costloom.functions.aggregates import first_non_null, total
from costloom.functions.money import to_cents
from costloom.operators.similarity import find_similar_sets
from costloom.runtime.concurrency import target_partition_count
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.registry import RECONCILE
from costloom.sources.tables import PRODUCT_KEY, Tables
from costloom.sources.watermarks import read_pending_purchases

SIMILAR_TITLE_THRESHOLD = Fraction(7, 10)

_PRODUCTS_PER_SHARD = 500


def catalogue_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """List products with duplicate entries, their first entry, and the costs a reconciliation could overwrite."""
    products = (
        typed.catalogue(Tables(spark, folder))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.min("entry_id").alias("head_entry_id"),
            F.min_by("sku", "entry_id").alias("head_sku"),
            F.min_by("cost", "entry_id").alias("head_cost"),
            F.count_distinct("cost").alias("distinct_costs"),
            F.min("cost").alias("lowest_cost"),
            F.max("cost").alias("highest_cost"),
            F.when(F.min_by("cost", "entry_id").isNull(), F.count("cost"))
            .otherwise(0)
            .alias("exposed_entries"),
        )
    )
    return products.filter("entries > 1")


def restocks_without_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with only restocks pending and no catalogue entry, which no run will list or cost."""
    tables = Tables(spark, folder)
    products = (
        read_pending_purchases(tables, RECONCILE, having=["asin"])
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.bool_and("is_restock").alias("only_restocks"),
            F.count("*").alias("restocks"),
            total("units").alias("units"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            first_non_null(
                F.when(F.col("is_restock"), cells.null_if_missing("item_name")),
                "purchase_id",
            ).alias("item_name"),
        )
    )
    catalogue_keys = typed.catalogue(tables).select(*PRODUCT_KEY).distinct()
    return (
        products.filter("only_restocks")
        .drop("only_restocks")
        .join(catalogue_keys, list(PRODUCT_KEY), "left_anti")
    )


def cost_three_way_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's last purchase cost, catalogue cost and first offer's cost, to the cent.

    The three tables are unioned and aggregated once to avoid two joins.
    """
    source_rows = typed.filter_with_product_key(
        typed.union_product_sources(Tables(spark, folder))
    )

    def source_row_id(source: str) -> Column:
        return F.when(F.col("source") == source, F.col("row_id"))

    costs = {
        "purchase_cost": F.max_by(
            "cost", F.when(F.col("cost").isNotNull(), source_row_id("purchases"))
        ),
        "catalogue_cost": F.min_by("cost", source_row_id("catalogue")),
        "offer_cost": F.min_by("cost", source_row_id("offers")),
    }
    found_in = F.concat_ws(
        ",",
        *(
            F.when(F.count(source_row_id(source)) > 0, source)
            for source in typed.SOURCES
        ),
    )
    products = source_rows.groupBy(*PRODUCT_KEY).agg(
        found_in.alias("found_in"), *(cost.alias(name) for name, cost in costs.items())
    )
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in costs)
    status = (
        F.when(non_null_count == 0, "no_cost")
        .when(non_null_count == 1, "single")
        .when(to_cents(F.least(*costs)) == to_cents(F.greatest(*costs)), "agree")
        .otherwise("differ")
    )
    return products.withColumn("status", status)


def similar_titles(
    spark: SparkSession, folder: str, threshold: Fraction = SIMILAR_TITLE_THRESHOLD
) -> DataFrame:
    """Find all pairs of a tenant's products whose title token sets meet the similarity `threshold`.

    Identical token sets are deduplicated before the similarity join. Only matching sets are expanded
    into product pairs.
    """
    first_entries = typed.heads(
        typed.filter_with_product_key(typed.catalogue(Tables(spark, folder)))
    )
    tokens = F.regexp_extract_all(
        cells.ascii_lower("head_title"), F.lit("[a-z0-9]+"), 0
    )
    tokenized = first_entries.select(
        *PRODUCT_KEY, "head_id", F.sort_array(F.array_distinct(tokens)).alias("words")
    )
    tokenized = materialize(tokenized).filter("size(words) > 0")
    token_sets = materialize(
        tokenized.groupBy("tenant_id", "words").agg(
            F.min("head_id").alias("set_id"), F.count("*").alias("products")
        )
    )
    exact_matches = token_sets.filter("products > 1").selectExpr(
        "set_id AS id_a", "set_id AS id_b", "1D AS similarity"
    )
    pairs = find_similar_sets(token_sets, threshold).unionByName(exact_matches)
    # Shard token sets shared by many products to spread pair generation across tasks and avoid skew.
    sharded = token_sets.withColumn(
        "shards", F.ceil(F.col("products") / _PRODUCTS_PER_SHARD)
    )
    members = tokenized.join(sharded, ["tenant_id", "words"]).withColumn(
        "shard", F.pmod(F.xxhash64("asin"), "shards")
    )
    pairs = (
        pairs.join(
            sharded.selectExpr(
                "set_id AS id_b", "explode(sequence(0, shards - 1)) AS shard"
            ),
            "id_b",
        )
        .join(members.selectExpr("set_id AS id_a", "asin AS one", "tenant_id"), "id_a")
        .repartition(target_partition_count(spark), "id_b", "shard")
        .join(
            members.selectExpr("set_id AS id_b", "shard", "asin AS other"),
            ["id_b", "shard"],
        )
    )
    return pairs.filter("id_a != id_b OR one < other").selectExpr(
        "tenant_id",
        "least(one, other) AS asin_a",
        "greatest(one, other) AS asin_b",
        "similarity",
    )
