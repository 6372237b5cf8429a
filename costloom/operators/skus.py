"""SKU generation for new products. The format is four letters, a hyphen and six alphanumeric characters."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.runtime.scratch import materialize

_BASE_26_DIGITS = (string.digits + string.ascii_uppercase)[:26]


def proposed_sku(attempt: Column) -> Column:
    """Derive a product's candidate SKU from a hash, so it is deterministic across task retries and reruns."""
    digest = F.md5(F.concat_ws("|", "tenant_id", attempt, "asin"))

    def encode_digest(start: int, base: int, width: int) -> Column:
        converted = F.conv(F.substring(digest, start, 15), 16, base)
        return F.substring(F.concat(F.lit("0" * width), converted), -width, width)

    prefix = F.translate(
        encode_digest(1, 26, 4), _BASE_26_DIGITS, string.ascii_uppercase
    )
    return F.concat(prefix, F.lit("-"), encode_digest(16, 36, 6))


def assign_skus(products: DataFrame, taken: DataFrame) -> DataFrame:
    """Fill each null `sku` in `products` with one that, per tenant, collides with neither `taken` nor other new SKUs.

    When two candidates collide, the product purchased first (`first_id`) keeps the SKU and the other
    retries. This is equivalent to assigning SKUs sequentially in sheet order, so the result does not depend
    on how purchases are batched into runs. The first iteration almost always finds no collisions.
    """
    reserved = taken.select(
        "tenant_id",
        F.col("sku").alias("_sku"),
        F.lit(None).cast("bigint").alias("first_id"),
    )
    products = products.withColumn("_attempt", F.lit(0))
    while True:
        candidates = products.withColumn(
            "_sku", F.when(F.col("sku").isNull(), proposed_sku(F.col("_attempt")))
        )
        claims = candidates.filter("sku IS NULL").select(reserved.columns)
        collisions = _find_sku_collisions(
            claims.unionByName(
                reserved.join(claims, ["tenant_id", "_sku"], "left_semi")
            )
        )
        if collisions.isEmpty():
            return candidates.withColumn("sku", F.coalesce("sku", "_sku")).drop(
                "_attempt", "_sku"
            )
        needs_retry = F.col("_claims").isNotNull() & ~F.col("first_id").eqNullSafe(
            F.col("_winner")
        )
        pending = candidates.filter("sku IS NULL").join(
            collisions, ["tenant_id", "_sku"], "left"
        )
        retried = pending.withColumn(
            "_attempt", F.col("_attempt") + needs_retry.cast("int")
        ).select(products.columns)
        products = products.filter("sku IS NOT NULL").unionByName(materialize(retried))


def _find_sku_collisions(skus: DataFrame) -> DataFrame:
    """Return candidate SKUs that occur more than once per tenant. `_winner` is null if the catalogue has the SKU."""
    claim_count = F.count("first_id")
    total_count = F.count("*")
    sku_counts = skus.groupBy("tenant_id", "_sku").agg(
        claim_count.alias("_claims"),
        total_count.alias("_uses"),
        F.when(claim_count == total_count, F.min("first_id")).alias("_winner"),
    )
    return sku_counts.filter("_claims > 0 AND _uses > 1")
