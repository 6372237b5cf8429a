"""Merge purchases into cost catalogues, in sheet order.

The rules for each row are: an unknown product is inserted with the row's cost (NEW); a product whose first
entry has no cost gets the row's cost on all its entries (ACTUAL); a cost that differs from the established
one is only suggested (POTENTIAL); anything else changes nothing (NOOP).

A cost never changes once established, so the result depends on only two rows per product: its first
purchase and its first purchase with a cost. Both come from hash aggregates over ids and costs, so no
sorting or iteration is needed, and hot keys get map-side partial aggregation like any other product.
Text columns are joined back afterwards on the resulting ids.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.aggregates import first_non_null, order_if_not_null
from costloom.functions.cells import null_if_missing
from costloom.operators.skew import find_large_groups, lookup_join, salted_lookup_join
from costloom.operators.skus import assign_skus
from costloom.runtime.scratch import materialize
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY

NEW = "NEW"
ACTUAL = "ACTUAL"
POTENTIAL = "POTENTIAL"
NOOP = "NOOP"

# Purchase text columns, mapped to the product columns that hold their values from the first purchase.
BATCH_TEXTS = {"item_name": "first_name", "sale_price": "first_price"}

# Default column values for new catalogue entries.
NEW_ENTRY_CELLS = {"labels": "#FBA", "vat_category": "A_GEN_STANDARD", "hide": "NO"}


def materialize_batch(purchases: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the columns of typed purchases that `reconcile` needs, plus `extra_cols`.

    Computing events reads a batch twice. A batch is usually a small fraction of the history, so
    materializing it avoids scanning the full history a second time.
    """
    return materialize(
        purchases.select(*PRODUCT_KEY, "purchase_id", "cost", "is_restock", *extra_cols)
    )


def reconcile(purchases: DataFrame, catalogue: DataFrame) -> Reconciliation:
    """Plan the merge of typed purchases into a typed catalogue. Restocks are excluded.

    The BATCH_TEXTS columns are required only for titles, reports and listings, and are otherwise optional.
    """
    text_cols = [name for name in BATCH_TEXTS if name in purchases.columns]
    batch_df = purchases.filter("NOT is_restock").select(
        *PRODUCT_KEY, "purchase_id", "cost", *text_cols
    )
    products_df = batch_df.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("purchases"),
        F.min("purchase_id").alias("first_id"),
        F.min_by("cost", "purchase_id").alias("first_cost"),
        F.min(order_if_not_null("cost", "purchase_id")).alias("costed_id"),
        first_non_null("cost", "purchase_id").alias("batch_cost"),
    )
    first_entries_df = typed.heads(catalogue).drop("head_sku", "head_title")
    return Reconciliation(
        batch_df,
        catalogue,
        products_df.join(first_entries_df, list(PRODUCT_KEY), "left"),
    )


def entry_origin() -> list[Column]:
    """Return the lineage columns `origin` and `source_id`: the entry itself, or the purchase that added it."""
    origin = F.when(F.col("added_in") == 0, "catalogue").otherwise("purchase")
    return [origin.alias("origin"), F.col("entry_id").alias("source_id")]


@dataclass(frozen=True)
class Reconciliation:
    """A purchase batch, the pre-merge catalogue, and one row per product in the batch linking the two."""

    batch: DataFrame
    catalogue: DataFrame
    products: DataFrame
    stored: bool = False

    def with_skus(self, reserved_df: DataFrame | None = None) -> Reconciliation:
        """Materialize the products and assign each a `sku`, reusing its first entry's or generating a new one.

        New SKUs do not collide with those in `reserved_df`, which defaults to the catalogue.
        """
        skus_df = self.catalogue.select(
            *PRODUCT_KEY, F.col("entry_id").alias("head_id"), "sku"
        )
        products_df = materialize(
            self._with_texts(self.products).join(
                skus_df, ["head_id", *PRODUCT_KEY], "left"
            )
        )
        return replace(
            self,
            products=assign_skus(
                products_df, self.catalogue if reserved_df is None else reserved_df
            ),
            stored=True,
        )

    def _with_texts(self, products_df: DataFrame) -> DataFrame:
        text_cols = [
            null_if_missing(name).alias(alias)
            for name, alias in BATCH_TEXTS.items()
            if name in self.batch.columns
        ]
        texts_df = self.batch.select(
            "tenant_id", F.col("purchase_id").alias("first_id"), *text_cols
        )
        return (
            products_df.join(texts_df, ["first_id", "tenant_id"])
            if text_cols
            else products_df
        )

    def new_products(self) -> DataFrame:
        """Return the products missing from the catalogue, with the BATCH_TEXTS of their first purchase."""
        unmatched_df = self.products.filter("head_id IS NULL")
        return unmatched_df if self.stored else self._with_texts(unmatched_df)

    def events(self) -> DataFrame:
        """Return every purchase in the batch with its `kind`, `old_cost` and `new_cost`."""
        has_prior_cost = F.col("costed_id") < F.col("purchase_id")
        old_cost = F.coalesce("head_cost", F.when(has_prior_cost, F.col("batch_cost")))
        kind = (
            F.when(F.expr("head_id IS NULL AND purchase_id = first_id"), NEW)
            .when(old_cost.isNull(), ACTUAL)
            .when(old_cost == F.col("cost"), NOOP)
            .otherwise(POTENTIAL)
        )
        group_sizes_df = self.products.withColumnRenamed("purchases", "count")
        if self.stored and (
            hot_keys := find_large_groups(self.batch, PRODUCT_KEY, group_sizes_df)
        ):
            joined_df = salted_lookup_join(
                self.batch, self.products, hot_keys, "purchase_id"
            )
        else:
            joined_df = lookup_join(self.batch, self.products, PRODUCT_KEY)
        return joined_df.withColumns(
            {"kind": kind, "old_cost": old_cost, "new_cost": F.col("cost")}
        )

    def costs_after(self) -> DataFrame:
        """Return the effective post-merge `cost` of every product in the catalogue or the batch."""
        batch_costs_df = self.batch.groupBy(*PRODUCT_KEY).agg(
            first_non_null("cost", "purchase_id").alias("batch_cost")
        )
        joined_df = typed.heads(self.catalogue).join(
            batch_costs_df, list(PRODUCT_KEY), "full"
        )
        return joined_df.select(
            *PRODUCT_KEY, F.coalesce("head_cost", "batch_cost").alias("cost")
        )

    def _completions(self) -> DataFrame:
        """Return updates for products whose first entry has no cost. All their entries get the batch cost."""
        missing_cost_df = self.products.filter(
            "head_id IS NOT NULL AND head_cost IS NULL"
        )
        return missing_cost_df.select(
            *PRODUCT_KEY, F.struct("batch_cost").alias("_update")
        )

    def _updated(self, updates_df: DataFrame, how: str) -> DataFrame:
        cost = F.when(F.col("_update").isNull(), F.col("cost")).otherwise(
            F.col("_update.batch_cost")
        )
        return (
            lookup_join(self.catalogue, updates_df, PRODUCT_KEY, how)
            .withColumn("cost", cost)
            .drop("_update")
        )

    def stored_entries(self) -> DataFrame:
        """Return the existing catalogue entries with the batch's cost updates applied."""
        return self._updated(self._completions(), "left")

    def added_entries(self, run_number: int) -> DataFrame:
        """Build an entry for each new product, keyed by its first purchase id. Requires `with_skus`."""
        return self.new_products().select(
            *PRODUCT_KEY,
            "sku",
            F.col("first_id").alias("entry_id"),
            F.col("first_name").alias("title"),
            F.col("batch_cost").alias("cost"),
            F.lit(run_number).alias("added_in"),
            *(F.lit(value).alias(name) for name, value in NEW_ENTRY_CELLS.items()),
        )

    def catalogue_after(
        self, run_number: int = 1, changed_only: bool = False
    ) -> DataFrame:
        """Return existing and new entries. Columns unknown to the job are preserved, and null on new entries.

        The cost updates are materialized first. They are usually small, and once Spark knows their size,
        it can broadcast them instead of shuffling the catalogue.
        """
        existing_df = self._updated(
            materialize(self._completions()), "inner" if changed_only else "left"
        )
        return existing_df.unionByName(
            self.added_entries(run_number), allowMissingColumns=True
        )
