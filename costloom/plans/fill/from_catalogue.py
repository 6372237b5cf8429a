"""Cost fill with the reconciled catalogue as a fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.operators.skew import lookup_join
from costloom.plans.fill.job import read_export, write_exports
from costloom.plans.fill.matching import first_purchases
from costloom.plans.reconcile.pending import pending_reconciliation
from costloom.runtime.runs import Workspace
from costloom.sources import typed
from costloom.sources.tables import PRODUCT_KEY, Tables

# Sources of an offer's cost, in order of precedence.
_COST_COLUMN_BY_SOURCE = {
    "offer": "cost",
    "purchase": "purchase_cost",
    "catalogue": "catalogue_cost",
}


def offers_fill_from_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing offer costs from the first purchase, falling back to the post-reconciliation catalogue.

    Writes each tenant's export and returns every offer with its cost and that cost's `source`.
    """
    tables = Tables(spark, folder)
    purchase_costs = first_purchases(typed.purchases(tables)).select(
        *PRODUCT_KEY, "purchase_cost"
    )
    catalogue_costs = (
        pending_reconciliation(tables)
        .costs_after()
        .withColumnRenamed("cost", "catalogue_cost")
    )
    joined = lookup_join(
        read_export(tables),
        purchase_costs.join(catalogue_costs, list(PRODUCT_KEY), "full"),
        PRODUCT_KEY,
    )
    source = F.coalesce(
        *(
            F.when(F.col(column).isNotNull(), name)
            for name, column in _COST_COLUMN_BY_SOURCE.items()
        ),
        F.lit("none"),
    )
    filled = joined.withColumns(
        {"cost_source": source, "cost": F.coalesce(*_COST_COLUMN_BY_SOURCE.values())}
    )
    run = (
        Workspace.fresh(spark, "fill-from-catalogue").log("fill_from_catalogue").begin()
    )
    offers = run.write("offers", filled)
    write_exports(run, offers)
    run.commit()
    return offers.select(
        "offer_id", *PRODUCT_KEY, "cost", F.col("cost_source").alias("source")
    )
