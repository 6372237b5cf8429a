"""Data quality checks for the purchase sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.functions import cells
from costloom.functions.dates import PARSEABLE_STYLES, date_style, day, utc_date
from costloom.operators.ranking import lower_medians
from costloom.operators.running import with_row_number
from costloom.operators.skew import lookup_join
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sources import typed
from costloom.sources.tables import MONTH, PRODUCT_KEY, PURCHASE_CELLS, Tables

OUTLIER_FACTOR = 4
OUTLIER_MIN_OBSERVATIONS = 5

_NO_PRICE = "sale_amount IS NULL AND NOT is_restock"


def _failed_checks() -> Column:
    failure_conditions = {
        "date": F.col("day").isNull(),
        "asin": ~cells.is_identified("asin"),
        "cost": F.expr("cost IS NULL OR cost <= 0"),
        "units": F.col("units").isNull(),
        "price": F.expr(_NO_PRICE),
    }
    return F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )


def stage_typed_purchases(tables: Tables, workspace: Workspace) -> Run:
    """Write `purchases` (typed, partitioned by month) and `review` (raw values of rows that fail validation).

    Invalid rows keep their raw cells in `typed_in`, so building the review table needs no second parse.
    """
    tables.validate("purchases")
    raw = tables.read("purchases").withColumn("typed_in", F.struct(*PURCHASE_CELLS))
    validated = typed.type_purchases(raw).withColumn("faults", _failed_checks())
    purchases = validated.select(
        "purchase_id",
        "tenant_id",
        F.col("day").alias("purchase_day"),
        "asin",
        "cost",
        "units",
        "sale_amount",
        "is_restock",
        F.datediff(utc_date("entered_at"), "day").alias("days_late"),
        "faults",
        F.when(F.col("faults") != "", F.col("typed_in")).alias("typed_in"),
        F.trunc("day", "month").alias(MONTH),
    )
    run = workspace.log("typed_purchases").begin()
    staged = run.write("purchases", purchases.hint("rebalance", MONTH), [MONTH])
    run.write(
        "review",
        staged.filter("faults != ''").select(
            "purchase_id", "tenant_id", "faults", "typed_in.*"
        ),
    )
    return run


def stage_monthly_purchases(tables: Tables, workspace: Workspace) -> Run:
    """Write the raw `purchases` partitioned by month, so downstream jobs can prune older partitions."""
    tables.validate("purchases")
    run = workspace.log("monthly_purchases").begin()
    purchases = tables.read("purchases").withColumn(
        MONTH, F.trunc(day("date_text"), "month")
    )
    run.write("purchases", purchases.hint("rebalance", MONTH), [MONTH])
    return run


def purchases_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw string purchases into a typed table and return it, with failed checks listed in `faults`."""
    run = stage_typed_purchases(
        Tables(spark, folder), Workspace.fresh(spark, "typed-purchases")
    )
    return run.commit().read("purchases").drop("typed_in", MONTH)


def sheet_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing, whitespace-padded and unparseable cells in every column of each tenant's sheet."""
    parse_failures = {
        "date_text": F.col("day").isNull(),
        "amount_purchased": F.col("units").isNull(),
        "asin": ~cells.is_valid_product_code("asin"),
        "cogs": F.col("cost").isNull(),
        "sale_price": F.expr(_NO_PRICE),
    }

    def profile_column(name: str) -> Column:
        cell = F.col(f"{name}_cell")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("cells"),
            (F.count("*") - F.count(cell)).alias("missing"),
            F.count_if(cells.is_padded(cell)).alias("padded"),
            F.count_if(cell.isNotNull() & parse_failures.get(name, F.lit(False))).alias(
                "unreadable"
            ),
            F.max(F.length(cell)).alias("longest"),
        )

    raw_columns = {
        f"{name}_cell": cells.null_if_missing(name) for name in PURCHASE_CELLS
    }
    purchases = typed.type_purchases(
        Tables(spark, folder).read("purchases").withColumns(raw_columns)
    )
    profiles = purchases.groupBy("tenant_id").agg(
        F.array(*map(profile_column, PURCHASE_CELLS)).alias("profiles")
    )
    return profiles.select("tenant_id", F.inline("profiles"))


def date_format_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List the date formats used in each tenant's sheet.

    `at_risk` flags the parseable formats that a reader would drop if it assumed the first parseable one.
    """
    purchases = Tables(spark, folder).read("purchases")
    formats = purchases.groupBy(
        "tenant_id", date_style("date_text").alias("style")
    ).agg(
        F.count("*").alias("purchases"),
        F.min("purchase_id").alias("first_purchase_id"),
        F.min_by(cells.null_if_missing("date_text"), "purchase_id").alias("example"),
    )
    # Window partitions stay small: each tenant has at most five rows after aggregation.
    parseable_id = F.when(
        F.col("style").isin(*PARSEABLE_STYLES), F.col("first_purchase_id")
    )
    first_parseable_id = F.min(parseable_id).over(Window.partitionBy("tenant_id"))
    return formats.withColumn(
        "at_risk", F.coalesce(parseable_id > first_parseable_id, F.lit(False))
    )


def find_duplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Find raw purchases that duplicate an earlier one from the same tenant on all ten trimmed columns."""
    fingerprint = cells.fingerprint(
        cells.trimmed(cells.text_or_default(name, "")) for name in PURCHASE_CELLS
    )
    fingerprinted = typed.type_purchases(purchases.withColumn("content", fingerprint))
    fingerprinted = materialize(
        fingerprinted.select("purchase_id", *PRODUCT_KEY, "units", "content")
    )
    dedup_keys = ["content", "tenant_id"]
    originals = fingerprinted.groupBy(*dedup_keys).agg(
        F.min("purchase_id").alias("original_id"), F.count("*").alias("size")
    )
    duplicates = with_row_number(
        fingerprinted, "copy_no", dedup_keys, ["purchase_id"]
    ).filter("copy_no > 1")
    return lookup_join(duplicates, originals.filter("size > 1"), dedup_keys).selectExpr(
        "purchase_id",
        "tenant_id",
        "original_id",
        "copy_no",
        "asin",
        "units AS extra_units",
    )


@frees_scratch
def stage_deduplication(tables: Tables, workspace: Workspace) -> Run:
    """Write the duplicate rows to `copies` and the deduplicated rows to `purchases`."""
    tables.validate("purchases")
    run = workspace.log("deduplicate").begin()
    purchases = tables.read("purchases")
    duplicates = run.write("copies", find_duplicate_purchases(purchases))
    run.write("purchases", purchases.join(duplicates, "purchase_id", "left_anti"))
    return run


def repeated_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated purchases and return the removed duplicates with the IDs of their originals."""
    run = stage_deduplication(
        Tables(spark, folder), Workspace.fresh(spark, "deduplicate")
    )
    return run.commit().read("copies")


def cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag costs above four times, or below a quarter of, the product's median cost across all tenants."""
    purchases = typed.purchases(Tables(spark, folder), having=["asin", "cost"])
    costs = materialize(purchases.select("purchase_id", *PRODUCT_KEY, "cost"))
    median_costs = lower_medians(costs, ["asin"], "cost").filter(
        F.col("observations") >= OUTLIER_MIN_OBSERVATIONS
    )
    cost, median = F.col("cost"), F.col("median")
    direction = F.when(cost > median * OUTLIER_FACTOR, "high").when(
        cost * OUTLIER_FACTOR < median, "low"
    )
    outliers = lookup_join(costs, median_costs, ["asin"], "inner").filter(
        direction.isNotNull()
    )
    return outliers.select(
        *costs.columns,
        median.alias("typical_cost"),
        "observations",
        direction.alias("side"),
    )
