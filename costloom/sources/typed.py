"""Parse the raw string columns of the input tables into typed columns.

Each function adds every typed column; Catalyst prunes the unused ones, along with the source
columns they depend on. In all three tables `asin` is normalized into the product key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions import cells
from costloom.functions.dates import day
from costloom.functions.money import to_cents
from costloom.sources.tables import PRODUCT_KEY, Tables

# A purchase is complete if it has a valid value in all of these columns.
REQUIRED_PURCHASE_COLUMNS = ("day", "asin", "units", "cost")

SOURCES = ("purchases", "catalogue", "offers")

_CATALOGUE_TEXT_COLUMNS = ("title", "labels", "vat_category", "hide", "marketplace")


@cache
def _purchase_columns() -> dict[str, Column]:
    return {
        "asin": cells.key("asin_text"),
        "day": day("date_text"),
        "cost": cells.parse_amount("cogs"),
        "units": cells.units("amount_purchased"),
        "sale_amount": cells.parse_amount("sale_price"),
        "is_restock": cells.is_restock("sale_price"),
    }


def type_purchases(
    df: DataFrame, having: Sequence[str] = (), filtered: Sequence[str] = ()
) -> DataFrame:
    """Add `day`, `cost`, `units`, `sale_amount` and `is_restock`. The raw ASIN is kept as `asin_text`.

    Only rows with a valid value in every `having` column are kept: an `asin` that identifies a product, a
    non-null `day`, or a positive `units`, `cost` or `sale_amount`. `filtered` lists any other columns that
    the caller will filter on, so that they are also parsed only once.
    """
    remaining_columns = dict(_purchase_columns())
    df = df.withColumnRenamed("asin", "asin_text")
    for name in having:
        df = df.withColumn(name, cells.once(remaining_columns.pop(name))).filter(
            _is_valid(name)
        )
    for name in filtered:
        df = df.withColumn(name, cells.once(remaining_columns.pop(name)))
    return df.withColumns(remaining_columns)


def _is_valid(column_name: str) -> Column:
    if column_name == "asin":
        return cells.is_identified(column_name)
    return (
        F.col(column_name).isNotNull()
        if column_name == "day"
        else F.col(column_name) > 0
    )


@cache
def _catalogue_columns() -> dict[str, Column]:
    return {
        "asin": cells.key("asin"),
        "sku": cells.key("sku"),
        "cost": cells.null_if_out_of_range("cost"),
        **{name: cells.null_if_missing(name) for name in _CATALOGUE_TEXT_COLUMNS},
        "added_in": F.lit(0),
    }


def normalize_catalogue(df: DataFrame) -> DataFrame:
    """Normalize keys, SKUs and costs, and convert missing text to null.

    `added_in` is the run that added an entry, or 0 for original entries. A tenant's catalogue is ordered by
    `added_in`, then `entry_id`. A published catalogue already has this column and is typed, so it is returned as is.
    """
    existing_columns = df.columns
    if "added_in" in existing_columns:
        return df
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in _CATALOGUE_TEXT_COLUMNS
        if name not in existing_columns
    }
    return df.withColumns({**_catalogue_columns(), **missing_columns})


def normalize_offers(df: DataFrame) -> DataFrame:
    """Normalize the product key and parse `cost` as a number. The raw cost is kept as `cost_text`."""
    return df.withColumns(
        {
            "cost_text": cells.null_if_missing("cost"),
            "asin": cells.key("asin"),
            "cost": cells.number("cost"),
        }
    )


def purchases(tables: Tables, having: Sequence[str] = ()) -> DataFrame:
    return type_purchases(tables.read("purchases"), having)


def catalogue(tables: Tables) -> DataFrame:
    return normalize_catalogue(tables.read("cost_catalogue"))


def read_full_catalogue(tables: Tables) -> DataFrame:
    """Read the catalogue including any extra stored columns, for jobs that republish it."""
    return normalize_catalogue(tables.as_stored("cost_catalogue"))


def offers(tables: Tables) -> DataFrame:
    return normalize_offers(tables.read("repricer_offers"))


def union_product_sources(tables: Tables) -> DataFrame:
    """Union all three tables into rows of `source` (one of SOURCES), `row_id`, product key and cost."""
    source_dfs = (
        df.select(
            F.lit(source).alias("source"),
            F.col(id_column).alias("row_id"),
            *PRODUCT_KEY,
            "cost",
        )
        for source, id_column, df in zip(
            SOURCES,
            ("purchase_id", "entry_id", "offer_id"),
            (purchases(tables), catalogue(tables), offers(tables)),
        )
    )
    return reduce(DataFrame.unionByName, source_dfs)


def filter_with_product_key(df: DataFrame) -> DataFrame:
    """Keep the typed rows whose `asin` identifies a product."""
    return df.filter(cells.is_identified("asin"))


def spend() -> Column:
    """Return the total cost of a typed purchase, exact to the cent."""
    return F.col("units") * to_cents("cost")


def heads(entries: DataFrame) -> DataFrame:
    """Return each product's first catalogue entry, which all jobs treat as authoritative even if it has no cost."""
    return entries.groupBy(*PRODUCT_KEY).agg(
        F.min("entry_id").alias("head_id"),
        *(
            F.min_by(name, "entry_id").alias(f"head_{name}")
            for name in ("cost", "sku", "title")
        ),
    )
