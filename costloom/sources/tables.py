"""The input tables and their schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costloom.errors import InputError
from costloom.runtime import files
from costloom.runtime.concurrency import run_concurrently

# Maps purchase column names to their headers in a tenant's sheet.
PURCHASE_HEADERS = {
    "date_text": "Date",
    "item_name": "Name",
    "size_color": "Size/Color",
    "bundled": "Bundled?",
    "amount_purchased": "Amount Purchased",
    "asin": "ASIN",
    "cogs": "COGS",
    "sale_price": "Sale Price",
    "order_no": "Order #",
    "prep_notes": "Prep Notes",
}
PURCHASE_CELLS = tuple(PURCHASE_HEADERS)

# Optional partition column for purchases: the purchase date truncated to the month.
MONTH = "purchase_month"

# Join key for products, which are matched within a tenant.
PRODUCT_KEY = ("tenant_id", "asin")

SCHEMAS = {
    "tenants": "tenant_id bigint, shop_name string, sheet string, email string, "
    "column_mapping struct<asin:string,cogs:string>",
    "purchases": "purchase_id bigint, tenant_id bigint, entered_at timestamp, "
    + ", ".join(f"{cell} string" for cell in PURCHASE_CELLS),
    "cost_catalogue": "entry_id bigint, tenant_id bigint, asin string, sku string, title string, "
    "labels string, cost double, vat_category string, hide string, marketplace string",
    "repricer_offers": "offer_id bigint, tenant_id bigint, sku string, asin string, title string, "
    "cost string, min_price string, price string",
    "sheet_files": "file_id bigint, tenant_id bigint, fetched_at timestamp, body string",
    "uploads": "upload_id bigint, tenant_id bigint, uploaded_at timestamp, kind string, body string",
    "catalogue_workbooks": "workbook_id bigint, tenant_id bigint, uploaded_at timestamp, file_name string, "
    "content binary",
    "template_cells": "template_id bigint, tab_name string, row_no int, col_no int, cell_text string",
    "job_watermarks": "mark_id bigint, job_name string, committed_at timestamp, body string",
}

# Tables that may be missing from the input. They are still validated when present.
OPTIONAL_TABLES = {"catalogue_workbooks", "job_watermarks", "template_cells"}

# Columns that may be missing from a table, in which case they are read as null.
OPTIONAL_COLUMNS = {
    "tenants": {"shop_name", "column_mapping"},
    "cost_catalogue": {"title", "labels", "vat_category", "hide", "marketplace"},
    "repricer_offers": {"sku", "title", "min_price", "price"},
    "catalogue_workbooks": {"file_name"},
}


@dataclass(frozen=True)
class Tables:
    """The input tables of a run, read from `folder/NAME.parquet` unless overridden in `sources`."""

    spark: SparkSession
    folder: str
    sources: Mapping[str, DataFrame | str] = field(default_factory=dict)

    def using(self, **sources: DataFrame | str) -> Tables:
        """Return a copy with the given tables overridden by a Parquet path or a DataFrame."""
        return replace(self, sources={**self.sources, **sources})

    def _source(self, name: str) -> DataFrame | str:
        return self.sources.get(name, f"{self.folder}/{name}.parquet")

    def has(self, name: str) -> bool:
        source = self._source(name)
        return not isinstance(source, str) or files.exists(self.spark, source)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding schema inference from the Parquet footers."""
        source = self._source(name)
        return (
            self.spark.read.schema(SCHEMAS[name]).parquet(source)
            if isinstance(source, str)
            else source
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, for jobs that pass through extra columns."""
        source = self._source(name)
        return self.spark.read.parquet(source) if isinstance(source, str) else source

    def validate(self, *names: str) -> None:
        """Raise InputError listing any missing tables, missing or mistyped columns, and null or duplicate tenant ids."""
        errors_per_table = run_concurrently(
            self.spark, *(partial(self._problems, name) for name in names)
        )
        if errors := [
            error for table_errors in errors_per_table for error in table_errors
        ]:
            raise InputError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        if name in OPTIONAL_TABLES and name not in self.sources and not self.has(name):
            return []
        try:
            actual_types = dict(self.as_stored(name).dtypes)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        errors = []
        for column in StructType.fromDDL(SCHEMAS[name]):
            expected_type = column.dataType.simpleString()
            if (
                column.name not in actual_types
                and column.name not in OPTIONAL_COLUMNS.get(name, ())
            ):
                errors.append(f"{name} lacks the column {column.name}")
            elif actual_types.get(column.name, expected_type) != expected_type:
                errors.append(
                    f"{name}.{column.name} is {actual_types[column.name]}, not {expected_type}"
                )
        return errors or (self._registry_problems() if name == "tenants" else [])

    def _registry_problems(self) -> list[str]:
        """Check for null or duplicate tenant ids, which could route one tenant's files to another."""
        violation = (
            self.read("tenants")
            .groupBy("tenant_id")
            .count()
            .filter("count > 1 OR tenant_id IS NULL")
            .first()
        )
        if violation is None:
            return []
        return [
            (
                "a tenant lacks its id"
                if violation.tenant_id is None
                else f"two tenants have the id {violation.tenant_id}"
            )
        ]
