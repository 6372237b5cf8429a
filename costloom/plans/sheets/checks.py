"""Validate that files can be parsed and have the columns that jobs require.

Files are validated without shuffling their contents. Duplicate deliveries are dropped from the small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import cells, csv_text
from costloom.sources import csv_files
from costloom.sources.tables import PURCHASE_HEADERS, Tables


def sheet_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the parse status, shape and missing headers of each fetched sheet."""
    sheets = csv_files.parse(Tables(spark, folder).read("sheet_files"))
    cell_counts = F.transform(
        csv_text.data_records("body"),
        lambda record: F.size(csv_text.split_raw_cells(record)),
    )
    sheets = sheets.withColumn("widths", cells.once(cell_counts))
    width = F.size("headers")
    metrics = {
        "header_cells": width,
        "records": F.size("widths").cast("bigint"),
        "short_records": F.size(F.filter("widths", lambda count: count < width)).cast(
            "bigint"
        ),
        "first_long_record": F.nullifzero(
            F.array_position(F.transform("widths", lambda count: count > width), True)
        ),
        "absent_headers": csv_text.absent_headers(
            "headers", list(PURCHASE_HEADERS.values())
        ),
    }
    has_metrics = F.col("status").isin(csv_files.STATUS_OK, "long_record")
    return sheets.select(
        "file_id",
        "tenant_id",
        "status",
        *(F.when(has_metrics, value).alias(name) for name, value in metrics.items()),
    ).distinct()


def _resolve_column(column_name: str) -> Column:
    stored_header = csv_files.stored_header(column_name)
    header = csv_files.resolved_header(column_name)
    method = (
        F.when(header == stored_header, "stored")
        .when(header.isNotNull(), "detected")
        .otherwise("unresolved")
    )
    return F.struct(
        F.lit(column_name).alias("wanted"),
        F.col("tenant_id"),
        method.alias("method"),
        header.alias("header"),
        csv_text.header_position("headers", header).alias("col_no"),
        (stored_header.isNotNull() & ~stored_header.eqNullSafe(header)).alias(
            "stale_choice"
        ),
    )


def sheet_column_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the product-code and cost columns of each valid sheet, and flag stale column mappings."""
    tables = Tables(spark, folder)
    valid_df = csv_files.parse(tables.read("sheet_files")).filter(
        csv_files.is_valid_file()
    )
    sheets = csv_files.with_column_mapping(
        valid_df.select("file_id", "tenant_id", "headers"), tables.read("tenants")
    )
    return sheets.select(
        "file_id", F.inline(F.array(_resolve_column("asin"), _resolve_column("cogs")))
    ).distinct()


def upload_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each upload against its job's required headers, and count its rows without a cost."""
    uploads = csv_files.parse_uploads(Tables(spark, folder).read("uploads"))
    cost_header = F.when(F.col("kind") == csv_files.OFFERS, "cost").otherwise("Cost")
    resolved_df = uploads.withColumn(
        "cost_column", cells.once(csv_text.header_position("headers", cost_header))
    )
    resolved_df = resolved_df.withColumn(
        "records", cells.once(csv_text.data_records("body"))
    )
    costs = F.transform(
        "records",
        lambda record: csv_text.cell_at(
            csv_text.split_raw_cells(record), "cost_column"
        ),
    )
    missing_costs = F.filter(
        costs, lambda cell: cells.number(csv_text.unquoted(cell)).isNull()
    )
    return resolved_df.select(
        "upload_id",
        "tenant_id",
        "kind",
        "status",
        F.when(F.col("status") == "missing_headers", F.col("absent_headers")).alias(
            "absent_headers"
        ),
        F.when(csv_files.is_valid_file(), F.size("records"))
        .cast("bigint")
        .alias("records"),
        F.when(csv_files.is_valid_file(), F.size(missing_costs))
        .cast("bigint")
        .alias("costless"),
    ).distinct()
