"""Build prep sheets directly from each tenant's latest fetched CSV file, regardless of its layout."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.prep.job import DELIVERED, NOTHING_NEW
from costloom.plans.prep.sheet import sheet_values, write_sheets
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sources import csv_files, typed
from costloom.sources.registry import PREP, filter_by_eligible_tenants, skip_reason
from costloom.sources.tables import PURCHASE_HEADERS, Tables
from costloom.sources.watermarks import (
    WATERMARK_FIELD,
    hold_tenant_watermarks,
    resolve_starting_watermark,
    with_tenant_watermark,
)

logger = logging.getLogger(__name__)

PREP_FROM_FILES = "prep_from_files"
NO_FILE, REJECTED = "no_file", "rejected"

# Sheet columns that treat a missing header differently from a missing value.
# Maps each to its source purchase column and the default used when the header is missing.
_MISSING_HEADER_DEFAULTS = {
    "item_name": ("item_name", ""),
    "size_color": ("size_color", "N/A"),
    "units_expected": ("amount_purchased", ""),
    "asin": ("asin", ""),
    "cogs": ("cogs", ""),
    "list_price": ("sale_price", "0.0"),
    "order_no": ("order_no", ""),
}


def rows_from_files(sheets: DataFrame) -> DataFrame:
    """Build sheet rows from the records in parsed `sheets` dated on or after their `since` watermark."""
    values = dict(sheet_values())
    for name, (source_col, default) in _MISSING_HEADER_DEFAULTS.items():
        has_header = F.array_contains("headers", PURCHASE_HEADERS[source_col])
        values[name] = F.when(has_header, values[name]).otherwise(default)
    records = typed.type_purchases(
        csv_files.extract_purchase_records(sheets, keep=["headers", "since"]),
        having=["day"],
    )
    return records.filter("day >= since").select(
        "tenant_id",
        "record_no",
        "file_id",
        *(value.alias(name) for name, value in values.items()),
    )


def _tenant_outcomes(
    tenants: DataFrame, sheets: DataFrame, rows: DataFrame
) -> DataFrame:
    missing_date_header = ~F.array_contains("headers", PURCHASE_HEADERS["date_text"])
    error = F.when(~csv_files.is_valid_file(), F.col("status")).when(
        missing_date_header, "no_date_header"
    )
    problem = csv_files.sheet_problem(missing_date_header)
    files = sheets.select(
        "tenant_id", "file_id", error.alias("error"), problem.alias("problem")
    )
    counts = rows.groupBy("tenant_id").agg(F.count("*").alias("delivered"))
    outcome = (
        F.when(F.col("file_id").isNull(), NO_FILE)
        .when(F.col("error").isNotNull(), REJECTED)
        .when(F.col("delivered").isNull(), NOTHING_NEW)
        .otherwise(DELIVERED)
    )
    return (
        tenants.join(files, "tenant_id", "left")
        .join(counts, "tenant_id", "left")
        .select(
            "tenant_id",
            F.col("email").alias("recipient"),
            "file_id",
            F.coalesce(skip_reason(PREP), outcome).alias("outcome"),
            F.when(F.isnull("file_id"), csv_files.NO_SHEET_FILE)
            .otherwise(F.col("problem"))
            .alias("reason"),
            "error",
            F.coalesce("delivered", F.lit(0)).alias("delivered"),
        )
    )


@frees_scratch
def stage_prep_from_files(
    tables: Tables, workspace: Workspace, options: JobOptions
) -> Run:
    """Stage a prep run from `sheet_files`, writing `rows`, `sheets` and `tenants`.

    An unreadable file is rejected in full without blocking other tenants. A malformed file stops the job
    watermark from advancing, while a missing file or Date column holds back only that tenant's watermark.
    In both cases the rows are still delivered once the sheet is fixed.
    """
    today = options.today
    tables.validate("sheet_files", "tenants", "job_watermarks")
    run = workspace.log(PREP_FROM_FILES).begin(label=options.label)
    tenants = tables.read("tenants")
    latest_files = csv_files.latest_per_tenant(tables.read("sheet_files"), "file_id")
    watermark, sheets = run_concurrently(
        tables.spark,
        lambda: resolve_starting_watermark(tables, PREP, run),
        lambda: materialize(
            csv_files.parse(filter_by_eligible_tenants(latest_files, tenants, PREP))
        ),
    )
    rows = run.write(
        "rows", rows_from_files(with_tenant_watermark(sheets, run, watermark))
    )

    def record_outcomes() -> None:
        outcomes = run.write("tenants", _tenant_outcomes(tenants, sheets, rows))
        hold_tenant_watermarks(
            outcomes.filter(F.col("outcome").isin(NO_FILE, REJECTED)), run, watermark
        )

    count_invalid = sheets.filter(~csv_files.is_valid_file()).count
    num_invalid, *_ = run_concurrently(
        tables.spark,
        count_invalid,
        record_outcomes,
        lambda: write_sheets(run, rows, "record_no"),
    )
    if num_invalid:
        logger.warning(
            "%d sheets are broken, so the watermark stays at %s", num_invalid, watermark
        )
    run.facts[WATERMARK_FIELD] = (watermark if num_invalid else today).isoformat()
    return run


def prep_sheet_from_files(
    spark: SparkSession, folder: str, clock: dt.datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Build prep sheets from the tenants' latest fetched files and return the delivered rows."""
    workspace = Workspace.fresh(spark, "prep-from-files")
    return (
        stage_prep_from_files(Tables(spark, folder), workspace, JobOptions(clock))
        .commit()
        .read("rows")
    )
