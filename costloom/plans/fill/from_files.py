"""Fill missing costs in uploaded repricer exports from each tenant's latest fetched sheet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.functions import cells, csv_text
from costloom.operators.skew import lookup_join
from costloom.plans.fill.matching import fill_costs
from costloom.plans.options import JobOptions
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.runs import Run, Workspace
from costloom.runtime.scratch import frees_scratch, materialize
from costloom.sinks.text_files import write_custom_layout_csv
from costloom.sources import csv_files, typed
from costloom.sources.tables import Tables

FILL_FROM_FILES = "fill_from_files"

_MAPPED_FIELDS = ("asin", "cogs")
_RESULT_COLUMNS = ("upload_id", "record_no", "tenant_id", "asin", "cost", "filled")


def parse_exports(uploads: DataFrame) -> DataFrame:
    """Deduplicate, parse and validate the uploads that are repricer exports."""
    return csv_files.parse_uploads(
        csv_files.deduplicate_files(
            uploads.filter(F.col("kind") == csv_files.OFFERS), "upload_id"
        )
    )


def extract_uploaded_offers(exports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the records of valid exports as typed offers, including all their `cells` and `headers`."""
    keep = ["upload_id", "tenant_id", "headers", *keep]
    headers_by_column = {
        name: name for name in csv_files.UPLOAD_HEADERS[csv_files.OFFERS]
    }
    return typed.normalize_offers(
        csv_files.records(
            exports.filter(csv_files.is_valid_file()), keep, headers_by_column
        )
    )


def write_filled_uploads(run: Run, exports: DataFrame, offers: DataFrame) -> None:
    """Write each export with normalized ASINs and filled costs, preserving its original columns and order."""
    replacements = {"asin": F.col("asin"), "cost": F.col("cost").cast("string")}
    records = offers.withColumn(
        "cells", csv_text.replace_cells("headers", "cells", replacements)
    )
    write_custom_layout_csv(run, "exports", exports, records, "upload_id")


def _merge_column_mappings(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    """Coalesce each tenant's `column_mapping` field by field, giving `preferred` precedence over `fallback`."""
    fallback_mappings = fallback.select(
        "tenant_id", F.col("column_mapping").alias("fallback")
    )
    fields = (
        F.coalesce(csv_files.stored_header(name), F.col("fallback")[name]).alias(name)
        for name in _MAPPED_FIELDS
    )
    return preferred.join(fallback_mappings, "tenant_id", "full").select(
        "tenant_id", F.struct(*fields).alias("column_mapping")
    )


def _latest_sheets(tables: Tables, mappings: DataFrame) -> DataFrame:
    latest_files = csv_files.latest_per_tenant(tables.read("sheet_files"), "file_id")
    sheets = csv_files.parse(csv_files.with_column_mapping(latest_files, mappings))
    return sheets.withColumns(
        {f"{name}_header": csv_files.resolved_header(name) for name in _MAPPED_FIELDS}
    )


def _extract_sheet_purchases(sheets: DataFrame) -> DataFrame:
    headers_by_column = {"asin": F.col("asin_header"), "cogs": F.col("cogs_header")}
    return csv_files.records(sheets, ["tenant_id"], headers_by_column).select(
        "tenant_id",
        F.col("record_no").alias("purchase_id"),
        cells.key("asin").alias("asin"),
        cells.parse_amount("cogs").alias("cost"),
        cells.is_invalid_amount("cogs").alias("unreadable"),
    )


def _with_rejection_reason(
    exports: DataFrame, sheets: DataFrame, invalid_purchases: DataFrame
) -> DataFrame:
    """Add a rejection `reason` to each export, null for accepted exports."""
    sheet_error = csv_files.sheet_problem(
        F.isnull("asin_header") | F.isnull("cogs_header")
    )
    sheets_with_counts = sheets.join(
        invalid_purchases.groupBy("tenant_id").count(), "tenant_id", "left"
    )
    sheet_status = sheets_with_counts.select(
        "tenant_id",
        "file_id",
        sheet_error.alias("problem"),
        F.col("count").alias("unreadable"),
    )
    reason = F.coalesce(
        F.when(F.isnull("file_id"), csv_files.NO_SHEET_FILE).otherwise(
            F.col("problem")
        ),
        csv_files.upload_problem(),
        F.when(F.col("unreadable") > 0, "unreadable_cost"),
    )
    return lookup_join(exports, sheet_status, ["tenant_id"]).withColumn(
        "reason", reason
    )


@frees_scratch
def stage_fill_from_files(
    tables: Tables, workspace: Workspace, options: JobOptions
) -> Run:
    """Write `offers`, `exports` (one CSV per upload), `refused` (with reasons) and `column_choices`.

    A sheet's ASIN and cost columns come from the registry mapping, falling back to the previous run's, and
    are detected by name if the mapped header is missing. In strict mode, a single unparseable cost rejects
    all of the tenant's uploads; otherwise it is treated as missing.
    """
    tables.validate("uploads", "sheet_files", "tenants")
    run = workspace.log(FILL_FROM_FILES).begin(label=options.label)
    previous_mappings = [run.previous.read("column_choices")] if run.previous else []
    sheets, exports = run_concurrently(
        tables.spark,
        lambda: materialize(
            _latest_sheets(
                tables,
                reduce(
                    _merge_column_mappings, previous_mappings, tables.read("tenants")
                ),
            )
        ),
        lambda: materialize(parse_exports(tables.read("uploads"))),
    )
    valid_sheets = sheets.filter(csv_files.is_valid_file()).dropna(
        subset=["asin_header", "cogs_header"]
    )
    mappings = valid_sheets.selectExpr(
        "tenant_id",
        "struct(asin_header AS asin, cogs_header AS cogs) AS column_mapping",
    )
    purchases = materialize(_extract_sheet_purchases(valid_sheets))
    validated = materialize(
        _with_rejection_reason(
            exports, sheets, purchases.filter(F.col("unreadable") & options.strict)
        )
    )
    accepted = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")

    def fill_and_write_offers() -> None:
        filled = fill_costs(extract_uploaded_offers(accepted), purchases)
        offers = run.write(
            "offers", filled.select(*_RESULT_COLUMNS, "headers", "cells")
        )
        write_filled_uploads(run, accepted, offers)

    run_concurrently(
        tables.spark,
        fill_and_write_offers,
        lambda: run.write(
            "refused", rejected.select("upload_id", "tenant_id", "file_id", "reason")
        ),
        lambda: run.write(
            "column_choices",
            reduce(_merge_column_mappings, previous_mappings, mappings),
        ),
    )
    return run


def _run_fill_from_files(spark: SparkSession, folder: str, strict: bool) -> DataFrame:
    workspace = Workspace.fresh(spark, "fill-from-files")
    run = stage_fill_from_files(
        Tables(spark, folder), workspace, JobOptions(strict=strict)
    ).commit()
    return run.read("offers").select(*_RESULT_COLUMNS)


def cost_fill_strict_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Fill uploaded exports from the tenants' raw sheets, rejecting sheets with an unparseable cost."""
    return _run_fill_from_files(spark, folder, strict=True)


def cost_fill_lenient_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Fill uploaded exports from the tenants' raw sheets, treating unparseable costs as missing."""
    return _run_fill_from_files(spark, folder, strict=False)
