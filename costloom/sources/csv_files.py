"""Parse tables that store one CSV file per row into headers and numbered records.

Each file is accepted or rejected as a whole by the task that holds its row, so a malformed file never affects
another. That task also finds the record boundaries. The remaining work on a large file is distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions import cells, csv_text
from costloom.runtime.concurrency import repartition_if_small
from costloom.runtime.scratch import materialize
from costloom.sources.tables import PURCHASE_HEADERS

STATUS_OK = "ok"
NO_SHEET_FILE = "no_sheet_file"

LARGE_FILE_BYTES = 2**20
CHUNK_RECORDS = 5_000

OFFERS = "offers"
CATALOGUE = "catalogue"

# Required headers for each kind of upload.
UPLOAD_HEADERS = {OFFERS: ("asin", "cost"), CATALOGUE: ("ASIN", "SKU", "Cost")}


def deduplicate_files(files: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate files by id alone. For a large table, only the bodies of duplicates are shuffled."""
    duplicate_ids = materialize(
        files.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    deduplicated = files.join(duplicate_ids, id_column, "left_semi").dropDuplicates(
        [id_column]
    )
    return repartition_if_small(
        files.join(duplicate_ids, id_column, "left_anti").unionByName(deduplicated)
    )


def latest_per_tenant(files: DataFrame, id_column: str) -> DataFrame:
    """Return each tenant's latest file, deduplicated. Aggregates only ids to avoid shuffling bodies by tenant."""
    latest_ids = materialize(
        files.groupBy("tenant_id")
        .agg(F.max(id_column).alias(id_column))
        .select(id_column)
    )
    return deduplicate_files(files.join(latest_ids, id_column, "left_semi"), id_column)


def parse(files: DataFrame) -> DataFrame:
    """Add `headers`, `status` and `size_bytes` to rows with a CSV `body`.

    The status is 'no_header', 'open_quote', 'long_record' or, for a valid file, 'ok'.
    """
    headers = csv_text.split_cells(csv_text.header_record("body"))
    has_headers = F.col("headers").isNotNull()
    status = (
        F.when(
            csv_text.fits_width("body", F.coalesce(F.array_size("headers"), F.lit(1)))
            & has_headers,
            STATUS_OK,
        )
        .when(csv_text.has_unclosed_quote("body"), "open_quote")
        .when(has_headers, "long_record")
        .otherwise("no_header")
    )
    with_size = files.withColumn("size_bytes", F.octet_length("body"))
    return with_size.withColumn("headers", cells.once(headers)).withColumn(
        "status", cells.once(status)
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Apply `parse` to uploads and validate the required headers for each kind.

    The status is 'unknown_kind', 'broken', 'missing_headers' (see `absent_headers`) or 'ok'.
    Catalogue headers are trimmed; offer export headers must match exactly.
    """
    kind = F.col("kind")
    headers = F.when(
        kind == CATALOGUE, F.transform("headers", cells.trimmed)
    ).otherwise(F.col("headers"))
    missing_headers = F.coalesce(
        *(
            F.when(kind == name, csv_text.absent_headers("headers", required_headers))
            for name, required_headers in UPLOAD_HEADERS.items()
        )
    )
    status = (
        F.when(~kind.isin(*UPLOAD_HEADERS), "unknown_kind")
        .when(~is_valid_file(), "broken")
        .when(F.col("absent_headers") != "", "missing_headers")
        .otherwise(STATUS_OK)
    )
    parsed = parse(uploads).withColumn("headers", headers)
    return parsed.withColumn("absent_headers", missing_headers).withColumn(
        "status", status
    )


def is_valid_file() -> Column:
    return F.col("status") == STATUS_OK


def sheet_problem(has_missing_headers: Column) -> Column:
    """Return the rejection reason for a parsed sheet, or null if it is accepted."""
    return F.when(~is_valid_file(), "broken_sheet").when(
        has_missing_headers, "sheet_headers"
    )


def upload_problem() -> Column:
    """Return the rejection reason for a parsed upload, or null if it is accepted."""
    return F.when(F.col("status") == "broken", "broken_upload").when(
        ~is_valid_file(), "upload_headers"
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into arrays of raw records (`_lines`), each with its record offset (`_before`).

    Small files are not shuffled. Large files are split into chunks and repartitioned across tasks.
    """
    with_lines = files.withColumn(
        "_lines", cells.once(csv_text.data_records("body"))
    ).drop("body")
    is_large = F.col("size_bytes") > LARGE_FILE_BYTES
    chunks = (
        with_lines.filter(is_large)
        .withColumn(
            "_before",
            F.explode(F.sequence(F.lit(0), F.size("_lines"), F.lit(CHUNK_RECORDS))),
        )
        .withColumn("_lines", F.slice("_lines", F.col("_before") + 1, CHUNK_RECORDS))
        .repartition(F.get("_lines", 0), "_before")
    )
    return (
        with_lines.filter(~is_large).withColumn("_before", F.lit(0)).unionByName(chunks)
    )


def records(
    valid_files: DataFrame,
    keep: Sequence[str],
    column_headers: Mapping[str, Column | str],
) -> DataFrame:
    """Explode parsed, valid files into records: `keep`, a 1-based `record_no`, all `cells` and the mapped columns.

    `column_headers` maps column names to headers, either fixed or resolved per file. A mapped column is null
    if its cell or header is missing. Header positions are looked up once per file.
    """
    positions = [
        csv_text.header_position("headers", header).alias(name)
        for name, header in column_headers.items()
    ]
    chunks = _split_into_chunks(
        valid_files.select(*keep, "body", "size_bytes", *positions)
    )
    lines = chunks.select("*", F.posexplode("_lines").alias("_index", "_line"))
    return lines.withColumn("cells", cells.once(csv_text.split_cells("_line"))).select(
        *keep,
        (F.col("_before").cast("bigint") + F.col("_index") + 1).alias("record_no"),
        "cells",
        *(
            cells.null_if_missing(csv_text.cell_at("cells", name)).alias(name)
            for name in column_headers
        ),
    )


def extract_purchase_records(sheets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the ten purchase columns from every record of the valid files in the parsed `sheets`."""
    return records(
        sheets.filter(is_valid_file()),
        ["file_id", "tenant_id", *keep],
        PURCHASE_HEADERS,
    ).drop("cells")


def stored_header(column_name: str) -> Column:
    """Return the tenant's saved header for 'asin' or 'cogs', or null if unset."""
    return F.nullif(F.col("column_mapping")[column_name], F.lit(""))


def resolved_header(column_name: str) -> Column:
    """Return the saved header if the file has it, else the rightmost case-insensitive match for `column_name`."""
    stored = stored_header(column_name)
    matches = F.filter(
        F.array_distinct("headers"),
        lambda header: cells.ascii_lower(header) == column_name,
    )
    return F.when(F.array_contains("headers", stored), stored).otherwise(
        F.try_element_at(matches, F.lit(-1))
    )


def with_column_mapping(sheets: DataFrame, tenants: DataFrame) -> DataFrame:
    return sheets.join(
        tenants.select("tenant_id", "column_mapping"), "tenant_id", "left"
    )
