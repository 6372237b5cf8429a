"""Read the cost catalogues that tenants submit as CSV uploads or workbooks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom import xlsx
from costloom.functions import cells, csv_text
from costloom.operators.ranking import top_per_group
from costloom.runtime.concurrency import run_concurrently
from costloom.runtime.scratch import materialize
from costloom.sources import csv_files, typed
from costloom.sources.tables import Tables
from costloom.sources.workbook_files import read_first_tab_rows

# Maps catalogue column names to their headers in the source files.
CATALOGUE_HEADERS = {
    "asin": "ASIN",
    "sku": "SKU",
    "title": "Title",
    "labels": "Labels",
    "cost": "Cost",
    "vat_category": "VAT_CATEGORY",
    "hide": "Hide",
}
KNOWN_HEADERS = {**CATALOGUE_HEADERS, "marketplace": "Marketplace"}

# Holds an entry's non-missing cells from all other columns, as structs of `col_no`, `header`, `text` and `kind`.
CUSTOM_CELLS = "own_cells"

UPLOAD, WORKBOOK = "upload", "workbook"
SOURCE_TABLES = {UPLOAD: "uploads", WORKBOOK: "catalogue_workbooks"}

FILE_KEY = ["source", "source_id"]

# When timestamps tie, an upload sorts before a workbook.
UPLOAD_ORDER = ["uploaded_at", *FILE_KEY]


def catalogue_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.filter(F.col("kind") == csv_files.CATALOGUE)


def available_sources(tables: Tables) -> list[str]:
    """Return the upload source, plus the workbook source if its table exists."""
    return [UPLOAD, WORKBOOK] if tables.has(SOURCE_TABLES[WORKBOOK]) else [UPLOAD]


@dataclass(frozen=True)
class CatalogueFiles:
    """Materialized catalogue files: parsed CSV uploads and workbook rows."""

    uploads: DataFrame | None = None
    workbook_rows: DataFrame | None = None

    @classmethod
    def read(
        cls,
        tables: Tables,
        sources: Sequence[str] | None = None,
        last_seen_ids: Mapping[str, int] | None = None,
    ) -> CatalogueFiles:
        """Validate the tables of `sources` (default: all available) and read each file after `last_seen_ids` once."""
        sources = sources or available_sources(tables)
        tables.validate(*(SOURCE_TABLES[source] for source in sources))

        def filter_new_files(source: str, files: DataFrame) -> DataFrame:
            is_new = (
                F.col(f"{source}_id") > last_seen_ids[source]
                if source in (last_seen_ids or ())
                else F.lit(True)
            )
            return csv_files.deduplicate_files(files.filter(is_new), f"{source}_id")

        def read_uploads() -> DataFrame:
            return materialize(
                csv_files.parse_uploads(
                    filter_new_files(UPLOAD, catalogue_uploads(tables.read("uploads")))
                )
            )

        def read_workbooks() -> DataFrame:
            files = tables.read("catalogue_workbooks").select(
                "workbook_id", "tenant_id", "uploaded_at", "content"
            )
            return materialize(read_first_tab_rows(filter_new_files(WORKBOOK, files)))

        readers = {UPLOAD: read_uploads, WORKBOOK: read_workbooks}
        parsed_by_source = dict(
            zip(sources, run_concurrently(tables.spark, *map(readers.get, sources)))
        )
        return cls(parsed_by_source.get(UPLOAD), parsed_by_source.get(WORKBOOK))

    def checked(self) -> DataFrame:
        """Return one row per file with its trimmed `headers` and `status`: 'broken', 'missing_headers' or 'ok'."""
        parsed_by_source = {UPLOAD: self.uploads}
        if self.workbook_rows is not None:
            header_rows = self.workbook_rows.filter("record_no = 0").withColumn(
                "headers", F.transform("cells", cells.trimmed)
            )
            missing = csv_text.absent_headers(
                "headers", csv_files.UPLOAD_HEADERS[csv_files.CATALOGUE]
            )
            status = F.when(F.isnull("headers"), "broken").when(
                missing != "", "missing_headers"
            )
            parsed_by_source[WORKBOOK] = header_rows.withColumns(
                {
                    "absent_headers": missing,
                    "status": status.otherwise(csv_files.STATUS_OK),
                }
            )
        columns = "tenant_id", "uploaded_at", "status", "absent_headers", "headers"
        metadata_dfs = (
            files.selectExpr(
                f"'{source}' AS source", f"{source}_id AS source_id", *columns
            )
            for source, files in parsed_by_source.items()
            if files is not None
        )
        return reduce(DataFrame.unionByName, metadata_dfs)

    def valid(self) -> DataFrame:
        return self.checked().filter(csv_files.is_valid_file()).drop("absent_headers")

    def rejected(self) -> DataFrame:
        return (
            self.checked()
            .filter(~csv_files.is_valid_file())
            .select(*FILE_KEY, "tenant_id", "status", "absent_headers")
        )

    def last_valid(self, order_by: Sequence[str] = tuple(UPLOAD_ORDER)) -> DataFrame:
        """Return the latest valid catalogue file for each tenant."""
        return top_per_group(
            self.valid(), ["tenant_id"], list(map(F.desc, order_by)), 1
        ).drop("place")

    def entries(self, selected_files: DataFrame) -> DataFrame:
        """Return the records of the valid `selected_files` as typed entries, numbered per file.

        Each entry includes CUSTOM_CELLS, FILE_KEY, all `cells`, and `width` (the position of its last non-empty cell).
        """
        records = reduce(DataFrame.unionByName, self._records(selected_files))
        known_columns = {
            name: csv_text.cell_at("cells", F.col("places")[index])
            for index, name in enumerate(KNOWN_HEADERS)
        }
        known_columns["cost"] = cells.number(known_columns["cost"])
        entries = records.select(
            *FILE_KEY,
            "tenant_id",
            F.col("record_no").alias("entry_id"),
            *(column.alias(name) for name, column in known_columns.items()),
            _custom_cells().alias(CUSTOM_CELLS),
            "cells",
            _populated_width("cells").alias("width"),
        )
        return typed.normalize_catalogue(entries)

    def _records(self, selected_files: DataFrame) -> list[DataFrame]:
        positions = F.array(
            *(
                csv_text.header_position("headers", header)
                for header in KNOWN_HEADERS.values()
            )
        ).alias("places")
        keep_columns = [*FILE_KEY, "tenant_id", "headers", "places"]
        record_dfs = []

        def join_file_metadata(df: DataFrame, source: str) -> DataFrame:
            files = selected_files.filter(F.col("source") == source).select(
                *FILE_KEY, "headers", positions
            )
            return (
                df.drop("headers")
                .withColumnRenamed(f"{source}_id", "source_id")
                .join(files, "source_id")
            )

        if self.uploads is not None:
            record_dfs.append(
                csv_files.records(
                    join_file_metadata(self.uploads, UPLOAD), keep_columns, {}
                ).withColumn("kinds", F.lit(""))
            )
        if self.workbook_rows is not None:
            data_rows = join_file_metadata(
                self.workbook_rows.filter("record_no > 0"), WORKBOOK
            )
            record_dfs.append(
                data_rows.select(*keep_columns, "record_no", "cells", "kinds")
            )
        return record_dfs


def select_catalogue_columns(entries: DataFrame) -> DataFrame:
    """Drop the columns of `entries` that are not part of a published catalogue."""
    return entries.drop(*FILE_KEY, "cells", "width")


def layouts(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each tenant's `headers` up to the last column with a header or value. Expects one file per tenant."""
    widths = entries.groupBy("tenant_id").agg(F.max("width").alias("width"))
    column_numbers = F.sequence(
        F.lit(1), F.greatest("width", _populated_width("headers"))
    )
    headers = F.transform(
        column_numbers,
        lambda col_no: F.coalesce(csv_text.cell_at("headers", col_no), F.lit("")),
    )
    return files.join(widths, "tenant_id", "left").select(
        "tenant_id", headers.alias("headers")
    )


def _populated_width(array_column: str) -> Column:
    return F.array_max(
        F.transform(array_column, lambda text, index: F.when(text != "", index + 1))
    )


def _custom_cells() -> Column:
    def to_custom_cell(text: Column, index: Column) -> Column:
        kind = F.coalesce(
            F.nullif(F.substring("kinds", index + 1, F.lit(1)), F.lit("")),
            F.lit(xlsx.TEXT),
        )
        header = F.coalesce(F.get("headers", index), F.lit(""))
        cell = F.struct(
            (index + 1).alias("col_no"),
            header.alias("header"),
            text.alias("text"),
            kind.alias("kind"),
        )
        return F.when(
            ~F.array_contains("places", index + 1)
            & cells.null_if_missing(text).isNotNull(),
            cell,
        )

    return F.array_compact(F.transform("cells", to_custom_cell))
