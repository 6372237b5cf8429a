"""Build input tables from folders of raw files supplied by tenants and the marketplace."""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom import xlsx
from costloom.sources.tables import SCHEMAS
from costloom.sources.workbook_files import parse_first_tab

_TENANT_PATH = r"/([0-9]+)/([0-9]+)\.(?:csv|xlsx)\z"
_UPLOAD_PATH = r"/([^/]+)/([0-9]+)/([0-9]+)\.(?:csv|xlsx)\z"


def _read_binary_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    return spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
    )


def _extract_from_path(pattern: str, group: int) -> Column:
    invalid_path_error = F.raise_error(
        F.concat("path", F.lit(f" does not match {pattern}"))
    )
    return F.when(
        F.col("path").rlike(pattern), F.regexp_extract("path", pattern, group)
    ).otherwise(invalid_path_error)


def _decode_content() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the `sheet_files` table from files named `folder/TENANT_ID/FILE_ID.csv`."""
    return _read_binary_files(spark, folder, "csv").select(
        _extract_from_path(_TENANT_PATH, 2).cast("bigint").alias("file_id"),
        _extract_from_path(_TENANT_PATH, 1).cast("bigint").alias("tenant_id"),
        F.col("modificationTime").alias("fetched_at"),
        _decode_content().alias("body"),
    )


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the `catalogue_workbooks` table from files named `folder/TENANT_ID/WORKBOOK_ID.xlsx`."""
    return _read_binary_files(spark, folder, "xlsx").select(
        _extract_from_path(_TENANT_PATH, 2).cast("bigint").alias("workbook_id"),
        _extract_from_path(_TENANT_PATH, 1).cast("bigint").alias("tenant_id"),
        F.col("modificationTime").alias("uploaded_at"),
        "content",
    )


def _first_tab_as_csv(workbook: bytes) -> str | None:
    """Convert the first tab to CSV. Return None for a corrupt workbook, which jobs report as a broken upload."""
    *records, headers = (cells for _, cells, _ in parse_first_tab(workbook))
    if headers is None:
        return None
    buffer = io.StringIO()
    padding = [""] * (max(map(len, records), default=0) - len(headers))
    csv.writer(buffer).writerows([headers + padding, *records])
    return buffer.getvalue()


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the `uploads` table from files named `folder/KIND/TENANT_ID/UPLOAD_ID.csv` or `.xlsx`."""

    @F.arrow_udf("string")
    def convert_to_csv(workbooks: pa.Array) -> pa.Array:
        return pa.array(
            [_first_tab_as_csv(workbook.as_py()) for workbook in workbooks], pa.string()
        )

    csv_uploads = _read_binary_files(spark, folder, "csv").withColumn(
        "body", _decode_content()
    )
    xlsx_uploads = _read_binary_files(spark, folder, "xlsx").withColumn(
        "body", convert_to_csv("content")
    )
    return csv_uploads.unionByName(xlsx_uploads).select(
        _extract_from_path(_UPLOAD_PATH, 3).cast("bigint").alias("upload_id"),
        _extract_from_path(_UPLOAD_PATH, 2).cast("bigint").alias("tenant_id"),
        F.col("modificationTime").alias("uploaded_at"),
        _extract_from_path(_UPLOAD_PATH, 1).alias("kind"),
        "body",
    )


def template_workbook_cells(spark: SparkSession, workbook: bytes) -> DataFrame:
    """Build the `template_cells` table with the blank listing workbook as its only version."""
    cells = [(1, *cell[1:]) for cell in xlsx.read_cells(workbook)]
    return spark.createDataFrame(cells, SCHEMAS["template_cells"])
