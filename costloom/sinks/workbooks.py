"""Write one workbook per tenant, splitting into volumes at the format's row limit.

Rows are numbered and rendered to XML in parallel, regardless of tenant size. The task that writes a
workbook only streams the pre-rendered pages into the zip entry of a single worksheet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom import xlsx
from costloom.functions.markup import sheet_row
from costloom.operators.running import with_row_number
from costloom.runtime.concurrency import target_partition_count
from costloom.runtime.runs import Run
from costloom.sinks.direct import Target, index_table_name

PAGE_ROWS = 1_000

_INDEX_SCHEMA = "tenant_id bigint, volume bigint, location string, size_bytes bigint, first_place bigint, row_count bigint"


def write_tenant_workbooks(
    run: Run,
    name: str,
    template: xlsx.WorkbookTemplate,
    tenants: DataFrame,
    df: DataFrame,
    order_by: list[str],
    cells: Column,
    max_rows: int = xlsx.MAX_ROWS,
) -> DataFrame:
    """Write each tenant's rows to a copy of `template`, then write and return an index of the files.

    `cells` is the array column passed to `sheet_row`. If `tenants` has a `header_cells` array, it is written
    above the data in each file. A tenant gets additional volumes only if it exceeds `max_rows`. The index
    records each file's `first_place` (starting position within the tenant's rows) and `row_count`.
    """
    has_headers = "header_cells" in tenants.columns
    row_offset = template.last_row + has_headers
    numbered = with_row_number(
        df.join(tenants, "tenant_id", "left_semi"), "_place", ["tenant_id"], order_by
    )
    numbered = numbered.withColumn(
        "_row_no", F.expr(f"(_place - 1) % {max_rows - row_offset} + {row_offset + 1}")
    )
    volume = F.expr(f"(_place - 1) DIV {max_rows - row_offset} + 1").alias("volume")
    rendered = numbered.select(
        "tenant_id", volume, "_row_no", sheet_row(cells, F.col("_row_no")).alias("xml")
    )
    pages = rendered.groupBy(
        "tenant_id", "volume", F.expr(f"_row_no DIV {PAGE_ROWS} AS page")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("_row_no", "xml")))["xml"], ""
        ).alias("xml"),
        F.count("*").alias("rows"),
    )
    header = (
        sheet_row(F.col("header_cells"), F.lit(row_offset))
        if has_headers
        else F.lit("")
    )
    pages = tenants.select("tenant_id", header.alias("header")).join(
        pages, "tenant_id", "left"
    )
    pages = pages.fillna({"volume": 1, "xml": "", "rows": 0})
    partitioned_pages = pages.repartition(
        target_partition_count(df.sparkSession), "tenant_id", "volume"
    )
    sorted_pages = partitioned_pages.sortWithinPartitions("tenant_id", "volume", "page")
    target = Target.create(df.sparkSession, run.path(name))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_stream = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (tenant_id, volume_no), volume_pages in groupby(
            page_stream, itemgetter("tenant_id", "volume")
        ):
            row_counts = []
            content = template.filled(_iter_page_xml(volume_pages, row_counts))
            suffix = f"-{volume_no}" if volume_no > 1 else ""
            location, size = target.store(
                f"tenant_id={tenant_id}/workbook{suffix}.{template.extension}",
                [content],
            )
            file_info = {
                "tenant_id": tenant_id,
                "volume": volume_no,
                "location": location,
                "size_bytes": size,
            }
            row_range = {
                "first_place": (volume_no - 1) * (max_rows - row_offset) + 1,
                "row_count": sum(row_counts),
            }
            yield pa.RecordBatch.from_pylist([file_info | row_range])

    return run.write(
        index_table_name(name), sorted_pages.mapInArrow(write_partition, _INDEX_SCHEMA)
    )


def _iter_page_xml(pages: Iterator[dict], row_counts: list[int]) -> Iterator[str]:
    """Yield each page's XML, prepending the header row to the first, and append its row count to `row_counts`."""
    for page in pages:
        yield page["xml"] if row_counts else page["header"] + page["xml"]
        row_counts.append(page["rows"])
