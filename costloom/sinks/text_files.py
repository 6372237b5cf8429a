"""Write exactly one sorted CSV or text file per tenant or upload, regardless of size.

A normal-sized group is sorted and serialized by the task that writes its file. A large group is split into
blocks that are sorted and serialized into pages in parallel, and the writer task only appends the pages. The
output is byte-identical either way. Every writer saves and returns an index of its files, with the key,
`location` and `size_bytes`.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, chain, count, groupby, islice, repeat
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.functions.csv_text import csv_line, csv_line_from_columns
from costloom.operators.skew import BLOCK_COL, split_large_groups
from costloom.runtime.concurrency import target_partition_count
from costloom.runtime.runs import Run
from costloom.sinks.direct import Target, index_table_name

PAGE_LINES = 2_000

_INDEX_BATCH_ROWS = 1_000

_READ_BYTES = 1 << 20


def write_lines(
    run: Run,
    name: str,
    extension: str,
    df: DataFrame,
    order: Sequence[str],
    line: Column,
    key: str = "tenant_id",
    header: str = "",
    openings: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Write `name/KEY=VALUE/name.extension` in UTF-8 for each key value, with one LF-terminated `line` per row.

    Every file starts with `header`. `openings` maps keys to a preamble written after it, and those keys
    get a file even if they have no rows. `sizes` optionally provides a precomputed row `count` per key.
    """
    terminated_line = F.concat(line, F.lit("\n"))
    small_groups, blocks = split_large_groups(df, [key], order, sizes)
    parts = [
        small_groups.withColumns(
            {"_text": F.lit(None).cast("string"), "_page": F.lit(0).cast("bigint")}
        )
    ]
    if blocks is not None:
        parts.append(_group_into_pages(blocks, key, order, terminated_line))
    if openings is not None:
        parts.append(openings.toDF(key, "_text").withColumn("_page", F.lit(-1)))
    combined_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sorted_df = combined_df.repartition(
        target_partition_count(df.sparkSession), key
    ).sortWithinPartitions(key, "_page", *order)
    target = Target.create(df.sparkSession, run.path(name))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def write_file(key_value: object, keyed_chunks: Iterator[tuple]) -> tuple:
            chunks = chain([header.encode()], map(itemgetter(1), keyed_chunks))
            return key_value, *target.store(
                f"{key}={key_value}/{name}.{extension}", chunks
            )

        groups = groupby(
            chain.from_iterable(map(_concat_text_by_key, batches)), itemgetter(0)
        )
        for index_rows in batched(
            (write_file(*group) for group in groups), _INDEX_BATCH_ROWS
        ):
            yield pa.record_batch(
                list(zip(*index_rows)), [key, "location", "size_bytes"]
            )

    index_schema = f"{key} {dict(df.dtypes)[key]}, location string, size_bytes bigint"
    text_df = sorted_df.select(key, F.coalesce("_text", terminated_line).alias("text"))
    return run.write(
        index_table_name(name), text_df.mapInArrow(write_partition, index_schema)
    )


def _group_into_pages(
    blocks: DataFrame, key: str, order: Sequence[str], text: Column
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(key, BLOCK_COL).orderBy(*order))
    lines = blocks.withColumn("_place", row_number).select(
        key, BLOCK_COL, "_place", text.alias("_text")
    )
    page_id = F.expr(
        f"shiftleft(bigint({BLOCK_COL}), 32) + _place DIV {PAGE_LINES}"
    ).alias("_page")
    page_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("_place", "_text")))["_text"], ""
    )
    return (
        lines.groupBy(key, BLOCK_COL, page_id)
        .agg(page_text.alias("_text"))
        .drop(BLOCK_COL)
    )


def _concat_text_by_key(batch: pa.RecordBatch) -> Iterator[tuple[object, pa.Buffer]]:
    """Concatenate the text of consecutive rows with the same key, vectorized to avoid per-row Python overhead."""
    keys, texts = batch.columns
    runs = pc.run_end_encode(keys)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], texts),
        pa.scalar("", texts.type),
    )
    return zip(runs.values.to_pylist(), (text.as_buffer() for text in joined))


def write_tenant_csv(
    run: Run,
    name: str,
    df: DataFrame,
    order: Sequence[str],
    columns: Sequence[tuple[str, Column | None]],
    quote_all: bool = False,
    tenants: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Write a CSV per tenant from (header, value) pairs (None for blank). `tenants` get a file even with no rows."""
    headers, values = zip(*columns)
    header = io.StringIO()
    csv.writer(
        header,
        lineterminator="\n",
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    ).writerow(headers)
    preambles = None if tenants is None else tenants.select("tenant_id", F.lit(""))
    line = csv_line_from_columns(values, quote_all)
    return write_lines(
        run,
        name,
        "csv",
        df,
        order,
        line,
        header=header.getvalue(),
        openings=preambles,
        sizes=sizes,
    )


def read_tenant_csv(run: Run, name: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of `write_tenant_csv` as string `columns`, plus `tenant_id` and a 1-based `line_no`.

    Files are assigned to tasks via the index table, and each is streamed by the task that numbers its records.
    Spark's reader would first list every tenant folder, with one task each, and hold all paths on the driver.
    """
    spark = run.log.spark
    target = Target.create(spark, run.path(name))
    arrow_schema = pa.schema(
        {"cells": pa.list_(pa.string()), "tenant_id": pa.int64(), "line_no": pa.int64()}
    )

    def read_records(entry: dict) -> Iterator[tuple]:
        stream = io.BufferedReader(target.open(entry["location"]), _READ_BYTES)
        with io.TextIOWrapper(stream, "utf-8", "replace", newline="") as text_stream:
            yield from zip(
                islice(csv.reader(text_stream), 1, None),
                repeat(entry["tenant_id"]),
                count(1),
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        index_entries = (entry for batch in batches for entry in batch.to_pylist())
        for page in batched(
            chain.from_iterable(map(read_records, index_entries)), PAGE_LINES
        ):
            yield pa.record_batch(list(zip(*page)), schema=arrow_schema)

    index_df = (
        run.read(index_table_name(name))
        .select("tenant_id", "location")
        .repartition(target_partition_count(spark), "tenant_id")
    )
    df = index_df.mapInArrow(
        read_partition, "cells array<string>, tenant_id bigint, line_no bigint"
    )
    return df.select(
        *(F.col("cells")[i].alias(column) for i, column in enumerate(columns)),
        "tenant_id",
        "line_no",
    )


def write_custom_layout_csv(
    run: Run,
    name: str,
    headers: DataFrame,
    records: DataFrame,
    key: str,
    order: Sequence[str] = ("record_no",),
) -> DataFrame:
    """Write CSV files with per-file columns, given a `headers` array per file and a `cells` array per record."""
    header_lines = headers.select(key, F.concat(csv_line("headers"), F.lit("\n")))
    df = records.select(key, *order, "cells")
    return write_lines(
        run, name, "csv", df, order, csv_line("cells"), key, openings=header_lines
    )
