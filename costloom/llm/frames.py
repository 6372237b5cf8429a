"""Shared DataFrame helpers for running Arrow UDFs over text and joining results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from costloom.functions.cells import by_name
from costloom.llm.arrays import CHUNK_BYTES, chunk_slices
from costloom.runtime.scratch import materialize

# Session config key for the maximum measured size of a table that is broadcast to avoid shuffling the texts.
BROADCAST_SETTING = "spark.costloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

ROW_COL = "row"


def sanitize_text(col_name: str = "text") -> Column:
    """Prepare a text column for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable:
    """Create an Arrow UDF that calls `func` on chunks of about `chunk_bytes` bytes, never splitting a text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk])

    return F.arrow_udf(process_batches, return_type)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows with about `chunk_bytes` bytes of `text` to the columns returned by `func`."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join and add a join hint based on its measured size.

    A small table is broadcast. A larger one uses a shuffle hash join, so the wide side is shuffled but
    never sorted. Columns must be numeric or boolean, structs of those types, or arrays of any of these.
    """
    materialized = materialize(df)
    row_bytes = F.lit(8)
    for field in materialized.schema:
        if isinstance(field.dataType, ArrayType):
            row_bytes += 24 + F.size(field.name).cast("bigint") * _value_bytes(
                field.dataType.elementType
            )
        else:
            row_bytes += _value_bytes(field.dataType)
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return materialized.hint(
        "broadcast" if total_bytes <= broadcast_threshold else "shuffle_hash"
    )


def _value_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 16 + sum(_value_bytes(field.dataType) for field in data_type)
    if isinstance(data_type, NumericType | BooleanType):
        return 8
    raise TypeError(f"{data_type.simpleString()} has no fixed size")


def join_flags(df: DataFrame, key: str, flags: DataFrame) -> DataFrame:
    """Join the boolean columns of `flags` to `df` on an integer `key`. A flag is true if any matching row sets it.

    Flags are packed into bitmaps of 64 consecutive keys per row. With sequential ids, this lets far more
    flags fit in a broadcast, which avoids shuffling the texts. All flags are false for a null key.
    """
    flag_names = [name for name in flags.columns if name != key]
    word = F.expr(f"shiftright(bigint({key}), 6)")
    mask = F.expr(f"shiftleft(1L, int(bigint({key}) & 63))")
    bitmaps = (F.bit_or(F.when(F.col(name), mask)).alias(name) for name in flag_names)
    joined = df.join(
        materialize_join_side(flags.groupBy(word.alias("_word")).agg(*bitmaps)),
        word == F.col("_word"),
        "left",
    )
    flag_cols = {
        name: F.coalesce(F.col(name).bitwiseAND(mask) != 0, F.lit(False))
        for name in flag_names
    }
    return joined.withColumns(flag_cols).drop("_word")


def doc_key_columns() -> list[Column]:
    """Return the join key: `doc_id` and `version`, a text hash that distinguishes rows with duplicate or null ids."""
    version = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(F.hash("text"))
    return [F.col("doc_id").cast("bigint").alias("doc_id"), version.alias("version")]


def pack_docs(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack each document into a `ROW_COL` struct so its column names cannot collide with `extra_cols`."""
    return docs.select(
        F.struct(*map(by_name, docs.columns)).alias(ROW_COL), *extra_cols
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack `docs` and left join `findings`, which must have at most one row per key (see `doc_key_columns`)."""
    lookup = materialize_join_side(findings).withColumnsRenamed(
        {"doc_id": "found_id", "version": "found_version"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.col("version") == F.col("found_version")
    )
    return pack_docs(docs, *doc_key_columns()).join(lookup, join_condition, "left")


def unpack_docs(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the original document columns and append `results`, replacing any column with the same name."""
    field_names = packed_df.schema[ROW_COL].dataType.names
    doc_cols = {
        name.lower() if name.lower() in results else name: F.col(ROW_COL)[name]
        for name in field_names
    }
    output_cols = doc_cols | {name: F.col("results")[name] for name in results}
    with_results = packed_df.select(
        ROW_COL,
        F.struct(*(col.alias(name) for name, col in results.items())).alias("results"),
    )
    return with_results.select(*(col.alias(name) for name, col in output_cols.items()))
