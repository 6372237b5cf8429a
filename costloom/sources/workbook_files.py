"""Parse tables of binary workbooks into the rows of each workbook's first tab."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costloom import xlsx

_BATCH_ROWS = 2_000
_ROW_SCHEMA = "record_no bigint, cells array<string>, kinds string"


def parse_first_tab(
    content: bytes | None,
) -> Iterator[tuple[int, list[str] | None, str | None]]:
    """Yield the record number, cells and one-letter cell type codes of every record, including empty ones.

    The header row is yielded last, as record 0, once the whole tab has been read. Its cells are None if
    the workbook is corrupt, in which case the preceding records must be discarded.
    """
    headers, last_record_no = [], 0
    try:
        workbook = xlsx.Workbook(content or b"")
        for row_no, cells_by_column in workbook.rows(workbook.tabs[0][1]):
            cells, cell_types = zip(
                *(
                    cells_by_column.get(col_no, ("", xlsx.TEXT))
                    for col_no in range(1, max(cells_by_column) + 1)
                )
            )
            if row_no == 1:
                headers = list(cells)
                continue
            yield from (
                (record_no, [], "")
                for record_no in range(last_record_no + 1, row_no - 1)
            )
            last_record_no = row_no - 1
            yield last_record_no, list(cells), "".join(cell_types)
    except xlsx.CORRUPT_WORKBOOK_ERRORS:
        headers = None
    yield 0, headers, None


def read_first_tab_rows(
    files: DataFrame,
    source_col: str = "content",
    load_bytes: Callable = lambda content: content,
) -> DataFrame:
    """Apply `parse_first_tab` to each file, keeping its other columns. `load_bytes` maps a `source_col` value to bytes.

    Rows are streamed, so a task holds one workbook and its shared strings in memory, but never all its rows.
    """
    row_schema = StructType.fromDDL(_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(row_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (file_index, *row)
                for file_index, file in enumerate(batch[source_col])
                for row in parse_first_tab(load_bytes(file.as_py()))
            )
            for chunk in batched(rows, _BATCH_ROWS):
                file_indices, *columns = zip(*chunk)
                result = batch.drop_columns(source_col).take(list(file_indices))
                for field, values in zip(arrow_schema, columns):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    return files.mapInArrow(
        parse_batches, StructType([*files.drop(source_col).schema, *row_schema])
    )
