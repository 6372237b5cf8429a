"""Parse and serialize CSV text for files that each have their own schema.

Spark's CSV reader requires one schema for all files, renames duplicate headers and truncates long
records. That doesn't suit tenant files, so they are parsed with regular expressions. Every quantifier
is possessive, so matching takes linear time and constant stack space regardless of cell or file size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.functions.cells import ColumnOrName, to_column

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,\r\n]*+'
_OPTIONAL_BOM = r"(?:\A\ufeff)?+"
_RECORD = rf"\G{_OPTIONAL_BOM}(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)({_CELL}(?:,{_CELL})*+)"
_QUOTED_CELL = rf'(?s)\A"({_INSIDE_QUOTES})"(.*+)'


def header_record(content: ColumnOrName) -> Column:
    """Return the raw header record without a byte-order mark, or null if there is no header."""
    return F.nullif(F.regexp_extract(content, _RECORD, 1), F.lit(""))


def data_records(content: ColumnOrName) -> Column:
    """Return the raw records after the header, skipping blank lines. Assumes there are no unclosed quotes."""
    return F.slice(
        F.regexp_extract_all(content, F.lit(_RECORD), 1), 2, F.octet_length(content)
    )


def has_unclosed_quote(content: ColumnOrName) -> Column:
    return to_column(content).rlike(
        rf'\A{_OPTIONAL_BOM}(?:{_CELL}[,\r\n])*+"{_INSIDE_QUOTES}\z'
    )


def fits_width(content: ColumnOrName, width: Column) -> Column:
    """Check that all quotes are closed and no record has more than `width` cells, without copying any text."""
    record_pattern = f"{_CELL}(?:,{_CELL}){{0,%1$d}}+"
    return F.rlike(
        content,
        F.format_string(
            rf"\A{_OPTIONAL_BOM}{record_pattern}(?:[\r\n]{record_pattern})*+\z",
            width - 1,
        ),
    )


def split_raw_cells(record: ColumnOrName) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CELL}),"), 1
    )


def split_cells(record: ColumnOrName) -> Column:
    """Split a record into cells and unquote them."""
    return F.transform(split_raw_cells(record), unquoted)


def unquoted(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(cell, _QUOTED_CELL, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)


def _quote(cell: ColumnOrName) -> Column:
    quote = F.lit('"')
    return F.concat(quote, F.replace(cell, quote, F.lit('""')), quote)


def _quote_if_needed(cell: Column) -> Column:
    return F.when(cell.rlike(r'[",\r\n]'), _quote(cell)).otherwise(cell)


def csv_line_from_columns(
    cells: Sequence[ColumnOrName | None], quote_all: bool = False
) -> Column:
    """Serialize a fixed list of columns as a CSV record. Null values and None entries become empty cells."""
    quote_fn = _quote if quote_all else _quote_if_needed
    empty = F.lit("")
    empty_cell = quote_fn(empty)
    serialized = (
        (
            empty_cell
            if cell is None
            else quote_fn(F.coalesce(to_column(cell).cast("string"), empty))
        )
        for cell in cells
    )
    return F.concat_ws(",", *serialized)


def csv_line(cells: ColumnOrName) -> Column:
    """Serialize an array of cells as a CSV record with minimal quoting. Null values become empty cells."""
    return F.array_join(F.transform(cells, _quote_if_needed), ",", "")


def cell_at(cells: ColumnOrName, col_no: ColumnOrName) -> Column:
    """Return the cell at a 1-based position, or null if the position is 0 or past the end of the record."""
    return F.get(cells, to_column(col_no) - 1)


def header_position(headers: ColumnOrName, header: Column | str) -> Column:
    """Return the 1-based position of the first column with this header, or 0 if not found."""
    return F.array_position(headers, header).cast("int")


def replace_cells(
    headers: ColumnOrName, cells: ColumnOrName, replacements: Mapping[str, Column]
) -> Column:
    """Resize a record to the header width and apply `replacements`, a mapping of header to new value."""

    def resolve_cell(_: Column, index: Column) -> Column:
        cell = F.get(cells, index)
        for header, value in replacements.items():
            cell = F.when(
                index + 1 == header_position(headers, header), value
            ).otherwise(cell)
        return cell

    return F.transform(headers, resolve_cell)


def absent_headers(headers: ColumnOrName, required: Sequence[str]) -> Column:
    """Return the `required` headers missing from a file, in the given order, joined by '|'."""
    return F.array_join(F.array_except(F.lit(list(required)), headers), "|")
