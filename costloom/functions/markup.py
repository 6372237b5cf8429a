"""Column expressions that render HTML and spreadsheet XML row by row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom import xlsx
from costloom.functions.cells import ColumnOrName, to_column

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def escape_xml(text: ColumnOrName) -> Column:
    """Escape text for use as element content. Invalid XML characters become the Unicode replacement character."""
    text = F.regexp_replace(text, xlsx.INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")
    for char, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def wrap_in_tags(open_tag: str, content: ColumnOrName, close_tag: str) -> Column:
    """Wrap `content` in the given tags, or return null if `content` is null."""
    return F.concat(F.lit(open_tag), content, F.lit(close_tag))


def sheet_cell(
    col_no: Column | int, text: ColumnOrName, cell_type: Column | str = xlsx.TEXT
) -> Column:
    """Build a cell struct for `sheet_row`. The type defaults to text, so values are never evaluated as formulas."""
    return F.struct(
        F.lit(col_no).alias("col_no"),
        to_column(text).cast("string").alias("text"),
        F.lit(cell_type).alias("kind"),
    )


def sheet_row(cells: Column, row_no: Column) -> Column:
    """Render an unordered array of cells as spreadsheet row XML, skipping empty cells and those in column 0."""
    row_ref = row_no.cast("string")

    def render_cell(cell: Column) -> Column:
        return F.concat(
            F.lit('<c r="'),
            _column_letters(cell.col_no),
            row_ref,
            F.lit('" '),
            _cell_content_xml(cell),
            F.lit("</c>"),
        )

    populated_cells = F.sort_array(
        F.filter(cells, lambda cell: (cell.text != "") & (cell.col_no > 0))
    )
    return F.concat(
        wrap_in_tags('<row r="', row_ref, '">'),
        F.array_join(F.transform(populated_cells, render_cell), ""),
        F.lit("</row>"),
    )


def _cell_content_xml(cell: Column) -> Column:
    text = escape_xml(
        F.regexp_replace(cell.text, xlsx.ESCAPE_START, xlsx.ESCAPED_UNDERSCORE)
    )
    return (
        F.when(cell.kind == xlsx.NUMBER, wrap_in_tags('t="n"><v>', cell.text, "</v>"))
        .when(
            cell.kind == xlsx.TRUTH,
            wrap_in_tags(
                't="b"><v>', F.when(cell.text == "True", "1").otherwise("0"), "</v>"
            ),
        )
        .otherwise(wrap_in_tags(xlsx.TEXT_OPENING, text, xlsx.TEXT_CLOSING))
    )


def _column_letters(col_no: Column) -> Column:
    """Convert a 1-based column number to letters: A to Z, then AA from column 27 and AAA from column 703."""
    letters = (
        F.when(
            col_no >= min_col_no,
            F.char(F.floor((col_no - min_col_no) / 26**exponent) % 26 + ord("A")),
        )
        for exponent, min_col_no in ((2, 703), (1, 27), (0, 1))
    )
    return F.concat_ws("", *letters)
