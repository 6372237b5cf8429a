"""Read and write the XLSX zip container (ECMA-376). The worksheet row XML is built by Spark."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from functools import cached_property, reduce
from itertools import chain, groupby
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

MAX_ROWS = 1_048_576

# Cell data types: string, number and boolean.
TEXT, NUMBER, TRUTH = "s", "n", "b"

TEXT_OPENING = 't="inlineStr"><is><t xml:space="preserve">'
TEXT_CLOSING = "</t></is>"

# Characters that are invalid in XML, and underscores that a reader would parse as the start of an escape sequence.
INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]"
ESCAPE_START = "_(?=x[0-9A-Fa-f]{4}_)"
ESCAPED_UNDERSCORE = "_x005F_"

# Exceptions that can be raised when reading a corrupt workbook or a non-XLSX file.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_ESCAPE_PATTERN = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def column_letters(col_no: int) -> str:
    quotient, remainder = divmod(col_no - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _column_number(cell_ref: str) -> int:
    return reduce(
        lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1,
        filter(str.isalpha, cell_ref),
        0,
    )


def _zip_parts(parts: Mapping[str, Iterable[str | bytes]]) -> bytes:
    """Zip the parts, buffering only compressed bytes. Timestamps are left unset so task retries are deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, chunks in parts.items():
            entry = zipfile.ZipInfo(name)
            entry.compress_type = zipfile.ZIP_DEFLATED
            with archive.open(entry, "w") as stream:
                for chunk in chunks:
                    stream.write(chunk.encode() if isinstance(chunk, str) else chunk)
    return buffer.getvalue()


def _build_relationships_xml(rel_type: str, targets: Iterable[str]) -> str:
    rels_xml = "".join(
        f'<Relationship Id="rId{rel_no}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="/{target}"/>'
        for rel_no, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">{rels_xml}</Relationships>'


def _escape_text(text: str) -> str:
    sanitized = re.sub(INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}", text)
    return escape(re.sub(ESCAPE_START, ESCAPED_UNDERSCORE, sanitized), {"\r": "&#13;"})


def _render_rows_by_tab(cells: Iterable[tuple[str, int, int, str]]) -> dict[str, str]:
    rows_by_tab = defaultdict(list)
    for (tab, row_no), row_cells in groupby(sorted(cells), lambda cell: cell[:2]):
        cells_xml = "".join(
            f'<c r="{column_letters(col_no)}{row_no}" {TEXT_OPENING}{_escape_text(text)}{TEXT_CLOSING}</c>'
            for _, _, col_no, text in row_cells
        )
        rows_by_tab[tab].append(f'<row r="{row_no}">{cells_xml}</row>')
    return {tab: "".join(rows) for tab, rows in rows_by_tab.items()}


def create_workbook(
    cells: Iterable[tuple[str, int, int, str]] = (), first_tab: str | None = None
) -> bytes:
    """Build a workbook from (tab name, row number, column number, text) tuples."""
    rows_by_tab = ({first_tab: ""} if first_tab else {}) | _render_rows_by_tab(cells)
    sheets = {
        f"xl/worksheets/sheet{tab_no}.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        for tab_no, rows_xml in enumerate(rows_by_tab.values(), 1)
    }
    content_types = {
        "xl/workbook.xml": "sheet.main",
        **dict.fromkeys(sheets, "worksheet"),
    }
    overrides_xml = "".join(
        f'<Override PartName="/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{content_types[part]}+xml"/>'
        for part in content_types
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(re.sub(INVALID_XML_CHARS, "_", tab))} sheetId="{tab_no}" r:id="rId{tab_no}"/>'
        for tab_no, tab in enumerate(rows_by_tab, 1)
    )
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types"><Default Extension="rels" '
        f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{overrides_xml}</Types>',
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml("worksheet", sheets),
        **sheets,
    }
    return _zip_parts({name: [text] for name, text in parts.items()})


class Workbook:
    """Workbook reader that loads parts lazily and streams each tab row by row."""

    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        self._main = self._related("").get("officeDocument", "xl/workbook.xml")
        self._parts = self._related(self._main)

    def _related(self, part: str) -> dict[str, str]:
        """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        if rels_path not in self.archive.namelist():
            return {}
        return {
            key: posixpath.normpath(
                posixpath.join(f"/{folder}", rel.get("Target", ""))
            )[1:]
            for rel in self._elements(rels_path, "Relationship")
            for key in (rel.get("Id"), posixpath.basename(rel.get("Type", "")))
        }

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        with self.archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                element.tag = element.tag.rpartition("}")[2]
                if element.tag == tag:
                    yield element
                    element.clear()

    @cached_property
    def tabs(self) -> list[tuple[str, str]]:
        """The (tab name, part path) pairs, in workbook order."""
        return [
            (sheet.get("name"), self._parts.get(rel_id, ""))
            for sheet in self._elements(self._main, "sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]

    @cached_property
    def _shared_texts(self) -> list[str]:
        return list(
            map(
                _text,
                self._elements(
                    self._parts.get("sharedStrings", "xl/sharedStrings.xml"), "si"
                ),
            )
        )

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        """Yield (row number, {column number: (text, cell type)}), skipping empty cells and rows."""
        row_no = 0
        for row in self._elements(part, "row"):
            row_no = int(row.get("r", row_no + 1))
            col_no = 0
            cells = {}
            for cell in row.iter("c"):
                col_no = _column_number(cell.get("r", "")) or col_no + 1
                if (value := self._value(cell))[0]:
                    cells[col_no] = value
            if cells:
                yield row_no, cells

    def _value(self, cell: ElementTree.Element) -> tuple[str, str]:
        """Return (text, cell type). Formulas use their cached result; numbers use their shortest plain decimal form."""
        raw_value = cell.findtext("v", "")
        match cell.get("t", "n"):
            case "inlineStr":
                return "".join(map(_text, cell.iter("is"))), TEXT
            case "s" if raw_value:
                return self._shared_texts[int(raw_value)], TEXT
            case "n" if raw_value:
                return (
                    format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f"),
                    NUMBER,
                )
            case "b" if raw_value:
                return str(raw_value.strip() in ("1", "true")), TRUTH
            case "e" if raw_value:
                return "#N/A", TEXT
        return raw_value, TEXT


def _text(element: ElementTree.Element) -> str:
    """Concatenate and unescape a string element's text runs, excluding phonetic hints."""
    text = "".join(
        run.text or "" if run.tag == "t" else run.findtext("t", "")
        for run in element
        if run.tag != "rPh"
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def read_cells(content: bytes) -> Iterator[tuple[int, str, int, int, str]]:
    """Yield (tab number, tab name, row number, column number, text) for every non-empty cell."""
    workbook = Workbook(content)
    for tab_no, (tab, part) in enumerate(workbook.tabs, 1):
        for row_no, cells in workbook.rows(part):
            yield from (
                (tab_no, tab, row_no, col_no, text)
                for col_no, (text, _) in cells.items()
            )


class WorkbookTemplate:
    """Template for appending rows after one tab's `last_row`. All other parts, including macros, are preserved."""

    def __init__(self, content: bytes, tab: str) -> None:
        workbook = Workbook(content)
        self._parts = {
            name: [workbook.archive.read(name)] for name in workbook.archive.namelist()
        }
        self._part = dict(workbook.tabs)[tab]
        sheet_xml = re.sub(
            r"<sheetData\s*/>",
            "<sheetData></sheetData>",
            self._parts[self._part][0].decode(),
        )
        self._head, self._tail = re.split(
            "(?=</sheetData>)", re.sub(r"<dimension\b[^>]*/>", "", sheet_xml)
        )
        self.last_row = max(
            map(int, re.findall(r'<row\b[^>]*?\br="(\d+)"', self._head)), default=0
        )
        self.extension = "xlsm" if "xl/vbaProject.bin" in self._parts else "xlsx"

    def filled(self, rows: Iterable[str]) -> bytes:
        return _zip_parts(
            self._parts | {self._part: chain([self._head], rows, [self._tail])}
        )
