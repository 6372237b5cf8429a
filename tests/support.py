"""Helpers for building small test inputs and reading job outputs."""

import csv
import datetime as dt
import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costloom import xlsx
from costloom.sources.tables import PURCHASE_CELLS
from costloom.sources.template import LISTING_HEADERS
from costloom.sources.workbook_files import parse_first_tab

NOON = dt.datetime(2025, 1, 10, 12, tzinfo=dt.UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _schema(id_cols, string_cols, **other_fields):
    return pa.schema(
        {
            **dict.fromkeys(id_cols.split(), pa.int64()),
            **other_fields,
            **dict.fromkeys(string_cols.split(), pa.string()),
        }
    )


ARROW_SCHEMAS = {
    "tenants": _schema(
        "tenant_id",
        "shop_name sheet email",
        column_mapping=pa.struct({"asin": pa.string(), "cogs": pa.string()}),
    ),
    "purchases": _schema(
        "purchase_id tenant_id", " ".join(PURCHASE_CELLS), entered_at=_TIMESTAMP_TYPE
    ),
    "cost_catalogue": _schema(
        "entry_id tenant_id",
        "asin sku title labels vat_category hide marketplace",
        cost=pa.float64(),
    ),
    "repricer_offers": _schema(
        "offer_id tenant_id", "sku asin title cost min_price price"
    ),
    "sheet_files": _schema("file_id tenant_id", "body", fetched_at=_TIMESTAMP_TYPE),
    "uploads": _schema("upload_id tenant_id", "kind body", uploaded_at=_TIMESTAMP_TYPE),
    "catalogue_workbooks": _schema(
        "workbook_id tenant_id",
        "file_name",
        uploaded_at=_TIMESTAMP_TYPE,
        content=pa.binary(),
    ),
    "template_cells": _schema(
        "template_id", "tab_name cell_text", row_no=pa.int32(), col_no=pa.int32()
    ),
    "job_watermarks": _schema("mark_id", "job_name body", committed_at=_TIMESTAMP_TYPE),
}


def write_tables(folder, **rows):
    rows.setdefault("template_cells", USABLE_TEMPLATE)
    for name, schema in ARROW_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def tenant(tenant_id=1, **cells):
    # Placeholder addresses for testing only.
    addresses = {
        "sheet": f"https://sheets.example/{tenant_id}",
        "email": f"shop{tenant_id}@mail.example",
    }
    return {"tenant_id": tenant_id, **addresses, **cells}


def purchase(purchase_id, asin="A", cogs="5", **cells):
    defaults = {
        "tenant_id": 1,
        "entered_at": NOON,
        "date_text": "1/10/2025",
        "amount_purchased": "2",
        "sale_price": "$10",
    }
    return {
        "purchase_id": purchase_id,
        "asin": asin,
        "cogs": cogs,
        "item_name": f"item {asin}",
        **defaults,
        **cells,
    }


def catalogue_entry(entry_id, asin="A", cost=None, **cells):
    return {
        "entry_id": entry_id,
        "tenant_id": 1,
        "asin": asin,
        "sku": f"SKU-{entry_id}",
        "cost": cost,
        **cells,
    }


def offer(offer_id, asin="A", cost=None, **cells):
    return {"offer_id": offer_id, "tenant_id": 1, "asin": asin, "cost": cost, **cells}


def sheet_file(file_id, body, tenant_id=1):
    return {
        "file_id": file_id,
        "tenant_id": tenant_id,
        "fetched_at": NOON,
        "body": body,
    }


def upload(upload_id, kind, body, tenant_id=1, uploaded_at=NOON):
    return {
        "upload_id": upload_id,
        "tenant_id": tenant_id,
        "uploaded_at": uploaded_at,
        "kind": kind,
        "body": body,
    }


def workbook(workbook_id, content, tenant_id=1, uploaded_at=NOON):
    """Build a workbook record. `content` is either the raw file bytes or a list of rows of strings."""
    if isinstance(content, list):
        cells = (
            ("Tab", row_no, *cell)
            for row_no, row in enumerate(content, 1)
            for cell in enumerate(row, 1)
        )
        content = xlsx.create_workbook(cells)
    return {
        "workbook_id": workbook_id,
        "tenant_id": tenant_id,
        "uploaded_at": uploaded_at,
        "content": content,
    }


def mark(mark_id, job_name, date, committed_at=NOON):
    body = json.dumps({"last_processed_date": date})
    return {
        "mark_id": mark_id,
        "job_name": job_name,
        "committed_at": committed_at,
        "body": body,
    }


def template(template_id, headers, tab_name="Template", row_no=4):
    row_key = {"template_id": template_id, "tab_name": tab_name, "row_no": row_no}
    return [
        {**row_key, "col_no": col_no, "cell_text": text}
        for col_no, text in headers.items()
    ]


# A template with the nine named columns starting at column 2, wide enough for the columns addressed by position.
USABLE_TEMPLATE = template(
    1, {**dict(enumerate(LISTING_HEADERS.values(), 2)), 60: "Last"}
)


def _to_comparable(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.UTC).replace(tzinfo=None) if value.tzinfo else value
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows):
    return sorted(
        (tuple(map(_to_comparable, row)) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(folder, query):
    """Run a DuckDB query over the tables in `folder` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], _sort_rows(
            result.fetchall()
        )


def assert_matches_sql(df, folder, query):
    columns, expected = run_sql(folder, query)
    assert df.columns == columns
    approx_rows = [
        tuple(
            pytest.approx(v, rel=1e-12, abs=0) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]
    assert collect_sorted_rows(df) == approx_rows
    return len(expected)


def local(path):
    return Path(path.removeprefix("file:"))


def read_part_files(folder):
    """Return the text of each file in `folder`, ordered by file name."""
    return [part.read_bytes().decode() for part in sorted(local(folder).glob("*"))]


def workbook_rows(path):
    """Return the rows of the workbook's first worksheet as lists of strings."""
    *records, headers = (
        cells for _, cells, _ in parse_first_tab(local(path).read_bytes())
    )
    return [headers, *records]


def read_csv_parts(folder):
    return [
        list(csv.reader(text.splitlines(keepends=True)))
        for text in read_part_files(folder)
    ]
