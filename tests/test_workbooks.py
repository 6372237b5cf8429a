"""Test parsing of workbooks written by other programs, and the jobs that ingest tenants' catalogue files."""

import datetime as dt
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from costloom import xlsx
from costloom.functions.markup import sheet_cell, sheet_row
from costloom.plans.catalogue.lost_updates import catalogue_lost_updates
from costloom.plans.catalogue.round_trip import catalogue_round_trip, stage_round_trip
from costloom.plans.catalogue.upload import catalogue_workbook_import
from costloom.plans.options import JobOptions
from costloom.plans.reconcile.from_files import (
    files_to_listings_job,
    stage_files_to_listings,
)
from costloom.sources.workbook_files import parse_first_tab
from tests.support import (
    NOON,
    read_csv_parts,
    catalogue_entry,
    local,
    purchase,
    collect_sorted_rows,
    sheet_file,
    tenant,
    upload,
    workbook,
)

SHEET_PATH = "xl/worksheets/sheet1.xml"
SHEET_HEADERS = "Date,Name,ASIN,COGS,Sale Price\n"


def unzip_parts(content):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def zip_parts(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook_with_rows(rows_xml, **parts):
    sheet_xml = (
        f"<worksheet><dimension ref='A1'/><sheetData>{rows_xml}</sheetData></worksheet>"
    )
    namespaced_xml = re.sub("<(/?)", r"<\1x:", sheet_xml).replace(
        "<x:worksheet", "<x:worksheet xmlns:x='main'"
    )
    extra_parts = {f"xl/{name}.xml": text for name, text in parts.items()}
    return zip_parts(
        unzip_parts(xlsx.create_workbook(first_tab="Tab"))
        | {SHEET_PATH: namespaced_xml}
        | extra_parts
    )


def texts(*cells):
    return "".join(f"<c t='inlineStr'><is><t>{text}</t></is></c>" for text in cells)


def test_parses_every_cell_type_as_text():
    rows_xml = (
        "<row><c t='s'><v>0</v></c><c r='C1' t='inlineStr'><is><r><t>a </t></r><r><t>b_x000A_</t></r></is></c></row>"
        "<row r='3' hidden='1'><c><v>1.2E1</v></c><c><v>4.5999999999999996</v></c><c><v>1E-7</v></c><c><v>1E22</v></c>"
        "<c t='b'><v>0</v></c><c t='e'><v>#REF!</v></c><c><f>1+1</f></c><c t='str'><f>A1</f><v>x</v></c></row>"
        "<row r='9'><c s='1'/></row>"
    )
    shared_strings = "<sst><si><t>Shelf</t><rPh><t>hint</t></rPh></si></sst>"
    assert list(
        parse_first_tab(make_workbook_with_rows(rows_xml, sharedStrings=shared_strings))
    ) == [
        (1, [], ""),
        (
            2,
            ["12", "4.6", "0.0000001", "1" + "0" * 22, "False", "#N/A", "", "x"],
            "nnnnbsss",
        ),
        (0, ["Shelf", "", "a b\n"], None),
    ]


# These workbooks are all intentionally corrupt.
CORRUPT_WORKBOOKS = {
    "null": None,
    "empty": b"",
    "cut off": make_workbook_with_rows("")[:-40],
    "other archive": zip_parts({"note.txt": ""}),
    "bad tab": make_workbook_with_rows("<row>"),
    "no strings": make_workbook_with_rows("<row><c t='s'><v>0</v></c></row>"),
}


@pytest.mark.parametrize("content", CORRUPT_WORKBOOKS.values(), ids=CORRUPT_WORKBOOKS)
def test_corrupt_workbook_has_no_headers(content):
    assert list(parse_first_tab(content))[-1] == (0, None, None)


def test_ignores_corrupt_shared_strings_unused_by_first_tab():
    assert list(
        parse_first_tab(
            make_workbook_with_rows(f"<row>{texts('a')}</row>", sharedStrings="<sst>")
        )
    ) == [(0, ["a"], None)]


def test_filling_template_preserves_macros_shared_strings_and_other_tabs(spark):
    # Mirror the layout that spreadsheet programs write. The macro bytes are dummy data.
    edited_path = "xl/worksheets/sheet2.xml"
    original_parts = unzip_parts(
        xlsx.create_workbook([("Help", 1, 1, "a < b"), ("Template", 1, 1, "")])
    ) | {
        "xl/vbaProject.bin": b"\x00not a real macro\xff",
        "xl/sharedStrings.xml": b"<sst><si><r><t>Seller </t></r><r><t>SKU</t></r></si></sst>",
        edited_path: b'<worksheet><dimension ref="A1:AB5"/><sheetData><row r="4"><c r="AB4" t="s"><v>0</v></c></row>'
        b'<row spans="1:2" r="5"/></sheetData><dataValidations/></worksheet>',
    }
    template = xlsx.WorkbookTemplate(zip_parts(original_parts), "Template")
    col_numbers = [1, 26, 27, 52, 702, 703, 729, 16384]
    cells = F.array(
        *(sheet_cell(col_no, F.lit("_x0041_<")) for col_no in reversed(col_numbers))
    )
    filled = template.filled(
        spark.range(1).select(sheet_row(cells, F.lit(template.last_row + 1))).first()
    )
    assert template.extension == "xlsm"
    assert {**unzip_parts(filled), edited_path: None} == {
        **original_parts,
        edited_path: None,
    }
    original_cells = [(1, "Help", 1, 1, "a < b"), (2, "Template", 4, 28, "Seller SKU")]
    assert list(xlsx.read_cells(filled)) == original_cells + [
        (2, "Template", 6, col_no, "_x0041_<") for col_no in col_numbers
    ]


def test_latest_valid_workbook_replaces_tenant_entries(spark, make_tables):
    rows = [
        [" ASIN", "Shelf", "SKU", "Cost", "", "SKU"],
        [" B ", "A-01", "", "$4", "x", "y", "z"],
    ]
    rows += [[], ["C", "N/A", "S", "2"]]
    files = [
        workbook(1, [["ASIN", "SKU", "Cost"], ["OLD"]]),
        workbook(2, rows),
        workbook(2, rows),
        workbook(3, None),
    ]
    files += [
        workbook(4, [["ASIN", "SKU"]], 2),
        workbook(5, [["Cost", "SKU", "ASIN"]], 3),
    ]
    existing_entries = [
        catalogue_entry(10 + tenant_id, cost=1.0, tenant_id=tenant_id)
        for tenant_id in (1, 2, 3)
    ]
    result_df = catalogue_workbook_import(
        spark,
        make_tables(catalogue_workbooks=files, cost_catalogue=existing_entries).folder,
    )
    assert collect_sorted_rows(
        result_df,
        "tenant_id",
        "entry_no",
        "workbook_id",
        "asin",
        "sku",
        "cost",
        "own_cells",
    ) == [
        (1, 1, 2, "B", "nan", None, ("Shelf=A-01", "=x", "SKU=y", "=z")),
        (1, 2, 2, "nan", "nan", None, ()),
        (1, 3, 2, "C", "S", 2.0, ()),
        (2, 1, None, "A", "SKU-12", 1.0, ()),
    ]


def test_round_trip_preserves_tenant_columns_and_cell_types(
    spark, make_tables, workspace
):
    headers = texts("Qty", "ASIN", "SKU", " Cost")
    tenant_cells = (
        f"<c><v>7</v></c>{texts(' A', 'S1', 'N/A', '007')}<c t='b'><v>1</v></c>"
    )
    tables = make_tables(
        tenants=[tenant(1), tenant(2)],
        catalogue_workbooks=[
            workbook(
                1,
                make_workbook_with_rows(
                    f"<row>{headers}</row><row>{tenant_cells}</row>"
                ),
            )
        ],
        uploads=[
            upload(9, "catalogue", "ASIN,SKU,Cost\nEARLIER"),
            upload(2, "catalogue", "SKU,ASIN,Cost,\n,,4.50", 2),
        ],
        purchases=[purchase(1, "A", "12"), purchase(2, "N", None)],
    )
    expected = {
        (1, 1): [
            "Qty",
            "ASIN",
            "SKU",
            "Cost",
            "",
            "",
            "Title",
            "Labels",
            "VAT_CATEGORY",
            "Hide",
        ],
        (1, 2): ["7", "A", "S1", "12", "007", "True"],
        (1, 3): ["", "N", None, "", "", "", "item N", "#FBA", "A_GEN_STANDARD", "NO"],
        (2, 1): ["SKU", "ASIN", "Cost"],
        (2, 2): ["nan", "nan", "4.5"],
    }
    expected_cells = [
        (*row, *cell)
        for row, values in expected.items()
        for cell in enumerate(values, 1)
        if cell[1] != ""
    ]
    assert (
        collect_sorted_rows(catalogue_round_trip(spark, tables.folder))
        == expected_cells
    )
    output_path = local(
        stage_round_trip(tables, workspace).path(
            "catalogue_workbooks/tenant_id=1/workbook.xlsx"
        )
    )
    (_, _, cell_types), (_, added_row, _), _ = parse_first_tab(output_path.read_bytes())
    assert cell_types == "nssnsb" and re.fullmatch("[A-Z]{4}-[A-Z0-9]{6}", added_row[2])


def test_reports_lost_updates_per_file(spark, make_tables):
    day_before = NOON - dt.timedelta(days=1)
    day_after = NOON + dt.timedelta(days=1)
    purchase_times = [
        ("ADDED", day_before),
        ("COMPLETED", day_before),
        ("BACK", NOON),
        (None, day_before),
    ]
    tables = make_tables(
        tenants=[tenant()],
        cost_catalogue=[
            catalogue_entry(1, "SAME", 1.0),
            catalogue_entry(2, "CHANGED", 2.0),
            catalogue_entry(3, "COMPLETED"),
            catalogue_entry(4, "BACK", 3.0),
        ],
        purchases=[
            purchase(purchase_id, asin, entered_at=timestamp)
            for purchase_id, (asin, timestamp) in enumerate(purchase_times)
        ],
        uploads=[
            upload(
                7,
                "catalogue",
                "ASIN,SKU,Cost\nSAME,,1\nCHANGED,,9\nCHANGED,,2\nCOMPLETED",
            )
        ],
        catalogue_workbooks=[
            workbook(1, b""),
            workbook(2, [["ASIN", "SKU", "Cost"], ["SAME", "", "1"]], 1, day_after),
        ],
    )
    assert collect_sorted_rows(catalogue_lost_updates(spark, tables.folder)) == [
        ("upload", 7, "ADDED", 1, "dropped", 5.0, None, False),
        ("upload", 7, "BACK", 1, "dropped", 3.0, None, True),
        ("upload", 7, "CHANGED", 1, "cost_changed", 2.0, 9.0, False),
        ("upload", 7, "COMPLETED", 1, "cost_erased", 5.0, None, False),
        ("workbook", 2, "BACK", 1, "dropped", 5.0, None, False),
        ("workbook", 2, "CHANGED", 1, "dropped", 9.0, None, False),
        ("workbook", 2, "COMPLETED", 1, "dropped", None, None, False),
    ]


def test_files_to_listings_job(spark, make_tables):
    records = "1/5/2025,Mug,A,2,9\n1/5/2025,,Q,1,ask\n1/6/2025,Lamp,N,3,$20\n1/6/2025,Mug,A,2,9\n2/1/2025,R,R,1,Replen"
    rows = {
        "tenants": [tenant()],
        "sheet_files": [sheet_file(1, SHEET_HEADERS + records)],
        "uploads": [
            upload(1, "catalogue", "ASIN,SKU,Cost\nA, S1 ,"),
            upload(2, "catalogue", '"'),
        ],
    }
    watermark = dt.date(2025, 2, 1)
    assert collect_sorted_rows(
        files_to_listings_job(spark, make_tables(**rows).folder).drop(
            "tenant_id", "sku"
        )
    ) == [
        (1, "ACTUAL", "A", "Mug", None, 2.0, None, None, watermark),
        (2, "NEW", "Q", "nan", None, 1.0, None, None, watermark),
        (3, "NEW", "N", "Lamp", None, 3.0, "23.00", 5, watermark),
    ]
    assert files_to_listings_job(
        spark, make_tables(**rows, template_cells=[]).folder
    ).isEmpty()


def test_skipped_tenant_rows_remain_pending(make_tables, workspace):
    record_by_tenant = {1: "3/1/2025,Mug,A,2,Replen", 2: "1/5/2025,Mug,A,2,9"}
    sheets = [
        sheet_file(tenant_id, SHEET_HEADERS + record, tenant_id)
        for tenant_id, record in record_by_tenant.items()
    ]
    rows = {"tenants": list(map(tenant, record_by_tenant)), "sheet_files": sheets}
    uploads = [
        upload(tenant_id, "catalogue", "ASIN,SKU,Cost", tenant_id)
        for tenant_id in record_by_tenant
    ]
    first_run, second_run = (
        stage_files_to_listings(
            make_tables(**rows, uploads=run_uploads), workspace, JobOptions()
        ).commit()
        for run_uploads in (uploads[:1], uploads)
    )
    assert collect_sorted_rows(first_run.read("tenants"), "tenant_id", "reason") == [
        (1, None),
        (2, "no_upload"),
    ]
    assert [
        len(rows)
        for rows in read_csv_parts(first_run.path("listing_files/tenant_id=1"))
    ] == [1]
    assert (
        second_run.facts["started_from"],
        second_run.facts["last_processed_date"],
    ) == ("2025-03-01", "2025-03-01")
    assert collect_sorted_rows(
        second_run.read("listings"), "tenant_id", "search_term"
    ) == [(2, "A")]
