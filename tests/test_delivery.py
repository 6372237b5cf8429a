"""Tests that read back HTML reports, workbooks and messages and compare them with their source tables."""

import datetime as dt
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from costloom import xlsx
from costloom.plans.catalogue.upload import stage_uploaded_catalogues
from costloom.plans.control.from_files import run_from_files
from costloom.plans.control.nightly import JOBS, run_nightly
from costloom.plans.delivery.html_report import cost_report_html
from costloom.plans.delivery.job import DELIVER, mail_dispatch_job
from costloom.plans.delivery.mail import read_queued_messages
from costloom.plans.delivery.outbox import queue_messages
from costloom.plans.delivery.workbooks import (
    workbook_export,
    write_catalogue_workbooks,
    write_listing_workbooks,
)
from costloom.plans.listing.rows import build_listing_rows
from costloom.plans.listing.sql import LISTING_CELLS
from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.reconcile.pending import pending_reconciliation
from costloom.sources.sql import present, build_statement
from costloom.sources.tables import Tables
from tests.support import (
    USABLE_TEMPLATE,
    read_csv_parts,
    catalogue_entry,
    local,
    offer,
    purchase,
    collect_sorted_rows,
    run_sql,
    sheet_file,
    template,
    tenant,
    upload,
    workbook_rows,
)


def read_report_tables(location):
    """Return the data rows of each table in an HTML report, keyed by heading."""
    body = ElementTree.parse(local(location)).find("body")
    return {
        heading.text: [[cell.text or "" for cell in row] for row in table[1:]]
        for heading, table in zip(
            body.findall("h2"), body.findall("table"), strict=True
        )
    }


def test_each_tenant_with_sheet_gets_one_report_with_all_events(spark, messy_folder):
    headings = {
        "ACTUAL": "Completed updates",
        "POTENTIAL": "Suggested updates",
        "NEW": "New products",
    }
    expected = {tenant_id: {} for tenant_id in (1, 2, 3, 5, 7, 8)}
    name_expr = f"coalesce({present('item_name')}, 'nan')"
    query = f"SELECT purchase_id, tenant_id, kind, product, sku, {name_expr} FROM classified"
    for _, tenant_id, kind, *cells in run_sql(
        messy_folder, build_statement(f"{query} WHERE kind <> 'NOOP'")
    )[1]:
        expected[tenant_id].setdefault(headings[kind], []).append(cells)
    actual = {
        tenant_id: {
            heading: [row[:3] for row in rows]
            for heading, rows in read_report_tables(location).items()
        }
        for tenant_id, location in collect_sorted_rows(
            cost_report_html(spark, messy_folder), "tenant_id", "location"
        )
    }
    assert actual == expected


@pytest.mark.usefixtures("tiny_groups")
def test_report_rendered_by_multiple_tasks_is_single_document(spark, make_tables):
    rows = [purchase(1, cogs="6.25", item_name="<script>"), purchase(2, cogs=None)]
    rows += [purchase(i, f"N{i}") for i in range(3, 40)]
    tables = make_tables(
        tenants=[tenant()],
        purchases=rows,
        cost_catalogue=[catalogue_entry(1, cost=5.0)],
    )
    [report] = cost_report_html(spark, tables.folder).collect()
    assert (
        report.completed_updates,
        report.suggested_updates,
        report.new_products,
    ) == (0, 2, 37)
    sections = read_report_tables(report.location)
    assert list(sections) == ["Suggested updates", "New products"]
    assert sections["Suggested updates"] == [
        ["A", "SKU-1", "<script>", "$5.00", "$6.25", "+1.25"],
        ["A", "SKU-1", "item A", "$5.00", "unknown", "+nan"],
    ]
    assert [row[0] for row in sections["New products"]] == [
        f"N{i}" for i in range(3, 40)
    ]


def test_workbooks_contain_listing_cells_and_catalogue(spark, messy_folder, workspace):
    tables = Tables(spark, messy_folder)
    run = workspace.log("workbooks").begin()
    reconciliation = pending_reconciliation(tables).with_skus()
    tenant_df = tables.read("tenants").filter("tenant_id = 1")
    listings = write_listing_workbooks(
        run,
        tenant_df,
        build_listing_rows(reconciliation.new_products()),
        tables,
        JobOptions(),
    ).first()
    cells = {
        cell[1:4]: cell[4]
        for cell in xlsx.read_cells(local(listings.location).read_bytes())
    }
    expected_cells = [
        row for row in run_sql(messy_folder, LISTING_CELLS)[1] if row[0] == 1 and row[4]
    ]
    assert {
        ("Template", row_no, col_no): text
        for _, row_no, col_no, _, text in expected_cells
    }.items() < cells.items()
    assert cells["Help", 9, 70] == "Read me"

    catalogue_df = reconciliation.catalogue_after().withColumn("my.shelf", F.lit(3))
    index_df = write_catalogue_workbooks(run, tenant_df, catalogue_df, max_rows=40)
    volumes = [
        workbook_rows(location)
        for _, location in collect_sorted_rows(index_df, "volume", "location")
    ]
    expected_rows = collect_sorted_rows(
        catalogue_df.filter("tenant_id = 1"), "added_in", "entry_id", "cost"
    )
    assert len(volumes) > 1 and len(volumes[0]) == 40
    assert {(volume[0][8], volume[1][8]) for volume in volumes} == {("my.shelf", "3")}
    assert [
        float(row[4]) if row[4] else None for rows in volumes for row in rows[1:]
    ] == [row[2] for row in expected_rows]


def test_empty_tenant_gets_both_workbooks_despite_illegal_xml_characters_in_template(
    spark, make_tables
):
    cells = USABLE_TEMPLATE + template(1, {1: "a\x0bb\r_x0041_"}, row_no=1)
    tables = make_tables(
        tenants=[tenant(1), tenant(2, sheet=None)], template_cells=cells
    )
    catalogue, listings = collect_sorted_rows(
        workbook_export(spark, tables.folder), "workbook", "row_count", "location"
    )
    assert (catalogue[:2], listings[:2]) == (("catalogue", 0), ("listings", 0))
    assert workbook_rows(listings[2])[0] == ["a\N{REPLACEMENT CHARACTER}b\r_x0041_"]


def test_large_tenant_gets_one_complete_file_per_output_and_no_duplicate_messages(
    make_tables, workspace
):
    asins = [f"P{i}" for i in range(25_000)]
    tables = make_tables(
        tenants=[tenant()],
        purchases=[purchase(*row) for row in enumerate(asins)],
        repricer_offers=[offer(*row) for row in enumerate(asins)],
        uploads=[upload(1, "catalogue", "ASIN,Shelf,SKU,Cost\nOLD,top,S,1")],
    )
    stage_uploaded_catalogues(tables, workspace).commit()
    runs, _ = (
        run_nightly(tables, workspace, JobOptions(DEFAULT_CLOCK), [*JOBS, DELIVER])
        for _ in range(2)
    )
    prep_message, report_message = (
        read_queued_messages(workspace).orderBy("job_name").collect()
    )

    [prep_rows] = read_csv_parts(
        prep_message.attachments[0].location.rpartition("/")[0]
    )
    [export_rows] = read_csv_parts(runs["fill"].path("exports/tenant_id=1"))
    [listing_csv_rows] = read_csv_parts(
        runs["reconcile"].path("listing_files/tenant_id=1")
    )
    listing_xlsx_rows, catalogue_rows = (
        workbook_rows(file.location) for file in report_message.attachments
    )
    report_rows = read_report_tables(report_message.body_location)["New products"]
    outputs = (
        prep_rows[1:],
        export_rows[1:],
        listing_csv_rows[1:],
        listing_xlsx_rows[4:],
        catalogue_rows[2:],
        report_rows,
    )
    assert all(
        [row[asin_index] for row in rows] == asins
        for rows, asin_index in zip(outputs, (7, 2, 1, 1, 0, 0))
    )
    assert [row[:4] for row in catalogue_rows[:2]] == [
        ["ASIN", "Shelf", "SKU", "Cost"],
        ["OLD", "top", "S", "1"],
    ]
    attachments = prep_message.attachments + report_message.attachments
    assert all(
        local(file.location).stat().st_size == file.size_bytes for file in attachments
    )


def test_no_cost_report_is_queued_without_a_usable_template(spark, make_tables):
    dispatch_df = mail_dispatch_job(
        spark, make_tables(tenants=[tenant()], template_cells=[]).folder
    )
    assert collect_sorted_rows(dispatch_df) == [
        (1, "prep", 0, "no_new_purchases", "shop1@mail.example", *[None] * 5)
    ]


def test_operator_is_notified_once_per_job_with_failures(make_tables, workspace):
    sheets = [
        sheet_file(1, "Date,Name,ASIN,COGS,Sale Price\n1/5/2025,Mug,A,2,9"),
        sheet_file(2, 'Date\n"cut', 2),
    ]
    tables = make_tables(
        tenants=[tenant(1), tenant(2), tenant(3, email="")], sheet_files=sheets
    )
    # The operator email is a dummy address.
    runs, _ = (
        run_from_files(
            tables, workspace, JobOptions(DEFAULT_CLOCK, operator="ops@mail.example")
        )
        for _ in range(2)
    )
    prep_message, reconcile_message = (
        read_queued_messages(workspace).orderBy("job_name").collect()
    )
    assert (prep_message.recipient, prep_message.errors) == (
        "ops@mail.example",
        "broken_sheet: 1",
    )
    assert "1 sheets are broken" in prep_message.run_log
    assert local(reconcile_message.body_location).read_text().splitlines()[2:] == [
        "1: no_upload (tenant 1, sheet file 1)",
        "2: broken_sheet (tenant 2, sheet file 2)",
        "3: no_sheet_file (tenant 3, sheet file null)",
    ]
    assert collect_sorted_rows(runs["prep"].read("rows"), "tenant_id") == [(1,)]


def test_queue_messages_is_idempotent(make_tables, workspace):
    tables = make_tables(tenants=[tenant()])
    for minutes in (0, 5):
        queue_messages(tables, workspace, DEFAULT_CLOCK + dt.timedelta(minutes=minutes))
    assert collect_sorted_rows(
        workspace.log("outbox").read_all("outbox"), "message"
    ) == [("cost_report",), ("no_new_purchases",)]
