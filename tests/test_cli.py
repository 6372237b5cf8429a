"""End-to-end CLI tests, from user-supplied input files to generated output files."""

import json
import shutil

import pytest

from costloom import xlsx
from costloom.cli import main
from costloom.queries import all_queries
from costloom.sources.template import LISTING_HEADERS
from tests.support import (
    read_csv_parts,
    local,
    offer,
    purchase,
    collect_sorted_rows,
    tenant,
    workbook,
    workbook_rows,
)


@pytest.fixture
def command(workspace, capsys):
    """Return a function that runs a CLI command on the given tables and parses its JSON Lines output."""

    def run(tables, *args):
        path_args = [
            "--input",
            tables.folder,
            "--output",
            workspace.output,
            "--state",
            workspace.state,
        ]
        assert main([*map(str, args), *path_args]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def test_nightly_run_writes_messages_reports_and_workbooks(
    spark, make_tables, command, tmp_path
):
    headers = {**dict(enumerate(LISTING_HEADERS.values(), 1)), 58: "Last"}
    template_path = write_file(
        tmp_path / "blank.xlsx",
        xlsx.create_workbook(("Template", 4, *header) for header in headers.items()),
    )
    tables = make_tables(
        tenants=[tenant()], purchases=[purchase(1)], repricer_offers=[offer(1)]
    )
    *jobs, sheets_run, reports_run = command(
        tables,
        "run",
        "nightly",
        "--clock",
        "2025-07-02T02:00",
        "--template",
        template_path,
    )
    assert {job.get("last_processed_date") for job in jobs} == {
        "2025-07-01",
        "2025-01-10",
        None,
    }
    sheet, report = (
        spark.read.parquet(f"{run['folder']}/outbox").first()
        for run in (sheets_run, reports_run)
    )
    assert (sheet.message, report.message) == ("prep_sheet", "cost_report")
    assert [file.data_rows for file in sheet.attachments + report.attachments] == [
        1,
        1,
        1,
    ]
    assert "<td>item A</td>" in local(report.body_location).read_text()
    listings = local(report.attachments[0].location).read_bytes()
    assert (1, "Template", 5, 9, "11.50") in xlsx.read_cells(listings)


def test_reconciles_sheet_files_against_uploaded_workbooks(
    spark, make_tables, command, tmp_path
):
    for tenant_id in (1, 2):
        write_file(
            tmp_path / f"sheets/{tenant_id}/{tenant_id}.csv",
            b"Date,Name,ASIN,COGS,Sale Price\n1/5/2025,Mug,007,$2,9",
        )
    cells = [("Tab", 1, 1, "ASIN"), ("Tab", 1, 2, "Cost"), ("Tab", 1, 3, "SKU")]
    cells += [("Tab", 2, 1, "007"), ("Tab", 2, 3, "é,1")]
    write_file(tmp_path / "uploads/catalogue/1/1.xlsx", xlsx.create_workbook(cells))
    write_file(tmp_path / "uploads/catalogue/2/2.xlsx", b"damaged on purpose")
    users_path = write_file(
        tmp_path / "users.json",
        b'{"users": [{"tenant_id": 1, "sheet": "a"}, {"tenant_id": 2, "sheet": "b"}]}',
    )
    source_args = [
        "--sheets",
        tmp_path / "sheets",
        "--uploads",
        tmp_path / "uploads",
        "--users",
        users_path,
    ]
    [run] = command(make_tables(), "run", "reconcile-from-files", *source_args)
    [[_, row]] = read_csv_parts(f"{run['folder']}/catalogues/tenant_id=1")
    assert row[:3] == ["007", "2.0", "é,1"]
    reasons = collect_sorted_rows(
        spark.read.parquet(f"{run['folder']}/tenants"), "tenant_id", "reason"
    )
    assert reasons == [(1, None), (2, "broken_upload")]


def test_files_to_listings_attaches_listings_and_catalogue(
    spark, make_tables, command, tmp_path
):
    write_file(
        tmp_path / "sheets/1/1.csv",
        b"Date,Name,ASIN,COGS,Sale Price\n1/5/2025,Mug,A,$2,9\n1/5/2025,Lamp,N,3,20",
    )
    write_file(
        tmp_path / "books/1/1.xlsx",
        workbook(1, [["Shelf", "ASIN", "SKU", "Cost"], ["top", "A", "S1"]])["content"],
    )
    source_args = ["--sheets", tmp_path / "sheets", "--workbooks", tmp_path / "books"]
    _, mail_run = command(
        make_tables(tenants=[tenant()]),
        "run",
        "files-to-listings",
        "--mail",
        *source_args,
    )
    message = spark.read.parquet(f"{mail_run['folder']}/outbox").first()
    listings, catalogue = (workbook_rows(file.location) for file in message.attachments)
    sku = listings[4][5]
    assert catalogue == [
        ["Shelf", "ASIN", "SKU", "Cost", "Title", "Labels", "VAT_CATEGORY", "Hide"],
        ["top", "A", "S1", "2"],
        ["", "N", sku, "3", "Lamp", "#FBA", "A_GEN_STANDARD", "NO"],
    ]
    assert (
        listings[4][9] == "23.00"
        and f"<td>{sku}</td>" in local(message.body_location).read_text()
    )


def test_stream_stops_after_processing_available_files(make_tables, command, tmp_path):
    tables = make_tables(purchases=[purchase(1)])
    inbox = tmp_path / "inbox"
    (inbox / "purchases").mkdir(parents=True)
    shutil.copy(f"{tables.folder}/purchases.parquet", inbox / "purchases")
    assert [
        command(tables, "stream", "latest-cost", "--inbox", inbox)[0]["batches"]
        for _ in range(2)
    ] == [1, 1]


def test_invalid_input_prints_error_and_exits_nonzero(make_tables, workspace, capsys):
    path_args = [
        "--input",
        make_tables().folder,
        "--output",
        workspace.output,
        "--state",
        workspace.state,
    ]
    assert main(["run", "reconcile", *path_args]) == 1
    assert "no tenant has a sheet" in capsys.readouterr().err


def test_queries_can_be_listed_and_saved(spark, small_folder, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    assert (
        main(
            [
                "query",
                "template_check",
                "--input",
                small_folder,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0
