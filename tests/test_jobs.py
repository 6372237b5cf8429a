"""Tests for batch job outputs, input validation and commits."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from costloom.errors import InputError, JobsFailedError
from costloom.plans.catalogue.backfill import backfill, read_backfilled_catalogue
from costloom.plans.catalogue.changes import stage_accepted_suggestions
from costloom.plans.catalogue.upload import stage_uploaded_catalogues
from costloom.plans.control.nightly import run_nightly
from costloom.plans.control.run_plan import tenant_run_plan
from costloom.plans.delivery.mail import read_queued_messages
from costloom.plans.fill.from_files import stage_fill_from_files
from costloom.plans.fill.job import stage_fill
from costloom.plans.listing.job import stage_listings
from costloom.plans.listing.template import listing_cells
from costloom.plans.options import DEFAULT_CLOCK, JobOptions
from costloom.plans.prep import job as prep_job
from costloom.plans.prep.from_files import stage_prep_from_files
from costloom.plans.prep.job import stage_prep
from costloom.plans.prep.sheet import PREP_HEADERS
from costloom.plans.quality.purchases import stage_deduplication, stage_typed_purchases
from costloom.plans.reconcile.from_files import stage_reconcile_from_files
from costloom.plans.reconcile.job import stage_reconcile
from costloom.plans.sheets.ingest import stage_ingest
from costloom.sources.registry import read_users_file
from tests.support import (
    read_csv_parts,
    catalogue_entry,
    local,
    mark,
    offer,
    read_part_files,
    purchase,
    collect_sorted_rows,
    sheet_file,
    template,
    tenant,
    upload,
)

DEFAULT_OPTIONS = JobOptions(DEFAULT_CLOCK)
STRICT_OPTIONS = JobOptions(DEFAULT_CLOCK, strict=True)


def read_committed_watermark(run):
    return json.loads(local(run.log.commit_path(run.number)).read_text())[
        "last_processed_date"
    ]


class TestRuns:
    def test_only_one_of_two_attempts_can_commit(self, workspace):
        first = workspace.log("job").begin(by="first")
        second = workspace.log("job").begin(by="second")
        first.commit()
        with pytest.raises(FileExistsError):
            second.commit()
        assert [run.facts for run in workspace.log("job").history()] == [
            {"by": "first"}
        ]

    def test_commit_supersedes_stopped_attempts_of_same_run(self, spark, workspace):
        stopped_run = workspace.log("job").begin()
        restarted_run = workspace.log("job").begin()
        for i, run in enumerate((stopped_run, restarted_run)):
            run.write("rows", spark.range(i, i + 1))
        attempts_folder = local(restarted_run.folder).parent
        spark.range(9, 10).write.parquet(
            str(attempts_folder / "of-a-crashed-process" / "rows")
        )
        restarted_run.commit()
        assert set(attempts_folder.iterdir()) == {
            local(restarted_run.folder),
            attempts_folder / "_stopped-of-a-crashed-process",
        }
        assert collect_sorted_rows(
            spark.read.parquet(str(attempts_folder), recursiveFileLookup=True)
        ) == [(1,)]

    def test_runs_are_numbered_sequentially_and_found_by_label(self, workspace):
        log = workspace.log("job")
        assert [log.begin(label=str(i % 4)).commit().number for i in range(11)] == list(
            range(1, 12)
        )
        assert (log.find("0").number, log.find("9")) == (9, None)


class TestPrep:
    def test_writes_sheet_tenant_outcomes_and_watermark(
        self, make_tables, workspace, caplog
    ):
        tables = make_tables(
            tenants=[tenant(1), tenant(2), tenant(3, email=""), tenant(4, sheet=None)],
            purchases=[
                purchase(
                    2,
                    " B1",
                    "$4",
                    sale_price="$0.50",
                    bundled=" ",
                    prep_notes='say "hi"',
                ),
                purchase(
                    1,
                    None,
                    None,
                    item_name=None,
                    sale_price="replen soon",
                    date_text="2025-01-09",
                    bundled="3",
                ),
                purchase(3, date_text="1/8/2025"),
                purchase(4, date_text="soon"),
                purchase(5, tenant_id=3),
            ],
            job_watermarks=[mark(1, "prep", "2025-01-09")],
        )
        run = stage_prep(tables, workspace, DEFAULT_OPTIONS).commit()
        assert read_part_files(run.path("sheets/tenant_id=1")) == [
            ",".join(f'"{header}"' for header in PREP_HEADERS.values())
            + '\n"2025-01-09","N/A","nan","nan","Yes","3","2","nan","nan","Replen","","","","nan","","FBA"'
            + '\n"2025-01-10","N/A","item  B1","nan","No"," ","2"," B1","$4","0.57","say ""hi""","","","nan","","FBA"\n'
        ]
        assert collect_sorted_rows(
            run.read("tenants"), "tenant_id", "outcome", "delivered", "undated"
        ) == [
            (1, "prep_sheet", 2, 1),
            (2, "no_new_purchases", 0, 0),
            (3, "no_email", 0, 0),
            (4, "no_sheet", 0, 0),
        ]
        assert "skipped 2 tenants" in caplog.text
        assert read_committed_watermark(run) == "2025-07-01"

    def test_failed_write_does_not_advance_watermark(
        self, make_tables, workspace, monkeypatch
    ):
        def raise_disk_full(*_, **__):
            raise OSError("disk full")

        tables = make_tables(tenants=[tenant()], purchases=[purchase(1)])
        with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
            patch.setattr(prep_job, "write_sheets", raise_disk_full)
            stage_prep(tables, workspace, DEFAULT_OPTIONS).commit()
        run = stage_prep(
            tables, workspace, JobOptions(DEFAULT_CLOCK, follow_purchases=True)
        ).commit()
        assert (
            run.number,
            run.facts["started_from"],
            read_committed_watermark(run),
        ) == (1, "2000-01-01", "2025-01-10")

    def test_malformed_file_rejects_only_its_tenant_and_does_not_advance_watermark(
        self, make_tables, workspace
    ):
        tenants = [tenant(tenant_id) for tenant_id in range(1, 5)]
        sheets = [
            sheet_file(1, "Date,ASIN\n1/5/2025,A"),
            sheet_file(2, 'Date\n"cut', 2),
            sheet_file(3, "Date\n", 3),
        ]
        run = stage_prep_from_files(
            make_tables(tenants=tenants, sheet_files=sheets), workspace, DEFAULT_OPTIONS
        ).commit()
        assert collect_sorted_rows(
            run.read("tenants"), "tenant_id", "outcome", "error"
        ) == [
            (1, "prep_sheet", None),
            (2, "rejected", "open_quote"),
            (3, "no_new_purchases", None),
            (4, "no_file", None),
        ]
        [[_, row]] = read_csv_parts(run.path("sheets/tenant_id=1"))
        assert row[:10] == [
            "2025-01-05",
            "N/A",
            "",
            "N/A",
            "No",
            "",
            "",
            "A",
            "",
            "0.0",
        ]
        assert read_committed_watermark(run) == "2000-01-01"
        fixed_tables = make_tables(
            tenants=tenants, sheet_files=[*sheets, sheet_file(4, "Date\n1/6/2025", 2)]
        )
        assert (
            read_committed_watermark(
                stage_prep_from_files(fixed_tables, workspace, DEFAULT_OPTIONS).commit()
            )
            == "2025-07-01"
        )

    def test_missing_date_column_blocks_only_affected_tenant(
        self, make_tables, workspace
    ):
        tenants = [tenant(1), tenant(2)]
        sheets = [sheet_file(1, "Date\n1/5/2025"), sheet_file(2, "Day\n1/6/2025", 2)]
        first_run = stage_prep_from_files(
            make_tables(tenants=tenants, sheet_files=sheets), workspace, DEFAULT_OPTIONS
        ).commit()
        fixed_tables = make_tables(
            tenants=tenants, sheet_files=[*sheets, sheet_file(3, "Date\n1/6/2025", 2)]
        )
        later_runs = [
            stage_prep_from_files(fixed_tables, workspace, DEFAULT_OPTIONS).commit()
            for _ in range(2)
        ]
        assert [
            collect_sorted_rows(run.read("rows"), "tenant_id")
            for run in (first_run, *later_runs)
        ] == [[(1,)], [(2,)], []]

    @pytest.mark.parametrize(
        ("users", "refusal"),
        [([{}], "lacks its id"), ([{"tenant_id": 4}] * 2, "have the id 4")],
    )
    def test_missing_or_duplicate_tenant_id_fails_before_any_write(
        self, spark, make_tables, workspace, tmp_path, users, refusal
    ):
        (tmp_path / "users.json").write_text(json.dumps({"users": users}))
        tables = make_tables().using(
            tenants=read_users_file(spark, str(tmp_path / "users.json"))
        )
        with pytest.raises(InputError, match=refusal):
            stage_prep(tables, workspace, DEFAULT_OPTIONS)
        assert not local(workspace.output).exists()

    def test_reads_tenant_registry_from_json_file(self, spark, make_tables, tmp_path):
        users_path = tmp_path / "users.json"
        users = [{"sheet": "s", "email": "e"}, {"sheet": "s"}, {"tenant_id": 9}]
        users_path.write_text(json.dumps({"users": users}, indent=2))
        plan_df = tenant_run_plan(
            spark, make_tables(purchases=[purchase(1)]).folder, str(users_path)
        )
        actual = collect_sorted_rows(
            plan_df.filter("job_name = 'prep'"), "tenant_id", "status"
        )
        assert actual == [(1, "ready"), (2, "no_email"), (9, "no_sheet")]


class TestFill:
    def test_export_preserves_input_columns_and_order(
        self, spark, make_tables, workspace
    ):
        offers_df = spark.createDataFrame(
            [
                (2, 1, "x", None, " A "),
                (1, 1, "y,z", "3", "A"),
                (3, 1, None, "n.a.", None),
            ],
            "offer_id long, tenant_id long, `my.note` string, cost string, asin string",
        )
        tables = make_tables(purchases=[purchase(1), purchase(2, None)]).using(
            repricer_offers=offers_df
        )
        run = stage_fill(tables, workspace, JobOptions(identified_only=True))
        assert read_part_files(run.path("exports/tenant_id=1")) == [
            'offer_id,my.note,cost,asin\n1,"y,z",3.0,A\n2,x,5.0,A\n3,,,nan\n'
        ]
        assert collect_sorted_rows(
            run.read("filled_rows"), "offer_id", "purchase_id"
        ) == [(2, 1)]
        assert collect_sorted_rows(run.read("filled_counts")) == [(1, 1)]

    def test_input_columns_do_not_collide_with_internal_columns(
        self, spark, make_tables, workspace
    ):
        column_names = [
            "filled",
            "cost_text",
            "purchase_id",
            "purchase_cost",
            "own",
            "_hash",
            "_text",
            "_page",
        ]
        offers_df = spark.range(1, 2).selectExpr(
            "id AS offer_id", "id AS tenant_id", "'A' AS asin", "'' AS cost"
        )
        offers_df = offers_df.withColumns(
            {name: F.lit(f"my {name}") for name in column_names}
        )
        run = stage_fill(
            make_tables(purchases=[purchase(1)]).using(repricer_offers=offers_df),
            workspace,
            DEFAULT_OPTIONS,
        )
        assert read_csv_parts(run.path("exports/tenant_id=1")) == [
            [
                ["offer_id", "asin", "cost", *column_names],
                ["1", "A", "5.0", *(f"my {name}" for name in column_names)],
            ]
        ]

    def test_invalid_input_fails_before_any_write(self, make_tables, workspace):
        tables = make_tables(
            purchases=[purchase(1, cogs="see receipt")], repricer_offers=[offer(1)]
        )
        with pytest.raises(InputError, match="lacks the column cost"):
            stage_fill(
                tables.using(
                    repricer_offers=tables.read("repricer_offers").drop("cost")
                ),
                workspace,
                DEFAULT_OPTIONS,
            )
        with pytest.raises(InputError, match="see receipt"):
            stage_fill(tables, workspace, STRICT_OPTIONS)
        assert not local(workspace.output).exists()

    def test_uploads_are_filled_or_rejected_and_column_mapping_is_persisted(
        self, make_tables, workspace
    ):
        offers_csv = 'note,cost,asin\n"a,b",,007\nshort\n'
        sheets = [
            sheet_file(1, "Code,COGS\n007,$2"),
            sheet_file(2, "ASIN,COGS\n007,TBD", 2),
            sheet_file(3, "ASIN,Paid\n007,2", 3),
        ]
        uploads = [upload(i, "offers", offers_csv, i) for i in range(1, 5)] + [
            upload(5, "offers", "sku")
        ]
        tables = make_tables(
            tenants=[tenant(column_mapping={"asin": "Code"})],
            sheet_files=sheets,
            uploads=uploads,
        )
        run = stage_fill_from_files(tables, workspace, STRICT_OPTIONS).commit()
        assert [folder.name for folder in local(run.path("exports")).iterdir()] == [
            "upload_id=1"
        ]
        assert read_part_files(run.path("exports/upload_id=1")) == [
            'note,cost,asin\n"a,b",2.0,007\nshort,,nan\n'
        ]
        expected_reasons = [
            (2, "unreadable_cost"),
            (3, "sheet_headers"),
            (4, "no_sheet_file"),
            (5, "upload_headers"),
        ]
        assert (
            collect_sorted_rows(run.read("refused"), "upload_id", "reason")
            == expected_reasons
        )

        next_run = stage_fill_from_files(
            make_tables(sheet_files=sheets[:1], uploads=uploads[:1]),
            workspace,
            STRICT_OPTIONS,
        )
        assert read_part_files(next_run.path("exports/upload_id=1")) == read_part_files(
            run.path("exports/upload_id=1")
        )
        mappings = collect_sorted_rows(
            next_run.read("column_choices"), "tenant_id", "column_mapping.*"
        )
        assert mappings == [(1, "Code", "COGS"), (2, "ASIN", "COGS")]


class TestReconcile:
    def test_sku_is_consistent_across_catalogue_listing_and_reports(
        self, make_tables, workspace
    ):
        tables = make_tables(
            tenants=[tenant()],
            purchases=[
                purchase(1, "N", None, sale_price="$20"),
                purchase(2, "N", "4"),
                purchase(3, "N", "6"),
                purchase(4, "Q", sale_price="1,299.00"),
                purchase(5, "R", sale_price="Replen", date_text="2/1/2025"),
            ],
            cost_catalogue=[catalogue_entry(9, cost=1.0)],
        )
        tables = tables.using(
            cost_catalogue=tables.read("cost_catalogue").withColumn(
                "shelf", F.lit("top")
            )
        )
        run = stage_reconcile(tables, workspace, DEFAULT_OPTIONS).commit()
        existing_entry, new_entry, _ = collect_sorted_rows(
            run.read("catalogue"),
            "added_in",
            "entry_id",
            "asin",
            "cost",
            "shelf",
            "sku",
        )
        sku = new_entry[-1]
        assert (existing_entry, new_entry) == (
            (0, 9, "A", 1.0, "top", "SKU-9"),
            (1, 1, "N", 4.0, None, sku),
        )
        expected_reports = [
            ("completed_updates", sku),
            ("new_products", sku),
            ("suggested_updates", sku),
        ]
        assert (
            collect_sorted_rows(
                run.read("reports").filter("asin = 'N'"), "report", "sku"
            )
            == expected_reports
        )
        [[headers, row]] = read_csv_parts(run.path("listing_files/tenant_id=1"))
        assert (len(row), headers[5]) == (60, "Seller SKU")
        assert (row[5], row[9], row[54], row[57]) == (sku, "23.00", "No", "Unknown")
        assert collect_sorted_rows(run.read("quarantine"), "asin", "reason") == [
            ("Q", "comma")
        ]
        assert read_committed_watermark(run) == "2025-02-01"

    def test_invalid_input_fails_before_any_write(self, spark, make_tables, workspace):
        with pytest.raises(InputError, match="no tenant has a sheet"):
            stage_reconcile(
                make_tables(tenants=[tenant(sheet="")]), workspace, DEFAULT_OPTIONS
            )
        rows = [purchase(1, sale_price="ask"), purchase(2, "B")]
        tables = make_tables(
            tenants=[tenant()],
            purchases=rows,
            template_cells=template(1, {1: "Seller SKU"}),
        )
        with pytest.raises(InputError, match="template is unusable"):
            stage_reconcile(tables, workspace, DEFAULT_OPTIONS)
        with pytest.raises(InputError, match="'ask'"):
            stage_listings(tables, workspace, strict=True)
        assert not local(workspace.output).exists()
        assert listing_cells(spark, tables.folder).isEmpty()
        run = stage_reconcile(tables, workspace, JobOptions(plain_listings=True))
        assert [
            len(row) for row in read_csv_parts(run.path("listing_files/tenant_id=1"))[0]
        ] == [11, 11]

    @pytest.mark.parametrize(
        ("own_marks", "expected"), [(False, [1]), (True, [1, 2, 3])]
    )
    def test_lagging_tenant_rows_are_skipped_only_with_shared_watermark(
        self, make_tables, workspace, own_marks, expected
    ):
        options = JobOptions(tenant_watermarks=own_marks, listings=False)
        tenants = [tenant(1), tenant(2)]
        rows = [
            purchase(1, date_text="3/1/2025"),
            purchase(2, tenant_id=2, date_text="1/5/2025"),
        ]
        stage_reconcile(
            make_tables(tenants=tenants, purchases=rows), workspace, options
        ).commit()
        rows += [
            purchase(3, tenant_id=2, date_text="2/1/2025"),
            purchase(4, tenant_id=2, date_text="1/4/2025"),
        ]
        run = stage_reconcile(
            make_tables(tenants=tenants, purchases=rows), workspace, options
        )
        assert collect_sorted_rows(run.read("reports"), "purchase_id", "kind") == [
            (purchase_id, "NOOP") for purchase_id in expected
        ]

    def test_output_preserves_uploaded_catalogue_columns(self, make_tables, workspace):
        sheet_csv = (
            "Date,Name,ASIN,COGS,Sale Price\n1/5/2025,Lamp,N,3,9\n1/5/2025,Mug,A,2,9"
        )
        tables = make_tables(
            tenants=[tenant(tenant_id) for tenant_id in range(1, 5)],
            sheet_files=[
                sheet_file(1, sheet_csv),
                sheet_file(2, "Date", 2),
                sheet_file(3, sheet_csv, 3),
            ],
            uploads=[
                upload(i, "catalogue", "Shelf, Cost ,ASIN,SKU\ntop,, A ,S1", i)
                for i in (1, 2)
            ],
        )
        run = stage_reconcile_from_files(tables, workspace, DEFAULT_OPTIONS)
        [(sku,)] = collect_sorted_rows(run.read("events").filter("kind = 'NEW'"), "sku")
        assert read_part_files(run.path("catalogues/tenant_id=1")) == [
            "Shelf,Cost,ASIN,SKU,Title,Labels,VAT_CATEGORY,Hide\n"
            f"top,2.0,A,S1,,,,\n,3.0,N,{sku},Lamp,#FBA,A_GEN_STANDARD,NO\n"
        ]
        expected_reasons = [
            (1, None),
            (2, "sheet_headers"),
            (3, "no_upload"),
            (4, "no_sheet_file"),
        ]
        assert (
            collect_sorted_rows(run.read("tenants"), "tenant_id", "reason")
            == expected_reasons
        )


class TestCatalogueVersions:
    def test_changes_are_cumulative_and_upload_is_applied_once(
        self, make_tables, workspace
    ):
        tables = make_tables(
            tenants=[tenant()],
            purchases=[purchase(1, "U", "8")],
            cost_catalogue=[
                catalogue_entry(1, cost=1.0),
                catalogue_entry(2, cost=2.0, tenant_id=2),
            ],
            uploads=[
                upload(1, "catalogue", "ASIN,SKU,Cost\nU,S,3"),
                upload(2, "catalogue", "ASIN", 2),
            ],
        )
        stages = [
            stage_uploaded_catalogues,
            stage_accepted_suggestions,
            stage_uploaded_catalogues,
        ]
        runs = [stage(tables, workspace).commit() for stage in stages]
        versions = [
            collect_sorted_rows(run.read("catalogue"), "tenant_id", "asin", "cost")
            for run in runs
        ]
        assert versions == [[(1, "U", cost), (2, "A", 2.0)] for cost in (3.0, 8.0, 8.0)]
        assert collect_sorted_rows(runs[0].read("rejected")) == [
            ("upload", 2, 2, "missing_headers", "SKU|Cost")
        ]

    def test_backfill_resumes_after_last_completed_quarter(
        self, make_tables, workspace
    ):
        march = dt.datetime(2025, 3, 31, 23, 59, tzinfo=dt.UTC)
        april = dt.datetime(2025, 4, 1, tzinfo=dt.UTC)
        rows = [
            purchase(2, cogs=None, entered_at=march),
            purchase(1, cogs="4", entered_at=april),
        ]
        tables = make_tables(tenants=[tenant()], purchases=rows)
        [first_run], [second_run] = backfill(
            tables, workspace, max_quarters=1
        ), backfill(tables, workspace)
        assert backfill(tables, workspace) == []
        actual = [
            collect_sorted_rows(
                read_backfilled_catalogue(tables, run),
                "created_by",
                "cost",
                "costed_in",
            )
            for run in (first_run, second_run)
        ]
        assert actual == [[(2, None, None)], [(2, 4.0, dt.date(2025, 4, 1))]]


class TestLanding:
    def test_file_ingestion_is_idempotent(self, make_tables, workspace):
        sheets = [sheet_file(1, "ASIN\n007"), sheet_file(2, "ASIN\n1,2")]
        stage_ingest(make_tables(sheet_files=sheets), workspace).commit()
        log = (
            stage_ingest(
                make_tables(sheet_files=[*sheets, sheet_file(3, "ASIN\n008")]),
                workspace,
            )
            .commit()
            .log
        )
        assert collect_sorted_rows(log.read_all("records"), "file_id", "asin") == [
            (1, "007"),
            (3, "008"),
        ]
        assert collect_sorted_rows(
            log.read_all("quarantine"), "file_id", "status", "body"
        ) == [(2, "long_record", "ASIN\n1,2")]

    def test_partitions_by_month_flags_invalid_rows_and_removes_duplicates(
        self, make_tables, workspace
    ):
        rows = [
            purchase(1),
            purchase(2, cogs=" 5 "),
            purchase(3, " B ", "TBD", date_text="2/3/2025"),
        ]
        tables = make_tables(purchases=rows)
        run = stage_typed_purchases(tables, workspace)
        partitions = sorted(
            folder.name
            for folder in local(run.path("purchases")).glob("purchase_month=*")
        )
        assert partitions == ["purchase_month=2025-01-01", "purchase_month=2025-02-01"]
        assert collect_sorted_rows(run.read("review"), "asin", "cogs", "faults") == [
            (" B ", "TBD", "cost")
        ]
        assert collect_sorted_rows(
            stage_deduplication(tables, workspace).read("purchases"), "purchase_id"
        ) == [(1,), (3,)]


class TestNightly:
    def test_restart_reruns_only_failed_job(self, make_tables, workspace):
        rows_by_table = {"purchases": [purchase(1)], "repricer_offers": [offer(1)]}
        with pytest.raises(JobsFailedError, match="reconcile failed"):
            run_nightly(
                make_tables(tenants=[tenant(sheet=None)], **rows_by_table),
                workspace,
                DEFAULT_OPTIONS,
            )
        runs = run_nightly(
            make_tables(tenants=[tenant()], **rows_by_table), workspace, DEFAULT_OPTIONS
        )
        initial_outcomes, restart_outcomes = (
            run.facts["outcomes"] for run in workspace.log("nightly").history()
        )
        assert initial_outcomes["reconcile"] == {
            "status": "failed",
            "error": "InputError: no tenant has a sheet",
        }
        statuses = {job: outcome["status"] for job, outcome in restart_outcomes.items()}
        assert statuses == {
            "prep": "already_done",
            "fill": "already_done",
            "reconcile": "done",
        }
        assert (
            read_committed_watermark(runs["prep"]),
            read_committed_watermark(runs["reconcile"]),
        ) == ("2025-07-01", "2025-01-10")
        [message] = read_queued_messages(workspace).collect()
        assert (message.job_name, message.errors) == (
            "reconcile",
            "InputError: no tenant has a sheet",
        )
        assert "prep is done" in message.run_log and "Traceback" in message.body

    def test_invalid_schema_stops_all_jobs_before_any_write(
        self, make_tables, workspace
    ):
        tables = make_tables(tenants=[tenant()])
        wrong_type_df = tables.read("cost_catalogue").withColumn("cost", F.lit("1"))
        with pytest.raises(
            InputError,
            match="cost_catalogue.cost is string.*repricer_offers cannot be read",
        ):
            run_nightly(
                tables.using(
                    cost_catalogue=wrong_type_df, repricer_offers=workspace.state
                ),
                workspace,
                DEFAULT_OPTIONS,
            )
        for table, column in (
            ("job_watermarks", "job_name"),
            ("template_cells", "tab_name"),
        ):
            overrides = {table: tables.read(table).withColumnRenamed(column, "name")}
            with pytest.raises(InputError, match=f"{table} lacks the column {column}"):
                run_nightly(tables.using(**overrides), workspace, DEFAULT_OPTIONS)
        assert {
            path.name
            for root in (workspace.output, workspace.state)
            for path in local(root).iterdir()
        } == {"mail"}
        assert collect_sorted_rows(read_queued_messages(workspace), "message") == [
            ("job_stopped",)
        ]
