"""Tests for CSV parsing against a character-by-character reference parser, and for CSV writing."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costloom.operators.skew import GROUP_LIMIT_SETTING
from costloom.runtime import files
from costloom.runtime.runs import Workspace
from costloom.session import settings
from costloom.sinks.direct import Target
from costloom.sinks.text_files import write_custom_layout_csv, write_tenant_csv
from costloom.sources import csv_files
from tests.support import read_part_files, collect_sorted_rows


def read_by_character(body):
    """Parse CSV text one character at a time and return (status, records), with None for records if invalid."""
    records = []
    record = [""]
    line = ""
    state = "start"
    for character in (body or "").removeprefix("\N{BYTE ORDER MARK}") + "\n":
        line += character
        if state == "quoted":
            state = "closed" if character == '"' else state
            record[-1] += character.strip('"')
        elif character == '"' and state in ("start", "closed"):
            record[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == ",":
            record, state = [*record, ""], "start"
        elif character in "\r\n":
            records += [record] if line.strip(" \t\r\n") else []
            record, line, state = [""], "", "start"
        else:
            record[-1] += character
            state = "plain"
    if state == "quoted":
        return "open_quote", None
    if not records:
        return "no_header", None
    num_columns = len(records[0])
    return (
        ("long_record", None)
        if max(map(len, records)) > num_columns
        else ("ok", records)
    )


def parse(spark, bodies):
    parsed_df = csv_files.parse(
        spark.createDataFrame(pa.table({"id": range(len(bodies)), "body": bodies}))
    )
    results = {
        row.id: (row.status, [row.headers] if row.status == "ok" else None)
        for row in parsed_df.collect()
    }
    for file_id, record_no, cells in collect_sorted_rows(
        csv_files.records(parsed_df.filter(csv_files.is_valid_file()), ["id"], {})
    ):
        records = results[file_id][1]
        assert record_no == len(records)
        records.append(list(cells))
    return [results[file_id] for file_id in range(len(bodies))]


def test_parse_matches_reference_on_random_input(spark):
    rng = random.Random(2)
    tokens = [*'aé,,""\n\n\r \t\\\x85\N{BYTE ORDER MARK}', '""', "\r\n"]
    bodies = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(16))) for _ in range(8000)),
    ]
    assert parse(spark, bodies) == list(map(read_by_character, bodies))


def test_parse_handles_long_cells_wide_records_and_many_blank_lines(spark):
    bodies = [
        'a\n"' + 'x""\n' * 100_000 + '"',
        "," * 50_000,
        " \n" * 100_000 + "a",
        'a\n"' + '""' * 100_000,
    ]
    assert parse(spark, bodies) == list(map(read_by_character, bodies))


def test_large_file_is_chunked_at_record_boundaries(spark):
    body = "n,text\n" + "".join(
        f'{i},"{"x" * 100}\n"\n' for i in range(2 * csv_files.CHUNK_RECORDS + 1)
    )
    assert len(body) > csv_files.LARGE_FILE_BYTES
    assert parse(spark, [body]) == [read_by_character(body)]


@pytest.fixture
def run(workspace):
    return workspace.log("files").begin()


@pytest.mark.parametrize(
    ("quote_all", "expected"),
    [
        (True, '"a,b","a,b",""\n" x\\ ","","1.5"\n"say ""é""\n","",""\n'),
        (False, '"a,b","a,b",\n x\\ ,,1.5\n"say ""é""\n",,\n'),
    ],
)
def test_write_tenant_csv_quotes_and_escapes_fields(spark, run, quote_all, expected):
    df = spark.createDataFrame(
        [(1, 2, 'say "é"\n', None, None), (1, 1, " x\\ ", "", 1.5)],
        "tenant_id long, id long, a string, b string, c double",
    )
    write_tenant_csv(
        run,
        "csv",
        df,
        ["id"],
        [("a,b", F.col("a")), ("a,b", F.col("b")), ("", F.col("c"))],
        quote_all,
    )
    assert read_part_files(run.path("csv/tenant_id=1")) == [expected]


@pytest.mark.parametrize(
    ("limit", "partitions"), [(2, 3), (20_000, 8), (20_000, 17), (100_000, 8)]
)
def test_writes_same_single_file_per_tenant_regardless_of_partitioning(
    spark, run, limit, partitions
):
    df = spark.range(60_003).selectExpr(
        "if(id < 60000, 1L, 2L) AS tenant_id", "-id AS id", "string(id) AS text"
    )
    tenants_df = spark.range(1, 4).toDF("tenant_id")
    with settings(
        spark,
        {
            GROUP_LIMIT_SETTING: str(limit),
            "spark.sql.shuffle.partitions": str(partitions),
        },
    ):
        index_df = write_tenant_csv(
            run, "csv", df, ["id"], [("Text", F.col("text"))], tenants=tenants_df
        )
    id_ranges = range(59_999, -1, -1), range(60_002, 59_999, -1), ()
    expected = [
        "Text\n" + "".join(f"{row_id}\n" for row_id in id_range)
        for id_range in id_ranges
    ]
    assert [
        read_part_files(run.path(f"csv/tenant_id={tenant_id}"))
        for tenant_id in (1, 2, 3)
    ] == [[text] for text in expected]
    assert collect_sorted_rows(index_df) == [
        (n, run.path(f"csv/tenant_id={n}/csv.csv"), len(text))
        for n, text in enumerate(expected, 1)
    ]


def test_writes_files_through_viewfs_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./out", tmp_path.as_uri()
    )
    run = (
        Workspace(spark, "viewfs://tests/out/files", "viewfs://tests/out/state")
        .log("job")
        .begin()
    )
    write_tenant_csv(
        run, "csv", spark.range(1).toDF("tenant_id"), [], [("Id", F.col("tenant_id"))]
    )
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == ["Id\n0\n"]


def test_target_raises_on_unshared_or_unsupported_storage(spark, tmp_path, monkeypatch):
    with pytest.raises(OSError, match="not shared"):
        Target("elsewhere", (tmp_path / "absent").as_uri()).store("file", [b""])
    monkeypatch.setattr(files, "resolved", lambda spark, path: "wasbs://box/folder")
    with pytest.raises(OSError, match="cannot write files"):
        Target.create(spark, str(tmp_path))


def test_custom_layout_csv_round_trip(spark, run):
    bodies = ['a,"b\nc",a\n"1,""2""", x ,\n3,4,5\n', "only,headers\n"]
    parsed_df = csv_files.parse(
        spark.createDataFrame(enumerate(bodies), "upload_id long, body string")
    )
    write_custom_layout_csv(
        run,
        "csv",
        parsed_df,
        csv_files.records(parsed_df, ["upload_id"], {}),
        "upload_id",
    )
    assert [
        read_part_files(run.path(f"csv/upload_id={upload_id}"))
        for upload_id in range(2)
    ] == [[body] for body in bodies]
