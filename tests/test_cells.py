"""Test the cell expressions against pure Python reference implementations using fuzzed input."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costloom.functions import cells, dates, money
from costloom.session import settings
from costloom.sources.watermarks import DEFAULT_WATERMARK, marks, stored_watermark
from tests import messy
from tests.support import mark, collect_sorted_rows


def evaluate(spark, values, *expressions):
    table = (
        spark.createDataFrame(pa.table({"value": values}))
        .select(*expressions)
        .toArrow()
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def reference_parse_number(text):
    text = (text or "").strip()
    if re.fullmatch(r"[0-9.eE+-]+", text):
        try:
            return float(text) if abs(float(text)) < 1e12 else None
        except ValueError:
            return None
    return None


def reference_parse_units(text):
    text = (text or "").strip()
    return (
        int(text) or None
        if text.isascii() and text.isdigit() and len(text) <= 6
        else None
    )


def reference_parse_date(text):
    text = (text or "").strip()
    for fmt, length in (
        ("%m/%d/%Y", len(text.replace(" ", ""))),
        ("%Y-%m-%d", 10),
        ("%Y-%m-%d %H:%M:%S", 19),
    ):
        try:
            parsed = dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
        return (
            parsed
            if text.isascii() and len(text) == length and 1678 <= parsed.year <= 2261
            else None
        )
    return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers_amounts_and_units(spark, ansi):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("00112399..,$+-eEdf \n\x1c\x00", k=rng.randrange(9)))
        for _ in range(6000)
    ]
    texts += (
        messy.MONEY
        + messy.COUNTS
        + ["999999999999", "1000000000000", "0" * 40 + "1", "1e400", "9" * 5000]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            texts,
            cells.number("value"),
            cells.parse_amount("value"),
            cells.units("value"),
        )
    assert actual == [
        (
            reference_parse_number(t),
            reference_parse_number(re.sub("[$,]", "", t or "")),
            reference_parse_units(t),
        )
        for t in texts
    ]


def test_trimmed_and_units_match_python_whitespace_stripping(spark):
    texts = [
        f"{chr(codepoint)}7{chr(codepoint)}"
        for codepoint in [*range(0x3100), 0xFEFF]
        if not chr(codepoint).isdigit()
    ]
    actual = evaluate(spark, texts, cells.trimmed("value"), cells.units("value"))
    assert actual == [(text.strip(), reference_parse_units(text)) for text in texts]


def test_keys_distinguish_missing_values_from_padded_na_markers(spark):
    expected_keys = {
        None: "nan",
        "": "nan",
        "N/A": "nan",
        " N/A": "N/A",
        " ": "",
        "-": "-",
        " b01\t": "b01",
    }
    assert evaluate(spark, list(expected_keys), cells.key("value")) == [
        (key,) for key in expected_keys.values()
    ]


def test_parses_dates(spark):
    texts = [f"2/29/{year}" for year in range(1600, 2400)] + [
        f" {year}-12-31\n" for year in range(1600, 2400)
    ]
    date_parts = ["0", "00", "1", "01", "001", "12", "13", "30", "31", "32"]
    texts += [
        fmt.format(month, day)
        for month in date_parts
        for day in date_parts
        for fmt in ("{}/{}/2025", "2025-{}-{}")
    ]
    texts += [
        f"2025-03-09 {time}"
        for time in (
            "02:30:00",
            "23:59:59",
            "23:60:00",
            "1:00:00",
            "10:00",
            "10:00:00.5",
        )
    ]
    texts += ["1/5/2025 10:00:00", *messy.BAD_DATES]
    assert evaluate(spark, texts, dates.day("value")) == [
        (reference_parse_date(text),) for text in texts
    ]


def test_prices_are_rounded_from_their_exact_binary_value(spark):
    prices = [cents / 100 for cents in range(-300, 20_000)] + [
        -0.0,
        -0.001,
        0.005 / 1.15,
        1e-9,
        999_999_999_999.9,
    ]
    formatters = (money.two_decimals, money.short_decimals, money.signed_decimals)
    actual = evaluate(
        spark,
        prices,
        *(formatter(money.apply_markup("value")) for formatter in formatters),
    )
    assert actual == [
        (f"{p * 1.15:.2f}", str(round(p * 1.15, 2)), f"{p * 1.15:+.2f}") for p in prices
    ]


def test_cents_are_rounded_from_the_shortest_decimal_form(spark):
    values = [thousandths / 1000 for thousandths in range(-2000, 9000)] + [
        999_999_999_999.999,
        1e-7,
    ]
    expected = [
        (Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP),)
        for value in values
    ]
    assert evaluate(spark, values, money.to_cents("value")) == expected


def test_fingerprints_distinguish_field_boundaries_and_nulls(spark):
    rows = [
        ["a", "b"],
        ["ab", ""],
        ["ab", None],
        [None, "ab"],
        ['a","b', None],
        ["null", "ab"],
        ["a,1", "b"],
    ]
    fingerprints = evaluate(
        spark, rows, cells.fingerprint(F.col("value")[i] for i in range(2))
    )
    assert len(set(fingerprints)) == len(rows)


def test_watermark_requires_json_object_with_valid_date(make_tables):
    valid = '{"last_processed_date": "2024-05-06"}'
    # Deliberately malformed watermark files.
    malformed = [
        None,
        "",
        "null",
        "{}",
        valid[:-1],
        valid[:-1] + ', "a": ',
        f"[{valid}]",
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]",
        valid.replace('"', "'"),
        valid.replace("05-06", "5-6"),
        valid.replace("05-06", "02-30"),
        valid.replace("06", "06 10:00:00"),
        '{"last_processed_date": 20240506}',
        valid.upper(),
    ]
    bodies = [valid, f'\n{{"other": [1], {valid[1:]}\n', *malformed]
    tables = make_tables(
        job_watermarks=[
            {**mark(n, "prep", ""), "body": body} for n, body in enumerate(bodies)
        ]
    )
    actual = [
        date for _, date in collect_sorted_rows(marks(tables), "mark_id", "mark_date")
    ]
    assert actual == [dt.date(2024, 5, 6)] * 2 + [DEFAULT_WATERMARK] * len(malformed)
    assert stored_watermark(tables, "reconcile") == DEFAULT_WATERMARK
