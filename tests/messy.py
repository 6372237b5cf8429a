"""Generators for small synthetic test tables in which nearly every value is an edge case."""

import csv
import datetime as dt
import io
import random

from costloom.sources.tables import PURCHASE_HEADERS
from costloom.sources.template import LISTING_HEADERS
from tests.support import mark, sheet_file, template, tenant, upload

BLANKS = [None, "", " ", "N/A", " N/A ", "nan", "#N/A", "-", "\t"]
PRODUCT_CODES = (
    ["B000000001"] * 12
    + [f"B00000000{digit}" for digit in range(2, 9)] * 2
    + [
        " B000000002\N{NO-BREAK SPACE}",
        "b000000003",
        "0012345678",
        "12345678",
        "77",
        "B0000000é1",
        "toolong-code",
        *BLANKS,
    ]
)
MONEY = [
    "5",
    "$5.00",
    "5.4",
    "5.5",
    "5.51",
    "6.2",
    "$7.125",
    "1.005",
    "$0.50",
    "19.99",
    "2.675",
] * 3 + [
    "$1,299.00",
    "450",
    "0",
    "-0.001",
    "-$3",
    " 4.50\n",
    "1e1",
    ".5",
    "3.",
    "0.004",
    "5.001",
    "999999999999.999",
    "1e12",
    "5d",
    "inf",
    "NaN",
    "0x10",
    "1_000",
    "$",
    "$,",
    "€4",
    "\N{ARABIC-INDIC DIGIT FIVE}",
    *BLANKS,
]
PRICES = (
    MONEY
    + ["Replen"] * 10
    + ["$Replen", " Replen ", "replen", "REPLEN soon", "Re,plen", "Rep$len"]
)
COUNTS = ["1", "2", "7", "24"] * 6 + [
    "007",
    " 3 ",
    "0",
    "000",
    "999999",
    "1000000",
    "2.0",
    "-1",
    "2 pack",
    *BLANKS,
]
BAD_DATES = [
    "2/30/2025",
    "13/1/2025",
    "2025-1-5",
    "1/5/25",
    "2025-01-05 24:00:00",
    "2025-01-05T10:00:00",
    "1/1/1677",
    "1/1/1678",
    "12/31/1999",
    "1/1/2262",
    "pending",
    *BLANKS,
]
WORDS = ["red", "Mug", "steel", "LAMP", "2-pack", "x9", "café", "限定版", "kit", "mini"]
NOTES = [
    'say "hi"',
    "a,b",
    "two\r\nlines",
    "back\\slash",
    "<b>&",
    "\N{PACKAGE} boxed",
    "long " * 900,
    *BLANKS,
]
SKUS = [f"SKU-{number}" for number in range(25)] + [
    " SKU-1 ",
    "sku-2",
    "B000000001",
    " nan ",
    *BLANKS,
]
TENANT_IDS = [1] * 5 + [2, 2, 3, 4, 5, 6, 7, 99]

_START = dt.datetime(2024, 9, 30, tzinfo=dt.UTC)


def _random_title(rng):
    return (
        " ".join(rng.sample(WORDS, rng.randint(5, 9)))
        if rng.random() < 0.8
        else rng.choice(NOTES)
    )


def _random_timestamp(rng):
    """Return a timestamp biased toward midnight and toward gaps of exactly or almost 30 minutes."""
    offset = dt.timedelta(
        days=rng.randrange(0, 270, 4), minutes=30 * rng.choice([0, 0, 1, 2, 4, 47])
    )
    return _START + offset + dt.timedelta(microseconds=rng.choice([0, 0, 0, 1]))


def _random_cells(rng, entered_at):
    day = entered_at.date() - dt.timedelta(
        days=rng.choice([0, 0, 0, 1, 7, 8, 89, 90, -3, -20])
    )
    date_strings = [
        f"{day.month}/{day.day}/{day.year}",
        f" {day:%m/%d/%Y}\n",
        str(day),
        f"{day} 23:59:59",
    ]
    return {
        "date_text": rng.choice(date_strings if rng.random() < 0.88 else BAD_DATES),
        "item_name": _random_title(rng),
        "size_color": rng.choice(NOTES),
        "bundled": rng.choice(COUNTS),
        "amount_purchased": rng.choice(COUNTS),
        "asin": rng.choice(PRODUCT_CODES + [f"R{rng.randrange(40):09d}"] * 6),
        "cogs": rng.choice(MONEY),
        "sale_price": rng.choice(PRICES),
        "order_no": rng.choice(["A1", " A1", "a1", "0042", *BLANKS]),
        "prep_notes": rng.choice(NOTES),
    }


def _ids(rng, count):
    """Return unique, unordered IDs spread across a wide range of positive and negative values."""
    return rng.sample(range(-(2**61), 2**61), count)


def _random_csv(rng, headers, records):
    """Serialize records as CSV, deliberately corrupting some outputs."""
    buffer = io.StringIO()
    newline = rng.choice(["\n", "\r\n", "\r"])
    writer = csv.writer(buffer, lineterminator=newline)
    writer.writerow(headers)
    for record in records:
        writer.writerow(record[: rng.choice([len(record)] * 9 + [2])])
        buffer.write(rng.choice([""] * 12 + [newline, f" \t{newline}", f",{newline}"]))
    body = buffer.getvalue()
    malformed = [
        None,
        " \n",
        body + '"open',
        body + "," * len(headers),
        "<html>sign in</html>",
    ]
    return rng.choice(
        [body] * 14
        + ["\N{BYTE ORDER MARK}" + body, body.rstrip("\r\n")] * 3
        + malformed
    )


def _generate_purchases(rng):
    rows = []
    for purchase_id in _ids(rng, 700):
        entered_at = _random_timestamp(rng)
        new_row = {
            "tenant_id": rng.choice(TENANT_IDS),
            **_random_cells(rng, entered_at),
        }
        base_row = rng.choice(rows[:12]) if rows and rng.random() < 0.12 else new_row
        rows.append({**base_row, "purchase_id": purchase_id, "entered_at": entered_at})
    return rows


def _generate_sheet_files(rng):
    files, rows_by_tenant = [], {}
    for file_id in range(1, 60):
        tenant_id = rng.choice(TENANT_IDS)
        rows = [row for row in rows_by_tenant.get(tenant_id, []) if rng.random() < 0.85]
        rows += [
            _random_cells(rng, _random_timestamp(rng)) for _ in range(rng.randrange(6))
        ] + rows[:2]
        if tenant_id % 2:
            rows = [
                {**row, "cogs": row["cogs"] if row["cogs"] in MONEY[:36] else "$"}
                for row in rows
            ]
        rows_by_tenant[tenant_id] = rows
        columns = [
            (header, field)
            for field, header in PURCHASE_HEADERS.items()
            if rng.random() < 0.95
        ]
        columns += rng.sample(
            [("ASIN", "order_no"), ("asin", "asin"), ("Paid", "cogs"), ("", "bundled")],
            2,
        )
        rng.shuffle(columns)
        records = [[row[field] for _, field in columns] for row in rows]
        files.append(
            sheet_file(
                file_id,
                _random_csv(rng, [header for header, _ in columns], records),
                tenant_id,
            )
        )
    return files + rng.sample(files, 8)


def _generate_uploads(rng):
    layouts = {
        "offers": [["sku", "asin", "cost"]] * 4
        + [["cost", "asin", "cost", "a,b"], ["ASIN", "cost "]],
        "catalogue": [
            ["ASIN", "SKU", "Title", "Cost"],
            [" Cost ", "Shelf", "SKU", "ASIN "],
        ]
        * 4
        + [["ASIN", "cost"]],
        "Offers": [["asin", "cost"]],
    }
    value_pools = {"asin": PRODUCT_CODES, "cost": MONEY, "sku": SKUS}
    uploads = []
    for upload_id in range(1, 60):
        kind = rng.choice(["offers"] * 8 + ["catalogue"] * 5 + ["Offers"])
        headers = rng.choice(layouts[kind])
        records = [
            [
                rng.choice(value_pools.get(header.strip().lower(), NOTES))
                for header in headers
            ]
            for _ in range(rng.randrange(12))
        ]
        body = _random_csv(rng, headers, records)
        uploads.append(
            upload(
                upload_id, kind, body, rng.choice(TENANT_IDS), _random_timestamp(rng)
            )
        )
    return uploads + rng.sample(uploads, 8)


def _generate_watermarks(rng):
    watermarks = []
    for mark_id in range(1, 25):
        committed_at = _random_timestamp(rng)
        date = committed_at.date() + dt.timedelta(days=rng.choice([0, -1, -40, 45]))
        watermarks.append(
            mark(
                mark_id,
                rng.choice(["prep", "prep", "reconcile", "other"]),
                str(date),
                committed_at,
            )
        )
    invalid_bodies = [
        None,
        "",
        "{}",
        '{"last_processed_date": "2025-01-01"',
        '{"last_processed_date": "2025-02-30"}',
    ]
    for watermark, body in zip(
        rng.sample(watermarks, len(invalid_bodies)), invalid_bodies
    ):
        watermark["body"] = body
    return [
        *watermarks,
        mark(30, "prep", "2024-11-05"),
        mark(31, "reconcile", "2024-10-28"),
    ]


def generate_messy_rows(seed):
    rng = random.Random(seed)

    def make_product():
        cells = {
            "asin": rng.choice(PRODUCT_CODES),
            "sku": rng.choice(SKUS),
            "title": _random_title(rng),
        }
        return {"tenant_id": rng.choice(TENANT_IDS), **cells}

    costs = [
        None,
        None,
        None,
        float("nan"),
        float("inf"),
        -1e12,
        0.0,
        -2.0,
        5.0,
        5.0,
        5.5,
        7.125,
        1.005,
        19.99,
    ]
    headers = dict(zip([3, 1, 12, 55, 29, 32, 20, 2, 30], LISTING_HEADERS.values()))
    return {
        "tenants": [
            tenant(1, column_mapping={"asin": "ASIN", "cogs": "Paid"}),
            tenant(2, email=None, column_mapping={"asin": "", "cogs": None}),
            tenant(3, sheet=" ", email=" "),
            tenant(4, sheet=""),
            tenant(5, column_mapping={"asin": "Gone", "cogs": "COGS"}),
            tenant(6, sheet=None, email=""),
            tenant(7, email="shop1@mail.example"),
            tenant(8),
        ],
        "purchases": _generate_purchases(rng),
        "cost_catalogue": [
            {
                "entry_id": entry_id,
                "cost": rng.choice(costs),
                "labels": rng.choice(NOTES),
                **make_product(),
            }
            for entry_id in _ids(rng, 130)
        ],
        "repricer_offers": [
            {
                "offer_id": offer_id,
                **make_product(),
                **{name: rng.choice(MONEY) for name in ("cost", "min_price", "price")},
            }
            for offer_id in _ids(rng, 130)
        ],
        "sheet_files": _generate_sheet_files(rng),
        "uploads": _generate_uploads(rng),
        "template_cells": [
            *template(1, headers),
            *template(2, {**headers, 60: "Last"}, tab_name="template"),
            *template(3, {**headers, 3: "Your Search Term ", 60: "Last"}),
            *template(4, {**headers, 40: "Seller SKU"}),
            *template(4, {58: "example"}, row_no=6),
            *template(4, {70: "Read me"}, tab_name="Help", row_no=9),
        ],
        "job_watermarks": _generate_watermarks(rng),
    }
