"""DuckDB SQL reference implementation of the input table semantics.

Each group of queries has a `sql` module that defines its expected results on top of these views, using
windows, correlated subqueries and recursion to favour clarity over scalability. The tests compare
Spark's results against them. No job runs this SQL.
"""

from __future__ import annotations

import re

_WHITE_SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Cell values that are treated as null.
_NULL_MARKERS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""


def trimmed(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def present(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ({_NULL_MARKERS}) THEN {cell} END"


def key(cell: str) -> str:
    return f"coalesce({trimmed(present(cell))}, 'nan')"


def number(cell: str) -> str:
    value = rf"TRY_CAST(regexp_extract({trimmed(cell)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)"
    return f"CASE WHEN abs({value}) < 1e12 THEN {value} END"


def amount(cell: str) -> str:
    return number(f"regexp_replace({cell}, '[$,]', '', 'g')")


def units(cell: str) -> str:
    return rf"nullif(TRY_CAST(regexp_extract({trimmed(cell)}, '^\d{{1,6}}$') AS INTEGER), 0)"


def day(cell: str) -> str:
    date_pattern = (
        r"\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    )
    text = f"regexp_extract({trimmed(cell)}, '^({date_pattern})$')"
    timestamp = f"try_strptime({text}, ['%m/%d/%Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])"
    return (
        f"CASE WHEN year({timestamp}) BETWEEN 1678 AND 2261 THEN {timestamp}::DATE END"
    )


def lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def cents(value: str) -> str:
    return f"round({value}::VARCHAR::DECIMAL(38, 22), 2)::DECIMAL(20, 2)"


def apply_markup(price: str) -> str:
    return f"printf('%.2f', {price} * 1.15::DOUBLE)"


def cell(header: str) -> str:
    """Build SQL that looks up a record's cell by `header`, which is itself an SQL expression."""
    return present(f"cells[list_position(headers, {header})]")


def cells(**headers: str) -> str:
    return ", ".join(
        f"{cell(repr(header))} AS {name}" for name, header in headers.items()
    )


def _typed_purchases_sql(relation: str) -> str:
    return f"""
        SELECT *, {key("asin")} AS product, {day("date_text")} AS dated, {amount("cogs")} AS cost,
            {units("amount_purchased")} AS units, {amount("sale_price")} AS sale_amount,
            coalesce({trimmed("replace(sale_price, '$', '')")} = 'Replen', false) AS is_restock,
            product NOT IN ('nan', '') AS identified
        FROM {relation}"""


def _parse_csv_sql(table: str) -> str:
    field_pattern = r'(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)'
    quoted_pattern = r"""'(?s)^"((?:[^"]|"")*)"([^"].*)?$'"""
    return rf"""
        SELECT *, lines[1] AS headers, lines[2:] AS records,
            CASE WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'no_header'
                WHEN NOT regexp_full_match(text, '{field_pattern}([,\r\n]{field_pattern})*') THEN 'open_quote'
                WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'long_record'
                ELSE 'ok' END AS status
        FROM (
            SELECT *, [
                [CASE WHEN starts_with(c, '"')
                    THEN replace(regexp_extract(c, {quoted_pattern}, 1), '""', '"') || regexp_extract(c, {quoted_pattern}, 2)
                    ELSE c END
                FOR c IN regexp_extract_all(line || ',', '({field_pattern}),', 1)]
                FOR line IN regexp_extract_all(text || chr(10), '({field_pattern}(?:,{field_pattern})*)[\r\n]', 1)
                IF NOT regexp_full_match(line, '[ \t]*')] AS lines
            FROM (SELECT DISTINCT *, regexp_replace(coalesce(body, ''), '^\x{{feff}}', '') AS text FROM {table}))"""


def records(files: str) -> str:
    return f"""(SELECT * EXCLUDE (body, text, lines, records), unnest(records) AS cells,
        generate_subscripts(records, 1) AS record_no FROM {files})"""


def latest(files: str, id_column: str) -> str:
    return f"(SELECT * FROM {files} QUALIFY {id_column} = max({id_column}) OVER (PARTITION BY tenant_id))"


def watermark(job: str) -> str:
    return f"(SELECT coalesce(arg_max(mark, mark_id), DATE '2000-01-01') FROM marks WHERE job_name = '{job}')"


def events(batch: str, head_entries: str) -> str:
    """Build SQL that classifies each batch row against the catalogue state as of that row."""
    return f"""
        SELECT b.*, h.entry_id AS head_id, h.sku AS head_sku, h.cost AS head_cost,
            coalesce(h.cost, first_value(b.cost IGNORE NULLS) OVER earlier) AS old_cost,
            CASE WHEN h.entry_id IS NULL AND count(*) OVER earlier = 0 THEN 'NEW'
                WHEN old_cost IS NULL THEN 'ACTUAL' WHEN old_cost = b.cost THEN 'NOOP'
                ELSE 'POTENTIAL' END AS kind
        FROM {batch} b LEFT JOIN {head_entries} h USING (tenant_id, product)
        WINDOW earlier AS (PARTITION BY b.tenant_id, b.product ORDER BY b.purchase_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


# A product's first candidate SKU, used unless it collides with another.
_DIGEST = "md5(tenant_id || '|0|' || product)"
_NEW_SKU = f"""translate(right(to_base(('0x' || {_DIGEST}[1:15])::BIGINT, 26, 4), 4),
        '0123456789ABCDEFGHIJKLMNOP', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    || '-' || right(to_base(('0x' || {_DIGEST}[16:30])::BIGINT, 36, 6), 6)"""

_PURCHASE_CELLS = cells(
    date_text="Date",
    item_name="Name",
    size_color="Size/Color",
    bundled="Bundled?",
    amount_purchased="Amount Purchased",
    asin="ASIN",
    cogs="COGS",
    sale_price="Sale Price",
    order_no="Order #",
    prep_notes="Prep Notes",
)

# Listed in dependency order: each view may reference earlier ones.
VIEWS = {
    "bought": _typed_purchases_sql(
        "(SELECT *, make_timestamp(epoch_us(entered_at)) AS entered_utc FROM purchases)"
    ),
    "complete": f"""
        SELECT *, units * {cents("cost")} AS spend FROM bought
        WHERE identified AND dated IS NOT NULL AND units IS NOT NULL AND cost > 0""",
    "entries": f"""
        SELECT entry_id, tenant_id, {key("asin")} AS product, {key("sku")} AS sku,
            {present("title")} AS title, {present("labels")} AS labels,
            {number("cost::VARCHAR")} AS cost, {present("vat_category")} AS vat_category,
            {present("hide")} AS hide, {present("marketplace")} AS marketplace,
            product NOT IN ('nan', '') AS identified
        FROM cost_catalogue""",
    "heads": "SELECT * FROM entries QUALIFY entry_id = min(entry_id) OVER (PARTITION BY tenant_id, product)",
    "offered": f"""
        SELECT *, {key("asin")} AS product, {number("cost")} AS own_cost, product NOT IN ('nan', '') AS identified
        FROM repricer_offers""",
    "marks": r"""
        SELECT *, coalesce(TRY_CAST(regexp_extract(
            CASE WHEN json_valid(body) THEN json_extract_string(body, '$.last_processed_date') END,
            '^\d{4}-\d\d-\d\d$') AS DATE), DATE '2000-01-01') AS mark
        FROM job_watermarks""",
    "with_sheet": "SELECT * FROM tenants WHERE sheet <> ''",
    "with_email": "SELECT * FROM with_sheet WHERE email <> ''",
    "for_prep": f"SELECT * FROM bought SEMI JOIN with_email USING (tenant_id) WHERE dated >= {watermark('prep')}",
    "for_reconcile": f"""
        SELECT * FROM bought SEMI JOIN with_sheet USING (tenant_id) WHERE dated >= {watermark("reconcile")}""",
    "batch": "SELECT * FROM for_reconcile WHERE NOT is_restock",
    "classified": f"SELECT *, coalesce(head_sku, {_NEW_SKU}) AS sku FROM ({events('batch', 'heads')})",
    "batch_products": """
        SELECT *, first_value(cost IGNORE NULLS) OVER whole AS batch_cost,
            first_value(CASE WHEN cost IS NOT NULL THEN purchase_id END IGNORE NULLS) OVER whole AS costed_id
        FROM classified
        WINDOW whole AS (PARTITION BY tenant_id, product ORDER BY purchase_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
        QUALIFY purchase_id = min(purchase_id) OVER whole""",
    "reconciled": f"""
        SELECT 'catalogue' AS origin, entry_id AS source_id, tenant_id, product, e.sku, title, labels,
            CASE WHEN p.purchase_id IS NOT NULL AND head_cost IS NULL THEN batch_cost ELSE e.cost END AS cost,
            vat_category, hide, marketplace
        FROM entries e LEFT JOIN batch_products p USING (tenant_id, product)
        UNION ALL
        SELECT 'purchase', purchase_id, tenant_id, product, sku, {present("item_name")}, '#FBA', batch_cost,
            'A_GEN_STANDARD', 'NO', NULL
        FROM batch_products WHERE kind = 'NEW'""",
    "to_list": f"""
        SELECT *, {number("replace(sale_price, '$', '')")} AS plain_price,
            plain_price IS NOT NULL OR {present("sale_price")} IS NULL AS listable
        FROM classified WHERE kind = 'NEW'""",
    "matched_offers": """
        SELECT o.*, p.purchase_id, p.cost AS purchase_cost,
            own_cost IS NULL AND p.cost IS NOT NULL AS filled
        FROM offered o LEFT JOIN (
            SELECT * FROM bought QUALIFY purchase_id = min(purchase_id) OVER (PARTITION BY tenant_id, product)
        ) p USING (tenant_id, product)""",
    "parsed_sheets": _parse_csv_sql("sheet_files"),
    "sheet_records": _typed_purchases_sql(
        f"(SELECT *, {_PURCHASE_CELLS} FROM {records('parsed_sheets')} WHERE status = 'ok')"
    ),
    "parsed_uploads": f"""
        SELECT *, [h FOR h IN CASE kind WHEN 'offers' THEN ['asin', 'cost'] ELSE ['ASIN', 'SKU', 'Cost'] END
                IF NOT list_contains(headers, h)] AS lacking,
            CASE WHEN kind NOT IN ('offers', 'catalogue') THEN 'unknown_kind' WHEN status <> 'ok' THEN 'broken'
                WHEN len(lacking) > 0 THEN 'missing_headers' ELSE 'ok' END AS verdict
        FROM (
            SELECT * REPLACE ([CASE kind WHEN 'catalogue' THEN {trimmed("h")} ELSE h END FOR h IN headers] AS headers)
            FROM ({_parse_csv_sql("uploads")}))""",
}


def build_statement(query: str) -> str:
    """Build a single statement over the input tables, prepending the views that `query` depends on as CTEs."""
    ctes, sql_to_scan = [], query
    for name, view in reversed(VIEWS.items()):
        if re.search(rf"\b{name}\b", sql_to_scan):
            ctes.insert(0, f"{name} AS ({view})")
            sql_to_scan += f" {view}"
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})" if ctes else query
