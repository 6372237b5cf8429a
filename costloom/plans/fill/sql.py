"""DuckDB SQL equivalents of the cost fill queries."""

from costloom.plans.sheets.sql import RESOLVED_COLUMNS
from costloom.sources.sql import (
    amount,
    cell,
    key,
    latest,
    number,
    present,
    records,
    build_statement,
)

UPLOADED_OFFERS = f"""(
    SELECT upload_id, record_no, tenant_id, uploaded_at, {key(cell("'asin'"))} AS product,
        {number(cell("'cost'"))} AS own_cost
    FROM {records("parsed_uploads")} WHERE kind = 'offers' AND verdict = 'ok')"""

COST_FILL_JOB = build_statement(f"""
    SELECT offer_id, tenant_id, {present("sku")} AS sku, product AS asin, {present("title")} AS title,
        coalesce(own_cost, purchase_cost) AS cost, {present("min_price")} AS min_price,
        {present("price")} AS price, filled
    FROM matched_offers""")

COST_FILL_REPORT = build_statement(f"""
    SELECT offer_id, tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY offer_id) - 1 AS row_index,
        product AS asin, {present("cost")} AS old_text, purchase_cost AS new_cost, purchase_id
    FROM matched_offers QUALIFY filled""")

COST_FILL_SUMMARY = build_statement("""
    SELECT tenant_id, count(*) AS offers, count(own_cost) AS had_cost, count(*) FILTER (o.filled) AS filled,
        count(*) FILTER (own_cost IS NULL AND purchase_id IS NULL) AS no_purchase,
        count(purchase_id) FILTER (own_cost IS NULL AND NOT o.filled) AS first_costless,
        count(any_cost) FILTER (own_cost IS NULL AND NOT o.filled) AS recoverable
    FROM matched_offers o
        LEFT JOIN (SELECT tenant_id, product, min(cost) AS any_cost FROM bought GROUP BY ALL)
        USING (tenant_id, product)
    GROUP BY tenant_id""")

OFFERS_FILL_FROM_CATALOGUE = build_statement("""
    SELECT offer_id, tenant_id, product AS asin, coalesce(own_cost, purchase_cost, c.cost) AS cost,
        CASE WHEN own_cost IS NOT NULL THEN 'offer' WHEN filled THEN 'purchase'
            WHEN c.cost IS NOT NULL THEN 'catalogue' ELSE 'none' END AS source
    FROM matched_offers LEFT JOIN (
        SELECT * FROM reconciled QUALIFY source_id = min(source_id) OVER (PARTITION BY tenant_id, product)
    ) c USING (tenant_id, product)""")


def _fill_from_files_sql(reject_condition: str) -> str:
    return build_statement(
        f"""
        WITH usable AS (
            SELECT file_id, tenant_id, min(col_no) FILTER (wanted = 'asin') AS code_column,
                min(col_no) FILTER (wanted = 'cogs') AS cost_column
            FROM {RESOLVED_COLUMNS} SEMI JOIN {latest("sheet_files", "file_id")} USING (file_id)
            GROUP BY file_id, tenant_id HAVING count(col_no) = 2
        ), costs AS (
            SELECT tenant_id, record_no, {key("cells[code_column]")} AS product,
                {present("cells[cost_column]")} AS cost_text, {amount("cells[cost_column]")} AS cost
            FROM {records("parsed_sheets")} JOIN usable USING (file_id, tenant_id))
        SELECT upload_id, o.record_no, tenant_id, product AS asin, coalesce(own_cost, c.cost) AS cost,
            own_cost IS NULL AND c.cost IS NOT NULL AS filled
        FROM {UPLOADED_OFFERS} o LEFT JOIN (
            SELECT * FROM costs QUALIFY record_no = min(record_no) OVER (PARTITION BY tenant_id, product)
        ) c USING (tenant_id, product)
        WHERE tenant_id IN (SELECT tenant_id FROM usable EXCEPT SELECT tenant_id FROM costs WHERE {reject_condition})"""
    )


COST_FILL_STRICT_FROM_FILES = _fill_from_files_sql(
    "cost IS NULL AND regexp_matches(cost_text, '[^$,]')"
)
COST_FILL_LENIENT_FROM_FILES = _fill_from_files_sql("false")
