"""DuckDB SQL equivalents of the listing queries."""

from costloom.sources.sql import lower, apply_markup, present, build_statement
from costloom.sources.template import LISTING_HEADERS

_HEADERS = "[" + ", ".join(f"$${header}$$" for header in LISTING_HEADERS.values()) + "]"

_LISTINGS = f"""
    SELECT purchase_id, tenant_id, product AS search_term,
        'Ready To list > Enter required details.' AS recommended_action, {present("item_name")} AS title,
        'Add Product' AS record_action, sku AS seller_sku, product AS suggested_asin, 'New' AS condition_type,
        'AMAZON_NA' AS fulfillment_channel, coalesce({apply_markup("plain_price")}, 'nan') AS price,
        'No' AS batteries_required, 'Unknown' AS dangerous_goods
    FROM to_list WHERE listable"""

LISTING_UPLOAD_JOB = build_statement(_LISTINGS)

LISTING_QUARANTINE = build_statement(f"""
    SELECT purchase_id, tenant_id, product AS asin, sale_price,
        CASE WHEN sale_amount IS NOT NULL THEN 'comma'
            WHEN contains({lower("sale_price")}, 'replen') THEN 'restock_spelling'
            ELSE 'not_a_number' END AS reason
    FROM to_list WHERE NOT listable""")

TEMPLATE_CHECK = f"""
    SELECT *, count(col_no) OVER (PARTITION BY template_id) = 9 AND width >= 58 AS usable
    FROM (
        SELECT e.template_id, header, min(col_no) FILTER (row_no = 4 AND cell_text = header) AS col_no,
            coalesce(max(c.col_no), 0) AS width
        FROM (SELECT DISTINCT template_id, unnest({_HEADERS}) AS header FROM template_cells) e
            LEFT JOIN template_cells c ON c.template_id = e.template_id AND tab_name = 'Template'
        GROUP BY e.template_id, header)"""

LISTING_CELLS = build_statement(f"""
    WITH edition AS (
        SELECT * FROM ({TEMPLATE_CHECK}) WHERE usable AND template_id = (SELECT max(template_id) FROM template_cells)
    ), places AS (
        SELECT col_no, list_position({_HEADERS}, header) AS field FROM edition WHERE col_no NOT IN (55, 58)
        UNION SELECT unnest([55, 58]), unnest([10, 11]) FROM edition
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY purchase_id) + (
            SELECT max(row_no) FROM template_cells SEMI JOIN edition USING (template_id)
            WHERE tab_name = 'Template') AS row_no
        FROM ({_LISTINGS}))
    SELECT tenant_id, row_no, col_no, purchase_id, cell_text
    FROM (
        SELECT *, unnest(range(1, 12)) AS field,
            unnest([search_term, recommended_action, title, record_action, NULL, suggested_asin, condition_type,
                fulfillment_channel, price, batteries_required, dangerous_goods]) AS cell_text
        FROM numbered
    ) JOIN places USING (field)""")
