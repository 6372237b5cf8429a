"""DuckDB SQL equivalents of the prep queries."""

from costloom.sources.sql import (
    latest,
    lower,
    apply_markup,
    present,
    build_statement,
    trimmed,
    units,
    watermark,
)


def _text(column: str, default: str = "nan") -> str:
    return f"coalesce({present(column)}, '{default}')"


_LIST_PRICE = f"""
    CASE WHEN {present("sale_price")} IS NULL THEN 'nan'
        WHEN contains({lower("regexp_replace(sale_price, '[$,]', '', 'g')")}, 'replen') THEN 'Replen'
        ELSE coalesce(regexp_replace({apply_markup("sale_amount")}, '0$', ''), '') END"""

_SHEET_COLUMNS = f"""
    dated::VARCHAR AS order_date, 'N/A' AS supplier, {_text("item_name")} AS item_name,
    {_text("size_color")} AS size_color,
    CASE WHEN {trimmed(_text("bundled", ""))} = '' THEN 'No' ELSE 'Yes' END AS bundled,
    {_text("bundled", "")} AS units_in_bundle, {_text("amount_purchased")} AS units_expected,
    {_text("asin")} AS asin, {_text("cogs")} AS cogs, {_LIST_PRICE} AS list_price,
    {_text("prep_notes", "")} AS seller_notes, '' AS tracking_no, '' AS custom_msku,
    {_text("order_no")} AS order_no, '' AS upc, 'FBA' AS fba_or_fbm"""

PREP_SHEET_JOB = build_statement(
    f"SELECT purchase_id, tenant_id, {_SHEET_COLUMNS} FROM for_prep"
)

PREP_SHEET_FROM_FILES = build_statement(f"""
    SELECT * EXCLUDE (headers) REPLACE (
        if('Name' IN headers, item_name, '') AS item_name,
        if('Size/Color' IN headers, size_color, 'N/A') AS size_color,
        if('Amount Purchased' IN headers, units_expected, '') AS units_expected,
        if('ASIN' IN headers, asin, '') AS asin,
        if('COGS' IN headers, cogs, '') AS cogs,
        if('Sale Price' IN headers, list_price, '0.0') AS list_price,
        if('Order #' IN headers, order_no, '') AS order_no)
    FROM (
        SELECT tenant_id, record_no, file_id, headers, {_SHEET_COLUMNS}
        FROM sheet_records SEMI JOIN {latest("sheet_files", "file_id")} USING (file_id)
            SEMI JOIN with_email USING (tenant_id)
        WHERE dated >= {watermark("prep")})""")

# The list literal contains the CSV headers, in the order the prep centre expects.
PREP_CSV_LINES = build_statement(f"""
    SELECT tenant_id, line_no, array_to_string(['"' || replace(v, '"', '""') || '"' FOR v IN texts], ',') AS line
    FROM (
        SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY purchase_id) AS line_no,
            list_value(*COLUMNS(* EXCLUDE (purchase_id, tenant_id))) AS texts
        FROM (SELECT purchase_id, tenant_id, {_SHEET_COLUMNS} FROM for_prep)
        UNION ALL
        SELECT DISTINCT tenant_id, 0, [
            'Order Date', 'Supplier / Retailer', 'Item Name / Description', 'Size / Color', 'Bundled?',
            '# Units in Bundle', '# Units Expected', 'ASIN', 'COGS', 'Requested List Price',
            'Seller Notes / Prep Request', 'Tracking #', 'Custom MSKU', 'Order #', 'UPC #', 'FBA or FBM']
        FROM for_prep)""")

PREP_RESTART = build_statement(f"""
    SELECT run_no, purchase_id, tenant_id, started_from, dated::VARCHAR AS order_date,
        {_text("asin")} AS asin, {_LIST_PRICE} AS list_price
    FROM bought SEMI JOIN with_email USING (tenant_id) JOIN (
        SELECT 1 AS run_no, TIMESTAMP '2025-03-01 03:00:00' AS clock, {watermark("prep")} AS started_from
        UNION ALL SELECT 2, TIMESTAMP '2025-07-02 02:00:00', DATE '2025-02-28'
    ) ON entered_utc < clock AND dated >= started_from""")

PREP_DELIVERY_AUDIT = build_statement(f"""
    SELECT purchase_id, tenant_id, count(mark_id) AS deliveries, min(mark_id) AS first_mark_id,
        CASE WHEN dated IS NULL THEN 'undated' WHEN deliveries > 1 THEN 'repeated' WHEN deliveries = 1 THEN 'once'
            WHEN dated >= {watermark("prep")} THEN 'pending' ELSE 'lost' END AS status
    FROM bought SEMI JOIN with_email USING (tenant_id) LEFT JOIN (
        SELECT mark_id, committed_at, lag(mark, 1, DATE '2000-01-01') OVER (ORDER BY mark_id) AS started_from
        FROM marks WHERE job_name = 'prep'
    ) ON entered_at <= committed_at AND dated >= started_from
    GROUP BY purchase_id, tenant_id, dated""")

INBOUND_ORDER_MANIFEST = build_statement(f"""
    SELECT tenant_id, {trimmed(_text("order_no", ""))} AS order_no, min(dated) AS first_day, count(*) AS lines,
        count(DISTINCT product) FILTER (identified) AS products, coalesce(sum(units), 0)::BIGINT AS units,
        count(*) - count(units) AS lines_without_units, coalesce(sum(units // size), 0)::BIGINT AS sellable,
        coalesce(sum(units % size), 0)::BIGINT AS leftover
    FROM (SELECT *, coalesce({units("bundled")}, 1) AS size FROM for_prep)
    GROUP BY 1, 2""")

RESTOCK_LIST_PRICE = build_statement(
    f"""
    SELECT r.purchase_id, r.tenant_id, r.product AS asin, s.purchase_id AS source_purchase_id,
        (r.dated - s.dated)::INTEGER AS age_days, {apply_markup("s.sale_amount")}::DECIMAL(38, 2) AS list_price
    FROM for_prep r LEFT JOIN (SELECT * FROM bought WHERE identified AND sale_amount > 0) s
        ON s.tenant_id = r.tenant_id AND s.product = r.product AND s.dated <= r.dated
    WHERE r.is_restock
    QUALIFY row_number() OVER (PARTITION BY r.purchase_id ORDER BY s.dated DESC, s.purchase_id DESC) = 1"""
)
