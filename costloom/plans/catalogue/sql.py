"""DuckDB SQL equivalents of the catalogue queries."""

from costloom.sources.sql import (
    cell,
    key,
    latest,
    number,
    present,
    records,
    build_statement,
)

CATALOGUE_UPLOAD_REPLACE = build_statement(f"""
    WITH applied AS {latest("(FROM parsed_uploads WHERE kind = 'catalogue' AND verdict = 'ok')", "upload_id")}
    SELECT tenant_id, record_no AS entry_no, 'upload' AS origin, {key(cell("'ASIN'"))} AS asin,
        {key(cell("'SKU'"))} AS sku, {cell("'Title'")} AS title, {number(cell("'Cost'"))} AS cost
    FROM {records("applied")}
    UNION ALL
    SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY entry_id), 'stored', product, sku,
        title, cost
    FROM entries ANTI JOIN applied USING (tenant_id)""")

CATALOGUE_CHANGE_FEED = build_statement(
    """
    SELECT tenant_id, product AS asin, entry_id,
        CASE WHEN entry_id IS NULL THEN 'insert' WHEN e.cost IS NULL THEN 'fill'
            WHEN batch_cost IS NULL THEN 'erase' ELSE 'overwrite' END AS change,
        e.cost AS old_cost, batch_cost AS new_cost, coalesce(costed_id, purchase_id) AS purchase_id
    FROM batch_products LEFT JOIN entries e USING (tenant_id, product)
    WHERE head_cost IS NULL AND (entry_id IS NULL OR e.cost IS DISTINCT FROM batch_cost)"""
)

CATALOGUE_ACCEPT_SUGGESTIONS = build_statement("""
    SELECT entry_id, tenant_id, product AS asin, e.cost AS old_cost, coalesce(p.cost, e.cost) AS new_cost,
        CASE WHEN p.cost IS DISTINCT FROM e.cost THEN purchase_id END AS purchase_id
    FROM entries e LEFT JOIN (
        SELECT * FROM batch WHERE identified AND cost > 0
        QUALIFY row_number() OVER (PARTITION BY tenant_id, product ORDER BY dated DESC, purchase_id DESC) = 1
    ) p USING (tenant_id, product)""")

CATALOGUE_AUTO_UPDATE = build_statement("""
    WITH RECURSIVE counted AS (
        SELECT purchase_id, tenant_id, product, cost FROM batch WHERE identified AND cost > 0
    ), moves AS (
        SELECT min(purchase_id)::HUGEINT - 1 AS purchase_id, tenant_id, product, 0::BIGINT AS change_no,
            NULL::DOUBLE AS old_cost, min(h.cost) FILTER (h.cost > 0) AS new_cost
        FROM counted LEFT JOIN heads h USING (tenant_id, product) GROUP BY tenant_id, product
        UNION ALL
        SELECT min(c.purchase_id), tenant_id, product, change_no + 1, new_cost, arg_min(cost, c.purchase_id)
        FROM moves m JOIN counted c USING (tenant_id, product)
        WHERE c.purchase_id > m.purchase_id
            AND (new_cost IS NULL OR abs(cost - new_cost) > 0.1::DOUBLE * new_cost)
        GROUP BY tenant_id, product, change_no, new_cost)
    SELECT purchase_id::BIGINT AS purchase_id, tenant_id, product AS asin, change_no, old_cost, new_cost
    FROM moves WHERE change_no > 0""")

CATALOGUE_BACKFILL = build_statement(f"""
    SELECT tenant_id, product AS asin, first(purchase_id ORDER BY period, purchase_id) AS created_by,
        first({present("item_name")} ORDER BY period, purchase_id) AS title, min(period) AS created_in,
        first(p.cost ORDER BY period, purchase_id) FILTER (p.cost IS NOT NULL) AS cost,
        min(period) FILTER (p.cost IS NOT NULL) AS costed_in
    FROM (SELECT *, date_trunc('quarter', entered_utc)::DATE AS period FROM bought) p
        SEMI JOIN with_sheet USING (tenant_id)
    WHERE NOT is_restock AND dated >= DATE '2000-01-01'
    GROUP BY tenant_id, product""")

COST_HISTORY = build_statement("""
    WITH day_costs AS (
        SELECT * FROM bought WHERE identified AND dated IS NOT NULL AND cost > 0
        QUALIFY purchase_id = max(purchase_id) OVER (PARTITION BY tenant_id, product, dated)
    ), starts AS (
        SELECT * FROM day_costs
        QUALIFY cost IS DISTINCT FROM lag(cost) OVER (PARTITION BY tenant_id, product ORDER BY dated))
    SELECT tenant_id, product AS asin, dated AS valid_from, lead(dated) OVER by_day AS valid_to,
        (row_number() OVER by_day)::INTEGER AS period_no, cost, purchase_id
    FROM starts WINDOW by_day AS (PARTITION BY tenant_id, product ORDER BY dated)""")
