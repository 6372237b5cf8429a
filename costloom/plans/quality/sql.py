"""DuckDB SQL reference implementations of the data quality queries."""

from costloom.sources.sql import cents, key, lower, present, build_statement, trimmed
from costloom.sources.tables import PURCHASE_CELLS

_ASIN_PATTERN = "'[A-Z0-9]{10}'"

_PRODUCT_REFERENCES = """(
    SELECT 'purchases' AS source, 1 AS place, tenant_id, product FROM bought WHERE identified
    UNION ALL SELECT 'catalogue', 2, tenant_id, product FROM entries WHERE identified
    UNION ALL SELECT 'offers', 3, tenant_id, product FROM offered WHERE identified)"""

_SKU_USAGES = f"""(
    SELECT tenant_id, {key("asin")} AS product, nullif({trimmed(present("sku"))}, '') AS sku, is_entry
    FROM (SELECT tenant_id, asin, sku, true AS is_entry FROM cost_catalogue
        UNION ALL SELECT tenant_id, asin, sku, false FROM repricer_offers)
    WHERE product NOT IN ('nan', ''))"""

PURCHASES_TYPED = build_statement("""
    SELECT purchase_id, tenant_id, dated AS purchase_day, product AS asin, cost, units, sale_amount, is_restock,
        (entered_utc::DATE - dated)::INTEGER AS days_late,
        concat_ws(',', if(dated IS NULL, 'date', NULL), if(identified, NULL, 'asin'), if(cost > 0, NULL, 'cost'),
            if(units IS NULL, 'units', NULL), if(sale_amount IS NULL AND NOT is_restock, 'price', NULL)) AS faults
    FROM bought""")

SHEET_QUALITY_PROFILE = build_statement(f"""
    SELECT tenant_id, column_name, count(*) AS cells, count(*) - count(text) AS missing,
        count(*) FILTER (text <> {trimmed("text")}) AS padded,
        count(text) FILTER (CASE column_name
            WHEN 'date_text' THEN dated IS NULL WHEN 'amount_purchased' THEN units IS NULL
            WHEN 'cogs' THEN cost IS NULL WHEN 'sale_price' THEN sale_amount IS NULL AND NOT is_restock
            WHEN 'asin' THEN NOT regexp_full_match(product, {_ASIN_PATTERN}) END) AS unreadable,
        max(length(text))::INTEGER AS longest
    FROM (
        SELECT *, unnest({list(PURCHASE_CELLS)}) AS column_name,
            unnest([{", ".join(map(present, PURCHASE_CELLS))}]) AS text
        FROM bought)
    GROUP BY tenant_id, column_name""")

DATE_FORMAT_CONFLICTS = build_statement(f"""
    WITH styled AS (
        SELECT *, CASE WHEN {present("date_text")} IS NULL THEN 'missing' WHEN dated IS NULL THEN 'unreadable'
            WHEN date_text LIKE '%/%' THEN 'slashes' WHEN length({trimmed("date_text")}) = 10 THEN 'iso'
            ELSE 'iso_time' END AS style
        FROM bought)
    SELECT tenant_id, style, count(*) AS purchases, min(purchase_id) AS first_purchase_id,
        first({present("date_text")} ORDER BY purchase_id) AS example,
        count(dated) > 0 AND style <> (
            SELECT arg_min(style, purchase_id) FROM styled WHERE tenant_id = s.tenant_id AND dated IS NOT NULL
        ) AS at_risk
    FROM styled s GROUP BY tenant_id, style""")

REPEATED_PURCHASES = build_statement(
    f"""
    SELECT purchase_id, tenant_id, min(purchase_id) OVER copies AS original_id,
        row_number() OVER copies AS copy_no, product AS asin, units AS extra_units
    FROM (
        SELECT * EXCLUDE (asin), [coalesce({trimmed(present("c"))}, '') FOR c IN [{", ".join(PURCHASE_CELLS)}]] AS texts
        FROM bought)
    WINDOW copies AS (PARTITION BY tenant_id, texts ORDER BY purchase_id) QUALIFY copy_no > 1"""
)

COST_OUTLIERS = build_statement("""
    SELECT *, if(cost > typical_cost, 'high', 'low') AS side
    FROM (
        SELECT purchase_id, tenant_id, product AS asin, cost,
            quantile_disc(cost, 0.5) OVER (PARTITION BY product) AS typical_cost,
            count(*) OVER (PARTITION BY product) AS observations
        FROM bought WHERE identified AND cost > 0)
    WHERE observations >= 5 AND (cost > 4 * typical_cost OR cost < typical_cost / 4)""")

CATALOGUE_DUPLICATES = build_statement("""
    SELECT tenant_id, product AS asin, count(*) AS entries, h.entry_id AS head_entry_id, h.sku AS head_sku,
        h.cost AS head_cost, count(DISTINCT e.cost) AS distinct_costs, min(e.cost) AS lowest_cost,
        max(e.cost) AS highest_cost, if(h.cost IS NULL, count(e.cost), 0) AS exposed_entries
    FROM entries e JOIN heads h USING (tenant_id, product)
    GROUP BY tenant_id, product, h.entry_id, h.sku, h.cost HAVING count(*) > 1""")

RESTOCKS_WITHOUT_LISTING = build_statement(f"""
    SELECT tenant_id, product AS asin, count(*) AS restocks, coalesce(sum(units), 0)::BIGINT AS units,
        min(dated) AS first_day, max(dated) AS last_day,
        any_value({present("item_name")} ORDER BY purchase_id) AS item_name
    FROM for_reconcile ANTI JOIN entries USING (tenant_id, product) WHERE identified
    GROUP BY tenant_id, product HAVING bool_and(is_restock)""")

COST_THREE_WAY_AUDIT = build_statement(f"""
    SELECT * EXCLUDE (known),
        CASE WHEN len(known) = 0 THEN 'no_cost' WHEN len(known) = 1 THEN 'single'
            WHEN list_unique(known) = 1 THEN 'agree' ELSE 'differ' END AS status
    FROM (
        SELECT tenant_id, product AS asin, found_in, p.cost AS purchase_cost, h.cost AS catalogue_cost,
            o.cost AS offer_cost, [{cents("c")} FOR c IN [p.cost, h.cost, o.cost] IF c IS NOT NULL] AS known
        FROM (
            SELECT tenant_id, product, string_agg(source, ',' ORDER BY place) AS found_in
            FROM (SELECT DISTINCT * FROM {_PRODUCT_REFERENCES}) GROUP BY ALL)
        LEFT JOIN (
            SELECT tenant_id, product, any_value(cost ORDER BY purchase_id DESC) AS cost FROM bought GROUP BY ALL
        ) p USING (tenant_id, product)
        LEFT JOIN heads h USING (tenant_id, product)
        LEFT JOIN (
            SELECT tenant_id, product, first(own_cost ORDER BY offer_id) AS cost FROM offered GROUP BY ALL
        ) o USING (tenant_id, product))""")

ASIN_REPAIR = build_statement(f"""
    SELECT *, EXISTS (FROM {_PRODUCT_REFERENCES} WHERE tenant_id = m.tenant_id AND product = m.repaired) AS confirmed
    FROM (
        SELECT source, tenant_id, product AS asin, count(*) AS row_count,
            CASE WHEN regexp_full_match(product, '[A-Za-z0-9]{{10}}') THEN upper(product)
                WHEN regexp_full_match(product, '[0-9]{{1,9}}') THEN lpad(product, 10, '0') END AS repaired
        FROM {_PRODUCT_REFERENCES} WHERE NOT regexp_full_match(product, {_ASIN_PATTERN})
        GROUP BY source, tenant_id, product) m""")

SKU_CONFLICTS = f"""
    SELECT tenant_id, sku, count(DISTINCT product) AS products, list(DISTINCT product ORDER BY product) AS asins,
        count(*) FILTER (is_entry) AS catalogue_rows, count(*) FILTER (NOT is_entry) AS offer_rows
    FROM {_SKU_USAGES} WHERE sku IS NOT NULL GROUP BY tenant_id, sku HAVING products > 1"""

PRODUCT_IDENTITY_GROUPS = build_statement(f"""
    WITH RECURSIVE uses AS {_SKU_USAGES}, links AS (
        SELECT DISTINCT tenant_id, a.product AS member, b.product AS other
        FROM uses a JOIN uses b USING (tenant_id, sku)
    ), reached AS (
        SELECT tenant_id, product, product AS member FROM uses
        UNION SELECT tenant_id, product, other FROM reached JOIN links USING (tenant_id, member))
    SELECT r.tenant_id, r.product AS asin, min(member) AS group_asin, count(DISTINCT member) AS group_size,
        any_value(cost ORDER BY entry_id) AS group_cost
    FROM reached r LEFT JOIN entries e ON e.tenant_id = r.tenant_id AND e.product = member
    GROUP BY r.tenant_id, r.product""")

SIMILAR_TITLES = build_statement(
    f"""
    WITH titled AS (
        SELECT *, list_distinct(regexp_extract_all({lower("title")}, '[a-z0-9]+')) AS words
        FROM heads WHERE identified AND len(words) > 0)
    SELECT tenant_id, a.product AS asin_a, b.product AS asin_b,
        len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
    FROM titled a JOIN titled b USING (tenant_id) WHERE a.product < b.product AND similarity >= 0.7"""
)
