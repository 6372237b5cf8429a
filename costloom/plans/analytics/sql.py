"""DuckDB SQL reference implementations of the exact (non-approximate) analytics queries."""

from costloom.sources.sql import cents, number, build_statement

SPEND_ROLLUP = build_statement("""
    SELECT ['tenant_month', 'tenant', 'month', 'all'][grouping(tenant_id, purchase_month) + 1] AS grain,
        tenant_id, purchase_month, count(*) AS purchases, count(DISTINCT product) AS products,
        sum(units)::BIGINT AS units, sum(p.spend) AS spend,
        coalesce(sum(p.spend) FILTER (is_restock), 0) AS restock_spend
    FROM (SELECT *, date_trunc('month', dated)::DATE AS purchase_month FROM complete) p
    GROUP BY CUBE (tenant_id, purchase_month) HAVING count(*) > 0""")

TOP_PRODUCTS_BY_MARGIN = build_statement(f"""
    SELECT tenant_id, quarter_start,
        (row_number() OVER (PARTITION BY tenant_id, quarter_start ORDER BY spend - revenue, asin))::INTEGER AS place,
        asin, units, spend, revenue, revenue - spend AS margin
    FROM (
        SELECT tenant_id, date_trunc('quarter', dated)::DATE AS quarter_start, product AS asin,
            sum(units * {cents("sale_amount")}) AS revenue, sum(units)::BIGINT AS units, sum(spend) AS spend
        FROM complete WHERE sale_amount > 0 GROUP BY ALL)
    QUALIFY place <= 5""")

STALE_COST_IMPACT = build_statement(f"""
    SELECT tenant_id, (row_number() OVER (PARTITION BY tenant_id ORDER BY abs(gap) DESC, asin))::INTEGER AS place,
        asin, units, paid, booked, gap
    FROM (
        SELECT tenant_id, product AS asin, sum(spend) AS paid, sum(units * {cents("h.cost")}) AS booked,
            paid - booked AS gap, sum(units)::BIGINT AS units
        FROM complete SEMI JOIN for_reconcile USING (purchase_id) JOIN heads h USING (tenant_id, product)
        GROUP BY tenant_id, product)
    WHERE gap <> 0 QUALIFY place <= 10""")

ROLLING_AVERAGE_COST = build_statement(
    """
    SELECT DISTINCT tenant_id, product AS asin, dated AS purchase_day,
        (sum(units) OVER recent)::BIGINT AS window_units, sum(spend) OVER recent AS window_spend,
        window_spend::DOUBLE / window_units AS average_cost
    FROM complete
    WINDOW recent AS (PARTITION BY tenant_id, product ORDER BY dated RANGE INTERVAL 89 DAYS PRECEDING)"""
)

OFFERS_BELOW_COST = build_statement(f"""
    SELECT offer_id, tenant_id, product AS asin, purchase_id, p.cost AS last_cost,
        {number("min_price")} AS floor_price,
        ({cents("p.cost")} - {cents("floor_price")})::DECIMAL(38, 2) AS shortfall,
        {number("price")} < p.cost AS selling_at_loss
    FROM offered JOIN (
        SELECT * FROM complete
        QUALIFY row_number() OVER (PARTITION BY tenant_id, product ORDER BY dated DESC, purchase_id DESC) = 1
    ) p USING (tenant_id, product)
    WHERE floor_price < p.cost""")

RESTOCK_CADENCE = build_statement("""
    SELECT tenant_id, product AS asin, count(*)::INTEGER AS buying_days, max(dated) AS last_day,
        quantile_disc(gap, 0.5)::INTEGER AS usual_gap, last_day + usual_gap AS due_day,
        due_day < DATE '2025-07-01' AS overdue
    FROM (
        SELECT *, dated - lag(dated) OVER (PARTITION BY tenant_id, product ORDER BY dated) AS gap
        FROM (SELECT DISTINCT tenant_id, product, dated FROM bought WHERE identified AND dated < DATE '2025-07-01'))
    GROUP BY tenant_id, product HAVING count(*) >= 3""")

TENANT_COST_INDEX = build_statement(
    """
    WITH RECURSIVE levels AS (
        SELECT tenant_id, product, avg(ln(cost)) AS y FROM bought WHERE identified AND cost > 0
        GROUP BY tenant_id, product QUALIFY count(*) OVER (PARTITION BY product) > 1
    ), effects AS (
        SELECT 0 AS sweep, tenant_id, 0::DOUBLE AS effect, count(*) AS products FROM levels GROUP BY tenant_id
        UNION ALL
        SELECT sweep + 1, tenant_id, avg(rest), count(*)
        FROM (
            SELECT sweep, tenant_id, y - avg(y - effect) OVER (PARTITION BY product) AS rest
            FROM levels JOIN effects USING (tenant_id) WHERE sweep < 10)
        GROUP BY sweep, tenant_id)
    SELECT tenant_id, products, exp(effect - avg(effect) OVER ()) AS cost_index FROM effects WHERE sweep = 10"""
)
