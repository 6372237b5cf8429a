"""DuckDB reference queries for the streaming jobs' final results, which must not depend on micro-batch boundaries."""

from costloom.plans.fill.sql import UPLOADED_OFFERS
from costloom.plans.prep.sql import PREP_SHEET_JOB
from costloom.plans.sheets.sql import OCCURRENCES
from costloom.sources.sql import build_statement

STREAM_PREP_SHEET = PREP_SHEET_JOB

STREAM_RECONCILE = build_statement(
    "SELECT origin, source_id, tenant_id, product AS asin, sku, cost FROM reconciled"
)

STREAM_COST_ALERTS = build_statement(
    """
    SELECT purchase_id, tenant_id, product AS asin,
        row_number() OVER (PARTITION BY tenant_id, product ORDER BY purchase_id) AS alert_no,
        old_cost, cost AS new_cost
    FROM (
        SELECT * FROM classified WHERE identified AND cost <> old_cost
        QUALIFY purchase_id = min(purchase_id) OVER (PARTITION BY tenant_id, product, cost))"""
)

STREAM_COST_FILL = build_statement("""
    SELECT offer_id, tenant_id, product AS asin, purchase_id, purchase_cost AS cost,
        CASE WHEN filled THEN 'filled' WHEN purchase_id IS NULL THEN 'waiting' ELSE 'first_costless' END AS status
    FROM matched_offers WHERE own_cost IS NULL""")

STREAM_UPLOAD_FILL = build_statement(f"""
    WITH asked AS (
        SELECT upload_id, first(p.cost ORDER BY purchase_id) AS found
        FROM {UPLOADED_OFFERS} o LEFT JOIN bought p
            ON p.tenant_id = o.tenant_id AND p.product = o.product AND entered_at <= uploaded_at
        WHERE own_cost IS NULL GROUP BY upload_id, record_no)
    SELECT upload_id, tenant_id, if(verdict = 'ok', 'done', verdict) AS status,
        if(verdict = 'ok', len(records), NULL) AS records,
        if(verdict = 'ok', coalesce(hits, 0), NULL) AS updated,
        if(verdict = 'ok', coalesce(misses, 0), NULL) AS still_missing
    FROM parsed_uploads LEFT JOIN (
        SELECT upload_id, count(found) AS hits, count(*) - count(found) AS misses FROM asked GROUP BY upload_id
    ) USING (upload_id)
    WHERE kind = 'offers'""")

STREAM_SHEET_NEW_ROWS = build_statement(
    f"""
    SELECT file_id, record_no, tenant_id, occurrence, date_text, asin, cogs FROM {OCCURRENCES}
    QUALIFY file_id = min(file_id) OVER (PARTITION BY tenant_id, content, occurrence)"""
)

STREAM_DAILY_INBOUND = build_statement("""
    SELECT tenant_id, dated AS purchase_day, count(*) FILTER (NOT late) AS lines,
        coalesce(sum(p.units) FILTER (NOT late), 0)::BIGINT AS units, count(*) FILTER (late) AS late_lines,
        coalesce(sum(p.units) FILTER (late), 0)::BIGINT AS late_units
    FROM (SELECT *, entered_utc::DATE - dated > 7 AS late FROM bought WHERE dated IS NOT NULL) p
    GROUP BY tenant_id, dated""")

STREAM_ENTRY_SESSIONS = build_statement("""
    SELECT tenant_id, min(entered_utc) AS started_at, max(entered_utc) AS ended_at, count(*) AS lines,
        coalesce(sum(units), 0)::BIGINT AS units
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY tenant_id ORDER BY entered_utc) AS sitting
        FROM (
            SELECT *, entered_utc - lag(entered_utc) OVER (PARTITION BY tenant_id ORDER BY entered_utc) AS pause
            FROM bought))
    GROUP BY tenant_id, sitting""")

STREAM_LATEST_COST = build_statement(
    """
    SELECT tenant_id, product AS asin, purchase_id, dated AS last_day, cost AS last_cost,
        (sum(p.units) OVER whole)::BIGINT AS units,
        (sum(spend) OVER whole)::DOUBLE / sum(p.units) OVER whole AS average_cost
    FROM complete p WINDOW whole AS (PARTITION BY tenant_id, product)
    QUALIFY row_number() OVER (PARTITION BY tenant_id, product ORDER BY dated DESC, purchase_id DESC) = 1"""
)
