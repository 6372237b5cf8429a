"""DuckDB SQL equivalents of the control queries."""

from costloom.plans.reconcile.sql import tenant_row_count_sql
from costloom.plans.sheets.sql import RESOLVED_COLUMNS
from costloom.sources.sql import (
    amount,
    latest,
    present,
    records,
    build_statement,
    watermark,
)


def _run_plan_sql(job: str, eligible_tenants: str) -> str:
    return f"""
        SELECT tenant_id, '{job}' AS job_name,
            CASE WHEN tenant_id NOT IN (SELECT tenant_id FROM with_sheet) THEN 'no_sheet'
                WHEN tenant_id NOT IN (SELECT tenant_id FROM {eligible_tenants}) THEN 'no_email'
                WHEN count(dated) = 0 THEN 'empty' ELSE 'ready' END AS status,
            {watermark(job)} AS since, count(dated) AS waiting, min(dated) AS first_day, max(dated) AS last_day
        FROM tenants LEFT JOIN for_{job} USING (tenant_id) GROUP BY tenant_id"""


TENANT_RUN_PLAN = build_statement(
    f"{_run_plan_sql('prep', 'with_email')} UNION ALL {_run_plan_sql('reconcile', 'with_sheet')}"
)

WATERMARK_ADVANCE = build_statement(
    f"""
    SELECT tenant_id, unnest(['prep_new_york', 'prep_utc']) AS policy, {watermark("prep")} AS old_mark,
        unnest([DATE '2025-07-01', DATE '2025-07-02']) AS new_mark
    FROM with_email
    UNION ALL
    SELECT tenant_id, unnest(['reconcile_shared', 'reconcile_tenant']), {watermark("reconcile")},
        unnest([max(own) OVER (), own])
    FROM (
        SELECT tenant_id, coalesce(max(dated), {watermark("reconcile")}) AS own
        FROM with_sheet LEFT JOIN for_reconcile USING (tenant_id) GROUP BY tenant_id)"""
)

WATERMARK_SCOPE_REPLAY = build_statement("""
    SELECT tenant_id, count(p.dated) AS dated, count(*) FILTER (p.dated < shared) AS lost_shared,
        count(*) FILTER (p.dated < own) AS lost_own
    FROM with_sheet LEFT JOIN (
        SELECT tenant_id, dated,
            greatest(DATE '2000-01-01', max(dated) OVER (ORDER BY date_trunc('week', entered_utc)
                GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS shared,
            greatest(DATE '2000-01-01', max(dated) OVER (PARTITION BY tenant_id
                ORDER BY date_trunc('week', entered_utc) GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS own
        FROM bought SEMI JOIN with_sheet USING (tenant_id)
    ) p USING (tenant_id)
    GROUP BY tenant_id""")

NIGHTLY_RUN = build_statement(f"""
    SELECT tenant_id, {tenant_row_count_sql("for_prep")} AS prep_rows, {tenant_row_count_sql("reconciled")} AS catalogue_entries,
        {tenant_row_count_sql("classified", "kind = 'NEW'")} AS new_products,
        {tenant_row_count_sql("classified", "kind = 'ACTUAL'")} AS completed_updates,
        {tenant_row_count_sql("classified", "kind = 'POTENTIAL'")} AS suggested_updates,
        {tenant_row_count_sql("to_list", "listable")} AS listings, {tenant_row_count_sql("to_list", "NOT listable")} AS quarantined,
        {tenant_row_count_sql("matched_offers", "filled")} AS offers_filled
    FROM tenants t""")

OPERATOR_FAILURE_MAIL = build_statement(
    f"""
    WITH newest AS {latest("parsed_sheets", "file_id")},
    resolved AS (
        SELECT file_id, min(col_no) FILTER (wanted = 'cogs') AS cost_column FROM {RESOLVED_COLUMNS}
        GROUP BY file_id HAVING count(col_no) = 2
    ), unreadable AS (
        SELECT file_id FROM {records("newest")} JOIN resolved USING (file_id)
        WHERE {amount("cells[cost_column]")} IS NULL AND regexp_matches({present("cells[cost_column]")}, '[^$,]')
    ), items AS (
        SELECT 'prep' AS job_name, tenant_id AS item_id, tenant_id, 'ok' AS verdict FROM with_email
        UNION ALL
        SELECT 'reconcile', tenant_id, tenant_id, verdict FROM with_sheet
            LEFT JOIN {latest("(FROM parsed_uploads WHERE kind = 'catalogue')", "upload_id")} USING (tenant_id)
        UNION ALL
        SELECT 'fill', upload_id, tenant_id, verdict FROM parsed_uploads WHERE kind = 'offers')
    SELECT job_name, item_id, tenant_id,
        CASE WHEN file_id IS NULL THEN 'no_sheet_file' WHEN status <> 'ok' THEN 'broken_sheet'
            WHEN NOT CASE job_name WHEN 'prep' THEN 'Date' IN headers WHEN 'fill' THEN cost_column IS NOT NULL
                ELSE list_has_all(headers, ['Date', 'Name', 'ASIN', 'COGS', 'Sale Price']) END THEN 'sheet_headers'
            WHEN verdict IS NULL THEN 'no_upload' WHEN verdict = 'broken' THEN 'broken_upload'
            WHEN verdict <> 'ok' THEN 'upload_headers'
            WHEN job_name = 'fill' AND file_id IN (FROM unreadable) THEN 'unreadable_cost' END AS reason,
        file_id, count(*) OVER (PARTITION BY job_name) AS failures, 'operator@mail.example' AS recipient,
        'Script Error Notification' AS subject
    FROM items LEFT JOIN newest USING (tenant_id) LEFT JOIN resolved USING (file_id) WHERE reason IS NOT NULL"""
)
