"""DuckDB SQL equivalents of the outbox queries."""

from costloom.plans.listing.sql import TEMPLATE_CHECK
from costloom.plans.prep.sql import PREP_CSV_LINES
from costloom.plans.reconcile.sql import tenant_row_count_sql
from costloom.sources.sql import build_statement

MAIL_OUTBOX = build_statement("""
    SELECT tenant_id, 'prep' AS job_name, email AS recipient,
        if(count(dated) > 0, 'prep_sheet', 'no_new_purchases') AS message,
        if(count(dated) > 0, 'Your prep sheet', 'Nothing new for the prep centre') AS subject,
        if(count(dated) > 0, 1, 0) AS attachments, count(dated) AS row_count, '' AS sections
    FROM with_email LEFT JOIN for_prep USING (tenant_id) GROUP BY tenant_id, email
    UNION ALL
    SELECT tenant_id, 'reconcile', email, 'cost_report', 'New listings and cost changes', 2,
        count(*) FILTER (kind <> 'NOOP'),
        concat_ws(',', min(kind) FILTER (kind = 'ACTUAL'), min(kind) FILTER (kind = 'POTENTIAL'),
            min(kind) FILTER (kind = 'NEW'))
    FROM with_email LEFT JOIN classified USING (tenant_id) GROUP BY tenant_id, email""")

MAIL_DISPATCH_JOB = build_statement(
    f"""
    SELECT tenant_id, 'prep' AS job_name, if(count(line) > 0, 1, 0) AS attachment_no,
        if(count(line) > 0, 'prep_sheet', 'no_new_purchases') AS message, email AS recipient,
        if(count(line) > 0, 'prep_csv', NULL) AS content, if(count(line) > 0, 'IF_Prep_Sheet.csv', NULL) AS file_name,
        if(count(line) > 0, 'text/csv', NULL) AS media_type, max(line_no) AS data_rows,
        sum(strlen(line) + 1)::BIGINT AS csv_bytes
    FROM with_email LEFT JOIN ({PREP_CSV_LINES}) USING (tenant_id) GROUP BY tenant_id, email
    UNION ALL
    SELECT tenant_id, 'reconcile', unnest([1, 2]), 'cost_report', email, unnest(['listings', 'catalogue']),
        unnest(['listingLoaderUpdated.xlsx', 'catalogue.xlsx']), 'application/octet-stream',
        unnest([{tenant_row_count_sql("to_list", "listable")}, {tenant_row_count_sql("reconciled")}]), NULL
    FROM with_email t WHERE (SELECT arg_max(usable, template_id) FROM ({TEMPLATE_CHECK}))"""
)
