"""DuckDB SQL equivalents of the sheet and upload file queries."""

from costloom.sources.sql import cell, lower, number, records, build_statement
from costloom.sources.tables import PURCHASE_CELLS, PURCHASE_HEADERS

_CELLS = ", ".join(PURCHASE_CELLS)

# Each record with its ten cells serialized as JSON, and its occurrence number among duplicates in its file.
OCCURRENCES = f"""(
    SELECT *, to_json([{_CELLS}])::VARCHAR AS content,
        row_number() OVER (PARTITION BY file_id, {_CELLS} ORDER BY record_no) AS occurrence
    FROM sheet_records)"""

RESOLVED_COLUMNS = f"""(
    SELECT file_id, wanted, tenant_id,
        CASE WHEN kept THEN 'stored' WHEN detected IS NOT NULL THEN 'detected' ELSE 'unresolved' END AS method,
        if(kept, choice, detected) AS header, list_position(headers, header)::INTEGER AS col_no,
        choice IS NOT NULL AND NOT kept AS stale_choice
    FROM (
        SELECT *, nullif(if(wanted = 'asin', column_mapping.asin, column_mapping.cogs), '') AS choice,
            coalesce(list_contains(headers, choice), false) AS kept,
            [h FOR h, i IN headers IF {lower("h")} = wanted AND list_position(headers, h) = i][-1] AS detected
        FROM (SELECT *, unnest(['asin', 'cogs']) AS wanted FROM parsed_sheets WHERE status = 'ok')
            LEFT JOIN tenants USING (tenant_id)))"""

SHEET_INGEST = build_statement(
    f"SELECT file_id, record_no, tenant_id, {_CELLS} FROM sheet_records"
)

SHEET_FILE_CHECK = build_statement(f"""
    SELECT file_id, tenant_id, status, shape.* EXCLUDE (file_id)
    FROM parsed_sheets LEFT JOIN (
        SELECT file_id, len(headers)::INTEGER AS header_cells, len(records) AS records,
            len([r FOR r IN p.records IF len(r) < len(headers)]) AS short_records,
            list_position([len(r) > len(headers) FOR r IN p.records], true)::BIGINT AS first_long_record,
            coalesce(array_to_string([h FOR h IN {list(PURCHASE_HEADERS.values())} IF h NOT IN headers], '|'), '')
                AS absent_headers
        FROM parsed_sheets p WHERE status IN ('ok', 'long_record')
    ) shape USING (file_id)""")

SHEET_COLUMN_RESOLUTION = build_statement(f"SELECT * FROM {RESOLVED_COLUMNS}")

UPLOAD_CHECK = build_statement(f"""
    SELECT upload_id, tenant_id, kind, verdict AS status,
        CASE WHEN verdict = 'missing_headers' THEN array_to_string(lacking, '|') END AS absent_headers,
        CASE WHEN verdict = 'ok' THEN len(records) END AS records,
        CASE WHEN verdict = 'ok' THEN coalesce(without_cost, 0) END AS costless
    FROM parsed_uploads LEFT JOIN (
        SELECT upload_id, count(*) AS without_cost FROM {records("parsed_uploads")}
        WHERE {number(cell("if(kind = 'offers', 'cost', 'Cost')"))} IS NULL GROUP BY upload_id
    ) USING (upload_id)""")

SHEET_FETCH_DIFF = build_statement(
    f"""
    WITH held AS {OCCURRENCES}, fetches AS (
        SELECT file_id AS newer, lag(file_id) OVER (PARTITION BY tenant_id ORDER BY file_id) AS older
        FROM parsed_sheets WHERE status = 'ok' QUALIFY older IS NOT NULL)
    SELECT newer AS file_id, 'added' AS change, record_no, tenant_id, older AS previous_file_id, asin, cogs
    FROM fetches JOIN held r ON r.file_id = newer
        ANTI JOIN held o ON o.file_id = older AND o.content = r.content AND o.occurrence = r.occurrence
    UNION ALL
    SELECT newer, 'removed', record_no, tenant_id, older, asin, cogs
    FROM fetches JOIN held r ON r.file_id = older
        ANTI JOIN held o ON o.file_id = newer AND o.content = r.content AND o.occurrence = r.occurrence"""
)
