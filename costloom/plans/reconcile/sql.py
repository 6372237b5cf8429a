"""DuckDB SQL reference implementations of the reconcile queries."""

from costloom.sources.sql import (
    cell,
    events,
    key,
    latest,
    number,
    present,
    records,
    build_statement,
    watermark,
)

_ITEM_NAME_COLUMN = f"coalesce({present('item_name')}, 'nan') AS item_name"
_EVENT_COLUMNS = "product AS asin, kind, old_cost, cost AS new_cost"

RECONCILE_JOB = build_statement("SELECT * RENAME (product AS asin) FROM reconciled")

RECONCILE_EVENTS = build_statement(
    f"SELECT purchase_id, tenant_id, {_EVENT_COLUMNS} FROM classified"
)

SUGGESTED_COST_UPDATES = build_statement(f"""
    SELECT purchase_id, tenant_id, product AS asin, sku, {_ITEM_NAME_COLUMN}, old_cost, cost AS new_cost,
        coalesce(printf('%+.2f', cost - old_cost), '+nan') AS difference,
        CASE WHEN cost > old_cost THEN 'up' ELSE 'down' END AS direction
    FROM classified WHERE kind = 'POTENTIAL'""")

COMPLETED_COST_UPDATES = build_statement(f"""
    SELECT purchase_id, tenant_id, product AS asin, sku, {_ITEM_NAME_COLUMN}, cost AS new_cost
    FROM classified WHERE kind = 'ACTUAL'""")

NEW_PRODUCTS = build_statement(f"""
    SELECT tenant_id, product AS asin, purchase_id, sku, {_ITEM_NAME_COLUMN}, cost AS initial_cost
    FROM classified WHERE kind = 'NEW'""")


def tenant_row_count_sql(relation: str, condition: str = "true") -> str:
    """Build a correlated subquery counting the rows of `relation` that match `condition` for the outer tenant `t`."""
    return f"(SELECT count(*) FROM {relation} WHERE tenant_id = t.tenant_id AND {condition})"


RECONCILE_SUMMARY = build_statement(f"""
    SELECT tenant_id, {tenant_row_count_sql("for_reconcile")} AS waiting,
        {tenant_row_count_sql("for_reconcile", "is_restock")} AS restocks,
        {tenant_row_count_sql("classified", "kind = 'NEW'")} AS new_rows,
        {tenant_row_count_sql("classified", "kind = 'ACTUAL'")} AS actual_rows,
        {tenant_row_count_sql("classified", "kind = 'POTENTIAL'")} AS potential_rows,
        {tenant_row_count_sql("classified", "kind = 'NOOP'")} AS noop_rows,
        {tenant_row_count_sql("entries")} AS entries_before, {tenant_row_count_sql("reconciled")} AS entries_after,
        {tenant_row_count_sql("entries", "cost IS NULL")} AS costless_before,
        {tenant_row_count_sql("reconciled", "cost IS NULL")} AS costless_after
    FROM with_sheet t""")

RECONCILE_FROM_FILES = build_statement(
    f"""
    WITH catalogues AS (
        SELECT * FROM {latest("(SELECT * FROM parsed_uploads WHERE kind = 'catalogue')", "upload_id")}
        WHERE verdict = 'ok'
    ), first_entries AS (
        SELECT tenant_id, record_no AS entry_id, {key(cell("'ASIN'"))} AS product, NULL AS sku,
            {number(cell("'Cost'"))} AS cost
        FROM {records("catalogues")} QUALIFY record_no = min(record_no) OVER (PARTITION BY tenant_id, product)
    ), waiting AS (
        SELECT tenant_id, record_no AS purchase_id, product, cost
        FROM sheet_records SEMI JOIN {latest("sheet_files", "file_id")} USING (file_id)
            SEMI JOIN with_sheet USING (tenant_id) SEMI JOIN catalogues USING (tenant_id)
        WHERE list_has_all(headers, ['Date', 'Name', 'ASIN', 'COGS', 'Sale Price'])
            AND NOT is_restock AND dated >= {watermark("reconcile")})
    SELECT tenant_id, purchase_id AS record_no, {_EVENT_COLUMNS} FROM ({events("waiting", "first_entries")})"""
)


def _two_run_events_sql(watermark_condition: str) -> str:
    """Build the SQL for the events of two consecutive runs.

    A first-run row `s` advances the watermark of a second-run row `b` when `watermark_condition` holds.
    """
    return f"""
        WITH seen AS (SELECT * FROM for_reconcile WHERE entered_utc < TIMESTAMP '2025-03-01'),
        first_rows AS (SELECT *, {watermark("reconcile")} AS started_from FROM seen WHERE NOT is_restock),
        second_rows AS (
            SELECT * FROM (
                SELECT *, coalesce((SELECT max(dated) FROM seen s WHERE {watermark_condition}), {watermark("reconcile")})
                    AS started_from
                FROM batch b)
            WHERE dated >= started_from
        ), between_runs AS (
            SELECT tenant_id, product, 0 AS entry_id, NULL AS sku, coalesce(h.cost, b.cost) AS cost
            FROM heads h FULL JOIN (
                SELECT tenant_id, product, arg_min(cost, purchase_id) FILTER (cost IS NOT NULL) AS cost
                FROM first_rows GROUP BY ALL
            ) b USING (tenant_id, product))
        SELECT 1 AS run_no, purchase_id, tenant_id, started_from, {_EVENT_COLUMNS} FROM ({events("first_rows", "heads")})
        UNION ALL
        SELECT 2, purchase_id, tenant_id, started_from, {_EVENT_COLUMNS} FROM ({events("second_rows", "between_runs")})"""


RECONCILE_RESTART = build_statement(_two_run_events_sql("true"))

RECONCILE_TENANT_WATERMARKS = build_statement(
    f"SELECT * EXCLUDE (started_from) FROM ({_two_run_events_sql('s.tenant_id = b.tenant_id')})"
)
