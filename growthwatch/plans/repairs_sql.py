"""DuckDB reference queries for the data repair jobs."""

from growthwatch.plans.shared_sql import HISTORY_CTE, RUN_TIME

RUN_ROLLBACK = f"""
WITH {HISTORY_CTE},
marked AS (
    SELECT *, snapshot_ts::DATE BETWEEN DATE '2026-02-10' AND DATE '2026-02-14' AS withdrawn,
           tax_id IS NOT NULL AND snapshot_ts < {RUN_TIME} AS usable
    FROM history
)
SELECT metric, tax_id, count(*) FILTER (withdrawn) AS withdrawn_rows, count(*) FILTER (NOT withdrawn) AS kept_rows,
       last(total ORDER BY snapshot_ts, snapshot_id) FILTER (usable) AS baseline_before,
       last(total ORDER BY snapshot_ts, snapshot_id) FILTER (usable AND NOT withdrawn) AS baseline_after
FROM marked
GROUP BY metric, tax_id
HAVING withdrawn_rows > 0
"""

TAX_ID_MIGRATION = """
WITH uses AS (
    SELECT 'companies' AS origin, tax_id AS old FROM companies
    UNION ALL BY NAME SELECT 'registry' AS origin, tax_id AS old, client_name, phone FROM client_registry
    UNION ALL BY NAME SELECT 'headcount' AS origin, tax_id AS old FROM headcount_snapshots
    UNION ALL BY NAME SELECT 'purchases' AS origin, tax_id AS old FROM purchase_snapshots
    UNION ALL BY NAME SELECT 'sales' AS origin, tax_id AS old FROM sales_snapshots
),
spelled AS (SELECT *, regexp_replace(old, '[^0-9]', '', 'g') AS digits FROM uses WHERE old IS NOT NULL),
migrated AS (
    SELECT *, if(length(digits) <= 14 AND trim(digits, '0') <> '', lpad(digits, 14, '0'), old) AS tax_id FROM spelled
)
SELECT tax_id, count(DISTINCT old) AS spellings,
       first(client_name ORDER BY old <> tax_id, old) FILTER (origin = 'registry') AS client_name,
       first(phone ORDER BY old <> tax_id, old) FILTER (origin = 'registry') AS phone,
       count(*) FILTER (origin = 'companies') AS company_rows,
       count(*) FILTER (origin = 'headcount') AS headcount_rows,
       count(*) FILTER (origin = 'purchases') AS purchase_rows,
       count(*) FILTER (origin = 'sales') AS sales_rows
FROM migrated
GROUP BY tax_id
"""
