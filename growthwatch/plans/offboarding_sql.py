"""DuckDB SQL equivalent of the client offboarding job."""

from growthwatch.plans.shared_sql import HISTORY_CTE, LEDGER_CTE, STAFF_CTE

CLIENT_OFFBOARDING = f"""
WITH {STAFF_CTE}, {LEDGER_CTE}, {HISTORY_CTE},
current_companies AS (
    FROM companies
    WHERE status = 'A' OR company_id IN (SELECT company_id FROM staff WHERE NOT has_left)
       OR company_id IN (SELECT company_id FROM ledger WHERE doc_date >= DATE '2026-02-01')
),
departed AS (SELECT tax_id FROM client_registry ANTI JOIN current_companies USING (tax_id)),
records AS (SELECT tax_id, client_name, phone FROM client_registry UNION ALL BY NAME SELECT tax_id, metric FROM history)
SELECT if(tax_id IN (FROM departed), 'archive', 'live') AS store, tax_id,
       max(client_name) AS client_name, max(phone) AS phone,
       count(*) FILTER (metric = 'headcount') AS headcount_rows,
       count(*) FILTER (metric = 'purchases') AS purchase_rows,
       count(*) FILTER (metric = 'sales') AS sales_rows
FROM records
GROUP BY tax_id
"""
