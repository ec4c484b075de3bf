"""DuckDB reference queries for the alert triage reports."""

from growthwatch.plans.shared_sql import (
    EVALUATION_CTE,
    FEBRUARY_FILTER,
    COMPANY_LOCATION_CTE,
    grew,
)

_SALES_ALERTS_CTE = f"""{EVALUATION_CTE},
alerts AS (SELECT * FROM evaluation WHERE metric = 'sales' AND outcome = 'alert')"""

TOP_GROWERS_BY_STATE = f"""
WITH {_SALES_ALERTS_CTE}, {COMPANY_LOCATION_CTE}
SELECT company_id, state_code,
       (row_number() OVER (PARTITION BY state_code ORDER BY current_total - previous_total DESC, company_id))::INT
           AS place,
       previous_total, current_total, (current_total - previous_total)::DECIMAL(18,2) AS gain
FROM alerts JOIN located USING (company_id)
QUALIFY place <= 10
"""

_ROLLUP_AGGREGATES = """count(*) AS company_count, count(*) FILTER (outcome = 'alert') AS alerts,
       coalesce(sum(current_total), 0)::DECIMAL(28,2) AS total"""

REGIONAL_ALERT_ROLLUP = f"""
WITH {EVALUATION_CTE}, {COMPANY_LOCATION_CTE},
buyers AS (SELECT * FROM evaluation JOIN located USING (company_id) WHERE metric = 'purchases')
SELECT 'city' AS grain, state_code, city, {_ROLLUP_AGGREGATES} FROM buyers GROUP BY state_code, city
UNION ALL
SELECT 'state', state_code, NULL, {_ROLLUP_AGGREGATES} FROM buyers GROUP BY state_code
UNION ALL
SELECT 'all', NULL, NULL, {_ROLLUP_AGGREGATES} FROM buyers
"""

ALERT_DRIVER_DOCUMENTS = f"""
WITH {_SALES_ALERTS_CTE},
invoices AS (
    SELECT company_id, doc_id, sum(coalesce(amount, 0))::DECIMAL(18,2) AS doc_total
    FROM sales_docs
    WHERE {FEBRUARY_FILTER} AND doc_id IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, (row_number() OVER (PARTITION BY company_id ORDER BY doc_total DESC, doc_id))::INT AS place,
       doc_id, doc_total, current_total, NOT {grew("current_total - doc_total", "previous_total")} AS decisive
FROM alerts JOIN invoices USING (company_id)
QUALIFY place <= 3
"""

SHARED_TAX_ID_ALERTS = f"""
WITH {_SALES_ALERTS_CTE},
rechecked AS (
    SELECT company_id, tax_id, (SELECT count(*) FROM companies c WHERE c.tax_id = a.tax_id) AS holders, previous_total,
           (
               SELECT sum(amount)::DECIMAL(18,2) FROM sales_docs s
               WHERE s.company_id = a.company_id AND doc_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
           ) AS january_total,
           current_total
    FROM alerts a
)
SELECT *, {grew("current_total", "january_total")} AS confirmed FROM rechecked WHERE holders >= 2
"""
