"""DuckDB reference queries for the evaluation reports."""

from growthwatch.plans.shared_sql import (
    DOC_MONTH,
    EVALUATION_CTE,
    IS_REGISTERED,
    grew,
    growth,
    outcome,
)

GROWTH_EVALUATION = f"""
WITH {EVALUATION_CTE}
SELECT * EXCLUDE (short_name) FROM evaluation
"""

PURCHASE_RANGE_EVALUATION = f"""
WITH {EVALUATION_CTE},
months AS (
    SELECT 'purchases' AS metric, company_id, {DOC_MONTH} AS month_start, sum(amount)::DECIMAL(18,2) AS current_total
    FROM purchase_docs
    WHERE doc_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'
    GROUP BY ALL
)
SELECT company_id, month_start, previous_total, current_total, {growth("current_total", "previous_total")} AS growth,
       {outcome("previous_ts IS NOT NULL")} AS outcome
FROM months JOIN companies USING (company_id) LEFT JOIN baselines USING (metric, tax_id)
"""

COMPANIES_WITHOUT_HISTORY = f"""
WITH {EVALUATION_CTE}
SELECT metric, company_id, tax_id, short_name, current_total FROM evaluation WHERE outcome = 'no_history'
"""

SILENT_COMPANIES = f"""
WITH {EVALUATION_CTE}
SELECT metric, company_id, tax_id, previous_total, previous_ts
FROM companies JOIN baselines USING (tax_id) ANTI JOIN totals USING (metric, company_id)
WHERE status = 'A' AND previous_total > 0
"""

UNREGISTERED_TOTALS = f"""
WITH {EVALUATION_CTE}
SELECT metric, company_id, tax_id, current_total,
       CASE WHEN tax_id IS NULL THEN 'no_tax_id'
            WHEN tax_id IN (SELECT tax_id FROM companies WHERE status = 'A') THEN 'awaiting_sync'
            ELSE 'not_active' END AS reason
FROM evaluation
WHERE metric <> 'headcount' AND NOT {IS_REGISTERED}
"""

COMPANY_SCORECARD = f"""
WITH {EVALUATION_CTE}
SELECT company_id, short_name,
       max(growth_previous) FILTER (metric = 'headcount') AS headcount_growth,
       max(growth_previous) FILTER (metric = 'purchases') AS purchases_growth,
       max(growth_previous) FILTER (metric = 'sales') AS sales_growth,
       (count(*) FILTER (outcome = 'alert'))::INT AS alert_count
FROM evaluation
GROUP BY company_id, short_name
"""

THRESHOLD_SWEEP = f"""
WITH {EVALUATION_CTE},
pairs AS (
    SELECT metric, 'first' AS alert_type, first_total AS base, current_total FROM evaluation
    UNION ALL
    SELECT metric, 'previous', previous_total, current_total FROM evaluation
),
settings AS (
    SELECT *, unnest([5, 10, 20, 30, 50, 100]) AS threshold_pct
    FROM (
        SELECT *, unnest(['first', 'previous']) AS alert_type
        FROM (VALUES ('headcount'), ('purchases'), ('sales')) metrics (metric)
    )
)
SELECT metric, alert_type, threshold_pct, count(*) FILTER (base IS NOT NULL AND current_total IS NOT NULL) AS compared,
       count(*) FILTER ({grew("current_total", "base", "threshold_pct")}) AS alerts
FROM settings LEFT JOIN pairs USING (metric, alert_type)
GROUP BY metric, alert_type, threshold_pct
"""
