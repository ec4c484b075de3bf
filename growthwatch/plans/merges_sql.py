"""DuckDB SQL equivalent of the monthly totals merge."""

from growthwatch.plans.shared_sql import NON_NULL_DATE_FILTER, DOC_MONTH

MONTHLY_TOTALS_MERGE = f"""
WITH entries AS (
    SELECT company_id, {DOC_MONTH} AS month_start, amount, booked_at >= TIMESTAMP '2026-02-01 00:00:00' AS is_new
    FROM sales_docs
    WHERE {NON_NULL_DATE_FILTER} AND amount IS NOT NULL
)
SELECT company_id, month_start, (sum(amount) FILTER (NOT is_new))::DECIMAL(18,2) AS total_before,
       sum(amount)::DECIMAL(18,2) AS total,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
           AS change_type
FROM entries
GROUP BY company_id, month_start
"""
