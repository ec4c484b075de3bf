"""DuckDB reference queries for the streaming alerts after all rows have been processed."""

from growthwatch.plans.alerts_sql import SALES_ALERTS
from growthwatch.plans.shared_sql import (
    DOC_MONTH,
    EVALUATION_CTE,
    FEBRUARY_FILTER,
    grew,
)

STREAM_SALES_ALERTS = f"SELECT * EXCLUDE (short_name) FROM ({SALES_ALERTS})"

STREAM_THRESHOLD_CROSSING = f"""
WITH {EVALUATION_CTE},
running AS (
    SELECT company_id, previous_total, booked_at,
           (sum(amount) OVER (PARTITION BY company_id ORDER BY booked_at))::DECIMAL(18,2) AS so_far,
           (sum(amount) OVER (PARTITION BY company_id))::DECIMAL(18,2) AS final_total
    FROM sales_docs JOIN evaluation USING (company_id)
    WHERE metric = 'sales' AND {FEBRUARY_FILTER} AND amount IS NOT NULL
)
SELECT company_id, previous_total, booked_at AS crossed_at, so_far AS crossing_total, final_total
FROM running
WHERE {grew("so_far", "previous_total")}
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY booked_at) = 1
"""

STREAM_LATE_PURCHASES = f"""
WITH entries AS (SELECT *, {DOC_MONTH} AS month_start FROM purchase_docs JOIN companies USING (company_id)),
judged AS (
    SELECT *, (
        SELECT min(snapshot_ts) FROM purchase_snapshots s
        WHERE s.tax_id = e.tax_id AND date_trunc('month', snapshot_ts) = e.month_start + INTERVAL 1 MONTH
    ) AS closed_at
    FROM entries e
)
SELECT company_id, month_start, closed_at, count(*) AS late_rows, sum(coalesce(amount, 0))::DECIMAL(18,2) AS late_total
FROM judged
WHERE booked_at > closed_at
GROUP BY company_id, month_start, closed_at
"""
