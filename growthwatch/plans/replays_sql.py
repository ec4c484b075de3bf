"""DuckDB reference queries for the historical replay jobs."""

from growthwatch.plans.shared_sql import (
    DOC_MONTH,
    FOURTEEN_MONTHS_FILTER,
    grew,
    growth,
    outcome,
    series,
)

SALES_BACKFILL = f"""
WITH totals AS (
    SELECT company_id, tax_id, {DOC_MONTH} AS month_start, sum(amount)::DECIMAL(18,2) AS total
    FROM sales_docs JOIN companies USING (company_id)
    WHERE {FOURTEEN_MONTHS_FILTER}
    GROUP BY ALL
),
saved AS (SELECT * FROM totals SEMI JOIN client_registry USING (tax_id)),
compared AS (
    SELECT t.company_id, t.month_start, s.total AS previous_total, t.total AS current_total, s.month_start AS saved_in
    FROM totals t LEFT JOIN saved s ON s.tax_id = t.tax_id AND s.month_start < t.month_start
    QUALIFY row_number() OVER (
        PARTITION BY t.company_id, t.month_start ORDER BY s.month_start DESC, s.company_id DESC
    ) = 1
)
SELECT company_id, month_start, previous_total, current_total, {growth("current_total", "previous_total")} AS growth,
       {outcome("saved_in IS NOT NULL")} AS outcome
FROM compared
"""

PURCHASE_ASOF_REPLAY = f"""
WITH {series("purchase_docs", FOURTEEN_MONTHS_FILTER)},
compared AS (
    SELECT company_id, month_start, t.total AS current_total, s.total AS previous_total, snapshot_ts AS previous_ts
    FROM series t LEFT JOIN purchase_snapshots s ON s.tax_id = t.tax_id AND snapshot_ts < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY company_id, month_start ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1
)
SELECT *, {growth("current_total", "previous_total")} AS growth, {outcome("previous_ts IS NOT NULL")} AS outcome
FROM compared
"""

LATE_ALERT_CHANGES = f"""
WITH {series("sales_docs", FOURTEEN_MONTHS_FILTER)},
entries AS (SELECT company_id, {DOC_MONTH} AS doc_month, amount, booked_at FROM sales_docs WHERE {FOURTEEN_MONTHS_FILTER}),
seen AS (
    SELECT *, booked_at < month_start + INTERVAL 1 MONTH + INTERVAL 9 DAY AS in_time
    FROM series JOIN entries USING (company_id)
    WHERE doc_month BETWEEN month_start - INTERVAL 1 MONTH AND month_start
),
totals AS (
    SELECT company_id, month_start, total AS final_total,
           (sum(amount) FILTER (doc_month = month_start AND in_time))::DECIMAL(18,2) AS early_total,
           sum(amount) FILTER (doc_month < month_start AND in_time) AS early_base,
           sum(amount) FILTER (doc_month < month_start) AS final_base
    FROM seen
    GROUP BY company_id, month_start, total
)
SELECT company_id, month_start, early_total, final_total,
       if({grew("final_total", "final_base")}, 'missed', 'withdrawn') AS change_type
FROM totals
WHERE {grew("final_total", "final_base")} <> {grew("early_total", "early_base")}
"""

ALERT_FOLLOW_THROUGH = f"""
WITH {series("sales_docs", FOURTEEN_MONTHS_FILTER)},
jumps AS (
    SELECT s.company_id, s.month_start, e.total AS previous_total, s.total AS current_total, (
        SELECT coalesce(sum(total), 0)::DECIMAL(18,2) FROM series f
        WHERE f.company_id = s.company_id AND date_diff('month', s.month_start, f.month_start) IN (1, 2, 3)
    ) AS following_total
    FROM series s JOIN series e ON e.company_id = s.company_id AND e.month_start + INTERVAL 1 MONTH = s.month_start
    WHERE s.month_start <= DATE '2025-11-01' AND {grew("s.total", "e.total")}
)
SELECT *, current_total <> 0 AND {grew("following_total", "3 * current_total", "-10")} AS lasted FROM jumps
"""

ALERTED_BASELINE_REPLAY = f"""
WITH RECURSIVE {series("sales_docs", FOURTEEN_MONTHS_FILTER)},
in_force (tax_id, month_start, baseline) AS (
    SELECT DISTINCT tax_id, DATE '2025-01-01', NULL::DECIMAL(18,2) FROM series
    UNION ALL
    SELECT b.tax_id, (b.month_start + INTERVAL 1 MONTH)::DATE,
           coalesce(arg_max(total, company_id) FILTER (baseline IS NULL OR {grew("total", "baseline")}), baseline)
    FROM in_force b LEFT JOIN series USING (tax_id, month_start)
    WHERE b.month_start < DATE '2026-02-01'
    GROUP BY b.tax_id, b.month_start, baseline
)
SELECT company_id, month_start, total AS current_total, baseline,
       CASE WHEN baseline IS NULL THEN 'seeded' WHEN {grew("total", "baseline")} THEN 'alert' ELSE 'ok' END AS outcome
FROM series JOIN in_force USING (tax_id, month_start)
"""

# The baseline is scaled to units of 1/8192 of a cent, so it remains an exact integer through 13 halvings.
SMOOTHED_BASELINE_ALERTS = f"""
WITH RECURSIVE {series("purchase_docs", FOURTEEN_MONTHS_FILTER)},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY month_start) AS step,
           (total::DECIMAL(30,2) * 819200)::HUGEINT AS units
    FROM series
),
levels (company_id, step, smoothed) AS (
    SELECT company_id, step + 1, units FROM steps WHERE step = 1
    UNION ALL
    SELECT company_id, step + 1, (smoothed + units) // 2 FROM levels JOIN steps USING (company_id, step)
)
SELECT company_id, month_start, total AS current_total, smoothed::DOUBLE / 819200 AS baseline,
       coalesce(5 * (units - smoothed) * sign(smoothed) >= abs(smoothed), false) AS is_alert
FROM steps LEFT JOIN levels USING (company_id, step)
"""
