"""DuckDB reference queries for the jobs that save snapshots."""

from growthwatch.plans.shared_sql import (
    DOC_MONTH,
    EVALUATION_CTE,
    HISTORY_CTE,
    IS_REGISTERED,
    LEDGER_CTE,
    RUN_TIME,
    grew,
    outcome,
)


def _build_snapshot_load_query(metric: str) -> str:
    return f"""
WITH {EVALUATION_CTE}
SELECT tax_id, row_number() OVER (PARTITION BY tax_id ORDER BY company_id) AS seq, current_total AS total,
       {RUN_TIME} AS snapshot_ts
FROM evaluation
WHERE metric = '{metric}' AND {IS_REGISTERED}
"""


def _build_money_cycle_query(metric: str) -> str:
    return f"""
WITH {EVALUATION_CTE},
flagged AS (SELECT *, {IS_REGISTERED} AS saved FROM evaluation WHERE metric = '{metric}')
SELECT company_id, tax_id, previous_total, current_total, growth_previous AS growth, outcome, saved,
       if(saved, first_value(current_total) OVER (PARTITION BY tax_id ORDER BY company_id DESC), previous_total)
           AS next_baseline
FROM flagged
"""


HEADCOUNT_SNAPSHOT_REFRESH = f"""
WITH {EVALUATION_CTE}
SELECT tax_id, row_number() OVER (PARTITION BY tax_id ORDER BY current_total DESC, company_id) AS seq,
       current_total::BIGINT AS total, {RUN_TIME} AS snapshot_ts
FROM evaluation
WHERE metric = 'headcount' AND outcome <> 'no_history'
"""

PURCHASE_SNAPSHOT_LOAD = _build_snapshot_load_query("purchases")

SALES_SNAPSHOT_LOAD = _build_snapshot_load_query("sales")

HEADCOUNT_CYCLE = f"""
WITH {EVALUATION_CTE}
SELECT company_id, tax_id, previous_total::BIGINT AS previous_total, current_total::BIGINT AS current_total,
       growth_previous AS growth, outcome,
       if(tax_id IS NULL, NULL, min(current_total) OVER (PARTITION BY tax_id))::BIGINT AS next_baseline
FROM evaluation
WHERE metric = 'headcount'
"""

PURCHASE_CYCLE = _build_money_cycle_query("purchases")

SALES_CYCLE = _build_money_cycle_query("sales")

HEADCOUNT_SAVE_ALERTED = f"""
WITH {EVALUATION_CTE}
SELECT b.tax_id, b.previous_total::BIGINT AS previous_total, count(e.company_id) AS saved_rows,
       coalesce(min(e.current_total), b.previous_total)::BIGINT AS next_baseline
FROM baselines b LEFT JOIN evaluation e ON e.metric = b.metric AND e.tax_id = b.tax_id AND e.outcome = 'alert'
WHERE b.metric = 'headcount'
GROUP BY b.tax_id, b.previous_total
"""

MONITOR_METRIC = f"""
WITH {EVALUATION_CTE},
judged AS (
    SELECT *, (outcome = 'alert')::INT + {grew("current_total", "first_total")}::INT AS rules_met
    FROM evaluation WHERE metric = 'sales'
)
SELECT 'sales' AS metric, count(*) AS evaluated, count(*) FILTER (outcome = 'no_history') AS no_history,
       coalesce(sum(rules_met), 0)::BIGINT AS alerts,
       count(*) FILTER ({IS_REGISTERED}) AS saved,
       count(*) FILTER (NOT {IS_REGISTERED}) AS skipped
FROM judged
"""

MONTHLY_CLOSE = f"""
WITH {EVALUATION_CTE},
synced AS (SELECT tax_id FROM client_registry UNION SELECT tax_id FROM companies WHERE status = 'A'),
flagged AS (
    SELECT *, tax_id IS NOT NULL AND (metric = 'headcount' OR coalesce(tax_id IN (FROM synced), false)) AS is_saved
    FROM evaluation
)
SELECT metric, count(company_id) AS evaluated, count(*) FILTER (outcome = 'no_history') AS no_history,
       count(*) FILTER (outcome = 'alert') AS alerts, count(*) FILTER (is_saved) AS saved,
       count(*) FILTER (NOT is_saved) AS skipped
FROM (VALUES ('headcount'), ('purchases'), ('sales')) metrics (metric) LEFT JOIN flagged USING (metric)
GROUP BY metric
"""

CATCH_UP_CYCLES = f"""
WITH {LEDGER_CTE}, {HISTORY_CTE},
totals AS (
    SELECT metric, {DOC_MONTH} AS month_start, company_id, tax_id, sum(amount)::DECIMAL(18,2) AS current_total
    FROM ledger JOIN companies USING (company_id)
    WHERE doc_date BETWEEN DATE '2026-01-01' AND DATE '2026-02-28'
    GROUP BY ALL
),
runs AS (SELECT *, month_start + INTERVAL '1 month 9 days' AS run_time FROM totals),
snapshots AS (
    SELECT metric, tax_id, total, snapshot_ts, 0 AS is_own, snapshot_id AS place FROM history
    UNION ALL
    SELECT metric, tax_id, current_total, run_time, 1, company_id FROM runs WHERE {IS_REGISTERED}
),
compared AS (
    SELECT r.metric, month_start, company_id, count(snapshot_ts) AS earlier,
           first(total ORDER BY snapshot_ts, is_own, place) AS first_total,
           last(total ORDER BY snapshot_ts, is_own, place) AS previous_total, current_total
    FROM runs r LEFT JOIN snapshots s ON s.metric = r.metric AND s.tax_id = r.tax_id AND snapshot_ts < run_time
    GROUP BY r.metric, month_start, company_id, current_total
)
SELECT * EXCLUDE (earlier), {outcome("earlier > 0")} AS outcome FROM compared
"""

PURCHASE_CYCLE_RESTART = f"""
WITH {EVALUATION_CTE},
entries AS (
    SELECT tax_id, 'earlier' AS kind FROM purchase_snapshots
    UNION ALL
    SELECT tax_id, 'run' FROM evaluation WHERE metric = 'purchases' AND {IS_REGISTERED}
    UNION ALL
    SELECT tax_id, 'alert' FROM evaluation WHERE metric = 'purchases' AND outcome = 'alert'
)
SELECT tax_id, count(*) FILTER (kind = 'earlier') AS earlier_rows, count(*) FILTER (kind = 'run') AS run_rows,
       count(*) FILTER (kind = 'alert') AS alerts
FROM entries
GROUP BY tax_id
"""
