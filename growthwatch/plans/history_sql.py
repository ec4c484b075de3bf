"""DuckDB SQL equivalents of the snapshot history jobs."""

from growthwatch.plans.shared_sql import (
    NON_NULL_DATE_FILTER,
    HISTORY_CTE,
    RUN_TIME,
    grew,
    growth,
    series,
)

_SNAPSHOT_WINDOW = (
    "in_order AS (PARTITION BY metric, tax_id ORDER BY snapshot_ts, snapshot_id)"
)


def _build_baselines_query(condition: str) -> str:
    return f"""
WITH {HISTORY_CTE}
SELECT metric, tax_id,
       first(total ORDER BY snapshot_ts, snapshot_id) AS first_total, min(snapshot_ts) AS first_ts,
       last(total ORDER BY snapshot_ts, snapshot_id) AS latest_total, max(snapshot_ts) AS latest_ts,
       count(*) AS snapshot_count
FROM history
WHERE {condition}
GROUP BY metric, tax_id
"""


SNAPSHOT_BASELINES = _build_baselines_query("tax_id IS NOT NULL")

BASELINES_ROLL_FORWARD = _build_baselines_query(
    f"tax_id IS NOT NULL AND snapshot_ts < {RUN_TIME}"
)

HISTORY_IMPORT = f"""
WITH {HISTORY_CTE}
SELECT metric, 'imported' AS run_id, snapshot_id, tax_id, total, snapshot_ts FROM history
"""

SNAPSHOT_LOOKUP = f"""
WITH {HISTORY_CTE}
SELECT metric, snapshot_id, total, snapshot_ts,
       lag(snapshot_id) OVER in_order IS NULL AS is_first, lead(snapshot_id) OVER in_order IS NULL AS is_latest
FROM history JOIN companies USING (tax_id)
WHERE company_id = 58
WINDOW {_SNAPSHOT_WINDOW}
"""

SNAPSHOT_GROWTH_HISTORY = f"""
WITH {HISTORY_CTE},
compared AS (
    SELECT *, lag(total) OVER in_order AS previous_total,
           if(row_number() OVER in_order = 1, NULL, first_value(total) OVER in_order) AS first_total
    FROM history
    WHERE tax_id IS NOT NULL
    WINDOW {_SNAPSHOT_WINDOW}
)
SELECT metric, snapshot_id, tax_id, snapshot_ts, total AS current_total,
       {growth("total", "previous_total")} AS growth_previous, {growth("total", "first_total")} AS growth_first,
       {grew("total", "previous_total")} AS is_alert
FROM compared
"""

SNAPSHOT_GAPS = f"""
WITH {HISTORY_CTE},
covered AS (
    SELECT metric, tax_id, date_trunc('month', snapshot_ts)::DATE AS month_start
    FROM history
    WHERE tax_id IS NOT NULL AND snapshot_ts < TIMESTAMP '2026-03-01 00:00:00'
),
uncovered AS (
    SELECT metric, tax_id,
           unnest(generate_series(min(month_start), DATE '2026-02-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM covered GROUP BY metric, tax_id
    EXCEPT
    SELECT * FROM covered
),
numbered AS (
    SELECT *, year(month_start) * 12 + month(month_start)
              - row_number() OVER (PARTITION BY metric, tax_id ORDER BY month_start) AS gap
    FROM uncovered
)
SELECT metric, tax_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS month_count,
       max(month_start) = DATE '2026-02-01' AS is_open
FROM numbered
GROUP BY metric, tax_id, gap
"""

SNAPSHOT_RECONCILIATION = f"""
WITH {series("sales_docs", NON_NULL_DATE_FILTER)},
saved AS (
    SELECT tax_id, (date_trunc('month', snapshot_ts) - INTERVAL 1 MONTH)::DATE AS month_start, snapshot_id,
           total AS stored_total
    FROM sales_snapshots
    QUALIFY row_number() OVER (PARTITION BY tax_id, month_start ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1
),
booked AS (
    SELECT tax_id, month_start, total AS ledger_total
    FROM series
    QUALIFY row_number() OVER (PARTITION BY tax_id, month_start ORDER BY company_id DESC) = 1
)
SELECT tax_id, month_start, stored_total, ledger_total, (ledger_total - stored_total)::DECIMAL(18,2) AS difference,
       CASE WHEN snapshot_id IS NULL THEN 'no_snapshot' WHEN ledger_total IS NULL THEN 'no_ledger'
            WHEN ledger_total = stored_total THEN 'match' ELSE 'differs' END AS outcome
FROM saved FULL JOIN booked USING (tax_id, month_start)
WHERE tax_id IS NOT NULL AND month_start BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'
"""

HISTORY_CONSOLIDATION = f"""
WITH {HISTORY_CTE}
SELECT *
FROM history
WHERE tax_id <> 'None'
WINDOW {_SNAPSHOT_WINDOW}
QUALIFY lag(snapshot_ts::DATE) OVER in_order IS DISTINCT FROM snapshot_ts::DATE
     OR lag(total) OVER in_order IS DISTINCT FROM total
"""
