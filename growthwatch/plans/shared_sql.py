"""Pieces of DuckDB SQL from which the statements beside the jobs are put together.

The statements are written to be obviously right and not to be fast. They share no code with the jobs.
"""

FEBRUARY_FILTER = "doc_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'"
LISTING_PERIOD_FILTER = "doc_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-30'"
FOURTEEN_MONTHS_FILTER = "doc_date BETWEEN DATE '2025-01-01' AND DATE '2026-02-28'"
NON_NULL_DATE_FILTER = "doc_date IS NOT NULL"
DOC_MONTH = "date_trunc('month', doc_date)::DATE"
RUN_TIME = "TIMESTAMP '2026-03-10 00:00:00'"


def growth(current: str, base: str) -> str:
    """The growth ratio, which is 1 on a zero base."""
    return (
        f"CASE WHEN {current} IS NULL THEN NULL WHEN {base} = 0 THEN 1 "
        f"ELSE ({current} - {base})::DOUBLE / {base}::DOUBLE END"
    )


def grew(current: str, base: str, percent: str = "20") -> str:
    """Whether growth is at least the percentage, worked out in whole cents."""
    now, then = (
        f"(({total})::DECIMAL(30,2) * 100)::HUGEINT" for total in (current, base)
    )
    return f"coalesce(100 * ({now} - {then}) * sign({then}) >= {percent} * abs({then}), false)"


def outcome(has_history: str) -> str:
    """The verdict on `current_total` and `previous_total`."""
    return (
        f"CASE WHEN NOT ({has_history}) THEN 'no_history' "
        f"WHEN {grew('current_total', 'previous_total')} THEN 'alert' ELSE 'ok' END"
    )


def series(table: str, dates: str) -> str:
    """A `series` of listed companies' monthly totals, without the months that have no amount."""
    return f"""
series AS (
    SELECT company_id, tax_id, {DOC_MONTH} AS month_start, sum(amount)::DECIMAL(18,2) AS total
    FROM {table} JOIN companies USING (company_id)
    WHERE {dates} AND amount IS NOT NULL
    GROUP BY ALL
)"""


COMPANY_LOCATION_CTE = """
located AS (
    SELECT companies.*, state_code
    FROM companies LEFT JOIN municipalities USING (municipality_id) LEFT JOIN states USING (state_id)
)"""

STAFF_CTE = """
staff AS (
    SELECT *, EXISTS (
        SELECT 1 FROM employee_leaves l
        WHERE l.company_id = e.company_id AND l.employee_id = e.employee_id AND l.leave_type = 8
    ) AS has_left
    FROM employees e
)"""

LEDGER_CTE = """
ledger AS (
    SELECT 'purchases' AS metric, company_id, NULL::BIGINT AS doc_id, doc_date, amount, booked_at FROM purchase_docs
    UNION ALL
    SELECT 'sales', company_id, doc_id, doc_date, amount, booked_at FROM sales_docs
)"""

HISTORY_CTE = """
history AS (
    SELECT 'headcount' AS metric, snapshot_id, tax_id, total::DECIMAL(18,2) AS total, snapshot_ts
    FROM headcount_snapshots
    UNION ALL
    SELECT 'purchases', snapshot_id, tax_id, total, snapshot_ts FROM purchase_snapshots
    UNION ALL
    SELECT 'sales', snapshot_id, tax_id, total, snapshot_ts FROM sales_snapshots
)"""

EVALUATION_CTE = f"""{STAFF_CTE}, {LEDGER_CTE}, {HISTORY_CTE},
totals AS (
    SELECT 'headcount' AS metric, company_id, count(*)::DECIMAL(18,2) AS current_total
    FROM staff WHERE NOT has_left GROUP BY company_id
    UNION ALL
    SELECT metric, company_id, sum(amount)::DECIMAL(18,2) FROM ledger WHERE {FEBRUARY_FILTER} GROUP BY ALL
),
baselines AS (
    SELECT DISTINCT metric, tax_id,
           first_value(total) OVER whole AS first_total,
           last_value(total) OVER whole AS previous_total,
           last_value(snapshot_ts) OVER whole AS previous_ts
    FROM history
    WHERE snapshot_ts < {RUN_TIME} AND tax_id IS NOT NULL
    WINDOW whole AS (
        PARTITION BY metric, tax_id ORDER BY snapshot_ts, snapshot_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
evaluation AS (
    SELECT metric, company_id, tax_id, short_name, first_total, previous_total, current_total,
           {growth("current_total", "first_total")} AS growth_first,
           {growth("current_total", "previous_total")} AS growth_previous,
           {outcome("previous_ts IS NOT NULL")} AS outcome
    FROM totals JOIN companies USING (company_id) LEFT JOIN baselines USING (metric, tax_id)
)"""

IS_REGISTERED = "coalesce(tax_id IN (SELECT tax_id FROM client_registry), false)"
