"""DuckDB SQL equivalents of the data quality checks."""

from growthwatch.plans.shared_sql import (
    DOC_MONTH,
    FOURTEEN_MONTHS_FILTER,
    IS_REGISTERED,
    LEDGER_CTE,
)

_UNKNOWN_COMPANY = "company_id NOT IN (SELECT company_id FROM companies)"
_DOCUMENT_CHECKS = {
    "unknown_company": _UNKNOWN_COMPANY,
    "null_date": "doc_date IS NULL",
    "null_amount": "amount IS NULL",
}
_SNAPSHOT_CHECKS = {
    "null_total": "total IS NULL",
    "unregistered": f"NOT {IS_REGISTERED}",
}
_CHECKS_BY_TABLE = {
    "companies": {
        "no_tax_id": "tax_id IS NULL OR NOT regexp_matches(tax_id, '[0-9]')",
        "unknown_municipality": "NOT EXISTS (FROM municipalities m WHERE m.municipality_id = t.municipality_id)",
    },
    "employees": {"unknown_company": _UNKNOWN_COMPANY},
    "employee_leaves": {
        "unknown_employee": (
            "NOT EXISTS (FROM employees e WHERE e.company_id = t.company_id AND e.employee_id = t.employee_id)"
        ),
        "null_type": "leave_type IS NULL",
    },
    "purchase_docs": _DOCUMENT_CHECKS,
    "sales_docs": _DOCUMENT_CHECKS,
    "headcount_snapshots": _SNAPSHOT_CHECKS,
    "purchase_snapshots": _SNAPSHOT_CHECKS,
    "sales_snapshots": _SNAPSHOT_CHECKS,
}

SOURCE_VALIDATION = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) FILTER ({failure_condition}) AS bad_rows, "
    f"count(*) AS total_rows FROM {table} t"
    for table, checks in _CHECKS_BY_TABLE.items()
    for check, failure_condition in checks.items()
)

TAX_ID_AUDIT = f"""
WITH formed AS (
    SELECT *, CASE WHEN coalesce(digits, '') = '' THEN 'missing'
                   WHEN trim(digits, '0') = '' THEN 'placeholder'
                   WHEN length(digits) = 14 AND digits = tax_id THEN 'plain'
                   WHEN length(digits) = 14 THEN 'formatted'
                   WHEN length(digits) < 14 THEN 'short'
                   ELSE 'long' END AS id_form,
           if(id_form IN ('plain', 'formatted', 'short'), lpad(digits, 14, '0'), NULL) AS canonical
    FROM (SELECT company_id, tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits FROM companies)
),
counted AS (SELECT canonical, count(*) AS holders, count(DISTINCT tax_id) AS spellings FROM formed GROUP BY canonical)
SELECT company_id, id_form, canonical, holders, spellings, {IS_REGISTERED} AS registered
FROM formed LEFT JOIN counted USING (canonical)
"""

REPEATED_SALES_ROWS = """
SELECT company_id, doc_id, doc_date, amount, count(*) AS copies, (sum(amount) - amount)::DECIMAL(18,2) AS excess,
       min(booked_at) AS first_booked_at, max(booked_at) AS last_booked_at
FROM sales_docs
WHERE doc_id IS NOT NULL AND doc_date IS NOT NULL AND amount IS NOT NULL
GROUP BY company_id, doc_id, doc_date, amount
HAVING count(*) >= 2
"""

CANCELLED_SALES_ROWS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, doc_id, doc_date, amount ORDER BY booked_at) AS nth,
           min(booked_at) OVER both_signs AS first_booked_at, max(booked_at) OVER both_signs AS last_booked_at,
           booked_at < {DOC_MONTH} + INTERVAL 1 MONTH + INTERVAL 9 DAY AS in_time
    FROM sales_docs
    WINDOW both_signs AS (PARTITION BY company_id, doc_id, doc_date, abs(amount))
)
SELECT company_id, doc_id, doc_date, plus.amount AS cancelled_amount, count(*) AS pairs,
       plus.first_booked_at, plus.last_booked_at, bool_or(plus.in_time <> minus.in_time) AS spans_closing
FROM numbered plus JOIN numbered minus USING (company_id, doc_id, doc_date, nth)
WHERE plus.amount > 0 AND minus.amount = -plus.amount
GROUP BY ALL
"""

MISTYPED_DOCUMENT_DATES = f"""
WITH {LEDGER_CTE}
SELECT *, (doc_date + to_years(ceil(date_diff('month', doc_date, booked_at::DATE) / 12 - 0.5)::INT))::DATE
           AS likely_date
FROM ledger
WHERE abs(booked_at::DATE - doc_date) > 365
"""

BOOKING_COMPLETENESS = f"""
WITH {LEDGER_CTE},
waits AS (SELECT *, unnest([0, 4, 9, 14, 30, 60, 90]) AS days_waited FROM ledger WHERE {FOURTEEN_MONTHS_FILTER})
SELECT metric, {DOC_MONTH} AS month_start, days_waited,
       count(*) FILTER (booked_at::DATE <= last_day(doc_date) + days_waited) AS booked_rows, count(*) AS row_count,
       booked_rows / row_count AS share
FROM waits
GROUP BY metric, month_start, days_waited
"""
