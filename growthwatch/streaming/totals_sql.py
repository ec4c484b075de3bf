"""DuckDB reference queries for the results of the streaming aggregations once all rows have arrived."""

from growthwatch.plans.shared_sql import NON_NULL_DATE_FILTER, DOC_MONTH, STAFF_CTE

STREAM_MONTHLY_PURCHASES = f"""
SELECT company_id, {DOC_MONTH} AS month_start, count(*) AS row_count, sum(amount)::DECIMAL(18,2) AS total,
       max(booked_at) AS last_booked_at
FROM purchase_docs SEMI JOIN companies USING (company_id)
WHERE {NON_NULL_DATE_FILTER}
GROUP BY ALL
"""

STREAM_DAILY_SALES = f"""
SELECT company_id, doc_date, count(*) AS row_count, count(DISTINCT doc_id) AS doc_count,
       sum(amount)::DECIMAL(18,2) AS total
FROM (SELECT DISTINCT * FROM sales_docs) SEMI JOIN companies USING (company_id)
WHERE {NON_NULL_DATE_FILTER}
GROUP BY company_id, doc_date
"""

STREAM_ACTIVE_HEADCOUNT = f"""
WITH {STAFF_CTE}
SELECT company_id, count(*) FILTER (NOT has_left) AS headcount, count(*) FILTER (has_left) AS leavers
FROM staff SEMI JOIN companies USING (company_id)
GROUP BY company_id
HAVING headcount > 0
"""
