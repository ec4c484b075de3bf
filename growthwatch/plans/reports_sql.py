"""DuckDB reference queries for the reporting jobs."""

from growthwatch.plans.shared_sql import (
    NON_NULL_DATE_FILTER,
    FEBRUARY_FILTER,
    LISTING_PERIOD_FILTER,
    COMPANY_LOCATION_CTE,
    STAFF_CTE,
)


def _build_monthly_report_query(table: str, date_filter: str) -> str:
    return f"""
SELECT year(doc_date)::INT AS doc_year, month(doc_date)::INT AS doc_month, company_id, city, tax_id, short_name,
       sum(amount)::DECIMAL(18,2) AS total
FROM {table} JOIN companies USING (company_id)
WHERE {date_filter}
GROUP BY ALL
"""


ACTIVE_COMPANY_DIRECTORY = f"""
WITH {COMPANY_LOCATION_CTE}
SELECT legal_name, tax_id, state_code, city FROM located WHERE status = 'A'
"""

ACTIVE_HEADCOUNT = f"""
WITH {STAFF_CTE}
SELECT company_id, short_name, tax_id, count(*) AS headcount, rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM staff JOIN companies USING (company_id)
WHERE NOT has_left
GROUP BY company_id, short_name, tax_id
"""

MONTHLY_PURCHASE_REPORT = _build_monthly_report_query("purchase_docs", FEBRUARY_FILTER)

MONTHLY_SALES_TOTALS = _build_monthly_report_query("sales_docs", NON_NULL_DATE_FILTER)

DAILY_SALES_SUMMARY = f"""
SELECT doc_date, company_id, short_name, count(DISTINCT doc_id) AS doc_count, sum(amount)::DECIMAL(18,2) AS total
FROM sales_docs JOIN companies USING (company_id)
WHERE {LISTING_PERIOD_FILTER}
GROUP BY ALL
"""

SALES_LISTING = f"""
SELECT doc_date, short_name, company_id, doc_id, amount
FROM sales_docs JOIN companies USING (company_id)
WHERE company_id = 58 AND {LISTING_PERIOD_FILTER}
"""

SALES_LISTING_ALL_COMPANIES = f"""
SELECT company_id,
       row_number() OVER (PARTITION BY company_id ORDER BY doc_date, doc_id NULLS FIRST, amount NULLS FIRST) AS line_no,
       short_name, doc_date, doc_id, amount
FROM sales_docs JOIN companies USING (company_id)
WHERE {LISTING_PERIOD_FILTER}
"""
