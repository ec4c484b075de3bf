"""DuckDB reference queries for the reports on groups of related companies."""

from growthwatch.plans.shared_sql import (
    NON_NULL_DATE_FILTER,
    DOC_MONTH,
    FEBRUARY_FILTER,
    grew,
    growth,
)

_TAX_ROOT_CTE = """
rooted AS (
    SELECT company_id, tax_id, if(length(digits) = 14 AND digits <> repeat('0', 14), left(digits, 8), NULL) AS tax_root
    FROM (SELECT *, regexp_replace(tax_id, '[^0-9]', '', 'g') AS digits FROM companies)
)"""

FIRM_SALES_GROWTH = f"""
WITH {_TAX_ROOT_CTE},
firms AS (
    SELECT tax_root, {DOC_MONTH} AS month_start, count(DISTINCT company_id) AS company_count,
           sum(amount)::DECIMAL(28,2) AS total
    FROM sales_docs JOIN rooted USING (company_id)
    WHERE {NON_NULL_DATE_FILTER} AND amount IS NOT NULL AND tax_root IS NOT NULL
    GROUP BY ALL
)
SELECT f.tax_root, f.month_start, f.company_count, f.total AS current_total, e.total AS previous_total,
       {growth("f.total", "e.total")} AS growth, {grew("f.total", "e.total")} AS is_alert
FROM firms f LEFT JOIN firms e ON e.tax_root = f.tax_root AND e.month_start + INTERVAL 1 MONTH = f.month_start
"""

CLIENT_GROUPS = f"""
WITH RECURSIVE {_TAX_ROOT_CTE},
traits AS (
    SELECT company_id, 'root ' || tax_root AS trait FROM rooted
    UNION ALL
    SELECT company_id, 'phone ' || phone FROM rooted JOIN client_registry USING (tax_id)
    WHERE regexp_matches(phone, '[0-9]')
),
reached (origin, company_id) AS (
    SELECT company_id, company_id FROM companies
    UNION
    SELECT origin, other.company_id
    FROM reached JOIN traits own USING (company_id) JOIN traits other ON other.trait = own.trait
    WHERE other.company_id > origin
),
members AS (SELECT company_id, min(origin) AS group_id FROM reached GROUP BY company_id),
sales AS (SELECT company_id, sum(amount) AS total FROM sales_docs WHERE {FEBRUARY_FILTER} GROUP BY company_id)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(total) OVER (PARTITION BY group_id), 0)::DECIMAL(28,2) AS group_sales
FROM members LEFT JOIN sales USING (company_id)
"""
