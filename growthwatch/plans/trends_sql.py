"""DuckDB SQL equivalents of the monthly trend reports."""

from growthwatch.plans.shared_sql import (
    NON_NULL_DATE_FILTER,
    DOC_MONTH,
    FOURTEEN_MONTHS_FILTER,
    LEDGER_CTE,
    grew,
    growth,
    series,
)

SALES_GROWTH_STREAKS = f"""
WITH RECURSIVE {series("sales_docs", NON_NULL_DATE_FILTER)},
growing AS (
    SELECT s.company_id, s.month_start, s.total, e.month_start AS earlier_month, e.total AS earlier_total
    FROM series s JOIN series e ON e.company_id = s.company_id AND e.month_start + INTERVAL 1 MONTH = s.month_start
    WHERE {grew("s.total", "e.total")}
),
runs (company_id, first_month, last_month, month_count, base_total, last_total) AS (
    SELECT company_id, month_start, month_start, 1, earlier_total, total FROM growing
    UNION ALL
    SELECT r.company_id, first_month, month_start, month_count + 1, base_total, total
    FROM runs r JOIN growing g ON g.company_id = r.company_id AND g.earlier_month = r.last_month
)
SELECT *
FROM runs
WHERE month_count >= 2
QUALIFY month_count = max(month_count) OVER (PARTITION BY company_id, first_month)
    AND month_count = max(month_count) OVER (PARTITION BY company_id, last_month)
"""

SALES_YEAR_OVER_YEAR = f"""
WITH {series("sales_docs", NON_NULL_DATE_FILTER)}
SELECT s.company_id, s.month_start, s.total AS current_total, y.total AS year_ago_total,
       {growth("s.total", "y.total")} AS growth_year, {growth("s.total", "m.total")} AS growth_month,
       {grew("s.total", "m.total")} AND NOT {grew("s.total", "y.total")} AS seasonal
FROM series s
JOIN series y ON y.company_id = s.company_id AND y.month_start + INTERVAL 12 MONTH = s.month_start
LEFT JOIN series m ON m.company_id = s.company_id AND m.month_start + INTERVAL 1 MONTH = s.month_start
"""

ROLLING_QUARTER_PURCHASES = f"""
WITH {series("purchase_docs", FOURTEEN_MONTHS_FILTER)},
calendar AS (
    SELECT company_id, unnest(generate_series(DATE '2025-06-01', DATE '2026-02-01', INTERVAL 1 MONTH))::DATE AS ending
    FROM companies
),
quarters AS (
    SELECT company_id, ending,
           (sum(total) FILTER (date_diff('month', month_start, ending) IN (0, 1, 2)))::DECIMAL(18,2) AS current_total,
           (sum(total) FILTER (date_diff('month', month_start, ending) IN (3, 4, 5)))::DECIMAL(18,2) AS previous_total
    FROM calendar JOIN series USING (company_id)
    GROUP BY company_id, ending
)
SELECT company_id, ending AS month_start, current_total, previous_total,
       {growth("current_total", "previous_total")} AS growth, {grew("current_total", "previous_total")} AS is_alert
FROM quarters
WHERE current_total IS NOT NULL
"""

PURCHASE_SALES_BALANCE = f"""
WITH {LEDGER_CTE},
months AS (
    SELECT company_id, {DOC_MONTH} AS month_start,
           sum(if(metric = 'purchases', amount, 0))::DECIMAL(18,2) AS purchase_total,
           sum(if(metric = 'sales', amount, 0))::DECIMAL(18,2) AS sales_total
    FROM ledger SEMI JOIN companies USING (company_id)
    WHERE {NON_NULL_DATE_FILTER} AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sales_total - purchase_total)::DECIMAL(18,2) AS balance,
       (sum(sales_total - purchase_total) OVER this_year)::DECIMAL(18,2) AS year_balance,
       purchase_total::DOUBLE / nullif(sales_total, 0)::DOUBLE AS purchase_ratio
FROM months
WINDOW this_year AS (PARTITION BY company_id, year(month_start) ORDER BY month_start)
"""

HEADCOUNT_TIMELINE = """
WITH careers AS (
    SELECT company_id, coalesce(hired_on, DATE '0001-01-01') AS started, (
        SELECT min(coalesce(leave_date, DATE '0001-01-01')) FROM employee_leaves l
        WHERE l.company_id = e.company_id AND l.employee_id = e.employee_id AND l.leave_type = 8
    ) AS exited,
    unnest(generate_series(DATE '2025-01-01', DATE '2026-02-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM employees e SEMI JOIN companies USING (company_id)
)
SELECT company_id, month_start,
       count(*) FILTER (started <= last_day(month_start) AND coalesce(exited > last_day(month_start), true))
           AS headcount,
       count(*) FILTER (started BETWEEN month_start AND last_day(month_start)) AS hires,
       count(*) FILTER (exited BETWEEN month_start AND last_day(month_start)) AS exits
FROM careers
GROUP BY company_id, month_start
"""

SALES_MONTH_OUTLIERS = f"""
WITH {series("sales_docs", FOURTEEN_MONTHS_FILTER)},
centres AS (
    SELECT company_id, median(total::DECIMAL(30,4)) AS centre FROM series GROUP BY company_id HAVING count(*) >= 6
),
spreads AS (
    SELECT company_id, centre, median(abs(total - centre)) AS usual
    FROM series JOIN centres USING (company_id)
    GROUP BY company_id, centre
)
SELECT company_id, month_start, total, centre::DOUBLE AS median_total, usual::DOUBLE AS spread
FROM series JOIN spreads USING (company_id)
WHERE abs(total - centre) > 5 * usual
"""

# Compute the regression in integer cents, because `regr_slope` loses precision on small slopes with large totals.
SALES_TREND_FIT = f"""
WITH {series("sales_docs", FOURTEEN_MONTHS_FILTER)},
points AS (
    SELECT company_id, date_diff('month', DATE '2025-01-01', month_start) AS x,
           (total::DECIMAL(30,2) * 100)::HUGEINT AS y
    FROM series
),
moments AS (
    SELECT company_id, count(*) AS n, avg(y) AS mean_cents, n * sum(x * y) - sum(x) * sum(y) AS xy,
           n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(y * y) - sum(y) * sum(y) AS yy
    FROM points
    GROUP BY company_id
)
SELECT company_id, n::INT AS month_count, mean_cents / 100 AS mean_total, xy / xx / 100 AS slope,
       xy / xx * xy / nullif(yy, 0) AS r_squared
FROM moments
WHERE n >= 6
"""
