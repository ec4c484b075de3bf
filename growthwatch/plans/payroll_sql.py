"""DuckDB SQL equivalents of the payroll jobs."""

from growthwatch.plans.cycles_sql import HEADCOUNT_CYCLE
from growthwatch.plans.shared_sql import STAFF_CTE

PAYROLL_LOAD = f"""
WITH {STAFF_CTE},
records AS (
    SELECT company_id, employee_id, count(*) AS records FROM (SELECT DISTINCT * FROM employee_leaves) GROUP BY ALL
)
SELECT company_id, count(*) AS employees, coalesce(sum(records), 0)::BIGINT AS leave_records,
       count(*) FILTER (NOT has_left) AS headcount
FROM staff LEFT JOIN records USING (company_id, employee_id)
GROUP BY company_id
"""

PAYROLL_CYCLE = HEADCOUNT_CYCLE
