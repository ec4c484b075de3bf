"""DuckDB SQL equivalents of the ledger jobs."""

from growthwatch.plans.cycles_sql import SALES_CYCLE
from growthwatch.plans.shared_sql import DOC_MONTH, LEDGER_CTE


def build_refresh_query(loaded_condition: str) -> str:
    """Build the refresh query for a ledger that already contains the rows matching `loaded_condition`."""
    return f"""
WITH {LEDGER_CTE}
SELECT metric, {DOC_MONTH} AS month_start, count(*) FILTER ({loaded_condition}) AS rows_before, count(*) AS row_count,
       if(bool_and({loaded_condition}), 'kept', 'loaded') AS action
FROM ledger
GROUP BY ALL
"""


LEDGER_LOAD = f"""
WITH {LEDGER_CTE},
entries AS (
    SELECT *, CASE WHEN company_id NOT IN (SELECT company_id FROM companies) THEN 'unknown_company'
                   WHEN doc_date IS NULL THEN 'null_date'
                   WHEN amount IS NULL THEN 'null_amount'
                   ELSE 'loaded' END AS outcome
    FROM ledger
)
SELECT metric, outcome, {DOC_MONTH} AS month_start, count(*) AS row_count, sum(amount)::DECIMAL(28,2) AS total
FROM entries
GROUP BY ALL
"""

LEDGER_REFRESH = build_refresh_query("false")

LEDGER_CYCLE = SALES_CYCLE
