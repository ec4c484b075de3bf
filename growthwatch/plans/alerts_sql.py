"""DuckDB reference queries for the alert jobs."""

from growthwatch.plans.shared_sql import EVALUATION_CTE, grew


def _build_alerts_query(metric: str, total_type: str) -> str:
    return f"""
WITH {EVALUATION_CTE}
SELECT company_id, tax_id, short_name, previous_total::{total_type} AS previous_total,
       current_total::{total_type} AS current_total, growth_previous AS growth
FROM evaluation
WHERE metric = '{metric}' AND outcome = 'alert'
"""


def _format_growth_percent(baseline: str) -> str:
    """Build SQL to format growth as a percentage, rounded half to even in integers: round half up, then decrement odd ties."""
    numerator = f"(abs(current_total::DECIMAL(30,2) - {baseline}) * 1000000)::HUGEINT"
    denominator = f"(abs({baseline})::DECIMAL(30,2) * 100)::HUGEINT"
    half_up = f"((2 * {numerator} + {denominator}) // (2 * {denominator}))"
    basis_points = f"({half_up} - if((2 * {numerator} + {denominator}) % (2 * {denominator}) = 0, {half_up} % 2, 0))"
    return f"""CASE WHEN {baseline} = 0 AND current_total IS NOT NULL THEN '100.00%' ELSE
        if(sign(current_total - {baseline}) * sign({baseline}) < 0, '-', '')
        || ({basis_points} // 100) || '.' || lpad(({basis_points} % 100)::VARCHAR, 2, '0') || '%' END"""


def _escape_html(column: str) -> str:
    return (
        f"replace(replace(replace({column}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


def _row_html(total_type: str) -> str:
    return f"""concat(
        '<tr><td>', company_id, '</td><td>', {_escape_html("tax_id")}, '</td><td>', {_escape_html("short_name")},
        '</td><td>', previous_total::{total_type}, '</td><td>', current_total::{total_type},
        '</td><td>', {_format_growth_percent("previous_total")}, '</td></tr>')"""


HEADCOUNT_ALERTS = _build_alerts_query("headcount", "BIGINT")

PURCHASE_ALERTS = _build_alerts_query("purchases", "DECIMAL(18,2)")

SALES_ALERTS = _build_alerts_query("sales", "DECIMAL(18,2)")

HEADCOUNT_ALERTS_BOTH_RULES = f"""
WITH {EVALUATION_CTE},
labelled AS (
    SELECT *, 'first' AS alert_type, growth_first AS growth FROM evaluation WHERE {grew("current_total", "first_total")}
    UNION ALL
    SELECT *, 'previous', growth_previous FROM evaluation WHERE outcome = 'alert'
)
SELECT company_id, alert_type, tax_id, short_name, first_total::BIGINT AS first_total,
       previous_total::BIGINT AS previous_total, current_total::BIGINT AS current_total, growth
FROM labelled
WHERE metric = 'headcount'
"""

PURCHASE_AUDIT_LINES = f"""
WITH {EVALUATION_CTE}
SELECT company_id, concat(
    tax_id, ' | ', company_id, ' | ', short_name,
    CASE WHEN outcome = 'no_history' THEN concat(' | atual=', current_total) ELSE concat(
        ' | primeiro=', first_total, ' | anterior=', previous_total, ' | atual=', current_total,
        ' | crescimento_primeiro=', {_format_growth_percent("first_total")}, ' | crescimento_anterior=', {_format_growth_percent("previous_total")}
    ) END
) AS line
FROM evaluation
WHERE metric = 'purchases'
"""

HEADCOUNT_ALERT_DIGEST = f"""
WITH {EVALUATION_CTE}
SELECT row_number() OVER (ORDER BY current_total DESC, company_id) AS line_no, company_id,
       {_row_html("BIGINT")} AS row_html
FROM evaluation
WHERE metric = 'headcount' AND outcome = 'alert'
"""

RULE_LABELLED_DIGEST = f"""
SELECT row_number() OVER (ORDER BY current_total DESC, company_id, alert_type) AS line_no, company_id, alert_type,
       '<tr><td>' || alert_type || '</td>' || substr({_row_html("BIGINT")}, length('<tr>') + 1) AS row_html
FROM ({HEADCOUNT_ALERTS_BOTH_RULES})
"""

SALES_ALERT_DIGEST_PAGES = f"""
WITH {EVALUATION_CTE},
paged AS (
    SELECT (row_number() OVER (ORDER BY company_id) - 1) // 50 + 1 AS page_no, company_id,
           {_row_html("DECIMAL(18,2)")} AS row_html
    FROM evaluation
    WHERE metric = 'sales' AND outcome = 'alert'
)
SELECT page_no, count(*) AS alert_count, string_agg(row_html, '' ORDER BY company_id) AS rows_html
FROM paged
GROUP BY page_no
"""

# Outbox rows, excluding `body_ref` because it depends on the workspace.
OUTBOX_ENVELOPES = f"""
WITH {EVALUATION_CTE}
SELECT metric, sender, coalesce(array_to_string(recipients, ','), '') AS recipients, subject, count(*) AS alert_count
FROM evaluation JOIN alert_routes USING (metric)
WHERE outcome = 'alert'
GROUP BY ALL
"""
