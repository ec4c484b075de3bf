"""DuckDB SQL equivalent of the job in `read_ranges`."""

from __future__ import annotations


def _build_key_ranges_query(table: str, *key: str) -> str:
    order_by = ", ".join(f"{column} NULLS FIRST" for column in key)
    key_values = ", ".join(f"CAST({column} AS VARCHAR)" for column in key)
    return f"""
SELECT '{table}' AS table_name, '{", ".join(key)}' AS key_columns, (place - 1) * 64 // total + 1 AS range_number,
       arg_min(key_text, place) AS first_key, count(*) AS row_count, max(key_rows) AS largest_key_rows
FROM (
    SELECT CAST(to_json([{key_values}]) AS VARCHAR) AS key_text, rank() OVER (ORDER BY {order_by}) AS place,
           count(*) OVER (PARTITION BY {", ".join(key)}) AS key_rows, count(*) OVER () AS total
    FROM {table}
)
GROUP BY range_number
"""


READ_RANGE_PLAN = "UNION ALL".join(
    [
        _build_key_ranges_query("purchase_docs", "doc_date", "company_id"),
        _build_key_ranges_query("sales_docs", "doc_date", "company_id", "doc_id"),
        _build_key_ranges_query("employees", "company_id", "employee_id"),
        _build_key_ranges_query("employee_leaves", "company_id", "employee_id"),
        _build_key_ranges_query("client_registry", "tax_id"),
    ]
)
