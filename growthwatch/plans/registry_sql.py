"""DuckDB SQL equivalents of the registry jobs."""

from growthwatch.plans.shared_sql import COMPANY_LOCATION_CTE

_BATCH_CTE = f"""{COMPANY_LOCATION_CTE},
batch AS (
    SELECT tax_id, legal_name AS client_name, state_code, city, '' AS phone
    FROM located
    WHERE status = 'A' AND tax_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tax_id ORDER BY city DESC NULLS LAST, short_name DESC NULLS LAST, company_id DESC
    ) = 1
)"""

_UNTOUCHED_CLIENTS = """
SELECT tax_id, client_name, state_code, city, phone FROM client_registry ANTI JOIN batch USING (tax_id)
"""

REGISTRY_SYNC = f"""
WITH {_BATCH_CTE}
SELECT * FROM batch
UNION ALL {_UNTOUCHED_CLIENTS}
"""

REGISTRY_SYNC_KEEP_PHONE = f"""
WITH {_BATCH_CTE}
SELECT tax_id, batch.client_name, batch.state_code, batch.city, coalesce(client_registry.phone, '') AS phone
FROM batch LEFT JOIN client_registry USING (tax_id)
UNION ALL {_UNTOUCHED_CLIENTS}
"""

REGISTRY_CHANGE_PREVIEW = f"""
WITH {_BATCH_CTE},
known AS (
    SELECT tax_id, concat_ws(
        ',',
        CASE WHEN b.client_name IS DISTINCT FROM r.client_name THEN 'client_name' END,
        CASE WHEN b.state_code IS DISTINCT FROM r.state_code THEN 'state_code' END,
        CASE WHEN b.city IS DISTINCT FROM r.city THEN 'city' END,
        CASE WHEN b.phone IS DISTINCT FROM r.phone THEN 'phone' END
    ) AS changed_columns
    FROM batch b JOIN client_registry r USING (tax_id)
)
SELECT tax_id, if(changed_columns = '', 'unchanged', 'update') AS change_type, changed_columns FROM known
UNION ALL
SELECT tax_id, 'insert', '' FROM batch ANTI JOIN client_registry USING (tax_id)
UNION ALL
SELECT tax_id, 'absent', '' FROM client_registry ANTI JOIN batch USING (tax_id)
"""

REGISTRY_SYNC_CHANGES = f"""
SELECT synced.*, change_type, changed_columns
FROM ({REGISTRY_SYNC}) synced JOIN ({REGISTRY_CHANGE_PREVIEW}) USING (tax_id)
WHERE change_type IN ('insert', 'update')
"""
