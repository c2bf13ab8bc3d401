"""Reference SQL for the expected output of the jobs in `extraction`."""

from tillworks.plans.shared_sql import LATEST_VALID_RECORDS
from tillworks.sources.responses import ENDPOINTS

LANDED_REQUESTS = f"""
WITH {LATEST_VALID_RECORDS}
SELECT endpoint, store_id, bus_dt,
    replace(trim(endpoint, '/'), '/', '_') || '_' || store_id || '_' || bus_dt || '.parquet' AS landing_name,
    count(*) AS pages, sum(len(elements))::BIGINT AS records
FROM counted GROUP BY ALL
"""

RECORD_LEAVES = f"""
WITH RECURSIVE {LATEST_VALID_RECORDS}, nodes AS (
    SELECT response_id, generate_subscripts(elements, 1)::INT AS record_no, NULL::VARCHAR AS path,
        unnest(elements) AS node
    FROM responses
    UNION ALL
    SELECT response_id, record_no, concat_ws('.', path, unnest(json_keys(node))), unnest(node -> '$.*')
    FROM nodes WHERE json_type(node) = 'OBJECT'
), leaves AS (
    SELECT *, node ->> '$' AS text, CASE coalesce(json_type(node), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS kind
    FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
)
SELECT response_id, record_no, path, kind, if(kind = 'string', text, NULL) AS string_value,
    if(kind = 'number', text, NULL)::DOUBLE AS number_value, if(kind = 'boolean', text = 'true', NULL) AS boolean_value,
    if(kind = 'list', json_array_length(node), NULL)::INT AS list_length
FROM leaves
"""

REQUESTS_TO_REFETCH = f"""
WITH {LATEST_VALID_RECORDS}, expected AS (
    SELECT unnest({list(ENDPOINTS)}) AS endpoint, loc_ref AS store_id, bus_dt
    FROM (SELECT *, unnest(range(DATE '2024-01-01', DATE '2025-02-01', INTERVAL 1 DAY))::DATE AS bus_dt FROM stores)
    WHERE closed_on IS NULL OR bus_dt < closed_on
), made AS (
    SELECT endpoint, store_id, bus_dt, count(*) AS tries,
        count(DISTINCT page_token) - count(DISTINCT page_token) FILTER (elements IS NOT NULL) AS failed
    FROM responses GROUP BY ALL
)
SELECT endpoint, store_id, bus_dt, if(tries IS NULL, 'never_requested', 'failed_pages') AS reason,
    coalesce(failed, 0) AS failed_pages, coalesce(tries, 0) AS attempts
FROM expected LEFT JOIN made USING (endpoint, store_id, bus_dt) WHERE tries IS NULL OR failed > 0
"""

ARCHIVE_MANIFEST = """
SELECT response_id, endpoint, year(bus_dt)::INT AS year, month(bus_dt)::INT AS month, store_id, bus_dt, page_token,
    fetched_at, http_status, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM api_responses
"""
