"""Common table expressions for the `_sql` modules, in DuckDB's dialect.

Those modules define each job's expected result as a reference query over views named after the input
tables, written for clarity rather than scale. The tests compare Spark job output against these queries.
"""

from tillworks.sources.exports import REQUIRED_KEYS

CURRENT_ROWS = """
latest AS (
    SELECT * FROM raw_guest_checks
    QUALIFY last_updated_utc = max(last_updated_utc) OVER (PARTITION BY guest_check_id)
), checks AS (
    SELECT guest_check_id, max(COLUMNS(* EXCLUDE (guest_check_id))) FROM latest GROUP BY 1
), lines AS (
    SELECT guest_check_id, guest_check_line_item_id, max(COLUMNS(['mi_num', 'dsp_qty', 'dsp_ttl']))
    FROM latest GROUP BY 1, 2
), taxes AS (
    SELECT guest_check_id, tax_num, max(COLUMNS(['txbl_sls_ttl', 'tax_coll_ttl', 'tax_rate', 'tax_type']))
    FROM latest WHERE tax_num IS NOT NULL GROUP BY 1, 2
), line_totals AS (
    SELECT guest_check_id, coalesce(sum(dsp_qty), 0) AS quantity, coalesce(sum(dsp_ttl), 0) AS sales
    FROM lines GROUP BY 1
)"""

VALIDATED_EXPORTS = f"""
bodies AS MATERIALIZED (
    SELECT export_id, received_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM check_exports
), sent_checks AS MATERIALIZED (
    SELECT export_id, unnest(doc -> '$.guestChecks[*]') AS chk FROM bodies
), sent_lines AS MATERIALIZED (
    SELECT export_id, unnest(chk -> '$.detailLines[*]') AS line FROM sent_checks
), objects AS MATERIALIZED (
    SELECT export_id, 'root' AS level, doc AS object, {REQUIRED_KEYS["root"]} AS mandatory
    FROM bodies WHERE doc IS NOT NULL
    UNION ALL SELECT export_id, 'check', chk, {REQUIRED_KEYS["check"]} FROM sent_checks
    UNION ALL SELECT export_id, 'line', line, {REQUIRED_KEYS["line"]} FROM sent_lines
), gaps AS (
    SELECT export_id, string_agg(DISTINCT wanted, ',' ORDER BY wanted) AS missing_keys
    FROM (SELECT export_id, coalesce(json_keys(object), []) AS present, unnest(mandatory) AS wanted FROM objects)
    WHERE NOT list_contains(present, wanted) GROUP BY 1
), judged AS MATERIALIZED (
    SELECT export_id, received_at, missing_keys,
        if(json_type(doc, '$.locRef') = 'VARCHAR', nullif(doc ->> 'locRef', ''), NULL) AS loc_ref,
        try_cast(regexp_extract(doc ->> 'curUTC', '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS cur_utc,
        CASE
            WHEN doc IS NULL THEN 'not_json_object'
            WHEN missing_keys IS NOT NULL THEN 'missing_key'
            WHEN json_type(doc, '$.guestChecks') != 'ARRAY' OR export_id IN (
                SELECT export_id FROM sent_checks WHERE json_type(chk, '$.detailLines') != 'ARRAY'
            ) THEN 'not_a_list'
            WHEN cur_utc IS NULL THEN 'bad_date'
        END AS reason
    FROM bodies LEFT JOIN gaps USING (export_id)
)"""

IS_TAX_LIST = (
    "list_has_all(json_keys({}, '$[0]'), ['taxNum', 'txblSlsTtl', 'taxCollTtl'])"
)

FLAT_EXPORTS = f"""{VALIDATED_EXPORTS}, accepted_checks AS MATERIALIZED (
    SELECT export_id, cur_utc, loc_ref, chk,
        coalesce(list_filter(json_extract(chk, '$.*'), lambda v: {IS_TAX_LIST.format("v")})[1], '[{{}}]'::JSON)
            AS tax_list
    FROM judged JOIN sent_checks USING (export_id) WHERE reason IS NULL
), flat AS (
    SELECT * EXCLUDE (tax_list), unnest(tax_list -> '$[*]') AS tax
    FROM (
        SELECT export_id, cur_utc, loc_ref, try_cast(chk ->> 'guestCheckId' AS BIGINT) AS guest_check_id, tax_list,
            unnest(chk -> '$.detailLines[*]') AS line
        FROM accepted_checks
    )
)"""

LATEST_VALID_RECORDS = """
parsed AS (
    SELECT * EXCLUDE (body), CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN body::JSON END AS doc
    FROM api_responses
), responses AS MATERIALIZED (
    SELECT * EXCLUDE (doc), CASE
        WHEN json_type(doc) = 'OBJECT' THEN [doc]
        WHEN json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]')) THEN doc -> '$[*]'
    END AS elements
    FROM parsed
), counted AS (
    SELECT * FROM responses WHERE elements IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, store_id, bus_dt, page_token ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), records AS (
    SELECT endpoint, store_id, bus_dt, unnest(elements) AS record FROM counted
)"""

LATEST_UPDATES = """
winners AS (
    SELECT *, min(received_at) OVER (PARTITION BY guest_check_id) AS first_received_at FROM check_updates
    QUALIFY row_number() OVER (PARTITION BY guest_check_id ORDER BY last_updated_utc DESC, update_id DESC) = 1
)"""

# Extract the number at a JSON path, or null if the value is not numeric.
JSON_NUMBER = """CASE WHEN json_type({0}, '{1}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN try_cast({0} ->> '{1}' AS DECIMAL(28,6)) END"""
