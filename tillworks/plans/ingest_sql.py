"""Reference SQL for the expected output of the jobs in `ingest`."""

from tillworks.plans.shared_sql import (
    FLAT_EXPORTS,
    IS_TAX_LIST,
    VALIDATED_EXPORTS,
    LATEST_UPDATES,
)

REJECTED_EXPORTS = f"""
WITH {VALIDATED_EXPORTS}
SELECT export_id, received_at, reason, missing_keys FROM judged WHERE reason IS NOT NULL
"""

KEY_USAGE = f"""
WITH {VALIDATED_EXPORTS}, members AS (
    SELECT export_id, level, unnest(json_keys(object)) AS key_name, unnest(object -> '$.*') AS member
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT level, key_name, count(*) AS num_objects, count(DISTINCT export_id) AS num_exports,
    min(received_at) AS first_received_at, count(*) FILTER ({IS_TAX_LIST.format("member")}) AS tax_shaped
FROM members JOIN bodies USING (export_id) GROUP BY ALL
"""

LANDED_STORE_DAYS = f"""
WITH {FLAT_EXPORTS}
SELECT loc_ref, cur_utc, year(cur_utc)::INT AS year, month(cur_utc)::INT AS month,
    count(*) AS flat_rows, count(DISTINCT guest_check_id) AS num_checks
FROM flat GROUP BY ALL
"""

CONTROL_TOTALS = """
SELECT loc_ref, count(*) AS flat_rows, count(DISTINCT guest_check_id) AS num_checks, min(cur_utc) AS first_export,
    max(cur_utc) AS last_export, sum(dsp_ttl)::DECIMAL(28,6) AS control_total
FROM raw_guest_checks GROUP BY ALL
"""

MERGED_CHECKS = f"""
WITH {LATEST_UPDATES}, applied AS (
    SELECT * FROM winners w WHERE NOT EXISTS (
        FROM raw_guest_checks r WHERE r.guest_check_id = w.guest_check_id AND r.last_updated_utc >= w.last_updated_utc
    )
), new_lines AS (
    SELECT guest_check_id, last_updated_utc, chk_ttl, unnest(detail_lines) AS line,
        list_filter(taxes, lambda t: t IS NOT NULL) AS real_taxes
    FROM applied
), new_rows AS (
    SELECT *, unnest(CASE WHEN len(real_taxes) > 0 THEN real_taxes ELSE [NULL] END) AS tax
    FROM new_lines WHERE line IS NOT NULL
)
SELECT guest_check_id, last_updated_utc, chk_ttl, guest_check_line_item_id, mi_num, dsp_ttl, tax_num, tax_coll_ttl,
    false AS from_update
FROM raw_guest_checks ANTI JOIN applied USING (guest_check_id)
UNION ALL
SELECT guest_check_id, last_updated_utc, chk_ttl, line.guest_check_line_item_id, line.menu_item.mi_num, line.dsp_ttl,
    if(tax IS NULL, 'Not Provided', tax.tax_num::VARCHAR), if(tax IS NULL, 0, tax.tax_coll_ttl), true
FROM new_rows
"""

ROSTER = r"""
WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM roster_files
), records AS (
    SELECT file_id, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '')
    ) AS cell
    FROM lines
)
SELECT file_id, try_cast(cell[1] AS BIGINT) AS emp_num, cell[2] AS full_name, cell[3] AS position,
    try_cast(cell[4] AS DATE) AS hired_on, try_cast(cell[5] AS DECIMAL(12,2)) AS hourly_rate,
    lower(cell[6]) = 'true' AS is_active
FROM records
WHERE len(cell) = 6
    AND (cell[1] IS NULL OR regexp_full_match(cell[1], '[+-]?[0-9]+'))
    AND (cell[4] IS NULL OR hired_on::VARCHAR = cell[4])
    AND (cell[5] IS NULL OR hourly_rate IS NOT NULL AND regexp_full_match(cell[5], '[+-]?[0-9.]+'))
    AND (cell[6] IS NULL OR lower(cell[6]) IN ('true', 'false'))
"""

STAFF_DIRECTORY = f"""
WITH listed AS (
    SELECT emp_num, first(COLUMNS('full_name|position|hired_on|is_active') ORDER BY
        COLUMNS('full_name|position|hired_on|is_active') IS NULL, file_id DESC,
        COLUMNS('full_name|position|hired_on|is_active') DESC)
    FROM ({ROSTER}) WHERE emp_num IS NOT NULL GROUP BY 1
), serving AS (SELECT DISTINCT emp_num AS number FROM raw_guest_checks WHERE emp_num IS NOT NULL)
SELECT coalesce(emp_num, number) AS employee_id, coalesce(full_name, 'Employee Name Placeholder') AS name,
    coalesce(position, 'Position Placeholder') AS position, hired_on, is_active,
    emp_num IS NOT NULL AS in_roster, number IS NOT NULL AS has_checks
FROM listed FULL JOIN serving ON emp_num = number
"""
