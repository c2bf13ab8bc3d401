"""Reference SQL queries for the jobs in `table_tools`."""

from tillworks.functions.text import KEY_NULL_PLACEHOLDER
from tillworks.plans.shared_sql import LATEST_UPDATES

UNIONED_CHECKS = """
SELECT source_relation, guest_check_id, loc_ref, bus_dt, chk_num, gst_cnt, chk_ttl, tip_amt FROM (
    SELECT 'backoffice_checks' AS source_relation, * FROM backoffice_checks
    UNION ALL BY NAME SELECT 'raw_guest_checks' AS source_relation, * FROM raw_guest_checks
    UNION ALL BY NAME SELECT 'web_orders' AS source_relation, * FROM web_orders
) WHERE loc_ref IS NOT NULL
"""

DEDUPLICATED_UPDATES = f"""
WITH {LATEST_UPDATES}
SELECT guest_check_id, update_id, received_at, loc_ref, last_updated_utc, clsd_flag, chk_ttl, bal_due_ttl,
    coalesce(len(detail_lines), 0)::INT AS num_lines, coalesce(len(taxes), 0)::INT AS num_taxes
FROM winners
"""

SURROGATE_KEYS = f"""
SELECT * EXCLUDE (texts),
    md5(array_to_string([coalesce(text, '{KEY_NULL_PLACEHOLDER}') FOR text IN texts], '-')) AS surrogate_key,
    md5(array_to_string([coalesce(text, '') FOR text IN texts], '-')) AS legacy_key
FROM (
    SELECT DISTINCT loc_ref, guest_check_id, guest_check_line_item_id, tax_num,
        [loc_ref, guest_check_id::VARCHAR, guest_check_line_item_id::VARCHAR, tax_num] AS texts
    FROM raw_guest_checks
)
"""

SESSION_BOUNDARIES = """
SELECT session_id, date_diff('hour', opened_at, closed_at) AS hours, date_diff('day', opened_at, closed_at) AS days,
    date_diff('month', opened_at, closed_at) AS months, date_diff('year', opened_at, closed_at) AS years
FROM drawer_sessions
"""

MOST_FREQUENT_ITEMS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, mi_num NULLS FIRST)::INT AS position, mi_num AS value,
    count(*) AS num_rows
FROM raw_guest_checks WHERE clsd_flag GROUP BY mi_num QUALIFY position <= 25
"""

STORE_LISTS = """
WITH per_store AS (
    SELECT loc_ref, count(*) AS num_rows, max(chk_ttl) AS highest, bool_or(pay_type = 'cheque') AS takes_cheques
    FROM backoffice_checks GROUP BY 1
)
SELECT coalesce(list(loc_ref ORDER BY loc_ref NULLS FIRST), []) AS loc_refs,
    coalesce(list(num_rows ORDER BY loc_ref NULLS FIRST), []) AS row_counts,
    coalesce(list(highest ORDER BY loc_ref NULLS FIRST), []) AS max_totals,
    if(count(*) = 0, 'none', loc_refs[1]) AS first_loc_ref,
    if(count(*) FILTER (takes_cheques) = 0, 'none', first(loc_ref ORDER BY loc_ref NULLS FIRST) FILTER (takes_cheques))
        AS first_cheque_loc_ref
FROM per_store
"""
