"""Equivalent SQL queries for the jobs in `audits`."""

WEB_ORDER_TEST_RESULTS = """
WITH completed AS (FROM web_orders WHERE status = 'completed'), scores (test_name, failures) AS (
    SELECT 'unique_order_id', count(order_id) FROM (SELECT order_id FROM web_orders GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'unique_guest_check_id', count(guest_check_id)
        FROM (SELECT guest_check_id FROM completed GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_guest_check_id', count(*) - count(guest_check_id) FROM completed
    UNION ALL SELECT 'not_null_loc_ref', count(*) - count(loc_ref) FROM web_orders
    UNION ALL SELECT 'accepted_status', count(DISTINCT status)
        FROM web_orders WHERE status NOT IN ('completed', 'cancelled', 'abandoned')
    UNION ALL SELECT 'not_empty_promo_code', count(*) FROM web_orders WHERE promo_code = ''
)
SELECT *, CASE
    WHEN failures = 0 THEN 'pass'
    WHEN test_name = 'accepted_status' OR test_name LIKE 'not_null%' AND failures <= 10 THEN 'warn'
    ELSE 'error'
END AS outcome
FROM scores
"""

VALUES_OUT_OF_RANGE = "\nUNION ALL ".join(
    f"SELECT '{column}' AS column_name, guest_check_id, guest_check_line_item_id, {column}::DECIMAL(26,6) AS bad_value"
    f" FROM raw_guest_checks WHERE {column} {violation_condition}"
    for column, violation_condition in (
        ("tax_rate", "NOT BETWEEN 0 AND 100"),
        ("prc_lvl", "NOT BETWEEN 1 AND 5"),
        ("gst_cnt", "NOT BETWEEN 1 AND 98"),
        ("pay_ttl", "> chk_ttl"),
    )
)

BLANK_TEXTS = """
SELECT order_id, column_name, text = '' AS fails_untrimmed
FROM web_orders UNPIVOT (text FOR column_name IN (status, referrer_url, promo_code, guest_note))
WHERE regexp_full_match(text, ' *')
"""

BROKEN_DRAWER_RULES = """
SELECT 'cash_adds_up' AS rule_name, session_id, drawer_id
FROM drawer_sessions WHERE closing_amt != opening_amt + cash_in - cash_out
UNION ALL SELECT 'closed_after_opened', session_id, drawer_id FROM drawer_sessions WHERE closed_at <= opened_at
UNION ALL SELECT 'cash_in_covers_out', session_id, drawer_id FROM drawer_sessions WHERE cash_in < cash_out
"""

FORBIDDEN_VALUES_FOUND = """
SELECT column_name, value_field, count(*) AS num_rows FROM (
    SELECT 'tbl_name' AS column_name, tbl_name AS value_field
    FROM raw_guest_checks WHERE tbl_name IN ('TEST', 'N/A', 'DEMO')
    UNION ALL SELECT 'gst_cnt', gst_cnt::VARCHAR FROM raw_guest_checks WHERE gst_cnt IN (-1, 99)
    UNION ALL SELECT 'pay_type', pay_type FROM backoffice_checks WHERE pay_type IN ('TEST', 'void', 'owner''s tab')
) GROUP BY ALL
"""

ALL_NULL_STORE_DAYS = """
SELECT column_name, loc_ref, opn_bus_dt, count(*) AS num_rows
FROM raw_guest_checks UNPIVOT INCLUDE NULLS (cell FOR column_name IN (tbl_num, emp_num, gst_cnt))
GROUP BY ALL HAVING count(cell) = 0
"""

CONSTANT_GUEST_COUNTS = """
SELECT loc_ref, emp_num, any_value(gst_cnt) AS constant_value
FROM raw_guest_checks GROUP BY ALL HAVING count(DISTINCT gst_cnt) = 1
"""

FILL_RATES_OUT_OF_RANGE = """
SELECT column_name, loc_ref, count(cell) / count(*) AS not_null_proportion
FROM raw_guest_checks UNPIVOT INCLUDE NULLS (cell FOR column_name IN (gst_cnt, chk_emp_id, tbl_num))
GROUP BY ALL HAVING CASE column_name
    WHEN 'gst_cnt' THEN 100 * count(cell) < 95 * count(*)
    WHEN 'chk_emp_id' THEN 100 * count(cell) < 98 * count(*)
    ELSE 100 * count(cell) NOT BETWEEN 50 * count(*) AND 90 * count(*)
END
"""

STALE_WORKSTATIONS = """
WITH stations AS (
    SELECT loc_ref, ws_num, max(detail_utc) AS most_recent, TIMESTAMP '2025-01-29 12:00:00' AS threshold
    FROM raw_guest_checks GROUP BY 1, 2
)
SELECT false AS ignore_time, * FROM stations WHERE most_recent < threshold
UNION ALL
SELECT true, loc_ref, ws_num, most_recent::DATE, threshold::DATE FROM stations WHERE most_recent::DATE < threshold::DATE
"""

DUPLICATE_GRAIN_KEYS = """
SELECT guest_check_id, guest_check_line_item_id, tax_num, count(*) AS num_rows
FROM raw_guest_checks GROUP BY ALL HAVING num_rows > 1
"""

UNEQUAL_EMPLOYEE_COUNTS = """
WITH a AS (SELECT emp_num, count(DISTINCT guest_check_id) AS num_rows FROM raw_guest_checks GROUP BY 1),
b AS (SELECT emp_num, count(*) AS num_rows FROM backoffice_checks GROUP BY 1)
FROM (SELECT 'a' AS side, * FROM a UNION ALL SELECT 'b', * FROM b)
QUALIFY count(*) OVER (PARTITION BY emp_num, num_rows) = 1
"""

ORDERS_WITHOUT_CLOSED_CHECK = """
SELECT order_id, guest_check_id FROM web_orders o
WHERE status = 'completed' AND guest_check_id IS NOT NULL
    AND NOT EXISTS (FROM raw_guest_checks r WHERE r.guest_check_id = o.guest_check_id AND clsd_flag)
"""

_BOOKED_PER_DAY = (
    "SELECT loc_ref, bus_dt, count(*) AS booked FROM backoffice_checks GROUP BY ALL"
)

DAILY_COUNT_DIFFERENCES = f"""
SELECT loc_ref, bus_dt, rung AS count_a, booked AS count_b, abs(rung - booked) AS diff_count
FROM (SELECT loc_ref, opn_bus_dt, count(DISTINCT guest_check_id) FROM raw_guest_checks GROUP BY ALL)
    tills (loc_ref, bus_dt, rung)
FULL JOIN ({_BOOKED_PER_DAY}) USING (loc_ref, bus_dt)
"""

DAILY_ORDER_EXCESS = f"""
SELECT loc_ref, bus_dt, ordered AS count_our_model, booked AS count_comparison_model,
    if(ordered > booked, ordered - booked, if(ordered = booked, 1, 0)) AS row_count_delta
FROM (SELECT loc_ref, placed_at::DATE AS bus_dt, count(*) AS ordered FROM web_orders GROUP BY ALL)
FULL JOIN ({_BOOKED_PER_DAY}) USING (loc_ref, bus_dt)
"""

UNMATCHED_CHECKS = """
WITH
a AS (SELECT guest_check_id, loc_ref, opn_bus_dt AS bus_dt, emp_num, chk_ttl FROM raw_guest_checks WHERE clsd_flag),
b AS (SELECT guest_check_id, loc_ref, bus_dt, emp_num, chk_ttl FROM backoffice_checks)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
"""

OVERLAPPING_SESSIONS = """
FROM (
    SELECT unnest(['allowed', 'not_allowed', 'required']) AS gaps, drawer_id,
        opened_at AS lower_bound, closed_at AS upper_bound,
        lead(opened_at) OVER (PARTITION BY drawer_id ORDER BY opened_at NULLS FIRST, closed_at NULLS FIRST)
            AS next_lower_bound
    FROM drawer_sessions
)
WHERE (lower_bound < upper_bound) IS NOT TRUE OR upper_bound > next_lower_bound
    OR gaps = 'not_allowed' AND upper_bound < next_lower_bound OR gaps = 'required' AND upper_bound = next_lower_bound
"""

BROKEN_RECEIPT_BLOCKS = """
SELECT receipt_from AS lower_bound, receipt_to AS upper_bound,
    lead(receipt_from) OVER (ORDER BY receipt_from NULLS FIRST, receipt_to NULLS FIRST) AS next_lower_bound
FROM drawer_sessions QUALIFY (lower_bound <= upper_bound) IS NOT TRUE OR upper_bound != next_lower_bound
"""

COUNTER_BREAKS = """
SELECT drawer_id, z_num, lag(z_num) OVER (PARTITION BY drawer_id ORDER BY z_num) AS previous_z_num
FROM drawer_sessions WHERE z_num IS NOT NULL QUALIFY z_num - previous_z_num != 1
"""

CHECK_ID_BREAKS = """
SELECT guest_check_id, lag(guest_check_id) OVER (ORDER BY guest_check_id) AS previous_guest_check_id
FROM backoffice_checks QUALIFY guest_check_id - previous_guest_check_id != 1
"""

BUSINESS_DAY_BREAKS = """
SELECT drawer_id, bus_dt, lag(bus_dt) OVER (PARTITION BY drawer_id ORDER BY bus_dt) AS previous_bus_dt
FROM drawer_sessions WHERE bus_dt IS NOT NULL QUALIFY bus_dt - previous_bus_dt != 1
"""
