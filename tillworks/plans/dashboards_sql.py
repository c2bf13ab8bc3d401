"""Reference SQL for the expected output of the jobs in `dashboards`."""

from tillworks.plans.shared_sql import CURRENT_ROWS, LATEST_UPDATES

HOURLY_SALES = f"""
WITH {CURRENT_ROWS}
SELECT loc_ref, isodow(opn_utc) > 5 AS is_weekend, hour(opn_utc)::INT AS hour, count(*) AS num_guest_checks,
    sum(chk_ttl)::DECIMAL(28,6) AS total_revenue, avg(chk_ttl) AS avg_check_total
FROM checks WHERE opn_utc IS NOT NULL GROUP BY ALL
"""

LINE_TYPE_TOTALS = f"""
WITH {LATEST_UPDATES}, lines AS (
    SELECT guest_check_id, loc_ref, unnest(detail_lines, max_depth := 2) FROM winners
), entries (guest_check_id, loc_ref, line_type, label, amount) AS (
    SELECT guest_check_id, loc_ref, 'menu_item', NULL, dsp_ttl FROM lines WHERE menu_item IS NOT NULL
    UNION ALL SELECT guest_check_id, loc_ref, 'discount', discount.reason, discount.amount
        FROM lines WHERE discount IS NOT NULL
    UNION ALL SELECT guest_check_id, loc_ref, 'service_charge', service_charge.charge_id::VARCHAR, service_charge.amount
        FROM lines WHERE service_charge IS NOT NULL
    UNION ALL SELECT guest_check_id, loc_ref, 'tender_media', tender_media.media_type, tender_media.amount
        FROM lines WHERE tender_media IS NOT NULL
    UNION ALL SELECT guest_check_id, loc_ref, 'error_code', error_code.code::VARCHAR, NULL
        FROM lines WHERE error_code IS NOT NULL
)
SELECT loc_ref, line_type, label, count(*) AS num_entries, count(DISTINCT guest_check_id) AS num_checks,
    sum(amount)::DECIMAL(28,6) AS amount
FROM entries GROUP BY ALL
"""

DAILY_SALES = f"""
WITH {CURRENT_ROWS}, days AS (
    SELECT loc_ref, unnest(range(DATE '2024-01-01', DATE '2025-02-01', INTERVAL 1 DAY))::DATE AS date_day FROM stores
)
SELECT d.loc_ref, date_day, count(guest_check_id) AS num_guest_checks,
    coalesce(sum(chk_ttl), 0)::DECIMAL(28,6) AS revenue
FROM days d LEFT JOIN checks c ON c.loc_ref = d.loc_ref AND opn_bus_dt = date_day GROUP BY ALL
"""

TABLE_USAGE = """
SELECT s.loc_ref, generated_number, count(DISTINCT guest_check_id) AS num_checks
FROM (SELECT loc_ref, unnest(range(1, 61)) AS generated_number FROM stores) s
LEFT JOIN raw_guest_checks r ON r.loc_ref = s.loc_ref AND tbl_num = generated_number GROUP BY ALL
"""

CHECK_TOTAL_HISTOGRAM = """
SELECT loc_ref,
    CASE WHEN chk_ttl < 0 THEN 0 WHEN chk_ttl >= 500 THEN 11 ELSE floor(chk_ttl)::INT // 50 + 1 END AS bucket,
    count(*) AS num_rows, sum(chk_ttl)::DECIMAL(22,2) AS total
FROM backoffice_checks GROUP BY ALL
"""

MAIN_PAY_TYPES = """
SELECT loc_ref, bus_dt,
    count(*) FILTER (pay_type = 'cash') AS n_cash,
    count(*) FILTER (pay_type = 'credit card') AS n_credit_card,
    count(*) FILTER (pay_type = 'owner''s tab') AS n_owners_tab,
    count(*) FILTER (pay_type = 'cheque') AS n_cheque,
    sum(if(pay_type = 'cash', chk_ttl, 0))::DECIMAL(22,2) AS cash_ttl,
    sum(if(pay_type = 'credit card', chk_ttl, 0))::DECIMAL(22,2) AS credit_card_ttl,
    sum(if(pay_type = 'owner''s tab', chk_ttl, 0))::DECIMAL(22,2) AS owners_tab_ttl,
    sum(if(pay_type = 'cheque', chk_ttl, 0))::DECIMAL(22,2) AS cheque_ttl
FROM backoffice_checks GROUP BY ALL
"""

PAY_TYPE_CELLS = """
WITH named AS (
    SELECT loc_ref,
        regexp_replace(regexp_replace(lower('n_' || pay_type), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS name
    FROM backoffice_checks
), cells AS (
    SELECT loc_ref, unnest((SELECT list(DISTINCT name) FROM named WHERE name IS NOT NULL)) AS column_name
    FROM named GROUP BY loc_ref
)
SELECT c.loc_ref, column_name, count(name) AS num_rows
FROM cells c LEFT JOIN named n ON n.loc_ref IS NOT DISTINCT FROM c.loc_ref AND name = column_name GROUP BY ALL
"""

CHECKS_REACHING_TOTALS = """
SELECT loc_ref,
    count(DISTINCT guest_check_id) FILTER (chk_ttl >= 0) AS from_0,
    count(DISTINCT guest_check_id) FILTER (chk_ttl >= 100) AS from_100,
    count(DISTINCT guest_check_id) FILTER (chk_ttl >= 250) AS from_250,
    count(DISTINCT guest_check_id) FILTER (chk_ttl >= 1000) AS from_1000
FROM raw_guest_checks GROUP BY ALL
"""

PRODUCT_PAIRS = f"""
WITH {CURRENT_ROWS}, bought AS (
    SELECT guest_check_id, mi_num, count(*) OVER (PARTITION BY mi_num) AS alone
    FROM lines WHERE mi_num IS NOT NULL GROUP BY 1, 2 HAVING sum(dsp_qty) > 0
), baskets AS (SELECT count(DISTINCT guest_check_id)::DOUBLE AS n FROM bought)
SELECT a.mi_num AS product_a, b.mi_num AS product_b, count(*) AS num_checks, a.alone AS checks_a, b.alone AS checks_b,
    count(*) / n AS support, count(*) * n / (a.alone * b.alone) AS lift
FROM bought a JOIN bought b ON a.guest_check_id = b.guest_check_id AND a.mi_num < b.mi_num, baskets
GROUP BY 1, 2, 4, 5, n
"""
