"""Plain SQL equivalents of the streaming `jobs` output tables after all available input is processed."""

from tillworks.plans.shared_sql import FLAT_EXPORTS, LATEST_UPDATES

FLAT_EXPORT_ROWS = f"""
WITH {FLAT_EXPORTS}
SELECT export_id, cur_utc, loc_ref, guest_check_id,
    try_cast(line ->> 'guestCheckLineItemId' AS BIGINT) AS guest_check_line_item_id,
    try_cast(line ->> '$.menuItem.miNum' AS BIGINT) AS mi_num, try_cast(line ->> 'dspTtl' AS DECIMAL(18,6)) AS dsp_ttl,
    if(json_exists(tax, 'taxNum'), try_cast(tax ->> 'taxNum' AS BIGINT)::VARCHAR, 'Not Provided') AS tax_num,
    if(json_exists(tax, 'taxCollTtl'), try_cast(tax ->> 'taxCollTtl' AS DECIMAL(18,6)), 0) AS tax_coll_ttl
FROM flat
"""

CURRENT_CHECKS = f"""
WITH {LATEST_UPDATES}
SELECT guest_check_id, update_id, loc_ref, last_updated_utc, clsd_flag, chk_ttl,
    coalesce(list_sum([line.dsp_ttl FOR line IN detail_lines]), 0)::DECIMAL(28,6) AS total_sales, first_received_at
FROM winners
"""

HOURLY_REVENUE = f"""
WITH {LATEST_UPDATES}
SELECT loc_ref, date_trunc('hour', opn_utc) AS hour_start, count(*) AS num_guest_checks,
    coalesce(sum(chk_ttl), 0)::DECIMAL(28,6) AS revenue
FROM winners WHERE clsd_flag AND opn_utc IS NOT NULL GROUP BY ALL
"""

DAILY_FEED_QUALITY = """
SELECT received_at::DATE AS received_date, count(*) AS num_updates, count(*) - count(loc_ref) AS missing_store,
    count(*) - count(gst_cnt) AS missing_guests,
    count(*) FILTER (len([1 FOR tax IN taxes IF tax.tax_rate NOT BETWEEN 0 AND 100]) > 0) AS invalid_rate,
    count(*) FILTER (epoch(received_at - last_updated_utc) > 86400) AS late,
    CASE
        WHEN missing_store + invalid_rate > 0 THEN 'fail'
        WHEN missing_guests >= 0.1 * num_updates THEN 'warn'
        ELSE 'pass'
    END AS outcome
FROM (SELECT DISTINCT ON (update_id) * FROM check_updates) GROUP BY 1
"""
