"""Reference SQL queries for the jobs in `nightly`."""

from tillworks.plans.shared_sql import FLAT_EXPORTS, JSON_NUMBER

MONTHLY_REVENUE_OF_EXPORTS = f"""
WITH {FLAT_EXPORTS}, versions AS (
    SELECT try_cast(chk ->> 'guestCheckId' AS BIGINT) AS id, try_cast(chk ->> 'lastUpdatedUTC' AS TIMESTAMP) AS updated,
        try_cast(chk ->> 'opnUTC' AS TIMESTAMP) AS opened, try_cast(chk ->> 'chkTtl' AS DECIMAL(18,6)) AS total
    FROM accepted_checks WHERE json_array_length(chk, '$.detailLines') > 0 AND id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST) = 1
)
SELECT year(opened)::INT AS year, month(opened)::INT AS month, count(*) AS num_guest_checks,
    sum(total)::DECIMAL(28,6) AS total_revenue
FROM (SELECT max(opened) AS opened, max(total) AS total FROM versions GROUP BY id)
WHERE opened IS NOT NULL GROUP BY ALL
"""

CHECKS_AFTER_DELIVERY = f"""
WITH {FLAT_EXPORTS}, delivered AS (
    SELECT loc_ref, cur_utc, try_cast(chk ->> 'guestCheckId' AS BIGINT) AS guest_check_id,
        try_cast(chk ->> 'lastUpdatedUTC' AS TIMESTAMP) AS last_updated_utc,
        try_cast(chk ->> 'opnUTC' AS TIMESTAMP) AS opn_utc, {JSON_NUMBER.format("chk", "$.chkTtl")} AS chk_ttl,
        try_cast(line ->> 'guestCheckLineItemId' AS BIGINT) AS guest_check_line_item_id,
        {JSON_NUMBER.format("line", "$.dspTtl")} AS dsp_ttl
    FROM (SELECT *, unnest(chk -> '$.detailLines[*]') AS line FROM accepted_checks)
), loaded AS (
    FROM delivered
    UNION ALL BY NAME
    FROM raw_guest_checks r ANTI JOIN delivered d
        ON nullif(r.loc_ref, '') IS NOT DISTINCT FROM d.loc_ref AND r.cur_utc = d.cur_utc
), lines AS (
    SELECT guest_check_id, max(COLUMNS(['opn_utc', 'chk_ttl', 'dsp_ttl']))
    FROM (FROM loaded QUALIFY rank() OVER (PARTITION BY guest_check_id ORDER BY last_updated_utc DESC NULLS LAST) = 1)
    WHERE guest_check_id IS NOT NULL GROUP BY guest_check_id, guest_check_line_item_id
)
SELECT guest_check_id, max(opn_utc) AS datetime_id, max(chk_ttl)::DECIMAL(18,6) AS check_total,
    coalesce(sum(dsp_ttl), 0)::DECIMAL(28,6) AS total_sales,
    guest_check_id NOT IN (SELECT guest_check_id FROM raw_guest_checks) AS is_new
FROM lines GROUP BY guest_check_id
"""
