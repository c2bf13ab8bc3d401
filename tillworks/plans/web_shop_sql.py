"""Reference SQL queries for the jobs in `web_shop`."""

from tillworks.plans.shared_sql import CURRENT_ROWS

_HOST = "regexp_extract({}.replace('android-app://', '').replace('http://', '').replace('https://', ''), '^[^/?]*')"
_PARAMETER = "nullif(regexp_extract({0}, '(?s){1}=(.*?)(&|{1}=|$)', 1), '')"
_VALID_POINTS = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(dest_lat) <= 90 AND abs(dest_lon) <= 180"
_MILES = """7922 * asin(least(1, sqrt(
    sin(radians(dest_lat - latitude) / 2) ** 2
    + sin(radians(dest_lon - longitude) / 2) ** 2 * cos(radians(latitude)) * cos(radians(dest_lat))
)))"""

CLEAN_ORDERS = """
SELECT COLUMNS('(.*)') AS 'web_\\1' FROM (
    SELECT * EXCLUDE (landing_url, dest_lat, dest_lon) REPLACE (
        nullif(loc_ref, '') AS loc_ref, nullif(status, '') AS status, nullif(referrer_url, '') AS referrer_url,
        nullif(promo_code, '') AS promo_code, nullif(guest_note, '') AS guest_note
    )
    FROM web_orders
)
"""

ORDER_FIELDS = """
FROM (
    SELECT order_id, placed_at,
        COLUMNS(* EXCLUDE (order_id, placed_at, landing_url, referrer_url, dest_lat, dest_lon, guest_note))::VARCHAR
    FROM web_orders
) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (order_id, placed_at))))
"""

ORDER_AMOUNTS = """
SELECT order_id,
    (coalesce(chk_ttl, 0) + coalesce(delivery_fee, 0) + coalesce(tip_amt, 0))::DECIMAL(14,2) AS gross_amt,
    (coalesce(chk_ttl, 0) - coalesce(voucher_amt, 0) - coalesce(delivery_fee, 0))::DECIMAL(14,2) AS net_amt,
    chk_ttl::DOUBLE / nullif(gst_cnt, 0) AS per_guest, tip_amt::DOUBLE / nullif(delivery_fee, 0) AS tip_to_fee
FROM web_orders
"""

DELIVERY_DISTANCES = f"""
SELECT order_id, CASE WHEN {_VALID_POINTS} THEN {_MILES} END AS distance_mi, distance_mi * 1.60934 AS distance_km
FROM web_orders LEFT JOIN stores USING (loc_ref)
"""

NEAREST_STORES = f"""
SELECT order_id, s.loc_ref AS nearest_loc_ref, {_MILES} * 1.60934 AS distance_km,
    s.loc_ref IS NOT DISTINCT FROM o.loc_ref AS is_own_store
FROM web_orders o JOIN stores s ON closed_on IS NULL OR closed_on > placed_at::DATE WHERE {_VALID_POINTS}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY distance_km, s.loc_ref) = 1
"""

URL_PARTS = f"""
WITH urls AS (
    SELECT order_id, unnest(['landing', 'referrer']) AS url_kind, unnest([landing_url, referrer_url]) AS url
    FROM web_orders
)
SELECT order_id, url_kind, {_HOST.format("url")} AS host,
    CASE
        WHEN contains(rest, '/') THEN string_split(rest[strpos(rest, '/') + 1:], '?')[1]
        WHEN contains(rest, '?') THEN '' ELSE rest
    END AS path,
    {_PARAMETER.format("url", "utm_source")} AS utm_source, {_PARAMETER.format("url", "utm_medium")} AS utm_medium
FROM (SELECT *, url.replace('http://', '').replace('https://', '') AS rest FROM urls)
"""

CAMPAIGN_REVENUE = f"""
WITH {CURRENT_ROWS}
SELECT {_PARAMETER.format("landing_url", "utm_source")} AS utm_source, {_HOST.format("referrer_url")} AS referrer_host,
    count(*) AS num_orders, count(*) FILTER (status = 'completed') AS num_completed,
    num_completed / num_orders AS conversion,
    coalesce(sum(c.chk_ttl) FILTER (status = 'completed'), 0)::DECIMAL(28,6) AS revenue
FROM web_orders LEFT JOIN checks c USING (guest_check_id) GROUP BY 1, 2
"""

PROMOTION_SLUGS = """
WITH codes AS (
    SELECT promo_code, count(*) AS num_orders,
        regexp_replace(regexp_replace(lower(promo_code), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS plain
    FROM web_orders WHERE promo_code IS NOT NULL GROUP BY 1
)
SELECT promo_code, if(plain[1] BETWEEN '0' AND '9', '_', '') || plain AS slug, num_orders,
    count(*) OVER (PARTITION BY slug) AS codes_with_slug
FROM codes
"""
