"""Reference SQL for the expected output of the jobs in `gold`."""

from tillworks.plans.shared_sql import LATEST_VALID_RECORDS, CURRENT_ROWS, JSON_NUMBER
from tillworks.sources.responses import (
    CASH_MANAGEMENT,
    CHARGEBACKS,
    ENDPOINTS,
    GUEST_CHECKS,
    INVOICES,
    TRANSACTIONS,
)

FISCAL_INVOICES = f"""
WITH {LATEST_VALID_RECORDS}
SELECT store_id, bus_dt, year(bus_dt)::INT AS year, month(bus_dt)::INT AS month,
    try_cast(record ->> 'invoiceId' AS BIGINT) AS invoice_id,
    try_cast(record ->> 'guestCheckId' AS BIGINT) AS guest_check_id,
    try_cast(record ->> 'issuedUTC' AS TIMESTAMP) AS issued_utc, record ->> 'status' AS status,
    try_cast(record ->> '$.totals.gross' AS DECIMAL(18,6)) AS gross,
    try_cast(record ->> '$.totals.tax' AS DECIMAL(18,6)) AS tax, record ->> '$.buyer.address.city' AS buyer_city
FROM records WHERE endpoint = '/bi/getFiscalInvoice'
"""

STORE_REVENUE = f"""
WITH {CURRENT_ROWS}
SELECT loc_ref, year(opn_bus_dt)::INT AS year, month(opn_bus_dt)::INT AS month, count(*) AS num_guest_checks,
    coalesce(sum(gst_cnt), 0)::BIGINT AS guests, coalesce(sum(chk_ttl), 0)::DECIMAL(28,6) AS revenue,
    coalesce(sum(dsc_ttl), 0)::DECIMAL(28,6) AS discounts, coalesce(sum(pay_ttl), 0)::DECIMAL(28,6) AS paid
FROM checks GROUP BY ALL
"""


def _daily_sum_sql(
    endpoint: str, json_path: str, objects: str = "record", where: str = "true"
) -> str:
    request_filter = (
        f"endpoint = '{endpoint}' AND store_id = days.store_id AND bus_dt = days.bus_dt"
    )
    items_sql = (
        f"SELECT {objects} AS item FROM records WHERE {request_filter} AND {where}"
    )
    total_sql = f"SELECT coalesce(sum({JSON_NUMBER.format('item', json_path)}), 0) FROM ({items_sql})"
    return (
        f"if(list_contains(arrived, '{endpoint}'), ({total_sql}), NULL)::DECIMAL(28,6)"
    )


DAILY_CLOSES = f"""
WITH {LATEST_VALID_RECORDS}, pages AS (
    SELECT endpoint, store_id, bus_dt, page_token, count(elements) > 0 AS is_good
    FROM responses WHERE endpoint IN {ENDPOINTS} GROUP BY ALL
), days AS (
    SELECT store_id, bus_dt, list(DISTINCT endpoint) FILTER (is_good) AS arrived,
        count(*) FILTER (NOT is_good) AS failed
    FROM pages GROUP BY ALL
)
SELECT store_id, bus_dt,
    {_daily_sum_sql(GUEST_CHECKS, "$.chkTtl", objects="unnest(record -> '$.guestChecks[*]')")} AS sales,
    {_daily_sum_sql(INVOICES, "$.totals.gross", where="(record ->> 'status') = 'issued'")} AS invoiced,
    {_daily_sum_sql(TRANSACTIONS, "$.payment.amount")} AS paid,
    {_daily_sum_sql(CHARGEBACKS, "$.amount")} AS charged_back,
    {_daily_sum_sql(CASH_MANAGEMENT, "$.drawer.counted.opening")} AS cash_opening,
    {_daily_sum_sql(CASH_MANAGEMENT, "$.drawer.counted.closing")} AS cash_closing,
    {_daily_sum_sql(CASH_MANAGEMENT, "$.amount", objects="unnest(record -> '$.movements[*]')")} AS cash_moved,
    failed AS failed_pages, failed = 0 AND len(arrived) = 5 AS is_complete
FROM days
"""
