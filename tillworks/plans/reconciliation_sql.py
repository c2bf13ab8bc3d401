"""Reference SQL queries for the jobs in `reconciliation`."""

from tillworks.plans.gold_sql import FISCAL_INVOICES
from tillworks.plans.shared_sql import LATEST_VALID_RECORDS, CURRENT_ROWS

UNBALANCED_CHECKS = f"""
WITH {CURRENT_ROWS}
SELECT guest_check_id, loc_ref, chk_ttl, sales::DECIMAL(28,6) AS lines_total,
    (coalesce(chk_ttl, 0) - sales)::DECIMAL(28,6) AS lines_gap,
    (coalesce(chk_ttl, 0) - coalesce(pay_ttl, 0) - coalesce(bal_due_ttl, 0))::DECIMAL(28,6) AS payment_gap
FROM checks JOIN line_totals USING (guest_check_id) WHERE abs(lines_gap) > 0.01 OR abs(payment_gap) > 0.01
"""

INVOICE_FINDINGS = f"""
WITH {CURRENT_ROWS}, issued AS (
    SELECT guest_check_id, count(*) AS invoices, sum(gross)::DECIMAL(28,6) AS invoiced
    FROM ({FISCAL_INVOICES}) WHERE status = 'issued' AND guest_check_id IS NOT NULL GROUP BY 1
)
SELECT guest_check_id, CASE
        WHEN clsd_flag IS NULL THEN 'no_check' WHEN invoices IS NULL THEN 'no_invoice'
        WHEN invoices > 1 THEN 'several_invoices' WHEN invoiced IS DISTINCT FROM chk_ttl THEN 'amount_differs'
    END AS finding, coalesce(invoices, 0) AS num_invoices, invoiced, chk_ttl
FROM issued FULL JOIN (FROM checks WHERE clsd_flag) USING (guest_check_id) WHERE finding IS NOT NULL
"""

PAYMENT_FINDINGS = f"""
WITH {LATEST_VALID_RECORDS}, {CURRENT_ROWS}, payments AS (
    SELECT try_cast(record ->> 'guestCheckId' AS BIGINT) AS guest_check_id, count(*) AS num_transactions,
        sum(try_cast(record ->> '$.payment.amount' AS DECIMAL(18,6)))::DECIMAL(28,6) AS transacted,
        bool_and((record ->> 'settled') IS NOT DISTINCT FROM 'true') AS all_settled
    FROM records WHERE endpoint = '/trans/getTransactions' AND guest_check_id IS NOT NULL GROUP BY 1
), fetched AS (
    SELECT store_id, bus_dt AS day, count(DISTINCT page_token) AS requested,
        count(DISTINCT page_token) FILTER (elements IS NOT NULL) AS arrived
    FROM responses WHERE endpoint = '/trans/getTransactions' GROUP BY ALL
)
SELECT guest_check_id, CASE
        WHEN last_updated_utc IS NULL THEN 'no_check'
        WHEN payments.num_transactions IS NULL
            THEN if(clsd_flag AND pay_ttl != 0, if(requested = arrived, 'no_transaction', 'not_fetched'), NULL)
        WHEN transacted IS DISTINCT FROM pay_ttl THEN 'amount_differs' WHEN NOT all_settled THEN 'unsettled'
    END AS finding, coalesce(payments.num_transactions, 0) AS num_transactions, transacted, pay_ttl
FROM payments FULL JOIN checks USING (guest_check_id) LEFT JOIN fetched ON store_id = loc_ref AND day = opn_bus_dt
WHERE finding IS NOT NULL
"""

CHARGEBACK_RATES = f"""
WITH {LATEST_VALID_RECORDS}, amounts AS (
    SELECT store_id, bus_dt, endpoint = '/trans/getTransactions' AS is_payment,
        try_cast(record ->> if(is_payment, '$.payment.amount', '$.amount') AS DECIMAL(18,6)) AS amount
    FROM records WHERE endpoint IN ('/trans/getTransactions', '/org/getChargeBack')
)
SELECT store_id, year(bus_dt)::INT AS year, month(bus_dt)::INT AS month,
    count(*) FILTER (is_payment) AS num_transactions,
    coalesce(sum(amount) FILTER (is_payment), 0)::DECIMAL(28,6) AS paid,
    count(*) FILTER (NOT is_payment) AS num_chargebacks,
    coalesce(sum(amount) FILTER (NOT is_payment), 0)::DECIMAL(28,6) AS charged_back,
    charged_back::DOUBLE / nullif(paid, 0)::DOUBLE AS chargeback_rate
FROM amounts GROUP BY 1, 2, 3
"""
