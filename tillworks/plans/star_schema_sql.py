"""Reference SQL queries for the jobs in `star_schema`."""

from tillworks.plans.shared_sql import CURRENT_ROWS

STAGED_TUPLES = """
raw_datetime AS (SELECT DISTINCT opn_utc FROM raw_guest_checks WHERE opn_utc IS NOT NULL),
raw_employee AS (SELECT DISTINCT emp_num, chk_emp_id FROM raw_guest_checks WHERE emp_num IS NOT NULL),
raw_product AS (
    SELECT DISTINCT mi_num, incl_tax, prc_lvl, active_taxes, mod_flag FROM raw_guest_checks WHERE mi_num IS NOT NULL
),
raw_restaurant AS (SELECT DISTINCT loc_ref, rvc_num FROM raw_guest_checks WHERE loc_ref IS NOT NULL),
raw_table AS (SELECT DISTINCT tbl_num, tbl_name, guest_check_id FROM raw_guest_checks WHERE tbl_num IS NOT NULL),
raw_taxes AS (
    SELECT DISTINCT tax_num, guest_check_id, txbl_sls_ttl, tax_coll_ttl, tax_rate, tax_type
    FROM raw_guest_checks WHERE tax_num IS NOT NULL
)"""

MODEL_ROW_COUNTS = f"""
WITH {STAGED_TUPLES}
SELECT unnest(['raw_datetime', 'dim_datetime']) AS model, count(*) AS row_count FROM raw_datetime
UNION ALL SELECT unnest(['raw_employee', 'dim_employee']), count(*) FROM raw_employee
UNION ALL SELECT unnest(['raw_product', 'dim_product']), unnest([count(*), count(DISTINCT mi_num)]) FROM raw_product
UNION ALL SELECT unnest(['raw_restaurant', 'dim_restaurant']), unnest([count(*), count(DISTINCT [rvc_num])])
    FROM raw_restaurant
UNION ALL SELECT unnest(['raw_table', 'dim_table']), unnest([count(*), count(DISTINCT (tbl_num, tbl_name))])
    FROM raw_table
UNION ALL SELECT unnest(['raw_taxes', 'dim_tax']), unnest([count(*), count(DISTINCT tax_num)]) FROM raw_taxes
UNION ALL SELECT 'fct_guest_checks', count(DISTINCT guest_check_id) FROM raw_guest_checks
"""

STAGED_PRODUCTS = f"""
WITH {STAGED_TUPLES}
SELECT mi_num AS product_id, incl_tax AS price_including_tax, prc_lvl AS price_level, active_taxes,
    mod_flag AS is_modified, 'Product Name Placeholder' AS name, 'Category Placeholder' AS category
FROM raw_product
"""

STAGED_RESTAURANTS = f"""
WITH {STAGED_TUPLES}
SELECT loc_ref AS region_id, rvc_num AS restaurant_id, 'Region Placeholder' AS region, 'City Placeholder' AS city,
    'Restaurant Name Placeholder' AS name
FROM raw_restaurant
"""

STAGED_TABLES = f"""
WITH {STAGED_TUPLES}
SELECT tbl_num AS table_number, tbl_name AS table_name, guest_check_id FROM raw_table
"""

STAGED_TAXES = f"""
WITH {STAGED_TUPLES}
SELECT tax_num AS tax_id, guest_check_id, txbl_sls_ttl AS taxable_sales_total, tax_coll_ttl AS tax_collected,
    tax_rate, tax_type
FROM raw_taxes
"""

STAGED_LINES = """
SELECT DISTINCT guest_check_id, guest_check_line_item_id, mi_num AS product_id, emp_num AS employee_id,
    dsp_qty AS quantity, dsp_ttl AS sales
FROM raw_guest_checks
"""

TIME_DIMENSION = f"""
WITH {STAGED_TUPLES}
SELECT opn_utc AS datetime_id, opn_utc::DATE AS date, year(opn_utc)::INT AS year, month(opn_utc)::INT AS month,
    day(opn_utc)::INT AS day, hour(opn_utc)::INT AS hour, minute(opn_utc)::INT AS minute,
    isodow(opn_utc) > 5 AS is_weekend
FROM raw_datetime
"""

EMPLOYEE_DIMENSION = f"""
WITH {STAGED_TUPLES}
SELECT emp_num AS employee_id, chk_emp_id AS check_employee_id,
    'Employee Name Placeholder' AS name, 'Position Placeholder' AS position
FROM raw_employee
"""

PRODUCT_DIMENSION = f"""
WITH {STAGED_TUPLES}
SELECT mi_num AS product_id, 'Product Name Placeholder' AS name, 'Category Placeholder' AS category,
    avg(incl_tax) AS avg_price_including_tax, max(prc_lvl) AS max_price_level, max(active_taxes) AS active_taxes,
    bool_or(mod_flag) AS is_modified
FROM raw_product GROUP BY mi_num
"""

RESTAURANT_DIMENSION = f"""
WITH {STAGED_TUPLES}
SELECT rvc_num AS restaurant_id, 'Region Placeholder' AS region, 'City Placeholder' AS city,
    'Restaurant Name Placeholder' AS name
FROM raw_restaurant GROUP BY rvc_num
"""

TABLE_DIMENSION = f"""
WITH {STAGED_TUPLES}
SELECT tbl_num AS table_id, tbl_name AS table_name, max(guest_check_id) AS latest_guest_check_id
FROM raw_table GROUP BY ALL
"""

TAX_DIMENSION = f"""
WITH {STAGED_TUPLES}
SELECT tax_num AS tax_id, avg(tax_rate) AS avg_tax_rate, sum(txbl_sls_ttl)::DECIMAL(28,6) AS total_taxable_sales,
    sum(tax_coll_ttl)::DECIMAL(28,6) AS total_tax_collected, max(tax_type) AS tax_type
FROM raw_taxes GROUP BY ALL
"""

CHECK_FACT = f"""
WITH {CURRENT_ROWS}, tax_totals AS (
    SELECT guest_check_id, min(tax_num) AS tax_id, sum(tax_coll_ttl) AS collected FROM taxes GROUP BY 1
)
SELECT guest_check_id, opn_utc AS datetime_id,
    if(rvc_num IN (SELECT rvc_num FROM raw_guest_checks WHERE loc_ref IS NOT NULL), rvc_num, NULL) AS restaurant_id,
    emp_num AS employee_id, tax_id, tbl_num AS table_id, gst_cnt AS guest_count, chk_ttl AS check_total,
    quantity::DECIMAL(28,6) AS total_quantity, sales::DECIMAL(28,6) AS total_sales,
    coalesce(collected, 0)::DECIMAL(28,6) AS total_taxes, coalesce(dsc_ttl, 0) AS discount_total
FROM checks JOIN line_totals USING (guest_check_id) LEFT JOIN tax_totals USING (guest_check_id)
"""

ENRICHED_CHECKS = f"""
WITH employees AS (
    SELECT employee_id, min(check_employee_id) AS check_employee_id, position FROM ({EMPLOYEE_DIMENSION}) GROUP BY ALL
), seats AS (
    WITH {CURRENT_ROWS} SELECT guest_check_id, tbl_name FROM checks
)
SELECT fact.*, date, hour, is_weekend, if(fact.table_id IS NULL, NULL, tbl_name) AS table_name,
    name AS restaurant_name, check_employee_id, position, avg_tax_rate, latest_guest_check_id AS latest_check_at_table
FROM ({CHECK_FACT}) fact
LEFT JOIN ({TIME_DIMENSION}) USING (datetime_id)
LEFT JOIN ({RESTAURANT_DIMENSION}) USING (restaurant_id)
LEFT JOIN employees USING (employee_id)
LEFT JOIN ({TAX_DIMENSION}) USING (tax_id)
JOIN seats USING (guest_check_id)
LEFT JOIN ({TABLE_DIMENSION}) t ON t.table_id = fact.table_id AND t.table_name IS NOT DISTINCT FROM tbl_name
"""

LINE_FACT = f"""
WITH {CURRENT_ROWS}
SELECT guest_check_id, l.guest_check_line_item_id, opn_utc AS datetime_id, emp_num AS employee_id,
    l.mi_num AS product_id, l.dsp_qty AS quantity, l.dsp_ttl AS sales
FROM checks JOIN lines l USING (guest_check_id)
"""

TAX_BRIDGE = f"""
WITH {CURRENT_ROWS}
SELECT guest_check_id, tax_num AS tax_id, txbl_sls_ttl AS taxable_sales_total, tax_coll_ttl AS tax_collected,
    tax_rate, tax_type
FROM taxes
"""

TOP_PRODUCTS = f"""
WITH {CURRENT_ROWS}
SELECT mi_num AS product_id, 'Product Name Placeholder' AS product_name, 'Category Placeholder' AS product_category,
    coalesce(sum(dsp_qty), 0)::DECIMAL(28,6) AS total_quantity_sold,
    coalesce(sum(dsp_ttl), 0)::DECIMAL(28,6) AS total_sales_revenue
FROM lines WHERE mi_num IS NOT NULL GROUP BY mi_num ORDER BY total_quantity_sold DESC, mi_num LIMIT 10
"""

TOP_EMPLOYEES = f"""
WITH {CURRENT_ROWS}
SELECT 'Position Placeholder' AS position, emp_num AS employee_id, count(*) AS total_guest_checks,
    sum(sales)::DECIMAL(28,6) AS total_revenue
FROM checks JOIN line_totals USING (guest_check_id)
WHERE emp_num IS NOT NULL GROUP BY emp_num ORDER BY total_revenue DESC, emp_num LIMIT 10
"""

MONTHLY_REVENUE = f"""
WITH {CURRENT_ROWS}
SELECT year(opn_utc)::INT AS year, month(opn_utc)::INT AS month, count(*) AS num_guest_checks,
    sum(chk_ttl)::DECIMAL(28,6) AS total_revenue
FROM checks WHERE opn_utc IS NOT NULL GROUP BY ALL
"""

REGIONAL_REVENUE = f"""
WITH {CURRENT_ROWS}
SELECT region, count(*) AS num_guest_checks, sum(quantity)::DECIMAL(28,6) AS total_items_sold,
    coalesce(sum(chk_ttl), 0)::DECIMAL(28,6) AS total_revenue
FROM checks JOIN line_totals USING (guest_check_id) LEFT JOIN stores USING (loc_ref) GROUP BY ALL
"""

CHECK_VERSIONS = """
WITH loaded AS (
    SELECT guest_check_id, last_updated_utc, 'warehouse' AS source, max(COLUMNS(['loc_ref', 'clsd_flag', 'chk_ttl']))
    FROM raw_guest_checks GROUP BY 1, 2
), fed AS (
    SELECT guest_check_id, last_updated_utc, 'feed' AS source, loc_ref, clsd_flag, chk_ttl
    FROM check_updates ANTI JOIN loaded USING (guest_check_id, last_updated_utc)
    QUALIFY row_number() OVER (PARTITION BY guest_check_id, last_updated_utc ORDER BY update_id DESC) = 1
)
SELECT guest_check_id, last_updated_utc AS valid_from, lead(last_updated_utc) OVER in_time AS valid_to,
    row_number() OVER in_time AS version_no, source, loc_ref, clsd_flag, chk_ttl,
    chk_ttl::DECIMAL(27,6) - lag(chk_ttl) OVER in_time AS total_change,
    coalesce(bool_or(clsd_flag) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS after_close
FROM (FROM loaded UNION ALL BY NAME FROM fed) WINDOW in_time AS (PARTITION BY guest_check_id ORDER BY last_updated_utc)
"""

DECLARED_MODELS_FOUND = f"""
SELECT model, declared AS "materialized", table_type, if(table_type IS NULL, 'fail', 'pass') AS table_exists,
    if(table_type IS NULL, NULL, row_count) AS row_count
FROM ({MODEL_ROW_COUNTS}) JOIN (
    VALUES ('raw_taxes', 'view', 'view'), ('raw_product', 'inline', NULL), ('raw_table', 'table', NULL),
        ('dim_tax', 'table', 'table'), ('dim_product', 'table', 'table'), ('dim_table', 'table', 'table')
) AS kept(model, declared, table_type) USING (model)
"""

PERSONS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT chk_emp_num AS number, chk_emp_id AS id FROM raw_guest_checks WHERE chk_emp_num IS NOT NULL
), reachable AS (
    SELECT number AS origin, number FROM links
    UNION
    SELECT origin, b.number FROM reachable JOIN links a USING (number) JOIN links b ON a.id = b.id
)
SELECT origin AS chk_emp_num, min(number) AS person_key, count(DISTINCT number) AS num_numbers,
    count(DISTINCT id) AS num_record_ids
FROM reachable JOIN links USING (number) GROUP BY 1
"""
