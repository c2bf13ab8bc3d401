"""Reference SQL for the expected output of the jobs in `gates`."""

from tillworks.plans import star_schema_sql as star

REQUIRED_COLUMNS = """
WITH required AS (
    SELECT column_name, if(column_name IN (
        'cur_utc', 'loc_ref', 'guest_check_id', 'tax_num', 'guest_check_line_item_id', 'mi_num'
    ), 'fail', 'warn') AS severity
    FROM (DESCRIBE raw_guest_checks)
    WHERE column_name NOT IN ('agg_qty', 'discount', 'service_charge', 'tender_media', 'error_code')
)
SELECT 'raw_guest_checks' AS table_name, *, 'pass' AS outcome FROM required
UNION ALL
SELECT 'backoffice_checks', *,
    if(column_name IN (SELECT column_name FROM (DESCRIBE backoffice_checks)), 'pass', severity)
FROM required
"""

_UNIQUENESS = "uniqueness", "100 * count(DISTINCT {0}) / nullif(count({0}), 0)"
_MISSING = (
    "missing_percent",
    "100 * count(*) FILTER ({0} IS NULL) / nullif(count(*), 0)",
)
_STAGING_RULES = (
    ("raw_datetime", "opn_utc", *_UNIQUENESS, "= 100"),
    ("raw_datetime", "opn_utc", "min", "year(min({0}))", ">= 2000"),
    ("raw_employee", "emp_num", *_UNIQUENESS, "= 100"),
    ("raw_employee", "chk_emp_id", *_MISSING, "< 10"),
    ("raw_product", "mi_num", *_UNIQUENESS, "= 100"),
    ("raw_product", "active_taxes", *_MISSING, "< 10"),
    ("raw_product", "incl_tax", "min", "min({0})", "> 0"),
    ("raw_restaurant", "rvc_num", *_UNIQUENESS, "= 100"),
    ("raw_restaurant", "rvc_num", *_MISSING, "= 0"),
    ("raw_table", "tbl_num", *_UNIQUENESS, "= 100"),
    ("raw_table", "tbl_name", *_MISSING, "< 10"),
    ("raw_taxes", "tax_num", *_UNIQUENESS, "= 100"),
    ("raw_taxes", "tax_rate", "min", "min({0})", "> 0"),
    ("raw_taxes", "tax_rate", "max", "max({0})", "<= 100"),
    ("raw_taxes", "txbl_sls_ttl", "min", "min({0})", ">= 0"),
    ("raw_taxes", "tax_coll_ttl", "min", "min({0})", ">= 0"),
)
STAGING_OUTCOMES = f"WITH {star.STAGED_TUPLES}\n" + "\nUNION ALL ".join(
    f"SELECT '{model}' AS model, '{column}' AS source_column, '{metric}' AS metric,"
    f" ({formula.format(column)})::DOUBLE AS observed, coalesce(observed {threshold}, false) AS passed FROM {model}"
    for model, column, metric, formula, threshold in _STAGING_RULES
)

DIMENSION_VIOLATIONS = f"""
WITH times AS ({star.TIME_DIMENSION}), employees AS ({star.EMPLOYEE_DIMENSION}),
products AS ({star.PRODUCT_DIMENSION}), restaurants AS ({star.RESTAURANT_DIMENSION}),
seating AS ({star.TABLE_DIMENSION}), rates AS ({star.TAX_DIMENSION}),
found (model, check_name, violations) AS (
    SELECT 'dim_datetime', 'row_count', (count(*) = 0)::BIGINT FROM times
    UNION ALL SELECT 'dim_employee', 'row_count', count(*) = 0 FROM employees
    UNION ALL SELECT 'dim_product', 'row_count', count(*) = 0 FROM products
    UNION ALL SELECT 'dim_restaurant', 'row_count', count(*) = 0 FROM restaurants
    UNION ALL SELECT 'dim_table', 'row_count', count(*) = 0 FROM seating
    UNION ALL SELECT 'dim_tax', 'row_count', count(*) = 0 FROM rates
    UNION ALL SELECT 'dim_datetime', 'freshness', count(*) = 0 FROM times WHERE datetime_id >= '2025-01-25 12:00:00'
    UNION ALL SELECT 'dim_datetime', 'year', count(*) FROM times WHERE year < 2000
    UNION ALL SELECT 'dim_employee', 'duplicates', count(*)
        FROM (SELECT 1 FROM employees GROUP BY employee_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_table', 'duplicates', count(*)
        FROM (SELECT 1 FROM seating GROUP BY table_id HAVING count(*) > 1)
    UNION ALL SELECT 'dim_table', 'missing_name', count(*) FROM seating WHERE table_name IS NULL
    UNION ALL SELECT 'dim_product', 'price', count(*) FROM products WHERE avg_price_including_tax < 0
    UNION ALL SELECT 'dim_product', 'price_level', count(*) FROM products WHERE max_price_level NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'dim_tax', 'rate', count(*) FROM rates WHERE avg_tax_rate NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'dim_tax', 'missing_rate', count(*) FROM rates WHERE avg_tax_rate IS NULL
    UNION ALL SELECT 'dim_tax', 'taxable', count(*) FROM rates WHERE total_taxable_sales < 0
    UNION ALL SELECT 'dim_tax', 'collected', count(*) FROM rates WHERE total_tax_collected < 0
)
SELECT *, violations = 0 AS passed FROM found
"""

REPORT_OUTCOMES = f"""
WITH found (model, metric, observed) AS (
    SELECT 'fct_guest_checks',
        unnest(['row_count', 'avg_check_total', 'sum_quantity', 'sum_sales', 'valid_percent', 'age_days']),
        unnest([
            count(*), avg(check_total), sum(total_quantity), sum(total_sales),
            100 * count(check_total) / nullif(count(*), 0),
            epoch(TIMESTAMP '2025-02-01 12:00:00' - max(datetime_id)) / 86400
        ])
    FROM ({star.CHECK_FACT})
    UNION ALL
    SELECT 'report_year_guest_checks', unnest(['row_count', 'min_checks', 'sum_revenue', 'distinct_years']),
        unnest([count(*), min(num_guest_checks), sum(total_revenue), count(DISTINCT year)])
    FROM ({star.MONTHLY_REVENUE})
    UNION ALL
    SELECT 'report_employee_guest_checks', unnest(['row_count', 'sum_revenue']), unnest([count(*), sum(total_revenue)])
    FROM ({star.TOP_EMPLOYEES})
    UNION ALL
    SELECT 'report_product_guest_checks', 'row_count', count(*) FROM ({star.TOP_PRODUCTS})
)
SELECT *, CASE metric
    WHEN 'valid_percent' THEN if(observed = 100, 'pass', 'fail')
    WHEN 'age_days' THEN if(observed <= 2, 'pass', if(observed <= 5, 'warn', 'fail'))
    ELSE if(observed > 0, 'pass', 'fail')
END AS outcome
FROM found
"""

REGION_OUTCOMES = f"""
SELECT *, if(observed > 0, 'pass', 'fail') AS outcome FROM (
    SELECT 'report_region_guest_checks' AS model,
        unnest(['row_count', 'min_checks', 'sum_items', 'sum_revenue', 'distinct_regions']) AS metric,
        unnest([
            count(*), min(num_guest_checks), sum(total_items_sold), sum(total_revenue), count(DISTINCT region)
        ])::DOUBLE AS observed
    FROM ({star.REGIONAL_REVENUE})
)
"""

STORE_FRESHNESS = """
SELECT loc_ref, max(opn_utc) AS latest_opened,
    epoch(TIMESTAMP '2025-02-01 12:00:00' - latest_opened) / 86400 AS age_days,
    CASE WHEN age_days IS NULL OR age_days > 5 THEN 'fail' WHEN age_days > 2 THEN 'warn' ELSE 'pass' END AS outcome
FROM raw_guest_checks GROUP BY loc_ref
"""

COLUMN_PROFILE = """
WITH cells AS (
    SELECT column_name, text, if(column_type SIMILAR TO 'BIGINT|DECIMAL.*', text, NULL)::DECIMAL(28,6) AS number,
        count(*) OVER (PARTITION BY column_name, text) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_guest_checks) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE raw_guest_checks) USING (column_name)
)
SELECT column_name, count(copies) AS row_count, count(copies) - count(text) AS missing_count,
    count(DISTINCT text) AS distinct_count, count(DISTINCT text) FILTER (copies > 1) AS duplicate_count,
    count(text) FILTER (copies = 1) AS unique_count, min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value,
    avg(number) AS avg_value, sum(number)::DOUBLE AS sum_value
FROM (DESCRIBE raw_guest_checks) LEFT JOIN cells USING (column_name) GROUP BY 1
"""

COLUMN_DIFFERENCES = """
WITH described AS (
    SELECT 'a' AS side, * FROM (DESCRIBE raw_guest_checks) UNION ALL SELECT 'b', * FROM (DESCRIBE backoffice_checks)
), families AS (
    SELECT side, upper(column_name) AS column_name, CASE
        WHEN column_type LIKE '%INT%' THEN 'int' WHEN column_type SIMILAR TO 'DECIMAL.*|DOUBLE|FLOAT' THEN 'decimal'
        WHEN column_type = 'VARCHAR' THEN 'string' ELSE lower(column_type)
    END AS family
    FROM described
)
SELECT column_name, max(family) FILTER (side = 'a') AS type_a, max(family) FILTER (side = 'b') AS type_b,
    CASE WHEN type_b IS NULL THEN 'only_a' WHEN type_a IS NULL THEN 'only_b' ELSE 'type_differs' END AS finding
FROM families GROUP BY 1 HAVING type_a IS DISTINCT FROM type_b
"""
