"""Verify that each job returns the same rows, columns and types as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_empty_tables, write_odd_tables
from tests.support import assert_distributed, assert_matches_sql, data_folder
from tillworks.plans import (
    audits,
    audits_sql,
    dashboards,
    dashboards_sql,
    extraction,
    extraction_sql,
    gates,
    gates_sql,
    gold,
    gold_sql,
    ingest,
    ingest_sql,
    nightly,
    nightly_sql,
    reconciliation,
    reconciliation_sql,
    star_schema,
    star_schema_sql,
    table_tools,
    table_tools_sql,
    web_shop,
    web_shop_sql,
)
from tillworks.streaming import jobs as streams
from tillworks.streaming import jobs_sql as streams_sql

STATEMENTS = {
    audits.run_data_test_suite: audits_sql.WEB_ORDER_TEST_RESULTS,
    audits.dq_accepted_range: audits_sql.VALUES_OUT_OF_RANGE,
    audits.dq_at_least_one: audits_sql.ALL_NULL_STORE_DAYS,
    audits.dq_cardinality_equality: audits_sql.UNEQUAL_EMPLOYEE_COUNTS,
    audits.dq_equal_rowcount: audits_sql.DAILY_COUNT_DIFFERENCES,
    audits.dq_fewer_rows_than: audits_sql.DAILY_ORDER_EXCESS,
    audits.dq_equality: audits_sql.UNMATCHED_CHECKS,
    audits.dq_expression_is_true: audits_sql.BROKEN_DRAWER_RULES,
    audits.dq_exclusive_ranges: audits_sql.OVERLAPPING_SESSIONS,
    audits.dq_exclusive_ranges_global: audits_sql.BROKEN_RECEIPT_BLOCKS,
    audits.dq_not_accepted_values: audits_sql.FORBIDDEN_VALUES_FOUND,
    audits.dq_not_constant: audits_sql.CONSTANT_GUEST_COUNTS,
    audits.dq_not_empty_string: audits_sql.BLANK_TEXTS,
    audits.dq_not_null_proportion: audits_sql.FILL_RATES_OUT_OF_RANGE,
    audits.dq_recency: audits_sql.STALE_WORKSTATIONS,
    audits.dq_relationships_where: audits_sql.ORDERS_WITHOUT_CLOSED_CHECK,
    audits.dq_sequential_values: audits_sql.COUNTER_BREAKS,
    audits.dq_sequential_values_global: audits_sql.CHECK_ID_BREAKS,
    audits.dq_sequential_dates: audits_sql.BUSINESS_DAY_BREAKS,
    audits.dq_unique_combination: audits_sql.DUPLICATE_GRAIN_KEYS,
    dashboards.sales_by_hour: dashboards_sql.HOURLY_SALES,
    dashboards.line_type_summary: dashboards_sql.LINE_TYPE_TOTALS,
    dashboards.pivot_pay_types: dashboards_sql.MAIN_PAY_TYPES,
    dashboards.pivot_discovered_values: dashboards_sql.PAY_TYPE_CELLS,
    dashboards.pivot_distinct_thresholds: dashboards_sql.CHECKS_REACHING_TOTALS,
    dashboards.date_spine_daily_sales: dashboards_sql.DAILY_SALES,
    dashboards.series_table_usage: dashboards_sql.TABLE_USAGE,
    dashboards.bucket_check_totals: dashboards_sql.CHECK_TOTAL_HISTOGRAM,
    extraction.land_api_responses: extraction_sql.LANDED_REQUESTS,
    extraction.normalize_api_responses: extraction_sql.RECORD_LEAVES,
    extraction.refetch_missing_responses: extraction_sql.REQUESTS_TO_REFETCH,
    gates.gate_required_columns: gates_sql.REQUIRED_COLUMNS,
    gates.gate_source_models: gates_sql.STAGING_OUTCOMES,
    gates.gate_dimensions: gates_sql.DIMENSION_VIOLATIONS,
    gates.gate_reports: gates_sql.REPORT_OUTCOMES,
    gates.store_freshness: gates_sql.STORE_FRESHNESS,
    gates.profile_columns: gates_sql.COLUMN_PROFILE,
    gates.compare_table_columns: gates_sql.COLUMN_DIFFERENCES,
    gates.gate_region_report: gates_sql.REGION_OUTCOMES,
    gold.gold_fiscal_invoices: gold_sql.FISCAL_INVOICES,
    gold.gold_store_revenue: gold_sql.STORE_REVENUE,
    ingest.quarantine_exports: ingest_sql.REJECTED_EXPORTS,
    ingest.land_guest_checks_lake: ingest_sql.LANDED_STORE_DAYS,
    ingest.load_warehouse_table: ingest_sql.CONTROL_TOTALS,
    ingest.upsert_guest_checks: ingest_sql.MERGED_CHECKS,
    ingest.detect_schema_drift: ingest_sql.KEY_USAGE,
    ingest.load_roster_csv: ingest_sql.ROSTER,
    nightly.exports_to_reports: nightly_sql.MONTHLY_REVENUE_OF_EXPORTS,
    reconciliation.reconcile_check_totals: reconciliation_sql.UNBALANCED_CHECKS,
    reconciliation.reconcile_invoices: reconciliation_sql.INVOICE_FINDINGS,
    reconciliation.chargeback_rates: reconciliation_sql.CHARGEBACK_RATES,
    reconciliation.reconcile_payments: reconciliation_sql.PAYMENT_FINDINGS,
    star_schema.build_star_schema: star_schema_sql.MODEL_ROW_COUNTS,
    star_schema.dim_datetime: star_schema_sql.TIME_DIMENSION,
    star_schema.dim_employee: star_schema_sql.EMPLOYEE_DIMENSION,
    star_schema.dim_product: star_schema_sql.PRODUCT_DIMENSION,
    star_schema.dim_restaurant: star_schema_sql.RESTAURANT_DIMENSION,
    star_schema.dim_table: star_schema_sql.TABLE_DIMENSION,
    star_schema.dim_tax: star_schema_sql.TAX_DIMENSION,
    star_schema.fct_guest_checks: star_schema_sql.CHECK_FACT,
    star_schema.fct_guest_check_lines: star_schema_sql.LINE_FACT,
    star_schema.fct_guest_check_taxes: star_schema_sql.TAX_BRIDGE,
    star_schema.report_product_guest_checks: star_schema_sql.TOP_PRODUCTS,
    star_schema.report_employee_guest_checks: star_schema_sql.TOP_EMPLOYEES,
    star_schema.report_year_guest_checks: star_schema_sql.MONTHLY_REVENUE,
    star_schema.report_region_guest_checks: star_schema_sql.REGIONAL_REVENUE,
    star_schema.resolve_employee_identities: star_schema_sql.PERSONS,
    star_schema.raw_detail_lines: star_schema_sql.STAGED_LINES,
    star_schema.raw_datetime: star_schema_sql.TIME_DIMENSION,
    star_schema.raw_employee: star_schema_sql.EMPLOYEE_DIMENSION,
    star_schema.raw_product: star_schema_sql.STAGED_PRODUCTS,
    star_schema.raw_restaurant: star_schema_sql.STAGED_RESTAURANTS,
    star_schema.raw_table: star_schema_sql.STAGED_TABLES,
    star_schema.raw_taxes: star_schema_sql.STAGED_TAXES,
    star_schema.mart_guest_checks: star_schema_sql.ENRICHED_CHECKS,
    streams.stream_flatten_exports: streams_sql.FLAT_EXPORT_ROWS,
    streams.stream_current_checks: streams_sql.CURRENT_CHECKS,
    streams.stream_hourly_revenue: streams_sql.HOURLY_REVENUE,
    streams.stream_quality_monitor: streams_sql.DAILY_FEED_QUALITY,
    table_tools.union_relations: table_tools_sql.UNIONED_CHECKS,
    table_tools.deduplicate_checks: table_tools_sql.DEDUPLICATED_UPDATES,
    table_tools.intervals_between: table_tools_sql.SESSION_BOUNDARIES,
    table_tools.surrogate_keys: table_tools_sql.SURROGATE_KEYS,
    table_tools.top_column_values: table_tools_sql.MOST_FREQUENT_ITEMS,
    table_tools.query_results_as_lists: table_tools_sql.STORE_LISTS,
    web_shop.campaign_attribution: web_shop_sql.CAMPAIGN_REVENUE,
    web_shop.unpivot_web_orders: web_shop_sql.ORDER_FIELDS,
    web_shop.safe_arithmetic: web_shop_sql.ORDER_AMOUNTS,
    web_shop.delivery_distance: web_shop_sql.DELIVERY_DISTANCES,
    web_shop.nearest_store: web_shop_sql.NEAREST_STORES,
    web_shop.url_parts: web_shop_sql.URL_PARTS,
    web_shop.clean_web_orders: web_shop_sql.CLEAN_ORDERS,
    web_shop.slugify_labels: web_shop_sql.PROMOTION_SLUGS,
    nightly.load_new_delivery: nightly_sql.CHECKS_AFTER_DELIVERY,
    gold.responses_to_daily_close: gold_sql.DAILY_CLOSES,
    extraction.archive_raw_responses: extraction_sql.ARCHIVE_MANIFEST,
    star_schema.materialize_models: star_schema_sql.DECLARED_MODELS_FOUND,
    ingest.staff_directory: ingest_sql.STAFF_DIRECTORY,
    star_schema.check_history: star_schema_sql.CHECK_VERSIONS,
    dashboards.products_bought_together: dashboards_sql.PRODUCT_PAIRS,
}


@pytest.fixture(scope="module", params=["delivered", "odd", "empty"])
def tables(request, tmp_path_factory):
    if request.param == "delivered":
        return data_folder("sf0.01")
    write_tables = write_odd_tables if request.param == "odd" else write_empty_tables
    return write_tables(tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def comparisons(spark, tables):
    """Yield a comparison future per job. Jobs run concurrently because small tables leave most cores idle."""

    def validate_job(job):
        result_df = job(spark, tables)
        assert_matches_sql(result_df, STATEMENTS[job], tables)
        assert_distributed(result_df)

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(validate_job, job) for job in STATEMENTS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
