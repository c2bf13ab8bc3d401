"""Per-table check definitions for the load, transform and report quality gates, run by `checks.run_gate`."""

from dataclasses import replace

from tillworks.quality.checks import MetricCheck, QualityGate, RequiredColumn
from tillworks.quality.metrics import (
    age_days,
    average,
    distinct_count,
    duplicate_count,
    invalid_count,
    maximum,
    minimum,
    missing_count,
    missing_percent,
    row_count,
    total,
    unique_count,
    uniqueness,
    valid_percent,
)
from tillworks.quality.thresholds import above, at_least, at_most, below, exactly
from tillworks.sources.schemas import FLAT_COLUMNS
from tillworks.sources.tables import BASE_TABLE

# A missing base table column fails the load if critical, is ignored if optional, and otherwise warns.
CRITICAL_COLUMNS = (
    "cur_utc",
    "loc_ref",
    "guest_check_id",
    "tax_num",
    "guest_check_line_item_id",
    "mi_num",
)
OPTIONAL_COLUMNS = (
    "agg_qty",
    "discount",
    "service_charge",
    "tender_media",
    "error_code",
)

BASE_COLUMN_CHECKS = tuple(
    RequiredColumn(column, severity="fail" if column in CRITICAL_COLUMNS else "warn")
    for column in FLAT_COLUMNS
    if column not in OPTIONAL_COLUMNS
)
HAS_ROWS = MetricCheck(row_count(), above(0))


def exclude_from_summary(*checks: MetricCheck) -> list[MetricCheck]:
    """Exclude checks from a gate's summary. Use for invariants that only fail if a model is broken."""
    return [replace(check, headline=False) for check in checks]


def typed(**type_families: str) -> list[RequiredColumn]:
    """Require each column to exist and match the given type family."""
    return [RequiredColumn(column, family) for column, family in type_families.items()]


def not_null(column: str, name: str | None = None) -> MetricCheck:
    """Require the column to have no nulls."""
    return MetricCheck(missing_count(column), exactly(0), name)


def no_duplicates(*key_columns: str) -> MetricCheck:
    """Require the key to be unique, reporting the number of duplicated key values."""
    return MetricCheck(duplicate_count(*key_columns), exactly(0), "duplicates")


def all_unique(column: str) -> MetricCheck:
    """Require the column to be unique, reporting the percentage of distinct values."""
    return MetricCheck(uniqueness(column), exactly(100))


def all_valid(column: str) -> MetricCheck:
    """Require a non-empty table with no nulls in the column."""
    return MetricCheck(valid_percent(column), exactly(100))


def in_range(
    column: str, low: float, high: float | None = None, name: str | None = None
) -> MetricCheck:
    """Require non-null values to be within the inclusive bounds, reporting the number out of range."""
    return MetricCheck(invalid_count(column, low, high), exactly(0), name or column)


STAGING_GATE: QualityGate = {
    "raw_datetime": [
        all_unique("datetime_id"),
        MetricCheck(minimum("year"), at_least(2000)),
        *exclude_from_summary(
            HAS_ROWS,
            not_null("datetime_id"),
            not_null("year"),
            not_null("month"),
            in_range("month", 1, 12),
        ),
    ],
    "raw_employee": [
        all_unique("employee_id"),
        MetricCheck(missing_percent("check_employee_id"), below(10)),
        *exclude_from_summary(
            HAS_ROWS,
            not_null("employee_id"),
            MetricCheck(missing_percent("position"), below(20)),
        ),
    ],
    "raw_product": [
        all_unique("product_id"),
        MetricCheck(minimum("price_including_tax"), above(0)),
        MetricCheck(missing_percent("active_taxes"), below(10)),
        *exclude_from_summary(HAS_ROWS, not_null("product_id")),
    ],
    "raw_restaurant": [
        all_unique("restaurant_id"),
        MetricCheck(missing_percent("restaurant_id"), exactly(0)),
        *exclude_from_summary(
            HAS_ROWS,
            MetricCheck(missing_percent("region"), below(5)),
            MetricCheck(missing_percent("city"), below(5)),
        ),
    ],
    "raw_table": [
        all_unique("table_number"),
        MetricCheck(missing_percent("table_name"), below(10)),
        *exclude_from_summary(HAS_ROWS, not_null("table_number")),
    ],
    "raw_taxes": [
        all_unique("tax_id"),
        MetricCheck(minimum("tax_rate"), above(0)),
        MetricCheck(maximum("tax_rate"), at_most(100)),
        MetricCheck(minimum("taxable_sales_total"), at_least(0)),
        MetricCheck(minimum("tax_collected"), at_least(0)),
        *exclude_from_summary(HAS_ROWS, not_null("tax_id")),
    ],
}

LOAD_GATE: QualityGate = {BASE_TABLE: BASE_COLUMN_CHECKS, **STAGING_GATE}

TRANSFORM_GATE: QualityGate = {
    "dim_datetime": [
        HAS_ROWS,
        MetricCheck(age_days("datetime_id"), at_most(7), "freshness"),
        in_range("year", 2000),
        *exclude_from_summary(
            in_range("month", 1, 12),
            in_range("day", 1, 31),
            in_range("hour", 0, 23),
            in_range("minute", 0, 59),
        ),
        *typed(datetime_id="timestamp", date="date", is_weekend="boolean"),
        *typed(year="int", month="int", day="int", hour="int", minute="int"),
    ],
    "dim_employee": [
        HAS_ROWS,
        no_duplicates("employee_id"),
        *typed(
            employee_id="int", check_employee_id="int", name="string", position="string"
        ),
    ],
    "dim_product": [
        HAS_ROWS,
        in_range("avg_price_including_tax", 0, name="price"),
        in_range("max_price_level", 1, 5, name="price_level"),
        *exclude_from_summary(
            no_duplicates("product_id"),
            not_null("product_id"),
            not_null("name"),
            not_null("category"),
        ),
        *typed(
            product_id="int",
            name="string",
            category="string",
            avg_price_including_tax="decimal",
        ),
        *typed(max_price_level="int", active_taxes="string", is_modified="boolean"),
    ],
    "dim_restaurant": [
        HAS_ROWS,
        *exclude_from_summary(no_duplicates("restaurant_id")),
        *typed(restaurant_id="int", region="string", city="string", name="string"),
    ],
    "dim_table": [
        HAS_ROWS,
        no_duplicates("table_id"),
        not_null("table_name", "missing_name"),
        *exclude_from_summary(not_null("table_id"), not_null("latest_guest_check_id")),
        *typed(table_id="int", table_name="string", latest_guest_check_id="int"),
    ],
    "dim_tax": [
        HAS_ROWS,
        in_range("avg_tax_rate", 0, 100, name="rate"),
        not_null("avg_tax_rate", "missing_rate"),
        in_range("total_taxable_sales", 0, name="taxable"),
        in_range("total_tax_collected", 0, name="collected"),
        *exclude_from_summary(no_duplicates("tax_id"), not_null("tax_id")),
        *typed(tax_id="string", avg_tax_rate="decimal", tax_type="int"),
        *typed(total_taxable_sales="decimal", total_tax_collected="decimal"),
    ],
}

REPORT_GATE: QualityGate = {
    "fct_guest_checks": [
        HAS_ROWS,
        MetricCheck(age_days("datetime_id"), at_most(2), warns=at_most(5)),
        all_valid("check_total"),
        MetricCheck(average("check_total"), above(0), "avg_check_total"),
        MetricCheck(total("total_quantity"), above(0), "sum_quantity"),
        MetricCheck(total("total_sales"), above(0), "sum_sales"),
        *exclude_from_summary(
            not_null("guest_check_id"), no_duplicates("guest_check_id")
        ),
        *exclude_from_summary(MetricCheck(unique_count("guest_check_id"), above(0))),
        *exclude_from_summary(all_valid("total_quantity"), all_valid("total_sales")),
    ],
    "report_year_guest_checks": [
        HAS_ROWS,
        MetricCheck(minimum("num_guest_checks"), above(0), "min_checks"),
        MetricCheck(total("total_revenue"), above(0), "sum_revenue"),
        MetricCheck(distinct_count("year"), above(0), "distinct_years"),
        *exclude_from_summary(
            not_null("year"), not_null("month"), no_duplicates("year", "month")
        ),
        *exclude_from_summary(
            all_valid("num_guest_checks"), all_valid("total_revenue")
        ),
    ],
    "report_employee_guest_checks": [
        HAS_ROWS,
        MetricCheck(total("total_revenue"), above(0), "sum_revenue"),
        *exclude_from_summary(
            not_null("employee_id"),
            no_duplicates("employee_id"),
            all_valid("total_revenue"),
        ),
    ],
    "report_product_guest_checks": [
        HAS_ROWS,
        *exclude_from_summary(not_null("product_id"), no_duplicates("product_id")),
        *exclude_from_summary(
            MetricCheck(total("total_quantity_sold"), above(0)),
            MetricCheck(total("total_sales_revenue"), above(0)),
        ),
    ],
}

REGION_GATE: QualityGate = {
    "report_region_guest_checks": [
        HAS_ROWS,
        MetricCheck(minimum("num_guest_checks"), above(0), "min_checks"),
        MetricCheck(total("total_items_sold"), above(0), "sum_items"),
        MetricCheck(total("total_revenue"), above(0), "sum_revenue"),
        MetricCheck(distinct_count("region"), above(0), "distinct_regions"),
        *exclude_from_summary(no_duplicates("region"), all_valid("num_guest_checks")),
        *exclude_from_summary(
            all_valid("total_items_sold"), all_valid("total_revenue")
        ),
    ],
}
