"""Staging models: the distinct records of each entity in the base table, including historical versions."""

from pyspark.sql import DataFrame

from tillworks.functions.dates import calendar_fields
from tillworks.functions.names import text_literal
from tillworks.models.summary import AggregationSpec
from tillworks.models.versions import get_distinct_headers

# The tills send no names or locations, so these placeholders are used instead. Dashboards filter on these values.
EMPLOYEE_PLACEHOLDERS = {
    "name": "Employee Name Placeholder",
    "position": "Position Placeholder",
}
PRODUCT_PLACEHOLDERS = {
    "name": "Product Name Placeholder",
    "category": "Category Placeholder",
}
RESTAURANT_PLACEHOLDERS = {
    "region": "Region Placeholder",
    "city": "City Placeholder",
    "name": "Restaurant Name Placeholder",
}


def _staging_spec(
    placeholders: dict[str, str] | None = None, **source_columns: str
) -> AggregationSpec:
    """Build a spec that selects distinct rows of the renamed source columns where the first column is not null."""
    literals = {name: text_literal(text) for name, text in (placeholders or {}).items()}
    return AggregationSpec(
        source_columns,
        measures=literals,
        where=f"{next(iter(source_columns.values()))} IS NOT NULL",
    )


def check_headers(flat: DataFrame) -> DataFrame:
    """Return each check's opening time, location and employee fields, deduplicated across lines and taxes."""
    return get_distinct_headers(
        flat,
        [
            "opn_utc",
            "loc_ref",
            "rvc_num",
            "tbl_num",
            "tbl_name",
            "emp_num",
            "chk_emp_id",
        ],
    )


def opening_times(flat: DataFrame) -> DataFrame:
    """Return the distinct check opening times with their calendar fields."""
    return _staging_spec(datetime_id="opn_utc")(flat).withColumns(
        calendar_fields("datetime_id")
    )


# Distinct pairs of check-level employee number and line-level record id.
EMPLOYEES = _staging_spec(
    EMPLOYEE_PLACEHOLDERS, employee_id="emp_num", check_employee_id="chk_emp_id"
)

# Despite its name, `price_including_tax` is the tax that is included in the price.
PRODUCTS = _staging_spec(
    PRODUCT_PLACEHOLDERS,
    product_id="mi_num",
    price_including_tax="incl_tax",
    price_level="prc_lvl",
    active_taxes="active_taxes",
    is_modified="mod_flag",
)

# A restaurant is a revenue centre; `region_id` is the store where it was recorded.
RESTAURANTS = _staging_spec(
    RESTAURANT_PLACEHOLDERS, region_id="loc_ref", restaurant_id="rvc_num"
)

# Dining tables assigned to each check.
DINING_TABLES = _staging_spec(
    table_number="tbl_num", table_name="tbl_name", guest_check_id="guest_check_id"
)

# Each check's tax records from all versions, deduplicated across lines.
TAXES = _staging_spec(
    tax_id="tax_num",
    guest_check_id="guest_check_id",
    taxable_sales_total="txbl_sls_ttl",
    tax_collected="tax_coll_ttl",
    tax_rate="tax_rate",
    tax_type="tax_type",
)

# Each check's line items from all versions, deduplicated across taxes.
DETAIL_LINES = _staging_spec(
    guest_check_id="guest_check_id",
    guest_check_line_item_id="guest_check_line_item_id",
    product_id="mi_num",
    employee_id="emp_num",
    quantity="dsp_qty",
    sales="dsp_ttl",
)
