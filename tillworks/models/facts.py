"""Fact tables at check, line and tax grain. Each includes only the latest version of a check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import money_sum
from tillworks.models.versions import (
    CHECK_KEY,
    LINE_KEY,
    TAX_KEY,
    get_current_checks,
    get_current_checks_with_totals,
    get_current_lines,
    get_current_taxes,
)
from tillworks.operators.joins import broadcast_if_small, join_lookup


def check_revenue(flat: DataFrame) -> DataFrame:
    """Return each check's `datetime_id` and `check_total` without reading its lines or taxes."""
    current_checks = get_current_checks(flat, "opn_utc", "chk_ttl")
    return current_checks.selectExpr(
        CHECK_KEY, "opn_utc AS datetime_id", "chk_ttl AS check_total"
    )


def check_totals(flat: DataFrame, *more_fields: str) -> DataFrame:
    """Return one row per check with its keys, totals and `more_fields`. `tax_id` is the check's lowest tax id."""
    current_checks = get_current_checks_with_totals(
        flat,
        [
            "opn_utc",
            "rvc_num",
            "emp_num",
            "tbl_num",
            "gst_cnt",
            "chk_ttl",
            "dsc_ttl",
            *more_fields,
        ],
        line_fields=["dsp_qty", "dsp_ttl"],
        tax_fields=["tax_coll_ttl"],
        quantity=money_sum("dsp_qty"),
        sales=money_sum("dsp_ttl"),
        tax_id=F.min(TAX_KEY),
        taxes=money_sum("tax_coll_ttl"),
    )
    return current_checks.selectExpr(
        CHECK_KEY,
        "opn_utc AS datetime_id",
        "rvc_num AS restaurant_id",
        "emp_num AS employee_id",
        "tax_id",
        "tbl_num AS table_id",
        "gst_cnt AS guest_count",
        "chk_ttl AS check_total",
        "coalesce(quantity, 0) AS total_quantity",
        "coalesce(sales, 0) AS total_sales",
        "coalesce(taxes, 0) AS total_taxes",
        "coalesce(dsc_ttl, 0) AS discount_total",
        *more_fields,
    )


def checks(flat: DataFrame, dim_restaurant: DataFrame, *more_fields: str) -> DataFrame:
    """Build the check fact table: `check_totals` with unmatched foreign keys set to null.

    Only `restaurant_id` needs a lookup, because its dimension is limited to restaurants seen at a
    known store. The other dimensions contain every key in the base table.
    """
    restaurant_keys = dim_restaurant.selectExpr(
        "restaurant_id", "restaurant_id AS known_id"
    )
    joined = join_lookup(
        check_totals(flat, *more_fields),
        broadcast_if_small(restaurant_keys),
        ["restaurant_id"],
    )
    return joined.withColumn("restaurant_id", F.col("known_id")).drop("known_id")


def check_lines(flat: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return one row per check line, including non-menu-item lines. Check-level fields come from `headers` if given."""
    lines = get_current_lines(
        flat,
        ["mi_num", "dsp_qty", "dsp_ttl"],
        check_fields=["opn_utc", "emp_num"],
        headers=headers,
    )
    return lines.selectExpr(
        CHECK_KEY,
        LINE_KEY,
        "opn_utc AS datetime_id",
        "emp_num AS employee_id",
        "mi_num AS product_id",
        "dsp_qty AS quantity",
        "dsp_ttl AS sales",
    )


def check_taxes(flat: DataFrame) -> DataFrame:
    """Build the bridge table between checks and taxes, with one row per check and tax."""
    return get_current_taxes(
        flat, ["txbl_sls_ttl", "tax_coll_ttl", "tax_rate", "tax_type"]
    ).selectExpr(
        CHECK_KEY,
        "tax_num AS tax_id",
        "txbl_sls_ttl AS taxable_sales_total",
        "tax_coll_ttl AS tax_collected",
        "tax_rate",
        "tax_type",
    )
