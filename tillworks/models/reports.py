"""Reports built on the fact tables.

Facts are aggregated by key before being joined to a dimension. This keeps the join small and
prevents a dimension with several rows per key from inflating the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import money_sum, money_sum_or_zero
from tillworks.functions.dates import year_and_month
from tillworks.models.versions import get_current_checks_with_totals

TOP_N = 10


def top_products(
    line_fact: DataFrame, dim_product: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the top products by units sold, breaking ties by lowest id."""
    product_sales = (
        line_fact.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            money_sum_or_zero("quantity").alias("total_quantity_sold"),
            money_sum_or_zero("sales").alias("total_sales_revenue"),
        )
    )
    product_labels = dim_product.selectExpr(
        "product_id", "name AS product_name", "category AS product_category"
    )
    return (
        product_labels.join(product_sales, "product_id")
        .orderBy(F.desc("total_quantity_sold"), "product_id")
        .limit(top)
    )


def top_employees(
    fact: DataFrame, dim_employee: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the top employees by sales, breaking ties by lowest id."""
    employee_sales = (
        fact.where("employee_id IS NOT NULL")
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("total_guest_checks"),
            money_sum_or_zero("total_sales").alias("total_revenue"),
        )
    )
    positions = dim_employee.groupBy("employee_id").agg(
        F.max("position").alias("position")
    )
    enriched = positions.join(employee_sales, "employee_id").select(
        "position", *employee_sales.columns
    )
    return enriched.orderBy(F.desc("total_revenue"), "employee_id").limit(top)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Return the check count and revenue per calendar month.

    Year and month are derived from the key because the time dimension is nearly as large as the fact table.
    """
    dated_checks = fact.where("datetime_id IS NOT NULL").withColumns(
        year_and_month("datetime_id")
    )
    monthly_totals = dated_checks.groupBy("year", "month").agg(
        F.count("*").alias("num_guest_checks"),
        money_sum("check_total").alias("total_revenue"),
    )
    return monthly_totals.orderBy("year", "month")


def regional_sales(flat: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the check count, items sold and revenue per region in the store directory.

    Reads the base table because the fact table has no store column. Unknown stores are grouped under a null region.
    """
    checks = get_current_checks_with_totals(
        flat, ["loc_ref", "chk_ttl"], ["dsp_qty"], items=money_sum("dsp_qty")
    )
    store_totals = checks.groupBy("loc_ref").agg(
        F.count("*").alias("checks"),
        money_sum("items").alias("items"),
        money_sum("chk_ttl").alias("revenue"),
    )
    by_region = store_totals.join(stores, "loc_ref", "left").groupBy("region")
    return by_region.agg(
        F.sum("checks").alias("num_guest_checks"),
        money_sum_or_zero("items").alias("total_items_sold"),
        money_sum_or_zero("revenue").alias("total_revenue"),
    )
