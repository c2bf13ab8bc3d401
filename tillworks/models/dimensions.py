"""The six dimension tables, each built from its staging model."""

from pyspark.sql import DataFrame

from tillworks.functions.arithmetic import MONEY_SUM_TYPE
from tillworks.models.summary import AggregationSpec


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _mean_sql(column: str) -> str:
    """Return SQL for the mean of `column` as a double. Summing decimals first makes it independent of row order."""
    return f"try_divide(double(sum({column})), double(count({column})))"


def opening_times(staged: DataFrame) -> DataFrame:
    """Build the datetime dimension: one row per opening time, keyed by the timestamp itself."""
    return staged.select(
        "datetime_id", "date", "year", "month", "day", "hour", "minute", "is_weekend"
    )


def employees(staged: DataFrame) -> DataFrame:
    """Build the employee dimension.

    An employee has one row per record id, so facts must not be joined to it on `employee_id` alone.
    """
    return staged.select("employee_id", "check_employee_id", "name", "position")


# One row per menu item. The mean is over its distinct prices, not weighted by how often each was charged.
PRODUCTS = AggregationSpec(
    _identity_mapping(
        "product_id",
        "name",
        "category",
        "price_including_tax",
        "price_level",
        "active_taxes",
        "is_modified",
    ),
    group_by=3,
    measures={
        "avg_price_including_tax": _mean_sql("price_including_tax"),
        "max_price_level": "max(price_level)",
        "active_taxes": "max(active_taxes)",
        "is_modified": "max(is_modified)",
    },
)

# One row per revenue centre, even if several stores use its number.
RESTAURANTS = AggregationSpec(
    _identity_mapping("restaurant_id", "region", "city", "name")
)

# One row per table number and name. Numbers repeat across stores, so the number alone is not a unique key.
DINING_TABLES = AggregationSpec(
    {"table_id": "table_number", **_identity_mapping("table_name", "guest_check_id")},
    group_by=2,
    measures={"latest_guest_check_id": "max(guest_check_id)"},
)

# One row per tax. Every distinct version of a check's tax is included, so an amended check can be double-counted.
TAXES = AggregationSpec(
    _identity_mapping(
        "tax_id", "tax_rate", "taxable_sales_total", "tax_collected", "tax_type"
    ),
    group_by=1,
    measures={
        "avg_tax_rate": _mean_sql("tax_rate"),
        "total_taxable_sales": f"CAST(sum(taxable_sales_total) AS {MONEY_SUM_TYPE})",
        "total_tax_collected": f"CAST(sum(tax_collected) AS {MONEY_SUM_TYPE})",
        "tax_type": "max(tax_type)",
    },
)
