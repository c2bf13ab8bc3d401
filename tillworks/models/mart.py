"""The star schema denormalised into one wide table, for dashboard tools that may join it incorrectly."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import calendar_fields
from tillworks.models import facts
from tillworks.operators.deduplicate import deduplicate
from tillworks.operators.joins import broadcast_if_small, join_lookup
from tillworks.session import run_concurrently


def described_checks(
    flat: DataFrame,
    dim_restaurant: DataFrame,
    dim_employee: DataFrame,
    dim_tax: DataFrame,
    dim_table: DataFrame,
) -> DataFrame:
    """Return one row per check in the fact table, enriched with attributes from its five dimensions.

    Calendar fields are derived from the timestamp to avoid joining a fact-sized dimension. Dining tables
    are joined on the table number and the table name recorded on the check. The employee dimension has
    one row per record id, so it is deduplicated to each employee's lowest record id.
    """
    fact = facts.checks(flat, dim_restaurant, "tbl_name")
    calendar_columns = {
        name: calendar_fields("datetime_id")[name]
        for name in ("date", "hour", "is_weekend")
    }
    enriched = fact.withColumns(
        calendar_columns
        | {"table_name": F.expr("if(table_id IS NULL, NULL, tbl_name)")}
    ).drop("tbl_name")
    employees = deduplicate(
        dim_employee, ["employee_id"], [F.asc_nulls_last("check_employee_id")]
    )
    lookups = {
        ("restaurant_id",): dim_restaurant.selectExpr(
            "restaurant_id", "name AS restaurant_name"
        ).dropna(),
        ("employee_id",): employees.select(
            "employee_id", "check_employee_id", "position"
        ),
        ("tax_id",): dim_tax.select("tax_id", "avg_tax_rate"),
        ("table_id", "table_name"): dim_table.withColumnRenamed(
            "latest_guest_check_id", "latest_check_at_table"
        ),
    }
    prepared_lookups = run_concurrently(
        flat.sparkSession, (partial(broadcast_if_small, df) for df in lookups.values())
    )
    for join_keys, lookup in zip(lookups, prepared_lookups):
        enriched = join_lookup(enriched, lookup, join_keys)
    return enriched
