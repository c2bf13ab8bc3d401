"""Deduplicate and flatten the change feed, in which each row is a full nested snapshot of one check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.deduplicate import deduplicate
from tillworks.sources.schemas import (
    FLAT_COLUMNS,
    LINE_FIELDS,
    LINE_OBJECT_MEMBERS,
    MENU_ITEM_FIELDS,
    NOT_PROVIDED,
    TAX_FIELDS,
)

# Ordering columns for a check's updates; the highest value is the latest.
UPDATE_ORDER = ("last_updated_utc", "update_id")


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each check, regardless of out-of-order or duplicate delivery."""
    return deduplicate(
        updates_df, ["guest_check_id"], [F.desc(column) for column in UPDATE_ORDER]
    )


def _build_object_json_expr(name: str) -> str:
    """Build a SQL expression that serializes a line's nested object to JSON in the export format."""
    struct_args = ", ".join(
        f"'{field.key}', line.{name}.{field.column}"
        for field in LINE_OBJECT_MEMBERS[name]
    )
    json_expr = (
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
    )
    return f"if(line.{name} IS NULL, '{NOT_PROVIDED}', {json_expr})"


def flatten_updates(updates_df: DataFrame) -> DataFrame:
    """Flatten each update to one row per line and tax, using the received date as `cur_utc`.

    Null elements are skipped. A check without taxes gets one placeholder tax; one without lines produces no rows.
    """
    column_exprs = {
        "cur_utc": "CAST(received_at AS date)",
        **{field.column: f"line.{field.column}" for field in LINE_FIELDS},
        **{
            field.column: f"line.menu_item.{field.column}" for field in MENU_ITEM_FIELDS
        },
        **{
            field.column: f"if(tax IS NULL, 0, tax.{field.column})"
            for field in TAX_FIELDS
        },
        **{name: _build_object_json_expr(name) for name in LINE_OBJECT_MEMBERS},
        "tax_num": f"if(tax IS NULL, '{NOT_PROVIDED}', CAST(tax.tax_num AS string))",
    }
    return (
        updates_df.selectExpr("*", "explode(detail_lines) AS line")
        .where("line IS NOT NULL")
        .selectExpr("*", "explode_outer(array_compact(taxes)) AS tax")
        .selectExpr(
            *(
                f"{column_exprs.get(column, column)} AS {column}"
                for column in FLAT_COLUMNS
            )
        )
    )
