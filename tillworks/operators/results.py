"""Convert small query results to lists or scalars for downstream steps.

A result that exceeds `max_rows` raises an error; it is never silently truncated.
"""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillworks.functions.names import ColumnOrName, as_column, as_expression, quoted

MAX_LIST_ROWS = 1_000_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Unlike `createDataFrame`, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect rows needed to plan the next step, such as its column names, failing if they exceed `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return rows


def _collect_to_array(df: DataFrame, element: Column, max_rows: int) -> DataFrame:
    """Aggregate the DataFrame into a single row with an unordered `elements` array."""
    array_df = df.limit(max_rows + 1).agg(F.collect_list(element).alias("elements"))
    error_expr = (
        f"raise_error('the result has more than {max_rows} rows, too many for a list')"
    )
    return array_df.selectExpr(
        f"if(size(elements) > {max_rows}, {error_expr}, elements) AS elements"
    )


def columns_as_lists(
    df: DataFrame, order_by: Sequence[ColumnOrName], max_rows: int = MAX_LIST_ROWS
) -> DataFrame:
    """Return one row with each column as an array, ascending by `order_by` with nulls first. Nulls are preserved."""
    element = F.struct(F.struct(*order_by).alias("place"), F.struct("*").alias("row"))
    sorted_df = _collect_to_array(df, element, max_rows).selectExpr(
        "sort_array(elements).row AS rows"
    )
    return sorted_df.selectExpr(
        *(f"rows.{quoted(name)} AS {quoted(name)}" for name in df.columns)
    )


def first_value(
    df: DataFrame, order_by: Sequence[ColumnOrName] = (), default: Any = None
) -> Column:
    """Return the first column of the first row, ascending by `order_by`, as a scalar subquery.

    `default` applies only if the DataFrame is empty; a null in the first row stays null.
    """
    first_row = F.min(F.struct(*order_by, F.col(quoted(df.columns[0])).alias("_value")))
    return df.agg(
        F.when(F.count("*") == 0, default).otherwise(first_row["_value"])
    ).scalar()


def _value_count_struct(value: Column, num_rows: Column) -> Column:
    return F.struct(value.alias("value"), num_rows.alias("num_rows"))


def _explode_with_position(df: DataFrame, entries: Column) -> DataFrame:
    return df.select(F.posexplode(entries).alias("place", "entry")).selectExpr(
        "place + 1 AS position", "entry.*"
    )


def rank_distinct_values(
    spark: SparkSession,
    table: DataFrame | str | None,
    column: ColumnOrName,
    rank_by: Column | str = "count(*)",
    descending: bool = True,
    top: int | None = None,
    where: Column | str = "true",
    default: Sequence[Any] | None = None,
) -> DataFrame:
    """Rank a column's distinct values by an aggregate, returning `position`, `value` and `num_rows`.

    Ties are broken by ascending value, nulls first; `top` limits the result to the top N values. `table` is
    a DataFrame, a catalog table name, or None for a missing table. A missing table or an empty result
    returns the `default` values with a count of 0. A missing table without `default` raises an error.
    """
    if isinstance(table, str):
        table = spark.table(table) if spark.catalog.tableExists(table) else None
    if table is None and default is None:
        raise ValueError("the table doesn't exist and no default values were given")
    default_entries = F.transform(
        F.lit(list(default or [])),
        lambda value: _value_count_struct(value, F.expr("0L")),
    )
    if table is None:
        return _explode_with_position(spark.range(1), default_entries)

    counts_df = (
        table.where(where)
        .groupBy(as_column(column).alias("value"))
        .agg(F.count("*").alias("num_rows"), as_expression(rank_by).alias("score"))
    )
    if top is not None:
        counts_df = counts_df.orderBy(
            F.desc("score") if descending else F.asc("score"), "value"
        ).limit(top)

    def compare_entries(left: Column, right: Column) -> Column:
        first, second = (right, left) if descending else (left, right)
        return F.when(
            F.struct(first["score"], left["value"])
            < F.struct(second["score"], right["value"]),
            -1,
        ).otherwise(1)

    ranked_entries = F.transform(
        F.array_sort("elements", compare_entries),
        lambda x: _value_count_struct(x["value"], x["num_rows"]),
    )
    array_df = _collect_to_array(counts_df, F.struct("*"), MAX_LIST_ROWS)
    return _explode_with_position(
        array_df,
        F.when(F.size("elements") > 0, ranked_entries).otherwise(default_entries),
    )


def get_column_values(
    spark: SparkSession,
    table: DataFrame | str | None,
    column: ColumnOrName,
    **options: Any,
) -> list:
    """Return the values from `rank_distinct_values` as a Python list, e.g. to name pivot columns."""
    return [
        row.value
        for row in rank_distinct_values(spark, table, column, **options).collect()
    ]
