"""Pivot and unpivot operators."""

import operator
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName, as_column, quoted
from tillworks.functions.text import slugify, slugify_name
from tillworks.operators.columns import columns_except
from tillworks.operators.results import collect_at_most

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": F.like,
    "ilike": F.ilike,
}


def pivot_columns(
    column: ColumnOrName,
    values: Iterable[Any],
    agg_func: Callable[[Column], Column] = F.sum,
    compare: str = "=",
    then: Any = 1,
    otherwise: Any = 0,
    prefix: str = "",
    suffix: str = "",
    safe_names: bool = True,
) -> list[Column]:
    """Build one aliased conditional aggregate per value for `agg`; several pivots can share one aggregation.

    Rows that satisfy the comparison contribute `then` and all others contribute `otherwise`; both
    may be columns. The defaults count rows. For a distinct count, pass `F.count_distinct` and
    `otherwise=None`. With `safe_names`, the column names are slugified.
    """
    if compare not in COMPARISONS:
        raise ValueError(
            f"compare must be one of {', '.join(COMPARISONS)}; got {compare!r}"
        )

    def build_aggregate(value: Any) -> Column:
        name = f"{prefix}{value}{suffix}"
        matches = COMPARISONS[compare](as_column(column), F.lit(value))
        return agg_func(F.when(matches, then).otherwise(otherwise)).alias(
            slugify_name(name) if safe_names else name
        )

    return [build_aggregate(value) for value in values]


def count_by_value(
    df: DataFrame, keys: Sequence[str], column: str, prefix: str
) -> DataFrame:
    """Pivot row counts per key into a wide table, with a column for each distinct value of `column`.

    Column names are the slugified prefix and value, so values with the same slug share a column.
    Raises an error if the number of pivot columns exceeds `spark.sql.pivotMaxValues`.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    name_expr = slugify(F.concat(F.lit(prefix), F.col(column).cast("string")))
    counts_df = (
        df.groupBy(*keys, column)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_name", name_expr)
    )
    names_df = df.select(column).dropna().distinct().select(name_expr).distinct()
    names = sorted(
        row[0]
        for row in collect_at_most(
            names_df, max_values, "values to pivot; raise spark.sql.pivotMaxValues"
        )
    )
    if not names:
        return df.select(*keys).distinct()
    return counts_df.groupBy(*keys).pivot("_name", names).sum("_rows").fillna(0, names)


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    value_type: str = "string",
    name_column: str = "field_name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot columns into rows, casting values to `value_type` and preserving nulls.

    Columns in `keep` are identifier columns and those in `remove` are dropped; both match case-insensitively.
    """
    unpivot_columns = columns_except(df, [*keep, *remove])
    id_columns = [quoted(name) for name in columns_except(df, columns_except(df, keep))]
    if not unpivot_columns:
        null_exprs = (
            f"CAST(NULL AS string) {quoted(name_column)}",
            f"CAST(NULL AS {value_type}) {quoted(value_column)}",
        )
        return df.selectExpr(*id_columns, *null_exprs).where("false")
    quoted_columns = [quoted(name) for name in unpivot_columns]
    cast_df = df.selectExpr(
        *id_columns,
        *(f"CAST({name} AS {value_type}) AS {name}" for name in quoted_columns),
    )
    return cast_df.unpivot(id_columns, quoted_columns, name_column, value_column)
