"""Exact column profiling for any flat table, as a baseline for setting thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from tillworks.functions.names import quoted, text_literal
from tillworks.operators.union import union_all


def _count_values(table: DataFrame, positions: list[int]) -> DataFrame:
    """Count occurrences (`copies`) of each `value` in the columns at `positions`, which must share a data type."""
    stack_args = ", ".join(
        f"{position}, {quoted(table.columns[position])}" for position in positions
    )
    unpivoted = table.selectExpr(
        f"stack({len(positions)}, {stack_args}) AS (position, value)"
    )
    return unpivoted.groupBy("position", "value").agg(F.expr("count(*) AS copies"))


def _summarize_counts(counts: DataFrame, data_type: DataType) -> DataFrame:
    numeric_value = (
        "value" if isinstance(data_type, NumericType) else "CAST(NULL AS double)"
    )
    # Sum integers as decimals: sums of IDs can overflow a bigint, and sums of doubles depend on row order.
    exact_value = (
        f"CAST({numeric_value} AS decimal(19,0))"
        if isinstance(data_type, IntegralType)
        else numeric_value
    )
    frequency = (
        "CAST(copies AS decimal(18,0))"
        if isinstance(data_type, (IntegralType, DecimalType))
        else "copies"
    )
    return counts.groupBy("position").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(copies) FILTER (WHERE value IS NULL) AS missing_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("count(value) FILTER (WHERE copies > 1) AS duplicate_count"),
        F.expr(f"CAST(min({numeric_value}) AS double) AS min_value"),
        F.expr(f"CAST(max({numeric_value}) AS double) AS max_value"),
        F.expr(f"CAST(sum({exact_value} * {frequency}) AS double) AS sum_value"),
    )


def profile_table(table: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and value counts, plus min, max, mean and sum if numeric.

    Columns of the same type are aggregated together in that type, so each column is read once, nothing
    is cast to string, and the number of shuffles doesn't grow with the width of the table.
    """
    positions_by_type: dict[DataType, list[int]] = {}
    for position, field in enumerate(table.schema):
        positions_by_type.setdefault(field.dataType, []).append(position)
    summaries = union_all(
        _summarize_counts(_count_values(table, positions), dtype)
        for dtype, positions in positions_by_type.items()
    )
    name_literals = ", ".join(map(text_literal, table.columns))
    columns_df = table.sparkSession.sql(
        f"SELECT posexplode(array({name_literals})) AS (position, column_name)"
    )
    count_columns = ["row_count", "missing_count", "distinct_count", "duplicate_count"]
    return (
        columns_df.join(summaries, "position", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "column_name",
            *count_columns,
            "distinct_count - duplicate_count AS unique_count",
            "min_value",
            "max_value",
            "try_divide(sum_value, row_count - missing_count) AS avg_value",
            "sum_value",
        )
    )
