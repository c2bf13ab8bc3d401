"""Data tests that validate a table, or each of its groups, in a single aggregation and return the failures."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import add_periods, utc_now, timestamp_ntz_literal
from tillworks.functions.names import quoted, text_literal


def _count_non_nulls(
    table: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Return the row count (`num_rows`) and non-null count (`filled`) per group and `column_name`."""
    map_entries = ", ".join(
        f"{text_literal(name)}, count({quoted(name)})" for name in columns
    )
    counts = table.groupBy(*group_by).agg(
        F.expr("count(*) AS num_rows"), F.expr(f"map({map_entries}) AS _counts")
    )
    return counts.selectExpr("*", "explode(_counts) AS (column_name, filled)")


def at_least_one(
    table: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups in which a column has no non-null values. Without `group_by`, an empty table also fails."""
    return (
        _count_non_nulls(table, columns, group_by)
        .where("filled = 0")
        .select("column_name", *group_by, "num_rows")
    )


def not_null_proportion(
    table: DataFrame,
    bounds: Mapping[str, tuple[float, float]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups in which a column's non-null proportion is outside its inclusive (min, max) bounds."""
    ratios = _count_non_nulls(table, list(bounds), group_by).select(
        "column_name",
        *group_by,
        F.expr("try_divide(filled, num_rows) AS not_null_proportion"),
    )
    name = F.col("column_name")
    ratio = F.col("not_null_proportion")
    return ratios.where(
        ~F.coalesce(
            *(
                F.when(name == column, ratio.between(*limits))
                for column, limits in bounds.items()
            )
        )
    )


def not_constant(
    table: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return groups with exactly one distinct value, reported as `constant_value`.

    Compares min and max to avoid a distinct count.
    """
    min_max = table.groupBy(*group_by).agg(
        F.min(column).alias("constant_value"), F.max(column).alias("_greatest")
    )
    return min_max.where("constant_value = _greatest").drop("_greatest")


def recency(
    table: DataFrame,
    column: str,
    unit: str,
    interval: int,
    ignore_time: bool = False,
    group_by: Sequence[str] = (),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return groups whose `most_recent` timestamp is older than `threshold`.

    The threshold is `interval` units before `as_of`, which defaults to now. With `ignore_time`, both
    timestamps are truncated to midnight first.
    """
    timestamps = {
        "most_recent": F.col("most_recent").cast("timestamp_ntz"),
        "threshold": add_periods(
            unit, -interval, timestamp_ntz_literal(as_of or utc_now())
        ),
    }
    if ignore_time:
        timestamps = {
            name: ts.cast("date").cast("timestamp_ntz")
            for name, ts in timestamps.items()
        }
    latest = table.groupBy(*group_by).agg(F.max(column).alias("most_recent"))
    return latest.withColumns(timestamps).where("most_recent < threshold")


def unique_combination(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicated combinations of the columns, with their `num_rows`. Nulls are treated as equal."""
    return (
        table.groupBy(*columns)
        .agg(F.count("*").alias("num_rows"))
        .where("num_rows > 1")
    )


def unique(table: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values, with their `num_rows`."""
    return unique_combination(table.where(F.col(column).isNotNull()), [column])
