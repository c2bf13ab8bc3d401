"""Row-level data tests. Like all data tests, they return the failing records.

As with a SQL CHECK constraint, a row fails only if its condition is false; a null result passes.
"""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName, as_column, as_expression


def within(
    column: ColumnOrName, low: Any = None, high: Any = None, inclusive: bool = True
) -> Column:
    """Build a condition that checks a value is in range. Each bound is a literal, a column, or None if unbounded."""
    value, condition = as_column(column), F.lit(True)
    if low is not None:
        condition &= value >= low if inclusive else value > low
    if high is not None:
        condition &= value <= high if inclusive else value < high
    return condition


def has_text(column: ColumnOrName, trim: bool = True) -> Column:
    """Build a condition that checks a string is non-empty, trimming spaces first by default."""
    return (F.trim(column) if trim else as_column(column)) != ""


def find_rule_violations(
    table: DataFrame, rules: Mapping[str, Column | str], name_column: str = "rule_name"
) -> DataFrame:
    """Return each row once per named rule it violates. All rules are evaluated in a single scan."""
    violated_rules = F.array(
        *(F.when(~as_expression(rule), name) for name, rule in rules.items())
    )
    return table.withColumn(name_column, F.explode(violated_rules)).where(
        F.col(name_column).isNotNull()
    )


def expression_is_true(
    table: DataFrame, expression: Column | str, column: str | None = None
) -> DataFrame:
    """Return rows where the expression is false. If given, `column` is prepended to an expression such as '>= 0'."""
    return table.where(
        ~as_expression(expression if column is None else f"{column} {expression}")
    )


def accepted_range(
    table: DataFrame,
    column: ColumnOrName,
    low: Any = None,
    high: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows whose value is out of range. See `within` for how bounds are specified."""
    return expression_is_true(table, within(column, low, high, inclusive))


def not_empty_string(
    table: DataFrame, column: ColumnOrName, trim: bool = True
) -> DataFrame:
    """Return rows where the string is empty or, with `trim`, contains only spaces."""
    return expression_is_true(table, has_text(column, trim))


def columns_equal(
    table: DataFrame, actual: ColumnOrName, expected: ColumnOrName
) -> DataFrame:
    """Return rows where the two columns differ."""
    return expression_is_true(table, as_column(actual) == as_column(expected))


def not_null(table: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return rows where the column is null."""
    return table.where(as_column(column).isNull())


def _count_values(df: DataFrame, column: ColumnOrName) -> DataFrame:
    return df.groupBy(as_column(column).alias("value_field")).agg(
        F.count("*").alias("num_rows")
    )


def accepted_values(
    table: DataFrame, column: ColumnOrName, values: Iterable[Any]
) -> DataFrame:
    """Return each distinct column value not in `values` as `value_field`, with its count as `num_rows`."""
    value = as_column(column)
    return _count_values(
        table.where(value.isNotNull() & ~value.isin(list(values))), column
    )


def not_accepted_values(
    table: DataFrame, column: ColumnOrName, values: Iterable[Any]
) -> DataFrame:
    """Return each distinct column value found in `values` as `value_field`, with its count as `num_rows`."""
    return _count_values(table.where(as_column(column).isin(list(values))), column)
