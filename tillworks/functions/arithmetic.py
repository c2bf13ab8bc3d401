"""Arithmetic helpers that handle nulls and division by zero."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName, as_column

MONEY_SUM_TYPE = "decimal(28,6)"


def _nulls_as_zero(columns: Sequence[ColumnOrName]) -> list[Column]:
    if not isinstance(columns, (list, tuple)) or not columns:
        raise ValueError("expected a non-empty list of columns")
    return [F.zeroifnull(column) for column in columns]


def safe_add(columns: Sequence[ColumnOrName]) -> Column:
    """Add the columns, treating nulls as 0."""
    return reduce(operator.add, _nulls_as_zero(columns))


def safe_subtract(columns: Sequence[ColumnOrName]) -> Column:
    """Subtract the remaining columns from the first, treating nulls as 0."""
    return reduce(operator.sub, _nulls_as_zero(columns))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a double, or null if either operand is null or the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def bucket_number(
    value: ColumnOrName,
    low: Column | float,
    high: Column | float,
    num_buckets: Column | int,
) -> Column:
    """Return the value's equal-width bucket number: 0 below `low`, `num_buckets` + 1 at or above `high`."""
    return F.width_bucket(value, F.lit(low), F.lit(high), F.lit(num_buckets)).cast(
        "int"
    )


def money_sum(amount: ColumnOrName) -> Column:
    """Sum `amount` across rows at the precision used for stored totals. Return null if no value is non-null."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate like `money_sum`, but return 0 instead of null."""
    return F.zeroifnull(money_sum(amount))
