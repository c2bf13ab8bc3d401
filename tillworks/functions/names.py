"""Shared helpers for SQL identifiers, literals and data types."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

ColumnOrName = Column | str

TYPE_FAMILIES = {
    "int": IntegralType,
    "decimal": FractionalType,
    "string": (StringType, CharType, VarcharType),
    "boolean": BooleanType,
    "date": DateType,
    "timestamp": (TimestampType, TimestampNTZType),
}


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array column of string literals."""
    return F.expr(f"array({', '.join(map(text_literal, values))})")


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_expression(expression: Column | str) -> Column:
    """Convert a SQL expression string to a Column. A Column is returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def type_family(data_type: DataType) -> str:
    """Return a data type's family, so that int and bigint, or decimal and double, compare equal."""
    return next(
        (name for name, types in TYPE_FAMILIES.items() if isinstance(data_type, types)),
        "other",
    )
