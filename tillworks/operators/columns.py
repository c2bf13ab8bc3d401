"""Schema-driven helpers for selecting, renaming and cleaning columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillworks.functions.names import quoted, type_family


def columns_except(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the column names in order, omitting those in `exclude` (case-insensitive)."""
    excluded = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in excluded]


def select_except(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in `exclude`, adding the prefix and suffix to each name."""
    names = columns_except(df, exclude)
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(prefix + name + suffix)}" for name in names)
    )


def empty_strings_to_null(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace empty strings with null in the given string columns, or in all string columns by default."""
    target_columns = {
        name.lower() for name in (df.columns if columns is None else columns)
    }

    def build_select_expr(field) -> str:
        name = quoted(field.name)
        is_target_string = (
            field.name.lower() in target_columns
            and type_family(field.dataType) == "string"
        )
        return f"nullif({name}, '') AS {name}" if is_target_string else name

    return df.selectExpr(*map(build_select_expr, df.schema))


def group_by_first_columns(df: DataFrame, count: int) -> GroupedData:
    """Group by the first `count` columns, like SQL's GROUP BY 1, 2."""
    if not 1 <= count <= len(df.columns):
        raise ValueError(
            f"can't group by the first {count} of {len(df.columns)} columns"
        )
    return df.groupBy(*map(quoted, df.columns[:count]))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Predicate pushdown inlines a column's expression into every filter that references it, which can
    parse the same document several times. Spark never pushes such filters past the generator used here.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline_outer(F.array(values)))
