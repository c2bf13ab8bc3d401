"""Union tables with different schemas."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tillworks.functions.names import quoted, text_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns. A balanced tree keeps the plan shallow for hundreds of inputs."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to stack")
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


def union_tables(
    tables: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named tables on their merged schema, with columns in first-seen order.

    Missing columns are filled with null. Each column takes its type from `column_types`, or else from
    the first table that has it. Pass `include` or `exclude` to select columns; names match
    case-insensitively. `where` filters each table, and `source_column` records the source table's name.
    """
    if include and exclude:
        raise ValueError("give either an include list or an exclude list, not both")
    filter_names = {name.lower() for name in include or exclude}
    type_overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }

    merged_schema = {}
    for df in tables.values():
        for field in df.schema:
            key = field.name.lower()
            if (key in filter_names) == bool(include):
                merged_schema.setdefault(
                    key,
                    (
                        quoted(field.name),
                        type_overrides.get(key, field.dataType.simpleString()),
                    ),
                )
    if not merged_schema:
        raise ValueError("no column is left to stack")

    def align_schema(source_name: str, df: DataFrame) -> DataFrame:
        existing_columns = {name.lower() for name in df.columns}
        source_exprs = (
            [f"{text_literal(source_name)} AS {quoted(source_column)}"]
            if source_column
            else []
        )
        cast_exprs = [
            f"CAST({name if key in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for key, (name, data_type) in merged_schema.items()
        ]
        return (df if where is None else df.where(where)).selectExpr(
            *source_exprs, *cast_exprs
        )

    return union_all(
        align_schema(source_name, df) for source_name, df in tables.items()
    )
