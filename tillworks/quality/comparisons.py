"""Data tests that compare two tables.

Both sides are unioned and aggregated once. This needs a single shuffle of partial counts, whereas
joins or two set differences would need several.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.names import quoted, type_family
from tillworks.operators.joins import join_lookup
from tillworks.operators.results import create_literal_df

# SQL aggregates that compute a test's score from its result rows, for tests not scored by row count.
EQUAL_ROWCOUNT_SCORE = "sum(diff_count)"
FEWER_ROWS_SCORE = "sum(row_count_delta)"
EQUALITY_SCORE = "count(*) + abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))"


def _count_keys_per_side(
    a: DataFrame, b: DataFrame, keys: Sequence[str], nulls_match: bool = True
) -> DataFrame:
    """Count the rows per key combination on each side, as `_a` and `_b`."""
    names = [quoted(key) for key in keys]
    unioned = a.selectExpr(*names, "true AS _from_a").unionByName(
        b.selectExpr(*names, "false AS _from_a")
    )
    group_keys = list(names)
    if names and not nulls_match:
        has_null = " OR ".join(f"{name} IS NULL" for name in names)
        group_keys.append(F.expr(f"_from_a AND ({has_null})"))
    return unioned.groupBy(*group_keys).agg(
        F.expr("count_if(_from_a) AS _a"), F.expr("count_if(NOT _from_a) AS _b")
    )


def _count_rows_per_side(
    a: DataFrame,
    b: DataFrame,
    group_by: Sequence[str],
    missing_as_zero: bool,
    aliases: tuple[str, str],
) -> DataFrame:
    keep_zero = missing_as_zero or not group_by
    counts = (
        f"{side if keep_zero else f'nullif({side}, 0)'} AS {name}"
        for side, name in zip(("_a", "_b"), aliases)
    )
    return _count_keys_per_side(a, b, group_by, nulls_match=missing_as_zero).selectExpr(
        *map(quoted, group_by), *counts
    )


def equal_rowcount(
    a: DataFrame,
    b: DataFrame,
    group_by: Sequence[str] = (),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Return `count_a`, `count_b` and their absolute difference `diff_count` per group; see EQUAL_ROWCOUNT_SCORE.

    A group that is missing from one side, or has a null key, gets a null count on the unmatched side
    and doesn't affect the score. With `missing_as_zero`, that count is 0 instead and null keys match.
    """
    counts = _count_rows_per_side(
        a, b, group_by, missing_as_zero, ("count_a", "count_b")
    )
    return counts.selectExpr("*", "abs(count_a - count_b) AS diff_count")


def fewer_rows_than(
    a: DataFrame,
    b: DataFrame,
    group_by: Sequence[str] = (),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Return row counts and `row_count_delta` per group: 0 if `a` has fewer rows, otherwise the excess (minimum 1).

    Groups are matched as in `equal_rowcount`; see FEWER_ROWS_SCORE.
    """
    counts = _count_rows_per_side(
        a, b, group_by, missing_as_zero, ("count_our_model", "count_comparison_model")
    )
    excess = "count_our_model - count_comparison_model"
    return counts.selectExpr(
        "*", f"if({excess} >= 0, greatest({excess}, 1), 0) AS row_count_delta"
    )


def equality(
    a: DataFrame, b: DataFrame, columns: Sequence[str] = (), count_repeats: bool = False
) -> DataFrame:
    """Return the distinct rows found on only one side, labelled in `which_diff`; see EQUALITY_SCORE.

    The comparison is null-safe. With `count_repeats`, a row also fails if it occurs more often on one side.
    """
    columns = columns or a.columns
    mismatches = _count_keys_per_side(a, b, columns).where(
        "_a != _b" if count_repeats else "_a = 0 OR _b = 0"
    )
    return mismatches.selectExpr(
        "if(_a > _b, 'a_minus_b', 'b_minus_a') AS which_diff", *map(quoted, columns)
    )


def cardinality_equality(
    a: DataFrame, column: str, b: DataFrame, b_column: str | None = None
) -> DataFrame:
    """Return values whose frequencies differ between the tables, with `num_rows` for each `side` that has them."""
    counts = _count_keys_per_side(
        a, b.select(F.col(b_column or column).alias(column)), [column]
    ).where("_a != _b")
    side_counts = counts.selectExpr(
        quoted(column), "stack(2, 'a', _a, 'b', _b) AS (side, num_rows)"
    )
    return side_counts.where("num_rows > 0").select("side", quoted(column), "num_rows")


def relationships(
    table: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str | None = None,
    where: Column | str = "true",
    parent_where: Column | str = "true",
) -> DataFrame:
    """Return rows matching `where` whose non-null foreign key has no parent row matching `parent_where`."""
    parent_keys = (
        parent.where(parent_where)
        .select(F.col(parent_column or column).alias(column))
        .distinct()
    )
    return join_lookup(
        table.where(where).where(F.col(column).isNotNull()),
        parent_keys,
        [column],
        "left_anti",
    )


def find_column_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return columns that exist in only one table or differ in type family. Names are case-insensitive."""
    types_a, types_b = (
        {field.name.upper(): type_family(field.dataType) for field in side.schema}
        for side in (a, b)
    )

    def classify_mismatch(name: str) -> str:
        return (
            "only_a"
            if name not in types_b
            else "only_b" if name not in types_a else "type_differs"
        )

    mismatches = (
        name for name in types_a | types_b if types_a.get(name) != types_b.get(name)
    )
    rows = [
        (name, types_a.get(name), types_b.get(name), classify_mismatch(name))
        for name in mismatches
    ]
    return create_literal_df(
        a.sparkSession,
        rows,
        "column_name string, type_a string, type_b string, finding string",
    )


def find_column_name_mismatches(table: DataFrame, expected: Iterable[str]) -> DataFrame:
    """Return the uppercased names of columns that are 'missing' from the table or 'unexpected' in it."""
    actual = {name.upper() for name in table.columns}
    required = {name.upper() for name in expected}
    rows = [
        (name, "unexpected" if name in actual else "missing")
        for name in sorted(actual ^ required)
    ]
    return create_literal_df(
        table.sparkSession, rows, "column_name string, finding string"
    )
