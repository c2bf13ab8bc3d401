"""Data tests that compare adjacent rows in sort order and return the failing records.

They operate on distinct values and re-expand duplicates only for failures. This keeps a very large
group, an ungrouped table or a heavily duplicated value from being processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import add_periods
from tillworks.functions.names import ColumnOrName, as_column, quoted
from tillworks.operators.neighbours import distinct_with_neighbour
from tillworks.operators.series import replicate_rows
from tillworks.quality.rows import find_rule_violations

# For each gap mode, the required comparison between a range's upper bound and the next range's lower bound.
GAP_RULES = {"allowed": "<=", "not_allowed": "=", "required": "<"}


def _expand_duplicates(failures: DataFrame) -> DataFrame:
    return replicate_rows(failures, "_rows", "_copy").drop("_rows", "_copy")


def sequential_values(
    table: DataFrame,
    column: str,
    step: int = 1,
    unit: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose value is not `previous_<column>` plus `step`, in calendar units if `unit` is given.

    Nulls and the first row of each group pass. A duplicate has itself as its previous value.
    """
    value = quoted(column)
    previous = quoted(f"previous_{column}")
    distinct_values = distinct_with_neighbour(
        table.where(f"{value} IS NOT NULL"), [column], group_by, "previous"
    )
    # Pair the first occurrence with the previous distinct value, and each duplicate with the value itself.
    pairs = distinct_values.selectExpr(
        *map(quoted, group_by),
        value,
        f"stack(2, neighbour.{value}, 1L, {value}, copies - 1) AS ({previous}, _rows)",
    )
    if unit is None:
        is_sequential = F.col(value).eqNullSafe(F.try_add(previous, F.lit(step)))
    else:
        is_sequential = F.col(value).cast("timestamp_ntz") == add_periods(
            unit, step, previous
        )
    return _expand_duplicates(
        pairs.where(f"_rows > 0 AND {previous} IS NOT NULL").where(~is_sequential)
    )


def exclusive_ranges(
    table: DataFrame,
    lower: ColumnOrName,
    upper: ColumnOrName,
    group_by: Sequence[str] = (),
    gaps: str | Sequence[str] = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Return ranges that have a null bound, are inverted, or violate the gap rule against `next_lower_bound`.

    `gaps` is one or more keys of GAP_RULES. Multiple modes share one sort and are identified by the `gaps` column.
    """
    modes = [gaps] if isinstance(gaps, str) else list(gaps)
    if not modes or not set(modes) <= set(GAP_RULES):
        raise ValueError(f"gaps must be among {', '.join(GAP_RULES)}; got {gaps!r}")
    group_columns = [quoted(name) for name in group_by]
    bounds = table.select(
        *group_columns,
        as_column(lower).alias("lower_bound"),
        as_column(upper).alias("upper_bound"),
    )
    ranges = distinct_with_neighbour(
        bounds, ["lower_bound", "upper_bound"], group_by, "next"
    )
    # Pair the last occurrence with the next distinct range, and each earlier duplicate with the range itself.
    pairs = ranges.selectExpr(
        *group_columns,
        "lower_bound",
        "upper_bound",
        "stack(2, neighbour.lower_bound, 1L, lower_bound, copies - 1) AS (next_lower_bound, _rows)",
    ).where("_rows > 0")

    # Nulls sort first, so a range with both bounds has a null next_lower_bound only if it is last in its group.
    has_valid_bounds = f"coalesce(lower_bound {'<=' if zero_length_allowed else '<'} upper_bound, false)"
    rules = {
        mode: f"{has_valid_bounds} AND upper_bound {GAP_RULES[mode]} next_lower_bound"
        for mode in modes
    }
    return _expand_duplicates(
        find_rule_violations(pairs, rules, "gaps").select(
            "gaps", *map(quoted, pairs.columns)
        )
    )
