"""Distributed prefix sums and row numbers that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.corpus import unique_column_name
from tillworks.llm.scratch import Materializer

# Number of slices per group. It is fixed so that results don't depend on the cluster.
NUM_SLICES = 1 << 14


def hash_slice(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic slice id, for use when an arbitrary order is acceptable."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SLICES))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_by: Sequence[str],
    slice_id: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows in each group, ordered by `slice_id` and then `order_by`.

    Each slice is summed independently and offset by the totals of the preceding slices, so no task processes a
    whole group, only one total per slice. Group keys and slice ids must not be null.
    """
    slice_col, amount_col, offset_col = (
        unique_column_name(df, f"_{name}") for name in ("slice", "amount", "shift")
    )
    sliced = df.withColumns({slice_col: slice_id, amount_col: amount.cast("bigint")})
    keys = [*group_by, slice_col]

    def sum_preceding(window: Window) -> Column:
        return F.sum(amount_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col(amount_col)

    totals = sliced.groupBy(keys).agg(F.sum(amount_col).alias(amount_col))
    offsets = totals.select(
        *keys,
        sum_preceding(Window.partitionBy(*group_by).orderBy(slice_col)).alias(
            offset_col
        ),
    )
    local_sums = sliced.withColumn(
        output_col, sum_preceding(Window.partitionBy(keys).orderBy(*order_by))
    )
    return (
        local_sums.join(offsets, keys)
        .withColumn(output_col, F.col(output_col) + F.col(offset_col))
        .drop(slice_col, amount_col, offset_col)
    )


def assign_global_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[str], store: Materializer
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers ordered by `order_by`, and return the result with its row count.

    Each range partition is numbered independently and offset by the sizes of the preceding ones; only per-partition
    statistics are collected. The rows are materialized first, since rerunning the sort may change partition bounds.
    """
    partition_col = unique_column_name(df, "_range")
    id_columns = {
        partition_col: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    with_ids = store(df.orderBy(*order_by).withColumns(id_columns))
    offsets, num_rows = {}, 0
    for partition_id, min_id, size in sorted(
        with_ids.groupBy(partition_col).agg(F.min(output_col), F.count("*")).collect()
    ):
        offsets[partition_id], num_rows = num_rows - min_id, num_rows + size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return (
        with_ids.withColumn(
            output_col,
            F.col(output_col) + F.get(F.expr(f"array({offsets_sql})"), partition_col),
        ).drop(partition_col),
        num_rows,
    )
